"""Pipeline that turns raw documents into packed training sequences.

Every stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All but the last return
the five columns of `documents`; other input columns are dropped. Empty input produces empty output at every stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.llm import pii, quality, queries, simhash, toxicity
from spokeflow.llm.tables import conform_to_document_schema, read_documents
from spokeflow.sources.scratch import scratch_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail the standard quality policy, including null or empty text. Duplicates get the same result."""
    metrics_df = quality.add_quality_metrics(conform_to_document_schema(docs))
    return conform_to_document_schema(
        quality.apply_policy(metrics_df, quality.STANDARD_POLICY).filter("kept")
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows flagged by a text-only toxicity model trained on `sf_dir`. Without labels, all rows are kept."""
    scored_df = toxicity.score_toxicity(
        conform_to_document_schema(docs), queries.toxicity_model(spark, sf_dir)
    )
    return conform_to_document_schema(scored_df.filter(F.col("predicted") == 0))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest id, per SimHash connected component. Null and blank texts form one component."""
    return simhash.drop_near_duplicates(
        conform_to_document_schema(docs),
        queries.SHINGLE_WORDS,
        queries.MAX_BIT_DISTANCE,
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars` for the redacted rows. Other rows are unchanged."""
    redacted_df = pii.redact(pii.find_personal_data(conform_to_document_schema(docs)))
    n_chars = F.when(F.size("spans") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return conform_to_document_schema(redacted_df.withColumn("n_chars", n_chars))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the training sequence pieces with their token ids. Null text yields only the end-of-document token."""
    return queries.build_training_pieces(conform_to_document_schema(docs))


STAGES = [
    ("quality_rules", keep_good_quality),
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the packed pieces.

    Each stage's output is written to a new Parquet table under `output_dir` and read back by the next stage.
    `output_dir` defaults to a new directory in `spark.checkpoint.dir`.
    """
    output_dir = output_dir or scratch_path(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs

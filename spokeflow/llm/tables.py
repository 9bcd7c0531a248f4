"""Readers for the corpus tables, each stored as `NAME.parquet` in one directory. Extra columns are ignored."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_TYPES = {
    "doc_id": "long",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "long",
}
LABEL_TYPES = {"doc_id": "long", "toxic": "int"}
FOLDS = 5


def _conform_to_schema(df: DataFrame, schema: dict[str, str]) -> DataFrame:
    """Select and cast the columns in `schema`, filling missing columns with null."""
    return df.select(
        [
            (F.col(name) if name in df.columns else F.lit(None)).cast(dtype).alias(name)
            for name, dtype in schema.items()
        ]
    )


def conform_to_document_schema(df: DataFrame) -> DataFrame:
    """Conform `df` to the five-column `documents` schema."""
    return _conform_to_schema(df, DOCUMENT_TYPES)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the document texts and their metadata."""
    return conform_to_document_schema(
        spark.read.parquet(f"{data_dir}/documents.parquet")
    )


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the toxicity labels (1 = toxic, 0 = not toxic). Only some documents are labeled."""
    return _conform_to_schema(
        spark.read.parquet(f"{data_dir}/labels.parquet"), LABEL_TYPES
    )


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embedding vectors, preserving their stored precision."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet").select(
        F.col("vec_id").cast("long"), "embedding"
    )


def held_out() -> Column:
    """Return whether a row is held out from training. The holdout set is one fifth of the ids, plus null ids."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0, F.lit(True))

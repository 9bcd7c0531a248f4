"""Queries that run each corpus operator with its production settings on the full tables in `data_dir`.

Large outputs such as token ids are returned as digests, which can be used to compare runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.llm import (
    bpe,
    embeddings,
    language,
    licenses,
    packing,
    pii,
    quality,
    sharding,
    simhash,
    toxicity,
)
from spokeflow.llm.tables import held_out, read_documents, read_embeddings, read_labels
from spokeflow.llm.vocabularies import ID_TYPE, vocabulary_path

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
SEQUENCE_TOKENS = 4096
BYTE_RANKS = "byte_bpe_50k.tiktoken"
SHARDS = 40
SHARD_DIMENSIONS = ("lang", "source", "n_chars")
MIN_COSINE = 0.9


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups_df = simhash.near_duplicates(
        read_documents(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def build_training_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack `docs` into 4,096-token sequences and return each piece's position, checksum and token ids."""
    tokenizer_file = vocabulary_path(PACKING_TOKENIZER, tokenizer_dir)
    packer = packing.HarmonicPacker(SEQUENCE_TOKENS)
    pieces_df = packing.pack_documents(
        docs, tokenizer_file, END_OF_DOCUMENT_ID, packer, by_word=True
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def harmonic_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return build_training_pieces(read_documents(spark, data_dir), tokenizer_dir).drop(
        "ids"
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    ranks = bpe.read_ranks(vocabulary_path(BYTE_RANKS, tokenizer_dir))
    return bpe.decode(bpe.encode(read_documents(spark, data_dir), ranks), ranks).select(
        "doc_id",
        (F.length("ids") / ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out documents."""
    docs = read_documents(spark, data_dir)
    model = language.fit_languages(docs.filter(~held_out()))
    return language.identify_languages(docs, model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base metrics, its results under the base and standard policies, and its failed rules."""
    evaluated_df = quality.apply_policy(
        quality.add_quality_metrics(read_documents(spark, data_dir)),
        quality.STANDARD_POLICY,
    )
    base_failed = (~quality.BASE_POLICY.keeps(F.col("failure_bits"))).alias(
        "base_failed"
    )
    base_metrics = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated_df.select(
        "doc_id", *base_metrics, base_failed, "kept", "failure_bits", "policy_version"
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Fit a toxicity model on the stored documents and labels, excluding held-out labels."""
    return toxicity.fit_toxicity(
        read_documents(spark, data_dir),
        read_labels(spark, data_dir).filter(~held_out()),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, with its cue terms and nearest examples as evidence."""
    scored_df = toxicity.score_toxicity(
        read_documents(spark, data_dir), toxicity_model(spark, data_dir)
    )
    evidence = F.to_json(F.struct("cues", F.col("evidence").alias("nearest"))).alias(
        "evidence"
    )
    return scored_df.select(
        "doc_id", held_out().alias("held_out"), "score", "predicted", evidence
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels and the positions of its first and last base phrase matches."""
    return licenses.scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").alias("first_word"),
        F.array_max("base.start").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("base.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def kd_tree_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards. Shards are balanced by bytes, so assignments may change as the set grows."""
    docs = read_documents(spark, data_dir).withColumn(
        "text_crc32", F.crc32(F.coalesce("text", F.lit("")))
    )
    manifest = sharding.assign_shards(
        docs, SHARD_DIMENSIONS, shards=SHARDS, carry=["text_crc32"]
    )
    balance_strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return manifest.select(
        "doc_id", "size", "text_crc32", balance_strategy, "shard", "slot", grown_shard
    )


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbor count and near-duplicate group."""
    return embeddings.near_duplicate_vectors(
        read_embeddings(spark, data_dir), MIN_COSINE
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the spans identified by format alone."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return pii.find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii.SEED_KINDS
        ),
        F.sha2(serialize_spans(filter_spans(*pii.SEED_KINDS)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(F.col("spans")).alias("spans"),
    )

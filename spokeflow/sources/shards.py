"""Export and read tables as folders of shards, one per task, for transfer to other systems."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Formats that preserve nulls, empty strings and line breaks. Avro is referenced by its class name, which
# Spark bundles; its short name requires the separate spark-avro package.
TRANSFER_FORMATS = {
    "avro": "org.apache.spark.sql.avro.AvroFileFormat",
    "json": "json",
    "orc": "orc",
    "parquet": "parquet",
}
DEFAULT_FORMAT = "avro"


def _get_format_provider(file_format: str) -> str:
    if file_format not in TRANSFER_FORMATS:
        raise ValueError(
            f"Unknown transfer format {file_format!r}; choose from {', '.join(TRANSFER_FORMATS)}"
        )
    return TRANSFER_FORMATS[file_format]


def export_shards(df: DataFrame, path: str, file_format: str = DEFAULT_FORMAT) -> None:
    """Write `df` to a new folder. Fail if it already exists, so shards from different exports never mix."""
    df.write.format(_get_format_provider(file_format)).mode("errorifexists").save(path)


def read_shards(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: str = DEFAULT_FORMAT,
) -> DataFrame:
    """Read all shards in a folder or matching a glob. Fail if any shard is corrupt or goes missing."""
    strict_options = {
        "mode": "FAILFAST",
        "ignoreCorruptFiles": "false",
        "ignoreMissingFiles": "false",
    }
    return (
        spark.read.format(_get_format_provider(file_format))
        .schema(schema)
        .options(**strict_options)
        .load(path)
    )

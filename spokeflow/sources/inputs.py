"""Schemas and readers for the input tables.

Each table is stored in the input folder as `NAME.parquet`, either a single file or a folder of files.
All columns are nullable, and columns outside the schema are ignored.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

TRIPS = "cycle_hire_raw"
UPDATES = "cycle_hire_updates"
STATIONS = "cycle_stations_raw"
LANDMARKS = "landmarks"
RULES = "quality_rules"
RULE_VALUES = "quality_rule_values"
DOCK_STATUS = "dock_status"


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Durations are seconds; start_date, end_date, exported_at and read_at are epoch microseconds.
_TRIP_TYPES = {
    "rental_id": LongType(),
    "duration": LongType(),
    "bike_id": LongType(),
    "start_date": LongType(),
    "end_date": LongType(),
    "start_station_id": LongType(),
    "start_station_name": StringType(),
    "end_station_id": LongType(),
    "end_station_name": StringType(),
}
TRIP_COLUMNS = tuple(_TRIP_TYPES)

SCHEMAS = {
    TRIPS: _build_schema(**_TRIP_TYPES),
    UPDATES: _build_schema(update_id=LongType(), exported_at=LongType(), **_TRIP_TYPES),
    STATIONS: _build_schema(
        id=LongType(),
        name=StringType(),
        latitude=DoubleType(),
        longitude=DoubleType(),
        installed=BooleanType(),
        locked=BooleanType(),
        install_date=DateType(),
        removal_date=DateType(),
        temporary=BooleanType(),
        docks_count=LongType(),
    ),
    LANDMARKS: _build_schema(
        number=LongType(),
        name=StringType(),
        latitude=DoubleType(),
        longitude=DoubleType(),
    ),
    RULES: _build_schema(
        rule_id=LongType(),
        suite_name=StringType(),
        rule_type=StringType(),
        column_name=StringType(),
        min_value=LongType(),
        max_value=LongType(),
        mostly=DoubleType(),
    ),
    RULE_VALUES: _build_schema(rule_id=LongType(), station_id=LongType()),
    DOCK_STATUS: _build_schema(
        reading_id=LongType(),
        station_id=LongType(),
        read_at=LongType(),
        bikes=LongType(),
        free_docks=LongType(),
    ),
}


def read_source(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")


def stream_source(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read an input table as a file stream.

    `files_per_batch` limits the micro-batch size when processing a backlog; no files are skipped.
    """
    # By default, Spark ignores files with a timestamp more than a week older than the newest file.
    reader = spark.readStream.schema(SCHEMAS[table]).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    # The file source rejects a plain path to a single file, but accepts a glob that matches a file or a folder.
    return reader.parquet(f"{data_dir}/{{{table}.parquet}}")

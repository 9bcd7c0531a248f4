"""Staging transforms that clean the raw tables. All preserve the trip row count and support streaming."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.functions.joins import prepare_lookup
from spokeflow.functions.names import normalize_name, trim_whitespace

SIDES = ("start", "end")

STATION_ATTRIBUTES = (
    "latitude",
    "longitude",
    "installed",
    "locked",
    "install_date",
    "removal_date",
    "temporary",
    "docks_count",
)


def stg_cycle_stations(raw_stations: DataFrame) -> DataFrame:
    """Stage the station list, renaming its key to `station_id` and trimming names."""
    return raw_stations.select(
        F.col("id").alias("station_id"),
        trim_whitespace("name").alias("station_name"),
        *STATION_ATTRIBUTES,
    )


def stations_by_name(stations: DataFrame) -> DataFrame:
    """Map each `name_key` to its smallest `station_id`, so duplicate names cannot fan out a join."""
    return stations.groupBy(normalize_name("station_name").alias("name_key")).agg(
        F.min("station_id").alias("station_id")
    )


def _build_station_lookups(stations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build station lookups by id and by name. Both keys are provably unique, so Spark can eliminate unused joins."""
    id_lookup = stations.selectExpr("station_id AS listed_id").distinct()
    name_lookup = stations_by_name(stations).withColumnRenamed("station_id", "named_id")
    return prepare_lookup(id_lookup), prepare_lookup(name_lookup)


def _repair_with_lookups(
    df: DataFrame,
    id_lookup: DataFrame,
    name_lookup: DataFrame,
    id_column: str,
    name_column: str,
) -> DataFrame:
    df = df.join(id_lookup, F.col(id_column) == F.col("listed_id"), "left")
    # Normalize names only for the few rows whose id did not match.
    df = df.join(
        name_lookup,
        F.when(F.col("listed_id").isNull(), normalize_name(name_column))
        == F.col("name_key"),
        "left",
    )
    repairs = {
        id_column: F.coalesce("listed_id", "named_id"),
        f"{id_column}_replaced": F.col("named_id").isNotNull(),
    }
    return df.withColumns(repairs).drop("listed_id", "name_key", "named_id")


def repair_station_key(
    df: DataFrame, stations: DataFrame, id_column: str, name_column: str
) -> DataFrame:
    """Resolve `id_column` against the station list, falling back to a name lookup and then to null.

    Adds the flag `<id_column>_replaced`, true where the id came from the name lookup.
    """
    return _repair_with_lookups(
        df, *_build_station_lookups(stations), id_column, name_column
    )


def repair_trip_station_keys(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Resolve the start and end station ids as in `repair_station_key`, building the lookups only once."""
    lookups = _build_station_lookups(stations)
    for side in SIDES:
        trips = _repair_with_lookups(
            trips, *lookups, f"{side}_station_id", f"{side}_station_name"
        )
    return trips


def convert_times(raw_trips: DataFrame) -> DataFrame:
    """Convert `start_date` and `end_date` from epoch microseconds to timestamps."""
    return raw_trips.withColumns(
        {f"{side}_date": F.timestamp_micros(f"{side}_date") for side in SIDES}
    )


def stg_cycle_hire(raw_trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Stage trips with timestamps and resolved station ids. Station names are left unchanged."""
    return repair_trip_station_keys(convert_times(raw_trips), stations).select(
        "rental_id",
        "start_date",
        "end_date",
        "duration",
        "bike_id",
        *(f"{side}_station_{field}" for side in SIDES for field in ("id", "name")),
        *(f"{side}_station_id_replaced" for side in SIDES),
    )

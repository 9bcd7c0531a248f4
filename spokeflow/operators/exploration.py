"""Exploratory analysis of trips, with no duration filter. Weekdays in this module are numbered from Monday = 1."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.functions.dates import hour_of
from spokeflow.functions.joins import look_up

YEAR_10000_MICROS = 253_402_300_800_000_000

BREAKDOWNS = {
    "hour": ("hour",),
    "weekday": ("weekday",),
    "station_hour": ("start_station_name", "hour"),
}


def recent_trip_counts(fact: DataFrame, n: int = 10) -> DataFrame:
    """Count trips on each of the `n` latest start dates, to check data freshness."""
    counts = fact.groupBy("trip_start").agg(F.count("*").alias("cnt"))
    return counts.orderBy(F.desc_nulls_last("trip_start")).limit(n)


def filter_valid_start_times(fact: DataFrame) -> DataFrame:
    """Keep trips that start after the epoch and before the year 10000, and add the start `hour` and `weekday`."""
    start = F.unix_micros("trip_start_ts")
    return fact.filter((start > 0) & (start < YEAR_10000_MICROS)).withColumns(
        {
            "hour": hour_of("trip_start_ts"),
            "weekday": (F.weekday("trip_start") + 1).cast("long"),
        }
    )


def enriched_trips(fact: DataFrame, stations: DataFrame) -> DataFrame:
    """Add the start station name to the trips returned by `filter_valid_start_times`."""
    station_names = stations.select(
        F.col("station_id").alias("start_station_id"), "station_name"
    )
    return look_up(
        filter_valid_start_times(fact), station_names, "start_station_id"
    ).select(
        "rental_id",
        "trip_start",
        "trip_end",
        "bike_id",
        "start_station_id",
        "end_station_id",
        F.col("station_name").alias("start_station_name"),
        F.col("trip_start_ts").alias("start_ts"),
        "hour",
        "weekday",
    )


def count_trips_by(trips: DataFrame, *keys: str) -> DataFrame:
    """Count enriched trips grouped by `keys`, excluding rows with a null key."""
    return (
        trips.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(F.count("*").alias("trip_count"))
    )


def trip_patterns(trips: DataFrame) -> DataFrame:
    """Count enriched trips for all `BREAKDOWNS` in a single scan. Columns outside a row's grouping set are null."""
    columns = ("start_station_name", "weekday", "hour")
    base_counts = trips.groupBy(*columns).count()
    grouping_sets = [
        F.struct(
            F.lit(name).alias("breakdown"),
            *(F.when(F.lit(c in keys), F.col(c)).alias(c) for c in columns),
        )
        for name, keys in BREAKDOWNS.items()
    ]
    return (
        base_counts.select(F.inline(F.array(*grouping_sets)), "count")
        .filter(
            (F.col("breakdown") != "station_hour")
            | F.col("start_station_name").isNotNull()
        )
        .groupBy("breakdown", *columns)
        .agg(F.sum("count").alias("trip_count"))
    )

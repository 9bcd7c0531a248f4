"""Aggregations for the live tables. Each produces the same results on batch and streaming input.

No watermarks are used, because rentals can arrive months late and must still count. State is one small row per key.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.functions.dates import timestamp_in_hour
from spokeflow.functions.joins import look_up
from spokeflow.functions.numbers import per_dock
from spokeflow.operators.fleet import dock_events
from spokeflow.operators.staging import repair_trip_station_keys
from spokeflow.operators.suites import (
    HAS_END_STATION,
    HAS_RENTAL_ID,
    HAS_START_STATION,
    LASTS_AT_MOST_A_DAY,
)


def station_hourly_flow(fact: DataFrame, stations: DataFrame) -> DataFrame:
    """Aggregate arrivals, departures and net flow per station and hour. Arrivals are bucketed by trip end time.

    An hour start outside the supported timestamp range is clamped to the nearest bound.
    """
    hour_start = timestamp_in_hour(F.col("hour"))
    return (
        dock_events(fact)
        .groupBy("station_id", hour_start.alias("hour_start"))
        .agg(
            F.count_if(F.col("change") > 0).alias("inflow"),
            F.count_if(F.col("change") < 0).alias("outflow"),
        )
        .withColumn("net_flow", F.col("inflow") - F.col("outflow"))
        .transform(look_up, stations.select("station_id", "docks_count"), "station_id")
        .withColumn("net_per_dock", per_dock(F.col("net_flow")))
        .drop("docks_count")
    )


def bike_positions(fact: DataFrame, stations: DataFrame) -> DataFrame:
    """Return each bike's latest resolved end station, breaking ties on end time by the smallest station ID."""
    latest = F.max(
        F.struct("trip_end_ts", F.bitwise_not("end_station_id").alias("inverted_id"))
    )
    return (
        fact.dropna(subset=["bike_id", "trip_end_ts", "end_station_id"])
        .groupBy("bike_id")
        .agg(
            F.bitwise_not(latest["inverted_id"]).alias("station_id"),
            latest["trip_end_ts"].alias("docked_at"),
        )
        .transform(look_up, stations.select("station_id", "station_name"), "station_id")
        .select("bike_id", "station_id", "station_name", "docked_at")
    )


def validate_exports(updates: DataFrame, stations: DataFrame) -> DataFrame:
    """Validate each export against the staging rules and count the rows that fail each rule."""
    updates = repair_trip_station_keys(updates, stations)
    rules = HAS_RENTAL_ID, LASTS_AT_MOST_A_DAY, HAS_START_STATION, HAS_END_STATION
    failure_counts = {rule: F.count_if(rule.rejects()) for rule in rules}
    return updates.groupBy(F.timestamp_micros("exported_at").alias("export_time")).agg(
        F.count("*").alias("row_count"),
        failure_counts[HAS_RENTAL_ID].alias("null_rental_ids"),
        F.count_if(F.col("duration").isNull()).alias("null_durations"),
        failure_counts[LASTS_AT_MOST_A_DAY].alias("bad_durations"),
        failure_counts[HAS_START_STATION].alias("unresolved_starts"),
        failure_counts[HAS_END_STATION].alias("unresolved_ends"),
        F.least(*(rule.passes(count) for rule, count in failure_counts.items())).alias(
            "success"
        ),
    )

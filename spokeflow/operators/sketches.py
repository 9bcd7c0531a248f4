"""Approximate aggregates using mergeable sketches. Each task emits a fixed-size summary regardless of input size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.functions.dates import calendar_columns
from spokeflow.operators.routes import ROUTE_KEYS
from spokeflow.operators.star import dated_trips, routed_trips

# 2^14 HyperLogLog registers give a standard error of 0.8 percent.
LOG2_REGISTERS = 14

QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}


def approx_active_bikes_routes(fact: DataFrame) -> DataFrame:
    """Count trips and estimate distinct bikes and routes per month, per year and overall ('All').

    Only the monthly sketches are built from trips; they are merged to cover the longer periods.
    """
    has_route = (
        F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull()
    )
    monthly_sketches = (
        dated_trips(fact)
        .groupBy(*calendar_columns("trip_start", "year", "month"))
        .agg(
            F.count("*").alias("trips"),
            F.hll_sketch_agg("bike_id", LOG2_REGISTERS).alias("bikes"),
            F.hll_sketch_agg(
                F.when(has_route, F.xxhash64(*ROUTE_KEYS)), LOG2_REGISTERS
            ).alias("routes"),
        )
    )
    periods = F.array(
        F.format_string("%04d-%02d", "year", "month"),
        F.format_string("%04d", "year"),
        F.lit("All"),
    )
    return (
        monthly_sketches.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            F.sum("trips").alias("trip_count"),
            F.hll_sketch_estimate(F.hll_union_agg("bikes")).alias("approx_bikes"),
            F.hll_sketch_estimate(F.hll_union_agg("routes")).alias("approx_routes"),
        )
    )


def approx_duration_quantiles(fact: DataFrame, rank_error: float = 0.002) -> DataFrame:
    """Estimate median and tail durations per start station, with a relative rank error of at most `rank_error`."""
    estimates = F.percentile_approx(
        "duration", list(QUANTILES.values()), round(1 / rank_error)
    )
    return (
        dated_trips(fact)
        .filter(F.col("start_station_id").isNotNull())
        .groupBy(F.col("start_station_id").alias("station_id"))
        .agg(
            F.count("*").alias("trip_count"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES))
        )
    )


def approx_frequent_routes(fact: DataFrame, one_in: int = 1000) -> DataFrame:
    """Return routes that account for at least 1 / `one_in` of the trips with both stations resolved.

    The number of routes is bounded by the station list, so exact per-route counts are already a fixed-size
    summary. Unlike a frequent-items sketch, they use whole-stage codegen and have no approximation error.
    """
    counts = (
        routed_trips(fact)
        .groupBy(*ROUTE_KEYS)
        .agg(F.count("*").alias("approx_trip_count"))
    )
    counts = counts.withColumn(
        "total_trips", counts.agg(F.sum("approx_trip_count")).scalar()
    )
    return counts.filter(F.col("approx_trip_count") * one_in >= F.col("total_trips"))

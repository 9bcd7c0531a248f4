"""Input loaders for the queries. Each applies only the trip transformations its callers need."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.functions.dates import end_of_day_micros, start_of_day_micros
from spokeflow.operators import staging, star, summaries
from spokeflow.sources.inputs import STATIONS, TRIPS, read_source


def load_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged stations."""
    return staging.stg_cycle_stations(read_source(spark, data_dir, STATIONS))


def load_unresolved_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact table without resolving station ids, for queries that only need trip times."""
    return star.build_base_fact(
        staging.convert_times(read_source(spark, data_dir, TRIPS))
    )


def load_resolved_trips(
    spark: SparkSession,
    data_dir: str,
    first: Column | None = None,
    last: Column | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Load the fact table with resolved station ids, along with the stations.

    Start date bounds are applied to the raw column to allow predicate pushdown to the Parquet scan.
    """
    trips = read_source(spark, data_dir, TRIPS)
    stations = load_stations(spark, data_dir)
    if first is not None:
        trips = trips.filter(F.col("start_date") >= start_of_day_micros(first))
    if last is not None:
        trips = trips.filter(F.col("start_date") <= end_of_day_micros(last))
    return star.build_base_fact(staging.stg_cycle_hire(trips, stations)), stations


def load_recent_routes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the route table's trips, unaggregated but in the route schema, along with the stations."""
    fact, stations = load_resolved_trips(
        spark,
        data_dir,
        first=summaries.route_window_start(load_unresolved_trips(spark, data_dir)),
    )
    return summaries.to_route_schema(summaries.trip_measures(fact), stations), stations

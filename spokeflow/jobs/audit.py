"""Read-only data quality checks on the stored warehouse tables."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeflow.functions.dates import calendar_columns
from spokeflow.functions.numbers import total
from spokeflow.jobs.analytics import TRIP_COUNT_COLUMNS
from spokeflow.jobs.load import read_raw
from spokeflow.jobs.models import MODEL_KINDS, publish_staging, read_model
from spokeflow.jobs.stored_trips import StoredTrips
from spokeflow.operators.star import dated_trips
from spokeflow.operators.suites import model_constraints
from spokeflow.sources.warehouse import ANALYTICS, CORE, Warehouse


def check_models(warehouse: Warehouse) -> DataFrame:
    """Run not-null and uniqueness checks on the stored star schema and on staging views of the stored raw tables."""
    publish_staging(*read_raw(warehouse))
    return model_constraints(
        {model: read_model(warehouse, model) for model in MODEL_KINDS}
    )


def _expected_counts(warehouse: Warehouse) -> dict[str, Column]:
    """Map each aggregate table to an expression for its expected count of valid, dated trips."""
    route_window_start = F.date_from_unix_date(
        F.lit(StoredTrips.fact(warehouse.published(CORE)).route_window_start())
    )
    period_tables = (
        "hourly_counts",
        "daily_summaries",
        "weekly_summaries",
        "monthly_summaries",
    )
    return {
        **dict.fromkeys(period_tables, F.count("rental_id")),
        **dict.fromkeys(
            ("top_stations", "station_demand_supply_gap"), F.count("start_station_id")
        ),
        **dict.fromkeys(
            ("trip_duration_histogram", "duration_band", "return_to_origin"),
            F.count("*"),
        ),
        "route_popularity": F.count_if(F.col("trip_start") >= route_window_start),
    }


def reconcile_analytics(warehouse: Warehouse) -> DataFrame:
    """Compare each published aggregate's trip counts with those expected from the fact table, by trip start year.

    Counts differ if files were lost or modified, or while a failed quality gate leaves the analytics tables stale.
    """
    count_exprs = _expected_counts(warehouse)
    analytics = warehouse.published(ANALYTICS)
    expected_df = (
        dated_trips(read_model(warehouse, "fact_trips"))
        .groupBy(*calendar_columns("trip_start", "year"))
        .agg(*(count_expr.alias(table) for table, count_expr in count_exprs.items()))
        .unpivot("year", list(count_exprs), "table_name", "fact_trips")
    )

    def read_published_counts(table: str) -> DataFrame:
        counts_df = analytics.read(table).select("year", TRIP_COUNT_COLUMNS[table])
        return counts_df.toDF("year", "table_trips").withColumn(
            "table_name", F.lit(table)
        )

    return (
        reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True),
            map(read_published_counts, count_exprs),
            expected_df,
        )
        .filter(F.col("year").isNotNull())
        .groupBy("table_name", "year")
        .agg(
            total("fact_trips").alias("fact_trips"),
            total("table_trips").alias("table_trips"),
        )
        .withColumn("success", F.col("fact_trips") == F.col("table_trips"))
    )

"""Tests that route aggregation and sort tasks stay small regardless of input split size."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from spokeflow.functions import keys
from spokeflow.operators import summaries
from spokeflow.plans.catalog import QUERIES
from tests.support import make_station, make_trip


def test_routes_are_repartitioned_before_aggregation_except_skewed_keys(spark, capsys):
    fact_df = spark.range(1_500_000, numPartitions=1).selectExpr(
        "id AS rental_id",
        "DATE '2021-06-01' AS trip_start",
        "TIMESTAMP '2021-06-01 08:00:00Z' AS trip_start_ts",
        "600L AS duration",
        "if(id < 700000, id % 1000, NULL) AS start_station_id",
        "if(id < 700000, id DIV 2000, NULL) AS end_station_id",
    )
    stations_df = spark.sql("SELECT 1L station_id, 'Quay, Docks' station_name")
    routes_df = summaries.route_popularity(
        summaries.trip_measures(fact_df), stations_df, F.lit(date(2021, 1, 1))
    )
    routes_df.explain()
    pre_shuffle_plan = (
        capsys.readouterr()
        .out.partition(", 3), REPARTITION_BY_NUM")[2]
        .partition("Range")[0]
    )
    assert (
        "Filter" in pre_shuffle_plan
        and "xxhash64" in pre_shuffle_plan
        and "Aggregate" not in pre_shuffle_plan
    )
    route_counts = (
        routes_df.groupBy("trip_count", "avg_duration_minutes").count().collect()
    )
    assert sorted(map(tuple, route_counts)) == [(2, 10, 350_000), (800_000, 10, 1)]


@pytest.fixture
def many_routes_dir(inputs, monkeypatch):
    """Write one file with 600 routes in a month, targeting 150 rows per task. Two thirds tie on the sort key."""
    monkeypatch.setattr(keys, "ROWS_PER_TASK", 150)
    stations = [
        make_station(station_id, f"Quay {station_id}, Docks")
        for station_id in range(1, 21)
    ]
    start_times = [
        f"2021-06-{1 + i % 30:02} {8 if i < 400 else 5 + i % 2 * 6:02}:00"
        for i in range(600)
    ]
    return inputs(
        [
            make_trip(i, start, origin=1 + i // 30)
            for i, start in enumerate(start_times)
        ],
        stations,
    )


def assert_routes_were_sorted_in_small_tasks(spark):
    rows_per_file_df = (
        spark.table("route_popularity")
        .select(F.input_file_name().alias("file"))
        .groupBy("file")
        .count()
    )
    row_counts = [count for _, count in rows_per_file_df.collect()]
    assert sum(row_counts) == 600 and len(row_counts) == 4 and max(row_counts) <= 200


def test_tied_sort_keys_are_split_across_tasks_and_stored_in_order(
    spark, many_routes_dir
):
    stored_df = QUERIES["ordered_analytics_tables"](spark, many_routes_dir).filter(
        "table_name = 'route_popularity'"
    )
    hours = sorted(map(tuple, stored_df.select("position", "sort_3").collect()))
    assert hours == list(enumerate([5] * 100 + [8] * 400 + [11] * 100, 1))
    assert_routes_were_sorted_in_small_tasks(spark)


def test_repartitioned_routes_reconcile_with_fact_table(spark, many_routes_dir):
    report = {
        row.table_name: row
        for row in QUERIES["reconcile_analytics"](spark, many_routes_dir).collect()
    }
    assert report["route_popularity"].table_trips == 600 and all(
        row.success for row in report.values()
    )
    assert_routes_were_sorted_in_small_tasks(spark)


def test_dashboard_panels_use_repartitioned_routes(spark, many_routes_dir):
    row_counts = dict(
        QUERIES["refresh_dashboard_data"](spark, many_routes_dir).collect()
    )
    assert (
        len(row_counts) == 20
        and row_counts["route_matrix"]
        == QUERIES["route_matrix"](spark, many_routes_dir).count()
        > 0
    )
    assert_routes_were_sorted_in_small_tasks(spark)

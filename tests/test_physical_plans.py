"""Check physical plan properties that matter on a cluster but are not visible in results on small datasets."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from spokeflow.functions.dates import utc_date
from spokeflow.functions.days import Days
from spokeflow.functions.joins import BROADCAST_LIMIT_SETTING
from spokeflow.operators import staging, star, updates
from spokeflow.operators.timelines import RunningAggregate
from spokeflow.plans import (
    analytics,
    diagnostics,
    exploration,
    models,
    routes,
    stations,
    utilization,
)
from spokeflow.plans.catalog import QUERIES
from spokeflow.sources.inputs import TRIPS, read_source
from spokeflow.sources.scratch import materialize_lookup, get_shared_folder
from tests.support import NO_BROADCASTS, sample_dir


@pytest.fixture
def plan_of(spark, capsys):
    def explain(query, settings=None, run: bool = False) -> str:
        session = spark.newSession()
        for setting, value in {
            "spark.sql.maxMetadataStringLength": "2000",
            **(settings or {}),
        }.items():
            session.conf.set(setting, value)
        result = query(session, sample_dir("sf0.01"))
        if run:
            result.toArrow()
        result.explain()
        return capsys.readouterr().out

    return explain


def trip_scans(plan: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "cycle_hire_raw" in line
    ]


@pytest.mark.parametrize(
    "query",
    [
        analytics.top_stations,
        diagnostics.station_name_suggestions,
        diagnostics.trip_time_conflicts,
        routes.route_matrix,
        stations.landmark_catchment,
        stations.top_stations_by_daily_traffic,
        utilization.top_imbalanced_stations,
        QUERIES["station_demand_forecast"],
        QUERIES["validate_rule_suites"],
    ],
)
def test_plan_uses_only_equi_joins_and_no_python_udfs(plan_of, query):
    assert not re.search("CartesianProduct|NestedLoop|Python|Pandas", plan_of(query))


@pytest.mark.parametrize(
    "query",
    [
        models.dim_dates,
        analytics.top_stations,
        exploration.explore_trip_patterns,
        diagnostics.station_name_suggestions,
        diagnostics.trip_time_conflicts,
        stations.landmark_catchment,
        QUERIES["bike_relocations"],
        QUERIES["duration_kpis"],
        QUERIES["year_over_year"],
    ],
)
def test_plan_scans_trips_once(plan_of, query):
    assert len(trip_scans(plan_of(query))) == 1


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    (scan,) = trip_scans(plan_of(analytics.daily_summaries))
    assert "GreaterThanOrEqual(duration,60), LessThanOrEqual(duration,14400)" in scan
    assert scan.endswith("struct<rental_id:bigint,duration:bigint,start_date:bigint>")


@pytest.mark.parametrize(
    "query",
    [
        analytics.route_popularity,
        stations.station_traffic_in_range,
        QUERIES["trip_duration_model"],
    ],
)
def test_date_bounds_are_pushed_down(plan_of, query):
    (scan,) = trip_scans(plan_of(query))
    assert "GreaterThanOrEqual(start_date," in scan


def test_unused_end_station_columns_are_pruned(plan_of):
    (scan,) = trip_scans(plan_of(exploration.trips_by_station_hour))
    assert "start_station_name" in scan and "end_station" not in scan


def test_weekday_counts_read_only_start_date(plan_of):
    (scan,) = trip_scans(plan_of(exploration.trips_by_weekday))
    assert scan.endswith("struct<start_date:bigint>")


def test_running_aggregate_reuses_exchange_for_hot_keys(plan_of):
    def aggregate_with_all_keys_hot(session, input_dir):
        trips = read_source(session, input_dir, TRIPS).where(
            "bike_id IS NOT NULL AND start_date > 0"
        )
        running_sum = RunningAggregate(
            "bike_id", "start_date", F.col("duration"), F.sum, hot_rows=0
        )
        return running_sum.per_instant(trips)

    final_plan = plan_of(aggregate_with_all_keys_hot, run=True).partition(
        "Initial Plan"
    )[0]
    assert "ReusedExchange" in final_plan


def test_derived_table_broadcast_depends_on_row_count_not_source_size(plan_of):
    def with_weekday_totals(session, input_dir):
        trips = read_source(session, input_dir, TRIPS).withColumn(
            "weekday", F.dayofweek(utc_date("start_date"))
        )
        return trips.join(
            materialize_lookup(trips.groupBy("weekday").count()), "weekday", "left"
        )

    # Eight rows (seven weekdays plus null) with two numeric columns are estimated at 128 bytes.
    assert "BroadcastHashJoin" in plan_of(
        with_weekday_totals, {**NO_BROADCASTS, BROADCAST_LIMIT_SETTING: "128"}
    )
    assert "Broadcast" not in plan_of(
        with_weekday_totals, {**NO_BROADCASTS, BROADCAST_LIMIT_SETTING: "127"}
    )


def test_stations_are_broadcast_only_within_size_limit(plan_of):
    assert "SortMergeJoin" not in plan_of(models.fact_trips)
    assert "Broadcast" not in plan_of(
        models.fact_trips, {**NO_BROADCASTS, BROADCAST_LIMIT_SETTING: "100"}
    )


def test_duplicate_detection_scans_once_without_shuffling_station_names(plan_of):
    plan = plan_of(diagnostics.duplicate_rentals, NO_BROADCASTS)
    post_shuffle_plan = plan.rpartition("Exchange")[0]
    assert len(trip_scans(plan)) == 1 and "station_name" not in post_shuffle_plan


def test_dry_run_pushes_down_rental_id_range_of_updates(plan_of, monkeypatch):
    monkeypatch.setattr(updates, "checkpointed", lambda df: df)
    scans = trip_scans(plan_of(QUERIES["update_impact"], NO_BROADCASTS))
    assert scans and all(
        "GreaterThanOrEqual(rental_id" in scan and "LessThanOrEqual(rental_id" in scan
        for scan in scans
    )


def test_day_filter_is_pushed_down(plan_of):
    def read_selected_days(session, input_dir):
        return read_source(session, input_dir, TRIPS).where(
            Days.of({1, 2, 9, None}).have_instant("start_date")
        )

    (scan,) = trip_scans(plan_of(read_selected_days))
    assert (
        "And(GreaterThanOrEqual(start_date,86400000000),LessThanOrEqual(start_date,259199999999))"
        in scan
    )


def test_every_join_splits_skewed_partitions_when_stations_are_not_broadcast(plan_of):
    skew_join_settings = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    }

    def build_fact_from_repartitioned_trips(session, input_dir):
        stations_df = models.dim_stations(session, input_dir)
        trips = read_source(session, input_dir, TRIPS).repartition(8, "rental_id")
        return star.fact_trips(staging.stg_cycle_hire(trips, stations_df), stations_df)

    assert (
        plan_of(
            build_fact_from_repartitioned_trips,
            {**NO_BROADCASTS, **skew_join_settings},
            run=True,
        ).count("Join(skew=true)")
        == 6
    )


def test_top_n_per_group_applies_partial_limit_before_shuffle(plan_of):
    assert re.search(
        r"WindowGroupLimit .* Partial", plan_of(routes.top_routes_per_weekday)
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=context
    )
    assert get_shared_folder(configured_session) == "hdfs:///shared"

"""Tests for the batch refresh jobs: table outputs, failure isolation and recovery."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from spokeflow.jobs import audit, load, names, refresh
from spokeflow.jobs.analytics import ANALYTICS_TABLES
from spokeflow.jobs.dashboard import (
    DashboardSettings,
    query_panel,
    refresh_dashboard_data,
)
from spokeflow.jobs.models import read_model
from spokeflow.jobs.validation import read_history, read_sample_history
from spokeflow.plans.catalog import QUERIES, get_query_sql
from spokeflow.sources.editions import Edition, IncompleteTable
from spokeflow.sources.inputs import LANDMARKS, STATIONS, TRIPS, read_source
from spokeflow.sources.shards import TRANSFER_FORMATS, export_shards
from spokeflow.sources.warehouse import ANALYTICS, CORE, DASHBOARD, RAW, Warehouse
from tests.support import (
    assert_results_equal,
    collect_sorted_rows,
    run_sql,
    sample_dir,
    make_trip,
)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="module")
def refreshed(spark, tmp_path_factory):
    warehouse_dir = str(tmp_path_factory.mktemp("refreshed"))
    report = refresh.full_refresh(spark, sample_dir("sf0.001"), warehouse_dir)
    assert report == refresh.RefreshReport(
        1, failed_raw_rules=("in_set(start_station_id)",)
    )
    return Warehouse(spark, warehouse_dir)


@pytest.mark.parametrize("file_format", TRANSFER_FORMATS)
def test_transfer_format_preserves_rows(spark, warehouse, messy_dir, file_format):
    sources = {
        table: read_source(spark, messy_dir, table) for table in (TRIPS, STATIONS)
    }
    load.load_raw_tables(
        warehouse,
        {name: df.select("*", F.lit(1)) for name, df in sources.items()},
        file_format,
    )
    for table, df in sources.items():
        assert_results_equal(warehouse.load_table(RAW, table), df)


def test_shards_from_interrupted_run_are_not_loaded_or_deleted(
    spark, warehouse, handmade_dir
):
    trips_df = read_source(spark, handmade_dir, TRIPS)
    transfer_dir = Path(warehouse.root, "transfer")
    export_shards(trips_df, str(transfer_dir / "export-stopped" / TRIPS))
    load.load_raw_tables(warehouse, {TRIPS: trips_df})
    assert_results_equal(warehouse.load_table(RAW, TRIPS), trips_df)
    assert [path.name for path in transfer_dir.iterdir()] == ["export-stopped"]


def test_failed_export_raises_and_preserves_raw_tables(spark, warehouse, handmade_dir):
    trips_df, stations_df = (
        read_source(spark, handmade_dir, table) for table in (TRIPS, STATIONS)
    )
    load.load_raw_tables(warehouse, {TRIPS: trips_df})
    with pytest.raises(refresh.StepFailedError, match="load raw tables"):
        refresh.refresh_from_dataframes(
            warehouse,
            trips_df.limit(1),
            stations_df.withColumn("id", F.raise_error("lost").cast("long")),
        )
    assert_results_equal(warehouse.load_table(RAW, TRIPS), trips_df)


def test_missing_source_raises(spark, warehouse, tmp_path):
    with pytest.raises(refresh.StepFailedError, match="read sources"):
        refresh.full_refresh(spark, str(tmp_path / "nowhere"), warehouse.root)


@pytest.mark.parametrize("model", ["fact_trips", "dim_stations", "dim_dates"])
def test_stored_models(refreshed, model):
    assert_results_equal(
        read_model(refreshed, model),
        run_sql(sample_dir("sf0.001"), get_query_sql(model)),
    )


@pytest.mark.parametrize("table", ANALYTICS_TABLES)
def test_stored_analytics_tables(refreshed, table):
    sql = get_query_sql("dim_stations" if table == "station_static" else table)
    assert_results_equal(
        refreshed.load_table(ANALYTICS, table), run_sql(sample_dir("sf0.001"), sql)
    )


def test_stored_dashboard_datasets(spark, refreshed):
    input_dir = sample_dir("sf0.001")
    dataset_names = refresh_dashboard_data(
        refreshed, read_source(spark, input_dir, LANDMARKS)
    )
    assert len(dataset_names) == 20
    for name in dataset_names:
        sql = "FROM landmarks" if name == "landmarks" else get_query_sql(name)
        assert_results_equal(
            refreshed.load_table(DASHBOARD, name), run_sql(input_dir, sql)
        )


def test_dashboard_settings_are_passed_to_panel_queries(spark, refreshed):
    settings = DashboardSettings(
        route_hour=12,
        flow_hour=17,
        flow_month=202207,
        trend_years=1,
        busiest_stations=6,
        busiest_areas=2,
        markers_per_area=4,
        matrix_size=3,
        quietest_stations=7,
        flow_stations=5,
        band_year=2021,
    )
    args_by_panel = {
        "monthly_trend": (1,),
        "top_stations_by_daily_traffic": (6,),
        "top_stations_per_area": (2, 4),
        "least_used_stations": (7,),
        "route_matrix": (12, 3),
        "duration_band_distribution": (2021,),
        "top_utilized_stations": (17, 202207, 5),
    }
    for panel, args in args_by_panel.items():
        assert_results_equal(
            query_panel(refreshed, panel, settings),
            QUERIES[panel](spark, sample_dir("sf0.001"), *args),
        )


def test_panel_query_reads_only_required_tables_and_partitions(refreshed, warehouse):
    files = query_panel(
        refreshed, "top_imbalanced_stations", DashboardSettings(flow_month=202207)
    ).inputFiles()
    scanned_partitions = {
        (Path(file).parts[-4], Path(file).parts[-2]) for file in files
    }
    assert scanned_partitions == {
        ("route_popularity", "stored_period=202207"),
        ("station_static", "stored_period=0"),
    }
    with pytest.raises(ValueError, match="Unknown panel"):
        query_panel(refreshed, "weather")
    with pytest.raises(IncompleteTable):
        query_panel(warehouse, "top_areas")


def test_dashboard_results_match_direct_queries_on_trips(spark):
    input_dir = sample_dir("sf0.001")
    dashboard_rows = collect_sorted_rows(
        QUERIES["answer_dashboard_questions"](spark, input_dir),
        "panel",
        "item",
        "value",
    )
    for panel, args, *columns in [
        ("top_stations_by_daily_traffic", (25,), "station_name", "avg_daily_traffic"),
        ("top_areas", (10,), "station_area", "total_trips"),
        ("route_matrix", (17,), "start_station_name", "trip_count"),
        ("duration_band_distribution", (2023,), "duration_band", "pct"),
        (
            "top_imbalanced_stations",
            (17, 202305, 20),
            "station_label",
            "utilization_net",
        ),
        ("top_utilized_stations", (17, None, 5), "station_label", "utilization_total"),
    ]:
        expected = collect_sorted_rows(
            QUERIES[panel](spark, input_dir, *args), *columns
        )
        assert [row[1:] for row in dashboard_rows if row[0] == panel] == expected != []


def test_new_session_resolves_published_tables_by_name(spark, refreshed, tmp_path):
    reopened_warehouse = Warehouse(spark.newSession(), refreshed.root)
    sql = "SELECT count(*) FROM fact_trips UNION SELECT count(*) FROM stg_cycle_hire"
    assert collect_sorted_rows(names.run_sql(reopened_warehouse, sql)) == [
        (refreshed.load_table(RAW, TRIPS).count(),)
    ]
    assert all(map(reopened_warehouse.spark.catalog.tableExists, names.LAYER_BY_TABLE))
    names.register_tables(replace(reopened_warehouse, root=str(tmp_path)))
    assert not any(
        map(reopened_warehouse.spark.catalog.tableExists, names.LAYER_BY_TABLE)
    )


def test_analytics_files_are_replaced_only_when_validation_passes(
    spark, warehouse, inputs
):
    def get_analytics_mtimes() -> dict[Path, int]:
        return {
            path: path.stat().st_mtime_ns
            for path in Path(warehouse.root, ANALYTICS).rglob("*")
        }

    assert refresh.full_refresh(
        spark, inputs([make_trip(1, "2021-01-01")]), warehouse.root
    ).published
    mtimes_before = get_analytics_mtimes()

    failed_report = refresh.full_refresh(
        spark, inputs([make_trip(None, "2022-02-01")]), warehouse.root
    )
    assert (failed_report.published, failed_report.failed_staging_rules) == (
        False,
        ("not_null(rental_id)",),
    )
    assert get_analytics_mtimes() == mtimes_before
    assert collect_sorted_rows(spark.table("fact_trips"), "rental_id") == [(None,)]
    assert collect_sorted_rows(spark.table("monthly_summaries"), "year") == [(2021,)]

    assert refresh.full_refresh(
        spark, inputs([make_trip(3, "2023-03-01")]), warehouse.root
    ).published
    assert collect_sorted_rows(spark.table("monthly_summaries")) == [
        (2023, 3, 1, 10.0, 10.0)
    ]
    assert collect_sorted_rows(
        read_history(warehouse).groupBy("run_number").count()
    ) == [(1, 9), (2, 9), (3, 9)]
    assert collect_sorted_rows(read_sample_history(warehouse)) == [
        (2, "staging", "not_null", "rental_id", None, 1, 1, False)
    ]


def run_interrupted_refresh(
    failing_table: str, warehouse: Warehouse, input_dir: str
) -> None:
    """Run a refresh that fails after partially writing the given table."""
    original_replace = Edition.replace

    def replace_with_partial_write(self, table, df, *args, **kwargs):
        original_replace(
            self, table, df.limit(1) if table == failing_table else df, *args, **kwargs
        )
        if table == failing_table:
            raise OSError("stopped")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(refresh.StepFailedError):
        patch.setattr(Edition, "replace", replace_with_partial_write)
        refresh.full_refresh(warehouse.spark, input_dir, warehouse.root)


@pytest.mark.parametrize(
    "layer, table", [(RAW, TRIPS), (CORE, "fact_trips"), (ANALYTICS, "daily_summaries")]
)
def test_rerun_recovers_from_partial_write(spark, warehouse, inputs, layer, table):
    input_dir = inputs([make_trip(1, "2022-01-01"), make_trip(2, "2023-01-01")])
    run_interrupted_refresh(table, warehouse, input_dir)
    with pytest.raises(IncompleteTable):
        warehouse.load_table(layer, table)

    assert refresh.full_refresh(spark, input_dir, warehouse.root).published
    assert warehouse.load_table(layer, table).count() == 2
    assert not any(
        warehouse.load_table(ANALYTICS, name).isEmpty() for name in ANALYTICS_TABLES
    )


def test_layers_publish_atomically_and_resume_skips_completed_layers(
    spark, warehouse, inputs
):
    def get_published_row_counts() -> list[int]:
        analytics_tables = (
            (ANALYTICS, table)
            for table in ("daily_summaries", "hourly_counts", "route_popularity")
        )
        return [
            warehouse.load_table(*table).count()
            for table in [(RAW, TRIPS), (CORE, "fact_trips"), *analytics_tables]
        ]

    def fail_before_analytics_publish(layer: str) -> None:
        if layer == ANALYTICS:
            raise OSError("stopped")

    refresh.full_refresh(spark, inputs([make_trip(1, "2021-01-01")]), warehouse.root)
    input_dir = inputs(
        [make_trip(1, "2022-01-01"), make_trip(2, "2023-01-01"), make_trip(3, None)]
    )
    run_interrupted_refresh(TRIPS, warehouse, input_dir)
    assert get_published_row_counts() == [1, 1, 1, 1, 1]
    with pytest.raises(refresh.StepFailedError) as exc_info:
        refresh.resume(warehouse)
    assert isinstance(exc_info.value.__cause__, IncompleteTable)

    run_interrupted_refresh("fact_trips", warehouse, input_dir)
    assert get_published_row_counts() == [3, 1, 1, 1, 1]
    published_files = set(Path(warehouse.root, RAW).rglob("*"))
    with pytest.raises(refresh.StepFailedError, match="build analytics layer"):
        refresh.resume(
            replace(warehouse, before_publishing=fail_before_analytics_publish)
        )
    assert get_published_row_counts() == [3, 3, 1, 1, 1]

    published_files |= set(Path(warehouse.root, CORE).rglob("*"))
    assert refresh.resume(warehouse).published
    assert {
        path for layer in (RAW, CORE) for path in Path(warehouse.root, layer).rglob("*")
    } == published_files
    assert collect_sorted_rows(
        warehouse.load_table(ANALYTICS, "route_popularity"), "year", "trip_count"
    ) == [(2022, 1), (2023, 1)]
    assert [warehouse.delivery(layer) for layer in refresh.TABLES] == [2, 2, 2]
    with pytest.raises(refresh.StepFailedError, match="load raw tables"):
        refresh.full_refresh(spark, input_dir, warehouse.root, delivery=1)


def test_resume_enforces_validation_and_audit_reports_stale_analytics(
    spark, warehouse, inputs
):
    refresh.full_refresh(spark, inputs([make_trip(1, "2021-01-01")]), warehouse.root)
    refresh.full_refresh(
        spark,
        inputs([make_trip(2, "2022-01-01"), make_trip(None, "2022-01-01")]),
        warehouse.root,
    )
    assert refresh.resume(warehouse).failed_staging_rules == ("not_null(rental_id)",)
    reconciliation_df = audit.reconcile_analytics(warehouse)
    assert collect_sorted_rows(
        reconciliation_df.filter(
            F.col("table_name").isin("daily_summaries", "duration_band")
        )
    ) == [
        ("daily_summaries", 2021, 0, 1, False),
        ("daily_summaries", 2022, 1, 0, False),
        ("duration_band", 2021, 0, 1, False),
        ("duration_band", 2022, 2, 0, False),
    ]


def with_failure_before_publish(failing_layer: str, warehouse: Warehouse) -> Warehouse:
    def inject_failure(layer: str) -> None:
        if layer == failing_layer:
            raise OSError("stopped")

    return replace(warehouse, before_publishing=inject_failure)


def test_retry_publishes_fully_written_layers_without_rewriting(
    spark, warehouse, inputs
):
    input_dir = inputs([make_trip(1, "2022-01-01"), make_trip(2, "2023-01-01")])
    files_by_layer = {}
    for layer in (RAW, CORE):
        with pytest.raises(refresh.StepFailedError):
            refresh.refresh_from_dataframes(
                with_failure_before_publish(layer, warehouse),
                *(read_source(spark, input_dir, table) for table in (TRIPS, STATIONS))
            )
        assert warehouse.delivery(layer) == 0
        files_by_layer[layer] = set(Path(warehouse.root, layer).rglob("*.parquet"))
    assert refresh.full_refresh(spark, input_dir, warehouse.root, delivery=1).published
    assert {
        layer: set(Path(warehouse.root, layer).rglob("*.parquet"))
        for layer in files_by_layer
    } == files_by_layer
    assert [
        spark.table(name).count()
        for name in ("stg_cycle_hire", "fact_trips", "daily_summaries")
    ] == [2, 2, 2]


@pytest.mark.parametrize("change", ["other rows", "lost file", "overwritten"])
def test_retry_reloads_stale_or_corrupt_unpublished_tables(
    spark, warehouse, inputs, change
):
    def make_sources(**trip_kwargs) -> dict:
        input_dir = inputs([make_trip(1, "2022-01-01", **trip_kwargs)])
        return {
            table: read_source(spark, input_dir, table) for table in (TRIPS, STATIONS)
        }

    sources = make_sources(origin=None, destination=2)
    other_sources = make_sources(origin=2, destination=None)
    with pytest.raises(OSError):
        load.load_raw_tables(
            with_failure_before_publish(RAW, warehouse), sources, delivery=1
        )
    if change == "other rows":
        sources = other_sources
    elif change == "lost file":
        next(Path(warehouse.root, RAW, TRIPS).rglob("*.parquet")).unlink()
    else:
        warehouse.published(RAW).replace(TRIPS, other_sources[TRIPS])
    assert (warehouse.published(RAW).take_up() is not None) == (change == "other rows")
    load.load_raw_tables(warehouse, sources, delivery=1)
    assert_results_equal(warehouse.load_table(RAW, TRIPS), sources[TRIPS])

"""Incremental merges match a full rebuild, regardless of batching or where a run is interrupted."""

import itertools
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from spokeflow.functions.dates import utc_date
from spokeflow.jobs import refresh
from spokeflow.jobs.incremental import (
    QUARANTINE_TABLE,
    STORED_TRIPS,
    TripStore,
    daily_summaries,
    route_popularity,
)
from spokeflow.plans import incremental
from spokeflow.plans._sql import with_trip_source
from spokeflow.plans.refresh import ANALYTICS_SQL, CORE_SQL
from spokeflow.sources.editions import Edition, IncompleteTable
from spokeflow.sources.inputs import STATIONS, TRIPS, UPDATES, read_source
from spokeflow.sources.warehouse import ANALYTICS, CORE, RAW, Warehouse
from tests.support import (
    assert_results_equal,
    collect_sorted_rows,
    run_sql,
    make_trip,
    update,
)


def data_files(root: Path) -> set[Path]:
    return set(root.rglob("*.parquet"))


def count_table_rows(files: set[Path], table: str) -> int:
    return sum(
        pq.read_metadata(path).num_rows for path in files if path.parts[-4] == table
    )


class IncrementalWarehouseFixture:
    """A test warehouse loaded with an input directory's trips, plus their daily and route summaries."""

    def __init__(self, spark, input_dir: str, root: Path):
        self.folder = input_dir
        self.updates = read_source(spark, input_dir, UPDATES)
        route_summary = route_popularity(read_source(spark, input_dir, STATIONS))
        self.store = TripStore(
            Warehouse(spark, str(root)), [daily_summaries, route_summary]
        )
        self.store.load(read_source(spark, input_dir, TRIPS))

    def assert_up_to_date(self) -> None:
        reference_sql = {
            STORED_TRIPS: incremental.UPSERT_TRIP_UPDATES_SQL,
            "daily_summaries": incremental.INCREMENTAL_DAILY_SUMMARIES_SQL,
            "route_popularity": incremental.INCREMENTAL_ROUTE_POPULARITY_SQL,
            QUARANTINE_TABLE: "SELECT DISTINCT * FROM cycle_hire_updates WHERE rental_id IS NULL",
        }
        for table, statement in reference_sql.items():
            assert_results_equal(
                self.store.read(table), run_sql(self.folder, statement)
            )


TWO_YEARS_OF_TRIPS = [
    make_trip(n, f"{2021 + n // 24}-{n // 2 % 12 + 1:02}-{10 + n % 2 * 10}")
    for n in range(48)
]


def test_merge_is_order_independent_and_idempotent(spark, messy_dir, tmp_path):
    fixture = IncrementalWarehouseFixture(spark, messy_dir, tmp_path)
    for batch_filter in (
        "update_id >= 100",
        "update_id < 60",
        "update_id BETWEEN 40 AND 120",
    ):
        fixture.store.merge(fixture.updates.filter(batch_filter))
    fixture.assert_up_to_date()
    files = data_files(tmp_path)
    fixture.store.merge(fixture.updates)
    assert data_files(tmp_path) == files


def test_merge_writes_only_its_batch_and_compaction_rewrites_only_affected_months(
    spark, inputs, tmp_path
):
    fixture = IncrementalWarehouseFixture(
        spark,
        inputs(
            TWO_YEARS_OF_TRIPS,
            cycle_hire_updates=[update(1, make_trip(0, "2022-06-01"))],
        ),
        tmp_path,
    )
    initial_files = data_files(tmp_path)
    fixture.store.merge(fixture.updates)
    fixture.assert_up_to_date()
    files_after_merge = data_files(tmp_path)
    assert (
        count_table_rows(files_after_merge - initial_files, STORED_TRIPS),
        count_table_rows(files_after_merge - initial_files, "route_popularity"),
    ) == (1, 3)

    refresh.compact(fixture.store.warehouse)
    assert {
        path.parts[-2][-6:] for path in data_files(tmp_path) - files_after_merge
    } == {"202101", "202206"}
    assert not any("changes" in path for path in fixture.store.read().inputFiles())
    fixture.assert_up_to_date()


@pytest.mark.parametrize(
    "trips, changes",
    [
        pytest.param(
            TWO_YEARS_OF_TRIPS,
            [make_trip(99, "2023-03-15", duration=5)],
            id="window moves forward",
        ),
        pytest.param(
            TWO_YEARS_OF_TRIPS,
            [make_trip(99, "2030-01-01")],
            id="window leaves all old days",
        ),
        pytest.param(
            TWO_YEARS_OF_TRIPS,
            [make_trip(n, "2021-01-05") for n in range(43, 48)],
            id="window moves back",
        ),
        pytest.param(
            [*TWO_YEARS_OF_TRIPS, make_trip(99, "2030-01-01", 5)],
            [make_trip(99, None)],
            id="empty window moves back",
        ),
        pytest.param(
            [make_trip(1, "2022-01-01")],
            [make_trip(1, None)],
            id="last date disappears",
        ),
        pytest.param([], [make_trip(1, "2022-01-01")], id="first trip arrives"),
    ],
)
def test_incremental_summaries_match_full_rebuild(
    spark, inputs, tmp_path, trips, changes
):
    fixture = IncrementalWarehouseFixture(
        spark,
        inputs(
            trips,
            cycle_hire_updates=list(itertools.starmap(update, enumerate(changes))),
        ),
        tmp_path,
    )
    fixture.store.merge(fixture.updates)
    fixture.assert_up_to_date()


def test_merge_is_atomic_when_interrupted_after_any_write(spark, inputs, tmp_path):
    trips = [
        make_trip(1, "2021-05-01"),
        make_trip(2, "2022-01-01"),
        make_trip(3, "2022-02-01"),
        make_trip(4, "2022-02-02"),
    ]
    changes = [
        update(1, make_trip(2, "2022-06-01")),
        update(2, make_trip(3, "2022-02-03")),
        update(3, make_trip(None, None)),
    ]
    fixture = IncrementalWarehouseFixture(
        spark, inputs(trips, cycle_hire_updates=changes), tmp_path
    )
    write_methods = {
        QUARANTINE_TABLE: "upsert",
        STORED_TRIPS: "upsert",
        "daily_summaries": "replace",
        "route_popularity": "replace",
    }
    rows_before = {
        table: collect_sorted_rows(fixture.store.read(table))
        for table in write_methods
        if table != QUARANTINE_TABLE
    }

    def make_failing_write(write, failing_table):
        def write_then_fail(self, table, *args, **kwargs):
            write(self, table, *args, **kwargs)
            if table == failing_table:
                raise OSError("stopped")

        return write_then_fail

    for table, method in write_methods.items():
        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            OSError, match="stopped"
        ):
            patch.setattr(
                Edition, method, make_failing_write(getattr(Edition, method), table)
            )
            fixture.store.merge(fixture.updates)
        assert {
            name: collect_sorted_rows(fixture.store.read(name)) for name in rows_before
        } == rows_before
    fixture.store.merge(fixture.updates)
    fixture.assert_up_to_date()


def test_reads_ignore_stale_partitions_and_truncated_manifest(spark, tmp_path):
    def upsert_and_read(*rows):
        edition = Edition(spark, str(tmp_path))
        edition.upsert(
            "table",
            spark.createDataFrame(rows, "key long, month int"),
            ["key"],
            "month",
        )
        edition.compact()
        edition.publish()
        return collect_sorted_rows(Edition(spark, str(tmp_path)).read("table"))

    assert upsert_and_read((1, 1), (2, 2), (3, None)) == [(1, 1), (2, 2), (3, None)]
    assert upsert_and_read((4, 1)) == [(1, 1), (2, 2), (3, None), (4, 1)]
    assert upsert_and_read((1, 2), (4, None)) == [(1, 2), (2, 2), (3, None), (4, None)]
    manifest = tmp_path / "_green.json"
    manifest.write_text(manifest.read_text()[:-1])
    assert collect_sorted_rows(Edition(spark, str(tmp_path)).read("table")) == [
        (1, 1),
        (2, 2),
        (3, None),
        (4, 1),
    ]


def test_next_successful_run_publishes_updates_blocked_by_quality_gate_or_failure(
    spark, inputs, tmp_path
):
    invalid_updates = [
        update(1, make_trip(5, "2022-01-01", origin=None)),
        update(2, make_trip(6, "2021-07-31 23:55", origin=None)),
    ]
    corrections = [
        update(3, make_trip(5, "2022-01-02")),
        update(4, make_trip(6, None)),
        update(5, make_trip(99, "2023-02-01")),
    ]
    trips = [
        *TWO_YEARS_OF_TRIPS,
        make_trip(50, "2021-12-31"),
        make_trip(51, "2021-04-30"),
        make_trip(52, "2021-05-01"),
        make_trip(53, "2022-01-01"),
    ]
    input_dir = inputs(
        trips,
        cycle_hire_updates=[
            *invalid_updates,
            *corrections,
            update(0, make_trip(52, "2021-05-01", 900)),
        ],
    )
    warehouse = Warehouse(spark, str(tmp_path))
    updates = read_source(spark, input_dir, UPDATES)

    def fail_before_core_publish(layer: str) -> None:
        if layer == CORE:
            raise OSError("stopped")

    refresh.full_refresh(spark, input_dir, warehouse.root)
    initial_files = data_files(tmp_path)
    assert not refresh.incremental_refresh(
        warehouse, updates.filter("update_id <= 2")
    ).published
    assert data_files(tmp_path / ANALYTICS) <= initial_files
    assert [
        count_table_rows(data_files(tmp_path) - initial_files, table)
        for table in (TRIPS, "fact_trips")
    ] == [3, 3]

    with pytest.raises(refresh.StepFailedError):
        refresh.incremental_refresh(
            replace(warehouse, before_publishing=fail_before_core_publish), updates
        )
    refresh.compact(warehouse)
    assert refresh.resume(warehouse).published
    for layer, statements in ((CORE, CORE_SQL), (ANALYTICS, ANALYTICS_SQL)):
        for table, statement in statements.items():
            expected = run_sql(
                input_dir,
                with_trip_source(incremental.UPSERT_TRIP_UPDATES_SQL, statement),
            )
            assert_results_equal(warehouse.load_table(layer, table), expected)

    files = [data_files(tmp_path / layer) for layer in (RAW, CORE, ANALYTICS)]
    assert refresh.incremental_refresh(warehouse, updates).published
    assert [data_files(tmp_path / layer) for layer in (RAW, CORE, ANALYTICS)] == files


def test_dry_run_predicts_monthly_row_count_changes(spark, messy_dir):
    def count_rows_by_month(trips) -> Counter:
        return Counter(
            collect_sorted_rows(
                trips.select(
                    F.year(utc_date("start_date")), F.month(utc_date("start_date"))
                )
            )
        )

    predicted_counts = count_rows_by_month(read_source(spark, messy_dir, TRIPS))
    for year, month, delta in collect_sorted_rows(
        incremental.update_impact(spark, messy_dir), "year", "month", "row_change"
    ):
        predicted_counts[year, month] += delta
    assert predicted_counts == count_rows_by_month(
        incremental.upsert_trip_updates(spark, messy_dir)
    )


def test_merge_requires_completed_initial_load(spark, handmade_dir, tmp_path):
    with pytest.raises(IncompleteTable):
        TripStore(Warehouse(spark, str(tmp_path))).merge(
            read_source(spark, handmade_dir, UPDATES)
        )

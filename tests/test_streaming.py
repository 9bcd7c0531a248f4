"""Tests that streaming results are independent of micro-batch boundaries, arrival order and restarts."""

import os
import time
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from spokeflow.jobs.incremental import QUARANTINE_TABLE
from spokeflow.plans.catalog import get_query_sql
from spokeflow.sources.editions import Edition
from spokeflow.sources.inputs import STATIONS, TRIPS, UPDATES
from spokeflow.sources.warehouse import LIVE, Warehouse
from spokeflow.streaming import live
from tests import datasets
from tests.support import (
    add_file,
    assert_results_equal,
    collect_sorted_rows,
    run_sql,
    make_trip,
)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def remove_last_checkpoint_commit(warehouse: Warehouse) -> None:
    """Delete each checkpoint's latest commit to simulate a crash between writing and committing a batch."""
    for commits_dir in Path(warehouse.root).glob("checkpoints/*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink()


@pytest.mark.parametrize("table", live.JOBS)
def test_late_files_restarts_and_replays(inputs, warehouse, monkeypatch, table):
    monkeypatch.setattr(live, "BATCHES_PER_COMPACTION", 3)
    tables = datasets.generate_messy_tables(seed=2, size=600)
    input_dir = inputs(stations=tables[STATIONS])
    for batch_index in range(3):
        for feed in (TRIPS, UPDATES):
            add_file(input_dir, feed, tables[feed][batch_index::3])
        job = live.JOBS[table](warehouse, input_dir)
        assert_results_equal(
            job.wait(), run_sql(input_dir, get_query_sql(f"stream_{table}"))
        )
        if batch_index == 1:
            remove_last_checkpoint_commit(warehouse)
    if table == "latest_rentals":
        null_key_updates = run_sql(
            input_dir,
            "SELECT DISTINCT * FROM cycle_hire_updates WHERE rental_id IS NULL",
        )
        assert null_key_updates.num_rows
        assert_results_equal(
            warehouse.load_table(f"{LIVE}/{table}", QUARANTINE_TABLE), null_key_updates
        )
        assert job.query.lastProgress["stateOperators"] == []


def test_small_monthly_partition_is_written_as_one_file(inputs, warehouse):
    input_dir = inputs([make_trip(day, f"2022-01-{day}") for day in range(10, 30)])
    assert len(live.hourly_counts(warehouse, input_dir).wait().inputFiles()) == 1
    add_file(
        input_dir, TRIPS, [make_trip(day, f"2022-02-{day}") for day in range(10, 28)]
    )
    assert len(live.hourly_counts(warehouse, input_dir).wait().inputFiles()) == 2


def test_file_with_old_modification_time_is_not_skipped(inputs, warehouse):
    input_dir = inputs([make_trip(1, "2022-01-01")])
    live.fact_trips(warehouse, input_dir).wait()
    os.utime(add_file(input_dir, TRIPS, [make_trip(2, "2021-01-01")]), (1e9, 1e9))
    assert collect_sorted_rows(
        live.fact_trips(warehouse, input_dir).wait(), "rental_id"
    ) == [(1,), (2,)]


def test_failed_write_raises_and_recovers_on_restart(inputs, warehouse, monkeypatch):
    input_dir = inputs([make_trip(1, "2022-01-01 08:00")])

    def fail_publish(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Edition, "publish", fail_publish)
        live.hourly_counts(warehouse, input_dir).wait()
    add_file(input_dir, TRIPS, [make_trip(2, "2022-01-01 08:30")])
    assert collect_sorted_rows(
        live.hourly_counts(warehouse, input_dir).wait(), "trip_hour", "trip_count"
    ) == [(8, 2)]


def test_job_with_trigger_interval_keeps_processing_new_files(inputs, warehouse):
    input_dir = inputs([make_trip(1, "2022-03-01", destination=2)])
    job = live.bike_positions(warehouse, input_dir, interval="1 second")

    def wait_until_bike_is_at(station_id: int) -> None:
        deadline = time.monotonic() + 120
        while True:
            job.query.processAllAvailable()
            if collect_sorted_rows(job.read(), "bike_id", "station_id") == [
                (1, station_id)
            ]:
                return
            assert time.monotonic() < deadline

    try:
        wait_until_bike_is_at(2)
        add_file(
            input_dir,
            TRIPS,
            [
                make_trip(2, "2022-05-01", destination=3),
                make_trip(3, "2022-01-01", destination=4),
            ],
        )
        wait_until_bike_is_at(3)
    finally:
        job.stop()


def test_fact_stream_disables_pre_write_sort_until_it_stops(
    plain_session, sorts_before_writing, inputs, tmp_path
):
    input_dir = inputs(
        [make_trip(1, "2022-01-01"), make_trip(2, None), make_trip(3, "2021-01-01")]
    )
    job = live.fact_trips(Warehouse(plain_session, str(tmp_path)), input_dir)
    sorted_while_running = sorts_before_writing()
    assert collect_sorted_rows(job.wait(), "rental_id") == [(1,), (2,), (3,)]
    assert not sorted_while_running and sorts_before_writing()

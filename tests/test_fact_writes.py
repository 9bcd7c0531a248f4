"""The fact table is written to year partitions without a sort, even in a session without the recommended settings."""

import pytest
from pyspark.sql import functions as F

from spokeflow.plans.catalog import QUERIES
from spokeflow.sources.editions import Edition
from tests.support import assert_results_equal, make_trip

MAX_FILE_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
WRITE_QUERIES = [
    "answer_dashboard_questions",
    "build_analytics_layer",
    "build_star_schema",
    "model_constraints",
    "ordered_analytics_tables",
    "reconcile_analytics",
    "refresh_dashboard_data",
]


@pytest.mark.parametrize("name", WRITE_QUERIES)
def test_fact_write_does_not_sort(
    plain_session, sorts_before_writing, inputs, monkeypatch, name
):
    def fail_on_fact_write(edition, table, *args, **kwargs):
        if table == "fact_trips":
            raise OSError("sorted" if sorts_before_writing() else "streamed")

    monkeypatch.setattr(Edition, "replace", fail_on_fact_write)
    with pytest.raises(OSError, match="streamed"):
        QUERIES[name](plain_session, inputs([make_trip(1, "2021-01-01")]))
    assert plain_session.conf.get(MAX_FILE_WRITERS_SETTING, None) is None


@pytest.mark.parametrize("own_limit", [None, "2"])
def test_no_trips_are_lost_when_year_partitions_exceed_writer_limit(
    plain_session, inputs, own_limit
):
    if own_limit:
        plain_session.conf.set(MAX_FILE_WRITERS_SETTING, own_limit)
    QUERIES["build_star_schema"](
        plain_session,
        inputs([make_trip(i, f"{2000 + i % 15}-01-01") for i in range(45)]),
    )
    assert sorted(
        row.rental_id for row in plain_session.table("fact_trips").collect()
    ) == list(range(45))
    assert plain_session.conf.get(MAX_FILE_WRITERS_SETTING, None) == own_limit


@pytest.fixture
def stray_years_dir(inputs):
    """Write one file with 100 trips in 2021, 20 in distinct outlier years (simulated clock errors) and one undated."""
    starts = (
        ["2021-06-01"] * 100 + [f"{year}-01-01" for year in range(1980, 2000)] + [None]
    )
    return inputs(
        [make_trip(rental_id, start) for rental_id, start in enumerate(starts)]
    )


@pytest.mark.parametrize(
    "name",
    [
        "build_analytics_layer",
        "build_star_schema",
        "model_constraints",
        "ordered_analytics_tables",
        "reconcile_analytics",
        "refresh_dashboard_data",
    ],
)
def test_outlier_years_do_not_trigger_sort_fallback(
    plain_session, stray_years_dir, monkeypatch, name
):
    task_stats = []

    def fail_on_fact_write(edition, table, df, period=None):
        if table == "fact_trips":
            years_df = df.select(
                F.spark_partition_id().alias("task"), F.expr(period).alias("year")
            )
            grouped_by_task = years_df.groupBy("task", "year").count().groupBy("task")
            task_stats.extend(
                grouped_by_task.agg(
                    F.count("*").alias("years"), F.sum("count").alias("trips")
                ).collect()
            )
            raise OSError("stopped")

    monkeypatch.setattr(Edition, "replace", fail_on_fact_write)
    with pytest.raises(OSError, match="stopped"):
        QUERIES[name](plain_session, stray_years_dir)
    assert max(task.years for task in task_stats) < 12
    assert max(task.trips for task in task_stats) == 110
    assert sum(task.trips for task in task_stats) == 121


@pytest.mark.parametrize("limit", ["0", "12"])
def test_fact_write_preserves_trips_in_outlier_years(
    plain_session, stray_years_dir, limit
):
    plain_session.conf.set(MAX_FILE_WRITERS_SETTING, limit)
    QUERIES["build_star_schema"](plain_session, stray_years_dir)
    assert_results_equal(
        plain_session.table("fact_trips"),
        QUERIES["fact_trips"](plain_session, stray_years_dir),
    )

"""Check that every query with reference SQL returns the same columns and rows as that SQL does in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from spokeflow.plans.catalog import QUERIES, get_query_sql
from spokeflow.sources.inputs import LANDMARKS, RULES, STATIONS
from tests import datasets
from tests.support import (
    NO_BROADCASTS,
    assert_results_equal,
    run_sql,
    sample_dir,
    write_inputs,
)

# The messy dataset also runs in a time zone far from UTC, with broadcast joins disabled to simulate a large stations table.
NON_DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "Pacific/Chatham",
    **NO_BROADCASTS,
}


@pytest.fixture(scope="module")
def results(request, spark, messy_dir, tmp_path_factory):
    """Yield futures of the Spark and DuckDB results per selected case, run concurrently as one small query uses few cores."""
    reference_tables = {
        table: rows
        for table, rows in datasets.generate_messy_tables().items()
        if table in (STATIONS, LANDMARKS, RULES)
    }
    no_trips_dir = write_inputs(tmp_path_factory.mktemp("no_trips"), reference_tables)
    data_dirs = {
        "sample": sample_dir("sf0.01"),
        "messy": messy_dir,
        "no_trips": no_trips_dir,
    }

    def run_case(tables: str, name: str):
        session = spark.newSession()
        for setting, value in NON_DEFAULT_SETTINGS.items() if tables == "messy" else ():
            session.conf.set(setting, value)
        return QUERIES[name](session, data_dirs[tables]).toArrow(), run_sql(
            data_dirs[tables], get_query_sql(name)
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["tables"], case["name"]): pool.submit(run_case, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "messy", "no_trips"])
@pytest.mark.parametrize("name", [name for name in QUERIES if get_query_sql(name)])
def test_query_matches_reference_sql(results, tables, name):
    assert_results_equal(*results[tables, name].result())

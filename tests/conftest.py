import pytest

from spokeflow.session import create_session
from tests import datasets
from tests.support import write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "6g",
        # Test inputs are tiny, so favor fast JIT compilation over full optimization.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
    }
    session = create_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def handmade_dir(tmp_path_factory):
    return write_inputs(
        tmp_path_factory.mktemp("handmade"), datasets.HANDCRAFTED_TABLES
    )


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    return write_inputs(
        tmp_path_factory.mktemp("messy"), datasets.generate_messy_tables()
    )


@pytest.fixture
def inputs(tmp_path_factory):
    """Return a factory that writes trips, stations and any other tables to a new folder and returns its path."""

    def write_tables(trips=(), stations=datasets.STATION_LIST, **tables):
        rows_by_table = {
            "cycle_hire_raw": trips,
            "cycle_stations_raw": stations,
            **tables,
        }
        return write_inputs(tmp_path_factory.mktemp("inputs"), rows_by_table)

    return write_tables


@pytest.fixture
def plain_session(spark):
    """Return a session with concurrent output writers disabled, which is Spark's default."""
    session = spark.newSession()
    session.conf.unset("spark.sql.maxConcurrentOutputFileWriters")
    return session


@pytest.fixture
def sorts_before_writing(plain_session):
    """Yield a function that checks whether `plain_session` currently plans a sort before a partitioned write."""
    plain_session.sql(
        "CREATE TABLE by_year (id long, year long) USING parquet PARTITIONED BY (year)"
    )
    yield lambda: "Sort [" in plain_session.sql(
        "EXPLAIN INSERT INTO by_year SELECT id, id % 3 FROM range(9)"
    ).head()[0]
    plain_session.sql("DROP TABLE by_year")

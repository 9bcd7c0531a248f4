"""Helpers to build small inputs and to compare results."""

import math
import os
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from spokeflow.functions.joins import BROADCAST_LIMIT_SETTING
from spokeflow.sources.inputs import SCHEMAS

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
NO_BROADCASTS = {
    BROADCAST_LIMIT_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def sample_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor, such as 'sf0.01'."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def to_epoch_micros(timestamp: str) -> int:
    """Convert an ISO timestamp, interpreted as UTC, to epoch microseconds."""
    return (datetime.fromisoformat(timestamp).replace(tzinfo=UTC) - EPOCH) // timedelta(
        microseconds=1
    )


def make_trip(
    rental_id, start, duration=600, origin=1, destination=2, **overrides
) -> dict:
    """Build a raw trip for bike 1 that ends `duration` seconds after `start`, then apply `overrides`."""
    start = to_epoch_micros(start) if isinstance(start, str) else start
    end = None if start is None or duration is None else start + duration * 1_000_000
    base_fields = {
        "rental_id": rental_id,
        "duration": duration,
        "bike_id": 1,
        "start_date": start,
        "end_date": end,
    }
    return {
        **base_fields,
        "start_station_id": origin,
        "end_station_id": destination,
        **overrides,
    }


def update(update_id: int, rental: dict, exported_at: str = "2023-06-01") -> dict:
    """Build a row for the update feed."""
    return {
        "update_id": update_id,
        "exported_at": to_epoch_micros(exported_at),
        **rental,
    }


def make_station(
    station_id: int,
    name: str | None,
    docks: int | None = 10,
    latitude=None,
    longitude=None,
) -> dict:
    """Build a row for the stations table."""
    return {
        "id": station_id,
        "name": name,
        "docks_count": docks,
        "latitude": latitude,
        "longitude": longitude,
    }


def add_file(data_dir: Path | str, table: str, rows: Iterable[Mapping]) -> Path:
    """Append a Parquet file to an input table. Missing columns are filled with nulls."""
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table]))
    file_name = f"part-{len(list(table_dir.iterdir()))}.parquet"
    # Write to a hidden file and rename it so that a running stream never reads a partial file.
    pq.write_table(arrow_table, table_dir / f".{file_name}")
    return (table_dir / f".{file_name}").rename(table_dir / file_name)


def write_inputs(data_dir: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    """Write all input tables and return their directory. Tables not provided are written empty."""
    for table in SCHEMAS:
        add_file(data_dir, table, tables.get(table, []))
    return str(data_dir)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement against the input tables in DuckDB and return the result."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return connection.sql(statement).to_arrow_table()


def _as_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect `columns` (default: all) as sorted tuples, nulls first, with timestamps as epoch microseconds."""
    table = _as_arrow(result)
    values = [
        (
            column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        ).to_pylist()
        for column in (table.select(list(columns)) if columns else table).columns
    ]
    return sorted(zip(*values), key=lambda row: [_sort_key(value) for value in row])


def _sort_key(value) -> tuple:
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, float(f"{value:.7g}"))
    return (0, 0) if value is None else (1, value)


def _normalize_for_comparison(table: pa.Table) -> pa.Table:
    """Cast timestamps to integers and sort rows by non-float columns first, then by float columns."""
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    sort_columns = sorted(
        table.column_names, key=lambda name: pa.types.is_floating(table[name].type)
    )
    return pa.table(columns, table.column_names).sort_by(
        [(name, "ascending") for name in sort_columns]
    )


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both results have the same columns, types and rows, ignoring row order."""
    actual = _as_arrow(actual)
    expected = _as_arrow(expected)

    def get_schema(table: pa.Table) -> list[tuple[str, str]]:
        return [
            (field.name, str(field.type).partition("[")[0]) for field in table.schema
        ]

    assert get_schema(actual) == get_schema(
        expected
    ), f"{get_schema(actual)} instead of {get_schema(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    actual = _normalize_for_comparison(actual)
    expected = _normalize_for_comparison(expected)
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if pa.types.is_floating(actual_col.type):
            matches = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-11,
                atol=1e-11,
                equal_nan=True,
            )
        else:
            matches = pc.equal(actual_col, expected_col).fill_null(True).to_numpy()
        first_mismatch = np.flatnonzero(
            ~matches
            | (actual_col.is_null().to_numpy() != expected_col.is_null().to_numpy())
        )[:1]
        assert not len(
            first_mismatch
        ), f"{name}: {actual.take(first_mismatch).to_pylist()} instead of {expected.take(first_mismatch).to_pylist()}"

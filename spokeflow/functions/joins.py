"""Helpers for joining a large DataFrame with potentially skewed keys to a lookup table with few rows per key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

BROADCAST_LIMIT_SETTING = "spark.spokeflow.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 16 * 1024 * 1024
BYTES_PER_NUMBER = 8


def estimate_size_bytes(table: DataFrame) -> int:
    """Return the optimizer's size estimate for a table. It is based on file sizes and does not trigger a job."""
    return int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _fits_broadcast(table: DataFrame, row_count: int | None) -> bool:
    size_bytes = (
        estimate_size_bytes(table)
        if row_count is None
        else row_count * len(table.columns) * BYTES_PER_NUMBER
    )
    return size_bytes <= int(
        table.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
        )
    )


def prepare_lookup(table: DataFrame, row_count: int | None = None) -> DataFrame:
    """Prepare `table` as the right side of one or more joins, broadcasting it only if it fits the session's limit.

    The size of a file-backed lookup table is estimated from its files. That is not meaningful for a table of numbers
    or dates derived from the trips, whose size is estimated from `row_count` instead.

    Above the limit, both sides are shuffled and adaptive query execution splits the left side's skewed partitions.
    This only works if `table` is not already partitioned by the join key, as it would be right after an aggregation.
    """
    return (
        F.broadcast(table)
        if _fits_broadcast(table, row_count)
        else table.hint("rebalance")
    )


def look_up(
    rows: DataFrame, table: DataFrame, on: Column | str | list[str], how: str = "left"
) -> DataFrame:
    """Join `rows` to a file-backed lookup table, using the join strategy chosen by `prepare_lookup`."""
    return rows.join(prepare_lookup(table), on, how)


def filter_to_key_range(rows: DataFrame, keys_df: DataFrame, key_col: str) -> DataFrame:
    """Filter `rows` to the min/max range of `key_col` in `keys_df`. The range is computed eagerly.

    Ids mostly increase over time, so the bounds let a scan skip most of a table. Only integer columns are filtered.
    """
    if not isinstance(keys_df.schema[key_col].dataType, IntegralType):
        return rows
    return rows.filter(
        F.col(key_col).between(*keys_df.agg(F.min(key_col), F.max(key_col)).first())
    )


def semi_join_on_id(rows: DataFrame, keys_df: DataFrame, key_col: str) -> DataFrame:
    """Return the `rows` whose id is in `keys_df`, a materialized table. Its ids are broadcast only if they fit."""
    return filter_to_key_range(rows, keys_df, key_col).join(
        prepare_lookup(keys_df.select(key_col), keys_df.count()), key_col, "semi"
    )

"""Aggregation on high-cardinality keys, with task size bounded regardless of table size."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 500_000
SAMPLED_ROWS_PER_TASK = 100


def estimate_num_partitions(*tables: DataFrame) -> int:
    """Return the number of partitions needed for the combined rows of `tables`. Triggers a count of each table."""
    return math.ceil(sum(table.count() for table in tables) / ROWS_PER_TASK)


def aggregate_partitioned(
    rows: DataFrame,
    key: Sequence[str],
    aggregate: Callable[[DataFrame], DataFrame],
    tasks: int | None = None,
) -> DataFrame:
    """Apply `aggregate`, which groups `rows` by the `key` columns. Triggers a count if `tasks` is not given.

    A plain groupBy holds every key of an input split in memory for partial aggregation, even though few keys repeat.
    Instead, rows are first repartitioned by key into `tasks` partitions. Hot keys that would fill a partition on their
    own are still pre-aggregated before the shuffle. They are detected by sampling, which never affects the result.
    """
    tasks = estimate_num_partitions(rows) if tasks is None else tasks
    if tasks <= 1:
        return aggregate(rows)
    sample_counts_df = (
        rows.select(*key)
        .sample(SAMPLED_ROWS_PER_TASK / ROWS_PER_TASK, seed=0)
        .groupBy(F.xxhash64(*key))
        .count()
    )
    hot_key_hashes = [
        key_hash
        for key_hash, _ in sample_counts_df.filter(
            F.col("count") >= SAMPLED_ROWS_PER_TASK
        ).collect()
    ]
    is_hot_key = F.xxhash64(*key).isin(hot_key_hashes)
    return aggregate(rows.filter(~is_hot_key).repartition(tasks, *key)).union(
        aggregate(rows.filter(is_hot_key))
    )


def count_rows_per_key(rows: DataFrame, key: str) -> DataFrame:
    """Return the exact row `count` for each value of `key`, including null. Triggers a count to size the shuffle."""
    return aggregate_partitioned(
        rows.select(key), [key], lambda df: df.groupBy(key).count()
    )

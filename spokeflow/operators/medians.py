"""An exact median for groups too large for one task. Spark's `median` holds all of a group's values in memory."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokeflow.functions.numbers import int_div
from spokeflow.sources.scratch import materialize_lookup

BUCKETS_PER_DOUBLING = 256


def _select_row_at_position(
    counts: DataFrame, group_cols: list[str], order_col: str
) -> DataFrame:
    """Select the row per group whose cumulative count range covers `position`, and make `position` relative to it."""
    running_window = (
        Window.partitionBy(*group_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset = F.col("position") - F.sum("count").over(running_window) + F.col("count")
    return counts.withColumn("position", offset).filter(
        F.col("position").between(0, F.col("count") - 1)
    )


def exact_median(counts: DataFrame, key: str, value_col: str) -> DataFrame:
    """Compute the `median` of the non-negative `value_col` per `key`, averaging the middle two for even counts.

    `counts` holds each key's distinct values with their `count`, and is read twice. The first pass builds a histogram
    of narrow logarithmic buckets to find those containing the middle values. The second sorts only those buckets.
    """
    bucketed = counts.withColumn(
        "bucket", F.floor(F.log2(F.col(value_col) + 1.0) * BUCKETS_PER_DOUBLING)
    )
    size = F.col("size")
    histogram = (
        bucketed.groupBy(key, "bucket")
        .agg(F.sum("count").alias("count"))
        .withColumn("size", F.sum("count").over(Window.partitionBy(key)))
        .select(
            "*",
            F.posexplode(F.array(int_div(size - 1, 2), int_div(size, 2))).alias(
                "middle", "position"
            ),
        )
    )
    median_buckets = _select_row_at_position(
        histogram, [key, "middle"], "bucket"
    ).select(key, "bucket", "middle", "position")
    candidates = bucketed.join(materialize_lookup(median_buckets), [key, "bucket"])
    return (
        _select_row_at_position(candidates, [key, "middle"], value_col)
        .groupBy(key)
        .agg(F.avg(value_col).alias("median"))
    )

"""Top-k reports. Each task keeps only its local top rows before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, n: int, *order_cols: Column | str) -> DataFrame:
    """Return the first `n` rows by `order_cols`, with a leading 1-based `rank`. The ordering must break all ties."""
    rank = F.row_number().over(Window.orderBy(*order_cols))
    return df.orderBy(*order_cols).limit(n).select(rank.cast("long").alias("rank"), "*")


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], n: int, *order_cols: Column | str
) -> DataFrame:
    """Return the first `n` rows of each group by `order_cols`, with a 1-based `rank`."""
    ranked = df.withColumn(
        "rank",
        F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols)),
    )
    return ranked.filter(F.col("rank") <= n).withColumn(
        "rank", F.col("rank").cast("long")
    )

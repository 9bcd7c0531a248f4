"""Helpers for writing tables with few partitions without sorting their rows."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.session import RECOMMENDED_SETTINGS
from spokeflow.sources.editions import NO_PERIOD, PERIOD_COLUMN

OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


@contextmanager
def periods_side_by_side(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent output writers, one per period, unless the session already sets a limit.

    By default, a task first sorts all its rows by period, holding them in memory at many times their size on disk.
    A task with more periods than the writer limit still sorts its remaining rows, spilling to disk if necessary.
    """
    if spark.conf.get(OPEN_FILES_SETTING, None) is not None:
        yield
        return
    spark.conf.set(OPEN_FILES_SETTING, RECOMMENDED_SETTINGS[OPEN_FILES_SETTING])
    try:
        yield
    finally:
        spark.conf.unset(OPEN_FILES_SETTING)


def repartition_for_writer_limit(df: DataFrame, period: Column) -> DataFrame:
    """Repartition `df` so that no task has to sort an input split when writing by the integer `period`.

    Eagerly counts the rows per period. The largest periods that fit within the concurrent writer limit are not
    shuffled. The rest are rebalanced to Spark's advisory partition size, which bounds how much any task has to sort.
    """
    # A task falls back to sorting as soon as it reaches the writer limit.
    limit = max(int(df.sparkSession.conf.get(OPEN_FILES_SETTING)), 1)
    period_df = df.withColumn(PERIOD_COLUMN, F.coalesce(period, F.lit(NO_PERIOD)))
    top_periods = [
        p
        for p, _ in period_df.groupBy(PERIOD_COLUMN)
        .count()
        .orderBy(F.desc("count"), PERIOD_COLUMN)
        .take(limit)
    ]
    if len(top_periods) < limit:
        return df
    skip_shuffle = F.col(PERIOD_COLUMN).isin(top_periods[:-1])
    return (
        period_df.filter(skip_shuffle)
        .union(period_df.filter(~skip_shuffle).hint("rebalance", PERIOD_COLUMN))
        .drop(PERIOD_COLUMN)
    )

"""Skew-resistant running aggregates over time.

A window partitioned only by key would send the entire history of a hot bike or station to one task. Instead, those
rows are pre-aggregated per timestamp and sorted only within short time slices. The carry-over between slices is
computed on a table with one row per slice. The results are exact.

Timestamps are epoch microseconds. Timestamps and keys must not be null.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokeflow.functions.dates import (
    MICROS_PER_DAY,
    epoch_hour_to_date,
    timestamp_in_hour,
)
from spokeflow.functions.numbers import int_div

# Above this many hot keys, slice every key instead of filtering with an IN list.
MAX_LISTED_HOT_KEYS = 200


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate of `value` per `key`, ordered by the `instant` timestamp column.

    `combine` must be able to merge its own partial results, like `F.max` and `F.sum`. Rows are first counted per key.
    Keys with at most `hot_rows` rows use a single window, which saves a shuffle; only hot keys are sliced by time.
    """

    key: str
    instant: str
    value: Column
    combine: Callable[[Column | str], Column]
    hot_rows: int = 10_000
    slice_micros: int = MICROS_PER_DAY

    def per_instant(self, df: DataFrame) -> DataFrame:
        """Return one row per key and timestamp, aggregating its values as `now` and all earlier ones as `before`."""

        def aggregate_unsliced(cold_df: DataFrame) -> DataFrame:
            instants = cold_df.select(
                self.key, self.instant, self.value.alias("now")
            ).repartition(self.key)
            instants = instants.groupBy(self.key, self.instant).agg(
                self.combine("now").alias("now")
            )
            return instants.withColumn(
                "before", self._over_earlier_rows(self.instant, self.key)
            )

        return self._by_size(df, aggregate_unsliced, self._sliced)

    def per_row(self, df: DataFrame) -> DataFrame:
        """Add a `before` column that aggregates the key's values at strictly earlier timestamps.

        Exact duplicate rows may be deduplicated.
        """

        def aggregate_unsliced(cold_df: DataFrame) -> DataFrame:
            window = (
                Window.partitionBy(self.key)
                .orderBy(self.instant)
                .rangeBetween(Window.unboundedPreceding, -1)
            )
            return cold_df.withColumn("before", self.combine(self.value).over(window))

        def aggregate_sliced(hot_df: DataFrame) -> DataFrame:
            return hot_df.distinct().join(
                self._sliced(hot_df).drop("now"), [self.instant, self.key], "left"
            )

        return self._by_size(df, aggregate_unsliced, aggregate_sliced).select(
            *df.columns, "before"
        )

    def _by_size(
        self, df: DataFrame, aggregate_unsliced: Callable, aggregate_sliced: Callable
    ) -> DataFrame:
        hot_counts = df.groupBy(self.key).count().filter(F.col("count") > self.hot_rows)
        hot_keys = [
            row[self.key]
            for row in hot_counts.orderBy(self.key)
            .limit(MAX_LISTED_HOT_KEYS + 1)
            .collect()
        ]
        if not hot_keys:
            return aggregate_unsliced(df)
        if len(hot_keys) > MAX_LISTED_HOT_KEYS:
            return aggregate_sliced(df)
        is_hot = F.col(self.key).isin(hot_keys)
        return aggregate_unsliced(df.filter(~is_hot)).unionByName(
            aggregate_sliced(df.filter(is_hot))
        )

    def _sliced(self, df: DataFrame) -> DataFrame:
        time_slice = int_div(F.col(self.instant), self.slice_micros).alias("slice")
        df = df.select(self.key, self.instant, time_slice, self.value.alias("now"))
        instants = df.groupBy(self.instant, "slice", self.key).agg(
            self.combine("now").alias("now")
        )
        # Deriving this from `instants` lets Spark reuse its shuffle instead of rescanning the input.
        carry_over = (
            instants.groupBy("slice", self.key)
            .agg(self.combine("now").alias("now"))
            .withColumn("now", self._over_earlier_rows("slice", self.key))
        )
        # A carry-over row has a null timestamp, so it sorts first within its slice.
        return (
            instants.unionByName(carry_over, allowMissingColumns=True)
            .withColumn(
                "before", self._over_earlier_rows(self.instant, "slice", self.key)
            )
            .filter(F.col(self.instant).isNotNull())
            .select(self.key, self.instant, "now", "before")
        )

    def _over_earlier_rows(self, order_col: str, *partition_cols: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return self.combine("now").over(window)


def daily_balance(events: DataFrame, *keys: str) -> DataFrame:
    """Compute a running balance of `change` that resets to 0 daily, ordered by `hour` and the `micros` offset in it.

    Changes with the same timestamp are applied together. Returns, per `keys` and `date`, the `lowest` and `highest`
    balance after any timestamp, when the maximum was first reached (`highest_at`), and the `closing` balance.
    """
    net_changes = events.groupBy(*keys, "hour", "micros").agg(
        F.sum("change").alias("change")
    )
    # Both windows lead with the time column because sorting is fastest on a high-cardinality first column.
    hour_window = (
        Window.partitionBy("hour", *keys)
        .orderBy("micros")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    date_window = (
        Window.partitionBy("date", *keys)
        .orderBy("hour")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    hourly = (
        net_changes.withColumn("balance", F.sum("change").over(hour_window))
        .groupBy("hour", *keys)
        .agg(
            F.sum("change").alias("change"),
            F.min("balance").alias("lowest"),
            F.max("balance").alias("highest"),
            F.max_by("micros", F.struct("balance", -F.col("micros"))).alias("micros"),
        )
    )
    highest = F.col("opening") + F.col("highest")
    highest_at = timestamp_in_hour(F.col("hour"), F.col("micros"))
    return (
        hourly.withColumn("date", epoch_hour_to_date("hour"))
        .withColumn("opening", F.sum("change").over(date_window) - F.col("change"))
        .groupBy("date", *keys)
        .agg(
            F.min(F.col("opening") + F.col("lowest")).alias("lowest"),
            F.max(highest).alias("highest"),
            F.max_by(highest_at, F.struct(highest, -F.col("hour"))).alias("highest_at"),
            F.sum("change").alias("closing"),
        )
    )

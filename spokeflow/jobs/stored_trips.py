"""Read selected days from a stored trips table using partition pruning."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeflow.functions.dates import utc_date
from spokeflow.functions.days import Days, month_of, year_of
from spokeflow.operators.summaries import ROUTE_WINDOW_MONTHS
from spokeflow.sources.editions import NO_PERIOD, Edition


@dataclass(frozen=True)
class StoredTrips:
    """A trips table in a snapshot, with its start `date` expression and day-to-partition mapping."""

    edition: Edition
    table: str
    date: Column
    starts_on: Callable[[Days], Column]
    period_of: Callable[[int], int]

    @classmethod
    def raw(cls, snapshot: Edition, table: str) -> "StoredTrips":
        """Create a reader for raw trips partitioned by start month."""
        return cls(
            snapshot,
            table,
            utc_date("start_date"),
            lambda days: days.have_instant("start_date"),
            month_of,
        )

    @classmethod
    def fact(cls, core_snapshot: Edition) -> "StoredTrips":
        """Create a reader for the fact table, which is partitioned by start year."""
        return cls(
            core_snapshot,
            "fact_trips",
            F.col("trip_start"),
            lambda days: days.have_date("trip_start"),
            year_of,
        )

    def on(self, days: Days) -> DataFrame:
        """Return the trips that start on `days`."""
        partitions = [
            period
            for period in self.edition.periods(self.table)
            if days.touch(period, self.period_of)
        ]
        return self.edition.read(
            self.table, partitions + [NO_PERIOD] * days.undated
        ).filter(self.starts_on(days))

    def route_window_start(self) -> int | None:
        """Return the first day of the route window, or None if no trip has a start date.

        Partitions are scanned newest first, stopping at the first one that contains trips.
        """
        max_date = F.max(self.date)
        day_exprs = F.unix_date(max_date), F.unix_date(
            F.add_months(max_date, -ROUTE_WINDOW_MONTHS)
        )
        partitions = self.edition.periods(self.table)
        while True:
            last_day, window_start = (
                self.edition.read(self.table, partitions[-1:]).agg(*day_exprs).first()
            )
            if (
                len(partitions) <= 1
                or last_day is not None
                and self.period_of(last_day) >= partitions[-1]
            ):
                return window_start
            partitions.pop()

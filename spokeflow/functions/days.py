"""Sets of UTC epoch days, expressed as predicates that can be pushed down to Parquet scans."""

from collections.abc import Callable, Iterable

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from spokeflow.functions.dates import FIRST_MICROS, LAST_MICROS, MICROS_PER_DAY


def _to_month(day: int) -> np.datetime64:
    """Truncate an epoch day to its month. NumPy dates, unlike Python's, cover the full timestamp range."""
    return np.datetime64(day, "D").astype("datetime64[M]")


def month_of(day: int) -> int:
    """Return the month of an epoch day as YYYYMM, such as 202305."""
    years, months = divmod(int(_to_month(day).astype(int)), 12)
    return (1970 + years) * 100 + months + 1


def year_of(day: int) -> int:
    """Return the year of an epoch day."""
    return month_of(day) // 100


def month_span(day: int) -> tuple[int, int]:
    """Return the first and last epoch day of the month containing `day`."""
    start, next_start = (
        int((_to_month(day) + offset).astype("datetime64[D]").astype(int))
        for offset in (0, 1)
    )
    return start, next_start - 1


def week_span(day: int) -> tuple[int, int]:
    """Return the first (Sunday) and last (Saturday) epoch day of the week containing `day`."""
    sunday = day - (day + 4) % 7
    return sunday, sunday + 6


class Days:
    """A set of inclusive epoch day ranges that optionally matches null dates."""

    def __init__(self, spans: Iterable[tuple[int, int]], include_nulls: bool = False):
        self.spans, self.undated = [], include_nulls
        for start, end in sorted(span for span in spans if span[0] <= span[1]):
            if self.spans and start <= self.spans[-1][1] + 1:
                start = self.spans[-1][0]
                end = max(end, self.spans.pop()[1])
            self.spans.append((start, end))

    @classmethod
    def of(
        cls,
        days: set[int | None],
        to_span: Callable[[int], tuple[int, int]] = lambda day: (day, day),
    ) -> "Days":
        """Build from individual days, optionally expanded to ranges by `to_span`. A None entry matches null dates."""
        return cls(map(to_span, days - {None}), None in days)

    def have_date(self, date: str) -> Column:
        """Return a predicate for whether `date` is in the set. Never evaluates to null."""
        return self._have(
            date,
            [[f"date_from_unix_date({day})" for day in span] for span in self.spans],
        )

    def have_instant(self, micros: str) -> Column:
        """Return a predicate for whether epoch microseconds fall on a day in the set. Never evaluates to null."""
        micros_spans = [
            (start * MICROS_PER_DAY, (end + 1) * MICROS_PER_DAY - 1)
            for start, end in self.spans
        ]
        clamped_spans = (
            (max(start, FIRST_MICROS), min(end, LAST_MICROS))
            for start, end in micros_spans
        )
        return self._have(
            micros,
            [(f"{start}L", f"{end}L") for start, end in clamped_spans if start <= end],
        )

    def touch(self, period: int, to_period: Callable[[int], int]) -> bool:
        """Return whether any range overlaps the given month or year."""
        return any(
            to_period(start) <= period <= to_period(end) for start, end in self.spans
        )

    def _have(self, expr: str, bounds: list) -> Column:
        in_range_sql = (
            " OR ".join(f"{expr} >= {low} AND {expr} <= {high}" for low, high in bounds)
            or "false"
        )
        return F.expr(
            f"{expr} IS NULL OR {in_range_sql}"
            if self.undated
            else f"{expr} IS NOT NULL AND ({in_range_sql})"
        )

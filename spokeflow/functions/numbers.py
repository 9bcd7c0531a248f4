"""Deterministic arithmetic that is unaffected by floating-point error and row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def int_div(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, truncated towards zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def rounded_quotient(dividend: str, divisor: str) -> Column:
    """Divide two integers, rounding exactly to 2 decimals with ties away from zero. Return null if the divisor is 0.

    Rounding a double would get ties such as 1.005 wrong. The remainder is scaled up instead of the
    dividend, so that sums over trillions of rows cannot overflow.
    """
    dividend = f"({dividend})"
    divisor = f"if({divisor} = 0, NULL, {divisor})"
    half_hundredths = f"({dividend} % {divisor} * 200 div {divisor})"
    return F.expr(
        f"({dividend} div {divisor} * 100 + {half_hundredths} - {half_hundredths} div 2) / 100"
    )


def rounded_minutes(total_seconds: str, trip_count: str = "1") -> Column:
    """Return the mean minutes per trip, rounded to 2 decimals, or null if `trip_count` is 0."""
    return rounded_quotient(total_seconds, f"({trip_count}) * 60")


def percent(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded percentage, or null if `denominator` is 0."""
    return F.try_divide(numerator * 100.0, denominator)


def mean_of_rounded(value: str) -> Column:
    """Aggregate function: return the mean of values already rounded to 2 decimals.

    Values are summed as integer hundredths, so equal means compare as equal.
    """
    return F.expr(f"try_divide(sum(bigint(rint({value} * 100))), count({value}) * 100)")


def total(value: Column | str) -> Column:
    """Aggregate function: return the sum, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def per_dock(bike_count: Column) -> Column:
    """Divide `bike_count` by the row's `docks_count`. Return null unless `docks_count` is positive."""
    return F.when(
        F.col("docks_count") > 0, F.try_divide(bike_count, F.col("docks_count"))
    )

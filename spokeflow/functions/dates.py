"""Calendar fields in UTC.

Dates and hours are derived from epoch microseconds by arithmetic, so the session's time zone
plays no role and no zone rules are looked up per row.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
# The range of a timestamp.
FIRST_MICROS, LAST_MICROS = -(2**63), 2**63 - 1
FIRST_DAY = FIRST_MICROS // MICROS_PER_DAY
LAST_DAY = LAST_MICROS // MICROS_PER_DAY

_CALENDAR_FIELDS = {
    "year": "year({date})",
    "quarter": "quarter({date})",
    "month": "month({date})",
    "week": "(dayofyear({date}) + 7 - dayofweek({date})) div 7",
    "day": "dayofmonth({date})",
    "weekday": "dayofweek({date})",
}


def _floor_div_sql(micros: str, period: int) -> str:
    """The floor of the quotient, also before 1970, where `div` alone would be one too high."""
    return f"({micros}) div {period} - int(({micros}) % {period} < 0)"


def _epoch_to_date_sql(units: str, per_day: int) -> str:
    return f"date_from_unix_date(int({_floor_div_sql(units, per_day)}))"


def utc_date(micros: str) -> Column:
    """The date of an instant given in epoch microseconds."""
    return F.expr(_epoch_to_date_sql(micros, MICROS_PER_DAY))


def epoch_hour_to_date(hour: str) -> Column:
    """The date of a clock hour that is counted from the epoch."""
    return F.expr(_epoch_to_date_sql(hour, 24))


def month_sql(micros: str) -> str:
    """SQL for the month, such as 202305, of an instant given in epoch microseconds."""
    return f"year({_epoch_to_date_sql(micros, MICROS_PER_DAY)}) * 100 + month({_epoch_to_date_sql(micros, MICROS_PER_DAY)})"


def epoch_hour(micros: str) -> Column:
    """The clock hour of an instant given in epoch microseconds, counted from the epoch."""
    return F.expr(_floor_div_sql(micros, MICROS_PER_HOUR))


def date_of(timestamp: str) -> Column:
    """The date of a timestamp."""
    return utc_date(f"unix_micros({timestamp})")


def hour_of(timestamp: str) -> Column:
    """The hour of day, 0 to 23, of a timestamp."""
    return F.expr(
        f"pmod(unix_micros({timestamp}), {MICROS_PER_DAY}) div {MICROS_PER_HOUR}"
    )


def widen_integer(number: Column) -> Column:
    """An integer in a type in which sums and differences of any instants cannot overflow."""
    return number.cast("decimal(20,0)")


def clamp_micros(micros: Column) -> Column:
    """A `wide` instant as epoch microseconds; beyond the range of timestamps, the nearer end of that range."""
    bounded = (
        F.when(micros < FIRST_MICROS, FIRST_MICROS)
        .when(micros > LAST_MICROS, LAST_MICROS)
        .otherwise(micros)
    )
    return bounded.cast("long")


def start_of_day_micros(date: Column) -> Column:
    """The first instant of a date, in epoch microseconds."""
    return clamp_micros(widen_integer(F.unix_date(date)) * MICROS_PER_DAY)


def end_of_day_micros(date: Column) -> Column:
    """The last instant of a date, in epoch microseconds."""
    return clamp_micros(widen_integer(F.unix_date(date) + 1) * MICROS_PER_DAY - 1)


def timestamp_in_hour(hour: Column, micros: Column | int = 0) -> Column:
    """The timestamp nearest to `micros` into a clock hour that is counted from the epoch."""
    return F.timestamp_micros(
        clamp_micros(widen_integer(hour) * MICROS_PER_HOUR + micros)
    )


def is_weekend(date: Column | str) -> Column:
    """Whether the date is a Saturday or Sunday."""
    return F.weekday(date) >= 5


def calendar_columns(date: str, *fields: str) -> list[Column]:
    """The named calendar fields of a date as bigint columns.

    `weekday` runs from Sunday 1. `week` runs from 0 to 53, with week 1 beginning on the year's first Sunday.
    """
    return [
        F.expr(f"bigint({_CALENDAR_FIELDS[field].format(date=date)}) AS {field}")
        for field in fields
    ]

"""Shared SQL fragments for the reference queries."""

import re


def trim(expr: str) -> str:
    """Return SQL that strips leading and trailing Unicode whitespace."""
    return rf"regexp_replace({expr}, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')"


def extract_area(name: str) -> str:
    """Return SQL that extracts the area from a station name, as defined by the analytics tables."""
    return trim(f"string_split({name}, ',')[2]")


def rounded_quotient(dividend: str, divisor: str) -> str:
    """Return SQL for the exact quotient of two integers, rounded half away from zero to 2 decimal places."""
    hundredths = f"(200 * abs(({dividend})::HUGEINT) + abs({divisor})) // nullif(2 * abs({divisor}), 0)"
    return f"(sign({dividend}) * sign({divisor}) * ({hundredths}))::DOUBLE / 100"


def has_valid_coordinates(alias: str) -> str:
    """Return a SQL predicate that checks whether a table alias has valid coordinates for computing distances."""
    return (
        f"abs({alias}.latitude) <= 90 AND abs({alias}.longitude) <= 180"
        f" AND NOT ({alias}.latitude = 0 AND {alias}.longitude = 0)"
    )


def distance_km(left: str, right: str) -> str:
    """Return SQL for the great-circle distance between two table aliases; null if either has invalid coordinates."""
    return f"""
    CASE WHEN {has_valid_coordinates(left)} AND {has_valid_coordinates(right)} THEN 2 * 6371 * asin(least(1, sqrt(
        sin(radians({left}.latitude - {right}.latitude) / 2) ** 2
        + cos(radians({left}.latitude)) * cos(radians({right}.latitude))
          * sin(radians({left}.longitude - {right}.longitude) / 2) ** 2))) END"""


def with_trip_source(trips_sql: str, query: str) -> str:
    """Rewrite `query` to read from the result of `trips_sql` instead of the raw trip table."""
    rewritten_query = re.sub("(?<!')cycle_hire_raw", "other_trips", query)
    return f"WITH other_trips AS ({trips_sql}) SELECT * FROM ({rewritten_query})"


MEAN_MINUTES = rounded_quotient("sum(duration)", "60 * count(*)")

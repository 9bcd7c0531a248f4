"""Bucketing of durations into the six bands used for reporting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Band labels in ascending order of duration, and the boundaries between them in minutes.
BAND_LABELS = (
    "Under 5 min",
    "5-15 min",
    "15-30 min",
    "30-45 min",
    "45-60 min",
    "Over 60 min",
)
BAND_LIMITS = (5, 15, 30, 45, 60)


def _first_matching_band(conditions: list[str]) -> Column:
    when_clauses = " ".join(
        f"WHEN {condition} THEN {band}" for band, condition in enumerate(conditions, 1)
    )
    return F.expr(f"CASE {when_clauses} ELSE {len(BAND_LABELS)} END")


def trip_duration_band(seconds: str) -> Column:
    """Return a trip's band, 1 to 6. Upper bounds are inclusive, except that "Under 5 min" excludes 5 minutes."""
    first_limit, *other_limits = (limit * 60 for limit in BAND_LIMITS)
    return _first_matching_band(
        [
            f"{seconds} < {first_limit}",
            *(f"{seconds} <= {limit}" for limit in other_limits),
        ]
    )


def mean_duration_band(minutes: str) -> Column:
    """Return the band, 1 to 6, of a mean duration. All upper bounds are inclusive, including 5 minutes."""
    return _first_matching_band([f"{minutes} <= {limit}" for limit in BAND_LIMITS])


def band_label(band: Column) -> Column:
    """Return the label for a band number from 1 to 6."""
    return F.element_at(F.lit(list(BAND_LABELS)), band)

"""Fuzzy matching of station names by edit distance, without a cross join.

If a name is split into k + 1 segments, k edits leave at least one intact and near its original offset. An
equi-join on segments therefore finds every candidate (Li, Deng, Wang and Feng, "Pass-Join", 2011).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.functions.numbers import int_div

_SEGMENT_KEYS = ["text_length", "offset", "size"]


def _build_segment_index(station_names: DataFrame, max_edits: int) -> DataFrame:
    """Index each station name segment by its possible offsets in a string within `max_edits` of the name."""
    # For any match, some intact segment i has at most i edits before it and at most k - i after it.
    alignments = ", ".join(
        f"struct({segment} AS number, {shift_before} AS shift, {shift_before + shift_after} AS growth)"
        for segment in range(max_edits + 1)
        for shift_before in range(-segment, segment + 1)
        for shift_after in range(segment - max_edits, max_edits - segment + 1)
    )
    length = F.length("name_key")
    start, end = (
        int_div(length * (F.col("number") + step), max_edits + 1) for step in (0, 1)
    )
    return (
        station_names.select("*", F.inline(F.expr(f"array({alignments})")))
        .select(
            "name_key",
            "station_id",
            (length + F.col("growth")).alias("text_length"),
            (start + F.col("shift")).alias("offset"),
            (end - start).alias("size"),
            F.substr("name_key", start + 1, end - start).alias("piece"),
        )
        .filter(F.col("offset").between(0, F.col("text_length") - F.col("size")))
    )


def fuzzy_match_station(
    df: DataFrame, text_column: str, station_names: DataFrame, max_edits: int
) -> DataFrame:
    """Add `suggested_station_id` and `edit_distance` to the distinct rows of `df`; null if no match is within `max_edits`.

    `station_names` must have `name_key` and `station_id`. Edits are counted in code points; ties go to the smallest id.
    """
    segment_index = _build_segment_index(station_names, max_edits)
    candidates = (
        df.withColumn("text_length", F.length(text_column))
        .join(segment_index.select(_SEGMENT_KEYS).distinct(), "text_length", "left")
        .withColumn("piece", F.substr(text_column, F.col("offset") + 1, "size"))
        .join(segment_index, [*_SEGMENT_KEYS, "piece"], "left")
        .withColumn("edit_distance", F.levenshtein(text_column, "name_key", max_edits))
    )
    best_match = F.min(
        F.when(F.col("edit_distance") >= 0, F.struct("edit_distance", "station_id"))
    )
    return candidates.groupBy(df.columns).agg(
        best_match["station_id"].alias("suggested_station_id"),
        best_match["edit_distance"].cast("long").alias("edit_distance"),
    )

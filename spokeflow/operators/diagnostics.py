"""Diagnostic reports on raw trips for investigating failed data quality rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.functions.dates import MICROS_PER_SECOND, calendar_columns, utc_date
from spokeflow.functions.joins import look_up
from spokeflow.functions.names import normalize_name
from spokeflow.functions.numbers import percent
from spokeflow.operators.spelling import fuzzy_match_station
from spokeflow.operators.staging import SIDES, repair_station_key, stations_by_name
from spokeflow.operators.timelines import RunningAggregate


def duplicate_rentals(raw_trips: DataFrame) -> DataFrame:
    """Find duplicate rental ids, flagged as `conflicting` unless all their rows are identical.

    The input is scanned once, and only the id and a 128-bit row digest are shuffled.
    """
    # xxhash64 skips nulls, so null flags are needed to distinguish (1, null) from (null, 1).
    hash_inputs = [
        expr
        for name in raw_trips.columns
        for expr in (F.col(name).isNull(), F.col(name))
    ]
    digest = (
        F.xxhash64(F.lit(seed), *hash_inputs).alias(f"digest_{seed}") for seed in (1, 2)
    )
    return (
        raw_trips.filter(F.col("rental_id").isNotNull())
        .groupBy("rental_id", *digest)
        .count()
        .groupBy("rental_id")
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("version_count"))
        .filter(F.col("row_count") > 1)
        .withColumn("conflicting", F.col("version_count") > 1)
    )


def _explode_raw_endpoints(raw_trips: DataFrame) -> DataFrame:
    endpoints = [
        F.struct(
            F.lit(side).alias("side"),
            F.col(f"{side}_station_id").alias("recorded_id"),
            F.col(f"{side}_station_name").alias("recorded_name"),
        )
        for side in SIDES
    ]
    return raw_trips.select(
        utc_date("start_date").alias("trip_start"), F.inline(F.array(*endpoints))
    )


def resolve_trip_endpoints(raw_trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Return one row per trip and `side`: the recorded station, the resolved id and whether it was repaired by name."""
    endpoints = _explode_raw_endpoints(raw_trips).withColumn(
        "station_id", F.col("recorded_id")
    )
    return repair_station_key(endpoints, stations, "station_id", "recorded_name")


def _get_unknown_id_endpoints(raw_trips: DataFrame, stations: DataFrame) -> DataFrame:
    is_unknown = F.col("station_id").isNull() | F.col("station_id_replaced")
    return resolve_trip_endpoints(raw_trips, stations).filter(
        F.col("recorded_id").isNotNull() & is_unknown
    )


def unknown_station_ids(raw_trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Report recorded ids missing from `stations`, with their trip count, date range and count repaired by name."""
    return (
        _get_unknown_id_endpoints(raw_trips, stations)
        .groupBy("side", "recorded_id")
        .agg(
            F.count("*").alias("trip_count"),
            F.count_if("station_id_replaced").alias("repaired_count"),
            F.min("trip_start").alias("first_seen"),
            F.max("trip_start").alias("last_seen"),
        )
    )


def station_id_aliases(raw_trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Map each unknown id to the station its names most often resolve to, breaking ties by lowest station id.

    `unresolved_ends` counts the endpoints that the alias would repair. Ids whose names never resolve are omitted.
    """
    resolved_count = F.when(F.col("station_id").isNotNull(), F.col("count"))
    return (
        _get_unknown_id_endpoints(raw_trips, stations)
        .groupBy("recorded_id", "station_id")
        .count()
        .groupBy("recorded_id")
        .agg(
            F.min_by(
                "station_id",
                F.when(
                    resolved_count.isNotNull(), F.struct(-resolved_count, "station_id")
                ),
            ).alias("station_id"),
            F.max(resolved_count).alias("supporting_ends"),
            percent(F.max(resolved_count), F.sum(resolved_count)).alias(
                "agreement_percent"
            ),
            (F.sum("count") - F.sum(resolved_count)).alias("unresolved_ends"),
        )
        .filter(F.col("supporting_ends").isNotNull())
    )


def station_name_conflicts(raw_trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Find known ids recorded with another station's name. Staging silently keeps the id in these cases.

    Endpoints are pre-aggregated by recorded id and name, so each spelling is normalized only once.
    """
    expected_names = stations.select(
        F.col("station_id").alias("recorded_id"),
        normalize_name("station_name").alias("own_key"),
    )
    return (
        _explode_raw_endpoints(raw_trips)
        .groupBy("recorded_id", "recorded_name")
        .agg(
            F.count("*").alias("ends"),
            F.min("trip_start").alias("first"),
            F.max("trip_start").alias("last"),
        )
        .transform(look_up, expected_names, "recorded_id", "inner")
        .withColumn(
            "name_key", F.nullif(normalize_name("recorded_name"), F.col("own_key"))
        )
        .transform(
            look_up,
            stations_by_name(stations).filter(F.col("name_key") != ""),
            "name_key",
            "inner",
        )
        .groupBy("recorded_id", F.col("station_id").alias("named_station_id"))
        .agg(
            F.sum("ends").alias("end_count"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
    )


def station_repair_report(raw_trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Count the station ids kept, repaired by name or left unresolved, per start month and side."""
    resolved_count = F.count("station_id")
    repaired_count = F.count_if("station_id_replaced")
    return (
        resolve_trip_endpoints(raw_trips, stations)
        .groupBy(*calendar_columns("trip_start", "year", "month"), "side")
        .agg(
            F.count("*").alias("trip_count"),
            (resolved_count - repaired_count).alias("kept_count"),
            repaired_count.alias("repaired_count"),
            (F.count("*") - resolved_count).alias("unresolved_count"),
        )
        .withColumn(
            "unresolved_percent",
            percent(F.col("unresolved_count"), F.col("trip_count")),
        )
    )


def station_name_suggestions(
    raw_trips: DataFrame, stations: DataFrame, max_edits: int = 3
) -> DataFrame:
    """Return each unresolved endpoint name with a fuzzy-matched station within `max_edits` edits, if any."""
    unresolved_names = (
        resolve_trip_endpoints(raw_trips, stations)
        .select(
            F.when(F.col("station_id").isNull(), normalize_name("recorded_name")).alias(
                "recorded_name"
            )
        )
        .filter(F.col("recorded_name") != "")
        .groupBy("recorded_name")
        .agg(F.count("*").alias("reference_count"))
    )
    known_stations = stations_by_name(stations).filter(F.col("name_key") != "")
    return fuzzy_match_station(
        unresolved_names, "recorded_name", known_stations, max_edits
    )


def trip_time_conflicts(raw_trips: DataFrame) -> DataFrame:
    """Find distinct trips with inconsistent timestamps or duration, or that overlap an earlier trip on the same bike."""
    start = F.col("start_date")
    end = F.col("end_date")
    duration = F.col("duration")
    trips = raw_trips.filter((start > 0) & end.isNotNull()).select(
        "rental_id", "bike_id", start, end, duration
    )
    # Trips with a null bike id get salted keys and a null value, so they pass through in the same scan without skew.
    has_bike = F.col("bike_id").isNotNull()
    keyed_trips = trips.withColumn("key", F.coalesce("bike_id", F.xxhash64(start)))
    duration_matches = F.try_add(
        start, F.try_multiply(duration, F.lit(MICROS_PER_SECOND))
    ).eqNullSafe(end)
    return (
        RunningAggregate("key", "start_date", F.when(has_bike, end), F.max)
        .per_row(keyed_trips)
        .select(
            *trips.columns,
            (end < start).alias("ends_before_start"),
            (duration.isNotNull() & ~duration_matches).alias("duration_mismatch"),
            (has_bike & F.col("before").isNotNull() & (F.col("before") > start)).alias(
                "overlaps_earlier"
            ),
        )
        .filter(
            F.col("ends_before_start")
            | F.col("duration_mismatch")
            | F.col("overlaps_earlier")
        )
        .distinct()
    )

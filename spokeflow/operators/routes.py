"""Route-level trip reports. A route is an ordered pair of resolved stations."""

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokeflow.functions.dates import calendar_columns, hour_of, is_weekend
from spokeflow.functions.geo import distance_km
from spokeflow.functions.names import local_area
from spokeflow.functions.numbers import percent, rounded_minutes
from spokeflow.operators.ranking import top_n, top_n_per_group
from spokeflow.operators.staging import SIDES
from spokeflow.operators.star import with_station_labels, located_stations, routed_trips
from spokeflow.operators.utilization import MORNING_PEAK_HOUR
from spokeflow.sources.scratch import checkpointed

ROUTE_KEYS = ("start_station_id", "end_station_id")
_ORIGIN = "start_station_name"
_DESTINATION = "end_station_name"

# Inclusive ranges of UTC departure hours for the morning and evening commutes.
MORNING_RUSH = (6, 9)
EVENING_RUSH = (16, 19)


def route_matrix(
    routes: DataFrame, hour: int = MORNING_PEAK_HOUR, n: int = 10
) -> DataFrame:
    """Return zero-filled heat map cells for the top `n` origins and top `n` destinations in the given hour.

    Origins and destinations are ranked independently from `route_popularity`; a station with no trips to or
    from the other list is dropped.
    """
    pairs = checkpointed(
        routes.filter(
            (F.col("trip_hour") == hour)
            & F.col(_ORIGIN).isNotNull()
            & F.col(_DESTINATION).isNotNull()
        )
        .groupBy(_ORIGIN, _DESTINATION)
        .agg(F.sum("trip_count").alias("trip_count"))
    )
    top_pairs = pairs
    for key in (_ORIGIN, _DESTINATION):
        busiest = (
            pairs.groupBy(key)
            .agg(F.sum("trip_count").alias("trips"))
            .orderBy(F.desc("trips"), key)
            .limit(n)
        )
        top_pairs = top_pairs.join(busiest, key, "left_semi")
    # At most n rows of n cells each remain. Pad each row to the union of all remaining destinations.
    matrix_rows = top_pairs.groupBy(_ORIGIN).agg(
        F.map_from_entries(F.collect_list(F.struct(_DESTINATION, "trip_count"))).alias(
            "cells"
        )
    )
    destinations = F.array_distinct(
        F.flatten(F.collect_list(F.map_keys("cells")).over(Window.partitionBy()))
    )
    trip_count = F.coalesce(F.try_element_at("cells", _DESTINATION), F.lit(0))
    return (
        matrix_rows.withColumn("destinations", destinations)
        .withColumn(_DESTINATION, F.explode("destinations"))
        .select(_ORIGIN, _DESTINATION, trip_count.alias("trip_count"))
    )


def wide_route_matrix(
    routes: DataFrame, hour: int = MORNING_PEAK_HOUR, n: int = 10
) -> DataFrame:
    """Pivot `route_matrix` to one row per origin and one column per destination, with destinations sorted by name.

    Stored column names must be unique ignoring case, so colliding names get the suffix " (2)", " (3)" and so on.
    """
    pivoted = (
        checkpointed(route_matrix(routes, hour, n))
        .groupBy(_ORIGIN)
        .pivot(_DESTINATION)
        .sum("trip_count")
    )
    column_names = {}
    for name in pivoted.columns:
        candidates = (
            name if suffix == 1 else f"{name} ({suffix})" for suffix in count(1)
        )
        unique_name = next(
            candidate
            for candidate in candidates
            if candidate.casefold() not in column_names
        )
        column_names[unique_name.casefold()] = unique_name
    return pivoted.toDF(*column_names.values())


def top_routes(fact: DataFrame, stations: DataFrame, n: int = 10) -> DataFrame:
    """Return the top `n` routes by trip count, with both stations' names and coordinates for mapping."""
    totals = (
        routed_trips(fact)
        .groupBy(*ROUTE_KEYS)
        .agg(F.count("*").alias("trip_count"), F.sum("duration").alias("seconds"))
    )
    labels = {name: F.col(name) for name in ("station_name", "latitude", "longitude")}
    return with_station_labels(
        top_n(totals, n, F.desc("trip_count"), *ROUTE_KEYS), stations, **labels
    ).select(
        "rank",
        *(f"{side}_{field}" for side in SIDES for field in ("station_id", *labels)),
        "trip_count",
        rounded_minutes("seconds", "trip_count").alias("avg_duration_minutes"),
    )


def top_routes_per_weekday(
    fact: DataFrame, stations: DataFrame, n: int = 10
) -> DataFrame:
    """Return the top `n` routes by trip count for each day of the week (Sunday = 1)."""
    totals = (
        routed_trips(fact)
        .groupBy(*calendar_columns("trip_start", "weekday"), *ROUTE_KEYS)
        .count()
    )
    busiest = top_n_per_group(totals, ["weekday"], n, F.desc("count"), *ROUTE_KEYS)
    return with_station_labels(
        busiest, stations, station_name=F.col("station_name")
    ).select(
        "weekday",
        "rank",
        *(f"{side}_station_{field}" for side in SIDES for field in ("id", "name")),
        F.col("count").alias("trip_count"),
    )


def area_flow_matrix(fact: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the trip count and percentage of the origin's trips for each pair of areas with at least one trip."""
    return (
        with_station_labels(
            routed_trips(fact), stations, station_area=local_area("station_name")
        )
        .filter(
            F.col("start_station_area").isNotNull()
            & F.col("end_station_area").isNotNull()
        )
        .groupBy("start_station_area", "end_station_area")
        .agg(F.count("*").alias("trip_count"))
        .withColumn(
            "pct_of_origin",
            percent(
                F.col("trip_count"),
                F.sum("trip_count").over(Window.partitionBy("start_station_area")),
            ),
        )
    )


def one_way_trips(fact: DataFrame) -> DataFrame:
    """Return the valid trips between two different resolved stations."""
    return routed_trips(fact).filter(
        F.col("start_station_id") != F.col("end_station_id")
    )


def commuter_corridors(fact: DataFrame, stations: DataFrame, n: int = 20) -> DataFrame:
    """Return the top `n` routes by `commutes`: the lesser of weekday morning trips and evening return trips."""
    hour = hour_of("trip_start_ts")
    is_morning = hour.between(*MORNING_RUSH)
    is_evening = hour.between(*EVENING_RUSH)
    morning_route = [
        F.when(is_morning, F.col(a)).otherwise(F.col(b)).alias(a)
        for a, b in (ROUTE_KEYS, ROUTE_KEYS[::-1])
    ]
    corridors = (
        one_way_trips(fact)
        .filter(~is_weekend("trip_start") & (is_morning | is_evening))
        .groupBy(*morning_route)
        .agg(
            F.count_if(is_morning).alias("morning_trips"),
            F.count_if(is_evening).alias("evening_returns"),
        )
        .withColumn("commutes", F.least("morning_trips", "evening_returns"))
        .filter(F.col("commutes") > 0)
    )
    busiest = top_n(corridors, n, F.desc("commutes"), *ROUTE_KEYS)
    return with_station_labels(
        busiest, stations, station_name=F.col("station_name")
    ).select(
        "rank",
        *(f"{side}_station_{field}" for side in SIDES for field in ("id", "name")),
        "morning_trips",
        "evening_returns",
        "commutes",
    )


def with_distance(routes: DataFrame, stations: DataFrame) -> DataFrame:
    """Add each route's straight-line `distance_km`, which is null unless both stations have valid coordinates."""
    labels = {name: F.col(name) for name in ("latitude", "longitude")}
    coordinate_cols = [f"{side}_{name}" for side in SIDES for name in labels]
    enriched = with_station_labels(routes, located_stations(stations), **labels)
    return enriched.withColumn("distance_km", distance_km(*coordinate_cols)).drop(
        *coordinate_cols
    )


def route_travel_times(fact: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute the exact median and 90th percentile duration of each one-way route, along with its distance and speed.

    Trips are pre-aggregated by route and duration in seconds. There are fewer than 15,000 distinct valid
    durations, which bounds the rows a single task receives for even the busiest route.
    """
    quantiles = F.percentile("duration", [0.5, 0.9], F.col("count"))
    travel_times = (
        one_way_trips(fact)
        .groupBy(*ROUTE_KEYS, "duration")
        .count()
        .groupBy(*ROUTE_KEYS)
        .agg(
            F.sum("count").alias("trip_count"),
            quantiles[0].alias("median_seconds"),
            quantiles[1].alias("p90_seconds"),
        )
    )
    speed = F.col("distance_km") * 3600 / F.col("median_seconds")
    return with_distance(travel_times, stations).select(
        *travel_times.columns, "distance_km", speed.alias("speed_kmh")
    )

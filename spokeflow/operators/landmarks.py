"""Find stations near landmarks, using a spatial grid index to avoid a cross join.

The grid has cubic cells whose size starts at the search radius and doubles at each level. Anything within one cell
size of a point lies in the same cell or one of the 26 adjacent cells, so neighbours can be found with an equi-join.
"""

import math
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeflow.functions.geo import (
    EARTH_RADIUS_KM,
    cartesian_km,
    distance_km,
    is_usable_position,
)
from spokeflow.functions.numbers import total
from spokeflow.operators.star import located_stations
from spokeflow.operators.summaries import station_traffic

WALKING_DISTANCE_KM = 0.5

_AXES = ("x", "y", "z")
_GRID_CELL_KEYS = ["level", *_AXES]


def _with_grid_cell(
    points: DataFrame, latitude: str, longitude: str, radius_km: float
) -> DataFrame:
    cell_size_km = F.pow(2, F.col("level")) * radius_km
    position = cartesian_km(latitude, longitude)
    return points.withColumns(
        {axis: F.floor(km / cell_size_km) for axis, km in zip(_AXES, position)}
    )


def _explode_neighbor_cells(points: DataFrame) -> DataFrame:
    offsets_sql = ", ".join(
        f"array{offset}" for offset in product((-1, 0, 1), repeat=len(_AXES))
    )
    exploded = points.withColumn("step", F.explode(F.expr(f"array({offsets_sql})")))
    return exploded.withColumns(
        {axis: F.col(axis) + F.col("step")[index] for index, axis in enumerate(_AXES)}
    )


def _distance() -> Column:
    return distance_km("origin_latitude", "origin_longitude", "latitude", "longitude")


def find_nearby_stations(
    landmarks: DataFrame, stations: DataFrame, radius_km: float
) -> DataFrame:
    """Return candidate landmark-station pairs as `number`, `station_id` and `km`.

    The result includes at least each landmark's nearest station and all stations within `radius_km`.
    """
    max_level = max(0, math.ceil(math.log2(math.pi * EARTH_RADIUS_KM / radius_km)))
    all_levels = F.explode(F.sequence(F.lit(0), F.lit(max_level)))
    origins = landmarks.filter(is_usable_position("latitude", "longitude")).select(
        "number",
        F.col("latitude").alias("origin_latitude"),
        F.col("longitude").alias("origin_longitude"),
    )
    indexed = _with_grid_cell(
        located_stations(stations).withColumn("level", all_levels),
        "latitude",
        "longitude",
        radius_km,
    )

    def join_neighbor_cells(
        origins_with_level: DataFrame, candidates: DataFrame
    ) -> DataFrame:
        origin_cells = _with_grid_cell(
            origins_with_level, "origin_latitude", "origin_longitude", radius_km
        )
        return _explode_neighbor_cells(origin_cells).join(candidates, _GRID_CELL_KEYS)

    # One station per cell gives an upper bound on the nearest-station distance, which determines the level to search.
    samples = indexed.groupBy(_GRID_CELL_KEYS).agg(
        F.min(F.struct("latitude", "longitude")).alias("sample")
    )
    search_radius_km = F.greatest(F.min(_distance()), F.lit(radius_km))
    search_origins = (
        join_neighbor_cells(
            origins.withColumn("level", all_levels),
            samples.select(*_GRID_CELL_KEYS, "sample.*"),
        )
        .groupBy(origins.columns)
        .agg(F.ceil(F.log2(search_radius_km / radius_km)).cast("int").alias("level"))
    )
    return join_neighbor_cells(search_origins, indexed).select(
        "number", "station_id", _distance().alias("km")
    )


def landmark_catchment(
    measures: DataFrame,
    stations: DataFrame,
    landmarks: DataFrame,
    radius_km: float = WALKING_DISTANCE_KM,
) -> DataFrame:
    """Return each landmark's station count and traffic within `radius_km`, and its nearest station at any distance."""
    within_radius = F.col("km") <= radius_km
    catchments = (
        find_nearby_stations(landmarks, stations, radius_km)
        .join(station_traffic(measures), "station_id", "left")
        .groupBy("number")
        .agg(
            F.count_if(within_radius).alias("station_count"),
            total(F.when(within_radius, F.col("trips_started"))).alias("trips_started"),
            total(F.when(within_radius, F.col("trips_ended"))).alias("trips_ended"),
            F.min_by("station_id", F.struct("km", "station_id")).alias(
                "nearest_station_id"
            ),
            F.min("km").alias("nearest_km"),
        )
    )
    return (
        landmarks.select("number", "name")
        .join(catchments, "number", "left")
        .fillna(0, ["station_count", "trips_started", "trips_ended"])
    )

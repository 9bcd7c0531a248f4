"""Monthly rebalancing plans that move bikes from stations with a surplus to the nearest stations with a deficit."""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.functions.geo import EARTH_RADIUS_KM, cartesian_km
from spokeflow.operators.star import located_stations
from spokeflow.operators.summaries import station_traffic

# Pickle the planning functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MOVE_COLUMNS = (
    "year",
    "month",
    "from_station_id",
    "to_station_id",
    "bikes",
    "distance_m",
)


def _nearest(
    points: np.ndarray, origin_index: int, candidates: np.ndarray
) -> tuple[int, int]:
    """Return the nearest candidate (the first if tied) and its great-circle distance rounded to whole metres."""
    offsets = points[candidates] - points[origin_index]
    half_chords = np.minimum(
        np.sqrt(np.einsum("ij,ij->i", offsets, offsets)) / (2 * EARTH_RADIUS_KM), 1
    )
    distances_m = np.floor(2000 * EARTH_RADIUS_KM * np.arcsin(half_chords) + 0.5)
    nearest_index = distances_m.argmin()
    return candidates[nearest_index], int(distances_m[nearest_index])


def _plan_monthly_moves(month: tuple, balances: pd.DataFrame) -> pd.DataFrame:
    """Greedily match one month's surpluses to its deficits, closest pair first.

    A surplus and a deficit that are mutual nearest neighbours are matched regardless of other pairings.
    Following a nearest-neighbour chain finds these pairs without enumerating all pairs.
    """
    balances = balances.sort_values("station_id")
    station_ids = balances["station_id"].tolist()
    points = balances[["x", "y", "z"]].to_numpy()
    remaining = balances["balance"].to_numpy(copy=True)
    sources = np.flatnonzero(remaining > 0)
    targets = np.flatnonzero(remaining < 0)
    moves, chain = [], []
    while len(sources) and len(targets):
        chain = chain or [sources[0]]
        current = chain[-1]
        nearest, distance_m = _nearest(
            points, current, targets if remaining[current] > 0 else sources
        )
        if chain[-2:] != [nearest, current]:
            chain.append(nearest)
            continue
        del chain[-2:]
        source, target = (
            (current, nearest) if remaining[current] > 0 else (nearest, current)
        )
        bikes = min(remaining[source], -remaining[target])
        moves.append(
            (*month, station_ids[source], station_ids[target], bikes, distance_m)
        )
        remaining[source] -= bikes
        remaining[target] += bikes
        sources = sources[remaining[sources] > 0]
        targets = targets[remaining[targets] < 0]
    return pd.DataFrame(moves, columns=MOVE_COLUMNS, dtype="int64")


def rebalancing_moves(measures: DataFrame, stations: DataFrame) -> DataFrame:
    """Plan monthly transfers by repeatedly matching the closest surplus and deficit, breaking ties by smallest id.

    Trips are first aggregated to one balance per station and month, so each month's group has at most
    one row per station. Stations without valid coordinates are excluded.
    """
    points = located_stations(stations).select(
        "station_id", *cartesian_km("latitude", "longitude")
    )
    balances = (
        station_traffic(measures, "year", "month")
        .select(
            "year",
            "month",
            "station_id",
            (F.col("trips_ended") - F.col("trips_started")).alias("balance"),
        )
        .where(F.col("balance") != 0)
        .join(points.toDF("station_id", "x", "y", "z"), "station_id")
    )
    # Monthly groups are small but compute-heavy. A fixed partition count stops AQE from coalescing them into one task.
    repartitioned = balances.repartition(
        balances.sparkSession.sparkContext.defaultParallelism, "year", "month"
    )
    schema = ", ".join(f"{column} bigint" for column in MOVE_COLUMNS)
    return repartitioned.groupBy("year", "month").applyInPandas(
        _plan_monthly_moves, schema
    )

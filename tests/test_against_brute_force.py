"""Check that operators optimized to avoid pairwise or single-task work match brute-force implementations."""

import math
import random
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from spokeflow.functions.names import WHITE_SPACE
from spokeflow.operators.medians import exact_median
from spokeflow.operators.timelines import RunningAggregate
from spokeflow.plans import analytics, diagnostics, fleet, models, routes, stations
from spokeflow.plans.catalog import QUERIES, get_query_sql
from tests.datasets import BICYCLE, generate_messy_tables
from tests.support import (
    assert_results_equal,
    collect_sorted_rows,
    run_sql,
    sample_dir,
    make_station,
    make_trip,
    write_inputs,
)


@pytest.mark.parametrize("combine, naive", [(F.max, max), (F.sum, sum)])
@pytest.mark.parametrize(
    "hot_rows", [0, 100, 10_000], ids=["all keys hot", "one key hot", "no key hot"]
)
def test_running_aggregates(spark, combine, naive, hot_rows):
    rng = random.Random(1)
    rows = [
        (
            rng.choice([0, rng.randrange(300)]),
            rng.randrange(-99, 99),
            rng.randrange(-99, 99),
        )
        for _ in range(2000)
    ]

    def aggregate(values: list[int]) -> int | None:
        return naive(values) if values else None

    current = {
        (key, t): aggregate([x for k, u, x in rows if k == key and u == t])
        for key, t, _ in rows
    }
    preceding = {
        (key, t): aggregate([x for k, u, x in rows if k == key and u < t])
        for key, t in current
    }
    df = spark.createDataFrame(rows, "key long, t long, x long")
    running_agg = RunningAggregate(
        "key", "t", F.col("x"), combine, hot_rows, slice_micros=16
    )
    assert collect_sorted_rows(running_agg.per_instant(df)) == sorted(
        (*key_time, current[key_time], preceding[key_time]) for key_time in current
    )
    assert set(collect_sorted_rows(running_agg.per_row(df))) == {
        (*row, preceding[row[:2]]) for row in rows
    }


def test_timeline_queries_with_skewed_bike_id(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path, generate_messy_tables(seed=3, size=5 * RunningAggregate.hot_rows)
    )
    for name in ("bike_relocations", "station_dwell_times", "trip_time_conflicts"):
        assert_results_equal(
            QUERIES[name](spark, data_dir), run_sql(data_dir, get_query_sql(name))
        )


def test_exact_median(spark):
    rng = random.Random(2)
    groups = [
        [0.0],
        [0.0, 1e9],
        [5.0] * 100,
        [1000 + n / 1e6 for n in range(500)],
        [1.0, 1.0, 2.0, 2.0],
    ]
    groups += [
        [rng.lognormvariate(5, 3) for _ in range(size)] for size in (2, 3, 10, 1001)
    ]
    df = spark.createDataFrame(
        [(key, x) for key, group in enumerate(groups) for x in group],
        "key long, x double",
    )
    counts_df = df.groupBy("key", "x").count()
    assert collect_sorted_rows(exact_median(counts_df, "key", "x")) == list(
        enumerate(map(statistics.median, groups))
    )


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        previous, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(min(previous[j] + 1, row[-1] + 1, previous[j - 1] + (a != b)))
    return row[-1]


@pytest.mark.parametrize("max_edits", [1, 3])
def test_name_suggestions(spark, inputs, max_edits):
    # Generate names from a small alphabet to get many near matches across edit types and lengths.
    rng = random.Random(3)

    def generate_name(length_limit: int) -> str:
        return "".join(rng.choices(f"aAbé {BICYCLE}", k=rng.randrange(length_limit)))

    station_names = {n: generate_name(14) for n in range(40)} | {
        40: "far " * 60 + "away"
    }
    recorded_names = [generate_name(17) for _ in range(1500)] + [
        "far " * 60 + "awry",
        "far " * 60 + "away, or further",
    ]
    trips = [
        make_trip(1, None, origin=-1, end_station_name=name, start_station_name=name)
        for name in [*recorded_names, None]
    ]
    data_dir = inputs(
        trips,
        [make_station(n, name) for n, name in [*station_names.items(), (99, None)]],
    )

    name_keys = {
        n: name.strip(WHITE_SPACE).lower() for n, name in station_names.items()
    }
    expected = []
    for name, count in Counter(
        name.strip(WHITE_SPACE).lower() for name in recorded_names
    ).items():
        if name and name not in name_keys.values():
            distance, nearest_id = min(
                (edit_distance(name, key), n) for n, key in name_keys.items() if key
            )
            expected.append(
                (name, count, nearest_id, distance)
                if distance <= max_edits
                else (name, count, None, None)
            )
    assert collect_sorted_rows(
        diagnostics.station_name_suggestions(spark, data_dir, max_edits)
    ) == sorted(expected)


def test_landmark_catchment_with_worldwide_coordinates(spark, inputs):
    rng = random.Random(4)

    def jitter_point(
        latitude: float, longitude: float, stddev: float
    ) -> tuple[float, float]:
        lat = latitude + rng.gauss(0, stddev)
        lon = longitude + rng.gauss(0, stddev)
        return max(-90.0, min(90.0, lat)), (lon + 180) % 360 - 180

    centres = [(89.999, 0), (0.1, 180), (-33, 151), (46.8, -27.4)]
    station_coords = [
        jitter_point(*centre, stddev)
        for centre in centres
        for stddev in (0.004, 0.1)
        for _ in range(30)
    ]
    landmark_coords = [
        jitter_point(*centre, stddev)
        for centre in centres
        for stddev in (0.004, 0.1, 3, 60)
        for _ in range(5)
    ]
    data_dir = inputs(
        [
            make_trip(
                n,
                "2022-01-01",
                600,
                rng.randrange(len(station_coords)),
                rng.randrange(len(station_coords)),
            )
            for n in range(900)
        ],
        [make_station(n, None, 1, *coords) for n, coords in enumerate(station_coords)],
        landmarks=[
            dict(number=n, name="Sight", latitude=lat, longitude=lon)
            for n, (lat, lon) in enumerate(landmark_coords)
        ],
    )
    assert_results_equal(
        stations.landmark_catchment(spark, data_dir),
        run_sql(data_dir, stations.LANDMARK_CATCHMENT_SQL),
    )


def greedy_moves(data_dir: str) -> list[tuple]:
    columns = (
        "year",
        "month",
        "station_id",
        "latitude",
        "longitude",
        "trips_started",
        "trips_ended",
    )
    balances_by_month, points = defaultdict(dict), {}
    for year, month, station_id, lat, lon, started, ended in collect_sorted_rows(
        run_sql(data_dir, analytics.TOP_STATIONS_SQL), *columns
    ):
        if (
            None not in (lat, lon)
            and abs(lat) <= 90
            and abs(lon) <= 180
            and (lat, lon) != (0, 0)
        ):
            balances_by_month[year, month][station_id] = ended - started
            lat, lon = math.radians(lat), math.radians(lon)
            points[station_id] = (
                math.cos(lat) * math.cos(lon),
                math.cos(lat) * math.sin(lon),
                math.sin(lat),
            )
    moves = []
    for month, balances in balances_by_month.items():
        pairs = [
            (
                round(
                    2
                    * 6_371_000
                    * math.asin(math.dist(points[source], points[target]) / 2)
                ),
                source,
                target,
            )
            for source in balances
            for target in balances
            if balances[source] > 0 > balances[target]
        ]
        for metres, source, target in sorted(pairs):
            if bikes := min(balances[source], -balances[target]):
                balances[source] -= bikes
                balances[target] += bikes
                moves.append((*month, source, target, bikes, metres))
    return sorted(moves)


@pytest.fixture(params=["sample", "messy", "no_trips"])
def folder(request, messy_dir, inputs):
    return {"sample": sample_dir("sf0.001"), "messy": messy_dir, "no_trips": inputs()}[
        request.param
    ]


def test_rebalancing_moves(spark, folder):
    assert collect_sorted_rows(fleet.rebalancing_moves(spark, folder)) == greedy_moves(
        folder
    )


def assert_solves_page_rank(spark, data_dir: str) -> None:
    ids = [
        station_id
        for (station_id,) in collect_sorted_rows(
            run_sql(data_dir, "SELECT id FROM cycle_stations_raw")
        )
    ]
    weights = np.zeros((len(ids), len(ids)))
    for origin, destination in collect_sorted_rows(
        run_sql(data_dir, models.ROUTED_TRIPS_SQL), "start_station_id", "end_station_id"
    ):
        weights[ids.index(origin), ids.index(destination)] += origin != destination
    out_trips = weights.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_trips > 0, weights / np.maximum(out_trips, 1), 1 / len(ids)
    )
    scores = np.linalg.solve(
        np.eye(len(ids)) - 0.85 * transition_matrix.T,
        np.full(len(ids), 0.15 / len(ids)),
    )

    actual = collect_sorted_rows(routes.station_flow_rank(spark, data_dir))
    assert [row[:3] for row in actual] == list(
        zip(ids, weights.sum(axis=1), weights.sum(axis=0))
    )
    assert [row[3] for row in actual] == pytest.approx(scores, rel=1e-8)


def test_flow_rank(spark, folder):
    assert_solves_page_rank(spark, folder)


def test_flow_rank_on_directed_chain_ending_in_cycle(spark, inputs):
    trips = [
        make_trip(n, "2022-01-01", 600, n, n + 1 if n < 29 else 25) for n in range(30)
    ]
    assert_solves_page_rank(
        spark, inputs(trips, [make_station(n, None) for n in range(31)])
    )


def test_long_chain_of_equal_weight_edges_forms_one_zone(spark, inputs):
    # With equal weights, each inner station picks the neighbour with the lower ID; only the last two form a separate zone.
    trips = [make_trip(n, "2022-01-01", 600, n, n + 1) for n in range(99)]
    zones_df = routes.station_zones(
        spark, inputs(trips, [make_station(n, None) for n in range(101)])
    )
    assert collect_sorted_rows(zones_df) == [
        *((n, 0, 98) for n in range(98)),
        (98, 98, 2),
        (99, 98, 2),
        (100, 100, 1),
    ]

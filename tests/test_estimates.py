"""Estimates meet their stated accuracy, and test-period data never leaks into model training."""

import random
from datetime import date
from functools import partial

import numpy as np
import pandas as pd
import pytest

from spokeflow.operators import clusters
from spokeflow.plans import estimates, fleet, models
from tests.support import (
    to_epoch_micros,
    collect_sorted_rows,
    run_sql,
    sample_dir,
    make_station,
    make_trip,
)

DAY = pd.Timedelta(days=1)
ROUTE_COLUMNS = ["start_station_id", "end_station_id"]


def load_valid_trips(input_dir: str) -> pd.DataFrame:
    trips = run_sql(input_dir, models.DATED_TRIPS_SQL).to_pandas(date_as_object=False)
    return trips.assign(
        date=trips.trip_start,
        trip_hour=trips.trip_start_ts.dt.hour,
        station_id=trips.start_station_id,
    )


def run_query_as_pandas(query, spark, input_dir: str) -> pd.DataFrame:
    return query(spark, input_dir).toArrow().to_pandas(date_as_object=False)


@pytest.fixture(params=["sample", "messy"])
def folder(request, messy_dir):
    return sample_dir("sf0.01") if request.param == "sample" else messy_dir


def test_approx_distinct_bikes_and_routes_are_within_tolerance(spark, folder):
    trips = load_valid_trips(folder)
    periods = {"All": trips}
    for pattern in ("%Y", "%Y-%m"):
        periods.update(list(trips.groupby(trips.date.dt.strftime(pattern))))
    actual = collect_sorted_rows(estimates.approx_active_bikes_routes(spark, folder))
    assert [row[0] for row in actual] == sorted(periods)
    for period, trip_count, bike_count, route_count in actual:
        assert trip_count == len(periods[period])
        assert bike_count == pytest.approx(
            periods[period].bike_id.nunique(), rel=0.03, abs=1
        )
        assert route_count == pytest.approx(
            len(periods[period].groupby(ROUTE_COLUMNS).size()), rel=0.03, abs=1
        )


def test_approx_distinct_counts_are_zero_for_null_keys(spark, inputs):
    actual = estimates.approx_active_bikes_routes(
        spark, inputs([make_trip(1, "2022-01-01", origin=None, bike_id=None)])
    )
    assert collect_sorted_rows(actual) == [
        ("2022", 1, 0, 0),
        ("2022-01", 1, 0, 0),
        ("All", 1, 0, 0),
    ]


def test_approx_duration_quantiles_are_within_rank_tolerance(spark, folder):
    durations = dict(list(load_valid_trips(folder).groupby("station_id").duration))
    actual = collect_sorted_rows(estimates.approx_duration_quantiles(spark, folder))
    assert [row[:2] for row in actual] == [
        (station_id, len(values)) for station_id, values in durations.items()
    ]
    for station_id, count, *quantiles in actual:
        assert quantiles == sorted(quantiles)
        for probability, seconds in zip((0.5, 0.9, 0.99), quantiles):
            assert (durations[station_id] == seconds).any()
            assert (durations[station_id] < seconds).sum() <= (
                probability + 0.005
            ) * count + 1
            assert (durations[station_id] <= seconds).sum() >= (
                probability - 0.005
            ) * count - 1


def test_frequent_routes_match_exact_counts(spark, folder):
    counts = load_valid_trips(folder).groupby(ROUTE_COLUMNS).size()
    expected = [
        (*route, count, counts.sum())
        for route, count in counts[counts * 1000 >= counts.sum()].items()
    ]
    assert (
        collect_sorted_rows(estimates.approx_frequent_routes(spark, folder)) == expected
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
@pytest.mark.parametrize(
    "query, key, series",
    [
        (estimates.hourly_demand_forecast, "trip_hour", 24),
        (estimates.station_demand_forecast, "station_id", 800),
    ],
)
def test_forecasts_beat_mean_and_seasonal_naive_baselines(
    spark, scale, query, key, series
):
    trips = load_valid_trips(sample_dir(scale))
    forecast = run_query_as_pandas(query, spark, sample_dir(scale))
    first_test_date = trips.date.max() - 27 * DAY
    counts = trips.groupby(["date", key]).size()
    assert len(forecast.groupby(["date", key])) == len(forecast) == 28 * series
    assert (
        forecast.actual_trips.tolist()
        == counts.reindex(zip(forecast.date, forecast[key]), fill_value=0).tolist()
    )

    mean_baseline = (
        (trips.date < first_test_date).sum()
        / series
        / ((first_test_date - trips.date.min()) / DAY)
    )
    last_week = (
        first_test_date - 7 * DAY + (forecast.date - first_test_date) % (7 * DAY)
    )
    seasonal_baseline = counts.reindex(
        zip(last_week, forecast[key]), fill_value=0
    ).to_numpy()

    def sum_squared_errors(predicted) -> float:
        return ((forecast.actual_trips - predicted) ** 2).sum()

    assert (forecast.predicted_trips >= 0).all()
    assert sum_squared_errors(forecast.predicted_trips) <= min(
        0.9 * sum_squared_errors(mean_baseline), sum_squared_errors(seasonal_baseline)
    )


def test_steady_weekly_pattern_is_forecast_exactly(spark, inputs):
    days = pd.date_range("2022-01-01", periods=28 + 70)
    trips = [
        make_trip(1, f"{day:%F} 08:00")
        for day in days
        for _ in range(1 + day.weekday())
    ]
    for query in (estimates.hourly_demand_forecast, estimates.station_demand_forecast):
        forecast = run_query_as_pandas(query, spark, inputs(trips))
        assert forecast.predicted_trips.tolist() == pytest.approx(
            forecast.actual_trips.tolist()
        )

        future_forecast = run_query_as_pandas(
            partial(query, backtest=False),
            spark,
            inputs([*trips, make_trip(2, start=0)]),
        )
        daily_totals = future_forecast.groupby("date").predicted_trips.sum()
        assert future_forecast.actual_trips.isna().all()
        assert list(daily_totals.index) == list(
            pd.date_range(days[-1] + DAY, periods=28)
        )
        assert daily_totals.tolist() == pytest.approx(
            [1 + day.weekday() for day in daily_totals.index]
        )


def test_duration_model_beats_median_baseline(spark):
    trips = load_valid_trips(sample_dir("sf0.001")).dropna(subset=ROUTE_COLUMNS)
    is_test = trips.date > trips.date.max() - 90 * DAY
    predictions = run_query_as_pandas(
        estimates.trip_duration_model, spark, sample_dir("sf0.001")
    )
    assert sorted(predictions.rental_id) == sorted(trips.rental_id[is_test])
    baseline_mae = (
        (predictions.duration - trips.duration[~is_test].median()).abs().mean()
    )
    assert (
        predictions.duration - predictions.predicted_seconds
    ).abs().mean() <= 0.85 * baseline_mae


@pytest.mark.parametrize(
    "query, columns",
    [
        (estimates.hourly_demand_forecast, ("date", "trip_hour", "predicted_trips")),
        (estimates.station_demand_forecast, ("date", "station_id", "predicted_trips")),
        (estimates.trip_duration_model, (*ROUTE_COLUMNS, "predicted_seconds")),
    ],
)
@pytest.mark.parametrize("history_days", [0, 1, 500])
def test_predictions_are_finite_non_negative_and_independent_of_test_data(
    spark, inputs, query, columns, history_days
):
    days = pd.date_range(end="2022-11-30", periods=history_days)
    train_trips = [
        make_trip(n, f"{day:%F} 08:00", 300 + n, 1 + n % 2, 2 + n % 3)
        for n, day in enumerate(days)
    ]

    def get_predictions(copies: int, duration: int) -> list[tuple]:
        test_trips = [
            make_trip(0, "2022-12-31 08:00", duration, *route)
            for route in [(1, 2), (5, 4), (5, 5)] * copies
        ]
        rows = collect_sorted_rows(
            query(spark, inputs(train_trips + test_trips)), *columns
        )
        return sorted({(*keys, round(predicted, 6)) for *keys, predicted in rows})

    predictions = get_predictions(1, 60)
    assert predictions == get_predictions(9, 9000)
    assert predictions and all(0 <= row[-1] < np.inf for row in predictions)


def test_clusters_are_a_fixed_point_of_k_means(spark, folder):
    trips = load_valid_trips(folder)
    counts = pd.crosstab(trips.station_id, trips.trip_hour)
    profiles = counts.div(counts.sum(axis=1), axis=0).to_numpy()
    actual = run_query_as_pandas(
        estimates.station_usage_clusters, spark, folder
    ).sort_values("station_id")
    assert actual.departures.tolist() == counts.sum(axis=1).tolist()
    assert set(actual.cluster_id) == {0, 1, 2, 3}

    centroids = np.array(
        [profiles[actual.cluster_id == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert actual.center_distance.tolist() == pytest.approx(
        distances[np.arange(len(actual)), actual.cluster_id]
    )
    assert actual.center_distance.tolist() == pytest.approx(distances.min(axis=1))
    assert (actual.center_distance**2).sum() <= 0.9 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize("distinct_profiles", [1, 3, 4])
def test_up_to_k_distinct_profiles_each_get_a_cluster(spark, inputs, distinct_profiles):
    hours = [min(n, distinct_profiles - 1) for n in range(40)]
    trips = [
        make_trip(n, f"2022-01-01 0{hour}:00", origin=n) for n, hour in enumerate(hours)
    ]
    actual = run_query_as_pandas(
        estimates.station_usage_clusters,
        spark,
        inputs(trips, [make_station(n, None) for n in range(40)]),
    )
    assert set(actual.cluster_id) == set(range(distinct_profiles))
    assert actual.center_distance.max() == 0


@pytest.mark.parametrize(
    "query",
    [
        estimates.approx_active_bikes_routes,
        estimates.approx_duration_quantiles,
        estimates.approx_frequent_routes,
        estimates.hourly_demand_forecast,
        estimates.station_demand_forecast,
        estimates.trip_duration_model,
        estimates.station_usage_clusters,
        fleet.unmet_demand_estimate,
    ],
)
def test_returns_no_rows_without_valid_trips(spark, inputs, query):
    assert (
        collect_sorted_rows(
            query(
                spark,
                inputs([make_trip(1, None), make_trip(2, "2022-01-01", duration=5)]),
            )
        )
        == []
    )


def test_shortages_account_for_trips_and_relocations(spark, inputs):
    # Bike 1 fills station 1's only dock for two hours. Bike 2 is relocated from it halfway through its idle time.
    rides = [
        (1, "08:00", 2, 1),
        (1, "11:00", 1, 2),
        (2, "13:00", 2, 1),
        (2, "18:00", 2, 2),
    ]
    trips = [
        make_trip(1, f"2022-01-01 {start}", 3600, origin, destination, bike_id=bike)
        for bike, start, origin, destination in rides * 2
    ]
    input_dir = inputs(
        [*trips, make_trip(9, None), make_trip(9, "2022-01-01", bike_id=None)],
        [make_station(1, "A", 1), make_station(2, "B")],
    )
    shortages = fleet.unmet_demand_estimate(spark, input_dir)
    assert collect_sorted_rows(
        shortages,
        "began_at",
        "station_id",
        "state",
        "hours",
        "ongoing",
        "observed_trips",
    ) == [
        (to_epoch_micros("2022-01-01 09:00"), 1, "full", 2, False, 2),
        (to_epoch_micros("2022-01-01 11:00"), 1, "empty", 3, False, 1),
        (to_epoch_micros("2022-01-01 14:00"), 1, "full", 2, False, 2),
        (to_epoch_micros("2022-01-01 16:00"), 1, "empty", 3, True, 1),
    ]


def test_shortages_are_clipped_to_station_service_dates(spark, inputs):
    rides = [("01 08:00", 2, 1), ("02 08:00", 1, 2), ("09 08:00", 2, 2)]
    service_dates = {"install_date": date(2022, 1, 4), "removal_date": date(2022, 1, 5)}
    input_dir = inputs(
        [make_trip(1, f"2022-01-{start}", 3600, *route) for start, *route in rides],
        [make_station(1, "A") | service_dates],
    )
    shortages = collect_sorted_rows(
        fleet.unmet_demand_estimate(spark, input_dir),
        "began_at",
        "ended_at",
        "ongoing",
        "weak_estimate",
    )
    assert shortages == [
        (to_epoch_micros("2022-01-04"), to_epoch_micros("2022-01-06"), False, True)
    ]


def test_clustering_raises_if_it_does_not_converge(spark, handmade_dir, monkeypatch):
    monkeypatch.setattr(clusters, "MAX_ITERATIONS", 1)
    monkeypatch.setattr(clusters, "MAX_ATTEMPTS", 1)
    with pytest.raises(RuntimeError, match="did not settle"):
        estimates.station_usage_clusters(spark, handmade_dir)


def test_unmet_demand_is_estimated_from_observed_trips(spark, inputs):
    # Simulate a bike-share system with known true demand, including attempts at empty or full stations.
    rng = random.Random(5)
    capacities = [3, 3, *[200] * 8]
    docked_bikes = [
        list(range(100 * n, 100 * n + (1 if n < 2 else 25))) for n in range(10)
    ]
    trips, lost_rentals, lost_returns = [], 0, 0
    for minute in range(0, 120 * 1440, 2):
        if rng.random() > (0.6 if 6 <= minute // 60 % 24 < 20 else 0.1):
            continue
        origin, destination = rng.sample(range(10), 2)
        if not docked_bikes[origin]:
            lost_rentals += origin < 2
            continue
        bike = docked_bikes[origin].pop(0)
        if len(docked_bikes[destination]) == capacities[destination]:
            lost_returns += 1
            destination = rng.randrange(2, 10)
        docked_bikes[destination].append(bike)
        trips.append(
            make_trip(
                minute,
                to_epoch_micros("2022-01-01") + minute * 60_000_000,
                60,
                origin,
                destination,
                bike_id=bike,
            )
        )

    input_dir = inputs(
        trips,
        [make_station(n, None, capacity) for n, capacity in enumerate(capacities)],
    )
    small_stations = run_query_as_pandas(
        fleet.unmet_demand_estimate, spark, input_dir
    ).query("station_id < 2")
    assert small_stations.lost_rentals.sum() == pytest.approx(lost_rentals, rel=0.15)
    assert small_stations.lost_returns.sum() == pytest.approx(lost_returns, rel=0.15)

"""Tests for outage detection, suspect bikes and capacity sizing on synthetic data with known results."""

import random
from datetime import date

import pytest

from spokeflow.plans import routes, upkeep
from tests.support import to_epoch_micros, collect_sorted_rows, make_station, make_trip


def make_round_trips(station_id: int, days, per_day: int = 3) -> list[dict]:
    return [
        make_trip(None, f"2022-03-{day:02} 12:00", 600, station_id, station_id)
        for day in days
    ] * per_day


def test_outages_exclude_new_stations_low_traffic_and_data_gaps(spark, inputs):
    days_with_data = [*range(1, 21), *range(26, 31)]
    trips = [
        *make_round_trips(1, days_with_data, per_day=20),
        *make_round_trips(2, [day for day in days_with_data if not 5 <= day <= 10]),
        *make_round_trips(3, range(1, 16)),
        *make_round_trips(4, range(27, 31)),
        *make_round_trips(5, [2, 18], per_day=1),
        make_trip(None, 0, 600, 4, 4),
    ]
    outages_df = upkeep.station_outages(spark, inputs(trips)).drop(
        "expected_departures", "p_value"
    )
    assert collect_sorted_rows(outages_df) == [
        (2, date(2022, 3, 5), date(2022, 3, 10), 6, False),
        (3, date(2022, 3, 16), date(2022, 3, 30), 15, True),
    ]


def make_healthy_baseline_trips() -> list[dict]:
    """Generate 100 days of trips for 40 stations with no outages and 300 bikes with equal round-trip probability."""
    rng, trips = random.Random(7), []
    for _ in range(9_000):
        start = to_epoch_micros("2022-01-01") + rng.randrange(100 * 86_400) * 1_000_000
        origin, destination = rng.sample(range(40), 2)
        trips.append(
            make_trip(
                None, start, 180, origin, origin if rng.random() < 0.05 else destination
            )
        )
        trips[-1]["bike_id"] = rng.randrange(300)
    return trips


def test_random_variation_produces_no_false_positives(spark, inputs):
    input_dir = inputs(
        make_healthy_baseline_trips(), [make_station(n, None) for n in range(40)]
    )
    assert (
        collect_sorted_rows(upkeep.suspect_bikes(spark, input_dir))
        == collect_sorted_rows(upkeep.station_outages(spark, input_dir))
        == []
    )


def test_detects_faulty_bike_and_outage_despite_random_variation(spark, inputs):
    outage_range = range(to_epoch_micros("2022-02-01"), to_epoch_micros("2022-02-15"))
    trips = [
        row
        for row in make_healthy_baseline_trips()
        if row["start_station_id"] != 7 or row["start_date"] not in outage_range
    ]
    trips += [
        make_trip(None, "2022-03-01", 180, 1, 1, bike_id=bike_id)
        for bike_id in [5] * 12 + [999]
    ]
    input_dir = inputs(trips, [make_station(n, None) for n in range(40)])
    assert collect_sorted_rows(
        upkeep.suspect_bikes(spark, input_dir), "rank", "bike_id"
    ) == [(1, 5)]
    ((station_id, start_date, end_date, *_),) = collect_sorted_rows(
        upkeep.station_outages(spark, input_dir)
    )
    assert (
        station_id == 7
        and start_date <= date(2022, 2, 1)
        and end_date >= date(2022, 2, 14)
    )


def test_fleet_utilization_counts_each_bike_once_per_day(spark, inputs):
    trips = [
        make_trip(1, "2022-03-01"),
        make_trip(2, "2022-03-31"),
        make_trip(3, "2022-03-31 09:00"),
    ]
    input_dir = inputs(
        [
            *trips,
            make_trip(4, "2022-03-31", bike_id=2),
            make_trip(5, "2022-03-02", bike_id=None),
        ]
    )
    assert collect_sorted_rows(upkeep.fleet_utilization(spark, input_dir)) == [
        (2022, 3, 2, 3, 4, 1.33, 13.33)
    ]


@pytest.mark.parametrize("percent_of_days, needed", [(50, 10), (95, 19), (96, 20)])
def test_dock_sizing_uses_percentile_of_daily_demand(
    spark, inputs, percent_of_days, needed
):
    input_dir = inputs(
        [
            make_trip(None, f"2022-03-{day:02} 08:00")
            for day in range(1, 21)
            for _ in range(day)
        ]
    )
    sizing_df = upkeep.dock_sizing(spark, input_dir, percent_of_days)
    assert collect_sorted_rows(
        sizing_df, "docks_count", "docks_needed", "spare_docks"
    ) == [(n, needed, n - needed) for n in (10, 20)]


def test_commute_requires_weekday_morning_outbound_and_evening_return(spark, inputs):
    friday_trips = [make_trip(None, "2022-03-04 09:59")] * 3 + [
        make_trip(None, "2022-03-04 16:00", 600, 2, 1)
    ] * 2
    saturday_trips = [
        make_trip(None, "2022-03-05 08:00"),
        make_trip(None, "2022-03-05 17:00", 600, 2, 1),
    ]
    one_way_trips = [
        make_trip(None, f"2022-03-04 {hour}:00", 600, 1, 3) for hour in ("08", "17")
    ]
    assert collect_sorted_rows(
        routes.commuter_corridors(
            spark, inputs(friday_trips + saturday_trips + one_way_trips)
        )
    ) == [(1, 1, "Alder Road, North", 2, "Birch Lane, North", 3, 2, 2)]

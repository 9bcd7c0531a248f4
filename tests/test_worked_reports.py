"""Tests for reports against hand-calculated results, covering ties, nulls and boundary values."""

import math
from datetime import date, timedelta

import pytest

from spokeflow.plans import diagnostics, durations, models, routes, trends, utilization
from spokeflow.plans.dock_status import dock_availability, sensed_shortages
from tests.support import to_epoch_micros, collect_sorted_rows, make_station, make_trip


def test_baseline_is_same_weekday_median_of_prior_eight_weeks_including_zeros(
    spark, inputs
):
    start_date = date(2022, 1, 1)
    weekly_counts = [5, 0, 1, 2, 2, 0, 9, 1, 3]
    trips = [
        make_trip(None, str(start_date + timedelta(weeks=week)))
        for week, count in enumerate(weekly_counts)
        for _ in range(count)
    ]
    daily_rows = collect_sorted_rows(
        trends.daily_demand_vs_baseline(
            spark, inputs([*trips, make_trip(1, "2022-02-27"), make_trip(2, None)])
        )
    )
    assert len(daily_rows) == 58 and daily_rows[-1][0] == date(2022, 2, 27)
    assert [row[1:] for row in daily_rows[-3:]] == [
        (0, None, None),
        (3, 1.5, 2),
        (1, 0, None),
    ]


def test_travel_time_percentiles_interpolate_and_speed_requires_both_locations(
    spark, inputs
):
    trips = [
        make_trip(1, "2022-01-01", seconds)
        for seconds in (59, 60, 300, 300, 14400, 14401)
    ]
    trips += [
        make_trip(2, "2022-01-01", destination=station_id)
        for station_id in (1, 4, None)
    ]
    distance_km = 6371 * math.radians(0.01)
    assert collect_sorted_rows(routes.route_travel_times(spark, inputs(trips))) == [
        pytest.approx((1, 2, 4, 300, 300 + 0.7 * 14100, distance_km, distance_km * 12)),
        (1, 4, 1, 600, 600, None, None),
    ]


def test_area_flows_keep_empty_string_areas_and_exclude_nulls(spark, inputs):
    stations = [
        make_station(1, "A, North, Far"),
        make_station(2, "B,  north "),
        make_station(3, "C,"),
        make_station(4, "D"),
    ]
    trips = [
        make_trip(1, "2022-01-01", origin=1, destination=station_id)
        for station_id in (1, 2, 2, 3, 4, None)
    ]
    flows = collect_sorted_rows(routes.area_flow_matrix(spark, inputs(trips, stations)))
    assert flows == [
        ("North", "", 1, 25),
        ("North", "North", 1, 25),
        ("North", "north", 2, 50),
    ]


def test_box_plot_stats_use_hourly_mean_durations_up_to_one_hour(spark, inputs):
    seconds_by_hour = [
        (0, 300),
        (0, 900),
        (1, 600),
        (2, 1200),
        (3, 3600),
        (4, 3601),
        (5, None),
    ]
    input_dir = inputs(
        [
            make_trip(1, f"2022-01-01 0{hour}:00", seconds)
            for hour, seconds in seconds_by_hour
        ]
    )
    assert collect_sorted_rows(durations.duration_box_stats(spark, input_dir)) == [
        (4, 10, 10, 15, 30, 60, 25)
    ]


def test_profile_averages_only_hours_with_trips_across_years(spark, inputs):
    trips = [make_trip(1, "2021-01-01 23:00")] * 3 + [
        make_trip(None, "2022-03-31 23:59"),
        make_trip(2, "2022-04-01 00:00"),
    ]
    profile = collect_sorted_rows(trends.quarter_hour_profile(spark, inputs(trips)))
    assert len(profile) == 96 and [row for row in profile if row[2]] == [
        (1, 23, 1.5),
        (2, 0, 1),
    ]


def test_available_periods_filter_months_by_route_window_and_years_by_hourly_mean_duration(
    spark, inputs
):
    intervals = [
        ("2020-05-01", 3601),
        ("2021-02-28", 3600),
        ("2021-03-15", 7200),
        ("2022-03-01", 7200),
        ("2022-03-15", 5),
    ]
    periods = collect_sorted_rows(
        trends.available_periods(
            spark, inputs([make_trip(1, *interval) for interval in intervals])
        )
    )
    assert periods == [
        ("month", "2021-03", 2021, 3),
        ("month", "2022-03", 2022, 3),
        ("year", "2021", 2021, None),
    ]


def test_imbalance_is_ranked_per_month_and_hour_with_name_tiebreaker(spark, inputs):
    stations = [
        make_station(1, "B", 10),
        make_station(2, "A", 10),
        make_station(3, "No docks", 0),
    ]
    trips = [
        make_trip(1, "2022-01-01 08:00"),
        make_trip(2, "2022-01-31 08:59"),
        make_trip(3, "2022-01-31 08:59"),
    ]
    input_dir = inputs(
        [*trips, make_trip(4, "2022-01-31 09:00", origin=3, destination=1)], stations
    )
    imbalance_df = utilization.imbalance_by_month_hour(spark, input_dir)
    ranked_rows = collect_sorted_rows(
        imbalance_df, "trip_hour", "rank", "station_id", "utilization_net"
    )
    assert ranked_rows == [(8, 1, 2, 0.15), (8, 2, 1, -0.15), (9, 1, 1, 0.1)]


def test_invalid_timestamps_count_toward_bike_usage_but_not_first_or_last_seen(
    spark, inputs
):
    trips = [
        make_trip(1, 0, 60),
        make_trip(1, 1, 59),
        make_trip(2, "2022-01-01", 14400),
        make_trip(3, None, 100),
    ]
    input_dir = inputs(
        [
            *trips,
            make_trip(4, -1, None, bike_id=2),
            make_trip(5, "2022-01-01", bike_id=None),
        ]
    )
    bikes = collect_sorted_rows(models.dim_bikes(spark, input_dir))
    assert bikes == [
        (1, 4, 1, to_epoch_micros("2022-01-01"), 3, 14560),
        (2, 1, None, None, 0, 0),
    ]


def test_duplicate_rentals_distinguish_versions_by_case_and_null_position(
    spark, inputs
):
    base_trips = (
        [make_trip(1, None)] * 2 + [make_trip(None, None)] * 2 + [make_trip(9, None)]
    )
    name_variants = [
        make_trip(2, None, start_station_name=name)
        for name in ("Depot", "Depot", "depot", "", None)
    ]
    null_variants = [
        make_trip(3, None, origin=7, destination=None),
        make_trip(3, None, origin=None, destination=7),
    ]
    duplicates = collect_sorted_rows(
        diagnostics.duplicate_rentals(
            spark, inputs(base_trips + name_variants + null_variants)
        )
    )
    assert duplicates == [(1, 2, 1, False), (2, 5, 4, True), (3, 2, 2, True)]


def test_unknown_station_ids_and_repairs_are_counted_per_trip_endpoint(spark, inputs):
    trips = [
        make_trip(
            1,
            "2022-01-31 23:59",
            origin=99,
            destination=99,
            start_station_name=" DEPOT\t",
        ),
        make_trip(
            2, "2022-01-01", None, origin=99, destination=None, end_station_name="Depot"
        ),
        make_trip(3, None, origin=1, destination=-1),
    ]
    assert collect_sorted_rows(
        diagnostics.unknown_station_ids(spark, inputs(trips))
    ) == [
        ("end", -1, 1, 0, None, None),
        ("end", 99, 1, 0, date(2022, 1, 31), date(2022, 1, 31)),
        ("start", 99, 2, 1, date(2022, 1, 1), date(2022, 1, 31)),
    ]
    assert collect_sorted_rows(
        diagnostics.station_repair_report(spark, inputs(trips))
    ) == [
        (None, None, "end", 1, 0, 0, 1, 100),
        (None, None, "start", 1, 1, 0, 0, 0),
        (2022, 1, "end", 2, 0, 1, 1, 50),
        (2022, 1, "start", 2, 0, 1, 1, 50),
    ]


def test_readings_are_forward_filled_except_for_corrections_and_sensor_gaps(
    spark, inputs
):
    counts = [
        (0, 0, 9),
        (1, 5, 4),
        (1, 0, 9),
        (4, 5, 4),
        (5, 9, 0),
        (6, 9, 0),
        (10, -1, 3),
        (11, 0, 0),
        (13, 0, 0),
    ]
    readings = [
        dict(
            reading_id=n,
            station_id=1,
            read_at=to_epoch_micros(f"2022-01-01 {hour:02}:00"),
            bikes=bikes,
            free_docks=docks,
        )
        for n, (hour, bikes, docks) in enumerate(counts)
    ]
    input_dir = inputs(dock_status=readings * 2)
    periods = collect_sorted_rows(
        sensed_shortages(spark, input_dir), "state", "hours", "ongoing"
    )
    assert periods == [("empty", 4, False), ("full", 1, False), ("locked", 2, True)]
    assert collect_sorted_rows(dock_availability(spark, input_dir)) == [
        (1, date(2022, 1, 1), 8, 50, 12.5, 25)
    ]

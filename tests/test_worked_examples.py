"""Tests for error-prone business rules against hand-calculated results."""

from collections import Counter
from datetime import date

import pytest

from spokeflow.functions.dates import FIRST_DAY, FIRST_MICROS, LAST_DAY, LAST_MICROS
from spokeflow.operators import staging
from spokeflow.operators.exploration import YEAR_10000_MICROS
from spokeflow.operators.stations import station_capacity_kpis
from spokeflow.plans import (
    analytics,
    diagnostics,
    durations,
    exploration,
    fleet,
    models,
    routes,
    stations,
    streams,
    trends,
    utilization,
)
from spokeflow.sources.inputs import STATIONS, read_source
from tests.support import to_epoch_micros, collect_sorted_rows, make_station, make_trip


def test_station_resolves_by_id_then_name_otherwise_null(spark, handmade_dir):
    staged_trips = models.stg_cycle_hire(spark, handmade_dir).toArrow()
    start_rows = collect_sorted_rows(
        staged_trips, "rental_id", "start_station_id", "start_station_id_replaced"
    )
    end_rows = collect_sorted_rows(
        staged_trips, "rental_id", "end_station_id", "end_station_id_replaced"
    )
    assert len(start_rows) == 12
    assert start_rows[2:6] == [
        (3, 1, True),
        (4, 2, True),
        (5, None, False),
        (6, 2, False),
    ]
    assert end_rows[5:7] == [(6, 4, True), (7, None, False)]


def test_duplicate_station_names_do_not_cause_join_fanout(spark, inputs):
    input_dir = inputs(
        [
            make_trip(
                1,
                "2022-01-01",
                origin=None,
                destination=9,
                start_station_name="twin",
                end_station_name="twin",
            )
        ],
        [make_station(9, "Twin"), make_station(7, " TWIN\t"), make_station(3, None)],
    )
    assert collect_sorted_rows(
        models.fact_trips(spark, input_dir), "start_station_id", "end_station_id"
    ) == [(7, 9)]


def test_date_dimension_has_observed_dates_and_one_null_row(spark, handmade_dir):
    rows = collect_sorted_rows(models.dim_dates(spark, handmade_dir))
    assert (len(rows), rows[0], rows[-2]) == (
        13,
        (None,) * 5,
        (date(2023, 1, 1), 2023, 1, 1, 1),
    )


def test_duration_bounds_are_inclusive_and_configurable(spark, handmade_dir):
    assert collect_sorted_rows(
        models.valid_trips(spark, handmade_dir), "rental_id"
    ) == [(n,) for n in range(1, 9)]
    assert collect_sorted_rows(
        models.valid_trips(spark, handmade_dir, 59, 60), "rental_id"
    ) == [(1,), (10,)]


def test_days_before_first_sunday_are_week_zero(spark, handmade_dir):
    weeks = collect_sorted_rows(
        analytics.weekly_summaries(spark, handmade_dir), "year", "week", "trip_count"
    )
    assert weeks == [
        (2022, 0, 1),
        (2022, 1, 1),
        (2022, 24, 4),
        (2022, 26, 1),
        (2023, 1, 1),
    ]


def test_invalid_trip_can_anchor_route_window(spark, handmade_dir):
    days = collect_sorted_rows(
        analytics.route_popularity(spark, handmade_dir), "year", "month", "day"
    )
    assert (len(days), days[0]) == (7, (2022, 1, 2))


def test_route_window_ending_on_leap_day_starts_on_february_28(spark, inputs):
    input_dir = inputs(
        [
            make_trip(1, "2023-02-27 23:59"),
            make_trip(2, "2023-02-28"),
            make_trip(3, "2024-02-29 12:00"),
        ]
    )
    assert collect_sorted_rows(
        analytics.route_popularity(spark, input_dir), "year", "day"
    ) == [(2023, 28), (2024, 29)]


def test_duration_band_boundaries(spark, handmade_dir):
    totals = Counter()
    for band, count in collect_sorted_rows(
        analytics.duration_band(spark, handmade_dir), "duration_band", "trip_count"
    ):
        totals[band] += count
    assert totals == {
        "Under 5 min": 1,
        "5-15 min": 2,
        "15-30 min": 2,
        "30-45 min": 1,
        "45-60 min": 1,
        "Over 60 min": 1,
    }


def test_return_to_origin_counts_round_trips(spark, handmade_dir):
    assert collect_sorted_rows(analytics.return_to_origin(spark, handmade_dir))[0] == (
        2022,
        1,
        1,
        2,
        50.0,
    )


def test_arrivals_are_attributed_to_departure_month(spark, handmade_dir):
    june_df = analytics.station_demand_supply_gap(spark, handmade_dir).filter(
        "month = 6"
    )
    assert collect_sorted_rows(
        june_df, "station_id", "trips_started", "trips_ended", "inflow_ratio_per_dock"
    ) == [
        (1, 0, 1, 0.1),
        (2, 2, 0, -0.1),
        (3, 1, 1, None),
        (4, 1, 2, 0.2),
    ]


def test_capacity_counts_only_stations_with_docks(spark, handmade_dir):
    stations_df = staging.stg_cycle_stations(read_source(spark, handmade_dir, STATIONS))
    assert collect_sorted_rows(station_capacity_kpis(stations_df)) == [
        (3, 35, pytest.approx(35 / 3))
    ]


def test_year_over_year_is_null_when_previous_year_is_missing(spark, inputs):
    input_dir = inputs(
        [
            make_trip(0, "2019-05-01"),
            *(make_trip(n, f"2021-{n:02}-01") for n in range(1, 13)),
        ]
    )
    assert collect_sorted_rows(trends.year_over_year(spark, input_dir)) == [
        (2021, 12, None, None, 10.0, None, None)
    ]


def test_earliest_year_is_fallback_and_tiebreaker_without_full_year(spark, inputs):
    input_dir = inputs([make_trip(1, "2020-05-01"), make_trip(2, "2021-05-01")])
    assert collect_sorted_rows(trends.latest_full_year(spark, input_dir)) == [
        (2020, False)
    ]
    assert collect_sorted_rows(trends.overview_kpis(spark, input_dir)) == [
        (1.0, 10.0, 2020, 1, 2020, 10.0)
    ]
    assert collect_sorted_rows(durations.duration_kpis(spark, input_dir)) == [
        (100.0, 10.0, None, None, None, None, None, 2020, 10.0)
    ]


def test_band_percentages_round_half_to_even(spark, inputs):
    trips = [
        make_trip(hour, f"2022-03-01 {hour:02}:00", 600 if hour else 300)
        for hour in range(16)
    ]
    distribution_df = durations.duration_band_distribution(
        spark, inputs([*trips, make_trip(99, "2021-03-01")]), year=2022
    )
    assert collect_sorted_rows(distribution_df, "band_order", "pct") == [
        (1, 6.2),
        (2, 93.8),
        (3, 0),
        (4, 0),
        (5, 0),
        (6, 0),
    ]


def test_least_used_stations_include_departure_only_stations(spark, inputs):
    input_dir = inputs(
        [
            make_trip(1, "2022-01-01", origin=4, destination=1),
            make_trip(2, "2022-01-01", origin=None, destination=1),
        ]
    )
    assert collect_sorted_rows(
        utilization.least_used_stations(spark, input_dir, n=1)
    ) == [(1, 4, "Depot", 0, 1, 1, 5)]


def test_net_flow_filters_by_hour_and_month(spark, handmade_dir):
    flows_df = utilization.hourly_net_flow(
        spark, handmade_dir, hour=23, year_month=202206
    )
    assert collect_sorted_rows(flows_df, "station_name", "day", "net_flow") == [
        ("Birch Lane, North", 30, -1),
        ("Depot", 30, 1),
    ]
    assert utilization.hourly_net_flow(
        spark, handmade_dir, hour=23, year_month=202201
    ).isEmpty()


def test_equivalent_ratios_tie_in_imbalance_ranking(spark, inputs):
    # Both ratios equal 0.1: 3 bikes in 1 day at 30 docks, and 1 bike per day for 5 days at 10 docks.
    trips = [
        make_trip(n, "2022-01-01 08:00", origin=None, destination=2) for n in range(3)
    ]
    trips += [
        make_trip(n, f"2022-01-0{n} 08:00", origin=1, destination=None)
        for n in range(1, 6)
    ]
    ranked_df = utilization.top_imbalanced_stations(
        spark, inputs(trips, [make_station(1, "B", 10), make_station(2, "A", 30)])
    )
    assert collect_sorted_rows(ranked_df, "rank", "station_label") == [
        (1, "A (30 docks)"),
        (2, "B (10 docks)"),
    ]


def test_traffic_in_range_includes_boundary_dates_and_idle_stations(
    spark, handmade_dir
):
    traffic_df = stations.station_traffic_in_range(
        spark, handmade_dir, date(2022, 6, 16), date(2022, 6, 30)
    )
    assert collect_sorted_rows(traffic_df, "station_id", "total_trips") == [
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 2),
        (5, 0),
    ]


def test_wide_route_matrix_matches_long_format(spark, messy_dir):
    wide_rows = routes.wide_route_matrix(spark, messy_dir, n=40).toArrow().to_pylist()
    cells = [
        (row["start_station_name"], *cell)
        for row in wide_rows
        for cell in list(row.items())[1:]
    ]
    cells = [
        (origin, column.removesuffix(" (2)"), trip_count)
        for origin, column, trip_count in cells
    ]
    assert sorted(cells) == collect_sorted_rows(
        routes.route_matrix(spark, messy_dir, n=40)
    )


def test_enriched_trips_exclude_invalid_start_times(spark, inputs):
    start_times = [None, -1, 0, 1, YEAR_10000_MICROS - 1, YEAR_10000_MICROS]
    input_dir = inputs(
        [make_trip(n, start, duration=None) for n, start in enumerate(start_times)]
    )
    assert collect_sorted_rows(
        exploration.enriched_trips(spark, input_dir), "rental_id", "hour", "weekday"
    ) == [(3, 0, 4), (4, 23, 5)]


def test_trips_spanning_midnight_count_on_both_dates(spark, inputs):
    intervals = [
        ("01 23:00", 1800),
        ("01 23:30", 3600),
        ("01 23:45", 900),
        ("04 23:00", 3600),
    ]
    input_dir = inputs(
        [make_trip(1, f"2022-01-{start}", seconds) for start, seconds in intervals]
    )
    assert collect_sorted_rows(fleet.peak_concurrent_trips(spark, input_dir)) == [
        (date(2022, 1, 1), 2, to_epoch_micros("2022-01-01 23:45")),
        (date(2022, 1, 2), 1, to_epoch_micros("2022-01-02 00:00")),
        (date(2022, 1, 4), 1, to_epoch_micros("2022-01-04 23:00")),
    ]


def test_max_end_timestamp_preserves_trip_order(spark, inputs):
    middle_trip = make_trip(
        2, "2022-01-01 09:00", origin=2, destination=3, end_date=LAST_MICROS
    )
    input_dir = inputs(
        [
            make_trip(1, "2022-01-01 08:00"),
            middle_trip,
            make_trip(3, "2022-01-01 10:00", origin=3, destination=4),
        ]
    )
    assert collect_sorted_rows(fleet.bike_relocations(spark, input_dir)) == []
    assert collect_sorted_rows(fleet.station_dwell_times(spark, input_dir)) == [
        (2, 1, 3000, 3000, 3000)
    ]


def test_trips_at_min_and_max_timestamps_are_counted_without_overflow(spark, inputs):
    first_trip = make_trip(
        1, None, 3600, 1, 2, start_date=FIRST_MICROS, end_date=FIRST_MICROS
    )
    input_dir = inputs(
        [
            first_trip,
            make_trip(
                2, None, 3600, 2, 1, start_date=LAST_MICROS, end_date=LAST_MICROS
            ),
        ]
    )
    assert collect_sorted_rows(
        fleet.station_dwell_times(spark, input_dir), "station_id", "max_seconds"
    ) == [(2, 2**64 / 1e6)]
    peaks_df = fleet.peak_concurrent_trips(spark, input_dir).selectExpr(
        "unix_date(date)", "peak_trips", "peak_at"
    )
    assert collect_sorted_rows(peaks_df) == [
        (FIRST_DAY, 1, FIRST_MICROS),
        (LAST_DAY, 1, LAST_MICROS),
    ]
    balances_df = fleet.station_daily_swing(spark, input_dir).selectExpr(
        "station_id", "unix_date(date)", "closing_balance"
    )
    assert collect_sorted_rows(balances_df) == [
        (1, FIRST_DAY, -1),
        (1, LAST_DAY, 1),
        (2, FIRST_DAY, 1),
        (2, LAST_DAY, -1),
    ]
    assert collect_sorted_rows(
        streams.stream_station_flow(spark, input_dir), "net_flow"
    ) == [(-1,), (-1,), (1,), (1,)]
    assert collect_sorted_rows(fleet.unmet_demand_estimate(spark, input_dir)) == []


def test_destination_columns_differing_only_by_case_do_not_collide(
    spark, inputs, tmp_path
):
    trips = [
        make_trip(1, "2022-01-01 08:00", origin=1, destination=station_id)
        for station_id in (1, 2, 2)
    ]
    wide_df = routes.wide_route_matrix(
        spark, inputs(trips, [make_station(1, "Twin"), make_station(2, "TWIN")])
    )
    wide_df.write.parquet(str(tmp_path / "wide"))
    stored_row = spark.read.parquet(str(tmp_path / "wide")).first()
    assert stored_row.asDict() == {
        "start_station_name": "Twin",
        "TWIN": 2,
        "Twin (2)": 1,
    }


def test_overlaps_are_detected_across_months_and_extreme_values_do_not_overflow(
    spark, inputs
):
    trips = [
        make_trip(1, "2022-01-01", 200 * 86_400),
        make_trip(2, "2022-02-01"),
        make_trip(3, "2022-06-01"),
        make_trip(4, "2022-12-01"),
        {"rental_id": 5, "duration": 2**62, "start_date": 2**62, "end_date": -(2**63)},
    ]
    conflicts_df = diagnostics.trip_time_conflicts(spark, inputs(trips))
    flags = collect_sorted_rows(
        conflicts_df,
        "rental_id",
        "ends_before_start",
        "duration_mismatch",
        "overlaps_earlier",
    )
    assert flags == [
        (2, False, False, True),
        (3, False, False, True),
        (5, True, True, False),
    ]


def test_unknown_station_id_maps_to_most_frequent_name_match(spark, inputs):
    # Synthetic station names, some deliberately misspelled.
    names = ["depot"] * 3 + ["Elm Row, South"] + ["Dpeot", None] * 2
    trips = [
        make_trip(None, None, origin=900, start_station_name=name) for name in names
    ] + [make_trip(None, None, origin=901)]
    assert collect_sorted_rows(
        diagnostics.station_id_aliases(spark, inputs(trips))
    ) == [(900, 4, 3, 75.0, 4)]


def test_shared_station_name_is_not_reported_as_conflict(spark, inputs):
    input_dir = inputs(
        [
            make_trip(
                1,
                "2022-01-01",
                origin=9,
                destination=3,
                start_station_name="twin",
                end_station_name="twin",
            )
        ],
        [make_station(9, "Twin"), make_station(7, "TWIN"), make_station(3, None)],
    )
    assert collect_sorted_rows(
        diagnostics.station_name_conflicts(spark, input_dir)
    ) == [(3, 7, 1, date(2022, 1, 1), date(2022, 1, 1))]

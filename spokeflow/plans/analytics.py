"""Analytics layer aggregates, computed directly from the input tables."""

from pyspark.sql import DataFrame, SparkSession

from spokeflow.operators import summaries
from spokeflow.operators.summaries import trip_measures
from spokeflow.plans._inputs import load_resolved_trips, load_unresolved_trips
from spokeflow.plans._sql import MEAN_MINUTES, rounded_quotient, extract_area
from spokeflow.plans.models import DATED_TRIPS_SQL, DIM_STATIONS_SQL, VALID_TRIPS_SQL

_MONTH = "year(trip_start) AS year, month(trip_start) AS month"
_PERIOD_FIGURES = f"""
count(rental_id) AS trip_count, {MEAN_MINUTES} AS avg_duration_minutes,
{rounded_quotient("min(duration)", "60")} AS min_duration_minutes"""


def daily_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip count and the mean, minimum and maximum duration per day."""
    return summaries.daily_summaries(
        trip_measures(load_unresolved_trips(spark, data_dir))
    )


DAILY_SUMMARIES_SQL = f"""
SELECT trip_start AS date, {_MONTH}, dayofweek(trip_start) + 1 AS weekday, {_PERIOD_FIGURES},
       {rounded_quotient("max(duration)", "60")} AS max_duration_minutes
FROM ({VALID_TRIPS_SQL})
GROUP BY trip_start
"""


def weekly_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip counts and durations per week. Weeks start on Sunday."""
    return summaries.weekly_summaries(
        trip_measures(load_unresolved_trips(spark, data_dir))
    )


WEEKLY_SUMMARIES_SQL = f"""
SELECT year(trip_start) AS year, strftime(trip_start, '%U')::BIGINT AS week, {_PERIOD_FIGURES}
FROM ({DATED_TRIPS_SQL})
GROUP BY ALL
"""


def monthly_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip counts and durations per calendar month."""
    return summaries.monthly_summaries(
        trip_measures(load_unresolved_trips(spark, data_dir))
    )


MONTHLY_SUMMARIES_SQL = (
    f"SELECT {_MONTH}, {_PERIOD_FIGURES} FROM ({DATED_TRIPS_SQL}) GROUP BY ALL"
)


def hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip count and mean duration per departure date and hour."""
    return summaries.hourly_counts(
        trip_measures(load_unresolved_trips(spark, data_dir))
    )


HOURLY_COUNTS_SQL = f"""
SELECT trip_start AS date, {_MONTH}, dayofweek(trip_start) + 1 AS weekday, hour(trip_start_ts) AS trip_hour,
       count(rental_id) AS trip_count, {MEAN_MINUTES} AS avg_duration_minutes
FROM ({DATED_TRIPS_SQL})
GROUP BY ALL
"""


def top_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return departures, arrivals and mean durations per station and month, with area, coordinates and dock count."""
    fact, stations = load_resolved_trips(spark, data_dir)
    return summaries.top_stations(trip_measures(fact), stations)


TOP_STATIONS_SQL = f"""
WITH trips AS ({DATED_TRIPS_SQL}),
departures AS (
    SELECT start_station_id AS station_id, {_MONTH}, count(*) AS started, {MEAN_MINUTES} AS minutes_from
    FROM trips GROUP BY ALL
),
arrivals AS (
    SELECT end_station_id AS station_id, {_MONTH}, count(*) AS ended, {MEAN_MINUTES} AS minutes_to
    FROM trips GROUP BY ALL
)
SELECT station_id, station_name, {extract_area("station_name")} AS station_area, latitude, longitude, docks_count,
       year, month, coalesce(started, 0) AS trips_started, coalesce(ended, 0) AS trips_ended,
       minutes_from AS avg_duration_from_station, minutes_to AS avg_duration_to_station
FROM (SELECT * FROM departures FULL JOIN arrivals USING (station_id, year, month))
JOIN ({DIM_STATIONS_SQL}) USING (station_id)
"""


def route_popularity(
    spark: SparkSession, data_dir: str, months: int = summaries.ROUTE_WINDOW_MONTHS
) -> DataFrame:
    """Return the trip count and mean duration per origin, destination, date and hour over the trailing `months`."""
    window_start = summaries.route_window_start(
        load_unresolved_trips(spark, data_dir), months
    )
    fact, stations = load_resolved_trips(spark, data_dir, first=window_start)
    return summaries.route_popularity(trip_measures(fact), stations, window_start)


ROUTE_POPULARITY_SQL = f"""
SELECT {_MONTH}, day(trip_start) AS day, hour(trip_start_ts) AS trip_hour,
       start_station_id, start_station_name, {extract_area("start_station_name")} AS start_station_area,
       end_station_id, end_station_name, {extract_area("end_station_name")} AS end_station_area,
       count(*) AS trip_count, {MEAN_MINUTES} AS avg_duration_minutes
FROM ({DATED_TRIPS_SQL})
WHERE trip_start >= (SELECT make_timestamp(max(start_date))::DATE - INTERVAL 1 YEAR FROM cycle_hire_raw)
GROUP BY ALL
"""


def trip_duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips in one-minute duration bins, by departure month and hour."""
    return summaries.trip_duration_histogram(
        trip_measures(load_unresolved_trips(spark, data_dir))
    )


TRIP_DURATION_HISTOGRAM_SQL = f"""
SELECT {_MONTH}, hour(trip_start_ts) AS trip_hour, floor(duration / 60 + 0.5)::BIGINT AS duration_minutes_bin,
       count(*) AS trip_count
FROM ({DATED_TRIPS_SQL})
GROUP BY ALL
"""


def duration_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each month's trips into six duration bands, with each band's share and mean duration."""
    return summaries.duration_band(
        trip_measures(load_unresolved_trips(spark, data_dir))
    )


DURATION_BAND_SQL = f"""
WITH bands(duration_band, shortest, longest) AS (
    VALUES ('Under 5 min', 0, 299), ('5-15 min', 300, 900), ('15-30 min', 901, 1800),
           ('30-45 min', 1801, 2700), ('45-60 min', 2701, 3600), ('Over 60 min', 3601, 14400)
),
totals AS (
    SELECT {_MONTH}, duration_band, count(*) AS trip_count, {MEAN_MINUTES} AS avg_duration_minutes
    FROM ({DATED_TRIPS_SQL}) JOIN bands ON duration BETWEEN shortest AND longest
    GROUP BY ALL
)
SELECT year, month, duration_band, trip_count, {rounded_quotient("100 * trip_count", "month_trips")} AS pct_of_total,
       avg_duration_minutes
FROM totals JOIN (SELECT year, month, sum(trip_count) AS month_trips FROM totals GROUP BY ALL) USING (year, month)
"""


def return_to_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly share of trips that start and end at the same station."""
    fact, _ = load_resolved_trips(spark, data_dir)
    return summaries.return_to_origin(trip_measures(fact))


RETURN_TO_ORIGIN_SQL = f"""
SELECT *, {rounded_quotient("100 * same_station_trips", "total_trips")} AS pct_same_station_trips
FROM (
    SELECT {_MONTH}, count(*) FILTER (start_station_id = end_station_id) AS same_station_trips, count(*) AS total_trips
    FROM ({DATED_TRIPS_SQL})
    GROUP BY ALL
)
"""


def station_demand_supply_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net inflow of bikes per station and month, in total and per dock."""
    return summaries.station_demand_supply_gap(top_stations(spark, data_dir))


STATION_DEMAND_SUPPLY_GAP_SQL = f"""
SELECT year, month, station_id, station_name, trips_started, trips_ended, trips_ended - trips_started AS net_inflow,
       {rounded_quotient("trips_ended - trips_started", "docks_count")} AS inflow_ratio_per_dock
FROM ({TOP_STATIONS_SQL})
"""

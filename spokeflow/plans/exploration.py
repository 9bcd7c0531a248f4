"""Exploratory analysis of all trips, with no duration filter. Weekdays use ISO numbering (Monday = 1)."""

from pyspark.sql import DataFrame, SparkSession

from spokeflow.operators import exploration
from spokeflow.plans._inputs import load_resolved_trips, load_unresolved_trips
from spokeflow.plans.models import FACT_TRIPS_SQL


def recent_trip_counts(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Count trips on each of the `n` latest start dates as a freshness check."""
    return exploration.recent_trip_counts(load_unresolved_trips(spark, data_dir), n)


RECENT_TRIP_COUNTS_SQL = """
SELECT make_timestamp(start_date)::DATE AS trip_start, count(*) AS cnt
FROM cycle_hire_raw
GROUP BY 1 ORDER BY 1 DESC NULLS LAST LIMIT 10
"""


def enriched_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips with a valid start time, enriched with start station name, hour and weekday."""
    return exploration.enriched_trips(*load_resolved_trips(spark, data_dir))


ENRICHED_TRIPS_SQL = f"""
SELECT rental_id, trip_start, trip_end, bike_id, start_station_id, end_station_id, start_station_name,
       trip_start_ts AS start_ts, hour(trip_start_ts) AS hour, isodow(trip_start) AS weekday
FROM ({FACT_TRIPS_SQL})
WHERE trip_start_ts > TIMESTAMP '1970-01-01' AND year(trip_start) < 10000
"""


def trips_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by hour of day."""
    return exploration.count_trips_by(
        exploration.filter_valid_start_times(load_unresolved_trips(spark, data_dir)),
        "hour",
    )


TRIPS_BY_HOUR_SQL = (
    f"SELECT hour, count(*) AS trip_count FROM ({ENRICHED_TRIPS_SQL}) GROUP BY ALL"
)


def trips_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by day of week."""
    return exploration.count_trips_by(
        exploration.filter_valid_start_times(load_unresolved_trips(spark, data_dir)),
        "weekday",
    )


TRIPS_BY_WEEKDAY_SQL = (
    f"SELECT weekday, count(*) AS trip_count FROM ({ENRICHED_TRIPS_SQL}) GROUP BY ALL"
)


def trips_by_station_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by start station name and hour of day."""
    return exploration.count_trips_by(
        enriched_trips(spark, data_dir), "start_station_name", "hour"
    )


TRIPS_BY_STATION_HOUR_SQL = f"""
SELECT start_station_name, hour, count(*) AS trip_count
FROM ({ENRICHED_TRIPS_SQL})
WHERE start_station_name IS NOT NULL
GROUP BY ALL
"""


def explore_trip_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by hour, by weekday, and by start station and hour in a single scan."""
    return exploration.trip_patterns(enriched_trips(spark, data_dir))


EXPLORE_TRIP_PATTERNS_SQL = f"""
SELECT breakdown, start_station_name, weekday, hour, trip_count
FROM (
    SELECT 'hour' AS breakdown, * FROM ({TRIPS_BY_HOUR_SQL})
    UNION ALL BY NAME SELECT 'weekday' AS breakdown, * FROM ({TRIPS_BY_WEEKDAY_SQL})
    UNION ALL BY NAME SELECT 'station_hour' AS breakdown, * FROM ({TRIPS_BY_STATION_HOUR_SQL})
)
"""

"""Maintenance and capacity planning queries for docks and bikes."""

from pyspark.sql import DataFrame, SparkSession

from spokeflow.operators import upkeep
from spokeflow.operators.fleet import station_daily_swing
from spokeflow.plans._inputs import load_resolved_trips, load_unresolved_trips
from spokeflow.plans._sql import rounded_quotient
from spokeflow.plans.fleet import STATION_DAILY_SWING_SQL
from spokeflow.plans.models import DATED_TRIPS_SQL, DIM_STATIONS_SQL, FACT_TRIPS_SQL


def station_outages(
    spark: SparkSession,
    data_dir: str,
    false_alarm_chance: float = upkeep.FALSE_ALARM_PROBABILITY,
) -> DataFrame:
    """Detect statistically significant gaps in departures, given each station's usual share of traffic."""
    trips_df, _ = load_resolved_trips(spark, data_dir)
    return upkeep.station_outages(trips_df, false_alarm_chance)


STATION_OUTAGES_SQL = f"""
WITH ends AS (
    SELECT trip_start AS date, start_station_id AS id FROM ({DATED_TRIPS_SQL})
    WHERE id IS NOT NULL AND date > DATE '1970-01-01'
),
network AS (SELECT date, count(*) AS traffic FROM ends GROUP BY 1),
stations AS (SELECT id, count(*) AS own_traffic, min(date) AS opened FROM ends GROUP BY 1),
silences AS (
    SELECT id, date AS seen, lead(date) OVER (PARTITION BY id ORDER BY date) AS seen_again,
           coalesce(seen_again - 1, max(date) OVER ()) AS last_idle_date
    FROM (SELECT DISTINCT * FROM ends)
)
SELECT * EXCLUDE (runs_tested), runs_tested * exp(-expected_departures) AS p_value FROM (
    SELECT id AS station_id, seen + 1 AS first_idle_date, last_idle_date, last_idle_date - seen AS idle_days,
           own_traffic * (SELECT sum(traffic) FROM network WHERE date > seen AND date <= last_idle_date)
               / (SELECT sum(traffic) FROM network WHERE date >= opened) AS expected_departures,
           seen_again IS NULL AS ongoing, (SELECT count(*) FROM silences) AS runs_tested
    FROM silences JOIN stations USING (id)
)
WHERE p_value <= 0.01
"""


def suspect_bikes(
    spark: SparkSession,
    data_dir: str,
    n: int = 20,
    false_alarm_chance: float = upkeep.FALSE_ALARM_PROBABILITY,
) -> DataFrame:
    """Return up to `n` bikes with significantly more immediate returns than expected, ranked for inspection."""
    trips_df, _ = load_resolved_trips(spark, data_dir)
    return upkeep.suspect_bikes(trips_df, n, false_alarm_chance)


SUSPECT_BIKES_SQL = f"""
WITH bikes AS (
    SELECT bike_id, count(*) AS rentals,
           count(*) FILTER (start_station_id = end_station_id AND duration BETWEEN 0 AND 180) AS false_starts
    FROM ({FACT_TRIPS_SQL})
    WHERE COLUMNS('bike_id|duration|station_id') IS NOT NULL
    GROUP BY 1
)
SELECT row_number() OVER (ORDER BY log_tail, bike_id) AS rank, bike_id, rentals, k AS false_starts,
       mean AS expected_false_starts, (SELECT count(*) FROM bikes) * exp(log_tail) AS p_value
FROM (
    SELECT *, CASE WHEN k > mean THEN k - mean + k * ln(mean / k) - ln(sqrt(2 * pi() * k) * (1 - mean / (k + 1))) END
        AS log_tail
    FROM (SELECT *, false_starts AS k, rentals * (sum(false_starts) OVER () / sum(rentals) OVER ()) AS mean FROM bikes)
)
WHERE (SELECT count(*) FROM bikes) * exp(log_tail) <= 0.01
QUALIFY rank <= 20
"""


def fleet_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly active bike counts, with trips and minutes ridden per active bike-day."""
    return upkeep.fleet_utilization(load_unresolved_trips(spark, data_dir))


FLEET_UTILIZATION_SQL = f"""
SELECT * EXCLUDE (seconds), {rounded_quotient("trip_count", "bike_days")} AS trips_per_bike_day,
       {rounded_quotient("seconds", "60 * bike_days")} AS minutes_per_bike_day
FROM (
    SELECT year(trip_start) AS year, month(trip_start) AS month, count(DISTINCT bike_id) AS active_bikes,
           count(DISTINCT (bike_id, trip_start)) AS bike_days, count(*) AS trip_count, sum(duration) AS seconds
    FROM ({DATED_TRIPS_SQL})
    WHERE bike_id IS NOT NULL
    GROUP BY ALL
)
"""


def dock_sizing(
    spark: SparkSession, data_dir: str, percent_of_days: int = 95
) -> DataFrame:
    """Compare each station's capacity with the docks needed to avoid rebalancing on the given percentage of days."""
    trips_df, stations_df = load_resolved_trips(spark, data_dir)
    return upkeep.dock_sizing(
        station_daily_swing(trips_df, stations_df), stations_df, percent_of_days
    )


DOCK_SIZING_SQL = f"""
SELECT station_id, station_name, docks_count, count(*) AS active_days,
       list(swing ORDER BY swing)[(95 * count(*) + 99) // 100] AS docks_needed, max(swing) AS max_swing,
       docks_count - docks_needed AS spare_docks
FROM ({STATION_DAILY_SWING_SQL}) JOIN ({DIM_STATIONS_SQL}) USING (station_id)
GROUP BY station_id, station_name, docks_count
"""

"""Fleet movement, utilisation and rebalancing."""

from pyspark.sql import DataFrame, SparkSession

from spokeflow.operators import fleet, rebalancing, shortages
from spokeflow.operators.summaries import trip_measures
from spokeflow.plans._inputs import load_resolved_trips, load_unresolved_trips
from spokeflow.plans.models import DATED_TRIPS_SQL

_CONSECUTIVE_RIDES = f"""
SELECT bike_id, lag(end_station_id) OVER in_order AS from_station_id, start_station_id AS to_station_id,
       lag(trip_end_ts) OVER in_order AS left_at, trip_start_ts AS found_at
FROM (
    {DATED_TRIPS_SQL} AND bike_id IS NOT NULL AND trip_end_ts IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY bike_id, trip_start_ts
        ORDER BY trip_end_ts DESC, start_station_id NULLS LAST, end_station_id NULLS LAST
    )
)
WINDOW in_order AS (PARTITION BY bike_id ORDER BY trip_start_ts)
"""

DOCK_EVENTS_SQL = f"""
SELECT unnest([start_station_id, end_station_id]) AS station_id,
       unnest([trip_start_ts, trip_start_ts + to_seconds(duration)]) AS instant, unnest([-1, 1]) AS change
FROM ({DATED_TRIPS_SQL})
"""


def bike_relocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer van relocations from trips whose start station differs from the bike's previous end station."""
    trips, _ = load_resolved_trips(spark, data_dir)
    return fleet.bike_relocations(trips)


BIKE_RELOCATIONS_SQL = (
    f"SELECT * FROM ({_CONSECUTIVE_RIDES}) WHERE from_station_id <> to_station_id"
)


def station_dwell_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate bike dwell times between consecutive rentals by station."""
    trips, _ = load_resolved_trips(spark, data_dir)
    return fleet.station_dwell_times(trips)


STATION_DWELL_TIMES_SQL = f"""
SELECT to_station_id AS station_id, count(*) AS stay_count, avg(seconds) AS avg_seconds,
       median(seconds) AS median_seconds, max(seconds) AS max_seconds
FROM (SELECT *, (epoch_us(found_at) - epoch_us(left_at)) / 1e6 AS seconds FROM ({_CONSECUTIVE_RIDES}))
WHERE from_station_id = to_station_id AND seconds >= 0
GROUP BY ALL
"""


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent trips per day, for fleet sizing."""
    return fleet.peak_concurrent_trips(load_unresolved_trips(spark, data_dir))


PEAK_CONCURRENT_TRIPS_SQL = f"""
WITH events AS ({DOCK_EVENTS_SQL}),
levels AS (
    SELECT instant, -sum(sum(change)) OVER (ORDER BY instant) AS under_way
    FROM (SELECT instant, change FROM events UNION ALL SELECT instant::DATE::TIMESTAMP, 0 FROM events)
    GROUP BY instant
)
SELECT instant::DATE AS date, max(under_way)::BIGINT AS peak_trips,
       first(instant ORDER BY under_way DESC, instant) AS peak_at
FROM levels
WHERE under_way > 0
GROUP BY 1
"""


def station_daily_swing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's daily inventory range, in bikes and in bikes per dock."""
    return fleet.station_daily_swing(*load_resolved_trips(spark, data_dir))


STATION_DAILY_SWING_SQL = f"""
SELECT station_id, date, least(min(balance), 0) AS lowest_balance, greatest(max(balance), 0) AS highest_balance,
       arg_max(balance, instant) AS closing_balance, highest_balance - lowest_balance AS swing,
       CASE WHEN docks_count > 0 THEN swing / docks_count END AS swing_per_dock
FROM (
    SELECT *, instant::DATE AS date,
           (sum(change) OVER (PARTITION BY station_id, instant::DATE ORDER BY instant))::BIGINT AS balance
    FROM ({DOCK_EVENTS_SQL})
)
JOIN cycle_stations_raw ON id = station_id
GROUP BY station_id, date, docks_count
"""


def rebalancing_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan monthly bike transfers from stations with a surplus to the nearest stations with a deficit."""
    trips, stations = load_resolved_trips(spark, data_dir)
    return rebalancing.rebalancing_moves(trip_measures(trips), stations)


def unmet_demand_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the intervals in which stations were empty or full and estimate the lost rentals and returns."""
    return shortages.unmet_demand_estimate(*load_resolved_trips(spark, data_dir))

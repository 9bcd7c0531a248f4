"""End-to-end streaming job runs: each processes the input files into a new warehouse and returns its output table."""

from pyspark.sql import DataFrame, SparkSession

from spokeflow.plans._sql import trim
from spokeflow.plans.analytics import HOURLY_COUNTS_SQL
from spokeflow.plans.fleet import DOCK_EVENTS_SQL
from spokeflow.plans.models import FACT_TRIPS_SQL
from spokeflow.sources.warehouse import Warehouse
from spokeflow.streaming import live


def stream_fact_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append incoming trip files to the fact table with exactly-once semantics."""
    return live.fact_trips(Warehouse.in_scratch(spark), data_dir).wait()


STREAM_FACT_TRIPS_SQL = FACT_TRIPS_SQL


def stream_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the hourly demand table, including late-arriving trips."""
    return live.hourly_counts(Warehouse.in_scratch(spark), data_dir).wait()


STREAM_HOURLY_COUNTS_SQL = HOURLY_COUNTS_SQL


def stream_station_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each station's hourly inflow, outflow and net flow per dock as trips arrive."""
    return live.station_flow(Warehouse.in_scratch(spark), data_dir).wait()


STREAM_STATION_FLOW_SQL = f"""
SELECT station_id, date_trunc('hour', instant) AS hour_start, count(*) FILTER (change = 1) AS inflow,
       count(*) FILTER (change = -1) AS outflow, sum(change)::BIGINT AS net_flow,
       CASE WHEN docks_count > 0 THEN net_flow / docks_count END AS net_per_dock
FROM ({DOCK_EVENTS_SQL}) JOIN cycle_stations_raw ON id = station_id
GROUP BY station_id, hour_start, docks_count
"""


def stream_bike_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each bike's last known station as trips arrive."""
    return live.bike_positions(Warehouse.in_scratch(spark), data_dir).wait()


STREAM_BIKE_POSITIONS_SQL = f"""
SELECT bike_id, end_station_id AS station_id, end_station_name AS station_name, trip_end_ts AS docked_at
FROM ({FACT_TRIPS_SQL})
WHERE bike_id IS NOT NULL AND trip_end_ts IS NOT NULL AND end_station_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY bike_id ORDER BY trip_end_ts DESC, end_station_id) = 1
"""


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each hourly export against the staging rules as its rows arrive."""
    return live.quality_monitor(Warehouse.in_scratch(spark), data_dir).wait()


def _unresolved_sql(side: str) -> str:
    return f"""(
        {side}_station_id IN (SELECT id FROM cycle_stations_raw)
        OR lower({trim(f"{side}_station_name")}) IN (SELECT lower({trim("name")}) FROM cycle_stations_raw)
    ) IS NOT TRUE"""


STREAM_QUALITY_MONITOR_SQL = f"""
SELECT *, null_rental_ids = 0 AND 200 * bad_durations <= row_count - null_durations
          AND 50 * greatest(unresolved_starts, unresolved_ends) <= row_count AS success
FROM (
    SELECT make_timestamp(exported_at) AS export_time, count(*) AS row_count,
           count(*) - count(rental_id) AS null_rental_ids, count(*) - count(duration) AS null_durations,
           count(*) FILTER (duration NOT BETWEEN 0 AND 86400) AS bad_durations,
           count(*) FILTER ({_unresolved_sql("start")}) AS unresolved_starts,
           count(*) FILTER ({_unresolved_sql("end")}) AS unresolved_ends
    FROM cycle_hire_updates
    GROUP BY exported_at
)
"""


def stream_latest_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the update feed to each rental's latest version, handling redelivered and out-of-order records."""
    return live.latest_rentals(Warehouse.in_scratch(spark), data_dir).wait()


STREAM_LATEST_RENTALS_SQL = """
SELECT * EXCLUDE (update_id, exported_at), update_id, exported_at, count(*) OVER rental AS version_count
FROM (SELECT DISTINCT * FROM cycle_hire_updates WHERE rental_id IS NOT NULL)
WINDOW rental AS (PARTITION BY rental_id)
QUALIFY update_id = max(update_id) OVER rental
"""

"""Data quality diagnostics for the raw trips."""

from pyspark.sql import DataFrame, SparkSession

from spokeflow.operators import diagnostics
from spokeflow.plans._inputs import load_stations
from spokeflow.plans._sql import trim
from spokeflow.plans.models import STG_CYCLE_HIRE_SQL
from spokeflow.sources.inputs import TRIPS, read_source

_RECORDED_ENDS = """
SELECT start_date, unnest(['start', 'end']) AS side, unnest([start_station_id, end_station_id]) AS recorded_id,
       unnest([start_station_name, end_station_name]) AS recorded_name
FROM cycle_hire_raw"""
_NAMED_ENDS = f"""
SELECT *
FROM (SELECT *, lower({trim("recorded_name")}) AS spelling FROM ({_RECORDED_ENDS}))
LEFT JOIN (SELECT lower({trim("name")}) AS spelling, min(id) AS named_id FROM cycle_stations_raw GROUP BY 1)
USING (spelling)"""


def duplicate_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate rental ids, distinguishing exact duplicates from conflicting versions."""
    return diagnostics.duplicate_rentals(read_source(spark, data_dir, TRIPS))


DUPLICATE_RENTALS_SQL = """
SELECT rental_id, count(*) AS row_count, count(DISTINCT trip) AS version_count, version_count > 1 AS conflicting
FROM cycle_hire_raw trip
WHERE rental_id IS NOT NULL
GROUP BY rental_id HAVING count(*) > 1
"""


def unknown_station_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trip station ids missing from the station table and count how often each was resolved by name."""
    return diagnostics.unknown_station_ids(
        read_source(spark, data_dir, TRIPS), load_stations(spark, data_dir)
    )


UNKNOWN_STATION_IDS_SQL = f"""
SELECT side, recorded_id, count(*) AS trip_count,
       count(*) FILTER (
           lower({trim("recorded_name")}) IN (SELECT lower({trim("name")}) FROM cycle_stations_raw)
       ) AS repaired_count,
       make_timestamp(min(start_date))::DATE AS first_seen, make_timestamp(max(start_date))::DATE AS last_seen
FROM ({_RECORDED_ENDS})
WHERE recorded_id IS NOT NULL AND recorded_id NOT IN (SELECT id FROM cycle_stations_raw)
GROUP BY side, recorded_id
"""


def station_id_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each unknown station id, such as a terminal code, to a known station inferred from its recorded names."""
    return diagnostics.station_id_aliases(
        read_source(spark, data_dir, TRIPS), load_stations(spark, data_dir)
    )


STATION_ID_ALIASES_SQL = f"""
WITH ends AS ({_NAMED_ENDS} WHERE recorded_id NOT IN (SELECT id FROM cycle_stations_raw)),
totals AS (SELECT recorded_id, count(*) AS all_ends, count(named_id) AS named_ends FROM ends GROUP BY 1)
SELECT recorded_id, named_id AS station_id, supporting_ends, 100 * supporting_ends / named_ends AS agreement_percent,
       all_ends - named_ends AS unresolved_ends
FROM (SELECT recorded_id, named_id, count(*) AS supporting_ends FROM ends WHERE named_id IS NOT NULL GROUP BY ALL)
JOIN totals USING (recorded_id)
QUALIFY row_number() OVER (PARTITION BY recorded_id ORDER BY supporting_ends DESC, named_id) = 1
"""


def station_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find known station ids recorded with another known station's name, meaning the id or the name is wrong."""
    return diagnostics.station_name_conflicts(
        read_source(spark, data_dir, TRIPS), load_stations(spark, data_dir)
    )


STATION_NAME_CONFLICTS_SQL = f"""
SELECT recorded_id, named_id AS named_station_id, count(*) AS end_count,
       make_timestamp(min(start_date))::DATE AS first_seen, make_timestamp(max(start_date))::DATE AS last_seen
FROM ({_NAMED_ENDS}) JOIN cycle_stations_raw ON id = recorded_id
WHERE named_id IS NOT NULL AND spelling <> '' AND spelling IS DISTINCT FROM lower({trim("name")})
GROUP BY 1, 2
"""


def station_repair_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the station ids that were valid, repaired by name or left unresolved, per month."""
    return diagnostics.station_repair_report(
        read_source(spark, data_dir, TRIPS), load_stations(spark, data_dir)
    )


STATION_REPAIR_REPORT_SQL = f"""
SELECT year(start_date) AS year, month(start_date) AS month, side, count(*) AS trip_count,
       count(id) FILTER (NOT replaced) AS kept_count, count(*) FILTER (replaced) AS repaired_count,
       count(*) FILTER (id IS NULL) AS unresolved_count, 100 * unresolved_count / trip_count AS unresolved_percent
FROM (
    SELECT start_date, unnest(['start', 'end']) AS side, unnest([start_station_id, end_station_id]) AS id,
           unnest([start_station_id_replaced, end_station_id_replaced]) AS replaced
    FROM ({STG_CYCLE_HIRE_SQL})
)
GROUP BY 1, 2, 3
"""


def station_name_suggestions(
    spark: SparkSession, data_dir: str, max_edits: int = 3
) -> DataFrame:
    """Suggest a known station by fuzzy matching each recorded name that exact matching could not resolve."""
    trips = read_source(spark, data_dir, TRIPS)
    return diagnostics.station_name_suggestions(
        trips, load_stations(spark, data_dir), max_edits
    )


def trip_time_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips whose timestamps are inconsistent with their duration or overlap an earlier trip of the same bike."""
    return diagnostics.trip_time_conflicts(read_source(spark, data_dir, TRIPS))


TRIP_TIME_CONFLICTS_SQL = """
WITH trips AS (
    SELECT DISTINCT rental_id, bike_id, start_date, end_date, duration
    FROM cycle_hire_raw
    WHERE start_date > 0 AND end_date IS NOT NULL
)
SELECT * FROM (
    SELECT *, end_date < start_date AS ends_before_start,
           coalesce(duration::HUGEINT * 1000000 <> end_date::HUGEINT - start_date, false) AS duration_mismatch,
           EXISTS (
               FROM trips earlier
               WHERE earlier.bike_id = this.bike_id
                 AND earlier.start_date < this.start_date AND earlier.end_date > this.start_date
           ) AS overlaps_earlier
    FROM trips this
)
WHERE ends_before_start OR duration_mismatch OR overlaps_earlier
"""

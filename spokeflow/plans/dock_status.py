"""Station shortages and availability derived from dock sensor readings."""

from pyspark.sql import DataFrame, SparkSession

from spokeflow.operators import dock_status
from spokeflow.operators.dock_status import MAX_GAP_HOURS
from spokeflow.plans._inputs import load_stations
from spokeflow.sources.inputs import DOCK_STATUS, read_source

_READINGS = """
SELECT station_id, read_at, lead(read_at) OVER (PARTITION BY station_id ORDER BY read_at) AS next_at,
       CASE WHEN next_at - read_at <= 3 * 3.6e9 THEN next_at END AS held_until,
       CASE WHEN (bikes >= 0 AND free_docks >= 0) IS NOT TRUE THEN 'faulty'
            ELSE ['locked', 'full', 'empty', 'available'][1 + sign(bikes) + 2 * sign(free_docks)] END AS state
FROM (
    SELECT * FROM dock_status JOIN cycle_stations_raw ON id = station_id
    WHERE read_at > 0 AND (make_timestamp(read_at)::DATE BETWEEN install_date AND removal_date) IS NOT FALSE
    QUALIFY row_number() OVER (PARTITION BY station_id, read_at ORDER BY reading_id DESC) = 1
)
"""


def sensed_shortages(
    spark: SparkSession, data_dir: str, max_gap_hours: float = MAX_GAP_HOURS
) -> DataFrame:
    """Return the intervals in which sensors reported a station as empty, full or locked, including ongoing ones."""
    status = read_source(spark, data_dir, DOCK_STATUS)
    return dock_status.sensed_shortages(
        status, load_stations(spark, data_dir), max_gap_hours
    )


SENSED_SHORTAGES_SQL = f"""
SELECT station_id, state, make_timestamp(min(read_at)) AS began_at,
       make_timestamp(max(coalesce(held_until, read_at))) AS ended_at,
       (max(coalesce(held_until, read_at)) - min(read_at)) / 3.6e9 AS hours, bool_or(next_at IS NULL) AS ongoing
FROM (
    SELECT *, count(*) FILTER (goes_on IS NOT TRUE) OVER (PARTITION BY station_id ORDER BY read_at) AS run
    FROM (
        SELECT *, lag(state) OVER in_order = state AND lag(held_until) OVER in_order = read_at AS goes_on
        FROM ({_READINGS})
        WINDOW in_order AS (PARTITION BY station_id ORDER BY read_at)
    )
)
WHERE state IN ('empty', 'full', 'locked')
GROUP BY station_id, state, run
"""


def dock_availability(
    spark: SparkSession, data_dir: str, max_gap_hours: float = MAX_GAP_HOURS
) -> DataFrame:
    """Compute daily service levels: the percentage of observed time each station was empty, full or locked."""
    status = read_source(spark, data_dir, DOCK_STATUS)
    return dock_status.dock_availability(
        status, load_stations(spark, data_dir), max_gap_hours
    )


DOCK_AVAILABILITY_SQL = f"""
SELECT station_id, make_timestamp(read_at)::DATE AS date, sum(micros) / 3.6e9 AS observed_hours,
       100 * sum(micros * (state = 'empty')::INT) / sum(micros) AS pct_empty,
       100 * sum(micros * (state = 'full')::INT) / sum(micros) AS pct_full,
       100 * sum(micros * (state = 'locked')::INT) / sum(micros) AS pct_locked
FROM (SELECT *, held_until - read_at AS micros FROM ({_READINGS}))
WHERE micros > 0 AND state <> 'faulty'
GROUP BY 1, 2
"""

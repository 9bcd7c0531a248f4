"""Dock utilization and imbalance for the last twelve months, or for a single `year_month` such as 202305."""

from pyspark.sql import DataFrame, SparkSession

from spokeflow.operators import utilization
from spokeflow.operators.utilization import MORNING_PEAK_HOUR
from spokeflow.plans._inputs import load_recent_routes
from spokeflow.plans.analytics import ROUTE_POPULARITY_SQL, route_popularity
from spokeflow.plans.models import DIM_STATIONS_SQL


def select_months(
    spark: SparkSession, data_dir: str, year_month: int | None = None
) -> DataFrame:
    """Filter the route table to its last twelve calendar months, or to `year_month` if given."""
    return utilization.select_months(
        route_popularity(spark, data_dir), year_month=year_month
    )


SELECT_MONTHS_SQL = f"""
SELECT * FROM ({ROUTE_POPULARITY_SQL}) QUALIFY dense_rank() OVER (ORDER BY year DESC, month DESC) <= 12
"""


def _flows_sql(routes_sql: str) -> str:
    return f"""
    WITH routes AS ({routes_sql})
    SELECT station_name, year, month, day, trip_hour, sum(arrived)::BIGINT AS inflow, sum(departed)::BIGINT AS outflow,
           sum(arrived - departed)::BIGINT AS net_flow
    FROM (
        SELECT *, end_station_name AS station_name, trip_count AS arrived, 0 AS departed FROM routes
        UNION ALL
        SELECT *, start_station_name, 0, trip_count FROM routes
    )
    WHERE station_name IS NOT NULL
    GROUP BY ALL
    """


def least_used_stations(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the `n` stations with the least traffic, excluding stations without docks."""
    return utilization.least_used_stations(*load_recent_routes(spark, data_dir), n)


LEAST_USED_STATIONS_SQL = f"""
SELECT row_number() OVER (ORDER BY total_traffic, station_name, station_id) AS rank, *
FROM (
    SELECT station_id, station_name, sum(inflow)::BIGINT AS inflow, sum(outflow)::BIGINT AS outflow,
           sum(inflow + outflow)::BIGINT AS total_traffic, docks_count
    FROM ({_flows_sql(SELECT_MONTHS_SQL)}) JOIN ({DIM_STATIONS_SQL}) USING (station_name)
    WHERE docks_count > 0
    GROUP BY ALL
)
QUALIFY rank <= 10
"""


def hourly_net_flow(
    spark: SparkSession,
    data_dir: str,
    hour: int = MORNING_PEAK_HOUR,
    year_month: int | None = None,
) -> DataFrame:
    """Return daily arrivals, departures and net flow per station name for the given hour of day."""
    routes, _ = load_recent_routes(spark, data_dir)
    return utilization.hourly_net_flow(routes, hour, year_month)


HOURLY_NET_FLOW_SQL = (
    f"SELECT * FROM ({_flows_sql(SELECT_MONTHS_SQL)}) WHERE trip_hour = 8"
)


def dock_utilization(
    spark: SparkSession,
    data_dir: str,
    hour: int = MORNING_PEAK_HOUR,
    year_month: int | None = None,
) -> DataFrame:
    """Return each station's mean inflow, outflow and net flow per dock for the given hour of day."""
    routes, stations = load_recent_routes(spark, data_dir)
    return utilization.dock_utilization(
        utilization.hourly_net_flow(routes, hour, year_month), stations
    )


DOCK_UTILIZATION_SQL = f"""
SELECT station_id, station_name, docks_count,
       avg(inflow) AS avg_hourly_inflow, avg(outflow) AS avg_hourly_outflow, avg(net_flow) AS avg_hourly_net,
       sum(inflow) / sum(docks_count) AS utilization_inflow, sum(outflow) / sum(docks_count) AS utilization_outflow,
       sum(net_flow) / sum(docks_count) AS utilization_net,
       sum(inflow + outflow) / sum(docks_count) AS utilization_total
FROM ({HOURLY_NET_FLOW_SQL}) JOIN ({DIM_STATIONS_SQL}) USING (station_name)
WHERE docks_count > 0
GROUP BY ALL
"""


def _chart_sql(metric: str) -> str:
    return f"""
    SELECT row_number() OVER (ORDER BY abs({metric}) DESC, station_name, station_id) AS rank,
           station_id, station_name, docks_count, {metric},
           station_name || ' (' || docks_count || ' docks)' AS station_label
    FROM ({DOCK_UTILIZATION_SQL})
    QUALIFY rank <= 10
    """


def top_imbalanced_stations(
    spark: SparkSession,
    data_dir: str,
    hour: int = MORNING_PEAK_HOUR,
    year_month: int | None = None,
    n: int = 10,
) -> DataFrame:
    """Return the `n` stations with the highest absolute net flow per dock, to prioritize for rebalancing."""
    return utilization.top_imbalanced_stations(
        dock_utilization(spark, data_dir, hour, year_month), n
    )


TOP_IMBALANCED_STATIONS_SQL = _chart_sql("utilization_net")


def top_utilized_stations(
    spark: SparkSession,
    data_dir: str,
    hour: int = MORNING_PEAK_HOUR,
    year_month: int | None = None,
    n: int = 10,
) -> DataFrame:
    """Return the `n` stations with the most traffic per dock, as candidates for more docks."""
    return utilization.top_utilized_stations(
        dock_utilization(spark, data_dir, hour, year_month), n
    )


TOP_UTILIZED_STATIONS_SQL = _chart_sql("utilization_total")


def imbalance_by_month_hour(
    spark: SparkSession, data_dir: str, n: int = 10
) -> DataFrame:
    """Return the `n` most imbalanced stations for each month and hour available in the dashboard."""
    return utilization.imbalance_by_month_hour(*load_recent_routes(spark, data_dir), n)


IMBALANCE_BY_MONTH_HOUR_SQL = f"""
SELECT year, month, trip_hour,
       row_number() OVER (
           PARTITION BY year, month, trip_hour ORDER BY abs(utilization_net) DESC, station_name, station_id
       ) AS rank,
       station_id, station_name, docks_count, utilization_net
FROM (
    SELECT year, month, trip_hour, station_id, station_name, docks_count,
           sum(net_flow) / sum(docks_count) AS utilization_net
    FROM ({_flows_sql(ROUTE_POPULARITY_SQL)}) JOIN ({DIM_STATIONS_SQL}) USING (station_name)
    WHERE docks_count > 0
    GROUP BY ALL
)
QUALIFY rank <= 10
"""

"""Route and station network queries."""

from pyspark.sql import DataFrame, SparkSession

from spokeflow.operators import network, routes
from spokeflow.operators.utilization import MORNING_PEAK_HOUR
from spokeflow.plans._inputs import load_recent_routes, load_resolved_trips
from spokeflow.plans._sql import MEAN_MINUTES, distance_km, extract_area
from spokeflow.plans.analytics import ROUTE_POPULARITY_SQL
from spokeflow.plans.models import ROUTED_TRIPS_SQL

_BOTH_STATIONS = """
JOIN cycle_stations_raw origin ON origin.id = start_station_id
JOIN cycle_stations_raw destination ON destination.id = end_station_id"""


def route_matrix(
    spark: SparkSession, data_dir: str, hour: int = MORNING_PEAK_HOUR, n: int = 10
) -> DataFrame:
    """Return heat map counts of the last year's trips between the top `n` origins and destinations at `hour`."""
    recent_routes_df, _ = load_recent_routes(spark, data_dir)
    return routes.route_matrix(recent_routes_df, hour, n)


ROUTE_MATRIX_SQL = f"""
WITH named AS (
    SELECT start_station_name AS origin, end_station_name AS destination, trip_count
    FROM ({ROUTE_POPULARITY_SQL})
    WHERE trip_hour = 8 AND origin IS NOT NULL AND destination IS NOT NULL
),
kept AS (
    SELECT * FROM named
    WHERE origin IN (SELECT origin FROM named GROUP BY 1 ORDER BY sum(trip_count) DESC, 1 LIMIT 10)
      AND destination IN (SELECT destination FROM named GROUP BY 1 ORDER BY sum(trip_count) DESC, 1 LIMIT 10)
)
SELECT origin AS start_station_name, destination AS end_station_name, coalesce(sum(trip_count), 0)::BIGINT AS trip_count
FROM (SELECT DISTINCT origin FROM kept) JOIN (SELECT DISTINCT destination FROM kept) ON true
LEFT JOIN kept USING (origin, destination)
GROUP BY ALL
"""


def wide_route_matrix(
    spark: SparkSession, data_dir: str, hour: int = MORNING_PEAK_HOUR, n: int = 10
) -> DataFrame:
    """Return `route_matrix` pivoted to one column per destination."""
    recent_routes_df, _ = load_recent_routes(spark, data_dir)
    return routes.wide_route_matrix(recent_routes_df, hour, n)


def top_routes(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the top `n` routes by trip count, with origin and destination coordinates for mapping."""
    return routes.top_routes(*load_resolved_trips(spark, data_dir), n)


TOP_ROUTES_SQL = f"""
SELECT row_number() OVER (ORDER BY trip_count DESC, start_station_id, end_station_id) AS rank, *
FROM (
    SELECT start_station_id, start_station_name, origin.latitude AS start_latitude, origin.longitude AS start_longitude,
           end_station_id, end_station_name, destination.latitude AS end_latitude,
           destination.longitude AS end_longitude, count(*) AS trip_count, {MEAN_MINUTES} AS avg_duration_minutes
    FROM ({ROUTED_TRIPS_SQL}) {_BOTH_STATIONS}
    GROUP BY ALL
)
QUALIFY rank <= 10
"""


def top_routes_per_weekday(
    spark: SparkSession, data_dir: str, n: int = 10
) -> DataFrame:
    """Return the top `n` routes by trip count for each day of the week."""
    return routes.top_routes_per_weekday(*load_resolved_trips(spark, data_dir), n)


TOP_ROUTES_PER_WEEKDAY_SQL = f"""
SELECT weekday,
       row_number() OVER (PARTITION BY weekday ORDER BY trip_count DESC, start_station_id, end_station_id) AS rank,
       * EXCLUDE (weekday)
FROM (
    SELECT dayofweek(trip_start) + 1 AS weekday, start_station_id, start_station_name, end_station_id, end_station_name,
           count(*) AS trip_count
    FROM ({ROUTED_TRIPS_SQL})
    GROUP BY ALL
)
QUALIFY rank <= 10
"""


def commuter_corridors(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Return the top `n` self-balancing routes, where weekday morning trips are offset by evening returns."""
    return routes.commuter_corridors(*load_resolved_trips(spark, data_dir), n)


COMMUTER_CORRIDORS_SQL = f"""
WITH rush AS (
    SELECT start_station_id, start_station_name, end_station_id, end_station_name,
           count(*) FILTER (hour(trip_start_ts) BETWEEN 6 AND 9) AS morning_trips,
           count(*) FILTER (hour(trip_start_ts) BETWEEN 16 AND 19) AS evening_trips
    FROM ({ROUTED_TRIPS_SQL})
    WHERE isodow(trip_start) <= 5 AND start_station_id <> end_station_id
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY commutes DESC, start_station_id, end_station_id) AS rank, *
FROM (
    SELECT there.* EXCLUDE (evening_trips), back.evening_trips AS evening_returns,
           least(there.morning_trips, back.evening_trips) AS commutes
    FROM rush there
    JOIN rush back ON back.start_station_id = there.end_station_id AND back.end_station_id = there.start_station_id
)
WHERE commutes > 0
QUALIFY rank <= 20
"""


def area_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip counts between areas, with each pair's percentage of its origin area's trips."""
    return routes.area_flow_matrix(*load_resolved_trips(spark, data_dir))


AREA_FLOW_MATRIX_SQL = f"""
SELECT *, 100 * trip_count / sum(trip_count) OVER (PARTITION BY start_station_area) AS pct_of_origin
FROM (
    SELECT {extract_area("start_station_name")} AS start_station_area,
           {extract_area("end_station_name")} AS end_station_area, count(*) AS trip_count
    FROM ({ROUTED_TRIPS_SQL})
    GROUP BY ALL
)
WHERE start_station_area IS NOT NULL AND end_station_area IS NOT NULL
"""


def route_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median and p90 travel time, straight-line distance and speed for each one-way route."""
    return routes.route_travel_times(*load_resolved_trips(spark, data_dir))


ROUTE_TRAVEL_TIMES_SQL = f"""
SELECT times.*, {distance_km("origin", "destination")} AS distance_km, distance_km * 3600 / median_seconds AS speed_kmh
FROM (
    SELECT start_station_id, end_station_id, count(*) AS trip_count,
           quantile_cont(duration, 0.5) AS median_seconds, quantile_cont(duration, 0.9) AS p90_seconds
    FROM ({ROUTED_TRIPS_SQL})
    WHERE start_station_id <> end_station_id
    GROUP BY ALL
) times {_BOTH_STATIONS}
"""


def station_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score stations by their tendency to accumulate bikes, based on the observed routes."""
    return network.station_flow_rank(*load_resolved_trips(spark, data_dir))


def station_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each station to its top neighbour by trip share and return the connected components as service zones."""
    return network.station_zones(*load_resolved_trips(spark, data_dir))


STATION_ZONES_SQL = f"""
WITH RECURSIVE
pairs AS (
    SELECT station, partner, count(*) / sum(count(*)) OVER (PARTITION BY partner) AS share
    FROM (
        SELECT unnest([start_station_id, end_station_id]) AS station,
               unnest([end_station_id, start_station_id]) AS partner
        FROM ({ROUTED_TRIPS_SQL})
    )
    WHERE station <> partner
    GROUP BY station, partner
),
links AS (SELECT station, first(partner ORDER BY share DESC, partner) AS partner FROM pairs GROUP BY station),
reached(station_id, member) AS (
    SELECT id, id FROM cycle_stations_raw
    UNION
    SELECT station_id, partner
    FROM reached JOIN (FROM links UNION SELECT partner, station FROM links) ON station = member
)
SELECT station_id, min(member) AS zone_id, count(*) AS zone_size FROM reached GROUP BY station_id
"""

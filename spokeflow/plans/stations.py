"""Station, area and landmark queries. Traffic is defined as departures plus arrivals."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.operators import landmarks, stations
from spokeflow.operators.summaries import trip_measures
from spokeflow.plans._inputs import load_resolved_trips, load_stations
from spokeflow.plans._sql import distance_km
from spokeflow.plans.analytics import (
    STATION_DEMAND_SUPPLY_GAP_SQL,
    TOP_STATIONS_SQL,
    daily_summaries,
    station_demand_supply_gap,
    top_stations,
)
from spokeflow.plans.models import DATED_TRIPS_SQL, DIM_STATIONS_SQL
from spokeflow.sources.inputs import LANDMARKS, read_source
from spokeflow.sources.scratch import checkpointed


def _materialize_station_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checkpoint `top_stations` so that queries that read it twice scan the trips only once."""
    return checkpointed(top_stations(spark, data_dir))


def station_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time departures and arrivals per station name."""
    return stations.station_totals(top_stations(spark, data_dir))


STATION_TOTALS_SQL = f"""
SELECT station_name, sum(trips_started)::BIGINT AS trips_started, sum(trips_ended)::BIGINT AS trips_ended,
       sum(trips_started + trips_ended)::BIGINT AS total_trips
FROM ({TOP_STATIONS_SQL})
WHERE station_name IS NOT NULL
GROUP BY station_name
"""


def station_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return network capacity metrics and the busiest station with its average daily trips."""
    return stations.station_kpis(
        _materialize_station_months(spark, data_dir), load_stations(spark, data_dir)
    )


STATION_KPIS_SQL = f"""
SELECT count(DISTINCT station_name) AS total_stations, coalesce(sum(docks_count), 0)::BIGINT AS total_docks,
       avg(docks_count) AS avg_docks,
       first(station_name ORDER BY total_trips DESC NULLS LAST, station_name NULLS LAST) AS top_station_name,
       max(coalesce(total_trips, 0)) FILTER (station_name IS NOT NULL)
           / (SELECT 365 * nullif(count(DISTINCT year), 0) FROM ({TOP_STATIONS_SQL})) AS top_station_daily_trips
FROM ({DIM_STATIONS_SQL}) LEFT JOIN ({STATION_TOTALS_SQL}) USING (station_name)
WHERE docks_count > 0
"""


def top_station_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the busiest station that has docks, with its average daily trips."""
    return stations.top_station_daily(
        _materialize_station_months(spark, data_dir), load_stations(spark, data_dir)
    )


TOP_STATION_DAILY_SQL = (
    f"SELECT top_station_name, top_station_daily_trips FROM ({STATION_KPIS_SQL})"
)


def top_stations_by_daily_traffic(
    spark: SparkSession, data_dir: str, n: int = 10
) -> DataFrame:
    """Return the top `n` station names by average daily traffic."""
    return stations.top_stations_by_daily_traffic(
        top_stations(spark, data_dir), daily_summaries(spark, data_dir), n
    )


TOP_STATIONS_BY_DAILY_TRAFFIC_SQL = f"""
SELECT row_number() OVER (ORDER BY total_trips DESC, station_name) AS rank, station_name, total_trips AS total_traffic,
       total_trips / (SELECT max(trip_start) - min(trip_start) + 1 FROM ({DATED_TRIPS_SQL})) AS avg_daily_traffic
FROM ({STATION_TOTALS_SQL})
QUALIFY rank <= 10
"""

_AREAS = f"""
SELECT station_area, sum(trips_started + trips_ended)::BIGINT AS total_trips,
       row_number() OVER (ORDER BY total_trips DESC, station_area) AS place
FROM ({TOP_STATIONS_SQL})
WHERE station_area IS NOT NULL
GROUP BY station_area
"""


def top_areas(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return the top `n` areas by traffic, each labelled with a letter in rank order."""
    return stations.top_areas(top_stations(spark, data_dir), n)


TOP_AREAS_SQL = f"SELECT station_area, 'ABCDE'[place] AS area_letter, total_trips FROM ({_AREAS}) WHERE place <= 5"


def top_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the area with the most traffic."""
    return stations.top_area(top_stations(spark, data_dir))


TOP_AREA_SQL = f"SELECT station_area, total_trips FROM ({_AREAS}) WHERE place = 1"


def area_coverage_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active station and area counts, and the busiest area with its share of traffic."""
    return stations.area_coverage_kpis(top_stations(spark, data_dir))


AREA_COVERAGE_KPIS_SQL = f"""
SELECT (SELECT count(*) FROM ({STATION_TOTALS_SQL})) AS active_stations, count(*) AS active_areas,
       arg_min(station_area, place) AS top_area, max(total_trips) AS top_area_trips,
       100 * max(total_trips) / sum(total_trips) AS top_area_pct
FROM ({_AREAS})
"""


def top_stations_per_area(
    spark: SparkSession, data_dir: str, areas: int = 5, per_area: int = 5
) -> DataFrame:
    """Return map markers for the busiest station-months in the top areas, with the map's centre."""
    return stations.top_stations_per_area(
        _materialize_station_months(spark, data_dir), areas, per_area
    )


TOP_STATIONS_PER_AREA_SQL = f"""
WITH markers AS (
    SELECT station_area, area_letter,
           row_number() OVER (
               PARTITION BY station_area ORDER BY total_trips DESC, station_name, year, month, station_id
           ) AS rank,
           station_id, station_name, year, month, latitude, longitude, total_trips,
           total_trips / max(total_trips) OVER (PARTITION BY station_area) * 40 + 5 AS marker_size
    FROM (SELECT *, trips_started + trips_ended AS total_trips FROM ({TOP_STATIONS_SQL}))
    JOIN (SELECT station_area, area_letter FROM ({TOP_AREAS_SQL})) USING (station_area)
    QUALIFY rank <= 5
)
SELECT *, avg(latitude) OVER () AS center_latitude, avg(longitude) OVER () AS center_longitude FROM markers
"""


def top_area_centroid(
    spark: SparkSession, data_dir: str, areas: int = 5, per_area: int = 5
) -> DataFrame:
    """Return the centroid of the top areas' markers, used to centre the map."""
    return stations.top_area_centroid(
        _materialize_station_months(spark, data_dir), areas, per_area
    )


TOP_AREA_CENTROID_SQL = f"""
SELECT avg(latitude) AS center_latitude, avg(longitude) AS center_longitude FROM ({TOP_STATIONS_PER_AREA_SQL})
"""


def station_traffic_in_range(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2021, 1, 1),
    last: date = date(2022, 12, 31),
) -> DataFrame:
    """Return bubble map data: departures and arrivals per station for trips starting between `first` and `last`."""
    trips_df, stations_df = load_resolved_trips(
        spark, data_dir, F.lit(first), F.lit(last)
    )
    return stations.station_traffic_in_range(
        trip_measures(trips_df), stations_df, first, last
    )


STATION_TRAFFIC_IN_RANGE_SQL = f"""
WITH trips AS ({DATED_TRIPS_SQL} AND trip_start BETWEEN '2021-01-01' AND '2022-12-31')
SELECT *, trips_started + trips_ended AS total_trips
FROM (
    SELECT station_id, station_name, latitude, longitude,
           (SELECT count(*) FROM trips WHERE start_station_id = station_id) AS trips_started,
           (SELECT count(*) FROM trips WHERE end_station_id = station_id) AS trips_ended
    FROM ({DIM_STATIONS_SQL})
)
"""


def landmark_catchment(
    spark: SparkSession, data_dir: str, radius_km: float = landmarks.WALKING_DISTANCE_KM
) -> DataFrame:
    """Return each landmark's nearest station, and the station count and traffic within `radius_km`."""
    trips_df, stations_df = load_resolved_trips(spark, data_dir)
    return landmarks.landmark_catchment(
        trip_measures(trips_df),
        stations_df,
        read_source(spark, data_dir, LANDMARKS),
        radius_km,
    )


LANDMARK_CATCHMENT_SQL = f"""
WITH distances AS (
    SELECT number, landmark.name, id AS station_id, {distance_km("landmark", "station")} AS km
    FROM landmarks landmark LEFT JOIN cycle_stations_raw station ON true
)
SELECT number, name, count(DISTINCT station_id) FILTER (km <= 0.5) AS station_count,
       coalesce(sum(trips_started) FILTER (km <= 0.5), 0)::BIGINT AS trips_started,
       coalesce(sum(trips_ended) FILTER (km <= 0.5), 0)::BIGINT AS trips_ended,
       first(station_id ORDER BY km, station_id) FILTER (km IS NOT NULL) AS nearest_station_id, min(km) AS nearest_km
FROM distances LEFT JOIN ({TOP_STATIONS_SQL}) USING (station_id)
GROUP BY number, name
"""


def supply_prior_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly station supply gaps for the year before the latest year in the data."""
    return stations.supply_prior_year(
        checkpointed(station_demand_supply_gap(spark, data_dir))
    )


SUPPLY_PRIOR_YEAR_SQL = f"SELECT * FROM ({STATION_DEMAND_SUPPLY_GAP_SQL}) QUALIFY year = max(year) OVER () - 1"

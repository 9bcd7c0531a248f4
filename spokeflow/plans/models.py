"""The staging views and the star schema."""

from pyspark.sql import DataFrame, SparkSession

from spokeflow.operators import staging, star
from spokeflow.plans._inputs import load_stations
from spokeflow.plans._sql import trim
from spokeflow.sources.inputs import TRIPS, read_source


def dim_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the station dimension with renamed keys and trimmed names."""
    return star.dim_stations(load_stations(spark, data_dir))


DIM_STATIONS_SQL = f"""
SELECT id AS station_id, {trim("name")} AS station_name, latitude, longitude,
       installed, locked, install_date, removal_date, "temporary", docks_count
FROM cycle_stations_raw
"""


def stg_cycle_hire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all trips, converting times to timestamps and resolving missing or unknown station IDs by name."""
    return staging.stg_cycle_hire(
        read_source(spark, data_dir, TRIPS), load_stations(spark, data_dir)
    )


STG_CYCLE_HIRE_SQL = f"""
WITH names AS (SELECT lower({trim("name")}) AS name, min(id) AS id FROM cycle_stations_raw GROUP BY 1)
SELECT rental_id, make_timestamp(start_date) AS start_date, make_timestamp(end_date) AS end_date, duration, bike_id,
       coalesce(start_listed.id, start_named.id) AS start_station_id, start_station_name,
       coalesce(end_listed.id, end_named.id) AS end_station_id, end_station_name,
       start_listed.id IS NULL AND start_named.id IS NOT NULL AS start_station_id_replaced,
       end_listed.id IS NULL AND end_named.id IS NOT NULL AS end_station_id_replaced
FROM cycle_hire_raw
LEFT JOIN cycle_stations_raw start_listed ON start_listed.id = start_station_id
LEFT JOIN cycle_stations_raw end_listed ON end_listed.id = end_station_id
LEFT JOIN names start_named ON start_named.name = lower({trim("start_station_name")})
LEFT JOIN names end_named ON end_named.name = lower({trim("end_station_name")})
"""


def fact_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table of all trips with dates, resolved station IDs, and canonical station names and areas."""
    stations = load_stations(spark, data_dir)
    return star.fact_trips(
        staging.stg_cycle_hire(read_source(spark, data_dir, TRIPS), stations), stations
    )


FACT_TRIPS_SQL = f"""
WITH labels AS (
    SELECT station_id AS id, station_name AS name, nullif(strpos(station_name, ','), 0) AS comma,
           {trim("substr(station_name, comma + 1)")} AS area
    FROM ({DIM_STATIONS_SQL})
)
SELECT rental_id, start_date::DATE AS trip_start, end_date::DATE AS trip_end,
       start_date AS trip_start_ts, end_date AS trip_end_ts, duration, bike_id,
       start_station_id, origin.name AS start_station_name, origin.area AS start_station_area,
       end_station_id, destination.name AS end_station_name, destination.area AS end_station_area
FROM ({STG_CYCLE_HIRE_SQL})
LEFT JOIN labels origin ON origin.id = start_station_id
LEFT JOIN labels destination ON destination.id = end_station_id
"""


def valid_trips(
    spark: SparkSession,
    data_dir: str,
    min_seconds: int = star.MIN_TRIP_SECONDS,
    max_seconds: int = star.MAX_TRIP_SECONDS,
) -> DataFrame:
    """Filter the fact table to the trips used in analytics: by default, those lasting one minute to four hours."""
    return star.valid_trips(fact_trips(spark, data_dir), min_seconds, max_seconds)


VALID_TRIPS_SQL = (
    f"SELECT * FROM ({FACT_TRIPS_SQL}) WHERE duration BETWEEN 60 AND 14400"
)
DATED_TRIPS_SQL = f"{VALID_TRIPS_SQL} AND trip_start IS NOT NULL"
ROUTED_TRIPS_SQL = (
    f"{DATED_TRIPS_SQL} AND start_station_id IS NOT NULL AND end_station_id IS NOT NULL"
)


def dim_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension from distinct trip start and end dates, with calendar attributes."""
    return star.dim_dates(staging.convert_times(read_source(spark, data_dir, TRIPS)))


DIM_DATES_SQL = """
SELECT DISTINCT date, year(date) AS year, month(date) AS month, day(date) AS day, dayofweek(date) + 1 AS weekday
FROM (SELECT make_timestamp(unnest([start_date, end_date]))::DATE AS date FROM cycle_hire_raw)
"""


def dim_bikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bike dimension with first and last trip timestamps and usage totals."""
    return star.dim_bikes(staging.convert_times(read_source(spark, data_dir, TRIPS)))


DIM_BIKES_SQL = """
SELECT bike_id, count(*) AS trip_count,
       make_timestamp(min(start_date) FILTER (start_date > 0)) AS first_trip_ts,
       make_timestamp(max(start_date) FILTER (start_date > 0)) AS last_trip_ts,
       count(*) FILTER (duration BETWEEN 60 AND 14400) AS valid_trip_count,
       coalesce(sum(duration) FILTER (duration BETWEEN 60 AND 14400), 0)::BIGINT AS ride_seconds
FROM cycle_hire_raw
WHERE bike_id IS NOT NULL
GROUP BY bike_id
"""

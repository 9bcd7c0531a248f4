"""The star schema: the trip fact table and the station, date and bike dimensions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeflow.functions.dates import calendar_columns, date_of, start_of_day_micros
from spokeflow.functions.geo import is_usable_position
from spokeflow.functions.joins import prepare_lookup
from spokeflow.functions.names import full_area
from spokeflow.functions.numbers import total
from spokeflow.operators.staging import SIDES, STATION_ATTRIBUTES

# Analytics include trips of one minute to four hours; the rest are treated as false starts or lost bikes.
MIN_TRIP_SECONDS = 60
MAX_TRIP_SECONDS = 14_400

FACT_COLUMNS = (
    *(
        "rental_id",
        "trip_start",
        "trip_end",
        "trip_start_ts",
        "trip_end_ts",
        "duration",
        "bike_id",
    ),
    *(f"{side}_station_{field}" for side in SIDES for field in ("id", "name", "area")),
)


def dim_stations(staged_stations: DataFrame) -> DataFrame:
    """Build the station dimension: one row per station, including removed and dockless stations."""
    return staged_stations.select("station_id", "station_name", *STATION_ATTRIBUTES)


def located_stations(stations: DataFrame) -> DataFrame:
    """Return the id and position of stations whose coordinates are valid for distance calculations."""
    return stations.filter(is_usable_position("latitude", "longitude")).select(
        "station_id", "latitude", "longitude"
    )


def docked_stations(stations: DataFrame) -> DataFrame:
    """Return the id, name and `docks_count` of stations with at least one dock."""
    return stations.filter(F.col("docks_count") > 0).select(
        "station_id", "station_name", "docks_count"
    )


def service_intervals(stations: DataFrame) -> DataFrame:
    """Return each station's id, dock count, and `opens` and `closes` in epoch microseconds (null if unknown)."""
    opens = start_of_day_micros(F.col("install_date"))
    closes = start_of_day_micros(F.date_add("removal_date", 1))
    return stations.select(
        "station_id", "docks_count", opens.alias("opens"), closes.alias("closes")
    )


def in_service(instant: Column) -> Column:
    """Check whether `instant` is within the row's interval from `service_intervals`, which includes the removal date."""
    return ~F.coalesce(
        (instant < F.col("opens")) | (instant >= F.col("closes")), F.lit(False)
    )


def dim_dates(staged_trips: DataFrame) -> DataFrame:
    """Build the date dimension from trip start and end dates, with one null row if any timestamp is missing."""
    trip_dates = [date_of(f"{side}_date") for side in SIDES]
    dates = staged_trips.select(
        F.explode(F.array(*trip_dates)).alias("date")
    ).distinct()
    return dates.select(
        "date", *calendar_columns("date", "year", "month", "day", "weekday")
    )


def dim_bikes(staged_trips: DataFrame) -> DataFrame:
    """Build the bike dimension with usage totals. First and last trip times ignore starts from a reset clock."""
    start_ts = F.when(F.unix_micros("start_date") > 0, F.col("start_date"))
    is_valid = has_valid_duration()
    return (
        staged_trips.filter(F.col("bike_id").isNotNull())
        .groupBy("bike_id")
        .agg(
            F.count("*").alias("trip_count"),
            F.min(start_ts).alias("first_trip_ts"),
            F.max(start_ts).alias("last_trip_ts"),
            F.count_if(is_valid).alias("valid_trip_count"),
            total(F.when(is_valid, F.col("duration"))).alias("ride_seconds"),
        )
    )


def with_station_labels(
    rows: DataFrame, stations: DataFrame, **labels: Column
) -> DataFrame:
    """Evaluate `labels` on the station list and join them to `rows` as `start_<label>` and `end_<label>`.

    Labels are computed once per station, not per trip, and are null where the station is unresolved.
    """
    lookup = prepare_lookup(
        stations.select(
            "station_id", *(label.alias(name) for name, label in labels.items())
        )
    )
    for side in SIDES:
        join_key = f"{side}_station_id"
        rows = rows.join(
            lookup.toDF(join_key, *(f"{side}_{name}" for name in labels)),
            join_key,
            "left",
        )
    return rows


def build_base_fact(staged_trips: DataFrame) -> DataFrame:
    """Build the fact table without station names and areas, which aggregations do not need."""
    return staged_trips.select(
        "rental_id",
        *(date_of(f"{side}_date").alias(f"trip_{side}") for side in SIDES),
        *(F.col(f"{side}_date").alias(f"trip_{side}_ts") for side in SIDES),
        "duration",
        "bike_id",
        "start_station_id",
        "end_station_id",
    )


def fact_trips(staged_trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Build the fact table: one row per trip, with its dates and the canonical name and area of both stations."""
    labelled = with_station_labels(
        build_base_fact(staged_trips),
        stations,
        station_name=F.col("station_name"),
        station_area=full_area("station_name"),
    )
    return labelled.select(*FACT_COLUMNS)


def has_valid_duration(
    min_seconds: int = MIN_TRIP_SECONDS, max_seconds: int = MAX_TRIP_SECONDS
) -> Column:
    """Check whether `duration` is within the inclusive bounds."""
    return F.col("duration").between(min_seconds, max_seconds)


def valid_trips(
    fact: DataFrame,
    min_seconds: int = MIN_TRIP_SECONDS,
    max_seconds: int = MAX_TRIP_SECONDS,
) -> DataFrame:
    """Filter to trips with a valid duration, including those without a start time."""
    return fact.filter(has_valid_duration(min_seconds, max_seconds))


def dated_trips(fact: DataFrame) -> DataFrame:
    """Filter to valid trips with a start time."""
    return valid_trips(fact).filter(F.col("trip_start").isNotNull())


def routed_trips(fact: DataFrame) -> DataFrame:
    """Filter to valid trips with a start time and both stations resolved."""
    return dated_trips(fact).filter(
        F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull()
    )

"""Analytics tables that aggregate valid trips by the calendar period of their start time.

Every summary takes *measures*: rows from `trip_measures`, either at trip grain or pre-aggregated by
`roll_up` to any grain that retains the summary's keys. One scan of the fact table can therefore feed several tables.
Measures are partially aggregated before the shuffle, so busy stations or days do not cause skew.
Routes rarely repeat within an hour, so only the busiest are partially aggregated.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokeflow.functions.bands import band_label, trip_duration_band
from spokeflow.functions.dates import calendar_columns, hour_of
from spokeflow.functions.keys import aggregate_partitioned
from spokeflow.functions.names import local_area
from spokeflow.functions.numbers import rounded_minutes, rounded_quotient
from spokeflow.operators.star import with_station_labels, valid_trips

ROUTE_WINDOW_MONTHS = 12

# Maps each measure to its per-trip SQL expression and its aggregate function.
_MEASURES = {
    "trips": ("bigint(1)", "sum"),
    "trips_with_id": ("bigint(rental_id IS NOT NULL)", "sum"),
    "round_trips": ("if(start_station_id = end_station_id, 1L, 0L)", "sum"),
    "seconds": ("duration", "sum"),
    "shortest": ("duration", "min"),
    "longest": ("duration", "max"),
}


def trip_measures(fact: DataFrame) -> DataFrame:
    """Return one row per valid trip, with its grouping keys and measures that can be aggregated in stages."""
    return valid_trips(fact).select(
        F.col("trip_start").alias("date"),
        hour_of("trip_start_ts").alias("trip_hour"),
        "duration",
        "start_station_id",
        "end_station_id",
        *(
            F.expr(f"{expression} AS {name}")
            for name, (expression, _) in _MEASURES.items()
        ),
    )


def roll_up(measures: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate the measures to one row per combination of `keys`."""
    aggregations = [
        F.expr(f"{aggregate}({name}) AS {name}")
        for name, (_, aggregate) in _MEASURES.items()
    ]
    return measures.groupBy(*keys).agg(*aggregations)


def _drop_null_dates(measures: DataFrame) -> DataFrame:
    return measures.filter(F.col("date").isNotNull())


def _mean_minutes() -> Column:
    return rounded_minutes("seconds", "trips").alias("avg_duration_minutes")


def _period_aggregates() -> list[Column]:
    """Return the trip count and duration columns. Trips without a rental id are excluded from the count only."""
    return [
        F.col("trips_with_id").alias("trip_count"),
        _mean_minutes(),
        rounded_minutes("shortest").alias("min_duration_minutes"),
    ]


def daily_summaries(measures: DataFrame) -> DataFrame:
    """Compute trip count and mean, minimum and maximum duration per day. Undated trips form one null-date row."""
    return roll_up(measures, "date").select(
        "date",
        *calendar_columns("date", "year", "month", "weekday"),
        *_period_aggregates(),
        rounded_minutes("longest").alias("max_duration_minutes"),
    )


def weekly_summaries(measures: DataFrame) -> DataFrame:
    """Compute trip count and duration statistics per week. Weeks start on Sunday and are split at year boundaries."""
    return roll_up(
        _drop_null_dates(measures), *calendar_columns("date", "year", "week")
    ).select("year", "week", *_period_aggregates())


def monthly_summaries(measures: DataFrame) -> DataFrame:
    """Compute trip count and duration statistics per calendar month."""
    return roll_up(
        _drop_null_dates(measures), *calendar_columns("date", "year", "month")
    ).select("year", "month", *_period_aggregates())


def hourly_counts(measures: DataFrame) -> DataFrame:
    """Compute trip count and mean duration per date and departure hour. Hours without trips are omitted."""
    return roll_up(_drop_null_dates(measures), "date", "trip_hour").select(
        "date",
        *calendar_columns("date", "year", "month", "weekday"),
        "trip_hour",
        F.col("trips_with_id").alias("trip_count"),
        _mean_minutes(),
    )


def trip_duration_histogram(measures: DataFrame) -> DataFrame:
    """Count trips by month, departure hour and duration in minutes, rounded half up."""
    minute_bin = F.expr("(duration + 30) div 60 AS duration_minutes_bin")
    return (
        _drop_null_dates(measures)
        .groupBy(*calendar_columns("date", "year", "month"), "trip_hour", minute_bin)
        .agg(F.sum("trips").alias("trip_count"))
    )


def duration_band(measures: DataFrame) -> DataFrame:
    """Compute monthly trip count, share and mean duration per duration band. Empty bands are omitted."""
    bands = (
        _drop_null_dates(measures)
        .groupBy(
            *calendar_columns("date", "year", "month"),
            trip_duration_band("duration").alias("band"),
        )
        .agg(F.sum("trips").alias("trips"), F.sum("seconds").alias("seconds"))
    )
    month_trips = F.sum("trips").over(Window.partitionBy("year", "month"))
    return bands.withColumn("month_trips", month_trips).select(
        "year",
        "month",
        band_label(F.col("band")).alias("duration_band"),
        F.col("trips").alias("trip_count"),
        rounded_quotient("trips * 100", "month_trips").alias("pct_of_total"),
        _mean_minutes(),
    )


def return_to_origin(measures: DataFrame) -> DataFrame:
    """Compute the monthly share of trips that start and end at the same station. Null station ids never match."""
    return (
        _drop_null_dates(measures)
        .groupBy(*calendar_columns("date", "year", "month"))
        .agg(
            F.sum("round_trips").alias("same_station_trips"),
            F.sum("trips").alias("total_trips"),
        )
        .withColumn(
            "pct_same_station_trips",
            rounded_quotient("same_station_trips * 100", "total_trips"),
        )
    )


def station_traffic(measures: DataFrame, *periods: str) -> DataFrame:
    """Compute departures, arrivals and their mean duration in minutes by resolved station and start date `periods`.

    Each trip is exploded into a departure row and an arrival row. This takes one scan, whereas joining stations
    on "start or end" would need a nested loop join of every trip with every station.
    """
    endpoints = (
        _drop_null_dates(measures)
        .select("*", *calendar_columns("date", *periods))
        .select(
            "*",
            F.posexplode(F.array("start_station_id", "end_station_id")).alias(
                "side", "station_id"
            ),
        )
        .filter(F.col("station_id").isNotNull())
    )
    departures, arrivals = (f"sum(if(side = {side}, trips, 0))" for side in (0, 1))
    outbound_seconds, inbound_seconds = (
        f"sum(if(side = {side}, seconds, 0))" for side in (0, 1)
    )
    return endpoints.groupBy("station_id", *periods).agg(
        F.expr(f"{departures} AS trips_started"),
        F.expr(f"{arrivals} AS trips_ended"),
        rounded_minutes(outbound_seconds, departures).alias(
            "avg_duration_from_station"
        ),
        rounded_minutes(inbound_seconds, arrivals).alias("avg_duration_to_station"),
    )


def top_stations(measures: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute monthly traffic per station, with its area, coordinates and dock count.

    Arrivals are attributed to the month in which the trip started.
    """
    station_attributes = stations.select(
        "station_id",
        "station_name",
        local_area("station_name").alias("station_area"),
        "latitude",
        "longitude",
        "docks_count",
    )
    return station_attributes.join(
        station_traffic(measures, "year", "month"), "station_id"
    )


def station_demand_supply_gap(station_months: DataFrame) -> DataFrame:
    """Compute net bike inflow per station and month, in total and per dock, from `top_stations`."""
    return station_months.withColumn(
        "net_inflow", F.col("trips_ended") - F.col("trips_started")
    ).select(
        "year",
        "month",
        "station_id",
        "station_name",
        "trips_started",
        "trips_ended",
        "net_inflow",
        rounded_quotient("net_inflow", "docks_count").alias("inflow_ratio_per_dock"),
    )


def route_window_start(fact: DataFrame, months: int = ROUTE_WINDOW_MONTHS) -> Column:
    """Return the route table's start date: `months` before the latest start of any trip, valid or not.

    The date is computed eagerly and returned as a constant so that later scans can prune older data.
    """
    latest_day = fact.agg(F.unix_date(F.max("trip_start"))).first()[0]
    return F.add_months(F.date_from_unix_date(F.lit(latest_day).cast("int")), -months)


def to_route_schema(measures: DataFrame, stations: DataFrame) -> DataFrame:
    """Project measures to the route table schema without changing their grain.

    Consumers that only sum `trip_count` can use trip-level rows in this schema and avoid the
    route table's shuffle, which barely reduces the row count.
    """
    labelled = with_station_labels(
        measures,
        stations,
        station_name=F.col("station_name"),
        station_area=local_area("station_name"),
    )
    return labelled.select(
        *calendar_columns("date", "year", "month", "day"),
        "trip_hour",
        "start_station_id",
        "start_station_name",
        "start_station_area",
        "end_station_id",
        "end_station_name",
        "end_station_area",
        F.col("trips").alias("trip_count"),
        _mean_minutes(),
    )


def route_popularity(
    measures: DataFrame,
    stations: DataFrame,
    since: Column,
    num_partitions: int | None = None,
) -> DataFrame:
    """Compute trip count and mean duration by date, hour and route from `since` onwards. Null station ids are kept.

    Trips are distributed across `num_partitions` partitions. If omitted, it is derived from an eager row count.
    """
    recent = measures.filter(F.col("date") >= since)
    group_keys = ("date", "trip_hour", "start_station_id", "end_station_id")
    return to_route_schema(
        aggregate_partitioned(
            recent, group_keys, lambda df: roll_up(df, *group_keys), num_partitions
        ),
        stations,
    )

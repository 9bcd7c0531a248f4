"""Station and area rankings.

`station_months` is the `top_stations` table. Traffic is departures plus arrivals, and stations with the
same name are aggregated together. Ties are broken by name or area in ascending code point order.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokeflow.functions.numbers import percent, total
from spokeflow.operators.ranking import top_n, top_n_per_group
from spokeflow.operators.star import docked_stations
from spokeflow.operators.summaries import station_traffic

DAYS_PER_YEAR = 365

# Map marker size is the base size plus the range, scaled by traffic relative to the area's busiest marker.
MARKER_BASE_SIZE = 5
MARKER_SIZE_RANGE = 40


def _total_traffic() -> Column:
    return F.col("trips_started") + F.col("trips_ended")


def station_totals(station_months: DataFrame) -> DataFrame:
    """Sum all-time departures, arrivals and total traffic per station name."""
    return (
        station_months.filter(F.col("station_name").isNotNull())
        .groupBy("station_name")
        .agg(
            F.sum("trips_started").alias("trips_started"),
            F.sum("trips_ended").alias("trips_ended"),
        )
        .withColumn("total_trips", _total_traffic())
    )


def _capacity_aggregates() -> list[Column]:
    return [
        F.count_distinct("station_name").alias("total_stations"),
        total("docks_count").alias("total_docks"),
        F.avg("docks_count").alias("avg_docks"),
    ]


def station_capacity_kpis(stations: DataFrame) -> DataFrame:
    """Aggregate stations with docks into one row: distinct name count, total docks and average docks per station."""
    return docked_stations(stations).agg(*_capacity_aggregates())


def station_kpis(station_months: DataFrame, stations: DataFrame) -> DataFrame:
    """Return one row with network capacity and the name and daily traffic of the busiest station with docks.

    The daily average assumes 365 days for every year with any traffic, even if the year is only partly covered.
    """
    year_count = station_months.agg(F.count_distinct("year")).scalar()
    traffic = F.when(
        F.col("station_name").isNotNull(), F.coalesce("total_trips", F.lit(0))
    )
    sort_key = F.when(traffic.isNotNull(), F.struct(-traffic, "station_name"))
    return (
        docked_stations(stations)
        .join(station_totals(station_months), "station_name", "left")
        .agg(
            *_capacity_aggregates(),
            F.min_by("station_name", sort_key).alias("top_station_name"),
            F.max(traffic).alias("top_traffic"),
        )
        .withColumn(
            "top_station_daily_trips",
            F.try_divide(F.col("top_traffic"), year_count * DAYS_PER_YEAR),
        )
        .drop("top_traffic")
    )


def top_station_daily(station_months: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the name and average daily traffic of the busiest station with docks."""
    return station_kpis(station_months, stations).select(
        "top_station_name", "top_station_daily_trips"
    )


def top_stations_by_daily_traffic(
    station_months: DataFrame, daily: DataFrame, n: int = 10
) -> DataFrame:
    """Return the `n` busiest station names, with average daily traffic over the date range of `daily_summaries`."""
    day_count = daily.agg(F.datediff(F.max("date"), F.min("date")) + 1).scalar()
    totals = station_totals(station_months).select(
        "station_name", F.col("total_trips").alias("total_traffic")
    )
    busiest = top_n(totals, n, F.desc("total_traffic"), "station_name")
    return busiest.withColumn("avg_daily_traffic", F.col("total_traffic") / day_count)


def top_areas(station_months: DataFrame, n: int = 5) -> DataFrame:
    """Return the `n` areas with the most traffic, labelled A, B, ... by rank."""
    if n > 26:
        raise ValueError("There are letters for 26 areas only")
    area_totals = (
        station_months.filter(F.col("station_area").isNotNull())
        .groupBy("station_area")
        .agg(F.sum(_total_traffic()).alias("total_trips"))
    )
    letter = F.char(F.col("rank") - 1 + ord("A")).alias("area_letter")
    return top_n(area_totals, n, F.desc("total_trips"), "station_area").select(
        "station_area", letter, "total_trips"
    )


def top_area(station_months: DataFrame) -> DataFrame:
    """Return the area with the most traffic."""
    return top_areas(station_months, 1).drop("area_letter")


def area_coverage_kpis(station_months: DataFrame) -> DataFrame:
    """Return one row with active station name and area counts, and the busiest area with its share of area traffic."""
    # Each station name belongs to one area, so the per-area distinct counts are additive.
    area_totals = station_months.groupBy("station_area").agg(
        F.count_distinct("station_name").alias("names"),
        F.sum(_total_traffic()).alias("traffic"),
    )
    has_area = F.col("station_area").isNotNull()
    traffic = F.when(has_area, F.col("traffic"))
    return area_totals.agg(
        total("names").alias("active_stations"),
        F.count("station_area").alias("active_areas"),
        F.min_by(
            "station_area", F.when(has_area, F.struct(-traffic, "station_area"))
        ).alias("top_area"),
        F.max(traffic).alias("top_area_trips"),
        percent(F.max(traffic), F.sum(traffic)).alias("top_area_pct"),
    )


def top_stations_per_area(
    station_months: DataFrame, num_areas: int = 5, per_area: int = 5
) -> DataFrame:
    """Build map markers for the busiest station-months in the busiest areas, with the centroid of all markers.

    Ranking is by station-month, so a station may appear more than once.
    """
    area_letters = top_areas(station_months, num_areas).select(
        "station_area", "area_letter"
    )
    candidates = station_months.join(area_letters, "station_area").withColumn(
        "total_trips", _total_traffic()
    )
    sort_keys = F.desc("total_trips"), "station_name", "year", "month", "station_id"
    relative_traffic = F.col("total_trips") / F.max("total_trips").over(
        Window.partitionBy("station_area")
    )
    global_window = Window.partitionBy()
    return top_n_per_group(candidates, ["station_area"], per_area, *sort_keys).select(
        "station_area",
        "area_letter",
        "rank",
        "station_id",
        "station_name",
        "year",
        "month",
        "latitude",
        "longitude",
        "total_trips",
        (relative_traffic * MARKER_SIZE_RANGE + MARKER_BASE_SIZE).alias("marker_size"),
        F.avg("latitude").over(global_window).alias("center_latitude"),
        F.avg("longitude").over(global_window).alias("center_longitude"),
    )


def top_area_centroid(
    station_months: DataFrame, num_areas: int = 5, per_area: int = 5
) -> DataFrame:
    """Return one row with the centroid of the `top_stations_per_area` markers, used to centre the map."""
    markers = top_stations_per_area(station_months, num_areas, per_area)
    return markers.agg(
        F.avg("latitude").alias("center_latitude"),
        F.avg("longitude").alias("center_longitude"),
    )


def station_traffic_in_range(
    measures: DataFrame, stations: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return traffic for all stations, including idle ones, from trips starting within the inclusive date range."""
    traffic = station_traffic(
        measures.filter(F.col("date").between(start_date, end_date))
    )
    return (
        stations.select("station_id", "station_name", "latitude", "longitude")
        .join(
            traffic.select("station_id", "trips_started", "trips_ended"),
            "station_id",
            "left",
        )
        .fillna(0, ["trips_started", "trips_ended"])
        .withColumn("total_trips", _total_traffic())
    )


def supply_prior_year(gaps: DataFrame) -> DataFrame:
    """Filter `station_demand_supply_gap` to the year before its latest, since the latest is usually incomplete."""
    return gaps.filter(F.col("year") == gaps.agg(F.max("year") - 1).scalar())

"""Dock utilization metrics from the `route_popularity` table.

Flows are aggregated by station name, so stations that share a name each get the combined totals. Arrivals are
attributed to the trip's departure date and hour. Means include only days with a trip for that station name.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeflow.functions.numbers import total
from spokeflow.operators.ranking import top_n, top_n_per_group
from spokeflow.operators.star import docked_stations

MORNING_PEAK_HOUR = 8


def select_months(
    routes: DataFrame, num_months: int = 12, year_month: int | None = None
) -> DataFrame:
    """Filter to the latest `num_months` calendar months in the data, or to a single `year_month` such as 202305."""
    if year_month is not None:
        return routes.filter(
            (F.col("year") == year_month // 100) & (F.col("month") == year_month % 100)
        )
    period = F.col("year") * 100 + F.col("month")
    latest_periods = (
        routes.select(period.alias("period"))
        .distinct()
        .orderBy(F.desc("period"))
        .limit(num_months)
    )
    return routes.filter(period >= latest_periods.agg(F.min("period")).scalar())


def _aggregate_flows(routes: DataFrame, *keys: str) -> DataFrame:
    """Compute `inflow` and `outflow` per station name and `keys` in a single pass."""
    endpoints = routes.select(
        "*",
        F.posexplode(F.array("start_station_name", "end_station_name")).alias(
            "side", "station_name"
        ),
    )
    return (
        endpoints.filter(F.col("station_name").isNotNull())
        .groupBy("station_name", *keys)
        .agg(
            total(F.when(F.col("side") == 1, F.col("trip_count"))).alias("inflow"),
            total(F.when(F.col("side") == 0, F.col("trip_count"))).alias("outflow"),
        )
    )


def least_used_stations(
    routes: DataFrame, stations: DataFrame, n: int = 10
) -> DataFrame:
    """Return the `n` stations with docks that had the lowest non-zero traffic in the last twelve months."""
    usage = (
        _aggregate_flows(select_months(routes))
        .withColumn("total_traffic", F.col("inflow") + F.col("outflow"))
        .join(docked_stations(stations), "station_name")
        .select(
            "station_id",
            "station_name",
            "inflow",
            "outflow",
            "total_traffic",
            "docks_count",
        )
    )
    return top_n(usage, n, "total_traffic", "station_name", "station_id")


def hourly_net_flow(
    routes: DataFrame, hour: int = MORNING_PEAK_HOUR, year_month: int | None = None
) -> DataFrame:
    """Return flows per station name and day for one hour of day, over the last twelve months or one `year_month`."""
    filtered_routes = select_months(routes, year_month=year_month).filter(
        F.col("trip_hour") == hour
    )
    flows = _aggregate_flows(filtered_routes, "year", "month", "day", "trip_hour")
    return flows.withColumn("net_flow", F.col("inflow") - F.col("outflow"))


def dock_utilization(
    daily_flows: DataFrame, stations: DataFrame, *keys: str
) -> DataFrame:
    """Compute mean flows per active day and per dock from `hourly_net_flow`, grouped by station name and `keys`."""
    totals = daily_flows.groupBy("station_name", *keys).agg(
        F.sum("inflow").alias("inflow"),
        F.sum("outflow").alias("outflow"),
        F.count("*").alias("days"),
    )
    inflow = F.col("inflow")
    outflow = F.col("outflow")
    flows = {"inflow": inflow, "outflow": outflow, "net": inflow - outflow}
    # Divide the integers only once so equal fractions produce identical floats and tie in rankings.
    dock_days = F.col("days") * F.col("docks_count")
    return totals.join(docked_stations(stations), "station_name").select(
        *keys,
        "station_id",
        "station_name",
        "docks_count",
        *(
            (flow / F.col("days")).alias(f"avg_hourly_{name}")
            for name, flow in flows.items()
        ),
        *(
            (flow / dock_days).alias(f"utilization_{name}")
            for name, flow in flows.items()
        ),
        ((inflow + outflow) / dock_days).alias("utilization_total"),
    )


def _magnitude_desc_order(metric: str) -> tuple[Column | str, ...]:
    return F.abs(metric).desc(), "station_name", "station_id"


def _rank_stations_for_chart(utilization: DataFrame, metric: str, n: int) -> DataFrame:
    candidates = utilization.select("station_id", "station_name", "docks_count", metric)
    label = F.format_string("%s (%d docks)", "station_name", "docks_count")
    return top_n(candidates, n, *_magnitude_desc_order(metric)).withColumn(
        "station_label", label
    )


def top_imbalanced_stations(utilization: DataFrame, n: int = 10) -> DataFrame:
    """Return the `n` stations that fill (positive) or empty (negative) fastest per dock, to prioritize rebalancing."""
    return _rank_stations_for_chart(utilization, "utilization_net", n)


def top_utilized_stations(utilization: DataFrame, n: int = 10) -> DataFrame:
    """Return the `n` stations with the most traffic per dock, which are candidates for more docks."""
    return _rank_stations_for_chart(utilization, "utilization_total", n)


def imbalance_by_month_hour(
    routes: DataFrame, stations: DataFrame, n: int = 10
) -> DataFrame:
    """Return the `n` most imbalanced stations for each month and hour in the route table."""
    group_cols = ["year", "month", "trip_hour"]
    utilization = dock_utilization(
        _aggregate_flows(routes, *group_cols, "day"), stations, *group_cols
    )
    return top_n_per_group(
        utilization, group_cols, n, *_magnitude_desc_order("utilization_net")
    ).select(
        *group_cols,
        "rank",
        "station_id",
        "station_name",
        "docks_count",
        "utilization_net",
    )

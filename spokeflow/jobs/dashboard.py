"""Dashboard layer: one small dataset per panel, computed only from the stored analytics tables."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, partial

from pyspark.sql import DataFrame

from spokeflow.jobs.concurrency import run_concurrently
from spokeflow.operators import durations, stations, trends, utilization
from spokeflow.operators.routes import route_matrix
from spokeflow.sources.warehouse import ANALYTICS, DASHBOARD, Warehouse


@dataclass(frozen=True)
class DashboardSettings:
    """User-selectable dashboard options. `flow_month` is YYYYMM, such as 202305; None means the last twelve months.

    If `band_year` is None, duration bands are shown for each year and for all years combined.
    """

    route_hour: int = utilization.MORNING_PEAK_HOUR
    flow_hour: int = utilization.MORNING_PEAK_HOUR
    flow_month: int | None = None
    trend_years: int = 5
    busiest_stations: int = 10
    busiest_areas: int = 5
    markers_per_area: int = 5
    matrix_size: int = 10
    quietest_stations: int = 10
    flow_stations: int = 10
    band_year: int | None = None


def get_panel_queries(
    warehouse: Warehouse, settings: DashboardSettings
) -> dict[str, Callable[[], DataFrame]]:
    """Map each panel name to a function that returns its data. Each reads only the analytics tables it needs."""
    analytics = warehouse.published(ANALYTICS)
    read_daily, read_hourly, read_station_months, read_routes, read_stations = (
        cache(partial(analytics.read, table))
        for table in (
            "daily_summaries",
            "hourly_counts",
            "top_stations",
            "route_popularity",
            "station_static",
        )
    )

    def get_hourly_durations() -> DataFrame:
        return durations.hourly_durations(read_hourly())

    def get_dock_utilization() -> DataFrame:
        month = settings.flow_month
        routes_df = (
            read_routes()
            if month is None
            else analytics.read("route_popularity", [month])
        )
        return utilization.dock_utilization(
            utilization.hourly_net_flow(routes_df, settings.flow_hour, month),
            read_stations(),
        )

    return {
        "yearly_trends": lambda: trends.yearly_trends(read_daily()),
        "overview_kpis": lambda: trends.overview_kpis(read_daily()),
        "year_over_year": lambda: trends.year_over_year(read_daily()),
        "monthly_trend": lambda: trends.monthly_trend(
            read_daily(), settings.trend_years
        ),
        "quarter_hour_profile": lambda: trends.quarter_hour_profile(read_hourly()),
        "available_periods": lambda: trends.available_periods(
            get_hourly_durations(), read_routes()
        ),
        "station_kpis": lambda: stations.station_kpis(
            read_station_months(), read_stations()
        ),
        "area_coverage_kpis": lambda: stations.area_coverage_kpis(
            read_station_months()
        ),
        "top_stations_by_daily_traffic": lambda: stations.top_stations_by_daily_traffic(
            read_station_months(), read_daily(), settings.busiest_stations
        ),
        "top_areas": lambda: stations.top_areas(
            read_station_months(), settings.busiest_areas
        ),
        "top_stations_per_area": lambda: stations.top_stations_per_area(
            read_station_months(), settings.busiest_areas, settings.markers_per_area
        ),
        "route_matrix": lambda: route_matrix(
            read_routes(), settings.route_hour, settings.matrix_size
        ),
        "least_used_stations": lambda: utilization.least_used_stations(
            read_routes(), read_stations(), settings.quietest_stations
        ),
        "duration_kpis": lambda: durations.duration_kpis(get_hourly_durations()),
        "duration_band_distribution": lambda: durations.duration_band_distribution(
            get_hourly_durations(), settings.band_year
        ),
        "duration_box_stats": lambda: durations.duration_box_stats(
            get_hourly_durations()
        ),
        "duration_by_hour": lambda: durations.duration_by_hour(get_hourly_durations()),
        "top_imbalanced_stations": lambda: utilization.top_imbalanced_stations(
            get_dock_utilization(), settings.flow_stations
        ),
        "top_utilized_stations": lambda: utilization.top_utilized_stations(
            get_dock_utilization(), settings.flow_stations
        ),
    }


def query_panel(
    warehouse: Warehouse, panel: str, settings: DashboardSettings = DashboardSettings()
) -> DataFrame:
    """Return one panel's data from the published analytics tables, without reading trips or writing anything.

    Raises `ValueError` for an unknown panel, and `IncompleteTable` if no analytics have been published.
    """
    panel_queries = get_panel_queries(warehouse, settings)
    if panel not in panel_queries:
        raise ValueError(
            f"Unknown panel {panel!r}; choose from {', '.join(panel_queries)}"
        )
    return panel_queries[panel]()


def refresh_dashboard_data(
    warehouse: Warehouse,
    landmarks_df: DataFrame,
    settings: DashboardSettings = DashboardSettings(),
) -> list[str]:
    """Atomically replace all panel datasets and the map landmarks, and return the dataset names."""
    dataset_queries = {
        **get_panel_queries(warehouse, settings),
        "landmarks": lambda: landmarks_df,
    }
    with warehouse.new_edition(DASHBOARD) as draft:

        def write_dataset(name: str) -> None:
            draft.replace(name, dataset_queries[name]())

        run_concurrently(
            warehouse.spark, [partial(write_dataset, name) for name in dataset_queries]
        )
    return list(dataset_queries)

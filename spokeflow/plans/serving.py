"""End-to-end runs of the warehouse read paths: catalog lookups, dashboard panel queries and ordered reads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.jobs import names
from spokeflow.jobs.analytics import (
    TABLE_SORT_KEYS,
    ROUTES,
    build_analytics_layer,
    with_row_positions,
)
from spokeflow.jobs.dashboard import DashboardSettings, query_panel
from spokeflow.jobs.load import load_raw_tables, read_raw
from spokeflow.jobs.models import build_star_schema
from spokeflow.plans._trials import labels, union, create_analytics_warehouse
from spokeflow.plans.refresh import ANALYTICS_SQL, CORE_SQL, STAGING_SQL
from spokeflow.sources.inputs import STATIONS, TRIPS, read_source
from spokeflow.sources.warehouse import ANALYTICS, RAW, Warehouse

EVENING_PEAK_HOUR = 17
SORT_COLUMNS = 4


def warehouse_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and register all models and analytics tables, then query each column's type and null count via SQL."""
    warehouse = Warehouse.in_scratch(spark)
    load_raw_tables(
        warehouse,
        {table: read_source(spark, data_dir, table) for table in (TRIPS, STATIONS)},
    )
    build_star_schema(warehouse, *read_raw(warehouse), warehouse.delivery(RAW))
    build_analytics_layer(warehouse)
    names.register_tables(warehouse)

    def profile_columns(table: str, layer: str) -> DataFrame:
        profile_exprs = (
            f"struct('{name}' column_name, '{data_type}' data_type, count(*) row_count, "
            f"count(*) - count(`{name}`) null_count)"
            for name, data_type in spark.table(table).dtypes
        )
        profile_df = spark.sql(
            f"SELECT array({', '.join(profile_exprs)}) AS columns FROM {table}"
        )
        return profile_df.select(
            *labels(table_name=table, layer=layer), F.inline("columns")
        )

    catalog_df = union(
        profile_columns(table, layer) for table, layer in names.LAYER_BY_TABLE.items()
    )
    return catalog_df.select(
        "table_name", "column_name", "layer", "data_type", "row_count", "null_count"
    )


WAREHOUSE_CATALOG_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, column_name, '{layer}' AS layer,
           replace(lower(facts.kind), 'varchar', 'string') AS data_type, facts.n AS row_count,
           facts.n - facts.filled AS null_count
    FROM (
        SELECT {{'kind': typeof(min(COLUMNS(*))), 'n': count(*), 'filled': count(COLUMNS(*))}} FROM ({query})
    ) UNPIVOT (facts FOR column_name IN (COLUMNS(*)))
    """
    for layer, queries in (
        ("staging", STAGING_SQL),
        ("core", CORE_SQL),
        ("analytics", ANALYTICS_SQL),
    )
    for table, query in queries.items()
)


def answer_dashboard_questions(
    spark: SparkSession, data_dir: str, hour: int = EVENING_PEAK_HOUR
) -> DataFrame:
    """Query six dashboard panels independently against the published analytics tables and union the results."""
    warehouse = create_analytics_warehouse(spark, data_dir)
    years_df = query_panel(warehouse, "available_periods").filter(
        F.col("grain") == "year"
    )
    latest_year = years_df.agg(F.max("year")).first()[0] or 0
    latest_month = max(warehouse.published(ANALYTICS).periods(ROUTES), default=0)

    def get_panel_data(
        panel: str, item: str, detail: str, value: str, **settings: int
    ) -> DataFrame:
        panel_df = query_panel(
            warehouse,
            panel,
            DashboardSettings(route_hour=hour, flow_hour=hour, **settings),
        )
        rank = "rank" if "rank" in panel_df.columns else "NULL"
        select_exprs = (
            f"bigint({rank}) rank",
            f"{item} item",
            f"string({detail}) detail",
            f"double({value}) value",
        )
        return panel_df.selectExpr(f"'{panel}' panel", *select_exprs)

    station_columns = "station_label", "station_id"
    return union(
        [
            get_panel_data(
                "top_stations_by_daily_traffic",
                "station_name",
                "NULL",
                "avg_daily_traffic",
                busiest_stations=25,
            ),
            get_panel_data(
                "top_areas",
                "station_area",
                "area_letter",
                "total_trips",
                busiest_areas=10,
            ),
            get_panel_data(
                "route_matrix", "start_station_name", "end_station_name", "trip_count"
            ),
            get_panel_data(
                "duration_band_distribution",
                "duration_band",
                "period",
                "pct",
                band_year=latest_year,
            ),
            get_panel_data(
                "top_imbalanced_stations",
                *station_columns,
                "utilization_net",
                flow_stations=20,
                flow_month=latest_month,
            ),
            get_panel_data(
                "top_utilized_stations",
                *station_columns,
                "utilization_total",
                flow_stations=5,
            ),
        ]
    )


def _sort_values(order: tuple[str, ...]) -> list[str]:
    sort_exprs = [key.removeprefix("-") for key in order] + ["NULL"] * (
        SORT_COLUMNS - len(order)
    )
    return [
        f"CAST({expr} AS BIGINT) AS sort_{index}"
        for index, expr in enumerate(sort_exprs, 1)
    ]


def ordered_analytics_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the aggregate tables and return each row's position in file order with its sort key values."""
    snapshot = create_analytics_warehouse(spark, data_dir).published(ANALYTICS)

    def get_row_positions(table: str, order: tuple[str, ...]) -> DataFrame:
        df = with_row_positions(snapshot.read(table))
        return df.selectExpr(f"'{table}' table_name", "position", *_sort_values(order))

    return union(
        get_row_positions(table, order) for table, order in TABLE_SORT_KEYS.items()
    )


_DAY = "date - DATE '1970-01-01'"
ORDERED_ANALYTICS_TABLES_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, row_number() OVER (ORDER BY {" NULLS FIRST, ".join(order)} NULLS FIRST) AS position,
           {", ".join(_sort_values(order))}
    FROM ({ANALYTICS_SQL[table]})
    """.replace("unix_date(date)", _DAY) for table, order in TABLE_SORT_KEYS.items())

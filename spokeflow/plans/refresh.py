"""End-to-end batch job runs: each builds a new warehouse in the shared scratch directory and reports its output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.functions.dates import calendar_columns
from spokeflow.functions.numbers import total
from spokeflow.jobs import analytics, audit, dashboard, load, models, refresh
from spokeflow.operators import suites
from spokeflow.operators.quality import key_profile
from spokeflow.operators.utilization import MORNING_PEAK_HOUR
from spokeflow.plans import analytics as summaries
from spokeflow.plans import durations, routes, stations, trends, utilization
from spokeflow.plans._sql import with_trip_source
from spokeflow.plans._trials import (
    labels,
    union,
    create_analytics_warehouse,
    create_star_schema_warehouse,
)
from spokeflow.plans.incremental import UPSERT_TRIP_UPDATES_SQL
from spokeflow.plans.models import (
    DATED_TRIPS_SQL,
    DIM_DATES_SQL,
    DIM_STATIONS_SQL,
    FACT_TRIPS_SQL,
    STG_CYCLE_HIRE_SQL,
)
from spokeflow.plans.quality import VALIDATE_STAGED_TRIPS_SQL
from spokeflow.sources.inputs import LANDMARKS, STATIONS, TRIPS, UPDATES, read_source
from spokeflow.sources.shards import DEFAULT_FORMAT
from spokeflow.sources.warehouse import ANALYTICS, CORE, DASHBOARD, Warehouse

_RAW_SQL = {
    "cycle_hire_raw": "FROM cycle_hire_raw",
    "cycle_stations_raw": "FROM cycle_stations_raw",
}
STAGING_SQL = {
    "stg_cycle_hire": STG_CYCLE_HIRE_SQL,
    "stg_cycle_stations": DIM_STATIONS_SQL,
}
CORE_SQL = {
    "fact_trips": FACT_TRIPS_SQL,
    "dim_stations": DIM_STATIONS_SQL,
    "dim_dates": DIM_DATES_SQL,
}
ANALYTICS_SQL = {
    "daily_summaries": summaries.DAILY_SUMMARIES_SQL,
    "weekly_summaries": summaries.WEEKLY_SUMMARIES_SQL,
    "monthly_summaries": summaries.MONTHLY_SUMMARIES_SQL,
    "hourly_counts": summaries.HOURLY_COUNTS_SQL,
    "top_stations": summaries.TOP_STATIONS_SQL,
    "route_popularity": summaries.ROUTE_POPULARITY_SQL,
    "trip_duration_histogram": summaries.TRIP_DURATION_HISTOGRAM_SQL,
    "duration_band": summaries.DURATION_BAND_SQL,
    "return_to_origin": summaries.RETURN_TO_ORIGIN_SQL,
    "station_demand_supply_gap": summaries.STATION_DEMAND_SUPPLY_GAP_SQL,
    "station_static": DIM_STATIONS_SQL,
}
_DASHBOARD_SQL = {
    "yearly_trends": trends.YEARLY_TRENDS_SQL,
    "overview_kpis": trends.OVERVIEW_KPIS_SQL,
    "year_over_year": trends.YEAR_OVER_YEAR_SQL,
    "monthly_trend": trends.MONTHLY_TREND_SQL,
    "quarter_hour_profile": trends.QUARTER_HOUR_PROFILE_SQL,
    "available_periods": trends.AVAILABLE_PERIODS_SQL,
    "station_kpis": stations.STATION_KPIS_SQL,
    "area_coverage_kpis": stations.AREA_COVERAGE_KPIS_SQL,
    "top_stations_by_daily_traffic": stations.TOP_STATIONS_BY_DAILY_TRAFFIC_SQL,
    "top_areas": stations.TOP_AREAS_SQL,
    "top_stations_per_area": stations.TOP_STATIONS_PER_AREA_SQL,
    "route_matrix": routes.ROUTE_MATRIX_SQL,
    "least_used_stations": utilization.LEAST_USED_STATIONS_SQL,
    "duration_kpis": durations.DURATION_KPIS_SQL,
    "duration_band_distribution": durations.DURATION_BAND_DISTRIBUTION_SQL,
    "duration_box_stats": durations.DURATION_BOX_STATS_SQL,
    "duration_by_hour": durations.DURATION_BY_HOUR_SQL,
    "top_imbalanced_stations": utilization.TOP_IMBALANCED_STATIONS_SQL,
    "top_utilized_stations": utilization.TOP_UTILIZED_STATIONS_SQL,
    "landmarks": "FROM landmarks",
}


def _get_table_stats(
    warehouse: Warehouse, layer: str, table: str, trip_column: str | None = None
) -> DataFrame:
    """Return one row with a stored table's `row_count` and the sum of `trip_column` as `trip_total`."""
    df = warehouse.load_table(layer, table)
    trip_total = total(trip_column) if trip_column else F.lit(None).cast("long")
    return df.agg(F.count("*").alias("row_count"), trip_total.alias("trip_total"))


def load_raw_tables(
    spark: SparkSession, data_dir: str, transfer_format: str = DEFAULT_FORMAT
) -> DataFrame:
    """Return the raw trip table after loading it twice via transfer files. The load must be lossless and idempotent."""
    warehouse = Warehouse.in_scratch(spark)
    sources = {
        table: read_source(spark, data_dir, table) for table in (TRIPS, STATIONS)
    }
    for _ in range(2):
        load.load_raw_tables(warehouse, sources, transfer_format)
    trips_df, _ = load.read_raw(warehouse)
    return trips_df


LOAD_RAW_TABLES_SQL = "SELECT * FROM cycle_hire_raw"


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the two staging views and the three star schema tables, and count their rows and keys."""
    warehouse = create_star_schema_warehouse(spark, data_dir)
    return union(
        key_profile(
            models.read_model(warehouse, model), suites.MODEL_KEYS[model]
        ).select(
            *labels(model=model, kind=kind), "row_count", "distinct_keys", "null_keys"
        )
        for model, kind in models.MODEL_KINDS.items()
    )


BUILD_STAR_SCHEMA_SQL = " UNION ALL ".join(
    f"""
    SELECT '{model}' AS model, '{kind}' AS kind, count(*) AS row_count, count(DISTINCT key) AS distinct_keys,
           count(*) - count(key) AS null_keys
    FROM (SELECT #1 AS key FROM ({query}))
    """
    for kind, queries in (("view", STAGING_SQL), ("table", CORE_SQL))
    for model, query in queries.items()
)


def model_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the models and run their twelve not-null and uniqueness tests."""
    warehouse = create_star_schema_warehouse(spark, data_dir)
    return suites.model_constraints(
        {model: models.read_model(warehouse, model) for model in models.MODEL_KINDS}
    )


def _failures_sql(model: str, column: str, rule: str) -> str:
    query = (STAGING_SQL | CORE_SQL)[model]
    failure_clause = (
        f"WHERE {column} IS NULL"
        if rule == "not_null"
        else f"GROUP BY 1 HAVING count({column}) > 1"
    )
    return f"""
    SELECT '{model}' AS model, '{column}' AS column_name, '{rule}' AS rule, count(*) AS failures,
           count(*) = 0 AS success
    FROM (SELECT {column} FROM ({query}) {failure_clause})
    """


MODEL_CONSTRAINTS_SQL = " UNION ALL ".join(
    _failures_sql(model, column, rule)
    for model, column, *rules in (
        ("stg_cycle_hire", "rental_id", "not_null", "unique"),
        ("stg_cycle_hire", "bike_id", "not_null"),
        ("stg_cycle_stations", "station_id", "not_null", "unique"),
        ("stg_cycle_stations", "station_name", "not_null"),
        ("fact_trips", "rental_id", "not_null", "unique"),
        ("dim_stations", "station_id", "not_null", "unique"),
        ("dim_dates", "date", "not_null", "unique"),
    )
    for rule in rules
)


def build_analytics_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the eleven analytics tables from a stored star schema, without a quality gate, and report their totals."""
    warehouse = create_analytics_warehouse(spark, data_dir)
    return union(
        _get_table_stats(warehouse, ANALYTICS, table, trip_column).select(
            *labels(table_name=table), "*"
        )
        for table, trip_column in analytics.TRIP_COUNT_COLUMNS.items()
    )


_TRIP_TOTAL = "coalesce(sum(COLUMNS('trip_count|total_trips|trips_started')), 0)"
BUILD_ANALYTICS_LAYER_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, count(*) AS row_count,
           {"NULL" if table == "station_static" else _TRIP_TOTAL}::BIGINT AS trip_total
    FROM ({query})
    """ for table, query in ANALYTICS_SQL.items())


def reconcile_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the analytics tables and reconcile their yearly trip counts against the stored fact table."""
    return audit.reconcile_analytics(create_analytics_warehouse(spark, data_dir))


_ROUTE_WINDOW = "trip_start >= (SELECT make_timestamp(max(start_date))::DATE - INTERVAL 1 YEAR FROM cycle_hire_raw)"
RECONCILE_ANALYTICS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, year, fact_trips, coalesce(counted, 0)::BIGINT AS table_trips,
           fact_trips = table_trips AS success
    FROM (SELECT year(trip_start) AS year, count(*) FILTER ({predicate}) AS fact_trips FROM ({DATED_TRIPS_SQL}) GROUP BY 1)
    LEFT JOIN (SELECT year, {_TRIP_TOTAL} AS counted FROM ({ANALYTICS_SQL[table]}) GROUP BY 1) USING (year)
    """
    for predicate, *tables in (
        (
            "rental_id IS NOT NULL",
            "daily_summaries",
            "weekly_summaries",
            "monthly_summaries",
            "hourly_counts",
        ),
        ("start_station_id IS NOT NULL", "top_stations", "station_demand_supply_gap"),
        ("true", "trip_duration_histogram", "duration_band", "return_to_origin"),
        (_ROUTE_WINDOW, "route_popularity"),
    )
    for table in tables
)


def refresh_dashboard_data(
    spark: SparkSession,
    data_dir: str,
    hour: int = MORNING_PEAK_HOUR,
    year_month: int | None = None,
    n: int = 10,
    areas: int = 5,
) -> DataFrame:
    """Materialize each dashboard panel's dataset from the stored analytics tables and return the row counts.

    `n` limits every station list. The underlying job supports a separate limit per panel.
    """
    settings = dashboard.DashboardSettings(
        route_hour=hour,
        flow_hour=hour,
        flow_month=year_month,
        busiest_stations=n,
        busiest_areas=areas,
        matrix_size=n,
        quietest_stations=n,
        flow_stations=n,
    )
    warehouse = create_analytics_warehouse(spark, data_dir)
    datasets = dashboard.refresh_dashboard_data(
        warehouse, read_source(spark, data_dir, LANDMARKS), settings
    )
    return union(
        _get_table_stats(warehouse, DASHBOARD, name).select(
            *labels(dataset=name), "row_count"
        )
        for name in datasets
    )


REFRESH_DASHBOARD_DATA_SQL = " UNION ALL ".join(
    f"SELECT '{dataset}' AS dataset, count(*) AS row_count FROM ({query})"
    for dataset, query in _DASHBOARD_SQL.items()
)


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hourly job end to end and report the publish status and row count for each of its sixteen tables."""
    warehouse = Warehouse.in_scratch(spark)
    report = refresh.full_refresh(spark, data_dir, warehouse.root)

    def get_table_status(layer: str, table: str) -> DataFrame:
        is_published = layer != ANALYTICS or report.published
        stats_df = (
            _get_table_stats(warehouse, layer, table)
            if is_published
            else spark.sql("SELECT bigint(NULL) AS row_count")
        )
        return stats_df.select(
            *labels(table_name=table, layer=layer, published=is_published), "row_count"
        )

    return union(
        get_table_status(layer, table)
        for layer, tables in refresh.TABLES.items()
        for table in tables
    )


TABLE_SIZES_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{layer}' AS layer, count(*) AS size FROM ({query})"
    for layer, queries in (
        ("raw", _RAW_SQL),
        ("core", CORE_SQL),
        ("analytics", ANALYTICS_SQL),
    )
    for table, query in queries.items()
)
FULL_REFRESH_SQL = f"""
SELECT table_name, layer, published, CASE WHEN published THEN size END AS row_count
FROM (
    SELECT *, layer <> 'analytics' OR (SELECT bool_and(success) FROM ({VALIDATE_STAGED_TRIPS_SQL})) AS published
    FROM ({TABLE_SIZES_SQL})
)
"""


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh, upsert the updates, and return monthly counts for each star schema and analytics table.

    `published_run` is 1 for analytics tables whose update was blocked by the quality gate, and 2 otherwise.
    """
    warehouse = Warehouse.in_scratch(spark)
    refresh.full_refresh(spark, data_dir, warehouse.root)
    report = refresh.incremental_refresh(
        warehouse, read_source(spark, data_dir, UPDATES)
    )

    def normalize_schema(table: str, rows: DataFrame, run: int) -> DataFrame:
        rows = (
            rows.select(calendar_columns("trip_start", "year", "month"))
            if table == "fact_trips"
            else rows
        )
        columns = {
            "year": "year",
            "month": "month",
            "trips": analytics.TRIP_COUNT_COLUMNS.get(table),
        }
        select_exprs = (
            f"bigint({column if column in rows.columns else 'NULL'}) {alias}"
            for alias, column in columns.items()
        )
        return rows.selectExpr(
            f"'{table}' table_name", *select_exprs, f"{run}L published_run"
        )

    snapshots = (warehouse.published(CORE), 2), (
        warehouse.published(ANALYTICS),
        2 if report.published else 1,
    )
    published_run = F.max("published_run").alias("published_run")
    return (
        union(
            normalize_schema(table, snapshot.read(table), run)
            for snapshot, run in snapshots
            for table in snapshot.tables
        )
        .groupBy("table_name", "year", "month")
        .agg(
            F.count("*").alias("row_count"),
            F.sum("trips").alias("trip_total"),
            published_run,
        )
    )


def _monthly_counts_sql(table: str, rows: str) -> str:
    period_exprs = {
        "fact_trips": "year(trip_start) AS year, month(trip_start) AS month",
        "weekly_summaries": "year, NULL::BIGINT AS month",
        **dict.fromkeys(
            ("dim_stations", "station_static"),
            "NULL::BIGINT AS year, NULL::BIGINT AS month",
        ),
    }
    return f"""
    SELECT '{table}' AS table_name, {period_exprs.get(table, "year, month")}, count(*) AS row_count,
           {_TRIP_TOTAL if analytics.TRIP_COUNT_COLUMNS.get(table) else "NULL"}::BIGINT AS trip_total
    FROM ({rows}) GROUP BY 2, 3
    """


_CORE_COUNTS, _ANALYTICS_COUNTS = (
    " UNION ALL ".join(_monthly_counts_sql(*item) for item in queries.items())
    for queries in (CORE_SQL, ANALYTICS_SQL)
)
GATE_OPEN_SQL = f"SELECT bool_and(success) FROM ({VALIDATE_STAGED_TRIPS_SQL})"
_MERGE_PASSES = with_trip_source(UPSERT_TRIP_UPDATES_SQL, GATE_OPEN_SQL)
INCREMENTAL_REFRESH_SQL = f"""
SELECT *, 2::BIGINT AS published_run FROM ({with_trip_source(UPSERT_TRIP_UPDATES_SQL, _CORE_COUNTS)})
UNION ALL SELECT *, 2 FROM ({with_trip_source(UPSERT_TRIP_UPDATES_SQL, _ANALYTICS_COUNTS)}) WHERE ({_MERGE_PASSES})
UNION ALL SELECT *, 1 FROM ({_ANALYTICS_COUNTS}) WHERE NOT ({_MERGE_PASSES}) AND ({GATE_OPEN_SQL})
"""

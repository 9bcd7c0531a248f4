"""The analytics layer: eleven tables from the stored star schema, built whole or for the periods that changed."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokeflow.functions.dates import LAST_DAY
from spokeflow.functions.days import Days, month_of, month_span, week_span
from spokeflow.functions.keys import estimate_num_partitions
from spokeflow.jobs.concurrency import run_concurrently
from spokeflow.jobs.models import register_layer_views
from spokeflow.jobs.stored_trips import StoredTrips
from spokeflow.operators import summaries
from spokeflow.sources.editions import Edition
from spokeflow.sources.scratch import checkpointed
from spokeflow.sources.warehouse import ANALYTICS, CORE, Warehouse

ROUTES = "route_popularity"

# The tables, each with the column that counts its trips.
TRIP_COUNT_COLUMNS = {
    "daily_summaries": "trip_count",
    "weekly_summaries": "trip_count",
    "monthly_summaries": "trip_count",
    "hourly_counts": "trip_count",
    "top_stations": "trips_started",
    ROUTES: "trip_count",
    "trip_duration_histogram": "trip_count",
    "duration_band": "trip_count",
    "return_to_origin": "total_trips",
    "station_demand_supply_gap": "trips_started",
    "station_static": None,
}
ANALYTICS_TABLES = tuple(TRIP_COUNT_COLUMNS)

# The order in which each aggregate is stored, so that a listing needs no sort. A minus sign makes a value descend.
TABLE_SORT_KEYS = {
    "daily_summaries": ("unix_date(date)",),
    "weekly_summaries": ("year", "week"),
    "monthly_summaries": ("year", "month"),
    "hourly_counts": ("unix_date(date)", "trip_hour"),
    "top_stations": ("year", "month", "-greatest(trips_started, trips_ended)"),
    ROUTES: ("year", "month", "trip_hour", "-trip_count"),
    "trip_duration_histogram": ("year", "month", "trip_hour", "duration_minutes_bin"),
    "duration_band": ("year", "month", "-trip_count"),
    "return_to_origin": ("year", "month"),
    "station_demand_supply_gap": ("-abs(net_inflow)",),
}

# A day of the period that an aggregate's row stands for. Week 1 begins on the year's first Sunday.
MONTH_START_SQL = "make_date(year, month, 1)"
WEEK_START_SQL = (
    "date_add(next_day(make_date(year - 1, 12, 31), 'Sunday'), int(7 * week - 7))"
)

TableWriter = Callable[[str, DataFrame], None]


def _build_aggregation_actions(
    draft: Edition, fact: DataFrame, stations: DataFrame, store: TableWriter
) -> list[Callable[[], None]]:
    """Three passes over `fact`, which between them `store` all aggregates but the routes."""
    measures = summaries.trip_measures(fact)

    def store_summaries(
        rolled_up: DataFrame, *tables: Callable[[DataFrame], DataFrame]
    ) -> None:
        shared = checkpointed(rolled_up)
        run_concurrently(
            draft.spark,
            (partial(store, table.__name__, table(shared)) for table in tables),
        )

    def calendar_tables() -> None:
        store_summaries(
            summaries.roll_up(measures, "date", "trip_hour"),
            summaries.hourly_counts,
            summaries.daily_summaries,
            summaries.weekly_summaries,
            summaries.monthly_summaries,
            summaries.return_to_origin,
        )

    def duration_tables() -> None:
        month = F.trunc("date", "month").alias("date")
        durations = summaries.roll_up(measures, month, "trip_hour", "duration")
        store_summaries(
            durations.select("date", "trip_hour", "duration", "trips", "seconds"),
            summaries.trip_duration_histogram,
            summaries.duration_band,
        )

    def station_tables() -> None:
        store("top_stations", summaries.top_stations(measures, stations))
        store(
            "station_demand_supply_gap",
            summaries.station_demand_supply_gap(draft.read("top_stations")),
        )

    return [calendar_tables, duration_tables, station_tables]


def write_routes(
    draft: Edition,
    fact_on: Callable[[Days], DataFrame],
    stations: DataFrame,
    start: int | None,
    touched: set[int | None] | None = None,
) -> None:
    """Store the route table from day `start` on, by month, given a way to read the fact for some days.

    With `touched`, only those days and the ones that enter the window are aggregated, and only their months written.
    """
    window = Days([] if start is None else [(start, LAST_DAY)])
    old_start = draft.facts.get("route_window_start")
    draft.facts["route_window_start"] = start

    def routes_on(days: Days, tasks: int) -> DataFrame:
        since = F.date_from_unix_date(F.lit(start))
        return summaries.route_popularity(
            summaries.trip_measures(fact_on(days)), stations, since, tasks
        )

    if touched is None or start is None or old_start is None:
        tasks = estimate_num_partitions(fact_on(window))
        rows, months = routes_on(window, tasks), None
    else:
        fresh = {day for day in touched if day is not None and day >= start}
        redone = Days([*Days.of(fresh).spans, (start, old_start - 1)])
        months = set(map(month_of, fresh))
        if start != old_start:
            months |= {
                month
                for month in draft.periods(ROUTES)
                if month <= month_of(max(start, old_start))
            }
        date = "make_date(year, month, day)"
        unchanged = draft.read(ROUTES, months).filter(
            window.have_date(date) & ~redone.have_date(date)
        )
        tasks = estimate_num_partitions(unchanged, fact_on(redone))
        rows = unchanged.union(routes_on(redone, tasks))
    draft.replace(
        ROUTES,
        rows,
        "year * 100 + month",
        order=TABLE_SORT_KEYS[ROUTES],
        tasks=tasks,
        instead_of=months,
    )


def build_analytics_layer(
    warehouse: Warehouse, touched: set[int | None] | None = None
) -> None:
    """Replace all analytics tables together. If any fails, the published ones stay as they are.

    `touched` lists the start days, None for undated trips, on which the fact has changed since the tables were built.
    Only the weeks and months of those days are then aggregated; the small tables carry their other rows over.
    """
    core = warehouse.published(CORE)
    trips = StoredTrips.fact(core)
    stations = core.read("dim_stations")
    weeks, months = (
        Days.of(touched or set(), span) for span in (week_span, month_span)
    )
    fact = (
        core.read("fact_trips")
        if touched is None
        else trips.on(Days(weeks.spans + months.spans, months.undated))
    )

    with warehouse.new_edition(ANALYTICS) as draft:

        def store(table: str, rows: DataFrame) -> None:
            if touched is not None:
                is_redone = (
                    weeks.have_date(WEEK_START_SQL)
                    if "week" in rows.columns
                    else months.have_date(MONTH_START_SQL)
                )
                rows = (
                    draft.read(table).filter(~is_redone).union(rows.filter(is_redone))
                )
            draft.replace(table, rows, order=TABLE_SORT_KEYS[table])

        def route_table() -> None:
            write_routes(draft, trips.on, stations, trips.route_window_start(), touched)

        station_list = partial(draft.replace, "station_static", stations)
        run_concurrently(
            warehouse.spark,
            [
                *_build_aggregation_actions(draft, fact, stations, store),
                route_table,
                station_list,
            ],
        )
        draft.facts["delivery"] = core.facts["delivery"]
    register_layer_views(draft)


def with_row_positions(stored: DataFrame) -> DataFrame:
    """A table just as it was read, with each row's `position` from 1. Files follow each other by period and name."""
    file = F.col("file")
    period, task = (
        F.regexp_extract(file, r"period=(-?\d+)/part-(\d+)[^/]*$", n).cast("long")
        for n in (1, 2)
    )
    rows = stored.select(
        "*", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index")
    )
    rows_before = F.sum("count").over(Window.orderBy(period, task, file)) - F.col(
        "count"
    )
    files = rows.groupBy(file).count().select(file, rows_before.alias("rows_before"))
    position = F.col("rows_before") + F.col("row_index") + 1
    return rows.join(files, "file").select(position.alias("position"), *stored.columns)

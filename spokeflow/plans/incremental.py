"""Reports on the update feed, and trial runs that upsert it into a scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession

from spokeflow.jobs.incremental import (
    SummaryWriter,
    TripStore,
    daily_summaries,
    route_popularity,
)
from spokeflow.operators import updates
from spokeflow.plans._sql import with_trip_source
from spokeflow.plans.analytics import DAILY_SUMMARIES_SQL, ROUTE_POPULARITY_SQL
from spokeflow.sources.inputs import STATIONS, TRIPS, UPDATES, read_source
from spokeflow.sources.warehouse import Warehouse


def update_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late-arriving and redelivered updates per export date, to show how long metrics stay provisional."""
    return updates.update_lateness(read_source(spark, data_dir, UPDATES))


UPDATE_LATENESS_SQL = """
SELECT make_timestamp(exported_at)::DATE AS export_date, count(DISTINCT update_id) AS update_count,
       count(*) - update_count AS redeliveries, count(DISTINCT update_id) FILTER (end_date IS NULL) AS without_end,
       count(DISTINCT update_id) FILTER (hours_late > 24) AS over_a_day_late,
       count(DISTINCT update_id) FILTER (hours_late > 168) AS over_a_week_late, max(hours_late) AS max_hours_late
FROM (SELECT *, (exported_at - end_date) / 3.6e9 AS hours_late FROM cycle_hire_updates)
GROUP BY 1
"""


def update_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the merge, counting removed rows, corrected rentals and new rentals per month."""
    return updates.update_impact(
        read_source(spark, data_dir, TRIPS), read_source(spark, data_dir, UPDATES)
    )


UPDATE_IMPACT_SQL = """
SELECT year(make_timestamp(start_date)) AS year, month(make_timestamp(start_date)) AS month,
       count(*) FILTER (fate = 'removed') AS removed_rows, count(*) FILTER (fate = 'corrected') AS corrected_rentals,
       count(*) FILTER (fate = 'new') AS new_rentals, corrected_rentals + new_rentals - removed_rows AS row_change
FROM (
    SELECT start_date, 'removed' AS fate FROM cycle_hire_raw SEMI JOIN cycle_hire_updates USING (rental_id)
    UNION ALL
    SELECT start_date, CASE WHEN rental_id IN (SELECT rental_id FROM cycle_hire_raw) THEN 'corrected' ELSE 'new' END
    FROM cycle_hire_updates
    WHERE rental_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY update_id DESC) = 1
)
GROUP BY 1, 2
"""


def _load_and_merge(
    spark: SparkSession, data_dir: str, *summaries: SummaryWriter
) -> TripStore:
    store = TripStore(Warehouse.in_scratch(spark), summaries)
    store.load(read_source(spark, data_dir, TRIPS))
    store.merge(read_source(spark, data_dir, UPDATES))
    return store


def upsert_trip_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new, late-arriving and corrected rentals and return the stored trip table."""
    return _load_and_merge(spark, data_dir).read()


UPSERT_TRIP_UPDATES_SQL = """
SELECT *, NULL::BIGINT AS update_id FROM cycle_hire_raw ANTI JOIN cycle_hire_updates USING (rental_id)
UNION ALL BY NAME
SELECT * EXCLUDE (exported_at)
FROM cycle_hire_updates
WHERE rental_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY update_id DESC) = 1
"""


def incremental_daily_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored daily summaries after recomputing only the dates affected by the updates."""
    return _load_and_merge(spark, data_dir, daily_summaries).read("daily_summaries")


INCREMENTAL_DAILY_SUMMARIES_SQL = with_trip_source(
    UPSERT_TRIP_UPDATES_SQL, DAILY_SUMMARIES_SQL
)


def incremental_route_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh and return the rolling 12-month route table: add new dates, apply corrections and drop expired dates."""
    route_writer = route_popularity(read_source(spark, data_dir, STATIONS))
    return _load_and_merge(spark, data_dir, route_writer).read("route_popularity")


INCREMENTAL_ROUTE_POPULARITY_SQL = with_trip_source(
    UPSERT_TRIP_UPDATES_SQL, ROUTE_POPULARITY_SQL
)

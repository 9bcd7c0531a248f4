"""Incrementally update trips and their summaries from the update feed. Cost scales with the batch size."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.functions.dates import month_sql, utc_date
from spokeflow.functions.days import Days
from spokeflow.functions.joins import semi_join_on_id, filter_to_key_range
from spokeflow.jobs.analytics import write_routes
from spokeflow.jobs.concurrency import run_concurrently
from spokeflow.jobs.stored_trips import StoredTrips
from spokeflow.operators import staging, star, summaries
from spokeflow.operators.updates import (
    latest_versions,
    newer_than_stored,
    updates_without_rental_id,
)
from spokeflow.sources.editions import Edition
from spokeflow.sources.inputs import TRIP_COLUMNS
from spokeflow.sources.scratch import checkpointed
from spokeflow.sources.warehouse import CURRENT, Warehouse

STORED_TRIPS = "trips"
QUARANTINE_TABLE = "quarantined_updates"
START_MONTH = month_sql("start_date")


def insert_new_records(
    draft: Edition, table: str, updates: DataFrame, columns: Sequence[str] = ("*",)
) -> DataFrame:
    """Deduplicate `updates` by `update_id`, then insert and return those not already in the table."""
    new_records = updates.dropDuplicates(["update_id"])
    is_new_table = table not in draft.tables
    if not is_new_table:
        new_records = new_records.join(
            filter_to_key_range(draft.read(table), updates, "update_id"),
            "update_id",
            "anti",
        )
    new_records = checkpointed(new_records)
    if is_new_table or not new_records.isEmpty():
        draft.upsert(
            table, new_records.select(*columns), key=[], period=month_sql("exported_at")
        )
    return new_records


def merge_updates(
    draft: Edition, table: str, updates: DataFrame, **audit_values: int
) -> set[int | None]:
    """Upsert rental versions that are newer than the stored ones, adding `audit_values` as extra columns.

    Updates without a rental ID are quarantined. Returns the old and new start days of the changed rentals, with None
    for a null date.
    """
    target = draft.read(table)
    if "update_id" not in target.columns:
        target = target.withColumn("update_id", F.lit(None).cast("long"))
    insert_new_records(draft, QUARANTINE_TABLE, updates_without_rental_id(updates))
    latest = checkpointed(latest_versions(updates.select(*TRIP_COLUMNS, "update_id")))
    day = F.unix_date(utc_date("start_date")).alias("day")
    existing = checkpointed(
        semi_join_on_id(target, latest, "rental_id")
        .select("rental_id", "update_id", day)
        .distinct()
    )
    upserts = newer_than_stored(latest, existing)
    days = (
        upserts.select(day)
        .union(existing.join(upserts, "rental_id", "semi").select("day"))
        .distinct()
        .collect()
    )
    if days:
        audit_columns = {
            name: F.lit(value).cast("long") for name, value in audit_values.items()
        }
        draft.upsert(table, upserts.withColumns(audit_columns), ["rental_id"])
    return {row.day for row in days}


class SummaryWriter(Protocol):
    """Writes a table derived from the trips for the `touched` start days, or rebuilds it if `touched` is None."""

    def __call__(
        self, draft: Edition, trips: StoredTrips, touched: set[int | None] | None
    ) -> None: ...


def daily_summaries(
    draft: Edition, trips: StoredTrips, touched: set[int | None] | None
) -> None:
    """Write `daily_summaries`. Affected days are recomputed because min and max cannot be updated by subtraction."""
    days = Days.of(touched or set())
    raw_trips = draft.read(trips.table) if touched is None else trips.on(days)
    daily = summaries.daily_summaries(
        summaries.trip_measures(star.build_base_fact(staging.convert_times(raw_trips)))
    )
    if touched is not None:
        daily = (
            draft.read("daily_summaries").filter(~days.have_date("date")).union(daily)
        )
    draft.replace("daily_summaries", daily, gather=True)


def route_popularity(raw_stations: DataFrame) -> SummaryWriter:
    """Return a writer for `route_popularity`, whose date window moves forwards or backwards with the latest trip."""
    stations = staging.stg_cycle_stations(raw_stations)

    def write_summary(
        draft: Edition, trips: StoredTrips, touched: set[int | None] | None
    ) -> None:
        def build_fact_for_days(days: Days) -> DataFrame:
            return star.build_base_fact(
                staging.stg_cycle_hire(trips.on(days), stations)
            )

        write_routes(
            draft, build_fact_for_days, stations, trips.route_window_start(), touched
        )

    return write_summary


@dataclass(frozen=True)
class TripStore:
    """Stores raw trips, partitioned by start month, and their summaries. Each trip records its latest `update_id`.

    Trips, summaries and quarantined updates are committed atomically, so an interrupted run changes none of them.
    """

    warehouse: Warehouse
    summaries_kept: Sequence[SummaryWriter] = ()

    def load(self, raw_trips: DataFrame) -> None:
        """Overwrite the trips with a full snapshot and rebuild the summaries."""
        with self.warehouse.new_edition(CURRENT) as draft:
            trips = raw_trips.select(
                *TRIP_COLUMNS, F.lit(None).cast("long").alias("update_id")
            )
            draft.replace(STORED_TRIPS, trips, START_MONTH, gather=True)
            self._summarise(draft, None)

    def merge(self, updates: DataFrame) -> None:
        """Apply a batch of updates. The merge is idempotent and independent of how the feed is batched or ordered."""
        with self.warehouse.new_edition(CURRENT) as draft:
            if touched := merge_updates(draft, STORED_TRIPS, updates):
                self._summarise(draft, touched)

    def read(self, table: str = STORED_TRIPS) -> DataFrame:
        """Read the published trips, summary or quarantine table."""
        return self.warehouse.load_table(CURRENT, table)

    def _summarise(self, draft: Edition, touched: set[int | None] | None) -> None:
        trips = StoredTrips.raw(draft, STORED_TRIPS)
        run_concurrently(
            draft.spark,
            [partial(writer, draft, trips, touched) for writer in self.summaries_kept],
        )

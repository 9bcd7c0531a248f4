"""The hourly job: load, validate, build the star schema, enforce the quality gate and publish the analytics tables.

Each layer records the delivery it was built from, and is only built from an upstream layer that has the latest one.
"""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.jobs.analytics import ANALYTICS_TABLES, build_analytics_layer
from spokeflow.jobs.incremental import merge_updates
from spokeflow.jobs.load import get_last_started_delivery, load_raw_tables, read_raw
from spokeflow.jobs.models import (
    CORE_TABLES,
    build_star_schema,
    upsert_star_schema,
    publish_staging,
    register_layer_views,
)
from spokeflow.jobs.validation import (
    QualityGateError,
    ValidationRun,
    get_failed_rules,
    enforce_quality_gate,
)
from spokeflow.sources.editions import Edition, IncompleteTable
from spokeflow.sources.inputs import STATIONS, TRIPS, read_source
from spokeflow.sources.shards import DEFAULT_FORMAT
from spokeflow.sources.warehouse import ANALYTICS, CORE, CURRENT, RAW, Warehouse

log = logging.getLogger(__name__)

TABLES = {RAW: (TRIPS, STATIONS), CORE: CORE_TABLES, ANALYTICS: ANALYTICS_TABLES}


class StepFailedError(RuntimeError):
    """A refresh step failed and later steps did not run. The original error is chained as the cause."""

    def __init__(self, step: str):
        super().__init__(f"The refresh failed at step '{step}'")
        self.step = step


@dataclass(frozen=True)
class RefreshReport:
    """The result of a refresh. Raw rule failures are informational; staging rule failures block the analytics layer."""

    run_number: int
    failed_raw_rules: tuple[str, ...]
    failed_staging_rules: tuple[str, ...] = ()

    @property
    def published(self) -> bool:
        """Whether the analytics tables reflect the latest delivery."""
        return not self.failed_staging_rules


@contextmanager
def _step(name: str) -> Iterator[None]:
    log.info("Refresh step: %s", name)
    try:
        yield
    except Exception as error:
        raise StepFailedError(name) from error


def _update_core(warehouse: Warehouse, raw_snapshot: Edition) -> None:
    core_delivery = warehouse.delivery(CORE)
    delivery = raw_snapshot.facts["delivery"]
    if warehouse.finish_edition(
        CORE, lambda draft: draft.facts.get("delivery") == delivery
    ):
        publish_staging(*read_raw(warehouse))
        register_layer_views(warehouse.published(CORE))
    elif core_delivery < raw_snapshot.facts["loaded_delivery"]:
        build_star_schema(warehouse, *read_raw(warehouse), delivery)
    else:
        publish_staging(*read_raw(warehouse))
        updated_trips = raw_snapshot.read(TRIPS, periods=[])
        upsert_star_schema(
            warehouse, updated_trips.filter(F.col("delivery") > core_delivery), delivery
        )


def _update_analytics(warehouse: Warehouse, raw_snapshot: Edition) -> None:
    watermark = warehouse.delivery(ANALYTICS)
    if watermark < raw_snapshot.facts["loaded_delivery"]:
        build_analytics_layer(warehouse)
    elif watermark < raw_snapshot.facts["delivery"]:
        build_analytics_layer(
            warehouse,
            {
                day
                for day, delivery in raw_snapshot.facts["touched_days"]
                if delivery > watermark
            },
        )


def _require_raw_snapshot(warehouse: Warehouse) -> Edition:
    raw_snapshot = warehouse.published(RAW)
    if raw_snapshot.facts.get("delivery", 0) < max(
        get_last_started_delivery(warehouse), 1
    ):
        raise IncompleteTable(
            f"The latest delivery has not reached {raw_snapshot.folder}; refresh from its source"
        )
    return raw_snapshot


def resume(warehouse: Warehouse, rebuild_analytics: bool = False) -> RefreshReport:
    """Update every stale layer to the raw layer's delivery. The quality gate still applies.

    Completes an interrupted refresh from any step, but fails if its delivery was never loaded.
    `rebuild_analytics` rebuilds the analytics tables even if they are up to date, e.g. to recover from missing files.
    """
    with _step("read raw tables"):
        raw_snapshot, run, raw_failures = (
            _require_raw_snapshot(warehouse),
            ValidationRun.begin(warehouse),
            (),
        )
    if warehouse.delivery(CORE) != raw_snapshot.facts["delivery"]:
        with _step("validate raw trips"):
            raw_failures = get_failed_rules(
                run.validate_raw_trips(*read_raw(warehouse))
            )
        with _step("build star schema"):
            _update_core(warehouse, raw_snapshot)
    with _step("validate staged trips"):
        staging_results = run.validate_stored_fact()
    try:
        enforce_quality_gate(staging_results)
    except QualityGateError as error:
        log.warning(
            "Run %d leaves the analytics tables as they are. %s", run.number, error
        )
        return RefreshReport(run.number, raw_failures, error.rules)
    with _step("build analytics layer"):
        if rebuild_analytics:
            build_analytics_layer(warehouse)
        else:
            _update_analytics(warehouse, raw_snapshot)
    return RefreshReport(run.number, raw_failures)


def refresh_from_dataframes(
    warehouse: Warehouse,
    trips: DataFrame,
    stations: DataFrame,
    transfer_format: str = DEFAULT_FORMAT,
    delivery: int | None = None,
) -> RefreshReport:
    """Rebuild a warehouse from one delivery. Each layer is replaced atomically, so a rerun recovers from a failure.

    A scheduler can pass increasing delivery numbers. A retry with the same `delivery` then skips completed layers,
    and a delivery older than the stored one is rejected.
    """
    with _step("load raw tables"):
        raw_metadata = warehouse.published(RAW).facts
        if delivery is None or delivery > raw_metadata.get("delivery", 0):
            load_raw_tables(
                warehouse, {TRIPS: trips, STATIONS: stations}, transfer_format, delivery
            )
        elif delivery != raw_metadata.get("loaded_delivery"):
            raise ValueError(f"Delivery {delivery} is not newer than the stored one")
    return resume(warehouse)


def full_refresh(
    spark: SparkSession,
    source: str,
    target: str,
    transfer_format: str = DEFAULT_FORMAT,
    delivery: int | None = None,
) -> RefreshReport:
    """Rebuild the warehouse in folder `target` from the input tables in folder `source`."""
    with _step("read sources"):
        trips = read_source(spark, source, TRIPS)
        stations = read_source(spark, source, STATIONS)
    return refresh_from_dataframes(
        Warehouse(spark, target), trips, stations, transfer_format, delivery
    )


def incremental_refresh(warehouse: Warehouse, updates: DataFrame) -> RefreshReport:
    """Merge updates into a refreshed warehouse as its next delivery, recomputing only the affected partitions.

    Affected days are persisted, so the next run that passes the quality gate also publishes any blocked changes.
    Replaying updates that were already applied changes no table.
    """
    with _step("merge updates"), warehouse.new_edition(RAW) as draft:
        delivery = _require_raw_snapshot(warehouse).facts["delivery"] + 1
        if affected_days := merge_updates(draft, TRIPS, updates, delivery=delivery):
            delivery_by_day = dict(draft.facts["touched_days"]) | dict.fromkeys(
                affected_days, delivery
            )
            draft.facts.update(
                delivery=delivery, touched_days=list(delivery_by_day.items())
            )
    return resume(warehouse)


def compact(warehouse: Warehouse) -> None:
    """Compact merged updates into the trip tables' base files to speed up reads. Table contents do not change."""
    # Don't compact raw updates until they have been applied to the star schema.
    core_is_current = warehouse.delivery(CORE) == warehouse.delivery(RAW)
    for layer in (RAW, CORE, CURRENT) if core_is_current else (CORE, CURRENT):
        with warehouse.new_edition(layer) as draft:
            draft.compact()

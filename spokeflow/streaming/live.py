"""Streaming jobs. Each consumes an input table and maintains one table in a warehouse's live layer.

Offsets and state are checkpointed in the warehouse, so a restarted job resumes where it stopped. Writes are
idempotent: a replayed batch writes the same final values for the same keys, so no rows are lost or duplicated.
Without a trigger `interval`, such as "1 minute", a job processes the available files and stops.
"""

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from spokeflow.functions.dates import month_sql
from spokeflow.functions.joins import semi_join_on_id
from spokeflow.jobs.incremental import QUARANTINE_TABLE, START_MONTH, insert_new_records
from spokeflow.operators import staging, star, summaries
from spokeflow.operators.updates import latest_versions, updates_without_rental_id
from spokeflow.sources.editions import Edition
from spokeflow.sources.inputs import (
    STATIONS,
    TRIP_COLUMNS,
    TRIPS,
    UPDATES,
    read_source,
    stream_source,
)
from spokeflow.sources.warehouse import LIVE, Warehouse
from spokeflow.sources.writers import periods_side_by_side
from spokeflow.streaming import aggregates

BATCHES_PER_COMPACTION = 32
FACT_PARTITION = "start_year"


@dataclass(frozen=True)
class LiveTable:
    """A job's streaming query and a `read` function for its current table. `settings` are restored on stop."""

    query: StreamingQuery
    read: Callable[[], DataFrame]
    settings: ExitStack = field(default_factory=ExitStack)

    def wait(self) -> DataFrame:
        """Wait for the job to terminate and return the table. Raise the job's exception if it fails."""
        try:
            self.query.awaitTermination()
        finally:
            self.stop()
        return self.read()

    def stop(self) -> None:
        """Stop the job. It can be resumed later."""
        with self.settings:
            self.query.stop()


def _start_query(
    writer: DataStreamWriter, warehouse: Warehouse, table: str, interval: str | None
) -> StreamingQuery:
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer.option(
        "checkpointLocation", f"{warehouse.root}/checkpoints/{table}"
    ).start()


def _start_foreach_batch(
    changes: DataFrame,
    warehouse: Warehouse,
    name: str,
    interval: str | None,
    apply_batch: Callable[[Edition, DataFrame], None],
) -> LiveTable:
    """Start a query that runs `apply_batch` on each micro-batch, publishes the result and compacts periodically."""
    layer = f"{LIVE}/{name}"
    empty_df = warehouse.spark.createDataFrame([], changes.schema).limit(0)

    def write_batch(batch: DataFrame, _batch_id: int | None = None) -> None:
        with warehouse.new_edition(layer) as draft:
            # The micro-batch's session has adaptive execution disabled. The union moves the batch to the table's
            # session, where writes are rebalanced into well-sized files.
            apply_batch(draft, empty_df.unionByName(batch))
            draft.compact(BATCHES_PER_COMPACTION)

    def read_table() -> DataFrame:
        if not query.isActive and not warehouse.published(layer).tables:
            write_batch(empty_df)
        return warehouse.load_table(layer, name)

    query = _start_query(
        changes.writeStream.outputMode("update").foreachBatch(write_batch),
        warehouse,
        name,
        interval,
    )
    return LiveTable(query, read_table)


def _start_upsert_stream(
    changes: DataFrame,
    warehouse: Warehouse,
    name: str,
    interval: str | None,
    key: Sequence[str],
    month: str,
) -> LiveTable:
    """Start a query that upserts the aggregate rows changed by each micro-batch."""
    return _start_foreach_batch(
        changes,
        warehouse,
        name,
        interval,
        lambda draft, df: draft.upsert(name, df, key, month),
    )


def _load_stations(warehouse: Warehouse, source: str) -> DataFrame:
    return staging.stg_cycle_stations(read_source(warehouse.spark, source, STATIONS))


def _stream_staged_trips(
    warehouse: Warehouse, source: str, stations: DataFrame
) -> DataFrame:
    return staging.stg_cycle_hire(
        stream_source(warehouse.spark, source, TRIPS), stations
    )


def fact_trips(
    warehouse: Warehouse, source: str, interval: str | None = None
) -> LiveTable:
    """Clean incoming trips and append them to a fact table. The file sink's log ensures exactly-once writes."""
    stations = _load_stations(warehouse, source)
    fact = star.fact_trips(_stream_staged_trips(warehouse, source, stations), stations)
    fact = fact.withColumn(FACT_PARTITION, F.year("trip_start"))
    path = f"{warehouse.root}/{LIVE}/fact_trips"
    writer = (
        fact.writeStream.format("parquet")
        .partitionBy(FACT_PARTITION)
        .option("path", path)
    )
    with ExitStack() as settings:
        # The sink reads this session's config on every batch, so the setting must stay in place until the job stops.
        settings.enter_context(periods_side_by_side(warehouse.spark))
        return LiveTable(
            _start_query(writer, warehouse, "fact_trips", interval),
            lambda: warehouse.spark.read.schema(fact.schema)
            .parquet(path)
            .drop(FACT_PARTITION),
            settings.pop_all(),
        )


def hourly_counts(
    warehouse: Warehouse, source: str, interval: str | None = None
) -> LiveTable:
    """Maintain trip counts and mean duration per date and hour, including late-arriving trips."""
    fact = star.build_base_fact(
        staging.convert_times(stream_source(warehouse.spark, source, TRIPS))
    )
    counts = summaries.hourly_counts(summaries.trip_measures(fact))
    return _start_upsert_stream(
        counts,
        warehouse,
        "hourly_counts",
        interval,
        ["date", "trip_hour"],
        "year * 100 + month",
    )


def station_flow(
    warehouse: Warehouse, source: str, interval: str | None = None
) -> LiveTable:
    """Maintain hourly inflow, outflow and net flow for each station."""
    stations = _load_stations(warehouse, source)
    flows = aggregates.station_hourly_flow(
        star.build_base_fact(_stream_staged_trips(warehouse, source, stations)),
        stations,
    )
    key = ["station_id", "hour_start"]
    return _start_upsert_stream(
        flows,
        warehouse,
        "station_flow",
        interval,
        key,
        month_sql("unix_micros(hour_start)"),
    )


def bike_positions(
    warehouse: Warehouse, source: str, interval: str | None = None
) -> LiveTable:
    """Maintain each bike's last known station. Retired bikes stay in old partitions, which are not rewritten."""
    stations = _load_stations(warehouse, source)
    positions = aggregates.bike_positions(
        star.build_base_fact(_stream_staged_trips(warehouse, source, stations)),
        stations,
    )
    month = month_sql("unix_micros(docked_at)")
    return _start_upsert_stream(
        positions, warehouse, "bike_positions", interval, ["bike_id"], month
    )


def quality_monitor(
    warehouse: Warehouse, source: str, interval: str | None = None
) -> LiveTable:
    """Maintain data quality results for each export in the update feed."""
    updates = stream_source(warehouse.spark, source, UPDATES)
    validation_results = aggregates.validate_exports(
        updates, _load_stations(warehouse, source)
    )
    month = month_sql("unix_micros(export_time)")
    return _start_upsert_stream(
        validation_results,
        warehouse,
        "quality_monitor",
        interval,
        ["export_time"],
        month,
    )


def _apply_updates(draft: Edition, batch: DataFrame) -> None:
    new_updates = insert_new_records(
        draft, "seen_updates", batch, columns=("update_id", "exported_at")
    )
    insert_new_records(draft, QUARANTINE_TABLE, updates_without_rental_id(new_updates))
    versions = new_updates.select(
        *TRIP_COLUMNS, "update_id", "exported_at", F.lit(1).alias("version_count")
    )
    if "latest_rentals" in draft.tables:
        versions = versions.unionByName(
            semi_join_on_id(draft.read("latest_rentals"), new_updates, "rental_id")
        )
    latest = latest_versions(versions, version_count=F.sum("version_count"))
    draft.upsert("latest_rentals", latest, ["rental_id"], START_MONTH)


def latest_rentals(
    warehouse: Warehouse, source: str, interval: str | None = None
) -> LiveTable:
    """Maintain each rental's latest version from the update feed. Updates without a rental ID are quarantined.

    The stream is stateless. Processed update IDs are committed atomically with the table and used for deduplication,
    so each update counts once even if it is redelivered or its batch is replayed.
    """
    updates = stream_source(warehouse.spark, source, UPDATES)
    return _start_foreach_batch(
        updates, warehouse, "latest_rentals", interval, _apply_updates
    )


JOBS = {
    job.__name__: job
    for job in (
        fact_trips,
        hourly_counts,
        station_flow,
        bike_positions,
        quality_monitor,
        latest_rentals,
    )
}

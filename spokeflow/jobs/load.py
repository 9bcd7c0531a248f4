"""Load the source tables into the raw layer through intermediate transfer files."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from spokeflow.jobs.concurrency import run_concurrently
from spokeflow.sources import folders
from spokeflow.sources.editions import Edition
from spokeflow.sources.inputs import SCHEMAS, STATIONS, TRIPS
from spokeflow.sources.shards import DEFAULT_FORMAT, export_shards, read_shards
from spokeflow.sources.warehouse import RAW, Warehouse


def _load_marker_path(warehouse: Warehouse) -> str:
    return f"{warehouse.root}/{RAW}/_BEGUN"


def get_last_started_delivery(warehouse: Warehouse) -> int:
    """Return the delivery number of the most recently started load, or 0. That load may not have finished."""
    return int(folders.read_text(warehouse.spark, _load_marker_path(warehouse)) or 0)


def load_replace(
    draft: Edition, table: str, shard_path: str, file_format: str = DEFAULT_FORMAT
) -> None:
    """Overwrite a raw table with all shards in a folder or matching a glob pattern."""
    draft.replace(
        table, read_shards(draft.spark, shard_path, SCHEMAS[table], file_format)
    )


def _checksum(df: DataFrame, table: str) -> Row:
    """Return an order-independent checksum: the row count and the sums of the row hashes' high and low halves.

    Null flags are hashed too because `xxhash64` skips nulls.
    """
    columns = [F.col(name) for name in SCHEMAS[table].names]
    hashes = df.select(
        F.xxhash64(*columns, *(column.isNull() for column in columns)).alias("hash")
    )
    return hashes.selectExpr(
        "count(*)", "sum(shiftright(hash, 32))", "sum(hash % 2147483648)"
    ).first()


def load_raw_tables(
    warehouse: Warehouse,
    sources: Mapping[str, DataFrame],
    file_format: str = DEFAULT_FORMAT,
    delivery: int | None = None,
) -> None:
    """Export each source as shards, then atomically overwrite the raw tables of the same names.

    Each run exports to a new folder to isolate its shards from other runs. `delivery` defaults to the next number.
    If an interrupted run already loaded this delivery with identical rows, its tables are published instead.
    """
    spark, delivery = warehouse.spark, delivery or warehouse.delivery(RAW) + 1
    folders.write_text(spark, _load_marker_path(warehouse), str(delivery))

    def matches_sources(draft: Edition) -> bool:
        return (
            draft.facts.get("loaded_delivery")
            == draft.facts.get("delivery")
            == delivery
            and set(draft.tables) == set(sources)
            and all(
                _checksum(draft.read(table), table) == _checksum(df, table)
                for table, df in sources.items()
            )
        )

    if warehouse.finish_edition(RAW, matches_sources):
        return
    transfer_context = folders.temporary_folder(
        spark, f"{warehouse.root}/transfer", "export"
    )
    with warehouse.new_edition(RAW) as draft, transfer_context as folder:

        def export_table(table: str) -> None:
            export_shards(
                sources[table].select(SCHEMAS[table].names),
                f"{folder}/{table}",
                file_format,
            )

        def load_table(table: str) -> None:
            load_replace(draft, table, f"{folder}/{table}", file_format)

        for step in (export_table, load_table):
            run_concurrently(spark, [partial(step, table) for table in sources])
        # Each merged update batch counts as a new delivery and records the start days it affects.
        draft.facts = {
            "delivery": delivery,
            "loaded_delivery": delivery,
            "touched_days": [],
        }


def read_raw(warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Read the raw trips and stations from the same delivery, with their declared schemas."""
    raw_snapshot = warehouse.published(RAW)
    return raw_snapshot.read(TRIPS).select(SCHEMAS[TRIPS].names), raw_snapshot.read(
        STATIONS
    )

"""Parquet tables with atomic multi-table commits and snapshot isolation.

Each period (partition) of a table, or the whole table if unpartitioned, alternates between a blue and a green slot.
New rows go to the inactive slot, and a small manifest listing the active slots is written last. Until then, readers
see only the previous snapshot, so an interrupted write needs no recovery.

Upserts are merge-on-read: each is written to its own change batch folder, takes precedence over existing rows at
read time, and is merged into the base files by `compact`.
"""

import json
from collections.abc import Collection, Sequence
from contextlib import suppress
from copy import copy, deepcopy

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spokeflow.functions.joins import look_up, filter_to_key_range
from spokeflow.sources import folders

BLUE, GREEN = SLOTS = ("blue", "green")
# The reserved partition column name, and its value for rows without a period.
PERIOD_COLUMN = "stored_period"
NO_PERIOD = 0


class IncompleteTable(RuntimeError):
    """Raised when a table has not been published yet."""


def _period_column(expression: str | None) -> Column:
    return F.coalesce(F.expr(expression or "NULL"), F.lit(NO_PERIOD))


def _range_partition_and_sort(
    rows: DataFrame, keys: Sequence[Column | str], tasks: int
) -> DataFrame:
    if tasks <= 1:
        return rows.orderBy(*keys)
    # Spark would size tasks by compressed bytes, but sorts uncompressed rows. The hash spreads ties across tasks.
    return rows.repartitionByRange(
        tasks, *keys, F.xxhash64(*rows.columns)
    ).sortWithinPartitions(*keys)


class Edition:
    """The latest published snapshot of a folder's tables, with metadata such as the source delivery in `facts`.

    Changes are visible only through this object until `publish`. A folder supports one writer at a time, which may
    replace each table once per edition. A reader's files remain valid until writing starts on the edition after next.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        manifests = [{"number": 0, "facts": {}, "tables": {}}]
        for slot in SLOTS:
            # A missing or truncated manifest was never published.
            with suppress(json.JSONDecodeError):
                manifests.append(
                    json.loads(folders.read_text(spark, f"{folder}/_{slot}.json"))
                )
        self._published = max(manifests, key=lambda manifest: manifest["number"])
        self.facts, self._tables = deepcopy(self._published["facts"]), deepcopy(
            self._published["tables"]
        )

    def publish(self) -> None:
        """Atomically make all changes visible to readers. Do nothing if there are no changes."""
        manifest = self._note()
        if manifest != self._published:
            manifest["number"] += 1
            folders.write_text(
                self.spark,
                f"{self.folder}/_{SLOTS[manifest['number'] % 2]}.json",
                json.dumps(manifest),
            )
            self._published = deepcopy(manifest)

    def set_aside(self) -> None:
        """Record completed changes in a draft manifest that a later run can load with `take_up`. Readers ignore it."""
        if self._note() != self._published:
            folders.write_text(
                self.spark,
                self._draft_path(),
                json.dumps(self._note() | {"files": self._files()}),
            )

    def take_up(self) -> "Edition | None":
        """Load the draft based on this edition. Return None if there is none or its files were lost or overwritten."""
        draft = copy(self)
        with suppress(json.JSONDecodeError):
            manifest = json.loads(folders.read_text(self.spark, self._draft_path()))
            draft.facts, draft._tables = manifest["facts"], manifest["tables"]
            if (
                manifest["number"] == self._published["number"]
                and manifest["files"] == draft._files()
            ):
                return draft
        return None

    @property
    def tables(self) -> list[str]:
        """The names of the tables in this edition."""
        return list(self._tables)

    def periods(self, table: str) -> list[int]:
        """Return the periods that have a partition folder, in ascending order."""
        return sorted(map(int, self._listing(table)["slots"]))

    def read(self, table: str, periods: Collection[int] | None = None) -> DataFrame:
        """Read a table, optionally pruning base partitions to `periods`. Change batches are never pruned."""
        metadata = self._listing(table)
        reader = self.spark.read.schema(StructType.fromJson(metadata["schema"]))
        selected_periods = [
            period
            for period in self.periods(table)
            if periods is None or period in periods
        ]
        rows = reader.parquet(
            *(
                self._path(table, metadata["slots"][str(period)], period)
                for period in selected_periods
            )
        )
        if not metadata["batches"]:
            return rows
        changes = self._changes(table)
        key = metadata["key"]
        if not key:
            return rows.unionByName(changes.drop("batch"))
        latest = (
            changes.groupBy(key)
            .agg(F.max_by(F.struct(*rows.columns), "batch").alias("row"))
            .select("row.*")
        )
        return latest.unionByName(look_up(rows, changes.select(key), key, "left_anti"))

    def replace(
        self,
        table: str,
        rows: DataFrame,
        period: str | None = None,
        *,
        order: Sequence[str] = (),
        tasks: int = 1,
        gather: bool = False,
        instead_of: Collection[int] | None = None,
    ) -> None:
        """Overwrite the table with `rows`. With `instead_of`, overwrite only those periods and any present in `rows`.

        `period` is an integer SQL expression to partition by, such as a row's month. `order` lists additional
        expressions for a global sort, which runs in `tasks` evenly sized range partitions if `tasks` exceeds one.
        `gather` rebalances rows by period without sorting, and lets Spark split large partitions.
        """
        active_slots = self._published["tables"].get(table, {}).get("slots", {})
        output_df = rows.withColumn(PERIOD_COLUMN, _period_column(period))
        if gather:
            output_df = output_df.hint("rebalance", PERIOD_COLUMN)
        written_slots = self._write(
            table, output_df, active_slots, order, tasks, has_periods=period is not None
        )
        retained_slots = (
            {}
            if instead_of is None
            else {p: active_slots[p] for p in active_slots if int(p) not in instead_of}
        )
        metadata = {
            "schema": rows.schema.jsonValue(),
            "period": period,
            "slots": retained_slots | written_slots,
        }
        self._tables[table] = metadata | {"key": [], "batches": []}

    def upsert(
        self, table: str, rows: DataFrame, key: Sequence[str], period: str | None = None
    ) -> None:
        """Upsert `rows` by `key` without rewriting existing data. The key must be non-null and unique in `rows`.

        If `key` is empty, the rows are appended. New columns are null in existing rows. `period` is used only if
        the table does not exist yet.
        """
        if table not in self._tables:
            self.replace(table, rows, period, gather=True)
            return
        metadata = self._tables[table]
        published = self._published["tables"].get(table, {})
        batch_id = max([0, *metadata["batches"], *published.get("batches", [])]) + 1
        rows.hint("rebalance").write.mode("overwrite").parquet(
            f"{self.folder}/{table}/changes/batch={batch_id}"
        )
        metadata.update(
            schema=rows.schema.jsonValue(),
            key=list(key),
            batches=[*metadata["batches"], batch_id],
        )

    def compact(self, min_batches: int = 1) -> None:
        """Compact tables with at least `min_batches` change batches, rewriting each affected partition once."""
        for table, metadata in list(self._tables.items()):
            if len(metadata["batches"]) < min_batches:
                continue
            affected_df, key, period = (
                self._changes(table).drop("batch"),
                metadata["key"],
                _period_column(metadata["period"]),
            )
            if key:
                paths = (
                    self._path(table, slot, p) for p, slot in metadata["slots"].items()
                )
                base_df = filter_to_key_range(
                    self.spark.read.schema(affected_df.schema).parquet(*paths),
                    affected_df,
                    key[0],
                )
                affected_df = affected_df.unionByName(
                    look_up(base_df, affected_df.select(key), key, "left_semi")
                )
            periods = {p for (p,) in affected_df.select(period).distinct().collect()}
            if periods:
                self.replace(
                    table,
                    self.read(table, periods),
                    metadata["period"],
                    gather=True,
                    instead_of=periods,
                )
            else:
                metadata["batches"] = []

    def _note(self) -> dict:
        return {
            "number": self._published["number"],
            "facts": self.facts,
            "tables": self._tables,
        }

    def _draft_path(self) -> str:
        return f"{self.folder}/_draft.json"

    def _files(self) -> list[list]:
        """Fingerprint each active folder by its first file name and total size, to detect overwrites or data loss."""
        paths = []
        for table, metadata in self._tables.items():
            paths += [
                self._path(table, slot, period)
                for period, slot in metadata["slots"].items()
            ]
            paths += [
                f"{self.folder}/{table}/changes/batch={batch_id}"
                for batch_id in metadata["batches"]
            ]
        return [
            [
                folders.get_first_file_name(self.spark, path),
                folders.get_folder_size(self.spark, path),
            ]
            for path in paths
        ]

    def _listing(self, table: str) -> dict:
        if table not in self._tables:
            raise IncompleteTable(
                f"{self.folder} has no published table {table}; run the job that builds it"
            )
        return self._tables[table]

    def _path(self, table: str, slot: str, period: int | str) -> str:
        return f"{self.folder}/{table}/slot={slot}/{PERIOD_COLUMN}={period}"

    def _changes(self, table: str) -> DataFrame:
        metadata = self._tables[table]
        folder = f"{self.folder}/{table}/changes"
        reader = self.spark.read.schema(
            StructType.fromJson(metadata["schema"]).add("batch", "long")
        )
        return reader.option("basePath", folder).parquet(
            *(f"{folder}/batch={batch_id}" for batch_id in metadata["batches"])
        )

    def _write(
        self,
        table: str,
        rows: DataFrame,
        active_slots: dict[str, str],
        order: Sequence[str],
        tasks: int,
        has_periods: bool,
    ) -> dict[str, str]:
        """Write each partition to its inactive slot and return a period-to-slot mapping of the written partitions."""
        root = f"{self.folder}/{table}"

        def write_parquet(
            df: DataFrame, path: str, mode: str, *partition_cols: str
        ) -> None:
            df = (
                _range_partition_and_sort(
                    df, [*partition_cols, *map(F.expr, order)], tasks
                )
                if order
                else df
            )
            df.write.mode("overwrite").option(
                "partitionOverwriteMode", mode
            ).partitionBy(*partition_cols).parquet(path)

        def list_periods(slot: str) -> list[str]:
            return list(
                map(
                    str,
                    folders.list_partition_values(
                        self.spark, f"{root}/slot={slot}", PERIOD_COLUMN
                    ),
                )
            )

        def fingerprint_inactive_folders() -> set[tuple[str, str, str]]:
            inactive = (
                (p, slot)
                for slot in SLOTS
                for p in list_periods(slot)
                if active_slots.get(p) != slot
            )
            return {
                (
                    p,
                    slot,
                    folders.get_first_file_name(self.spark, self._path(table, slot, p)),
                )
                for p, slot in inactive
            }

        slot = next((slot for slot in SLOTS if slot not in active_slots.values()), None)
        if slot and not has_periods:
            write_parquet(
                rows.drop(PERIOD_COLUMN), self._path(table, slot, NO_PERIOD), "static"
            )
            return {str(NO_PERIOD): slot}
        if slot:
            write_parquet(rows, f"{root}/slot={slot}", "static", PERIOD_COLUMN)
            return dict.fromkeys(list_periods(slot), slot)
        # An inactive folder that receives no rows keeps its stale files, so its fingerprint does not change.
        stale_fingerprints = fingerprint_inactive_folders()
        blue_periods = [int(p) for p in active_slots if active_slots[p] == BLUE]
        output_df = rows.withColumn(
            "slot",
            F.when(F.col(PERIOD_COLUMN).isin(blue_periods), GREEN).otherwise(BLUE),
        )
        write_parquet(output_df, root, "dynamic", "slot", PERIOD_COLUMN)
        return {
            p: slot
            for p, slot, _ in fingerprint_inactive_folders() - stale_fingerprints
        }

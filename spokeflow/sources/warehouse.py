"""Warehouse storage for the jobs' Parquet tables, laid out as `ROOT/LAYER/TABLE`."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from spokeflow.sources.editions import Edition
from spokeflow.sources.scratch import scratch_path

RAW = "raw"
CORE = "core"
ANALYTICS = "analytics"
DASHBOARD = "dashboard"
QUALITY = "quality"
CURRENT = "current"
LIVE = "live"


@dataclass(frozen=True)
class Warehouse:
    """Reads and replaces the layers under a root folder.

    The `before_publishing` hook is called with a layer's name after its new tables are written but before they become
    visible. Raising from it aborts the commit, which lets a scheduler enforce a deadline or check that it still holds
    its lock. The new tables can be published later with `finish_edition`.
    """

    spark: SparkSession
    root: str
    before_publishing: Callable[[str], None] | None = None

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared folder."""
        return cls(spark, scratch_path(spark, "warehouse"))

    def published(self, layer: str) -> Edition:
        """Return a layer's current snapshot. Its tables are mutually consistent, regardless of later commits."""
        return Edition(self.spark, f"{self.root}/{layer}")

    def load_table(self, layer: str, table: str) -> DataFrame:
        """Read a published table. Raise `IncompleteTable` if it has not been published."""
        return self.published(layer).read(table)

    def delivery(self, layer: str) -> int:
        """Return the delivery number that a layer's tables were built from, or 0 if none is recorded."""
        return self.published(layer).facts.get("delivery", 0)

    @contextmanager
    def new_edition(self, layer: str) -> Iterator[Edition]:
        """Yield a draft of a layer and publish it atomically on exit. Nothing is published if the block raises."""
        draft = self.published(layer)
        yield draft
        self._publish(layer, draft)

    def finish_edition(
        self, layer: str, should_publish: Callable[[Edition], bool]
    ) -> bool:
        """Publish an interrupted run's completed draft if `should_publish` accepts it. Return True if published."""
        draft = self.published(layer).take_up()
        if draft is None or not should_publish(draft):
            return False
        self._publish(layer, draft)
        return True

    def _publish(self, layer: str, draft: Edition) -> None:
        if self.before_publishing:
            draft.set_aside()
            self.before_publishing(layer)
        draft.publish()

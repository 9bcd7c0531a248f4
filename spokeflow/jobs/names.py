"""Expose a warehouse's published tables to Spark SQL by their unqualified names."""

from pyspark.sql import DataFrame

from spokeflow.jobs.analytics import ANALYTICS_TABLES
from spokeflow.jobs.load import read_raw
from spokeflow.jobs.models import (
    CORE_TABLES,
    MODEL_KINDS,
    VIEW,
    publish_staging,
    register_layer_views,
)
from spokeflow.sources.warehouse import ANALYTICS, CORE, RAW, Warehouse

STAGING = "staging"
LAYER_BY_TABLE = {
    **{model: STAGING for model, kind in MODEL_KINDS.items() if kind == VIEW},
    **dict.fromkeys(CORE_TABLES, CORE),
    **dict.fromkeys(ANALYTICS_TABLES, ANALYTICS),
}


def register_tables(warehouse: Warehouse) -> None:
    """Register temp views for the currently published tables and drop those of unpublished ones. Nothing is built.

    A refresh registers the views in its own session. Other sessions call this to pick up the latest versions.
    """
    for name in LAYER_BY_TABLE:
        warehouse.spark.catalog.dropTempView(name)
    if warehouse.delivery(RAW):
        publish_staging(*read_raw(warehouse))
    for layer in (CORE, ANALYTICS):
        register_layer_views(warehouse.published(layer))


def run_sql(warehouse: Warehouse, statement: str) -> DataFrame:
    """Run a Spark SQL statement against the currently published tables."""
    register_tables(warehouse)
    return warehouse.spark.sql(statement)

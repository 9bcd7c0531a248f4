"""Shared helpers for trial runs of the jobs: scratch warehouse setup and multi-table reporting."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.jobs.analytics import build_analytics_layer
from spokeflow.jobs.models import build_star_schema
from spokeflow.sources.inputs import STATIONS, TRIPS, read_source
from spokeflow.sources.warehouse import Warehouse


def union(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def labels(**values: object) -> list[Column]:
    """Return a named literal column for each keyword argument."""
    return [F.lit(value).alias(name) for name, value in values.items()]


def create_star_schema_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse with the star schema built from the input tables."""
    warehouse = Warehouse.in_scratch(spark)
    build_star_schema(
        warehouse,
        read_source(spark, data_dir, TRIPS),
        read_source(spark, data_dir, STATIONS),
    )
    return warehouse


def create_analytics_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse with the star schema and analytics tables, without running quality gates."""
    warehouse = create_star_schema_warehouse(spark, data_dir)
    build_analytics_layer(warehouse)
    return warehouse

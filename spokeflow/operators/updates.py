"""Change feed of new, late and corrected rentals. Each update is a full record, and the highest `update_id` wins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeflow.functions.dates import MICROS_PER_HOUR, calendar_columns, utc_date
from spokeflow.functions.joins import semi_join_on_id
from spokeflow.functions.numbers import total
from spokeflow.sources.scratch import checkpointed


def latest_versions(updates: DataFrame, **aggregations: Column) -> DataFrame:
    """Return the latest record per rental. Any `aggregations` run over all its updates and add or replace columns."""
    fields = [
        column
        for column in updates.columns
        if column not in ("rental_id", *aggregations)
    ]
    latest = F.max_by(F.struct(*fields), "update_id").alias("latest")
    return (
        updates.filter(F.col("rental_id").isNotNull())
        .groupBy("rental_id")
        .agg(latest, *(expr.alias(name) for name, expr in aggregations.items()))
        .select("rental_id", "latest.*", *aggregations)
    )


def updates_without_rental_id(updates: DataFrame) -> DataFrame:
    """Return updates with a null `rental_id`, which cannot be merged."""
    return updates.filter(F.col("rental_id").isNull())


def newer_than_stored(versions: DataFrame, stored_trips: DataFrame) -> DataFrame:
    """Drop `versions` whose rental already has the same or a later update applied."""
    applied = stored_trips.select(
        F.col("rental_id").alias("stored_id"), F.col("update_id").alias("applied_id")
    )
    is_stale = (F.col("rental_id") == F.col("stored_id")) & (
        F.col("update_id") <= F.col("applied_id")
    )
    return versions.join(
        applied.filter(F.col("applied_id").isNotNull()), is_stale, "left_anti"
    )


def update_lateness(updates: DataFrame) -> DataFrame:
    """Summarize distinct updates, redeliveries and the delay from rental end to export, per export date."""
    hours_late = F.try_subtract("exported_at", "end_date") / MICROS_PER_HOUR
    return (
        updates.groupBy("update_id", "exported_at", "end_date")
        .count()
        .groupBy(utc_date("exported_at").alias("export_date"))
        .agg(
            F.count("*").alias("update_count"),
            F.sum(F.col("count") - 1).alias("redeliveries"),
            F.count_if(hours_late.isNull()).alias("without_end"),
            F.count_if(hours_late > 24).alias("over_a_day_late"),
            F.count_if(hours_late > 7 * 24).alias("over_a_week_late"),
            F.max(hours_late).alias("max_hours_late"),
        )
    )


def update_impact(raw_trips: DataFrame, updates: DataFrame) -> DataFrame:
    """Count the rows a merge would delete and the rentals it would insert, per affected start month.

    A correction that changes a rental's start month counts as a delete in one month and an insert in the other.
    """

    def select_start_month(df: DataFrame) -> DataFrame:
        return df.withColumn("date", utc_date("start_date")).select(
            "rental_id", *calendar_columns("date", "year", "month")
        )

    versions = checkpointed(
        select_start_month(
            latest_versions(updates.select("update_id", "rental_id", "start_date"))
        )
    )
    matched_trips = select_start_month(
        semi_join_on_id(raw_trips, versions, "rental_id")
    )
    replaced_counts = checkpointed(
        matched_trips.groupBy("rental_id", "year", "month").count()
    )
    existing_ids = replaced_counts.select(
        "rental_id", F.lit(True).alias("is_known")
    ).distinct()
    upsert_count = F.count("rental_id")
    corrected_count = F.count("is_known")
    return (
        versions.join(existing_ids, "rental_id", "left")
        .unionByName(replaced_counts.drop("rental_id"), allowMissingColumns=True)
        .groupBy("year", "month")
        .agg(
            total("count").alias("removed_rows"),
            corrected_count.alias("corrected_rentals"),
            (upsert_count - corrected_count).alias("new_rentals"),
            (upsert_count - total("count")).alias("row_change"),
        )
    )

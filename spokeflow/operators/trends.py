"""Demand trends from the `daily_summaries` and `hourly_counts` tables.

Durations are unweighted means of the rounded daily means, so every day has equal weight.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokeflow.functions.dates import calendar_columns
from spokeflow.functions.numbers import int_div, mean_of_rounded, percent
from spokeflow.operators.star import dated_trips


def has_all_months() -> Column:
    """Return an aggregate expression that checks whether the group has all twelve `month` values."""
    return F.bit_count(F.bit_or(F.expr("shiftleft(1, int(month))"))) == 12


def previous_year_value(column: str) -> Column:
    """Return the previous calendar year's value, or null if that year is missing. Expects one row per `year`."""
    return F.max(column).over(Window.orderBy("year").rangeBetween(-1, -1))


def _aggregate_by_year(daily: DataFrame) -> DataFrame:
    return (
        daily.filter(F.col("year").isNotNull())
        .groupBy("year")
        .agg(
            F.sum("trip_count").alias("trip_count"),
            mean_of_rounded("avg_duration_minutes").alias("avg_duration_minutes"),
            F.count("*").alias("days"),
            has_all_months().alias("is_full"),
        )
    )


def _select_reporting_year(yearly: DataFrame) -> DataFrame:
    return yearly.orderBy(
        F.when(F.col("is_full"), F.col("year")).desc_nulls_last(), "year"
    ).limit(1)


def yearly_trends(daily: DataFrame) -> DataFrame:
    """Return the trip count and mean daily duration per year, including partial years."""
    return _aggregate_by_year(daily).select(
        "year", "trip_count", "avg_duration_minutes"
    )


def latest_full_year(daily: DataFrame) -> DataFrame:
    """Return the latest year with trips in all twelve months (`is_full`), falling back to the earliest year."""
    return _select_reporting_year(_aggregate_by_year(daily)).select("year", "is_full")


def overview_kpis(daily: DataFrame) -> DataFrame:
    """Return a single row of overview KPIs. Ties are broken by the earliest year."""
    year_tiebreaker = -F.col("year")
    return _aggregate_by_year(daily).agg(
        F.avg("trip_count").alias("avg_trips_per_year"),
        (F.sum(F.col("avg_duration_minutes") * F.col("days")) / F.sum("days")).alias(
            "avg_duration_minutes"
        ),
        F.max_by("year", F.struct("trip_count", year_tiebreaker)).alias("busiest_year"),
        F.max("trip_count").alias("busiest_year_trips"),
        F.max_by("year", F.struct("avg_duration_minutes", year_tiebreaker)).alias(
            "longest_duration_year"
        ),
        F.max("avg_duration_minutes").alias("longest_duration_minutes"),
    )


def year_over_year(daily: DataFrame) -> DataFrame:
    """Compare the year from `latest_full_year` with the previous calendar year, which may be partial."""
    with_previous_year = _aggregate_by_year(daily).withColumns(
        {
            f"previous_{metric}": previous_year_value(metric)
            for metric in ("trip_count", "avg_duration_minutes")
        }
    )
    previous_trips = F.col("previous_trip_count")
    previous_minutes = F.col("previous_avg_duration_minutes")
    minutes_change = F.when(
        previous_minutes != 0, F.col("avg_duration_minutes") - previous_minutes
    )
    return _select_reporting_year(with_previous_year).select(
        "year",
        "trip_count",
        previous_trips,
        percent(F.col("trip_count") - previous_trips, previous_trips).alias(
            "trips_change_pct"
        ),
        "avg_duration_minutes",
        previous_minutes,
        minutes_change.alias("duration_change_minutes"),
    )


def monthly_trend(daily: DataFrame, num_years: int = 5) -> DataFrame:
    """Return monthly trip counts and each year's monthly mean for the latest `num_years` years with trips."""
    monthly = (
        daily.filter(F.col("year").isNotNull())
        .groupBy("year", "month")
        .agg(F.sum("trip_count").alias("trips"))
    )
    latest_years = (
        monthly.groupBy("year")
        .agg(
            F.collect_list(F.struct("month", "trips")).alias("months"),
            F.avg("trips").alias("monthly_avg"),
        )
        .orderBy(F.desc("year"))
        .limit(num_years)
    )
    return latest_years.select("year", "monthly_avg", F.inline("months")).select(
        "year",
        "month",
        F.make_date("year", "month", F.lit(1)).alias("period"),
        F.col("trips").alias("trip_count"),
        "monthly_avg",
    )


def quarter_hour_profile(hourly: DataFrame) -> DataFrame:
    """Return mean trips per active hour for all 96 (quarter, hour of day) pairs, filling missing pairs with 0."""
    grid = hourly.sparkSession.range(0, 4 * 24, numPartitions=1).select(
        (int_div(F.col("id"), 24) + 1).alias("quarter"),
        (F.col("id") % 24).alias("trip_hour"),
    )
    return (
        hourly.select(*calendar_columns("date", "quarter"), "trip_hour", "trip_count")
        .unionByName(grid, allowMissingColumns=True)
        .groupBy("quarter", "trip_hour")
        .agg(F.coalesce(F.avg("trip_count"), F.lit(0.0)).alias("avg_trip_count"))
    )


def available_periods(observations: DataFrame, routes: DataFrame) -> DataFrame:
    """Return the dashboard filter options: years from the duration observations and months from the route table."""
    years = observations.select(F.lit("year").alias("grain"), "year").distinct()
    months = routes.select(F.lit("month").alias("grain"), "year", "month").distinct()
    label = F.when(F.col("month").isNull(), F.format_string("%04d", "year")).otherwise(
        F.format_string("%04d-%02d", "year", "month")
    )
    return years.unionByName(months, allowMissingColumns=True).select(
        "grain", label.alias("label"), "year", "month"
    )


def daily_demand_vs_baseline(fact: DataFrame, weeks: int = 8) -> DataFrame:
    """Compare each day's trip count with the median for the same weekday over the previous `weeks` weeks.

    Days without trips are filled with 0. The baseline is null until enough history is available.
    """
    daily_counts = (
        dated_trips(fact).groupBy(F.unix_date("trip_start").alias("busy_day")).count()
    )
    # From here on there is one row per calendar day, regardless of trip volume.
    active_day = F.col("busy_day")
    fill_until = F.coalesce(
        F.lead(active_day).over(Window.orderBy(active_day)) - 1, active_day
    )
    gap_filled = (
        daily_counts.withColumn("until", fill_until)
        .withColumn("day", F.explode(F.sequence(active_day, "until")))
        .select(
            F.date_from_unix_date("day").alias("date"),
            F.when(F.col("day") == active_day, F.col("count"))
            .otherwise(0)
            .alias("trip_count"),
        )
    )
    lookback_window = (
        Window.partitionBy(F.dayofweek("date")).orderBy("date").rowsBetween(-weeks, -1)
    )
    history = F.col("history")
    baseline = F.when(
        F.size(history) == weeks,
        (F.get(history, (weeks - 1) // 2) + F.get(history, weeks // 2)) / 2,
    )
    return (
        gap_filled.withColumn(
            "history", F.sort_array(F.collect_list("trip_count").over(lookback_window))
        )
        .select("date", "trip_count", baseline.alias("baseline"))
        .withColumn("demand_ratio", F.try_divide("trip_count", "baseline"))
    )

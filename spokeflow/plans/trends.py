"""Demand trend queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.operators import durations, summaries, trends
from spokeflow.plans._inputs import load_unresolved_trips
from spokeflow.plans.analytics import (
    DAILY_SUMMARIES_SQL,
    HOURLY_COUNTS_SQL,
    MONTHLY_SUMMARIES_SQL,
    ROUTE_POPULARITY_SQL,
    daily_summaries,
    hourly_counts,
)
from spokeflow.plans.durations import HOURLY_DURATIONS_SQL
from spokeflow.plans.models import DATED_TRIPS_SQL
from spokeflow.sources.scratch import checkpointed

_YEARS = f"""
SELECT year, sum(trip_count)::BIGINT AS trip_count, avg(avg_duration_minutes::DECIMAL(9, 2)) AS avg_duration_minutes,
       count(DISTINCT month) = 12 AS is_full
FROM ({DAILY_SUMMARIES_SQL})
WHERE date IS NOT NULL
GROUP BY year
"""


def yearly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's trip count and the mean of its daily average durations."""
    return trends.yearly_trends(daily_summaries(spark, data_dir))


YEARLY_TRENDS_SQL = f"SELECT year, trip_count, avg_duration_minutes FROM ({_YEARS})"


def latest_full_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPI reporting year: the latest with data for all twelve months, falling back to the earliest."""
    return trends.latest_full_year(daily_summaries(spark, data_dir))


LATEST_FULL_YEAR_SQL = f"""
WITH years AS ({_YEARS})
SELECT year, is_full FROM years WHERE year = (SELECT coalesce(max(year) FILTER (is_full), min(year)) FROM years)
"""


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean trips per year, mean duration, the busiest year and the year with the longest mean duration."""
    return trends.overview_kpis(daily_summaries(spark, data_dir))


OVERVIEW_KPIS_SQL = f"""
SELECT avg(trip_count) AS avg_trips_per_year,
       (SELECT avg(avg_duration_minutes) FROM ({DAILY_SUMMARIES_SQL}) WHERE date IS NOT NULL) AS avg_duration_minutes,
       first(year ORDER BY trip_count DESC, year) AS busiest_year, max(trip_count) AS busiest_year_trips,
       first(year ORDER BY years.avg_duration_minutes DESC, year) AS longest_duration_year,
       max(years.avg_duration_minutes) AS longest_duration_minutes
FROM ({_YEARS}) years
"""


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest full year's trip count and mean duration with the previous year's."""
    return trends.year_over_year(daily_summaries(spark, data_dir))


YEAR_OVER_YEAR_SQL = f"""
WITH years AS ({_YEARS})
SELECT this.year, this.trip_count, before.trip_count AS previous_trip_count,
       100 * (this.trip_count - before.trip_count) / nullif(before.trip_count, 0) AS trips_change_pct,
       this.avg_duration_minutes, before.avg_duration_minutes AS previous_avg_duration_minutes,
       this.avg_duration_minutes - before.avg_duration_minutes AS duration_change_minutes
FROM years this LEFT JOIN years before ON before.year = this.year - 1
WHERE this.year = (SELECT year FROM ({LATEST_FULL_YEAR_SQL}))
"""


def monthly_trend(spark: SparkSession, data_dir: str, years: int = 5) -> DataFrame:
    """Return monthly trip counts for the last `years` years, with each year's monthly average."""
    return trends.monthly_trend(daily_summaries(spark, data_dir), years)


MONTHLY_TREND_SQL = f"""
SELECT year, month, make_date(year, month, 1) AS period, trip_count,
       avg(trip_count) OVER (PARTITION BY year) AS monthly_avg
FROM ({MONTHLY_SUMMARIES_SQL})
QUALIFY dense_rank() OVER (ORDER BY year DESC) <= 5
"""


def quarter_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean trip count by calendar quarter and hour of day."""
    return trends.quarter_hour_profile(hourly_counts(spark, data_dir))


QUARTER_HOUR_PROFILE_SQL = f"""
SELECT quarter, trip_hour, coalesce(avg(trip_count), 0) AS avg_trip_count
FROM (SELECT quarter, unnest(range(24)) AS trip_hour FROM range(1, 5) quarters(quarter))
LEFT JOIN (SELECT quarter(date) AS quarter, * FROM ({HOURLY_COUNTS_SQL})) USING (quarter, trip_hour)
GROUP BY ALL
"""


def available_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the years and months available to the dashboard filters."""
    hourly_df = checkpointed(hourly_counts(spark, data_dir))
    # Hourly counts within the route window cover the same months as the much larger route table.
    recent_df = hourly_df.filter(
        F.col("date")
        >= summaries.route_window_start(load_unresolved_trips(spark, data_dir))
    )
    return trends.available_periods(durations.hourly_durations(hourly_df), recent_df)


AVAILABLE_PERIODS_SQL = f"""
SELECT 'year' AS grain, printf('%04d', year) AS label, year, NULL::BIGINT AS month FROM ({HOURLY_DURATIONS_SQL})
UNION
SELECT 'month', printf('%04d-%02d', year, month), year, month FROM ({ROUTE_POPULARITY_SQL})
"""


def daily_demand_vs_baseline(
    spark: SparkSession, data_dir: str, weeks: int = 8
) -> DataFrame:
    """Compare daily trip counts with the same-weekday median of the previous `weeks` weeks to detect anomalies."""
    return trends.daily_demand_vs_baseline(
        load_unresolved_trips(spark, data_dir), weeks
    )


DAILY_DEMAND_VS_BASELINE_SQL = f"""
WITH trips AS ({DATED_TRIPS_SQL}),
days AS (
    SELECT date, count(trip_start) AS trip_count
    FROM (SELECT unnest(generate_series(min(trip_start), max(trip_start), INTERVAL 1 DAY))::DATE AS date FROM trips)
    LEFT JOIN trips ON trip_start = date
    GROUP BY date
),
baselines AS (
    SELECT date, median(trip_count)::DOUBLE AS baseline
    FROM (SELECT date + unnest(range(7, 57, 7))::INT AS date, trip_count FROM days)
    GROUP BY date HAVING count(*) = 8
)
SELECT date, trip_count, baseline, trip_count / nullif(baseline, 0) AS demand_ratio
FROM days LEFT JOIN baselines USING (date)
"""

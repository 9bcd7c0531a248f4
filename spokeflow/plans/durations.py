"""Trip duration metrics. Each observation is an hourly mean of at most 60 minutes, not an individual trip."""

from pyspark.sql import DataFrame, SparkSession

from spokeflow.operators import durations
from spokeflow.plans.analytics import HOURLY_COUNTS_SQL, hourly_counts


def hourly_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly mean durations used as input to the duration metrics."""
    return durations.hourly_durations(hourly_counts(spark, data_dir))


HOURLY_DURATIONS_SQL = f"""
SELECT date, year, month, trip_hour, avg_duration_minutes AS duration_min
FROM ({HOURLY_COUNTS_SQL})
WHERE avg_duration_minutes <= 60
"""


def duration_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentages within and over 30 minutes, the medians, and the year with the highest mean duration."""
    return durations.duration_kpis(hourly_durations(spark, data_dir))


DURATION_KPIS_SQL = f"""
WITH observations AS ({HOURLY_DURATIONS_SQL}),
years AS (
    SELECT year, count(DISTINCT month) AS months, median(duration_min) AS median,
           100 * sum((duration_min > 30)::INT) / count(*) AS pct_over, avg(duration_min::DECIMAL(9, 2)) AS mean
    FROM observations GROUP BY year
),
latest AS (SELECT * FROM years WHERE months = 12 ORDER BY year DESC LIMIT 1),
previous AS (SELECT * FROM years WHERE year = (SELECT year - 1 FROM latest)),
longest AS (SELECT * FROM years ORDER BY mean DESC, year LIMIT 1)
SELECT pct_within_30, median_minutes, latest.year AS latest_full_year, latest.median AS median_latest,
       latest.pct_over AS pct_over_30_latest, previous.pct_over AS pct_over_30_previous,
       latest.pct_over - previous.pct_over AS pct_over_30_change,
       longest.year AS top_year, longest.mean AS top_year_minutes
FROM (
    SELECT 100 * sum((duration_min <= 30)::INT) / count(*) AS pct_within_30, median(duration_min) AS median_minutes
    FROM observations
)
LEFT JOIN latest ON true LEFT JOIN previous ON true LEFT JOIN longest ON true
"""


def duration_share_kpis(
    spark: SparkSession, data_dir: str, threshold: int = 30
) -> DataFrame:
    """Compute the share within `threshold` minutes and the latest full year's YoY change in the share above it."""
    return durations.duration_share_kpis(hourly_durations(spark, data_dir), threshold)


DURATION_SHARE_KPIS_SQL = f"""
SELECT pct_within_30, latest_full_year, pct_over_30_latest, pct_over_30_previous, pct_over_30_change
FROM ({DURATION_KPIS_SQL})
"""


def duration_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median duration, overall and for the latest full year."""
    return durations.duration_medians(hourly_durations(spark, data_dir))


DURATION_MEDIANS_SQL = (
    f"SELECT median_minutes, latest_full_year, median_latest FROM ({DURATION_KPIS_SQL})"
)


def top_duration_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year with the highest mean duration, along with that mean."""
    return durations.top_duration_year(hourly_durations(spark, data_dir))


TOP_DURATION_YEAR_SQL = f"SELECT top_year, top_year_minutes FROM ({DURATION_KPIS_SQL})"


def duration_band_distribution(
    spark: SparkSession, data_dir: str, year: int | None = None
) -> DataFrame:
    """Count observations in six duration bands, overall and per year, or for a single `year`."""
    return durations.duration_band_distribution(hourly_durations(spark, data_dir), year)


DURATION_BAND_DISTRIBUTION_SQL = f"""
WITH observations AS (SELECT unnest(['All', year::VARCHAR]) AS period, duration_min FROM ({HOURLY_DURATIONS_SQL})),
cells AS (
    SELECT period,
           unnest(['Under 5 min', '5-15 min', '15-30 min', '30-45 min', '45-60 min', 'Over 60 min']) AS duration_band,
           unnest(range(1, 7)) AS band_order,
           unnest([0, 5, 15, 30, 45, 60]) AS above, unnest([5, 15, 30, 45, 60, 240]) AS up_to
    FROM (SELECT period FROM observations UNION SELECT 'All')
),
counts AS (
    SELECT period, duration_band, band_order,
           count(*) FILTER (duration_min > above AND duration_min <= up_to) AS observation_count,
           nullif(count(duration_min), 0) AS total
    FROM cells LEFT JOIN observations USING (period)
    GROUP BY ALL
)
SELECT period, duration_band, band_order, observation_count,
       (tenths + (2 * rest > total OR 2 * rest = total AND tenths % 2 = 1)::INT) / 10 AS pct
FROM (SELECT *, 1000 * observation_count // total AS tenths, 1000 * observation_count % total AS rest FROM counts)
"""


def duration_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for the observations: min, max, quartiles and mean."""
    return durations.duration_box_stats(hourly_durations(spark, data_dir))


DURATION_BOX_STATS_SQL = f"""
SELECT count(*) AS observation_count, min(duration_min) AS min_minutes, quantile_cont(duration_min, 0.25) AS q1_minutes,
       median(duration_min) AS median_minutes, quantile_cont(duration_min, 0.75) AS q3_minutes,
       max(duration_min) AS max_minutes, avg(duration_min) AS mean_minutes
FROM ({HOURLY_DURATIONS_SQL})
"""


def duration_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean duration by hour of day."""
    return durations.duration_by_hour(hourly_durations(spark, data_dir))


DURATION_BY_HOUR_SQL = f"SELECT trip_hour, avg(duration_min) AS duration_min FROM ({HOURLY_DURATIONS_SQL}) GROUP BY 1"

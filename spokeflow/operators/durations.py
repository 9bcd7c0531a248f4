"""Trip duration metrics for the dashboard.

Observations are equally weighted hourly means, not individual trips; see `trip_duration_histogram` and
`duration_band` for trip-level distributions. Observations have 2 decimal places and an upper bound, so
an exact quantile needs at most a few thousand counters.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.functions.bands import BAND_LABELS, band_label, mean_duration_band
from spokeflow.functions.numbers import mean_of_rounded, percent
from spokeflow.operators.trends import has_all_months, previous_year_value


def hourly_durations(hourly: DataFrame, max_minutes: float = 60) -> DataFrame:
    """Return the observations: positive means from `hourly_counts` of at most `max_minutes`, as `duration_min`."""
    minutes = F.col("avg_duration_minutes")
    return hourly.filter((minutes > 0) & (minutes <= max_minutes)).select(
        "date", "year", "month", "trip_hour", minutes.alias("duration_min")
    )


def duration_kpis(observations: DataFrame, threshold: int = 30) -> DataFrame:
    """Return one row with the shares within and over `threshold` minutes, medians, and the year with the highest mean.

    A full year has observations in all twelve months. If there is none, the latest-full-year metrics are null.
    """
    minutes = F.col("duration_min")
    # One row per year, plus a grand total row with a null year.
    periods = observations.rollup("year").agg(
        percent(F.count_if(minutes <= threshold), F.count("*")).alias("pct_within"),
        percent(F.count_if(minutes > threshold), F.count("*")).alias("pct_over"),
        F.median(minutes).alias("median"),
        mean_of_rounded("duration_min").alias("mean"),
        has_all_months().alias("is_full"),
    )
    year = F.col("year")
    full_year = F.when(F.col("is_full"), year)
    ranking_key = F.when(year.isNotNull(), F.struct("mean", -year))
    pct_over_latest = F.max_by("pct_over", full_year)
    pct_over_previous = F.max_by("pct_over_before", full_year)
    return periods.withColumn("pct_over_before", previous_year_value("pct_over")).agg(
        F.max(F.when(year.isNull(), F.col("pct_within"))).alias(
            f"pct_within_{threshold}"
        ),
        F.max(F.when(year.isNull(), F.col("median"))).alias("median_minutes"),
        F.max(full_year).alias("latest_full_year"),
        F.max_by("median", full_year).alias("median_latest"),
        pct_over_latest.alias(f"pct_over_{threshold}_latest"),
        pct_over_previous.alias(f"pct_over_{threshold}_previous"),
        (pct_over_latest - pct_over_previous).alias(f"pct_over_{threshold}_change"),
        F.max_by(year, ranking_key).alias("top_year"),
        F.max_by("mean", ranking_key).alias("top_year_minutes"),
    )


def duration_share_kpis(observations: DataFrame, threshold: int = 30) -> DataFrame:
    """Return the share within `threshold` and the latest full year's year-over-year change in the share above it."""
    pct_over_cols = [
        f"pct_over_{threshold}_{suffix}" for suffix in ("latest", "previous", "change")
    ]
    return duration_kpis(observations, threshold).select(
        f"pct_within_{threshold}", "latest_full_year", *pct_over_cols
    )


def duration_medians(observations: DataFrame) -> DataFrame:
    """Return the exact median of the observations, overall and for the latest full year."""
    return duration_kpis(observations).select(
        "median_minutes", "latest_full_year", "median_latest"
    )


def top_duration_year(observations: DataFrame) -> DataFrame:
    """Return the year with the highest mean observation, breaking ties by earliest year."""
    return duration_kpis(observations).select("top_year", "top_year_minutes")


def duration_band_distribution(
    observations: DataFrame, year: int | None = None
) -> DataFrame:
    """Count observations in each of the six bands, for period 'All' and every year, or only for `year` if given."""
    banded = observations.select(
        mean_duration_band("duration_min").alias("band"),
        F.explode(F.array(F.lit("All"), F.col("year").cast("string"))).alias("period"),
    )
    all_period_placeholder = observations.sparkSession.sql("SELECT 'All' AS period")
    band_counts = [
        F.count_if(F.col("band") == band) for band in range(1, len(BAND_LABELS) + 1)
    ]
    periods = (
        banded.unionByName(all_period_placeholder, allowMissingColumns=True)
        .groupBy("period")
        .agg(
            F.array(*band_counts).alias("band_counts"),
            F.count("band").alias("period_count"),
        )
    )
    if year is not None:
        periods = periods.filter(F.col("period") == str(year))
    # Decimal division keeps ties exact, so half-even rounding is not affected by floating-point error.
    share = F.try_divide(
        (F.col("observation_count") * 100).cast("decimal(20,0)"), F.col("period_count")
    )
    return periods.select(
        "*", F.posexplode("band_counts").alias("position", "observation_count")
    ).select(
        "period",
        band_label(F.col("position") + 1).alias("duration_band"),
        (F.col("position") + 1).cast("long").alias("band_order"),
        "observation_count",
        F.bround(share, 1).cast("double").alias("pct"),
    )


def duration_box_stats(observations: DataFrame) -> DataFrame:
    """Return one row with the count, min, max, linearly interpolated quartiles and mean of the observations."""
    quartiles = F.percentile("duration_min", [0.25, 0.5, 0.75])
    return observations.agg(
        F.count("*").alias("observation_count"),
        F.min("duration_min").alias("min_minutes"),
        quartiles[0].alias("q1_minutes"),
        quartiles[1].alias("median_minutes"),
        quartiles[2].alias("q3_minutes"),
        F.max("duration_min").alias("max_minutes"),
        mean_of_rounded("duration_min").alias("mean_minutes"),
    )


def duration_by_hour(observations: DataFrame) -> DataFrame:
    """Average the observations by hour of day."""
    return observations.groupBy("trip_hour").agg(
        mean_of_rounded("duration_min").alias("duration_min")
    )

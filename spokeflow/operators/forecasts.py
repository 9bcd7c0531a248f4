"""Demand forecasts for the coming weeks, or backtests on the most recent weeks of trips.

A forecast is a level multiplied by a weekly profile. The level is the network's recent weekly trip count, scaled
by the seasonal change over the same period in prior years. The profile is the share of trips per weekday and key,
with exponential decay by week. Both are fitted on one table of daily counts, using only days before the forecast.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeflow.functions.dates import hour_of
from spokeflow.functions.numbers import int_div, total
from spokeflow.operators.star import dated_trips
from spokeflow.sources.scratch import checkpointed

FORECAST_DAYS = 28
LEVEL_DAYS = 112
PATTERN_HALF_LIFE_WEEKS = 8
# Exactly 52 weeks, so that prior years align by weekday.
YEAR_DAYS = 364
# Additive smoothing: trips per day added to both sides of the seasonal ratio to shrink it towards 1.
SEASON_PRIOR_TRIPS = 1


def _estimate_weekly_level(history_days: int, days: int) -> Column:
    """Return an aggregate estimating weekly trips over the next `days` days. `age` 1 is the last training day."""
    age, trips = F.col("age"), F.col("trips")
    recent_avg = total(F.when(age <= LEVEL_DAYS, trips)) / min(
        max(history_days, 1), LEVEL_DAYS
    )
    years_ago = int_div(age + days - 1, YEAR_DAYS)
    seasonal_age = age - years_ago * YEAR_DAYS
    is_comparable = years_ago.between(1, (history_days - LEVEL_DAYS) // YEAR_DAYS)
    baseline_avg = (
        total(F.when(is_comparable & seasonal_age.between(1, LEVEL_DAYS), trips))
        / LEVEL_DAYS
    )
    seasonal_avg = total(F.when(is_comparable & (seasonal_age < 1), trips)) / days
    return (
        7
        * recent_avg
        * (seasonal_avg + SEASON_PRIOR_TRIPS)
        / (baseline_avg + SEASON_PRIOR_TRIPS)
    )


def _forecast(
    trips: DataFrame, series_keys: DataFrame, days: int, backtest: bool
) -> DataFrame:
    """Return actual and predicted daily trips over `days` days for each key in the single-column `series_keys`."""
    if not 0 < days <= YEAR_DAYS - LEVEL_DAYS:
        raise ValueError(f"A forecast covers 1 to {YEAR_DAYS - LEVEL_DAYS} days")
    (key,), day = series_keys.columns, F.col("day")
    counts = checkpointed(
        trips.groupBy(F.unix_date("trip_start").alias("day"), key).agg(
            F.count("*").alias("trips")
        )
    )
    # Start dates at the Unix epoch come from clock resets, so exclude them when measuring the history length.
    min_day, max_day = counts.agg(
        F.coalesce(F.min(F.when(day > 0, day)), F.min(day)), F.max(day)
    ).first()
    if max_day is None:
        series_keys = series_keys.limit(0)
        min_day = 0
        max_day = 0
    forecast_start = max_day + 1 - (days if backtest else 0)
    history_days = forecast_start - min_day

    training = counts.filter(day < forecast_start).withColumn(
        "age", forecast_start - day
    )
    weeks_ago = int_div(F.col("age") - 1, 7)
    # Exclude the oldest week if it is incomplete, as it would bias the profile towards some weekdays.
    in_full_week = weeks_ago < max(history_days // 7, 1)
    weight = total(
        F.when(
            in_full_week,
            F.col("trips") * F.pow(0.5, weeks_ago / PATTERN_HALF_LIFE_WEEKS),
        )
    )
    trips_per_weight = training.agg(
        F.try_divide(_estimate_weekly_level(history_days, days), weight)
    ).scalar()
    weekday = F.pmod(day, F.lit(7))
    weekly_profile = training.groupBy(key, weekday.alias("weekday")).agg(
        weight.alias("weight")
    )
    return (
        series_keys.withColumn(
            "day",
            F.explode(
                F.sequence(F.lit(forecast_start), F.lit(forecast_start + days - 1))
            ),
        )
        .withColumn("weekday", weekday)
        .join(weekly_profile, [key, "weekday"], "left")
        .join(counts.filter(day >= forecast_start), [key, "day"], "left")
        .select(
            key,
            F.date_from_unix_date(day).alias("date"),
            F.when(day <= max_day, F.coalesce("trips", F.lit(0))).alias("actual_trips"),
            F.coalesce(F.col("weight") * trips_per_weight, F.lit(0.0)).alias(
                "predicted_trips"
            ),
        )
    )


def hourly_demand_forecast(
    fact: DataFrame, days: int = FORECAST_DAYS, backtest: bool = True
) -> DataFrame:
    """Forecast hourly network-wide departures for the next `days` days, or the last `days` if `backtest` is set."""
    trips = dated_trips(fact).withColumn("trip_hour", hour_of("trip_start_ts"))
    hours = fact.sparkSession.range(0, 24, numPartitions=1).toDF("trip_hour")
    return _forecast(trips, hours, days, backtest).select(
        "date", "trip_hour", "actual_trips", "predicted_trips"
    )


def station_demand_forecast(
    fact: DataFrame,
    stations: DataFrame,
    days: int = FORECAST_DAYS,
    backtest: bool = True,
) -> DataFrame:
    """Forecast daily departures per listed station for the next `days` days, or the last `days` if `backtest` is set."""
    trips = dated_trips(fact).withColumnRenamed("start_station_id", "station_id")
    return _forecast(trips, stations.select("station_id"), days, backtest)

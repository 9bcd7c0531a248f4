"""Sketches, forecasts and ML models. These are evaluated on accuracy, so they have no reference SQL."""

from pyspark.sql import DataFrame, SparkSession

from spokeflow.operators import clusters, duration_model, forecasts, sketches
from spokeflow.plans._inputs import (
    load_resolved_trips,
    load_stations,
    load_unresolved_trips,
)


def approx_active_bikes_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of active bikes and routes per month, per year and overall."""
    trips, _ = load_resolved_trips(spark, data_dir)
    return sketches.approx_active_bikes_routes(trips)


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of trip duration per start station."""
    trips, _ = load_resolved_trips(spark, data_dir)
    return sketches.approx_duration_quantiles(trips)


def approx_frequent_routes(
    spark: SparkSession, data_dir: str, one_in: int = 1000
) -> DataFrame:
    """Find the routes that account for at least 1 / `one_in` of all trips."""
    trips, _ = load_resolved_trips(spark, data_dir)
    return sketches.approx_frequent_routes(trips, one_in)


def hourly_demand_forecast(
    spark: SparkSession, data_dir: str, backtest: bool = True
) -> DataFrame:
    """Forecast network-wide hourly departures for the last four weeks, training on earlier trips.

    If `backtest` is False, train on all trips and forecast the next four weeks.
    """
    return forecasts.hourly_demand_forecast(
        load_unresolved_trips(spark, data_dir), backtest=backtest
    )


def station_demand_forecast(
    spark: SparkSession, data_dir: str, backtest: bool = True
) -> DataFrame:
    """Forecast daily departures per station for the last four weeks, training on earlier trips.

    If `backtest` is False, train on all trips and forecast the next four weeks.
    """
    return forecasts.station_demand_forecast(
        *load_resolved_trips(spark, data_dir), backtest=backtest
    )


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict trip durations for the last 90 days from station and start time features."""
    stations = load_stations(spark, data_dir)
    return duration_model.trip_duration_model(
        lambda **bounds: load_resolved_trips(spark, data_dir, **bounds)[0], stations
    )


def station_usage_clusters(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Group stations into `k` clusters by hourly departure profile."""
    trips, _ = load_resolved_trips(spark, data_dir)
    return clusters.station_usage_clusters(trips, k)

"""Trip duration prediction from the start station, end station and start time.

Log duration is regressed on distance and time features, which targets the median rather than the outlier-sensitive
mean. A per-route correction then adds the mean residual, shrunk towards zero for routes with few trips.
Training uses one row per route and combination of time features, so its cost does not grow with the number of trips.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeflow.functions.dates import hour_of, is_weekend
from spokeflow.operators.routes import MORNING_RUSH, ROUTE_KEYS, with_distance
from spokeflow.operators.star import (
    MAX_TRIP_SECONDS,
    MIN_TRIP_SECONDS,
    dated_trips,
    routed_trips,
)
from spokeflow.sources.scratch import checkpointed, materialize_lookup

TEST_DAYS = 90
# Approximate undocking and docking time, expressed as an equivalent riding distance.
DOCKING_OVERHEAD_KM = 0.3
# Shrinkage prior: a route with this many trips is corrected by half of its mean residual.
ROUTE_PRIOR_TRIPS = 10
FALLBACK_DURATION_SECONDS = 900


def _with_time_features(trips: DataFrame) -> DataFrame:
    weekend = is_weekend("trip_start")
    commute = ~weekend & hour_of("trip_start_ts").between(*MORNING_RUSH)
    return trips.withColumns(
        {"weekend": weekend.cast("double"), "commute": commute.cast("double")}
    )


def _with_route_features(routes: DataFrame, stations: DataFrame) -> DataFrame:
    round_trip = F.col("start_station_id") == F.col("end_station_id")
    log_km = F.when(~round_trip, F.log(F.col("distance_km") + DOCKING_OVERHEAD_KM))
    return with_distance(routes, stations).withColumns(
        {
            "log_km": F.coalesce(log_km, F.lit(0.0)),
            "round_trip": round_trip.cast("double"),
            "unlocated": (~round_trip & log_km.isNull()).cast("double"),
        }
    )


_FEATURES = ["weekend", "commute", "log_km", "round_trip", "unlocated"]


@dataclass(frozen=True)
class DurationModel:
    """A fitted model: the regression as a column expression over the features, plus a per-route `correction`."""

    log_seconds: Column
    corrections: DataFrame

    @classmethod
    def fit(cls, trips: DataFrame, stations: DataFrame) -> "DurationModel":
        """Fit the model on valid trips with both stations resolved."""
        training_data = (
            _with_time_features(trips)
            .groupBy(*ROUTE_KEYS, "weekend", "commute")
            .agg(F.count("*").alias("trips"), F.avg(F.log("duration")).alias("label"))
        )
        training_data = checkpointed(_with_route_features(training_data, stations))
        log_seconds = F.lit(math.log(FALLBACK_DURATION_SECONDS))
        if not training_data.isEmpty():
            # Light regularization keeps the normal equations solvable when a feature is constant.
            regression = LinearRegression(
                weightCol="trips", solver="normal", regParam=1e-6
            )
            model = regression.fit(
                VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(
                    training_data
                )
            )
            terms = (
                F.col(name) * float(weight)
                for name, weight in zip(_FEATURES, model.coefficients.toArray())
            )
            log_seconds = sum(terms, F.lit(model.intercept))
        correction = F.sum((F.col("label") - log_seconds) * F.col("trips")) / (
            F.sum("trips") + ROUTE_PRIOR_TRIPS
        )
        return cls(
            log_seconds,
            training_data.groupBy(*ROUTE_KEYS).agg(correction.alias("correction")),
        )

    def predict(self, trips: DataFrame, stations: DataFrame) -> DataFrame:
        """Add `predicted_seconds`, clamped to the range of valid durations."""
        seconds = F.exp(self.log_seconds + F.coalesce("correction", F.lit(0.0)))
        clamped = F.least(
            F.greatest(seconds, F.lit(MIN_TRIP_SECONDS)), F.lit(MAX_TRIP_SECONDS)
        )
        return (
            _with_route_features(_with_time_features(trips), stations)
            .join(materialize_lookup(self.corrections), list(ROUTE_KEYS), "left")
            .select(*trips.columns, clamped.alias("predicted_seconds"))
        )


def _get_latest_epoch_day(trips: DataFrame) -> int | None:
    return trips.agg(F.unix_date(F.max("trip_start"))).first()[0]


def trip_duration_model(
    read_fact: Callable[..., DataFrame], stations: DataFrame, test_days: int = TEST_DAYS
) -> DataFrame:
    """Predict durations for trips in the last `test_days` days, using a model trained on all earlier trips.

    `read_fact` returns the fact table with optional `first` and `last` start date bounds, so scans can be pruned.
    """

    def days_before(epoch_day: int, days: int) -> Column:
        return F.date_from_unix_date(F.lit(epoch_day - days))

    # Finding the latest start needs no station lookup, and the latest trip with both stations is nearly always near it.
    latest_start = _get_latest_epoch_day(dated_trips(read_fact())) or 0
    last_day = _get_latest_epoch_day(
        routed_trips(read_fact(first=days_before(latest_start, test_days)))
    )
    if last_day is None:
        last_day = _get_latest_epoch_day(routed_trips(read_fact())) or 0
    model = DurationModel.fit(
        routed_trips(read_fact(last=days_before(last_day, test_days))), stations
    )
    predictions = model.predict(
        routed_trips(read_fact(first=days_before(last_day, test_days - 1))), stations
    )
    return predictions.select(
        "rental_id", "trip_start_ts", *ROUTE_KEYS, "duration", "predicted_seconds"
    )

"""K-means clustering of stations by hourly departure profile."""

from itertools import islice

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeflow.functions.dates import hour_of
from spokeflow.operators.star import dated_trips
from spokeflow.sources.scratch import checkpointed

HOURS = range(24)
MAX_ITERATIONS = 300
# A single run can converge on a few outliers or leave a cluster empty.
RUNS_COMPARED = 3
MAX_ATTEMPTS = 20


def departure_profiles(fact: DataFrame) -> DataFrame:
    """Return each start station's total `departures` and its `profile`, the fraction in each of the 24 hours."""
    hour = hour_of("trip_start_ts").alias("hour")
    fractions = ", ".join(
        f"sum(if(hour = {value}, count, 0)) / sum(count)" for value in HOURS
    )
    return (
        dated_trips(fact)
        .filter(F.col("start_station_id").isNotNull())
        .groupBy(F.col("start_station_id").alias("station_id"), hour)
        .count()
        .groupBy("station_id")
        .agg(
            F.sum("count").alias("departures"),
            F.expr(f"array({fractions})").alias("profile"),
        )
    )


def _euclidean_distance(left: Column | str, right: Column | str) -> Column:
    squared_diffs = F.zip_with(left, right, lambda a, b: (a - b) * (a - b))
    return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))


def _assign_clusters(profiles: DataFrame, k: int) -> DataFrame:
    """Add `cluster_id` from the lowest-cost of several k-means runs that converged with no empty clusters."""
    if k < 2:
        return profiles.withColumn("cluster_id", F.lit(0))
    profiles = profiles.withColumn("features", array_to_vector(F.col("profile")))
    k_means = KMeans(
        predictionCol="cluster_id", k=k, initSteps=k, maxIter=MAX_ITERATIONS, tol=0.0
    )
    models = (k_means.setSeed(seed).fit(profiles) for seed in range(MAX_ATTEMPTS))
    converged = (
        model
        for model in models
        if model.summary.numIter < MAX_ITERATIONS and all(model.summary.clusterSizes)
    )
    candidates = list(islice(converged, RUNS_COMPARED))
    if not candidates:
        raise RuntimeError(
            f"K-means did not settle on {k} filled clusters in any of {MAX_ATTEMPTS} attempts"
        )
    return min(candidates, key=lambda model: model.summary.trainingCost).transform(
        profiles
    )


def station_usage_clusters(fact: DataFrame, k: int = 4) -> DataFrame:
    """Return each start station's cluster and centroid distance. `k` is capped at the number of distinct profiles."""
    # K-means initialization depends on row order, so sort to make reruns reproducible.
    profiles = checkpointed(departure_profiles(fact).orderBy("station_id"))
    assigned = _assign_clusters(
        profiles, min(k, profiles.select("profile").distinct().count())
    )
    means = ", ".join(f"avg(profile[{hour}])" for hour in HOURS)
    centroids = assigned.groupBy("cluster_id").agg(
        F.expr(f"array({means})").alias("centre")
    )
    return assigned.join(centroids, "cluster_id").select(
        "station_id",
        "departures",
        F.col("cluster_id").cast("long"),
        _euclidean_distance("profile", "centre").alias("center_distance"),
    )

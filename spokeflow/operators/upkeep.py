"""Maintenance and capacity planning: station outages, suspected faulty bikes, and dock or bike shortages."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokeflow.functions.dates import calendar_columns
from spokeflow.functions.numbers import rounded_minutes, rounded_quotient
from spokeflow.operators.ranking import top_n
from spokeflow.operators.routes import ROUTE_KEYS
from spokeflow.operators.star import dated_trips
from spokeflow.sources.scratch import checkpointed

# A rental returned to its start station within this time is a false start, not a real ride.
FALSE_START_SECONDS = 180
# Family-wise error rate: the accepted probability that a report flags anything when nothing is broken.
FALSE_ALARM_PROBABILITY = 0.01


def _daily_departures(fact: DataFrame) -> DataFrame:
    """Count departures per station and `day`. Starts on epoch day 0 come from clock resets and are excluded."""
    day = F.unix_date("trip_start").alias("day")
    station_id = F.col(ROUTE_KEYS[0]).alias("station_id")
    return (
        dated_trips(fact)
        .filter((day > 0) & station_id.isNotNull())
        .groupBy(station_id, day)
        .count()
    )


def station_outages(
    fact: DataFrame, significance_level: float = FALSE_ALARM_PROBABILITY
) -> DataFrame:
    """Detect runs of days without departures that are improbable given the station's share of network departures.

    A run with x expected departures has none by chance with probability exp(-x). A run could start after any active
    day of any station, so `p_value` is that probability times the number of active station-days (Bonferroni
    correction). Arrivals are not independent evidence, because each is tied to a departure of the same bike.

    Gaps are measured in network traffic rather than days, so a low season or a missing data delivery is not
    flagged. The share is computed from the station's first active day onward. An `ongoing` run extends to the end
    of the data. After the first aggregation, no window partition has more than one row per calendar day.
    """
    daily = checkpointed(_daily_departures(fact))
    last_day, total_traffic, num_tests = map(
        F.lit, daily.agg(F.max("day"), F.sum("count"), F.count("*")).first()
    )
    running_total = F.sum("traffic").over(Window.orderBy("day"))
    network_traffic = (
        daily.groupBy("day")
        .agg(F.sum("count").alias("traffic"))
        .select(
            "day",
            (running_total - F.col("traffic")).alias("opening"),
            running_total.alias("closing"),
        )
    )
    station_window = Window.partitionBy("station_id")
    next_day, next_opening = (
        F.lead(column).over(station_window.orderBy("day"))
        for column in ("day", "opening")
    )
    last_idle_day = F.coalesce(next_day - 1, last_day)
    gap_traffic = F.coalesce(next_opening, total_traffic) - F.col("closing")
    lifetime_traffic = total_traffic - F.min("opening").over(station_window)
    return (
        daily.join(network_traffic, "day")
        .select(
            "station_id",
            F.date_from_unix_date(F.col("day") + 1).alias("first_idle_date"),
            F.date_from_unix_date(last_idle_day).alias("last_idle_date"),
            (last_idle_day - F.col("day")).cast("long").alias("idle_days"),
            (
                F.sum("count").over(station_window).cast("double")
                * gap_traffic
                / lifetime_traffic
            ).alias("expected_departures"),
            next_day.isNull().alias("ongoing"),
        )
        .withColumn("p_value", num_tests * F.exp(-F.col("expected_departures")))
        .filter((F.col("idle_days") > 0) & (F.col("p_value") <= significance_level))
    )


def _log_poisson_tail(count: Column, mean: Column) -> Column:
    """Return a tight upper bound on the Poisson log probability of `count` or more events; null unless `count > mean`.

    The bound is the PMF at `count` (Stirling's approximation) times a geometric series covering all higher counts.
    """
    log_pmf = (
        count - mean - count * F.log(count / mean) - F.log(2 * math.pi * count) / 2
    )
    return F.when(count > mean, log_pmf - F.log(1 - mean / (count + 1)))


def suspect_bikes(
    fact: DataFrame, n: int = 20, significance_level: float = FALSE_ALARM_PROBABILITY
) -> DataFrame:
    """Return up to `n` bikes with a false start rate significantly above the fleet's; empty for a healthy fleet.

    `p_value` bounds the probability that any bike in a fleet this size shows such an excess if all rates are equal.
    """
    is_false_start = (F.col(ROUTE_KEYS[0]) == F.col(ROUTE_KEYS[1])) & F.col(
        "duration"
    ).between(0, FALSE_START_SECONDS)
    bike_stats = checkpointed(
        fact.dropna(subset=["bike_id", "duration", *ROUTE_KEYS])
        .groupBy("bike_id")
        .agg(
            F.count("*").alias("rentals"),
            F.count_if(is_false_start).alias("false_starts"),
        )
    )
    fleet_size, fleet_rate = map(
        F.lit,
        bike_stats.agg(F.count("*"), F.sum("false_starts") / F.sum("rentals")).first(),
    )
    log_tail = _log_poisson_tail(F.col("false_starts"), F.col("expected_false_starts"))
    flagged_bikes = (
        bike_stats.withColumn(
            "expected_false_starts", F.col("rentals") * fleet_rate.cast("double")
        )
        .withColumn("p_value", fleet_size * F.exp(log_tail))
        .filter(F.col("p_value") <= significance_level)
    )
    return top_n(flagged_bikes, n, log_tail, "bike_id")


def fleet_utilization(fact: DataFrame) -> DataFrame:
    """Return monthly active bikes, bike-days, and trips and minutes per bike-day.

    Each bike's active days are stored as a bitmask, so exact distinct counts need only one shuffle by bike.
    """
    bike_months = (
        dated_trips(fact)
        .filter(F.col("bike_id").isNotNull())
        .groupBy(*calendar_columns("trip_start", "year", "month"), "bike_id")
        .agg(
            F.expr("bit_count(bit_or(shiftleft(1L, day(trip_start))))").alias("days"),
            F.count("*").alias("trips"),
            F.sum("duration").alias("seconds"),
        )
    )
    return bike_months.groupBy("year", "month").agg(
        F.count("*").alias("active_bikes"),
        F.sum("days").alias("bike_days"),
        F.sum("trips").alias("trip_count"),
        rounded_quotient("sum(trips)", "sum(days)").alias("trips_per_bike_day"),
        rounded_minutes("sum(seconds)", "sum(days)").alias("minutes_per_bike_day"),
    )


def dock_sizing(
    swings: DataFrame, stations: DataFrame, percentile: int = 95
) -> DataFrame:
    """Compare each station's dock count with the docks needed for the given `percentile` of its active-day swings.

    `swings` is the output of `station_daily_swing`. Assumes stations are rebalanced every night; `spare_docks` is
    negative where capacity is still insufficient.
    """
    if not 0 < percentile <= 100:
        raise ValueError("The share of days must be above 0 and at most 100 percent")
    window = Window.partitionBy("station_id")
    meets_percentile = (
        F.row_number().over(window.orderBy("swing")) * 100
        >= F.count("*").over(window) * percentile
    )
    requirements = (
        swings.withColumn("enough", F.when(meets_percentile, F.col("swing")))
        .groupBy("station_id")
        .agg(
            F.count("*").alias("active_days"),
            F.min("enough").alias("docks_needed"),
            F.max("swing").alias("max_swing"),
        )
    )
    capacity = stations.select("station_id", "station_name", "docks_count").join(
        requirements, "station_id"
    )
    return capacity.withColumn(
        "spare_docks", F.col("docks_count") - F.col("docks_needed")
    )

"""Fleet metrics: bike relocations, dwell times, concurrent trips and station inventory changes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeflow.functions.dates import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    epoch_hour,
    widen_integer,
)
from spokeflow.functions.joins import look_up
from spokeflow.functions.numbers import int_div, per_dock
from spokeflow.operators.medians import exact_median
from spokeflow.operators.star import dated_trips
from spokeflow.operators.timelines import RunningAggregate, daily_balance
from spokeflow.sources.scratch import checkpointed


def get_bike_rides(fact: DataFrame) -> DataFrame:
    """Return `bike_id`, `start` (epoch micros), `duration` and `ride` for valid trips with a bike and both timestamps.

    The `ride` struct is a sort key whose maximum is the bike's latest ride. Ties are broken by latest end time, then
    by lowest start and end station id, nulls last. The ids are bitwise inverted to produce this ordering.
    """
    start = F.unix_micros("trip_start_ts").alias("start")
    ride = F.struct(
        start,
        "trip_end_ts",
        F.bitwise_not("start_station_id").alias("inverted_origin"),
        F.bitwise_not("end_station_id").alias("inverted_destination"),
    )
    bike_trips = dated_trips(fact).dropna(subset=["bike_id", "trip_end_ts"])
    return bike_trips.select("bike_id", start, "duration", ride.alias("ride"))


def pair_consecutive_rides(fact: DataFrame) -> DataFrame:
    """Pair the station and time of each drop-off with the same bike's next pickup. Station ids may be null."""
    return (
        RunningAggregate("bike_id", "start", F.col("ride"), F.max)
        .per_instant(get_bike_rides(fact))
        .filter(F.col("before").isNotNull())
        .select(
            "bike_id",
            F.bitwise_not("before.inverted_destination").alias("from_station_id"),
            F.bitwise_not("now.inverted_origin").alias("to_station_id"),
            F.col("before.trip_end_ts").alias("left_at"),
            F.timestamp_micros("start").alias("found_at"),
        )
    )


def bike_relocations(fact: DataFrame) -> DataFrame:
    """Find rebalancing moves, where a bike's next pickup station differs from its drop-off station."""
    return pair_consecutive_rides(fact).filter(
        F.col("from_station_id") != F.col("to_station_id")
    )


def station_dwell_times(fact: DataFrame) -> DataFrame:
    """Compute per-station statistics on the time between a bike's return and its next rental from that station."""
    dwell_micros = (
        widen_integer(F.unix_micros("found_at")) - F.unix_micros("left_at")
    ).cast("double")
    dwell_counts = checkpointed(
        pair_consecutive_rides(fact)
        .filter(
            (F.col("from_station_id") == F.col("to_station_id")) & (dwell_micros >= 0)
        )
        .groupBy(
            F.col("to_station_id").alias("station_id"),
            (dwell_micros / MICROS_PER_SECOND).alias("seconds"),
        )
        .count()
    )
    dwell_stats = dwell_counts.groupBy("station_id").agg(
        F.sum("count").alias("stay_count"),
        (F.sum(F.col("seconds") * F.col("count")) / F.sum("count")).alias(
            "avg_seconds"
        ),
        F.max("seconds").alias("max_seconds"),
    )
    return dwell_stats.join(
        exact_median(dwell_counts, "station_id", "seconds"), "station_id"
    ).select(
        "station_id",
        "stay_count",
        "avg_seconds",
        F.col("median").alias("median_seconds"),
        "max_seconds",
    )


def _get_trip_intervals(fact: DataFrame) -> DataFrame:
    """Return valid trips with `departure` and `arrival` as microsecond offsets from their starting epoch `hour`.

    Arrival is derived from the duration rather than the end time. Offsets avoid overflow even at the maximum timestamp.
    """
    departure = F.pmod(F.unix_micros("trip_start_ts"), F.lit(MICROS_PER_HOUR))
    arrival = departure + F.col("duration") * MICROS_PER_SECOND
    hour = epoch_hour("unix_micros(trip_start_ts)")
    return dated_trips(fact).withColumns(
        {"hour": hour, "departure": departure, "arrival": arrival}
    )


def _build_event_struct(offset_micros: Column, change: int, *fields: Column) -> Column:
    hour = F.col("hour") + int_div(offset_micros, MICROS_PER_HOUR)
    micros = offset_micros % MICROS_PER_HOUR
    return F.struct(
        *fields,
        hour.alias("hour"),
        micros.alias("micros"),
        F.lit(change).alias("change")
    )


def peak_concurrent_trips(fact: DataFrame) -> DataFrame:
    """Return the peak number of concurrent trips per date and the time it was first reached.

    Trips that span midnight are split at the date boundary, so each date can be computed independently.
    """
    arrival = F.col("arrival")
    midnight = (24 - F.pmod("hour", F.lit(24))) * MICROS_PER_HOUR
    events = F.array(
        _build_event_struct(F.col("departure"), 1),
        _build_event_struct(F.when(arrival > midnight, midnight), 1),
        _build_event_struct(F.when(arrival != midnight, arrival), -1),
    )
    balances = daily_balance(
        _get_trip_intervals(fact)
        .select(F.inline(events))
        .filter(F.col("hour").isNotNull())
    )
    return balances.select(
        "date",
        F.col("highest").alias("peak_trips"),
        F.col("highest_at").alias("peak_at"),
    )


def dock_events(fact: DataFrame) -> DataFrame:
    """Return events at resolved stations, with a `change` of -1 per departure and +1 per arrival.

    The event time is given as an epoch `hour` plus an offset in `micros`.
    """
    events = F.array(
        _build_event_struct(
            F.col("departure"), -1, F.col("start_station_id").alias("station_id")
        ),
        _build_event_struct(
            F.col("arrival"), 1, F.col("end_station_id").alias("station_id")
        ),
    )
    return (
        _get_trip_intervals(fact)
        .select(F.inline(events))
        .filter(F.col("station_id").isNotNull())
    )


def station_daily_swing(fact: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute the daily range of each station's bike inventory, relative to its level at midnight."""
    min_balance = F.least("lowest", F.lit(0))
    max_balance = F.greatest("highest", F.lit(0))
    return (
        daily_balance(dock_events(fact), "station_id")
        .transform(look_up, stations.select("station_id", "docks_count"), "station_id")
        .select(
            "station_id",
            "date",
            min_balance.alias("lowest_balance"),
            max_balance.alias("highest_balance"),
            F.col("closing").alias("closing_balance"),
            (max_balance - min_balance).alias("swing"),
            per_dock(max_balance - min_balance).alias("swing_per_dock"),
        )
    )

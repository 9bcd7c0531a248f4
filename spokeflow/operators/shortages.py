"""Detect periods when stations were empty or full and estimate the lost rentals and returns.

Trips carry no dock counts, so each station's stock is reconstructed from bike locations between consecutive
rides. A bike whose next ride starts elsewhere is assumed to be relocated at the midpoint of the gap, and one that is
never ridden again to be removed after `RETIRED_AFTER_DAYS`. Bikes are unobserved before their first ride, so stock is
understated at the start of the data. Where dock sensor data exists, `dock_status` needs no such assumptions.

Demand is measured while a station could serve it, as a share of network-wide rentals in the same day part.
Lost demand is that share applied to the network's rentals during a shortage. This controls for season, weekday
and weather.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokeflow.functions.dates import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    epoch_hour,
    clamp_micros,
    widen_integer,
)
from spokeflow.functions.joins import look_up
from spokeflow.functions.numbers import int_div, total
from spokeflow.operators.fleet import pair_consecutive_rides, get_bike_rides
from spokeflow.operators.star import in_service, service_intervals
from spokeflow.operators.timelines import RunningAggregate
from spokeflow.sources.scratch import checkpointed, materialize_lookup

# Day parts and their UTC hours. A station's share of demand varies by day part.
DAY_PARTS = {
    "morning": range(6, 10),
    "midday": range(10, 16),
    "evening": range(16, 20),
    "night": (*range(20, 24), *range(0, 6)),
}
EMPTY = "empty"
FULL = "full"
AVAILABLE = "available"
CLOSED = "closed"
RETIRED_AFTER_DAYS = 30
# Pseudo-count that smooths estimates for low-volume stations towards the rate unadjusted for shortages.
PRIOR_TRIPS = 10
# An estimate is flagged as weak if the observed trips or the serviceable share of demand fall below these thresholds.
MIN_OBSERVED_TRIPS = 30
MIN_OPEN_SHARE = 0.5

_SHORTAGE_KEYS = ["station_id", "is_empty"]


def _get_last_returns(fact: DataFrame) -> tuple[DataFrame, Column]:
    """Return the station and time of each bike's last return, and the end time of the data."""
    arrival = clamp_micros(
        widen_integer(F.col("start")) + F.col("duration") * MICROS_PER_SECOND
    )
    bikes = checkpointed(
        get_bike_rides(fact)
        .groupBy("bike_id")
        .agg(F.max("ride").alias("ride"), F.max(arrival).alias("end"))
    )
    station = F.bitwise_not("ride.inverted_destination").alias("from_station_id")
    data_end = F.lit(bikes.agg(F.max("end")).first()[0]).cast("long")
    return bikes.select(station, F.col("ride.trip_end_ts").alias("left_at")), data_end


def stock_changes(fact: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute `rentals`, `returns` and the net stock `change`, including rebalancing, per station and `instant`.

    Each station also gets a row when it `opens`, when it `closes`, and at the end of the data (flagged by `is_end`).
    """
    last_returns, data_end = _get_last_returns(fact)
    returned_at = F.unix_micros("left_at")
    rented_at = F.unix_micros("found_at")
    intervals = service_intervals(stations)
    relocated_at = F.when(
        ~F.col("from_station_id").eqNullSafe(F.col("to_station_id")),
        int_div(widen_integer(returned_at) + rented_at, 2),
    )
    retired_at = F.when(
        rented_at.isNull(),
        F.try_add(returned_at, F.lit(RETIRED_AFTER_DAYS * 24 * MICROS_PER_HOUR)),
    )

    def make_event(
        station_column: str, instant: Column, delta: int = 0, by_rider: bool = False
    ) -> Column:
        fields = {
            "station_id": F.col(station_column),
            "instant": instant,
            "change": delta,
            "by_rider": by_rider,
        }
        return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))

    stock_events = F.array(
        make_event("from_station_id", returned_at, 1, by_rider=True),
        make_event("from_station_id", F.coalesce(relocated_at, retired_at), -1),
        make_event("to_station_id", relocated_at, 1),
        make_event("to_station_id", rented_at, -1, by_rider=True),
    )
    boundary_events = F.array(
        [
            make_event("station_id", instant)
            for instant in (F.col("opens"), F.col("closes"), data_end)
        ]
    )
    in_service_flag = in_service(F.col("instant")).cast("long")
    return (
        pair_consecutive_rides(fact)
        .filter(returned_at <= rented_at)
        .unionByName(last_returns, allowMissingColumns=True)
        .select(F.inline(stock_events))
        .union(intervals.select(F.inline(boundary_events)))
        .filter(F.col("station_id").isNotNull() & (F.col("instant") <= data_end))
        .groupBy("station_id", "instant")
        .agg(
            F.sum("change").alias("change"),
            F.count_if(F.col("by_rider") & (F.col("change") < 0)).alias("rentals"),
            F.count_if(F.col("by_rider") & (F.col("change") > 0)).alias("returns"),
        )
        .transform(look_up, intervals, "station_id")
        .withColumns(
            {
                "rentals": F.col("rentals") * in_service_flag,
                "returns": F.col("returns") * in_service_flag,
            }
        )
        .withColumns(
            {"hour": epoch_hour("instant"), "is_end": F.col("instant") == data_end}
        )
    )


def _in_day_part(part: str) -> Column:
    return F.pmod("hour", F.lit(24)).isin(*DAY_PARTS[part])


def _cumulative_network_rentals(changes: DataFrame) -> DataFrame:
    """Sum network rentals by day part, both within and before each `hour` that has a stock change."""
    rentals = (
        total(F.when(_in_day_part(part), F.col("rentals"))).alias(part)
        for part in DAY_PARTS
    )
    hourly_rentals = changes.groupBy("hour").agg(*rentals)
    # An unpartitioned window is safe here: there is one row per hour, regardless of trip volume.
    running_window = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    return hourly_rentals.withColumns(
        {
            f"before_{part}": F.sum(part).over(running_window) - F.col(part)
            for part in DAY_PARTS
        }
    )


def _classify_stock_state(stock: Column, instant: Column) -> Column:
    """Classify a station as empty, full, available or closed; null until its first bike is observed.

    Stock above the dock count is not a shortage, since it shows that the station still accepted returns.
    """
    stock_state = (
        F.when(stock == 0, EMPTY)
        .when(stock == F.col("docks_count"), FULL)
        .otherwise(AVAILABLE)
    )
    return F.when(
        stock.isNotNull(), F.when(in_service(instant), stock_state).otherwise(CLOSED)
    )


def _build_state_intervals(changes: DataFrame, stations: DataFrame) -> DataFrame:
    """Build each station's in-service intervals of constant `state`, with network rentals per day part."""
    instant = F.col("instant")
    is_end = instant == changes.filter("is_end").agg(F.max(instant)).scalar()
    stock = F.coalesce(F.col("before") + F.col("now"), "before", "now")
    hour_fraction = F.pmod(instant, F.lit(MICROS_PER_HOUR)) / MICROS_PER_HOUR
    cumulative_rentals = [
        (F.col(f"before_{part}") + F.col(part) * hour_fraction).alias(part)
        for part in DAY_PARTS
    ]
    transitions = checkpointed(
        RunningAggregate("station_id", "instant", F.nullif("change", F.lit(0)), F.sum)
        .per_instant(changes)
        .transform(look_up, service_intervals(stations), "station_id")
        .withColumns({"state": _classify_stock_state(stock, instant), "is_end": is_end})
        .filter(
            ~F.col("state").eqNullSafe(
                _classify_stock_state(F.col("before"), widen_integer(instant) - 1)
            )
            | F.col("is_end")
        )
        .withColumn("hour", epoch_hour("instant"))
        .join(materialize_lookup(_cumulative_network_rentals(changes)), "hour", "left")
        .select("station_id", "instant", "state", "is_end", *cumulative_rentals)
    )
    return (
        RunningAggregate(
            "station_id",
            "instant",
            F.struct("instant", "state", "is_end", *DAY_PARTS),
            F.max,
        )
        .per_instant(transitions)
        .filter(F.col("before.state") != CLOSED)
        .select(
            "station_id",
            "before.state",
            F.timestamp_micros("before.instant").alias("began_at"),
            F.timestamp_micros("instant").alias("ended_at"),
            (F.col("now.is_end") & (F.col("now.state") == F.col("before.state"))).alias(
                "ongoing"
            ),
            *(
                (F.col(f"now.{part}") - F.col(f"before.{part}")).alias(part)
                for part in DAY_PARTS
            ),
        )
    )


def _estimate_demand_shares(
    changes: DataFrame, state_intervals: DataFrame
) -> DataFrame:
    """Estimate the trips lost per network rental, by station, day part and shortage type (`is_empty` or full)."""
    shortage_types = F.explode(F.lit([True, False]))
    relevant_trips = F.when(F.col("is_empty"), F.col("rentals")).otherwise(
        F.col("returns")
    )
    served_trips = (
        changes.withColumn("is_empty", shortage_types)
        .groupBy(_SHORTAGE_KEYS)
        .agg(
            *(
                total(F.when(_in_day_part(part), relevant_trips)).alias(
                    f"served_{part}"
                )
                for part in DAY_PARTS
            )
        )
    )
    can_serve = F.col("state") != F.when(F.col("is_empty"), EMPTY).otherwise(FULL)
    exposure = (
        state_intervals.withColumn("is_empty", shortage_types)
        .groupBy(_SHORTAGE_KEYS)
        .agg(
            *(
                total(F.when(can_serve, F.col(part))).alias(f"open_{part}")
                for part in DAY_PARTS
            ),
            *(total(part).alias(f"all_{part}") for part in DAY_PARTS),
        )
    )

    def estimate_share(part: str) -> Column:
        trips = F.col(f"served_{part}")
        prior_exposure = F.try_divide(PRIOR_TRIPS * F.col(f"all_{part}"), trips)
        estimate = F.try_divide(
            trips + PRIOR_TRIPS, F.col(f"open_{part}") + prior_exposure
        )
        return F.coalesce(estimate, F.lit(0.0)).alias(f"share_{part}")

    trips, open_demand, demand = (
        sum(F.col(f"{prefix}_{part}") for part in DAY_PARTS)
        for prefix in ("served", "open", "all")
    )
    is_weak = (trips < MIN_OBSERVED_TRIPS) | (open_demand < MIN_OPEN_SHARE * demand)
    diagnostics = trips.alias("observed_trips"), is_weak.alias("weak_estimate")
    return served_trips.join(exposure, _SHORTAGE_KEYS).select(
        *_SHORTAGE_KEYS, *map(estimate_share, DAY_PARTS), *diagnostics
    )


def unmet_demand_estimate(fact: DataFrame, stations: DataFrame) -> DataFrame:
    """Estimate lost rentals or returns for each interval in which an in-service station was 'empty' or 'full'.

    An `ongoing` interval is truncated at the end of the data (the last arrival). `observed_trips` is the number of the
    station's rentals or returns used for the estimate, and `weak_estimate` flags estimates that are mostly extrapolated.
    """
    changes = checkpointed(stock_changes(fact, stations))
    state_intervals = checkpointed(_build_state_intervals(changes, stations))
    duration_micros = widen_integer(F.unix_micros("ended_at")) - F.unix_micros(
        "began_at"
    )
    lost_trips = F.coalesce(
        sum(F.col(part) * F.col(f"share_{part}") for part in DAY_PARTS), F.lit(0.0)
    )
    return (
        state_intervals.filter(F.col("state") != AVAILABLE)
        .withColumn("is_empty", F.col("state") == EMPTY)
        .join(
            materialize_lookup(_estimate_demand_shares(changes, state_intervals)),
            _SHORTAGE_KEYS,
            "left",
        )
        .select(
            "station_id",
            "state",
            "began_at",
            "ended_at",
            (duration_micros.cast("double") / MICROS_PER_HOUR).alias("hours"),
            "ongoing",
            F.when(F.col("state") == EMPTY, lost_trips)
            .otherwise(0.0)
            .alias("lost_rentals"),
            F.when(F.col("state") == FULL, lost_trips)
            .otherwise(0.0)
            .alias("lost_returns"),
            "observed_trips",
            "weak_estimate",
        )
    )

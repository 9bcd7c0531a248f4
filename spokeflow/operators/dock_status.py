"""Bike and dock shortages derived from station sensor readings.

Readings are deduplicated by station and timestamp, keeping the highest `reading_id`. A reading is valid until the
station's next one, unless the gap exceeds `max_gap_hours`. Readings from unknown stations, from a reset clock, or
outside a station's service dates are dropped. High-volume sensors are partitioned by time range, so no single task
processes a station's entire history.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeflow.functions.dates import MICROS_PER_HOUR, utc_date
from spokeflow.functions.joins import look_up
from spokeflow.functions.numbers import percent, total
from spokeflow.operators.shortages import AVAILABLE, EMPTY, FULL
from spokeflow.operators.star import in_service, service_intervals
from spokeflow.operators.timelines import RunningAggregate
from spokeflow.sources.scratch import checkpointed

LOCKED, FAULTY = "locked", "faulty"
SHORTAGE_STATES = (EMPTY, FULL, LOCKED)
MAX_GAP_HOURS = 3


def _readings(status: DataFrame, stations: DataFrame) -> DataFrame:
    bikes, docks = F.col("bikes"), F.col("free_docks")
    state = (
        F.when((bikes > 0) & (docks > 0), AVAILABLE)
        .when((bikes == 0) & (docks > 0), EMPTY)
        .when((bikes > 0) & (docks == 0), FULL)
        .when((bikes == 0) & (docks == 0), LOCKED)
        .otherwise(FAULTY)
    )
    matched_readings = look_up(
        status.filter(F.col("read_at") > 0),
        service_intervals(stations),
        "station_id",
        "inner",
    )
    return matched_readings.filter(in_service(F.col("read_at"))).withColumn(
        "state", state
    )


def _with_previous_reading(readings: DataFrame, max_gap_hours: float) -> DataFrame:
    """Pair each reading (`now`) with the previous one (`before`). `held` flags gaps of at most `max_gap_hours`."""
    pairs = RunningAggregate(
        "station_id", "read_at", F.struct("read_at", "reading_id", "state"), F.max
    ).per_instant(readings)
    return pairs.withColumn(
        "held",
        F.col("read_at") - F.col("before.read_at") <= max_gap_hours * MICROS_PER_HOUR,
    )


def dock_availability(
    status: DataFrame, stations: DataFrame, max_gap_hours: float = MAX_GAP_HOURS
) -> DataFrame:
    """Compute observed hours and the percentage of time empty, full and locked, per station and date.

    Faulty readings are excluded. Each reading's validity interval is attributed to the date of that reading.
    """
    interval_micros = F.col("read_at") - F.col("before.read_at")
    state = F.col("before.state")

    def percent_in_state(shortage: str) -> Column:
        return percent(
            total(F.when(state == shortage, interval_micros)), F.sum(interval_micros)
        ).alias(f"pct_{shortage}")

    return (
        _with_previous_reading(_readings(status, stations), max_gap_hours)
        .filter(F.col("held") & (state != FAULTY))
        .groupBy("station_id", utc_date("before.read_at").alias("date"))
        .agg(
            (F.sum(interval_micros) / MICROS_PER_HOUR).alias("observed_hours"),
            *map(percent_in_state, SHORTAGE_STATES),
        )
    )


def sensed_shortages(
    status: DataFrame, stations: DataFrame, max_gap_hours: float = MAX_GAP_HOURS
) -> DataFrame:
    """Return one row per run of consecutive 'empty', 'full' or 'locked' readings at a station.

    A run ends at the next state change, or at its own last reading if a gap over `max_gap_hours` follows. It is
    `ongoing` if it includes the station's latest reading.
    """
    readings = _readings(status, stations)
    continues_run = F.coalesce(
        F.col("held") & (F.col("now.state") == F.col("before.state")), F.lit(False)
    )
    previous_end = (
        F.when(F.col("held"), F.col("read_at"))
        .otherwise(F.col("before.read_at"))
        .alias("previous_end")
    )
    transitions = checkpointed(
        _with_previous_reading(readings, max_gap_hours)
        .filter(~continues_run)
        .select("station_id", "read_at", "now.state", previous_end)
    )
    transition = F.struct("read_at", "state", "previous_end")
    completed_runs = RunningAggregate(
        "station_id", "read_at", transition, F.max
    ).per_instant(transitions)
    latest_readings = readings.groupBy("station_id").agg(F.max("read_at").alias("end"))
    ongoing_runs = (
        transitions.groupBy("station_id")
        .agg(F.max(transition).alias("before"))
        .join(latest_readings, "station_id")
    )
    return (
        ongoing_runs.withColumn("ongoing", F.lit(True))
        .union(
            completed_runs.select(
                "station_id", "before", "now.previous_end", F.lit(False)
            )
        )
        .filter(F.col("before.state").isin(*SHORTAGE_STATES))
        .select(
            "station_id",
            "before.state",
            F.timestamp_micros("before.read_at").alias("began_at"),
            F.timestamp_micros("end").alias("ended_at"),
            ((F.col("end") - F.col("before.read_at")) / MICROS_PER_HOUR).alias("hours"),
            "ongoing",
        )
    )

"""Validation runs, their stored history, and the quality gate for the analytics tables."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.jobs.models import read_model
from spokeflow.operators import staging, suites
from spokeflow.operators.quality import Rule, validate_suite, with_samples
from spokeflow.sources.folders import list_partition_values
from spokeflow.sources.warehouse import QUALITY, Warehouse

HISTORY_TABLE = "validation_history"
RAW_SUITE, STAGING_SUITE = "raw", "staging"


class QualityGateError(RuntimeError):
    """Data failed its quality rules, so downstream builds are blocked."""

    def __init__(self, rules: Sequence[str]):
        super().__init__(f"Quality rules failed: {', '.join(rules)}")
        self.rules = tuple(rules)


def get_failed_rules(results: DataFrame) -> tuple[str, ...]:
    """The failures among a suite's results, each like 'not_null(rental_id)'."""
    failures = results.filter(~F.col("success")).select("rule", "column_name").collect()
    return tuple(sorted(f"{rule}({column})" for rule, column in failures))


def enforce_quality_gate(results: DataFrame) -> None:
    """Raise `QualityGateError` unless every rule passed."""
    if failures := get_failed_rules(results):
        raise QualityGateError(failures)


def _history_path(warehouse: Warehouse) -> str:
    return f"{warehouse.root}/{QUALITY}/{HISTORY_TABLE}"


@dataclass(frozen=True)
class ValidationRun:
    """A numbered validation run. Each suite's results are written once to the append-only history."""

    warehouse: Warehouse
    number: int

    @classmethod
    def begin(cls, warehouse: Warehouse) -> "ValidationRun":
        """Start a run with the next run number in the warehouse's history."""
        run_numbers = list_partition_values(
            warehouse.spark, _history_path(warehouse), "run_number"
        )
        return cls(warehouse, max(run_numbers, default=0) + 1)

    def record(self, suite: str, df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
        """Validate `df`, store the results with a timestamp and sample failing values, and return them.

        Rule failures do not raise.
        """
        results = validate_suite(df, rules)
        path = f"{_history_path(self.warehouse)}/run_number={self.number}/suite={suite}"
        history_records = with_samples(results, df, rules).withColumn(
            "run_time", F.current_timestamp()
        )
        history_records.write.mode("errorifexists").parquet(path)
        return self.warehouse.spark.read.schema(results.schema).parquet(path)

    def validate_raw_trips(
        self, raw_trips: DataFrame, raw_stations: DataFrame
    ) -> DataFrame:
        """Run and record the raw suite on the trips as delivered."""
        return self.record(
            RAW_SUITE,
            raw_trips,
            suites.raw_suite(staging.stg_cycle_stations(raw_stations)),
        )

    def validate_staged_trips(
        self, raw_trips: DataFrame, raw_stations: DataFrame
    ) -> DataFrame:
        """Run and record the staging suite on the cleaned trips."""
        stations = staging.stg_cycle_stations(raw_stations)
        return self.record(
            STAGING_SUITE,
            staging.stg_cycle_hire(raw_trips, stations),
            suites.staging_suite(stations),
        )

    def validate_stored_fact(self) -> DataFrame:
        """Run and record the staging suite on the stored fact table, which is what the analytics layer reads."""
        rules = suites.staging_suite(read_model(self.warehouse, "dim_stations"))
        return self.record(
            STAGING_SUITE, read_model(self.warehouse, "fact_trips"), rules
        )


def read_history(warehouse: Warehouse) -> DataFrame:
    """Read all stored rule results, with their `samples`, `run_time`, `run_number` and `suite`."""
    history = warehouse.spark.read.parquet(_history_path(warehouse))
    return history.withColumn("run_number", F.col("run_number").cast("long"))


def read_sample_history(warehouse: Warehouse) -> DataFrame:
    """Read the sample failing values for each run and rule. The source deliveries may no longer exist."""
    return read_history(warehouse).select(
        "run_number",
        "suite",
        "rule",
        "column_name",
        F.inline("samples"),
        "unexpected_count",
        "success",
    )

"""Built-in and user-defined data quality suites for trips and models."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from spokeflow.operators.quality import (
    Between,
    InSet,
    NotNull,
    Rule,
    Unique,
    judge,
    key_profile,
)

HAS_RENTAL_ID = NotNull("rental_id")
LASTS_AT_MOST_A_DAY = Between("duration", 0, 86_400, mostly=0.995)
HAS_START_STATION = NotNull("start_station_id", mostly=0.98)
HAS_END_STATION = NotNull("end_station_id", mostly=0.98)

# Each model's primary key (non-null and unique), followed by any other columns that must be non-null.
MODEL_KEYS = {
    "stg_cycle_hire": "rental_id",
    "stg_cycle_stations": "station_id",
    "fact_trips": "rental_id",
    "dim_stations": "station_id",
    "dim_dates": "date",
}
REQUIRED_COLUMNS = {"stg_cycle_hire": "bike_id", "stg_cycle_stations": "station_name"}

# Rules are evaluated in batches of this size, one scan each, to keep query plans small enough to compile.
RULES_PER_SCAN = 40
MAX_SAVED_RULES = 10_000


def raw_suite(stations: DataFrame) -> list[Rule]:
    """Return the four rules for raw trips."""
    has_known_start_station = InSet("start_station_id", stations.select("station_id"))
    return [
        LASTS_AT_MOST_A_DAY,
        HAS_START_STATION,
        HAS_END_STATION,
        has_known_start_station,
    ]


def staging_suite(stations: DataFrame) -> list[Rule]:
    """Return the five rules that staged trips must pass before the analytics tables are rebuilt."""
    return [HAS_RENTAL_ID, *raw_suite(stations)]


def model_constraints(models: Mapping[str, DataFrame]) -> DataFrame:
    """Check strict not-null and uniqueness constraints. `failures` counts null rows or distinct duplicated values."""

    def unpivot_failures(
        counts: DataFrame, model: str, column: str, failure_columns: Mapping[str, str]
    ) -> DataFrame:
        checks = [
            F.struct(F.lit(rule).alias("rule"), F.col(name).alias("failures"))
            for rule, name in failure_columns.items()
        ]
        return counts.select(
            F.lit(model).alias("model"),
            F.lit(column).alias("column_name"),
            F.inline(F.array(*checks)),
        )

    results = []
    for model, key in MODEL_KEYS.items():
        profile = key_profile(models[model], key)
        results.append(
            unpivot_failures(
                profile,
                model,
                key,
                {NotNull.kind: "null_keys", Unique.kind: "repeated_keys"},
            )
        )
    for model, column in REQUIRED_COLUMNS.items():
        null_counts = models[model].agg(
            F.count_if(NotNull(column).rejects()).alias("nulls")
        )
        results.append(
            unpivot_failures(null_counts, model, column, {NotNull.kind: "nulls"})
        )
    return reduce(DataFrame.unionByName, results).withColumn(
        "success", F.col("failures") == 0
    )


def _parse_saved_rule(rule_row: Row, rule_values: DataFrame) -> Rule | None:
    mostly = 1.0 if rule_row.mostly is None else rule_row.mostly
    match rule_row.rule_type:
        case NotNull.kind:
            return NotNull(rule_row.column_name, mostly=mostly)
        case Between.kind:
            return Between(
                rule_row.column_name,
                rule_row.min_value,
                rule_row.max_value,
                mostly=mostly,
            )
        case InSet.kind:
            allowed_values = rule_values.filter(
                F.col("rule_id") == rule_row.rule_id
            ).select("station_id")
            return InSet(rule_row.column_name, allowed_values, mostly=mostly)
        case Unique.kind:
            return Unique(rule_row.column_name, mostly=mostly)
    return None


def validate_rule_suites(
    rows: DataFrame, saved_rules: DataFrame, rule_values: DataFrame
) -> DataFrame:
    """Validate `rows` against saved rules. An unknown rule type or a missing or non-integer column gives status 'error'.

    Rules are configuration and are collected to the driver to build the plan; their value sets remain DataFrames.
    """
    integer_columns = [
        field.name for field in rows.schema if isinstance(field.dataType, IntegralType)
    ]
    if saved_rules.count() > MAX_SAVED_RULES:
        raise ValueError(
            f"More than {MAX_SAVED_RULES} rules cannot be planned at once; judge them suite by suite"
        )
    rule_rows = saved_rules.filter(F.col("column_name").isin(integer_columns)).collect()
    rules = [
        (rule_row.rule_id, rule)
        for rule_row in rule_rows
        if (rule := _parse_saved_rule(rule_row, rule_values))
    ]

    schema = (
        "rule_id bigint, judged_count bigint, unexpected_count bigint, success boolean"
    )
    results = rows.sparkSession.createDataFrame([], schema).limit(0)
    for offset in range(0, len(rules), RULES_PER_SCAN):
        rule_ids, batch_rules = zip(*rules[offset : offset + RULES_PER_SCAN])
        batch_results = judge(rows, batch_rules).withColumn(
            "rule_id", F.get(F.lit(list(rule_ids)), F.col("position"))
        )
        results = results.union(batch_results.select(results.columns))

    status = (
        F.when(F.col("success"), "passed")
        .when(~F.col("success"), "failed")
        .otherwise("error")
    )
    return (
        saved_rules.join(results, "rule_id", "left")
        .select(
            "rule_id",
            "suite_name",
            "judged_count",
            "unexpected_count",
            status.alias("status"),
        )
        .withColumn(
            "suite_success",
            F.bool_and(F.col("status") == "passed").over(
                Window.partitionBy("suite_name")
            ),
        )
    )

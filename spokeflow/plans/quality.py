"""Data quality checks. Those that persist results use a new scratch warehouse in the cluster's shared directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.functions.dates import calendar_columns
from spokeflow.jobs.validation import (
    RAW_SUITE,
    STAGING_SUITE,
    ValidationRun,
    get_failed_rules,
)
from spokeflow.operators import quality, staging, suites
from spokeflow.plans._inputs import load_resolved_trips, load_stations
from spokeflow.plans.models import STG_CYCLE_HIRE_SQL
from spokeflow.sources.inputs import (
    RULE_VALUES,
    RULES,
    STATIONS,
    TRIP_COLUMNS,
    TRIPS,
    read_source,
)
from spokeflow.sources.warehouse import Warehouse

# Each rule is (rule type, column, minimum pass rate, SQL predicate matching failing rows).
_DURATION_RULE = "between", "duration", 0.995, "duration NOT BETWEEN 0 AND 86400"
_START_RULE = "not_null", "start_station_id", 0.98, "start_station_id IS NULL"
_END_RULE = "not_null", "end_station_id", 0.98, "end_station_id IS NULL"
_UNLISTED = "start_station_id IS NOT NULL AND start_station_id NOT IN (SELECT id FROM cycle_stations_raw)"
_LISTED_RULE = "in_set", "start_station_id", 1, _UNLISTED
_RAW_RULES = _DURATION_RULE, _START_RULE, _END_RULE, _LISTED_RULE
_STAGING_RULES = ("not_null", "rental_id", 1, "rental_id IS NULL"), *_RAW_RULES


def _results_sql(rows: str, *rules: tuple, per: str = "") -> str:
    group_keys, group_by_clause = (f"{per},", f"GROUP BY {per}") if per else ("", "")
    counts_sql = " UNION ALL ".join(
        f"""SELECT {group_keys} '{rule_type}' AS rule, '{column}' AS column_name, {mostly}::DOUBLE AS mostly,
                   count(*) AS element_count,
                   CASE WHEN rule <> 'not_null' THEN count(*) - count({column}) END AS missing_count,
                   count(*) FILTER ({failure_predicate}) AS unexpected_count
            FROM judged {group_by_clause}"""
        for rule_type, column, mostly, failure_predicate in rules
    )
    return f"""
    WITH judged AS ({rows})
    SELECT * EXCLUDE (judged_count), 100 * unexpected_count / judged_count AS unexpected_percent,
           100 * missing_count / nullif(element_count, 0) AS missing_percent,
           CASE WHEN rule <> 'not_null' THEN 100 * unexpected_count / nullif(element_count, 0) END
               AS unexpected_percent_total,
           coalesce((judged_count - unexpected_count) / judged_count >= mostly, true) AS success
    FROM (SELECT *, nullif(element_count - coalesce(missing_count, 0), 0) AS judged_count FROM ({counts_sql}))
    """


def check_not_null(
    spark: SparkSession,
    data_dir: str,
    column: str = "start_station_id",
    mostly: float = 0.98,
) -> DataFrame:
    """Check that `column` in the raw trips is non-null, with a minimum pass rate of `mostly`."""
    return quality.check_not_null(read_source(spark, data_dir, TRIPS), column, mostly)


CHECK_NOT_NULL_SQL = _results_sql("FROM cycle_hire_raw", _START_RULE)


def check_between(
    spark: SparkSession,
    data_dir: str,
    column: str = "duration",
    minimum: int = 0,
    maximum: int = 86_400,
    mostly: float = 0.995,
) -> DataFrame:
    """Check that `column` in the raw trips is within the bounds, with a minimum pass rate of `mostly`."""
    return quality.check_between(
        read_source(spark, data_dir, TRIPS), column, minimum, maximum, mostly
    )


CHECK_BETWEEN_SQL = _results_sql("FROM cycle_hire_raw", _DURATION_RULE)


def check_in_set(
    spark: SparkSession,
    data_dir: str,
    column: str = "start_station_id",
    mostly: float = 1.0,
) -> DataFrame:
    """Check that `column` in the raw trips contains known station IDs, with a minimum pass rate of `mostly`."""
    station_ids = load_stations(spark, data_dir).select("station_id")
    return quality.check_in_set(
        read_source(spark, data_dir, TRIPS), column, station_ids, mostly
    )


CHECK_IN_SET_SQL = _results_sql("FROM cycle_hire_raw", _LISTED_RULE)


def check_unique(
    spark: SparkSession, data_dir: str, column: str = "rental_id"
) -> DataFrame:
    """Return the duplicate values of `column` in the raw trips, with their counts."""
    return quality.check_unique(read_source(spark, data_dir, TRIPS), column)


CHECK_UNIQUE_SQL = "SELECT rental_id, count(*) AS count FROM cycle_hire_raw GROUP BY 1 HAVING count(rental_id) > 1"


def validate_raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the raw trips against their four rules and persist the results. Failures are non-blocking."""
    run = ValidationRun.begin(Warehouse.in_scratch(spark))
    return run.validate_raw_trips(
        read_source(spark, data_dir, TRIPS), read_source(spark, data_dir, STATIONS)
    )


VALIDATE_RAW_TRIPS_SQL = _results_sql("FROM cycle_hire_raw", *_RAW_RULES)


def validate_staged_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the staged trips against their five rules. `gate_open` indicates whether analytics may be rebuilt."""
    run = ValidationRun.begin(Warehouse.in_scratch(spark))
    results = run.validate_staged_trips(
        read_source(spark, data_dir, TRIPS), read_source(spark, data_dir, STATIONS)
    )
    return results.withColumn("gate_open", F.lit(not get_failed_rules(results)))


VALIDATE_STAGED_TRIPS_SQL = f"""
SELECT *, bool_and(success) OVER () AS gate_open FROM ({_results_sql(STG_CYCLE_HIRE_SQL, *_STAGING_RULES)})
"""


def quality_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the staging rules per trip start month to detect failures masked by the overall pass rates."""
    trips, stations = load_resolved_trips(spark, data_dir)
    trips_with_month = trips.select(
        "*", *calendar_columns("trip_start", "year", "month")
    )
    return quality.validate_suite(
        trips_with_month, suites.staging_suite(stations), "year", "month"
    )


QUALITY_BY_MONTH_SQL = _results_sql(
    f"SELECT *, year(start_date) AS year, month(start_date) AS month FROM ({STG_CYCLE_HIRE_SQL})",
    *_STAGING_RULES,
    per="year, month",
)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the null count, min and max of every raw trip column to help set thresholds for new rules."""
    return quality.column_profile(read_source(spark, data_dir, TRIPS))


COLUMN_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT '{column}' AS column_name, '{"length" if column.endswith("_name") else "value"}' AS measured,
           count(*) AS row_count, count(*) FILTER (x IS NULL) AS null_count,
           count(*) FILTER (x <= 0) AS not_positive_count, min(x) AS minimum, max(x) AS maximum
    FROM (SELECT {f"length({column})" if column.endswith("_name") else column} AS x FROM cycle_hire_raw)
    """ for column in TRIP_COLUMNS)


def suite_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count passed and failed rules in the raw and staging suites without persisting results."""
    trips = read_source(spark, data_dir, TRIPS)
    stations = load_stations(spark, data_dir)
    raw = quality.validate_suite(trips, suites.raw_suite(stations))
    staged = quality.validate_suite(
        staging.stg_cycle_hire(trips, stations), suites.staging_suite(stations)
    )
    results = raw.withColumn("suite", F.lit(RAW_SUITE)).union(
        staged.withColumn("suite", F.lit(STAGING_SUITE))
    )
    return quality.suite_summary(results, "suite")


SUITE_SUMMARY_SQL = f"""
SELECT suite, element_count, count(*) AS evaluated_rules, count(*) FILTER (passed) AS passed_rules,
       count(*) FILTER (NOT passed) AS failed_rules, 100 * avg(passed::INT) AS success_percent,
       bool_and(passed) AS success
FROM (
    SELECT 'raw' AS suite, element_count, success AS passed FROM ({VALIDATE_RAW_TRIPS_SQL})
    UNION ALL SELECT 'staging', element_count, success FROM ({VALIDATE_STAGED_TRIPS_SQL})
)
GROUP BY suite, element_count
"""


def validate_rule_suites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the raw trips against stored user-defined rules, including those with static station ID sets."""
    return suites.validate_rule_suites(
        *(read_source(spark, data_dir, table) for table in (TRIPS, RULES, RULE_VALUES))
    )


VALIDATE_RULE_SUITES_SQL = """
WITH frequencies AS (
    SELECT column_name, value, count(*) AS occurrences
    FROM (SELECT * EXCLUDE (start_station_name, end_station_name) FROM cycle_hire_raw)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
),
counts AS (
    SELECT rule_id,
           coalesce(sum(occurrences) FILTER (rule_type = 'not_null' OR value IS NOT NULL), 0)::BIGINT AS judged_count,
           coalesce(sum(occurrences) FILTER (CASE
               WHEN value IS NULL THEN rule_type = 'not_null'
               WHEN rule_type = 'between' THEN value < min_value OR value > max_value
               WHEN rule_type = 'unique' THEN occurrences > 1
               WHEN rule_type = 'in_set' THEN NOT EXISTS (
                   FROM quality_rule_values allowed WHERE allowed.rule_id = saved.rule_id AND station_id = value
               )
           END), 0)::BIGINT AS unexpected_count
    FROM quality_rules saved LEFT JOIN frequencies USING (column_name)
    WHERE rule_type IN ('not_null', 'between', 'in_set', 'unique') AND column_name IN (
        'rental_id', 'duration', 'bike_id', 'start_date', 'end_date', 'start_station_id', 'end_station_id'
    )
    GROUP BY rule_id
)
SELECT rule_id, suite_name, judged_count, unexpected_count,
       CASE WHEN judged_count IS NULL THEN 'error'
            WHEN judged_count = 0 OR (judged_count - unexpected_count) / judged_count >= coalesce(mostly, 1)
            THEN 'passed' ELSE 'failed' END AS status,
       bool_and(status = 'passed') OVER (PARTITION BY suite_name) AS suite_success
FROM quality_rules LEFT JOIN counts USING (rule_id)
"""


def unexpected_samples(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Return up to `n` unexpected values for each rule in the raw suite, with their counts within that sample."""
    rules = suites.raw_suite(load_stations(spark, data_dir))
    return quality.unexpected_samples(read_source(spark, data_dir, TRIPS), rules, n)


def _samples_sql(rows: str, *rules: tuple) -> str:
    return " UNION ALL ".join(f"""
        SELECT '{rule_type}' AS rule, '{column}' AS column_name, unexpected_value, count(*) AS sample_count, unexpected_count
        FROM (
            SELECT {column} AS unexpected_value, count(*) OVER () AS unexpected_count
            FROM ({rows}) WHERE {failure_predicate} ORDER BY 1 LIMIT 20
        )
        GROUP BY unexpected_value, unexpected_count
        """ for rule_type, column, _, failure_predicate in rules)


UNEXPECTED_SAMPLES_SQL = _samples_sql("FROM cycle_hire_raw", *_RAW_RULES)
STAGED_SAMPLES_SQL = _samples_sql(STG_CYCLE_HIRE_SQL, *_STAGING_RULES)

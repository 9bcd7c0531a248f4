"""Data quality rules with tolerances.

A rule passes if at least the fraction `mostly` of the evaluated rows are valid, or if no rows are evaluated.
`NotNull` evaluates all rows; the other rules skip nulls. A whole suite is evaluated in one scan.
"""

from collections.abc import Sequence
from dataclasses import KW_ONLY, dataclass
from functools import reduce
from operator import or_
from typing import ClassVar

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from spokeflow.functions.joins import look_up
from spokeflow.functions.keys import count_rows_per_key
from spokeflow.functions.numbers import percent, total
from spokeflow.operators.ranking import top_n_per_group


def get_distinct_keys(dimension: DataFrame, column: str) -> DataFrame:
    """Return the distinct non-null values of a column."""
    return dimension.select(column).filter(F.col(column).isNotNull()).distinct()


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Return the duplicate non-null values of a column, with their `count`."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .count()
        .filter(F.col("count") > 1)
    )


@dataclass(frozen=True)
class Rule:
    """Base class for a data quality rule on a single column."""

    kind: ClassVar[str]
    column: str
    _: KW_ONLY
    mostly: float = 1.0

    def lookup(self, df: DataFrame) -> DataFrame | None:
        """Return a single-column lookup table of distinct values, or None if the rule does not need one."""
        return None

    def rejects(self, is_matched: Column | None = None) -> Column:
        """Return a predicate that is true for invalid rows. `is_matched` is true if the value is in `lookup`."""
        raise NotImplementedError

    def judged_count(self) -> Column:
        """Return an aggregate expression counting the rows that the rule evaluates."""
        return F.count(self.column)

    def passes(self, unexpected_count: Column) -> Column:
        """Return an aggregate expression for whether the rule passes, given the number of invalid rows."""
        pass_rate = F.try_divide(
            self.judged_count() - unexpected_count, self.judged_count()
        )
        return F.coalesce(pass_rate >= self.mostly, F.lit(True))


@dataclass(frozen=True)
class NotNull(Rule):
    """Rejects nulls."""

    kind = "not_null"

    def rejects(self, is_matched: Column | None = None) -> Column:
        return F.col(self.column).isNull()

    def judged_count(self) -> Column:
        return F.count("*")


@dataclass(frozen=True)
class Between(Rule):
    """Rejects values outside the inclusive bounds. A bound of None leaves that side unbounded."""

    kind = "between"
    minimum: float | None = None
    maximum: float | None = None

    def rejects(self, is_matched: Column | None = None) -> Column:
        return (F.col(self.column) < F.lit(self.minimum)) | (
            F.col(self.column) > F.lit(self.maximum)
        )


@dataclass(frozen=True)
class InSet(Rule):
    """Rejects values not in `allowed`: a list, or the first column of a DataFrame of any size."""

    kind = "in_set"
    allowed: DataFrame | Sequence = ()

    def lookup(self, df: DataFrame) -> DataFrame | None:
        return (
            get_distinct_keys(self.allowed, self.allowed.columns[0])
            if isinstance(self.allowed, DataFrame)
            else None
        )

    def rejects(self, is_matched: Column | None = None) -> Column:
        if is_matched is None:
            is_matched = F.col(self.column).isin(
                [value for value in self.allowed if value is not None]
            )
        return F.col(self.column).isNotNull() & ~is_matched


@dataclass(frozen=True)
class Unique(Rule):
    """Rejects every row whose value occurs more than once. Requires a shuffle of the column."""

    kind = "unique"

    def lookup(self, df: DataFrame) -> DataFrame | None:
        return check_unique(df, self.column).select(self.column)

    def rejects(self, is_matched: Column | None = None) -> Column:
        return is_matched


def _flag_violations(
    df: DataFrame, rules: Sequence[Rule]
) -> tuple[DataFrame, list[Column]]:
    """Return `df` joined to the lookup tables that `rules` need, and a violation flag for each rule."""
    joined, flags = df, []
    for position, rule in enumerate(rules):
        lookup = rule.lookup(df)
        match_col = f"_match_{position}"
        if lookup is None:
            flags.append(rule.rejects())
        else:
            joined = look_up(
                joined, lookup.toDF(match_col), F.col(rule.column) == F.col(match_col)
            )
            flags.append(rule.rejects(F.col(match_col).isNotNull()))
    return joined, flags


def _rule_metadata_columns(position: int, rule: Rule) -> list[Column]:
    return [
        F.lit(position).alias("position"),
        F.lit(rule.kind).alias("rule"),
        F.lit(rule.column).alias("column_name"),
    ]


def judge(df: DataFrame, rules: Sequence[Rule], *keys: str) -> DataFrame:
    """Return each rule's counts, success flag and `position` in `rules`, grouped by `keys`."""
    if not rules:
        raise ValueError("A suite needs at least one rule")
    if keys and any(isinstance(rule, Unique) for rule in rules):
        raise ValueError("Uniqueness is judged on a whole table, not per group")
    joined, flags = _flag_violations(
        df, [rule for rule in rules if not isinstance(rule, Unique)]
    )
    violation_counts = (F.count_if(flag) for flag in flags)
    results = []
    for position, rule in enumerate(rules):
        # Count duplicates directly from the aggregation to avoid joining them back to the input.
        if isinstance(rule, Unique):
            unexpected_count = (
                check_unique(df, rule.column).agg(total("count")).scalar()
            )
        else:
            unexpected_count = next(violation_counts)
        results.append(
            F.struct(
                *_rule_metadata_columns(position, rule),
                F.lit(float(rule.mostly)).alias("mostly"),
                F.count("*").alias("element_count"),
                rule.judged_count().alias("judged_count"),
                unexpected_count.alias("unexpected_count"),
                rule.passes(unexpected_count).alias("success"),
            )
        )
    return (
        joined.groupBy(*keys)
        .agg(F.array(*results).alias("verdicts"))
        .select(*keys, F.inline("verdicts"))
    )


def validate_suite(df: DataFrame, rules: Sequence[Rule], *keys: str) -> DataFrame:
    """Return one result per rule and `keys` group. Nulls count as missing, but `NotNull` reports them as unexpected."""
    elements = F.col("element_count")
    evaluated = F.col("judged_count")
    unexpected = F.col("unexpected_count")
    skips_nulls = F.col("rule") != NotNull.kind
    missing = F.when(skips_nulls, elements - evaluated)
    return judge(df, rules, *keys).select(
        *keys,
        "rule",
        "column_name",
        "mostly",
        elements,
        missing.alias("missing_count"),
        unexpected,
        percent(unexpected, evaluated).alias("unexpected_percent"),
        percent(missing, elements).alias("missing_percent"),
        F.when(skips_nulls, percent(unexpected, elements)).alias(
            "unexpected_percent_total"
        ),
        "success",
    )


def check_not_null(df: DataFrame, column: str, mostly: float = 1.0) -> DataFrame:
    """Evaluate a single `NotNull` rule."""
    return validate_suite(df, [NotNull(column, mostly=mostly)])


def check_between(
    df: DataFrame,
    column: str,
    minimum: float | None,
    maximum: float | None,
    mostly: float = 1.0,
) -> DataFrame:
    """Evaluate a single `Between` rule."""
    return validate_suite(df, [Between(column, minimum, maximum, mostly=mostly)])


def check_in_set(
    df: DataFrame, column: str, allowed: DataFrame | Sequence, mostly: float = 1.0
) -> DataFrame:
    """Evaluate a single `InSet` rule."""
    return validate_suite(df, [InSet(column, allowed, mostly=mostly)])


def suite_summary(results: DataFrame, *keys: str) -> DataFrame:
    """Count the evaluated, passed and failed rules in the results of `validate_suite`, grouped by `keys`."""
    passed = F.count_if("success")
    return results.groupBy(*keys).agg(
        F.max("element_count").alias("element_count"),
        F.count("*").alias("evaluated_rules"),
        passed.alias("passed_rules"),
        (F.count("*") - passed).alias("failed_rules"),
        percent(passed, F.count("*")).alias("success_percent"),
        (passed == F.count("*")).alias("success"),
    )


def _count_unexpected_values(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    joined, flags = _flag_violations(df, rules)
    checks = [
        F.struct(
            *_rule_metadata_columns(position, rule),
            F.col(rule.column).alias("unexpected_value"),
            flag.alias("rejected"),
        )
        for position, (rule, flag) in enumerate(zip(rules, flags))
    ]
    return (
        joined.filter(reduce(or_, flags))
        .select(F.inline(F.array(*checks)))
        .filter("rejected")
        .groupBy("position", "rule", "column_name", "unexpected_value")
        .count()
    )


def _sample_smallest_values(value_counts: DataFrame, n: int) -> DataFrame:
    remaining_slots = (
        n
        - F.sum("count").over(Window.partitionBy("position").orderBy("rank"))
        + F.col("count")
    )
    sample = top_n_per_group(value_counts, ["position"], n, "unexpected_value")
    return sample.withColumn("sample_count", F.least("count", remaining_slots)).filter(
        F.col("sample_count") > 0
    )


def unexpected_samples(df: DataFrame, rules: Sequence[Rule], n: int = 20) -> DataFrame:
    """Return value counts for each rule's `n` lowest-valued invalid rows, with the rule's total `unexpected_count`."""
    value_counts = _count_unexpected_values(df, rules)
    totals = value_counts.groupBy("position").agg(
        F.sum("count").alias("unexpected_count")
    )
    samples = _sample_smallest_values(value_counts, n).join(totals, "position")
    return samples.select(
        "rule", "column_name", "unexpected_value", "sample_count", "unexpected_count"
    )


def with_samples(
    results: DataFrame, df: DataFrame, rules: Sequence[Rule], n: int = 20
) -> DataFrame:
    """Add a `samples` array of values and counts, as in `unexpected_samples`, to the `results` of `validate_suite`.

    The rules must differ in kind or column. `NotNull` only rejects nulls, so its column is not rescanned.
    """
    nulls = F.struct(
        F.lit(None).alias("unexpected_value"),
        F.least("unexpected_count", F.lit(n)).alias("sample_count"),
    )
    value_rules = [rule for rule in rules if not isinstance(rule, NotNull)] or rules
    samples = (
        _sample_smallest_values(_count_unexpected_values(df, value_rules), n)
        .groupBy("position", "rule", "column_name")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("unexpected_value", "sample_count"))
            ).alias("samples")
        )
    )
    samples_col = F.when(
        F.col("unexpected_count") > 0, F.coalesce("samples", F.array(nulls))
    ).alias("samples")
    return results.join(samples, ["rule", "column_name"], "left").select(
        *results.columns, samples_col
    )


def key_profile(df: DataFrame, key: str) -> DataFrame:
    """Profile a key in one row: `row_count`, `distinct_keys`, `null_keys` (rows) and `repeated_keys` (duplicated keys)."""
    is_not_null = F.col(key).isNotNull()
    return count_rows_per_key(df, key).agg(
        total("count").alias("row_count"),
        F.count_if(is_not_null).alias("distinct_keys"),
        total(F.when(~is_not_null, F.col("count"))).alias("null_keys"),
        F.count_if(is_not_null & (F.col("count") > 1)).alias("repeated_keys"),
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Compute the null count, non-positive count, minimum and maximum of each integer or string column in one scan.

    String columns are profiled by length.
    """

    def build_column_stats(column: str, is_string: bool) -> Column:
        value = (F.length(column) if is_string else F.col(column)).cast("long")
        return F.struct(
            F.lit(column).alias("column_name"),
            F.lit("length" if is_string else "value").alias("measured"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(column)).alias("null_count"),
            F.count_if(value <= 0).alias("not_positive_count"),
            F.min(value).alias("minimum"),
            F.max(value).alias("maximum"),
        )

    fields = [
        field
        for field in df.schema
        if isinstance(field.dataType, IntegralType | StringType)
    ]
    profiles = [
        build_column_stats(field.name, isinstance(field.dataType, StringType))
        for field in fields
    ]
    return df.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))

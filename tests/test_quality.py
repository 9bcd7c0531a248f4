import pytest

from spokeflow.jobs.validation import QualityGateError, enforce_quality_gate
from spokeflow.operators import quality, suites
from spokeflow.operators.quality import Between, InSet, NotNull, Unique
from spokeflow.plans import quality as queries
from tests.support import assert_results_equal, collect_sorted_rows, run_sql, make_trip


@pytest.fixture
def values(spark):
    return spark.createDataFrame(
        [(value,) for value in (1, 2, 2, 2, 5, 9, None, None)], "x long"
    )


def test_nulls_violate_only_not_null_rule(values):
    assert collect_sorted_rows(
        quality.validate_suite(
            values, [NotNull("x", mostly=0.75), Between("x", 2, 2, mostly=0.6)]
        )
    ) == [
        ("between", "x", 0.6, 8, 2, 3, 50.0, 25.0, 37.5, False),
        ("not_null", "x", 0.75, 8, None, 2, 25.0, None, None, True),
    ]


def test_unexpected_count_for_each_rule(spark, values):
    allowed_df = spark.createDataFrame([(2,), (2,), (None,), (9,)], "x long")
    rules = [
        Between("x", minimum=2),
        Between("x", maximum=2),
        Between("x"),
        InSet("x", [2, None, 9]),
        InSet("x", allowed_df),
        InSet("x", []),
        InSet("x", allowed_df.limit(0)),
        Unique("x"),
    ]
    counts = collect_sorted_rows(
        quality.judge(values, rules), "position", "unexpected_count"
    )
    assert counts == list(enumerate([1, 2, 0, 2, 2, 6, 6, 3]))


@pytest.mark.parametrize("rejected, success", [(5, True), (6, False)])
def test_mostly_threshold_is_inclusive(spark, rejected, success):
    assert (
        quality.check_between(spark.range(1000), "id", rejected, None, mostly=0.995)
        .first()
        .success
        is success
    )


def test_samples_contain_smallest_unexpected_values(values):
    samples = quality.unexpected_samples(
        values, [NotNull("x"), InSet("x", [9]), Unique("x"), Between("x", 0, 9)], n=3
    )
    assert collect_sorted_rows(
        samples, "rule", "unexpected_value", "sample_count", "unexpected_count"
    ) == [
        ("in_set", 1, 1, 5),
        ("in_set", 2, 2, 5),
        ("not_null", None, 2, 2),
        ("unique", 2, 3, 3),
    ]


def test_quality_gate_error_lists_failed_rules(values):
    enforce_quality_gate(quality.validate_suite(values, [Between("x", 1, 9)]))
    with pytest.raises(QualityGateError) as exc_info:
        enforce_quality_gate(
            quality.validate_suite(
                values, [Between("x", 1, 9), Unique("x"), NotNull("x")]
            )
        )
    assert exc_info.value.rules == ("not_null(x)", "unique(x)")


def test_monthly_validation_can_fail_when_whole_table_passes(spark, inputs):
    input_dir = inputs(
        [make_trip(n, "2022-01-01") for n in range(99)]
        + [make_trip(99, "2022-02-01", destination=None)]
    )
    assert queries.validate_staged_trips(spark, input_dir).first().gate_open
    failures = queries.quality_by_month(spark, input_dir).filter("NOT success")
    assert collect_sorted_rows(failures, "month", "rule", "column_name") == [
        (2, "not_null", "end_station_id")
    ]


def test_grouped_validation_rejects_unique_rule(values):
    with pytest.raises(ValueError, match="whole table"):
        quality.validate_suite(values, [Unique("x")], "x")


def test_saved_rules_batched_across_scans_match_reference_sql(
    spark, messy_dir, monkeypatch
):
    monkeypatch.setattr(suites, "RULES_PER_SCAN", 3)
    assert_results_equal(
        queries.validate_rule_suites(spark, messy_dir),
        run_sql(messy_dir, queries.VALIDATE_RULE_SUITES_SQL),
    )


def test_returns_no_rows_without_saved_rules(spark, handmade_dir):
    assert collect_sorted_rows(queries.validate_rule_suites(spark, handmade_dir)) == []

"""Key counts are exact, and task size stays bounded regardless of the input split's row count."""

import pytest
from pyspark.sql import functions as F

from spokeflow.operators import suites
from spokeflow.operators.quality import key_profile
from tests.support import collect_sorted_rows


def make_single_partition_df(spark, row_count: int, key_expr: str):
    return spark.range(row_count, numPartitions=1).select(
        F.expr(key_expr).alias("rental_id")
    )


def test_key_profile_repartitions_large_split_before_aggregating(spark, capsys):
    profile = key_profile(
        make_single_partition_df(spark, 1_200_000, "if(id < 7, NULL, id % 1199900)"),
        "rental_id",
    )
    profile.explain()
    first_stage_plan = capsys.readouterr().out.rpartition("Exchange")[2]
    assert (
        ", 3), REPARTITION_BY_NUM" in first_stage_plan
        and "Aggregate" not in first_stage_plan
    )
    assert collect_sorted_rows(profile) == [(1_200_000, 1_199_900, 7, 93)]


def test_constraints_exclude_hot_keys_from_repartition(spark, capsys):
    skewed_df = make_single_partition_df(
        spark,
        2_400_000,
        "CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN -1 ELSE id % 2399970 END",
    )
    single_row_df = spark.sql(
        "SELECT 1 rental_id, 1 bike_id, 1 station_id, 'Quay' station_name, DATE '2021-01-01' date"
    )
    results = suites.model_constraints(
        {**dict.fromkeys(suites.MODEL_KEYS, single_row_df), "fact_trips": skewed_df}
    )
    results.explain()
    repartition_input_plan = (
        capsys.readouterr()
        .out.partition(", 5), REPARTITION_BY_NUM")[2]
        .partition("Range")[0]
    )
    hot_key_hashes = spark.sql("SELECT xxhash64(bigint(NULL)), xxhash64(-1L)").first()
    assert "Filter NOT" in repartition_input_plan and all(
        str(key_hash) in repartition_input_plan.partition(" IN ")[2]
        for key_hash in hot_key_hashes
    )
    assert [row for row in collect_sorted_rows(results) if not row[-1]] == [
        ("fact_trips", "rental_id", "not_null", 800_000, False),
        ("fact_trips", "rental_id", "unique", 11, False),
    ]

import pytest

from spokeflow import cli
from spokeflow.plans.catalog import QUERIES
from spokeflow.sources.warehouse import Warehouse
from tests.support import collect_sorted_rows, make_trip, update


def test_list_describes_every_query(capsys):
    assert cli.main(["list"]) == 0
    assert [
        line.partition("(")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(QUERIES)


def test_query_prints_results_or_writes_parquet(spark, handmade_dir, tmp_path, capsys):
    assert cli.main(["query", "top_area", "--source", handmade_dir]) == 0
    assert "North" in capsys.readouterr().out
    assert (
        cli.main(
            [
                "query",
                "top_area",
                "--source",
                handmade_dir,
                "--output",
                str(tmp_path / "area"),
            ]
        )
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "area"))) == [
        ("North", 9)
    ]


def test_query_parameters(spark, handmade_dir, tmp_path):
    query_args = [
        "query",
        "station_traffic_in_range",
        "--source",
        handmade_dir,
        "--output",
        str(tmp_path / "traffic"),
    ]
    with pytest.raises(SystemExit):
        cli.main([*query_args, "--set", "n=3"])
    assert (
        cli.main([*query_args, "--set", "first=2022-06-16", "--set", "last=2022-06-16"])
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "traffic")).groupBy().sum(
        "trips_started"
    ).first() == (2,)


def test_quality_gate_failure_returns_dedicated_exit_code(
    spark, handmade_dir, tmp_path
):
    assert (
        cli.main(["refresh", "--source", handmade_dir, "--target", str(tmp_path)])
        == cli.EXIT_QUALITY_GATE_FAILED
    )
    assert not (tmp_path / "analytics").exists()


def test_audit_detects_duplicate_key_and_missing_files_and_resume_rebuilds_files(
    spark, inputs, tmp_path, capsys
):
    target_args = ["--target", str(tmp_path)]
    assert (
        cli.main(
            [
                "refresh",
                "--source",
                inputs([make_trip(1, "2022-01-01")] * 2),
                *target_args,
            ]
        )
        == 0
    )
    assert cli.main(["audit", "core", *target_args]) == cli.EXIT_AUDIT_FAILED
    assert "2 of 12 checks failed" in capsys.readouterr().out

    for path in tmp_path.glob("analytics/duration_band/*/*/*.parquet"):
        path.unlink()
    assert cli.main(["audit", "analytics", *target_args]) == cli.EXIT_AUDIT_FAILED
    report = capsys.readouterr().out
    assert "duration_band" in report and "1 of 10 checks failed" in report

    assert cli.main(["resume", "--rebuild-analytics", *target_args]) == 0
    assert cli.main(["audit", "analytics", *target_args]) == 0


def test_all_jobs_share_one_warehouse(spark, inputs, tmp_path, capsys):
    source_dir = inputs(
        [make_trip(1, "2022-01-01 17:00")],
        cycle_hire_updates=[update(1, make_trip(2, "2022-01-01 18:00"))],
    )
    dashboard_command = "dashboard --flow-hour 17 --flow-stations 1"
    for command in (
        "refresh",
        dashboard_command,
        "load-trips",
        "merge-updates",
        "stream fact_trips",
    ):
        assert (
            cli.main(
                [*command.split(), "--source", source_dir, "--target", str(tmp_path)]
            )
            == 0
        )

    def read_column(layer: str, table: str, column: str) -> list[tuple]:
        return collect_sorted_rows(
            Warehouse(spark, str(tmp_path)).load_table(layer, table), column
        )

    assert read_column("analytics", "daily_summaries", "trip_count") == [(1,)]
    assert read_column("dashboard", "top_imbalanced_stations", "utilization_net") == [
        (-0.1,)
    ]
    assert read_column("current", "daily_summaries", "trip_count") == [(2,)]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "live" / "fact_trips")), "rental_id"
    ) == [(1,)]

    target_args = ["--target", str(tmp_path)]
    assert (
        cli.main(["update", "--source", source_dir, *target_args])
        == cli.main(["compact", *target_args])
        == 0
    )
    assert (
        cli.main(
            ["query", "top_utilized_stations", "--set", "flow_hour=18", *target_args]
        )
        == 0
    )
    assert "Alder Road, North (10 docks)" in capsys.readouterr().out
    assert (
        cli.main(
            ["sql", "SELECT sum(trip_count) * 111 FROM daily_summaries", *target_args]
        )
        == 0
    )
    assert "222" in capsys.readouterr().out

"""Command-line interface. Run `python -m spokeflow COMMAND`, or pass the same arguments through spark-submit."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from contextlib import suppress
from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spokeflow.jobs.audit import check_models, reconcile_analytics
from spokeflow.jobs.dashboard import (
    DashboardSettings,
    query_panel,
    refresh_dashboard_data,
)
from spokeflow.jobs.incremental import TripStore, daily_summaries, route_popularity
from spokeflow.jobs.names import LAYER_BY_TABLE, run_sql
from spokeflow.jobs.refresh import (
    RefreshReport,
    compact,
    full_refresh,
    incremental_refresh,
    resume,
)
from spokeflow.plans.catalog import QUERIES
from spokeflow.session import create_session
from spokeflow.sources.inputs import LANDMARKS, STATIONS, TRIPS, UPDATES, read_source
from spokeflow.sources.scratch import checkpointed
from spokeflow.sources.shards import DEFAULT_FORMAT, TRANSFER_FORMATS
from spokeflow.sources.warehouse import ANALYTICS, CORE, Warehouse
from spokeflow.streaming import live

EXIT_QUALITY_GATE_FAILED = 3
EXIT_AUDIT_FAILED = 4

_AUDITS = {CORE: check_models, ANALYTICS: reconcile_analytics}


def _report_refresh_result(report: RefreshReport) -> int:
    print(report)
    return 0 if report.published else EXIT_QUALITY_GATE_FAILED


def _cmd_refresh(spark: SparkSession, args: argparse.Namespace) -> int:
    """Load, validate, build the star schema and publish the analytics tables if the quality gate passes."""
    return _report_refresh_result(
        full_refresh(
            spark, args.source, args.target, args.transfer_format, args.delivery
        )
    )


def _cmd_update(spark: SparkSession, args: argparse.Namespace) -> int:
    """Merge source updates into a refreshed warehouse and recompute only the affected periods."""
    return _report_refresh_result(
        incremental_refresh(
            Warehouse(spark, args.target), read_source(spark, args.source, UPDATES)
        )
    )


def _cmd_resume(spark: SparkSession, args: argparse.Namespace) -> int:
    """Resume an interrupted refresh or update from the last completed layer."""
    return _report_refresh_result(
        resume(Warehouse(spark, args.target), args.rebuild_analytics)
    )


def _cmd_compact(spark: SparkSession, args: argparse.Namespace) -> int:
    """Compact merged updates into the trip tables' base files to speed up reads."""
    compact(Warehouse(spark, args.target))
    return 0


def _cmd_audit(spark: SparkSession, args: argparse.Namespace) -> int:
    """Check the core layer's key constraints, or reconcile the analytics against it, and print any failures."""
    results_df = checkpointed(_AUDITS[args.layer](Warehouse(spark, args.target)))
    failures_df = results_df.filter("NOT success")
    if failure_count := failures_df.count():
        failures_df.orderBy(failures_df.columns).show(failure_count, truncate=False)
    print(f"{failure_count} of {results_df.count()} checks failed")
    return EXIT_AUDIT_FAILED if failure_count else 0


def _cmd_dashboard(spark: SparkSession, args: argparse.Namespace) -> int:
    """Rebuild the dashboard panel datasets from the published analytics tables."""
    settings = DashboardSettings(
        **{field.name: getattr(args, field.name) for field in fields(DashboardSettings)}
    )
    refresh_dashboard_data(
        Warehouse(spark, args.target),
        read_source(spark, args.source, LANDMARKS),
        settings,
    )
    return 0


def _create_trip_store(spark: SparkSession, args: argparse.Namespace) -> TripStore:
    routes = route_popularity(read_source(spark, args.source, STATIONS))
    return TripStore(Warehouse(spark, args.target), [daily_summaries, routes])


def _cmd_load_trips(spark: SparkSession, args: argparse.Namespace) -> int:
    """Fully reload the incremental trip and summary tables from the source trips."""
    _create_trip_store(spark, args).load(read_source(spark, args.source, TRIPS))
    return 0


def _cmd_merge_updates(spark: SparkSession, args: argparse.Namespace) -> int:
    """Merge source updates into the incremental trip and summary tables."""
    _create_trip_store(spark, args).merge(read_source(spark, args.source, UPDATES))
    return 0


def _cmd_stream(spark: SparkSession, args: argparse.Namespace) -> int:
    """Stream incoming source files into a live table."""
    live.JOBS[args.table](
        Warehouse(spark, args.target), args.source, args.interval
    ).wait()
    return 0


def _output_result(result_df: DataFrame, args: argparse.Namespace) -> int:
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.rows, truncate=60)
    return 0


def _cmd_query(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a query against the source, or read a published table or dashboard panel from a warehouse."""
    if args.source:
        result_df = QUERIES[args.name](spark, args.source, **dict(args.parameters))
    elif args.name in LAYER_BY_TABLE:
        result_df = run_sql(Warehouse(spark, args.target), f"TABLE {args.name}")
    else:
        result_df = query_panel(
            Warehouse(spark, args.target),
            args.name,
            DashboardSettings(**dict(args.parameters)),
        )
    return _output_result(
        (
            result_df
            if args.output
            else result_df.orderBy(*range(1, len(result_df.columns) + 1))
        ),
        args,
    )


def _cmd_sql(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a Spark SQL statement against the published tables."""
    return _output_result(run_sql(Warehouse(spark, args.target), args.statement), args)


def _parse_parameter(assignment: str) -> tuple[str, object]:
    """Parse NAME=VALUE, where the value is a number, true, false, a date like 2022-06-01, or otherwise a string."""
    name, _, raw_value = assignment.partition("=")
    for parse in (json.loads, date.fromisoformat):
        with suppress(ValueError):
            return name, parse(raw_value)
    return name, raw_value


def _get_query_parameters(query_name: str) -> list[str]:
    _spark, _data_dir, *param_names = inspect.signature(QUERIES[query_name]).parameters
    return param_names


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="spokeflow", description="Bike-share analytics on Spark"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the queries and their parameters.")

    def add_command(
        name: str, handler, has_source: bool = True, has_target: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        if has_source:
            subparser.add_argument(
                "--source", required=True, help="folder of the input tables"
            )
        if has_target:
            subparser.add_argument(
                "--target", required=True, help="folder of the warehouse"
            )
        return subparser

    refresh_parser = add_command("refresh", _cmd_refresh)
    refresh_parser.add_argument(
        "--transfer-format", choices=TRANSFER_FORMATS, default=DEFAULT_FORMAT
    )
    refresh_parser.add_argument(
        "--delivery",
        type=int,
        help="a rising number; a retry with it skips finished layers",
    )
    add_command("update", _cmd_update)
    resume_parser = add_command("resume", _cmd_resume, has_source=False)
    resume_parser.add_argument(
        "--rebuild-analytics", action="store_true", help="even if they are up to date"
    )
    add_command("compact", _cmd_compact, has_source=False)
    add_command("audit", _cmd_audit, has_source=False).add_argument(
        "layer", choices=_AUDITS
    )

    dashboard_parser = add_command("dashboard", _cmd_dashboard)
    for field in fields(DashboardSettings):
        flag = f"--{field.name.replace('_', '-')}"
        dashboard_parser.add_argument(
            flag,
            type=int,
            default=field.default,
            metavar="N",
            help="default: %(default)s",
        )

    add_command("load-trips", _cmd_load_trips)
    add_command("merge-updates", _cmd_merge_updates)

    stream_parser = add_command("stream", _cmd_stream)
    stream_parser.add_argument("table", choices=live.JOBS)
    stream_parser.add_argument(
        "--interval",
        help="such as '1 minute'; without it the job ends once it has caught up",
    )

    query_parser = add_command("query", _cmd_query, has_source=False, has_target=False)
    input_group = query_parser.add_mutually_exclusive_group(required=True)
    input_group.add_argument("--source", help="folder of the input tables")
    input_group.add_argument(
        "--target",
        help="folder of a warehouse; --set then takes the dashboard's settings",
    )
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="see the list command"
    )
    query_parser.add_argument(
        "--set",
        dest="parameters",
        action="append",
        default=[],
        type=_parse_parameter,
        metavar="NAME=VALUE",
    )
    sql_parser = add_command("sql", _cmd_sql, has_source=False)
    sql_parser.add_argument("statement")
    for subparser in (query_parser, sql_parser):
        subparser.add_argument(
            "--output", help="new folder in which to store the result as Parquet"
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="rows to print without --output"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return 0, or `EXIT_QUALITY_GATE_FAILED` or `EXIT_AUDIT_FAILED` if data checks fail."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(
                f"{name}({', '.join(_get_query_parameters(name))}): {inspect.getdoc(query).splitlines()[0]}"
            )
        return 0
    if args.command == "query":
        valid_params = (
            _get_query_parameters(args.name)
            if args.source
            else [field.name for field in fields(DashboardSettings)]
        )
        if unknown_params := dict(args.parameters).keys() - valid_params:
            parser.error(
                f"{args.name} has no parameter {', '.join(sorted(unknown_params))}; it takes {', '.join(valid_params)}"
            )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("spokeflow").setLevel(logging.INFO)
    return args.run(create_session(), args)

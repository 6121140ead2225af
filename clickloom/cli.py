"""Command-line interface for the three traffic commands and the built-in jobs."""

import argparse
import time
from collections.abc import Callable, Sequence
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.delivery.dry_run import create_dry_run_collector
from clickloom.delivery.outbox import claim_folder
from clickloom.delivery.transport import SECRET_HEADERS, Collector
from clickloom.functions.logic import is_success
from clickloom.operators.expand import build_label_table
from clickloom.plans import all_jobs
from clickloom.session import start_session
from clickloom.sources.exports import LINES_COMPRESSION
from clickloom.sources.files import load_or_compute
from clickloom.sources.stored import StoredTable
from clickloom.sources.tables import stream_files
from clickloom.traffic import (
    TrafficConfig,
    export_traffic,
    send_and_report,
    send_in_background,
)
from clickloom.vocabulary import COMPACT, PRESETS, USER_PREFIX, WIDE, TrafficPreset


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Spark configuration comes from ``spark-submit`` or ``spark-defaults.conf``."""
    arguments = _build_parser().parse_args(argv)
    arguments.command(arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="clickloom", description="App clickstream events on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    export = _add_traffic_options(add_command("export", _export), COMPACT)
    export.add_argument(
        "--compression",
        default=LINES_COMPRESSION,
        help="a codec of Spark's, or none for plain text",
    )
    _add_collector_options(_add_traffic_options(add_command("send", _send), COMPACT))
    _add_collector_options(
        _add_traffic_options(add_command("send-background", _send_background), WIDE)
    )
    add_command("jobs", _list_jobs)
    run = add_command("run", _run_job)
    run.add_argument("job", choices=sorted(all_jobs()), metavar="JOB")
    run.add_argument(
        "--data-dir", required=True, help="the folder that holds the input tables"
    )
    run.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it, a few rows are shown",
    )
    return parser


def _add_traffic_options(
    parser: argparse.ArgumentParser, preset: TrafficPreset
) -> argparse.ArgumentParser:
    parser.add_argument("--output", required=True, help="the folder for the results")
    parser.add_argument("--preset", choices=PRESETS, default=preset.name)
    parser.add_argument(
        "--seed",
        type=int,
        help="by default the base time, so that every run has its own ids",
    )
    parser.add_argument(
        "--base-time",
        type=int,
        help="epoch second at which sessions start; by default, now",
    )
    users_group = parser.add_mutually_exclusive_group()
    users_group.add_argument(
        "--users",
        type=int,
        help="make traffic for users 1 to this number, instead of the preset's",
    )
    users_group.add_argument(
        "--users-table", help="make traffic for every user_no of this Parquet table"
    )
    return parser


def _add_collector_options(parser: argparse.ArgumentParser) -> None:
    target_group = parser.add_mutually_exclusive_group(required=True)
    target_group.add_argument("--url", help="the collector's endpoint")
    target_group.add_argument(
        "--dry-run",
        action="store_true",
        help="rehearse without a network and without pauses",
    )
    parser.add_argument("--header", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument(
        "--secret-header",
        action="append",
        default=[],
        metavar="NAME",
        help="a header to keep secret",
    )
    parser.add_argument(
        "--token-file", type=Path, help="a file that holds the bearer token"
    )
    parser.add_argument(
        "--senders",
        type=int,
        default=1,
        help="parallel senders, each at the preset's pace",
    )
    parser.add_argument(
        "--wave-seconds",
        type=int,
        default=60,
        help="about how often receipts and log are stored",
    )


def _traffic(arguments: argparse.Namespace, now: int) -> TrafficConfig:
    base_time = now if arguments.base_time is None else arguments.base_time
    return TrafficConfig(
        PRESETS[arguments.preset],
        base_time,
        base_time if arguments.seed is None else arguments.seed,
    )


def _build_campaign(
    spark: SparkSession, arguments: argparse.Namespace
) -> dict[str, Any]:
    """Build the send options. A restart reuses the original start time, so it generates the same traffic."""
    traffic = _traffic(
        arguments,
        load_or_compute(
            spark, f"{arguments.output}/started.json", lambda: int(time.time())
        ),
    )
    return {
        "traffic": traffic,
        "collector": _collector(arguments),
        "folder": arguments.output,
        "senders": arguments.senders,
        "wave_events": arguments.senders
        * arguments.wave_seconds
        * 1000
        // traffic.preset.pause_ms,
    }


def _generate_users(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    if arguments.users_table:
        return spark.read.parquet(arguments.users_table)
    num_users = (
        PRESETS[arguments.preset].users if arguments.users is None else arguments.users
    )
    return build_label_table(spark, num_users, USER_PREFIX).selectExpr(
        "label_no as user_no"
    )


def _collector(arguments: argparse.Namespace) -> Collector:
    headers = {
        name: value
        for name, _, value in (header.partition("=") for header in arguments.header)
    }
    if arguments.dry_run:
        return create_dry_run_collector(headers=headers)
    token = arguments.token_file and arguments.token_file.read_text().strip()
    return Collector(
        arguments.url,
        headers,
        token,
        secret_headers=[*SECRET_HEADERS, *arguments.secret_header],
    )


def _export(arguments: argparse.Namespace) -> None:
    """Generate traffic and write it to JSON Lines files without sending it."""
    users = _generate_users(start_session(), arguments)
    traffic = _traffic(arguments, int(time.time()))
    lines = export_traffic(users, traffic, arguments.output, arguments.compression)
    print(f"Exported {lines.count()} events to {arguments.output}")


def _send(arguments: argparse.Namespace) -> None:
    """Generate and send traffic, then write receipts, a log and a report per user."""
    spark = start_session()
    reports = send_and_report(
        _generate_users(spark, arguments), **_build_campaign(spark, arguments)
    )
    delivered_count, event_count = reports.agg(
        F.sum("delivered"), F.sum("events")
    ).first()
    print(f"Delivered {delivered_count or 0} of {event_count or 0} events")


def _send_background(arguments: argparse.Namespace) -> None:
    """Acknowledge immediately, then generate and send traffic as a stream that can be stopped and restarted."""
    spark = start_session()
    users_path = arguments.users_table
    claim_folder(
        spark,
        f"{arguments.output}/users.json",
        {"users": users_path or arguments.users},
    )
    if not users_path:
        users_table = StoredTable(spark, f"{arguments.output}/users")
        users_table.append(_generate_users(spark, arguments), number=0)
        users_path = users_table.commits()[0].path
    users = stream_files(spark, users_path, "user_no bigint")
    submission = send_in_background(users, **_build_campaign(spark, arguments))
    print(submission.status, flush=True)
    delivered_count, event_count = (
        submission.job.finish().agg(F.count_if(is_success()), F.count("*")).first()
    )
    print(f"Delivered {delivered_count} of {event_count} events")


def _list_jobs(arguments: argparse.Namespace) -> None:
    """List the built-in jobs."""
    for name, job in sorted(all_jobs().items()):
        print(f"{name:28} {job.__doc__}")


def _run_job(arguments: argparse.Namespace) -> None:
    """Run a built-in job on a folder containing the standard tables."""
    result = all_jobs()[arguments.job](start_session(), arguments.data_dir)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show()

"""Command-line interface: ``python -m gatebook {report,job,stream} NAME --option value ...``.

Each command maps to a library function, and its options are generated from that function's parameters.
"""

import argparse
import inspect
import logging
import re
import typing
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields
from datetime import datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from gatebook import queries
from gatebook.jobs import (
    accounts,
    compaction,
    erasure,
    exports,
    logs,
    scoring,
    summaries,
)
from gatebook.plans.scratch import scratch_scope
from gatebook.schema import INPUT_SCHEMAS, LOGIN_LOGS
from gatebook.session import build_session
from gatebook.sources.warehouse import Warehouse
from gatebook.streaming import activity, alerts, ingest, upserts
from gatebook.streaming.runner import Destination, read_stream

JOBS = (
    accounts.load_accounts,
    accounts.upsert_accounts,
    accounts.apply_changes,
    accounts.change_credentials,
    accounts.merge_duplicate_accounts,
    accounts.issue_tokens,
    accounts.verify_accounts,
    accounts.apply_lockouts,
    accounts.unlock_accounts,
    accounts.relock_accounts,
    accounts.nightly_account_maintenance,
    accounts.delete_accounts,
    accounts.purge_and_erase,
    erasure.complete_erasure,
    logs.record_login_attempts,
    logs.import_log_export,
    logs.merge_feed_into_log,
    logs.compact_log,
    compaction.compact_login_log,
    compaction.compact_stream_tables,
    summaries.update_daily_summary,
    summaries.update_daily_sketches,
    summaries.store_email_filter,
    exports.export_users,
    exports.export_login_logs,
    exports.export_pseudonymised_log,
    scoring.train_failure_model,
    scoring.score_attempts,
)

STREAMS = (
    ingest.stream_ingest_logins,
    ingest.stream_renumber_logins,
    upserts.stream_contact_upserts,
    upserts.stream_account_login_state,
    activity.stream_login_counts,
    activity.stream_failure_bursts,
    alerts.stream_lockouts,
    alerts.stream_new_address_alerts,
    alerts.stream_changes_without_login,
)

# Input schemas, keyed by the parameter names of the stream functions.
_STREAM_SCHEMAS = {
    "logs": LOGIN_LOGS.schema,
    "feed": INPUT_SCHEMAS["login_feed"],
    "changes": INPUT_SCHEMAS["profile_changes"],
}

_DURATION_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}


def duration(text: str) -> timedelta:
    """Parse a duration such as ``90s``, ``15m``, ``24h`` or ``30d``."""
    match = re.fullmatch(r"(\d+)([smhd])", text)
    if not match:
        raise argparse.ArgumentTypeError(
            f"expected a number and one of s, m, h, d, got {text!r}"
        )
    return timedelta(**{_DURATION_UNITS[match[2]]: int(match[1])})


def secret_file(path: str) -> bytes:
    """Read a secret from a file. Passing it as an argument would expose it in the process list."""
    try:
        return Path(path).read_bytes()
    except OSError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


# Maps each parameter type to its argparse converter and metavar.
_OPTION_TYPES = {
    str: (str, "TEXT"),
    int: (int, "N"),
    float: (float, "X"),
    bytes: (secret_file, "FILE"),
    datetime: (datetime.fromisoformat, "TIME"),
    timedelta: (duration, "DURATION"),
    Warehouse: (str, "FOLDER"),
    DataFrame: (str, "FOLDER"),
}


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per report, job and stream."""
    parser = argparse.ArgumentParser(
        prog="gatebook", description="Load, maintain and analyse accounts and logins."
    )
    groups = parser.add_subparsers(required=True)

    for command in _add_commands(
        groups, "report", "run a named query; changes nothing", queries.get_catalogue()
    ):
        command.add_argument(
            "--save-to",
            metavar="FOLDER",
            help="write Parquet there instead of showing a preview",
        )
        command.set_defaults(run=_run_report)

    for command in _add_commands(
        groups, "job", "run a batch job", {job.__name__: job for job in JOBS}
    ):
        command.set_defaults(run=_call)

    streams = {stream.__name__.removeprefix("stream_"): stream for stream in STREAMS}
    for command in _add_commands(
        groups, "stream", "run a stream over folders of Parquet files", streams
    ):
        command.add_argument("--output", metavar="FOLDER", required=True)
        command.add_argument("--checkpoint", metavar="FOLDER", required=True)
        command.add_argument("--files-per-batch", metavar="N", type=int)
        command.add_argument(
            "--partitions", metavar="N", type=int, help="tasks that hold the state"
        )
        run_mode = command.add_mutually_exclusive_group()
        run_mode.add_argument(
            "--poll",
            metavar="DURATION",
            type=duration,
            help="keep running and look for new files",
        )
        run_mode.add_argument(
            "--final",
            action="store_true",
            help="no more input will come: write all that is held",
        )
        command.set_defaults(run=_call)
    return parser


def _add_commands(
    groups, group: str, summary: str, functions: Mapping[str, Callable]
) -> list[argparse.ArgumentParser]:
    subparsers = groups.add_parser(group, help=summary).add_subparsers(
        required=True, metavar="NAME"
    )
    commands = []
    for name, function in functions.items():
        description = inspect.getdoc(function).replace("``", "")
        command = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        command.set_defaults(function=function)
        for parameter in inspect.signature(function).parameters.values():
            _add_option(command, parameter)
        commands.append(command)
    return commands


def _add_option(command: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    param_type = next(iter(typing.get_args(parameter.annotation)), parameter.annotation)
    if param_type not in _OPTION_TYPES:
        return
    converter, metavar = _OPTION_TYPES[param_type]
    required = parameter.default is parameter.empty
    command.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        type=converter,
        metavar=metavar,
        nargs="+" if typing.get_origin(parameter.annotation) is tuple else None,
        required=required,
        default=argparse.SUPPRESS,
        help=None if required else f"default: {parameter.default}",
    )


def _call(spark: SparkSession, options: argparse.Namespace) -> DataFrame | None:
    """Call the selected function, opening any warehouses and streams specified in its options."""
    option_values = vars(options)
    kwargs = {}
    for name, parameter in inspect.signature(options.function).parameters.items():
        if parameter.annotation is SparkSession:
            kwargs[name] = spark
        elif parameter.annotation is Warehouse:
            kwargs[name] = Warehouse(spark, option_values[name])
        elif parameter.annotation is DataFrame:
            kwargs[name] = read_stream(
                spark,
                option_values[name],
                _STREAM_SCHEMAS[name],
                options.files_per_batch,
            )
        elif parameter.annotation is Destination:
            kwargs[name] = Destination(
                **{
                    field.name: option_values[field.name]
                    for field in fields(Destination)
                }
            )
        elif name in option_values:
            kwargs[name] = option_values[name]
    return options.function(**kwargs)


def _run_report(spark: SparkSession, options: argparse.Namespace) -> None:
    result = _call(spark, options)
    if options.save_to:
        result.write.parquet(options.save_to)
    else:
        result.show(truncate=40)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, then clean up its intermediate tables."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s gatebook: %(message)s")
    logging.getLogger("gatebook").setLevel(logging.INFO)
    with scratch_scope():
        options.run(build_session(), options)

"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import signal
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import is_dataclass, replace
from datetime import date, datetime, timedelta
from types import UnionType
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from tradewind.commands import COMMANDS
from tradewind.jobs import JOBS
from tradewind.session import build_session

JobRegistry = Mapping[str, Callable[..., DataFrame]]

_JOBS_AND_COMMANDS = {**JOBS, **COMMANDS}


def seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


# argparse settings for each parameter type. Parameters of other types are only available from Python.
_OPTION_TYPES = {
    str: {"metavar": "TEXT"},
    int: {"type": int, "metavar": "N"},
    float: {"type": float, "metavar": "NUMBER"},
    bool: {"action": "store_true"},
    date: {"type": date.fromisoformat, "metavar": "DATE"},
    datetime: {"type": datetime.fromisoformat, "metavar": "UTC_TIME"},
    timedelta: {"type": seconds, "metavar": "SECONDS"},
    Mapping[str, int]: {"type": json.loads, "metavar": "JSON"},
}

# Help text by parameter name. A parameter name has the same meaning in every job.
OPTION_HELP = {
    "accuracy": "an estimate is off by at most 1/N of its group",
    "any_account_amount": "payments above this amount raise an alert",
    "batch_size": "most files, or Kafka messages, per micro-batch",
    "by_topic": "days for which the messages of each named topic are kept",
    "checked": "columns whose change opens a new version",
    "column": "column of the table",
    "correction_interval": "how long late rows are gathered before their windows are reported again",
    "count": "suggestions per user",
    "crlf": "records end with CR LF instead of LF",
    "csv_dir": "folder with one subfolder of CSV files per extract",
    "data_dir": "folder of the input tables",
    "days": "days to forecast",
    "duration": "stop following after this long",
    "first_day": "first day to forecast; only earlier days are learned from",
    "folder": "folder of a job's output files",
    "follow": "keep waiting for new data instead of stopping once caught up",
    "gap": "longest pause within a session",
    "home": "folder in which the job keeps its tables and position; without it, each run starts afresh",
    "interval": "time between micro-batches when following",
    "kafka_servers": "Kafka brokers, which then replace the data folder's message log",
    "key": "columns on which rows are merged",
    "keyed": "the folder holds messages with a key and a value",
    "landing_dir": "folder under which CSV files land",
    "lateness": "how far the stream must be past a window before it is reported",
    "limit": "places in the ranking",
    "loaded_at": "time of this load, for reviews that come without that column",
    "location": "folder that holds both warehouses",
    "lookback": "also merge records that are this much older than the table's latest",
    "lookup_file": "CSV file of the lookup, with a header",
    "max_iterations": "most passes of the optimizer; a fit that needs them all is reported",
    "min_failures": "fewest failed payments that are reported",
    "model_dir": "new folder in which the model is saved",
    "new_account_amount": "payments above this amount raise an alert if the account is new",
    "new_account_days": "an account younger than this is new",
    "now": "time as of which messages expire",
    "other_topics": "days for which the messages of all other topics are kept",
    "period": "time that an order has to be paid in",
    "position": "earliest or latest: where a job without a saved position starts",
    "query": "Spark SQL text",
    "refresh": "time between samples",
    "run_times": "times of the runs, each of which sees what had arrived by then",
    "share": "share of a day's events from which a product is trending",
    "silent_windows": "also export a row for every window without events",
    "snapshot_time": "also extend the history, as of this time",
    "strict": "fail the job if a test does not pass",
    "table": "name of the table",
    "test": "not_null or unique",
    "time": "moment to look up",
    "tokenizer": "vocabulary file; a relative path is taken from the folder TOKENIZER_DIR",
    "tolerance": "factor by which a load may differ from the mean and still be normal",
    "topic": "Kafka topic to write to",
    "training_end": "learn from what happened before this time, and score the rest",
    "window": "length of a window",
}


def build_parser(jobs: JobRegistry = _JOBS_AND_COMMANDS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tradewind", description="Commerce analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted(jobs.items()):
        description = inspect.getdoc(job).replace("``", "")
        job_parser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        job_parser.set_defaults(job=job)
        for param_name, param_type, default in _iter_job_parameters(job):
            if is_dataclass(default):
                for field, field_type in get_type_hints(param_type).items():
                    _add_option(job_parser, field, field_type, getattr(default, field))
            else:
                _add_option(job_parser, param_name, param_type, default)
        job_parser.add_argument(
            "--output",
            metavar="FOLDER",
            help="write the whole result to this new Parquet folder",
        )
        job_parser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="N",
            help="rows to print otherwise (default: 20)",
        )
    return parser


def run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    arg_values = vars(args)
    result_df = args.job(
        spark,
        **{
            name: _resolve_option_value(name, default, arg_values)
            for name, _, default in _iter_job_parameters(args.job)
        },
    )
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.show, truncate=False)


def main(
    argv: Sequence[str] | None = None, jobs: JobRegistry = _JOBS_AND_COMMANDS
) -> None:
    args = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tradewind").setLevel(logging.INFO)
    with build_session() as spark:
        # Spark's signal handler would cancel the in-flight micro-batch. Python's lets streaming jobs finish it.
        for stop_signal in (signal.SIGINT, signal.SIGTERM):
            signal.signal(stop_signal, signal.default_int_handler)
        run_job(spark, args)


def _iter_job_parameters(
    job: Callable[..., DataFrame],
) -> Iterator[tuple[str, Any, Any]]:
    """Yield the name, type and default of each job parameter, skipping the leading SparkSession."""
    type_hints = get_type_hints(job)
    for parameter in list(inspect.signature(job).parameters.values())[1:]:
        yield parameter.name, type_hints[parameter.name], parameter.default


def _add_option(
    parser: argparse.ArgumentParser, name: str, param_type: Any, default: Any
) -> None:
    nargs_kwargs = {"nargs": "+"} if get_origin(param_type) is Sequence else {}
    if nargs_kwargs or get_origin(param_type) is UnionType:
        param_type = get_args(param_type)[0]
    if param_type in _OPTION_TYPES:
        required = default is inspect.Parameter.empty
        help_text = OPTION_HELP.get(name, "")
        if not required and default not in (None, False):
            help_text += f" (default: {_format_default(default)})"
        flag = "--" + name.replace("_", "-")
        parser.add_argument(
            flag,
            required=required,
            default=default,
            help=help_text,
            **nargs_kwargs,
            **_OPTION_TYPES[param_type],
        )


def _format_default(default: Any) -> str:
    """Format a default value as it would be passed on the command line."""
    if isinstance(default, tuple):
        return " ".join(map(_format_default, default))
    if isinstance(default, Mapping):
        return json.dumps(default)
    if isinstance(default, timedelta):
        return f"{default.total_seconds():g}"
    return default.isoformat() if isinstance(default, date) else str(default)


def _resolve_option_value(
    name: str, default: Any, arg_values: Mapping[str, Any]
) -> Any:
    if is_dataclass(default):
        return replace(
            default,
            **{
                field: arg_values[field]
                for field in vars(default)
                if field in arg_values
            },
        )
    return arg_values.get(name, default)

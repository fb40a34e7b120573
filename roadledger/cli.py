"""Command-line interface generated from the functions in ``commands``. See ``roadledger <command> --help``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from typing import get_args

from roadledger import catalog
from roadledger.commands import COMMANDS, MODELS, STREAMS
from roadledger.plans.etl import on_time
from roadledger.session import build_session

OPTION_HELP = {
    "archive": "the folder of the cold archive",
    "arrived_before": "leave out trips that arrived at or after this time, to replay a past run",
    "arrived_since": "look only at trips that arrived at or after this time",
    "as_of": "the day or time that the answer is for",
    "compression": "a codec for the archive's files, such as gzip",
    "every": "keep running, with a micro-batch at this interval",
    "export": "a new folder for the result as plain Parquet, once the job has caught up",
    "holdout_start": "learn from what happened before this day and test on the rest",
    "job": "the stream to run",
    "model": "what to predict",
    "name": "a query, as 'list-queries' shows them",
    "now": "the time from which the retention counts back; for 'sql', by default that of the last run",
    "output": "the folder to write to",
    "policy": "what counts as on time",
    "received_since": "skip what was received before this time, as earlier runs have dealt with it",
    "report_date": "the day the reports are for, like 2026-07-01",
    "run_time": "the time that identifies this run, like 2026-07-01T02:00",
    "schema": "the name that analysts put before each table's",
    "seed": "the seed of a query that draws at random",
    "shown_rows": "how many rows to print",
    "since": "the first day to predict",
    "source": "a folder of Parquet tables or, except for streams, a migrated store or a JDBC URL",
    "statement": "the SQL to run",
    "target": "where the tables go",
    "trained": "the folder that 'train' wrote",
    "warehouse": "the warehouse's folder",
}


def _zoneless_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    if timestamp.tzinfo:
        raise argparse.ArgumentTypeError(
            "give the time without a zone, as the tables do"
        )
    return timestamp


_TYPE_PARSERS = {str: str, int: int, date: date.fromisoformat, datetime: _zoneless_time}


def _add_options(parser: argparse.ArgumentParser, command: Callable) -> None:
    choices = {
        "policy": on_time.POLICIES,
        "job": STREAMS,
        "model": MODELS,
        "name": sorted(catalog.queries()),
    }
    for name, parameter in inspect.signature(command).parameters.items():
        if name == "spark":
            continue
        param_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            type=_TYPE_PARSERS[param_type],
            choices=choices.get(name),
            metavar="QUERY" if name == "name" else None,
            required=parameter.default is parameter.empty,
            default=parameter.default,
            help=OPTION_HELP[name],
        )
    parser.set_defaults(command=command)


def _setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    parser = argparse.ArgumentParser(
        prog="roadledger", description="Fleet and delivery analytics on Apache Spark."
    )
    parser.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting; repeatable",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        _add_options(
            subparsers.add_parser(
                name, help=command.__doc__, description=command.__doc__
            ),
            command,
        )
    options = vars(parser.parse_args(argv))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("roadledger").setLevel(logging.INFO)
    command = options.pop("command")
    settings = dict(options.pop("conf"))
    if "spark" in inspect.signature(command).parameters:
        options["spark"] = build_session(settings=settings)
    return command(**options) or 0

"""Run any report or job: ``python -m ledgerloom <name> --extracts DIR --warehouse DIR [options]``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame

from ledgerloom.jobs import (
    accounts,
    cards,
    cash,
    customers,
    deposits,
    guards,
    inserts,
    loans,
    logins,
    merges,
    payments,
)
from ledgerloom.models import anomalies, credit, forecast, segments, tickets
from ledgerloom.plans import (
    audit_trail,
    backfill,
    catalog,
    close,
    ingest,
    load,
    publish,
    refresh,
    replay,
)
from ledgerloom.policy import Limits
from ledgerloom.quality import checks, conversion, quarantine
from ledgerloom.reports import (
    estimates,
    metrics,
    networks,
    portfolio,
    previews,
    standard,
    views,
)
from ledgerloom.session import build_session
from ledgerloom.sources.bank import Bank
from ledgerloom.streaming import live, monitors, postings
from ledgerloom.streaming.feeds import Pace

_MODULES = (
    *(
        standard,
        views,
        metrics,
        previews,
        portfolio,
        networks,
        estimates,
        checks,
        conversion,
        quarantine,
    ),
    *(
        accounts,
        cards,
        cash,
        customers,
        deposits,
        guards,
        inserts,
        loans,
        logins,
        merges,
        payments,
    ),
    *(load, ingest, close, replay, backfill, refresh, publish, catalog, audit_trail),
    *(live, postings, monitors, tickets, credit, segments, forecast, anomalies),
)

# Each public function whose parameters start with (spark, source) is a command; the rest become CLI options.
COMMANDS: dict[str, Callable[..., DataFrame]] = {
    name.replace("_", "-"): function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
}

_LIMITS = inspect.signature(Limits).parameters

_OPTIONS_BY_TYPE: dict[str, dict[str, Any]] = {
    "bool": {"action": argparse.BooleanOptionalAction},
    "int": {"type": int},
    "float": {"type": float},
    "str": {},
    "Sequence[str]": {"nargs": "+"},
    "Decimal": {"type": Decimal},
    "date": {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    "datetime": {"type": datetime.fromisoformat, "metavar": "YYYY-MM-DDTHH:MM"},
    "timedelta": {
        "type": lambda minutes: timedelta(minutes=float(minutes)),
        "metavar": "MINUTES",
    },
}


def _read_key(path: str) -> str:
    return Path(path).read_text().rstrip("\n")


def _add_option(
    subparser: argparse.ArgumentParser, command_name: str, parameter: inspect.Parameter
) -> None:
    if parameter.name == "ssn_key":
        # Read the key from a file to keep it out of process lists and logs. Most inserts have no SSN.
        required = command_name != "insert-rows"
        subparser.add_argument(
            "--ssn-key-file",
            dest="ssn_key",
            type=_read_key,
            required=required,
            metavar="FILE",
        )
    elif parameter.name == "pace":
        subparser.add_argument(
            "--every",
            help='keep running and look for new files this often, such as "30 seconds"',
        )
        subparser.add_argument("--files-per-batch", type=int)
    elif (
        type_name := parameter.annotation.removesuffix(" | None")
    ) in _OPTIONS_BY_TYPE:
        today = datetime.now(UTC).date()
        default = {"as_of": today, "now": datetime.combine(today, time())}.get(
            parameter.name, parameter.default
        )
        kwargs = (
            {"required": True}
            if default is parameter.empty
            else {"default": default, "help": "[%(default)s]"}
        )
        subparser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            **kwargs,
            **_OPTIONS_BY_TYPE[type_name],
        )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ledgerloom", description="Retail-banking reports and jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in COMMANDS.items():
        description = inspect.getdoc(function)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "--extracts",
            metavar="DIR",
            help="folder of the raw <table>.parquet extracts",
        )
        subparser.add_argument(
            "--warehouse",
            metavar="DIR",
            help="folder of the committed tables; without it, a trial",
        )
        subparser.add_argument(
            "--output",
            metavar="DIR",
            help="new folder for the result; without it, a preview",
        )
        for parameter in [
            *inspect.signature(function).parameters.values(),
            *_LIMITS.values(),
        ][2:]:
            _add_option(subparser, name, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    command, extracts, warehouse, output = map(
        options.pop, ("command", "extracts", "warehouse", "output")
    )
    if not (extracts or warehouse):
        parser.error("give --extracts, --warehouse or both")
    if "every" in options:
        options["pace"] = Pace(options.pop("every"), options.pop("files_per_batch"))
    limits = Limits(**{name: options.pop(name) for name in _LIMITS})
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)

    spark = build_session()
    result_df = COMMANDS[command](
        spark, Bank(spark, extracts, warehouse, limits), **options
    )
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(truncate=60)

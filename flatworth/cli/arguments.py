"""Argument definitions for the CLI subcommands."""

import argparse
from datetime import date, datetime

from flatworth.cli import commands, monitors
from flatworth.operators.training_data import WINDOW_DAYS
from flatworth.plans.catalog import PLANS
from flatworth.plans.inputs import LOAD_DATE, RUN_DATE
from flatworth.sources.compaction import TARGET_FILE_BYTES
from flatworth.sources.topics import EARLIEST, LATEST, Position

_DESCRIPTION = """Price recommendations for flats. A TOPIC is kafka://HOST:PORT/NAME or a folder.
A TABLE is db:NAME, in the database that FLATWORTH_DB_URL names, or a folder of Parquet files."""


def _position(text: str) -> Position:
    return text if text in (EARLIEST, LATEST) else int(text)


def _required_option(metavar: str, help_text: str) -> dict:
    return {"required": True, "metavar": metavar, "help": help_text}


_ARGUMENTS = {
    "kind": {"choices": ["listings", "requests"]},
    "name": {
        "choices": sorted(PLANS),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "--topic": _required_option("TOPIC", "the topic to read or write"),
    "--listings-topic": _required_option("TOPIC", "where listings arrive"),
    "--requests-topic": _required_option("TOPIC", "where price requests arrive"),
    "--replies-topic": _required_option("TOPIC", "where replies are published"),
    "--table": _required_option("TABLE", "the listings table"),
    "--replies-table": _required_option("TABLE", "where replies are stored"),
    "--quarantine": _required_option("FOLDER", "where rejected messages are kept"),
    "--checkpoint": _required_option("FOLDER", "where this job records its progress"),
    "--model": _required_option("FOLDER", "the model folder"),
    "--models": _required_option("FOLDER", "the store of model versions"),
    "--spark-ml": _required_option("FOLDER", "the folder of a Spark ML PipelineModel"),
    "--with-indexers": {
        "action": "store_true",
        "help": "keep labels in indexers; fails if they are too many",
    },
    "--trained-on": {
        "metavar": "TABLE",
        "help": "the listings as they were when the model was trained",
    },
    "--mart": _required_option("FOLDER", "the stored mart"),
    "--into": _required_option("FOLDER", "the table that this job keeps"),
    "--data": _required_option("FOLDER", "the folder that holds the tables"),
    "--output": {
        "metavar": "FOLDER",
        "help": "a new folder for the result; by default its first rows are shown",
    },
    "--cadence": {
        "help": "time between batches, such as '1 minute'; by default, stop when nothing is waiting"
    },
    "--retrain-every": {
        "default": "1 hour",
        "help": "least time between trainings (default: %(default)s)",
    },
    "--delay": {
        "default": "30 minutes",
        "help": "how long an hour waits for late messages (default: %(default)s)",
    },
    "--start": {
        "type": _position,
        "default": EARLIEST,
        "help": "earliest (default), latest, or an offset",
    },
    "--date": {
        "type": date.fromisoformat,
        "help": "the load or run date; by default today in UTC",
    },
    "--run-date": {
        "type": date.fromisoformat,
        "help": f"the day that windows count back from (default: {RUN_DATE})",
    },
    "--load-date": {
        "type": date.fromisoformat,
        "help": f"the day that loads are stamped with (default: {LOAD_DATE})",
    },
    "--window-days": {
        "type": int,
        "default": WINDOW_DAYS,
        "help": "days of listings to use (default: %(default)s)",
    },
    "--method": {
        "choices": ["linear", "forest", "boosted"],
        "default": "linear",
        "help": "default: %(default)s",
    },
    "--seed": {
        "type": int,
        "default": 42,
        "help": "the random seed of tree models (default: %(default)s)",
    },
    "--target-bytes": {
        "type": int,
        "default": TARGET_FILE_BYTES,
        "help": "the file size to aim at (default: %(default)s)",
    },
    "--from": {
        "dest": "sent_from",
        "type": datetime.fromisoformat,
        "help": "first sending time, in UTC",
    },
    "--before": {
        "dest": "sent_before",
        "type": datetime.fromisoformat,
        "help": "end of the range, not included",
    },
}
_STREAM_ARGS = ["--checkpoint", "--cadence", "--start"]
_WINDOW_ARGS = ["--date", "--window-days"]
_REPLY_ARGS = ["--replies-topic", "--replies-table", "--quarantine"]
_SERVICE_ARGS = [
    "--listings-topic",
    "--requests-topic",
    "--table",
    "--models",
    *_REPLY_ARGS,
]

_COMMANDS = {
    commands.publish: ["kind", "--table", "--topic"],
    commands.ingest: ["--topic", "--table", "--quarantine", *_STREAM_ARGS, "--date"],
    commands.train: ["--table", "--model", "--method", "--seed", *_WINDOW_ARGS],
    commands.score: ["--topic", "--model", *_REPLY_ARGS, *_STREAM_ARGS, "--date"],
    commands.serve: [
        *_SERVICE_ARGS,
        "--checkpoint",
        "--cadence",
        "--retrain-every",
        "--date",
    ],
    commands.backfill: ["--topic", "--table", "--from", "--before"],
    commands.compact: ["--table", "--target-bytes"],
    commands.refresh_mart: ["--table", "--mart", *_WINDOW_ARGS],
    commands.export_model: ["--model", "--spark-ml", "--with-indexers"],
    commands.import_model: ["--spark-ml", "--model", "--trained-on", *_WINDOW_ARGS],
    commands.plan: ["name", "--data", "--output", "--run-date", "--load-date"],
    monitors.archive: ["--topic", "--into", *_STREAM_ARGS],
    monitors.current_listings: ["--topic", "--into", "--quarantine", *_STREAM_ARGS],
    monitors.layers: ["--table", "--topic", "--into", *_STREAM_ARGS],
    monitors.hourly_prices: ["--topic", "--into", *_STREAM_ARGS],
    monitors.model_error: ["--topic", "--model", "--into", *_STREAM_ARGS],
    monitors.unique_requests: ["--topic", "--into", *_STREAM_ARGS],
    monitors.demand: ["--topic", "--into", "--delay", *_STREAM_ARGS],
    monitors.busiest_addresses: ["--topic", "--into", *_STREAM_ARGS],
    monitors.match_replies: [
        "--requests-topic",
        "--replies-topic",
        "--into",
        *_STREAM_ARGS,
    ],
}


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. The parsed namespace exposes the selected command's handler as ``run``."""
    parser = argparse.ArgumentParser(prog="flatworth", description=_DESCRIPTION)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for handler, arguments in _COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser

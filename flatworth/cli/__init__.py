"""Command-line interface with one subcommand per job."""

import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from flatworth.cli.arguments import build_parser
from flatworth.errors import FlatworthError
from flatworth.session import build_session

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("flatworth").setLevel(logging.INFO)
    try:
        args.run(spark or build_session(f"flatworth {args.command}"), args)
    except FlatworthError as error:
        log.error("%s", error)
        return 1
    return 0

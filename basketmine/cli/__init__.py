"""Command-line interface. Exits with 0 on success, 1 if the job fails and 2 on a usage error."""

import argparse
import logging
import sys
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from basketmine.cli import batch, streams
from basketmine.cli.options import Commands, validate_args
from basketmine.session import get_session


def main(argv: Sequence[str] | None = None) -> int:
    """Run the basketmine CLI and return its exit code."""
    parser = argparse.ArgumentParser(
        prog="basketmine", description="Market-basket analysis and token counting."
    )
    return run_command(parser, [batch.command, streams.command], argv)


def run_command(
    parser: argparse.ArgumentParser,
    registries: Sequence[Commands],
    argv: Sequence[str] | None,
) -> int:
    """Run the subcommand given in ``argv``, print its output paths, and return the exit code."""
    parser.add_argument(
        "--verbose", action="store_true", help="report progress and the methods chosen"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for registry in registries:
        registry.add_to(subparsers)
    args = parser.parse_args(argv)
    try:
        validate_args(args)
    except ValueError as error:
        parser.error(str(error))
    if args.verbose:
        logging.basicConfig(format="%(asctime)s %(message)s")
        logging.getLogger("basketmine").setLevel(logging.INFO)
    try:
        output_paths = args.run(get_session(), args)
    except (
        OSError,
        ValueError,
        RuntimeError,
        PySparkException,
        Py4JJavaError,
    ) as error:
        print(f"{parser.prog} {args.command} failed: {error}", file=sys.stderr)
        return 1
    for path in output_paths:
        print(path)
    return 0

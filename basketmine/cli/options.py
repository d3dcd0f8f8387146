"""Command registration and shared CLI options."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from basketmine.functions.exact import validate_ratio
from basketmine.jobs.mining import BasketInput
from basketmine.sources.results import write_table
from basketmine.sources.store import TableStore
from basketmine.threshold import Threshold

Option = Callable[[ArgumentParser], object]
CommandHandler = Callable[[SparkSession, Namespace], list[str]]


class Commands:
    """Decorator that registers a function as a subcommand. Plain strings declare positional arguments."""

    def __init__(self) -> None:
        self._declared: list[tuple[CommandHandler, tuple[str | Option, ...]]] = []

    def __call__(
        self, *arguments: str | Option
    ) -> Callable[[CommandHandler], CommandHandler]:
        def register(handler: CommandHandler) -> CommandHandler:
            self._declared.append((handler, arguments))
            return handler

        return register

    def add_to(self, subparsers) -> None:
        """Add a subparser for each registered command, named after its handler."""
        for handler, arguments in self._declared:
            parser = subparsers.add_parser(
                handler.__name__.replace("_", "-"),
                help=handler.__doc__,
                description=handler.__doc__,
            )
            parser.set_defaults(run=handler)
            for argument in arguments:
                (option(argument) if isinstance(argument, str) else argument)(parser)


def option(name: str, **kwargs) -> Option:
    """Create a reusable option from ``ArgumentParser.add_argument`` arguments."""
    return lambda parser: parser.add_argument(name, **kwargs)


def basket_input(parser: ArgumentParser) -> None:
    """Add the input path and layout options used to build ``args.source``."""
    parser.add_argument("input", help="text with a basket per line, or a Parquet table")
    parser.add_argument(
        "--basket-col", help="the input is a table, with this basket id"
    )
    parser.add_argument(
        "--item-col", help="the table's column of items, or of lists of items"
    )
    parser.add_argument("--sep", help="split lines of text at this, not at white space")


def threshold(parser: ArgumentParser) -> None:
    """Add the mutually exclusive support and count options used to build ``args.threshold``."""
    group = parser.add_mutually_exclusive_group(required=True)
    group.add_argument(
        "--min-support", type=Fraction, help="least share of the baskets, in (0, 1]"
    )
    group.add_argument("--min-count", type=int, help="least number of baskets")


min_support = option(
    "--min-support",
    type=Fraction,
    required=True,
    help="least share of the baskets, in (0, 1]",
)
min_confidence = option(
    "--min-confidence", type=Fraction, required=True, help="in [0, 1]"
)
export = option(
    "--export",
    help="also write the current result to this new folder, as plain Parquet",
)


def validate_args(args: Namespace) -> None:
    """Combine related options and reject invalid values before Spark starts."""
    if "basket_col" in args:
        args.source = BasketInput(args.input, args.basket_col, args.item_col, args.sep)
    if "min_support" in args:
        args.threshold = Threshold(args.min_support, getattr(args, "min_count", None))
    if "min_confidence" in args:
        validate_ratio("min_confidence", args.min_confidence)


def get_current_table_paths(store: TableStore) -> list[str]:
    """Return the current data directories of all tables in the store."""
    return [path for name in store.names() for path in store.folders(name)]


def export_if_requested(
    read_result: Callable[[], DataFrame], args: Namespace
) -> list[str]:
    """Export the result and return the export path if ``--export`` is set; otherwise return the output path."""
    if args.export is None:
        return [args.output]
    write_table(read_result(), args.export)
    return [args.export]

"""CLI commands for batch jobs."""

import inspect
from argparse import Namespace

from pyspark.sql import SparkSession

from basketmine.cli import options
from basketmine.cli.options import (
    Commands,
    get_current_table_paths,
    export_if_requested,
    option,
)
from basketmine.jobs import mining
from basketmine.jobs.incremental import ItemsetTable
from basketmine.jobs.upkeep import CartTable, WordCountTable
from basketmine.jobs.validation import validate_lines
from basketmine.jobs.word_count import count_words, recount_words
from basketmine.plans import (
    baskets,
    itemsets,
    learning,
    offers,
    pairs,
    passes,
    rules,
    text,
    trends,
    upkeep,
)
from basketmine.sources import files
from basketmine.sources.publish import DEFAULT_RESULTS, finish_publishing, superseded
from basketmine.sources.results import FORMATS, open_results, write_results, write_table
from basketmine.sources.store import TableStore
from basketmine.sources.tables import read_as

REPORTS = {
    name: plan
    for module in (
        text,
        baskets,
        passes,
        itemsets,
        pairs,
        rules,
        offers,
        trends,
        upkeep,
        learning,
    )
    for name, plan in vars(module).items()
    if inspect.isfunction(plan)
    and plan.__module__ == module.__name__
    and not name.startswith("_")
}

command = Commands()

_single_file_option = option(
    "--single-file", action="store_true", help="write one file instead of many"
)
_output_option = option(
    "output", nargs="?", default=DEFAULT_RESULTS, help="default: %(default)s"
)
_overwrite_option = option(
    "--overwrite", action="store_true", help="replace the results of an earlier run"
)
_chunks_option = option(
    "--chunks", type=int, help="least number of chunks; by default it follows the data"
)
_max_len = option("--max-len", type=int, help="most items in a set")
_format_option = option(
    "--format", choices=FORMATS, help="by default that of the input"
)
_delivery_option = option(
    "--delivery", required=True, help="a name for this input; each is merged only once"
)


@command("input", "output", _single_file_option)
def word_count(spark: SparkSession, args: Namespace) -> list[str]:
    """Count tokens in a text file or directory and write the counts to a new directory."""
    return [count_words(spark, args.input, args.output, args.single_file)]


@command(
    "input",
    option("--results", default=DEFAULT_RESULTS, help="default: %(default)s"),
    _single_file_option,
    option(
        "--versions",
        action="store_true",
        help="keep each count as a numbered version within that folder",
    ),
)
def recount(spark: SparkSession, args: Namespace) -> list[str]:
    """Recompute token counts, replacing the previous results."""
    return [
        recount_words(
            spark,
            args.input,
            args.results,
            args.single_file,
            in_place=not args.versions,
        )
    ]


@command(
    options.basket_input,
    "output",
    options.threshold,
    _chunks_option,
    _max_len,
    option(
        "--chunk-by-id",
        action="store_true",
        help="chunk by the id's remainder, not its hash",
    ),
    _overwrite_option,
)
def find_candidates(spark: SparkSession, args: Namespace) -> list[str]:
    """Run the first pass: write candidate itemsets, a superset of the frequent itemsets."""
    kwargs = {
        "n_chunks": args.chunks,
        "chunk_by_id": args.chunk_by_id,
        "overwrite": args.overwrite,
    }
    mining.run_first_pass(
        spark, args.source, args.output, args.threshold, max_len=args.max_len, **kwargs
    )
    return get_current_table_paths(TableStore(spark, args.output))


@command(
    options.basket_input,
    "candidates",
    "output",
    options.threshold,
    option(
        "--candidates-col", default="itemset", help="the candidates' column of lists"
    ),
    _overwrite_option,
)
def evaluate_candidates(spark: SparkSession, args: Namespace) -> list[str]:
    """Run the second pass: count stored candidates over all baskets and write the frequent itemsets."""
    kwargs = {"candidates_col": args.candidates_col, "overwrite": args.overwrite}
    mining.run_second_pass(
        spark, args.source, args.candidates, args.output, args.threshold, **kwargs
    )
    return get_current_table_paths(TableStore(spark, args.output))


@command(
    options.basket_input,
    "output",
    options.threshold,
    _chunks_option,
    _max_len,
    option(
        "--stop-after-first",
        action="store_true",
        help="leave the second pass to a later run",
    ),
)
def mine(spark: SparkSession, args: Namespace) -> list[str]:
    """Run both mining passes, resuming after the last completed pass."""
    kwargs = {
        "n_chunks": args.chunks,
        "stop_after_first": args.stop_after_first,
        "max_len": args.max_len,
    }
    mining.run_both_passes(spark, args.source, args.output, args.threshold, **kwargs)
    return get_current_table_paths(TableStore(spark, args.output))


@command(
    options.basket_input,
    "output",
    options.threshold,
    options.min_confidence,
    _max_len,
    _format_option,
    _overwrite_option,
)
def analyze(spark: SparkSession, args: Namespace) -> list[str]:
    """Mine frequent itemsets and association rules from baskets and store the results."""
    kwargs = {
        "max_len": args.max_len,
        "format": args.format,
        "overwrite": args.overwrite,
    }
    mining.run_analysis(
        spark, args.source, args.output, args.threshold, args.min_confidence, **kwargs
    )
    return get_current_table_paths(TableStore(spark, args.output))


@command(
    options.basket_input,
    _output_option,
    options.threshold,
    options.min_confidence,
    _max_len,
    _format_option,
)
def publish(spark: SparkSession, args: Namespace) -> list[str]:
    """Analyze baskets and publish plain files to OUTPUT/itemsets and OUTPUT/rules, replacing previous results."""
    kwargs = {"max_len": args.max_len, "format": args.format}
    return mining.publish_analysis(
        spark, args.source, args.output, args.threshold, args.min_confidence, **kwargs
    )


@command(_output_option)
def recover(spark: SparkSession, args: Namespace) -> list[str]:
    """Complete the directory swap of an interrupted recount or publish, and list stale paths that can be deleted."""
    finish_publishing(spark, args.output)
    return superseded(spark, args.output)


@command("input", "output", options.min_confidence, _format_option, _overwrite_option)
def derive_rules(spark: SparkSession, args: Namespace) -> list[str]:
    """Derive association rules from a previous job's itemsets using a new confidence threshold."""
    store = open_results(spark, args.output, args.overwrite)
    rules_df = mining.derive_rules_from_results(spark, args.input, args.min_confidence)
    with store.change():
        write_results(store, "rules", rules_df, args.format or "parquet")
    return store.folders("rules")


@command("receipt_lines", "receipts", "products", "output", _overwrite_option)
def validate(spark: SparkSession, args: Namespace) -> list[str]:
    """Split receipt lines into valid records and quarantined records with rejection reasons."""
    tables = map(spark.read.parquet, (args.receipt_lines, args.receipts, args.products))
    validate_lines(*tables, args.output, args.overwrite)
    return get_current_table_paths(TableStore(spark, args.output))


@command("text_lines", "output", _delivery_option, options.export)
def merge_text(spark: SparkSession, args: Namespace) -> list[str]:
    """Merge a Parquet batch of text lines into the word count table."""
    table = WordCountTable(TableStore(spark, args.output))
    table.merge(args.delivery, read_as(spark, args.text_lines, "text_lines"))
    return export_if_requested(table.read, args)


@command(
    options.basket_input,
    "output",
    _delivery_option,
    options.min_support,
    options.export,
)
def merge_baskets(spark: SparkSession, args: Namespace) -> list[str]:
    """Merge a batch of new baskets into the frequent itemset table."""
    table = ItemsetTable(TableStore(spark, args.output), args.min_support)
    table.merge(args.delivery, args.source.read(spark))
    return export_if_requested(table.read, args)


@command(
    "cart_changes",
    "output",
    option("--carts", help="store these carts first"),
    options.export,
)
def merge_changes(spark: SparkSession, args: Namespace) -> list[str]:
    """Apply amendments and cancellations to stored carts."""
    table = CartTable(TableStore(spark, args.output))
    if args.carts is not None:
        table.load(read_as(spark, args.carts, "carts"))
    table.merge(read_as(spark, args.cart_changes, "cart_changes"))
    return export_if_requested(table.read, args)


@command(
    option("name", choices=REPORTS, metavar="name", help="one of: %(choices)s"),
    "data_dir",
    "output",
    option(
        "--keep",
        help="keep the tables or model that the analysis stores in this folder",
    ),
)
def report(spark: SparkSession, args: Namespace) -> list[str]:
    """Run a built-in report on the retail tables and write it as Parquet."""
    plan = REPORTS[args.name]
    kwargs = {} if args.keep is None else {"output": args.keep}
    if kwargs and "output" not in inspect.signature(plan).parameters:
        raise ValueError(f"{args.name} stores nothing that could be kept")
    files.require_path_absent(spark, args.output)
    write_table(plan(spark, args.data_dir, **kwargs), args.output)
    return [args.output]

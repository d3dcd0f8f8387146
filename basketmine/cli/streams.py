"""CLI commands that stream Parquet files from a directory and resume from the checkpoint in their output."""

from argparse import ArgumentParser, Namespace
from datetime import timedelta
from fractions import Fraction

from pyspark.sql import SparkSession
from pyspark.sql.functions import size

from basketmine.cli import options
from basketmine.cli.options import Commands, export_if_requested, option
from basketmine.operators.containment import to_candidates
from basketmine.sources.results import read_results
from basketmine.sources.store import TableStore
from basketmine.sources.tables import read_as, stream_table
from basketmine.streaming.assembly import BasketAssemblyStream
from basketmine.streaming.base import StreamJob
from basketmine.streaming.counts import CandidateCountStream, WordCountStream
from basketmine.streaming.pairs import (
    AmendedPairStream,
    DecayedPairStream,
    HeavyPairStream,
    SlidingPairStream,
)
from basketmine.streaming.rules import OfferStream, RuleStream

command = Commands()


def _add_output_options(parser: ArgumentParser) -> None:
    parser.add_argument("output", help="the folder for the job's tables and checkpoint")
    parser.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    parser.add_argument(
        "--files-per-batch",
        type=int,
        help="by default a batch takes all that has landed",
    )
    parser.add_argument(
        "--state-partitions",
        type=int,
        help="fixed at the first start; about one per core",
    )
    options.export(parser)


def _run_streaming_job(
    spark: SparkSession, args: Namespace, job: StreamJob, *table_names: str
) -> list[str]:
    input_streams = (
        stream_table(spark, getattr(args, name), name, args.files_per_batch)
        for name in table_names
    )
    job.start(
        *input_streams, every=args.every, state_partitions=args.state_partitions
    ).awaitTermination()
    return export_if_requested(job.result, args)


@command("text_lines", _add_output_options)
def stream_word_count(spark: SparkSession, args: Namespace) -> list[str]:
    """Maintain running token counts over a stream of text lines."""
    return _run_streaming_job(
        spark, args, WordCountStream(spark, args.output), "text_lines"
    )


@command("receipts", "receipt_lines", _add_output_options)
def stream_baskets(spark: SparkSession, args: Namespace) -> list[str]:
    """Assemble baskets from streams of receipt headers and receipt lines."""
    return _run_streaming_job(
        spark,
        args,
        BasketAssemblyStream(spark, args.output),
        "receipts",
        "receipt_lines",
    )


@command("carts", "watch_sets", _add_output_options)
def stream_watched(spark: SparkSession, args: Namespace) -> list[str]:
    """Maintain daily counts of watchlist itemsets over a stream of carts."""
    candidates_df = to_candidates(read_as(spark, args.watch_sets, "watch_sets"), "skus")
    return _run_streaming_job(
        spark, args, CandidateCountStream(spark, args.output, candidates_df), "carts"
    )


@command(
    "carts",
    _add_output_options,
    options.min_support,
    options.min_confidence,
    option(
        "--floor",
        type=int,
        default=1,
        help="least count, however few carts there are; default: %(default)s",
    ),
    option("--max-len", type=int, help="most items in a rule"),
)
def stream_rules(spark: SparkSession, args: Namespace) -> list[str]:
    """Maintain exact association rules over a stream of carts."""
    job = RuleStream(
        spark,
        args.output,
        args.min_support,
        args.min_confidence,
        args.floor,
        args.max_len,
    )
    return _run_streaming_job(spark, args, job, "carts")


@command(
    "carts",
    _add_output_options,
    option("--rules", help="publish the rules to one item from this analysis first"),
)
def stream_offers(spark: SparkSession, args: Namespace) -> list[str]:
    """Recommend one offer for each incoming cart."""
    job = OfferStream(spark, args.output)
    if args.rules is not None:
        job.publish(
            read_results(spark, args.rules, "rules").filter(size("consequent") == 1)
        )
    return _run_streaming_job(spark, args, job, "carts")


@command(
    "carts",
    _add_output_options,
    options.threshold,
    option("--weeks", type=int, default=4, help="default: %(default)s"),
)
def stream_sliding_pairs(spark: SparkSession, args: Namespace) -> list[str]:
    """Maintain frequent pairs for each sliding window of carts."""
    return _run_streaming_job(
        spark,
        args,
        SlidingPairStream(spark, args.output, args.threshold, args.weeks),
        "carts",
    )


@command(
    "carts",
    _add_output_options,
    options.min_support,
    option("--half-life-days", type=float, required=True),
)
def stream_decayed_pairs(spark: SparkSession, args: Namespace) -> list[str]:
    """Maintain pair weights that decay exponentially with cart age."""
    job = DecayedPairStream(
        spark, args.output, timedelta(days=args.half_life_days), float(args.min_support)
    )
    return _run_streaming_job(spark, args, job, "carts")


@command(
    "carts",
    _add_output_options,
    options.min_support,
    option("--error", type=Fraction, required=True, help="as a share"),
)
def stream_heavy_pairs(spark: SparkSession, args: Namespace) -> list[str]:
    """Track heavy-hitter pairs over a stream of carts in bounded space."""
    return _run_streaming_job(
        spark,
        args,
        HeavyPairStream(spark, args.output, args.min_support, args.error),
        "carts",
    )


@command("carts", "cart_changes", _add_output_options, options.threshold)
def stream_amended_pairs(spark: SparkSession, args: Namespace) -> list[str]:
    """Maintain the frequent pairs of a cart table from a stream of change events."""
    job = AmendedPairStream(spark, args.output, args.threshold)
    job.load(read_as(spark, args.carts, "carts"))
    return _run_streaming_job(spark, args, job, "cart_changes")


@command("output")
def compact(spark: SparkSession, args: Namespace) -> list[str]:
    """Compact each table's per-batch directories into one. The stream must be stopped first."""
    store = TableStore(spark, f"{args.output}/tables")
    if not store.names():
        raise FileNotFoundError(f"{args.output} holds no stream's tables")
    with store.change():
        for name in store.names():
            if len(store.folders(name)) > 1:
                store.replace(name, store.read(name))
    return options.get_current_table_paths(store)

"""CLI commands for the operators. Commands read and write Parquet, so they can be chained in any order."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from fractions import Fraction
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array
from pyspark.sql.types import ArrayType

from basketmine.cli import run_command
from basketmine.cli.options import Commands, Option, CommandHandler, option
from basketmine.llm import (
    alignment,
    chat,
    decontamination,
    language_id,
    licenses,
    manifest,
    packing,
    quality,
    simhash,
    toxicity,
)
from basketmine.llm.decision_list import DecisionList
from basketmine.llm.license_templates import TEMPLATES
from basketmine.llm.mixing import mix_sources
from basketmine.llm.model_files import load_model, save_model
from basketmine.llm.sharding import write_shards
from basketmine.llm.suffix_dedup import remove_repeats
from basketmine.sources.files import require_path_absent
from basketmine.sources.results import write_table
from basketmine.sources.scratch import materialize, spread
from basketmine.sources.tables import read_as

PipelineStep = Callable[[SparkSession, DataFrame, Namespace], None]

_commands = Commands()
_labels_option = option(
    "--labels", required=True, help="Parquet with doc_id and the label"
)
_model = option(
    "--model", required=True, help="the output of the matching train command"
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    parser = ArgumentParser(
        prog="basketmine.llm", description="Prepare text for training language models."
    )
    return run_command(parser, [_commands], argv)


def step(*options: Option) -> Callable[[PipelineStep], CommandHandler]:
    """Register a command that reads the ``input`` table and writes to ``output``, which must not already exist."""

    def decorator(func: PipelineStep) -> CommandHandler:
        @wraps(func)
        def wrapper(spark: SparkSession, args: Namespace) -> list[str]:
            require_path_absent(spark, args.output)
            func(spark, spread(read_as(spark, args.input, "documents")), args)
            return [args.output]

        return _commands("input", "output", *options)(wrapper)

    return decorator


@step(
    option(
        "--templates",
        help="a folder of more licence texts, each marked up in LABEL.template.txt",
    )
)
def scan_licenses(spark: SparkSession, docs: DataFrame, args: Namespace) -> None:
    """Add a licenses column with the labels of all license names, notices and texts found in each document."""
    templates = TEMPLATES + (
        licenses.read_templates(spark, args.templates) if args.templates else ()
    )
    labels = licenses.license_labels(licenses.scan_licenses("text", templates).matches)
    docs.withColumn("licenses", labels).write.parquet(args.output)


@step()
def train_languages(spark: SparkSession, docs: DataFrame, args: Namespace) -> None:
    """Train and save a language identification model on documents that have a lang label."""
    save_model(spark, language_id.train_languages(docs), args.output)


@step(_model)
def tag_languages(spark: SparkSession, docs: DataFrame, args: Namespace) -> None:
    """Add a language column with the predicted language, its score and a low-confidence flag."""
    model = load_model(spark, language_id.LanguageModel, args.model)
    docs.withColumn("language", model.identify("text")).write.parquet(args.output)


@step(_labels_option)
def train_quality(spark: SparkSession, docs: DataFrame, args: Namespace) -> None:
    """Learn and save rules that reject documents with a quality label of 0."""
    doc_stats = materialize(
        docs.select("doc_id", quality.text_statistics("text").alias("statistics"))
    )
    save_model(
        spark,
        quality.learn_quality_rules(doc_stats, spark.read.parquet(args.labels)),
        args.output,
    )


@step(_model)
def filter_quality(spark: SparkSession, docs: DataFrame, args: Namespace) -> None:
    """Keep documents that pass both the base and the learned quality rules."""
    quality.drop_low_quality(
        docs, load_model(spark, DecisionList, args.model)
    ).write.parquet(args.output)


@step(_labels_option)
def train_toxicity(spark: SparkSession, docs: DataFrame, args: Namespace) -> None:
    """Train and save a toxicity classifier on labeled documents."""
    save_model(
        spark,
        toxicity.train_toxicity(docs, spark.read.parquet(args.labels)),
        args.output,
    )


@step(
    _model,
    option(
        "--max-score",
        type=float,
        default=toxicity.TOXIC_SCORE,
        help="default: %(default)s",
    ),
)
def filter_toxicity(spark: SparkSession, docs: DataFrame, args: Namespace) -> None:
    """Keep documents whose toxicity score is below the threshold."""
    model = load_model(spark, toxicity.ToxicityModel, args.model)
    toxicity.drop_toxic(docs, model, args.max_score).write.parquet(args.output)


@step(
    option("--shingle-words", type=int, default=3, help="default: %(default)s"),
    option(
        "--max-distance",
        type=int,
        default=2,
        help="most differing bits; default: %(default)s",
    ),
)
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, args: Namespace) -> None:
    """Deduplicate by SimHash fingerprint, keeping the first document in each near-duplicate cluster."""
    simhash.drop_near_duplicates(
        docs, args.shingle_words, args.max_distance
    ).write.parquet(args.output)


@step(option("--min-bytes", type=int, default=200, help="default: %(default)s"))
def cut_repeats(spark: SparkSession, docs: DataFrame, args: Namespace) -> None:
    """Remove every long substring that occurs more than once."""
    remove_repeats(docs, args.min_bytes).write.parquet(args.output)


@step(
    option("--benchmark", required=True, help="Parquet with item_id and text"),
    option("--answer-col", help="by default an item's last sentence is its answer"),
)
def decontaminate(spark: SparkSession, docs: DataFrame, args: Namespace) -> None:
    """Drop documents that contain a benchmark item, verbatim or paraphrased."""
    benchmark = spark.read.parquet(args.benchmark)
    decontamination.drop_contaminated(docs, benchmark, args.answer_col).write.parquet(
        args.output
    )


@step(
    option("--tokenizer", required=True, help="a JSON file of the tokenizers library"),
    option(
        "--end-id",
        type=int,
        required=True,
        help="ends each document and pads each sequence",
    ),
    option("--max-tokens", type=int, default=2048, help="default: %(default)s"),
)
def pack(spark: SparkSession, docs: DataFrame, args: Namespace) -> None:
    """Tokenize documents and pack them into padded sequences of token ids."""
    pieces = packing.tokenize_into_pieces(
        docs, args.tokenizer, args.end_id, args.max_tokens
    )
    packed = packing.pack_pieces(pieces, args.max_tokens)
    packing.assemble_sequences(packed, args.end_id, args.max_tokens).write.parquet(
        args.output
    )


@step(option("--shards", type=int, required=True))
def shard(spark: SparkSession, docs: DataFrame, args: Namespace) -> None:
    """Write documents ordered by doc_id to shards of roughly equal byte size."""
    write_shards(docs, args.output, args.shards)


@step()
def format_chats(spark: SparkSession, turns: DataFrame, args: Namespace) -> None:
    """Write one training example per assistant turn from a table with conv_id, turn, role and text."""
    chat.build_reply_examples(turns).write.parquet(args.output)


@step(
    option(
        "--columns",
        nargs="+",
        default=manifest.LEAF_COLUMNS,
        help="what a digest covers; default: %(default)s",
    )
)
def build_manifest(spark: SparkSession, docs: DataFrame, args: Namespace) -> None:
    """Write the Merkle trees of the documents, with the root hash in _manifest.json."""
    manifest.write_manifest(manifest.build_manifest(docs, args.columns), args.output)


@step(
    option("--manifest", required=True, help="the output of build-manifest"),
    option(
        "--root",
        help="the root that the manifest must have, from a place that you trust",
    ),
)
def verify(spark: SparkSession, docs: DataFrame, args: Namespace) -> None:
    """List documents that are altered, missing or added relative to a manifest, and fail if there are any."""
    expected = manifest.read_manifest(spark, args.manifest)
    if args.root not in (None, expected.root):
        raise ValueError(f"the root of {args.manifest} is {expected.root}")
    if n_mismatches := write_table(
        manifest.diff_against_manifest(expected, docs), args.output
    ).count():
        raise ValueError(
            f"{n_mismatches} documents differ from the manifest; they are listed in {args.output}"
        )


@step(
    option(
        "--weight",
        nargs=2,
        action="append",
        required=True,
        metavar=("SOURCE", "WEIGHT"),
        help="once per source",
    ),
    option(
        "--source-col",
        default="source",
        help="a column of names or of lists of names; default: %(default)s",
    ),
    option(
        "--share",
        type=Fraction,
        default=1,
        help="the size of the mix over that of the input; default: 1",
    ),
    option("--max-repeats", type=int, default=3, help="default: %(default)s"),
    option("--seed", type=int, default=0, help="default: %(default)s"),
)
def mix(spark: SparkSession, docs: DataFrame, args: Namespace) -> None:
    """Sample sources according to their weights, writing one row per sampled copy of a document."""
    is_array = isinstance(docs.select(args.source_col).schema[0].dataType, ArrayType)
    sources = args.source_col if is_array else array(args.source_col)
    mixture = mix_sources(
        docs, sources, dict(args.weight), args.share, args.max_repeats, seed=args.seed
    )
    mixture.copies().write.parquet(args.output)


@step(
    option(
        "--tokenizer",
        required=True,
        help="a byte-level BPE, as a JSON file of the tokenizers library",
    ),
    option("--piece-model", required=True, help="a SentencePiece model"),
)
def align_tokens(spark: SparkSession, docs: DataFrame, args: Namespace) -> None:
    """Write the alignment of two tokenizations of each document, and link counts for each pair of token ids."""
    aligned = write_table(
        alignment.align_tokens(docs, args.tokenizer, args.piece_model),
        f"{args.output}/documents",
    )
    alignment.count_links(aligned).write.parquet(f"{args.output}/pairs")

"""Jobs that run the two mining passes, separately or together, and the end-to-end association rule pipeline.

Each job writes ``candidates``, ``itemsets`` or ``rules`` tables to its output directory. Use
``read_results`` to load them.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64
from pyspark.sql.types import ArrayType

from basketmine.functions.exact import Ratio, validate_ratio
from basketmine.operators.baskets import (
    lists_to_baskets,
    get_basket_stats,
    materialize_baskets,
    to_baskets,
    inherit_materialization,
)
from basketmine.operators.chunks import assign_chunks, default_chunk_count
from basketmine.operators.containment import to_candidates
from basketmine.operators.groups import find_local_candidates
from basketmine.operators.itemsets import find_candidates, frequent_itemsets
from basketmine.operators.rules import derive_rules, materialize_itemsets
from basketmine.operators.two_pass import evaluate_candidates
from basketmine.sources.publish import publish, require_only_published_files
from basketmine.sources.results import (
    FORMATS,
    open_results,
    read_results,
    format_result_lines,
    write_results,
)
from basketmine.sources.store import TableStore, is_store
from basketmine.sources.tables import require_columns
from basketmine.sources.text import read_baskets
from basketmine.threshold import Threshold

log = logging.getLogger(__name__)

RULE_COLUMNS = ["antecedent", "consequent", "freq", "support", "confidence", "lift"]


@dataclass(frozen=True)
class BasketInput:
    """The location and layout of a job's input baskets.

    With ``basket_col`` and ``item_col``, the path is a Parquet table with one item or an array of items
    per row. Otherwise it is text with one basket per line, split on whitespace or ``sep``.
    """

    path: str
    basket_col: str | None = None
    item_col: str | None = None
    sep: str | None = None

    def __post_init__(self) -> None:
        if (self.basket_col is None) != (self.item_col is None):
            raise ValueError("a table needs both a basket column and an item column")
        if self.basket_col is not None and self.sep is not None:
            raise ValueError("a separator applies to text, not to a table")

    @property
    def is_text(self) -> bool:
        """Whether the input is text files."""
        return self.basket_col is None

    def result_layout(self, format: str | None) -> tuple[str, str]:
        """Return the output format (the input format by default) and the item separator for text output."""
        if format not in (None, *FORMATS):
            raise ValueError(f"format must be one of {FORMATS}, got {format!r}")
        return (
            (format or "text", self.sep or " ")
            if self.is_text
            else (format or "parquet", ",")
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the baskets and materialize them for reuse across passes."""
        if self.is_text:
            return read_baskets(spark, self.path, self.sep)
        df = spark.read.parquet(self.path)
        require_columns(df, self.basket_col, self.item_col)
        build_baskets = (
            lists_to_baskets
            if isinstance(df.schema[self.item_col].dataType, ArrayType)
            else to_baskets
        )
        return materialize_baskets(build_baskets(df, self.basket_col, self.item_col))


def run_first_pass(
    spark: SparkSession,
    source: BasketInput,
    output: str,
    threshold: Threshold,
    n_chunks: int | None = None,
    chunk_by_id: bool = False,
    overwrite: bool = False,
    max_len: int | None = None,
) -> None:
    """Write distinct ``candidates`` that include every frequent itemset of up to ``max_len`` items.

    With ``chunk_by_id``, chunks are assigned by basket id modulo the chunk count, and the candidates are
    exactly the itemsets that are frequent in at least one chunk, with no limit on their number.
    """
    store = open_results(spark, output, overwrite)
    baskets = source.read(spark)
    if chunk_by_id:
        n_chunks = (
            default_chunk_count(get_basket_stats(baskets).n_baskets)
            if n_chunks is None
            else n_chunks
        )
        chunked = inherit_materialization(
            baskets, assign_chunks(baskets, n_chunks, "basket_id")
        )
        candidates = find_local_candidates(chunked, threshold, max_len)
    else:
        candidates = find_candidates(baskets, threshold, max_len, n_chunks)
    with store.change():
        write_results(store, "candidates", candidates)


def run_second_pass(
    spark: SparkSession,
    source: BasketInput,
    candidates_path: str,
    output: str,
    threshold: Threshold,
    candidates_col: str = "itemset",
    overwrite: bool = False,
) -> None:
    """Count stored candidates over all baskets, and write the frequent ones as ``itemsets``.

    The candidates can be first-pass output or any Parquet table with an array column.
    """
    store = open_results(spark, output, overwrite)
    is_first_pass_output = is_store(spark, candidates_path)
    paths = (
        TableStore(spark, candidates_path).folders("candidates")
        if is_first_pass_output
        else [candidates_path]
    )
    require_columns(spark.read.parquet(*paths), candidates_col)
    baskets = source.read(spark)
    raw_candidates = spark.read.schema(
        f"`{candidates_col}` {dict(baskets.dtypes)['items']}"
    ).parquet(*paths)
    itemsets = evaluate_candidates(
        baskets, to_candidates(raw_candidates, candidates_col), threshold
    )
    with store.change():
        write_results(store, "itemsets", itemsets)


def run_both_passes(
    spark: SparkSession,
    source: BasketInput,
    output: str,
    threshold: Threshold,
    n_chunks: int | None = None,
    stop_after_first: bool = False,
    max_len: int | None = None,
) -> list[str]:
    """Mine ``itemsets`` as a resumable job, and return the names of the tables written.

    Each pass is checkpointed with a fingerprint of the basket contents and mining parameters, and is
    skipped only if it already completed with the same fingerprint.
    """
    store = TableStore(spark, output)
    baskets = source.read(spark)
    n_baskets = get_basket_stats(baskets).n_baskets
    checksum = baskets.agg(F.sum(xxhash64("items").cast("decimal(38,0)"))).first()[0]
    min_count = threshold.count_for(n_baskets)
    fingerprint = f"baskets={n_baskets} checksum={checksum} min_count={min_count} max_len={max_len}"
    passes = {
        "candidates": lambda: find_candidates(baskets, threshold, max_len, n_chunks)
    }
    if not stop_after_first:
        passes["itemsets"] = lambda: evaluate_candidates(
            baskets, store.read("candidates"), threshold
        )
    written_tables = []
    for name, run_pass in passes.items():
        if store.has(name) and store.properties.get("fingerprint") == fingerprint:
            log.info("Reusing the %s in %s", name, output)
            continue
        result = run_pass()
        with store.change():
            store.drop("itemsets")
            write_results(store, name, result)
            store.properties["fingerprint"] = fingerprint
        written_tables.append(name)
    return written_tables


def analyze_baskets(
    baskets: DataFrame,
    threshold: Threshold,
    min_confidence: Ratio,
    max_len: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return the frequent itemsets and association rules for the given baskets."""
    validate_ratio("min_confidence", min_confidence)
    itemsets = materialize_itemsets(frequent_itemsets(baskets, threshold, max_len))
    return itemsets, derive_rules(itemsets, min_confidence).select(RULE_COLUMNS)


def write_analysis(
    store: TableStore,
    itemsets: DataFrame,
    rules: DataFrame,
    format: str = "parquet",
    sep: str = ",",
) -> None:
    """Write ``itemsets`` and ``rules`` in a single transaction."""
    with store.change():
        write_results(store, "itemsets", itemsets, format, sep)
        write_results(store, "rules", rules, format, sep)


def run_analysis(
    spark: SparkSession,
    source: BasketInput,
    output: str,
    threshold: Threshold,
    min_confidence: Ratio,
    max_len: int | None = None,
    format: str | None = None,
    overwrite: bool = False,
) -> None:
    """Read baskets, mine them and write ``itemsets`` and ``rules``, in the input format by default.

    Text output joins the items of each itemset with the input's separator.
    """
    validate_ratio("min_confidence", min_confidence)
    store = open_results(spark, output, overwrite)
    itemsets, rules = analyze_baskets(
        source.read(spark), threshold, min_confidence, max_len
    )
    write_analysis(store, itemsets, rules, *source.result_layout(format))


def publish_analysis(
    spark: SparkSession,
    source: BasketInput,
    output: str,
    threshold: Threshold,
    min_confidence: Ratio,
    max_len: int | None = None,
    format: str | None = None,
) -> list[str]:
    """Like ``run_analysis``, but write to the fixed paths ``output/itemsets`` and ``output/rules`` and return them.

    Previous results are fully replaced, only on success and regardless of which process wrote them; see ``publish``.
    """
    format, sep = source.result_layout(format)
    require_only_published_files(spark, output)
    tables = dict(
        zip(
            ("itemsets", "rules"),
            analyze_baskets(source.read(spark), threshold, min_confidence, max_len),
        )
    )
    if format == "text":
        tables = {
            name: format_result_lines(table, sep) for name, table in tables.items()
        }
    publish(spark, output, tables, format)
    return [f"{output}/{name}" for name in tables]


def derive_rules_from_results(
    spark: SparkSession, path: str, min_confidence: Ratio
) -> DataFrame:
    """Derive association rules at ``min_confidence`` from the ``itemsets`` that a previous job wrote as Parquet."""
    itemsets = read_results(spark, path, "itemsets")
    if not isinstance(itemsets.schema["itemset"].dataType, ArrayType):
        raise ValueError(f"the itemsets in {path} are text; rules need them as Parquet")
    return derive_rules(itemsets, min_confidence).select(RULE_COLUMNS)

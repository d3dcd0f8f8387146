"""The individual stages of two-pass itemset mining, and the jobs that run them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from basketmine.jobs.mining import (
    BasketInput,
    run_both_passes,
    run_first_pass,
    run_second_pass,
)
from basketmine.operators import chunks, containment, counting, groups
from basketmine.operators.sketches import estimate_candidate_reach
from basketmine.plans.common import (
    ITEMSET_COLUMNS,
    load_cart_baskets,
    format_output,
    load_header_baskets,
    load_receipt_baskets,
    get_receipt_input,
    load_watched_itemsets,
)
from basketmine.sources.results import read_results
from basketmine.sources.scratch import materialize, scratch_path
from basketmine.sources.tables import table_path
from basketmine.threshold import Threshold

_SUPPORT_THRESHOLD = Threshold(0.005)


def assign_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically assign each receipt to one of 16 balanced chunks and report its item count."""
    chunked_baskets = chunks.assign_chunks(load_receipt_baskets(spark, data_dir), 16)
    return chunked_baskets.select(
        col("basket_id").alias("receipt_id"), size("items").alias("n_items"), "chunk_id"
    )


def chunk_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chunk's receipt count and local minimum count for a global support of 0.5%."""
    receipts = load_receipt_baskets(spark, data_dir).select("basket_id")
    return chunks.chunk_thresholds(_chunk_by_id(receipts), _SUPPORT_THRESHOLD)


def local_frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the locally frequent itemsets and their counts for each chunk of receipts."""
    local_itemsets = groups.local_itemsets(
        _chunk_by_id(load_receipt_baskets(spark, data_dir)), _SUPPORT_THRESHOLD
    )
    return format_output(local_itemsets, "chunk_id", "itemset", "freq")


def false_candidate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count false positives (first-pass candidates rejected by the second pass) by itemset size."""
    return groups.audit_candidates(
        _chunk_by_id(load_receipt_baskets(spark, data_dir)), _SUPPORT_THRESHOLD
    )


def find_candidates_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the first pass on the receipts at 0.5% support and return the stored candidates."""
    output = output or scratch_path(spark, "candidates")
    run_first_pass(
        spark, get_receipt_input(data_dir), output, _SUPPORT_THRESHOLD, chunk_by_id=True
    )
    return format_output(
        read_results(spark, output, "candidates"), "itemset", "n_items"
    )


def match_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each web order to every watched itemset it contains."""
    matches = containment.match_candidates(
        load_cart_baskets(spark, data_dir), load_watched_itemsets(spark, data_dir)
    )
    return format_output(
        matches.withColumnRenamed("basket_id", "cart_id"),
        "cart_id",
        "itemset",
        "n_items",
    )


def candidate_counts_by_chunk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each watched itemset per chunk of receipts, omitting zero counts."""
    counts = counting.count_by_chunk(
        _chunk_by_id(load_receipt_baskets(spark, data_dir)),
        load_watched_itemsets(spark, data_dir),
    )
    return format_output(counts, "chunk_id", "itemset", "freq")


def count_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the receipts containing each watched itemset, including zero counts."""
    counts = counting.count_candidates(
        load_receipt_baskets(spark, data_dir), load_watched_itemsets(spark, data_dir)
    )
    return format_output(counts, "itemset", "freq")


def approx_candidate_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the receipt count and approximate distinct shopper count for each watched itemset that was purchased."""
    baskets = load_header_baskets(spark, data_dir, "shopper_id")
    reach = estimate_candidate_reach(
        baskets, load_watched_itemsets(spark, data_dir), "shopper_id"
    )
    return format_output(
        reach.withColumnRenamed("est_owners", "est_shoppers"),
        "itemset",
        "freq",
        "est_shoppers",
    )


def evaluate_candidates_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the second pass on the watched itemsets at 0.2% support and return the stored frequent itemsets."""
    output = output or scratch_path(spark, "itemsets")
    candidates_path = table_path(data_dir, "watch_sets")
    run_second_pass(
        spark,
        get_receipt_input(data_dir),
        candidates_path,
        output,
        Threshold(0.002),
        candidates_col="skus",
    )
    return format_output(read_results(spark, output, "itemsets"), *ITEMSET_COLUMNS)


def two_pass_mining_restart(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Mine web orders at 0.5% support, stopping after the first pass and resuming from its stored candidates."""
    output = output or scratch_path(spark, "mining")
    cart_input = BasketInput(table_path(data_dir, "carts"), "cart_id", "skus")
    run_both_passes(
        spark, cart_input, output, _SUPPORT_THRESHOLD, stop_after_first=True
    )
    run_both_passes(spark, cart_input, output, _SUPPORT_THRESHOLD)
    return format_output(read_results(spark, output, "itemsets"), *ITEMSET_COLUMNS)


def _chunk_by_id(baskets: DataFrame) -> DataFrame:
    """Assign chunks by basket ID modulo the chunk count, so other tools can reproduce the assignment."""
    baskets = materialize(baskets)
    return chunks.assign_chunks(
        baskets, chunks.default_chunk_count(baskets.count()), by="basket_id"
    )

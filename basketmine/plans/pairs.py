"""Product pair mining and co-purchase graph analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, get, log2, size

from basketmine.functions.exact import at_least, product
from basketmine.operators import affinity, graph, pairs, sketches
from basketmine.operators.baskets import to_baskets
from basketmine.plans.common import (
    PAIR_SKUS,
    load_cart_baskets,
    load_item_departments,
    load_receipt_baskets,
    load_watched_itemsets,
)
from basketmine.sources.results import write_table
from basketmine.sources.scratch import scratch_path
from basketmine.sources.tables import read_table
from basketmine.threshold import Threshold


def frequent_pairs(
    spark: SparkSession, data_dir: str, n_buckets: int | None = None
) -> DataFrame:
    """Find pairs in at least 0.01% of receipts (minimum two); ``n_buckets`` only affects performance."""
    return _with_support(
        pairs.frequent_pairs(
            load_receipt_baskets(spark, data_dir), Threshold(0.0001, floor=2), n_buckets
        )
    )


def hash_pruned_cart_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs in at least 0.02% of web orders (minimum two), counting only pairs in frequent hash buckets."""
    baskets = load_cart_baskets(spark, data_dir)
    return _with_support(
        pairs.frequent_pairs(baskets, Threshold(0.0002, floor=2), n_buckets="auto")
    )


def order_part_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of warehouse parts that co-occur in at least two orders."""
    baskets = to_baskets(
        read_table(spark, data_dir, "lineitem"), "l_orderkey", "l_partkey"
    )
    part_pairs = pairs.frequent_pairs(baskets, Threshold(min_count=2))
    return part_pairs.select(
        col("item_a").alias("part_a"), col("item_b").alias("part_b"), "freq"
    )


def substitute_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely substitutes: pairs of frequent products in the same category with a lift of at most 0.5."""
    item_categories = (
        read_table(spark, data_dir, "products")
        .select("sku", "category_id")
        .toDF("item", "group")
    )
    substitutes = affinity.find_negatively_associated_pairs(
        load_receipt_baskets(spark, data_dir),
        item_categories,
        Threshold(0.01),
        max_lift=0.5,
    )
    substitutes = substitutes.select(
        "item_a",
        "item_b",
        col("group").alias("category_id"),
        "freq",
        "expected",
        "lift",
    )
    return substitutes.withColumnsRenamed(PAIR_SKUS)


def significant_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test pairs in at least 0.1% of receipts for statistical significance at a 1% false discovery rate."""
    tested_pairs = affinity.with_significance(
        pairs.frequent_pairs(load_receipt_baskets(spark, data_dir), Threshold(0.001)),
        0.01,
    )
    return tested_pairs.select(
        "item_a", "item_b", "freq", "chi_square", "is_significant"
    ).withColumnsRenamed(PAIR_SKUS)


def size_adjusted_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute raw lift and lift stratified by basket size for pairs in at least 0.1% of receipts.

    Large baskets are more likely to contain any product, which inflates the lift of unrelated pairs.
    """
    baskets = load_receipt_baskets(spark, data_dir).withColumn(
        "size_class", floor(log2(size("items") + 0.5))
    )
    stratified_pairs = affinity.find_stratified_pairs(
        baskets, "size_class", Threshold(0.001)
    )
    return stratified_pairs.withColumnsRenamed(PAIR_SKUS)


def bought_together_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's top five co-purchases by Jaccard similarity, requiring at least three shared receipts."""
    return affinity.get_top_partners(
        _build_product_edges(spark, data_dir), 5
    ).withColumnRenamed("item", "sku")


def approx_pair_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate counts for the watched pairs from a stored sketch built independently of the watchlist."""
    sketch = sketches.build_pair_sketch(load_receipt_baskets(spark, data_dir))
    stored_sketch = write_table(sketch, output or scratch_path(spark, "pair-sketch"))
    watched_pairs = load_watched_itemsets(spark, data_dir).filter(size("itemset") == 2)
    watched_pairs = watched_pairs.select(
        get("itemset", 0).alias("item_a"), get("itemset", 1).alias("item_b")
    )
    return sketches.estimate_pair_counts(
        stored_sketch, watched_pairs
    ).withColumnsRenamed(PAIR_SKUS)


def approx_similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs with Jaccard similarity >= 0.3 among products in at least five receipts; a few may be missed."""
    similar_pairs = sketches.find_similar_items(
        load_receipt_baskets(spark, data_dir), min_count=5, min_jaccard=0.3
    )
    return similar_pairs.withColumnsRenamed(PAIR_SKUS)


def product_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of the co-purchase graph, using edges with Jaccard similarity >= 0.05."""
    union_count = col("freq_a") + col("freq_b") - col("freq")
    # Jaccard similarity >= 0.05 implies all-confidence >= 0.05, so pairs can be pruned early on all-confidence.
    strong_edges = _build_product_edges(
        spark, data_dir, min_all_confidence=0.05
    ).filter(at_least("freq", 0.05, union_count))
    return graph.connected_components(strong_edges).withColumnRenamed("item", "sku")


def product_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each product's centrality in the co-purchase graph with 20 iterations of PageRank."""
    return graph.pagerank(
        _build_product_edges(spark, data_dir), n_iterations=20
    ).withColumnRenamed("item", "sku")


def product_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect product communities using edges with a lift of at least 2, and add each product's department."""
    has_min_lift = at_least(
        product("freq", "n_baskets"), 2, product("freq_a", "freq_b")
    )
    return (
        graph.detect_communities(
            _build_product_edges(spark, data_dir).filter(has_min_lift)
        )
        .join(load_item_departments(spark, data_dir), "item", "left")
        .select(col("item").alias("sku"), "total_weight", "department_id", "community")
    )


def _with_support(pair_counts: DataFrame) -> DataFrame:
    support = (col("freq") / col("n_baskets")).alias("support")
    return pair_counts.select("item_a", "item_b", "freq", support).withColumnsRenamed(
        PAIR_SKUS
    )


def _build_product_edges(
    spark: SparkSession, data_dir: str, min_all_confidence: float = 0
) -> DataFrame:
    baskets = load_receipt_baskets(spark, data_dir)
    return pairs.frequent_pairs(
        baskets, Threshold(min_count=3), min_all_confidence=min_all_confidence
    )

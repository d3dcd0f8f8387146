"""Plans for mining product itemsets by support, utility, all-confidence or coverage."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    collect_set,
    concat,
    explode_outer,
    lit,
    size,
    sort_array,
    transform,
    zeroifnull,
)

from basketmine.models.zones import assign_zones
from basketmine.operators import itemsets as mining
from basketmine.operators.anchored import mine_all_confidence_itemsets
from basketmine.operators.assortment import choose_assortment
from basketmine.operators.baskets import materialize_baskets, to_baskets
from basketmine.operators.borders import find_negative_border, find_closed_itemsets
from basketmine.operators.cover import build_code_table, compute_greedy_cover
from basketmine.operators.taxonomy import (
    build_category_lineage,
    mine_generalized_itemsets,
)
from basketmine.operators.utility import (
    compute_basket_values,
    mine_high_utility_itemsets,
)
from basketmine.plans.common import (
    ITEMSET_COLUMNS,
    load_cart_baskets,
    format_output,
    load_order_baskets,
    load_receipt_baskets,
    load_shopper_purchases,
)
from basketmine.sources.scratch import materialize
from basketmine.sources.tables import read_table
from basketmine.threshold import Threshold

_LOW_SUPPORT = Threshold(0.002)


def frequent_itemsets(
    spark: SparkSession,
    data_dir: str,
    threshold: Threshold = _LOW_SUPPORT,
    max_len: int | None = None,
) -> DataFrame:
    """Mine frequent product itemsets from receipts, with a default minimum support of 0.2%."""
    return format_output(
        mining.frequent_itemsets(
            load_receipt_baskets(spark, data_dir), threshold, max_len
        ),
        *ITEMSET_COLUMNS,
    )


def brand_itemsets(
    spark: SparkSession, data_dir: str, method: str = "auto"
) -> DataFrame:
    """Mine brand itemsets at 0.2% support from warehouse orders, a dense dataset with few distinct items."""
    itemsets = mining.frequent_itemsets(
        load_order_baskets(spark, data_dir, "p_brand"), _LOW_SUPPORT, method=method
    )
    return format_output(itemsets, *ITEMSET_COLUMNS)


def brand_itemsets_fp_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``brand_itemsets`` with MLlib's FP-growth. The FP-trees stay small because there are few distinct items."""
    return brand_itemsets(spark, data_dir, method="fpgrowth")


def levelwise_cart_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine itemsets at 1% support from web orders, with one pass per itemset size and no chunking."""
    itemsets = mining.frequent_itemsets(
        load_cart_baskets(spark, data_dir), Threshold(0.01), method="levelwise"
    )
    return format_output(itemsets, *ITEMSET_COLUMNS)


def sampled_frequent_itemsets(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Mine itemsets at 1% support from a sample of about 50,000 receipts, as a quick preview."""
    lines = mining.sample_baskets(
        read_table(spark, data_dir, "receipt_lines"), "receipt_id", 50_000, seed
    )
    itemsets = mining.frequent_itemsets(
        to_baskets(lines, "receipt_id", "sku"), Threshold(0.01)
    )
    return format_output(
        itemsets.withColumnRenamed("support", "est_support"),
        "itemset",
        "n_items",
        "est_support",
    )


def negative_border(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimal infrequent itemsets at 0.5% support, with each one's shortfall in receipts."""
    border = find_negative_border(
        load_receipt_baskets(spark, data_dir), Threshold(0.005)
    )
    return format_output(border, "itemset", "n_items", "freq", "shortfall")


def closed_and_maximal_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closed itemsets at 0.2% support, from which every frequent itemset's count can be derived."""
    closed = find_closed_itemsets(
        mining.frequent_itemsets(load_receipt_baskets(spark, data_dir), _LOW_SUPPORT)
    )
    return format_output(closed, "itemset", "n_items", "freq", "is_maximal")


def top_k_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 1,000 most frequent product combinations, without requiring a support threshold."""
    top_itemsets = mining.find_top_itemsets(load_receipt_baskets(spark, data_dir), 1000)
    return format_output(
        top_itemsets.withColumn("set_rank", col("set_rank").cast("int")),
        "itemset",
        "set_rank",
        "n_items",
        "freq",
    )


def high_revenue_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine itemsets of up to three products that account for at least 0.5% of revenue."""
    lines = read_table(spark, data_dir, "receipt_lines").select(
        "receipt_id", "line_no", "sku", "amount_cents"
    )
    itemsets = mine_high_utility_itemsets(
        lines.distinct(), "receipt_id", "sku", "amount_cents", 0.005, max_len=3
    )
    columns = ["itemset", "freq", "revenue_cents", "revenue_share"]
    return format_output(itemsets.toDF(*columns), *columns)


def itemset_basket_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean receipt total per itemset at 0.5% support, to find those linked to high-value baskets."""
    lines = read_table(spark, data_dir, "receipt_lines").select(
        "receipt_id", "line_no", "sku", "amount_cents"
    )
    baskets = materialize(
        lines.distinct()
        .groupBy(col("receipt_id").alias("basket_id"))
        .agg(
            sort_array(collect_set("sku")).alias("items"),
            zeroifnull(F.sum("amount_cents")).alias("total"),
        )
    )
    basket_values = compute_basket_values(
        baskets, mining.frequent_itemsets(baskets, Threshold(0.005)), "total"
    )
    return format_output(
        basket_values.withColumnRenamed("mean_value", "mean_cents"),
        "itemset",
        "freq",
        "mean_cents",
        "value_index",
    )


def rare_tight_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine itemsets that appear on at least five receipts and have an all-confidence of at least 0.5."""
    itemsets = mine_all_confidence_itemsets(
        load_receipt_baskets(spark, data_dir), min_count=5, min_all_confidence=0.5
    )
    return format_output(itemsets, "itemset", "n_items", "freq", "all_confidence")


def cross_level_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine itemsets of up to three products (``s:``) and categories (``c:``) at 2% support from receipts."""

    def add_prefix(prefix: str, value: Column | str) -> Column:
        return concat(lit(prefix), value)

    categories = build_category_lineage(
        read_table(spark, data_dir, "categories")
    ).select(
        "category_id",
        transform("lineage", lambda node: add_prefix("c:", node)).alias("ancestors"),
    )
    category_item = add_prefix("c:", "category_id")
    ancestors = (
        read_table(spark, data_dir, "products")
        .join(categories, "category_id")
        .select(add_prefix("s:", "sku").alias("item"), "ancestors")
        .union(
            categories.select(category_item, array_remove("ancestors", category_item))
        )
    )
    lines = read_table(spark, data_dir, "receipt_lines")
    basket_items = lines.select(
        col("receipt_id").alias("basket_id"), add_prefix("s:", "sku").alias("item")
    )
    return format_output(
        mine_generalized_itemsets(basket_items, ancestors, Threshold(0.02), max_len=3),
        *ITEMSET_COLUMNS,
    )


def shopper_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine pairs and triples bought by at least 5% of shoppers, across all visits in store and online."""
    online_purchases = read_table(spark, data_dir, "carts").select(
        "shopper_id", explode_outer("skus").alias("sku")
    )
    # Deduplicate on (shopper_id, sku) first so that high-volume shoppers do not skew the basket aggregation.
    purchases = (
        load_shopper_purchases(spark, data_dir)
        .drop("bought_at")
        .unionByName(online_purchases)
        .distinct()
    )
    itemsets = mining.frequent_itemsets(
        to_baskets(purchases, "shopper_id", "sku"), Threshold(0.05), max_len=3
    )
    return format_output(itemsets.filter(size("itemset") > 1), *ITEMSET_COLUMNS)


def compressing_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a small code table of the frequent itemsets that best compress the receipts."""
    baskets = materialize_baskets(load_receipt_baskets(spark, data_dir))
    code_table = build_code_table(
        baskets, mining.frequent_itemsets(baskets, _LOW_SUPPORT)
    )
    return format_output(
        code_table,
        "itemset",
        "n_items",
        "freq",
        "usage",
        "bits_saved",
        "compression_ratio",
        "set_rank",
    )


def greedy_basket_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select 20 products for a leaflet, each covering the most web orders not yet covered."""
    return compute_greedy_cover(
        load_cart_baskets(spark, data_dir), 20
    ).withColumnRenamed("item", "sku")


def depot_assortment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 500 products for a small depot so that many web orders can be fulfilled completely."""
    return choose_assortment(load_cart_baskets(spark, data_dir), 500).withColumnRenamed(
        "item", "sku"
    )


def picking_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign all products to eight load-balanced warehouse zones so that each web order spans few zones."""
    return assign_zones(load_cart_baskets(spark, data_dir), 8).withColumnRenamed(
        "item", "sku"
    )

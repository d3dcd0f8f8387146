"""Apply association rules to individual baskets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_remove,
    col,
    concat,
    element_at,
    explode,
    size,
)

from basketmine.functions import utc
from basketmine.operators.allocation import allocate
from basketmine.operators.baskets import materialize_baskets, to_baskets, with_headers
from basketmine.operators.itemsets import frequent_itemsets
from basketmine.operators.pairs import frequent_pairs
from basketmine.operators.recommend import (
    find_rule_violations,
    compute_hit_rates,
    recommend,
)
from basketmine.operators.rules import derive_rules, lift_at_least, derive_pair_rules
from basketmine.operators.skew import join_lookup
from basketmine.plans.common import (
    TRAINING_END,
    load_cart_baskets,
    load_receipt_baskets,
)
from basketmine.sources.scratch import materialize
from basketmine.sources.tables import read_table
from basketmine.threshold import Threshold


def rule_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to three products per web order, using rules mined from store receipts."""
    itemsets = frequent_itemsets(
        load_receipt_baskets(spark, data_dir), Threshold(0.005)
    )
    rules = derive_rules(itemsets, 0.3, single_consequent=True).filter(lift_at_least(2))
    return recommend(load_cart_baskets(spark, data_dir), rules, 3).toDF(
        "cart_id", "offer_rank", "sku", "score"
    )


def recommendation_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often pair rules trained on earlier orders predict the last product added to a later order."""
    baskets = load_cart_baskets(spark, data_dir, "ordered_at", "skus")
    is_training = col("ordered_at") < utc.start_of_day(TRAINING_END)
    training_baskets = baskets.filter(is_training).select("basket_id", "items")
    held_out_item = element_at(array_compact("skus"), -1)
    test_baskets = baskets.filter(~is_training & (size("items") > 1)).select(
        "basket_id",
        array_remove("items", held_out_item).alias("items"),
        held_out_item.alias("hidden"),
    )
    return compute_hit_rates(
        test_baskets,
        derive_pair_rules(frequent_pairs(training_baskets, Threshold(min_count=3))),
        [1, 3, 10],
    )


def rule_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find possible missed scans: receipts missing a product that a rule predicts with at least 90% confidence."""
    baskets = materialize_baskets(load_receipt_baskets(spark, data_dir))
    rules = derive_rules(
        frequent_itemsets(baskets, Threshold(0.005)), 0.9, single_consequent=True
    )
    return find_rule_violations(baskets, rules).toDF(
        "receipt_id", "missing_sku", "n_rules", "confidence"
    )


def rule_coupon_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate coupons for products a shopper has never bought but that rules predict from their purchase history.

    Coupons are allocated in descending order of confidence. Each shopper gets at most two, and each product's
    supply covers 2% of shoppers.
    """
    baskets = materialize_baskets(load_receipt_baskets(spark, data_dir))
    rules = materialize(
        derive_rules(
            frequent_itemsets(baskets, Threshold(0.005)), 0.3, single_consequent=True
        )
    )
    receipt_shoppers = (
        read_table(spark, data_dir, "receipts")
        .select("receipt_id", "shopper_id")
        .dropna()
    )
    coupons_per_item = Threshold(0.02).count_for(
        receipt_shoppers.select("shopper_id").distinct().count()
    )
    # Only products that appear in a rule matter; filtering to them bounds the basket size of the most active shopper.
    rule_items = rules.select(
        explode(concat("antecedent", "consequent")).alias("item")
    ).distinct()
    purchases = with_headers(baskets, receipt_shoppers, "receipt_id").select(
        "shopper_id", explode("items").alias("item")
    )
    shopper_baskets = to_baskets(
        join_lookup(purchases, rule_items, "item", "left_semi"), "shopper_id", "item"
    )
    candidates = find_rule_violations(shopper_baskets, rules).withColumnRenamed(
        "confidence", "score"
    )
    return allocate(candidates, per_basket=2, per_item=coupons_per_item).toDF(
        "shopper_id", "sku", "score"
    )

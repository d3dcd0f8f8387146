"""Association rule mining and evaluation."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    get,
    lit,
    rint,
    sort_array,
    split,
    try_divide,
    when,
)

from basketmine.functions.exact import at_least
from basketmine.jobs.mining import (
    RULE_COLUMNS,
    analyze_baskets,
    derive_rules_from_results,
    run_analysis,
    write_analysis,
)
from basketmine.operators import rules
from basketmine.operators.anchored import mine_target_rules
from basketmine.operators.baskets import materialize_baskets, to_baskets
from basketmine.operators.contrast import mine_label_rules, compare_rules_by_item_flag
from basketmine.operators.groups import mine_itemsets_by_group
from basketmine.operators.itemsets import frequent_itemsets
from basketmine.operators.taxonomy import roll_up
from basketmine.plans.common import (
    load_cart_baskets,
    load_item_departments,
    format_output,
    load_header_baskets,
    load_order_baskets,
    load_receipt_baskets,
    get_receipt_input,
)
from basketmine.sources.results import open_results, read_results, write_results
from basketmine.sources.scratch import broadcast_if_small, materialize, scratch_path
from basketmine.sources.tables import read_table
from basketmine.threshold import Threshold


def receipts_to_rules(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the full analysis on receipt lines at 0.5% support and 60% confidence and return the stored rules."""
    output = output or scratch_path(spark, "analysis")
    run_analysis(
        spark, get_receipt_input(data_dir), output, Threshold(0.005), min_confidence=0.6
    )
    return format_output(read_results(spark, output, "rules"), *RULE_COLUMNS)


def order_type_rules(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the full analysis on part types in warehouse orders at 5% support and 20% confidence."""
    store = open_results(spark, output or scratch_path(spark, "analysis"))
    baskets = load_order_baskets(spark, data_dir, "p_type")
    write_analysis(
        store, *analyze_baskets(baskets, Threshold(0.05), min_confidence=0.2)
    )
    return format_output(store.read("rules"), *RULE_COLUMNS)


def rules_from_stored_itemsets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write web order itemsets at 1% support, then derive rules at 30% confidence from the stored itemsets alone."""
    with open_results(
        spark, output or scratch_path(spark, "itemsets")
    ).change() as store:
        write_results(
            store,
            "itemsets",
            frequent_itemsets(load_cart_baskets(spark, data_dir), Threshold(0.01)),
        )
    return format_output(
        derive_rules_from_results(spark, store.path, min_confidence=0.3), *RULE_COLUMNS
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count receipt itemsets and rules over a grid of four support and three confidence thresholds."""
    supports = [Fraction(basis_points, 10_000) for basis_points in (20, 50, 100, 200)]
    confidences = [Fraction(percent, 100) for percent in (30, 60, 90)]
    itemsets = frequent_itemsets(
        load_receipt_baskets(spark, data_dir), Threshold(min(supports))
    )
    return rules.sweep_thresholds(itemsets, supports, confidences).select(
        rint(col("min_support") * 10_000).cast("int").alias("support_bp"),
        rint(col("min_confidence") * 100).cast("int").alias("confidence_pct"),
        "n_itemsets",
        "longest",
        "n_rules",
    )


def department_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine department-level rules at 1% support and 50% confidence, for store layout planning."""
    item_departments = load_item_departments(spark, data_dir).toDF("item", "group")
    baskets = roll_up(
        read_table(spark, data_dir, "receipt_lines"),
        "receipt_id",
        "sku",
        item_departments,
    )
    return format_output(
        rules.derive_rules(frequent_itemsets(baskets, Threshold(0.01)), 0.5),
        *RULE_COLUMNS,
    )


def quantity_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine pair rules, treating each quantity band (1, 2, 3+) of a product as a separate item."""
    lines = read_table(spark, data_dir, "receipt_lines").select(
        "receipt_id", "line_no", "sku", "quantity"
    )
    total_quantity = F.sum("quantity")
    band = when(total_quantity >= 3, "3+").when(
        total_quantity > 0, total_quantity.cast("string")
    )
    banded_items = (
        lines.distinct()
        .groupBy("receipt_id", "sku")
        .agg(concat(band, lit(":"), "sku").alias("item"))
    )
    itemsets = frequent_itemsets(
        to_baskets(banded_items, "receipt_id", "item"), Threshold(0.002), max_len=2
    )
    sku_band_cols = [
        split(get(side, 0), ":", 2)[index].alias(f"{side}_{part}")
        for side in ("antecedent", "consequent")
        for part, index in (("sku", 1), ("band", 0))
    ]
    return rules.derive_rules(itemsets, 0.4, single_consequent=True).select(
        *sku_band_cols, "freq", "confidence", "lift"
    )


def target_product_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find one- and two-item antecedents with a lift of at least 2 for each product priced at 10.00 or more."""
    products = read_table(spark, data_dir, "products")
    targets = products.filter(col("price_cents") >= 1000).select(
        col("sku").alias("item")
    )
    target_rules = mine_target_rules(
        load_receipt_baskets(spark, data_dir),
        targets,
        Threshold(0.1, floor=5),
        max_len=2,
    )
    target_rules = target_rules.filter(rules.lift_at_least(2)).withColumnRenamed(
        "consequent", "target_sku"
    )
    return format_output(
        target_rules, "target_sku", "antecedent", "freq", "confidence", "lift"
    )


def rule_interest_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute six interest measures for single-consequent rules at 0.5% support and 60% confidence."""
    itemsets = frequent_itemsets(
        load_receipt_baskets(spark, data_dir), Threshold(0.005)
    )
    scored_rules = rules.with_interest_measures(
        rules.derive_rules(itemsets, 0.6, single_consequent=True)
    )
    measures = ["confidence", "lift", "leverage", "conviction", "jaccard", "kulczynski"]
    return format_output(scored_rules, "antecedent", "consequent", "freq", *measures)


def non_redundant_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine non-redundant rules at 0.2% support and 50% confidence.

    A rule's confidence must exceed that of every more general rule by at least five percentage points.
    """
    itemsets = frequent_itemsets(
        load_receipt_baskets(spark, data_dir), Threshold(0.002)
    )
    pruned_rules = rules.derive_non_redundant_rules(
        itemsets, min_confidence=0.5, min_improvement=0.05
    )
    return format_output(
        pruned_rules, "antecedent", "consequent", "freq", "confidence", "improvement"
    )


def rules_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine pair rules per store at 1% support and add each rule's chain-wide confidence."""
    baskets = materialize_baskets(load_header_baskets(spark, data_dir, "store_id"))
    itemsets = mine_itemsets_by_group(
        baskets, ["store_id"], Threshold(0.01, floor=3), max_len=2
    )
    store_rules = rules.derive_rules(
        itemsets, 0.5, single_consequent=True, by=["store_id"]
    )
    return format_output(
        rules.evaluate_rules(store_rules, baskets, "chain"),
        "store_id",
        *RULE_COLUMNS,
        "chain_confidence",
    )


def trip_kind_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine rules that predict an order's shopper-reported ``trip_kind`` label from its products."""
    baskets = load_cart_baskets(spark, data_dir, "trip_kind")
    label_rules = mine_label_rules(
        baskets, "trip_kind", Threshold(0.02, floor=3), min_confidence=0.6
    )
    return format_output(
        label_rules, "antecedent", "trip_kind", "freq", "confidence", "lift"
    )


def discount_rule_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each single-consequent rule still holds when none of its antecedent items are discounted.

    Rules are mined at 0.5% support and 60% confidence.
    """
    prices = broadcast_if_small(read_table(spark, data_dir, "products")).select(
        "sku", "price_cents"
    )
    list_price_total = col("quantity").cast("bigint") * col("price_cents")
    is_discounted = (col("quantity") > 0) & (col("amount_cents") < list_price_total)
    baskets = materialize(
        read_table(spark, data_dir, "receipt_lines")
        .join(prices, "sku", "left")
        .groupBy(col("receipt_id").alias("basket_id"))
        .agg(
            sort_array(collect_set("sku")).alias("items"),
            collect_set(when(is_discounted, col("sku"))).alias("discounted"),
        )
    )
    mined_rules = rules.derive_rules(
        frequent_itemsets(baskets, Threshold(0.005)), 0.6, single_consequent=True
    )
    comparison = compare_rules_by_item_flag(mined_rules, baskets, "discounted").select(
        "antecedent",
        "consequent",
        "freq",
        "confidence",
        col("marked_baskets").alias("offer_baskets"),
        "plain_baskets",
        try_divide("marked_freq", "marked_baskets").alias("offer_confidence"),
        try_divide("plain_freq", "plain_baskets").alias("plain_confidence"),
        (
            (col("plain_baskets") > 0) & at_least("plain_freq", 0.6, "plain_baskets")
        ).alias("holds_plain"),
    )
    return format_output(comparison, *comparison.columns)

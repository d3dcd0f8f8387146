"""Time-based purchase trends and sequential patterns."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count_distinct,
    floor,
    size,
    weekday,
)

from basketmine.functions import utc
from basketmine.functions.exact import at_least
from basketmine.operators import contrast, sequences
from basketmine.operators.baskets import materialize_baskets
from basketmine.operators.itemsets import frequent_itemsets
from basketmine.operators.rules import derive_rules, lift_at_least, evaluate_rules
from basketmine.plans.common import (
    ITEMSET_COLUMNS,
    TRAINING_END,
    format_output,
    load_header_baskets,
    load_shopper_purchases,
)
from basketmine.sources.tables import read_table
from basketmine.threshold import Threshold


def time_of_week_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products with a lift of at least 1.5 in a six-hour weekday or weekend time slot."""
    context_columns = {
        "is_weekend": weekday(utc.date("bought_at")) >= 5,
        "day_part": floor(utc.hour("bought_at") / 6).cast("int"),
    }
    baskets = load_header_baskets(spark, data_dir, "bought_at").withColumns(
        context_columns
    )
    return (
        contrast.mine_context_rules(baskets, list(context_columns))
        .filter(
            (col("freq") >= 5)
            & at_least("freq", 0.005, "antecedent_freq")
            & lift_at_least(1.5)
        )
        .select(
            *context_columns, col("item").alias("sku"), "freq", "confidence", "lift"
        )
    )


def rule_holdout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine rules from receipts before the training cutoff and evaluate them on the remaining receipts."""
    baskets = materialize_baskets(load_header_baskets(spark, data_dir, "bought_at"))
    is_training = col("bought_at") < utc.start_of_day(TRAINING_END)
    itemsets = frequent_itemsets(baskets.filter(is_training), Threshold(0.005))
    rules = evaluate_rules(
        derive_rules(itemsets, 0.6, single_consequent=True),
        baskets.filter(~is_training),
        "test",
    )
    rules = rules.withColumnsRenamed(
        {"freq": "train_freq", "confidence": "train_confidence"}
    )
    metric_columns = [
        "train_freq",
        "train_confidence",
        "test_matches",
        "test_freq",
        "test_confidence",
    ]
    return format_output(rules, "antecedent", "consequent", *metric_columns)


def emerging_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find itemsets whose support at least doubled or halved between Q1 and Q2 2024."""
    is_late = (col("bought_at") >= utc.start_of_day("2024-04-01")).alias("is_late")
    baskets = load_header_baskets(spark, data_dir, "bought_at").select(
        "basket_id", "items", is_late
    )
    itemsets = contrast.find_emerging_itemsets(
        baskets, "is_late", Threshold(0.005), min_growth=2
    )
    return format_output(
        itemsets, "itemset", "early_freq", "late_freq", "growth", "trend"
    )


def monthly_rule_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly metrics for each pair rule that reaches 1% support and 50% confidence in any month."""
    month = utc.month_start("bought_at").alias("month_start")
    baskets = load_header_baskets(spark, data_dir, "bought_at").select(
        "basket_id", "items", month
    )
    history = contrast.compute_rule_history(
        baskets, "month_start", Threshold(0.01), 0.5, max_len=2
    )
    return format_output(history, *history.columns)


def sequential_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sequences of two or three products bought in order by at least 5% of shoppers."""
    n_shoppers = (
        read_table(spark, data_dir, "receipts")
        .agg(count_distinct("shopper_id"))
        .first()[0]
    )
    min_count = Threshold(0.05).count_for(n_shoppers)
    purchases = load_shopper_purchases(spark, data_dir)
    return sequences.mine_frequent_sequences(
        purchases, "shopper_id", "bought_at", "sku", min_count
    ).select(
        array_join("sequence", ",").alias("sku_sequence"),
        size("sequence").alias("n_steps"),
        col("freq").alias("n_shoppers"),
        (col("freq") / n_shoppers).alias("support"),
    )


def next_visit_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine product rules with a lift of at least 2 between a shopper's consecutive visits."""
    visits = load_shopper_purchases(spark, data_dir).groupBy("shopper_id", "bought_at")
    visits = visits.agg(collect_set("sku").alias("items"))
    transitions = sequences.pair_consecutive_visits(visits, "shopper_id", "bought_at")
    rules = sequences.mine_transition_rules(
        transitions, Threshold(0.001, floor=3)
    ).filter(lift_at_least(2))
    return format_output(
        rules, "antecedent", "consequent", "freq", "confidence", "lift"
    )


def repurchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute repeat shopper counts and days between purchases per product, for scheduling reminders."""
    intervals = sequences.compute_repurchase_intervals(
        load_shopper_purchases(spark, data_dir), "shopper_id", "bought_at", "sku"
    )
    return intervals.withColumnsRenamed({"item": "sku", "n_owners": "n_shoppers"})


def event_session_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of event types that occur in at least 0.1% of sessions, using a 30-minute inactivity timeout."""
    events = read_table(spark, data_dir, "events")
    sessions = sequences.build_session_baskets(
        events, "user_id", "ts", "event_type", timedelta(minutes=30)
    )
    return format_output(
        frequent_itemsets(sessions, Threshold(0.001)), *ITEMSET_COLUMNS
    )

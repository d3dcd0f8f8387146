"""Incremental updates to stored results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from basketmine.functions import utc
from basketmine.jobs.incremental import ItemsetTable
from basketmine.jobs.upkeep import CartTable, WordCountTable, refresh_rules
from basketmine.operators.baskets import materialize_baskets
from basketmine.operators.changes import (
    amend_baskets,
    get_latest_amendments,
    to_amendments,
)
from basketmine.operators.itemsets import frequent_itemsets
from basketmine.operators.rules import derive_rules
from basketmine.plans.common import load_cart_baskets, format_output
from basketmine.sources import files
from basketmine.sources.scratch import read_materialized, scratch_path
from basketmine.sources.store import TableStore
from basketmine.sources.tables import read_table
from basketmine.threshold import Threshold


def word_count_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build word counts incrementally from monthly batches, replaying the last batch as a duplicate delivery."""
    table = WordCountTable(
        TableStore(spark, output or scratch_path(spark, "word-count"))
    )
    lines = read_table(spark, data_dir, "text_lines").select("line_text", "landed_at")
    batches_path = scratch_path(spark, "deliveries")
    lines.withColumn("month", utc.month_start("landed_at")).write.partitionBy(
        "month"
    ).parquet(batches_path)
    partitions = sorted(files.list_names(spark, batches_path, "month=*"))
    for partition in partitions + partitions[-1:]:
        table.merge(
            partition.removeprefix("month="),
            read_materialized(spark, lines.schema, f"{batches_path}/{partition}"),
        )
    return table.read()


def incremental_frequent_itemsets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report the itemsets kept, gained and lost at 1% support after merging orders sent from June 2024 onward."""
    table = ItemsetTable(
        TableStore(spark, output or scratch_path(spark, "itemsets")), min_support=0.01
    )
    baskets = load_cart_baskets(spark, data_dir, "sent_at")
    is_before_cutoff = col("sent_at") < utc.start_of_day("2024-06-01")
    table.merge("before-2024-06", baskets.filter(is_before_cutoff))
    table.merge("from-2024-06", baskets.filter(~is_before_cutoff))
    changes = table.last_changes().withColumnRenamed("previous_freq", "old_freq")
    return format_output(changes, "itemset", "old_freq", "freq", "status")


def merge_cart_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge amendments and cancellations into the stored web orders and return the result."""
    table = CartTable(TableStore(spark, output or scratch_path(spark, "carts")))
    table.load(read_table(spark, data_dir, "carts"))
    table.merge(read_table(spark, data_dir, "cart_changes"))
    return format_output(
        table.read().toDF("cart_id", "itemset", "change_id"),
        "cart_id",
        "itemset",
        "n_items",
        "change_id",
    )


def rule_table_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh a published table of pair rules after applying order amendments, and report the changes."""

    def mine_pair_rules(baskets: DataFrame) -> DataFrame:
        return derive_rules(
            frequent_itemsets(baskets, Threshold(0.002), max_len=2),
            0.5,
            single_consequent=True,
        )

    store = TableStore(spark, output or scratch_path(spark, "rules"))
    original_baskets = materialize_baskets(load_cart_baskets(spark, data_dir))
    refresh_rules(store, mine_pair_rules(original_baskets))
    latest_amendments = get_latest_amendments(
        to_amendments(read_table(spark, data_dir, "cart_changes"))
    )
    report = refresh_rules(
        store, mine_pair_rules(amend_baskets(original_baskets, latest_amendments))
    )
    return format_output(report, *report.columns)

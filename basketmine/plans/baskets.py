"""Plans for building, validating and profiling baskets before mining."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from basketmine.jobs.validation import validate_lines
from basketmine.operators.baskets import compute_size_distribution, text_to_baskets
from basketmine.operators.itemsets import find_frequent_items
from basketmine.operators.tokens import sum_by_key
from basketmine.plans.common import (
    load_cart_baskets,
    format_output,
    load_receipt_baskets,
)
from basketmine.sources.results import write_table
from basketmine.sources.scratch import scratch_path
from basketmine.sources.tables import read_table, table_path
from basketmine.threshold import Threshold


def sum_quantity_by_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line count and total quantity per SKU, after deduplicating resent lines."""
    lines = read_table(spark, data_dir, "receipt_lines").filter(col("sku").isNotNull())
    distinct_lines = lines.select("receipt_id", "line_no", "sku", "quantity").distinct()
    return sum_by_key(distinct_lines, "sku", "quantity").toDF(
        "sku", "n_lines", "total_quantity"
    )


def parse_delimited_baskets(
    spark: SparkSession, data_dir: str, output: str | None = None, sep: str = "|"
) -> DataFrame:
    """Split the back-office export lines on a literal separator and write them as a basket table."""
    baskets = text_to_baskets(
        read_table(spark, data_dir, "basket_exports"), "export_id", "line_text", sep
    )
    saved_baskets = write_table(baskets, output or scratch_path(spark, "baskets"))
    return format_output(
        saved_baskets.toDF("export_id", "itemset"),
        "export_id",
        "itemset",
        "n_items",
        sep=sep,
    )


def build_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the set of products on each receipt."""
    baskets = load_receipt_baskets(spark, data_dir).toDF("receipt_id", "itemset")
    return format_output(baskets, "receipt_id", "itemset", "n_items")


def item_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products that appear in at least 0.07% of web orders."""
    items = find_frequent_items(load_cart_baskets(spark, data_dir), Threshold(0.0007))
    return items.select(col("item").alias("sku"), "freq", "support")


def validate_receipt_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the valid receipt lines, quarantine the rest, and return row counts per verdict."""
    # Use the files' own schemas, since the schemas are also being validated.
    tables = [
        spark.read.parquet(table_path(data_dir, name))
        for name in ("receipt_lines", "receipts", "products")
    ]
    return validate_lines(*tables, output or scratch_path(spark, "validated"))


def basket_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of receipt basket sizes and the number of item pairs each size generates."""
    return compute_size_distribution(load_receipt_baskets(spark, data_dir))

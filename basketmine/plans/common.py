"""Input loaders and output formatting shared by the plans."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode_outer, size
from pyspark.sql.types import ArrayType

from basketmine.functions.itemsets import format_itemset
from basketmine.jobs.mining import BasketInput
from basketmine.operators.baskets import lists_to_baskets, to_baskets, with_headers
from basketmine.operators.containment import to_candidates
from basketmine.operators.taxonomy import build_category_lineage, roll_up
from basketmine.sources.tables import read_table, table_path

ITEMSET_COLUMNS = ["itemset", "n_items", "freq", "support"]
PAIR_SKUS = {"item_a": "sku_a", "item_b": "sku_b"}

# Train/test cutoff: models and rules are trained on data before this date and evaluated on the rest.
TRAINING_END = "2024-05-01"


def get_receipt_input(data_dir: str) -> BasketInput:
    """Return the job input for the receipt lines table."""
    return BasketInput(table_path(data_dir, "receipt_lines"), "receipt_id", "sku")


def load_receipt_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one basket per receipt that has lines."""
    return to_baskets(read_table(spark, data_dir, "receipt_lines"), "receipt_id", "sku")


def load_header_baskets(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Load one basket per receipt that has a header, including the given header columns."""
    headers = read_table(spark, data_dir, "receipts").select("receipt_id", *columns)
    return with_headers(load_receipt_baskets(spark, data_dir), headers, "receipt_id")


def load_cart_baskets(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Load one basket per web order, including the given order columns."""
    return lists_to_baskets(
        read_table(spark, data_dir, "carts"), "cart_id", "skus", keep=columns
    )


def load_shopper_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``(shopper_id, bought_at, sku)`` for loyalty card receipts. A receipt without lines has a null SKU."""
    baskets = load_header_baskets(spark, data_dir, "shopper_id", "bought_at").filter(
        col("shopper_id").isNotNull()
    )
    return baskets.select(
        "shopper_id", "bought_at", explode_outer("items").alias("sku")
    )


def load_order_baskets(spark: SparkSession, data_dir: str, part_col: str) -> DataFrame:
    """Load one basket per warehouse order, using its parts' ``part_col`` values as items."""
    item_groups = (
        read_table(spark, data_dir, "part")
        .select("p_partkey", part_col)
        .toDF("item", "group")
    )
    return roll_up(
        read_table(spark, data_dir, "lineitem"), "l_orderkey", "l_partkey", item_groups
    )


def load_watched_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the distinct itemsets on the teams' watchlists as candidates for counting."""
    return to_candidates(read_table(spark, data_dir, "watch_sets"), "skus")


def load_item_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``(item, department_id)`` for products whose category rolls up to a department."""
    lineage = build_category_lineage(read_table(spark, data_dir, "categories"))
    products = read_table(spark, data_dir, "products").join(lineage, "category_id")
    return products.select(col("sku").alias("item"), "department_id").dropna()


def format_output(df: DataFrame, *columns: str, sep: str = ",") -> DataFrame:
    """Select columns, formatting arrays as delimited strings. ``n_items`` defaults to the size of ``itemset``."""
    column_types = {field.name: field.dataType for field in df.schema}

    def format_column(name: str):
        if name == "n_items" and name not in column_types:
            return size("itemset").alias(name)
        return (
            format_itemset(name, sep).alias(name)
            if isinstance(column_types[name], ArrayType)
            else name
        )

    return df.select([format_column(name) for name in columns])

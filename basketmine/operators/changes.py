"""Operators for applying cart amendments and comparing the resulting rules."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by, struct, when

from basketmine.functions.itemsets import as_itemset


def to_amendments(cart_changes: DataFrame) -> DataFrame:
    """Convert cart changes to ``(basket_id, changed_at, change_id, items)``. Null ``items`` marks a deleted basket."""
    items = when(~col("is_cancel"), as_itemset("skus"))
    return cart_changes.select(
        col("cart_id").alias("basket_id"),
        "changed_at",
        "change_id",
        items.alias("items"),
    )


def get_latest_amendments(amendments: DataFrame) -> DataFrame:
    """Return the latest amendment for each basket, breaking ties by highest ``change_id``.

    Cancellations are kept as tombstones so that a late-arriving older change cannot override them.
    """
    version = struct("changed_at", "change_id")
    latest = max_by(struct("changed_at", "change_id", "items"), version).alias("latest")
    return amendments.groupBy("basket_id").agg(latest).select("basket_id", "latest.*")


def amend_baskets(baskets: DataFrame, latest_amendments: DataFrame) -> DataFrame:
    """Apply the upserts and deletes from ``get_latest_amendments`` and return ``(basket_id, items, change_id)``.

    Unchanged baskets have a null ``change_id``.
    """
    unchanged = baskets.select("basket_id", "items").join(
        latest_amendments, "basket_id", "left_anti"
    )
    upserts = latest_amendments.filter(col("items").isNotNull()).drop("changed_at")
    return unchanged.unionByName(upserts, allowMissingColumns=True)


def compare_rules(old_rules: DataFrame, new_rules: DataFrame) -> DataFrame:
    """Full outer join two rule sets, returning old and new ``freq`` and ``confidence`` and an ``outcome``.

    The outcome is ``insert``, ``delete``, ``update`` or ``same``.
    """
    join_keys = ["antecedent", "consequent"]
    old_rules, new_rules = (
        rules.select(
            *join_keys,
            col("freq").alias(f"{prefix}_freq"),
            col("confidence").alias(f"{prefix}_confidence"),
        )
        for prefix, rules in (("old", old_rules), ("new", new_rules))
    )
    is_unchanged = (col("old_freq") == col("new_freq")) & (
        col("old_confidence") == col("new_confidence")
    )
    outcome = (
        when(col("old_freq").isNull(), "insert")
        .when(col("new_freq").isNull(), "delete")
        .when(is_unchanged, "same")
        .otherwise("update")
    )
    metric_cols = ["old_freq", "new_freq", "old_confidence", "new_confidence"]
    return old_rules.join(new_rules, join_keys, "full").select(
        *join_keys, *metric_cols, outcome.alias("outcome")
    )

"""Itemset mining over a category hierarchy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    arrays_overlap,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    explode_outer,
    when,
)

from basketmine.operators.baskets import materialize_baskets, to_baskets, map_items
from basketmine.operators.itemsets import frequent_itemsets
from basketmine.operators.ranking import number_rows
from basketmine.operators.skew import join_lookup
from basketmine.sources.scratch import bounded_tasks, broadcast_if_small, materialize
from basketmine.threshold import Threshold

_HOPS = 5


def build_category_lineage(categories: DataFrame) -> DataFrame:
    """Build ``(category_id, lineage, department_id)`` from ``(category_id, parent_id)``.

    ``lineage`` contains the category and all its ancestors. The department is the root category, or
    null if the path reaches a missing parent or a cycle. Each iteration self-joins the paths
    resolved so far, so the number of iterations is logarithmic in the hierarchy depth.
    """
    paths = categories.select(
        "category_id",
        array("category_id").alias("lineage"),
        when(col("parent_id").isNull(), col("category_id")).alias("department_id"),
        col("parent_id").alias("next_id"),
    )
    while True:
        ancestor_paths = paths.toDF(
            "next_id", "more_lineage", "its_department_id", "then_id"
        )
        for _ in range(_HOPS):
            paths = paths.join(ancestor_paths, "next_id", "left").select(
                "category_id",
                array_union("lineage", coalesce("more_lineage", array())).alias(
                    "lineage"
                ),
                coalesce("department_id", "its_department_id").alias("department_id"),
                col("then_id").alias("next_id"),
            )
        unvisited_next_id = when(
            ~array_contains("lineage", col("next_id")), col("next_id")
        )
        paths = materialize(paths.withColumn("next_id", unvisited_next_id))
        if paths.filter(col("next_id").isNotNull()).isEmpty():
            return paths.drop("next_id")


def roll_up(
    df: DataFrame, basket_col: str, item_col: str, item_groups: DataFrame
) -> DataFrame:
    """Build group-level baskets using the ``(item, group)`` mapping in ``item_groups``.

    Unmapped items are dropped, but their baskets are still counted.
    """
    basket_items = df.select(basket_col, col(item_col).alias("item"))
    return to_baskets(
        basket_items.join(broadcast_if_small(item_groups), "item", "left"),
        basket_col,
        "group",
    )


def mine_generalized_itemsets(
    df: DataFrame,
    ancestors: DataFrame,
    threshold: Threshold,
    max_len: int | None = None,
) -> DataFrame:
    """Mine frequent itemsets of items and their ancestors across all levels (Srikant and Agrawal, 1995).

    ``df`` has ``basket_id`` and ``item`` columns. ``ancestors`` maps each ``item``, including internal
    nodes, to an ``ancestors`` array. Itemsets that contain both a member and one of its ancestors
    are redundant and are dropped.

    The row count of a member and its descendants is an upper bound on its basket count. Members below the
    threshold are pruned before baskets are built, and the rest are encoded as integers.
    """
    ancestors = broadcast_if_small(ancestors)
    item_and_ancestors = concat(array("item"), coalesce("ancestors", array()))
    with bounded_tasks(df.sparkSession, df.count()):
        min_count = threshold.count_for(
            df.select("basket_id").dropna().distinct().count()
        )
        members = df.groupBy("item").count().join(ancestors, "item", "left")
        members = materialize(
            members.select(
                "item", "count", explode(item_and_ancestors).alias("member")
            ).dropna()
        )
        candidates = (
            members.groupBy("member")
            .agg(F.sum("count").alias("most"))
            .filter(col("most") >= min_count)
        )
        codes = materialize(
            number_rows(candidates, ["member"], "code").select(
                "member", col("code").cast("int")
            )
        )
        item_codes = (
            members.join(codes, "member")
            .groupBy("item")
            .agg(collect_set("code").alias("codes"))
        )
        encoded = join_lookup(df, item_codes, "item", "left").select(
            "basket_id", explode_outer("codes").alias("code")
        )
        baskets = materialize_baskets(to_baskets(encoded, "basket_id", "code"))
    itemsets = map_items(
        frequent_itemsets(baskets, threshold, max_len),
        "itemset",
        codes,
        "code",
        "member",
    )
    return (
        itemsets.withColumn("item", explode("itemset"))
        .join(ancestors, "item", "left")
        .groupBy(*itemsets.columns)
        .agg(count_if(arrays_overlap("itemset", "ancestors")).alias("n_nested"))
        .filter(col("n_nested") == 0)
        .drop("n_nested")
    )

"""High-utility itemset mining and basket value metrics."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    lit,
    posexplode,
    sort_array,
    struct,
    try_divide,
    zeroifnull,
)

from basketmine.functions.exact import Ratio
from basketmine.operators.containment import match_candidates
from basketmine.sources.scratch import broadcast_if_small, materialize
from basketmine.threshold import Threshold


def mine_high_utility_itemsets(
    df: DataFrame,
    basket_col: str,
    item_col: str,
    value_col: str,
    min_share: Ratio,
    max_len: int,
) -> DataFrame:
    """Return ``(itemset, freq, value, share)`` for itemsets with at least ``min_share`` of the total value.

    An itemset's value is the sum of its items' values over the baskets that contain the whole itemset.
    Rows without an item or a positive integer value are ignored.

    Value is not anti-monotone, so it cannot be used for pruning. Instead, itemsets are extended in
    descending order of item value and pruned on the upper bound ``potential``: their value if every
    remaining slot were filled by each basket's highest-value remaining item (based on Zida et al., 2015).
    """
    if max_len < 1:
        raise ValueError(f"max_len must be at least 1, got {max_len}")
    basket_window = Window.partitionBy("basket_id")
    sales = materialize(
        df.filter(
            col(basket_col).isNotNull()
            & col(item_col).isNotNull()
            & (col(value_col) > 0)
        )
        .groupBy(col(basket_col).alias("basket_id"), col(item_col).alias("item"))
        .agg(F.sum(value_col).alias("value"))
        .withColumn("best", F.max("value").over(basket_window))
    )
    total_value = sales.agg(F.sum("value")).first()[0] or 1
    min_value = Threshold(min_share).count_for(total_value)
    items = (
        sales.groupBy("item")
        .agg(F.sum("value").alias("worth"), F.sum("best").alias("best"))
        .filter(col("worth") + (max_len - 1) * col("best") >= min_value)
    )
    preceding_window = basket_window.orderBy("worth", "item").rowsBetween(
        Window.unboundedPreceding, -1
    )
    item_struct = struct("worth", "item", "value", "best")
    baskets = materialize(
        sales.join(broadcast_if_small(items.drop("best")), "item")
        .withColumn("best", zeroifnull(F.max("value").over(preceding_window)))
        .groupBy("basket_id")
        .agg(sort_array(collect_list(item_struct)).alias("rest"))
    )

    prefixes = baskets.withColumn("value", lit(0))
    prefix_cols = []
    levels = []
    for size in range(1, max_len + 1):
        prefixes = prefixes.select(
            "*", posexplode("rest").alias("place", "next")
        ).select(
            *prefix_cols,
            col("next.item").alias(f"item_{size}"),
            (col("value") + col("next.value")).alias("value"),
            "next.best",
            F.slice("rest", 1, col("place")).alias("rest"),
        )
        prefix_cols.append(f"item_{size}")
        candidates = materialize(
            prefixes.groupBy(prefix_cols)
            .agg(
                count("*").alias("freq"),
                F.sum("value").alias("value"),
                F.sum("best").alias("best"),
            )
            .withColumn("potential", col("value") + (max_len - size) * col("best"))
            .filter(col("potential") >= min_value)
        )
        levels.append(
            candidates.select(
                sort_array(array(prefix_cols)).alias("itemset"), "freq", "value"
            )
        )
        prefixes = prefixes.join(
            broadcast_if_small(candidates), prefix_cols, "left_semi"
        )
    itemsets = reduce(DataFrame.unionByName, levels).filter(col("value") >= min_value)
    return itemsets.withColumn("share", col("value") / total_value)


def compute_basket_values(
    baskets: DataFrame, candidates: DataFrame, value_col: str
) -> DataFrame:
    """Return ``(itemset, freq, mean_value, value_index)``, aggregated over the baskets containing each itemset.

    ``value_index`` is the mean value of those baskets divided by the mean value of all baskets.
    """
    baskets = materialize(baskets)
    return (
        match_candidates(baskets, candidates)
        .groupBy("itemset")
        .agg(count("*").alias("freq"), avg(value_col).alias("mean_value"))
        .withColumn(
            "value_index",
            try_divide("mean_value", baskets.agg(avg(value_col)).scalar()),
        )
    )

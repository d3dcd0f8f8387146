"""Apriori over the whole table (Agrawal and Srikant, 1994), with one pass per itemset size.

Slower than two-pass mining, but nothing has to fit in a single task, regardless of the threshold.
"""

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, element_at, explode, size, struct

from basketmine.functions.itemsets import leave_one_out_subsets
from basketmine.operators.baskets import (
    count_items,
    get_basket_stats,
    materialize_baskets,
)
from basketmine.operators.counting import count_by, filter_support
from basketmine.operators.pairs import frequent_pairs, generate_member_pairs
from basketmine.sources.scratch import broadcast_if_small, materialize
from basketmine.threshold import Threshold

log = logging.getLogger(__name__)


def levelwise_itemsets(
    baskets: DataFrame, threshold: Threshold, max_len: int | None = None
) -> DataFrame:
    """Mine frequent itemsets level by level, generating each level's candidates from the previous level."""
    baskets = materialize_baskets(baskets)
    n_baskets = get_basket_stats(baskets).n_baskets
    levels = []
    while len(levels) != max_len and not (levels and levels[-1].isEmpty()):
        log.info("Counting sets of %d items in %d baskets", len(levels) + 1, n_baskets)
        if not levels:
            counts = count_items(baskets).withColumn("itemset", array("item"))
        elif len(levels) == 1:
            counts = frequent_pairs(baskets, threshold).withColumn(
                "itemset", array("item_a", "item_b")
            )
        else:
            counts = count_by(baskets, generate_next_candidates(levels[-1]))
        levels.append(
            materialize(
                filter_support(counts.select("itemset", "freq"), n_baskets, threshold)
            )
        )
    return reduce(DataFrame.unionByName, levels)


def generate_next_candidates(itemsets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``(by..., itemset)`` for each k-itemset (k >= 2) whose (k-1)-subsets are all in one input group."""
    itemsets = materialize(itemsets)
    prefix = F.slice("itemset", 1, size("itemset") - 1).alias("prefix")
    last_items = itemsets.select(
        struct(*by, prefix).alias("family"), element_at("itemset", -1).alias("item")
    )
    suffix_pairs = generate_member_pairs(last_items, "family").select(
        "family.*", "item_a", "item_b"
    )
    return (
        suffix_pairs.select(
            *by, concat("prefix", array("item_a", "item_b")).alias("candidate")
        )
        .withColumn("itemset", explode(leave_one_out_subsets("candidate")))
        .join(broadcast_if_small(itemsets), [*by, "itemset"], "left_semi")
        .groupBy(*by, col("candidate").alias("itemset"))
        .count()
        .filter(col("count") == size("itemset"))
        .drop("count")
    )

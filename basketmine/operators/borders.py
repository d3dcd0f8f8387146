"""Condensed representations of frequent itemsets: closed itemsets, maximal itemsets and the negative border."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode

from basketmine.functions.itemsets import leave_one_out_subsets
from basketmine.operators.baskets import (
    count_items,
    get_basket_stats,
    materialize_baskets,
)
from basketmine.operators.counting import count_candidates
from basketmine.operators.itemsets import frequent_itemsets
from basketmine.operators.levelwise import generate_next_candidates
from basketmine.sources.scratch import broadcast_if_small, materialize
from basketmine.threshold import Threshold


def find_closed_itemsets(itemsets: DataFrame) -> DataFrame:
    """Return frequent itemsets with no equally frequent superset, setting ``is_maximal`` if no superset is frequent.

    Support is anti-monotone, so both checks only need the supersets with one extra item.
    """
    itemsets = materialize(itemsets)
    superset_freqs = (
        itemsets.select(
            explode(leave_one_out_subsets("itemset")).alias("itemset"), "freq"
        )
        .groupBy("itemset")
        .agg(F.max("freq").alias("superset_freq"))
    )
    return (
        itemsets.join(superset_freqs, "itemset", "left")
        .filter(~col("superset_freq").eqNullSafe(col("freq")))
        .withColumn("is_maximal", col("superset_freq").isNull())
        .drop("superset_freq")
    )


def find_negative_border(baskets: DataFrame, threshold: Threshold) -> DataFrame:
    """Return ``(itemset, freq, shortfall)`` for infrequent itemsets whose proper subsets are all frequent.

    This is the negative border (Toivonen, 1996): as new baskets arrive, no itemset can become frequent
    before one of these does. It includes itemsets that appear in no basket.
    """
    baskets = materialize_baskets(baskets)
    frequent = materialize(frequent_itemsets(baskets, threshold))
    singleton_counts = count_items(baskets).select(
        array("item").alias("itemset"), "freq"
    )
    candidates = generate_next_candidates(frequent).join(
        broadcast_if_small(frequent), "itemset", "left_anti"
    )
    shortfall = threshold.count_for(get_basket_stats(baskets).n_baskets) - col("freq")
    counts = singleton_counts.unionByName(count_candidates(baskets, candidates))
    return counts.filter(shortfall > 0).withColumn("shortfall", shortfall)

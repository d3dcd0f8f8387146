"""Mining of each anchor item's conditional baskets, with a threshold relative to that item's frequency.

This finds patterns for items that are too rare for any global support threshold.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    col,
    collect_list,
    explode,
    lit,
    sort_array,
    struct,
)

from basketmine.functions.exact import Ratio
from basketmine.operators.baskets import (
    get_longest_basket_ids,
    get_basket_stats,
    materialize_baskets,
)
from basketmine.operators.counting import count_by
from basketmine.operators.groups import mine_itemsets_by_group
from basketmine.operators.pairs import symmetrize_pairs, frequent_pairs
from basketmine.operators.rules import with_rule_metrics
from basketmine.operators.two_pass import distinct_candidates
from basketmine.sources.scratch import broadcast_if_small, materialize
from basketmine.threshold import Threshold


def mine_all_confidence_itemsets(
    baskets: DataFrame, min_count: int, min_all_confidence: Ratio
) -> DataFrame:
    """Return ``(itemset, freq, all_confidence)`` for itemsets of two or more items that meet both thresholds.

    All-confidence (Omiecinski, 2003) is an itemset's count divided by that of its most frequent item.
    Each item is therefore mined with its less frequent partners, over the baskets that contain it.
    """
    baskets = materialize_baskets(baskets)
    pairs = frequent_pairs(
        baskets, Threshold(min_count=min_count), min_all_confidence=min_all_confidence
    )
    anchor_pairs = symmetrize_pairs(pairs).filter(
        struct("item_freq", "item") > struct("partner_freq", "partner")
    )
    itemsets = _mine_conditional_baskets(
        baskets, anchor_pairs, Threshold(min_all_confidence, floor=min_count), None
    )
    return itemsets.select(
        sort_array(array_append("itemset", col("item"))).alias("itemset"),
        "freq",
        col("support").alias("all_confidence"),
    )


def mine_target_rules(
    baskets: DataFrame,
    targets: DataFrame,
    threshold: Threshold,
    max_len: int | None = None,
) -> DataFrame:
    """Mine rules whose consequent is an ``item`` in ``targets``, with up to ``max_len`` antecedent items.

    The threshold is relative to the baskets that contain the target.
    """
    baskets = materialize_baskets(baskets)
    # The partner search can skip a few very long baskets by assuming they contain every partner.
    skipped_ids = get_longest_basket_ids(baskets, threshold.count_for(0) - 1)
    pair_counts = materialize(
        baskets.filter(~col("basket_id").isin(skipped_ids))
        .select("items", explode("items").alias("item"))
        .join(broadcast_if_small(targets.select("item")), "item", "left_semi")
        .select("item", explode("items").alias("partner"))
        .groupBy("item", "partner")
        .count()
    )
    is_self_pair = col("item") == col("partner")
    min_counts = pair_counts.filter(is_self_pair).select(
        "item", threshold.count_column("count").alias("min_count")
    )
    anchor_pairs = pair_counts.join(min_counts, "item").filter(
        ~is_self_pair & (col("count") + len(skipped_ids) >= col("min_count"))
    )
    itemsets = materialize(
        _mine_conditional_baskets(baskets, anchor_pairs, threshold, max_len)
    )
    antecedent_counts = count_by(
        baskets, distinct_candidates(itemsets)
    ).withColumnRenamed("freq", "antecedent_freq")
    return with_rule_metrics(
        itemsets.join(antecedent_counts, "itemset").select(
            col("itemset").alias("antecedent"),
            array("item").alias("consequent"),
            "freq",
            "antecedent_freq",
            col("n_baskets").alias("consequent_freq"),
            lit(get_basket_stats(baskets).n_baskets).cast("bigint").alias("n_baskets"),
        )
    )


def _mine_conditional_baskets(
    baskets: DataFrame,
    anchor_pairs: DataFrame,
    threshold: Threshold,
    max_len: int | None,
) -> DataFrame:
    """Mine the baskets containing each ``item``, projected onto its ``partner`` items.

    Each partner must appear in a minimum fraction of the item's baskets, which keeps partner lists short.
    """
    partners = broadcast_if_small(
        anchor_pairs.groupBy("item").agg(collect_list("partner").alias("partners"))
    )
    projected = (
        baskets.select("basket_id", "items", explode("items").alias("item"))
        .join(partners, "item")
        .select(
            "item", "basket_id", array_intersect("items", "partners").alias("items")
        )
    )
    return mine_itemsets_by_group(projected, ["item"], threshold, max_len)

"""Measures of positive and negative association between pairs of items."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, desc, lit, try_divide

from basketmine.functions.exact import Ratio, at_most, product
from basketmine.functions.tails import chi_square_tail
from basketmine.operators.baskets import count_items, materialize_baskets
from basketmine.operators.counting import count_candidates
from basketmine.operators.itemsets import find_frequent_items
from basketmine.operators.pairs import (
    itemsets_to_pairs,
    symmetrize_pairs,
    frequent_pairs,
    generate_member_pairs,
)
from basketmine.operators.ranking import number_rows, top_k_per_group
from basketmine.sources.scratch import broadcast_if_small, materialize
from basketmine.threshold import Threshold


def get_top_partners(pairs: DataFrame, k: int) -> DataFrame:
    """Return each item's top ``k`` partners by Jaccard similarity as ``(item, partner_rank, partner, freq, jaccard)``."""
    union_freq = col("item_freq") + col("partner_freq") - col("freq")
    scored = symmetrize_pairs(pairs).select(
        "item", "partner", "freq", (col("freq") / union_freq).alias("jaccard")
    )
    top_partners = top_k_per_group(
        scored, ["item"], [desc("jaccard"), desc("freq"), "partner"], k, "partner_rank"
    )
    return top_partners.select("item", "partner_rank", "partner", "freq", "jaccard")


def with_significance(pairs: DataFrame, false_discovery_rate: float) -> DataFrame:
    """Add ``chi_square``, ``p_value`` and ``is_significant`` to pairs.

    Uses a chi-square test of independence and controls the false discovery rate across all input
    pairs (Benjamini and Hochberg, 1995).
    """
    n_baskets, freq_a, freq_b = (
        col(name).cast("double") for name in ("n_baskets", "freq_a", "freq_b")
    )
    deviation = (product("n_baskets", "freq") - product("freq_a", "freq_b")).cast(
        "double"
    )
    statistic = try_divide(
        n_baskets * deviation * deviation,
        freq_a * freq_b * (n_baskets - freq_a) * (n_baskets - freq_b),
    )
    scored = pairs.withColumn("chi_square", coalesce(statistic, lit(0.0)))
    ranked = number_rows(scored, [desc("chi_square")], "place")
    ranked = materialize(
        ranked.withColumn("p_value", chi_square_tail(col("chi_square")))
    )
    p_value_cutoff = (
        false_discovery_rate * col("place") / ranked.agg(count("*")).scalar()
    )
    chi_square_cutoff = (
        ranked.filter(col("p_value") <= p_value_cutoff)
        .agg(F.min("chi_square"))
        .scalar()
    )
    is_significant = coalesce(col("chi_square") >= chi_square_cutoff, lit(False))
    return ranked.withColumn("is_significant", is_significant).drop("place")


def find_stratified_pairs(
    baskets: DataFrame, stratum_col: str, threshold: Threshold
) -> DataFrame:
    """Return ``(item_a, item_b, freq, lift, adjusted_lift)`` for each frequent pair.

    Adjusted lift assumes independence only within each stratum, such as a store or basket size.
    It equals 1 when the strata fully explain a pair's association.
    """
    baskets = materialize_baskets(baskets)
    stratum_sizes = baskets.groupBy(stratum_col).agg(count("*").alias("size"))
    stratum_item_counts = broadcast_if_small(
        count_items(baskets, [stratum_col]).join(stratum_sizes, stratum_col)
    )
    freq = col("freq")
    return (
        frequent_pairs(baskets, threshold)
        .withColumn("lift", freq / col("freq_a") * col("n_baskets") / col("freq_b"))
        .join(
            stratum_item_counts.toDF(stratum_col, "item_a", "local_a", "size"), "item_a"
        )
        .join(
            stratum_item_counts.toDF(stratum_col, "item_b", "local_b", "size"),
            [stratum_col, "item_b", "size"],
        )
        .groupBy("item_a", "item_b", "freq", "lift")
        .agg(
            (freq / F.sum(col("local_a") / col("size") * col("local_b"))).alias(
                "adjusted_lift"
            )
        )
    )


def find_negatively_associated_pairs(
    baskets: DataFrame, groups: DataFrame, threshold: Threshold, max_lift: Ratio
) -> DataFrame:
    """Return same-group pairs of frequent items that rarely or never co-occur, with ``expected`` and ``lift``.

    ``groups`` maps each ``item`` to one ``group``. Only frequent items are paired, and their number is
    bounded by the mean basket size divided by the minimum support, regardless of the basket count.
    """
    baskets = materialize_baskets(baskets)
    frequent_items = materialize(
        find_frequent_items(baskets, threshold).join(groups.dropna(), "item")
    )
    candidates = generate_member_pairs(
        frequent_items.select("group", "item"), "group"
    ).select(array("item_a", "item_b").alias("itemset"))
    expected_freq = col("freq_a").cast("double") * col("freq_b") / col("n_baskets")
    return (
        itemsets_to_pairs(count_candidates(baskets, candidates), frequent_items)
        .join(
            broadcast_if_small(frequent_items).select(
                col("item").alias("item_a"), "group", "n_baskets"
            ),
            "item_a",
        )
        .filter(
            at_most(product("freq", "n_baskets"), max_lift, product("freq_a", "freq_b"))
        )
        .withColumns({"expected": expected_freq, "lift": col("freq") / expected_freq})
    )

"""Contrast mining: itemsets and rules that distinguish groups or time periods of baskets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrays_overlap,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    lit,
    sort_array,
    try_divide,
    when,
)

from basketmine.functions.exact import Ratio, at_least, product
from basketmine.functions.itemsets import contains_all
from basketmine.operators.baskets import (
    count_items,
    get_basket_stats,
    materialize_baskets,
)
from basketmine.operators.containment import match_candidates
from basketmine.operators.counting import count_by
from basketmine.operators.groups import find_group_candidates
from basketmine.operators.rules import derive_rules, with_rule_metrics
from basketmine.sources.scratch import broadcast_if_small, materialize
from basketmine.threshold import Threshold


def mine_context_rules(baskets: DataFrame, context_cols: Sequence[str]) -> DataFrame:
    """Return a rule from each combination of ``context_cols`` values to each ``item`` bought in that context."""
    # Append a null sentinel to every basket so that baskets and items are counted in a single pass.
    with_sentinel = baskets.withColumn("items", array_append("items", None))
    counts = materialize(count_items(with_sentinel, context_cols))
    context_sizes = counts.filter(col("item").isNull()).select(
        *context_cols, col("freq").alias("antecedent_freq")
    )
    item_totals = counts.groupBy("item").agg(F.sum("freq").alias("consequent_freq"))
    rules = counts.join(context_sizes, list(context_cols)).join(item_totals, "item")
    return with_rule_metrics(
        rules.withColumn(
            "n_baskets", context_sizes.agg(F.sum("antecedent_freq")).scalar()
        )
    )


def mine_label_rules(
    baskets: DataFrame, label_col: str, threshold: Threshold, min_confidence: Ratio
) -> DataFrame:
    """Mine rules from an ``antecedent`` itemset to a value of ``label_col``, ignoring unlabelled baskets.

    The support threshold is applied per label, so rare labels also produce rules.
    """
    labelled = materialize(baskets.filter(col(label_col).isNotNull()))
    counts = _count_across_groups(labelled, label_col, threshold)
    antecedent_counts = counts.groupBy("itemset").agg(
        F.sum("freq").alias("antecedent_freq")
    )
    return with_rule_metrics(
        counts.filter(col("freq") >= threshold.count_column("n_baskets"))
        .join(antecedent_counts, "itemset")
        .filter(at_least("freq", min_confidence, "antecedent_freq"))
        .withColumnsRenamed({"itemset": "antecedent", "n_baskets": "consequent_freq"})
        .withColumn(
            "n_baskets", lit(get_basket_stats(labelled).n_baskets).cast("bigint")
        )
    )


def find_emerging_itemsets(
    baskets: DataFrame, is_late_col: str, threshold: Threshold, min_growth: Ratio
) -> DataFrame:
    """Return ``(itemset, early_freq, late_freq, growth, trend)`` for itemsets whose support changed sharply.

    An itemset is ``rising`` if it is frequent in the late baskets with at least ``min_growth`` times
    its early support, and ``falling`` in the reverse case (Dong and Li, 1999).
    """
    baskets = materialize_baskets(baskets)
    is_late = col(is_late_col)
    n_early, n_late = baskets.agg(count_if(~is_late), count_if(is_late)).first()
    counts = (
        count_by(
            baskets,
            find_group_candidates(baskets, [is_late_col], threshold),
            [is_late_col],
        )
        .groupBy("itemset")
        .agg(
            F.sum(when(~is_late, col("freq")).otherwise(0)).alias("early_freq"),
            F.sum(when(is_late, col("freq")).otherwise(0)).alias("late_freq"),
        )
    )
    early_scaled = product("early_freq", n_late)
    late_scaled = product("late_freq", n_early)
    is_rising = (col("late_freq") >= threshold.count_for(n_late)) & at_least(
        late_scaled, min_growth, early_scaled
    )
    is_falling = (col("early_freq") >= threshold.count_for(n_early)) & at_least(
        early_scaled, min_growth, late_scaled
    )
    return counts.filter(
        lit(n_early > 0 and n_late > 0) & (is_rising | is_falling)
    ).withColumns(
        {
            "growth": try_divide(
                late_scaled.cast("double"), early_scaled.cast("double")
            ),
            "trend": when(is_rising, "rising").otherwise("falling"),
        }
    )


def compute_rule_history(
    baskets: DataFrame,
    period_col: str,
    threshold: Threshold,
    min_confidence: Ratio,
    max_len: int | None = None,
) -> DataFrame:
    """Return ``(antecedent, consequent, period, freq, confidence, holds)`` for each rule and period.

    Includes every rule that holds in at least one period. Periods are calendar units such as months,
    so there are few enough to collect into an array.
    """
    baskets = materialize_baskets(baskets)
    counts = _count_across_groups(baskets, period_col, threshold, max_len)
    is_frequent = col("freq") >= threshold.count_column("n_baskets")
    rules = derive_rules(counts.filter(is_frequent), min_confidence, by=[period_col])
    antecedent_counts = broadcast_if_small(counts).select(
        period_col, col("itemset").alias("antecedent"), col("freq").alias("matches")
    )
    freq = coalesce("freq", lit(0))
    return (
        rules.select("antecedent", "consequent")
        .distinct()
        .withColumn("periods", baskets.agg(collect_set(period_col)).scalar())
        .withColumn(period_col, explode("periods"))
        .withColumn("itemset", sort_array(concat("antecedent", "consequent")))
        .join(broadcast_if_small(counts), [period_col, "itemset"], "left")
        .join(antecedent_counts, [period_col, "antecedent"], "left")
        .select(
            "antecedent",
            "consequent",
            period_col,
            freq.alias("freq"),
            (freq / col("matches")).alias("confidence"),
            coalesce(
                is_frequent & at_least("freq", min_confidence, "matches"), lit(False)
            ).alias("holds"),
        )
    )


def compare_rules_by_item_flag(
    rules: DataFrame, baskets: DataFrame, flagged_col: str
) -> DataFrame:
    """Add basket counts to each rule, split by whether any antecedent item is in the array ``flagged_col``.

    ``marked_baskets`` and ``plain_baskets`` count the flagged and unflagged baskets that contain the
    antecedent. ``marked_freq`` and ``plain_freq`` count those that also contain the consequent.
    """
    rules = materialize(rules)
    is_flagged = arrays_overlap("itemset", flagged_col)
    has_consequent = contains_all("items", "consequent")
    segments = {"marked": is_flagged, "plain": ~is_flagged}
    counts = (
        match_candidates(
            baskets, rules.select(col("antecedent").alias("itemset"), "consequent")
        )
        .groupBy(col("itemset").alias("antecedent"), "consequent")
        .agg(
            *(
                count_if(condition).alias(f"{name}_baskets")
                for name, condition in segments.items()
            ),
            *(
                count_if(condition & has_consequent).alias(f"{name}_freq")
                for name, condition in segments.items()
            ),
        )
    )
    return rules.join(counts, ["antecedent", "consequent"])


def _count_across_groups(
    baskets: DataFrame, group_col: str, threshold: Threshold, max_len: int | None = None
) -> DataFrame:
    """Return per-group counts and group sizes (``n_baskets``) for itemsets that may be frequent in any group."""
    candidates = find_group_candidates(baskets, [group_col], threshold, max_len)
    group_sizes = baskets.groupBy(group_col).agg(count("*").alias("n_baskets"))
    return materialize(
        count_by(baskets, candidates, [group_col]).join(group_sizes, group_col)
    )

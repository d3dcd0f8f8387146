"""Derive association rules from frequent itemsets without rescanning the baskets."""

from collections.abc import Callable, Sequence
from functools import reduce
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    explode_outer,
    greatest,
    inline,
    lit,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
)

from basketmine.functions.exact import (
    Ratio,
    as_fraction,
    at_least,
    validate_ratio,
    product,
)
from basketmine.functions.itemsets import proper_subset_masks, subset_by_mask
from basketmine.operators.counting import count_candidates
from basketmine.operators.pairs import symmetrize_pairs
from basketmine.operators.skew import join_lookup
from basketmine.sources.scratch import (
    fits_broadcast,
    broadcast_if_small,
    materialize,
    materialize_with_metrics,
    spread,
)

_RULE_COUNT_COLUMNS = [
    "antecedent",
    "consequent",
    "freq",
    "antecedent_freq",
    "consequent_freq",
    "n_baskets",
]
# When counts are broadcast, evaluate this many consequent sizes in one task before materializing the rules.
_LEVELS_PER_STEP = 6
# Below this many antecedent/consequent splits, repartitioning costs more than it saves.
_FEW_SPLITS = 100_000

_stats_cache: WeakKeyDictionary[DataFrame, tuple[int, float]] = WeakKeyDictionary()


def materialize_itemsets(itemsets: DataFrame) -> DataFrame:
    """Materialize itemsets for ``derive_rules``, recording their maximum length and split count during the write."""
    if itemsets not in _stats_cache:
        size = F.size("itemset")
        itemsets, (max_len, n_splits) = materialize_with_metrics(
            itemsets, F.max(size), F.sum(F.pow(2, size) - 2)
        )
        _stats_cache[itemsets] = max(max_len or 0, 2), n_splits or 0
    return itemsets


def derive_rules(
    itemsets: DataFrame,
    min_confidence: Ratio = 0,
    single_consequent: bool = False,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return all rules that split a frequent itemset into two non-empty sides and meet ``min_confidence``.

    Either side may contain several items; ``single_consequent`` limits the consequent to one. ``itemsets`` must
    be downward closed (include all subsets of its itemsets). With ``by``, it holds one mining result per group.

    Moving an item to the consequent never increases confidence, so consequents grow one item at a time and only
    rules that meet the threshold are extended (Agrawal and Srikant, 1994): at most one candidate per rule and item.
    """
    validate_ratio("min_confidence", min_confidence)
    if single_consequent:
        itemsets = materialize(itemsets)
        max_len = 2
        n_splits = 0
    else:
        itemsets = materialize_itemsets(itemsets)
        max_len, n_splits = _stats_cache[itemsets]
    can_broadcast = fits_broadcast(itemsets)
    join_side_count = _make_side_count_joiner(itemsets, list(by), can_broadcast)
    levels_per_step = _LEVELS_PER_STEP if can_broadcast else 1
    initial_cols = {
        "antecedent": col("itemset"),
        "consequent": F.slice("itemset", 1, 0),
        "_place": lit(1),
    }
    rules = (itemsets if n_splits < _FEW_SPLITS else spread(itemsets)).withColumns(
        initial_cols
    )
    rule_batches = []
    meets_confidence = at_least("freq", min_confidence, "antecedent_freq")
    for level in range(max_len - 1):
        if level and level % levels_per_step == 0:
            materialized, (max_consequent_len,) = materialize_with_metrics(
                rules, F.max(F.size("consequent"))
            )
            if max_consequent_len != level:
                rules = materialized
                break
            rule_batches.append(materialized)
            rules = spread(materialized)
        candidates = _move_one_item(
            rules, [*by, "freq", "n_baskets"], may_stay=level % levels_per_step > 0
        )
        rules = join_side_count(candidates, "antecedent").filter(meets_confidence)
    rules = reduce(
        DataFrame.unionByName,
        rule_batches,
        rules if can_broadcast else materialize(rules),
    )
    return with_rule_metrics(
        join_side_count(rules, "consequent").select(*by, *_RULE_COUNT_COLUMNS)
    )


def derive_pair_rules(pairs: DataFrame) -> DataFrame:
    """Return one rule in each direction for every frequent pair."""
    directed_pairs = symmetrize_pairs(pairs).withColumns(
        {side: array(side) for side in ("item", "partner")}
    )
    return with_rule_metrics(directed_pairs.toDF(*_RULE_COUNT_COLUMNS))


def with_rule_metrics(counts: DataFrame) -> DataFrame:
    """Add ``support``, ``confidence`` and ``lift``, computed from each rule's four count columns."""
    freq = col("freq").cast("double")
    n_baskets = col("n_baskets")
    marginal_product = col("antecedent_freq").cast("double") * col("consequent_freq")
    return counts.withColumns(
        {
            "support": freq / n_baskets,
            "confidence": freq / col("antecedent_freq"),
            "lift": freq * n_baskets / marginal_product,
        }
    )


def lift_at_least(min_lift: Ratio) -> Column:
    """Return a predicate for ``lift >= min_lift`` that uses exact arithmetic."""
    return at_least(
        product("freq", "n_baskets"),
        min_lift,
        product("antecedent_freq", "consequent_freq"),
    )


def with_interest_measures(rules: DataFrame) -> DataFrame:
    """Add ``leverage``, ``conviction`` (null when confidence is 1), ``jaccard`` and ``kulczynski``."""
    joint_freq, lhs_freq, rhs_freq, n_baskets = map(col, _RULE_COUNT_COLUMNS[2:])
    leverage_numerator = (
        product(joint_freq, n_baskets) - product(lhs_freq, rhs_freq)
    ).cast("double")
    return rules.withColumns(
        {
            "leverage": leverage_numerator
            / product(n_baskets, n_baskets).cast("double"),
            "conviction": try_divide(
                product(lhs_freq, n_baskets - rhs_freq).cast("double"),
                product(n_baskets, lhs_freq - joint_freq).cast("double"),
            ),
            "jaccard": joint_freq / (lhs_freq + rhs_freq - joint_freq),
            "kulczynski": (joint_freq / lhs_freq + joint_freq / rhs_freq) / 2,
        }
    )


def derive_non_redundant_rules(
    itemsets: DataFrame, min_confidence: Ratio, min_improvement: Ratio
) -> DataFrame:
    """Return single-consequent rules that improve on all their subrules (Bayardo, Agrawal and Gunopulos, 1999).

    ``improvement`` is the rule's confidence minus the highest confidence for any proper subset of
    its antecedent, including the empty set.
    """
    all_rules = materialize(derive_rules(itemsets, single_consequent=True))
    subrules = broadcast_if_small(all_rules).select(
        col("antecedent").alias("subset"),
        "consequent",
        col("freq").alias("simpler_freq"),
        col("antecedent_freq").alias("simpler_matches"),
    )

    def improves_on(freq_col: str, matches_col: str) -> Column:
        margin = product("freq", matches_col) - product(freq_col, "antecedent_freq")
        return at_least(
            margin, min_improvement, product("antecedent_freq", matches_col)
        )

    max_subrule_confidence = greatest(
        F.max(col("simpler_freq") / col("simpler_matches")),
        col("consequent_freq") / col("n_baskets"),
    )
    return (
        spread(all_rules)
        .filter(at_least("freq", min_confidence, "antecedent_freq"))
        .filter(improves_on("consequent_freq", "n_baskets"))
        .withColumn("mask", explode_outer(proper_subset_masks("antecedent")))
        .withColumn("subset", subset_by_mask("antecedent", "mask"))
        .join(subrules, ["subset", "consequent"], "left")
        .groupBy(*all_rules.columns)
        .agg(
            (col("confidence") - max_subrule_confidence).alias("improvement"),
            count_if(~improves_on("simpler_freq", "simpler_matches")).alias("n_rivals"),
        )
        .filter(col("n_rivals") == 0)
        .drop("n_rivals")
    )


def evaluate_rules(rules: DataFrame, baskets: DataFrame, prefix: str) -> DataFrame:
    """Evaluate rules on other baskets, adding ``<prefix>_matches``, ``<prefix>_freq`` and ``<prefix>_confidence``.

    The confidence is null when no basket contains the antecedent.
    """
    matches_col = f"{prefix}_matches"
    freq_col = f"{prefix}_freq"
    rules = materialize(rules).withColumn(
        "whole", sort_array(concat("antecedent", "consequent"))
    )
    candidates = rules.select(
        explode(array("antecedent", "whole")).alias("itemset")
    ).distinct()
    counts = broadcast_if_small(count_candidates(baskets, candidates))
    return (
        rules.join(counts.toDF("antecedent", matches_col), "antecedent")
        .join(counts.toDF("whole", freq_col), "whole")
        .drop("whole")
        .withColumn(f"{prefix}_confidence", try_divide(freq_col, matches_col))
    )


def sweep_thresholds(
    itemsets: DataFrame, supports: Sequence[Ratio], confidences: Sequence[Ratio]
) -> DataFrame:
    """Return ``(min_support, min_confidence, n_itemsets, longest, n_rules)`` for a grid of thresholds.

    ``itemsets`` must have been mined at or below the lowest support, so one mining run covers the whole grid.
    """
    itemsets = materialize(itemsets)
    rules = derive_rules(itemsets, min(confidences, key=as_fraction))
    itemsets_and_rules = itemsets.select(
        "freq", "n_baskets", F.size("itemset").alias("size")
    ).unionByName(
        rules.select("freq", "n_baskets", "antecedent_freq"), allowMissingColumns=True
    )

    def build_summary(support: Ratio, confidence: Ratio) -> Column:
        is_frequent = at_least("freq", support, "n_baskets")
        size = when(is_frequent, col("size"))
        return struct(
            lit(float(as_fraction(support))).alias("min_support"),
            lit(float(as_fraction(confidence))).alias("min_confidence"),
            count(size).alias("n_itemsets"),
            coalesce(F.max(size), lit(0)).alias("longest"),
            count_if(
                is_frequent & at_least("freq", confidence, "antecedent_freq")
            ).alias("n_rules"),
        )

    grid = array(
        [
            build_summary(support, confidence)
            for support in supports
            for confidence in confidences
        ]
    )
    return itemsets_and_rules.agg(grid.alias("grid")).select(inline("grid"))


def _move_one_item(rules: DataFrame, carried: list[str], may_stay: bool) -> DataFrame:
    """Generate candidates by moving one antecedent item to the consequent, from ``_place`` on to avoid duplicates.

    With ``may_stay``, also emit the unchanged rule, with ``_place`` past the last item so it is not extended again.
    """
    size = F.size("antecedent")
    position = col("_place")
    positions = sequence(when(size > 1, position).otherwise(size + 1), size + 1)
    exploded = rules.withColumn("_place", explode(positions))
    return (exploded if may_stay else exploded.filter(position <= size)).select(
        *carried,
        concat(
            F.slice("antecedent", 1, position - 1),
            F.slice("antecedent", position + 1, size),
        ).alias("antecedent"),
        concat("consequent", F.slice("antecedent", position, 1)).alias("consequent"),
        position,
    )


def _make_side_count_joiner(
    itemsets: DataFrame, by: list[str], can_broadcast: bool
) -> Callable[[DataFrame, str], DataFrame]:
    """Return a function that joins antecedent or consequent counts to rules. Common single items skew the join key."""
    counts = itemsets.select(
        struct(*by, "itemset").alias("_key"), col("freq").alias("_freq")
    )
    counts = broadcast(counts) if can_broadcast else materialize(counts)

    def join_side_count(rules: DataFrame, side: str) -> DataFrame:
        keyed = rules.withColumn("_key", struct(*by, col(side).alias("itemset")))
        joined = (
            keyed.join(counts, "_key")
            if can_broadcast
            else join_lookup(keyed, counts, "_key")
        )
        return joined.drop("_key").withColumnRenamed("_freq", f"{side}_freq")

    return join_side_count

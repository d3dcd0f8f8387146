"""Apply association rules to baskets: rule violations, recommendations and hit rates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    arrays_zip,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    get,
    inline,
    lit,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
)

from basketmine.operators.baskets import (
    is_long_basket,
    get_basket_stats,
    split_by_length,
    materialize_baskets,
)
from basketmine.operators.containment import match_candidates
from basketmine.operators.ranking import top_k_per_group
from basketmine.operators.skew import join_lookup
from basketmine.sources.scratch import broadcast_if_small, materialize

# Target number of offers ranked per task, assuming one matching antecedent per basket item.
_OFFERS_PER_TASK = 1_000_000


def find_rule_violations(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """Return ``(basket_id, item, n_rules, confidence)`` for items predicted by rules but missing from a basket.

    Each rule must have a single-item consequent. ``confidence`` is the maximum over the violated rules.
    """
    baskets = materialize_baskets(baskets)
    return (
        _exclude_basket_items(
            match_candidates(baskets, _rules_to_candidates(rules)), baskets
        )
        .groupBy("basket_id", "item")
        .agg(count("*").alias("n_rules"), F.max("confidence").alias("confidence"))
    )


def recommend(baskets: DataFrame, rules: DataFrame, k: int) -> DataFrame:
    """Return ``(basket_id, offer_rank, item, score)`` for the top ``k`` items not already in each basket.

    Each rule must have a single-item consequent. An item's score is the maximum confidence of the
    matching rules that predict it. Ties are broken by item, ascending.
    """
    scores = (
        _generate_offers(baskets, rules, k)
        .groupBy("basket_id", "item")
        .agg(F.max("confidence").alias("score"))
    )
    top_offers = top_k_per_group(
        scores, ["basket_id"], [desc("score"), "item"], k, "offer_rank"
    )
    return top_offers.select("basket_id", "offer_rank", "item", "score")


def select_best_rule(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """Return ``(basket_id, antecedent, item, confidence)`` for each basket's highest-confidence offer.

    Ties are broken by item, then antecedent, both ascending. Baskets with no offer are omitted.
    """
    order_by = [desc("confidence"), "item", "antecedent"]
    return top_k_per_group(
        _generate_offers(baskets, rules, 1), ["basket_id"], order_by, 1, "place"
    ).drop("place")


def compute_hit_rates(
    cases: DataFrame, rules: DataFrame, cutoffs: Sequence[int]
) -> DataFrame:
    """Return ``(top_k, n_cases, n_covered, n_hits, hit_rate)`` for each top-k cutoff.

    ``cases`` are baskets with a held-out item in the ``hidden`` column.
    """
    cases = materialize_baskets(cases)
    n_cases = lit(get_basket_stats(cases).n_baskets).cast("bigint")
    offers = recommend(cases, rules, max(cutoffs)).join(
        cases.select("basket_id", "hidden"), "basket_id"
    )
    cutoff_metrics = [
        struct(
            lit(cutoff).alias("top_k"),
            n_cases.alias("n_cases"),
            count_if(col("offer_rank") == 1).alias("n_covered"),
            count_if(
                (col("item") == col("hidden")) & (col("offer_rank") <= cutoff)
            ).alias("n_hits"),
        )
        for cutoff in cutoffs
    ]
    hit_counts = offers.agg(array(cutoff_metrics).alias("outcomes")).select(
        inline("outcomes")
    )
    return hit_counts.withColumn("hit_rate", try_divide("n_hits", "n_cases"))


def _rules_to_candidates(rules: DataFrame) -> DataFrame:
    return rules.select(
        col("antecedent").alias("itemset"),
        get("consequent", 0).alias("item"),
        "confidence",
    )


def _generate_offers(baskets: DataFrame, rules: DataFrame, k: int) -> DataFrame:
    """Return the matching rules that can contribute to a basket's top ``k`` items.

    A basket of ``n`` items excludes at most ``n`` consequents, so only the top ``k + n`` rules per antecedent
    are needed, although a common item may have thousands. Baskets are matched on antecedents alone. Each
    antecedent's rule list is joined last and truncated immediately, to avoid shuffling a full copy per match.
    """
    baskets = materialize_baskets(baskets)
    max_rank = k + get_basket_stats(baskets).longest
    ranked = top_k_per_group(
        _rules_to_candidates(rules),
        ["itemset"],
        [desc("confidence"), "item"],
        max_rank,
        "place",
    )
    sorted_rules = sort_array(collect_list(struct("place", "item", "confidence")))
    rule_lists = ranked.groupBy("itemset").agg(sorted_rules.alias("menu"))
    rule_lists = materialize(
        rule_lists.select(
            "itemset", col("menu.item").alias("choices"), "menu.confidence"
        )
    )
    antecedents = rule_lists.select("itemset")

    def join_rule_lists(basket_subset: DataFrame, *columns: Column | str) -> DataFrame:
        matches = match_candidates(basket_subset, antecedents).select(
            "basket_id", "itemset", *columns
        )
        return join_lookup(matches, rule_lists, "itemset")

    regular_baskets, long_baskets = split_by_length(baskets)
    parallelism = baskets.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        parallelism, k * get_basket_stats(baskets).n_items // _OFFERS_PER_TASK
    )
    missing_items = F.slice(
        array_except(F.slice("choices", 1, size("items") + k), "items"), 1, k
    )
    confidences = transform(
        "lacking", lambda item: get("confidence", array_position("choices", item) - 1)
    )
    offers = (
        join_rule_lists(regular_baskets, "items")
        .withColumn("lacking", missing_items)
        .select("basket_id", "itemset", "lacking", confidences.alias("confidence"))
        .repartition(n_partitions, "basket_id")
        .select("basket_id", "itemset", inline(arrays_zip("lacking", "confidence")))
    )
    if long_baskets is not None:
        top_consequents = F.slice(arrays_zip("choices", "confidence"), 1, col("reach"))
        long_offers = join_rule_lists(long_baskets, (size("items") + k).alias("reach"))
        long_offers = long_offers.select(
            "basket_id", "itemset", inline(top_consequents)
        )
        basket_items = long_baskets.select(
            "basket_id", explode("items").alias("choices")
        )
        offers = offers.union(
            long_offers.join(
                broadcast_if_small(basket_items), ["basket_id", "choices"], "left_anti"
            ).select(long_offers.columns)
        )
    return offers.toDF("basket_id", "antecedent", "item", "confidence")


def _exclude_basket_items(offers: DataFrame, baskets: DataFrame) -> DataFrame:
    """Drop offers whose ``item`` is already in the basket. Long baskets use an anti join instead of an array scan."""
    _, long_baskets = split_by_length(baskets)
    is_missing = ~array_contains("items", col("item"))
    if long_baskets is None:
        return offers.filter(is_missing)
    basket_items = long_baskets.select("basket_id", explode("items").alias("item"))
    offers = offers.filter(is_long_basket() | is_missing).drop("items")
    return offers.join(
        broadcast_if_small(basket_items), ["basket_id", "item"], "left_anti"
    )

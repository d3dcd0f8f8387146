"""Test deriving, scoring and applying association rules."""

from collections import Counter

import pytest
from pyspark.ml.fpm import FPGrowth
from pyspark.sql.functions import lit, size, sort_array

from basketmine import Threshold, derive_rules, frequent_itemsets
from basketmine.operators import rules as derivation
from basketmine.operators.affinity import with_significance
from basketmine.operators.recommend import (
    select_best_rule,
    find_rule_violations,
    recommend,
)
from basketmine.operators.rules import derive_non_redundant_rules, evaluate_rules
from basketmine.sources import scratch
from tests.helpers import (
    EIGHT_BASKETS,
    make_basket_df,
    brute_force_itemsets,
    make_df,
    collect_as_dict,
    measured_stages,
    random_baskets,
    rows,
    subset_counts,
)


def mine_itemsets(spark, baskets, min_count):
    return frequent_itemsets(
        make_basket_df(spark, baskets), Threshold(min_count=min_count), method="son"
    )


def test_rules_cover_both_directions_and_min_confidence_is_inclusive(spark):
    itemsets_df = mine_itemsets(spark, EIGHT_BASKETS, 3)
    columns = [
        size("antecedent"),
        size("consequent"),
        "freq",
        "support",
        "confidence",
        "lift",
    ]
    assert Counter(rows(derive_rules(itemsets_df, 0.6), *columns)) == {
        (1, 1, 4, 0.5, 0.8, 1.28): 6,
        (2, 1, 3, 0.375, 0.75, 1.2): 3,
        (1, 2, 3, 0.375, 0.6, 1.2): 3,
    }
    assert len(rows(derive_rules(itemsets_df, 0.75))) == 9
    with pytest.raises(ValueError, match="min_confidence"):
        derive_rules(itemsets_df, 1.1)


def brute_force_rules(counts, min_confidence_pct):
    return {
        (antecedent, tuple(item for item in itemset if item not in antecedent)): (
            freq,
            counts[antecedent],
        )
        for itemset, freq in counts.items()
        for antecedent in subset_counts([itemset], len(itemset) - 1)
        if antecedent != itemset
        and 100 * freq >= min_confidence_pct * counts[antecedent]
    }


def derive_rules_from_counts(spark, counts, min_confidence_pct):
    itemsets_df = make_df(
        spark, counts.items(), "itemset array<string>, freq bigint"
    ).withColumn("n_baskets", lit(9_999))
    actual = rows(
        derive_rules(itemsets_df, min_confidence_pct / 100),
        "antecedent",
        "consequent",
        "freq",
        "antecedent_freq",
    )
    assert actual == sorted(
        (*rule, *freqs)
        for rule, freqs in brute_force_rules(counts, min_confidence_pct).items()
    )
    return actual


@pytest.mark.parametrize("percent", [0, 60])
def test_multi_item_consequents_match_brute_force(
    spark, any_limits, monkeypatch, percent
):
    monkeypatch.setattr(derivation, "_LEVELS_PER_STEP", 2)
    actual = derive_rules_from_counts(
        spark, brute_force_itemsets([*random_baskets(24), *["uvwxyz"] * 5], 5), percent
    )
    assert max(len(consequent) for _, consequent, _, _ in actual) == 5


def test_candidate_rule_count_scales_with_output_size(spark, monkeypatch):
    candidate_counts = []
    original_move = derivation._move_one_item

    def record_candidate_count(rules, carried, may_stay):
        candidate_counts.append(original_move(rules, carried, may_stay=False).count())
        return original_move(rules, carried, may_stay)

    monkeypatch.setattr(derivation, "_move_one_item", record_candidate_count)
    # Each extra item halves the support count, so only single-consequent rules reach 50% confidence.
    counts = {
        itemset: 2 ** (11 - len(itemset)) for itemset in subset_counts(["abcdefghijk"])
    }
    n_rules = len(derive_rules_from_counts(spark, counts, 50))
    assert (
        candidate_counts[0] == n_rules
        and not any(candidate_counts[2:])
        and sum(candidate_counts) < 4 * n_rules < 3**11 / 3
    )


def test_single_consequent_rules_match_mllib(spark, any_limits):
    baskets = random_baskets(21)
    model = FPGrowth(minSupport=7.5 / 80, minConfidence=0.5).fit(
        make_basket_df(spark, baskets)
    )
    expected = collect_as_dict(
        model.associationRules, sort_array("antecedent"), "consequent", "lift"
    )
    rules_df = derive_rules(
        mine_itemsets(spark, baskets, 8), 0.5, single_consequent=True
    )
    assert collect_as_dict(
        rules_df, "antecedent", "consequent", "lift"
    ) == pytest.approx(expected)


def test_improvement_threshold_is_inclusive(spark):
    # a => x has confidence 0.3 and x has support 0.2, but 0.3 - 0.2 is below 0.1 in floating point.
    baskets = ["ax"] * 3 + ["a"] * 7 + ["x"] + [""] * 9
    assert (("a",), ("x",)) in rows(
        derive_non_redundant_rules(mine_itemsets(spark, baskets, 3), 0, 0.1),
        "antecedent",
        "consequent",
    )


def test_rules_are_evaluated_on_holdout_baskets(spark):
    rules_df = evaluate_rules(
        derive_rules(mine_itemsets(spark, ["ab", "ab"], 2)),
        make_basket_df(spark, ["a", "ac"]),
        "test",
    )
    actual = rows(
        rules_df, "antecedent", "test_matches", "test_freq", "test_confidence"
    )
    assert actual == [(("a",), 2, 0, 0.0), (("b",), 0, 0, None)]


def test_significance_uses_benjamini_hochberg_step_up(spark):
    # The p-values are 0.0278, 0.0278 and 1; the critical value is only 0.0167 at rank 1, but 0.0333 at rank 2.
    pairs_df = make_df(spark, [(111,), (111,), (100,)], "freq bigint").withColumns(
        {"freq_a": lit(200), "freq_b": lit(200), "n_baskets": lit(400)}
    )
    assert rows(with_significance(pairs_df, 0.05), "freq", "is_significant") == [
        (100, False),
        (111, True),
        (111, True),
    ]
    assert not any(
        is_significant
        for (is_significant,) in rows(
            with_significance(pairs_df, 0.01), "is_significant"
        )
    )


def test_rule_application_matches_brute_force(spark, any_limits):
    rules_df = derive_rules(
        mine_itemsets(spark, random_baskets(22), 6), 0.1, single_consequent=True
    )
    baskets = random_baskets(23, 40)
    matches = sorted(
        (basket_id, -confidence, item, antecedent)
        for antecedent, (item,), confidence in rows(
            rules_df, "antecedent", "consequent", "confidence"
        )
        for basket_id, basket in enumerate(baskets)
        if basket.issuperset(antecedent) and item not in basket
    )
    best_rules, item_scores = {}, {}
    for basket_id, neg_confidence, item, antecedent in matches:
        best_rules.setdefault(basket_id, (basket_id, antecedent, item, -neg_confidence))
        item_scores.setdefault(basket_id, {}).setdefault(item, -neg_confidence)
    top_two = [
        (basket_id, rank, *entry)
        for basket_id, scores in item_scores.items()
        for rank, entry in zip((1, 2), scores.items())
    ]

    baskets_df = make_basket_df(spark, baskets)
    assert rows(recommend(baskets_df, rules_df, 2)) == top_two
    assert rows(select_best_rule(baskets_df, rules_df)) == list(best_rules.values())
    violations = collect_as_dict(
        find_rule_violations(baskets_df, rules_df), "basket_id", "item", "n_rules"
    )
    assert violations == Counter((basket_id, item) for basket_id, _, item, _ in matches)


def test_one_large_basket_does_not_inflate_recommendation_shuffle(spark, monkeypatch):
    monkeypatch.setattr(scratch, "BROADCAST_BYTES", 0)
    rules_df = spark.range(1, 900).selectExpr(
        "array(0L) antecedent", "array(id) consequent", "1 / id confidence"
    )
    baskets_df = make_basket_df(
        spark, [range(800), *([0, 1] for _ in range(3_000))], "bigint"
    )
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        with measured_stages(spark) as stages:
            actual = rows(recommend(baskets_df, rules_df, 2), "basket_id", "item")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert actual == [
        (0, 800),
        (0, 801),
        *((basket_id, item) for basket_id in range(1, 3_001) for item in (2, 3)),
    ]
    assert sum(stage.shuffleWriteBytes() for stage in stages) < 2_000_000

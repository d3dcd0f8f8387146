"""Tests for frequent itemset mining and its variants, checked against brute-force enumeration."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, lit

from basketmine import (
    Threshold,
    assign_chunks,
    chunk_thresholds,
    distinct_candidates,
    frequent_itemsets,
    lists_to_baskets,
    local_itemsets,
    to_baskets,
)
from basketmine.functions import bitmaps
from basketmine.operators.anchored import (
    mine_target_rules,
    mine_all_confidence_itemsets,
)
from basketmine.operators.borders import find_negative_border, find_closed_itemsets
from basketmine.operators.groups import mine_itemsets_by_group
from basketmine.operators.itemsets import METHODS, sample_baskets, find_top_itemsets
from basketmine.operators.two_pass import evaluate_candidates, mine_chunks
from basketmine.operators.utility import mine_high_utility_itemsets
from tests.helpers import (
    EIGHT_BASKETS,
    ITEMS,
    make_basket_df,
    brute_force_itemsets,
    make_df,
    collect_as_dict,
    physical_plan,
    random_baskets,
    rows,
    subset_counts,
)


def test_basket_conversion_deduplicates_items_and_keeps_empty_baskets(spark):
    lines = make_df(
        spark,
        [(1, "b"), (1, "a"), (1, "a"), (1, None), (2, None), (None, "a")],
        "id int, sku string",
    )
    lists = [
        (1, ["b", "a", "a", None]),
        (1, ["b", "a", "a", None]),
        (2, []),
        (3, None),
        (None, ["a"]),
    ]
    expected = {1: ("a", "b"), 2: ()}
    assert collect_as_dict(to_baskets(lines, "id", "sku")) == expected
    assert (
        collect_as_dict(
            lists_to_baskets(
                make_df(spark, lists, "id int, skus array<string>"), "id", "skus"
            )
        )
        == expected
    )


def test_second_pass_removes_false_positives_and_corrects_counts(spark):
    baskets_df = make_basket_df(spark, EIGHT_BASKETS)
    threshold = Threshold(min_count=3)
    chunked_df = assign_chunks(baskets_df, 2, by="basket_id")
    assert rows(chunk_thresholds(chunked_df, threshold)) == [(0, 4, 2), (1, 4, 2)]
    local_df = local_itemsets(chunked_df, threshold)
    assert len(rows(local_df)) == 13
    candidates = distinct_candidates(local_df)
    assert (("d",),) in rows(candidates)
    result = collect_as_dict(
        evaluate_candidates(baskets_df, candidates, threshold), "itemset", "freq"
    )
    assert {"".join(itemset): freq for itemset, freq in result.items()} == dict(
        a=5, b=5, c=5, ab=4, ac=4, bc=4, abc=3
    )


@pytest.mark.parametrize("method", METHODS)
def test_every_method_matches_brute_force(spark, any_limits, method):
    baskets = random_baskets(1)
    result = frequent_itemsets(
        make_basket_df(spark, baskets), Threshold(0.1), method=method
    )
    assert rows(result) == sorted(
        (itemset, freq, 80, freq / 80)
        for itemset, freq in brute_force_itemsets(baskets, 8).items()
    )


@pytest.mark.parametrize("method", ["son", "levelwise", "fpgrowth"])
@pytest.mark.parametrize("max_len", [1, 2])
def test_respects_max_len_for_integer_items(spark, method, max_len):
    baskets = [[10, 9, -1], [10, 9, -1], [9], []]
    result = frequent_itemsets(
        make_basket_df(spark, baskets, "int"), Threshold(min_count=2), max_len, method
    )
    assert collect_as_dict(result, "itemset", "freq") == brute_force_itemsets(
        baskets, 2, max_len
    )


@pytest.mark.parametrize("method", ["son", "levelwise", "fpgrowth"])
def test_threshold_edge_cases(spark, method):
    def mine(baskets, threshold):
        return collect_as_dict(
            frequent_itemsets(make_basket_df(spark, baskets), threshold, method=method),
            "itemset",
            "freq",
        )

    assert mine(["a"] * 7 + ["b"] * 93, Threshold(0.07)) == {("a",): 7, ("b",): 93}
    assert mine(["a", ""], Threshold(0.6)) == {}
    assert mine(["a"], Threshold(min_count=2)) == {}
    assert mine([], Threshold(0.5)) == {}


@pytest.mark.parametrize("n_chunks", [1, 3, 20])
def test_results_are_independent_of_chunk_count(spark, n_chunks):
    result = frequent_itemsets(
        make_basket_df(spark, EIGHT_BASKETS), Threshold(min_count=3), n_chunks=n_chunks
    )
    assert collect_as_dict(result, "itemset", "freq") == brute_force_itemsets(
        EIGHT_BASKETS, 3
    )


def test_task_retries_do_not_change_results(spark, monkeypatch):
    flatten = bitmaps.flatten

    def fail_on_first_attempt(lists):
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("a lost executor, made up for the test")
        return flatten(lists)

    # Both passes call this function, and the patched module is serialized to the executors.
    monkeypatch.setattr(bitmaps, "flatten", fail_on_first_attempt)
    result = frequent_itemsets(
        make_basket_df(spark, EIGHT_BASKETS), Threshold(min_count=3), n_chunks=2
    )
    assert collect_as_dict(result, "itemset", "freq") == brute_force_itemsets(
        EIGHT_BASKETS, 3
    )


def test_son_raises_when_every_subset_would_be_a_candidate(spark, monkeypatch):
    monkeypatch.setattr("basketmine.operators.two_pass.CHUNK_VOLUME", 5)
    with pytest.raises(ValueError, match="level by level"):
        frequent_itemsets(
            make_basket_df(spark, EIGHT_BASKETS), Threshold(min_count=3), method="son"
        )


def test_falls_back_to_levelwise_when_chunk_exceeds_candidate_limit(spark, monkeypatch):
    monkeypatch.setattr("basketmine.operators.two_pass.MAX_LOCAL_SETS", 2)
    baskets_df = make_basket_df(spark, EIGHT_BASKETS * 6)
    threshold = Threshold(min_count=18)
    assert collect_as_dict(
        frequent_itemsets(baskets_df, threshold), "itemset", "freq"
    ) == brute_force_itemsets(EIGHT_BASKETS * 6, 18)
    with pytest.raises(ValueError, match="level by level"):
        frequent_itemsets(baskets_df, threshold, method="son")


@pytest.mark.parametrize(
    "settings", [{"method": "guess"}, {"max_len": 0}, {"n_chunks": 0}]
)
def test_rejects_invalid_settings(spark, settings):
    with pytest.raises(ValueError):
        frequent_itemsets(
            make_basket_df(spark, EIGHT_BASKETS), Threshold(0.5), **settings
        )


def test_chunk_assignment_is_balanced_for_strided_ids_and_independent_of_other_baskets(
    spark,
):
    ids = spark.range(0, 16 * 16_000, 16).toDF("basket_id")
    chunks = collect_as_dict(assign_chunks(ids, 16))
    sizes = Counter(chunks.values())
    assert sorted(sizes) == list(range(16))
    assert all(abs(size - 1000) < 150 for size in sizes.values())
    assert (
        collect_as_dict(
            assign_chunks(ids.filter("basket_id > 9000").repartition(3), 16)
        ).items()
        <= chunks.items()
    )


def test_groups_of_any_size_are_mined_at_their_own_threshold(spark, any_limits):
    baskets = random_baskets(2, 120)
    baskets_df = make_basket_df(spark, baskets).withColumn(
        "is_small", col("basket_id") < 15
    )
    result = mine_itemsets_by_group(baskets_df, ["is_small"], Threshold(0.1, floor=3))
    expected = {
        (True, itemset): freq
        for itemset, freq in brute_force_itemsets(baskets[:15], 3).items()
    }
    expected |= {
        (False, itemset): freq
        for itemset, freq in brute_force_itemsets(baskets[15:], 11).items()
    }
    assert collect_as_dict(result, "is_small", "itemset", "freq") == expected


def test_falls_back_to_levelwise_when_group_exceeds_itemset_limit(spark, monkeypatch):
    monkeypatch.setattr("basketmine.operators.two_pass.MAX_LOCAL_SETS", 5)
    baskets = ["ab"] * 15 + random_baskets(2, 60)
    baskets_df = make_basket_df(spark, baskets).withColumn(
        "is_plain", col("basket_id") < 15
    )
    expected = {
        (True, itemset): freq
        for itemset, freq in brute_force_itemsets(baskets[:15], 2).items()
    }
    expected |= {
        (False, itemset): freq
        for itemset, freq in brute_force_itemsets(baskets[15:], 6).items()
    }
    assert (
        collect_as_dict(
            mine_itemsets_by_group(baskets_df, ["is_plain"], Threshold(0.1)),
            "is_plain",
            "itemset",
            "freq",
        )
        == expected
    )


def test_partition_count_matches_chunk_count(spark):
    metadata_cols = {"n_baskets": lit(8), "min_count": lit(3), "n_chunks": lit(500)}
    plan = physical_plan(
        mine_chunks(
            make_basket_df(spark, EIGHT_BASKETS).withColumns(metadata_cols),
            [],
            None,
            min_tasks=500,
        )
    )
    assert ", 500), REPARTITION_BY_NUM" in plan


@pytest.mark.parametrize("method", METHODS)
def test_unsorted_arrays_with_duplicates_are_treated_as_sets(spark, method):
    raw_df = make_df(
        spark,
        [(1, ["a", "b"]), (2, ["b", None, "a", "b"]), (3, None)],
        "basket_id int, items array<string>",
    )
    result = frequent_itemsets(raw_df, Threshold(min_count=2), method=method)
    assert rows(result) == [
        (("a",), 2, 2, 1.0),
        (("a", "b"), 2, 2, 1.0),
        (("b",), 2, 2, 1.0),
    ]


def test_closed_itemsets_and_negative_border_match_brute_force(spark, any_limits):
    baskets = [*random_baskets(3), *["z"] * 9]
    counts = subset_counts(baskets)
    frequent = brute_force_itemsets(baskets, 9)
    superset_freqs = {
        subset: [
            frequent[superset] for superset in frequent if set(subset) < set(superset)
        ]
        for subset in frequent
    }
    closed = find_closed_itemsets(
        frequent_itemsets(
            make_basket_df(spark, baskets), Threshold(min_count=9), method="son"
        )
    )
    assert collect_as_dict(closed, "itemset", "is_maximal") == {
        s: not superset_freqs[s]
        for s in frequent
        if frequent[s] not in superset_freqs[s]
    }

    expected = {
        itemset: counts[itemset]
        for size in range(1, 7)
        for itemset in combinations(sorted([*ITEMS, "z"]), size)
        if itemset not in frequent
        and all(
            not subset or subset in frequent
            for subset in combinations(itemset, size - 1)
        )
    }
    assert 0 in expected.values()
    assert (
        collect_as_dict(
            find_negative_border(
                make_basket_df(spark, baskets), Threshold(min_count=9)
            ),
            "itemset",
            "freq",
        )
        == expected
    )


@pytest.mark.parametrize(
    ("baskets", "k"),
    [(random_baskets(4), 1), (random_baskets(4), 60), (EIGHT_BASKETS, 100)],
)
def test_top_itemsets_break_ties_by_size_then_text(spark, baskets, k):
    counts = {
        itemset: freq
        for itemset, freq in subset_counts(baskets).items()
        if len(itemset) > 1
    }
    top_k = sorted(
        counts, key=lambda itemset: (-counts[itemset], len(itemset), ",".join(itemset))
    )[:k]
    result = find_top_itemsets(make_basket_df(spark, baskets), k)
    assert rows(result, "set_rank", "itemset", "freq") == [
        (i, s, counts[s]) for i, s in enumerate(top_k, 1)
    ]


def test_top_itemsets_handle_many_identical_long_baskets(spark):
    items = [f"item{i:02}" for i in range(60)]
    result = find_top_itemsets(make_basket_df(spark, [items] * 40), 50)
    assert rows(result, "itemset", "freq") == [
        (pair, 40) for pair in list(combinations(items, 2))[:50]
    ]


def test_all_confidence_itemsets_match_brute_force(spark, any_limits):
    baskets = random_baskets(5)
    counts = subset_counts(baskets)
    expected = {
        itemset: freq / max(counts[(item,)] for item in itemset)
        for itemset, freq in counts.items()
        if len(itemset) > 1
        and freq >= 3
        and all(10 * freq >= 3 * counts[(item,)] for item in itemset)
    }
    assert (
        collect_as_dict(
            mine_all_confidence_itemsets(make_basket_df(spark, baskets), 3, 0.3),
            "itemset",
            "all_confidence",
        )
        == expected
    )


def test_target_rules_use_per_target_threshold(spark, any_limits):
    baskets = random_baskets(6)
    targets = ["bag", "f", "～", "unsold"]
    counts = subset_counts(baskets, 3)
    expected = {
        (antecedent, (target,)): freq / counts[antecedent]
        for itemset, freq in counts.items()
        for target in set(itemset) & set(targets)
        if (antecedent := tuple(item for item in itemset if item != target))
        and freq >= max(3, counts[(target,)] / 4)
    }
    targets_df = make_df(spark, [(target,) for target in targets], "item string")
    result = mine_target_rules(
        make_basket_df(spark, baskets), targets_df, Threshold(0.25, floor=3), max_len=2
    )
    assert collect_as_dict(result, "antecedent", "consequent", "confidence") == expected


def test_finds_high_utility_itemsets_with_low_utility_subsets(spark, any_limits):
    rng = random.Random(7)
    priced_baskets = [
        {item: rng.choice([1, 2, 3, 60]) for item in sorted(basket)}
        for basket in random_baskets(7)
    ]
    utilities = Counter()
    for basket in priced_baskets:
        for itemset in subset_counts([basket], 3):
            utilities[itemset] += sum(basket[item] for item in itemset)
    total = sum(sum(basket.values()) for basket in priced_baskets)
    expected = {
        itemset: utility
        for itemset, utility in utilities.items()
        if 12.5 * utility >= total
    }
    assert any((itemset[0],) not in expected for itemset in expected)
    sales = [
        (basket_id, *sale)
        for basket_id, basket in enumerate(priced_baskets)
        for sale in basket.items()
    ]
    lines = make_df(
        spark,
        [*sales, (0, None, 500), (0, "bag", -9), (0, "a", None)],
        "id int, sku string, cents int",
    )
    assert (
        collect_as_dict(
            mine_high_utility_itemsets(lines, "id", "sku", "cents", 0.08, 3),
            "itemset",
            "value",
        )
        == expected
    )


def test_sampling_keeps_whole_baskets_regardless_of_row_order(spark):
    lines = spark.range(30_000).select((col("id") % 10_000).alias("basket"))
    sample = Counter(rows(sample_baskets(lines, "basket", 1000, seed=1)))
    assert set(sample.values()) == {3}
    assert 880 < len(sample) < 1120
    assert (
        Counter(rows(sample_baskets(lines.repartition(7), "basket", 1000, seed=1)))
        == sample
    )
    assert Counter(rows(sample_baskets(lines, "basket", 1000, seed=2))) != sample
    assert sample_baskets(lines, "basket", 10_000) is lines

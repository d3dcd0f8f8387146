"""Tests for candidate matching, support counting and frequent pair counting."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import (
    array,
    col,
    lit,
    nullifzero,
    sequence,
    sort_array,
    xxhash64,
)

from basketmine import (
    Threshold,
    count_by,
    count_candidates,
    frequent_pairs,
    match_candidates,
    to_candidates,
)
from basketmine.operators import buckets, containment, counting
from basketmine.operators.baskets import materialize_baskets
from basketmine.operators.pairs import generate_item_pairs
from basketmine.operators.skew import join_lookup
from basketmine.sources import scratch
from tests.helpers import (
    ITEMS,
    make_basket_df,
    brute_force_pairs,
    make_candidate_df,
    make_df,
    collect_as_dict,
    physical_plan,
    random_baskets,
    rows,
    subset_counts,
)

BASKETS = random_baskets(11)
CANDIDATES = {
    *(
        tuple(sorted(random.Random(seed).sample(ITEMS, 1 + seed % 4)))
        for seed in range(60)
    ),
    ("c", "d", "e", "f"),
    ("c", "d", "e", "never"),
    tuple(sorted(ITEMS)),
}
MATCHES = sorted(
    (basket_id, c)
    for basket_id, basket in enumerate(BASKETS)
    for c in CANDIDATES
    if basket.issuperset(c)
)


def test_candidates_are_distinct_non_empty_sets(spark):
    df = make_df(
        spark,
        [(["b", "a"],), (["a", None, "b", "b"],), ([],), ([None],), (None,)],
        "skus array<string>",
    )
    assert rows(to_candidates(df, "skus")) == [(("a", "b"),)]


def test_baskets_match_each_contained_candidate_once(spark, any_limits):
    matches = match_candidates(
        make_basket_df(spark, BASKETS), make_candidate_df(spark, CANDIDATES)
    )
    assert rows(matches, "basket_id", "itemset") == MATCHES
    plan = physical_plan(matches)
    assert "NestedLoop" not in plan
    assert "Cartesian" not in plan
    assert ("SortMergeJoin" in plan) == (scratch.BROADCAST_BYTES == 0)


def test_hot_item_that_sorts_first_does_not_inflate_prefix_count(spark, monkeypatch):
    steps, original = [], containment._lengthen
    monkeypatch.setattr(
        containment,
        "_lengthen",
        lambda *args: steps.append(original(*args)) or steps[-1],
    )
    baskets = [["a", *(f"other{i}-{j}" for j in range(9))] for i in range(100)] + [
        ["a", "rare7"]
    ]
    candidates = [["a"], *(["a", f"rare{i}"] for i in range(50))]
    matches = match_candidates(
        make_basket_df(spark, baskets), make_candidate_df(spark, candidates)
    )
    assert matches.count() == 102 and max(step.count() for step in steps[1:]) < 110


def test_counts_large_candidate_set_in_one_scan_without_collecting_to_driver(
    spark, monkeypatch
):
    rows_read = spark.sparkContext.accumulator(0)
    collected_sizes = []
    to_arrow = type(spark.range(0)).toArrow

    def count_rows_read(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    monkeypatch.setattr(
        type(spark.range(0)),
        "toArrow",
        lambda df: collected_sizes.append(df.count()) or to_arrow(df),
    )
    item_lists = [random.Random(seed).sample(range(2_000), 12) for seed in range(3_000)]
    baskets = make_basket_df(spark, item_lists, "int")
    candidates = spark.range(1_000_000).selectExpr(
        "array(int(id div 1000), int(1000 + id % 1000)) AS itemset"
    )
    counts = count_by(
        baskets.mapInArrow(count_rows_read, baskets.schema), candidates
    ).collect()
    assert rows_read.value == 3_000 and max(collected_sizes) <= 2_000
    expected = {
        (a, b): freq
        for (a, b), freq in brute_force_pairs(item_lists).items()
        if a < 1_000 <= b
    }
    assert {tuple(itemset): freq for itemset, freq in counts} == expected


@pytest.mark.parametrize("max_buckets", [1 << 25, 8_000])
def test_hash_buckets_prune_most_infrequent_pairs_with_zero_broadcast_threshold(
    spark, monkeypatch, max_buckets
):
    monkeypatch.setattr(scratch, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(buckets, "MAX_BUCKETS", max_buckets)
    item_lists = [
        random.Random(seed).sample(range(2, 3_000), 10) for seed in range(2_000)
    ] + [[0, 1]] * 40
    pairs = generate_item_pairs(
        materialize_baskets(make_basket_df(spark, item_lists, "int"))
    )
    assert buckets.should_use_hash_buckets(
        90_040, 3_000, 40
    ) and not buckets.should_use_hash_buckets(90_040, 3_000, 2)
    pair_counts = Counter(
        rows(
            buckets.filter_by_frequent_buckets(
                pairs, buckets.compute_bucket_count(90_040, 40), 40
            )
        )
    )
    assert pair_counts[0, 1] == 40 and pair_counts.total() < 50


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_isolates_hot_key_and_matches_regular_join(spark, monkeypatch, how):
    monkeypatch.setattr(scratch, "BROADCAST_BYTES", 5_000)
    skewed_df = spark.range(3_000).selectExpr(
        "id", "if(id % 3 = 0, 7, nullif(id, 1)) AS key"
    )
    lookup_df = spark.range(1, 3_000, 2).select(
        col("id").alias("key"), xxhash64("id").alias("value")
    )
    joined = join_lookup(skewed_df, lookup_df, "key", how)
    assert "Union" in physical_plan(joined)
    assert rows(joined) == rows(skewed_df.join(lookup_df, "key", how))


def test_unmatched_candidates_have_zero_count(spark, any_limits):
    counts = count_candidates(
        make_basket_df(spark, BASKETS), make_candidate_df(spark, CANDIDATES)
    )
    assert collect_as_dict(counts) == dict.fromkeys(CANDIDATES, 0) | Counter(
        itemset for _, itemset in MATCHES
    )


@pytest.mark.parametrize(
    ("limit", "value"),
    [("_MAX_OPEN_COUNTS", 1), ("MAX_BROADCAST_CANDIDATES", 5), (None, None)],
)
def test_grouped_counts_include_null_group(spark, monkeypatch, limit, value):
    if limit:
        monkeypatch.setattr(counting, limit, value)
    grouped = make_basket_df(spark, BASKETS).withColumn(
        "group", nullifzero(col("basket_id") % 3)
    )
    counts = count_by(grouped, make_candidate_df(spark, CANDIDATES), ["group"])
    assert collect_as_dict(counts) == Counter(
        (basket_id % 3 or None, itemset) for basket_id, itemset in MATCHES
    )


@pytest.mark.parametrize(
    ("min_count", "n_buckets"),
    [(1, None), (4, None), (16, None), (4, 1), (4, 64), (4, "auto")],
)
def test_frequent_pairs_match_brute_force_for_all_strategies(
    spark, any_limits, min_count, n_buckets
):
    counts = subset_counts(BASKETS, 1)
    expected = sorted(
        (a, b, freq, counts[(a,)], counts[(b,)], 80)
        for (a, b), freq in brute_force_pairs(BASKETS, min_count).items()
    )
    assert expected
    assert (
        rows(
            frequent_pairs(
                make_basket_df(spark, BASKETS),
                Threshold(min_count=min_count),
                n_buckets,
            )
        )
        == expected
    )


def test_oversized_basket_is_not_exploded_into_pairs(spark):
    """All 100,000 items in the oversized basket are frequent, so exploding it would produce five billion pairs."""
    small = spark.range(100_000).select(
        "id", sort_array(array("id", (col("id") + 1) % 100_000))
    )
    oversized = spark.range(-1, 0).select(
        "id", sequence(lit(0).cast("bigint"), lit(99_999))
    )
    pairs = frequent_pairs(
        small.union(oversized).toDF("basket_id", "items"), Threshold(min_count=2)
    )
    assert rows(pairs.groupBy("freq", "freq_a").count()) == [(2, 3, 100_000)]

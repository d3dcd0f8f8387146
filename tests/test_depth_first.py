"""Tests for depth-first mining by projection, items deferred by the first pass, and first-pass count bounds."""

import logging

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from basketmine import Threshold, frequent_itemsets, to_baskets
from basketmine.operators import depth_first, two_pass
from basketmine.operators.baskets import Extent, get_basket_stats, materialize_baskets
from basketmine.operators.depth_first import (
    expand_families,
    family_size,
    mine_frequent_families,
)
from basketmine.operators.itemsets import find_candidates
from basketmine.sources import scratch
from tests.helpers import (
    make_basket_df,
    brute_force_itemsets,
    counted_jobs,
    make_df,
    collect_as_dict,
    random_baskets,
    rows,
    subset_counts,
)


def make_bundle(size):
    return [f"trade{i:02}" for i in range(size)]


def test_forty_item_bundle_yields_forty_families(spark):
    families = mine_frequent_families(
        make_basket_df(spark, [make_bundle(40)] * 3 + ["ab"]), 2
    )
    assert rows(families.agg(count("*"), F.sum(family_size()), F.max("freq"))) == [
        (40, 2**40 - 1, 3)
    ]
    assert collect_as_dict(
        expand_families(families, max_len=2)
    ) == brute_force_itemsets([make_bundle(40)] * 3, 2, max_len=2)


def test_oversized_projections_are_split_in_passes_that_skip_implied_items(
    spark, monkeypatch, caplog
):
    monkeypatch.setattr(depth_first, "PROJECTION_VOLUME", 3)
    caplog.set_level(logging.INFO, depth_first.__name__)
    baskets = [make_bundle(9)] * 4 + [
        [*make_bundle(9), "a"],
        [*make_bundle(9), "a", "b"],
        "ab",
        "a",
    ]
    assert collect_as_dict(
        expand_families(mine_frequent_families(make_basket_df(spark, baskets), 2))
    ) == brute_force_itemsets(baskets, 2)
    assert len(caplog.messages) == 3


@pytest.mark.parametrize("max_len", [1, 3])
def test_mines_only_itemsets_containing_a_target_item(spark, any_limits, max_len):
    baskets = [basket | {"always"} for basket in random_baskets(31)]
    targets = {"always", "f", "unsold"}
    targets_df = make_df(spark, [(item,) for item in targets], "item string")
    result = expand_families(
        mine_frequent_families(
            make_basket_df(spark, baskets), 6, max_len, containing=targets_df
        ),
        max_len,
    )
    assert collect_as_dict(result) == {
        key: freq
        for key, freq in brute_force_itemsets(baskets, 6, max_len).items()
        if targets & set(key)
    }


@pytest.mark.parametrize(
    "baskets", [[], [[], [1]], [[10, 9, -1], [10, 9, -1], [9], []]]
)
def test_handles_integer_items_and_empty_results(spark, baskets):
    result = frequent_itemsets(
        make_basket_df(spark, baskets, "int"),
        Threshold(min_count=2),
        method="depthfirst",
    )
    assert collect_as_dict(result, "itemset", "freq") == brute_force_itemsets(
        baskets, 2
    )


def test_job_count_with_deferred_items_does_not_scale_with_itemset_length(spark):
    job_counts = []
    for common_basket in ("ab", "abcdefgh"):
        baskets_df = make_basket_df(
            spark, [common_basket] * 900 + [["a", *make_bundle(40)]] * 99
        )
        assert (
            two_pass.run_first_pass(baskets_df, Threshold(0.1)).deferred.count() == 40
        )
        with counted_jobs(spark) as jobs:
            result = collect_as_dict(
                frequent_itemsets(baskets_df, Threshold(0.1)), "itemset", "freq"
            )
        assert result == brute_force_itemsets([common_basket] * 900 + ["a"] * 99, 100)
        job_counts.append(len(jobs))
    assert job_counts[1] <= job_counts[0] + 2


def test_itemsets_with_deferred_items_are_merged_with_chunk_results(spark, monkeypatch):
    monkeypatch.setattr(two_pass, "MAX_LOCAL_SETS", 1_000)
    baskets = random_baskets(32, 300) + [["bag", *make_bundle(8)]] * 40
    baskets_df = materialize_baskets(make_basket_df(spark, baskets))
    threshold = Threshold(min_count=40)
    first_pass = two_pass.run_first_pass(baskets_df, threshold)
    expected = brute_force_itemsets(baskets, 40)
    assert rows(first_pass.deferred) == [(item,) for item in make_bundle(8)]
    assert ("a", "bag") in collect_as_dict(first_pass.bounds, "itemset", "freq")
    assert (
        collect_as_dict(frequent_itemsets(baskets_df, threshold), "itemset", "freq")
        == expected
    )
    assert (
        expected.keys()
        <= collect_as_dict(
            find_candidates(baskets_df, threshold), "itemset", lit(1)
        ).keys()
    )


def test_second_pass_recounts_only_itemsets_with_inconclusive_bounds(
    spark, monkeypatch
):
    baskets = random_baskets(33, 1_000)
    recounted = []
    count_by = two_pass.count_by
    monkeypatch.setattr(
        two_pass,
        "count_by",
        lambda *args: recounted.extend(rows(args[1])) or count_by(*args),
    )
    baskets_df = materialize_baskets(make_basket_df(spark, baskets))
    threshold = Threshold(0.05)
    counts = subset_counts(baskets)
    bounds = two_pass.run_first_pass(baskets_df, threshold, n_chunks=8).bounds
    assert all(
        lower <= counts[itemset] <= upper for itemset, lower, upper in rows(bounds)
    )
    assert collect_as_dict(
        two_pass.run_second_pass(baskets_df, bounds, threshold), "itemset", "freq"
    ) == brute_force_itemsets(baskets, 50)
    exact = rows(bounds.filter("freq = max_freq"))
    pruned = rows(bounds.filter("max_freq < 50"))
    assert exact and pruned and sorted(exact + pruned + recounted) == rows(bounds)
    assert rows(find_candidates(baskets_df, threshold, n_chunks=8)) == rows(
        bounds, "itemset"
    )


def test_basket_stats_are_collected_during_materialization(spark):
    lines = spark.range(10).selectExpr("id div 4 AS basket", "nullif(id, 8) AS item")
    with counted_jobs(spark) as baseline_jobs:
        scratch.materialize(to_baskets(lines, "basket", "item"))
    with counted_jobs(spark) as jobs_with_stats:
        assert get_basket_stats(
            materialize_baskets(to_baskets(lines, "basket", "item"))
        ) == Extent(3, 9, 4, 12, 0)
    assert len(jobs_with_stats) == len(baseline_jobs)
    assert get_basket_stats(
        materialize_baskets(to_baskets(lines.filter("item < 0"), "basket", "item"))
    ) == Extent(0, 0, 0, 0, 0)


def test_metrics_fall_back_to_materialized_rows_on_observation_timeout(
    spark, monkeypatch
):
    df = spark.range(5)
    observe = type(spark.range(0)).observe
    monkeypatch.setattr(scratch, "_OBSERVATION_SECONDS", 0)
    monkeypatch.setattr(
        type(df), "observe", lambda self, *args: (observe(self, *args), self)[1]
    )
    assert scratch.materialize_with_metrics(df, F.sum("id"))[1] == (10,)

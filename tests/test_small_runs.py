"""Test that optimizations for large inputs are skipped on small inputs without changing the results."""

from itertools import combinations
from unittest.mock import Mock

import pytest

from basketmine.operators import counting, two_pass
from basketmine.operators import rules as derivation
from basketmine.operators.baskets import materialize_baskets
from basketmine.operators.itemsets import frequent_itemsets
from basketmine.sources.scratch import materialize
from basketmine.threshold import Threshold
from tests.helpers import make_df


@pytest.fixture
def baskets(spark):
    """Return 300 baskets with a total volume of 1,200, each containing a, b and one unique item."""
    data = [(basket_id, ["a", "b", f"rare {basket_id}"]) for basket_id in range(300)]
    return materialize_baskets(
        make_df(spark, data, "basket_id bigint, items array<string>")
    )


def collect_itemset_counts(itemsets_df):
    return sorted((tuple(row.itemset), row.freq) for row in itemsets_df.collect())


def spy_on(monkeypatch, module, name):
    monkeypatch.setattr(module, name, spy := Mock(wraps=getattr(module, name)))
    return spy


@pytest.mark.parametrize("extra_chunks", [0, 1])
def test_infrequent_items_are_prefiltered_only_if_chunks_outnumber_cores(
    spark, baskets, monkeypatch, extra_chunks
):
    monkeypatch.setattr(
        two_pass,
        "CHUNK_VOLUME",
        1_200 // (spark.sparkContext.defaultParallelism + extra_chunks),
    )
    filter_spy = spy_on(monkeypatch, two_pass, "keep_items")
    assert collect_itemset_counts(frequent_itemsets(baskets, Threshold(0.5))) == [
        (("a",), 300),
        (("a", "b"), 300),
        (("b",), 300),
    ]
    assert filter_spy.call_count == extra_chunks


@pytest.mark.parametrize("limit, in_tries", [(3, False), (2, True), (1, True)])
def test_all_candidates_are_counted_regardless_of_broadcast_limit(
    spark, baskets, monkeypatch, limit, in_tries
):
    candidates_df = make_df(
        spark, [(["a"],), (["a", "b"],), (["b", "rare 7"],)], "itemset array<string>"
    )
    monkeypatch.setattr(counting, "MAX_BROADCAST_CANDIDATES", limit)
    trie_spy = spy_on(monkeypatch, counting, "_count_in_tries")
    expected = [(("a",), 300), (("a", "b"), 300), (("b", "rare 7"), 1)]
    assert collect_itemset_counts(counting.count_by(baskets, candidates_df)) == expected
    assert trie_spy.called == in_tries


@pytest.mark.parametrize("few_splits", [18, 19])
def test_itemsets_are_repartitioned_only_if_split_count_reaches_threshold(
    spark, monkeypatch, few_splits
):
    data = [
        (list(items), 2, 4) for size in (1, 2, 3) for items in combinations("abc", size)
    ]
    data += [(list(items), 2, 4) for items in ("x", "y", "z", "xy", "xz", "yz")]
    itemsets_df = materialize(
        make_df(spark, data, "itemset array<string>, freq bigint, n_baskets bigint")
    )
    monkeypatch.setattr(derivation, "_FEW_SPLITS", few_splits, raising=False)
    repartition_spy = spy_on(monkeypatch, derivation, "spread")
    assert derivation.derive_rules(itemsets_df, 1).count() == 18
    assert repartition_spy.called == (few_splits == 18)


def test_planning_rules_from_materialized_itemsets_triggers_no_jobs(spark, baskets):
    itemsets_df = derivation.materialize_itemsets(
        frequent_itemsets(baskets, Threshold(0.5))
    )
    scheduler = spark._jsc.sc().dagScheduler()
    n_jobs = scheduler.numTotalJobs()
    rules_df = derivation.derive_rules(itemsets_df, 1)
    assert scheduler.numTotalJobs() == n_jobs
    assert sorted(
        (rule.antecedent, rule.consequent) for rule in rules_df.collect()
    ) == [(["a"], ["b"]), (["b"], ["a"])]

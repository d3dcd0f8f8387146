"""Tests for task-local itemset counting against brute-force subset enumeration."""

from itertools import combinations
from unittest import mock

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from basketmine.functions import bitmaps, tries
from basketmine.functions.prefix_growth import grow_prefixes
from tests.helpers import ITEMS, brute_force_itemsets

BASKETS = st.lists(st.sets(st.sampled_from(ITEMS[4:]), max_size=7), max_size=140)
NUMBERS = st.sets(st.integers(1, 9), max_size=7).map(sorted)
SLICES = st.sampled_from([1, 5, 1 << 18])


def as_arrow(itemsets):
    return pa.array([sorted(itemset) for itemset in itemsets], pa.list_(pa.string()))


@settings(deadline=None, database=None)
@given(BASKETS, st.integers(1, 5), st.none() | st.integers(1, 4), SLICES)
def test_apriori_matches_brute_force(baskets, min_count, max_len, slice_size):
    with mock.patch.object(bitmaps, "_SLICE", slice_size):
        itemsets, counts, deferred = bitmaps.apriori(
            as_arrow(baskets), min_count, max_len
        )
    actual = sorted(zip(map(tuple, itemsets.to_pylist()), counts))
    assert actual == sorted(
        brute_force_itemsets(baskets, min_count, max_len).items()
    ) and not len(deferred)


@settings(deadline=None, database=None)
@given(
    BASKETS,
    st.lists(st.sets(st.sampled_from(ITEMS), min_size=1, max_size=4), min_size=1),
    SLICES,
)
def test_itemset_counter_handles_sliced_batches(baskets, candidates, slice_size):
    baskets = baskets * 9
    with mock.patch.object(bitmaps, "_SLICE", slice_size):
        counts = bitmaps.ItemsetCounter(as_arrow(candidates)).count(
            as_arrow(baskets)[3:]
        )
    assert list(counts) == [
        sum(candidate <= basket for basket in baskets[3:]) for candidate in candidates
    ]


@settings(deadline=None, database=None)
@given(
    BASKETS,
    st.lists(st.sets(st.sampled_from(ITEMS), min_size=1, max_size=3), min_size=1),
)
def test_removes_itemsets_in_order(baskets, itemsets):
    remaining, usages = bitmaps.remove_itemsets(
        as_arrow(baskets)[1:], as_arrow(itemsets)
    )
    expected = baskets[1:]
    for itemset, usage in zip(itemsets, usages):
        assert usage == sum(itemset <= basket for basket in expected)
        expected = [
            basket - itemset if itemset <= basket else basket for basket in expected
        ]
    assert remaining.to_pylist() == list(map(sorted, expected))


@settings(deadline=None, database=None)
@given(
    BASKETS,
    st.integers(1, 3),
    st.none() | st.integers(1, 4),
    st.sampled_from([3, 30, 300]),
)
def test_apriori_omits_only_itemsets_with_deferred_items(
    baskets, min_count, max_len, max_itemsets
):
    itemsets, counts, deferred = bitmaps.apriori(
        as_arrow(baskets), min_count, max_len, max_itemsets
    )
    filtered = [basket - set(deferred.to_pylist()) for basket in baskets]
    assert dict(zip(map(tuple, itemsets.to_pylist()), counts)) == brute_force_itemsets(
        filtered, min_count, max_len
    )


def test_apriori_defers_large_repeated_basket_except_most_frequent_item():
    bulk_order = {f"trade{i}" for i in range(40)}
    itemsets, _, deferred = bitmaps.apriori(
        as_arrow([bulk_order | {"bag"}] * 5 + [{"a", "bag"}] * 9), 5, None, 2_000_000
    )
    assert set(deferred.to_pylist()) == bulk_order and itemsets.to_pylist() == [
        ["a"],
        ["bag"],
        ["a", "bag"],
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.tuples(NUMBERS, st.integers(1, 3)), min_size=1),
    NUMBERS,
    st.integers(1, 5),
    st.integers(1, 8),
)
def test_grow_prefixes_covers_each_frequent_itemset_with_given_leading_item_once(
    weighted_baskets, leading_items, min_count, max_len
):
    baskets, weights = zip(*weighted_baskets)
    families = grow_prefixes(
        pa.array(baskets, pa.list_(pa.int32())),
        np.array(weights),
        leading_items,
        min_count,
        max_len,
    )
    actual = sorted(
        (tuple(sorted([*prefix, *extension])), freq)
        for prefix, optional_items, freq in families
        for size in range(max_len - len(prefix) + 1)
        for extension in combinations(optional_items, size)
    )
    expected = brute_force_itemsets(
        [basket for basket, weight in weighted_baskets for _ in range(weight)],
        min_count,
        max_len,
    )
    assert actual == sorted(
        entry for entry in expected.items() if entry[0][0] in leading_items
    )


@settings(deadline=None, database=None, max_examples=200)
@given(st.lists(NUMBERS), st.lists(NUMBERS.filter(len), min_size=1), SLICES)
def test_trie_counts_match_brute_force(baskets, candidates, slice_size):
    list_type = pa.list_(pa.int32())
    with mock.patch.object(tries, "_SLICE", slice_size):
        counts = tries.SetTrie(pa.array(candidates, list_type)).count(
            pa.array(baskets, list_type)[1:]
        )
    assert list(counts) == [
        sum(set(candidate) <= set(basket) for basket in baskets[1:])
        for candidate in candidates
    ]

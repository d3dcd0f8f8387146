"""Tests for level-wise candidate generation against brute-force enumeration."""

import random
from itertools import combinations

import pytest

from basketmine.operators.levelwise import generate_next_candidates
from tests.helpers import make_df

ITEMS = [f"item {i:02}" for i in range(14)]


@pytest.mark.parametrize("size", [1, 2, 3])
def test_generates_each_candidate_once_when_all_subsets_are_frequent(
    spark, any_limits, size
):
    rng = random.Random(size)
    frequent = {
        (store, items)
        for store in (1, 2)
        for items in combinations(ITEMS, size)
        if rng.random() < 0.8
    }
    frequent.add((3, tuple(ITEMS[:size])))
    expected = [
        (store, list(items))
        for store in (1, 2, 3)
        for items in combinations(ITEMS, size + 1)
        if all((store, subset) in frequent for subset in combinations(items, size))
    ]
    itemsets = make_df(
        spark,
        [(store, list(items)) for store, items in frequent],
        "store bigint, itemset array<string>",
    )
    assert (
        sorted(map(tuple, generate_next_candidates(itemsets, by=["store"]).collect()))
        == expected
        != []
    )

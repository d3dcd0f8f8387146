"""Tests for greedy cover, code table compression and assortment selection."""

import math
import random
from collections import Counter

import pytest

from basketmine import Threshold, frequent_itemsets
from basketmine.operators import cover
from basketmine.operators.assortment import choose_assortment
from basketmine.operators.cover import build_code_table, compute_greedy_cover
from tests.helpers import make_basket_df, brute_force_itemsets, random_baskets, rows


@pytest.mark.parametrize("n_picks", [5, 100])
def test_batched_greedy_cover_matches_sequential_selection(spark, n_picks):
    rng = random.Random(51)
    baskets = [
        {f"item{rng.randint(0, 50)}" for _ in range(rng.randint(0, 3))}
        for _ in range(120)
    ]
    expected, uncovered = [], baskets
    while len(expected) < n_picks and (
        gains := Counter(item for basket in uncovered for item in basket)
    ):
        best = min(gains, key=lambda item: (-gains[item], item))
        uncovered = [basket for basket in uncovered if best not in basket]
        expected.append(
            (len(expected) + 1, best, gains[best], (120 - len(uncovered)) / 120)
        )
    assert (
        rows(compute_greedy_cover(make_basket_df(spark, baskets), n_picks)) == expected
    )


def test_code_table_finds_bundle_and_no_extra_itemset_improves_compression(spark):
    baskets = random_baskets(52, 400)
    baskets_df = make_basket_df(spark, baskets)
    table = [
        entry[1:]
        for entry in rows(
            build_code_table(baskets_df, frequent_itemsets(baskets_df, Threshold(0.03)))
        )
    ]
    assert set(max(table, key=lambda entry: entry[3])[0]) >= set("cdef")

    def count_usage(itemsets):
        usage = Counter()
        for basket in map(set, baskets):
            for itemset in itemsets:
                if basket.issuperset(itemset):
                    basket -= set(itemset)
                    usage[itemset] += 1
            usage.update(basket)
        return usage

    def count_bits(itemsets):
        usage = count_usage(itemsets)
        table_bits = sum(
            math.log2(item_counts.total() / item_counts[item])
            for itemset in itemsets
            for item in itemset
        )
        return table_bits + sum(
            count * math.log2(usage.total() / count) for count in usage.values()
        )

    selected = [itemset for itemset, *_ in table]
    item_counts = count_usage([])
    assert all(
        count_usage(selected)[itemset] == usage_count
        for itemset, _, usage_count, _, _ in table
    )
    assert table[-1][4] == pytest.approx(count_bits(selected) / count_bits([]))
    assert table[-1][4] < 0.85
    assert all(
        count_bits([*selected, other]) >= count_bits(selected)
        for other in brute_force_itemsets(baskets, 12)
    )


@pytest.mark.parametrize("n_items", [8, 100])
def test_no_single_swap_improves_assortment(spark, n_items):
    rng = random.Random(53)
    # The best sellers only occur with rare items, so they fully cover no basket on their own.
    baskets = [{"p", "q", "r", f"rare{i}"} for i in range(40)] + [set()]
    baskets += [set(rng.sample("abcdefghijkl", rng.randint(1, 3))) for _ in range(120)]
    all_items = set().union(*baskets)

    def get_covered(items):
        return [basket for basket in baskets if basket and basket <= items]

    result = rows(
        choose_assortment(
            make_basket_df(spark, baskets), n_items, min_gain=0, min_gain_share=0
        )
    )
    selected = {item for item, *_ in result}
    assert len(selected) == min(n_items, len(all_items))
    counts = [
        Counter(item for basket in group for item in basket)
        for group in (baskets, get_covered(selected))
    ]
    assert result == [
        (item, counts[0][item], counts[1][item], len(get_covered(selected)))
        for item in sorted(selected)
    ]
    swaps = (
        selected - {removed} | {added}
        for removed in selected
        for added in all_items - selected
    )
    assert all(len(get_covered(other)) <= len(get_covered(selected)) for other in swaps)


def test_code_table_recounts_only_changed_baskets(spark, monkeypatch):
    baskets_df = make_basket_df(
        spark, ["abc"] * 40 + [["d", f"rare {i}"] for i in range(500)]
    )
    count_by, row_counts = cover.count_by, []
    monkeypatch.setattr(
        cover,
        "count_by",
        lambda *args: row_counts.append(args[0].count()) or count_by(*args),
    )
    table = build_code_table(
        baskets_df, frequent_itemsets(baskets_df, Threshold(min_count=20))
    )
    assert rows(table, "itemset", "usage") == [(("a", "b", "c"), 40)]
    assert row_counts == [540, 2 * 40]

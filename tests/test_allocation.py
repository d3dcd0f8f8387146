"""Tests for coupon allocation against a sequential greedy reference, and for zone capacity constraints."""

import math
import random
from collections import Counter

import pytest

from basketmine.models.zones import assign_zones
from basketmine.operators.allocation import allocate
from basketmine.plans.itemsets import picking_zones
from basketmine.plans.offers import rule_coupon_campaign
from basketmine.plans.offers_sql import COUPON_CLAIMS
from tests.helpers import make_basket_df, make_df, rows, run_sql


def allocate_sequentially(offers, max_per_basket, max_per_item):
    basket_counts = Counter()
    item_counts = Counter()
    allocated = []
    for basket, item, score in sorted(offers, key=lambda offer: (-offer[2], *offer)):
        if basket_counts[basket] < max_per_basket and item_counts[item] < max_per_item:
            basket_counts[basket] += 1
            item_counts[item] += 1
            allocated.append((basket, item, score))
    return sorted(allocated)


@pytest.mark.parametrize("limits", [(2, 9), (1, 1), (3, 99), (2, 0)])
def test_allocate_matches_sequential_allocation(spark, limits):
    rng = random.Random(0)
    offers = [
        (basket, item, rng.choice([0.3, 0.5, 1.0]))
        for basket in range(30)
        for item in rng.sample("aBcdé", 3)
    ]
    allocated = allocate(
        make_df(spark, offers, "basket_id bigint, item string, score double"), *limits
    )
    assert rows(allocated) == allocate_sequentially(offers, *limits)


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
def test_coupon_campaign_matches_sequential_allocation(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    ((n_shoppers,),) = run_sql(
        data_dir, "SELECT count(DISTINCT shopper_id) FROM receipts"
    )[1]
    expected = allocate_sequentially(
        run_sql(data_dir, COUPON_CLAIMS)[1], 2, math.ceil(n_shoppers / 50)
    )
    assert rows(rule_coupon_campaign(spark, data_dir)) == expected


def validate_zoning_visits(assignments, baskets, n_zones):
    """Assert that counts are exact and zone loads are within limits, then return the total zone visits."""
    freqs = Counter(item for basket in baskets for item in basket)
    zones = {}
    loads = Counter()
    for item, freq, zone, _, _ in assignments:
        zones[item] = zone
        loads[zone] += freq
    visits = sum(len({zones[item] for item in basket}) for basket in baskets)
    assert assignments == sorted(
        (item, freq, zones[item], loads[zones[item]], visits)
        for item, freq in freqs.items()
    )
    assert all(
        0 <= zone < n_zones
        and n_zones * (loads[zone] - max(freqs.values())) <= freqs.total()
        for zone in loads
    )
    return visits


@pytest.mark.parametrize("tables, most", [("medium_tables", 0.7), ("odd_tables", 1)])
def test_zone_visits_do_not_exceed_random_baseline(spark, request, tables, most):
    data_dir = request.getfixturevalue(tables)
    _, carts = run_sql(
        data_dir,
        "SELECT DISTINCT cart_id, list_sort(list_distinct(skus)) FROM carts WHERE skus NOTNULL",
    )
    baskets = [items for _, items in carts]
    random_baseline = sum(8 * (1 - (7 / 8) ** len(basket)) for basket in baskets)
    assert (
        validate_zoning_visits(rows(picking_zones(spark, data_dir)), baskets, 8)
        <= most * random_baseline
    )


@pytest.mark.parametrize("baskets", [["abc", "def", "ghi", ""] * 5, []])
def test_items_that_always_cooccur_share_a_zone(spark, baskets):
    assignments = rows(assign_zones(make_basket_df(spark, baskets), 3, n_passes=8))
    assert validate_zoning_visits(assignments, baskets, 3) == sum(map(bool, baskets))

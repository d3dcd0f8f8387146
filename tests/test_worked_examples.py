"""Tests that check analyses of ten synthetic receipts against hand-calculated results."""

from datetime import UTC, date, datetime

import pyarrow.parquet as pq
import pytest

from basketmine.plans import itemsets, pairs, passes, rules, trends
from basketmine.sources.tables import SCHEMAS
from tests.helpers import make_arrow_table, rows

# Five shoppers visit on a Monday morning in January, and again 96 days later, on a Saturday evening.
# SKUs a and b always co-occur, on five receipts. SKU c appears on five receipts, one of which also contains d.
JANUARY = datetime(2024, 1, 1, 9, tzinfo=UTC)
APRIL = datetime(2024, 4, 6, 19, tzinfo=UTC)
VISITS = [(shopper_id, JANUARY, "ab") for shopper_id in range(5)] + [(0, APRIL, "cd")]
VISITS += [(shopper_id, APRIL, "c") for shopper_id in range(1, 5)]
PRICE_CENTS = {"a": 100, "b": 200, "c": 50, "d": 250}
# Departments 1 and 2 have no subcategories, and d belongs to neither.
DEPARTMENTS = {"a": 1, "b": 2, "c": 1, "d": None}

SYMMETRIC_PAIRS = [("a", "b"), ("b", "a")]
EXPECTED_RESULTS = {
    # The itemsets are a, b, c, d, ab and cd. Every rule has 100% confidence except c -> d, at 20%.
    rules.threshold_sweep: [
        (bp, percent, 6, 2, 3) for bp in (20, 50, 100, 200) for percent in (30, 60, 90)
    ],
    rules.rule_interest_measures: [
        *(
            (*pair, 5, 1.0, 2.0, 0.5 - 0.5 * 0.5, None, 1.0, 1.0)
            for pair in SYMMETRIC_PAIRS
        ),
        ("d", "c", 1, 1.0, 2.0, 0.1 - 0.1 * 0.5, None, 1 / 5, (1 + 1 / 5) / 2),
    ],
    rules.department_rules: [
        ("1", "2", 5, 0.5, 0.5, 1.0),
        ("2", "1", 5, 0.5, 1.0, 1.0),
    ],
    # SKU a is always purchased with a quantity of 2.
    rules.quantity_rules: [
        ("a", "2", "b", "1", 5, 1.0, 2.0),
        ("b", "1", "a", "2", 5, 1.0, 2.0),
        ("d", "1", "c", "1", 1, 1.0, 2.0),
    ],
    # SKU a is discounted: two units for the price of one.
    rules.discount_rule_check: [
        ("a", "b", 5, 1.0, 5, 0, 1.0, None, False),
        ("b", "a", 5, 1.0, 0, 5, None, 1.0, True),
        ("d", "c", 1, 1.0, 0, 1, None, 1.0, True),
    ],
    # The test data uses each order's month as its trip kind.
    rules.trip_kind_rules: [
        *((skus, "Jan", 5, 1.0, 2.0) for skus in ("a", "a,b", "b")),
        ("c", "Apr", 5, 1.0, 2.0),
    ],
    trends.time_of_week_rules: [
        *((False, 1, sku, 5, 1.0, 2.0) for sku in "ab"),
        (True, 3, "c", 5, 1.0, 2.0),
    ],
    trends.emerging_itemsets: [
        *((skus, 5, 0, 0.0, "falling") for skus in ("a", "a,b", "b")),
        *(
            (skus, 0, freq, None, "rising")
            for skus, freq in [("c", 5), ("c,d", 1), ("d", 1)]
        ),
    ],
    trends.monthly_rule_history: [
        ("a", "b", date(2024, 1, 1), 5, 1.0, True),
        ("a", "b", date(2024, 4, 1), 0, None, False),
        ("b", "a", date(2024, 1, 1), 5, 1.0, True),
        ("b", "a", date(2024, 4, 1), 0, None, False),
        ("d", "c", date(2024, 1, 1), 0, None, False),
        ("d", "c", date(2024, 4, 1), 1, 1.0, True),
    ],
    itemsets.cross_level_itemsets: [
        (skus, skus.count(",") + 1, freq, freq / 10)
        for skus, freq in {
            "c:1": 10,
            "c:1,c:2": 5,
            "c:1,s:b": 5,
            "c:1,s:d": 1,
            "c:2": 5,
            "c:2,s:a": 5,
            "s:a": 5,
            "s:a,s:b": 5,
            "s:b": 5,
            "s:c": 5,
            "s:c,s:d": 1,
            "s:d": 1,
        }.items()
    ],
    # Six receipts total 300 cents each and four total 50 each, for an average of 200.
    itemsets.itemset_basket_value: [
        (skus, freq, avg_cents, avg_cents / 200)
        for freq, avg_cents, itemset_labels in [
            (5, 300, ["a", "a,b", "b"]),
            (5, 100, ["c"]),
            (1, 300, ["c,d", "d"]),
        ]
        for skus in itemset_labels
    ],
    pairs.substitute_pairs: [("a", "c", 1, 0, 2.5, 0.0)],
    pairs.bought_together_top_k: [
        (sku, 1, paired_sku, 5, 1.0) for sku, paired_sku in SYMMETRIC_PAIRS
    ],
    # Of the six receipts with two products, five contain a and b, and one contains c and d.
    pairs.size_adjusted_pairs: [
        ("a", "b", 5, 2.0, 5 / (5 * 5 / 6)),
        ("c", "d", 1, 2.0, 1 / (1 * 1 / 6)),
    ],
}


def write_visits(output_dir, visits):
    """Write input tables with a receipt and a matching web order per ``(shopper_id, timestamp, skus)``, IDs from 0."""
    indexed_visits = [(visit_id, *visit) for visit_id, visit in enumerate(visits)]
    tables = {
        "receipts": [
            (visit_id, 1, shopper_id, ts, ts)
            for visit_id, shopper_id, ts, _ in indexed_visits
        ],
        "receipt_lines": [
            (visit_id, line_no, sku, 1 + (sku == "a"), PRICE_CENTS[sku], ts)
            for visit_id, _, ts, skus in indexed_visits
            for line_no, sku in enumerate(skus)
        ],
        "carts": [
            (visit_id, shopper_id, list(skus), f"{ts:%b}", ts, ts)
            for visit_id, shopper_id, ts, skus in indexed_visits
        ],
        "products": [
            (sku, sku, None, DEPARTMENTS[sku], cents)
            for sku, cents in PRICE_CENTS.items()
        ],
        "categories": [(1, None, "first"), (2, None, "second")],
    }
    for name, data in tables.items():
        pq.write_table(
            make_arrow_table(data, SCHEMAS[name]), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


@pytest.mark.parametrize("plan", EXPECTED_RESULTS, ids=lambda plan: plan.__name__)
def test_plan_matches_hand_calculated_results(spark, tmp_path, plan):
    assert rows(plan(spark, write_visits(tmp_path, VISITS))) == list(
        map(pytest.approx, EXPECTED_RESULTS[plan])
    )


def test_next_visit_rules(spark, tmp_path):
    """Of nine transitions, three are a -> b, one is a -> c, and five are c -> c, which is close to chance level."""
    transitions = ["ab"] * 3 + ["ac"] + ["cc"] * 5
    visits = [
        (shopper_id, *visit)
        for shopper_id, skus in enumerate(transitions)
        for visit in zip((JANUARY, APRIL), skus)
    ]
    assert rows(trends.next_visit_rules(spark, write_visits(tmp_path, visits))) == [
        ("a", "b", 3, 3 / 4, 9 / 4)
    ]


def test_repurchase_intervals(spark, tmp_path):
    """The intervals are 1, 3 and 10 days. A second visit on the same day does not add an interval."""
    days_by_shopper = {0: [1, 2, 5], 1: [1, 1, 11], 2: [7]}
    visits = [
        (shopper_id, JANUARY.replace(day=day), "a")
        for shopper_id, days in days_by_shopper.items()
        for day in days
    ]
    assert rows(trends.repurchase_intervals(spark, write_visits(tmp_path, visits))) == [
        ("a", 3, 2, 3, 3.0)
    ]


def test_false_candidate_audit(spark, tmp_path):
    """With 400 receipts, the minimum support count is 2 globally and 1 per chunk.

    Candidates c and ac are therefore false positives, and only a is frequent in every chunk.
    """
    visits = [(None, JANUARY, skus) for skus in ["ab", "ab", "ac", *"a" * 397]]
    audit_df = passes.false_candidate_audit(spark, write_visits(tmp_path, visits))
    assert rows(audit_df) == [(1, 3, 2, 1, 1), (2, 2, 1, 1, 0)]

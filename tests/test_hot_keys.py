"""Tests for shopper analyses on skewed data: one shopper has a third of the receipts, one SKU a third of the lines."""

from collections import defaultdict

import duckdb
import pytest

from basketmine.operators import sequences
from basketmine.plans import learning, trends, trends_sql
from tests.helpers import assert_matches_sql, rows, run_sql

HOT_SHOPPER_ID = -1

# Column overrides that inject a hot key into each table.
REPLACEMENTS = {
    "receipts": f"if(receipt_id % 3 = 0, {HOT_SHOPPER_ID}, shopper_id) AS shopper_id",
    "receipt_lines": "if((receipt_id + line_no) % 3 = 0, 'HOT', sku) AS sku",
}

TRAINING_PURCHASES = f"""
SELECT DISTINCT shopper_id, sku FROM receipts JOIN receipt_lines USING (receipt_id)
WHERE shopper_id IS NOT NULL AND sku IS NOT NULL AND epoch(bought_at) < epoch(DATE '{learning.TRAINING_END}')
"""


@pytest.fixture(scope="module")
def hot_tables(small_tables, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("hot")
    for name, replacement in REPLACEMENTS.items():
        table = duckdb.sql(
            f"SELECT * REPLACE ({replacement}) FROM '{small_tables}/{name}.parquet'"
        )
        table.write_parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_sequential_patterns_are_exact_when_hot_key_is_sliced(
    spark, hot_tables, monkeypatch
):
    monkeypatch.setattr(sequences, "SLICE_PURCHASES", 200)
    result = trends.sequential_patterns(spark, hot_tables)
    assert_matches_sql(result, hot_tables, trends_sql.SEQUENTIAL_PATTERNS)
    assert not result.filter("sku_sequence = 'HOT,HOT,HOT'").isEmpty()


def test_recommends_ten_known_unpurchased_products_per_shopper(spark, hot_tables):
    purchased = defaultdict(set)
    recommended = defaultdict(set)
    for shopper, sku in run_sql(hot_tables, TRAINING_PURCHASES)[1]:
        purchased[shopper].add(sku)
    for shopper, sku in rows(
        learning.shopper_recommendations(spark, hot_tables), "shopper_id", "sku"
    ):
        recommended[shopper].add(sku)
    known_skus = set().union(*purchased.values())
    assert HOT_SHOPPER_ID in recommended and recommended.keys() == purchased.keys()
    assert all(
        len(skus) == 10 and skus <= known_skus - purchased[shopper]
        for shopper, skus in recommended.items()
    )

"""Tests for generalized itemset mining across the levels of a category hierarchy."""

from basketmine import Threshold
from basketmine.operators.taxonomy import mine_generalized_itemsets
from tests.helpers import make_df, collect_as_dict, measured_stages


def test_infrequent_items_and_ancestors_are_pruned_before_basket_shuffle(spark):
    lines_df = spark.range(60_000).selectExpr(
        "id div 10 basket_id", "if(id < 59000, string(id % 200), null) item"
    )
    leaf_ancestors_df = spark.range(200).selectExpr(
        "string(id) item", "array(md5(string(id)), sha(string(id)), 'all') ancestors"
    )
    ancestors_df = leaf_ancestors_df.union(
        make_df(spark, [("all", [])], "item string, ancestors array<string>")
    )
    with measured_stages(spark) as stages:
        actual = collect_as_dict(
            mine_generalized_itemsets(lines_df, ancestors_df, Threshold(0.5)),
            "itemset",
            "freq",
            "n_baskets",
        )
    assert actual == {(("all",), 5_900): 6_000}
    assert sum(stage.shuffleWriteBytes() for stage in stages) < 300_000

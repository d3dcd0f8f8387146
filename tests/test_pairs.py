"""Test pair counting on sparse baskets."""

from basketmine import Threshold
from basketmine.operators.baskets import to_baskets
from basketmine.operators.pairs import frequent_pairs
from basketmine.sources.scratch import materialize
from tests.helpers import collect_as_dict, measured_stages


def test_sparse_pairs_are_counted_in_tasks_of_bounded_size(spark, small_tasks):
    lines_df = spark.range(20_000).selectExpr(
        "id div 5 basket", "pmod(xxhash64(id), 2000) item"
    )
    lines_df = materialize(
        lines_df.union(spark.range(6).selectExpr("-1 - id div 2", "-1 - id % 2"))
    )
    with measured_stages(spark) as stages:
        pairs_df = frequent_pairs(
            to_baskets(lines_df, "basket", "item"), Threshold(min_count=2)
        )
        pair_counts = collect_as_dict(pairs_df, "item_a", "item_b", "freq")
    assert pair_counts[-2, -1] == 3 and min(pair_counts.values()) == 2
    assert (
        max(stage.shuffleReadRecords() / stage.numTasks() for stage in stages) < 5_000
    )

"""Per-group itemset mining, with a separate threshold for each group (e.g. store, month or chunk).

A group that fits in one task is mined in a single pass. Larger groups are split into chunks and take two passes.
Groups with more itemsets than a task can hold fall back to depth-first mining by projection.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, size

from basketmine.functions.exact import ceil_div
from basketmine.operators import two_pass
from basketmine.operators.baskets import get_basket_stats, materialize_baskets
from basketmine.operators.chunks import local_min_count
from basketmine.operators.containment import match_candidates
from basketmine.operators.counting import count_candidates
from basketmine.operators.depth_first import expand_families, mine_frequent_families
from basketmine.sources.scratch import (
    broadcast_if_small,
    materialize,
    materialize_with_metrics,
)
from basketmine.threshold import Threshold


def mine_itemsets_by_group(
    baskets: DataFrame,
    by: Sequence[str],
    threshold: Threshold,
    max_len: int | None = None,
) -> DataFrame:
    """Mine each group of baskets independently and return ``(by..., itemset, freq, n_baskets, support)``.

    The threshold is relative to each group's basket count. Baskets with a null in any ``by`` column
    are excluded.
    """
    baskets = materialize_baskets(baskets)
    groups = _compute_group_stats(baskets, by).withColumn(
        "min_count", threshold.count_column("n_baskets")
    )
    itemsets = _mine_exact_counts(baskets, groups, list(by), max_len)
    return itemsets.withColumn("support", col("freq") / col("n_baskets"))


def find_group_candidates(
    baskets: DataFrame,
    by: Sequence[str],
    threshold: Threshold,
    max_len: int | None = None,
) -> DataFrame:
    """Return first-pass candidates, a superset of the itemsets that are frequent in at least one group."""
    baskets = materialize_baskets(baskets)
    groups = _compute_group_stats(baskets, by).withColumn(
        "min_count", threshold.count_column("n_baskets")
    )
    return two_pass.distinct_candidates(
        _mine_group_chunks(baskets, groups, list(by), max_len)
    )


def local_itemsets(
    chunked: DataFrame, threshold: Threshold, max_len: int | None = None
) -> DataFrame:
    """Mine each chunk, of any size, at its share of the threshold and return ``(chunk_id, itemset, freq)``."""
    chunked = materialize_baskets(chunked)
    groups = _compute_group_stats(chunked, ["chunk_id"])
    groups = groups.withColumn("min_count", local_min_count(groups, threshold))
    return _mine_exact_counts(chunked, groups, ["chunk_id"], max_len).drop("n_baskets")


def find_local_candidates(
    chunked: DataFrame, threshold: Threshold, max_len: int | None = None
) -> DataFrame:
    """Return the distinct ``(itemset)`` rows of ``local_itemsets``.

    Where possible, itemsets are deduplicated across chunks before they are materialized.
    """
    chunked = materialize_baskets(chunked)
    groups = _compute_group_stats(chunked, ["chunk_id"])
    n_baskets = get_basket_stats(chunked).n_baskets
    n_tasks = two_pass.min_chunk_count(chunked)
    if n_baskets and (n_tasks == 1 or groups.filter("n_chunks > 1").isEmpty()):
        groups = groups.withColumn(
            "min_count", local_min_count(groups, threshold, n_baskets)
        )
        candidates = two_pass.mine_chunks(
            chunked.join(groups, "chunk_id"), ["chunk_id"], max_len, n_tasks
        )
        candidates = candidates.select("itemset", "is_deferred").distinct()
        candidates, (n_deferred,) = materialize_with_metrics(
            candidates, count_if("is_deferred")
        )
        if not n_deferred:
            return candidates.filter(two_pass.is_locally_frequent()).select("itemset")
    return two_pass.distinct_candidates(local_itemsets(chunked, threshold, max_len))


def audit_candidates(chunked: DataFrame, threshold: Threshold) -> DataFrame:
    """Count the chunk candidates, and how many are globally frequent, for each itemset size ``n_items``.

    ``n_everywhere`` counts the candidates generated by every chunk. Many false positives indicate that
    the chunks are too small or have different distributions.
    """
    chunked = materialize_baskets(chunked)
    n_baskets, n_chunks = chunked.agg(count("*"), count_distinct("chunk_id")).first()
    candidates = materialize(
        local_itemsets(chunked, threshold)
        .groupBy("itemset")
        .agg(count("*").alias("votes"))
    )
    is_frequent = col("freq") >= threshold.count_for(n_baskets)
    return (
        count_candidates(chunked, candidates)
        .join(candidates, "itemset")
        .groupBy(size("itemset").alias("n_items"))
        .agg(
            count("*").alias("n_candidates"),
            count_if(is_frequent).alias("n_frequent"),
            count_if(~is_frequent).alias("n_false"),
            count_if(col("votes") == n_chunks).alias("n_everywhere"),
        )
    )


def _compute_group_stats(baskets: DataFrame, by: Sequence[str]) -> DataFrame:
    n_chunks = ceil_div(F.sum(size("items") + 1), two_pass.CHUNK_VOLUME)
    return broadcast_if_small(
        baskets.groupBy(*by).agg(
            count("*").alias("n_baskets"), n_chunks.alias("n_chunks")
        )
    )


def _mine_exact_counts(
    baskets: DataFrame, groups: DataFrame, by: list[str], max_len: int | None
) -> DataFrame:
    """Return exact itemset counts per group, running a second pass only for groups split into multiple chunks."""
    itemsets = _mine_group_chunks(baskets, groups, by, max_len)
    is_split = col("n_chunks") > 1
    if not groups.filter(is_split).isEmpty():
        recounted = _filter_frequent_candidates(
            baskets, itemsets.filter(is_split).drop("freq").distinct(), by
        )
        itemsets = itemsets.filter(~is_split).unionByName(recounted)
    return itemsets.select(*by, "itemset", "freq", "n_baskets")


def _mine_group_chunks(
    baskets: DataFrame, groups: DataFrame, by: list[str], max_len: int | None
) -> DataFrame:
    """Return the itemsets that are frequent in any chunk of a group. Counts are exact where ``n_chunks`` is 1."""
    itemsets = two_pass.mine_chunks(
        baskets.join(groups, by), by, max_len, two_pass.min_chunk_count(baskets)
    )
    results, (n_deferred,) = materialize_with_metrics(
        itemsets.drop("slack"), count_if("is_deferred")
    )
    itemsets = results.filter(two_pass.is_locally_frequent()).drop("is_deferred")
    group_cols = [*by, *two_pass.GROUP_STATS_COLUMNS]
    if not n_deferred:
        return itemsets
    deferred = broadcast_if_small(
        results.filter("is_deferred")
        .select(group_cols)
        .withColumn("n_chunks", lit(1))
        .distinct()
    )
    families = mine_frequent_families(
        baskets.select(*by, "items").join(deferred, by),
        col("min_count"),
        max_len,
        group_cols,
    )
    return itemsets.join(deferred, by, "left_anti").unionByName(
        expand_families(families, max_len)
    )


def _filter_frequent_candidates(
    baskets: DataFrame, candidates: DataFrame, by: list[str]
) -> DataFrame:
    return (
        match_candidates(baskets, candidates, on=by)
        .groupBy(*candidates.columns)
        .agg(count("*").alias("freq"))
        .filter(col("freq") >= col("min_count"))
    )

"""Exact pair counting, including at thresholds too low to mine chunks independently.

Baskets are filtered to their frequent items before pairs are generated. Individual pairs are never materialized
or shuffled: they are generated, pruned and partially aggregated within a single task.
"""

from collections.abc import Sequence
from itertools import chain
from typing import Literal

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    create_map,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from basketmine.functions.exact import Ratio, as_fraction, at_least
from basketmine.operators.baskets import (
    encode_items,
    keep_items,
    get_longest_basket_ids,
    get_basket_stats,
    split_by_length,
    materialize_baskets,
    inherit_materialization,
)
from basketmine.operators.buckets import (
    compute_bucket_count,
    filter_by_frequent_buckets,
    should_use_hash_buckets,
)
from basketmine.operators.skew import join_lookup
from basketmine.operators.two_pass import (
    MIN_LOCAL_COUNT,
    chunk_candidates,
    run_second_pass,
)
from basketmine.sources.scratch import (
    bounded_tasks,
    fits_broadcast,
    materialize,
    materialize_with_metrics,
    spread,
    task_count,
    task_count_for_rows,
)
from basketmine.threshold import Threshold

# Tile size for long baskets: the maximum number of items on each side of a cross product within a task.
TILE = 500

# Each excluded basket uses one bit of a bigint bitmask.
_MAX_EXCLUDED_BASKETS = 63

Buckets = int | Literal["auto"] | None


def generate_item_pairs(baskets: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return ``(keep..., item_a, item_b)`` for the pairs in each materialized basket, for downstream aggregation.

    Long baskets are split into tiles that are distributed across all tasks.
    """
    regular_baskets, long_baskets = split_by_length(baskets)
    size = F.size("items")
    suffix_start = col("_position") + 2
    pairs = (
        spread(regular_baskets)
        .select(*keep, "items", posexplode("items").alias("_position", "item_a"))
        .select(
            *keep,
            "item_a",
            explode(F.slice("items", suffix_start, size)).alias("item_b"),
        )
    )
    if long_baskets is None:
        return pairs
    tiled_pairs = (
        long_baskets.withColumn("_left", explode(sequence(lit(1), size, lit(TILE))))
        .withColumn("_right", explode(sequence("_left", size, lit(TILE))))
        .select(
            *keep,
            *(
                F.slice("items", col(side), TILE).alias(side)
                for side in ("_left", "_right")
            ),
        )
        .repartition(task_count(baskets.sparkSession))
        .select(*keep, "_right", explode("_left").alias("item_a"))
        .select(*keep, "item_a", explode("_right").alias("item_b"))
        .filter(col("item_a") < col("item_b"))
    )
    return pairs.unionByName(tiled_pairs)


def generate_member_pairs(members: DataFrame, group: str) -> DataFrame:
    """Pair distinct ``(group, item)`` rows within each group as ``(group, item_a, item_b)``, with ``item_a < item_b``.

    To avoid collecting a large group in one task, each group is hash-partitioned into tiles of about ``TILE``
    items, and each pair of tiles (a ``cell``) is processed separately.
    """
    group_sizes = members.groupBy(group).count().filter(col("count") > 1)
    n_tiles = ceil(col("count") / TILE)
    tile = col("tile")
    cell = col("cell")
    tile_items = [
        collect_list(when(tile == cell[side], col("item"))) for side in (0, 1)
    ]
    return (
        join_lookup(members, group_sizes, group)
        .withColumn("tile", pmod(xxhash64("item"), n_tiles))
        .withColumn("other_tile", explode(sequence(lit(0), n_tiles - 1)))
        .withColumn("cell", sort_array(array(tile, "other_tile")))
        .repartition(task_count(members.sparkSession), group, cell)
        .groupBy(group, cell)
        .agg(tile_items[0].alias("left"), tile_items[1].alias("right"))
        .select(group, cell, "right", explode("left").alias("one"))
        .select(group, cell, "one", explode("right").alias("other"))
        .filter((cell[0] != cell[1]) | (col("one") < col("other")))
        .select(
            group,
            least("one", "other").alias("item_a"),
            greatest("one", "other").alias("item_b"),
        )
    )


def frequent_pairs(
    baskets: DataFrame,
    threshold: Threshold,
    n_buckets: Buckets = None,
    min_all_confidence: Ratio = 0,
) -> DataFrame:
    """Return every frequent pair with its exact count and the counts of both items.

    Uses two-pass mining if the threshold allows it, and otherwise counts the co-occurring pairs directly.
    Direct counting is preceded by a hash-bucket pass (see ``buckets``) when that reduces the number of counters.
    Setting ``n_buckets`` forces that pass, with the given bucket count or, for ``"auto"``, one derived from the data.
    All strategies return the same result. ``min_all_confidence`` keeps only the pairs that occur in at least
    that fraction of the baskets containing their more frequent item.
    """
    baskets = materialize_baskets(baskets)
    n_baskets = get_basket_stats(baskets).n_baskets
    min_count = threshold.count_for(n_baskets)
    can_use_chunks = n_buckets is None and min_count >= MIN_LOCAL_COUNT
    if (
        can_use_chunks
        and (candidates := chunk_candidates(baskets, threshold, max_len=2)) is not None
    ):
        counts = materialize(run_second_pass(baskets, candidates, threshold))
        pairs = itemsets_to_pairs(
            counts,
            counts.filter(F.size("itemset") == 1).withColumn("item", get("itemset", 0)),
        )
    else:
        with bounded_tasks(baskets.sparkSession, get_basket_stats(baskets).n_items):
            pairs = _count_pairs(
                baskets, min_count, n_buckets, float(as_fraction(min_all_confidence))
            )
    if min_all_confidence:
        pairs = pairs.filter(
            at_least("freq", min_all_confidence, greatest("freq_a", "freq_b"))
        )
    pairs = pairs.select("item_a", "item_b", "freq", "freq_a", "freq_b")
    return pairs.withColumn("n_baskets", lit(n_baskets).cast("bigint"))


def itemsets_to_pairs(counts: DataFrame, items: DataFrame) -> DataFrame:
    """Convert the 2-itemsets in ``(itemset, freq)`` to pairs and join item counts from the materialized ``items``."""
    items = items.select("item", "freq")
    return (
        counts.filter(F.size("itemset") == 2)
        .withColumns({"item_a": get("itemset", 0), "item_b": get("itemset", 1)})
        .join(items.toDF("item_a", "freq_a"), "item_a")
        .join(items.toDF("item_b", "freq_b"), "item_b")
        .drop("itemset")
    )


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Return each pair in both directions as ``(item, partner, freq, item_freq, partner_freq, n_baskets)``."""

    def build_directed_pair(item_side: str, partner_side: str) -> Column:
        return struct(
            col(f"item_{item_side}").alias("item"),
            col(f"item_{partner_side}").alias("partner"),
            "freq",
            col(f"freq_{item_side}").alias("item_freq"),
            col(f"freq_{partner_side}").alias("partner_freq"),
            "n_baskets",
        )

    return pairs.select(
        inline(array(build_directed_pair("a", "b"), build_directed_pair("b", "a")))
    )


def _count_pairs(
    baskets: DataFrame, min_count: int, n_buckets: Buckets, min_ratio: float
) -> DataFrame:
    """Count the pairs of frequent items whose individual counts are within ``min_ratio`` of each other."""
    basket_bit, included_baskets = _exclude_longest_baskets(baskets, min_count)
    items, (n_items,) = materialize_with_metrics(
        baskets.select(basket_bit.alias("aside"), explode("items").alias("item"))
        .groupBy("item")
        .agg(count("*").alias("freq"), bit_or("aside").alias("aside"))
        .filter(col("freq") >= min_count),
        count("*"),
    )
    if fits_broadcast(items):
        item_table = items.toArrow().sort_by("item")
        encoded = encode_items(
            included_baskets.select("items"), item_table["item"].combine_chunks()
        )
        item_table = item_table.append_column("code", [np.arange(len(item_table))])
        items = broadcast(baskets.sparkSession.createDataFrame(item_table))
    else:
        encoded, items = keep_items(
            included_baskets.select("items"), items
        ), items.withColumn("code", col("item"))
        # Skip ratio pruning: joining both item counts before the aggregation would shuffle every pair.
        min_ratio = 0
    left, right = (
        items.toDF(*(f"{name}_{side}" for name in items.columns)) for side in "ab"
    )
    key_cols = ["code_a", "code_b"]
    encoded = materialize_baskets(encoded)
    # In sparse baskets nearly every pair needs its own counter, so scale the task count with the number of counters.
    n_counters = min(get_basket_stats(encoded).n_pairs, n_items * (n_items - 1) // 2)
    if (n_tasks := task_count_for_rows(n_counters)) > 1:
        n_tasks = max(n_tasks, baskets.sparkSession.sparkContext.defaultParallelism)
        encoded = inherit_materialization(encoded, encoded.repartition(n_tasks))
    pairs = generate_item_pairs(encoded).toDF(*key_cols)
    if min_ratio:
        pairs = pairs.join(left, key_cols[0]).join(right, key_cols[1])
        pairs = pairs.filter(
            least("freq_a", "freq_b") + 1 >= greatest("freq_a", "freq_b") * min_ratio
        )

    # Excluded baskets are added to the counts later, so a partial count below min_count may still qualify.
    min_partial_count = min_count - (
        get_basket_stats(baskets).n_baskets - get_basket_stats(encoded).n_baskets
    )
    n_pairs = get_basket_stats(encoded).n_pairs
    if n_buckets == "auto" or (
        n_buckets is None
        and should_use_hash_buckets(n_pairs, n_items, min_partial_count)
    ):
        n_buckets = compute_bucket_count(n_pairs, min_partial_count)
    with bounded_tasks(baskets.sparkSession, n_counters):
        if n_buckets is not None:
            pairs = filter_by_frequent_buckets(
                pairs.select(key_cols), n_buckets, min_partial_count
            )
        counts = materialize(
            pairs.groupBy(key_cols).count().filter(col("count") >= min_partial_count)
        )
    return (
        counts.join(left, key_cols[0])
        .join(right, key_cols[1])
        .withColumn(
            "freq", col("count") + bit_count(col("aside_a").bitwiseAND(col("aside_b")))
        )
        .filter(col("freq") >= min_count)
    )


def _exclude_longest_baskets(
    baskets: DataFrame, min_count: int
) -> tuple[Column, DataFrame]:
    """Return a column assigning one bit to each very long basket excluded from pairing, and the remaining baskets.

    Fewer than ``min_count`` baskets cannot make a pair frequent on their own, so the excluded baskets only
    need to be checked for pairs generated from the remaining ones.
    """
    excluded_ids = get_longest_basket_ids(
        baskets, min(min_count - 1, _MAX_EXCLUDED_BASKETS)
    )
    if not excluded_ids:
        return lit(0).cast("bigint"), baskets
    map_args = chain.from_iterable(
        (lit(key), lit(1 << i).cast("bigint")) for i, key in enumerate(excluded_ids)
    )
    basket_bit = coalesce(try_element_at(create_map(*map_args), "basket_id"), lit(0))
    return basket_bit, baskets.filter(~col("basket_id").isin(excluded_ids))

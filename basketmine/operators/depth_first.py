"""Projection-based frequent itemset mining (Li, Wang, Zhang, Zhang and Chang, 2008).

The number of passes is not tied to the length of the longest itemset. Items are encoded in ascending frequency
order. All itemsets starting with a prefix can be found in its projection: the suffixes of the baskets that contain
it. The most frequent items have the shortest suffixes, and duplicate rows are merged, so a hot item has a small
projection. Projections that fit in one task are mined locally to any depth. Larger ones are projected again by Spark
on each of their frequent items. The support threshold is never split across partitions, so every count is exact.

Results are families: an ``itemset`` plus ``optional`` items that occur in every basket containing it (perfect
extensions). Adding any subset of them gives an itemset with the same count, so forty items that are always bought
together produce forty rows instead of a trillion.
"""

import logging
import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_prepend,
    bit_get,
    bit_or,
    call_function,
    ceil,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    get,
    least,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from basketmine.functions.bitmaps import flatten
from basketmine.functions.prefix_growth import grow_prefixes
from basketmine.operators.baskets import count_items, materialize_baskets, map_items
from basketmine.operators.ranking import number_rows
from basketmine.operators.skew import join_lookup
from basketmine.sources.scratch import (
    materialize,
    materialize_with_metrics,
    release,
    spread,
    task_count,
)

log = logging.getLogger(__name__)

# Maximum size (rows plus items) of a projection mined in a single task.
PROJECTION_VOLUME = 2_000_000

# Small projections share a task and are assigned regardless of size, so the mean load is kept
# below the limit by this factor.
_HEADROOM = 8
# Repartition after this many expansion steps to spread large families across all tasks.
_CHOICES_PER_STAGE = 6


def mine_frequent_families(
    baskets: DataFrame,
    min_count: int | Column,
    max_len: int | None = None,
    by: Sequence[str] = (),
    containing: DataFrame | None = None,
) -> DataFrame:
    """Mine families that represent each frequent itemset of up to ``max_len`` items exactly once.

    With ``by``, each group is mined independently, and ``min_count`` may be one of the grouping columns.
    ``containing`` restricts the search to itemsets with at least one of its distinct ``item`` values.

    Returns ``(by..., itemset, optional, freq)``.
    """
    baskets = materialize_baskets(baskets)
    min_count = lit(min_count).cast("bigint")
    counts = (
        count_items(baskets, by)
        .filter(col("freq") >= min_count)
        .groupBy("item")
        .agg(F.sum("freq").alias("freq"))
    )
    if containing is None:
        counts = counts.withColumn("leads", lit(True))
    else:
        counts = counts.join(
            containing.select("item", lit(True).alias("leads")), "item", "left"
        )
    counts, (n_start_items,) = materialize_with_metrics(counts, count("leads"))
    if not n_start_items:
        return (
            baskets.select(*by, "items", "items", min_count)
            .toDF(*by, "itemset", "optional", "freq")
            .limit(0)
        )
    item_codes = number_rows(counts, [desc("leads"), "freq", "item"], "code").select(
        "item", col("code").cast("int")
    )
    item_codes = materialize(item_codes)

    empty_array = array().cast("array<int>")
    # No item may be optional at the root, since it could be the one that satisfies ``containing``.
    root = _build_node_struct(
        struct(*by, min_count.alias("_least")),
        empty_array,
        empty_array,
        lit(np.iinfo(np.int64).max),
    )
    projected = map_items(
        baskets.select(root, "items", lit(1).alias("weight")),
        "items",
        item_codes,
        "item",
        "code",
    )
    results, n_large = [], 1
    while n_large:
        log.info("Projecting on prefixes of %d items", len(results) + 1)
        deduplicated = materialize(
            projected.groupBy("node", "items").agg(F.sum("weight").alias("weight"))
        )
        nodes = _classify_items(deduplicated, n_start_items, max_len or math.inf)
        nodes, (n_large,) = materialize_with_metrics(nodes, F.sum(size("large")))
        pruned = join_lookup(spread(deduplicated), nodes, "node").withColumn(
            "items", _filter_by_bitmap("items", "open")
        )
        closed_nodes = nodes.filter(size("node.prefix") > 0).select(
            col("closed").alias("node")
        )
        results.append(
            materialize(
                closed_nodes.union(_mine_small_extensions(pruned, max_len or math.inf))
            )
        )
        projected = _project_large_extensions(pruned)
    release(deduplicated)

    families = reduce(DataFrame.union, results).select(
        "node.group.*", "node.prefix", "node.optional", "node.freq"
    )
    for column in ("prefix", "optional"):
        families = map_items(families, column, item_codes, "code", "item")
    return families.select(*by, col("prefix").alias("itemset"), "optional", "freq")


def expand_families(families: DataFrame, max_len: int | None = None) -> DataFrame:
    """Expand families into itemsets of up to ``max_len`` items, keeping other columns and without reading baskets."""
    n_optional = size("optional")
    position = col("_place")
    capacity = (
        n_optional if max_len is None else least(n_optional, max_len - size("itemset"))
    )
    itemsets, (n_steps,) = materialize_with_metrics(families, F.max(capacity))
    for step in range(1, (n_steps or 0) + 1):
        # The position past the last optional item adds nothing and empties ``optional``, ending the row's expansion.
        itemsets = itemsets.withColumn(
            "_place",
            explode(sequence(when(capacity > 0, 0).otherwise(n_optional), n_optional)),
        )
        extended_itemset = concat("itemset", F.slice("optional", position + 1, 1))
        itemsets = itemsets.withColumns(
            {
                "itemset": extended_itemset,
                "optional": F.slice("optional", position + 2, n_optional),
            }
        )
        if step % _CHOICES_PER_STAGE == 0:
            itemsets = materialize(
                itemsets.repartition(task_count(families.sparkSession))
            )
    return itemsets.withColumn("itemset", sort_array("itemset")).drop(
        "optional", "_place"
    )


def family_size(max_len: int | None = None, ways: int = 1) -> Column:
    """Return an upper bound on a family's itemsets, counting each once per assignment of items to ``ways`` sides."""
    n_fixed = size("itemset")
    n_optional = size("optional")
    n_combinations = F.pow(lit(ways + 1), n_optional)
    if max_len is not None:
        n_combinations = least(
            n_combinations, F.pow(ways * n_optional + 1, max_len - n_fixed)
        )
    return F.pow(lit(ways), n_fixed) * n_combinations


def _build_node_struct(
    group: Column, prefix: Column, optional: Column, freq: Column
) -> Column:
    fields = {"group": group, "prefix": prefix, "optional": optional, "freq": freq}
    return struct(*(value.alias(name) for name, value in fields.items())).alias("node")


def _classify_items(
    projected: DataFrame, n_start_items: int, max_len: float
) -> DataFrame:
    """Classify the frequent items in each ``node``'s projection.

    Items present in every row are added to the optional items of the ``closed`` node. The rest are ``open``. Open
    items that extend the prefix are ``small`` or ``large``, depending on the size of the resulting projection.
    ``open`` and ``small`` are bitmaps, and ``large`` maps each item to its count.
    """
    node = col("node")
    item = col("item")
    freq = col("freq")
    volume = col("volume")
    # Prepend sentinel item 0 to every row so that nodes without frequent items still appear in the output.
    exploded = projected.select(
        "*", posexplode(array_prepend("items", 0)).alias("place", "item")
    )
    suffix_size = size("items") - col("place") + 1
    item_stats = exploded.groupBy(node, item).agg(
        F.sum("weight").alias("freq"), F.sum(suffix_size).alias("volume")
    )
    is_open = (item > 0) & (freq < node.freq)
    is_extension = (
        is_open
        & (size(node.prefix) < max_len)
        & ((size(node.prefix) > 0) | (item <= n_start_items))
    )
    is_small = is_extension & (volume <= PROJECTION_VOLUME)
    bit = call_function("shiftleft", lit(1).cast("bigint"), item % 64)
    bitmap_words = item_stats.filter(freq >= node.group["_least"]).groupBy(
        node, shiftright(item, 6).alias("word")
    )
    bitmap_words = bitmap_words.agg(
        bit_or(when(is_open, bit)).alias("open"),
        bit_or(when(is_small, bit)).alias("small"),
        collect_list(when((item > 0) & (freq == node.freq), item)).alias("implied"),
        collect_list(when(is_extension & ~is_small, struct(item, freq))).alias("large"),
        F.sum(when(is_small, volume)).alias("volume"),
    )
    return bitmap_words.groupBy(node).agg(
        node.withField(
            "optional", concat(node.optional, F.flatten(collect_list("implied")))
        ).alias("closed"),
        *(
            map_from_entries(collect_list(struct("word", name))).alias(name)
            for name in ("open", "small")
        ),
        map_from_entries(F.flatten(collect_list("large"))).alias("large"),
        ceil(F.sum(volume) * _HEADROOM / PROJECTION_VOLUME).alias("n_shards"),
    )


def _filter_by_bitmap(items: str, bitmap: str) -> Column:
    return F.filter(
        items, lambda item: bit_get(col(bitmap)[shiftright(item, 6)], item % 64) == 1
    )


def _mine_small_extensions(projected: DataFrame, max_len: float) -> DataFrame:
    """Mine the small extensions, returning one ``node`` per family. Each row is sent once per shard that needs it."""

    def mine_shard(shard: pa.Table) -> pa.Table:
        node = shard["node"][0].as_py()
        start_items = flatten(shard["leads"])[1].to_numpy()
        limits = node["group"]["_least"], max_len - len(node["prefix"])
        prefixes, optionals, counts = zip(
            *grow_prefixes(
                shard["items"], shard["weight"].to_numpy(), start_items, *limits
            )
        )
        list_arrays = (
            pa.array(values, pa.list_(pa.int32())) for values in (prefixes, optionals)
        )
        nodes = shard["node"].take(np.zeros(len(counts), int))
        return pa.table(
            [nodes, *list_arrays, pa.array(counts, pa.int64())],
            ["node", "items", "leads", "weight"],
        )

    node, n_shards = col("node"), col("n_shards")
    sharded_rows = (
        projected.withColumns(
            {"node": col("closed"), "leads": _filter_by_bitmap("items", "small")}
        )
        .withColumn(
            "shard",
            explode(array_distinct(transform("leads", lambda item: item % n_shards))),
        )
        .withColumn(
            "leads", F.filter("leads", lambda item: item % n_shards == col("shard"))
        )
        .withColumn("items", F.filter("items", lambda item: item >= get("leads", 0)))
        .select("node", "items", "leads", "weight", "shard")
    )
    shards = sharded_rows.repartition(
        task_count(projected.sparkSession), "node", "shard"
    ).groupBy("node", "shard")
    families = shards.applyInArrow(
        mine_shard, sharded_rows.drop("shard").schema.toNullable()
    ).toDF("node", "prefix", "optional", "freq")
    extended_fields = concat(node.prefix, "prefix"), concat(node.optional, "optional")
    return families.select(
        _build_node_struct(node.group, *extended_fields, col("freq"))
    )


def _project_large_extensions(projected: DataFrame) -> DataFrame:
    """Return the projections of the large extensions as ``(node, items, weight)``."""
    closed, item = col("closed"), col("item")
    exploded = projected.withColumn(
        "item", explode(F.filter("items", lambda x: col("large")[x].isNotNull()))
    )
    node = _build_node_struct(
        closed.group,
        array_append(closed.prefix, item),
        closed.optional,
        col("large")[item],
    )
    return exploded.select(
        node, F.filter("items", lambda x: x > item).alias("items"), "weight"
    )

"""Exact support counting for candidate itemsets in a single scan of the baskets.

Small candidate sets are broadcast to every task and counted with bitmaps. Large ones stay distributed: candidates
are sharded by their first item, and baskets are shuffled to the shards they can match.
"""

import logging
from collections.abc import Iterator, Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    ceil,
    col,
    collect_set,
    explode,
    get,
    lit,
    pmod,
    sequence,
    size,
    transform,
    xxhash64,
)

from basketmine.functions import bitmaps, tries
from basketmine.operators.baskets import count_items, map_items
from basketmine.operators.ranking import number_rows
from basketmine.sources.scratch import (
    fits_broadcast,
    broadcast_if_small,
    materialize,
    materialize_with_metrics,
    task_count,
)
from basketmine.threshold import Threshold

log = logging.getLogger(__name__)

MAX_BROADCAST_CANDIDATES = 200_000
# Target number of candidate items per trie, and of basket items processed per trie replica.
TRIE_VOLUME = 1_000_000
VISIT_VOLUME = 8_000_000

_MAX_OPEN_COUNTS = 4_000_000


def count_by(
    baskets: DataFrame, candidates: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Count each candidate per group of baskets, returning ``(by..., itemset, freq)`` without zero counts."""
    partial_counts = _compute_partial_counts(baskets, materialize(candidates), list(by))
    return partial_counts.groupBy(*by, "itemset").agg(F.sum("freq").alias("freq"))


def count_by_chunk(chunked_baskets: DataFrame, candidates: DataFrame) -> DataFrame:
    """Count each candidate per chunk with no support threshold, returning ``(chunk_id, itemset, freq)``.

    The number of chunks grows with the data, so baskets are range-partitioned first. This co-locates
    each chunk's rows while letting a large chunk span several tasks.
    """
    return count_by(
        chunked_baskets.repartitionByRange("chunk_id", "basket_id"),
        candidates,
        ["chunk_id"],
    )


def count_candidates(baskets: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return ``(itemset, freq)`` for every candidate, with 0 for those not found in any basket."""
    candidates = materialize(candidates)
    zero_counts = candidates.select("itemset", lit(0).alias("freq"))
    partial_counts = _compute_partial_counts(baskets, candidates, []).unionByName(
        zero_counts
    )
    return partial_counts.groupBy("itemset").agg(F.sum("freq").alias("freq"))


def filter_support(
    counts: DataFrame, n_baskets: int, threshold: Threshold
) -> DataFrame:
    """Keep the rows whose ``freq`` meets the support threshold, adding ``n_baskets`` and ``support``."""
    return (
        counts.filter(col("freq") >= threshold.count_for(n_baskets))
        .withColumn("n_baskets", lit(n_baskets).cast("bigint"))
        .withColumn("support", col("freq") / col("n_baskets"))
    )


def _compute_partial_counts(
    baskets: DataFrame, candidates: DataFrame, by: list[str]
) -> DataFrame:
    """Compute partial counts, using bitmaps if the candidates can be broadcast and tries otherwise."""
    itemsets = candidates.select("itemset")
    if fits_broadcast(candidates) and itemsets.count() <= MAX_BROADCAST_CANDIDATES:
        log.info("Counting candidates with bitmaps")
        return _count_in_tasks(baskets, itemsets.toArrow(), by)
    return _count_in_tries(baskets, itemsets, by)


def _count_in_tasks(
    baskets: DataFrame, candidates: pa.Table, by: list[str]
) -> DataFrame:
    """Count broadcast candidates map-side, so only one row per task, group and candidate is shuffled."""
    itemsets = candidates["itemset"].combine_chunks()
    itemsets_bc = baskets.sparkSession.sparkContext.broadcast(itemsets)
    max_counts = _MAX_OPEN_COUNTS

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return bitmaps.count_itemsets_by_group(
            batches,
            by,
            itemsets_bc.value,
            bitmaps.ItemsetCounter(itemsets_bc.value).count,
            max_counts,
        )

    empty_counts = _create_empty_counts(baskets, by)
    return (
        baskets.select(*by, "items").mapInArrow(
            count_partition, empty_counts.schema.toNullable()
        )
        if len(itemsets)
        else empty_counts
    )


def _count_in_tries(
    baskets: DataFrame, itemsets: DataFrame, by: list[str]
) -> DataFrame:
    """Build a trie of each shard's candidates on the executors and stream the shard's baskets through it."""
    max_counts = _MAX_OPEN_COUNTS

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for is_basket, side_batches in groupby(
            tries.split_batches_by_key(batches, "_side"),
            lambda batch: batch["_side"][0].as_py(),
        ):
            if not is_basket:
                shard = pa.Table.from_batches(side_batches)
                continue
            trie = tries.SetTrie(shard["items"])
            yield from bitmaps.count_itemsets_by_group(
                side_batches,
                by,
                shard["itemset"].combine_chunks(),
                trie.count,
                max_counts,
            )

    cell_cols = ["_shard", "_piece", "_copy"]
    empty_counts = _create_empty_counts(baskets, by)
    grid, n_cells = _partition_into_grid(baskets.select(*by, "items"), itemsets)
    grid = grid.repartition(
        max(n_cells, task_count(baskets.sparkSession)), *cell_cols
    ).sortWithinPartitions(*cell_cols, "_side")
    grid = grid.select(
        *by,
        col("itemset").cast(empty_counts.schema.toNullable()["itemset"].dataType),
        "items",
        "_side",
    )
    return grid.mapInArrow(count_partition, empty_counts.schema.toNullable())


def _partition_into_grid(
    baskets: DataFrame, itemsets: DataFrame
) -> tuple[DataFrame, int]:
    """Assign candidates (``_side`` 0) and baskets (1) to grid cells, returning their union and the cell count.

    ``items`` are integer-encoded in ascending order of frequency among the candidates. A candidate's first item
    determines its ``_shard``. A basket is sent to the shard of each of its items, as the suffix starting at its
    first item in that shard. Shards with too many candidates are split into pieces, and those with too many
    baskets are replicated. Every cell has at least one candidate, so the two sides alternate within a sorted
    partition.
    """
    itemsets = itemsets.withColumn("items", col("itemset"))
    item_codes = number_rows(
        count_items(itemsets), ["freq", "item"], "code"
    ).withColumn("code", col("code").cast("int"))
    item_codes, (total_items,) = materialize_with_metrics(item_codes, F.sum("freq"))
    n_shards = 2 * (total_items or 0) // TRIE_VOLUME + 1
    log.info("Counting candidates in tries, in %d shards", n_shards)
    candidates, baskets = (
        materialize(map_items(df, "items", item_codes, "item", "code"))
        for df in (itemsets, baskets)
    )

    candidates = candidates.withColumn("_shard", get("items", 0) % n_shards)
    piece_counts = candidates.groupBy("_shard").agg(
        ceil(F.sum(size("items")) / TRIE_VOLUME).alias("_n_pieces")
    )
    candidates = candidates.join(broadcast_if_small(piece_counts), "_shard").withColumn(
        "_piece", pmod(xxhash64("items"), "_n_pieces")
    )
    # Salt by file name and row index, which distinguishes identical baskets and is deterministic across task retries.
    salt = xxhash64("_metadata.file_name", "_metadata.row_index")
    suffixes = baskets.withColumns(
        {"_copy": salt, "_shards": transform("items", lambda item: item % n_shards)}
    )
    suffixes = suffixes.withColumn("_shard", explode(array_distinct("_shards")))
    suffixes = suffixes.withColumn(
        "items",
        F.slice("items", array_position("_shards", col("_shard")), size("items")),
    )
    replica_counts = suffixes.groupBy("_shard").agg(
        ceil(F.sum(size("items")) / VISIT_VOLUME).alias("_n_copies")
    )
    shards = replica_counts.join(
        candidates.groupBy("_shard").agg(collect_set("_piece").alias("_pieces")),
        "_shard",
    )
    shards, (n_cells,) = materialize_with_metrics(
        shards, F.sum(col("_n_copies") * size("_pieces"))
    )
    shards = broadcast_if_small(shards)

    candidates = candidates.join(shards, "_shard").withColumn(
        "_copy", explode(sequence(lit(1), "_n_copies"))
    )
    suffixes = (
        suffixes.drop("_shards")
        .join(shards, "_shard")
        .withColumn("_piece", explode("_pieces"))
    )
    suffixes = suffixes.withColumns(
        {"_copy": pmod("_copy", "_n_copies") + 1, "_side": lit(1)}
    )
    return (
        candidates.withColumn("_side", lit(0)).unionByName(
            suffixes, allowMissingColumns=True
        ),
        n_cells or 0,
    )


def _create_empty_counts(baskets: DataFrame, by: list[str]) -> DataFrame:
    return baskets.select(
        *by, col("items").alias("itemset"), lit(0).cast("bigint").alias("freq")
    ).limit(0)

"""Exact maximum inner product search (MIPS)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    desc,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    sqrt,
    xxhash64,
    zip_with,
)

from basketmine.functions import bitmaps
from basketmine.operators.ranking import top_k_per_group
from basketmine.sources.scratch import materialize, task_count

BLOCK_VECTORS = 50_000
_SCORES_PER_BATCH = 1 << 21
# Number of highest-norm items that a task scores first. Each later round scores four times as many.
_FIRST_ITEMS = 256
# Pads the upper bound on scores to allow for floating-point rounding errors.
_TOLERANCE_FACTOR = 1 + 1e-9


def find_top_k_matches(queries: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """Return ``(seeker, match_rank, item, score)`` for each query's top ``k`` items, breaking ties by item.

    ``queries`` has a unique ``seeker`` id, a ``vector`` and an array of ``excluded`` items; ``items``
    has ``item`` and ``vector``. Both are partitioned into blocks of bounded size. A task multiplies a
    query block by an item block and emits only ``k`` scores per query.

    A score is bounded by the product of the two vector norms, so the highest-norm items are scored first and the
    rest only while they could still enter a query's top ``k`` (Teflioudi, Gemulla and Mykytiuk, 2015). Norms are
    computed with the query dimensions normalized to a common scale, which tightens the bound without changing scores.
    """
    queries = materialize(queries)
    items = materialize(items)
    rms_by_dim = (
        queries.select(posexplode("vector"))
        .groupBy("pos")
        .agg(sqrt(avg(F.pow("col", 2))))
    )
    scales = np.array([rms or 1.0 for _, rms in sorted(rms_by_dim.collect())])
    if items.count() <= BLOCK_VECTORS or not len(scales):
        scored = _search_blocks(queries, items, k, scales)
    else:
        scaled = zip_with("vector", lit(scales), lambda value, scale: value * scale)
        norm = sqrt(aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x))
        top_items = (
            items.withColumn("length", norm)
            .orderBy(desc("length"), "item")
            .limit(BLOCK_VECTORS)
        )
        top_items = materialize(top_items)
        scored = materialize(
            _search_blocks(
                queries, top_items, k, scales, top_items.agg(F.min("length")).first()[0]
            )
        )
        unresolved = materialize(
            queries.join(
                scored.filter("is_sure").select("seeker").distinct(),
                "seeker",
                "left_anti",
            )
        )
        if not unresolved.isEmpty():
            remaining_items = materialize(items.join(top_items, "item", "left_anti"))
            scored = scored.union(
                _search_blocks(unresolved, remaining_items, k, scales)
            )
    top_k = top_k_per_group(
        scored, ["seeker"], [desc("score"), "item"], k, "match_rank"
    )
    return top_k.select("seeker", "match_rank", "item", "score")


def _search_blocks(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    scales: np.ndarray,
    max_remaining_norm: float = np.inf,
) -> DataFrame:
    """Return ``(seeker, item, score, is_sure)`` for each query's top ``k`` items in each item block.

    Both inputs should be materialized. ``is_sure`` is true if no item outside the block could enter the top ``k``,
    assuming that those items have a norm of at most ``max_remaining_norm``.
    """
    spark = queries.sparkSession
    initial_limit = _FIRST_ITEMS
    n_query_blocks = max(
        spark.sparkContext.defaultParallelism, -(-queries.count() // BLOCK_VECTORS)
    )
    n_item_blocks = max(1, -(-items.count() // BLOCK_VECTORS))

    def to_matrix(block: pa.Table) -> np.ndarray:
        return (
            bitmaps.flatten(block["vector"])[1]
            .to_numpy()
            .reshape(len(block), -1)
            .astype(np.float64)
        )

    def get_top_k_indices(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and column indices of each row's top ``k`` scores, breaking ties by lowest column."""
        kth = max(0, scores.shape[1] - k)
        rows, cols = np.nonzero(
            (scores >= np.partition(scores, kth)[:, kth, None]) & (scores > -np.inf)
        )
        score_order = np.lexsort((-scores[rows, cols], rows))
        top_k = score_order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
        return rows[top_k], cols[top_k]

    def compute_top_k(
        query_block: pa.Table, item_block: pa.Table
    ) -> tuple[np.ndarray, ...]:
        item_vectors = to_matrix(item_block).T
        batch_size = max(1, _SCORES_PER_BATCH // len(item_block))
        results = []
        for start in range(0, len(query_block), batch_size):
            batch = query_block.slice(start, batch_size)
            scores = to_matrix(batch) @ item_vectors
            scores[
                bitmaps.encode(*bitmaps.flatten(batch["excluded"]), item_block["item"])
            ] = -np.inf
            rows, cols = get_top_k_indices(scores)
            results.append((start + rows, cols, scores[rows, cols]))
        return tuple(map(np.concatenate, zip(*results)))

    def search_block_pair(query_block: pa.Table, item_block: pa.Table) -> pa.Table:
        results = [
            (
                np.empty(0, np.int64),
                np.empty(0, np.int64),
                np.empty(0),
                np.empty(0, bool),
            )
        ]
        item_block = item_block.sort_by("item")
        if len(item_block) and len(query_block):
            item_norms = np.linalg.norm(to_matrix(item_block) * scales, axis=1)
            query_norms = (
                np.linalg.norm(to_matrix(query_block) / scales, axis=1)
                * _TOLERANCE_FACTOR
            )
            norm_order = np.argsort(-item_norms)
            pending = np.arange(len(query_block))
            limit = initial_limit
            while len(pending):
                candidates = np.sort(norm_order[:limit])
                rows, cols, scores = compute_top_k(
                    query_block.take(pending), item_block.take(candidates)
                )
                is_kth = np.arange(len(rows)) - np.searchsorted(rows, rows) == k - 1
                kth_scores = np.full(len(pending), -np.inf)
                kth_scores[rows[is_kth]] = scores[is_kth]
                is_done = np.ones(len(pending), bool)
                if limit < len(item_block):
                    is_done = (
                        kth_scores
                        > query_norms[pending] * item_norms[norm_order[limit]]
                    )
                with np.errstate(invalid="ignore"):
                    is_final = kth_scores > query_norms[pending] * max_remaining_norm
                mask = is_done[rows]
                results.append(
                    (
                        pending[rows[mask]],
                        candidates[cols[mask]],
                        scores[mask],
                        is_final[rows[mask]],
                    )
                )
                pending, limit = pending[~is_done], 4 * limit
        rows, cols, scores, is_final = map(np.concatenate, zip(*results))
        pairs = {
            "seeker": query_block["seeker"].take(rows),
            "item": item_block["item"].take(cols),
        }
        return pa.table(pairs | {"score": scores, "is_sure": is_final})

    def group_by_block_pair(
        df: DataFrame, key: str, n_blocks: int, other_key: str, n_other_blocks: int
    ):
        block_pair_id = col("seeker_block") * n_item_blocks + col("item_block")
        return (
            df.withColumn(f"{key}_block", pmod(xxhash64(key), lit(n_blocks)))
            .withColumn(
                f"{other_key}_block", explode(sequence(lit(0), lit(n_other_blocks - 1)))
            )
            .withColumn("cell", block_pair_id.cast("int"))
            .repartitionById(task_count(spark), "cell")
            .groupBy("cell")
        )

    schema = f"seeker {dict(queries.dtypes)['seeker']}, item {dict(items.dtypes)['item']}, score double"
    return (
        group_by_block_pair(queries, "seeker", n_query_blocks, "item", n_item_blocks)
        .cogroup(
            group_by_block_pair(items, "item", n_item_blocks, "seeker", n_query_blocks)
        )
        .applyInArrow(search_block_pair, f"{schema}, is_sure boolean")
    )

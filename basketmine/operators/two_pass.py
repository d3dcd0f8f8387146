"""Two-pass frequent itemset mining with the SON algorithm (Savasere, Omiecinski and Navathe, 1995).

The first pass mines each chunk of baskets independently, with a proportionally scaled threshold. Every
globally frequent itemset is frequent in at least one chunk, so the second pass only needs to count the
first pass's candidates. Most of those can be resolved from the local counts alone: if a chunk does not
report an itemset, its count in that chunk is below the local threshold.
"""

import logging
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, get, lit, pmod, size, xxhash64

from basketmine.functions import bitmaps
from basketmine.operators.baskets import (
    count_items,
    keep_items,
    get_basket_stats,
    materialize_baskets,
)
from basketmine.operators.counting import count_by, filter_support
from basketmine.sources.scratch import (
    register_derived_view,
    materialize,
    materialize_with_metrics,
    task_count,
)
from basketmine.threshold import Threshold

log = logging.getLogger(__name__)

# Chunk size per task, measured as baskets plus items. Peak memory is a few hundred megabytes.
CHUNK_VOLUME = 2_000_000

# Below this local threshold, itemsets become frequent by chance. At 1, every subset of every basket is frequent.
MIN_LOCAL_COUNT = 16

# Per-task limit on itemsets of one size. A few identical long baskets in a chunk can cause a combinatorial explosion.
MAX_LOCAL_SETS = 2_000_000

GROUP_STATS_COLUMNS = ["n_baskets", "min_count", "n_chunks"]


class FirstPassResult(NamedTuple):
    """First-pass candidates, covering every frequent itemset that contains no ``deferred`` item.

    ``bounds`` has each locally frequent ``itemset`` with lower and upper bounds on its global count, ``freq`` and
    ``max_freq``. ``deferred`` has each ``item`` that would have produced too many itemsets in a chunk, or is ``None``.
    """

    bounds: DataFrame
    deferred: DataFrame | None


def run_first_pass(
    baskets: DataFrame,
    threshold: Threshold,
    max_len: int | None = None,
    n_chunks: int | None = None,
) -> FirstPassResult | None:
    """Mine each chunk for candidates, or return ``None`` if the threshold is too low to split across chunks.

    The chunk count is never below the minimum needed to fit in memory. Unless ``n_chunks`` is given,
    it is raised towards the number of cores, as far as the threshold allows.
    """
    if n_chunks is not None and n_chunks < 1:
        raise ValueError(f"n_chunks must be at least 1, got {n_chunks}")
    baskets = materialize_baskets(baskets)
    n_baskets = get_basket_stats(baskets).n_baskets
    min_chunks = min_chunk_count(baskets)
    min_count = threshold.count_for(n_baskets)
    if min_chunks > 1 and (
        min_count <= min_chunks
        or (n_chunks is None and min_count < min_chunks * MIN_LOCAL_COUNT)
    ):
        log.info(
            "A count of %d cannot be shared between %d chunks", min_count, min_chunks
        )
        return None
    n_cores = baskets.sparkSession.sparkContext.defaultParallelism
    if min_chunks > n_cores:
        # With more chunks than cores, it is worth an extra pass to drop infrequent items before the shuffle.
        baskets = keep_items(
            baskets, count_items(baskets).filter(col("freq") >= min_count)
        )
    n_chunks = max(min_chunks, n_chunks or min(n_cores, min_count // MIN_LOCAL_COUNT))
    log.info(
        "First pass: %d baskets in %d chunks, for a count of %d",
        n_baskets,
        n_chunks,
        min_count,
    )
    group_stats = dict(
        zip(GROUP_STATS_COLUMNS, map(lit, (n_baskets, min_count, n_chunks)))
    )
    counts = mine_chunks(
        baskets.withColumns(group_stats), [], max_len, n_chunks
    ).groupBy("itemset", "is_deferred")
    counts = counts.agg(F.sum("freq").alias("freq"), F.sum("slack").alias("slack"))
    # Every chunk emits the empty itemset, so its slack is both the maximum and the total across all chunks.
    counts, (total_slack, n_deferred) = materialize_with_metrics(
        counts, F.max("slack"), count_if("is_deferred")
    )
    max_freq = col("freq") + (total_slack or 0) - col("slack")
    bounds = register_derived_view(
        counts,
        counts.filter(is_locally_frequent()).select(
            "itemset", "freq", max_freq.alias("max_freq")
        ),
    )
    if not n_deferred:
        return FirstPassResult(bounds, None)
    log.info("The chunks deferred %d items", n_deferred)
    return FirstPassResult(
        bounds, counts.filter("is_deferred").select(get("itemset", 0).alias("item"))
    )


def run_second_pass(
    baskets: DataFrame, bounds: DataFrame, threshold: Threshold
) -> DataFrame:
    """Return the frequent itemsets in the first-pass ``bounds``, recounting only those the bounds do not resolve."""
    baskets = materialize_baskets(baskets)
    bounds = materialize(bounds)
    n_baskets = get_basket_stats(baskets).n_baskets
    is_exact = col("freq") == col("max_freq")
    unresolved = register_derived_view(
        bounds,
        bounds.filter(~is_exact & (col("max_freq") >= threshold.count_for(n_baskets))),
    )
    counts = (
        bounds.filter(is_exact)
        .select("itemset", "freq")
        .union(count_by(baskets, unresolved))
    )
    return filter_support(counts, n_baskets, threshold)


def chunk_candidates(
    baskets: DataFrame, threshold: Threshold, max_len: int | None = None
) -> DataFrame | None:
    """Return the first-pass ``bounds`` if they are guaranteed to cover every frequent itemset, otherwise ``None``."""
    result = run_first_pass(baskets, threshold, max_len)
    return None if result is None or result.deferred is not None else result.bounds


def distinct_candidates(local_itemsets: DataFrame) -> DataFrame:
    """Deduplicate the locally frequent itemsets across chunks, returning ``(itemset)``."""
    return local_itemsets.select("itemset").distinct()


def evaluate_candidates(
    baskets: DataFrame, candidates: DataFrame, threshold: Threshold
) -> DataFrame:
    """Count the candidates over all baskets (the second pass) and return the frequent ones with exact counts."""
    baskets = materialize_baskets(baskets)
    return filter_support(
        count_by(baskets, candidates), get_basket_stats(baskets).n_baskets, threshold
    )


def min_chunk_count(baskets: DataFrame) -> int:
    """Return the number of ``CHUNK_VOLUME``-sized chunks needed to mine the materialized baskets."""
    stats = get_basket_stats(baskets)
    return max(1, -(-(stats.n_baskets + stats.n_items) // CHUNK_VOLUME))


def is_locally_frequent() -> Column:
    """Return a predicate matching the ``mine_chunks`` rows that are locally frequent itemsets."""
    return ~col("is_deferred") & (size("itemset") > 0)


def mine_chunks(
    baskets: DataFrame, by: list[str], max_len: int | None, min_tasks: int
) -> DataFrame:
    """Hash-partition each group into ``n_chunks`` chunks and run Apriori on each chunk.

    The baskets must include their group's ``GROUP_STATS_COLUMNS``. Each chunk emits every frequent ``itemset``
    (including the empty one) with its ``freq``, plus an ``is_deferred`` row for each item deferred to stay under
    ``MAX_LOCAL_SETS``. ``slack`` is the highest count that falls below the chunk's local threshold.
    """
    if max_len is not None and max_len < 1:
        raise ValueError(f"max_len must be at least 1, got {max_len}")
    group_cols = [*by, *GROUP_STATS_COLUMNS]
    max_sets = MAX_LOCAL_SETS

    def mine_chunk(chunk: pa.Table) -> pa.Table:
        group = {name: chunk[name][0] for name in group_cols}
        local_min_count = -(
            -group["min_count"].as_py() * len(chunk) // group["n_baskets"].as_py()
        )
        frequent, counts, deferred = bitmaps.apriori(
            chunk["items"], local_min_count, max_len, max_sets
        )
        empty_and_deferred = pa.ListArray.from_arrays(
            [0, *range(len(deferred) + 1)], deferred
        )
        counts = np.concatenate(
            [[len(chunk)], np.zeros(len(deferred), np.int64), counts]
        )
        columns = {
            name: pa.repeat(value, len(counts))
            for name, value in (group | {"slack": local_min_count - 1}).items()
        }
        itemsets = pa.concat_arrays([empty_and_deferred, frequent])
        return pa.table(
            columns | {"itemset": itemsets, "freq": counts, "is_deferred": counts == 0}
        )

    # Salt the hash so that this partitioning is independent of the one in assign_chunks.
    chunk_id = pmod(xxhash64("basket_id", lit(1)), "n_chunks")
    n_tasks = max(min_tasks, task_count(baskets.sparkSession))
    partition_id = pmod(col("_chunk") + (F.hash(*by) if by else 0), lit(n_tasks)).cast(
        "int"
    )
    count_placeholder = lit(0).cast("bigint")
    schema_template = baskets.select(
        *group_cols, count_placeholder, "items", count_placeholder, lit(False)
    )
    schema_template = schema_template.toDF(
        *group_cols, "slack", "itemset", "freq", "is_deferred"
    )
    return (
        baskets.select(*group_cols, "items", chunk_id.alias("_chunk"))
        .withColumn("_task", partition_id)
        .repartitionById(n_tasks, "_task")
        .groupBy("_task", *by, "_chunk")
        .applyInArrow(mine_chunk, schema_template.schema.toNullable())
    )

"""Partitioning of baskets into chunks, with a proportional support threshold for each chunk."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, pmod, xxhash64

from basketmine.functions.exact import ceil_div, product
from basketmine.sources.scratch import materialize
from basketmine.threshold import Threshold

_BASKETS_PER_CHUNK = 100_000
_MIN_CHUNKS = 4


def default_chunk_count(n_baskets: int) -> int:
    """Return the default number of chunks: one per 100,000 baskets, with a minimum of four."""
    return max(_MIN_CHUNKS, -(-n_baskets // _BASKETS_PER_CHUNK))


def assign_chunks(
    baskets: DataFrame, n_chunks: int, by: Column | str | None = None
) -> DataFrame:
    """Add a non-negative ``chunk_id``, computed as the integer column ``by`` modulo ``n_chunks``.

    ``by`` defaults to a hash of the basket id, which balances the chunks regardless of the id
    distribution and keeps the assignment deterministic across runs.
    """
    if n_chunks < 1:
        raise ValueError(f"n_chunks must be at least 1, got {n_chunks}")
    by = xxhash64("basket_id") if by is None else by
    return baskets.withColumn("chunk_id", pmod(by, lit(n_chunks)).cast("int"))


def chunk_thresholds(chunked_baskets: DataFrame, threshold: Threshold) -> DataFrame:
    """Return ``(chunk_id, n_baskets, local_min_count)``, scaling the threshold by each chunk's share of baskets.

    An itemset below the local threshold in every chunk is also below the global threshold, so
    mining the chunks independently produces no false negatives.
    """
    chunk_sizes = materialize(
        chunked_baskets.groupBy("chunk_id").agg(count("*").alias("n_baskets"))
    )
    return chunk_sizes.withColumn(
        "local_min_count", local_min_count(chunk_sizes, threshold)
    )


def local_min_count(
    chunk_sizes: DataFrame, threshold: Threshold, total_baskets: int | None = None
) -> Column:
    """Return a column expression for each chunk's threshold, based on ``n_baskets`` in the materialized ``chunk_sizes``.

    ``total_baskets`` is the sum of ``n_baskets``, if already known.
    """
    total_baskets = total_baskets or chunk_sizes.agg(F.sum("n_baskets")).first()[0] or 1
    return ceil_div(
        product("n_baskets", threshold.count_for(total_baskets)), total_baskets
    )

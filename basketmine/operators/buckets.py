"""Hash-bucket pruning of infrequent pairs (Park, Chen and Yu, 1995; Fang et al., 1998).

A bucket's count is an upper bound on the count of any pair that hashes to it. Each hash function has its own
buckets, all counted in one pass, and a pair is counted only if all of its buckets are frequent. Only one bit per
bucket is broadcast, so the filter's size is bounded and it is always applied.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    posexplode,
    shiftright,
    xxhash64,
)

from basketmine.sources.scratch import materialize

N_HASHES = 2
# About half a million 64-bit words per hash function.
MAX_BUCKETS = 1 << 25

# Keep the mean bucket count below the threshold by this factor.
_SAFETY_FACTOR = 4


def compute_bucket_count(n_pairs: int, min_count: int) -> int:
    """Return the number of buckets needed per hash function for ``n_pairs`` pair occurrences."""
    return min(MAX_BUCKETS, _SAFETY_FACTOR * n_pairs // min_count + 1)


def should_use_hash_buckets(n_pairs: int, n_items: int, min_count: int) -> bool:
    """Return whether most buckets can stay infrequent and there are far fewer buckets than possible distinct pairs."""
    n_buckets = compute_bucket_count(n_pairs, min_count)
    max_distinct_pairs = min(n_pairs, n_items * (n_items - 1) // 2)
    return (
        n_pairs < n_buckets * min_count
        and 2 * N_HASHES * n_buckets < max_distinct_pairs
    )


def filter_by_frequent_buckets(
    pairs: DataFrame, n_buckets: int, min_count: int
) -> DataFrame:
    """Drop rows that hash to any bucket with a count below ``min_count``. ``n_buckets`` is capped at ``MAX_BUCKETS``."""
    if n_buckets < 1:
        raise ValueError(f"n_buckets must be at least 1, got {n_buckets}")
    key_cols, n_buckets = pairs.columns, lit(min(n_buckets, MAX_BUCKETS))
    buckets = [
        pmod(xxhash64(lit(seed), *key_cols), n_buckets).cast("int")
        for seed in range(N_HASHES)
    ]
    bucket_counts = (
        pairs.select(posexplode(array(buckets)).alias("seed", "bucket"))
        .groupBy("seed", "bucket")
        .count()
    )
    frequent_by_word = bucket_counts.filter(col("count") >= min_count).groupBy(
        "seed", shiftright("bucket", 6).alias("word")
    )
    bitmap_words = materialize(
        frequent_by_word.agg(bit_or(_bucket_bitmask(col("bucket"))).alias("bits"))
    )
    for seed, bucket in enumerate(buckets):
        seed_bitmap = broadcast(bitmap_words.filter(col("seed") == seed).drop("seed"))
        pairs = pairs.withColumn("word", shiftright(bucket, 6)).join(
            seed_bitmap, "word"
        )
        pairs = pairs.filter(
            col("bits").bitwiseAND(_bucket_bitmask(bucket)) != 0
        ).select(key_cols)
    return pairs


def _bucket_bitmask(bucket: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("bigint"), bucket % 64)

"""Approximate queries using sketches whose size does not grow with the input."""

import math
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    floor,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    pmod,
    shiftright,
    size,
    spark_partition_id,
    transform,
    xxhash64,
)

from basketmine.functions import bitmaps
from basketmine.functions.exact import Ratio, as_fraction, at_least
from basketmine.operators.baskets import (
    get_longest_basket_ids,
    split_by_length,
    materialize_baskets,
    to_baskets,
)
from basketmine.operators.containment import match_candidates
from basketmine.operators.counting import count_by
from basketmine.operators.pairs import (
    itemsets_to_pairs,
    frequent_pairs,
    generate_item_pairs,
)
from basketmine.operators.tokens import explode_tokens
from basketmine.sources.scratch import materialize
from basketmine.threshold import Threshold

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
_HLL_BITS = 14

_MERGE_GROUPS = 256

# The count-min sketch has three rows of 2 ** 19 counters, each indexed by different bits of one 64-bit hash.
_SKETCH_ROWS = 3
_SKETCH_BITS = 19
_COUNTERS_PER_BLOCK = 32


def find_heavy_hitter_tokens(
    df: DataFrame, text_col: str, min_share: float, error: float
) -> DataFrame:
    """Return ``(token, est_freq)`` for all tokens with at least ``min_share`` of occurrences, in bounded memory.

    Estimates are within ``error`` times the total token count, and no reported token is further
    below the threshold than that. Each group of tasks merges its frequent-items sketches into one,
    and the group estimates are then summed by token.
    """
    if not 0 < error < min_share:
        raise ValueError("error must be above 0 and below min_share")
    # With these sizes, a top-k token is overestimated by at most a third of the error bound, and an
    # omitted token's count is at most two thirds of it.
    top_tokens = expr(
        f"approx_top_k(token, {math.ceil(3 / error)}, {math.ceil(8 / error)})"
    )
    group_estimates = materialize(
        explode_tokens(df.select(text_col), text_col)
        .withColumn("group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("group")
        .agg(top_tokens.alias("leaders"), count("*").alias("n_tokens"))
    )
    return (
        group_estimates.select(inline("leaders"))
        .groupBy(col("item").alias("token"))
        .agg(F.sum("count").alias("est_freq"))
        .filter(
            col("est_freq")
            >= (min_share - 2 * error / 3)
            * group_estimates.agg(F.sum("n_tokens")).scalar()
        )
    )


def build_vocabulary_sketches(
    df: DataFrame, text_col: str, period_col: str
) -> DataFrame:
    """Return ``(period, n_tokens, sketch)`` with a mergeable HyperLogLog sketch of each period's distinct tokens."""
    tokens = explode_tokens(df.select(period_col, text_col), text_col)
    sketch = hll_sketch_agg("token", _HLL_BITS).alias("sketch")
    return tokens.groupBy(period_col).agg(count("*").alias("n_tokens"), sketch)


def estimate_vocabulary_growth(sketches: DataFrame, period_col: str) -> DataFrame:
    """Return ``(period, n_tokens, est_distinct, est_distinct_so_far)`` from ``build_vocabulary_sketches`` output."""
    current_and_later_periods = F.filter(
        "periods", lambda period: period >= col(period_col)
    )
    cumulative_estimates = (
        sketches.withColumn("periods", sketches.agg(collect_set(period_col)).scalar())
        .select(explode(current_and_later_periods).alias(period_col), "sketch")
        .groupBy(period_col)
        .agg(
            _estimate_distinct_count(hll_union_agg("sketch")).alias(
                "est_distinct_so_far"
            )
        )
    )
    period_estimate = _estimate_distinct_count(col("sketch")).alias("est_distinct")
    return sketches.select(period_col, "n_tokens", period_estimate).join(
        cumulative_estimates, period_col
    )


def estimate_candidate_reach(
    baskets: DataFrame, candidates: DataFrame, owner_col: str
) -> DataFrame:
    """Return ``(itemset, freq, est_owners)``: each candidate's exact basket count and estimated distinct owners."""
    est_owners = _estimate_distinct_count(hll_sketch_agg(owner_col, _HLL_BITS)).alias(
        "est_owners"
    )
    return (
        match_candidates(baskets, candidates)
        .groupBy("itemset")
        .agg(count("*").alias("freq"), est_owners)
    )


def build_pair_sketch(baskets: DataFrame) -> DataFrame:
    """Build a count-min sketch of all item pairs as ``(block, counters)`` (Cormode and Muthukrishnan, 2005).

    The sketch has at most 1.6 million counters. It never underestimates, and for over 99% of pairs
    it overestimates by at most 0.00001 of all pair occurrences. A pair's hash is the XOR of its
    item hashes, so each task updates its local counters directly from the baskets.
    """

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros((_SKETCH_ROWS, 1 << _SKETCH_BITS), np.int64)
        for batch in batches:
            basket_indices, item_hashes = bitmaps.flatten(batch[0])
            item_hashes = item_hashes.to_numpy()
            for left, right in bitmaps.iter_pairs_within_groups(basket_indices):
                pair_hashes = item_hashes[left] ^ item_hashes[right]
                for row in range(_SKETCH_ROWS):
                    np.add.at(
                        counters[row],
                        (pair_hashes >> row * _SKETCH_BITS) & (counters.shape[1] - 1),
                        1,
                    )
        blocks = counters.reshape(-1, _COUNTERS_PER_BLOCK)
        nonzero_ids = np.flatnonzero(blocks.any(axis=1))
        offsets = np.arange(len(nonzero_ids) + 1) * _COUNTERS_PER_BLOCK
        yield pa.record_batch(
            {
                "block": nonzero_ids,
                "counters": pa.ListArray.from_arrays(
                    offsets, blocks[nonzero_ids].ravel()
                ),
            }
        )

    regular_baskets, long_baskets = split_by_length(materialize_baskets(baskets))
    item_lists = regular_baskets.select("items")
    if long_baskets is not None:
        item_lists = item_lists.union(
            generate_item_pairs(long_baskets).select(array("item_a", "item_b"))
        )
    counter_sums = [
        F.sum(get("counters", index)) for index in range(_COUNTERS_PER_BLOCK)
    ]
    return (
        item_lists.select(
            transform("items", lambda item: xxhash64(item)).alias("hashes")
        )
        .mapInArrow(sketch_partition, "block bigint, counters array<bigint>")
        .groupBy("block")
        .agg(array(counter_sums).alias("counters"))
    )


def estimate_pair_counts(sketch: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return ``(item_a, item_b, est_freq)`` from ``build_pair_sketch`` output, for pairs with ``item_a < item_b``."""
    pair_hash = xxhash64("item_a").bitwiseXOR(xxhash64("item_b"))
    width = 1 << _SKETCH_BITS
    cells = [
        row * width + pmod(shiftright(pair_hash, row * _SKETCH_BITS), width)
        for row in range(_SKETCH_ROWS)
    ]
    counter = get("counters", (col("cell") % _COUNTERS_PER_BLOCK).cast("int"))
    return (
        pairs.select("item_a", "item_b", explode(array(cells)).alias("cell"))
        .withColumn("block", floor(col("cell") / _COUNTERS_PER_BLOCK))
        .join(sketch, "block", "left")
        .groupBy("item_a", "item_b")
        .agg(F.min(coalesce(counter, lit(0))).alias("est_freq"))
    )


def find_similar_items(
    baskets: DataFrame,
    min_count: int,
    min_jaccard: Ratio,
    n_hashes: int = 48,
    miss_rate: float = 0.005,
) -> DataFrame:
    """Return ``(item_a, item_b, freq, jaccard)`` for similar items that each occur in at least ``min_count`` baskets.

    Each item gets a MinHash signature of ``n_hashes`` values over its baskets (Broder, 1997), and only
    pairs with enough matching hashes are counted. Returned values are exact. A pair exactly at
    ``min_jaccard`` is missed with probability at most ``miss_rate``, and more similar pairs less often.
    """
    baskets = materialize_baskets(baskets)
    jaccard = as_fraction(min_jaccard)
    # Exclude very long baskets from the signatures, since all their rare items would collide. This can
    # understate a pair's similarity, so lower the threshold to cover the worst case.
    min_overlap = math.ceil(2 * min_count * jaccard / (1 + jaccard))
    excluded_ids = get_longest_basket_ids(baskets, min_overlap // 2)
    adjusted_jaccard = (min_overlap - len(excluded_ids)) / (
        min_overlap / jaccard - len(excluded_ids)
    )
    min_matches = _min_matching_hashes(n_hashes, float(adjusted_jaccard), miss_rate)

    seeds = range(n_hashes)
    item_signatures = materialize(
        baskets.withColumn("is_hashed", ~col("basket_id").isin(excluded_ids))
        .selectExpr(
            "items",
            *(
                f"if(is_hashed, xxhash64({seed}, basket_id), null) AS hash_{seed}"
                for seed in seeds
            ),
        )
        .withColumn("item", explode("items"))
        .groupBy("item")
        .agg(
            count("*").alias("freq"),
            array([F.min(f"hash_{seed}") for seed in seeds]).alias("signature"),
        )
        .filter(col("freq") >= min_count)
    )
    buckets = to_baskets(
        item_signatures.select("item", explode("signature").alias("hash")),
        "hash",
        "item",
    )
    candidate_pairs = frequent_pairs(
        buckets.filter(size("items") > 1), Threshold(min_count=min_matches)
    )
    counts = count_by(
        baskets, candidate_pairs.select(array("item_a", "item_b").alias("itemset"))
    )
    union_size = col("freq_a") + col("freq_b") - col("freq")
    return (
        itemsets_to_pairs(counts, item_signatures)
        .filter(at_least("freq", min_jaccard, union_size))
        .select("item_a", "item_b", "freq", (col("freq") / union_size).alias("jaccard"))
    )


def _min_matching_hashes(n_hashes: int, jaccard: float, miss_rate: float) -> int:
    binomial_pmf = (
        math.comb(n_hashes, k) * jaccard**k * (1 - jaccard) ** (n_hashes - k)
        for k in range(n_hashes)
    )
    min_matches = sum(
        cumulative_prob <= miss_rate for cumulative_prob in accumulate(binomial_pmf)
    )
    if not min_matches:
        raise ValueError(f"{n_hashes} hashes are too few for a jaccard of {jaccard}")
    return min_matches


def _estimate_distinct_count(sketch: Column) -> Column:
    # Union the sketch with itself, because an unmerged sketch's estimate depends on input row order.
    return hll_sketch_estimate(hll_union(sketch, sketch))

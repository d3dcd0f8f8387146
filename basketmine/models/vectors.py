"""Low-dimensional item embeddings in which co-purchased items are close together."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    get,
    greatest,
    least,
    lit,
    log,
    sequence,
    sqrt,
    transform,
    xxhash64,
    zip_with,
)

from basketmine.operators.baskets import materialize_baskets
from basketmine.operators.itemsets import find_frequent_items
from basketmine.operators.neighbours import find_top_k_matches
from basketmine.operators.pairs import symmetrize_pairs, frequent_pairs
from basketmine.sources.scratch import broadcast_if_small, materialize
from basketmine.threshold import Threshold

_MIN_SHARED_BASKETS = 3

# Weight of an item's own vector relative to the mean of its neighbours in the co-occurrence graph.
_SELF_WEIGHT = 0.3


def train_item_embeddings(
    baskets: DataFrame, min_count: int, size: int = 32, n_steps: int = 3, seed: int = 0
) -> DataFrame:
    """Return unit-length embeddings as ``(item, vector)`` for items that appear in at least ``min_count`` baskets.

    Vectors are initialized randomly, then averaged ``n_steps`` times with those of co-purchased items
    with a lift above 1 (iterated random projection; Chen et al., 2019). The baskets are only read to
    count pairs, and the result is deterministic for a given seed.
    """
    baskets = materialize_baskets(baskets)
    random_vector = transform(
        sequence(lit(1), lit(size)),
        lambda dim: xxhash64(lit(seed), dim, "item") / float(1 << 63),
    )
    items = find_frequent_items(baskets, Threshold(min_count=min_count))
    vectors = _normalize_and_materialize(
        items.select("item", random_vector.alias("vector"))
    )

    lift = col("freq") / col("item_freq") * col("n_baskets") / col("partner_freq")
    edges = materialize(
        symmetrize_pairs(
            frequent_pairs(baskets, Threshold(min_count=_MIN_SHARED_BASKETS))
        )
        .filter((lift > 1) & (least("item_freq", "partner_freq") >= min_count))
        .select("item", "partner", (col("freq") * log(lift)).alias("weight"))
    )
    weight = col("weight")
    weighted_mean = array(
        [F.sum(get("vector", dim) * weight) / F.sum(weight) for dim in range(size)]
    )
    blended_vector = zip_with(
        "vector",
        "mean",
        lambda value, neighbour_mean: _SELF_WEIGHT * value + neighbour_mean,
    )
    for _ in range(n_steps):
        neighbour_means = (
            edges.join(broadcast_if_small(vectors).toDF("partner", "vector"), "partner")
            .groupBy("item")
            .agg(weighted_mean.alias("mean"))
        )
        updated = vectors.join(neighbour_means, "item", "left").select(
            "item", coalesce(blended_vector, "vector").alias("vector")
        )
        vectors = _normalize_and_materialize(updated)
    return vectors


def find_nearest_items(vectors: DataFrame, k: int) -> DataFrame:
    """Return each item's ``k`` nearest neighbours as ``(item, neighbour_rank, neighbour, cosine)``.

    ``vectors`` is the output of ``train_item_embeddings``.
    """
    queries = vectors.select(
        col("item").alias("seeker"), "vector", array("item").alias("excluded")
    )
    neighbours = find_top_k_matches(queries, vectors, k).toDF(
        "item", "neighbour_rank", "neighbour", "cosine"
    )
    return neighbours.withColumn(
        "cosine", greatest(lit(-1.0), least("cosine", lit(1.0)))
    )


def _normalize_and_materialize(vectors: DataFrame) -> DataFrame:
    l2_norm = sqrt(aggregate("vector", lit(0.0), lambda acc, x: acc + x * x))
    normalized = transform("vector", lambda x: x / col("length"))
    return materialize(
        vectors.withColumn("length", l2_norm).select("item", normalized.alias("vector"))
    )

"""Topic modelling with latent Dirichlet allocation (LDA): baskets are documents and shopping themes are topics."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    collect_list,
    desc,
    lit,
    log,
    pmod,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from basketmine.functions import bitmaps, factors
from basketmine.models.catalogue import collect_distinct_items
from basketmine.operators.baskets import encode_items, materialize_baskets
from basketmine.operators.ranking import top_k_per_group
from basketmine.sources import files
from basketmine.sources.scratch import read_materialized, scratch_path, spread

# Learning rate decay exponent, from 0.5 (favours recent mini-batches) to 1 (weights all mini-batches equally).
_DECAY = 0.51


class TopicModel(NamedTuple):
    """A sorted item vocabulary and an item-by-topic weight matrix whose columns each sum to 1."""

    items: pa.Array
    weights: np.ndarray


def train_topic_model(
    baskets: DataFrame, n_themes: int, n_steps: int = 20, seed: int = 0
) -> TopicModel:
    """Fit an LDA model with online variational inference (Hoffman, Bach and Blei, 2010).

    Requires at least one non-empty basket. The baskets are hash-partitioned into ``n_steps`` mini-batches, so each
    is used exactly once. Every item gets a weight.
    """
    spark = baskets.sparkSession
    baskets = materialize_baskets(baskets)
    items = collect_distinct_items(baskets, n_themes)
    batches_dir = scratch_path(spark, "mini-batches")
    step_col = pmod(xxhash64("basket_id", lit(seed)), lit(n_steps)).alias("step")
    encode_items(spread(baskets).select("items", step_col), items).write.partitionBy(
        "step"
    ).parquet(batches_dir)
    counts = np.random.default_rng(seed).gamma(1.0, size=(len(items), n_themes))
    for iteration, partition_name in enumerate(
        sorted(files.list_names(spark, batches_dir, "step=*")), 1
    ):
        batch = read_materialized(
            spark, "items array<bigint>", f"{batches_dir}/{partition_name}"
        )
        counts += iteration**-_DECAY * (
            _compute_expected_counts(batch, _normalize_counts(counts)) * n_steps
            - counts
        )
    return TopicModel(items, _normalize_counts(counts))


def topic_model_to_df(spark: SparkSession, themes: TopicModel) -> DataFrame:
    """Convert the model to an ``(item, theme_id, weight)`` DataFrame that ``topic_model_from_df`` can load."""
    item_weights = spark.createDataFrame(
        pa.table({"item": themes.items, "weights": list(themes.weights)})
    )
    return item_weights.select(
        "item", posexplode("weights").alias("theme_id", "weight")
    )


def topic_model_from_df(weights: DataFrame) -> TopicModel:
    """Load a model from a DataFrame produced by ``topic_model_to_df``."""
    table = weights.toArrow().sort_by(
        [("item", "ascending"), ("theme_id", "ascending")]
    )
    items = table["item"].unique()
    return TopicModel(items, table["weight"].to_numpy().reshape(len(items), -1))


def get_distinctive_items(weights: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` most distinctive items of each topic as ``(theme_id, typical)``.

    Ranking by weight alone would put the globally popular items at the top of every topic.
    """
    mean_weight = avg("weight").over(Window.partitionBy("item"))
    scored = weights.withColumn(
        "relevance", col("weight") * log(col("weight") / mean_weight)
    )
    top_items = top_k_per_group(
        scored, ["theme_id"], [desc("relevance"), "item"], k, "place"
    )
    items_by_rank = sort_array(collect_list(struct("place", "item"))).item
    return top_items.groupBy("theme_id").agg(items_by_rank.alias("typical"))


def infer_topic_mixtures(baskets: DataFrame, themes: TopicModel) -> DataFrame:
    """Add a ``mixture`` column of topic proportions that sum to 1. Baskets with no known items get a uniform mixture."""
    model_bc = baskets.sparkSession.sparkContext.broadcast(tuple(themes))

    @arrow_udf("array<double>")
    def infer_mixture(item_lists: pa.Array) -> pa.Array:
        items, weights = model_bc.value
        rows, codes = bitmaps.encode(*bitmaps.flatten(item_lists), items)
        mixtures, _ = factors.infer_mixtures(rows, weights[codes], len(item_lists))
        return pa.ListArray.from_arrays(
            np.arange(len(item_lists) + 1) * weights.shape[1], mixtures.ravel()
        )

    return spread(baskets).withColumn("mixture", infer_mixture("items"))


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    smoothed = counts + 1 / counts.shape[1]
    return smoothed / smoothed.sum(axis=0)


def _compute_expected_counts(
    encoded_baskets: DataFrame, weights: np.ndarray
) -> np.ndarray:
    """Compute the expected number of each item's occurrences assigned to each topic (the E-step)."""
    weights_bc = encoded_baskets.sparkSession.sparkContext.broadcast(weights)
    topic_cols = [f"theme_{n}" for n in range(weights.shape[1])]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(weights_bc.value.shape)
        is_seen = np.zeros(len(weights_bc.value), bool)
        for batch in batches:
            rows, codes = map(np.asarray, bitmaps.flatten(batch["items"]))
            _, responsibilities = factors.infer_mixtures(
                rows, weights_bc.value[codes], len(batch)
            )
            unique_codes, inverse_indices = np.unique(codes, return_inverse=True)
            totals[unique_codes] += factors.sum_by_key(
                inverse_indices, responsibilities, len(unique_codes)
            )
            is_seen[unique_codes] = True
        seen_codes = np.flatnonzero(is_seen)
        yield pa.record_batch(
            [seen_codes, *totals[seen_codes].T], ["code", *topic_cols]
        )

    partial_counts = encoded_baskets.mapInArrow(
        aggregate_partition,
        ", ".join(["code bigint", *(f"{name} double" for name in topic_cols)]),
    )
    codes, *topic_counts = (
        partial_counts.groupBy("code").sum(*topic_cols).toArrow().columns
    )
    weights_bc.destroy()
    counts = np.zeros_like(weights)
    counts[codes.to_numpy()] = np.column_stack(topic_counts)
    return counts

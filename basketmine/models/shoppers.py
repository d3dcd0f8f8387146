"""Per-shopper new-item recommendations and next-basket prediction.

Input baskets must have a non-null ``shopper_id``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrow_udf,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    lit,
    log,
    size,
    sort_array,
    struct,
)

from basketmine.functions import bitmaps, factors
from basketmine.models.catalogue import collect_distinct_items
from basketmine.operators.baskets import (
    encode_items,
    count_items,
    get_basket_stats,
    materialize_baskets,
)
from basketmine.operators.neighbours import find_top_k_matches
from basketmine.operators.ranking import top_k_per_group
from basketmine.sources.scratch import broadcast_if_small, materialize, release, spread

# Confidence weight of a purchase relative to a non-purchase, and the L2 regularization strength.
_CONFIDENCE = 4.0
_REG_PARAM = 0.3

# Number of most frequent items whose normal equations are pre-aggregated map-side, and the block size for merging.
_SUMMED_ITEMS = 1 << 14
_ITEMS_PER_BLOCK = 256

# Weight of an item's overall popularity relative to a shopper's learned preferences.
_POPULARITY_WEIGHT = 1.0

# Strength of the prior, in baskets, used to smooth a shopper's purchase rates towards the global rates.
_PRIOR_BASKETS = 10

# Subtracted from each shopper-item count, as a single purchase is weak evidence of repeat buying.
_DISCOUNT = 0.8


def train_als(
    baskets: DataFrame, rank: int = 16, n_iterations: int = 5, seed: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Train an ALS model and return it as two DataFrames: ``(shopper_id, vector, bought)`` and ``(item, vector)``.

    The vectors are latent factors from implicit-feedback ALS (Hu, Koren and Volinsky, 2008), with an
    extra popularity dimension that stabilizes the scores of shoppers with few purchases.
    """
    purchases = sort_array(
        collect_list(
            struct("item", (_CONFIDENCE * (1 + log("freq"))).alias("confidence"))
        )
    )
    shoppers = (
        count_items(baskets, ["shopper_id"])
        .groupBy("shopper_id")
        .agg(purchases.alias("own"))
    )
    shoppers = materialize(
        shoppers.select("shopper_id", col("own.item").alias("items"), "own.confidence")
    )
    items = collect_distinct_items(shoppers, rank)
    shoppers = materialize(
        encode_items(spread(shoppers).withColumn("bought", col("items")), items)
    )
    top_items = count_items(shoppers).orderBy(desc("freq"), "item").limit(_SUMMED_ITEMS)
    top_items = np.sort(top_items.toArrow()["item"].to_numpy())
    item_factors = np.random.default_rng(seed).normal(0, rank**-0.5, (len(items), rank))
    n_shoppers = np.zeros(len(items))
    for _ in range(n_iterations if len(items) else 0):
        item_factors, n_shoppers = _update_item_factors(
            shoppers, top_items, item_factors
        )
    factors_bc = baskets.sparkSession.sparkContext.broadcast(
        (item_factors, item_factors.T @ item_factors)
    )

    @arrow_udf("array<double>")
    def fit_shopper_factors(item_lists: pa.Array, confidences: pa.Array) -> pa.Array:
        rows, codes = bitmaps.flatten(item_lists)
        shopper_factors = factors.fit_rows(
            rows,
            codes.to_numpy(),
            confidences.flatten().to_numpy(),
            *factors_bc.value,
            _REG_PARAM,
        )
        return pa.array(list(shopper_factors))

    shopper_vector = array_append(
        fit_shopper_factors("items", "confidence"), _POPULARITY_WEIGHT * size("items")
    )
    item_vectors = np.column_stack(
        [item_factors, n_shoppers / max(1, n_shoppers.sum())]
    )
    item_table = pa.table(
        {"item": items, "vector": pa.array(list(item_vectors), pa.list_(pa.float64()))}
    )
    shopper_df = shoppers.select("shopper_id", shopper_vector.alias("vector"), "bought")
    return shopper_df, baskets.sparkSession.createDataFrame(item_table)


def recommend_new_items(shoppers: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """Return each shopper's top ``k`` unpurchased items as ``(shopper_id, offer_rank, item, score)``."""
    queries = shoppers.withColumnsRenamed(
        {"shopper_id": "seeker", "bought": "excluded"}
    )
    return find_top_k_matches(queries, items, k).toDF(
        "shopper_id", "offer_rank", "item", "score"
    )


def predict_next_basket(baskets: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` most likely items in each shopper's next basket as ``(shopper_id, guess_rank, item, score)``.

    The score is the shopper's purchase rate for an item, smoothed towards the global rate. An item
    the shopper has never bought can only rank in the top ``k`` if it is among the ``k`` most popular,
    so other unpurchased items are not scored.
    """
    baskets = materialize_baskets(baskets)
    rate = (col("freq") / max(1, get_basket_stats(baskets).n_baskets)).alias("rate")
    global_rates = materialize(count_items(baskets).select("item", rate))
    top_items = (
        global_rates.orderBy(desc("rate"), "item")
        .limit(k)
        .agg(collect_list("item"))
        .scalar()
    )
    shoppers = materialize(
        baskets.groupBy("shopper_id").agg(count("*").alias("n_baskets"))
    )
    fallback_candidates = shoppers.withColumn("favourites", top_items).select(
        "shopper_id", explode("favourites").alias("item"), lit(0).alias("bought")
    )
    scores = (
        baskets.select(
            "shopper_id", explode("items").alias("item"), lit(1).alias("bought")
        )
        .unionByName(fallback_candidates)
        .groupBy("shopper_id", "item")
        .agg(greatest(F.sum("bought") - _DISCOUNT, lit(0.0)).alias("own"))
        .join(broadcast_if_small(global_rates), "item")
        .withColumn("score", col("own") + _PRIOR_BASKETS * col("rate"))
    )
    predictions = top_k_per_group(
        scores, ["shopper_id"], [desc("score"), "item"], k, "guess_rank"
    )
    probability = (col("score") / (col("n_baskets") + _PRIOR_BASKETS)).alias("score")
    return predictions.join(shoppers, "shopper_id").select(
        "shopper_id", "guess_rank", "item", probability
    )


def _update_item_factors(
    shoppers: DataFrame, top_items: np.ndarray, item_factors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run one ALS iteration and return each item's updated factors and shopper count.

    Items are encoded as row indices into ``item_factors``, and ``top_items`` must be sorted. Each task fits its
    shoppers' factors and pre-aggregates the normal equations of ``top_items``, so popular items add little shuffle
    data. For other items it emits only the buyers' factors, which are much smaller than the equations, so the cost
    of the long tail is proportional to its number of purchases.
    """
    factors_bc = shoppers.sparkSession.sparkContext.broadcast(
        (item_factors, item_factors.T @ item_factors)
    )
    rank = item_factors.shape[1]
    n_terms = rank * rank + rank + 1

    def pack_blocks(
        codes: np.ndarray, values: np.ndarray, is_summed: bool
    ) -> Iterator[pa.RecordBatch]:
        """Serialize the rows of ``values`` by item block, prefixing each with its item's offset in the block."""
        if len(codes):
            order = np.argsort(codes, kind="stable")
            blocks, offsets = np.divmod(codes[order], _ITEMS_PER_BLOCK)
            blocks, starts = np.unique(blocks, return_index=True)
            terms = [
                chunk.tobytes()
                for chunk in np.split(
                    np.column_stack([offsets, values[order]]), starts[1:]
                )
            ]
            yield pa.record_batch(
                {"block": blocks, "terms": terms, "is_summed": [is_summed] * len(terms)}
            )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Yield partial sums and unaggregated purchases per item block. Block -1 holds the shoppers' Gram matrix."""
        sums = np.zeros((len(top_items), n_terms))
        gram = np.zeros((rank, rank))
        for batch in batches:
            rows, codes = bitmaps.flatten(batch["items"])
            codes = codes.to_numpy()
            confidences = batch["confidence"].flatten().to_numpy()
            shopper_factors = factors.fit_rows(
                rows, codes, confidences, *factors_bc.value, _REG_PARAM
            )
            gram += shopper_factors.T @ shopper_factors
            top_indices = np.searchsorted(top_items, codes).clip(max=len(top_items) - 1)
            is_rare = top_items[top_indices] != codes
            for keys, terms in factors.normal_equations(
                top_indices[~is_rare],
                shopper_factors[rows[~is_rare]],
                confidences[~is_rare],
            ):
                sums[keys] += terms
            yield from pack_blocks(
                codes[is_rare],
                np.column_stack([confidences[is_rare], shopper_factors[rows[is_rare]]]),
                False,
            )
        yield from pack_blocks(top_items[sums[:, -1] > 0], sums[sums[:, -1] > 0], True)
        yield pa.record_batch(
            {"block": [-1], "terms": [gram.tobytes()], "is_summed": [True]}
        )

    def merge_block(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        def unpack_terms(
            batch: pa.RecordBatch, is_summed: bool, width: int
        ) -> np.ndarray:
            terms = batch["terms"].filter(pc.equal(batch["is_summed"], is_summed))
            return np.frombuffer(b"".join(terms.to_pylist())).reshape(-1, width)

        if (block := key[0].as_py()) < 0:
            total = sum(
                unpack_terms(batch, True, rank * rank).sum(axis=0) for batch in batches
            )
        else:
            total = np.zeros((_ITEMS_PER_BLOCK, n_terms))
            for batch in batches:
                partial_sums = unpack_terms(batch, True, 1 + n_terms)
                purchases = unpack_terms(batch, False, 2 + rank)
                np.add.at(total, partial_sums[:, 0].astype(int), partial_sums[:, 1:])
                for offsets, terms in factors.normal_equations(
                    purchases[:, 0].astype(int), purchases[:, 2:], purchases[:, 1]
                ):
                    total[offsets] += terms
        yield pa.record_batch({"block": [block], "terms": [total.tobytes()]})

    sums = shoppers.select("items", "confidence").mapInArrow(
        aggregate_partition, "block bigint, terms binary, is_summed boolean"
    )
    sums = materialize(
        sums.groupBy("block").applyInArrow(merge_block, "block bigint, terms binary")
    )
    gram = np.frombuffer(sums.filter("block = -1").first().terms).reshape(rank, rank)

    @arrow_udf("binary")
    def solve_blocks(blocks: pa.Array) -> pa.Array:
        matrices = (
            np.frombuffer(terms.as_py()).reshape(_ITEMS_PER_BLOCK, -1)
            for terms in blocks
        )
        unpadded = (terms[terms[:, -1] > 0] for terms in matrices)
        solutions = (
            np.column_stack(
                [factors.solve_factors(terms, gram, _REG_PARAM), terms[:, -1]]
            )
            for terms in unpadded
        )
        return pa.array([solution.tobytes() for solution in solutions])

    solved_blocks = sorted(
        sums.filter("block >= 0").select("block", solve_blocks("terms")).collect()
    )
    release(sums)
    factors_bc.destroy()
    factors_and_counts = np.frombuffer(
        b"".join(payload for _, payload in solved_blocks)
    ).reshape(-1, rank + 1)
    return factors_and_counts[:, :-1], factors_and_counts[:, -1]

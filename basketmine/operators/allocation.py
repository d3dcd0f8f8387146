"""Greedy allocation of limited stock by score, without processing offers sequentially."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from basketmine.operators.ranking import number_rows, top_k_per_group
from basketmine.operators.skew import join_lookup
from basketmine.sources.scratch import materialize, materialize_with_metrics, release

log = logging.getLogger(__name__)


def allocate(offers: DataFrame, per_basket: int, per_item: int) -> DataFrame:
    """Return the distinct ``(basket_id, item, score)`` offers accepted under per-basket and per-item limits.

    Equivalent to scanning the offers by descending score, then basket, then item, and accepting each one
    unless either limit has been reached. Implemented with deferred acceptance (Gale and Shapley, 1962):
    all baskets propose their top offers in parallel, and each oversubscribed item rejects every offer ranked
    below its cutoff. Both sides use the same ordering, so the result matches the sequential scan. Each round
    finalizes at least one item, so the number of rounds is at most the number of exhausted items plus one.
    """
    if min(per_basket, per_item) < 0:
        raise ValueError(
            f"limits must not be negative, got {per_basket} and {per_item}"
        )
    columns = ["basket_id", "item", "score"]
    score = col("score")
    if not per_basket or not per_item:
        return offers.select(columns).limit(0)
    active_offers = materialize(offers.select(columns))
    sort_key = struct((-score).alias("loss"), "basket_id")
    while True:
        proposals = top_k_per_group(
            active_offers, ["basket_id"], [score.desc(), "item"], per_basket, "choice"
        ).select(columns)
        # Number rows globally so that a single task never has to collect all of an item's proposals.
        ranked = number_rows(proposals, ["item", sort_key], "place")
        cutoff_ranks = ranked.groupBy("item").agg(
            (F.min("place") + per_item - 1).alias("place"), count("*").alias("n")
        )
        cutoffs = ranked.join(
            cutoff_ranks.filter(col("n") > per_item), ["item", "place"]
        ).select("item", sort_key.alias("last"))
        cutoffs, (n_oversubscribed,) = materialize_with_metrics(cutoffs, count("*"))
        if not n_oversubscribed:
            return ranked.select(columns)
        log.info("%d items are asked for too often", n_oversubscribed)
        remaining_offers = join_lookup(active_offers, cutoffs, "item", "left").filter(
            col("last").isNull() | (sort_key <= col("last"))
        )
        previous_offers = active_offers
        active_offers = materialize(remaining_offers.select(columns))
        release(previous_offers, cutoffs)

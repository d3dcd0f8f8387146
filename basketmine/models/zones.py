"""Capacity-constrained assignment of items to zones, minimizing the number of zones each basket visits.

Each item starts with a near-uniform probability distribution over zones. Multiplicative gradient updates then reduce
the expected number of visits, concentrating the probabilities while a penalty on overloaded zones limits their load.
Each task computes the gradient for its own baskets, in time linear in basket length, and returns per-item sums.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, lit, size

from basketmine.functions import bitmaps
from basketmine.models.catalogue import collect_distinct_items
from basketmine.operators.baskets import (
    encode_items,
    count_items,
    materialize_baskets,
    map_items,
)
from basketmine.sources.scratch import materialize, release

_STEP_SIZE = 12
# Fraction of an item's logits retained at each step, so it can still move toward the items it co-occurs with.
_DECAY_FACTOR = 0.9
_PRICING_STEPS = 30


def assign_zones(baskets: DataFrame, n_zones: int, n_passes: int = 16) -> DataFrame:
    """Assign each item to a zone and return ``(item, freq, zone_id, zone_load, total_visits)``.

    A zone's load is the sum of its items' ``freq``. It never exceeds the mean load by more than the highest ``freq``.
    A basket visits every zone that contains one of its items; ``total_visits`` is the exact total, repeated in every row.
    The assignment is heuristic and may not be optimal.
    """
    if n_zones < 1:
        raise ValueError(f"n_zones must be at least 1, got {n_zones}")
    baskets = materialize_baskets(baskets)
    items = collect_distinct_items(baskets, n_zones)
    encoded_baskets = materialize(
        encode_items(baskets.select("items").filter(size("items") > 0), items)
    )
    freqs = count_items(encoded_baskets).toArrow().sort_by("item")["freq"].to_numpy()
    capacity = freqs.sum() // n_zones + freqs.max(initial=1)

    logits = np.random.default_rng(0).normal(0, 0.3, (len(items), n_zones))
    for _ in range(n_passes if len(items) else 0):
        logits = (
            _DECAY_FACTOR * logits
            - _STEP_SIZE
            * _compute_marginal_visits(encoded_baskets, _softmax(logits))
            / freqs[:, None]
        )
        for _ in range(_PRICING_STEPS):
            logits -= 2 * np.log(np.maximum(1, freqs @ _softmax(logits) / capacity))
    release(encoded_baskets)

    zones, loads = _assign_with_capacity(logits, freqs, capacity)
    table = pa.table(
        {"item": items, "freq": freqs, "zone_id": zones, "zone_load": loads[zones]}
    )
    assignments = materialize(baskets.sparkSession.createDataFrame(table))
    basket_zones = map_items(
        baskets.select("items"), "items", assignments, "item", "zone_id"
    )
    total_visits = basket_zones.agg(F.sum(size(array_distinct("items")))).first()[0]
    return assignments.withColumn("total_visits", lit(total_visits).cast("bigint"))


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=1, keepdims=True))
    return weights / weights.sum(axis=1, keepdims=True)


def _compute_marginal_visits(
    encoded_baskets: DataFrame, zone_probs: np.ndarray
) -> np.ndarray:
    """Return, for each item and zone, the expected number of the item's baskets with no other item in that zone."""
    log_absence_broadcast = encoded_baskets.sparkSession.sparkContext.broadcast(
        np.log1p(1e-9 - zone_probs)
    )
    zones = range(zone_probs.shape[1])
    zone_cols = [f"zone_{zone}" for zone in zones]

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices, codes = bitmaps.flatten(batch["items"])
            unique_codes, inverse_indices = np.unique(codes, return_inverse=True)
            log_absences = (
                log_absence_broadcast.value[unique_codes, zone][inverse_indices]
                for zone in zones
            )
            sums = [
                np.bincount(
                    inverse_indices,
                    np.exp(
                        np.bincount(row_indices, log_absence)[row_indices] - log_absence
                    ),
                )
                for log_absence in log_absences
            ]
            yield pa.record_batch([unique_codes, *sums], ["code", *zone_cols])

    partial_sums = encoded_baskets.mapInArrow(
        compute_partial_sums,
        ", ".join(["code bigint", *(f"{name} double" for name in zone_cols)]),
    )
    totals = partial_sums.groupBy("code").sum(*zone_cols).toArrow().sort_by("code")
    log_absence_broadcast.destroy()
    return np.column_stack(totals.columns[1:])


def _assign_with_capacity(
    logits: np.ndarray, freqs: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Greedily assign each item, most frequent first, to its highest-scoring zone with enough capacity.

    The least-loaded zone always has enough capacity.
    """
    zones = np.zeros(len(freqs), np.int32)
    loads = np.zeros(logits.shape[1], np.int64)
    for code in np.argsort(-freqs, kind="stable"):
        zones[code] = np.where(
            loads + freqs[code] <= capacity, logits[code], -np.inf
        ).argmax()
        loads[zones[code]] += freqs[code]
    return zones, loads

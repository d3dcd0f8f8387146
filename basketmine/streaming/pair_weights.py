"""Track exact heavy-hitter pairs in a stream of weighted baskets without storing every pair."""

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    map_from_arrays,
    when,
)

from basketmine.operators.baskets import keep_items
from basketmine.operators.pairs import generate_item_pairs
from basketmine.sources.scratch import broadcast_if_small, materialize
from basketmine.sources.store import TableStore
from basketmine.streaming.windows import WindowedTable

log = logging.getLogger(__name__)

_KEY = ["window", "item_a", "item_b"]


class PairWeights:
    """Track the total ``weight`` of the baskets containing each candidate pair, per integer ``window``.

    Each window has a *ceiling*, about half its minimum weight, that bounds the weight of untracked pairs.
    A newly tracked pair records that bound as its maximum undercount, ``missed``. History is rescanned only
    when the undercount could lift a pair to the minimum weight, so steady-state cost scales with batch size.
    """

    def __init__(
        self, store: TableStore, load_baskets: Callable[[list[int]], DataFrame]
    ):
        self._store = store
        self._baskets_in = load_baskets
        self._items = WindowedTable(store, "item_weights")
        self._pairs = WindowedTable(store, "pair_weights")

    def add(
        self, batch: DataFrame, min_weights: Mapping[int, float], decay: float = 1.0
    ) -> DataFrame:
        """Add ``(window, items, weight)`` rows, which ``load_baskets`` must already include for those windows.

        Weights may be negative, and existing weights are first multiplied by ``decay``. ``min_weights`` must have
        a positive threshold for each updated window. Returns ``(window, item_a, item_b, weight)`` for the
        pairs in those windows that meet the threshold. Must be called inside an open transaction.
        """
        saved_ceilings = self._store.properties.setdefault("ceilings", {})
        max_errors = {
            window: decay * saved_ceilings.get(str(window), 0.0)
            for window in min_weights
        }
        if any(max_errors[window] >= min_weights[window] for window in max_errors):
            log.info(
                "The weight asked for has fallen to the ceiling; weighing all baskets again"
            )
            batch, decay, max_errors = (
                self._baskets_in(list(max_errors)),
                0.0,
                dict.fromkeys(max_errors, 0.0),
            )
        ceilings = {
            window: max(max_errors[window], min_weights[window] / 2)
            for window in max_errors
        }
        saved_ceilings.update(
            {str(window): ceiling for window, ceiling in ceilings.items()}
        )

        weight = col("weight")
        upper_bound = col("weight") + col("missed")
        items = self._heavy_items(batch, max_errors, ceilings, decay)
        pairs = materialize(
            self._with_fresh(batch, items, max_errors, decay).filter(
                upper_bound > value_for_window(ceilings)
            )
        )
        inexact = pairs.filter(col("missed") > 0)
        if not inexact.filter(upper_bound >= value_for_window(min_weights)).isEmpty():
            log.info(
                "A pair that was not always tracked may be heavy; weighing such pairs in all baskets"
            )
            pair_items = inexact.select(
                explode(array("item_a", "item_b")).alias("item")
            ).distinct()
            exact = _sum_pair_weights(
                self._baskets_in(list(max_errors)), pair_items
            ).join(inexact, _KEY, "left_semi")
            pairs = pairs.filter(col("missed") == 0).unionByName(
                exact.withColumn("missed", lit(0.0))
            )
        self._pairs.write(pairs, min_weights)
        return (
            self._pairs.read(min_weights)
            .filter(weight >= value_for_window(min_weights))
            .drop("missed")
        )

    def _heavy_items(
        self,
        batch: DataFrame,
        max_errors: Mapping[int, float],
        ceilings: Mapping[int, float],
        decay: float,
    ) -> DataFrame:
        """Update item weight upper bounds and return the items above a ceiling, as only their pairs can exceed it.

        Items at or below half the ceiling are pruned, and are assumed to have had that weight if they reappear.
        """
        weight = col("weight")
        rows = batch.select(
            "window", explode("items").alias("item"), weight.cast("double")
        )
        rows = rows.withColumn("is_tracked", lit(False))
        if decay and self._store.has("item_weights"):
            tracked = self._items.read(ceilings)
            rows = rows.unionByName(
                tracked.withColumns({"weight": decay * weight, "is_tracked": lit(True)})
            )
        pruned_weight = when(F.max("is_tracked"), 0.0).otherwise(
            value_for_window(max_errors) / 2
        )
        bounds = rows.groupBy("window", "item").agg(
            (F.sum("weight") + pruned_weight).alias("weight")
        )
        bounds = bounds.filter(weight > value_for_window(ceilings) / 2)
        self._items.write(bounds, ceilings)
        return materialize(
            self._items.read(ceilings)
            .filter(weight > value_for_window(ceilings))
            .select("item")
            .distinct()
        )

    def _with_fresh(
        self,
        batch: DataFrame,
        items: DataFrame,
        max_errors: Mapping[int, float],
        decay: float,
    ) -> DataFrame:
        """Merge the tracked and new pairs of ``items`` into ``(window, item_a, item_b, weight, missed)``."""
        rows = _sum_pair_weights(batch, items).withColumn(
            "missed", lit(None).cast("double")
        )
        if decay and self._store.has("pair_weights"):
            tracked = self._pairs.read(max_errors)
            for item_col in ("item_a", "item_b"):
                tracked = tracked.join(
                    broadcast_if_small(items).toDF(item_col), item_col, "left_semi"
                )
            rows = rows.unionByName(
                tracked.withColumns(
                    {name: decay * col(name) for name in ("weight", "missed")}
                )
            )
        max_error = coalesce(F.max("missed"), value_for_window(max_errors))
        return rows.groupBy(_KEY).agg(
            F.sum("weight").alias("weight"), max_error.alias("missed")
        )


def value_for_window(values: Mapping[int, float]) -> Column:
    """Look up each row's ``window`` in a small literal map."""
    map_keys = lit(list(values)).cast("array<int>")
    map_values = lit(list(map(float, values.values()))).cast("array<double>")
    return map_from_arrays(map_keys, map_values)[col("window")]


def _sum_pair_weights(baskets: DataFrame, items: DataFrame) -> DataFrame:
    filtered = materialize(
        keep_items(
            baskets.select("window", "items", col("weight").cast("double")), items
        )
    )
    return (
        generate_item_pairs(filtered, ["window", "weight"])
        .groupBy(_KEY)
        .agg(F.sum("weight").alias("weight"))
    )

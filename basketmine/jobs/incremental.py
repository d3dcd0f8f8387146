"""Maintain exact frequent itemsets incrementally as new baskets arrive.

The table tracks frequent and near-frequent itemsets, plus a ``ceiling``: an upper bound on the count of any
untracked itemset. New baskets are mined separately. An untracked itemset that is not among their candidates
gains too little to become frequent and only raises the ceiling. A new candidate's ``missed`` count is bounded
by the previous ceiling, and historical baskets are rescanned only when that could make it frequent.

A small delivery cannot be mined at its proportional threshold, and would raise the ceiling faster than the
threshold grows. Small deliveries are therefore buffered in a ``pool``, which is mined as one batch until it is
large enough to be flushed (*settled*). The ceiling is the settled ceiling plus the pool's, regardless of the number
of deliveries. A full recompute is needed only while there are too few baskets to leave headroom for a pool.

Baskets that the first pass cannot handle, such as a large recurring order, are mined depth first. The ceiling is
then raised just enough to cover families too large to track, leaving any remaining headroom for later deliveries.
"""

import logging
import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, lit, when

from basketmine.functions.exact import Ratio, as_fraction
from basketmine.operators.baskets import get_basket_stats, materialize_baskets
from basketmine.operators.counting import count_by, count_candidates, filter_support
from basketmine.operators.depth_first import (
    expand_families,
    family_size,
    mine_frequent_families,
)
from basketmine.operators.two_pass import MIN_LOCAL_COUNT, chunk_candidates
from basketmine.sources.scratch import materialize, materialize_with_metrics
from basketmine.sources.store import TableStore
from basketmine.threshold import Threshold

log = logging.getLogger(__name__)

# Track itemsets that reach this fraction of the threshold; the remainder is headroom for the ceiling.
_TRACKING_SUPPORT_RATIO = Fraction(9, 10)
# Families averaging more itemsets than this are worth storing unexpanded.
_SETS_PER_FAMILY = 100


class ItemsetTable:
    """A table of ingested baskets and their frequent itemsets of up to ``max_len`` items at a fixed minimum support.

    With so few baskets that the minimum count is 1, every subset of a basket is frequent. Setting a ``floor``
    on the count, or ``max_len``, limits this blow-up but changes the result. ``condense`` keeps the result
    exact: while there are too many itemsets, only their families are stored, and ``read`` expands them
    on demand. ``last_changes`` is not supported with ``condense``.
    """

    def __init__(
        self,
        store: TableStore,
        min_support: Ratio,
        floor: int = 1,
        max_len: int | None = None,
        condense: bool = False,
    ):
        self._store, self._condense = store, condense
        self._threshold = Threshold(min_support, floor=floor)
        self._max_len = max_len
        self._limits = {
            "min_support": str(as_fraction(min_support)),
            "floor": floor,
            "max_len": max_len,
        }
        for name, value in self._limits.items():
            if store.properties.get(name, value) != value:
                raise ValueError(
                    f"{store.path} is kept at a {name} of {store.properties[name]}"
                )

    @property
    def n_baskets(self) -> int:
        """The number of baskets added so far."""
        return self._store.properties.get("n_baskets", 0)

    def merge(self, delivery: str, baskets: DataFrame) -> bool:
        """Idempotently add a named delivery of baskets, and return whether it was new."""
        if delivery in self._store.properties.get("deliveries", []):
            return False
        with self._store.change() as store:
            self.add(baskets)
            store.properties.setdefault("deliveries", []).append(delivery)
        return True

    def add(self, baskets: DataFrame) -> None:
        """Add new baskets within a store transaction opened by the caller."""
        store, n_before = self._store, self.n_baskets
        new_baskets = materialize_baskets(baskets)
        n_baskets = n_before + get_basket_stats(new_baskets).n_baskets
        store.append("baskets", new_baskets.select("basket_id", "items"))
        store.drop("families")
        pool = self._pool_with(new_baskets)
        pool_result = self._mine_pool(pool, self._threshold.count_for(n_baskets))
        candidates, ceiling = pool_result or self._mine_all(n_baskets)
        if candidates is None:
            store.drop("tracked")
        else:
            store.replace("tracked", self._track(new_baskets, candidates, n_baskets))
        if (
            pool_result
            and self._tracked_count(get_basket_stats(pool).n_baskets) < MIN_LOCAL_COUNT
        ):
            store.replace("pool", pool.select("basket_id", "items"))
            store.properties["settled_ceiling"] = self._settled_ceiling
        else:
            store.drop("pool")
            store.properties["settled_ceiling"] = ceiling
        store.properties.update(
            self._limits, n_before=n_before, n_baskets=n_baskets, ceiling=ceiling
        )

    def read(self) -> DataFrame:
        """Return the frequent itemsets across all baskets."""
        if self._store.has("families"):
            counts = expand_families(self._store.read("families"), self._max_len)
        else:
            counts = self._store.read("tracked").select("itemset", "freq")
        return filter_support(counts, self.n_baskets, self._threshold)

    def n_splits(self) -> float:
        """Return an upper bound on the number of two-way splits of frequent itemsets, without expanding families."""
        has_families = self._store.has("families")
        families = (
            self._store.read("families")
            if has_families
            else self.read().withColumn("optional", array())
        )
        return families.agg(F.sum(family_size(self._max_len, ways=2))).first()[0] or 0

    def last_changes(self) -> DataFrame:
        """Return ``(itemset, previous_freq, freq, status)`` for the last update: ``kept``, ``gained`` or ``lost``."""
        if self._condense:
            raise RuntimeError(
                "a table that may be condensed does not keep its changes"
            )
        previous_freq = (col("freq") - col("added")).alias("previous_freq")
        tracked = self._store.read("tracked").select("itemset", previous_freq, "freq")
        was_frequent = col("previous_freq") >= self._threshold.count_for(
            self._store.properties["n_before"]
        )
        is_frequent = col("freq") >= self._threshold.count_for(self.n_baskets)
        status = (
            when(was_frequent & is_frequent, "kept")
            .when(is_frequent, "gained")
            .otherwise("lost")
        )
        return tracked.filter(was_frequent | is_frequent).withColumn("status", status)

    @property
    def _settled_ceiling(self) -> int:
        """The upper bound on an untracked itemset's count in the baskets outside the pool."""
        properties = self._store.properties
        return properties.get("settled_ceiling", properties.get("ceiling", 0))

    def _tracked_count(self, n_baskets: int) -> int:
        return math.ceil(_TRACKING_SUPPORT_RATIO * self._threshold.count_for(n_baskets))

    def _pool_with(self, new_baskets: DataFrame) -> DataFrame:
        if not self._store.has("pool"):
            return new_baskets
        return materialize_baskets(
            self._store.read("pool").union(new_baskets.select("basket_id", "items"))
        )

    def _track(
        self, new_baskets: DataFrame, candidates: DataFrame, n_baskets: int
    ) -> DataFrame:
        """Compute the counts to track, which are exact for every itemset that may be frequent."""
        counts = materialize(self._count_fresh(new_baskets, candidates))
        partial_counts = counts.filter(col("missed") > 0)
        may_be_frequent = col("freq") + col("missed") >= self._threshold.count_for(
            n_baskets
        )
        if not self.n_baskets or partial_counts.filter(may_be_frequent).isEmpty():
            return counts
        return counts.filter(col("missed") == 0).unionByName(
            self._recount(partial_counts)
        )

    def _count_fresh(self, new_baskets: DataFrame, candidates: DataFrame) -> DataFrame:
        """Return ``(itemset, freq, missed, added)`` for tracked and candidate itemsets, including the new baskets."""
        ceiling = self._store.properties.get("ceiling", 0)
        freq = col("freq")
        missed = col("missed")
        base = candidates.select(
            "itemset", lit(0).alias("freq"), lit(ceiling).cast("bigint").alias("missed")
        )
        if self._store.has("tracked"):
            # Prune itemsets covered by the settled ceiling. Exact counts cost more to rebuild, so keep them longer.
            settled_ceiling = self._settled_ceiling
            should_retain = freq + missed > when(missed > 0, settled_ceiling).otherwise(
                settled_ceiling // 2
            )
            tracked = (
                self._store.read("tracked").filter(should_retain).select(base.columns)
            )
            base = tracked.union(base.join(tracked, "itemset", "left_anti"))
        base = materialize(base)
        counts = base.join(
            count_by(new_baskets, base).toDF("itemset", "added"), "itemset", "left"
        ).fillna({"added": 0})
        return counts.withColumn("freq", freq + col("added"))

    def _recount(self, partial_counts: DataFrame) -> DataFrame:
        log.info(
            "A set that was not always tracked may be frequent; counting such sets in all baskets"
        )
        exact_counts = count_candidates(self._store.read("baskets"), partial_counts)
        return partial_counts.select("itemset", "added", lit(0).alias("missed")).join(
            exact_counts, "itemset"
        )

    def _mine_pool(
        self, pool: DataFrame, min_count: int
    ) -> tuple[DataFrame, int] | None:
        """Mine only the pool and return ``(candidates, ceiling)``, or None if the ceiling would reach the threshold."""
        n_pooled = get_basket_stats(pool).n_baskets
        settled_ceiling = self._settled_ceiling
        pool_min_count = max(MIN_LOCAL_COUNT, self._tracked_count(n_pooled))
        if (
            ceiling := settled_ceiling + min(pool_min_count - 1, n_pooled)
        ) >= min_count:
            return None
        if (
            candidates := chunk_candidates(
                pool, Threshold(min_count=pool_min_count), self._max_len
            )
        ) is not None:
            return candidates, ceiling
        if not self.n_baskets:
            return None
        families = mine_frequent_families(pool, pool_min_count, self._max_len)
        families, (gain,) = materialize_with_metrics(
            families, self._untracked_count(pool_min_count, lit(True))
        )
        return (
            (self._sets_above(families, gain), settled_ceiling + gain)
            if settled_ceiling + gain < min_count
            else None
        )

    def _mine_all(self, n_baskets: int) -> tuple[DataFrame | None, int]:
        """Mine all baskets and return ``(candidates, ceiling)``; candidates is None if families were stored instead."""
        log.info(
            "No room is left under the threshold; mining all %d baskets", n_baskets
        )
        baskets = self._store.read("baskets")
        min_count = self._threshold.count_for(n_baskets)
        min_tracked_count = self._tracked_count(n_baskets)
        if (
            candidates := chunk_candidates(
                baskets, Threshold(min_count=min_tracked_count), self._max_len
            )
        ) is not None:
            return candidates, min_tracked_count - 1
        is_frequent = col("freq") >= min_count
        families, (ceiling, mean_size) = materialize_with_metrics(
            mine_frequent_families(baskets, min_tracked_count, self._max_len),
            self._untracked_count(min_tracked_count, ~is_frequent),
            avg(when(is_frequent, family_size(self._max_len))),
        )
        if self._condense and (mean_size or 0) > _SETS_PER_FAMILY:
            self._store.replace("families", families.filter(is_frequent))
            return None, n_baskets
        return self._sets_above(families, ceiling), ceiling

    def _untracked_count(self, min_mined_count: int, is_prunable: Column) -> Column:
        """Return an upper bound on the count of itemsets that were not mined or are in oversized, prunable families."""
        is_large = family_size(self._max_len) > _SETS_PER_FAMILY
        return coalesce(
            F.max(when(is_large & is_prunable, col("freq"))), lit(min_mined_count - 1)
        )

    def _sets_above(self, families: DataFrame, ceiling: int) -> DataFrame:
        return expand_families(families.filter(col("freq") > ceiling), self._max_len)

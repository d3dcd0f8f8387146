"""Streaming frequent-pair mining with sliding windows, exponential decay, lossy counting or cart amendments."""

from datetime import timedelta
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    explode,
    lit,
    sequence,
    unix_date,
    unix_micros,
    when,
    zeroifnull,
)

from basketmine.functions import utc
from basketmine.functions.exact import Ratio, as_fraction
from basketmine.operators.baskets import lists_to_baskets, get_basket_stats
from basketmine.operators.changes import (
    amend_baskets,
    get_latest_amendments,
    to_amendments,
)
from basketmine.operators.counting import filter_support
from basketmine.operators.pairs import frequent_pairs
from basketmine.operators.pruning import filter_by_keys
from basketmine.sources.scratch import materialize, scratch_scope
from basketmine.streaming.base import CartStreamJob, StreamJob
from basketmine.streaming.pair_weights import PairWeights, value_for_window
from basketmine.streaming.windows import WindowedTable
from basketmine.threshold import Threshold

_PAIR_COLUMNS = ["item_a", "item_b"]
_MICROSECOND = timedelta(microseconds=1)
# Window ID used by non-windowed streams.
_GLOBAL_WINDOW = 0


class SlidingPairStream(CartStreamJob):
    """Maintain ``(window_start, item_a, item_b, freq, support)`` for sliding windows starting each Monday (UTC).

    Carts sent more than ``max_delay`` after they were ordered are dropped. All others are counted
    regardless of arrival order. Each batch reads and writes only the affected windows.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        threshold: Threshold,
        n_weeks: int = 4,
        max_delay: timedelta = timedelta(hours=48),
    ):
        super().__init__(spark, folder)
        self._threshold = threshold
        self._n_days = 7 * n_weeks
        self._max_delay = max_delay // _MICROSECOND
        self._pairs = PairWeights(self.store, self._baskets_in)

    def prepare(self, carts: DataFrame) -> DataFrame:
        delay = unix_micros("sent_at") - unix_micros("ordered_at")
        return super().prepare(carts.filter(delay <= self._max_delay))

    def update(self, batch: DataFrame) -> None:
        # Weeks and windows are keyed by their start date, in days since the epoch.
        baskets = self._stored(
            batch.select("items", unix_date(utc.week_start("ordered_at")).alias("week"))
        )
        windowed = self._by_window(baskets)
        saved_sizes = self.store.properties.setdefault("window_sizes", {})
        sizes = {
            window: saved_sizes.get(str(window), 0) + n
            for window, n in windowed.groupBy("window").count().collect()
        }
        if not sizes and self.store.has("pairs"):
            return
        saved_sizes.update({str(window): size for window, size in sizes.items()})
        self.store.append("baskets", baskets)
        frequent = self._pairs.add(
            windowed,
            {window: self._threshold.count_for(size) for window, size in sizes.items()},
        )
        pairs = frequent.select(
            "window",
            date_from_unix_date("window").alias("window_start"),
            *_PAIR_COLUMNS,
            col("weight").cast("bigint").alias("freq"),
            (col("weight") / value_for_window(sizes)).alias("support"),
        )
        WindowedTable(self.store, "pairs").write(pairs, sizes)

    def result(self) -> DataFrame:
        return WindowedTable(self.store, "pairs").read().drop("window")

    def _baskets_in(self, windows: list[int]) -> DataFrame:
        baskets = self.store.read("baskets").filter(
            col("week").between(min(windows), max(windows) + self._n_days)
        )
        return self._by_window(baskets).filter(col("window").isin(windows))

    def _by_window(self, baskets: DataFrame) -> DataFrame:
        window_starts = sequence(col("week") + 7 - self._n_days, "week", lit(7))
        return _with_global_weight(baskets, 1).withColumn(
            "window", explode(window_starts)
        )


class DecayedPairStream(CartStreamJob):
    """Maintain ``(item_a, item_b, weight, decayed_support)`` in the ``pairs`` table, with exponential decay.

    Weights halve every ``half_life``. Age is relative to the latest order time, not wall-clock time.
    """

    def __init__(
        self, spark: SparkSession, folder: str, half_life: timedelta, min_support: float
    ):
        super().__init__(spark, folder)
        self._half_life = half_life // _MICROSECOND
        self._min_support = min_support
        self._pairs = PairWeights(
            self.store, lambda _: self._faded(self.store.read("baskets"))
        )

    def update(self, batch: DataFrame) -> None:
        state = self.store.properties
        baskets = self._stored(
            batch.select("items", unix_micros("ordered_at").alias("ordered"))
        )
        prev_as_of = state.get("as_of")
        batch_max = baskets.agg(F.max("ordered")).first()[0]
        state["as_of"] = as_of = max({prev_as_of, batch_max} - {None}, default=None)
        decay = (
            1.0
            if prev_as_of is None
            else 0.5 ** ((as_of - prev_as_of) / self._half_life)
        )
        weighted = self._faded(baskets)
        state["weight"] = decay * state.get("weight", 0.0) + (
            weighted.agg(F.sum("weight")).first()[0] or 0.0
        )
        self.store.append("baskets", baskets)
        # The latest cart has weight 1, so the total is below 1 only when there are no carts yet.
        total = max(1.0, state["weight"])
        frequent = self._pairs.add(
            weighted, {_GLOBAL_WINDOW: self._min_support * total}, decay
        )
        self.store.replace(
            "pairs",
            frequent.select(
                *_PAIR_COLUMNS,
                "weight",
                (col("weight") / total).alias("decayed_support"),
            ),
        )

    def result(self) -> DataFrame:
        return self.store.read("pairs")

    def _faded(self, baskets: DataFrame) -> DataFrame:
        age = lit(self.store.properties["as_of"]).cast("bigint") - col("ordered")
        return baskets.withColumns(
            {"window": lit(_GLOBAL_WINDOW), "weight": F.pow(0.5, age / self._half_life)}
        )


class HeavyPairStream(CartStreamJob):
    """Estimate ``(item_a, item_b, est_freq)`` for heavy-hitter pairs by lossy counting (Manku and Motwani, 2002).

    Every pair that meets ``min_support`` is reported. No reported pair falls short of the threshold, or is
    undercounted, by more than ``error`` times the basket count. Each tracked pair has a count and a
    maximum undercount (``missed``), and is pruned once their sum is within that error bound.
    """

    def __init__(
        self, spark: SparkSession, folder: str, min_support: Ratio, error: Ratio
    ):
        super().__init__(spark, folder)
        if not 0 < as_fraction(error) < as_fraction(min_support):
            raise ValueError("error must be above 0 and below min_support")
        self._threshold = Threshold(min_support)
        self._error = as_fraction(error)

    def update(self, batch: DataFrame) -> None:
        baskets = self._stored(batch)
        n_previous = self.store.properties.get("n_baskets", 0)
        n_new = get_basket_stats(baskets).n_baskets
        # Spend half of the batch's error budget on pruning its rarest pairs up front.
        batch_cutoff = int(self._error * Fraction(n_new, 2))
        new_counts = frequent_pairs(
            baskets, Threshold(min_count=batch_cutoff + 1)
        ).select(*_PAIR_COLUMNS, col("freq").alias("fresh"))
        empty = new_counts.limit(0).select(
            *_PAIR_COLUMNS, col("fresh").alias("freq"), col("fresh").alias("missed")
        )
        tracked = self.store.read("counts") if self.store.has("counts") else empty
        previous_error = coalesce("missed", lit(int(self._error * n_previous)))
        counts = tracked.join(new_counts, _PAIR_COLUMNS, "full").select(
            *_PAIR_COLUMNS,
            (zeroifnull("freq") + zeroifnull("fresh")).alias("freq"),
            (
                previous_error + when(col("fresh").isNull(), batch_cutoff).otherwise(0)
            ).alias("missed"),
        )
        error_bound = int(self._error * (n_previous + n_new))
        self.store.replace(
            "counts", counts.filter(col("freq") + col("missed") > error_bound)
        )
        self.store.properties["n_baskets"] = n_previous + n_new

    def result(self) -> DataFrame:
        counts = self.store.read("counts")
        min_count = self._threshold.count_for(self.store.properties["n_baskets"])
        heavy_hitters = counts.filter(col("freq") + col("missed") >= min_count)
        return heavy_hitters.select(*_PAIR_COLUMNS, col("freq").alias("est_freq"))


class AmendedPairStream(StreamJob):
    """Maintain ``(item_a, item_b, freq, n_baskets, support)`` in the ``pairs`` table from a stream of cart changes.

    Each batch retracts the old pairs of the affected carts and adds their new pairs. Carts are stored
    sorted by ID, so reads can skip data outside the ranges that contain changed IDs.
    """

    def __init__(self, spark: SparkSession, folder: str, threshold: Threshold):
        super().__init__(spark, folder)
        self._threshold = threshold
        self._pairs = PairWeights(self.store, self._current_baskets)

    def load(self, carts: DataFrame) -> None:
        """Store the initial cart snapshot and its pair counts. No-op if already loaded."""
        if self.store.has("carts"):
            return
        with scratch_scope(self.store.spark), self.store.change() as store:
            baskets = store.replace(
                "carts", lists_to_baskets(carts, "cart_id", "skus").orderBy("basket_id")
            )
            self._count(_with_global_weight(baskets, 1))

    def prepare(self, cart_changes: DataFrame) -> DataFrame:
        if not self.store.has("carts"):
            raise RuntimeError("load the carts before starting the stream")
        return to_amendments(cart_changes)

    def update(self, batch: DataFrame) -> None:
        store = self.store
        new_amendments = self._stored(get_latest_amendments(batch))
        old_amendments = (
            store.read("amendments")
            if store.has("amendments")
            else new_amendments.limit(0)
        )
        carts = materialize(
            filter_by_keys(store.read("carts"), new_amendments, "basket_id")
        )
        old_amendments = materialize(
            filter_by_keys(old_amendments, new_amendments, "basket_id")
        )
        before = amend_baskets(carts, get_latest_amendments(old_amendments))
        after = amend_baskets(
            carts, get_latest_amendments(old_amendments.unionByName(new_amendments))
        )
        deltas = _with_global_weight(before, -1).union(_with_global_weight(after, 1))
        net_deltas = deltas.groupBy("window", "items").agg(
            F.sum("weight").alias("weight")
        )
        store.append(
            "amendments",
            new_amendments,
            lambda df: get_latest_amendments(df).orderBy("basket_id"),
        )
        self._count(materialize(net_deltas.filter(col("weight") != 0)))

    def result(self) -> DataFrame:
        return self.store.read("pairs")

    def _count(self, baskets: DataFrame) -> None:
        state = self.store.properties
        state["n_baskets"] = n_baskets = state.get("n_baskets", 0) + (
            baskets.agg(F.sum("weight")).first()[0] or 0
        )
        frequent = self._pairs.add(
            baskets, {_GLOBAL_WINDOW: self._threshold.count_for(n_baskets)}
        )
        counts = frequent.select(
            *_PAIR_COLUMNS, col("weight").cast("bigint").alias("freq")
        )
        self.store.replace("pairs", filter_support(counts, n_baskets, self._threshold))

    def _current_baskets(self, _: list[int]) -> DataFrame:
        return _with_global_weight(
            amend_baskets(
                self.store.read("carts"),
                get_latest_amendments(self.store.read("amendments")),
            ),
            1,
        )


def _with_global_weight(baskets: DataFrame, weight: int) -> DataFrame:
    return baskets.withColumns({"window": lit(_GLOBAL_WINDOW), "weight": lit(weight)})

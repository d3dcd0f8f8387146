"""Set-containment join between baskets and the candidate itemsets they contain."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    concat,
    count,
    explode,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)

from basketmine.functions.itemsets import as_itemset, contains_all
from basketmine.operators.baskets import (
    count_items,
    get_basket_stats,
    split_by_length,
    materialize_baskets,
)
from basketmine.operators.skew import join_lookup
from basketmine.sources.scratch import fits_broadcast, broadcast_if_small, materialize

_PREFIX_LEN = 3
# Item order affects only performance, so a sample of about this many baskets is enough to identify rare items.
_ORDERING_SAMPLE_SIZE = 1_000_000


def to_candidates(rows: DataFrame, items_col: str) -> DataFrame:
    """Return the distinct non-empty itemsets in an array column as ``(itemset)``."""
    itemsets = rows.select(as_itemset(items_col).alias("itemset"))
    return itemsets.filter(F.size("itemset") > 0).distinct()


def match_candidates(
    baskets: DataFrame, candidates: DataFrame, on: Sequence[str] = ()
) -> DataFrame:
    """Join each basket to every candidate itemset it contains, returning the columns of both sides.

    ``on`` lists additional join keys that must match between a basket and a candidate.
    A direct containment test would compare every basket with every candidate, so this uses
    only equi-joins.
    """
    baskets, candidates = materialize_baskets(baskets), materialize(candidates)
    columns = [
        *baskets.columns,
        *(name for name in candidates.columns if name not in on),
    ]
    regular_baskets, long_baskets = split_by_length(baskets)
    matches = _match_by_prefix(
        regular_baskets, _with_rarest_items(candidates, baskets), list(on)
    ).select(columns)
    return (
        matches
        if long_baskets is None
        else matches.union(
            _match_by_items(long_baskets, candidates, list(on)).select(columns)
        )
    )


def _with_rarest_items(candidates: DataFrame, baskets: DataFrame) -> DataFrame:
    """Materialize the candidates with a ``_rarest`` column of their three least frequent items, rarest first."""
    sample = baskets.sample(
        min(1.0, _ORDERING_SAMPLE_SIZE / max(1, get_basket_stats(baskets).n_baskets)),
        seed=0,
    )
    candidate_items = candidates.select("itemset", explode("itemset").alias("item"))
    items_by_freq = sort_array(collect_set(struct("freq", "item")))
    grouped_items = join_lookup(
        candidate_items, count_items(sample), "item", "left"
    ).groupBy("itemset")
    return materialize(
        candidates.join(
            grouped_items.agg(
                F.slice(items_by_freq.item, 1, _PREFIX_LEN).alias("_rarest")
            ),
            "itemset",
        )
    )


def _match_by_prefix(
    baskets: DataFrame, candidates: DataFrame, on: list[str]
) -> DataFrame:
    """Match by extending basket prefixes one item at a time, pruning those that start no candidate's ``_rarest``.

    A hot item is seldom the rarest in any itemset but its own singleton, so it is pruned early. The full containment
    check runs only for candidates that share three items with a basket. Prefixes can often be broadcast even when
    the candidates are too large.
    """
    can_broadcast = fits_broadcast(candidates)
    prefixes = baskets.withColumns(
        {"_prefix": F.slice("items", 1, 0), "_goes_on": lit(True)}
    )
    for length in range(1, _PREFIX_LEN + 1):
        prefixes = _lengthen(prefixes, on)
        keyed_candidates = candidates.withColumn(
            "_key", struct(*on, F.slice("_rarest", 1, length).alias("_prefix"))
        ).drop(*on)
        prefix_keys = keyed_candidates.groupBy("_key").agg(
            F.max(F.size("itemset") > length).alias("_goes_on")
        )
        if can_broadcast:
            prefixes = prefixes.join(
                broadcast(keyed_candidates if length == _PREFIX_LEN else prefix_keys),
                "_key",
            )
        elif fits_broadcast(prefix_keys := materialize(prefix_keys)):
            prefixes = prefixes.join(broadcast(prefix_keys), "_key")
        elif length < _PREFIX_LEN:
            prefixes = _join_skewed_prefixes(prefixes, baskets, prefix_keys, on)
    if not can_broadcast:
        prefixes = _join_skewed_prefixes(prefixes, baskets, keyed_candidates, on)
    return prefixes.filter(
        (F.size("itemset") <= _PREFIX_LEN) | contains_all("items", "itemset")
    )


def _lengthen(prefixes: DataFrame, on: list[str]) -> DataFrame:
    """Emit each prefix unchanged, for candidates that end there, and extended by each basket item if longer ones exist."""
    # The position past the last item yields an empty slice, leaving the prefix unchanged.
    size = F.size("items")
    positions = sequence(when(col("_goes_on"), 0).otherwise(size), size)
    prefixes = prefixes.withColumn("_position", explode(positions))
    prefixes = prefixes.withColumn(
        "_prefix", concat("_prefix", F.slice("items", col("_position") + 1, 1))
    )
    return prefixes.withColumn("_key", struct(*on, "_prefix")).drop("_goes_on")


def _join_skewed_prefixes(
    prefixes: DataFrame, baskets: DataFrame, lookup: DataFrame, on: list[str]
) -> DataFrame:
    """Join only basket ids and prefix keys to ``lookup``, then rejoin the basket columns. Hot keys are not shuffled."""
    matched_prefixes = join_lookup(
        materialize(prefixes.select("basket_id", "_key")), lookup, "_key"
    )
    return matched_prefixes.select("*", "_key.*").join(baskets, ["basket_id", *on])


def _match_by_items(
    baskets: DataFrame, candidates: DataFrame, on: list[str]
) -> DataFrame:
    """Match by counting how many of each candidate's items a basket contains, which is linear in basket length."""

    def explode_with_key(rows: DataFrame, items_col: str) -> DataFrame:
        return rows.withColumn("_item", explode(items_col)).withColumn(
            "_key", struct(*on, "_item")
        )

    candidate_items = explode_with_key(
        candidates.select(*on, "itemset").distinct(), "itemset"
    )
    basket_items = explode_with_key(baskets, "items").select("basket_id", "_key")
    # Any skew is on the candidate side: no item is a large share of a long basket, but one may be in most candidates.
    matched_items = (
        basket_items.join(broadcast(candidate_items), "_key")
        if fits_broadcast(candidates)
        else join_lookup(candidate_items, basket_items, "_key")
    )
    return (
        matched_items.groupBy("basket_id", *on, "itemset")
        .agg(count("*").alias("_held"))
        .filter(col("_held") == F.size("itemset"))
        .join(broadcast_if_small(candidates), [*on, "itemset"])
        .join(baskets, ["basket_id", *on])
    )

"""Basket construction from rows, arrays and text, and basket statistics."""

from collections.abc import Sequence
from typing import NamedTuple
from weakref import WeakKeyDictionary, WeakSet

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_size,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    desc,
    explode,
    get,
    lit,
    monotonically_increasing_id,
    shiftright,
    sort_array,
    struct,
)

from basketmine.functions import bitmaps
from basketmine.functions.itemsets import as_itemset
from basketmine.functions.text import split_fields, tokenize
from basketmine.operators.skew import join_lookup
from basketmine.sources.scratch import (
    register_derived_view,
    bounded_tasks,
    fits_broadcast,
    materialize,
    materialize_with_metrics,
    row_count_if_large,
)

# Baskets with more items than this use a separate code path in steps that are superlinear in basket length.
LONG_BASKET = 1000


class Extent(NamedTuple):
    """Basket count, total item count, maximum basket size, total pair count and number of non-normalized baskets."""

    n_baskets: int
    n_items: int
    longest: int
    n_pairs: int
    n_untidy: int


_stats_cache: WeakKeyDictionary[DataFrame, Extent] = WeakKeyDictionary()
# DataFrames built by this module, whose item arrays are already normalized and need no validation.
_normalized_baskets: WeakSet[DataFrame] = WeakSet()
# Source (basket, item) rows for baskets whose aggregation has not run yet.
_sources: WeakKeyDictionary[DataFrame, DataFrame] = WeakKeyDictionary()


def get_basket_stats(baskets: DataFrame) -> Extent:
    """Return statistics for materialized baskets. Costs one scan unless already cached, as by ``materialize_baskets``."""
    if baskets not in _stats_cache:
        _stats_cache[baskets] = Extent(
            *baskets.agg(*_build_stats_columns(baskets)).first()
        )
    return _stats_cache[baskets]


def materialize_baskets(baskets: DataFrame) -> DataFrame:
    """Materialize baskets for reuse across passes, collecting statistics during the write.

    Item arrays are normalized to itemsets, and rows with a null array are dropped.
    """
    if baskets in _stats_cache:
        materialized = materialize(baskets)
        stats = _stats_cache[baskets]
    else:
        with bounded_tasks(
            baskets.sparkSession,
            row_count_if_large(_sources[baskets]) if baskets in _sources else 0,
        ):
            materialized, stats = materialize_with_metrics(
                baskets, *_build_stats_columns(baskets)
            )
    _stats_cache[materialized] = Extent(*stats)
    if not _stats_cache[materialized].n_untidy:
        return materialized
    return materialize_baskets(
        _mark_normalized(
            materialized.dropna(subset="items").withColumn("items", as_itemset("items"))
        )
    )


def inherit_materialization(baskets: DataFrame, derived: DataFrame) -> DataFrame:
    """Treat ``derived`` as materialized, for columns added to materialized baskets that are cheaper to recompute than write."""
    _stats_cache[derived] = get_basket_stats(baskets)
    return register_derived_view(baskets, derived)


def keep_items(
    baskets: DataFrame, items: DataFrame, column: str = "items"
) -> DataFrame:
    """Filter each itemset in ``column`` to the distinct ``item`` values in ``items``, preserving all rows.

    The baskets are shuffled only if ``items`` is too large to broadcast.
    """
    return map_items(baskets, column, items, "item", "item")


def map_items(
    rows: DataFrame, column: str, lookup: DataFrame, old: str, new: str
) -> DataFrame:
    """Map the items in an itemset column through a ``lookup`` with one row per item, dropping unmatched items.

    All rows are preserved, and are shuffled only if the lookup table is too large to broadcast. Items
    that map to the same value may or may not be deduplicated.
    """
    lookup = materialize(lookup)
    if fits_broadcast(lookup):
        keys, values = (
            arrow_col.combine_chunks()
            for arrow_col in lookup.select(old, new)
            .toDF("old", "new")
            .toArrow()
            .columns
        )
        mapped_items = _map_items_expr(
            rows, column, keys, values, dict(lookup.dtypes)[new]
        )
        return rows.withColumn(
            column, mapped_items if old == new else sort_array(mapped_items)
        )
    rows_with_id = materialize(rows.withColumn("_row", monotonically_increasing_id()))
    matched_items = join_lookup(
        rows_with_id.select("_row", explode(column).alias(old)), lookup, old
    )
    mapped_baskets = to_baskets(matched_items, "_row", new).toDF("_row", "_kept")
    return (
        rows_with_id.join(mapped_baskets, "_row", "left")
        .withColumn(column, coalesce("_kept", array()))
        .select(rows.columns)
    )


def encode_items(baskets: DataFrame, items: pa.Array) -> DataFrame:
    """Encode each item as its index in ``items``, a sorted array small enough to broadcast. Unmatched items are dropped."""
    return baskets.withColumn(
        "items",
        _map_items_expr(
            baskets, "items", items, pa.array(np.arange(len(items))), "bigint"
        ),
    )


def is_long_basket() -> Column:
    """Return a predicate for baskets with more than ``LONG_BASKET`` items."""
    return F.size("items") > LONG_BASKET


def split_by_length(baskets: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Split materialized baskets into regular and long baskets. The latter is ``None`` if there are none."""
    if get_basket_stats(baskets).longest <= LONG_BASKET:
        return baskets, None
    return baskets.filter(~is_long_basket()), baskets.filter(is_long_basket())


def get_longest_basket_ids(baskets: DataFrame, limit: int) -> list:
    """Return the ids of up to ``limit`` baskets with more than ``LONG_BASKET`` items, longest first."""
    _, long_baskets = split_by_length(baskets)
    if long_baskets is None or not limit:
        return []
    sizes = long_baskets.select("basket_id", F.size("items").alias("size"))
    return [
        row.basket_id for row in sizes.orderBy(desc("size"), "basket_id").take(limit)
    ]


def to_baskets(rows: DataFrame, basket_col: str, item_col: str) -> DataFrame:
    """Aggregate (basket, item) rows into baskets. A basket with only null items is kept as an empty basket.

    Items are deduplicated before the shuffle, so a basket's shuffle size depends only on its distinct items.
    """
    baskets = _mark_normalized(
        rows.filter(col(basket_col).isNotNull())
        .groupBy(col(basket_col).alias("basket_id"))
        .agg(sort_array(collect_set(item_col)).alias("items"))
    )
    _sources[baskets] = rows
    return baskets


def lists_to_baskets(
    rows: DataFrame, basket_col: str, items_col: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Build baskets from rows that each contain a full item array, dropping null arrays and duplicate rows."""
    return _mark_normalized(
        rows.filter(col(basket_col).isNotNull() & col(items_col).isNotNull())
        .select(
            col(basket_col).alias("basket_id"), col(items_col).alias("items"), *keep
        )
        .distinct()
        .withColumn("items", as_itemset("items"))
    )


def text_to_baskets(
    rows: DataFrame, basket_col: str, text_col: str, sep: str | None = None
) -> DataFrame:
    """Build one basket per non-null text value, splitting on whitespace or a literal ``sep``."""
    items = tokenize(text_col) if sep is None else split_fields(text_col, sep)
    lines = rows.filter(col(text_col).isNotNull())
    return _mark_normalized(
        lines.select(
            col(basket_col).alias("basket_id"), as_itemset(items).alias("items")
        )
    )


def with_headers(baskets: DataFrame, headers: DataFrame, basket_col: str) -> DataFrame:
    """Return one basket per deduplicated header, with its columns. Headers without items become empty baskets."""
    return (
        headers.withColumnRenamed(basket_col, "basket_id")
        .dropDuplicates(["basket_id"])
        .join(baskets, "basket_id", "left")
        .withColumn("items", coalesce("items", array()))
    )


def count_items(baskets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the baskets containing each item and return ``(by..., item, freq)``."""
    items = baskets.select(*by, explode("items").alias("item"))
    return items.groupBy(*by, "item").agg(F.count("*").alias("freq"))


def compute_size_distribution(baskets: DataFrame) -> DataFrame:
    """Return ``(n_items, n_baskets, n_pairs, cumulative_share)`` for each distinct basket size."""
    size_counts = materialize(
        baskets.groupBy(F.size("items").alias("n_items")).agg(
            F.count("*").alias("n_baskets")
        )
    )
    size, count = col("n_items"), col("n_baskets")
    # The collected list stays small because k distinct sizes require at least k * (k - 1) / 2 items.
    histogram = size_counts.agg(collect_list(struct(size, count))).scalar()

    def count_baskets_up_to(max_size):
        bins = F.filter("histogram", lambda entry: entry.n_items <= max_size)
        return F.aggregate(
            bins, lit(0).cast("bigint"), lambda acc, entry: acc + entry.n_baskets
        )

    return size_counts.withColumn("histogram", histogram).select(
        size,
        count,
        (count * shiftright(size.cast("bigint") * (size - 1), 1)).alias("n_pairs"),
        (
            count_baskets_up_to(size)
            / count_baskets_up_to(array_max("histogram").n_items)
        ).alias("cumulative_share"),
    )


def _mark_normalized(baskets: DataFrame) -> DataFrame:
    _normalized_baskets.add(baskets)
    return baskets


def _build_stats_columns(baskets: DataFrame) -> list[Column]:
    size = F.size("items")
    invalid_items = F.filter(
        "items", lambda item, index: item.isNull() | (item >= get("items", index + 1))
    )
    is_normalized = (
        lit(True)
        if baskets in _normalized_baskets
        else array_size(invalid_items).eqNullSafe(0)
    )
    aggregates = (
        F.sum(size),
        F.max(size),
        F.sum(shiftright(size.cast("bigint") * (size - 1), 1)),
    )
    return [
        F.count("*"),
        *(coalesce(aggregate, lit(0)) for aggregate in aggregates),
        count_if(~is_normalized),
    ]


def _map_items_expr(
    rows: DataFrame, column: str, keys: pa.Array, values: pa.Array, value_type: str
) -> Column:
    lookup_broadcast = rows.sparkSession.sparkContext.broadcast((keys, values))

    @arrow_udf(f"array<{value_type}>")
    def apply_lookup(item_arrays: pa.Array) -> pa.Array:
        lookup_keys, lookup_values = lookup_broadcast.value
        row_indices, key_indices = bitmaps.encode(
            *bitmaps.flatten(item_arrays), lookup_keys
        )
        return bitmaps.unflatten(
            row_indices, lookup_values.take(key_indices), len(item_arrays)
        )

    return apply_lookup(column)

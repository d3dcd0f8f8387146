"""Greedy selection of the items or itemsets that best cover or compress the baskets."""

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_list,
    desc,
    explode,
    get,
    inline,
    lit,
    log2,
    sort_array,
    struct,
    when,
)

from basketmine.functions import bitmaps
from basketmine.operators.baskets import (
    count_items,
    keep_items,
    get_basket_stats,
    materialize_baskets,
)
from basketmine.operators.counting import count_by
from basketmine.sources.scratch import (
    register_derived_view,
    broadcast_if_small,
    materialize,
    release,
)
from basketmine.sources.tables import from_rows

# Baskets are grouped by a bitmask over this many top items, giving at most 65,536 groups.
_SHORTLIST_SIZE = 16

# Maximum itemsets collected to the driver per iteration. The rest are reconsidered in the next one.
_SETS_PER_STEP = 1_000

_COLUMN_BY_SIGN = {-1: "before", 1: "items"}


def compute_greedy_cover(baskets: DataFrame, n_picks: int) -> DataFrame:
    """Greedily pick up to ``n_picks`` items, each covering the most baskets not yet covered.

    Ties are broken by item order. An item's marginal gain never increases, so picks are made from
    the co-occurrence counts of a shortlist of top items for as long as they beat the best item
    outside it. This needs far fewer passes over the baskets than one per pick.

    Returns ``(pick_no, item, new_baskets, reached_share)``.
    """
    baskets = materialize_baskets(baskets)
    n_baskets = get_basket_stats(baskets).n_baskets
    picks, n_covered, uncovered = [], 0, baskets
    while len(picks) < n_picks:
        top_items = (
            count_items(uncovered)
            .orderBy(desc("freq"), "item")
            .take(_SHORTLIST_SIZE + 1)
        )
        if not top_items:
            break
        bit_by_item = {
            row.item: 1 << i for i, row in enumerate(top_items[:_SHORTLIST_SIZE])
        }
        cutoff_scores = [(-row.freq, row.item) for row in top_items[_SHORTLIST_SIZE:]]
        mask = sum(
            when(array_contains("items", item), bit).otherwise(0)
            for item, bit in bit_by_item.items()
        )
        masks, counts = (
            column.to_numpy()
            for column in uncovered.groupBy(mask).count().toArrow().columns
        )
        while len(picks) < n_picks:
            shortlist_scores = [
                (-int(counts[masks & bit > 0].sum()), item)
                for item, bit in bit_by_item.items()
            ]
            neg_gain, item = min(shortlist_scores + cutoff_scores)
            if neg_gain == 0 or item not in bit_by_item:
                break
            n_covered -= neg_gain
            picks.append((len(picks) + 1, item, -neg_gain, n_covered / n_baskets))
            counts = counts * (masks & bit_by_item[item] == 0)
            uncovered = uncovered.filter(~array_contains("items", item))
    item_type = baskets.schema["items"].dataType.elementType.simpleString()
    metric_types = {"new_baskets": "bigint", "reached_share": "double"}
    return from_rows(
        baskets.sparkSession, picks, pick_no="int", item=item_type, **metric_types
    )


def build_code_table(
    baskets: DataFrame, itemsets: DataFrame, max_sets: int | None = None
) -> DataFrame:
    """Select the frequent ``itemsets`` that best compress the baskets, up to ``max_sets`` if given.

    Following Vreeken, van Leeuwen and Siebes (2011), a basket is encoded as one code per selected
    itemset found among its uncovered items, in selection order, plus one per remaining item. More
    frequently used codes are shorter. Each iteration counts the itemsets in the residual baskets
    and evaluates the best one for each item, keeping those that still save bits after higher-ranked
    ones are applied. It stops when no itemset reduces the description length. The full dataset is
    counted only once: each iteration updates the counts incrementally from the changed baskets and
    carries forward only the baskets that could still contain an itemset.

    Returns ``(set_rank, itemset, freq, usage, bits_saved, compression_ratio)``. ``usage`` is the number
    of baskets encoded with the itemset, ``bits_saved`` is net of its code table entry, and
    ``compression_ratio`` is the encoded length so far divided by the single-item baseline.
    """
    baskets = materialize_baskets(baskets)
    itemsets = materialize(itemsets)
    n_items = n_codes = get_basket_stats(baskets).n_items
    baseline_bits = log2(n_items / col("freq"))
    baseline_length = length = (
        count_items(baskets).agg(F.sum(col("freq") * baseline_bits)).first()[0]
    )
    candidate_items = (
        itemsets.filter(F.size("itemset") > 1)
        .select(explode("itemset").alias("item"))
        .distinct()
    )
    residual = materialize(keep_items(baskets.select("items"), candidate_items))
    selected = []
    stale_dfs = []
    usage_counts = count_by(residual, itemsets).withColumnRenamed("freq", "usage")
    while len(selected) != max_sets:
        counts = materialize(
            usage_counts.join(broadcast_if_small(itemsets), "itemset").withColumn(
                "plain_bits", baseline_bits
            )
        )
        release(*stale_dfs)
        active_baskets = residual.select("items").filter(F.size("items") > 1)
        batch_size = (
            _SETS_PER_STEP
            if max_sets is None
            else min(_SETS_PER_STEP, max_sets - len(selected))
        )
        candidates = _rank_itemsets_by_gain(counts, n_codes).take(batch_size)
        # Candidates in one batch can overlap in a basket, so re-evaluate them together until all save bits.
        while candidates:
            usages = _count_usages(active_baskets, [row.itemset for row in candidates])
            savings = list(_compute_bit_savings(candidates, usages, n_codes))
            if min(savings) > 0:
                break
            candidates = [
                row for row, bits_saved in zip(candidates, savings) if bits_saved > 0
            ]
        if not candidates:
            break
        for row, usage, bits_saved in zip(candidates, usages, savings):
            n_codes = n_codes - (len(row.itemset) - 1) * usage
            length = length - bits_saved
            selected.append(
                (
                    len(selected) + 1,
                    row.itemset,
                    row.freq,
                    usage,
                    bits_saved,
                    length / baseline_length,
                )
            )
        stale_dfs = [residual, counts]
        residual = materialize(
            _remove_itemsets(active_baskets, [row.itemset for row in candidates])
        )
        usage_counts = _update_usage_counts(
            counts, residual.filter(col("before").isNotNull())
        )
    metric_types = {
        "freq": "bigint",
        "usage": "bigint",
        "bits_saved": "double",
        "compression_ratio": "double",
    }
    return from_rows(
        baskets.sparkSession,
        selected,
        set_rank="int",
        itemset=dict(baskets.dtypes)["items"],
        **metric_types,
    )


def _rank_itemsets_by_gain(counts: DataFrame, n_codes: int) -> DataFrame:
    """Return ``(gain, itemset, freq, members)`` for each item's best itemset with positive gain, highest first.

    Codes used ``u`` times each and ``U`` times in total take ``U log U - sum(u log u)`` bits. An itemset's
    cost is its change to the sum plus the size of its code table entry.
    """
    size = F.size("itemset")
    usage = col("usage")
    item_usage = col("alone")
    singletons = (
        broadcast_if_small(counts)
        .filter(size == 1)
        .select(get("itemset", 0), "usage", "plain_bits")
    )
    cost = F.sum(
        _n_log_n(item_usage) - _n_log_n(item_usage - usage) + col("entry_bits")
    ) - _n_log_n(usage)
    gain = _n_log_n(lit(n_codes)) - _n_log_n(n_codes - (size - 1) * usage) - cost
    return (
        counts.filter(size > 1)
        .withColumn("item", explode("itemset"))
        .join(singletons.toDF("item", "alone", "entry_bits"), "item")
        .groupBy("itemset", "freq", "usage")
        .agg(
            gain.alias("gain"),
            sort_array(collect_list(struct("item", "alone", "entry_bits"))).alias(
                "members"
            ),
        )
        .filter(col("gain") > 0)
        .withColumn("item", explode("itemset"))
        .groupBy("item")
        .agg(F.max(struct("gain", "itemset", "freq", "members")).alias("best"))
        .select("best.*")
        .distinct()
        .orderBy(desc("gain"), "itemset")
    )


def _count_usages(baskets: DataFrame, itemsets: list[list]) -> list[int]:
    """Count the baskets that still contain each itemset after the preceding itemsets are removed."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(itemsets), np.int64)
        for batch in batches:
            totals += bitmaps.remove_itemsets(
                batch["items"], pa.array(itemsets, batch["items"].type)
            )[1]
        yield pa.record_batch({"number": np.arange(len(itemsets)), "usage": totals})

    partial_counts = baskets.mapInArrow(count_partition, "number bigint, usage bigint")
    return [
        usage
        for _, usage in sorted(partial_counts.groupBy("number").sum("usage").collect())
    ]


def _remove_itemsets(baskets: DataFrame, itemsets: list[list]) -> DataFrame:
    """Remove each itemset from the baskets in order, returning ``(items, before)``; ``before`` is null if unchanged."""

    def remove_from_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            before = batch["items"]
            remaining, _ = bitmaps.remove_itemsets(
                before, pa.array(itemsets, before.type)
            )
            is_unchanged = (
                remaining.value_lengths().to_numpy()
                == before.value_lengths().to_numpy()
            )
            changed_indices = pa.array(np.arange(len(before)), mask=is_unchanged)
            yield pa.record_batch(
                {"items": remaining, "before": before.take(changed_indices)}
            )

    return baskets.mapInArrow(
        remove_from_partition,
        baskets.select("items", col("items").alias("before")).schema.toNullable(),
    )


def _update_usage_counts(counts: DataFrame, changed_baskets: DataFrame) -> DataFrame:
    """Apply the deltas from ``before`` to ``items`` to the materialized ``counts``, returning ``(itemset, usage)``."""
    signed_rows = (
        struct(lit(sign).alias("sign"), col(column).alias("items"))
        for sign, column in _COLUMN_BY_SIGN.items()
    )
    deltas = count_by(
        changed_baskets.select(inline(array(*signed_rows))),
        register_derived_view(counts, counts.select("itemset")),
        ["sign"],
    )
    usages = counts.select("itemset", "usage").union(
        deltas.select("itemset", col("sign") * col("freq"))
    )
    return (
        usages.groupBy("itemset")
        .agg(F.sum("usage").alias("usage"))
        .filter(col("usage") > 0)
    )


def _compute_bit_savings(
    candidates: list[Row], usages: list[int], n_codes: int
) -> Iterator[float]:
    """Yield the bits saved by each row from ``_rank_itemsets_by_gain`` after the preceding rows are applied."""

    def n_log_n_delta(count: int, decrement: int) -> float:
        return count * math.log2(max(1, count)) - (count - decrement) * math.log2(
            max(1, count - decrement)
        )

    covered_counts = Counter()
    for row, usage in zip(candidates, usages):
        n_codes_saved = (len(row.itemset) - 1) * usage
        cost = sum(
            n_log_n_delta(item_usage - covered_counts[item], usage) + entry_bits
            for item, item_usage, entry_bits in row.members
        )
        yield n_log_n_delta(n_codes, n_codes_saved) + n_log_n_delta(usage, usage) - cost
        covered_counts.update(dict.fromkeys(row.itemset, usage))
        n_codes -= n_codes_saved


def _n_log_n(count: Column) -> Column:
    return when(count > 0, count * log2(count)).otherwise(0.0)

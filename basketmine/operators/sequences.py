"""Temporal patterns: sessions, consecutive visits and purchase sequences.

The data can be heavily skewed toward one owner, such as a store's shared loyalty card, so no step
here sorts or collects an owner's full history.
"""

from collections.abc import Iterator
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    ceil,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    count_if,
    explode,
    flatten,
    get,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    percentile,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    timestamp_diff,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import TimestampNTZType

from basketmine.functions import utc
from basketmine.functions.followers import TripleCounter
from basketmine.operators.baskets import count_items, keep_items
from basketmine.operators.rules import with_rule_metrics
from basketmine.operators.skew import join_lookup
from basketmine.sources.scratch import (
    fits_broadcast,
    broadcast_if_small,
    materialize,
    materialize_with_metrics,
    spread,
    task_count,
)
from basketmine.threshold import Threshold

# Prune an owner's history above this many purchases, and split it into slices above this many item pairs.
SLICE_PURCHASES = 50_000


def build_session_baskets(
    events: DataFrame, owner_col: str, time_col: str, item_col: str, gap: timedelta
) -> DataFrame:
    """Sessionize each owner's events into baskets, starting a new session after inactivity longer than ``gap``.

    Events in the same time bucket of width ``gap`` always share a session, so they are
    pre-aggregated and only each owner's buckets are sorted.
    """
    gap_micros = gap // timedelta(microseconds=1)
    time_buckets = (
        events.select(
            col(owner_col).alias("owner"),
            _to_epoch_micros(events, time_col).alias("time"),
            item_col,
        )
        .dropna(subset=["owner", "time"])
        .groupBy("owner", utc.period_index(col("time"), gap_micros).alias("slot"))
        .agg(
            F.min("time").alias("first"),
            F.max("time").alias("last"),
            collect_set(item_col).alias("items"),
        )
    )
    owner_window = Window.partitionBy("owner").orderBy("slot")
    return (
        time_buckets.withColumn("pause", col("first") - lag("last").over(owner_window))
        .withColumn("session", count_if(col("pause") > gap_micros).over(owner_window))
        .groupBy("owner", "session")
        .agg(sort_array(array_distinct(flatten(collect_set("items")))).alias("items"))
        .select(concat_ws("/", "owner", "session").alias("basket_id"), "items")
    )


def pair_consecutive_visits(
    visits: DataFrame, owner_col: str, time_col: str
) -> DataFrame:
    """Return ``(owner, time, items, next_items)`` for each visit followed by another from the same owner.

    ``visits`` must have an ``items`` column and one row per owner and time. Visits are sorted within
    each day; only the first and last visit of a day are then linked across days.
    """
    day_window = Window.partitionBy(
        "owner", utc.period_index(col("time"), utc.DAY_MICROS)
    ).orderBy("time")
    same_day_pairs = materialize(
        visits.select(
            col(owner_col).alias("owner"),
            _to_epoch_micros(visits, time_col).alias("time"),
            "items",
        )
        .withColumn("next_items", lead("items").over(day_window))
        .withColumn("opens_day", row_number().over(day_window) == 1)
    )
    is_last_of_day = col("next_items").isNull()
    cross_day_pairs = same_day_pairs.filter(
        col("opens_day") | is_last_of_day
    ).withColumn(
        "next_items",
        when(
            is_last_of_day,
            lead("items").over(Window.partitionBy("owner").orderBy("time")),
        ),
    )
    return (
        same_day_pairs.unionByName(cross_day_pairs)
        .dropna(subset="next_items")
        .drop("opens_day")
    )


def mine_transition_rules(transitions: DataFrame, threshold: Threshold) -> DataFrame:
    """Mine rules from an item in one visit to an item in the next, which may be the same item.

    ``transitions`` comes from ``pair_consecutive_visits``. Each side is filtered to its frequent items before pairing.
    """
    transitions = materialize(transitions.select("items", "next_items"))
    n_transitions = transitions.count()
    is_frequent = col("freq") >= threshold.count_for(n_transitions)
    counts = (
        count_items(transitions.select(side).toDF("items"))
        for side in transitions.columns
    )
    antecedent_counts, consequent_counts = (
        materialize(side_counts.filter(is_frequent)) for side_counts in counts
    )
    pairs = (
        keep_items(
            keep_items(spread(transitions), antecedent_counts),
            consequent_counts,
            "next_items",
        )
        .select(explode("items").alias("item"), "next_items")
        .select("item", explode("next_items").alias("next_item"))
        .groupBy("item", "next_item")
        .agg(count("*").alias("freq"))
        .filter(is_frequent)
        .join(
            broadcast_if_small(antecedent_counts).toDF("item", "antecedent_freq"),
            "item",
        )
        .join(
            broadcast_if_small(consequent_counts).toDF("next_item", "consequent_freq"),
            "next_item",
        )
    )
    side_cols = array("item").alias("antecedent"), array("next_item").alias(
        "consequent"
    )
    n_baskets = lit(n_transitions).cast("bigint").alias("n_baskets")
    return with_rule_metrics(
        pairs.select(
            *side_cols, "freq", "antecedent_freq", "consequent_freq", n_baskets
        )
    )


def compute_repurchase_intervals(
    purchases: DataFrame, owner_col: str, time_col: str, item_col: str
) -> DataFrame:
    """Return repurchase statistics per item as ``(item, n_owners, n_repeaters, n_gaps, median_days)``.

    A gap is the interval between successive UTC days on which an owner buys the item. Purchases are
    deduplicated by day first, and the median is computed from a histogram of gap lengths.
    """
    day = utc.period_index(_to_epoch_micros(purchases, time_col), utc.DAY_MICROS)
    purchase_days = (
        purchases.select(owner_col, item_col, day)
        .toDF("owner", "item", "day")
        .dropna()
        .distinct()
    )
    window = Window.partitionBy("owner", "item").orderBy("day")
    row_num = col("turn")
    return (
        purchase_days.withColumns(
            {
                "gap": col("day") - lag("day").over(window),
                "turn": row_number().over(window),
            }
        )
        .groupBy("item", "gap")
        .agg(
            count_if(row_num == 1).alias("firsts"),
            count_if(row_num == 2).alias("seconds"),
            count("gap").alias("n"),
        )
        .groupBy("item")
        .agg(
            F.sum("firsts").alias("n_owners"),
            F.sum("seconds").alias("n_repeaters"),
            F.sum("n").alias("n_gaps"),
            percentile("gap", 0.5, col("n")).alias("median_days"),
        )
    )


def mine_frequent_sequences(
    purchases: DataFrame, owner_col: str, time_col: str, item_col: str, min_count: int
) -> DataFrame:
    """Return ``(sequence, freq)`` for sequences of two or three items bought by at least ``min_count`` owners.

    Timestamps must strictly increase, any gap is allowed, and items may repeat. An owner supports
    ``a, b, c`` if a purchase of ``b`` falls between their first ``a`` and their last ``c``.
    A triple can be frequent only if all three of its pairs are, so other candidates are pruned.
    """
    purchases = materialize(
        purchases.select(
            col(owner_col).alias("owner"),
            _to_epoch_micros(purchases, time_col).alias("time"),
            col(item_col).alias("item"),
        ).dropna()
    )
    spans = materialize(
        purchases.groupBy("owner", "item").agg(
            F.min("time").alias("first"),
            F.max("time").alias("last"),
            count("*").alias("n_purchases"),
        )
    )

    def count_frequent(df: DataFrame, *group_cols: str, freq: Column) -> DataFrame:
        return (
            df.groupBy(*group_cols)
            .agg(freq.alias("freq"))
            .filter(col("freq") >= min_count)
        )

    n_rows = count("*")
    frequent_items = materialize(count_frequent(spans, "item", freq=n_rows))
    owners, (max_hot_owner_items,) = materialize_with_metrics(
        join_lookup(spans, frequent_items, "item", "left_semi")
        .groupBy("owner")
        .agg(
            collect_list(struct("item", "first", "last")).alias("spans"),
            least(n_rows, ceil(n_rows**2 / SLICE_PURCHASES)).alias("n_slices"),
            (greatest(F.sum("n_purchases"), n_rows**2) > SLICE_PURCHASES).alias(
                "is_busy"
            ),
        ),
        F.max(when(col("is_busy"), size("spans"))),
    )
    slices = owners.withColumn("slice", explode(sequence(lit(0), col("n_slices") - 1)))
    n_partitions = task_count(purchases.sparkSession)
    partition_cols = ["owner", "slice"]
    slices = slices.repartition(n_partitions, *partition_cols)
    ordered_pairs = (
        slices.select("slice", "n_slices", "spans", inline("spans"))
        .filter(_item_slice_id() == col("slice"))
        .select(col("item").alias("a"), col("first").alias("start"), inline("spans"))
        .filter(col("start") < col("last"))
    )
    pairs = materialize(
        count_frequent(ordered_pairs, "a", "item", freq=n_rows).toDF("a", "b", "freq")
    )
    pair_keys = broadcast_if_small(pairs).drop("freq")
    chained_pairs = pairs.drop("freq").join(pair_keys.toDF("b", "c"), "b")
    candidates = materialize(
        chained_pairs.join(pair_keys.toDF("a", "c"), ["a", "c"], "left_semi").select(
            "a", "b", "c"
        )
    )

    middle_purchases = join_lookup(
        purchases, frequent_items, "item", "left_semi"
    ).withColumn("slice", lit(0).cast("bigint"))
    if max_hot_owner_items:
        middle_purchases = _prune_and_slice_hot_owners(
            middle_purchases, owners, max_hot_owner_items
        )
    purchase_list = collect_list(struct("item", "time")).alias("purchases")
    histories = (
        middle_purchases.repartition(n_partitions, *partition_cols)
        .groupBy(partition_cols)
        .agg(purchase_list)
        .join(slices.hint("merge"), partition_cols)
    )
    if fits_broadcast(candidates):
        counts = _count_in_tasks(histories, candidates)
    else:
        counts = _count_by_joins(histories, spans, pair_keys, candidates)
    triples = count_frequent(counts, "a", "b", "c", freq=F.sum("freq"))
    triples = triples.select(array("a", "b", "c").alias("sequence"), "freq")
    return pairs.select(array("a", "b").alias("sequence"), "freq").unionByName(triples)


def _item_slice_id() -> Column:
    return pmod(xxhash64("item"), "n_slices")


def _prune_and_slice_hot_owners(
    purchases: DataFrame, owners: DataFrame, max_items: int
) -> DataFrame:
    """Assign hot owners' purchases to slices by item hash and drop redundant purchases.

    Between two successive first-purchase times of an owner, an item's earliest purchase is the middle element of
    every triple that its later ones are. An owner therefore retains at most as many purchases as item pairs.
    """

    def binary_search_step(n_before: Column, step: Column) -> Column:
        return when(
            get("firsts", n_before + step - 1) < col("time"), n_before + step
        ).otherwise(n_before)

    hot_owners = materialize(
        owners.filter("is_busy").select(
            "owner", "n_slices", sort_array("spans.first").alias("firsts")
        )
    )
    step_sizes = lit([1 << bit for bit in reversed(range(max_items.bit_length()))])
    pruned = (
        join_lookup(purchases, hot_owners, "owner")
        .withColumns(
            {
                "slice": _item_slice_id(),
                "stretch": aggregate(step_sizes, lit(0), binary_search_step),
            }
        )
        .groupBy("owner", "slice", "item", "stretch")
        .agg(F.min("time").alias("time"))
    )
    return join_lookup(purchases, hot_owners, "owner", "left_anti").unionByName(
        pruned.drop("stretch")
    )


def _count_in_tasks(histories: DataFrame, possible: DataFrame) -> DataFrame:
    """Return per-partition counts ``(a, b, c, freq)``. The candidate triples must be small enough to broadcast."""
    triples = possible.toArrow()
    result_template = possible.withColumn("freq", lit(0).cast("bigint"))
    if not len(triples):
        return result_template
    broadcast_triples = histories.sparkSession.sparkContext.broadcast(triples)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TripleCounter(broadcast_triples.value)
        counts = np.zeros(len(broadcast_triples.value), np.int64)
        for batch in batches:
            counter.add(counts, batch["spans"], batch["purchases"])
        yield from counter.triples.append_column("freq", [counts]).filter(
            counts > 0
        ).to_batches()

    return histories.select("spans", "purchases").mapInArrow(
        count_partition, result_template.schema.toNullable()
    )


def _count_by_joins(
    histories: DataFrame, spans: DataFrame, pair_keys: DataFrame, possible: DataFrame
) -> DataFrame:
    """Return partial counts for any number of triples, joining each owner's prefixes only to candidate suffixes."""
    prefixes = materialize(
        histories.select("owner", "spans", inline("purchases"))
        .select("owner", col("item").alias("b"), "time", inline("spans"))
        .filter(col("first") < col("time"))
        .withColumnRenamed("item", "a")
        .join(pair_keys, ["a", "b"], "left_semi")
        .groupBy("owner", struct("a", "b").alias("step"))
        .agg(F.min("time").alias("time"))
    )
    suffixes = possible.select(struct("a", "b").alias("step"), col("c").alias("item"))
    matches = (
        join_lookup(prefixes, suffixes, "step")
        .join(spans, ["owner", "item"])
        .filter(col("time") < col("last"))
    )
    return matches.select("step.*", col("item").alias("c"), lit(1).alias("freq"))


def _to_epoch_micros(df: DataFrame, time_col: str) -> Column:
    """Convert a timestamp column to epoch microseconds, treating timestamps without a time zone as UTC."""
    if isinstance(df.schema[time_col].dataType, TimestampNTZType):
        return timestamp_diff(
            "MICROSECOND", lit("1970-01-01").cast("timestamp_ntz"), col(time_col)
        )
    return unix_micros(time_col)

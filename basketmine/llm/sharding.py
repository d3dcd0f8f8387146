"""Split a corpus into contiguous shards of roughly equal byte size, using only built-in Spark functions."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    from_json,
    get,
    inline,
    least,
    length,
    lit,
    monotonically_increasing_id,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from basketmine.llm.columns import utf8
from basketmine.sources.scratch import materialize, task_count_for_frame

# Every task receives a boundary key and a total per range partition. Past this cap, partitions grow larger instead.
MAX_RANGES = 1 << 16


def stored_size(text: Column | str) -> Column:
    """Return the UTF-8 byte length of the text plus one for a separator. Null is treated as empty."""
    return length(utf8(text)).cast("bigint") + 1


def assign_shards(
    rows: DataFrame, n_shards: int, size: Column, order: Sequence[Column | str]
) -> DataFrame:
    """Add or replace the 0-based columns ``shard`` and ``slot`` (the consecutive row index within a shard).

    Rows are sorted by ``order``, nulls first, and their cumulative size is split into equal intervals.
    Each row is assigned by its midpoint, so a shard deviates from the target size by less than the largest
    row, and may be empty if a row exceeds the target. Null sizes count as 0. Ties keep their input order
    and can be split across boundaries, so duplicate rows do not skew shards or tasks. Empty input
    produces empty output.
    """
    if n_shards < 1:
        raise ValueError(f"n_shards must be at least 1, got {n_shards}")
    sort_key = struct(*order, monotonically_increasing_id())
    size = coalesce(size.cast("bigint"), lit(0))
    # A retried task may read its rows in a different order, so materialize the keys before shuffling.
    keyed_df = materialize(
        rows.select(struct("*").alias("row"), size.alias("size"), sort_key.alias("key"))
    )
    running_window = (
        Window.partitionBy("part")
        .orderBy("key")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = [
        F.sum("size").over(running_window).alias("end"),
        row_number().over(running_window).alias("number"),
    ]
    n_partitions = min(MAX_RANGES, task_count_for_frame(keyed_df))
    ranged_df = _with_range_partition(keyed_df, n_partitions)
    # The totals read only keys and sizes, so full rows are materialized once and shuffled once, one range per task.
    partitioned_df = ranged_df.repartitionById(n_partitions, "part").select(
        "row", "size", "part", *running_totals
    )

    byte_offset, total_bytes = _exclusive_prefix_sums(
        ranged_df, col("part"), F.sum("size")
    )
    doubled_midpoint = 2 * (byte_offset + col("end")) - col("size")
    shard = call_function(
        "div",
        doubled_midpoint.cast("decimal(20,0)") * n_shards,
        lit(2 * max(1, total_bytes)),
    )
    shard = least(shard, lit(n_shards - 1)).cast("int")
    partition_row_offset, _ = _exclusive_prefix_sums(ranged_df, col("part"), count("*"))
    shard_row_offset, _ = _exclusive_prefix_sums(partitioned_df, shard, count("*"))
    slot = partition_row_offset + col("number") - 1 - shard_row_offset
    return partitioned_df.select(
        inline(array(col("row").withField("shard", shard).withField("slot", slot)))
    )


def write_shards(docs: DataFrame, path: str, n_shards: int) -> None:
    """Write documents as Parquet to a new directory, ordered by ``doc_id`` and partitioned by ``shard``."""
    sharded_df = assign_shards(docs, n_shards, stored_size("text"), ["doc_id"])
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _with_range_partition(keyed_df: DataFrame, n_partitions: int) -> DataFrame:
    """Add ``part``, the range partition id of ``key``. Boundaries are materialized to stay stable across actions."""
    keys_df = (
        keyed_df.select("key")
        .repartitionByRange(n_partitions, "key")
        .withColumn("part", spark_partition_id())
    )
    bounds_df = keys_df.groupBy("part").agg(F.min("key").alias("key"))
    bounds_df = materialize(
        bounds_df.agg(sort_array(collect_list("key")).alias("firsts"))
    )
    ranged_df = keyed_df.withColumns({"firsts": bounds_df.scalar(), "part": lit(0)})
    partition_id = col("part")
    # Binary search the boundaries, using one projection per step to stay within codegen.
    for bit in reversed(range(n_partitions.bit_length())):
        probe = partition_id + (1 << bit)
        ranged_df = ranged_df.withColumn(
            "part",
            when(get("firsts", probe) <= col("key"), probe).otherwise(partition_id),
        )
    return ranged_df.drop("firsts")


def _exclusive_prefix_sums(
    rows: DataFrame, group_id: Column, agg_expr: Column
) -> tuple[Column, int]:
    """Return the exclusive prefix sum of ``agg_expr`` by ``group_id``, and the total. Collects one value per group."""
    totals = dict(rows.groupBy(group_id).agg(agg_expr).collect())
    prefix_sums = list(
        accumulate(
            (totals.get(group, 0) for group in range(max(totals, default=0) + 1)),
            initial=0,
        )
    )
    return from_json(lit(str(prefix_sums)), "array<bigint>")[group_id], prefix_sums[-1]

"""Sorting and ranking without moving an entire table or group into a single partition."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    get,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
)

from basketmine.sources.scratch import materialize

# monotonically_increasing_id() stores a row's offset within its partition in this many low bits.
_ROW_OFFSET_BITS = 33


def sort_by_key(df: DataFrame, key_col: str) -> DataFrame:
    """Sort by one column. Strings are sorted in UTF-8 byte order, regardless of locale."""
    return df.orderBy(key_col)


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], rank_col: str
) -> DataFrame:
    """Add a global row number, starting at 1.

    Sorted partitions are numbered in parallel, then offset by the row counts of the preceding partitions.
    Only those counts, one per partition, are collected to the driver.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn(rank_col, monotonically_increasing_id())
    )
    partition_id = shiftright(rank_col, _ROW_OFFSET_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    partition_starts = np.cumsum(
        [1]
        + [partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))]
    )
    row_offset = col(rank_col).bitwiseAND((1 << _ROW_OFFSET_BITS) - 1)
    return sorted_df.withColumn(
        rank_col, get(lit(partition_starts), partition_id) + row_offset
    )


def top_k_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1.

    Spark limits each group to ``k`` rows per task before the shuffle, so a skewed group is never shuffled
    in full. This applies for ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000).
    """
    rank = row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn(rank_col, rank).filter(col(rank_col) <= k)

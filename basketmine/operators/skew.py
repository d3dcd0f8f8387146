"""A skew-aware join that keeps partitions balanced when one key has a large share of the rows."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from basketmine.sources.scratch import (
    fits_broadcast,
    broadcast_if_small,
    materialize,
    task_count,
)


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Join ``df`` to a ``lookup`` table with few rows per key; ``names`` renames the lookup columns.

    A small lookup table is broadcast in full. Otherwise only its hot-key rows are broadcast and the other keys
    use a shuffle join. A key is hot if it has more than half an average task's share of ``df``, so there are
    fewer than two hot keys per task. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    materialized = materialize(lookup)
    lookup = materialized.toDF(
        *((names or {}).get(name, name) for name in materialized.columns)
    )
    if fits_broadcast(materialized):
        return df.join(broadcast(lookup), key, how)
    skew_threshold = df.count() // (2 * task_count(df.sparkSession))
    hot_keys = materialize(
        df.groupBy(key).count().filter(col("count") > skew_threshold).select(key)
    )
    if hot_keys.isEmpty():
        return df.join(lookup, key, how)
    hot_keys = broadcast(hot_keys)
    hot_joined = df.join(hot_keys, key, "left_semi").join(
        broadcast_if_small(lookup.join(hot_keys, key, "left_semi")), key, how
    )
    return (
        df.join(hot_keys, key, "left_anti")
        .join(lookup, key, how)
        .unionByName(hot_joined)
    )

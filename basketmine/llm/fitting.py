"""Shared utilities for model fitting: bounded sampling and distributed array sums."""

import io
import math
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    col,
    explode,
    lit,
    pmod,
    xxhash64,
)

from basketmine.functions.tries import split_batches_by_key
from basketmine.llm.words import hash_words
from basketmine.operators.skew import join_lookup
from basketmine.sources.scratch import broadcast_if_small, materialize

_HASH_RANGE = 1 << 52
_N_MIN_HASHES = 12


def sample_per_class(
    df: DataFrame, label_col: str, key_col: str, limit: int
) -> DataFrame:
    """Sample up to ``limit`` distinct rows per non-null label, based on the hash of ``key_col``.

    Each class is prefiltered to about twice that many keys, so large classes are never shuffled in full.
    The sample is independent of row order, partitioning and duplicate rows.
    """
    class_sizes = df.groupBy(label_col).agg(
        approx_count_distinct(key_col).alias("class_size")
    )
    sample_hash = _uniform_hash(key_col)
    prefiltered = join_lookup(df, class_sizes, label_col).filter(
        sample_hash * col("class_size") <= 2 * limit
    )
    row_number = F.row_number().over(
        Window.partitionBy(label_col).orderBy(sample_hash, *df.columns)
    )
    return (
        prefiltered.distinct()
        .withColumn("place", row_number)
        .filter(col("place") <= limit)
        .select(df.columns)
    )


def sample_values(df: DataFrame, column: str, limit: int) -> DataFrame:
    """Sample up to ``limit`` distinct values of a column by hash, as ``sample_per_class`` does for one class."""
    prefiltered = df.select(column).filter(
        _uniform_hash(column) * df.count() <= 2 * limit
    )
    return prefiltered.distinct().orderBy(_uniform_hash(column)).limit(limit)


def drop_near_duplicate_texts(texts: DataFrame, label_col: str) -> DataFrame:
    """Keep about one row per group of near-duplicates. Expects materialized rows with distinct binary ``text``.

    This prevents the wording of one heavily duplicated text from being learned as a feature of its class.
    Texts are near-duplicates if they have the same label and share an LSH band (a pair of MinHash values).
    """

    @arrow_udf("array<bigint>")
    def compute_bands(batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                _min_hashes(words).view(np.int64)
                for block in hash_words(batch)
                for words in block
            ]
        )

    hashed = texts.withColumn("draw", xxhash64("text", label_col))
    bands = materialize(
        hashed.select("draw", label_col, explode(compute_bands("text")).alias("band"))
    )
    buckets = bands.groupBy(label_col, "band").agg(
        F.min("draw").alias("first"), F.max("draw").alias("last")
    )
    buckets = broadcast_if_small(buckets.filter("first != last").drop("last"))
    duplicates = (
        bands.join(buckets, [label_col, "band"])
        .filter("draw != first")
        .select("draw")
        .distinct()
    )
    return hashed.join(broadcast_if_small(duplicates), "draw", "left_anti").drop("draw")


def sum_arrays(
    df: DataFrame,
    map_batch: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
    shape: int | tuple[int, ...],
    finalize: Callable[[np.ndarray], np.ndarray] = np.asarray,
    by: str | None = None,
) -> np.ndarray:
    """Sum the arrays of ``shape`` that ``map_batch`` yields for the batches of ``df``.

    Each task computes a partial sum, and these are merged by tree aggregation. The last task applies
    ``finalize``, so only its result is collected. The result is compressed because the driver copies a
    collected row several times. With ``by``, each batch holds all consecutive rows with the same value in that column.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if by is not None:
            groups = groupby(
                split_batches_by_key(batches, by), lambda batch: batch[by][0].as_py()
            )
            batches = (pa.concat_batches(list(group)) for _, group in groups)
        return _sum_and_serialize(
            array for batch in batches for array in map_batch(batch)
        )

    def merge_and_finalize(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _sum_and_serialize(
            _deserialize_arrays(batches),
            lambda buffer, total: np.savez_compressed(buffer, result=finalize(total)),
        )

    sums = df.mapInArrow(sum_partition, "total binary")
    n_partitions = math.isqrt(df.sparkSession.sparkContext.defaultParallelism)
    sums = sums.repartition(n_partitions).mapInArrow(
        lambda batches: _sum_and_serialize(_deserialize_arrays(batches)), sums.schema
    )
    rows = sums.repartition(1).mapInArrow(merge_and_finalize, sums.schema).collect()
    return (
        np.load(io.BytesIO(rows[0].total))["result"]
        if rows
        else finalize(np.zeros(shape))
    )


def _uniform_hash(key_col: str) -> Column:
    """Hash the key to a deterministic value in [0, 1)."""
    return pmod(xxhash64(key_col), lit(_HASH_RANGE)) / _HASH_RANGE


def _min_hashes(words: np.ndarray) -> np.ndarray:
    padded = np.pad(words, 2)
    coefficients = (
        np.random.default_rng(0).integers(
            1 << 32, size=(3, _N_MIN_HASHES), dtype=np.uint32
        )
        | 1
    )
    return (sliding_window_view(padded, 3) @ coefficients).min(axis=0)


def _deserialize_arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    return (
        np.load(io.BytesIO(serialized.as_py()))
        for batch in batches
        for serialized in batch["total"]
    )


def _sum_and_serialize(
    arrays: Iterator[np.ndarray], serialize: Callable = np.save
) -> Iterator[pa.RecordBatch]:
    if (first := next(arrays, None)) is not None:
        buffer = io.BytesIO()
        serialize(buffer, sum(arrays, first))
        yield pa.record_batch({"total": [buffer.getvalue()]})

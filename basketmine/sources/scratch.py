"""Intermediate results, kept as Parquet under ``spark.checkpoint.dir``.

A written table outlives any executor, ends the lineage of an iteration, and has a known size, on
which every broadcast in the library is decided.
"""

import tempfile
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, lit, octet_length
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from basketmine.sources import files

BROADCAST_BYTES = 10 << 20
BROADCAST_MEMORY_BYTES = 96 << 20
# A task can group or sort this many narrow rows in a few hundred megabytes, without spilling.
TASK_ROWS = 2_000_000

# Skip memory estimation for files this small. Arrays compress much better than flat rows, so their limit is lower.
_TINY_BYTES = 256 << 10
_TINY_ARRAY_BYTES = 96 << 10
_ROW_BYTES = 32
_SLOT_BYTES = 8
_SHUFFLED_ROW_BYTES = 16
_TASK_BYTES = 128 << 20
_OBSERVATION_SECONDS = 5
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_run_folders: WeakKeyDictionary[SparkContext, dict[str, str]] = WeakKeyDictionary()
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)
_stored: WeakKeyDictionary[DataFrame, list[str]] = WeakKeyDictionary()
_materialized_folders: WeakKeyDictionary[DataFrame, files.ManagedFolder] = (
    WeakKeyDictionary()
)


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path on shared storage that is cleaned up when the application or ``scratch_scope`` exits."""
    return f"{_scope_folder.get() or _get_run_folder(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate results on exit. Intended for long-running applications.

    DataFrames materialized in the block are unreadable afterward, so write out any results before it exits.
    """
    folder = files.ManagedFolder(spark, scratch_path(spark, "scope"))
    token = _scope_folder.set(folder.path)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


def read_materialized(
    spark: SparkSession, schema: StructType | str, *paths: str
) -> DataFrame:
    """Read Parquet and register the DataFrame as materialized, so ``materialize`` does not rewrite it."""
    df = spark.read.schema(schema).parquet(*paths)
    _stored[df] = list(paths)
    return df


def materialize(df: DataFrame, reader_session: SparkSession | None = None) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back for reuse in ``reader_session`` or its own session.

    An already materialized DataFrame is returned unchanged.
    """
    if df in _stored:
        return df
    folder = files.ManagedFolder(df.sparkSession, scratch_path(df.sparkSession, "step"))
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
    writer.option("maxRecordsPerFile", TASK_ROWS).parquet(folder.path, mode="append")
    materialized_df = read_materialized(
        reader_session or df.sparkSession, df.schema, folder.path
    )
    _materialized_folders[materialized_df] = folder
    return materialized_df


def materialize_with_metrics(
    df: DataFrame, *aggregates: Column
) -> tuple[DataFrame, tuple]:
    """Materialize a DataFrame and return it with the values of ``aggregates`` observed during the write."""
    if df in _stored:
        return df, tuple(df.agg(*aggregates).first())
    observation = Observation()
    metric_columns = (
        aggregate.alias(f"measure_{i}") for i, aggregate in enumerate(aggregates)
    )
    materialized_df = materialize(df.observe(observation, *metric_columns))
    # Metrics arrive in a listener event that Spark may drop under load. On timeout, aggregate the written rows.
    deadline = time.monotonic() + _OBSERVATION_SECONDS
    while not observation._jo.future().isCompleted():
        if time.monotonic() > deadline:
            return materialize_with_metrics(materialized_df, *aggregates)
        time.sleep(0.002)
    metrics = observation.get
    return materialized_df, tuple(
        metrics[f"measure_{i}"] for i in range(len(aggregates))
    )


def register_derived_view(materialized_df: DataFrame, view: DataFrame) -> DataFrame:
    """Register a filter or projection as materialized, using the size of ``materialized_df`` as an upper bound."""
    _stored[view] = _stored[materialized_df]
    return view


def release(*dfs: DataFrame) -> None:
    """Delete the files written by ``materialize`` for DataFrames that are no longer needed.

    Other DataFrames, such as input tables, are ignored.
    """
    for df in dfs:
        if df in _materialized_folders:
            _materialized_folders.pop(df).remove()


def release_shuffles(spark: SparkSession) -> None:
    """Trigger JVM garbage collection to clean up completed steps' shuffle files before another large shuffle.

    Spark deletes these files when their plans are garbage-collected, which can otherwise take 30 minutes.
    """
    spark._jvm.System.gc()


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as each query in the block completes, without waiting for garbage collection.

    They are not read again once a step is materialized, so peak shuffle disk usage is that of the largest step.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


@contextmanager
def bounded_tasks(spark: SparkSession, n_rows: int) -> Iterator[None]:
    """Size scan and shuffle partitions to about ``TASK_ROWS`` rows each for a block that processes ``n_rows``.

    By default, Spark uses compressed size and a fixed partition count. Narrow rows compress so well that one task
    can end up grouping tens of millions of them. Only queries executed within the block are affected.
    """
    n_tasks = task_count_for_rows(n_rows)
    conf_overrides = {
        "spark.sql.files.minPartitionNum": max(
            n_tasks, spark.sparkContext.defaultParallelism
        ),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": max(
            n_tasks, task_count(spark)
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": TASK_ROWS
        * _SHUFFLED_ROW_BYTES,
    }
    previous_conf = {
        key: spark.conf.get(key, None) for key in conf_overrides if n_tasks > 1
    }
    try:
        for key in previous_conf:
            spark.conf.set(key, conf_overrides[key])
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def task_count_for_rows(n_rows: int) -> int:
    """Return the number of tasks needed for ``n_rows`` narrow rows at ``TASK_ROWS`` per task."""
    return -(-n_rows // TASK_ROWS)


def row_count_if_large(df: DataFrame) -> int:
    """Return the row count from Parquet metadata, or 0 if the DataFrame is small or not materialized."""
    return (
        df.count()
        if df in _stored and _get_file_count_and_size(df)[1] > 2 * TASK_ROWS
        else 0
    )


def fits_broadcast(materialized_df: DataFrame) -> bool:
    """Return whether a materialized DataFrame is small enough, on disk and in memory, to broadcast."""
    _, size = _get_file_count_and_size(materialized_df)
    if size > BROADCAST_BYTES:
        return False
    has_arrays = any(
        isinstance(field.dataType, ArrayType) for field in materialized_df.schema
    )
    return (
        size <= (_TINY_ARRAY_BYTES if has_arrays else _TINY_BYTES)
        or estimate_memory_bytes(materialized_df) <= BROADCAST_MEMORY_BYTES
    )


def estimate_memory_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of a DataFrame in bytes."""
    row_bytes = (
        sum(
            _estimate_value_bytes(df[field.name], field.dataType) for field in df.schema
        )
        + _ROW_BYTES
    )
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize the smaller side of a join and add a broadcast hint only if it is within the size limits."""
    materialized_df = materialize(df)
    return (
        broadcast(materialized_df)
        if fits_broadcast(materialized_df)
        else materialized_df
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition a DataFrame materialized as a few small files across all cores before expensive per-row work.

    Other DataFrames are returned unchanged, so input that already uses all cores is never shuffled.
    """
    if df not in _stored:
        return df
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_files, size = _get_file_count_and_size(df)
    return (
        df.repartition(n_cores)
        if 2 * n_files <= n_cores and size < n_cores * _TASK_BYTES
        else df
    )


def task_count(spark: SparkSession) -> int:
    """Return the partition count for a small but compute-heavy shuffle that AQE would otherwise coalesce."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def task_count_for_frame(materialized_df: DataFrame) -> int:
    """Return a size-based partition count, at least ``task_count``, for shuffling a materialized DataFrame."""
    _, size = _get_file_count_and_size(materialized_df)
    return max(task_count(materialized_df.sparkSession), -(-size // _TASK_BYTES))


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    folder = files.ManagedFolder(
        spark, f"file://{tempfile.gettempdir()}/basketmine-{uuid.uuid4().hex}"
    )
    folder.remove_at_exit()
    sc.setCheckpointDir(folder.path)
    return sc.getCheckpointDir()


def _get_run_folder(spark: SparkSession) -> str:
    root = _get_shared_root(spark)
    folders = _run_folders.setdefault(spark.sparkContext, {})
    if root not in folders:
        folder = files.ManagedFolder(spark, f"{root}/basketmine-{uuid.uuid4().hex}")
        folder.remove_at_exit()
        folders[root] = folder.path
    return folders[root]


def _get_file_count_and_size(materialized_df: DataFrame) -> tuple[int, int]:
    stats = [
        files.get_file_count_and_size(materialized_df.sparkSession, path)
        for path in _stored[materialized_df]
    ]
    return sum(count for count, _ in stats), sum(size for _, size in stats)


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    """Estimate a value's size in bytes in Spark's in-memory row format."""
    if isinstance(kind, StringType | BinaryType):
        payload_bytes = octet_length(value)
    elif isinstance(kind, ArrayType):
        zero = lit(0).cast("bigint")
        payload_bytes = F.aggregate(
            value, zero, lambda acc, x: acc + _estimate_value_bytes(x, kind.elementType)
        )
    elif isinstance(kind, StructType):
        payload_bytes = sum(
            _estimate_value_bytes(value[field.name], field.dataType) for field in kind
        )
    else:
        return lit(_SLOT_BYTES)
    return coalesce(payload_bytes, lit(0)) + _SLOT_BYTES

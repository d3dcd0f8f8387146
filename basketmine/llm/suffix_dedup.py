"""Exact substring deduplication: remove every long repeated byte string using a distributed suffix array.

Only suffixes at content-defined anchors are sorted (see ``excerpts``), bucketed by anchor, so no task
needs the whole corpus. The result is exact: hashes partition the text, and matches are compared byte by byte.

The search identifies *unique* windows and treats the rest as repeated. A unique window has a single
location, so results never need to be joined back to the many copies of a frequent passage.

1. Mark windows whose anchor occurs once as unique. This step shuffles hashes rather than text.
2. Split the remaining windows into excerpts, and deduplicate the excerpts map-side before the shuffle.
3. Split skewed buckets, which have too many distinct excerpts, using longer anchors.
4. Sort each bucket with deep-shallow sorting to find the remaining unique windows.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_join,
    array_prepend,
    arrays_zip,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    exists,
    first,
    get,
    inline,
    is_valid_utf8,
    lit,
    make_valid_utf8,
    octet_length,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from basketmine.llm.columns import bind, utf8
from basketmine.llm.excerpts import KEY_BYTES, find_runs, find_repeated_windows
from basketmine.operators.skew import join_lookup
from basketmine.sources.scratch import (
    materialize,
    release,
    short_lived_shuffles,
    task_count,
)

MAX_BUCKET_EXCERPTS = 1_000

# Ids may be null or duplicated, so texts use a composite key of id and hash.
_TEXT_KEY = ["id", "digest"]
_RANGES_SCHEMA = "id bigint, digest bigint, start bigint, end bigint"


def find_repeats(docs: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Add ``repeats``: the maximal ``(start, end)`` byte ranges of ``text`` covered by repeated substrings.

    A substring is repeated if it is at least ``min_bytes`` long and occurs at two or more positions, within or
    across documents. Every occurrence is reported, including the first. Matches never span document boundaries.
    Null and short texts have no repeats, and duplicate rows count as repeats of each other. An existing
    ``repeats`` column is replaced. Empty input produces empty output.
    """
    return _with_repeats(docs, min_bytes).select(
        inline(array(col("row").withField("repeats", col("repeats"))))
    )


def remove_repeats(docs: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Remove the ranges found by ``find_repeats`` from ``text``, dropping documents that are entirely repeated.

    Partial UTF-8 characters left at range boundaries are also removed. Texts with no repeats and all
    other columns are unchanged.
    """
    valid_segments = transform(
        _non_repeated_segments("row.text", "repeats"),
        lambda part: when(is_valid_utf8(part), part).otherwise(
            btrim(make_valid_utf8(part), lit("\ufffd"))
        ),
    )
    text = when(size("repeats") == 0, col("row.text")).otherwise(
        array_join(valid_segments, "")
    )
    is_fully_repeated = exists(
        "repeats", lambda span: span.end - span.start == octet_length("row.text")
    )
    retained_df = _with_repeats(docs, min_bytes).filter(~is_fully_repeated)
    return retained_df.select(inline(array(col("row").withField("text", text))))


def non_repeated_bytes(text: Column | str, repeats_col: str) -> Column:
    """Return the exact bytes of a text outside its repeated ranges. The result may not be valid UTF-8."""
    return array_join(_non_repeated_segments(text, repeats_col), "").cast("binary")


def _with_repeats(docs: DataFrame, min_bytes: int) -> DataFrame:
    """Return ``(row, repeats)``, with all columns of ``docs`` nested in ``row`` to avoid name collisions."""
    if min_bytes < KEY_BYTES:
        raise ValueError(f"min_bytes must be at least {KEY_BYTES}, got {min_bytes}")
    key_cols = [
        coalesce("doc_id", lit(0)).cast("bigint").alias("id"),
        xxhash64("doc_id", "text").alias("digest"),
    ]
    with short_lived_shuffles(docs.sparkSession):
        repeated_df = _find_repeated_window_ranges(
            docs.select(*key_cols, utf8("text").alias("text")), min_bytes
        )
    joined_df = docs.select(*key_cols, struct("*").alias("row")).join(
        repeated_df, _TEXT_KEY, "left"
    )
    return joined_df.select("row", _covered_byte_ranges(min_bytes).alias("repeats"))


def _find_repeated_window_ranges(texts: DataFrame, window: int) -> DataFrame:
    """For each text with repeats, return the ``starts`` and ``ends`` of the window ranges that cover them."""
    anchor_lengths = [
        max(KEY_BYTES, length) for length in (window // 3, window * 7 // 8, window)
    ]
    texts = texts.filter(F.length("text") >= window)
    n_windows = F.length("text").cast("bigint") - window + 1
    full_ranges_df = texts.groupBy(_TEXT_KEY).agg(
        array(lit(0).cast("bigint")).alias("starts"),
        array(F.max(n_windows)).alias("ends"),
    )
    candidates_df = materialize(
        _subtract_ranges(
            full_ranges_df, _find_unique_anchor_ranges(texts, window, anchor_lengths[0])
        )
    )

    regions_df = texts.join(candidates_df, _TEXT_KEY).select(
        *_TEXT_KEY, "text", inline(arrays_zip("starts", "ends"))
    )
    region_text = substring(
        "text", col("starts") + 1, col("ends") - col("starts") + window - 1
    )
    regions_df = regions_df.select(
        *_TEXT_KEY,
        col("starts").alias("start"),
        lit(1).alias("copies"),
        region_text.alias("text"),
    )
    intermediate_dfs, bucket_dfs = [candidates_df], []
    for anchor_length in anchor_lengths:
        intermediate_dfs.append(
            excerpts_df := materialize(
                _deduplicate_excerpts(regions_df, window, anchor_length)
            )
        )
        bucket_sizes_df = excerpts_df.groupBy("anchor").count()
        skewed_anchors_df = materialize(
            bucket_sizes_df.filter(col("count") > MAX_BUCKET_EXCERPTS).select("anchor")
        )
        # An anchor as long as the window covers the whole excerpt, so its bucket cannot be skewed.
        if anchor_length == window or skewed_anchors_df.isEmpty():
            bucket_dfs.append(excerpts_df)
            break
        bucket_dfs.append(
            join_lookup(excerpts_df, skewed_anchors_df, "anchor", "left_anti")
        )
        regions_df = join_lookup(excerpts_df, skewed_anchors_df, "anchor", "left_semi")
    repeated_df = materialize(
        _subtract_ranges(
            candidates_df,
            _find_unique_ranges_by_sorting(
                reduce(DataFrame.unionByName, bucket_dfs), window
            ),
        )
    )
    release(*intermediate_dfs)
    return repeated_df


def _find_unique_anchor_ranges(
    texts: DataFrame, window: int, anchor_length: int
) -> DataFrame:
    """Return the window ranges whose anchor occurs in exactly one run."""

    def extract_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for runs in find_runs(batch["text"], window, anchor_length):
                yield _build_keyed_batch(
                    batch,
                    runs.rows,
                    start=runs.starts,
                    end=runs.ends,
                    anchor=runs.anchors,
                )

    runs_df = texts.mapInArrow(extract_runs, f"{_RANGES_SCHEMA}, anchor bigint")
    location_aggs = [first(name).alias(name) for name in (*_TEXT_KEY, "start", "end")]
    return (
        runs_df.groupBy("anchor")
        .agg(count("*").alias("copies"), *location_aggs)
        .filter("copies = 1")
    )


def _deduplicate_excerpts(
    regions_df: DataFrame, window: int, anchor_length: int
) -> DataFrame:
    """Return distinct excerpts with their count in ``copies``. The location is only meaningful when the count is 1."""

    def extract_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            base_offsets = batch["start"].to_numpy()
            copies = batch["copies"].to_numpy().astype(np.int64)
            for row_indices, starts, ends, offsets, anchors in find_runs(
                batch["text"], window, anchor_length
            ):
                spans = zip(
                    row_indices.tolist(), starts.tolist(), (ends + window - 1).tolist()
                )
                excerpts = [texts[row][start:end] for row, start, end in spans]
                starts = starts + base_offsets[row_indices]
                yield _build_keyed_batch(
                    batch,
                    row_indices,
                    start=starts,
                    copies=copies[row_indices],
                    anchor=anchors,
                    offset=offsets,
                    text=excerpts,
                )

    schema = "id bigint, digest bigint, start bigint, copies bigint, anchor bigint, offset bigint, text binary"
    location_aggs = [first(name).alias(name) for name in (*_TEXT_KEY, "start")]
    excerpts_df = regions_df.select(*_TEXT_KEY, "start", "copies", "text").mapInArrow(
        extract_excerpts, schema
    )
    return excerpts_df.groupBy("anchor", "offset", "text").agg(
        F.sum("copies").alias("copies"), *location_aggs
    )


def _find_unique_ranges_by_sorting(excerpts_df: DataFrame, window: int) -> DataFrame:
    """For excerpts that occur once, return the window ranges before the first and after the last repeated window."""

    def find_unique_ranges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_anchor(batches):
            texts, base_offsets = batch["text"].to_pylist(), batch["start"].to_numpy()
            repeat_starts, repeat_ends = find_repeated_windows(
                texts, batch["offset"].to_numpy(), window
            )
            n_windows = np.array([len(text) - window + 1 for text in texts])
            for starts, ends in (
                (base_offsets, base_offsets + repeat_starts),
                (base_offsets + repeat_ends, base_offsets + n_windows),
            ):
                row_indices = np.flatnonzero(
                    (batch["copies"].to_numpy() == 1) & (starts < ends)
                )
                yield _build_keyed_batch(
                    batch, row_indices, start=starts[row_indices], end=ends[row_indices]
                )

    bucketed_df = excerpts_df.repartition(
        task_count(excerpts_df.sparkSession), "anchor"
    ).sortWithinPartitions("anchor")
    return bucketed_df.mapInArrow(find_unique_ranges, _RANGES_SCHEMA)


def _rebatch_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by anchor so that no anchor spans two batches."""
    buffer = []
    for batch in batches:
        anchors = batch["anchor"].to_numpy()
        if split_index := np.searchsorted(anchors, anchors[-1]):
            yield pa.concat_batches([*buffer, batch[:split_index]])
            buffer = []
        buffer.append(batch[split_index:])
    if buffer:
        yield pa.concat_batches(buffer)


def _build_keyed_batch(
    batch: pa.RecordBatch, row_indices: np.ndarray, **columns
) -> pa.RecordBatch:
    return pa.record_batch(
        {name: batch[name].take(row_indices) for name in _TEXT_KEY} | columns
    )


def _subtract_ranges(ranges_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Subtract ``excluded_df`` from each text's ranges. Excluded ranges must be disjoint and contained in them."""
    excluded_df = (
        excluded_df.select(*_TEXT_KEY, "start", "end")
        .repartition(*_TEXT_KEY)
        .groupBy(_TEXT_KEY)
    )
    excluded_df = excluded_df.agg(
        collect_list("start").alias("hole_starts"),
        collect_list("end").alias("hole_ends"),
    )
    candidate_starts = concat("starts", coalesce("hole_ends", array()))
    candidate_ends = concat("ends", coalesce("hole_starts", array()))
    remaining = struct(
        sort_array(array_except(candidate_starts, candidate_ends)).alias("starts"),
        sort_array(array_except(candidate_ends, candidate_starts)).alias("ends"),
    )
    non_empty = F.filter(array(remaining), lambda ranges: size(ranges.starts) > 0)
    return ranges_df.join(excluded_df, _TEXT_KEY, "left").select(
        *_TEXT_KEY, inline(non_empty)
    )


def _covered_byte_ranges(window: int) -> Column:
    """Merge the window ranges in ``starts`` and ``ends`` into maximal byte ranges."""

    def has_gap_after(index: Column) -> Column:
        return coalesce(
            get("starts", index + 1) >= get("ends", index) + window, lit(True)
        )

    spans = zip_with(
        F.filter("starts", lambda _, index: has_gap_after(index - 1)),
        F.filter("ends", lambda _, index: has_gap_after(index)),
        lambda start, end: struct(
            start.alias("start"), (end + window - 1).alias("end")
        ),
    )
    return coalesce(spans, array())


def _non_repeated_segments(text: Column | str, repeats_col: str) -> Column:
    """Return the segments outside the repeated ranges, as strings that may start or end mid-character."""

    def extract_segments(data: Column) -> Column:
        starts = array_prepend(col(repeats_col).end, 0)
        ends = array_append(col(repeats_col).start, F.length(data))
        return zip_with(
            starts,
            ends,
            lambda start, end: substring(data, start + 1, end - start).cast("string"),
        )

    return bind(utf8(text), extract_segments)

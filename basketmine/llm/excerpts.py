"""Task-local steps of duplicate substring detection: extracting and comparing excerpts.

A *window* is any ``window`` consecutive bytes of a text. Its *anchor* (minimizer) is the substring of
``anchor_length`` bytes with the smallest hash, so identical windows have the same anchor at the same offset. An
*excerpt* is the bytes spanned by a run of consecutive windows that share one anchor.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from basketmine.llm.deep_shallow import sort_suffixes

KEY_BYTES = 8

_BLOCK_BYTES = 1 << 16


class WindowRuns(NamedTuple):
    """Parallel arrays holding each run's source row, range of window starts, anchor offset and anchor hash."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    anchors: np.ndarray


def find_runs(texts: pa.Array, window: int, anchor_length: int) -> Iterator[WindowRuns]:
    """Group the windows of binary texts into runs that share an anchor, one bounded-size block at a time."""
    chunks, n_bytes = [], 0
    for row, text in enumerate(texts):
        text = memoryview(text.as_buffer())
        for start in range(0, len(text) - window + 1, _BLOCK_BYTES):
            chunks.append((row, start, text[start : start + _BLOCK_BYTES + window - 1]))
            n_bytes += len(chunks[-1][2])
            if n_bytes >= _BLOCK_BYTES:
                yield _find_block_runs(chunks, window, anchor_length)
                chunks, n_bytes = [], 0
    if chunks:
        yield _find_block_runs(chunks, window, anchor_length)


def find_repeated_windows(
    excerpts: list[bytes], offsets: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each excerpt's range from the first to the last window shared with another excerpt, or (0, 0) if none.

    Sorts both the suffixes that start at the anchors and the reversed prefixes that precede them. Two
    excerpts share a window if their forward and backward longest common prefixes (LCPs) total at least ``window``.
    """
    split_points = offsets.tolist()
    fwd_order, fwd_lcp = sort_suffixes(
        [excerpt[pos:] for excerpt, pos in zip(excerpts, split_points)]
    )
    bwd_order, bwd_lcp = sort_suffixes(
        [excerpt[:pos][::-1] for excerpt, pos in zip(excerpts, split_points)]
    )
    ranks = np.argsort(fwd_order)[bwd_order]
    query_lcp = _build_range_min_query(fwd_lcp)
    left, right = np.zeros((2, len(excerpts)), np.int64)
    for depth in np.unique(bwd_lcp):
        # Among excerpts sharing ``depth`` bytes before the anchor, the best matches are adjacent in forward order.
        groups = np.append(0, np.cumsum(bwd_lcp < depth))
        members = np.flatnonzero(
            np.isin(groups, groups[1:][bwd_lcp == depth], kind="table")
        )
        members = members[np.argsort(groups[members] * len(ranks) + ranks[members])]
        pairs = np.stack([members[:-1], members[1:]])
        pairs = pairs[:, groups[pairs[0]] == groups[pairs[1]]]
        pair_lcp = query_lcp(*ranks[pairs])
        spans_window = depth + pair_lcp >= window
        for matched in bwd_order[pairs[:, spans_window]]:
            left[matched] = depth
            right[matched] = np.maximum(right[matched], pair_lcp[spans_window])
    has_match = left + right > 0
    return (offsets - left) * has_match, (offsets + right - window + 1) * has_match


def _find_block_runs(
    chunks: list[tuple[int, int, memoryview]], window: int, anchor_length: int
) -> WindowRuns:
    rows, chunk_offsets, texts = zip(*chunks)
    data = b"".join(texts)
    bounds = np.cumsum([0, *map(len, texts)])
    hashes = _rolling_reduce(
        np.frombuffer(data, np.uint8).astype(np.uint32), anchor_length, _combine_hashes
    )
    packed_keys = hashes.astype(np.uint64) << 32 | np.arange(
        len(hashes), dtype=np.uint64
    )
    minimizers = _rolling_reduce(packed_keys, window - anchor_length + 1, np.minimum)

    changes = np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1
    splits = np.sort(np.concatenate([changes, bounds[:-1], bounds[1:] - window + 1]))
    chunk_ids = np.searchsorted(bounds, splits[:-1], "right") - 1
    is_run = (splits[:-1] < splits[1:]) & (
        splits[:-1] + window <= bounds[chunk_ids + 1]
    )
    starts = splits[:-1][is_run]
    ends = splits[1:][is_run]
    chunk_ids = chunk_ids[is_run]

    anchor_pos = minimizers[starts].astype(np.uint32).astype(np.int64)
    words = np.ndarray(len(data) - KEY_BYTES + 1, "<u8", data, strides=(1,))
    anchors = np.zeros(len(anchor_pos), np.uint64)
    for offset in range(anchor_length - KEY_BYTES, -KEY_BYTES, -KEY_BYTES):
        anchors = (
            anchors ^ anchors >> 29 ^ words[anchor_pos + max(0, offset)]
        ) * np.uint64(0x9E3779B97F4A7C15)
    shifts = (np.array(chunk_offsets) - bounds[:-1])[chunk_ids]
    return WindowRuns(
        np.array(rows)[chunk_ids],
        starts + shifts,
        ends + shifts,
        anchor_pos - starts,
        anchors.view(np.int64),
    )


def _rolling_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values with ``combine``, in O(log width) passes."""
    span = 1
    while step := min(span, width - span):
        values = combine(values[:-step], values[step:])
        span = span + step
    return values


def _combine_hashes(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    return ((one ^ one >> 15) * np.uint32(0x85EBCA6B) + other) * np.uint32(0x9E3779B1)


def _build_range_min_query(
    values: np.ndarray,
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Build a sparse table and return a vectorized ``min(values[start:end])`` query for non-empty ranges."""
    table = np.tile(values, (max(1, len(values).bit_length()), 1))
    for level in range(1, len(table)):
        step = 1 << level - 1
        table[level, :-step] = np.minimum(
            table[level - 1, :-step], table[level - 1, step:]
        )

    def query_range_min(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        levels = np.frexp(ends - starts)[1] - 1
        return np.minimum(table[levels, starts], table[levels, ends - (1 << levels)])

    return query_range_min

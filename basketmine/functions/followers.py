"""Task-local counting of length-3 sequential patterns in purchase histories.

A history matches ``a, b, c`` if it has a purchase of ``b`` after its first ``a`` and before its last ``c``. Each
``b`` is checked only against its candidates' ``a`` items, and each ``(a, b)`` only against its candidates' ``c`` items.
"""

import sys
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from basketmine.functions.bitmaps import encode, flatten, ranges

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate number of values processed at a time.
_SLICE = 1 << 18


class TripleCounter:
    """Counts a non-empty table of ``(a, b, c)`` candidates. Counts align with the reordered ``triples`` attribute."""

    def __init__(self, triples: pa.Table):
        self._items = pa.concat_arrays(
            [column.combine_chunks() for column in triples.columns]
        ).unique()
        a, b, c = (
            pc.index_in(column, self._items).to_numpy().astype(np.int64)
            for column in triples.columns
        )
        order = np.lexsort((a, b))
        n_items = len(self._items)
        self.triples = triples.take(order)
        self._ends = c[order]
        # A step is a distinct (a, b) prefix. Steps are contiguous per middle item, and triples are contiguous per step.
        steps, self._first_triple, self._n_triples = np.unique(
            (b * n_items + a)[order], True, return_counts=True
        )
        self._starts = steps % n_items
        self._n_steps = np.bincount(steps // n_items, minlength=n_items)
        self._first_step = np.cumsum(self._n_steps) - self._n_steps

    def add(
        self, counts: np.ndarray, spans: pa.ListArray, purchases: pa.ListArray
    ) -> None:
        """Increment ``counts`` in place by the number of histories matching each triple.

        Each history has one ``(item, first, last)`` span per item, and ``(item, time)`` purchases in any order.
        Only entries in ``purchases`` can match the middle item of a triple.
        """
        batch_size = max(1, _SLICE // len(self._items))
        for start in range(0, len(spans), batch_size):
            for matches in self._followed(
                spans[start : start + batch_size], purchases[start : start + batch_size]
            ):
                np.add.at(counts, matches, 1)

    def _followed(
        self, spans: pa.ListArray, purchases: pa.ListArray
    ) -> Iterator[np.ndarray]:
        """Yield arrays of triple indices, with one entry per matching history. Timestamps are compared by rank."""
        cells, times = self._in_cells(purchases)
        unique_times, ranks = np.unique(times, return_inverse=True)
        n_times = len(unique_times)
        event_keys = np.append(np.sort(cells * n_times + ranks), np.iinfo(np.int64).max)
        span_cells, first_ts, last_ts = self._in_cells(spans)
        after_first = np.full(len(spans) * len(self._items), n_times)
        before_last = np.zeros_like(after_first)
        after_first[span_cells], before_last[span_cells] = unique_times.searchsorted(
            first_ts, "right"
        ), unique_times.searchsorted(last_ts)

        middle_cells = np.unique(cells)
        codes = middle_cells % len(self._items)
        for cell_idx, steps in _iter_range_slices(
            self._first_step[codes], self._n_steps[codes]
        ):
            row_offsets, base = (
                middle_cells[cell_idx] - codes[cell_idx],
                middle_cells[cell_idx] * n_times,
            )
            b_ranks = (
                event_keys[
                    event_keys.searchsorted(
                        base + after_first[row_offsets + self._starts[steps]]
                    )
                ]
                - base
            )
            row_offsets, steps, b_ranks = (
                values[b_ranks < n_times] for values in (row_offsets, steps, b_ranks)
            )
            for step, triples in _iter_range_slices(
                self._first_triple[steps], self._n_triples[steps]
            ):
                yield triples[
                    b_ranks[step] < before_last[row_offsets[step] + self._ends[triples]]
                ]

    def _in_cells(self, lists: pa.ListArray) -> list[np.ndarray]:
        """Return flat history-by-item matrix indices and timestamps for entries whose item is in a candidate."""
        rows, entries = flatten(lists)
        items, *times = entries.flatten()
        positions, codes = encode(np.arange(len(rows)), items, self._items)
        return [
            rows[positions] * len(self._items) + codes,
            *(column.to_numpy()[positions] for column in times),
        ]


def _iter_range_slices(
    starts: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the output of ``ranges`` in slices that exceed ``_SLICE`` values by at most one range."""
    slice_ids = (np.cumsum(lengths) - lengths) // _SLICE
    for low, high in pairwise(
        [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(lengths)]
    ):
        range_ids, values = ranges(starts[low:high], lengths[low:high])
        yield range_ids + low, values

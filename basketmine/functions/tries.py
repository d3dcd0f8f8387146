"""Trie-based support counting for many itemsets within a single task.

Each basket visits only the prefixes it contains, so runtime scales with matches rather than the number of itemsets.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from basketmine.functions.bitmaps import flatten, ranges

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SLICE = 1 << 20
_ITEM_BITS = 32


class SetTrie:
    """A trie of non-empty, ascending integer lists. Each level stores sorted node keys packing (parent index, item)."""

    def __init__(self, itemsets: pa.Array | pa.ChunkedArray):
        items, offsets = _flatten_with_offsets(itemsets)
        self._sizes = np.diff(offsets)
        self._nodes = np.zeros(len(itemsets), np.int64)
        self._levels = []
        for depth in range(self._sizes.max(initial=0)):
            active_sets = np.flatnonzero(self._sizes > depth)
            keys = (
                self._nodes[active_sets] << _ITEM_BITS
                | items[offsets[active_sets] + depth]
            )
            keys, self._nodes[active_sets] = np.unique(keys, return_inverse=True)
            self._levels.append(keys)

    def count(self, baskets: pa.Array) -> np.ndarray:
        """Count the baskets containing each itemset. Basket items must be sorted in ascending order."""
        items, offsets = _flatten_with_offsets(baskets)
        basket_rows = np.arange(len(baskets))
        basket_keys = np.repeat(basket_rows, np.diff(offsets)) << _ITEM_BITS | items
        level_starts = np.cumsum([0, *map(len, self._levels)])
        counts = np.zeros(level_starts[-1], np.int64)
        # A traversal state is (node, row of a basket containing its prefix, position of that basket's next item).
        stack = [(0, np.stack([0 * basket_rows, basket_rows, offsets[:-1]]))]
        while stack:
            depth, states = stack.pop()
            if depth == len(self._levels) or not states.size:
                continue
            keys, (nodes, rows, next_positions) = self._levels[depth], states
            child_starts, child_ends = np.searchsorted(
                keys, [nodes << _ITEM_BITS, nodes + 1 << _ITEM_BITS]
            )
            n_children = child_ends - child_starts
            n_items = offsets[rows + 1] - next_positions
            if len(nodes) > 1 and np.minimum(n_children, n_items).sum() > _SLICE:
                stack += [(depth, half) for half in np.array_split(states, 2, axis=1)]
                continue
            # Probe from the smaller side (remaining items or child nodes), so long baskets add no extra cost.
            by_item, positions = ranges(
                next_positions, n_items * (n_items <= n_children)
            )
            by_child, children = ranges(
                child_starts, n_children * (n_items > n_children)
            )
            node_idx = _find_key_indices(
                keys, nodes[by_item] << _ITEM_BITS | items[positions]
            )
            item_idx = _find_key_indices(
                basket_keys,
                rows[by_child] << _ITEM_BITS | keys[children] % (1 << _ITEM_BITS),
            )
            matches = np.hstack(
                [
                    [node_idx, rows[by_item], positions],
                    [children, rows[by_child], item_idx],
                ]
            )
            matches = matches[:, matches.min(axis=0) >= 0]
            np.add.at(counts, level_starts[depth] + matches[0], 1)
            stack.append((depth + 1, matches + [[0], [0], [1]]))
        return counts[level_starts[self._sizes - 1] + self._nodes]


def split_batches_by_key(
    batches: Iterator[pa.RecordBatch], key_col: str
) -> Iterator[pa.RecordBatch]:
    """Split batches into runs of consecutive rows that share the same integer key."""
    for batch in filter(len, batches):
        offsets = [0, *np.flatnonzero(np.diff(batch[key_col])) + 1, len(batch)]
        yield from (batch[start:end] for start, end in zip(offsets, offsets[1:]))


def _flatten_with_offsets(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    rows, values = flatten(lists)
    return values.to_numpy().astype(np.int64), np.searchsorted(
        rows, np.arange(len(lists) + 1)
    )


def _find_key_indices(sorted_keys: np.ndarray, lookup_keys: np.ndarray) -> np.ndarray:
    """Return the index of each lookup key in ``sorted_keys``, or -1 if it is missing."""
    indices = np.searchsorted(sorted_keys, lookup_keys).clip(max=len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == lookup_keys, indices, -1)

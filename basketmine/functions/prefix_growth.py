"""Task-local depth-first itemset mining over projected databases.

A prefix's projection consists of the items after it in each basket containing it. An item present in every
projected basket is a perfect extension: adding it never changes the support count, whatever other items are added.
Such items are recorded as optional instead of being searched, so the cost scales with the number of distinct
counts rather than the number of itemsets (Uno, Kiyomi and Arimura, 2004).
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from basketmine.functions.bitmaps import flatten, ranges

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# (required items, optional perfect extensions, support count shared by all itemsets in the family)
ItemsetFamily = tuple[list[int], list[int], int]


def grow_prefixes(
    baskets: pa.Array | pa.ChunkedArray,
    weights: np.ndarray,
    root_items: np.ndarray,
    min_count: int,
    max_len: float,
) -> Iterator[ItemsetFamily]:
    """Yield disjoint families of the frequent itemsets that start with one of ``root_items``.

    ``baskets`` are ascending lists of integers, and ``weights`` gives the multiplicity of each basket.
    """

    def search(rows, codes, prefix, perfect_extensions, freq):
        items, inverse = np.unique(codes, return_inverse=True)
        counts = np.bincount(inverse, weights[rows]).astype(np.int64)
        perfect_extensions = perfect_extensions + items[counts == freq].tolist()
        if prefix:
            yield prefix, perfect_extensions, freq
        is_candidate = (counts >= min_count) & (counts < freq)
        children = np.flatnonzero(
            is_candidate if prefix else is_candidate & np.isin(items, root_items)
        )
        if not len(children):
            return
        rows, codes, inverse = (
            values[is_candidate[inverse]] for values in (rows, codes, inverse)
        )
        row_ends = np.searchsorted(rows, rows, "right")
        item_order = np.argsort(inverse, kind="stable")
        bounds = np.searchsorted(inverse[item_order], np.arange(len(items) + 1))
        for child, item, count in zip(
            children.tolist(), items[children].tolist(), counts[children].tolist()
        ):
            if len(prefix) + 1 == max_len or bounds[child + 1] == len(rows):
                yield [*prefix, item], perfect_extensions, count
                continue
            positions = item_order[bounds[child] : bounds[child + 1]]
            _, suffix_idx = ranges(positions + 1, row_ends[positions] - positions - 1)
            yield from search(
                rows[suffix_idx],
                codes[suffix_idx],
                [*prefix, item],
                perfect_extensions,
                count,
            )

    rows, values = flatten(baskets)
    return search(rows, values.to_numpy(), [], [], np.inf)

"""Task-local itemset counting using bitmaps with one bit per item and basket.

Spark partitions the baskets and aggregates the per-task results. Each step processes slices of
about ``_SLICE`` values, so large baskets increase run time but not memory use.
"""

import math
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SLICE = 1 << 18
# The subsets of a single closure may use at most 1 / _CLOSURES_PER_TASK of a task's itemset limit.
_CLOSURES_PER_TASK = 100


def flatten(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, pa.Array]:
    """Return the parent row index and value of every list element."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return pc.list_parent_indices(lists).to_numpy(), lists.flatten()


def unflatten(
    rows: np.ndarray, values: pa.Array | np.ndarray, n_rows: int
) -> pa.ListArray:
    """Rebuild a list array from row indices and values; the inverse of ``flatten``."""
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(n_rows + 1)), values
    )


def encode(
    rows: np.ndarray, values: pa.Array, items: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Encode each value as its index in ``items``, dropping values that are not found."""
    codes = (
        pc.index_in(values, value_set=items).fill_null(-1).to_numpy().astype(np.int64)
    )
    return rows[codes >= 0], codes[codes >= 0]


def ranges(starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand the ranges, returning the range index and value of each element."""
    range_ids = np.repeat(np.arange(len(starts)), lengths)
    return range_ids, (starts - np.cumsum(lengths) + lengths)[range_ids] + np.arange(
        len(range_ids)
    )


def split_groups(
    batch: pa.RecordBatch, by: list[str], column: str
) -> Iterator[tuple[tuple[pa.Scalar, ...], pa.Array]]:
    """Group the batch on the ``by`` columns and yield each key with its ``column`` values."""
    if not by:
        yield (), batch[column]
        return
    indexed = pa.table(batch.select(by)).append_column(
        "_row", [np.arange(batch.num_rows)]
    )
    groups = indexed.group_by(by, use_threads=False).aggregate([("_row", "list")])
    for *key, rows in zip(*groups.select([*by, "_row_list"]).columns):
        yield tuple(key), batch[column].take(rows.values)


def count_itemsets_by_group(
    batches: Iterator[pa.RecordBatch],
    by: list[str],
    itemsets: pa.Array,
    count_fn: Callable[[pa.Array], np.ndarray],
    max_buffered_counts: int,
) -> Iterator[pa.RecordBatch]:
    """Sum ``count_fn`` over each group's ``items`` and yield ``(by..., itemset, freq)``, omitting zero counts.

    The buffer is flushed once it exceeds ``max_buffered_counts``, so a group may yield several partial aggregates.
    """
    counts_by_group = {}

    def flush():
        while counts_by_group:
            key, totals = counts_by_group.popitem()
            nonzero = np.flatnonzero(totals)
            columns = {
                name: pa.repeat(value, len(nonzero)) for name, value in zip(by, key)
            }
            yield pa.record_batch(
                columns | {"itemset": itemsets.take(nonzero), "freq": totals[nonzero]}
            )

    for batch in batches:
        for key, items in split_groups(batch, by, "items"):
            counts_by_group[key] = counts_by_group.get(key, 0) + count_fn(items)
            if len(counts_by_group) * len(itemsets) > max_buffered_counts:
                yield from flush()
    yield from flush()


def iter_pairs_within_groups(
    group_ids: np.ndarray, owners: np.ndarray | None = None
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield slices of index pairs ``left < right`` that share a value in the sorted ``group_ids``.

    Left indices with the same value in ``owners`` are always yielded in the same slice.
    """
    positions = np.arange(len(group_ids))
    owners = positions if owners is None else owners
    n_pairs = np.cumsum(np.bincount(group_ids))[group_ids] - positions - 1
    slice_ids = (np.cumsum(np.bincount(owners, n_pairs)) // _SLICE)[owners]
    order = np.argsort(slice_ids, kind="stable")
    for starts in np.split(order, np.flatnonzero(np.diff(slice_ids[order])) + 1):
        counts = n_pairs[starts]
        offsets = np.repeat(starts + 1 - (np.cumsum(counts) - counts), counts)
        yield np.repeat(starts, counts), offsets + np.arange(len(offsets))


def count_itemset_occurrences(
    rows: np.ndarray, codes: np.ndarray, itemsets: np.ndarray, n_codes: int
) -> np.ndarray:
    """Count the baskets containing each row of ``itemsets``, where basket ``rows[i]`` contains ``codes[i]``."""
    counts = np.zeros(len(itemsets), np.int64)
    candidate_idx = np.flatnonzero(
        np.bincount(codes, minlength=n_codes)[itemsets].all(axis=1)
    )
    if not len(candidate_idx):
        return counts
    is_needed = np.bincount(itemsets[candidate_idx].ravel(), minlength=n_codes) > 0
    bitmap_idx = np.cumsum(is_needed) - 1
    rows = rows[is_needed[codes]]
    codes = codes[is_needed[codes]]
    bitmaps = np.zeros((bitmap_idx[-1] + 1, rows.max() // 64 + 1), np.uint64)
    bits = np.uint64(1) << (rows % 64).astype(np.uint64)
    np.bitwise_or.at(
        bitmaps.ravel(), bitmap_idx[codes] * bitmaps.shape[1] + rows // 64, bits
    )
    batch_size = max(1, _SLICE // (bitmaps.shape[1] * itemsets.shape[1]))
    for start in range(0, len(candidate_idx), batch_size):
        batch_idx = candidate_idx[start : start + batch_size]
        intersection = np.bitwise_and.reduce(bitmaps[bitmap_idx[itemsets[batch_idx].T]])
        counts[batch_idx] = np.bitwise_count(intersection).sum(axis=1, dtype=np.uint32)
    return counts


class ItemsetCounter:
    """Counts a fixed list of itemsets, encoding them once for reuse across batches."""

    def __init__(self, itemsets: pa.ListArray):
        self._items = pc.unique(itemsets.flatten())
        self._sizes = pc.list_value_length(itemsets).to_numpy()
        rows, codes = encode(*flatten(itemsets), self._items)
        self._sets = {
            size: codes[self._sizes[rows] == size].reshape(-1, size)
            for size in np.unique(self._sizes)
        }

    def count(self, baskets: pa.Array) -> np.ndarray:
        """Return the number of baskets containing each itemset."""
        rows, codes = encode(*flatten(baskets), self._items)
        counts = np.zeros(len(self._sizes), np.int64)
        for size, itemsets in self._sets.items():
            counts[self._sizes == size] = count_itemset_occurrences(
                rows, codes, itemsets, len(self._items)
            )
        return counts


def remove_itemsets(
    baskets: pa.Array, itemsets: pa.ListArray
) -> tuple[pa.ListArray, np.ndarray]:
    """Remove each itemset, in order, from baskets still containing it; return residual baskets and usage counts."""
    items, (rows, values) = pc.unique(itemsets.flatten()), flatten(baskets)
    positions, codes = encode(np.arange(len(rows)), values, items)
    words = rows[positions] // 64
    bits = np.uint64(1) << (rows[positions] % 64).astype(np.uint64)
    bitmaps = np.zeros((len(items), len(baskets) // 64 + 1), np.uint64)
    np.bitwise_or.at(bitmaps.ravel(), codes * bitmaps.shape[1] + words, bits)
    keep_mask = np.ones(len(rows), bool)
    usage_counts = np.zeros(len(itemsets), np.int64)
    for i, itemset in enumerate(
        unflatten(*encode(*flatten(itemsets), items), len(itemsets)).to_pylist()
    ):
        intersection = np.bitwise_and.reduce(bitmaps[itemset])
        bitmaps[itemset] ^= intersection
        usage_counts[i] = np.bitwise_count(intersection).sum()
    keep_mask[positions] = bitmaps[codes, words] & bits > 0
    return (
        unflatten(rows[keep_mask], values.filter(keep_mask), len(baskets)),
        usage_counts,
    )


def apriori(
    baskets: pa.Array | pa.ChunkedArray,
    min_count: int,
    max_len: int | None,
    max_itemsets: float = np.inf,
) -> tuple[pa.ListArray, np.ndarray, pa.Array]:
    """Return the itemsets in at least ``min_count`` of a chunk's baskets, their counts, and the deferred items.

    Itemsets containing a deferred item are omitted. Items are deferred when a level would exceed
    ``max_itemsets``. An item is also deferred early if it is the least frequent member of an itemset whose
    closure (the items common to all its baskets) is large enough to risk exceeding that limit.
    """
    rows, values = flatten(baskets)
    item_counts = pc.value_counts(values)
    item_counts = item_counts.filter(
        pc.greater_equal(item_counts.field("counts"), min_count)
    ).sort(by="values")
    items = item_counts.field("values")
    width = len(item_counts)
    rows, codes = encode(rows, values, items)
    levels = [(np.arange(width)[:, None], item_counts.field("counts").to_numpy())]
    is_deferred = np.zeros(width, bool)

    # An itemset's key is its prefix's row index in the previous level times ``width``, plus its last item.
    # ``subsets[i, j]`` is the row index in the previous level of itemset ``i`` without its ``j``-th item.
    while len(levels[-1][0]) > 1 and len(levels) != max_len:
        prev_sets, prev_counts = levels[-1]
        try:
            if len(levels) == 1:
                keys, counts = _concat_slices(
                    _count_pairs(rows, codes, width, min_count), max_itemsets
                )
                sets = np.column_stack(np.divmod(keys, width))
                subsets = sets[:, ::-1]
            else:
                sets, subsets = _concat_slices(
                    _generate_candidates(prev_sets, subsets, width), max_itemsets
                )
                counts = count_itemset_occurrences(rows, codes, sets, width)
        except OverflowError:
            is_deferred[prev_sets] = True
            break
        n_implied = np.bincount(
            subsets[prev_counts[subsets] == counts[:, None]], minlength=len(prev_sets)
        )
        over_limit = prev_sets[
            _exceeds_closure_limit(
                n_implied, (max_len or width) - len(levels), max_itemsets
            )
        ]
        is_deferred[
            over_limit[
                np.arange(len(over_limit)), levels[0][1][over_limit].argmin(axis=1)
            ]
        ] = True
        mask = (counts >= min_count) & ~is_deferred[sets].any(axis=1)
        subsets = subsets[mask]
        levels.append((sets[mask], counts[mask]))

    levels = [
        (sets[mask], counts[mask])
        for sets, counts in levels
        for mask in [~is_deferred[sets].any(axis=1)]
    ]
    sizes = np.concatenate([[0], *(np.full(*sets.shape) for sets, _ in levels)])
    flat_items = items.take(np.concatenate([sets.ravel() for sets, _ in levels]))
    itemsets = pa.ListArray.from_arrays(np.cumsum(sizes), flat_items)
    return (
        itemsets,
        np.concatenate([counts for _, counts in levels]),
        items.filter(is_deferred),
    )


def _exceeds_closure_limit(n_implied, max_extra_items, max_itemsets):
    """Check if choosing up to ``max_extra_items`` of ``n_implied`` items exceeds a closure's per-level limit."""
    sizes, inverse = np.unique(n_implied, return_inverse=True)
    peak_level_sizes = (
        math.comb(size, min(max_extra_items, size // 2)) - 1 for size in sizes.tolist()
    )
    return np.array(
        [n_sets * _CLOSURES_PER_TASK > max_itemsets for n_sets in peak_level_sizes]
    )[inverse]


def _count_pairs(rows, codes, width, min_count):
    """Yield frequent pairs, counting only observed ones; sparse baskets contain few of the possible pairs."""
    for left, right in iter_pairs_within_groups(rows, owners=codes):
        keys, counts = np.unique(codes[left] * width + codes[right], return_counts=True)
        yield keys[counts >= min_count], counts[counts >= min_count]


def _generate_candidates(itemsets, subsets, width):
    """Join itemsets that differ only in their last item and prune candidates with an infrequent subset."""
    keys = subsets[:, -1] * width + itemsets[:, -1]
    for left, right in iter_pairs_within_groups(subsets[:, -1]):
        subset_keys = subsets[left] * width + itemsets[right, -1:]
        subset_idx = np.searchsorted(keys, subset_keys).clip(max=len(keys) - 1)
        mask = (keys[subset_idx] == subset_keys).all(axis=1)
        candidates = np.column_stack([itemsets[left[mask]], itemsets[right[mask], -1]])
        yield candidates, np.column_stack([subset_idx[mask], left[mask]])


def _concat_slices(slices, max_rows):
    parts, n_rows = [], 0
    for arrays in slices:
        parts.append(arrays)
        n_rows += len(arrays[0])
        if n_rows > max_rows:
            raise OverflowError(f"more than {max_rows} sets of one size")
    return map(np.concatenate, zip(*parts))

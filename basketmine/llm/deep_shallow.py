"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004) of one bucket within a single task.

Multikey quicksort orders the suffixes by their leading bytes. Groups that remain tied share a long
common prefix and are sorted with a blind trie, which reads each suffix in full only once.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

SHALLOW_DEPTH = 32

_WORD_BYTES = 8
_END_SENTINEL = -1


def sort_suffixes(suffixes: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the longest common prefix (LCP) length of each adjacent pair."""
    lengths = np.fromiter(map(len, suffixes), np.int64, len(suffixes))
    width = max(SHALLOW_DEPTH, lengths.max(initial=0)) + 1
    padded = np.array(suffixes, f"S{width}").view(np.uint8).reshape(-1, width)
    order, ties = _multikey_quicksort(
        padded[:, :SHALLOW_DEPTH].view(f">u{_WORD_BYTES}").astype(np.uint64)
    )
    for start, size in ties:
        order[start : start + size] = _blind_sort(
            suffixes, order[start : start + size].tolist()
        )
    mismatches = padded[order[1:]] != padded[order[:-1]]
    mismatches[
        np.arange(len(mismatches)), np.minimum(lengths[order[1:]], lengths[order[:-1]])
    ] = True
    return order, mismatches.argmax(axis=1)


def _multikey_quicksort(words: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Return the indices that sort the rows of ``words``, and the ``(start, size)`` of each group of ties.

    Each pass three-way partitions all unsorted segments at once. Rows equal to the pivot advance to the next word.
    """
    rng = np.random.default_rng(0)
    order, ties = np.arange(len(words)), []
    starts, sizes, depths = np.array([[0], [len(words)], [0]])
    while (is_active := (sizes > 1) & (depths < words.shape[1])).any():
        starts = starts[is_active]
        sizes = sizes[is_active]
        depths = depths[is_active]
        segments = np.repeat(np.arange(len(starts)), sizes)
        positions = (
            np.arange(len(segments)) + (starts - sizes.cumsum() + sizes)[segments]
        )
        keys = words[order[positions], depths[segments]]
        pivots = words[order[starts + rng.integers(sizes)], depths][segments]
        partition_ids = 3 * segments + (keys >= pivots) + (keys > pivots)
        order[positions] = order[positions[np.argsort(partition_ids, kind="stable")]]
        sizes = np.bincount(partition_ids, minlength=3 * len(starts)).reshape(-1, 3)
        starts = (starts[:, None] + sizes.cumsum(axis=1) - sizes).ravel()
        sizes = sizes.ravel()
        depths = (depths[:, None] + [0, 1, 0]).ravel()
        is_tied = (sizes > 1) & (depths == words.shape[1])
        ties += zip(starts[is_tied].tolist(), sizes[is_tied].tolist())
    return order, ties


@dataclass(slots=True)
class _Fork:
    """A branch node of the blind trie. Children are keyed by the byte at ``depth``; the prefix is not stored."""

    depth: int
    ways: dict[int, "_Fork | list[int]"]


def _blind_sort(suffixes: Sequence[bytes], indices: list[int]) -> list[int]:
    """Sort the given suffix indices using a blind trie whose leaves group identical suffixes."""
    root = {_END_SENTINEL: indices[:1]}
    for index in indices[1:]:
        suffix = suffixes[index]
        # Descend to a leaf, following the matching edge if there is one and an arbitrary edge otherwise.
        path = [(root, _END_SENTINEL)]
        node = root[_END_SENTINEL]
        while isinstance(node, _Fork):
            edge = _byte_at(suffix, node.depth)
            edge = edge if edge in node.ways else next(iter(node.ways))
            path.append((node.ways, edge))
            node = node.ways[edge]
        leaf_suffix = suffixes[node[0]]
        if leaf_suffix == suffix:
            node.append(index)
            continue
        depth = _common_prefix_length(leaf_suffix, suffix)
        for children, edge in path:
            node = children[edge]
            if not isinstance(node, _Fork) or node.depth > depth:
                node = children[edge] = _Fork(
                    depth, {_byte_at(leaf_suffix, depth): node}
                )
            if node.depth == depth:
                node.ways[_byte_at(suffix, depth)] = [index]
                break
    sorted_indices, stack = [], [root[_END_SENTINEL]]
    while stack:
        node = stack.pop()
        if isinstance(node, _Fork):
            stack += (node.ways[edge] for edge in sorted(node.ways, reverse=True))
        else:
            sorted_indices += node
    return sorted_indices


def _byte_at(suffix: bytes, depth: int) -> int:
    return suffix[depth] if depth < len(suffix) else _END_SENTINEL


def _common_prefix_length(left: bytes, right: bytes) -> int:
    length = min(len(left), len(right))
    diff_bits = int.from_bytes(left[:length]) ^ int.from_bytes(right[:length])
    return length - (diff_bits.bit_length() + 7) // 8

"""Align two tokenizations of the same bytes within a task by skipping along matching diagonals.

Where token boundaries agree, token ``i`` of one side ends at the same offset as token ``i + shift`` of the other.
Exponential search finds the end of each such run without writing any output. Only the mismatched group that follows
is scanned token by token, which gives the next shift. Each step is vectorized across many segments (lanes).
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Bit flags for which tokens end at a link. A link where both end closes an alignment group.
A_ENDS = 1
B_ENDS = 2
BOTH_END = A_ENDS | B_ENDS

# Use a prime stride so that periodic text does not miss a shared boundary at every probe.
_LANE_TOKENS = 127
_INITIAL_WINDOW_SIZE = 4
_WIDEST_WINDOW = 1_024


def link_tokens(a_ends: np.ndarray, b_ends: np.ndarray) -> np.ndarray:
    """Return flags for each pair of overlapping tokens, in order, indicating which of the two end there.

    Both inputs are the tokens' end offsets in bytes, in increasing order, and must have the same final offset.
    """
    # For each token that ends inside a token of the other side, the index of that enclosing token.
    a_enclosing = np.full(len(a_ends), -1)
    b_enclosing = np.full(len(b_ends), -1)
    i, j = _find_segment_starts(a_ends, b_ends)
    stops = np.append(i[1:], len(a_ends))
    a_ends = np.pad(a_ends, (0, _WIDEST_WINDOW), constant_values=-1)
    b_ends = np.pad(b_ends, (0, _WIDEST_WINDOW), constant_values=-2)
    while len(i):
        run_lengths = _aligned_run_lengths(a_ends, b_ends, i, j, stops - i)
        active = np.flatnonzero(i + run_lengths < stops)
        i = (i + run_lengths)[active]
        j = (j + run_lengths)[active]
        stops = stops[active]
        unaligned = np.arange(len(i))
        while len(unaligned):
            offset_diff = a_ends[i[unaligned]] - b_ends[j[unaligned]]
            a_behind = unaligned[offset_diff < 0]
            b_behind = unaligned[offset_diff > 0]
            a_enclosing[i[a_behind]], b_enclosing[j[b_behind]] = (
                j[a_behind],
                i[b_behind],
            )
            i[a_behind] += 1
            j[b_behind] += 1
            unaligned = unaligned[offset_diff != 0]

    # Every link ends a B token unless it ends only an A token, and vice versa.
    a_enclosing = a_enclosing[a_enclosing >= 0]
    b_enclosing = b_enclosing[b_enclosing >= 0]
    links = np.full(len(a_ends) - _WIDEST_WINDOW + len(b_enclosing), BOTH_END, np.uint8)
    links[a_enclosing + np.arange(len(a_enclosing))] = A_ENDS
    links[b_enclosing + np.arange(len(b_enclosing))] = B_ENDS
    return links


def token_indices(links: np.ndarray, side: int) -> np.ndarray:
    """Return each link's token index on the given ``side`` (``A_ENDS`` or ``B_ENDS``)."""
    is_token_end = (links & side) > 0
    return np.cumsum(is_token_end) - is_token_end


def _find_segment_starts(
    a_ends: np.ndarray, b_ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each side's segment starts: token 0 and the tokens after shared boundaries probed at a fixed stride."""
    i = np.arange(_LANE_TOKENS, len(a_ends) - 1, _LANE_TOKENS)
    j = np.searchsorted(b_ends, a_ends[i])
    is_shared = a_ends[i] == b_ends[j]
    return np.append(0, i[is_shared] + 1), np.append(0, j[is_shared] + 1)


def _aligned_run_lengths(
    a_ends: np.ndarray,
    b_ends: np.ndarray,
    i: np.ndarray,
    j: np.ndarray,
    limits: np.ndarray,
) -> np.ndarray:
    """Count consecutive matching end offsets from ``i`` and ``j``, stopping once a count is at least its limit."""
    lengths = np.zeros_like(i)
    lanes = np.arange(len(i))
    width = _INITIAL_WINDOW_SIZE
    while len(lanes):
        n_matched = lengths[lanes]
        a_window = sliding_window_view(a_ends, width)[i[lanes] + n_matched]
        mismatches = (
            a_window != sliding_window_view(b_ends, width)[j[lanes] + n_matched]
        )
        first_mismatch = mismatches.argmax(axis=1)
        is_aligned = (first_mismatch == 0) & ~mismatches[:, 0]
        lengths[lanes] = n_matched = n_matched + np.where(
            is_aligned, width, first_mismatch
        )
        lanes = lanes[is_aligned & (n_matched < limits[lanes])]
        width = min(2 * width, _WIDEST_WINDOW)
    return lengths

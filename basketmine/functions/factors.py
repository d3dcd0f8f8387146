"""Task-local dense linear algebra for latent factor models."""

import sys
from collections.abc import Iterator

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ENTRIES_PER_BATCH = 1 << 13
_ENTRIES_PER_CHUNK = 16
_MIXTURE_ITERATIONS = 20


def sum_by_key(keys: np.ndarray, values: np.ndarray, n_keys: int) -> np.ndarray:
    """Sum the rows of ``values`` for each key in ``range(n_keys)``."""
    return np.column_stack([np.bincount(keys, column, n_keys) for column in values.T])


def normal_equations(
    keys: np.ndarray, factors: np.ndarray, confidences: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield partial normal equations for implicit-feedback ALS: distinct keys and one row of terms per key.

    Each row contains the weighted outer products of a key's factor vectors, their weighted sum and their count.
    Vectors are padded into fixed-size chunks so each chunk's outer products are summed in one matrix multiplication.
    """
    order = np.argsort(keys, kind="stable")
    for batch_start in range(0, len(order), _ENTRIES_PER_BATCH):
        batch_idx = order[batch_start : batch_start + _ENTRIES_PER_BATCH]
        unique_keys, starts, counts = np.unique(
            keys[batch_idx], return_index=True, return_counts=True
        )
        n_chunks = -(-counts // _ENTRIES_PER_CHUNK)
        offsets = np.cumsum(n_chunks) - n_chunks
        slots = np.divmod(
            np.repeat(offsets * _ENTRIES_PER_CHUNK - starts, counts)
            + np.arange(len(batch_idx)),
            _ENTRIES_PER_CHUNK,
        )
        padded = np.zeros((n_chunks.sum(), _ENTRIES_PER_CHUNK, factors.shape[1]))
        weights = np.zeros((*padded.shape[:2], 1))
        padded[slots], weights[slots] = factors[batch_idx], confidences[batch_idx, None]
        sums = np.concatenate([padded * weights, weights + 1], axis=2).mT @ padded
        yield unique_keys, np.column_stack(
            [np.add.reduceat(sums.reshape(len(sums), -1), offsets), counts]
        )


def solve_factors(terms: np.ndarray, gram: np.ndarray, reg_param: float) -> np.ndarray:
    """Solve each row of summed ``normal_equations`` for a factor vector, given the fixed factors' Gram matrix."""
    rank = len(gram)
    outer, rhs, counts = np.split(terms, [rank * rank, rank * rank + rank], axis=1)
    lhs = (
        gram
        + outer.reshape(-1, rank, rank)
        + reg_param * counts[:, :, None] * np.eye(rank)
    )
    return np.linalg.solve(lhs, rhs[:, :, None])[:, :, 0]


def fit_rows(
    rows: np.ndarray,
    codes: np.ndarray,
    confidences: np.ndarray,
    factors: np.ndarray,
    gram: np.ndarray,
    reg_param: float,
) -> np.ndarray:
    """Fit a factor vector per row, where ``rows[i]`` interacts with ``factors[codes[i]]``. No row may be empty."""
    rank = factors.shape[1]
    sums = np.zeros((rows[-1] + 1, rank * rank + rank + 1))
    for keys, terms in normal_equations(rows, factors[codes], confidences):
        sums[keys] += terms
    return solve_factors(sums, gram, reg_param)


def infer_mixtures(
    rows: np.ndarray, weights: np.ndarray, n_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Infer each basket's topic mixture and each entry's topic responsibilities.

    Entry ``i`` belongs to basket ``rows[i]`` and has topic weights ``weights[i]``.
    """
    n_topics = weights.shape[1]
    counts = np.ones((n_rows, n_topics))
    for _ in range(_MIXTURE_ITERATIONS):
        responsibilities = weights * _exp_digamma(counts)[rows]
        responsibilities /= responsibilities.sum(axis=1, keepdims=True)
        counts = 1 / n_topics + sum_by_key(rows, responsibilities, n_rows)
    return counts / counts.sum(axis=1, keepdims=True), responsibilities


def _exp_digamma(values: np.ndarray) -> np.ndarray:
    shifted = values + 2.5
    return (shifted + 1 / (24 * shifted)) * np.exp(
        -1 / values - 1 / (values + 1) - 1 / (values + 2)
    )

"""Convert vectors between dense matrices (used within a task) and a sparse column (passed between tasks)."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa

SPARSE_ROW_SCHEMA = "array<struct<column: int, value: float>>"


def to_sparse(matrices: Iterable[np.ndarray]) -> pa.Array:
    """Convert dense matrices to one Arrow array of each row's non-zero entries. Requires at least one matrix."""
    arrays = []
    for matrix in matrices:
        row_indices, col_indices = np.nonzero(matrix)
        entries = [
            col_indices.astype(np.int32),
            matrix[row_indices, col_indices].astype(np.float32),
        ]
        offsets = np.searchsorted(row_indices, np.arange(len(matrix) + 1)).astype(
            np.int32
        )
        arrays.append(
            pa.ListArray.from_arrays(
                offsets, pa.StructArray.from_arrays(entries, ["column", "value"])
            )
        )
    return pa.concat_arrays(arrays)


def to_dense(rows: pa.ListArray, n_columns: int) -> np.ndarray:
    """Convert sparse ``rows`` to a dense matrix."""
    matrix = np.zeros((len(rows), n_columns), np.float32)
    col_indices, values = rows.flatten().flatten()
    matrix[
        np.repeat(np.arange(len(rows)), rows.value_lengths()), col_indices.to_numpy()
    ] = values.to_numpy()
    return matrix


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row. All-zero rows are unchanged."""
    return matrix / np.maximum(np.sqrt(np.vecdot(matrix, matrix)), 1e-12)[:, None]

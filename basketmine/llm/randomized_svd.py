"""Compute the leading right singular vectors of a tall, row-distributed matrix (Halko et al., 2011)."""

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from basketmine.llm.fitting import sum_arrays

# A block of matrix rows: the indices of its nonzero columns, and the dense values in those columns.
RowBlock = tuple[np.ndarray, np.ndarray]

_OVERSAMPLING = 10
_BLOCKS_PER_BATCH = 64


def randomized_svd(
    df: DataFrame,
    to_row_blocks: Callable[[pa.RecordBatch], Iterable[RowBlock]],
    n_columns: int,
    rank: int,
    n_iterations: int = 1,
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``rank`` singular values in descending order, and their right singular vectors as columns.

    Runs ``n_iterations`` power iterations on a random basis, then projects the matrix onto that basis
    to solve a small eigenproblem. Each step is one pass over ``df`` that collects at most ``n_columns`` by about
    ``rank`` values to the driver.
    """
    basis_size = min(n_columns, rank + _OVERSAMPLING)
    basis = np.random.default_rng(0).standard_normal(
        (n_columns, basis_size), np.float32
    )

    def multiply(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        product = np.zeros_like(basis)
        for columns, values in to_row_blocks(batch):
            product[columns] += values.T @ (values @ basis[columns])
        yield product

    def compute_projected_gram(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        gram = np.zeros((basis_size, basis_size))
        projections = (
            values @ basis[columns] for columns, values in to_row_blocks(batch)
        )
        while blocks := list(islice(projections, _BLOCKS_PER_BATCH)):
            projected = np.concatenate(blocks)
            gram += projected.T @ projected
        yield gram

    for _ in range(n_iterations):
        basis = np.linalg.qr(sum_arrays(df, multiply, basis.shape)).Q.astype(np.float32)
    eigenvalues, eigenvectors = np.linalg.eigh(
        sum_arrays(df, compute_projected_gram, (basis_size, basis_size))
    )
    top_indices = np.flatnonzero(eigenvalues > 1e-6 * eigenvalues.max())[::-1][:rank]
    return np.sqrt(eigenvalues[top_indices]), (
        basis @ eigenvectors[:, top_indices]
    ).astype(np.float32)

"""Moving columns between Arrow batches and NumPy inside tasks."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """A column of equally long arrays as a matrix with one row each. Nulls become NaN."""
    return pc.list_flatten(vectors).to_numpy(zero_copy_only=False).reshape(-1, width)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """A matrix as a column with one array per row."""
    n_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def group_into_lists(
    owner: np.ndarray, n_owners: int, values: pa.Array | np.ndarray
) -> pa.ListArray:
    """One array per owner from 0 to ``n_owners`` - 1, given the sorted owner of each value."""
    offsets = np.searchsorted(owner, np.arange(n_owners + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)

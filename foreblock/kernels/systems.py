"""Batched solver for small symmetric linear systems.

Each system is a flat array: the upper triangle of its matrix in row-major order, followed by its right-hand side.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def solve_batches(
    batches: Iterator[pa.RecordBatch], rank: int
) -> Iterator[pa.RecordBatch]:
    """Solve each row's ``system`` and replace that column with the solution, ``features``."""
    for batch in batches:
        systems = to_matrix(batch["system"], triangle_size(rank) + rank)
        solutions = solve(systems[:, :-rank], systems[:, -rank:])
        yield batch.drop_columns("system").append_column(
            "features", to_lists(solutions)
        )


def solve(upper_triangles: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    rank = rhs.shape[1]
    rows, columns = np.triu_indices(rank)
    packed_indices = np.empty((rank, rank), dtype=np.intp)
    packed_indices[rows, columns] = packed_indices[columns, rows] = np.arange(len(rows))
    return np.linalg.solve(upper_triangles[:, packed_indices], rhs[:, :, None])[:, :, 0]


def triangle_size(rank: int) -> int:
    return rank * (rank + 1) // 2


def to_matrix(list_array: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    return pc.list_flatten(list_array).to_numpy(zero_copy_only=False).reshape(-1, width)


def to_lists(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32), matrix.ravel()
    )

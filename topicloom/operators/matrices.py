"""One Arrow batch of vectors as a matrix, for the arithmetic inside tasks.

Dense vectors are ``array<double>``. Sparse ones are ``array<struct<term_id, weight>>``. Both kinds
offer the same few operations, so one k-means serves both.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from topicloom.functions.vectors import TIE_DECIMALS

SPARSE_VECTOR = "array<struct<term_id: int, weight: double>>"

# Sparse products gather this many numbers at a time, which keeps them inside the CPU cache.
_GATHER_CHUNK_SIZE = 1 << 16

# A squared distance below this share of the squared lengths is cancellation noise.
_ROUNDOFF_TOLERANCE = 1e-14


def is_sparse(vectors: DataFrame) -> bool:
    """Whether the ``vector`` column holds sparse vectors."""
    return isinstance(vectors.schema["vector"].dataType.elementType, StructType)


def to_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Equally long dense vectors as the rows of a matrix."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as dense vectors."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_struct(**fields) -> pa.StructArray:
    """Equally long arrays as the fields of a struct column."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Each row at unit length; zero rows stay zero."""
    lengths = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(lengths > 0, lengths, 1.0)


def row_products(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """``rows @ others.T``, summed so that equal rows get equal bits wherever they stand."""
    return np.einsum("ij,kj->ik", rows, np.ascontiguousarray(others))


def argmin_per_row(scores: np.ndarray) -> np.ndarray:
    """Each row's position of its least score; the lowest position wins a tie."""
    return scores.round(TIE_DECIMALS).argmin(axis=1).astype(np.int32)


def take_per_row(scores: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Each row's score at its own position."""
    return scores[np.arange(len(scores)), positions]


def normalize_signs(axes: np.ndarray) -> np.ndarray:
    """Sign each row so that its entry of largest magnitude is positive."""
    return (
        axes
        * np.where(take_per_row(axes, np.abs(axes).argmax(axis=1)) < 0, -1.0, 1.0)[
            :, None
        ]
    )


@dataclass(frozen=True)
class DenseRows:
    """Dense vectors, one per row."""

    values: np.ndarray

    def __len__(self) -> int:
        return len(self.values)

    def __matmul__(self, matrix: np.ndarray) -> np.ndarray:
        return self.values @ matrix

    def take(self, rows: Sequence[int]) -> "DenseRows":
        return DenseRows(self.values[rows])

    def dense(self) -> np.ndarray:
        return self.values

    def squared_norms(self) -> np.ndarray:
        return np.einsum("ij,ij->i", self.values, self.values)

    def sum_by(self, labels: np.ndarray, k: int, weights: np.ndarray) -> np.ndarray:
        return ((labels == np.arange(k)[:, None]) * weights) @ self.values


@dataclass(frozen=True)
class SparseRows:
    """Sparse vectors in compressed row form."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    @classmethod
    def from_cells(cls, rows, columns, values, height: int, width: int) -> "SparseRows":
        """Build from cells that are sorted by row."""
        return cls(np.searchsorted(rows, np.arange(height + 1)), columns, values, width)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __matmul__(self, matrix: np.ndarray) -> np.ndarray:
        """Rows with equally many cells are multiplied together, as one stack of small products."""
        matrix = np.ascontiguousarray(matrix)
        product = np.zeros((len(self), matrix.shape[1]))
        lengths = self.lengths()
        for length in np.unique(lengths[lengths > 0]):
            alike = np.flatnonzero(lengths == length)
            step = max(1, _GATHER_CHUNK_SIZE // (int(length) * matrix.shape[1]))
            for start in range(0, len(alike), step):
                rows = alike[start : start + step]
                cells = self.offsets[rows, None] + np.arange(length)
                product[rows] = (
                    self.values[cells][:, None] @ matrix[self.columns[cells]]
                )[:, 0]
        return product

    def lengths(self) -> np.ndarray:
        """The number of cells in each row."""
        return np.diff(self.offsets)

    def cell_rows(self) -> np.ndarray:
        """The row of each cell."""
        return np.repeat(np.arange(len(self)), self.lengths())

    def transposed(self) -> "SparseRows":
        order = np.argsort(self.columns, kind="stable")
        return self.from_cells(
            self.columns[order],
            self.cell_rows()[order],
            self.values[order],
            self.width,
            len(self),
        )

    def take(self, rows: Sequence[int]) -> "SparseRows":
        lengths = self.lengths()[rows]
        offsets = np.concatenate([[0], lengths.cumsum()])
        cells = np.arange(offsets[-1]) + np.repeat(
            self.offsets[rows] - offsets[:-1], lengths
        )
        return SparseRows(offsets, self.columns[cells], self.values[cells], self.width)

    def dense(self) -> np.ndarray:
        return self.sum_by(np.arange(len(self)), len(self), np.ones(len(self)))

    def squared_norms(self) -> np.ndarray:
        return np.bincount(self.cell_rows(), self.values**2, len(self)).astype(float)

    def sum_by(self, labels: np.ndarray, k: int, weights: np.ndarray) -> np.ndarray:
        sums = np.zeros((k, self.width))
        rows = self.cell_rows()
        np.add.at(sums, (labels[rows], self.columns), self.values * weights[rows])
        return sums

    def to_arrow(self) -> pa.ListArray:
        cells = to_struct(term_id=self.columns.astype(np.int32), weight=self.values)
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), cells)


Rows = DenseRows | SparseRows


def to_rows(vectors: pa.ListArray, width: int) -> Rows:
    """A column of dense or sparse vectors in ``width`` dimensions."""
    if not pa.types.is_struct(vectors.type.value_type):
        return DenseRows(to_matrix(vectors))
    offsets = vectors.offsets.to_numpy()
    columns, values = (field.to_numpy() for field in vectors.flatten().flatten())
    return SparseRows(offsets - offsets[0], columns, values, width)


def euclidean_distances(rows: Rows, centres: np.ndarray) -> np.ndarray:
    """The distance from each row to each centre."""
    lengths = rows.squared_norms()[:, None] + (centres**2).sum(axis=1)
    squared = lengths - 2 * (rows @ centres.T)
    return np.sqrt(np.where(squared > _ROUNDOFF_TOLERANCE * lengths, squared, 0.0))

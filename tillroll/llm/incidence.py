"""0/1 matrices in compressed sparse rows, and their products."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Incidence:
    """Row r holds ones in the columns ``columns[starts[r]:starts[r + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray
    width: int

    @classmethod
    def of_runs(cls, sizes: np.ndarray) -> Incidence:
        """Rows that share out the columns in order: the first ``sizes[0]``, the next ``sizes[1]``, ..."""
        starts = np.zeros(len(sizes) + 1, np.int64)
        np.cumsum(sizes, out=starts[1:])
        return cls(starts, np.arange(starts[-1]), int(starts[-1]))

    def __len__(self) -> int:
        return len(self.starts) - 1

    def row_of_entries(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), np.diff(self.starts))

    def transposed(self) -> Incidence:
        rows = self.row_of_entries()
        if (self.columns[1:] < self.columns[:-1]).any():
            rows = rows[np.argsort(self.columns, kind="stable")]
        starts = np.zeros(self.width + 1, np.int64)
        np.cumsum(np.bincount(self.columns, minlength=self.width), out=starts[1:])
        return Incidence(starts, rows, len(self))

    def rows(self, start: int, end: int) -> Incidence:
        bounds = self.starts[start:end + 1]
        return Incidence(bounds - bounds[0], self.columns[bounds[0]:bounds[-1]], self.width)

    def times(self, other: Incidence) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(row, column, value) of each non-zero of the product, by row and column.

        Row by row: the ones of a row name rows of ``other``, whose entries are
        laid out side by side; equal ones then add up to a value.
        """
        sizes = np.diff(other.starts)[self.columns]
        ends = np.cumsum(sizes)
        total = int(ends[-1]) if len(ends) else 0
        rows = np.repeat(self.row_of_entries(), sizes)
        columns = other.columns[np.arange(total) + np.repeat(other.starts[self.columns] - ends + sizes, sizes)]
        place = rows * other.width + columns
        if (place[1:] < place[:-1]).any():
            place.sort()
        first = np.flatnonzero(np.append(True, place[1:] != place[:-1])) if total else np.zeros(0, np.int64)
        place, value = place[first], np.diff(np.append(first, total))
        return place // max(other.width, 1), place % max(other.width, 1), value

    def times_dense(self, other: np.ndarray) -> np.ndarray:
        """The product with a dense matrix that has a row per column."""
        out = np.zeros((len(self), other.shape[1]), other.dtype)
        filled = np.flatnonzero(np.diff(self.starts))
        if len(filled):
            out[filled] = np.add.reduceat(other[self.columns], self.starts[filled], axis=0)
        return out

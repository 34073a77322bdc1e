"""Sparse 0/1 matrices by rows, and their products."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Incidence(NamedTuple):
    """Row ``i`` has its ones in ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray


def intervals(lengths: np.ndarray) -> Incidence:
    """Rows that cover the columns one after the other, ``lengths`` columns each."""
    starts = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
    return Incidence(starts, np.arange(starts[-1]))


def rows_of(matrix: Incidence) -> np.ndarray:
    """The row of each one."""
    return np.repeat(np.arange(len(matrix.starts) - 1), np.diff(matrix.starts))


def transposed(matrix: Incidence, n_columns: int) -> Incidence:
    counts = np.bincount(matrix.columns, minlength=n_columns)
    order = np.argsort(matrix.columns, kind="stable")
    return Incidence(np.concatenate([[0], np.cumsum(counts)]), rows_of(matrix)[order])


def row_products(left: Incidence, right: Incidence) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of each entry of ``left @ right``, row by row: every one in a row of ``left``
    brings in the row of ``right`` that its column names.

    An entry that comes up several times in a row must come up without others in between, as it
    does for intervals.
    """
    sizes = np.diff(right.starts)[left.columns]
    rows = np.repeat(rows_of(left), sizes)
    first = np.repeat(right.starts[left.columns] - (np.cumsum(sizes) - sizes), sizes)
    columns = right.columns[first + np.arange(len(rows))]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (columns[1:] != columns[:-1])
    return rows[new], columns[new]


def product_sizes(left: Incidence, right: Incidence) -> np.ndarray:
    """How many entries each row of ``left @ right`` has, without forming them, if none repeats."""
    sizes = np.diff(right.starts)[left.columns]
    return np.diff(np.concatenate([[0], np.cumsum(sizes)])[left.starts])

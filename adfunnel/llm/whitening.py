"""Whitening of embeddings: the main directions, each scaled to variance one.

Raw embeddings share a mean and a few strong directions, which makes all of them
look alike. Whitened ones are centred and projected on the main components.

Entries are first put on a grid of whole numbers, so that sums and products over
any number of rows are exact and do not depend on how the rows were split. Each
task reduces its rows to one small matrix; only the sum of these matrices, whose
size depends on the width of the vectors, is solved in one place.

The solver starts from eigenvectors in single precision and corrects them with
matrix products in extended precision, after Ogita and Aishima ("Iterative
refinement for symmetric eigenvalue decomposition", 2018, 2019). Each correction
squares the error. Where eigenvalues are too close to be told apart, the
directions that they span are solved again among themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from adfunnel.llm.common import to_arrow
from adfunnel.llm.vectors import common_width, finite_rows

# Entries from here on have no exact place on the grid and count as not finite.
LARGEST_ENTRY = 2.0**31


@dataclass(frozen=True)
class Grid:
    """Entry ``c`` becomes the whole number ``floor(scale * c) + shift``."""

    scale: int = 1024
    shift: int = 100_000

    def place(self, rows: np.ndarray) -> np.ndarray:
        return np.floor(self.scale * rows).astype(np.int64) + self.shift


def eigenvectors(matrix: np.ndarray, rounds: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues from the largest down, and the unit eigenvectors as columns,
    of a symmetric matrix, both in extended precision."""
    a = np.asarray(matrix, np.longdouble)
    size = np.abs(a).max(initial=0)
    if not size:
        return np.zeros(len(a), np.longdouble), np.eye(len(a), dtype=np.longdouble)
    a = a / size
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.longdouble)
    one = np.eye(len(a), dtype=np.longdouble)
    # Differences up to this size are rounding.
    least = 16 * len(a) * float(np.finfo(np.longdouble).eps)
    for _ in range(rounds):
        skew, turned = one - x.T @ x, x.T @ (a @ x)
        turned = (turned + turned.T) / 2
        values = np.diag(turned) / (1 - np.diag(skew))
        off = np.linalg.norm((turned - np.diag(values)).astype(float)) + np.linalg.norm(skew.astype(float))
        if off <= least:
            break
        gaps, near = values[None, :] - values[:, None], max(2 * off, least)
        apart = np.abs(gaps) > near
        change = np.where(apart, (turned + values[None, :] * skew) / np.where(apart, gaps, 1), skew / 2)
        x = x + x @ change
        for group in _clusters(values, near):
            x[:, group] = _solve_within(a, x[:, group], least)
        # A large turn between close directions leaves them slightly askew.
        for _ in range(2):
            x = x @ (3 * one - x.T @ x) / 2
    values = np.diag(x.T @ (a @ x))
    order = np.argsort(-values, kind="stable")
    return values[order] * size, x[:, order]


def _clusters(values: np.ndarray, gap: float) -> list[np.ndarray]:
    """Positions of values that follow each other by at most ``gap``."""
    order = np.argsort(values, kind="stable")
    cuts = np.flatnonzero(np.diff(values[order]) > gap) + 1
    return [g for g in np.split(order, cuts) if len(g) > 1]


def _solve_within(a: np.ndarray, x: np.ndarray, least: float) -> np.ndarray:
    """Eigenvectors of ``a`` within the space that the columns of ``x`` span.

    Without their mean, close eigenvalues differ in their leading digits, so the
    small problem is well separated. Eigenvalues that differ by less than
    ``least`` are equal, and any directions serve."""
    inner = x.T @ (a @ x)
    inner = (inner + inner.T) / 2 - np.eye(len(inner)) * np.trace(inner) / len(inner)
    return x @ eigenvectors(inner)[1] if np.abs(inner).max() > least else x


def _total(rows: DataFrame, sum_of, width: int) -> np.ndarray:
    """The sum of one matrix per task; row ``i`` of all matrices is added in one
    place. Of each matrix, the rows are as many as ``sum_of`` returns."""
    schema = "line int, cells array<double>"
    arrow = to_arrow(_fields(schema))

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(sum_of(finite_rows(b.column(0), width)[1]) for b in batches)
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)),
                                              pa.array(list(total), arrow.field("cells").type)], schema=arrow)

    def add(table: pa.Table) -> pa.Table:
        cells = table["cells"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)
        return pa.Table.from_arrays([table["line"][:1], pa.array([cells.sum(0)], arrow.field("cells").type)],
                                    schema=arrow)

    lines = rows.mapInArrow(partial, schema).groupBy("line").applyInArrow(add, schema).collect()
    return np.array([r["cells"] for r in sorted(lines)])


def _fields(schema: str):
    from pyspark.sql.types import StructType

    return StructType.fromDDL(schema)


@dataclass(frozen=True)
class Whitening:
    """Moments of the grid vectors, and their main components."""

    grid: Grid
    n: int
    sums: list[int]
    components: np.ndarray  # one per column
    variances: np.ndarray
    trace: float

    @property
    def width(self) -> int:
        return len(self.sums)

    def _near_mean(self) -> np.ndarray:
        return np.array([round(s / self.n) for s in self.sums], np.int64)

    def apply(self, rows: np.ndarray) -> np.ndarray:
        """Whitened vectors; a component without variance gives NaN."""
        near = self._near_mean()
        rest = np.array([(s - self.n * int(m)) / self.n for s, m in zip(self.sums, near)])
        with np.errstate(divide="ignore"):
            scale = np.where(self.variances > 0, 1 / np.sqrt(self.variances), np.nan)
        return (self.grid.place(rows) - near - rest) @ (self.components * scale)

    def deviations(self, rows: np.ndarray) -> list[int]:
        """For each vector x, the sum of (n * x - sums)**2, exact at any size."""
        near = self._near_mean()
        x = self.grid.place(rows) - near
        rest = [s - self.n * int(m) for s, m in zip(self.sums, near)]
        squares, mixed = (x * x).sum(1).tolist(), (x @ np.array(rest, np.int64)).tolist()
        fixed = sum(r * r for r in rest)
        return [self.n * (self.n * a - 2 * b) + fixed for a, b in zip(squares, mixed)]


def fit_whitening(vectors: DataFrame, vector_col: str = "embedding", components: int = 8,
                  grid: Grid = Grid()) -> Whitening | None:
    """Learn the whitening from all usable vectors; None if there are none."""
    column = vectors.select(vector_col)
    width = common_width(column, vector_col)

    def first(rows: np.ndarray) -> np.ndarray:
        rows = _usable(rows)
        return np.concatenate([[len(rows)], grid.place(rows).sum(0)])[None, :].astype(float)

    moments = _total(column, first, width) if width else np.empty(0)
    if not moments.size or not moments[0, 0]:
        return None
    n, sums = int(moments[0, 0]), [int(s) for s in moments[0, 1:]]
    near = np.array([round(s / n) for s in sums], np.int64)

    def second(rows: np.ndarray) -> np.ndarray:
        centred = (grid.place(_usable(rows)) - near).astype(float)
        return centred.T @ centred

    # Products were centred on the whole number next to the mean, which keeps
    # them exact; the rest, below one half, is taken off here.
    rest = np.array([(s - n * int(m)) for s, m in zip(sums, near)], np.longdouble) / n
    covariance = _total(column, second, width).astype(np.longdouble) / n - np.outer(rest, rest)
    values, x = eigenvectors(covariance)
    trace = np.trace(covariance)
    values = np.where(values > trace * 1e-15, values, 0)
    return Whitening(grid, n, sums, x[:, :components].astype(float), values[:components].astype(float), float(trace))


def _usable(rows: np.ndarray) -> np.ndarray:
    return rows[(np.abs(rows) < LARGEST_ENTRY).all(axis=1)]


def identity_error(vectors: DataFrame, model: Whitening, vector_col: str = "embedding") -> float:
    """The largest entry by which the covariance of the whitened vectors differs
    from the identity, measured on the vectors. Components without variance do
    not count."""
    def products(rows: np.ndarray) -> np.ndarray:
        white = np.nan_to_num(model.apply(_usable(rows)))
        return np.vstack([white.sum(0), white.T @ white])

    total = _total(vectors.select(vector_col), products, model.width) / model.n
    off = total[1:] - np.outer(total[0], total[0]) - np.diag(np.where(model.variances > 0, 1.0, 0.0))
    return float(np.abs(off).max())


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 8,
           grid: Grid = Grid()) -> DataFrame:
    """One row per vector and component, from the strongest on: the id,
    ``component`` from 1, number of vectors ``n``, exact squared ``deviation``
    from the mean (times ``n`` squared), ``whitened`` value, share of the variance
    ``explained`` and ``identity_error``, the same in all rows.

    Vectors that are NULL, hold NULL, NaN, infinite or huge entries, or differ
    from the most frequent length are left out; repeated rows count each time.
    Where all vectors agree in a component, ``whitened`` is NULL. An empty table
    gives no rows. Other columns are ignored.
    """
    kind = vectors.schema[id_col].dataType.simpleString()
    schema = (f"`{id_col}` {kind}, component int, n long, deviation decimal(38,0), whitened double, "
              "explained double, identity_error double")
    model = fit_whitening(vectors, vector_col, components, grid)
    if model is None:
        return vectors.sparkSession.createDataFrame([], schema)
    error = identity_error(vectors, model, vector_col)
    explained = model.variances / model.trace if model.trace > 0 else np.zeros(len(model.variances))
    arrow = to_arrow(_fields(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = len(explained)
        for batch in batches:
            at, rows = finite_rows(batch.column(1), model.width)
            small = (np.abs(rows) < LARGEST_ENTRY).all(axis=1)
            at, rows = at[small], rows[small]
            each = pa.array(np.repeat(np.arange(len(at)), count))
            white = model.apply(rows).ravel()
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(np.repeat(at, count))),
                pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(at))),
                pa.array(np.full(len(white), model.n)),
                _decimals(model.deviations(rows)).take(each),
                pa.array(white, mask=np.isnan(white)),
                pa.array(np.tile(explained, len(at))),
                pa.array(np.full(len(white), error)),
            ], schema=arrow)

    return vectors.select(id_col, vector_col).mapInArrow(run, schema)


def _decimals(values: list[int]) -> pa.Array:
    if max(values, default=0) < 2**63:
        return pa.array(values, pa.int64()).cast(pa.decimal128(38, 0))
    return pa.array(list(map(Decimal, values)), pa.decimal128(38, 0))

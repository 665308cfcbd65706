"""Whitening of vectors by their leading principal components.

The covariance matrix is never formed. Every step multiplies a thin block of
directions by it in one pass over the data, as centred X'(XQ), summed up where
the vectors lie; the driver only holds blocks of ``dimensions x directions``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from grantlake.llm.staging import staged

#: Directions iterated beyond the wanted ones; they speed up convergence.
EXTRA = 16
#: Degree of the filter polynomial: passes over the data per round.
DEGREE = 10
#: Passes that find out how far down the spectrum reaches.
PROBES = 10
#: Length of V q - e q, relative to the largest eigenvalue, that ends the search.
CERTIFIED = 1e-13
MOST_ROUNDS = 100
#: Vectors stored together in one row.
STACK = 1024

Multiply = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Whitening:
    """What :func:`whiten_vectors` needs, and how good it is.

    ``values`` (eigenvalues, falling) and ``axes`` (a unit eigenvector per
    column) describe the components; the mean is ``origin + offset``.
    ``residual`` bounds the error of ``values``, and ``identity_error`` is the
    largest entry of the whitened vectors' covariance less the identity.
    """

    count: int
    origin: np.ndarray
    offset: np.ndarray
    values: np.ndarray
    axes: np.ndarray
    trace: float
    residual: float
    identity_error: float


def usable(vector: Column) -> Column:
    """True for vectors without null or non-finite entries."""
    fine = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v.cast("double")) & (F.abs(v.cast("double")) < float("inf")))
    return F.coalesce(fine, F.lit(False)) & (F.size(vector) > 0)


def _rows_of(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _stack(origin: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _rows_of(batch.column(0), len(origin)) - origin
            parts = [x[i : i + STACK].astype("<f8").tobytes() for i in range(0, len(x), STACK)]
            yield pa.RecordBatch.from_arrays([pa.array(parts, pa.binary())], ["stack"])

    return run


def _summed(stacks: DataFrame, width: int, columns: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all vectors of ``part(rows)``, a ``width x columns`` block.

    Each task adds up its own vectors, and Spark adds up the tasks' sums.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, columns))
        for batch in batches:
            for stack in batch.column(0):
                total += part(np.frombuffer(stack.as_buffer(), dtype="<f8").reshape(-1, width))
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(width), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))], ["row", "part"]
        )

    rows = (
        stacks.mapInArrow(run, "row int, part array<double>")
        .groupBy("row")
        .agg(F.array(*[F.sum(F.get("part", F.lit(i))) for i in range(columns)]).alias("sums"))
        .collect()
    )
    return np.array([r["sums"] for r in sorted(rows, key=lambda r: r["row"])]).reshape(width, columns)


def lower_bound(multiply: Multiply, width: int, rng: np.random.Generator, steps: int = PROBES) -> float:
    """Roughly the least eigenvalue, never below 0: a short Lanczos recurrence."""
    q, before, link = rng.normal(size=width), np.zeros(width), 0.0
    q /= np.linalg.norm(q)
    diagonal, links = [], []
    for _ in range(min(steps, width)):
        v = multiply(q[:, None])[:, 0] - link * before
        diagonal.append(q @ v)
        v -= diagonal[-1] * q
        link = np.linalg.norm(v)
        if link <= 1e-12 * max(diagonal):
            break
        links.append(link)
        before, q = q, v / link
    n = len(diagonal)
    values, vectors = np.linalg.eigh(np.diag(diagonal) + np.diag(links[: n - 1], 1) + np.diag(links[: n - 1], -1))
    return max(0.0, values[0] - link * abs(vectors[-1, 0]))


def filtered(multiply: Multiply, q: np.ndarray, low: float, high: float, top: float, degree: int = DEGREE) -> np.ndarray:
    """A Chebyshev polynomial of the matrix applied to ``q``.

    It stays small on eigenvalues from ``low`` to ``high`` and grows fast above;
    it is scaled to about 1 at ``top``.
    """
    half, centre = (high - low) / 2, (high + low) / 2
    first = scale = half / (top - centre)
    now = (multiply(q) - centre * q) * (scale / half)
    for _ in range(degree - 1):
        following = 1 / (2 / first - scale)
        q, now = now, (multiply(now) - centre * now) * (2 * following / half) - scale * following * q
        scale = following
    return now


def leading_eigenpairs(multiply: Multiply, width: int, wanted: int, seed: int = 3) -> tuple[np.ndarray, np.ndarray, float]:
    """The largest eigenvalues of a positive semidefinite matrix, their unit
    eigenvectors as columns, and the largest remaining residual.

    Filter, orthonormalise, solve within the subspace, and repeat until every
    wanted pair is certified by its residual.
    """
    rng = np.random.default_rng(seed)
    block = min(width, wanted + EXTRA)
    low = lower_bound(multiply, width, rng) if block < width else 0.0
    q = np.linalg.qr(rng.normal(size=(width, block)))[0]
    best = None
    for _ in range(MOST_ROUNDS):
        product = multiply(q)
        inner = q.T @ product
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        q, product = q @ turn, product @ turn
        residual = float(np.linalg.norm(product - q * values, axis=0)[:wanted].max())
        if best is None or residual < best[2]:
            best = (values[:wanted], q[:, :wanted], residual)
        elif residual < 1e3 * CERTIFIED * values[0]:
            break  # rounding allows no more
        if residual <= CERTIFIED * values[0] or block == width:
            break
        high = max(values[-1], 1e-6 * values[0])
        low = min(low, 0.9 * high)
        q = np.linalg.qr(filtered(multiply, q, low, high, values[0]))[0]
    else:
        raise RuntimeError(f"eigenpairs not certified after {MOST_ROUNDS} rounds: residual {best[2]}")
    return best


def fit_whitening(vectors: DataFrame, vector_col: str = "embedding", components: int = 32) -> Whitening | None:
    """Learn the leading ``components`` from all usable vectors.

    Vectors of another length than most are left out, like unusable ones.
    Components without variance are not returned, so equal vectors give none.
    Without any usable vector the result is None. Sums are taken from an
    arbitrary vector, so a large common offset costs no digits.
    """
    column = F.col(vector_col).cast("array<double>")
    rows = vectors.where(usable(F.col(vector_col))).select(column.alias("vector"))
    widths = rows.groupBy(F.size("vector").alias("width")).agg(F.count(F.lit(1)).alias("n"), F.min("vector").alias("origin"))
    most = widths.orderBy(F.desc("n"), "width").first()
    if most is None:
        return None
    width, n, origin = most["width"], most["n"], np.array(most["origin"])
    stacks = staged(rows.where(F.size("vector") == width).mapInArrow(_stack(origin), "stack binary"), "stacks")
    offset = _summed(stacks, width, 1, lambda x: x.sum(axis=0)[:, None])[:, 0] / n

    def multiply(q: np.ndarray) -> np.ndarray:
        def part(x):
            centred = x - offset
            return centred.T @ (centred @ q)

        return _summed(stacks, width, q.shape[1], part) / n

    trace = float(_summed(stacks, width, 1, lambda x: ((x - offset) ** 2).sum(axis=0)[:, None]).sum() / n)
    if trace == 0:
        return Whitening(n, origin, offset, np.empty(0), np.empty((width, 0)), 0.0, 0.0, 0.0)
    values, axes, residual = leading_eigenpairs(multiply, width, min(components, width))
    real = values > 1e-12 * trace
    values, axes = values[real], axes[:, real]
    scaled = axes / np.sqrt(values)
    error = float(np.abs(scaled.T @ multiply(scaled) - np.eye(len(values))).max())
    return Whitening(n, origin, offset, values, axes, trace, residual, error)


def whiten_vectors(vectors: DataFrame, model: Whitening, vector_col: str = "embedding", whitened_col: str = "whitened") -> DataFrame:
    """Usable rows of ``vectors`` with their whitened components, largest variance first.

    Unusable vectors and those of another length than the model's have no row.
    An existing column ``whitened_col`` is replaced.
    """
    kept = [c for c in vectors.columns if c not in (vector_col, whitened_col)]
    rows = vectors.where(usable(F.col(vector_col)) & (F.size(vector_col) == len(model.origin)))
    rows = rows.select(*kept, vector_col, F.col(vector_col).cast("array<double>").alias(whitened_col))
    scaled = model.axes / np.sqrt(model.values)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _rows_of(batch.column(whitened_col), len(model.origin)) - model.origin - model.offset
            made = x @ scaled
            ends = np.arange(len(made) + 1, dtype=np.int32) * made.shape[1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.ListArray.from_arrays(pa.array(ends), pa.array(made.ravel()))], batch.schema.names
            )

    schema = rows.drop(whitened_col).schema
    return rows.mapInArrow(run, T.StructType([*schema.fields, T.StructField(whitened_col, T.ArrayType(T.DoubleType()))]))

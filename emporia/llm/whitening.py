"""Whitening of embeddings by block Golub-Kahan-Lanczos bidiagonalisation.

The centred rows X of all distinct vectors are reduced to a small block
bidiagonal matrix: each turn takes a few directions V, forms XV and XᵀXV in
one pass over the rows, and makes both sides orthogonal to all directions
before (full reorthogonalisation).  The left side has a column entry for every
row of the table, so it is never stored: it is X times a small matrix of
coefficients, and a task rebuilds its part where it needs it.  The singular
values and right vectors of the small matrix give the deviations and the
components.

Rows stay in Spark.  A task sends sums whose size depends on the length of a
vector only, and few tasks add these up before the driver sees them.

Vectors are whole numbers, as :func:`quantised` makes them, so that counts,
sums and distances are exact, repeated vectors are found, and means are taken
off without loss.

Defined results: a row is left out if its vector is null or empty, holds a null
entry, or has another length than most (the longer of two on a tie);
directions without any spread give no component; without rows there are none.
"""

from __future__ import annotations

import decimal
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.sources.staging import stage

#: Directions that one pass over the rows takes on.
BLOCK = 16
#: Tasks that add up the sums of all others.
ADDERS = 4
#: Bytes of vectors in one stored block.
BLOCK_BYTES = 4_000_000


def quantised(df: DataFrame, scale: int, vector: str = "embedding") -> DataFrame:
    """Turns entries into whole multiples of ``1 / scale``, rounded down; a vector with a null or non-finite entry becomes null."""
    bad = F.exists(vector, lambda c: F.coalesce(F.isnan(c) | (F.abs(c) == float("inf")), F.lit(True)))
    whole = F.transform(vector, lambda c: F.floor(c.cast("double") * scale))
    return df.withColumn(vector, F.when(~bad, whole))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """A batch of vectors of whole numbers as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


@dataclass
class Whitening:
    """What the distinct vectors say: their number, sums, components (columns), eigenvalues and total variance."""

    rows: int
    sums: list[int]
    components: np.ndarray
    eigenvalues: np.ndarray
    variance: float
    identity_error: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Vectors less the mean; whole parts go first, so no digits are lost to a large mean."""
        return _centred(x, self.sums, self.rows)


def _centred(x: np.ndarray, sums: list[int], rows: int) -> np.ndarray:
    whole = np.array([s // rows for s in sums], np.int64)
    return (x - whole) - np.array([s % rows / rows for s in sums])


def _total(blocks: DataFrame, width: int, work: Callable[[np.ndarray], np.ndarray], kind: type) -> np.ndarray:
    """``work`` of every stored block, added up over all of them."""
    def partial(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for block in batch.column(0):
                part = work(np.frombuffer(block.as_buffer(), np.int64).reshape(-1, width))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([np.ascontiguousarray(total, kind).tobytes()])], ["total"])

    def added(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(np.frombuffer(x.as_buffer(), kind) for batch in batches for x in batch.column(0))
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["total"])

    parts = blocks.mapInArrow(partial, "total binary").repartition(ADDERS).mapInArrow(added, "total binary").collect()
    return sum(np.frombuffer(r.total, kind) for r in parts)


def _orthogonal(new: np.ndarray, old: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Orthonormal columns for ``new`` beyond ``old``, and what they stand for; directions that ``old`` covers fall away."""
    size = max(np.linalg.norm(new), 1e-300)
    for _ in range(2):
        new = new - old @ (old.T @ new)
    q, s, _ = np.linalg.svd(new, full_matrices=False)
    q = q[:, s > 1e-13 * size]
    q = q - old @ (old.T @ q)
    return np.linalg.qr(q)[0], s


def bidiagonal(product: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]], width: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest ``wanted`` singular values and right vectors of a tall matrix X.

    ``product(v, u)`` gives XᵀXv, (Xu)ᵀXv and (Xv)ᵀXv.  Left directions are kept
    as coefficients ``u`` of X.  The small matrix UᵀXV has blocks on its
    diagonal and the one above.  It ends when the part of the largest vectors
    outside of V is gone in double precision, or V has all directions there are.
    """
    draw = np.random.default_rng(7)
    v_all, u_all, z_all = np.zeros((width, 0)), np.zeros((width, 0)), np.zeros((width, 0))
    v = np.linalg.qr(draw.standard_normal((width, min(BLOCK, width))))[0]
    while True:
        v_all = np.hstack([v_all, v])
        z, across, inner = product(v, u_all)
        # Xv less its share in the left directions so far, made orthonormal.
        inner = inner - across.T @ across
        scale, turned = np.linalg.eigh((inner + inner.T) / 2)
        keep = scale > 1e-26 * max(scale.max(initial=0), np.square(across).sum(), 1e-300)
        turned = turned[:, keep] / np.sqrt(scale[keep])
        u_all = np.hstack([u_all, (v - u_all @ across) @ turned])
        z_all = np.hstack([z_all, (z - z_all @ across) @ turned])
        small = z_all.T @ v_all
        left, values, right = np.linalg.svd(small, full_matrices=False)
        found = v_all @ right.T[:, :wanted]
        outside = z_all - v_all @ (v_all.T @ z_all)
        rest = np.linalg.norm(outside @ left[:, :wanted], axis=0).max(initial=0)
        if v_all.shape[1] >= width or (v_all.shape[1] > wanted and rest <= 1e-14 * values.max(initial=0)):
            return values[:wanted], found
        v, _ = _orthogonal(outside, v_all)
        if v.shape[1] < BLOCK:  # nothing new on this way: go on with directions not seen yet
            more = _orthogonal(draw.standard_normal((width, BLOCK)), np.hstack([v_all, v]))[0]
            v = np.hstack([v, more])
        v = v[:, :min(BLOCK, width - v_all.shape[1])]


def fit(df: DataFrame, components: int, vector: str = "embedding") -> Whitening | None:
    """Components of the distinct vectors of whole numbers of ``df``, or None where there is no vector."""
    distinct = df.select(vector).filter(usable(vector)).distinct()

    def packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(0)
            width = len(column[0]) if len(column) else 1
            step = max(BLOCK_BYTES // (8 * width), 1)
            for i in range(0, len(column), step):
                rows = column.slice(i, step).flatten().to_numpy(zero_copy_only=False).astype(np.int64, copy=False)
                yield pa.RecordBatch.from_arrays([pa.array([rows.tobytes()], pa.binary())], ["block"])

    most = most_common_width(df, vector)
    if most is None:
        return None
    blocks = stage(distinct.filter(F.size(vector) == most).mapInArrow(packed, "block binary"), "vector-blocks")
    first = _total(blocks, most, lambda x: np.concatenate([[len(x)], x.sum(axis=0)]), np.int64)
    rows, sums = int(first[0]), [int(s) for s in first[1:]]

    def product(v: np.ndarray, u: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        def work(x: np.ndarray) -> np.ndarray:
            x = _centred(x, sums, rows)
            xv = x @ v
            return np.concatenate([(x.T @ xv).ravel(), ((x @ u).T @ xv).ravel(), (xv.T @ xv).ravel()])
        total = _total(blocks, most, work, np.float64)
        a, b = most * v.shape[1], u.shape[1] * v.shape[1]
        return total[:a].reshape(most, -1), total[a:a + b].reshape(u.shape[1], v.shape[1]), total[a + b:].reshape(v.shape[1], -1)

    values, vectors = bidiagonal(product, most, min(components, most))
    real = values > 1e-12 * values.max(initial=0)
    values, vectors = values[real], vectors[:, real]
    eigenvalues = values ** 2 / rows
    weights = vectors / np.sqrt(eigenvalues)

    def spread(x: np.ndarray) -> np.ndarray:
        x = _centred(x, sums, rows)
        y = x @ weights
        return np.concatenate([[np.square(x).sum()], (y.T @ y).ravel()])

    last = _total(blocks, most, spread, np.float64) / rows
    error = np.abs(last[1:] - np.eye(len(values)).ravel()).max(initial=0)
    return Whitening(rows, sums, vectors, eigenvalues, float(last[0]), float(error))


def usable(vector: str):
    """Whether a vector has entries and none of them is null."""
    return F.coalesce((F.size(vector) > 0) & ~F.exists(vector, lambda c: c.isNull()), F.lit(False))


def most_common_width(df: DataFrame, vector: str) -> int | None:
    """The length that most usable vectors have."""
    counts = df.filter(usable(vector)).groupBy(F.size(vector).alias("width")).count()
    found = counts.orderBy(F.desc("count"), F.desc("width")).first()
    return found and found.width


def whiten(df: DataFrame, model: Whitening | None, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Each usable row's key, ``whitened`` (one value for every component) and ``deviation``.

    ``deviation`` is the exact sum of squares of ``rows * x - sums``, the
    squared distance from the mean in whole numbers.
    """
    schema = f"`{key}` {df.schema[key].dataType.simpleString()}, whitened array<double>, deviation decimal(38,0)"
    if model is None:
        return df.sparkSession.createDataFrame([], schema)
    n, width = model.rows, len(model.sums)
    whole = np.array([s // n for s in model.sums], np.int64)
    rest = [s % n for s in model.sums]
    weights = model.components / np.sqrt(model.eigenvalues)
    below = sum(r * r for r in rest)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column(1), width)
            near = x - whole
            y = model.centred(x) @ weights
            # Sum of (n * near - rest)^2, from sums that fit whole numbers of 64 bits, joined without a bound.
            squares, mixed = np.square(near).sum(axis=1).tolist(), _dot(near, rest)
            deviation = [decimal.Decimal(n * n * a - 2 * n * b + below) for a, b in zip(squares, mixed)]
            ends = np.arange(0, y.size + 1, max(y.shape[1], 1), dtype=np.int32) if y.shape[1] else np.zeros(len(y) + 1, np.int32)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(pa.array(ends), pa.array(y.ravel())),
                                              pa.array(deviation, pa.decimal128(38, 0))], [key, "whitened", "deviation"])
    return df.filter(usable(vector) & (F.size(vector) == width)).select(key, vector).mapInArrow(run, schema)


def _dot(x: np.ndarray, factors: list[int]) -> list[int]:
    """Exact products of whole numbers: the factors go in parts of 20 bits, so that no sum overflows."""
    parts = [np.array([f >> shift & 0xFFFFF for f in factors], np.int64) for shift in (0, 20, 40)]
    low, middle, high = ((x @ part).tolist() for part in parts)
    return [a + (b << 20) + (c << 40) for a, b, c in zip(low, middle, high)]

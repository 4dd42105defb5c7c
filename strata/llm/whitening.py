"""Whitening of embeddings: directions of falling variance, each scaled to variance one.

Centred rows are reduced to one triangle by QR decompositions, block by block. Householder
reflections make the triangle bidiagonal, differential quotient-difference steps (dqds) find its
singular values, and twisted factorisations the vectors to them. The covariance matrix is never
formed, so small variances keep their digits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.inputs import read_table, stored

#: Entries count in units of 1/256, rounded down, so that sums over any number of rows are exact.
UNITS = 256
#: Rows that one QR decomposition takes.
BLOCK_ROWS = 4_096
EPS = np.finfo(np.float64).eps


@dataclass(frozen=True)
class Whitening:
    """A fitted transform: rows fitted, sums by dimension, unit directions (as columns), their variances and the total."""

    rows: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        return x - self.sums / self.rows

    def transform(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ (self.directions / np.sqrt(self.variances))

    def deviation(self, x: np.ndarray) -> np.ndarray:
        """Squared distance from the mean times the square of the row count, exact; an error beyond 64 bits."""
        furthest = int(np.abs(x).max(initial=0)) * self.rows + int(np.abs(self.sums).max(initial=0))
        if furthest**2 * max(x.shape[1], 1) < 1 << 63:
            return ((self.rows * x - self.sums) ** 2).sum(axis=1)
        # An int64 array takes no larger number, and says so.
        return np.array([sum((self.rows * int(c) - int(s)) ** 2 for c, s in zip(row, self.sums)) for row in x], np.int64)


# ------------------------------------------------------------------ singular vectors of a triangle
def bidiagonal(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(diagonal, superdiagonal, V) of a bidiagonal B with r = U B V', by Householder reflections from both sides."""
    a, n = r.astype(np.float64).copy(), r.shape[1]
    v = np.eye(n)

    def reflector(x: np.ndarray) -> np.ndarray:
        u = x.copy()
        u[0] += np.copysign(np.linalg.norm(x), x[0])
        length = np.linalg.norm(u)
        return u / length if length else u

    for k in range(n):
        u = reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(u, u @ a[k:, k:])
        if k < n - 1:
            w = reflector(a[k, k + 1:])
            a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ w, w)
            v[:, k + 1:] -= 2 * np.outer(v[:, k + 1:] @ w, w)
    return np.diag(a).copy(), np.diag(a, 1).copy(), v


def squared_singular_values(q: np.ndarray, e: np.ndarray) -> np.ndarray:
    """Eigenvalues of B'B, given the squares of B's two diagonals, by dqds steps with safe shifts."""
    done, open_parts = [], [(q.copy(), e.copy(), 0.0)]
    while open_parts:
        q, e, shift = open_parts.pop()
        while len(q) > 1:
            small = np.flatnonzero(e <= EPS**2 * (shift + np.minimum(q[:-1], q[1:])))
            if len(small):
                cut = small[-1] + 1
                open_parts.append((q[:cut], e[:cut - 1], shift))
                q, e = q[cut:], e[cut:]
                continue
            # The smaller eigenvalue of the last two rows bounds the smallest of all from above.
            a, b, c = q[-2], e[-1], q[-1]
            half = (a + b + c) / 2
            tried = a * c / (half + np.sqrt(max(half * half - a * c, 0.0))) if half else 0.0
            for s in (tried * (1 - 1e-3), tried / 2, tried / 16, 0.0):
                new_q, new_e, d = np.empty_like(q), np.empty_like(e), q[0] - s
                for i in range(len(e)):
                    new_q[i] = d + e[i]
                    ratio = q[i + 1] / new_q[i] if new_q[i] else 0.0
                    new_e[i] = e[i] * ratio
                    d = d * ratio - s
                    if d < 0:
                        break
                new_q[-1] = d
                if s == 0.0 or (d >= 0 and new_q.min() >= 0):
                    q, e, shift = np.maximum(new_q, 0.0), new_e, shift + s
                    break
        done.extend(q + shift)
    return np.sort(done)[::-1]


def twisted_vectors(q: np.ndarray, e: np.ndarray, diagonal: np.ndarray, upper: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors of B'B to `values`, as columns.

    B'B less a value is factorised from the top and from the bottom; the two meet, twisted, in the
    row where the remainder is smallest, and the vector grows from there. Vectors to values close
    together start from different rows and are made orthogonal.
    """
    n = len(q)
    diag = q + np.concatenate([[0.0], e])
    off = diagonal[:-1] * upper
    tiny = EPS * EPS * max(diag.max(), np.finfo(float).tiny)
    out = np.zeros((n, 0))
    for place, value in enumerate(values):
        down, up = np.empty(n), np.empty(n)
        down[0], up[-1] = diag[0] - value, diag[-1] - value
        for i in range(1, n):
            down[i] = diag[i] - value - off[i - 1] ** 2 / (down[i - 1] or tiny)
            j = n - 1 - i
            up[j] = diag[j] - value - off[j] ** 2 / (up[j + 1] or tiny)
        remainder = np.abs(down + up - (diag - value))
        close = out[:, np.abs(values[:place] - value) <= 1e-3 * values[0]]
        best = None
        for start in np.argsort(remainder, kind="stable")[: close.shape[1] + 1]:
            z = np.zeros(n)
            z[start] = 1.0
            for i in range(start - 1, -1, -1):
                z[i] = -off[i] * z[i + 1] / (down[i] or tiny)
            for i in range(start + 1, n):
                z[i] = -off[i - 1] * z[i - 1] / (up[i] or tiny)
            z /= np.linalg.norm(z)
            for _ in range(2):
                z -= close @ (close.T @ z)
            left = np.linalg.norm(z)
            if best is None or left > best[0]:
                best = left, z / (left or 1.0)
        out = np.column_stack([out, best[1]])
    return out


def principal(r: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, float]:
    """The `count` largest eigenvalues of r'r that are not zero to rounding, their vectors, and the sum of all."""
    diagonal, upper, v = bidiagonal(r)
    q, e = diagonal**2, upper**2
    values = squared_singular_values(q, e)
    count = min(count, int((values > values[0] * len(q) * EPS).sum())) if values[0] > 0 else 0
    return values[:count], v @ twisted_vectors(q, e, diagonal, upper, values[:count]), float(values.sum())


# ------------------------------------------------------------------ fitting and applying
def in_units(vectors: DataFrame) -> DataFrame:
    """vec_id and x, the entries in whole units, of rows whose vector is not null and finite throughout.

    Vectors of another length than most are left out; of lengths equally common, the longer counts.
    """
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))
    usable = vectors.where(F.forall("embedding", finite) & (F.size("embedding") > 0))
    x = F.transform("embedding", lambda c: F.floor(c.cast("double") * UNITS).cast("long"))
    whole = usable.select("vec_id", x.alias("x"))
    lengths = whole.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).limit(1).collect()
    return whole.where(F.size("x") == (lengths[0]["length"] if lengths else 0))


def _matrix(column: pa.Array) -> np.ndarray:
    """The rows of a list column, all of one length."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _reduced(frame: DataFrame, width: int, centre) -> np.ndarray:
    """One triangle R with R'R = X'X for the centred rows X of a frame, by QR in two levels of tasks."""

    def stacked(batches: Iterator[pa.RecordBatch], rows_of) -> Iterator[pa.RecordBatch]:
        r = np.zeros((0, width))
        for batch in batches:
            rows = rows_of(_matrix(batch.column(0)))
            for at in range(0, len(rows), BLOCK_ROWS):
                r = np.linalg.qr(np.vstack([r, rows[at:at + BLOCK_ROWS]]), mode="r")
        yield pa.RecordBatch.from_pydict({"row": pa.array(list(r), pa.list_(pa.float64()))})

    first = frame.select("x").mapInArrow(lambda b: stacked(b, centre), "row array<double>")
    # So few triangles reach the driver that a million tasks still mean a thousand.
    tasks = max(1, int(np.sqrt(frame.rdd.getNumPartitions())))
    second = first.repartition(tasks).mapInArrow(lambda b: stacked(b, lambda rows: rows), "row array<double>")
    rows = [r["row"] for r in second.collect()]
    r = np.linalg.qr(np.array(rows), mode="r")
    return np.vstack([r, np.zeros((width - len(r), width))])


def fit(distinct: DataFrame, components: int) -> Whitening | None:
    """Learn from the rows of x, each taken once. None without any row. Constant data has no direction."""
    sums = distinct.select(F.posexplode("x")).groupBy("pos").agg(F.count(F.lit(1)).alias("n"), F.sum("col").alias("sum")).orderBy("pos").collect()
    if not sums:
        return None
    n, total = sums[0]["n"], np.array([s["sum"] for s in sums], np.int64)
    r = _reduced(distinct, len(total), lambda x: x - total / n)
    values, directions, trace = principal(r, components)
    return Whitening(n, total, directions, values / n, trace / n)


def identity_error(distinct: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened rows is from the identity, at most, in any entry."""
    k = len(model.variances)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((k, k))
        for batch in batches:
            w = model.transform(_matrix(batch.column(0)))
            held += w.T @ w
        yield pa.RecordBatch.from_pydict({"place": pa.array(range(k * k), pa.int32()), "p": pa.array(held.ravel())})

    summed = distinct.select("x").mapInArrow(products, "place int, p double").groupBy("place").agg(F.sum("p").alias("p")).collect()
    covariance = np.zeros(k * k)
    covariance[[s["place"] for s in summed]] = [s["p"] / model.rows for s in summed]
    return float(np.abs(covariance.reshape(k, k) - np.eye(k)).max(initial=0.0))


def whiten(vectors: DataFrame, components: int = 4) -> DataFrame:
    """Whitened coordinates of every usable vector: a row for each of the first `components` directions.

    vectors has vec_id and embedding; other columns are not looked at. The transform is learnt from
    the distinct vectors, so copies weigh nothing, and applied to all rows, repeated ones and
    those without vec_id too. Rows with a null vector, or with null or infinite entries or NaN in it, are left
    out. Returns vec_id, component (from 1, by falling variance), n (distinct vectors), deviation (see
    `Whitening.deviation`), whitened, explained (share of all variance) and identity_error.
    Directions without variance have no row, so nothing comes of tables that are empty or hold one vector only.
    """
    usable = stored(in_units(vectors), "units")
    distinct = stored(usable.select("x").distinct(), "distinct-units")
    model = fit(distinct, components)
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double"
    if model is None or not len(model.variances):
        return vectors.sparkSession.createDataFrame([], schema + ", identity_error double")
    k, explained = len(model.variances), model.variances / model.total

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1))
            columns = {
                "vec_id": batch.column(0).take(pa.array(np.repeat(np.arange(len(x)), k))),
                "component": pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                "n": pa.array(np.full(len(x) * k, model.rows, np.int64)),
                "deviation": pa.array(np.repeat(model.deviation(x), k)),
                "whitened": pa.array(model.transform(x).ravel()),
                "explained": pa.array(np.tile(explained, len(x))),
            }
            yield pa.RecordBatch.from_pydict(columns)

    rows = usable.select(F.col("vec_id").cast("long"), "x").mapInArrow(apply, schema)
    return rows.withColumn("identity_error", F.lit(identity_error(distinct, model)))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The embeddings along their four directions of largest variance, whitened."""
    return whiten(read_table(spark, data_dir, "embeddings"))

"""Whitening of embeddings: decorrelated components of unit variance.

The vectors' covariance is factored by a Cholesky decomposition that always takes the largest
remaining variance next. One-sided Jacobi rotations then make the columns of the triangular factor
orthogonal: their squared norms are the eigenvalues and the normalised columns the components. The
product of the factor with itself is never formed again, so small eigenvalues keep their accuracy.

Spark finds the distinct vectors, their sums and their centred scatter. Only tables as large as the
square of a vector's length reach the driver.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from .frames import map_arrow, stored

STEPS = 256  # levels for one unit of an entry
LARGEST = 1 << 40  # whole entries are kept within this range, so that their sums are exact
ROWS = 4096


def whole_vectors(column, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Which rows hold a vector of finite entries, and those vectors' entries in whole steps, rounded down.
    Vectors shorter than ``width`` count as 0 in what they lack."""
    sizes = pc.fill_null(pc.list_value_length(column), -1).to_numpy(zero_copy_only=False)
    entries = np.zeros((len(sizes), width))
    entries[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    usable = (sizes >= 0) & np.isfinite(entries).all(1)
    return usable, np.clip(np.floor(STEPS * entries[usable]), -LARGEST, LARGEST).astype(np.int64)


def _parts(batches):
    for batch in batches:
        for at in range(0, len(batch), ROWS):
            yield batch.slice(at, ROWS)


def distinct_vectors(vectors: DataFrame, column: str, width: int) -> DataFrame:
    """Each distinct vector once, as the bytes of its whole entries."""
    def run(batches):
        for part in _parts(batches):
            _, x = whole_vectors(part.column(0), width)
            yield {"x": [row.tobytes() for row in x]}

    return map_arrow(vectors.select(column), run, "x binary").distinct()


def _matrix(part, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(part.column("x").to_pylist()), np.int64).reshape(-1, width)


def vector_sums(distinct: DataFrame, width: int) -> tuple[int, list[int]]:
    """The number of vectors and the exact sum of every dimension."""
    def run(batches):
        total = np.zeros(width + 1, object)
        for part in _parts(batches):
            total += np.append(_matrix(part, width).sum(0), len(part)).astype(object)
        yield {"dimension": range(width + 1), "total": [str(t) for t in total]}

    sums = map_arrow(distinct, run, "dimension int, total string").groupBy("dimension") \
        .agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()  # a row for each dimension
    found = {r["dimension"]: int(r["total"]) for r in sums}
    return found.get(width, 0), [found.get(k, 0) for k in range(width)]


def covariance(distinct: DataFrame, n: int, sums: list[int]) -> np.ndarray:
    """Mean product of the centred dimensions."""
    width, mean = len(sums), np.array([s / n for s in sums])

    def run(batches):
        scatter = np.zeros((width, width))
        for part in _parts(batches):
            centred = _matrix(part, width) - mean
            scatter += centred.T @ centred
        yield {"cell": np.arange(width * width), "value": scatter.ravel()}

    cells = map_arrow(distinct, run, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    out = np.zeros(width * width)
    out[cells["cell"].to_numpy()] = cells["value"].to_numpy()
    return out.reshape(width, width) / n


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """F with F Fᵀ = ``matrix``. Taken in the order of the pivots, the rows of F form a lower triangle; its columns
    are as many as the matrix has independent ones."""
    left, width = np.diag(matrix).copy(), len(matrix)
    columns: list[np.ndarray] = []
    least = left.max(initial=0) * width * np.finfo(float).eps
    while len(columns) < width and left.max() > least:
        pivot = int(left.argmax())
        column = matrix[:, pivot] - sum((c * c[pivot] for c in columns), np.zeros(width))
        column[left == 0] = 0  # pivots taken before
        column /= np.sqrt(column[pivot])
        left = np.maximum(left - column ** 2, 0)
        left[pivot] = 0
        columns.append(column)
    return np.array(columns).reshape(-1, width).T


def orthogonal_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """The factor's columns rotated in pairs until all are orthogonal. A round takes disjoint pairs at once; the rounds
    of a sweep bring every two columns together."""
    columns = factor.T.copy()
    count = len(columns) + len(columns) % 2
    columns = np.concatenate([columns, np.zeros((count - len(columns), columns.shape[1]))])
    order = np.arange(count)
    for _ in range(sweeps):
        largest = 0.0
        for _ in range(count - 1):
            p, q = order[:count // 2], order[:count // 2 - 1:-1]
            a, b = columns[p], columns[q]
            aa, bb, ab = (a * a).sum(1), (b * b).sum(1), (a * b).sum(1)
            scale = np.sqrt(aa * bb)
            cosine = np.divide(np.abs(ab), scale, out=np.zeros_like(ab), where=scale > 0)
            largest = max(largest, cosine.max(initial=0))
            turn = cosine > 1e-16
            zeta = np.divide(bb - aa, 2 * ab, out=np.zeros_like(ab), where=turn)
            tangent = np.where(turn, np.where(zeta < 0, -1, 1) / (np.abs(zeta) + np.hypot(1, zeta)), 0)
            c = 1 / np.hypot(1, tangent)
            s = c * tangent
            columns[p], columns[q] = c[:, None] * a - s[:, None] * b, s[:, None] * a + c[:, None] * b
            order = np.concatenate([order[:1], order[-1:], order[1:-1]])
        if largest < 1e-15 * len(columns):
            break
    return columns.T


@dataclass
class Whitening:
    """``components`` holds unit vectors as columns, by falling eigenvalue. There are fewer than dimensions where the
    vectors vary in fewer directions."""
    n: int
    sums: list[int]
    covariance: np.ndarray
    eigenvalues: np.ndarray
    components: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        return self.eigenvalues / np.trace(self.covariance)

    def identity_error(self, count: int) -> float:
        """How far the covariance of the first ``count`` whitened values is from the identity, at most."""
        scaled = self.components[:, :count] / np.sqrt(self.eigenvalues[:count])
        return float(np.abs(scaled.T @ self.covariance @ scaled - np.eye(scaled.shape[1])).max(initial=0))


def fit(vectors: DataFrame, column: str = "embedding") -> Whitening:
    """Learn from every distinct vector once, so that copies don't weigh more.

    Entries count in whole steps of 1 / STEPS, rounded down. Null vectors and those with null or infinite entries or NaN
    are left out. A table without vectors, or with one distinct vector, gives no components."""
    width = vectors.agg(F.max(F.size(column))).first()[0] or 0
    if width < 1:
        return Whitening(0, [], np.zeros((0, 0)), np.zeros(0), np.zeros((0, 0)))
    distinct = stored(distinct_vectors(vectors, column, width), "distinct-vectors")
    n, sums = vector_sums(distinct, width)
    if n == 0:
        return Whitening(0, sums, np.zeros((width, width)), np.zeros(0), np.zeros((width, 0)))
    scatter = covariance(distinct, n, sums)
    rotated = orthogonal_columns(pivoted_cholesky(scatter))
    norms = np.linalg.norm(rotated, axis=0)
    order = np.argsort(-norms, kind="stable")
    order = order[norms[order] > 0]
    return Whitening(n, sums, scatter, norms[order] ** 2, rotated[:, order] / norms[order])


def whiten(vectors: DataFrame, model: Whitening, components: int, column: str = "embedding") -> DataFrame:
    """A row for every usable vector of ``vectors`` and each of the first ``components``: vec_id, component (from 1), whitened, and
    deviation, the sum over dimensions of the squared difference between n times the vector and the sums. It is exact, and null
    where it doesn't fit a long. Vectors are left out as in ``fit``; repeated rows each get their own."""
    width, count = len(model.sums), min(components, len(model.eigenvalues))
    mean = np.array([s / max(1, model.n) for s in model.sums])
    turned = model.components[:, :count] / np.sqrt(model.eigenvalues[:count])
    wrapped = np.array([s & (1 << 64) - 1 for s in model.sums], np.uint64)

    def run(batches):
        for part in _parts(batches):
            usable, x = whole_vectors(part.column("vector"), width)
            centred = x - mean
            # Whole numbers wrap around at 64 bits, so the sum is right whenever it fits.
            apart = x.astype(np.uint64) * np.uint64(model.n & (1 << 64) - 1) - wrapped
            exact = (apart * apart).sum(1, dtype=np.uint64).astype(np.int64).astype(object)
            exact[((model.n * centred) ** 2).sum(1) >= 2.0 ** 63] = None
            ids = part.column("vec_id").filter(usable).to_pylist()
            yield {"vec_id": [i for i in ids for _ in range(count)], "component": np.tile(np.arange(1, count + 1), len(x)),
                   "deviation": np.repeat(exact, count).tolist(), "whitened": (centred @ turned).ravel()}

    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col(column).alias("vector"))
    if not count:
        rows = rows.limit(0)
    return map_arrow(rows, run, "vec_id long, component int, deviation long, whitened double")

"""Whitened principal components of vectors, by Chebyshev-filtered subspace iteration.

The covariance V is never built. Each pass over the vectors multiplies it with
a narrow block of columns: every task centres its vectors x and sums
x (xᵀ Q), and Spark adds the tasks' sums up. A polynomial of V, evaluated by the
Chebyshev recurrence, damps the part of the spectrum that isn't wanted; QR and
a Rayleigh-Ritz step then give the components of the block. This goes on until
their residuals certify them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from reelkit.session import write_and_reread

COMPONENTS = 32
#: Degree of the filter, passes that bound the spectrum, and filters after which the iteration is given up.
DEGREE, BOUND_PASSES, MAX_FILTERS = 8, 12, 200
#: The largest residual ‖Vq - eq‖ of a certified component, as a share of the largest eigenvalue.
TOLERANCE = 1e-13
#: The driver adds up the sums of so many tasks; those of more are added up in as many groups first.
ADDED_BY_DRIVER = 64


def _scaled(vectors: pa.ListArray, n: int, sums: np.ndarray) -> np.ndarray:
    """n times the centred vectors: exact where the entries are whole numbers."""
    return vectors.flatten().to_numpy().reshape(-1, len(sums)) * n - sums


def _packed(values: np.ndarray | int) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([np.asarray(values, float).tobytes() if np.ndim(values) else b""])], ["sums"])


class Vectors:
    """Vectors of one length on shared storage, with their number and sums."""

    def __init__(self, rows: DataFrame):
        """``rows`` has the column ``x``: arrays without missing entries. Only those of the most common length stay."""
        common = rows.groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
        self.n, self.d = (common["count"], common["d"]) if common else (0, 0)
        self.rows = rows.where(F.size("x") == self.d)
        places = self.rows.select(F.posexplode("x").alias("i", "x")).groupBy("i").agg(F.sum("x").alias("s"))
        self.sums = np.array([r.s for r in places.orderBy("i").collect()])
        self.trace, self.tasks = 0.0, self.rows.rdd.getNumPartitions()

    def moments(self, right: np.ndarray, left: np.ndarray | None = None) -> np.ndarray:
        """One pass: leftᵀ V right, or V right. Also notes V's trace."""
        n, sums = self.n, self.sums
        shape = (self.d if left is None else left.shape[1], right.shape[1])

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, squares = np.zeros(shape), 0.0
            for batch in batches:
                x = _scaled(batch.column(0), n, sums) / n
                total += (x if left is None else x @ left).T @ (x @ right)
                squares += float(np.einsum("ij,ij->", x, x))
            yield _packed(np.append(total, squares))

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield _packed(sum(np.frombuffer(part.as_py()) for batch in batches for part in batch.column(0)))

        parts = self.rows.select("x").mapInArrow(run, "sums binary")
        if self.tasks > ADDED_BY_DRIVER:
            parts = parts.repartition(ADDED_BY_DRIVER).mapInArrow(add, "sums binary")
        total = sum(np.frombuffer(part.sums) for part in parts.collect() if part.sums) / n
        self.trace = float(total[-1])
        return total[:-1].reshape(shape)


def least_eigenvalue(vectors: Vectors, passes: int, rng: np.random.Generator) -> float:
    """A value below V's spectrum, or close to its lower end, by Lanczos steps."""
    basis, diagonal, beside = [rng.normal(size=vectors.d)], [], []
    basis[0] /= np.linalg.norm(basis[0])
    for _ in range(min(passes, vectors.d)):
        image = vectors.moments(basis[-1][:, None])[:, 0]
        diagonal.append(image @ basis[-1])
        for _ in range(2):
            image -= np.array(basis).T @ (np.array(basis) @ image)
        beside.append(np.linalg.norm(image))
        if beside[-1] <= 1e-12 * vectors.trace:
            break
        basis.append(image / beside[-1])
    inner = beside[:len(diagonal) - 1]
    values, shapes = np.linalg.eigh(np.diag(diagonal) + np.diag(inner, 1) + np.diag(inner, -1))
    return max(0.0, values[0] - abs(beside[len(diagonal) - 1] * shapes[-1, 0]))


def principal_components(vectors: Vectors, k: int = COMPONENTS, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The k largest eigenvalues of the covariance, falling, and their unit eigenvectors as columns.

    Eigenvalues that are zero but for rounding are left out. Raises
    ArithmeticError where the residuals don't fall below TOLERANCE.
    """
    rng = np.random.default_rng(seed)
    width = min(vectors.d, k + max(8, k // 2))
    block = np.linalg.qr(rng.normal(size=(vectors.d, width)))[0]
    low = least_eigenvalue(vectors, BOUND_PASSES, rng) if width < vectors.d else 0.0
    for _ in range(MAX_FILTERS):
        image = vectors.moments(block)
        inner = block.T @ image
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        if np.linalg.norm(image - block * values, axis=0)[:k].max() <= TOLERANCE * values[0]:
            kept = values[:k] > 1e-12 * values[0]
            return values[:k][kept], block[:, :k][:, kept]
        block = _damped(vectors, block, image, min(low, 0.999 * values[-1]), values[-1], values[0])
    raise ArithmeticError(f"the components didn't reach a residual of {TOLERANCE} in {MAX_FILTERS} filters")


def _damped(vectors: Vectors, block: np.ndarray, image: np.ndarray, low: float, high: float, top: float) -> np.ndarray:
    """A basis of p(V) block, with p the Chebyshev polynomial that is small from ``low`` to ``high`` and 1 at ``top``."""
    centre, half = (low + high) / 2, (high - low) / 2
    scale = first = half / (top - centre)
    before, now = block, (image - centre * block) * scale / half
    for _ in range(DEGREE - 1):
        after = 1 / (2 / first - scale)
        before, now = now, 2 * after / half * (vectors.moments(now) - centre * now) - scale * after * before
        scale = after
    return np.linalg.qr(now)[0]


def _square_sums(scaled: np.ndarray) -> list:
    """Sums of squares along rows, exact for whole numbers of any size."""
    if scaled.dtype.kind == "i" and len(scaled) and float(np.abs(scaled).max()) ** 2 * scaled.shape[1] >= 2 ** 62:
        scaled = scaled.astype(object)
    return np.sum(scaled * scaled, axis=1).tolist()


def whiten(embeddings: DataFrame, k: int = COMPONENTS, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Each vector on the k principal components of all, scaled to unit variance.

    Returns (id, component int, n, deviation, whitened, explained,
    identity_error), a row for each vector and component, components from 1 by
    falling variance. ``n`` is the number of vectors, ``deviation`` the sum of
    squares of n times the centred vector (a decimal, exact, where entries are
    whole numbers), ``explained`` the component's share of all variance and
    ``identity_error`` the largest entry of the whitened vectors' covariance
    less the identity.

    Vectors that are null, empty or hold null or non-finite entries are left
    out, as are those of another length than the most common one. Components
    without variance have no rows, so equal vectors, a single one or none give
    an empty result. Rows that repeat an id count each.
    """
    whole = isinstance(embeddings.schema[vector_col].dataType.elementType, IntegralType)
    entry = "bigint" if whole else "double"
    sound = F.forall("x", lambda c: c.isNotNull() & ~F.isnan(c.cast("double")) & (F.abs(c.cast("double")) < float("inf")))
    kind = embeddings.schema[id_col].dataType.simpleString()
    vectors = Vectors(write_and_reread(
        embeddings.select(F.col(id_col).alias("id"), F.col(vector_col).cast(f"array<{entry}>").alias("x"))
        .where((F.size("x") > 0) & sound), "whitening"))
    schema = (f"`{id_col}` {kind}, component int, n bigint, deviation {'string' if whole else 'double'}, "
              "whitened double, explained double, identity_error double")
    exact = F.col("deviation").cast("decimal(38,0)" if whole else "double")
    values, axes = principal_components(vectors, k) if vectors.n else (np.zeros(0), np.zeros((0, 0)))
    if not len(values):
        return embeddings.sparkSession.createDataFrame([], schema).withColumn("deviation", exact)
    scale, n, sums = axes / np.sqrt(values), vectors.n, vectors.sums
    error = float(np.abs(vectors.moments(scale, scale) - np.eye(len(values))).max())
    explained, width = values / vectors.trace, len(values)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, m = _scaled(batch.column(1), n, sums), batch.num_rows
            row, component = np.repeat(np.arange(m), width), np.tile(np.arange(width), m)
            deviation = pa.array(list(map(str, _square_sums(x))) if whole else _square_sums(x))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), pa.array((component + 1).astype(np.int32)), pa.array(np.full(m * width, n)),
                 deviation.take(pa.array(row)), pa.array((x / n @ scale).ravel()), pa.array(explained[component]),
                 pa.array(np.full(m * width, error))],
                [id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.rows.select("id", "x").mapInArrow(run, schema).withColumn("deviation", exact)

"""Principal components and whitening of vectors by Golub-Kahan-Lanczos bidiagonalisation.

Let X be the centred vectors as rows. From a random start V the method alternates products X V and
Xᵀ U over all rows, makes each result orthonormal to all earlier ones (full reorthogonalisation), and
so turns X into a small bidiagonal matrix B with X V = U B. The singular values of B are those of X,
and its right singular vectors lead from V to the principal components.

It works on blocks of several vectors, which makes B bidiagonal by blocks and needs ``STEPS`` passes
over the rows however long the vectors are. U is as long as the table and never stored: as U = X P,
its small factor P is kept instead, and one pass forms both products in turn for every row. So the
driver holds matrices as wide as a vector is long, and never a row.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

STEPS = 8
#: Directions whose deviation is a smaller share of the largest one count as constant.
LEAST = 1e-7


@dataclass(frozen=True)
class Whitening:
    """What a fit found: ``components`` are columns, in falling order of their ``deviations``."""

    rows: int
    sums: list  # of every entry over all rows; exact where the entries are whole numbers
    mean: np.ndarray
    components: np.ndarray
    deviations: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The share of each component in the variance of all entries."""
        return self.deviations**2 / self.total_variance


def matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length as rows."""
    return np.asarray(column.flatten(), float).reshape(len(column), -1)


def usable_vectors(rows: DataFrame, vector: str) -> DataFrame:
    """The rows whose vector has only finite entries and the length that most such vectors have."""
    entry_fits = lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < math.inf)
    finite = rows.where(F.coalesce((F.size(vector) > 0) & F.forall(vector, entry_fits), F.lit(False)))
    common = finite.groupBy(F.size(vector).alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    return finite.where(F.size(vector) == (common["width"] if common else 0))


def summed(rows: DataFrame, vector: str, part: Callable[[np.ndarray], np.ndarray], shape: tuple[int, ...]) -> np.ndarray:
    """The sum of ``part`` over all vectors, added up in the tasks and then by Spark for each entry."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            if batch.num_rows:
                total += part(matrix(batch[0]))
        yield pa.record_batch({"at": np.arange(total.size, dtype=np.int32), "x": total.ravel()})

    entries = rows.select(vector).mapInArrow(run, "at int, x double").groupBy("at").agg(F.sum("x").alias("x"))
    total = np.zeros(shape)
    for r in entries.collect():
        total.flat[r["at"]] = r["x"]
    return total


def _orthonormal(columns: np.ndarray, against: np.ndarray) -> np.ndarray:
    """``columns`` without their part in ``against``, as an orthonormal basis of what is left."""
    least = 1e-9 * np.linalg.norm(columns)
    for _ in range(2):
        columns = columns - against @ (against.T @ columns)
    basis, sizes, _ = np.linalg.svd(columns, full_matrices=False)
    basis = basis[:, sizes > least]
    return np.linalg.qr(basis - against @ (against.T @ basis))[0] if basis.size else basis


def fit(rows: DataFrame, vector: str, components: int = 32, seed: int = 1) -> Whitening | None:
    """The ``components`` leading principal components of all vectors; fewer if no more vary.

    ``rows`` comes from :func:`usable_vectors`, best from a stored table, as it is read ``STEPS`` + 1
    times; its vectors must have one length. Returns None without a row.
    """
    sums = rows.select(F.posexplode(vector).alias("at", "x")).groupBy("at").agg(F.sum("x").alias("x"), F.count("x").alias("n")).orderBy("at").collect()
    if not sums:
        return None
    n, width = sums[0]["n"], len(sums)
    if any(r["n"] != n for r in sums):
        raise ValueError("the vectors have different lengths")
    mean = np.array([r["x"] / n for r in sums])
    block = math.ceil(width / STEPS)
    rng = np.random.default_rng(seed)
    v = np.empty((width, 0))  # orthonormal right vectors, then the factors of the left ones and their images XᵀU
    p, image = np.empty((width, 0)), np.empty((width, 0))
    b = np.zeros((0, 0))
    new = _orthonormal(rng.standard_normal((width, block)), v)
    while new.shape[1]:
        def products(x: np.ndarray, new: np.ndarray = new) -> np.ndarray:
            x = x - mean
            u = x @ new
            return np.vstack([x.T @ u, u.T @ u])

        both = summed(rows, vector, products, (width + new.shape[1], new.shape[1]))
        pulled, gram = both[:width], both[width:]
        above = p.T @ pulled  # the part of X new in earlier left vectors
        size, turn = np.linalg.eigh(gram - above.T @ above)
        real = size > (LEAST**2) * max(gram.max(), np.square(b).sum(0).max(initial=0))
        below = np.sqrt(size[real])[:, None] * turn[:, real].T
        back = turn[:, real] / np.sqrt(size[real])
        u, image_u = (new - p @ above) @ back, (pulled - image @ above) @ back
        b = np.block([[b, above], [np.zeros((len(below), b.shape[1])), below]])
        v, p, image = np.hstack([v, new]), np.hstack([p, u]), np.hstack([image, image_u])
        # The next right vectors; random ones fill the block where a subspace is exhausted.
        new = _orthonormal(image_u, v)
        wanted = min(block, width - v.shape[1]) - new.shape[1]
        if wanted > 0:
            new = np.hstack([new, _orthonormal(rng.standard_normal((width, wanted)), np.hstack([v, new]))])
    _, singular, right = np.linalg.svd(b)
    singular = singular[: min(components, width)]
    singular = singular[singular > LEAST * singular.max(initial=0)]
    return Whitening(n, [r["x"] for r in sums], mean, v @ right.T[:, : len(singular)], singular / math.sqrt(n), float(np.square(b).sum() / n))


def whitened(rows: DataFrame, vector: str, model: Whitening, into: str = "whitened") -> DataFrame:
    """Add the vectors' coordinates on the components, scaled to a deviation of one."""
    scale = model.components / model.deviations
    mean = model.mean

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = ((matrix(batch[vector]) - mean) @ scale).ravel() if batch.num_rows else np.empty(0)
            lists = pa.ListArray.from_arrays(np.arange(batch.num_rows + 1, dtype=np.int32) * scale.shape[1], flat)
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, into])

    kept = rows.drop(into)
    return kept.mapInArrow(run, StructType([*kept.schema, StructField(into, ArrayType(DoubleType()))]))


def identity_error(rows: DataFrame, vector: str) -> float:
    """The largest absolute entry of the vectors' covariance less the identity."""
    first = rows.select(F.size(vector)).first()
    if not first or not first[0]:
        return 0.0
    width = first[0]

    def moments(x: np.ndarray) -> np.ndarray:
        return np.vstack([x.T @ x, x.sum(0), np.full(width, len(x))])

    total = summed(rows, vector, moments, (width + 2, width))
    n, mean = total[-1, 0], total[-2] / total[-1, 0]
    return float(np.abs(total[:width] / n - np.outer(mean, mean) - np.eye(width)).max())

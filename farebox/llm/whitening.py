"""Whitening of vectors with shifted CholeskyQR.

The centred rows X are orthogonalised without ever being gathered: a pass over all rows adds up the Gram
matrix of the rows as they stand, its Cholesky factor R goes to the tasks, and in the next pass they
solve each row against it, so that rows grow more orthogonal with every pass. The first Gram matrix is shifted by a
small multiple of the identity, which keeps its factor stable where columns nearly depend on each other.
The product of all factors is the R of X = QR, and the singular values and vectors of this small matrix
are those of X. Forming the covariance once and splitting it would square its condition instead.

Only matrices of (width, width) reach the driver, whatever the number of rows.

Defined cases: rows whose vector is NULL, empty, of another length than most, or holds a NULL or
non-finite entry take no part. Repeated rows count as often as they occur. A component without variance,
as all are for equal vectors or a single one, has whitened values of NULL. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.llm.text import replaced
from farebox.llm.vectors import common_width, finite_vectors

PASSES = 3
#: Rows that a task turns into doubles at a time.
BLOCK_ROWS = 8192


class Whitening(NamedTuple):
    """What the fit learns: ``components`` holds a unit vector in each column, by falling variance."""

    rows: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """Centred vectors on the components, each divided by its deviation."""
        with np.errstate(divide="ignore", invalid="ignore"):
            return centred(vectors, self.rows, self.sums) @ self.components / np.sqrt(self.variances)


def centred(vectors: np.ndarray, rows: int, sums: np.ndarray) -> np.ndarray:
    return vectors - sums / rows


def added_up(rows: DataFrame, vector: str, width: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part`` over blocks of all vectors; every task sends one partial sum."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                found = part(finite_vectors(batch.column(0).slice(start, BLOCK_ROWS), width)[1])
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["cell", "value"])

    cells = rows.select(vector).mapInArrow(run, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    return np.array([cell.value for cell in cells.orderBy("cell").collect()])


def gram(rows: np.ndarray) -> np.ndarray:
    return rows.T @ rows


def solve(factors: list[np.ndarray], rows: np.ndarray) -> np.ndarray:
    """Rows times the inverse of each factor in turn."""
    for factor in factors:
        rows = np.linalg.solve(factor.T, rows.T).T
    return rows


def fit(rows: DataFrame, vector: str, width: int) -> Whitening | None:
    """The components of all usable vectors, or None if there is none."""
    first = added_up(rows, vector, width, lambda x: np.concatenate(([len(x)], x.sum(axis=0)))) if width else np.zeros(0)
    if not len(first) or not first[0]:
        return None
    count, sums = int(first[0]), first[1:]
    factors: list[np.ndarray] = []
    for _ in range(PASSES):
        known = list(factors)
        square = added_up(rows, vector, width, lambda x: gram(solve(known, centred(x, count, sums)))).reshape(width, width)
        if not factors:
            total = float(np.trace(square)) / count
            if not total:
                return Whitening(count, sums, np.eye(width), np.zeros(width), 0.0)
        shift = 11 * (count * width + width * (width + 1)) * np.finfo(float).eps / 2 * np.trace(square)
        factors.append(triangle(square, 0.0 if factors else shift))
    known = list(factors)
    left = added_up(rows, vector, width, lambda x: gram(solve(known, centred(x, count, sums)))).reshape(width, width)
    # Where columns depend on each other, the rows keep directions of length 0; the root of the last
    # Gram matrix accounts for them, and is the identity otherwise.
    lengths, turned = np.linalg.eigh(left)
    whole = np.sqrt(np.maximum(lengths, 0))[:, None] * turned.T
    for factor in reversed(factors):
        whole = whole @ factor
    _, sizes, components = np.linalg.svd(whole)
    sizes[sizes <= sizes[0] * width * np.finfo(float).eps * 16] = 0
    return Whitening(count, sums, components.T, sizes ** 2 / count, total)


def triangle(square: np.ndarray, shift: float) -> np.ndarray:
    """The upper Cholesky factor, with as much shift as it takes."""
    while True:
        try:
            return np.linalg.cholesky(square + shift * np.eye(len(square))).T
        except np.linalg.LinAlgError:
            shift = max(shift * 10, np.finfo(float).eps * float(np.trace(square)))


def whiten(rows: DataFrame, learnt: Whitening, vector: str, width: int, components: int, output: str = "whitened") -> DataFrame:
    """The usable rows with an array of whitened values; a column of that name is replaced."""
    few = learnt._replace(components=learnt.components[:, :components], variances=learnt.variances[:components])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                block = batch.slice(start, BLOCK_ROWS)
                places, vectors = finite_vectors(block.column(vector), width)
                values = few.apply(vectors).ravel()
                flat = pa.array(values, mask=~np.isfinite(values))
                ends = pa.array(np.arange(len(places) + 1) * few.components.shape[1], pa.int32())
                yield replaced(block.take(pa.array(places)), **{output: pa.ListArray.from_arrays(ends, flat)})

    kept = [f for f in rows.schema if f.name != output]
    schema = T.StructType([*kept, T.StructField(output, T.ArrayType(T.DoubleType()))])
    return rows.select(*[f"`{f.name}`" for f in kept]).mapInArrow(run, schema)


def identity_error(rows: DataFrame, learnt: Whitening, vector: str, width: int, components: int) -> float | None:
    """How far the covariance of the whitened values is from the identity, at its worst entry."""
    use = min(components, int((learnt.variances > 0).sum()))
    if not use:
        return None
    few = learnt._replace(components=learnt.components[:, :use], variances=learnt.variances[:use])
    square = added_up(rows, vector, width, lambda x: gram(few.apply(x))).reshape(use, use)
    return float(np.abs(square / learnt.rows - np.eye(use)).max())


def whole_steps(vector: str) -> F.Column:
    """Entries in steps of 1/1024, moved by 100,000 so that all are positive; an entry beyond 2**43 has no
    exact double then and counts as not finite."""
    return F.transform(vector, lambda c: F.when(F.abs(c.cast("double")) < 2.0 ** 43, F.floor(c.cast("double") * 1024) + 100_000))


def embedding_components(spark: SparkSession, data_dir: str, components: int = 8) -> DataFrame:
    """Every embedding on the first components: one row each, with the vector's squared deviation from the
    mean (times the squared number of rows, so that it is a whole number; NULL beyond a long)."""
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", whole_steps("embedding").alias("x"))
    width = common_width(rows, "x")
    learnt = fit(rows, "x", width)
    if learnt is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    error = identity_error(rows, learnt, "x", width, components)
    shares = learnt.variances[:components] / learnt.total_variance if learnt.total_variance else [None] * components

    def exact(value: F.Column | int) -> F.Column:
        return (value if isinstance(value, F.Column) else F.lit(value)).cast("decimal(19,0)")

    sums = F.array(*[exact(int(s)) for s in learnt.sums])
    apart = F.zip_with("x", sums, lambda x, s: (exact(x) * exact(learnt.rows) - s).try_cast("decimal(19,0)"))
    deviation = F.aggregate(apart, F.lit(0).cast("decimal(38,0)"), lambda total, d: (total + d * d).try_cast("decimal(38,0)"))
    values = whiten(rows, learnt, "x", width, components).select("vec_id", deviation.try_cast("long").alias("deviation"), F.posexplode("whitened").alias("place", "whitened"))
    explained = F.array(*[F.lit(None if s is None else float(s)).cast("double") for s in shares])
    return values.select(
        F.col("vec_id").cast("long").alias("vec_id"), (F.col("place") + 1).alias("component"), F.lit(learnt.rows).cast("long").alias("n"), "deviation", "whitened",
        F.element_at(explained, F.col("place") + 1).alias("explained"), F.lit(error).cast("double").alias("identity_error"))

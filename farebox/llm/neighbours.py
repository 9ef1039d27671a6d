"""Nearest neighbours by inner product with cross-polytope hashing.

A fast pseudo-rotation (three rounds of random signs and a Hadamard transform) turns each unit vector,
and its signed axis of greatest value is its bucket; each table has a rotation of its own. A query looks
into the buckets of its own greatest signed axes, best first. How many it takes is measured: for a
sample of queries the true neighbours are found by brute force over all vectors, and the number of
buckets is the least that covers the wanted share of them. Candidates are ranked by exact inner products.

To serve any lengths, a vector gets one more coordinate that brings all to the same length; queries
have zero there, so the order of inner products stays. Buckets are met in tiles of bounded size.
NULL, empty and zero vectors, those with a NULL or non-finite component, and those of another length
than most take no part. Equal scores go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

TILE_VECTORS, TILE_QUERIES = 20_000, 5_000


class Rotations:
    """Seeded pseudo-rotations; ``axes`` gives every table's rotated coordinates."""

    def __init__(self, width: int, longest: float, tables: int, seed: int = 1):
        self.size = 1 << width.bit_length()  # room for one more coordinate
        self.longest, self.tables = longest, tables
        self.signs = np.random.default_rng(seed).choice([-1.0, 1.0], (tables, 3, self.size))

    def axes(self, vectors: np.ndarray, query: bool) -> np.ndarray:
        """(tables, rows, 2 * size): the signed coordinates of unit vectors."""
        lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
        start = np.zeros((len(vectors), self.size))
        start[:, :vectors.shape[1]] = vectors / (lengths if query else self.longest)
        if not query:
            start[:, vectors.shape[1]] = np.sqrt(np.maximum(0, 1 - (lengths[:, 0] / self.longest) ** 2))
        turned = np.empty((self.tables, len(vectors), self.size))
        for table in range(self.tables):
            x = start
            for signs in self.signs[table]:
                x = hadamard(x * signs)
            turned[table] = x
        return np.concatenate((turned, -turned), axis=2)


def hadamard(x: np.ndarray) -> np.ndarray:
    """The normalised Walsh-Hadamard transform of each row."""
    rows, size = x.shape
    step = 1
    while step < size:
        x = x.reshape(rows, -1, 2, step)
        x = np.stack((x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]), axis=2).reshape(rows, size)
        step *= 2
    return x / np.sqrt(size)


def matrix(column: pd.Series | list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.float64).reshape(len(column), -1)


def best(ids: np.ndarray, vectors: np.ndarray, own: int, query: np.ndarray, rough: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k greatest inner products of a query, ties to the smaller id. ``rough`` are the products of
    a matrix product, whose last digits depend on the place in the matrix; near the limit they are
    worked out again so that equal vectors score equally."""
    rough = np.where(ids == own, -np.inf, rough)
    limit = np.partition(rough, len(rough) - k)[len(rough) - k] if len(rough) > k else -np.inf
    near = np.flatnonzero((rough >= limit - 1e-9 * max(1.0, abs(limit)) if np.isfinite(limit) else rough > -np.inf) & (ids != own))
    scores = (vectors[near] * query).sum(axis=1)
    order = np.lexsort((ids[near], -scores))[:k]
    return ids[near][order], scores[order]


def packed_vectors(rows: DataFrame, key: str, vector: str) -> DataFrame:
    """(id, vector as bytes of doubles, length) of all rows that take part."""
    numbers = F.transform(vector, lambda x: x.cast("double"))
    usable = rows.where(F.col(key).isNotNull() & (F.size(vector) > 0)).select(F.col(key).cast("long").alias("id"), numbers.alias("v"))
    usable = usable.where(F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0))
    width = usable.groupBy(F.size("v").alias("width")).count().orderBy(F.desc("count"), "width").first()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [np.asarray(v, np.float64) for v in batch.column("v").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([v.tobytes() for v in values], pa.binary()),
                 pa.array([float(np.linalg.norm(v)) for v in values], pa.float64())], names=["id", "v", "length"])

    return usable.where(F.size("v") == (width.width if width else 0)).mapInArrow(pack, "id long, v binary, length double")


def nearest_of_all(vectors: DataFrame, queries: list, k: int) -> DataFrame:
    """Brute force for a few queries: the k nearest of every batch, then of all."""
    own, asked = np.array([q.id for q in queries]), matrix([q.v for q in queries])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, values = batch.column("id").to_numpy(), matrix(batch.column("v").to_pylist())
            rough = asked @ values.T
            at = {int(x): i for i, x in enumerate(ids)}
            for i, query in enumerate(asked):
                found, scores = best(ids, values, own[i], query, rough[i], k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(found), own[i])), pa.array(found), pa.array(scores),
                     pa.array([values[at[int(x)]].tobytes() for x in found], pa.binary())], names=["query_id", "vec_id", "score", "v"])

    return top(vectors.mapInArrow(run, "query_id long, vec_id long, score double, v binary"), k)


def top(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def measure_probes(vectors: DataFrame, queries: DataFrame, turn: Rotations, k: int, recall: float, sample: int) -> int:
    """The number of buckets for each query and table with which the sample reaches the recall."""
    asked = queries.orderBy(F.xxhash64("id"), "id").limit(sample).collect()
    true = nearest_of_all(vectors, asked, k).collect() if asked else []  # sample * k rows
    if not true:
        return 1
    order = {q.id: i for i, q in enumerate(asked)}
    seen = np.argsort(np.argsort(-turn.axes(matrix([q.v for q in asked]), True), axis=2), axis=2)  # place of each bucket
    bucket = turn.axes(matrix([t.v for t in true]), False).argmax(axis=2)
    row = np.array([order[t.query_id] for t in true])
    first = np.min([seen[table, row, bucket[table]] for table in range(turn.tables)], axis=0)
    return int(np.quantile(first, recall, method="higher")) + 1


def search(rows: DataFrame, is_query: F.Column, k: int = 20, tables: int = 8, recall: float = 0.96, sample: int = 200,
           key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The k nearest rows of every query row: query_id, rank, vec_id, score."""
    rows = rows.select(key, vector, is_query.alias("_query"))
    vectors = packed_vectors(rows, key, vector).dropDuplicates(["id"])
    queries = packed_vectors(rows.where("_query"), key, vector).dropDuplicates(["id"])
    shape = vectors.agg(F.max(F.octet_length("v")), F.max("length")).first()
    turn = Rotations((shape[0] or 8) // 8, shape[1] or 1.0, tables)
    probes = measure_probes(vectors, queries, turn, k, recall, sample)

    def into_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = turn.axes(matrix(batch.column("v").to_pylist()), False).argmax(axis=2)
                for table in range(tables):
                    yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("v"), pa.array(found[table] + table * 2 * turn.size)],
                                                     names=["id", "v", "bucket"])

    indexed = vectors.mapInArrow(into_buckets, "id long, v binary, bucket long")
    held = np.zeros(tables * 2 * turn.size, np.int64)
    for row in indexed.groupBy("bucket").count().collect():  # a row for each bucket
        held[row.bucket] = row["count"]
    parts = np.maximum(1, -(-held // TILE_VECTORS))

    def to_probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every query with its buckets: the measured number, and more while they hold too few vectors."""
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, packed = batch.column("id"), batch.column("v")
            order = np.argsort(-turn.axes(matrix(packed.to_pylist()), True), axis=2)
            for table in range(tables):
                buckets = order[table] + table * 2 * turn.size
                sofar = np.cumsum(held[buckets], axis=1) - held[buckets]
                take = (held[buckets] > 0) & ((np.arange(buckets.shape[1]) < probes) | (sofar <= k))
                row, column = np.nonzero(take)
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(row)), packed.take(pa.array(row)), pa.array(buckets[row, column])],
                                                 names=["id", "v", "bucket"])

    asked = queries.mapInArrow(to_probe, "id long, v binary, bucket long")
    wanted = np.zeros(len(held), np.int64)
    for row in asked.groupBy("bucket").count().collect():
        wanted[row.bucket] = row["count"]
    query_parts = np.maximum(1, -(-wanted // TILE_QUERIES))

    def tiles(own: np.ndarray, other: np.ndarray):
        """A row's tiles: its own part by id, against all parts of the other side."""
        @F.pandas_udf("array<struct<own:long,other:long>>")
        def tile(ids: pd.Series, buckets: pd.Series) -> pd.Series:
            return pd.Series([[{"own": i * 40503 % 1000003 % own[b], "other": o} for o in range(other[b])]
                              for i, b in zip(ids, buckets, strict=True)], dtype=object)
        return F.explode(tile("id", "bucket")).alias("t")

    left = indexed.select("*", tiles(parts, query_parts)).select("id", "v", "bucket", F.col("t.own").alias("part"), F.col("t.other").alias("query_part"))
    right = asked.select("*", tiles(query_parts, parts)).select("id", "v", "bucket", F.col("t.other").alias("part"), F.col("t.own").alias("query_part"))

    def meet(own: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        found = []
        ids, values = own["id"].to_numpy(), matrix(own["v"]) if len(own) else None
        for start in range(0, len(asking) if len(own) else 0, 256):
            some = asking.iloc[start:start + 256]
            questions = matrix(some["v"])
            for query_id, question, rough in zip(some["id"], questions, questions @ values.T, strict=True):
                found.append((query_id, *best(ids, values, query_id, question, rough, k)))
        return pd.DataFrame(found, columns=["query_id", "ids", "scores"])

    by = ["bucket", "part", "query_part"]
    met = left.groupBy(by).cogroup(right.groupBy(by)).applyInPandas(meet, "query_id long, ids array<long>, scores array<double>")
    found = met.select("query_id", F.explode(F.arrays_zip("ids", "scores")).alias("x")) \
        .select("query_id", F.col("x.ids").alias("vec_id"), F.col("x.scores").alias("score"))
    return top(found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")), k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every embedding whose id is divisible by 20."""
    return search(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)

"""Score the quality of texts with random-indexing word vectors and a small neural network.

Every word has a sparse random index vector; its word vector is the sum of the index vectors of its
neighbours over the whole corpus. Words share a table of ``BUCKETS`` rows by hash, so the table has a
fixed size and may be sent to all tasks. Runs of signs count as words, and so do words in capitals as
one word. A text is the mean and the spread of its word vectors and how much neighbours differ, and a
network with one hidden layer turns these into a probability, calibrated by a temperature on labels that it was not fitted to.

A NULL or empty text has no words: its vector is zero, and it is scored like any other. Labels that are
NULL or neither 0 nor 1 are left out, as are ids whose labels disagree. Without labels of both kinds every
score is the share of label 1, or 0.5 without any label.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.text import BLANKS, LOWER_VALUES, blocks, byte_table, span_hashes, utf8

BUCKETS, WIDTH, NONZERO = 1 << 14, 32, 4
#: Each word of a block takes several vectors of memory.
POOL_BYTES = 1 << 18
FEATURES = 2 * WIDTH + 3
SIGNS = np.array([b < 0x80 and not chr(b).isalnum() and b not in BLANKS for b in range(256)])
CAPITALS = np.uint64(1)


def index_vectors(seed: int = 5) -> np.ndarray:
    """A sparse vector of 1 and -1 for every bucket, and zeros for the gap between texts."""
    rng = np.random.default_rng(seed)
    table = np.zeros((BUCKETS + 1, WIDTH), np.float32)
    places = rng.random((BUCKETS, WIDTH)).argsort(axis=1)[:, :NONZERO]
    table[np.arange(BUCKETS)[:, None], places] = rng.choice([-1, 1], (BUCKETS, NONZERO))
    return table


def buckets_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every word, and the rows' offsets in them."""
    data, offsets = utf8(texts)
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    kind = np.where(byte_table(BLANKS)[data], 0, 1 + SIGNS[data])
    change = np.ones(len(data), bool)
    change[1:] = kind[1:] != kind[:-1]
    change[offsets[offsets < len(data)]] = True
    starts = np.flatnonzero(change)
    ends = np.append(starts[1:], len(data))
    starts, ends = starts[kind[starts] > 0], ends[kind[starts] > 0]
    hashes = span_hashes(data, starts, ends, LOWER_VALUES)
    upper = np.concatenate(([0], np.cumsum((data >= 65) & (data <= 90))))
    lower = np.concatenate(([0], np.cumsum((data >= 97) & (data <= 122))))
    capitals = (upper[ends] - upper[starts] > 1) & (lower[ends] == lower[starts])
    hashes[capitals] = CAPITALS
    return (hashes % np.uint64(BUCKETS)).astype(np.int64), np.searchsorted(starts, offsets)


def sum_by(keys: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sums of rows with equal keys."""
    order = np.argsort(keys.astype(np.uint16), kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    total = np.zeros((size, values.shape[1]))
    if len(first):
        total[keys[first]] = np.add.reduceat(values[order], first, axis=0)
    return total


def word_vectors(docs: DataFrame, text: str = "text", parts: int = 16) -> np.ndarray:
    """The table of word vectors, from the neighbours of every word of every text."""
    index = index_vectors()

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BUCKETS, WIDTH))
        for block in blocks(batches, text, POOL_BYTES):
            buckets, rows = buckets_of(block.column(text))
            padded = np.full(len(buckets) + 2 * len(rows), BUCKETS)
            place = np.arange(len(buckets)) + 2 * (1 + np.repeat(np.arange(len(rows) - 1), np.diff(rows)))
            padded[place] = buckets
            near = index[padded]
            near = near[:-4] + near[1:-3] + near[3:-1] + near[4:]
            total += sum_by(buckets, near[place - 2], BUCKETS)
        task = int.from_bytes(np.random.default_rng().bytes(4), "little") % 64  # spreads the sums; any value is right
        pieces = [x.tobytes() for x in np.split(total.astype(np.int32), parts)]
        yield pa.RecordBatch.from_arrays([pa.array(range(parts), pa.int32()), pa.array([task] * parts, pa.int32()), pa.array(pieces)],
                                         names=["part", "task", "sums"])

    def add(group: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(x, np.int64 if len(x) > BUCKETS // parts * WIDTH * 4 else np.int32).astype(np.int64) for x in group["sums"])
        return group.iloc[:1].assign(sums=[total.tobytes()])

    shape = "part int, task int, sums binary"
    summed = docs.select(text).mapInArrow(gather, shape).groupBy("part", "task").applyInPandas(add, shape).groupBy("part").applyInPandas(add, shape)
    table = np.zeros((BUCKETS, WIDTH), np.float32)
    for row in summed.collect():  # the whole table, 4 MB
        size = BUCKETS // parts
        table[row.part * size:(row.part + 1) * size] = np.frombuffer(row.sums, np.int64).reshape(size, WIDTH)
    return table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1)


def pooled(table: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Mean and spread of the word vectors of each text, its length, and the mean difference (squared)
    and share of equality of neighbouring words."""
    buckets, rows = buckets_of(texts)
    filled = np.flatnonzero(np.diff(rows))
    out = np.zeros((len(rows) - 1, FEATURES), np.float32)
    if len(filled):
        values, count = table[buckets], np.diff(rows)[filled, None]
        mean = np.add.reduceat(values, rows[filled], axis=0) / count
        out[filled, :WIDTH] = mean
        out[filled, WIDTH:2 * WIDTH] = np.sqrt(np.maximum(np.add.reduceat(values * values, rows[filled], axis=0) / count - mean ** 2, 0))
        step = np.zeros((len(buckets), 2), np.float32)  # from each word to the one before it
        step[1:, 0] = ((values[1:] - values[:-1]) ** 2).sum(axis=1)
        step[1:, 1] = buckets[1:] == buckets[:-1]
        step[rows[filled]] = 0
        out[filled, 2 * WIDTH:-1] = np.add.reduceat(step, rows[filled], axis=0) / count
        out[filled, -1:] = np.log1p(count)
    return out


class Network:
    """Two layers, fitted by full-batch Adam; ``temperature`` is set on a fifth of the rows, kept apart."""

    def __init__(self, features: np.ndarray, labels: np.ndarray, hidden: int = 64, steps: int = 400, rate: float = 0.01):
        self.constant = float(labels.mean()) if len(labels) else 0.5
        self.fitted = len(np.unique(labels)) == 2
        if not self.fitted:
            return
        rng = np.random.default_rng(3)
        apart = np.arange(len(labels)) % 5 == 4 if len(labels) >= 50 else np.zeros(len(labels), bool)
        self.centre, self.scale = features.mean(axis=0), features.std(axis=0) + 1e-3
        x, y = self.scaled(features[~apart]), labels[~apart].astype(float)
        self.weights = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden), rng.normal(0, hidden ** -0.5, hidden), np.zeros(1)]
        first, second = ([np.zeros_like(w) for w in self.weights] for _ in range(2))
        self.temperature = 1.0
        for step in range(1, steps + 1):
            inner = np.maximum(x @ self.weights[0] + self.weights[1], 0)
            error = (sigmoid(inner @ self.weights[2] + self.weights[3]) - y) / len(y)
            back = np.outer(error, self.weights[2]) * (inner > 0)
            slopes = [x.T @ back, back.sum(axis=0), inner.T @ error, error.sum(keepdims=True)]
            for w, slope, m, v in zip(self.weights, slopes, first, second, strict=True):
                slope = slope + 1e-4 * w
                m += 0.1 * (slope - m)
                v += 0.001 * (slope ** 2 - v)
                w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
        if len(np.unique(labels[apart])) == 2:
            raw, truth = self.logits(features[apart]), labels[apart]
            losses = {t: np.logaddexp(0, np.where(truth == 1, -raw, raw) / t).mean() for t in np.geomspace(0.3, 10, 60)}
            self.temperature = min(losses, key=losses.get)

    def scaled(self, features: np.ndarray) -> np.ndarray:
        return np.clip((features - self.centre) / self.scale, -8, 8)

    def logits(self, features: np.ndarray) -> np.ndarray:
        return np.maximum(self.scaled(features) @ self.weights[0] + self.weights[1], 0) @ self.weights[2] + self.weights[3]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.logits(features) / self.temperature) if self.fitted else np.full(len(features), self.constant)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


def fit(docs: DataFrame, labels: DataFrame, table: np.ndarray, sample: int = 20_000, key: str = "doc_id", text: str = "text",
        label: str = "quality") -> Network:
    """Fit the network on labelled texts: all of them, or ``sample`` chosen by a hash of the id."""
    chosen = (labels.where(F.col(label).isin(0, 1)).groupBy(key).agg(F.min(label).alias("_label"), F.max(label).alias("_most"))
              .where("_label = _most").orderBy(F.xxhash64(key), key).limit(sample).select(key, "_label"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, text, POOL_BYTES):
            values = [x.tobytes() for x in pooled(table, block.column(text))]
            yield pa.RecordBatch.from_arrays([block.column(key), block.column("_label").cast(pa.int32()), pa.array(values, pa.binary())],
                                             names=[key, "_label", "x"])

    kind = docs.schema[key].dataType.simpleString()
    rows = (docs.select(key, text).join(F.broadcast(chosen), key)  # at most ``sample`` rows
            .mapInArrow(read, f"`{key}` {kind}, _label int, x binary").groupBy(key).agg(F.min("_label"), F.min("x")).orderBy(key).collect())
    features = np.array([np.frombuffer(r[2], np.float32) for r in rows]).reshape(len(rows), FEATURES)
    return Network(features, np.array([r[1] for r in rows], int))


def score(docs: DataFrame, labels: DataFrame, text: str = "text", output: str = "score", **options) -> DataFrame:
    """Add the probability that a text is good, learnt from the given labels."""
    table = word_vectors(docs, text)
    model = docs.sparkSession.sparkContext.broadcast((table, fit(docs, labels, table, text=text, **options)))

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        vectors, network = model.value
        for texts in batches:
            batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string(), from_pandas=True)], names=["text"])
            yield pd.Series(np.concatenate([np.zeros(0), *(network.probabilities(pooled(vectors, b.column("text"))) for b in blocks(iter([batch]), "text", POOL_BYTES))]))

    return docs.withColumn(output, scored(text))


def held_out(key: str = "doc_id") -> Column:
    """A third of the documents, whose labels are never learnt from."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learnt from the labels outside the held-out third."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out())
    scored = score(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"), labels)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))

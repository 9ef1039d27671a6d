"""Fingerprints of texts from closed syncmers.

A window of ``LENGTH`` characters is an anchor when the least of its inner substrings (by hash)
stands at its beginning or end. That depends on the window alone, so equal passages give equal
anchors wherever they stand. A fingerprint keeps, with their positions, all anchors whose hash is below
a fixed bound, so it grows with the text and a passage leaves anchors however long its text is; short
texts keep the ``SIZE`` anchors of least hash. Two fingerprints are compared by the anchors they share in
the same order, among those that both would have kept.

Equal texts have equal fingerprints. A text shorter than a window is one anchor; a NULL or empty text
has an empty fingerprint, which is like another empty one (1.0) and unlike all others (0.0).
"""

from __future__ import annotations

import base64
import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.text import mix

INNER = 8
LENGTH = 3 * INNER
SIZE = 96
_POSITION_BITS = np.uint64(24)
#: Hashes of 40 bits up to this one are always kept: one anchor for about 140 characters.
BOUND = np.uint64((1 << 40) // 16)
_A, _B, _C = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))


def anchors(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and positions of all closed syncmers of a text."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)
    if len(points) < LENGTH:
        whole = int.from_bytes(hashlib.blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "big")
        return np.array([whole][:len(text)], np.uint64), np.zeros(min(len(text), 1), np.int64)
    inner = points * _A
    inner ^= inner >> np.uint64(29)
    for step, factor in ((1, _A), (2, _B), (4, _C)):  # hashes of 2, 4 and 8 characters
        inner = inner[:-step] * factor + inner[step:]
    inner = mix(inner)
    least = inner
    for step in (1, 2, 4, 8, 1):  # least of 17 neighbours
        least = np.minimum(least[:-step], least[step:])
    count = len(least)
    at = np.flatnonzero((least == inner[:count]) | (least == inner[-count:]))
    return mix(inner[at] * _A + inner[at + INNER] * _B + inner[at + 2 * INNER]), at


def fingerprint(text: str, size: int = SIZE) -> str:
    """The kept anchors by hash, each as 40 bits of hash and 24 bits of position, in base64."""
    hashes, at = anchors(text)
    hashes, first = np.unique(hashes >> _POSITION_BITS, return_index=True)
    kept = max(size, int(np.searchsorted(hashes, BOUND, side="right")))
    hashes, at = hashes[:kept], at[first[:kept]].astype(np.uint64)
    packed = hashes << _POSITION_BITS | np.minimum(at, (np.uint64(1) << _POSITION_BITS) - np.uint64(1))
    return base64.b64encode(packed.astype(">u8").tobytes()).decode()


def likeness(one: str, other: str, size: int = SIZE) -> float:
    """Shared anchors in the same order, as a share of all anchors of both texts: 0 to 1."""
    if one == other:
        return 1.0
    a, b = (np.frombuffer(base64.b64decode(x), ">u8").astype(np.uint64) for x in (one, other))
    if not len(a) or not len(b):
        return 0.0
    low = (np.uint64(1) << _POSITION_BITS) - np.uint64(1)
    of_a, of_b = a >> _POSITION_BITS, b >> _POSITION_BITS
    for hashes in (of_a, of_b):  # up to here both fingerprints are complete; a small one is altogether
        if len(hashes) >= size:
            limit = max(hashes[-1], BOUND)
            a, b, of_a, of_b = a[of_a <= limit], b[of_b <= limit], of_a[of_a <= limit], of_b[of_b <= limit]
    _, in_a, in_b = np.intersect1d(of_a, of_b, assume_unique=True, return_indices=True)
    shared = (b & low)[in_b][np.argsort((a & low)[in_a], kind="stable")]
    chain: list[int] = []  # ends of the longest rising chains
    for position in shared.tolist():
        at = bisect_left(chain, position)
        chain[at:at + 1] = [position]
    return len(chain) / max(len(of_a) + len(of_b) - len(in_a), 1)


def with_next(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Deal rows into ranges of the key so that each range ends with the row that follows it.

    Adds ``_range`` and ``_after``: rows marked ``_after`` begin the following range (the table's
    first row, for the last range) and only serve as successors. Rows without a key come first.
    """
    spark = docs.sparkSession
    place = F.coalesce(F.col(key).cast("long"), F.lit(-2**63))
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = docs.agg(F.min(place).alias("least"),
                     F.percentile_approx(place, [i / ranges for i in range(1, ranges)], 20 * ranges).alias("cuts")).first()
    least = found.least
    cuts = np.array(sorted(set(found.cuts or ()) - {least}), np.int64)

    @F.pandas_udf("array<struct<range:int,after:boolean>>")
    def where(places: pd.Series) -> pd.Series:
        numbers = np.searchsorted(cuts, places.to_numpy(), side="right")
        begins = np.isin(places.to_numpy(), np.append(cuts, least))
        return pd.Series([[{"range": n, "after": False}] + [{"range": (n or len(cuts) + 1) - 1, "after": True}] * b
                          for n, b in zip(numbers.tolist(), begins.tolist(), strict=True)], dtype=object)

    return (docs.select(F.col(key), F.col(text), F.explode(where(place)).alias("_at"))
            .select(key, text, F.col("_at.range").alias("_range"), F.col("_at.after").alias("_after"))
            .repartition("_range").sortWithinPartitions("_range", "_after", key, text))


def compare_with_next(docs: DataFrame, share: int = 4, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint each text and an edited copy whose last 1/``share`` is replaced by the beginning of
    the next text by key, and compare it with the edited copy and with the next text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the row whose successor is still to come
        for batch in batches:
            rows = []
            for k, value, number, after in zip(*(batch.column(c).to_pylist() for c in (key, text, "_range", "_after")), strict=True):
                value = value or ""
                if held is None and after:
                    continue
                own = fingerprint(value)
                if held is not None:
                    before, old, print_of = held
                    cut = len(old) // share
                    edited = old[:len(old) - cut] + value[:cut]
                    changed = fingerprint(edited)
                    rows.append((before, len(old), hashlib.sha256(edited.encode()).hexdigest(), print_of, changed,
                                 likeness(print_of, changed), likeness(print_of, own)))
                held = None if after else (k, value, own)
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows) if rows else [()] * 7, kinds, strict=True)], names=names)

    names = [key, "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    return with_next(docs, key, text).mapInArrow(
        run, f"`{key}` long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")


def fingerprint_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how they hold against an edit and against another text."""
    return compare_with_next(spark.read.parquet(f"{data_dir}/documents.parquet"))

"""Deal documents into shards of nearly equal bytes by sampled splitters.

Rows are ordered by a key that begins with a hash of the text, so that copies stand together. A
sample in which a row's chance grows with its size gives quantile boundaries, which never cut a group
of copies; the exact bytes of the ranges between them are then counted, overfull ranges (often one
text, repeated very often) are subdivided for the tasks, and the ranges go to the shards, the largest
first, each to the shard that has least. Only splitters and range totals reach the driver: their number
is a parameter, whatever the size of the data.

Equal texts go to one shard, unless they exceed a shard's fair share; then their rows are dealt singly.
A NULL text counts as empty (size 1). Repeated rows are dealt like others.
"""

from __future__ import annotations

import heapq
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.llm.storage import stored

HIGH = -(1 << 32)
LOW = (1 << 32) - 1
LAST_GROUP = (1 << 63) - (1 << 32)


def choose_splitters(keyed: DataFrame, ranges: int, per_range: int) -> np.ndarray:
    """Quantiles of the keys by size, from a sample of about ``ranges * per_range`` rows."""
    total = keyed.agg(F.sum("size")).first()[0] or 0
    chance = F.pmod(F.xxhash64("key", "row"), F.lit(1 << 30)) / float(1 << 30)
    sample = keyed.where(chance * total < F.col("size") * ranges * per_range)
    cuts = sample.agg(F.percentile_approx("key", [i / ranges for i in range(1, ranges)], 10 * ranges)).first()[0] or []
    groups, times = np.unique(np.array(cuts, np.int64) & HIGH, return_counts=True)
    # boundaries stand where groups of copies begin; a group that spans several has a range of its own
    large = groups[(times > 1) & (groups < LAST_GROUP)]
    return np.union1d(groups, large + (1 << 32))


class Part(NamedTuple):
    """A range, or what a subdivided range has in one of its parts."""

    range: int
    part: int
    size: int
    rows: int
    one_group: bool


def fill_shards(parts: list[Part], shards: int) -> list[tuple[int, int, int, int]]:
    """Give the parts to shards: (range, part, shard, rows before it in the shard). Parts of one range
    stay together where they fit into a shard's fair share."""
    share = sum(p.size for p in parts) / shards
    ranges: dict[int, list[Part]] = {}
    for p in sorted(parts):
        ranges.setdefault(p.range, []).append(p)
    together = [x for r in ranges.values() for x in ([r] if sum(p.size for p in r) <= share else [[p] for p in r])]
    heap = [(0, shard, 0) for shard in range(shards)]
    dealt = []
    for bundle in sorted(together, key=lambda x: (-sum(p.size for p in x), x[0])):
        filled, shard, before = heapq.heappop(heap)
        for p in bundle:
            dealt.append((p.range, p.part, shard, before))
            filled, before = filled + p.size, before + p.rows
        heapq.heappush(heap, (filled, shard, before))
    return dealt


def deal(docs: DataFrame, shards: int = 16, ranges: int = 4096, per_range: int = 32, key: str = "doc_id",
         text: str = "text") -> DataFrame:
    """One row for each document: its key, size, CRC-32 of the text, shard, and place in the shard."""
    spark = docs.sparkSession
    content = F.coalesce(F.col(text), F.lit(""))
    keyed = stored(docs.select(
        F.col(key), (F.octet_length(content) + 1).cast("long").alias("size"), F.crc32(content.cast("binary")).alias("text_crc32"),
        F.xxhash64(content).bitwiseAND(HIGH).bitwiseOR(F.xxhash64(F.col(key)).bitwiseAND(LOW)).alias("key"),
        F.monotonically_increasing_id().alias("row")), "shard-keys")
    splitters = choose_splitters(keyed, ranges, per_range)

    @F.pandas_udf("int")
    def range_of(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(splitters, keys.to_numpy(), side="right").astype(np.int32))

    ranged = keyed.withColumn("range", range_of("key"))

    group = F.col("key").bitwiseAND(HIGH)

    def count(part: Column) -> list[Part]:
        return [Part(*r) for r in ranged.groupBy("range", part.alias("part")).agg(
            F.sum("size"), F.count("*"), F.min(group) == F.max(group)).collect()]

    totals = count(F.lit(0))
    fair = sum(t.size for t in totals) / ranges
    overfull = {t.range: min(ranges, int(t.size / fair)) * (1 if t.one_group else -1) for t in totals if t.rows > 1 and t.size > 8 * fair}
    part = F.lit(0)
    if overfull:
        parts = F.element_at(F.create_map(*(F.lit(x) for pair in overfull.items() for x in pair)), F.col("range"))
        # the rows of one text are dealt singly, different texts by text (marked by a negative number)
        part = F.coalesce(F.pmod(F.when(parts > 0, F.xxhash64("key", "row")).otherwise(F.xxhash64(group)), F.abs(parts)), F.lit(0)).cast("int")
        totals = count(part)
    plan = spark.createDataFrame(fill_shards(totals, shards) or [(0, 0, 0, 0)], "range int, part int, shard int, before long")
    within = Window.partitionBy("range", "part").orderBy("key", "row")
    return (ranged.withColumn("part", part).withColumn("place", F.row_number().over(within) - 1)
            .join(F.broadcast(plan), ["range", "part"])  # a row for each range
            .select(key, "size", "text_crc32", "shard", (F.col("before") + F.col("place")).alias("slot")))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes."""
    dealt = deal(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))

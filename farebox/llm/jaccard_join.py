"""Join texts whose word shingles are alike (Jaccard), completely and without comparing all pairs.

A text's set holds the hashes of its distinct 5-word shingles. Equal sets are one class. Two sets with
a similarity of at least ``THRESHOLD`` share one of the first elements of each, in any order that all
sets use; here the most frequent shingles come last, so common passages make few candidates.

1. Classes that share such an element meet in its bucket. First each class is compared with one class
   of its size band there, which joins groups of near copies without comparing all their pairs.
2. Classes of one bucket that are still apart are compared in tiles of alike sizes by hashed bitmaps:
   differing bits bound the overlap from above. What passes is verified by the exact intersection. Most
   buckets have few such pairs and are finished at once. In the others only the best pair of each class
   is verified, as often as that finds links, which joins what is left of large groups with few pairs;
   then all their pairs that are still apart are.

NULL and blank texts have an empty set and link with nothing. With fewer than five words the whole
sequence is the one shingle. Repeated rows are copies of each other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.llm.components import components
from farebox.llm.storage import stored
from farebox.llm.text import blocks, mix, replaced, words_of
from farebox.session import configure

WORDS = 5
THRESHOLD = 75  # in hundredths
#: Texts that a task hashes at once.
TEXT_BYTES = 1 << 19
#: The order of shingles knows so many frequent ones (2 MB); a longer list would only save time.
FREQUENT = 1 << 18
#: Bits of a set's bitmap, and of one for more elements than a short bitmap has bits.
BITMAP, LONG_BITMAP = 1024, 4096
TILE = 4_000
FILTER_BITS = 24
FLUSH = 500_000
#: Bitmaps that allow so much likeness count as equally good.
SURE = 0.9
#: A tile with up to so many pairs for each row lists them all.
LISTED = 8
#: The sets of up to so many pairs are moved without a look at wide bitmaps first.
FEW_PAIRS = 10_000


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted hashes of each text's distinct shingles."""
    hashes, rows = words_of(texts)
    joined = np.zeros(max(len(hashes) - WORDS + 1, 0), np.uint64)
    for i in range(WORDS):
        joined = mix(joined + hashes[i:len(hashes) - WORDS + 1 + i]) if len(joined) else joined
    for first, last in zip(rows[:-1], rows[1:], strict=True):
        if last - first >= WORDS:
            yield np.unique(joined[first:last - WORDS + 1])
        else:
            whole = np.uint64(last - first)
            for word in hashes[first:last]:
                whole = mix(np.array([whole ^ word]))[0]
            yield np.array([whole][:last - first], np.uint64)


def class_of(shingles: np.ndarray) -> int:
    """A 64-bit digest of a set, as a signed number."""
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def read_sets(docs: DataFrame, text: str) -> DataFrame:
    """One pass that returns two kinds of rows: each text's key, set size and class, with the set itself
    where the class is new; and shingles that several classes of a task share, with their number there."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held, seen = [], 0, set()

        def often() -> pa.RecordBatch:
            found, count = np.unique(np.concatenate([np.zeros(0, np.uint64), *waiting]), return_counts=True)
            some = found[count >= 4].view(np.int64)
            none = pa.nulls(len(some), pa.int64())
            return pa.RecordBatch.from_arrays([none, none, none, pa.nulls(len(some), pa.binary()), pa.array(some), pa.array(count[count >= 4])], names=names)

        for block in blocks(batches, text, TEXT_BYTES):
            sizes, classes, data = [], [], []
            for shingles in shingle_sets(block.column(text)):
                sizes.append(len(shingles))
                classes.append(class_of(shingles))
                new = len(shingles) > 0 and classes[-1] not in seen
                data.append(shingles.tobytes() if new else None)
                if new:
                    seen.add(classes[-1])
                    waiting.append(shingles)
                    held += len(shingles)
            none = pa.nulls(len(sizes), pa.int64())
            yield pa.RecordBatch.from_arrays([
                block.column("_key"), pa.array(sizes), pa.array(classes), pa.array(data, pa.binary()), none, none], names=names)
            if held >= 2 * FLUSH:
                yield often()
                waiting, held, seen = [], 0, set()
        yield often()

    names = ["key", "n", "class", "data", "shingle", "times"]
    return docs.mapInArrow(run, "key long, n long, class long, data binary, shingle long, times long")


def sets_in(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[int, np.ndarray]]]:
    """Blocks of stored classes with their sets."""
    for block in blocks(batches, "data"):
        yield [(of, np.frombuffer(data, np.uint64)) for of, data in
               zip(block.column("class").to_pylist(), block.column("data").to_pylist(), strict=True)]


def first_elements(shingles: np.ndarray, frequent: np.ndarray, order: np.ndarray) -> np.ndarray:
    """The part of a set that must meet any set alike enough: rare shingles by hash, then frequent ones."""
    count = len(shingles) - -(-THRESHOLD * len(shingles) // 100) + 1
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, shingles), len(frequent) - 1)
        known = frequent[at] == shingles
        if known.any():
            return np.concatenate((shingles[~known], shingles[known][np.argsort(order[at[known]])]))[:count]
    return shingles[:count]


def shared_buckets(sets: DataFrame, frequent: np.ndarray, order: np.ndarray) -> DataFrame:
    """(bucket, class, n, centre) where a first element belongs to several classes; ``centre`` is the
    least class of the same size band in the bucket."""
    spark = sets.sparkSession
    bits = max(3, (2 * int(spark.conf.get("spark.sql.shuffle.partitions")) - 1).bit_length())
    shared = spark.sparkContext.broadcast((frequent, order))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held, seen = [], 0, set()

        def flush() -> pa.RecordBatch:
            keys = np.concatenate([np.zeros(0, np.uint64), *(w[0] for w in waiting)])
            counts = [len(w[0]) for w in waiting]
            classes = np.repeat(np.array([w[1] for w in waiting], np.int64), counts)
            sizes = np.repeat(np.array([w[2] for w in waiting], np.int32), counts)
            sort = np.argsort(keys)
            edges = np.searchsorted(keys[sort] >> np.uint64(64 - bits), np.arange((1 << bits) + 1, dtype=np.uint64))
            parts = [(p, sort[edges[p]:edges[p + 1]]) for p in np.flatnonzero(np.diff(edges))]
            # 32 bits after the part's own tell shingles apart; a rare mix-up only adds a candidate
            short = ((keys << np.uint64(bits)) >> np.uint64(32)).astype(np.uint32)
            return pa.RecordBatch.from_arrays([
                pa.array([int(p) for p, _ in parts], pa.int32()),
                *(pa.array([x[some].tobytes() for _, some in parts], pa.binary()) for x in (short, classes, sizes))], names=names)

        for block in sets_in(batches):
            for of, shingles in block:
                if of not in seen:
                    seen.add(of)
                    waiting.append((first_elements(shingles, *shared.value), of, len(shingles)))
                    held += len(waiting[-1][0])
            if held >= FLUSH:
                yield flush()
                waiting, held, seen = [], 0, set()
        yield flush()

    def meet(group: pd.DataFrame) -> pd.DataFrame:
        key, of, n = (np.frombuffer(b"".join(group[c]), kind) for c, kind in (("keys", np.uint32), ("classes", np.int64), ("sizes", np.int32)))
        band = (np.log(n) / np.log(100 / THRESHOLD)).astype(np.int64)
        sort = np.lexsort((of, band, key))
        key, of, n, band = key[sort], of[sort], n[sort], band[sort]
        new = np.append(True, (key[1:] != key[:-1]) | (of[1:] != of[:-1]))[:len(key)]  # copies in several tasks
        key, of, n, band = key[new], of[new], n[new], band[new]
        first = np.append(True, key[1:] != key[:-1])[:len(key)]
        several = np.repeat(np.diff(np.append(np.flatnonzero(first), len(key))) > 1, np.diff(np.append(np.flatnonzero(first), len(key))))
        begins = np.flatnonzero(first | np.append(True, band[1:] != band[:-1])[:len(key)])
        centre = np.repeat(of[begins], np.diff(np.append(begins, len(key))))
        bucket = np.cumsum(first) + (int(group["part"].iloc[0]) << 40)
        return pd.DataFrame({"bucket": bucket, "class": of, "n": n, "centre": centre})[several]

    names = ["part", "keys", "classes", "sizes"]
    return sets.mapInArrow(run, "part int, keys binary, classes binary, sizes binary").groupBy("part").applyInPandas(
        meet, "bucket long, class long, n int, centre long")


def sets_of(sets: DataFrame, classes: DataFrame, form: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """(class, data) of the given classes, where ``form`` turns a set into what is needed of it. Which
    sets to return is told by a bit table of fixed size; it may let others through, never hold one back."""
    slot = F.shiftrightunsigned("class", 64 - FILTER_BITS) + 1
    wanted = np.zeros(1 << FILTER_BITS, bool)
    found = classes.groupBy(F.bitmap_bucket_number(slot).alias("at")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    for row in found.collect():  # 4 KB each, 2 MB in all
        bits = np.unpackbits(np.frombuffer(bytes(row.bits), np.uint8), bitorder="little")
        wanted[(row["at"] - 1) * len(bits):row["at"] * len(bits)] = bits
    table = sets.sparkSession.sparkContext.broadcast(np.packbits(wanted))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passes, seen = np.unpackbits(table.value), set()
        for block in sets_in(batches):
            rows = []
            for of, shingles in block:
                if of not in seen and passes[(of % (1 << 64)) >> (64 - FILTER_BITS)]:
                    seen.add(of)
                    rows.append((of, form(shingles).tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.binary())], names=["class", "data"])

    return sets.mapInArrow(run, "class long, data binary").dropDuplicates(["class"])  # copies in several tasks


def bitmap_of(shingles: np.ndarray) -> np.ndarray:
    """Bits that each element with that hash turns over: two sets differ in as many elements at least
    as their bitmaps in bits. A long bitmap holds the short one: folded, it gives the same bits."""
    bits = BITMAP if len(shingles) <= BITMAP else LONG_BITMAP
    return np.packbits(np.bincount((shingles % np.uint64(bits)).astype(np.int64), minlength=bits) % 2 == 1)


def alike(one: int, other: int, common: int) -> bool:
    return 100 * common >= THRESHOLD * (one + other - common)


def elements(shingles: np.ndarray) -> np.ndarray:
    return shingles


def sets_alike(one: np.ndarray, other: np.ndarray) -> bool:
    return alike(len(one), len(other), len(np.intersect1d(one, other, assume_unique=True)))


def wide_bitmap(shingles: np.ndarray) -> np.ndarray:
    """The size, and a bitmap with about as many bits as elements, for sets that fill a short one."""
    bits = max(64, 1 << (len(shingles) - 1).bit_length())
    odd = np.bincount((shingles % np.uint64(bits)).astype(np.int64), minlength=bits) % 2 == 1
    return np.append(np.uint64(len(shingles)), np.packbits(odd).view(np.uint64))


def bitmaps_allow(one: np.ndarray, other: np.ndarray) -> bool:
    """Whether two sets may be alike by their wide bitmaps; the longer one is folded."""
    (one, n), (other, m) = sorted(((x[1:], int(x[0])) for x in (one, other)), key=lambda x: len(x[0]))
    while len(other) > len(one):
        other = other[:len(other) // 2] ^ other[len(other) // 2:]
    return alike(n, m, (n + m - int(np.bitwise_count(one ^ other).sum())) // 2)


def tested(sets: DataFrame, pairs: DataFrame, form: Callable[[np.ndarray], np.ndarray],
           passes: Callable[[np.ndarray, np.ndarray], bool]) -> DataFrame:
    """The pairs (a, b) that pass a test of what ``form`` makes of their sets. A class b that meets very
    many others is met in parts."""
    parts = F.ceil(F.count("*").over(Window.partitionBy("b")) / TILE)
    place = F.row_number().over(Window.partitionBy("b", "part").orderBy("a"))
    pairs = stored(pairs.withColumn("part", F.pmod(F.xxhash64("a"), parts).cast("int")).withColumn("place", place), "pairs-to-test")
    needed = pairs.select("b", "part", "a", F.col("a").alias("class")).union(
        pairs.where("place = 1").select("b", "part", F.lit(None).cast("long").alias("a"), F.col("b").alias("class")))
    met = needed.join(sets_of(sets, needed, form), "class").select("b", "part", "a", "data")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(0, np.uint64)
        for batch in blocks(batches, "data"):
            found = []
            for a, b, data in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "data")), strict=True):
                values = np.frombuffer(data, np.uint64)
                if a is None:
                    held = values
                elif passes(held, values):
                    found.append((a, b))
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.int64()) for i in (0, 1)], names=["a", "b"])

    passed = met.repartition("b", "part").sortWithinPartitions("b", "part", F.asc_nulls_first("a")).mapInArrow(run, "a long, b long")
    return stored(passed, "tested-pairs")


def verified(sets: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs that are alike. Of many pairs, wide bitmaps, a 64th of the sets, tell first which sets need not be moved."""
    if pairs.count() > FEW_PAIRS:
        pairs = tested(sets, pairs, wide_bitmap, bitmaps_allow)
    return tested(sets, pairs, elements, sets_alike)


def compared(rows: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Compare the rows of each tile, sorted by size. Yields rows of different components that may be alike,
    each row at most once on either side, and how alike they are at most."""
    tile, n, group, upper = (rows[c].to_numpy() for c in ("tile", "n", "component", "upper"))
    bitmaps = [np.frombuffer(b, np.uint64).reshape(-1, BITMAP // 64) for b in rows["bitmap"].to_pylist()]
    bitmap = np.array([np.bitwise_xor.reduce(b) for b in bitmaps]).reshape(len(tile), BITMAP // 64)
    long = np.array([len(b) > 1 for b in bitmaps], bool)
    left, step = np.arange(len(tile)), 0
    while len(left):  # every row with the one after it, then the second after it, as long as sizes allow
        step += 1
        left = left[left + step < len(tile)]
        right = left + step
        on = (tile[left] == tile[right]) & (100 * n[left] >= THRESHOLD * n[right])
        left, right = left[on], right[on]
        some = (group[left] != group[right]) & ~(upper[left] & upper[right])
        one, other = left[some], right[some]
        differing = np.bitwise_count(bitmap[one] ^ bitmap[other]).sum(axis=1).astype(np.int64)
        most = (n[one] + n[other] - differing) // 2
        good = 100 * most >= THRESHOLD * (n[one] + n[other] - most)
        for i in np.flatnonzero(good & long[one] & long[other]):  # few sets are that long
            most[i] = min(most[i], (n[one[i]] + n[other[i]] - int(np.bitwise_count(bitmaps[one[i]] ^ bitmaps[other[i]]).sum())) // 2)
            good[i] = alike(n[one[i]], n[other[i]], most[i])
        yield one[good], other[good], (most / (n[one] + n[other] - most))[good]


def chosen_pairs(rows: pa.Table, complete: bool = False, sure: float = SURE) -> pa.RecordBatch:
    """The pairs (a, b) of each tile that may be alike. Unless ``complete``, a tile with very many returns only each
    class with the one most like it, and its bucket as one to search again. Among those that are surely
    enough alike, all take the least class, so that they meet in one component."""
    of, bucket = rows["class"].to_numpy(), rows["bucket"].to_numpy()
    _, tile, size = np.unique(rows["tile"].to_numpy(), return_inverse=True, return_counts=True)
    count, listed = np.zeros(len(size), np.int64), [np.zeros((0, 3), np.int64)]
    best, partner = np.zeros(len(of)), of.copy()
    for one, other, likeness in compared(rows):
        count += np.bincount(tile[one], minlength=len(size))
        some = complete | (count <= LISTED * size)[tile[one]]
        listed.append(np.stack((tile[one], of[one], of[other]), axis=1)[some])
        likeness = np.minimum(likeness, sure)
        for row, to in ((one, of[other]), (other, of[one])):
            better = (likeness > best[row]) | ((likeness == best[row]) & (to < partner[row]))
            best[row[better]], partner[row[better]] = likeness[better], to[better]
    many = (count > LISTED * size) & (not complete)
    pairs = np.concatenate(listed)
    pairs = np.unique(np.sort(pairs[~many[pairs[:, 0]], 1:], axis=1), axis=0)
    top = many[tile] & (best > 0)
    again = np.unique(bucket[many[tile] | rows["partial"].to_numpy()])
    return pa.RecordBatch.from_arrays([
        pa.array(np.concatenate((pairs[:, 1], of[top], again))),
        pa.chunked_array([pa.array(np.concatenate((pairs[:, 0], partner[top]))), pa.nulls(len(again), pa.int64())]).combine_chunks(),
        pa.chunked_array([pa.nulls(len(pairs), pa.float64()), pa.array(best[top]), pa.nulls(len(again), pa.float64())]).combine_chunks(),
    ], names=["a", "b", "likeness"])


def pairs_by_bitmap(apart: DataFrame, choose: Callable[[pa.Table], pa.RecordBatch]) -> DataFrame:
    """What ``choose`` finds in whole tiles: pairs (a, b), with their likeness if they are the best of many; and
    without b, buckets to search again."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in chain(batches, [None]):
            table = None if batch is None else pa.Table.from_batches([batch])
            both = table if held is None else held if table is None else pa.concat_tables([held, table])
            if both is None or not both.num_rows:
                continue
            tile = both["tile"].to_numpy()
            ends = np.flatnonzero(tile[1:] != tile[:-1]) + 1
            whole = len(tile) if batch is None else int(ends[-1]) if len(ends) else 0  # the last tile may go on
            held = both.slice(whole)
            yield choose(both.slice(0, whole))

    return apart.mapInArrow(run, "a long, b long, likeness double")


def tiles(members: DataFrame, labels: DataFrame, complete: bool) -> DataFrame:
    """Rows of buckets with several components; buckets with the same classes count once. A
    bucket of very many classes is dealt into tiles: two neighbouring size bands, two blocks of classes.
    Unless ``complete``, a block meets only itself, and the bucket's rows are marked as ``partial``."""
    bucket = Window.partitionBy("bucket")
    rows = (members.select("bucket", "class", F.col("n").cast("long").alias("n"))
            .join(labels.withColumnRenamed("node", "class"), "class", "left").withColumn("component", F.coalesce("component", "class"))
            .withColumns({"least": F.min("component").over(bucket), "most": F.max("component").over(bucket),
                          "count": F.count("*").over(bucket), "all": F.bit_xor(F.xxhash64("class")).over(bucket)})
            .where("least != most").select(F.xxhash64("all", "count").alias("bucket"), "count", "class", "n", "component").distinct())
    band = F.floor(F.log(F.col("n")) / float(np.log(100 / THRESHOLD)) + 1e-9)
    large = F.col("cuts") > 1
    rows = (rows.withColumn("cuts", F.ceil(F.col("count") / TILE).cast("int"))
            .withColumn("own", F.pmod(F.xxhash64("class", "bucket"), F.col("cuts")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("cuts") - 1)) if complete else F.col("own"))
            .withColumn("upper", F.explode(F.when(large, F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))))
            .withColumn("tile", F.xxhash64("bucket", F.when(large, band - F.col("upper").cast("int")), F.least("own", "other"), F.greatest("own", "other")))
            .select("tile", "bucket", "class", "n", "component", "upper", (large & F.lit(not complete)).alias("partial")))
    return stored(rows, "tiles")


def with_bitmaps(sets: DataFrame, rows: DataFrame) -> DataFrame:
    """Whole tiles in one task each, by size."""
    return (rows.join(sets_of(sets, rows, bitmap_of).withColumnRenamed("data", "bitmap"), "class")
            .repartition("tile").sortWithinPartitions("tile", "n", "class"))


def groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_shingles, class, component_id) of every row; ``component_id`` is the least key that links reach."""
    docs = docs.select(F.col(key).cast("long").alias("_key"), F.col(text).alias("_text"))
    text = "_text"
    read = stored(read_sets(docs, text), "shingle-classes")
    often = (read.where("shingle is not null").groupBy("shingle").agg(F.sum("times").alias("times"))
             .orderBy(F.desc("times"), "shingle").limit(FREQUENT).collect())
    frequent = np.array([r.shingle for r in often], np.int64).view(np.uint64)
    sort = np.argsort(frequent)
    order = np.arange(len(frequent))[::-1][sort]  # the most frequent last
    sets = read.where("data is not null").select("class", "data")
    shared = stored(shared_buckets(sets, frequent[sort], order), "shingle-buckets")

    # a first guess for each class: the centre that it meets most often, if in many of its buckets; all
    # other pairs are left to the tiles
    nearest = (shared.where("class != centre").groupBy("class", "centre", "n").count().where("10 * count >= n / 4")
               .groupBy("class").agg(F.max_by("centre", F.struct("count", "centre")).alias("centre")))
    links = tested(sets, nearest.select(F.col("class").alias("a"), F.col("centre").alias("b")), elements, sets_alike)
    labels = components(links)
    left, complete, sure = shared, False, SURE
    while True:  # each round leaves fewer buckets, and in them fewer components that links still have to join
        rows = tiles(left, labels, complete)
        found = stored(pairs_by_bitmap(with_bitmaps(sets, rows), partial(chosen_pairs, complete=complete, sure=sure)), "pairs-by-bitmap")
        pairs = (found.where("b is not null").groupBy("a", F.when(F.col("likeness").isNull(), F.col("b")).alias("listed"))
                 .agg(F.max_by("b", F.struct("likeness", -F.col("b"))).alias("b"))
                 .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
        more = verified(sets, stored(pairs, "pairs"))
        joined = bool(more.take(1))
        if joined:
            labels, sure = components(labels.toDF("a", "b").union(more)), 1.0
        again = found.where("b is null").select(F.col("a").alias("bucket"))
        if not again.take(1):
            break
        left, complete = rows.where("not upper").join(again, "bucket", "left_semi"), not joined

    members = read.where("n is not null").select("key", "n", "class")
    placed = members.join(labels.withColumnRenamed("node", "class"), "class", "left").withColumn("component", F.coalesce("component", "class"))
    least = placed.where("n > 0").groupBy("component").agg(F.min("key").alias("least"))
    return placed.join(least, "component", "left").select(
        F.col("key").alias(key), F.col("n").alias("n_shingles"), "class", F.when(F.col("n") > 0, F.col("least")).otherwise(F.col("key")).alias("component_id"))


def keep_one(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without near copies: of each group the one with the least key stays."""
    found = stored(groups(docs, key, text), "near-copies")
    again = found.groupBy(F.col(key).alias("_key"), "class").agg(F.count("*").alias("rows"), F.min("component_id").alias("_least"), F.max("n_shingles").alias("n"))
    dropped = again.where("n > 0 and (rows > 1 or _key != _least or _key is null)").select(
        "_key", F.col("class").alias("_of"), F.coalesce(F.col("_key") == F.col("_least"), F.col("_least").isNull()).alias("_stays"))

    def add_class(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, text, TEXT_BYTES):
            yield replaced(block, _class=pa.array([class_of(s) for s in shingle_sets(block.column(text))], pa.int64()))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    marked = docs.mapInArrow(add_class, f"{fields}, _class long")
    joined = marked.join(dropped, F.col(key).cast("long").eqNullSafe(F.col("_key")) & (F.col("_class") == F.col("_of")), "left")
    alone = joined.where("_stays is null")
    one = joined.where("_stays").dropDuplicates(["_key", "_class"])
    return alone.select(*docs.columns).union(one.select(*docs.columns))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-copy group of every document, by a similarity of at least 0.75 of their 5-word shingles."""
    return groups(configure(spark).read.parquet(f"{data_dir}/documents.parquet")).select("doc_id", "n_shingles", "component_id")

"""Byte-level BPE over whole texts, encoded and decoded with a given rank file.

A text is cut into pieces by the split pattern; each piece is encoded alone. The distinct pieces of
a block go into padded matrices, one for each length bucket, with a row for each piece. Every round
merges the leftmost pair of least rank in every row at once; rows without a known pair leave the
matrix. Ranks of pairs come from a hashed table that the tasks share as a broadcast (a few MB; its
size follows the vocabulary, not the data).

NULL and empty texts have no ids and decode to empty bytes. Other columns stay as they are; a column
named like the output is replaced.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.llm.text import blocks, replaced, utf8

#: Splitting a text takes some 50 bytes of memory for each of its bytes.
ENCODE_BYTES = 1 << 20
#: Pieces over so many bytes are merged with a heap: a matrix row costs the square of its length.
LONGEST_ROW = 256
NO_RANK = np.int32(2**31 - 1)
LETTER, NUMBER, BLANK, OTHER = 1, 2, 3, 0


class Vocabulary(NamedTuple):
    tokens: list[bytes]   # by id
    single: np.ndarray    # id of each byte
    keys: np.ndarray      # hashed table of pairs: left id << 32 | right id, or -1
    merged: np.ndarray    # id of the joined pair in the same slot
    probes: int           # slots to look at, at most


def _slots(keys: np.ndarray, size: int) -> np.ndarray:
    return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(65 - size.bit_length())).astype(np.int64)


def read_vocabulary(rank_file: str) -> Vocabulary:
    """Read a rank file: a line for each token, its bytes in base64 and its rank."""
    with open(rank_file, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    tokens = [b""] * (max(ranks.values()) + 1)
    pairs = []
    for token, rank in ranks.items():
        tokens[rank] = token
        for cut in range(1, len(token)):
            left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
            if left is not None and right is not None:
                pairs.append((left << 32 | right, rank))
    size = 1 << (4 * len(pairs)).bit_length()
    waiting = np.array(pairs, np.int64).reshape(-1, 2)
    keys, merged = np.full(size, -1, np.int64), np.full(size, NO_RANK, np.int32)
    at, probes = _slots(waiting[:, 0], size), 0
    while len(waiting):
        free = np.flatnonzero(keys[at] == -1)
        first = free[np.unique(at[free], return_index=True)[1]]
        keys[at[first]], merged[at[first]] = waiting[first, 0], waiting[first, 1]
        rest = np.ones(len(waiting), bool)
        rest[first] = False
        waiting, at, probes = waiting[rest], (at[rest] + 1) % size, probes + 1
    return Vocabulary(tokens, np.array([ranks[bytes([b])] for b in range(256)], np.int32), keys, merged, probes)


def pair_ranks(vocabulary: Vocabulary, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The id that each pair merges into, NO_RANK where it merges into none; ids below 0 are padding."""
    keys = left.astype(np.int64) << 32 | right
    found = np.full(len(keys), NO_RANK, np.int32)
    waiting = np.flatnonzero((left >= 0) & (right >= 0))
    at = _slots(keys[waiting], len(vocabulary.keys))
    for _ in range(vocabulary.probes):
        there = vocabulary.keys[at]
        hit = there == keys[waiting]
        found[waiting[hit]] = vocabulary.merged[at[hit]]
        on = ~hit & (there != -1)
        waiting, at = waiting[on], (at[on] + 1) % len(vocabulary.keys)
        if not len(waiting):
            break
    return found


def merge_rows(vocabulary: Vocabulary, ids: np.ndarray) -> np.ndarray:
    """Merge every row of a matrix padded with -1 until no pair has a rank."""
    done = ids.copy()
    rows = np.arange(len(ids))
    ranks = pair_ranks(vocabulary, ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(ids), -1)
    while len(rows):
        at = ranks.argmin(axis=1)
        each = np.arange(len(rows))
        best = ranks[each, at]
        if (ended := best == NO_RANK).any():
            done[rows[ended]] = -1
            done[rows[ended], :ids.shape[1]] = ids[ended]
            on = ~ended
            rows, ids, ranks, at, best = rows[on], ids[on], ranks[on], at[on], best[on]
            if not len(rows):
                break
            width = int((ids >= 0).sum(axis=1).max())
            ids, ranks, each = ids[:, :width], ranks[:, :width - 1], np.arange(len(rows))
        # close the gap behind each merged pair, then rank its two new neighbours
        columns = np.arange(ids.shape[1])
        source = np.minimum(columns + (columns > at[:, None]), ids.shape[1] - 1)
        ids = np.take_along_axis(ids, source, axis=1)
        ids[:, -1] = -1
        ids[each, at] = best
        ranks = np.take_along_axis(ranks, np.minimum(source[:, :-1], ranks.shape[1] - 1), axis=1)
        ranks[:, -1] = NO_RANK
        for side in (at - 1, at):
            inside = np.flatnonzero((side >= 0) & (side < ranks.shape[1]))
            ranks[inside, side[inside]] = pair_ranks(vocabulary, ids[inside, side[inside]], ids[inside, side[inside] + 1])
    return done


def merge_long(vocabulary: Vocabulary, piece: bytes) -> list[int]:
    """The same merges for one long piece, with a heap of (rank, place) and a linked list."""
    ids = vocabulary.single[np.frombuffer(piece, np.uint8)]
    ranks = pair_ranks(vocabulary, ids[:-1], ids[1:])
    heap = [(int(ranks[i]), int(i), int(i) + 1) for i in np.flatnonzero(ranks != NO_RANK)]
    heapq.heapify(heap)
    ids, end = ids.tolist(), len(piece)
    following, previous = list(range(1, end + 1)), list(range(-1, end - 1))
    made: dict[tuple[int, int], int] = {}

    def offer(left: int, right: int) -> None:
        if left < 0 or right >= end:
            return
        pair = ids[left], ids[right]
        if pair not in made:
            made[pair] = int(pair_ranks(vocabulary, np.array(pair[:1]), np.array(pair[1:]))[0])
        if made[pair] != NO_RANK:
            heapq.heappush(heap, (made[pair], left, right))

    while heap:
        rank, left, right = heapq.heappop(heap)
        if ids[left] < 0 or ids[right] < 0 or following[left] != right:
            continue
        if vocabulary.tokens[rank] != vocabulary.tokens[ids[left]] + vocabulary.tokens[ids[right]]:
            continue
        ids[left], ids[right] = rank, -1
        following[left] = after = following[right]
        if after < end:
            previous[after] = left
        offer(previous[left], left)
        offer(left, after)
    return [x for x in ids if x >= 0]


def encode_pieces(vocabulary: Vocabulary, pieces: pa.Array) -> pa.ListArray:
    """The ids of each piece."""
    data, offsets = utf8(pieces)
    lengths = np.diff(offsets)
    kept_rows, kept_ids = [], []
    low = 0
    for width in (2, 4, 6, 8, 10, 12, 16, 20, 24, 32, 48, 64, 128, LONGEST_ROW):
        rows = np.flatnonzero((lengths > low) & (lengths <= width))
        low = width
        for some in np.array_split(rows, len(rows) * width // (1 << 19) + 1):
            if len(some):
                columns = np.arange(width)
                inside = columns < lengths[some, None]
                at = np.where(inside, offsets[some, None] + columns, 0)
                merged = merge_rows(vocabulary, np.where(inside, vocabulary.single[data[at]], -1))
                row, column = np.nonzero(merged >= 0)
                kept_rows.append(some[row])
                kept_ids.append(merged[row, column])
    for row in np.flatnonzero(lengths > LONGEST_ROW):
        ids = merge_long(vocabulary, data[offsets[row]:offsets[row + 1]].tobytes())
        kept_rows.append(np.full(len(ids), row))
        kept_ids.append(np.array(ids, np.int32))
    rows = np.concatenate([np.zeros(0, np.int64), *kept_rows])
    order = np.argsort(rows, kind="stable")
    counts = np.bincount(rows, minlength=len(pieces))
    ids = np.concatenate([np.zeros(0, np.int32), *kept_ids])[order]
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(counts))), pa.int32()), pa.array(ids, pa.int32()))


_kinds: np.ndarray | None = None


def character_kinds() -> np.ndarray:
    """Letter, number, blank or other, for each code point."""
    global _kinds
    if _kinds is None:
        _kinds = np.zeros(0x110000, np.uint8)
        every = np.arange(0x110000, dtype="<u4").tobytes().decode("utf-32-le", "surrogatepass")
        for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (BLANK, r"\p{White_Space}+")):
            for run in regex.finditer(pattern, every):
                _kinds[run.start():run.end()] = kind
    return _kinds


def split_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Cut texts as the split pattern does: runs of letters, of numbers or of other characters, each
    with one space before it; English contractions; and blanks, of which the last stands apart when
    something follows. Returns all pieces, and the rows' offsets in them."""
    data, offsets = utf8(texts)
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    n = len(points)
    if not n:
        return pa.array([], pa.binary()), np.zeros(len(offsets), np.int64)
    kind = np.take(character_kinds(), points)
    size = 1 + (points > 0x7F).astype(np.int64) + (points > 0x7FF) + (points > 0xFFFF)
    place = np.concatenate(([0], np.cumsum(size)))
    edges = np.searchsorted(place, offsets)
    opens = np.zeros(n + 4, bool)  # a text's first character; the end counts as one
    opens[edges] = True
    opens[n:] = True
    run = opens[:n].copy()
    run[1:] |= kind[1:] != kind[:-1]
    start = np.zeros(n + 4, bool)
    start[:n] = run
    after_blank = np.flatnonzero(run[1:] & (kind[1:] != BLANK) & (kind[:-1] == BLANK) & ~opens[1:n]) + 1
    start[after_blank - 1] = True
    start[after_blank[points[after_blank - 1] == 32]] = False
    # 's 't 'm 'd and 're 've 'll, where the quote begins a piece
    quote = np.flatnonzero((points == 39) & run & start[:n])
    padded = np.concatenate((points, np.zeros(4, np.uint32)))
    one, two = padded[quote + 1], padded[quote + 2]
    short = np.isin(one, [ord(c) for c in "stmd"]) & ~opens[quote + 1]
    long = np.zeros(len(quote), bool)
    for a, b in ("re", "ve", "ll"):
        long |= (one == ord(a)) & (two == ord(b))
    long &= ~opens[quote + 1] & ~opens[quote + 2]
    padded_kind = np.concatenate((kind, np.zeros(4, np.uint8)))
    for chosen, length in ((quote[short], 2), (quote[long], 3)):
        start[chosen + 1] = False
        rest = chosen + length
        start[rest[(padded_kind[rest] == LETTER) & ~opens[rest]]] = True
    starts = np.flatnonzero(start[:n])
    ends = np.append(place[starts], len(data)).astype(np.int32)
    pieces = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(data)])
    return pieces, np.searchsorted(starts, edges)


def encode_texts(vocabulary: Vocabulary, texts: pa.Array) -> pa.ListArray:
    """The ids of each text."""
    pieces, rows = split_pieces(texts)
    coded = pieces.dictionary_encode()
    distinct = encode_pieces(vocabulary, coded.dictionary)
    ids = distinct.take(coded.indices)
    return pa.ListArray.from_arrays(ids.offsets.take(pa.array(rows)), ids.values)


def encode(docs: DataFrame, rank_file: str, text: str = "text", output: str = "token_ids") -> DataFrame:
    """Add the ids of every text as an array of integers."""
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(rank_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, text, ENCODE_BYTES):
            yield replaced(block, **{output: encode_texts(shared.value, block.column(text))})

    return docs.mapInArrow(run, with_field(docs, output, T.ArrayType(T.IntegerType())))


def decode(docs: DataFrame, rank_file: str, ids: str = "token_ids", output: str = "decoded") -> DataFrame:
    """Add the bytes that the ids stand for."""
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(rank_file).tokens)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = pa.array(shared.value, pa.binary())
        for batch in batches:
            lists = batch.column(ids)
            parts = pa.ListArray.from_arrays(lists.offsets, tokens.take(lists.values))
            yield replaced(batch, **{output: pc.fill_null(pc.binary_join(parts, b""), b"")})

    return docs.mapInArrow(run, with_field(docs, output, T.BinaryType()))


def with_field(docs: DataFrame, name: str, kind: T.DataType) -> T.StructType:
    fields = [T.StructField(f.name, kind) if f.name == name else f for f in docs.schema]
    return T.StructType(fields + [T.StructField(name, kind)] * (name not in docs.columns))


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def token_round_trip(spark: SparkSession, data_dir: str, rank_file: str | None = None) -> DataFrame:
    """Encode and decode every document: number of ids, and digests of the ids and of the decoded
    bytes. The rank file is by default byte_bpe_50k.tiktoken in the folder TOKENIZER_DIR."""
    rank_file = rank_file or default_ranks()
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    coded = decode(encode(docs, rank_file).drop("text"), rank_file)
    return coded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))

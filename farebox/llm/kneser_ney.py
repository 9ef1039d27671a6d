"""An interpolated modified Kneser-Ney model of word triples or pairs, counted in Spark.

A model of order 3 looks at two words before each word, backs off to one and then to none; order 2 looks
at one. As usual, lower levels count in how many surroundings a word or pair occurs, not how often, except
for pairs at the begin of a text, which nothing precedes.

Counting yields sorted arrays, cut into parts by the leading bits of a hash: the words and the pairs with
their counts and back-off figures, and for each pair the words that stand before it. They are files in the
shared folder. Workers map them into memory and look up the sorted keys of a block of texts at a time, so
a worker needs memory for a block, not for the model.

Words are blank-separated and lower-cased (A-Z); every text ends with an end sign that counts as a
word. NULL and empty texts consist of the end sign alone. Repeated rows count each time. A word that
training did not see gets the share that the model keeps for unseen words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.storage import mapped_array, mounted_folder, stored, write_array
from farebox.llm.text import blocks, mix, replaced, words_of
from farebox.session import configure

BEGIN, END = np.uint64(1), np.uint64(2)
FLUSH_WORDS = 1_000_000
SCORED_BYTES = 4 << 20


def merged(keys: np.ndarray, *counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys in order, and the sums of their counts."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return keys[first], *(np.add.reduceat(c[order], first) if len(first) else c for c in counts)


def merged_rows(pair: np.ndarray, outer: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Distinct rows of both columns in order, and the sums of their counts."""
    order = np.lexsort((outer, pair))
    pair, outer = pair[order], outer[order]
    first = np.flatnonzero(np.append(True, (pair[1:] != pair[:-1]) | (outer[1:] != outer[:-1]))[:len(pair)])
    sums = np.diff(np.append(first, len(pair))) if counts is None else np.add.reduceat(counts[order].astype(np.int64), first)
    return pair[first], outer[first], sums


def signed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an end sign after each text, and the rows' offsets in them."""
    hashes, rows = words_of(texts)
    return np.insert(hashes, rows[1:], END), rows + np.arange(len(rows))


class HashParts(NamedTuple):
    """Sorted 64-bit keys in files by their leading bits. A key's number is its place in them all."""

    path: str
    bits: int
    sizes: list[int]

    def column(self, name: str, part: int, kind: type) -> np.ndarray:
        return mapped_array(f"{self.path}-{part}.{name}", kind)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Part and place of sorted keys; the place of an unknown key is -1."""
        part = (keys >> np.uint64(64 - self.bits)).astype(np.int64)
        edges = np.searchsorted(part, np.arange(len(self.sizes) + 1))
        place = np.full(len(keys), -1, np.int64)
        for p in np.flatnonzero(np.diff(edges)):
            if self.sizes[p]:
                there, wanted = self.column("key", p, np.uint64), keys[edges[p]:edges[p + 1]]
                at = np.minimum(np.searchsorted(there, wanted), len(there) - 1)
                place[edges[p]:edges[p + 1]] = np.where(there[at] == wanted, at, -1)
        return part, place

    def read(self, name: str, kind: type, part: np.ndarray, place: np.ndarray) -> np.ndarray:
        """A column's values at parts (in order) and places, 0 for unknown keys."""
        values = np.zeros(len(part), kind)
        edges = np.searchsorted(part, np.arange(len(self.sizes) + 1))
        for p in np.flatnonzero(np.diff(edges)):
            if self.sizes[p]:
                at = place[edges[p]:edges[p + 1]]
                values[edges[p]:edges[p + 1]] = np.where(at >= 0, self.column(name, p, kind)[at], 0)
        return values

    def numbers(self, part: np.ndarray, place: np.ndarray) -> np.ndarray:
        return np.where(place >= 0, np.concatenate(([0], np.cumsum(self.sizes)))[part] + place, -1)


def write_counts(path: str, counts: np.ndarray) -> None:
    """Write counts, nearly all of which are small, as bytes, and the large ones apart."""
    large = np.flatnonzero(counts >= 255)
    write_array(path, np.minimum(counts, 255).astype(np.uint8))
    write_array(f"{path}-at", large)
    write_array(f"{path}-of", counts[large].astype(np.int64))


def read_counts(path: str, at: np.ndarray) -> np.ndarray:
    counts = mapped_array(path, np.uint8)[at].astype(np.int64)
    large = np.flatnonzero(counts == 255)
    counts[large] = listed(path, at[large], np.int64, 0)
    return counts


def listed(path: str, at: np.ndarray, kind: type, other: float) -> np.ndarray:
    """The values of the places that a file lists, and another value for all others."""
    places = mapped_array(f"{path}-at", np.int64)
    if not len(places):
        return np.full(len(at), other, kind)
    found = np.minimum(np.searchsorted(places, at), len(places) - 1)
    return np.where(places[found] == at, mapped_array(f"{path}-of", kind)[found], other)


def search_rows(values: np.ndarray, first: np.ndarray, last: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The place of each wanted value in its own sorted row values[first:last], or -1."""
    low, high = first.astype(np.int64), last.astype(np.int64)
    open_ = np.flatnonzero(low < high)
    while len(open_):
        middle = (low[open_] + high[open_]) // 2
        less = values[middle] < wanted[open_]
        low[open_[less]] = middle[less] + 1
        high[open_[~less]] = middle[~less]
        open_ = open_[low[open_] < high[open_]]
    place = np.full(len(low), -1, np.int64)
    inside = np.flatnonzero(low < last)
    place[inside] = np.where(values[low[inside]] == wanted[inside], low[inside], -1)
    return place


def by_part(bits: int, keys: np.ndarray, *columns: np.ndarray) -> Iterator[tuple]:
    """Cut columns whose keys are sorted into parts, as bytes."""
    edges = np.searchsorted(keys >> np.uint64(64 - bits), np.arange((1 << bits) + 1, dtype=np.uint64))
    for part in np.flatnonzero(np.diff(edges)):
        yield int(part), *(c[edges[part]:edges[part + 1]].tobytes() for c in columns)


def batch_of(rows: Iterator[tuple], names: list[str]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.RecordBatch.from_arrays(
        [pa.array(c, pa.int32() if name == "part" else pa.binary()) for c, name in zip(columns, names, strict=True)], names=names)


def joined(column: pd.Series, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column), kind)


def planes(values: np.ndarray) -> np.ndarray:
    """The bytes of 32-bit numbers, first all lowest ones and so on: sorted numbers then compress well."""
    return np.ascontiguousarray(values.astype("<u4").view(np.uint8).reshape(-1, 4).T)


def from_planes(column: pd.Series) -> np.ndarray:
    return np.concatenate([np.ascontiguousarray(np.frombuffer(x, np.uint8).reshape(4, -1).T).view("<u4").ravel() for x in column])


def discounts(n: np.ndarray) -> np.ndarray:
    """Discounts of counts 0, 1, 2 and 3 or more, from how many keys have the counts 1 to 4. Where these
    figures leave nothing for unseen words, usual discounts stand in."""
    usual = np.array([0, 0.5, 1.0, 1.5])
    if min(n) <= 0:
        return usual
    y = n[0] / (n[0] + 2 * n[1])
    found = np.minimum([0, *(i - (i + 1) * y * n[i] / n[i - 1] for i in (1, 2, 3))], [0, 1, 2, 3])
    return found if min(found[1:]) > 0 else usual


def tally(counts: np.ndarray) -> np.ndarray:
    """How many counts are 1, 2, 3, 4, and 3 or more."""
    few = np.bincount(np.minimum(counts, 5), minlength=6)
    return np.array([*few[1:5], few[3:].sum()])


class Model(NamedTuple):
    order: int
    words: HashParts
    pairs: HashParts
    tokens: int               # N: all words of the training texts, end signs included
    distinct: int             # V: distinct ones
    of_triples: np.ndarray    # discounts
    of_pairs: np.ndarray
    of_words: np.ndarray
    kept: float               # share of the lowest level that is spread over all words

    def score(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """For each text: words, known words, log10 by word frequency alone, log10 by the model."""
        hashes, rows = signed_words(texts)
        keys, at = np.unique(np.append(hashes, BEGIN), return_inverse=True)
        part, place = self.words.find(keys)
        count, follow, total = (self.words.read(c, np.int64, part, place) for c in ("count", "follow", "total"))
        back, number = self.words.read("back", np.float64, part, place), self.words.numbers(part, place)
        plain = np.log10((count + 1) / (self.tokens + self.distinct + 1))
        low = np.maximum(follow - self.of_words[np.minimum(follow, 3)], 0) / max(sum(self.pairs.sizes), 1) + self.kept / (self.distinct + 1)
        word, before = at[:-1], before_each(at[:-1], rows, at[-1])
        both, which = np.unique(pair_keys(number[before], number[word]), return_inverse=True)
        part, place = self.pairs.find(both)
        strange = np.zeros(len(both), bool)
        strange[which[(number[before] < 0) | (number[word] < 0)]] = True
        place[strange] = -1
        together = self.pairs.read("value", np.int64, part, place)[which]
        likely = np.where(total[before] > 0, discounted(together, self.of_pairs) / np.maximum(total[before], 1) + back[before] * low[word], low[word])
        if self.order == 3:
            # the pair before a word is the one that ends at the word before it; a text's first word has none
            inner = np.setdiff1d(np.arange(len(word)), rows[:-1], assume_unique=True)
            often, spread = self.pairs.read("count", np.int64, part, place), self.pairs.read("back", np.float64, part, place)
            spread[np.isnan(spread)] = self.of_triples[1]
            context = which[inner - 1]
            triple = self.times(part, place, which[inner], number[before[inner - 1]])
            likely[inner] = np.where(often[context] > 0, discounted(triple, self.of_triples) / np.maximum(often[context], 1)
                                     + spread[context] * likely[inner], likely[inner])
        return (np.diff(rows), *(np.add.reduceat(x, rows[:-1]) for x in ((count[word] > 0).astype(np.int64), plain[word], np.log10(likely))))

    def times(self, part: np.ndarray, place: np.ndarray, pair: np.ndarray, before: np.ndarray) -> np.ndarray:
        """How often word numbers stand before pairs, which are given by their index in part and place."""
        times = np.zeros(len(pair), np.int64)
        order = np.argsort(pair, kind="stable")
        order = order[(place[pair[order]] >= 0) & (before[order] >= 0)]
        parts = part[pair[order]]
        edges = np.searchsorted(parts, np.arange(len(self.pairs.sizes) + 1))
        for p in np.flatnonzero(np.diff(edges)):
            some = order[edges[p]:edges[p + 1]]
            starts, at = self.pairs.column("row", p, np.uint32), place[pair[some]]
            found = search_rows(self.pairs.column("before", p, np.uint32), starts[at], starts[at + 1], before[some])
            known = found >= 0
            times[some[known]] = read_counts(f"{self.pairs.path}-{p}.times", found[known])
        return times


class PairParts(HashParts):
    """Parts whose columns are packed. The back-off share is NaN where no word follows a pair twice."""

    def read(self, name: str, kind: type, part: np.ndarray, place: np.ndarray) -> np.ndarray:
        values = np.zeros(len(part), kind)
        edges = np.searchsorted(part, np.arange(len(self.sizes) + 1))
        for p in np.flatnonzero(np.diff(edges)):
            some = edges[p] + np.flatnonzero(place[edges[p]:edges[p + 1]] >= 0)
            if len(some):
                path = f"{self.path}-{p}.{name}"
                values[some] = listed(path, place[some], kind, np.nan) if name == "back" else read_counts(path, place[some])
        return values


def discounted(counts: np.ndarray, by: np.ndarray) -> np.ndarray:
    return np.maximum(counts - by[np.minimum(counts, 3)], 0)


def before_each(words: np.ndarray, rows: np.ndarray, begin: int) -> np.ndarray:
    """The word before each word, and the begin sign before each text."""
    before = np.append(begin, words[:-1])[:len(words)]
    before[rows[:-1]] = begin
    return before


def pair_keys(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """One key for two word numbers; the scramble is reversible, so keys are exact."""
    return mix(before.astype(np.uint64) << np.uint64(32) | word.astype(np.uint64) & np.uint64(0xFFFFFFFF))


def unmixed(x: np.ndarray) -> np.ndarray:
    """What mix() scrambled."""
    for factor in (0xC4CEB9FE1A85EC53, 0xFF51AFD7ED558CCD):
        x = (x ^ (x >> np.uint64(33))) * np.uint64(pow(factor, -1, 1 << 64))
    return x ^ (x >> np.uint64(33))


def train(docs: DataFrame, text: str = "text", order: int = 3) -> Model:
    """Count words, then pairs and what stands before them, over all given texts."""
    if order not in (2, 3):
        raise ValueError("order must be 2 or 3")
    spark = docs.sparkSession
    docs = docs.select(text)
    folder = mounted_folder(spark, "word-pairs")
    bits = max(5, (2 * int(spark.conf.get("spark.sql.shuffle.partitions")) - 1).bit_length())
    word_bits = bits - 3  # words are far fewer than pairs

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = np.array([BEGIN]), np.array([0])  # the begin sign is looked up, but never counted
        for block in blocks(batches, text):
            found = np.unique(signed_words(block.column(text))[0], return_counts=True)
            keys, counts = merged(np.append(keys, found[0]), np.append(counts, found[1]))
        yield batch_of(by_part(word_bits, keys, keys, counts), ["part", "keys", "counts"])

    def keep_words(group: pd.DataFrame) -> pd.DataFrame:
        keys, counts = merged(joined(group["keys"], np.uint64), joined(group["counts"], np.int64))
        part = group["part"].iloc[0]
        write_array(f"{folder}/words-{part}.key", keys)
        write_array(f"{folder}/words-{part}.count", counts)
        return pd.DataFrame({"part": [part], "size": [len(keys)], "total": [counts.sum()], "seen": [(counts > 0).sum()],
                             "texts": [counts[keys == END].sum()]})

    counted = docs.mapInArrow(count_words, "part int, keys binary, counts binary").groupBy("part") \
        .applyInPandas(keep_words, "part int, size long, total long, seen long, texts long")
    rows = stored(counted, "word-counts").collect()  # a row for each part
    sizes = [0] * (1 << word_bits)
    for row in rows:
        sizes[row.part] = row["size"]
    if sum(sizes) >= 1 << 32:
        raise ValueError("more than 2**32 distinct words")
    words = HashParts(f"{folder}/words", word_bits, sizes)
    starts = np.concatenate(([0], np.cumsum(sizes)))

    begin = int(words.numbers(*words.find(np.array([BEGIN])))[0])

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held = [], 0

        def flush() -> pa.RecordBatch:
            pair, outer = (np.concatenate([w[i] for w in waiting]) for i in (0, 1))
            pair, outer, counts = merged_rows(pair, outer)
            part = mix(pair) >> np.uint64(64 - bits)
            order_ = np.argsort(part.astype(np.uint16 if bits <= 16 else np.uint32), kind="stable")
            edges = np.searchsorted(part[order_], np.arange((1 << bits) + 1, dtype=np.uint64))
            rows = []
            for p in np.flatnonzero(np.diff(edges)):
                some = order_[edges[p]:edges[p + 1]]
                rows.append((int(p), *(planes(x).tobytes() for x in (pair[some] >> np.uint64(32), pair[some], outer[some], counts[some]))))
            return batch_of(rows, ["part", "befores", "words", "outer", "counts"])

        for block in blocks(batches, text):
            hashes, rows = signed_words(block.column(text))
            keys, at = np.unique(hashes, return_inverse=True)
            word = words.numbers(*words.find(keys))[at]
            before = before_each(word, rows, begin)
            outer = before_each(before, rows, begin) if order == 3 else np.zeros_like(word)
            waiting.append((before.astype(np.uint64) << np.uint64(32) | word.astype(np.uint64), outer.astype(np.uint32)))
            held += len(word)
            if held >= FLUSH_WORDS:
                yield flush()
                waiting, held = [], 0
        if waiting:
            yield flush()

    def keep_pairs(group: pd.DataFrame) -> pd.DataFrame:
        """Write a part of the pairs. Return what it holds of each word: how many pairs of the values 1, 2
        and more it begins, their sum, and how many it ends; and of each pair that a word follows repeatedly:
        how often such words follow, and how many do so twice and more often."""
        before, word, outer, counts = (from_planes(group[c]) for c in ("befores", "words", "outer", "counts"))
        part = group["part"].iloc[0]
        path = f"{folder}/pairs-{part}"
        hashed, outer, counts = merged_rows(mix(before.astype(np.uint64) << np.uint64(32) | word), outer, counts)
        first = np.flatnonzero(np.append(True, hashed[1:] != hashed[:-1]))
        keys, sums = hashed[first], np.add.reduceat(counts, first)
        plain = unmixed(keys)
        before, word = (plain >> np.uint64(32)).astype(np.int64), (plain & np.uint64(0xFFFFFFFF)).astype(np.int64)
        rows = np.append(first, len(hashed))
        value = np.where(before == begin, sums, np.diff(rows)) if order == 3 else sums
        write_array(f"{path}.key", keys)
        write_counts(f"{path}.value", value)
        found, triples = [], np.zeros(0, np.int64)
        if order == 3:
            write_counts(f"{path}.count", sums)
            write_array(f"{path}.row", rows.astype(np.uint32))
            write_array(f"{path}.before", outer)
            write_counts(f"{path}.times", counts)
            middle = np.repeat(before, np.diff(rows))
            triples = counts[middle != begin]
            again = np.flatnonzero((counts > 1) & (middle != begin))
            context, *figures = merged(mix(outer[again].astype(np.uint64) << np.uint64(32) | middle[again].astype(np.uint64)),
                                       counts[again], (counts[again] == 2).astype(np.int64), (counts[again] > 2).astype(np.int64))
            shelf = np.searchsorted(context >> np.uint64(64 - word_bits), np.arange((1 << word_bits) + 1, dtype=np.uint64))
            found = [(3, int(p), context[shelf[p]:shelf[p + 1]].tobytes(), *(planes(x[shelf[p]:shelf[p + 1]]).tobytes() for x in figures), None, None)
                     for p in np.flatnonzero(np.diff(shelf))]
        none = np.zeros_like(word)
        number, *figures = merged(np.append(before, word), *(np.append(x, y) for x, y in (
            (value == 1, none), (value == 2, none), (value > 2, none), (value, none), (none, none + 1))))
        edges = np.searchsorted(number, starts)
        found += [(2, int(p), *(planes(x[edges[p]:edges[p + 1]]).tobytes() for x in (number - starts[p], *figures)))
                  for p in np.flatnonzero(np.diff(edges))]
        out = pd.DataFrame(found, columns=["level", "part", "places", "once", "twice", "more", "total", "follow"])
        tallies = [*tally(value).tolist(), *tally(triples).tolist()]
        return out.assign(tally=[tallies] + [None] * (len(out) - 1), pair_part=part, size=len(keys))

    figures = stored(docs.mapInArrow(count_pairs, "part int, befores binary, words binary, outer binary, counts binary").groupBy("part").applyInPandas(
        keep_pairs, "level int, part int, places binary, once binary, twice binary, more binary, total binary, follow binary, tally array<long>, "
                    "pair_part int, size long"), "word-figures")
    pair_sizes, tallies = [0] * (1 << bits), np.zeros(10, np.int64)
    for row in figures.where("tally is not null").select("pair_part", "size", "tally").collect():
        pair_sizes[row.pair_part] = row["size"]
        tallies += row.tally
    of_pairs, of_triples = discounts(tallies[:4]), discounts(tallies[5:9])
    pairs = PairParts(f"{folder}/pairs", bits, pair_sizes)

    def keep_figures(group: pd.DataFrame) -> pd.DataFrame:
        part = group["part"].iloc[0]
        if group["level"].iloc[0] == 3:
            keys, often, twice, more = merged(joined(group["places"], np.uint64), *(from_planes(group[c]).astype(np.int64) for c in ("once", "twice", "more")))
            its_part, place = pairs.find(keys)
            total = pairs.read("count", np.int64, its_part, place)
            back = ((total - often) * of_triples[1] + twice * of_triples[2] + more * of_triples[3]) / total
            for p in range(part << bits - word_bits, part + 1 << bits - word_bits):
                write_array(f"{folder}/pairs-{p}.back-at", place[its_part == p])
                write_array(f"{folder}/pairs-{p}.back-of", back[its_part == p])
            return pd.DataFrame({"part": [part], "tally": [None]})
        place = from_planes(group["places"])
        once, twice, more, total, follow = (np.bincount(place, from_planes(group[c]), sizes[part]) for c in ("once", "twice", "more", "total", "follow"))
        write_array(f"{folder}/words-{part}.total", total.astype(np.int64))
        write_array(f"{folder}/words-{part}.back", (once * of_pairs[1] + twice * of_pairs[2] + more * of_pairs[3]) / np.maximum(total, 1))
        write_array(f"{folder}/words-{part}.follow", follow.astype(np.int64))
        return pd.DataFrame({"part": [-1], "tally": [tally(follow.astype(np.int64)).tolist()]})

    word_tally, shelves = np.zeros(5, np.int64), set(range(1 << word_bits)) if order == 3 else set()
    for row in figures.groupBy("level", "part").applyInPandas(keep_figures, "part int, tally array<long>").collect():
        shelves.discard(row.part)
        word_tally += row.tally or 0
    for p in (p for shelf in shelves for p in range(shelf << bits - word_bits, shelf + 1 << bits - word_bits)):
        write_array(f"{folder}/pairs-{p}.back-at", np.zeros(0, np.int64))
    of_words = discounts(word_tally[:4])
    kept = float(word_tally[[0, 1, 4]] @ of_words[1:]) / sum(pair_sizes) if sum(pair_sizes) else 1.0
    return Model(order, words, pairs, sum(r.total for r in rows), sum(r.seen for r in rows), of_triples, of_pairs, of_words, kept)


def score(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Add n_tokens, n_known, base_score (by word frequency alone), score (log10 by the model) and perplexity."""
    names = ["n_tokens", "n_known", "base_score", "score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, text, SCORED_BYTES):
            yield replaced(block, **{name: pa.array(x) for name, x in zip(names, model.score(block.column(text)), strict=True)})

    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name not in names]
    docs = docs.select(*(F.col(f"`{f.name}`") for f in docs.schema if f.name not in names))
    scored = docs.mapInArrow(run, ", ".join([*kept, "n_tokens long, n_known long, base_score double, score double"]))
    return scored.withColumn("perplexity", F.exp(-F.col("score") * math.log(10) / F.col("n_tokens")))


def held_out(key: str = "doc_id") -> Column:
    """A seventh of the documents, which the model is not trained on."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 7 == 2, F.lit(False))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model of all documents outside the held-out seventh."""
    docs = configure(spark).read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    model = train(docs.where(~held_out()))
    return score(docs, model).select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
                                     "base_score", "score", "perplexity")

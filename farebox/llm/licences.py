"""Find licence notices in texts with a positional index of rare words.

The index holds, for each template, the places of its rarest words by inverse document frequency
over the given corpus. A file's occurrences of these words are looked up, each giving the place where
the template would begin; places on which the rare words agree are candidates, and there the
mandatory key phrase is verified word by word. Words are runs of ASCII letters, digits and non-ASCII
characters, with A-Z lower-cased.

NULL and empty texts have no words, no labels and score 0. Repeated rows are scanned alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.text import LOWER_VALUES, Words, blocks, find_runs, row_of, span_hashes, utf8

WORD_BYTES = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])


class Template(NamedTuple):
    """A notice; ``key`` is the part that must stand there word by word. Plain phrases are their own
    key and count as places of their label."""

    label: str
    notice: str
    key: str


#: Phrases whose every place is reported.
PHRASES = [Template("mit", "mit license", "mit license"), Template("apache", "apache license", "apache license"),
           Template("gpl", "general public license", "general public license")]
#: Further notices; they only add labels.
NOTICES = [
    Template("agpl", "gnu affero general public license", "affero general public license"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
             "redistribution and use in source and binary forms"),
    Template("cc-by", "licensed under cc by 4 0", "under cc by 4 0"),
    Template("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    Template("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    Template("lgpl", "gnu lesser general public license", "lesser general public license"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
             "permission is hereby granted free of charge to any person"),
    Template("mpl", "mozilla public license version 2 0", "mozilla public license"),
]


def words_in(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = utf8(texts)
    words: Words = find_runs(WORD_BYTES[data], offsets)
    return span_hashes(data, words.starts, words.ends, LOWER_VALUES), words.rows


def vocabulary(templates: list[Template]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Sorted hashes of the templates' words, and each template as numbers of words in them."""
    hashes, rows = words_in(pa.array([t.notice for t in templates]))
    known = np.unique(hashes)
    return known, np.split(np.searchsorted(known, hashes), rows[1:-1])


def look_up(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The number of each word in the vocabulary, -1 for others."""
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return np.where(known[at] == hashes, at, -1)


def document_frequencies(docs: DataFrame, known: np.ndarray, text: str = "text") -> np.ndarray:
    """In how many texts each vocabulary word stands, over all of them."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(known), np.int64)
        for block in blocks(batches, text):
            hashes, rows = words_in(block.column(text))
            number = look_up(known, hashes)
            hit = number >= 0
            total += np.bincount(np.unique(row_of(rows)[hit] * len(known) + number[hit]) % len(known), minlength=len(known))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(known))), pa.array(total)], names=["word", "n"])

    counted = docs.select(text).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    found = np.zeros(len(known), np.int64)
    for row in counted.collect():  # one row for each vocabulary word
        found[row.word] = row.n
    return found


class Index(NamedTuple):
    known: np.ndarray
    templates: list[Template]
    words: list[np.ndarray]
    rare: list[np.ndarray]       # places of each template's rarest words
    key: list[tuple[int, int]]   # span of the key phrase in the template


def build_index(docs: DataFrame, templates: list[Template], rare_words: int = 2, text: str = "text") -> Index:
    known, words = vocabulary(templates)
    frequency = document_frequencies(docs, known, text)
    rare, keys = [], []
    for template, numbers in zip(templates, words, strict=True):
        key = template.key.split()
        notice = template.notice.split()
        begin = next(i for i in range(len(notice)) if notice[i:i + len(key)] == key)
        keys.append((begin, begin + len(key)))
        inside = np.arange(begin, begin + len(key))
        rare.append(inside[np.argsort(frequency[numbers[inside]], kind="stable")][:rare_words])
    return Index(known, templates, words, rare, keys)


def places(index: Index, number: np.ndarray, row: np.ndarray, template: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the template's key phrase stands: word places, and the share of the notice that is there."""
    words, (begin, end) = index.words[template], index.key[template]
    starts = None
    for place in index.rare[template]:
        at = np.flatnonzero(number == words[place]) - place
        starts = at if starts is None else np.intersect1d(starts, at, assume_unique=True)
    starts = starts[(starts + begin >= 0) & (starts + end <= len(number))]
    key = starts[:, None] + np.arange(begin, end)
    starts = starts[((number[key] == words[begin:end]) & (row[key] == row[key[:, :1]])).all(axis=1)]
    whole = starts[:, None] + np.arange(len(words))
    inside = np.clip(whole, 0, max(len(number) - 1, 0))
    there = (number[inside] == words) & (whole == inside) & (row[inside] == row[starts + begin][:, None])
    return starts + begin, there.mean(axis=1)


def scan(docs: DataFrame, phrases: list[Template] = PHRASES, notices: list[Template] = NOTICES,
         key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each text: its key, number of words, places of the phrases (how many, first and
    last word), labels of the phrases, all labels, and the share of the best notice that is there."""
    docs = docs.select(key, text)
    index = build_index(docs, phrases + notices, text=text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, text):
            hashes, rows = words_in(block.column(text))
            number, row, n = look_up(index.known, hashes), row_of(rows), block.num_rows
            count, score = np.zeros(n, np.int64), np.zeros(n)
            first, last = np.full(n, len(number) + 1), np.full(n, -1)
            labels: dict[int, set[str]] = {}
            base: dict[int, set[str]] = {}
            for t, template in enumerate(index.templates):
                at, share = places(index, number, row, t)
                where = row[at]
                np.maximum.at(score, where, share)
                for i in np.unique(where):
                    labels.setdefault(i, set()).add(template.label)
                if t < len(phrases):
                    count += np.bincount(where, minlength=n)
                    np.minimum.at(first, where, at - rows[where])
                    np.maximum.at(last, where, at - rows[where])
                    for i in np.unique(where):
                        base.setdefault(i, set()).add(template.label)
            none = count == 0
            yield pa.RecordBatch.from_arrays([
                block.column(key), pa.array(np.diff(rows)), pa.array(count),
                pa.array(first, mask=none), pa.array(last, mask=none),
                *(pa.array([",".join(sorted(found.get(i, ()))) for i in range(n)], pa.string()) for found in (base, labels)),
                pa.array(score)], names=names)

    names = [key, "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    kind = docs.schema[key].dataType.simpleString()
    return docs.mapInArrow(run, f"`{key}` {kind}, n_words long, n_base long, first_word long, last_word long, "
                                "base_labels string, labels string, score double")


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan every document for licence phrases and notices."""
    return scan(spark.read.parquet(f"{data_dir}/documents.parquet"))

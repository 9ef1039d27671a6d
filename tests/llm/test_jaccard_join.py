import random
import re

import pytest

from farebox.llm import components, jaccard_join


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()}


def expected(texts):
    sets, at = [shingles(t) for t in texts], list(range(len(texts)))

    def root(i):
        while at[i] != i:
            i = at[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                x, y = sorted((root(i), root(j)))
                at[y] = x
    return [(len(s), root(i)) for i, s in enumerate(sets)]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(21)
    vocabulary = ["".join(rng.choices("abcdefg", k=5)) for _ in range(300)]
    words = lambda n: rng.choices(vocabulary, k=n)
    passage, made = words(25), []
    for _ in range(60):  # families of near copies, some just below and some just above the limit
        base = words(rng.choice([6, 15, 40, 120]))
        for _ in range(rng.randint(1, 8)):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 1, 2, 3])):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            made.append(" ".join(copy[:rng.choice([None, None, -1, -3])]))
    made += [" ".join(words(rng.randint(0, 12)) + passage + words(rng.randint(0, 12))) for _ in range(120)]
    template = words(80)
    for _ in range(150):  # one large group
        copy = list(template)
        copy[rng.randrange(80)] = rng.choice(vocabulary)
        made.append(" ".join(copy))
    return made + [None, "", " \n", "one", "One", "two words", "Two  words", "a a a a a a a", "a a a a a", "same text here"] + ["same text here"] * 20 + ["x " * 60000]


@pytest.mark.parametrize("tile", [4000, 20])
def test_groups_equal_brute_force(spark, texts, monkeypatch, tile):
    monkeypatch.setattr(jaccard_join, "TILE", tile)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, class string").repartition(3)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.groups(docs).collect()}
    assert [found[i] for i in range(len(texts))] == expected(texts)


def test_keep_one(spark, texts):
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(0, texts[0], "x"), (None, "alone without a key at all", "x"), (None, texts[0], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, class string").repartition(3)
    kept = jaccard_join.keep_one(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == [i for i, (_, c) in enumerate(expected(texts)) if c == i]
    assert kept.where("doc_id is null").count() == 1 and jaccard_join.keep_one(docs.limit(0)).count() == 0


def test_components_of_chains(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (103, 101), (7, 7)]
    found = {r.node: r.component for r in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {100: 100, 101: 100, 103: 100}


def test_finished_buckets_are_not_searched_again(spark, texts, monkeypatch):
    searched = []

    def counted(*args, tiles=jaccard_join.tiles):
        rows = tiles(*args)
        searched.append(rows.count())
        return rows

    monkeypatch.setattr(jaccard_join, "tiles", counted)
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(3)
    jaccard_join.groups(docs)
    assert searched[0] > 0 and sum(searched[1:]) < searched[0]

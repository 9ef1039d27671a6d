"""Syncmer fingerprints, shards, nearest neighbours and source mixing."""
import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from farebox.llm import mixing, neighbours, shards, syncmers


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(n))


def test_fingerprints(spark):
    rng = random.Random(2)
    texts = [words(rng, n) for n in (300, 300, 5, 1, 900, 20000)] + [None, "", "ab", "ab", "é" * 500]
    docs = spark.createDataFrame([(10 * i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, _range string")
    out = {r.doc_id // 10: r for r in syncmers.compare_with_next(docs.repartition(3)).collect()}
    assert len(out) == len(texts)
    for i, text in enumerate(texts):
        text, after = text or "", texts[(i + 1) % len(texts)] or ""
        edited = text[:len(text) - len(text) // 4] + after[:len(text) // 4]
        assert out[i].n_chars == len(text) and out[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert out[i].fingerprint == syncmers.fingerprint(text) and out[i].edited_fingerprint == syncmers.fingerprint(edited)
    assert out[0].near_edited > 0.4 and out[0].near_next < 0.05 and out[8].near_next == 1.0
    assert syncmers.compare_with_next(docs.limit(0)).count() == 0


def test_long_texts_keep_the_anchors_of_a_shared_passage():
    rng = random.Random(12)
    passage = words(rng, 300)
    one, other = (syncmers.fingerprint(words(rng, 15_000) + passage + words(rng, 15_000)) for _ in range(2))
    assert 0 < syncmers.likeness(one, other) < 0.05
    assert syncmers.likeness(one, syncmers.fingerprint(words(rng, 30_000))) == 0
    text = words(rng, 20_000)
    for share in (0.5, 0.9):  # the likeness of texts follows what they share
        near = syncmers.likeness(syncmers.fingerprint(text), syncmers.fingerprint(text[:int(share * len(text))]))
        assert abs(near - share) < 0.06


def test_syncmers_do_not_depend_on_what_surrounds_them():
    rng = random.Random(4)
    passage = words(rng, 60)
    alone = set(syncmers.anchors(passage)[0].tolist())
    assert alone and alone <= set(syncmers.anchors(words(rng, 30) + passage + words(rng, 9))[0].tolist())


def test_shards_are_even_and_gapless(spark):
    rng = random.Random(6)
    rows = [(i, words(rng, rng.randint(0, 60)), "a") for i in range(1500)]
    rows += [(5000 + i, "the same text", "b") for i in range(1500)] + [(70007, None, "c"), (None, "", "c")] + [(70009, "repeated row", "d")] * 300
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string").repartition(4)
    out = shards.deal(docs, shards=8, ranges=128).toPandas()
    sizes = out.groupby("shard")["size"].sum()
    assert len(out) == len(rows) and len(sizes) == 8 and sizes.max() <= 1.05 * sizes.min()
    for _, slots in out.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))
    crc = {i: zlib.crc32((t or "").encode()) for i, t, _ in rows}
    assert all(crc[None if np.isnan(i) else int(i)] == c for i, c in zip(out.doc_id, out.text_crc32))
    assert shards.deal(docs.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_equal_texts_share_a_shard(spark, folder):
    docs = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/{folder}/documents.parquet")
    out = shards.deal(docs.withColumn("text", F.coalesce("text", F.lit("")))).toPandas()
    sizes = out.groupby("shard")["size"].sum()
    groups = out.groupby(["text_crc32", "size"]).agg(total=("size", "sum"), shards=("shard", "nunique"))
    assert len(sizes) == 16 and sizes.max() <= 1.02 * sizes.min()
    assert (groups.shards[groups.total <= sizes.sum() / 16] == 1).all()


def test_only_groups_above_a_share_are_split(spark):
    # one text has a third of all bytes, another a twentieth
    rows = [(i, f"text number {i}") for i in range(6000)] + [(i, "a very common text") for i in range(10_000, 13_500)] + [(i, "a common text") for i in range(20_000, 20_600)]
    out = shards.deal(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), shards=8, ranges=256).toPandas()
    sizes = out.groupby("shard")["size"].sum()
    assert sizes.max() <= 1.02 * sizes.min() and out.shard[out.doc_id.between(20_000, 20_600)].nunique() == 1
    assert out.shard[out.doc_id.between(10_000, 13_500)].nunique() > 1
    for _, slots in out.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(900, 24)) * rng.uniform(0.5, 2, (900, 1))
    vectors[100:160] = vectors[100]  # ties
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    rows += [(1000, None, ""), (1020, [0.0] * 24, ""), (1040, [float("nan")] + [1.0] * 23, ""), (1060, [1.0, None] * 12, ""), (1080, [1.0], ""), rows[20]]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, bucket string").coalesce(2)
    out = neighbours.search(table, F.col("vec_id") % 20 == 0, k=10, tables=4).toPandas()
    assert set(out.query_id) == set(range(0, 900, 20)) and (out.groupby("query_id").size() == 10).all()
    hits = 0
    for query, found in out.sort_values("rank").groupby("query_id"):
        scores = (vectors * vectors[query]).sum(axis=1)
        assert np.allclose(found.score, scores[found.vec_id], rtol=1e-12)
        order = [i for i in np.lexsort((np.arange(900), -scores)) if i != query][:10]
        hits += len(set(order) & set(found.vec_id))
        assert list(found.vec_id) == sorted(found.vec_id, key=lambda i: (-scores[i], i))
    assert hits >= 0.9 * len(out)
    assert neighbours.search(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_mixing_weights():
    weights = mixing.weights_for([900, 50, 50], entropy=0.9, repeats=1000)
    assert abs(-(weights * np.log(weights)).sum() - 0.9 * np.log(3)) < 1e-6
    weights = np.array(mixing.weights_for([900, 50, 50], entropy=1.0, repeats=3)) / [900, 50, 50]
    assert abs(weights.max() / weights.min() - 3) < 1e-6
    assert mixing.weights_for([10, 10], entropy=0.9, repeats=2) == [0.5, 0.5]


def test_mix_takes_any_column_names_and_ends_at_the_budget(spark):
    rng = random.Random(13)
    rows = [(i, words(rng, rng.randint(1, 9)), "big" if i % 5 else "small", 1, 2, "x", None, 3) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, pass_no int, room int, full string, _block string, column0 int")
    out = mixing.mix(docs, entropy=1.0, repeats=1.7, blocks=4).toPandas()
    assert out.columns.tolist() == ["doc_id", "text", "source", "room", "full", "_block", "column0", "pass_no", "block_place"]
    assert set(out.doc_id) == set(range(3000)) and set(out.room) == {2} and set(out.column0) == {3}
    used = out.text.str.split().str.len().groupby(out.source).sum()
    there = {s: sum(len(r[1].split()) for r in rows if r[2] == s) for s in ("big", "small")}
    # the last block ends within one text of the budget
    assert used["big"] == there["big"] and 0 <= used["small"] - 1.7 * there["small"] <= 10
    assert not out.duplicated(["doc_id", "pass_no"]).any()


def test_mix_keeps_all_and_meets_weights(spark):
    rng = random.Random(9)
    rows = [(i, words(rng, rng.randint(1, 40)), "big" if i % 10 else rng.choice(["s1", "s2", None])) for i in range(4000)]
    rows += [(9000, None, "big"), (9001, "", "empty"), rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").coalesce(3)
    out = mixing.mix(docs, entropy=1.0, repeats=2.5).toPandas()
    assert set(out.doc_id) == {r[0] for r in rows} and out.columns.tolist()[:3] == docs.columns
    used = out.assign(n=[len((t or "").split()) for t in out.text]).groupby("source", dropna=False)["n"].sum()
    there = {}
    for _, text, source in rows:
        there[source] = there.get(source, 0) + len((text or "").split())
    assert used["big"] == there["big"] and max(used[s] / there[s] for s in ("s1", "s2")) <= 2.52
    assert mixing.mix(docs.limit(0)).count() == 0

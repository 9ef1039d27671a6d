import hashlib
import os
import random
import tracemalloc

import pyarrow as pa
import pytest
import tiktoken

from farebox.llm import bpe
from farebox.llm.text import blocks

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.read_vocabulary(RANKS)


@pytest.fixture(scope="module")
def peer(vocabulary):
    ranks = {token: i for i, token in enumerate(vocabulary.tokens)}
    return tiktoken.Encoding("peer", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_the_tokenizer_library(vocabulary, peer):
    rng = random.Random(3)
    letters = "aabesti'''  \n\t lrvemd123²½!?é中  \x1c\x85😀"
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 50))) for _ in range(3000)]
    texts += ["a" * 3000, "ab'" * 400, "the" * 500 + " x", " " * 300, "\n" * 400 + "a", "don't've 'll", "<|endoftext|>"]
    assert bpe.encode_texts(vocabulary, pa.array(texts)).to_pylist() == [peer.encode_ordinary(t) for t in texts]


def test_round_trip_of_odd_rows(spark, peer):
    rows = [(1, "Don't stop\n\n now", "a"), (1, "Don't stop\n\n now", "a"), (None, None, None), (3, "", "b"), (4, "é" * 5000, "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    out = bpe.decode(bpe.encode(docs, RANKS), RANKS).collect()
    assert len(out) == len(rows)
    for row in out:
        assert bytes(row.decoded).decode() == (row.text or "")
        assert row.token_ids == peer.encode_ordinary(row.text or "")
    assert bpe.encode(docs.limit(0), RANKS).count() == 0


def test_query_digests(spark, peer, tmp_path):
    spark.createDataFrame([(1, "a b  c", "en"), (2, None, "en")], "doc_id long, text string, lang string") \
        .write.parquet(f"{tmp_path}/documents.parquet")
    out = {r.doc_id: r for r in bpe.token_round_trip(spark, str(tmp_path)).collect()}
    ids = peer.encode_ordinary("a b  c")
    assert out[1].n_tokens == len(ids)
    assert out[1].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
    assert out[1].decoded_sha256 == hashlib.sha256(b"a b  c").hexdigest()
    assert (out[2].n_tokens, out[2].ids_sha256) == (0, hashlib.sha256(b"").hexdigest())


def peak_mb(work):
    tracemalloc.start()
    try:
        work()
        return tracemalloc.get_traced_memory()[1] / 2**20
    finally:
        tracemalloc.stop()


def test_a_batch_of_texts_takes_little_memory(vocabulary):
    bpe.character_kinds()
    batch = pa.RecordBatch.from_pydict({"text": ["some made up words, 12 of them. " * 64] * 2048})  # 4 MB
    assert peak_mb(lambda: [bpe.encode_texts(vocabulary, b.column("text")) for b in blocks(iter([batch]), "text", bpe.ENCODE_BYTES)][:0]) < 80


def test_the_table_of_characters_takes_little_memory(monkeypatch):
    monkeypatch.setattr(bpe, "_kinds", None)
    assert peak_mb(bpe.character_kinds) < 30

import random
import re

from farebox.llm import licences

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
BASE = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


def expected(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = WORD.findall(lower)
    at = [(i, label) for phrase, label in BASE.items() for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split()]
    return (len(words), len(at), min(at)[0] if at else None, max(at)[0] if at else None, ",".join(sorted({x for _, x in at})))


def test_places_equal_a_plain_search(spark):
    rng = random.Random(5)
    parts = ["MIT", "License", "license,", "Apache", "general", "public", "é", "the", "GNU", "mit-license", "x" * 40]
    texts = [" ".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(300)]
    texts += [None, "", "MIT", "license", "MIT", "License", "general public", "license", "Licensed under CC BY-NC 4.0.", "w " * 50000 + "MIT license"]
    docs = spark.createDataFrame([(i, t, "z") for i, t in enumerate(texts)], "doc_id long, text string, score string").coalesce(2)
    out = {r.doc_id: r for r in licences.scan(docs).collect()}
    for i, text in enumerate(texts):
        r = out[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == expected(text), text
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1
    assert out[texts.index("Licensed under CC BY-NC 4.0.")].labels == "cc-by-nc"
    assert licences.scan(docs.limit(0)).count() == 0

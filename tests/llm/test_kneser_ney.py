import math
import random
import re
from collections import Counter, defaultdict

import pytest

from farebox.llm import kneser_ney as kn


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or "")) + ["</s>"]


def plain_model(texts, order):
    """The same model by dictionaries."""
    count, pairs, triples = Counter(), Counter(), Counter()
    for text in texts:
        words = tokens(text)
        count.update(words)
        pairs.update(zip(["<s>", *words], words))
        triples.update(zip(["<s>", *words], words, words[1:]))
    often = Counter(pairs)
    if order == 3:
        pairs = Counter((v, w) for _, v, w in triples) + Counter({p: c for p, c in pairs.items() if p[0] == "<s>"})
    follow = Counter(w for _, w in pairs)
    t, d, e = (kn.discounts([sum(c == i for c in x.values()) for i in (1, 2, 3, 4)]) for x in (triples, pairs, follow))
    mass, total = defaultdict(float), Counter()
    for (v, _), c in pairs.items():
        mass[v] += d[min(c, 3)]
        total[v] += c
    for (u, v, _), c in triples.items():
        mass[u, v] += t[min(c, 3)]
    kept = sum(e[min(c, 3)] for c in follow.values()) / len(pairs)

    def probability(u, v, w):
        low = max(follow[w] - e[min(follow[w], 3)], 0) / len(pairs) + kept / (len(count) + 1)
        if total[v]:
            low = max(pairs[v, w] - d[min(pairs[v, w], 3)], 0) / total[v] + mass[v] / total[v] * low
        if order == 2 or u is None or not often[u, v]:
            return low
        return max(triples[u, v, w] - t[min(triples[u, v, w], 3)], 0) / often[u, v] + mass[u, v] / often[u, v] * low

    return count, probability


@pytest.mark.parametrize("order", [2, 3])
def test_scores_equal_a_plain_model(spark, order):
    rng = random.Random(12)
    texts = [" ".join(rng.choices(["The", "the", "of", "cat,", "é", "x" * 30, "dog", "sat", "on", "mat"], [9, 5, 5, 2, 1, 1, 3, 2, 2, 1], k=rng.randint(0, 30)))
             for _ in range(200)] + [None, "", " \n ", "w " * 20000]
    table = spark.createDataFrame([(i, t, 0.0) for i, t in enumerate(texts)], "doc_id long, text string, score double").coalesce(2)
    model = kn.train(table, order=order)
    count, probability = plain_model(texts, order)
    assert (model.tokens, model.distinct) == (sum(count.values()), len(count))
    others = table.union(spark.createDataFrame([(900, "the unseen cat, unseen unseen dog", 0.0)], table.schema))
    for row in kn.score(others, model).collect():
        words = tokens(row.text)
        assert row.n_tokens == len(words) and row.n_known == sum(count[w] > 0 for w in words)
        assert row.base_score == pytest.approx(sum(math.log10((count[w] + 1) / (model.tokens + model.distinct + 1)) for w in words))
        assert row.score == pytest.approx(sum(math.log10(probability(u, v, w)) for u, v, w in zip([None, "<s>", *words], ["<s>", *words], words)))
    for before in ((None, "the"), (None, "<s>"), (None, "never seen"), ("<s>", "the"), ("of", "the")):
        assert sum(probability(*before, w) for w in [*count, "unseen"]) == pytest.approx(1)


def test_empty_training(spark):
    table = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    row = kn.score(table, kn.train(table.limit(0))).first()
    assert row.n_known == 0 and row.score <= 0 and kn.score(table.limit(0), kn.train(table)).count() == 0


def test_senseless_order_of_common_pairs_scores_lower(spark):
    texts = ["a b c", "x b y"] * 50
    table = spark.createDataFrame(list(enumerate([*texts, "a b y"])), "doc_id long, text string")
    scores = {r.text: r.score for r in kn.score(table, kn.train(table.where("doc_id < 100"))).collect()}
    assert scores["a b y"] < scores["a b c"] - 0.5

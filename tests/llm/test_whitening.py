import numpy as np
from pyspark.sql import functions as F

from farebox.llm import whitening
from farebox.llm.vectors import common_width
from support import data_dir

SCHEMA = "vec_id long, whitened string, v array<double>"


def learn(spark, vectors, **more):
    rows = spark.createDataFrame([(i, "old", v) for i, v in enumerate(vectors)], SCHEMA).repartition(3)
    width = common_width(rows, "v")
    learnt = whitening.fit(rows, "v", width)
    if learnt is None:
        return None, []
    out = whitening.whiten(rows, learnt, "v", width, more.get("components", width)).orderBy("vec_id").collect()
    return learnt, [(r.vec_id, r.whitened) for r in out]


def test_components_equal_those_of_the_covariance(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) * [1, 10, 0.1, 5, 2, 3] + 1e5
    learnt, out = learn(spark, x.tolist())
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    assert np.allclose(learnt.variances, values[::-1], rtol=1e-8)
    assert np.allclose(np.abs(np.sum(learnt.components * vectors[:, ::-1], axis=0)), 1, atol=1e-8)
    whitened = np.array([w for _, w in out])
    assert np.allclose(np.cov(whitened.T, bias=True), np.eye(6), atol=1e-8)


def test_nearly_dependent_columns_keep_their_precision(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(500, 4))
    x[:, 3] = x[:, 0] + 1e-7 * x[:, 3]
    learnt, _ = learn(spark, x.tolist())
    sizes = np.linalg.svd(x - x.mean(axis=0), compute_uv=False)
    assert np.allclose(np.sqrt(learnt.variances * len(x)), sizes, rtol=1e-6)


def test_directions_without_variance_are_null(spark):
    learnt, out = learn(spark, [[1.0, 2.0, 5.0], [2.0, 4.0, 5.0], [4.0, 8.0, 5.0], [4.0, 8.0, 5.0]])
    assert (learnt.variances > 0).tolist() == [True, False, False]
    assert len(out) == 4 and all(w[0] is not None and w[1:] == [None, None] for _, w in out)
    learnt, out = learn(spark, [[1.0, 2.0]])
    assert out == [(0, [None, None])]


def test_odd_vectors_take_no_part(spark):
    odd = [None, [], [1.0], [None, 1.0], [float("nan"), 0.0], [float("inf"), 0.0]]
    _, out = learn(spark, [[0.0, 1.0], [2.0, 0.0], [1.0, 1.0], *odd])
    assert [i for i, _ in out] == [0, 1, 2]
    assert learn(spark, odd[:2]) == (None, [])


def test_all_embeddings_are_whitened(spark):
    folder = data_dir("sf0.01")
    rows = whitening.embedding_components(spark, folder).toPandas()
    embeddings = spark.read.parquet(f"{folder}/embeddings.parquet").toPandas()
    x = np.floor(np.stack(embeddings.embedding).astype(float) * 1024).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(axis=0)
    assert len(rows) == 8 * n and rows.n.eq(n).all() and rows.identity_error.max() < 1e-8
    deviation = dict(zip(embeddings.vec_id, ((n * x - sums) ** 2).sum(axis=1), strict=True))
    assert (rows.deviation == rows.vec_id.map(deviation)).all()
    values = np.linalg.eigvalsh((x - sums / n).T @ (x - sums / n) / n)[::-1]
    found = rows.groupby("component").explained.first()
    assert np.allclose(found, values[:8] / values.sum(), rtol=1e-9)


def test_entries_of_any_size_are_accepted(spark):
    rows = spark.createDataFrame([(1, [1e300, 1.0]), (2, [1e12, -1e12]), (3, [0.5, 0.25]), (4, [0.25, 0.5])], "vec_id long, v array<double>")
    steps = {r.vec_id: r.x for r in rows.select("vec_id", whitening.whole_steps("v").alias("x")).collect()}
    assert steps[1][0] is None and steps[3] == [100_512, 100_256]
    assert rows.select(F.size(whitening.whole_steps("v")).alias("n")).agg(F.min("n")).first()[0] == 2

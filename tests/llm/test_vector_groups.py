import numpy as np

from farebox.llm import vector_groups

SCHEMA = "vec_id long, embedding array<double>, label int, kept string"


def brute_force(vectors, labels, similarity):
    """Links and groups from all pairs."""
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (units @ units.T >= similarity) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    group = np.arange(len(vectors))
    while True:
        least = np.minimum(group, np.where(linked, group, len(vectors)).min(axis=1))
        if (least == group).all():
            return linked.sum(axis=1), group
        group = least


def made_up_vectors(rng, count, width=8):
    """Loose vectors, chains of near copies, a crowd around one point, and exact copies."""
    loose = rng.normal(size=(count, width))
    chain = np.cumsum(rng.normal(size=(count, width)) * 0.05, axis=0) + 1
    crowd = rng.normal(size=width) + rng.normal(size=(count, width)) * 0.08
    return np.concatenate((loose, chain, crowd, np.repeat(loose[:3], count // 6, axis=0)))


def test_links_and_groups_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = made_up_vectors(rng, 240)
    labels = rng.integers(0, 2, len(vectors))
    rows = spark.createDataFrame([(i, v.tolist(), int(n), "x") for i, (v, n) in enumerate(zip(vectors, labels, strict=True))], SCHEMA)
    expected = brute_force(vectors, labels, 0.98)
    for cell_rows, block_rows in ((40, 50), (10_000, 10_000)):
        found = vector_groups.near_groups(rows, cell_rows=cell_rows, block_rows=block_rows).orderBy("vec_id").toPandas()
        assert (found.n_links == expected[0]).all()
        assert (found.component_id == expected[1]).all()
        assert (found.kept == (found.vec_id == found.component_id)).all()


def test_every_similar_pair_shares_a_cell():
    rng = np.random.default_rng(4)
    vectors = made_up_vectors(rng, 200, 16)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    centres = vector_groups.fit_centres(vectors, 30)
    row, cell, home = vector_groups.visits(vectors, centres, 0.98)
    visited, own = np.zeros((len(vectors), 30), bool), np.zeros((len(vectors), 30), bool)
    visited[row, cell] = True
    own[row[home], cell[home]] = True
    met = (visited.astype(int) @ own.T.astype(int)) > 0
    assert (met | met.T)[vectors @ vectors.T >= 0.98].all()


def test_odd_rows_stay_alone(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, None, 1), (2, [], 1), (3, [0.0, 0.0], 1), (4, [nan, 1.0], 1), (5, [inf, 1.0], 1), (6, [None, 1.0], 1), (7, [1.0], 1),
            (8, [1.0, 1.0], None), (9, [1.0, 1.0], None), (10, [2.0, 2.0], 1), (11, [1e200, 1e200], 1), (12, [1.0, 1.0], 2)]
    found = vector_groups.near_groups(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {i: (int(i in (10, 11)), 10 if i == 11 else i) for i in range(1, 13)}


def test_empty_table(spark):
    assert vector_groups.near_groups(spark.createDataFrame([], SCHEMA)).collect() == []

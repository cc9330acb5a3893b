"""Nearest vectors against comparing all pairs."""

import numpy as np

from quarry.llm.neighbours import chi_square_quantile, nearest

SCHEMA = "vec_id bigint, embedding array<float>, score string"


def brute(vectors, query_id, k=20):
    query = vectors[query_id]
    found = sorted((-float(np.dot(v, query)), i) for i, v in vectors.items() if i != query_id)
    return [(i, -s) for s, i in found[:k]]


def search(spark, rows, every=20):
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], SCHEMA).repartition(4)
    out = {}
    for r in sorted(nearest(table, table.where(f"vec_id % {every} = 0").withColumnRenamed("vec_id", "query_id")).collect()):
        out.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    return out


def test_recall_and_exact_scores(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 32))
    made = (centres[rng.integers(0, 12, 3000)] + 0.7 * rng.normal(size=(3000, 32))).astype(np.float32)
    made *= rng.uniform(0.5, 2, (3000, 1)).astype(np.float32)
    vectors = {i: v.astype(float) for i, v in enumerate(made)}
    got = search(spark, [(i, v.tolist()) for i, v in vectors.items()])
    hits = 0
    assert set(got) == set(range(0, 3000, 20))
    for q, found in got.items():
        want = brute(vectors, q)
        assert [r for r, _, _ in found] == list(range(1, 21))
        assert all(abs(s - vectors[i] @ vectors[q]) < 1e-9 for _, i, s in found)
        hits += len({i for i, _ in want} & {i for _, i, _ in found})
    assert hits >= 0.9 * 20 * len(got)


def test_equal_and_unusable_vectors(spark):
    rows = [(i, [1.0, 2.0]) for i in range(60)] + [(60, None), (61, [0.0, 0.0]), (62, [float("nan"), 1.0]), (63, [None, 1.0]),
                                                   (64, [float("inf"), 1.0]), (65, []), (80, [3.0]), (100, [0.0, -1.0])]
    got = search(spark, rows)
    assert set(got) == {0, 20, 40, 80, 100}
    assert [i for _, i, _ in got[0]] == list(range(1, 21))
    assert [i for _, i, _ in got[20]] == list(range(20))
    assert got[80][0] == (1, 0, 3.0)
    assert got[100][0][1:] == (80, 0.0)
    assert search(spark, []) == {}
    assert search(spark, [(0, [1.0]), (1, [2.0])]) == {0: [(1, 1, 2.0)]}


def test_chi_square_quantile():
    assert abs(chi_square_quantile(0.95, 8) - 15.507) < 0.001

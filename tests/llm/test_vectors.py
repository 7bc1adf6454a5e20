"""Exact and approximate vector search against brute force on made-up vectors."""

import numpy as np
from pyspark.sql import functions as F

from encore.llm.neighbours import nearest_neighbours
from encore.llm.topk import exact_top_k

SCHEMA = "vec_id long, embedding array<float>, id string, rank int"


def _vectors(n, seed=0):
    rng = np.random.default_rng(seed)
    rows = [(i, rng.standard_normal(12).astype(np.float32).tolist(), "x", 1) for i in range(n)]
    for i in range(0, n, 3):  # one vector fills a third of the table
        rows[i] = (i, rows[1][1], "x", 1)
    odd = [None, [None] * 12, [float("nan")] + [1.0] * 11, [float("inf")] + [1.0] * 11]
    return rows + [(1000 * (i + 1), v, None, None) for i, v in enumerate(odd)]


def _brute(rows, every, k, form):
    table = {r[0]: form(np.array(r[1], dtype=np.float64)) for r in rows if r[0] < 1000}
    out = {}
    for q in (i for i in table if i % every == 0):
        scores = sorted((-float((table[q] * v).sum()), i) for i, v in table.items() if i != q)[:k]
        out[q] = [(i, -s) for s, i in scores]
    return out


def _found(df):
    out = {}
    for r in df.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(out[r.query_id])
    return out


def test_exact_top_k_equals_brute_force(spark):
    rows = _vectors(600)
    df = spark.createDataFrame(rows, SCHEMA)
    got = _found(exact_top_k(df, F.col("vec_id") % 50 == 0, k=7))
    assert got == _brute(rows, 50, 7, lambda v: np.floor(v * 1024))


def test_small_and_empty_tables(spark):
    df = spark.createDataFrame([(0, [1.0, 2.0], "", 0), (1, [-3.0], "", 0), (2, [0.0, 0.0], "", 0)], SCHEMA)
    got = _found(exact_top_k(df, F.col("vec_id") == 0, k=5))
    assert got == {0: [(2, 0), (1, -3 * 1024 * 1024)]}
    assert _found(nearest_neighbours(df, F.col("vec_id") == 0)) == {0: [(1, -3.0)]}
    for search in (exact_top_k, nearest_neighbours):
        assert search(df.limit(0), F.col("vec_id") == 0).count() == 0


def test_a_search_of_all_leaves_equals_brute_force(spark):
    rows = _vectors(500, seed=3)
    got = _found(nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0, k=9, visits=512))
    want = _brute(rows, 20, 9, lambda v: v)
    assert {q: [i for i, _ in hits] for q, hits in got.items()} == {q: [i for i, _ in hits] for q, hits in want.items()}
    assert all(abs(a[1] - b[1]) < 1e-12 for q in want for a, b in zip(got[q], want[q]))


def test_equal_scores_go_to_the_smaller_ids(spark):
    """Different vectors with one and the same inner product, in every leaf and across leaves."""
    rng = np.random.default_rng(8)
    rows = [(0, [1.0] + [0.0] * 11, "", 0)]
    rows += [(i, [0.5, *rng.standard_normal(11).tolist()], "", 0) for i in range(1, 300)]
    got = _found(nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0, visits=512))
    assert got == {0: [(i, 0.5) for i in range(1, 21)]}


def test_forest_recall(spark):
    rng = np.random.default_rng(5)
    data = rng.standard_normal((6000, 16)) * rng.uniform(0.5, 2, (6000, 1))
    rows = [(i, v.astype(np.float32).tolist(), "", 0) for i, v in enumerate(data)]
    got = _found(nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 100 == 0, k=10))
    data = np.array([r[1] for r in rows])
    scores = data[::100] @ data.T
    scores[np.arange(60), np.arange(0, 6000, 100)] = -np.inf
    want = np.argsort(-scores, axis=1)[:, :10]
    hits = [len({i for i, _ in got[100 * q]} & set(want[q].tolist())) for q in range(60)]
    assert sum(hits) / 600 >= 0.9

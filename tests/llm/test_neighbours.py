import numpy as np
from pyspark.sql import functions as F

from civicrate.llm import neighbours


def vectors(spark, points, more=()):
    return spark.createDataFrame([*((i, p.tolist()) for i, p in enumerate(points)), *more], "id bigint, vector array<float>")


def exact(points, queries, k):
    scores = points[queries] @ points.T
    found = {}
    for q, row in zip(queries, scores):
        order = sorted((i for i in range(len(points)) if i != q), key=lambda i: (-float(f"{row[i]:.12e}"), i))
        found[q] = order[:k]
    return found


def test_recall_and_exact_scores(spark):
    rng = np.random.default_rng(12)
    centres = rng.normal(size=(20, 24))
    points = (centres[rng.integers(0, 20, 4_000)] + rng.normal(size=(4_000, 24))).astype(np.float32)
    rows = neighbours.nearest(vectors(spark, points), F.col("id") % 20 == 0, k=10, parts=12, probes=6).collect()
    points = points.astype(float)
    want = exact(points, range(0, 4_000, 20), 10)
    got = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append(r.id)
        assert abs(r.score - points[r.query_id] @ points[r.id]) < 1e-9
    assert all(len(ids) == 10 for ids in got.values())
    assert np.mean([len(set(got[q]) & set(want[q])) / 10 for q in want]) >= 0.9


def test_copies_tie_by_id_and_large_parts_are_searched_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 50)
    points = np.ones((400, 4), np.float32)
    points[::7] = [1, 2, 3, 4]
    points *= 1234567.9
    rows = neighbours.nearest(vectors(spark, points), F.col("id") % 20 == 0, k=5).collect()
    want = exact(points.astype(float), range(0, 400, 20), 5)
    got = {q: [r.id for r in sorted(rows, key=lambda r: r.rank) if r.query_id == q] for q in want}
    assert got == want


def test_queries_with_repeated_ids_each_have_all_neighbours(spark):
    points = np.array([[1, i] for i in range(1, 9)], np.float32)
    held = vectors(spark, points, [(0, [1.0, 1.0]), (0, [1.0, -1.0])])
    rows = neighbours.nearest(held, F.col("id") == 0, k=4).collect()
    assert sorted((r.rank, r.id) for r in rows) == sorted([*zip((1, 2, 3, 4), (7, 6, 5, 4)), *zip((1, 2, 3, 4), (1, 2, 3, 4))])


def test_unusable_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    odd = [(20, None), (21, []), (22, [0.0, 0.0]), (23, [nan, 1.0]), (24, [None, 1.0]), (25, [inf, 1.0]), (26, [1.0, 2.0, 3.0])]
    held = vectors(spark, np.array([[1, 0], [1, 1], [0, 1]], np.float32), odd)
    rows = neighbours.nearest(held, F.col("id") % 20 == 0).collect()
    assert [(r.query_id, r.rank, r.id, r.score) for r in sorted(rows, key=lambda r: r.rank)] == [(0, 1, 1, 1.0), (0, 2, 2, 0.0)]
    assert neighbours.nearest(held.limit(0), F.col("id") % 20 == 0).count() == 0


def test_near_ties_rank_by_their_exact_scores(spark):
    points = np.array([[1.0, 0.0], *([1 + i * 2e-13, 1.0] for i in (0, 3, 1, 2))])
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "id bigint, vector array<double>")
    rows = neighbours.nearest(table, F.col("id") == 0, k=2).orderBy("rank").collect()
    assert [(r.id, r.score) for r in rows] == [(2, 1 + 6e-13), (4, 1 + 4e-13)]

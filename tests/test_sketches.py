"""Bounded-error summaries against exact answers on skewed, test-built rows."""

from __future__ import annotations

import math
import random
from collections import Counter

from pyspark.sql import functions as F

from civicrate.operators import sketches


def _skewed_areas(n: int = 20000, seed: int = 7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        u = rnd.random()
        if u < 0.33:
            area = "HOT"
        elif u < 0.36:
            area = None
        else:
            area = f"A{int(rnd.paretovariate(1.2)) % 500}"
        rows.append((area, str(rnd.randrange(n // 3))))
    return rows


def test_heavy_hitters_bounds(spark):
    rows = _skewed_areas()
    df = spark.createDataFrame(rows, "NTA string, id string").repartition(7)
    n = len(rows)
    exact = Counter(a for a, _ in rows)
    got = {r["NTA"]: r for r in sketches.heavy_hitters(df, "NTA", phi=0.01, eps=0.001).collect()}
    assert {a for a, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[a] >= 0.009 * n for a in got)
    for a, r in got.items():
        assert abs(r["approx_rows"] - exact[a]) <= 0.001 * n
        assert r["share"] == r["approx_rows"] / n


def test_heavy_hitters_with_tiny_counter_budget_still_bounded(spark):
    rows = _skewed_areas(5000, seed=3)
    df = spark.createDataFrame(rows, "NTA string, id string").repartition(4)
    n = len(rows)
    exact = Counter(a for a, _ in rows)
    got = {r["NTA"]: r["approx_rows"] for r in sketches.heavy_hitters(df, "NTA", phi=0.2, eps=0.05).collect()}
    assert "HOT" in got and all(abs(exact[a] - c) <= 0.05 * n for a, c in got.items())


def test_approx_distinct_bounds(spark):
    rows = _skewed_areas()
    df = spark.createDataFrame(rows, "NTA string, id string")
    exact = {}
    for a, i in rows:
        exact.setdefault(a, set()).add(i)
    out = sketches.approx_distinct_by_key(df, "NTA", "id").collect()
    assert len(out) == len(exact)
    for r in out:
        true = len(exact[r["NTA"]])
        assert abs(r["approx_distinct_ids"] - true) <= (2 if true < 20 else 0.1 * true)
        assert r["exact_rows"] == sum(1 for a, _ in rows if a == r["NTA"])


def test_quantile_rank_bounds(spark):
    rnd = random.Random(11)
    rows = [(b, rnd.lognormvariate(0, 1)) for b in ("X", "Y", "Z") for _ in range(700)] + [("X", None)]
    df = spark.createDataFrame(rows, "Borough string, complaints_per_capita double")
    out = sketches.grouped_quantiles(df, "Borough", "complaints_per_capita").collect()
    groups = {b: sorted(v for bb, v in rows if bb == b and v is not None) for b in ("X", "Y", "Z")}
    groups[None] = sorted(v for _, v in rows if v is not None)
    assert len(out) == 4 * 5
    for r in out:
        values = groups[r["Borough"]]
        n = len(values)
        assert r["rows"] == n
        positions = [i + 1 for i, v in enumerate(values) if v == r["value"]]
        assert any(abs(p - r["q"] * n) <= 0.01 * n + 1 for p in positions)


def test_sample_is_reproducible_and_close_to_fraction(spark):
    rows = [(str(i), ["MOLD", "ASBESTOS", None][i % 3]) for i in range(30000)]
    df = spark.createDataFrame(rows, "id string, complaint_type string").repartition(5)
    a = sketches.stratified_sample(df, "complaint_type", 0.01, seed=5, line=["id"])
    b = sketches.stratified_sample(df.repartition(1), "complaint_type", 0.01, seed=5, line=["id"])
    other = sketches.stratified_sample(df, "complaint_type", 0.01, seed=6, line=["id"])
    assert Counter(map(tuple, a.collect())) != Counter(map(tuple, other.collect()))
    assert Counter(map(tuple, a.collect())) == Counter(map(tuple, b.collect()))
    counts = Counter(r["complaint_type"] for r in a.collect())
    for t in ("MOLD", "ASBESTOS", None):
        n = 10000
        assert abs(counts[t] - 0.01 * n) <= 4 * math.sqrt(0.01 * 0.99 * n) + 1
    assert a.join(df, ["id"], "left_anti").count() == 0
    assert a.select(F.count_distinct("id")).first()[0] == a.count()

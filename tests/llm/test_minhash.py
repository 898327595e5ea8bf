"""Groups by shared shingles, against comparing every pair of documents."""

import random

import numpy as np
import pytest

from civicrate.llm import minhash, queries
from tests.llm.samples import ODD_TEXTS, frame, sentence


def plain_set(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def plain_groups(texts):
    sets = [plain_set(t) for t in texts]
    label = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            near = [label[j] for j, b in enumerate(sets) if a and b and 100 * len(a & b) >= 85 * len(a | b)]
            if near and min(near) < label[i]:
                label[i], changed = min(near), True
    return [(len(s), low) for s, low in zip(sets, label)]


def edited(rng, text, times):
    words = text.split()
    for _ in range(times):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.fixture
def texts():
    """Made-up texts, each with copies that have up to nine words changed."""
    rng = random.Random(7)
    base = [sentence(rng, rng.randint(60, 300)) for _ in range(10)]
    near = [edited(rng, t, rng.randint(0, 9)) for t in base for _ in range(12)]
    return base + near + [base[0].upper()] + ODD_TEXTS + ["One", "a b c", "a  b\tc", ""]


def check(spark, texts):
    rows = minhash.group_near_duplicates(frame(spark, texts)).orderBy("doc_id").collect()
    want = plain_groups(texts)
    assert [(r.n_shingles, r.component_id) for r in rows] == want
    assert len({low for _, low in want}) < len(texts) - 20


def test_groups_equal_all_pairs(spark, texts):
    check(spark, texts)


def test_families_in_many_blocks_lose_no_link(spark, texts, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK", 400)
    monkeypatch.setattr(minhash, "COMMON", 3)
    check(spark, texts)


def test_intersections_of_sets():
    rng = np.random.default_rng(1)
    sets = [np.unique(rng.integers(0, 400, rng.integers(1, 300), dtype=np.uint64)) for _ in range(150)]
    counts = minhash.shared_counts(sets)
    for i in range(len(sets)):
        for j in range(i + 1, len(sets)):
            assert counts[i, j] == len(np.intersect1d(sets[i], sets[j]))


def test_coordinates_agree_as_often_as_shingles(spark):
    first, second = np.arange(3_000, dtype=np.uint64), np.arange(600, 3_600, dtype=np.uint64)
    first, second = (s * np.uint64(0x9E3779B97F4A7C15) for s in (first, second))
    agree = (minhash.coordinates(first) == minhash.coordinates(second)).mean()
    assert abs(agree - 2_400 / 3_600) < 0.1


def test_repeated_null_and_missing_rows(spark, scratch):
    docs = frame(spark, ["a b c d e f", "x", None])
    assert minhash.group_near_duplicates(docs.limit(0)).count() == 0
    unnamed = docs.selectExpr("if(doc_id = 1, null, doc_id) doc_id", "text")
    docs.selectExpr("doc_id + 5 doc_id", "text").union(docs.select("doc_id", "text")).union(unnamed) \
        .write.parquet(f"{scratch}/documents.parquet")
    rows = queries.documents_by_shared_shingles(spark, scratch).collect()
    assert sorted(map(tuple, rows), key=str) == sorted([
        (0, 2, 0, True), (0, 2, 0, True), (5, 2, 0, False), (1, 1, 1, True), (6, 1, 1, False), (None, 1, 1, None),
        (2, 0, 2, True), (2, 0, 2, True), (7, 0, 7, True)], key=str)

"""Hash tree manifests, against trees built level by level in plain Python."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from civicrate.llm import manifest
from tests.llm.samples import ODD_TEXTS, frame

FIELDS = ("doc_id", "lang", "text")


def hashed(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_leaf(*values):
    return hashed(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_root(nodes):
    while len(nodes) > 1:
        nodes = [hashed(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0]


def roots(rows):
    """(subroot by language, root) of (doc_id, lang, text) rows."""
    trees = {}
    for row in sorted(rows, key=lambda r: (r[0], plain_leaf(*r))):
        trees.setdefault(row[1], []).append(plain_leaf(*row))
    names = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    subroots = {lang: plain_root(trees[lang]) for lang in names}
    return subroots, plain_root([subroots[lang] for lang in names])


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(manifest, "LEVELS", 2)
    monkeypatch.setattr(manifest, "BLOCK", 4)


def test_every_version_has_the_root_of_a_tree_built_anew(spark, small_blocks):
    texts = [*ODD_TEXTS[:5], *(f"text {i}" for i in range(40))]
    langs = [None, "", *(["en"] * 25), *("abcdefghijklmnopqr"[i] for i in range(18))]
    docs = frame(spark, texts, langs)
    altered = manifest.leaf_digest([F.concat("text", F.lit("!")) if f == "text" else F.col(f) for f in FIELDS])
    found = manifest.build_manifest(docs, "doc_id", "lang", FIELDS, F.when(F.col("doc_id") % 3 == 0, altered)).collect()
    rows = list(zip(range(len(texts)), langs, texts))
    subroots, root = roots(rows)
    assert len(found) == len(rows)
    for r in found:
        own = rows[r.doc_id]
        assert (r.leaf, r.subroot, r.root) == (plain_leaf(*own), subroots[own[1]], root)
        changed = [(*x[:2], x[2] + "!") if x == own and x[2] is not None else x for x in rows]
        assert r.version_root == (roots(changed)[1] if r.doc_id % 3 == 0 else root)


def test_a_proof_leads_from_leaf_to_root(spark, small_blocks):
    docs = frame(spark, [f"text {i}" for i in range(23)], ["x"] * 19 + ["y"] * 4)
    for r in manifest.build_manifest(docs, "doc_id", "lang", FIELDS).collect():
        assert manifest.copy_ancestors(r.leaf, [(s.is_left, s.digest) for s in r.steps]) == r.root == r.version_root


def test_repeated_rows_and_empty_table(spark):
    docs = frame(spark, ["a", "b", None])
    once, twice = ({r.root for r in manifest.build_manifest(d, "doc_id", "lang", FIELDS).collect()}
                   for d in (docs, docs.union(docs)))
    assert len(once) == len(twice) == 1 and once != twice
    assert manifest.build_manifest(docs.limit(0), "doc_id", "lang", FIELDS).count() == 0


def test_one_row_in_each_partition(spark):
    docs = frame(spark, ["a", "b"], ["x", "y"])
    leaves = [plain_leaf(i, lang, text) for i, (lang, text) in enumerate(["xa", "yb"])]
    rows = manifest.build_manifest(docs, "doc_id", "lang", FIELDS).orderBy("doc_id").collect()
    assert [(r.leaf, r.subroot, r.root) for r in rows] == [(leaf, leaf, hashed(*leaves)) for leaf in leaves]

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from civicrate.llm import lattice
from tests.llm.samples import ODD_TEXTS, frame, sentence


def all_cuts(text):
    return [[text]] + [[text[:i], *rest] for i in range(1, len(text)) for rest in all_cuts(text[i:])] if text else [[]]


def test_forward_recursion_sums_all_cuts():
    chances = {b" ": 0.1, b" a": 0.2, b"a": 0.05, b"b": 0.1, b"ab": 0.2, b"ba": 0.15, b"bab": 0.2}
    weights = lattice.with_prefixes({p: math.log(x) for p, x in chances.items()})
    for word in (b"a", b"ab", b"abab", b"babba"):
        cuts = [c for c in all_cuts(b" " + word) if all(p in chances for p in c)]
        want = [math.prod(chances[p] for p in c) for c in cuts]
        reached, _ = lattice.forward(word, weights)
        assert reached[-1] == pytest.approx(math.log(sum(want)))
        expected = Counter()
        for cut, chance in zip(cuts, want):
            for piece in cut:
                expected[piece] += chance / sum(want)
        found = {}
        lattice.add_expected(word, weights, found)
        assert found == pytest.approx(dict(expected))


def test_scores_against_plain_counts(spark):
    rng = random.Random(8)
    texts = [sentence(rng, rng.randint(5, 60)) for _ in range(60)] + ODD_TEXTS
    docs = frame(spark, texts)
    rows = lattice.score_documents(docs.union(docs.where("doc_id = 0")), F.col("doc_id") % 3 != 1).collect()
    assert len(rows) == len(texts) + 1
    tokens = [[*(t or "").lower().split(), "end of text"] for t in texts]
    seen = Counter(w for i in [*range(len(texts)), 0] if i % 3 != 1 for w in tokens[i])
    n, distinct = seen.total(), len(seen)
    for r in rows:
        own = tokens[r.doc_id]
        assert (r.held_out, r.n_tokens, r.train_tokens) == (r.doc_id % 3 == 1, len(own), n)
        assert r.n_known == sum(seen[w] > 0 for w in own)
        assert r.base_score == pytest.approx(sum(math.log10((seen[w] + 1) / (n + distinct + 1)) for w in own))
        known = sum(math.log10(seen[w] / (n + distinct)) if seen[w] else -math.inf for w in own)
        assert -math.inf < r.score < 0 and r.score >= known - 1e-6


def test_no_training_rows_and_empty_table(spark):
    docs = frame(spark, ["a b", None])
    rows = lattice.score_documents(docs, F.lit(False)).collect()
    assert [(r.n_known, r.train_tokens, r.base_score) for r in rows] == [(0, 0, 0.0)] * 2
    assert lattice.score_documents(docs.limit(0), F.lit(True)).count() == 0


def test_scores_are_probabilities_over_all_cuts(spark):
    """A whole word seen in training is one more piece; with all words of a tiny alphabet, nothing is left over."""
    chances = {b" ": 0.2, b" a": 0.3, b"a": 0.2, b"b": 0.1, b"ab": 0.2}
    weights = {p: math.log(x) for p, x in chances.items()}
    counts = {b"": 5, b"a": 3, b"ab": 2, b"bb": 0, b"aab": 0}
    table = spark.createDataFrame([(w, c, c) for w, c in counts.items()], "word binary, n bigint, n_train bigint")
    n, distinct = sum(counts.values()), sum(c > 0 for c in counts.values())
    found = {bytes(r.word): 10 ** r.score for r in lattice.score_words(table, weights, n, distinct).collect()}
    for word, c in counts.items():
        cuts = [cut for cut in all_cuts(b" " + word) if all(p in chances for p in cut)]
        spelled = sum(math.prod(chances[p] for p in cut) for cut in cuts)
        assert found[word] == pytest.approx((c + distinct * spelled) / (n + distinct))
    assert sum(found.values()) <= 1

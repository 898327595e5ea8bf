"""Runs of repeated words, against a search that tries every period at every place."""

import random

from pyspark.sql import functions as F

from civicrate.llm.periodic import LEAST_WORDS, collapse_runs, find_runs, without_repeats
from tests.llm.samples import ODD_TEXTS, frame


def has_period(words, period):
    return all(a == b for a, b in zip(words, words[period:]))


def runs_by_trial(words):
    found = []
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            after = start
            while after + period < len(words) and words[after] == words[after + period]:
                after += 1
            length = after - start + period
            if length >= max(LEAST_WORDS, 3 * period):
                stretch = words[start:start + length]
                if not any(has_period(stretch, shorter) for shorter in range(1, period)):
                    found.append((start, length, period))
            start = max(after, start + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def loopy(rng):
    """Made-up words with stretches that repeat, some within others."""
    size, words = rng.choice([1, 2, 3, 8, 50]), []
    for _ in range(rng.randint(1, 6)):
        fresh = [b"%d" % rng.randrange(size) for _ in range(rng.randint(1, 40))]
        if words and rng.random() < 0.3:
            words += words[-rng.randint(1, len(words)):] * rng.randint(1, 4)
        else:
            words += (fresh * rng.choice([1, 1, 3, 12]))[:200]
    return words[:600]


def test_runs_equal_those_found_by_trial():
    rng, total = random.Random(1), 0
    for _ in range(400):
        words = loopy(rng)
        want = runs_by_trial(words)
        assert [tuple(run) for run in find_runs(words)] == want
        total += len(want)
    assert total > 300


def test_a_run_keeps_its_first_period():
    words = [b"a", *[b"x", b"y", b"z"] * 10, b"b"]
    runs = find_runs(words)
    assert [tuple(run) for run in runs] == [(1, 30, 3)]
    assert without_repeats(words, runs) == [b"a", b"x", b"y", b"z", b"b"]


def test_prose_and_short_loops_stay():
    words = b" ".join(b"w%d" % i for i in range(5_000)).split() + [b"x"] * (LEAST_WORDS - 1)
    assert find_runs(words) == []


def test_columns_and_odd_texts(spark):
    looping = "start " + "a B " * 20 + "end " + "c " * 40
    texts = [looping, looping, *ODD_TEXTS]
    rows = frame(spark, texts).select("doc_id", collapse_runs(F.col("text")).alias("found")).orderBy("doc_id").collect()
    assert rows[0].found == rows[1].found
    assert [tuple(run) for run in rows[0].found.runs] == [(1, 40, 2), (42, 40, 1)]
    assert tuple(rows[0].found.strongest) == (42, 40, 1) and rows[0].found.text == "start a B end c"
    odd = {text: row.found for text, row in zip(ODD_TEXTS, rows[2:])}
    assert odd[None].text is None and odd[None].runs == [] and odd[None].strongest is None
    assert odd[""].text == "" and odd["long " * 20_000].text == "long"
    assert frame(spark, ["a"]).limit(0).select(collapse_runs(F.col("text"))).count() == 0

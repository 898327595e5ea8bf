import random
import re

from pyspark.sql import functions as F

from civicrate.llm import decontaminate
from tests.llm.samples import ODD_TEXTS, frame, sentence

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def brute_force(text, items, window):
    own, hit, found = words(text), set(), set()
    for item, content in items:
        theirs = words(content)
        n = min(window, len(theirs))
        grams = {tuple(theirs[i:i + n]) for i in range(len(theirs) - n + 1)} if n else set()
        for i in range(len(own) - n + 1):
            if tuple(own[i:i + n]) in grams:
                hit |= set(range(i, i + n))
                found.add(str(item))
    return len(own), len(hit), sorted(found)


def test_hits_equal_brute_force_in_one_part_and_in_many(spark):
    rng = random.Random(1)
    items = [(i, sentence(rng, rng.choice([1, 3, 4, 9, 15]))) for i in range(12)] + [(3, None), (90, ""), (91, "?!")]
    items += [items[0]]
    texts = [sentence(rng, 30) for _ in range(20)] + ODD_TEXTS
    texts += [sentence(rng, 5) + ", " + (rng.choice(items[:12])[1].upper()) + ". " + sentence(rng, 5) for _ in range(20)]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    for most in (decontaminate.MAX_INDEX_WORDS, 40):
        found = decontaminate.find_benchmark_passages(frame(spark, texts), benchmark, window=4, max_index_words=most)
        got = found.select("doc_id", "hits.n_words", decontaminate.hit_words(F.col("hits")), "hits.items").collect()
        assert {r[0]: tuple(r[1:]) for r in got} == {i: brute_force(t, items, 4) for i, t in enumerate(texts)}


def test_cutting_leaves_the_rest_as_it_was(spark):
    item = "alpha beta gamma delta"
    docs = frame(spark, ["Here: Alpha, beta-gamma DELTA! And é more.", "nothing of it", None, item])
    benchmark = spark.createDataFrame([(1, item)], "item_id bigint, text string")
    found = decontaminate.find_benchmark_passages(docs, benchmark)
    cut = found.select(decontaminate.cut_passages(F.col("text"), F.col("hits"))).collect()
    assert [r[0] for r in cut] == ["Here: ! And é more.", "nothing of it", None, ""]


def test_empty_tables(spark):
    docs, none = frame(spark, ["a b c"]), spark.createDataFrame([], "item_id bigint, text string")
    assert decontaminate.find_benchmark_passages(docs, none).first().hits.items == []
    assert decontaminate.find_benchmark_passages(docs.limit(0), none).count() == 0

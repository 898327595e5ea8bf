import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from civicrate.llm import language
from tests.llm.samples import ODD_TEXTS, frame

SYLLABLES = {"aa": ["the", "ing", "er", "ou", "th"], "bb": ["ción", "os", "que", "er", "la"], "cc": ["ung", "sch", "er", "ä", "ein"]}


def text_in(rng, lang, n_words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n_words))


def identified(docs, labelled):
    found = language.identify(docs, F.col("text"), labelled)
    return [tuple(r.found) for r in docs.select(found.alias("found")).collect()]


def test_held_out_accuracy(spark):
    rng = random.Random(7)
    langs = [rng.choice(list(SYLLABLES)) for _ in range(400)]
    docs = frame(spark, [text_in(rng, lang, rng.randint(2, 30)) for lang in langs], langs)
    got = identified(docs, docs.where("doc_id < 100"))
    right = sum(lang == want for (lang, _), want in zip(got[100:], langs[100:]))
    assert right >= 0.97 * 300 and all(0 <= score <= 1 for _, score in got)


def test_a_language_with_few_texts_draws_no_others(spark):
    rng = random.Random(13)
    langs = ["aa", "bb"] * 150 + ["cc", "dd"]
    texts = [text_in(rng, lang, 40) for lang in langs[:-1]] + [None]
    docs = frame(spark, texts, langs)
    got = [lang for lang, _ in identified(docs, docs.where("doc_id >= 100"))]
    assert got == [*langs[:-1], "und"]


def model_of(features):
    """A model of two languages in which each feature has the given log frequencies."""
    rows = [(xxh64_intdigest(f, 42), i, v) for f, values in features.items() for i, v in enumerate(values)]
    hashes, columns, values = zip(*rows)
    return language.Model(["x", "y"], np.array(hashes, np.uint64).view(np.int64), np.array(columns), np.array(values))


def test_unseen_words_use_their_longest_known_grams(monkeypatch):
    model = model_of({"known": (-1, -2), "2ab": (-3, -4), "3abc": (-5, -6), "3bcx": (-1, -2), "1z": (-7, -8)})
    words = ["known", "abc", "abcx", "abz", "yz", "?"]
    want = [[-1, -2], [-5, -6], [-3, -4], [-3, -4], [-7, -8], [0, 0]]
    assert model.score(words) == pytest.approx(np.array(want, float))
    for cells in (1_000, 8, 4):
        monkeypatch.setattr(language, "REMEMBERED_CELLS", cells)
        scorer = language.WordScores(model)
        for _ in range(2):
            assert scorer.total(Counter(words + ["yz"])) == pytest.approx([-26.0, -32.0])


def plain_language(text, labelled):
    """The language that wins when every count is looked up in plain dictionaries."""
    counts = {}
    for content, lang in labelled:
        for word in language.words_of(content):
            features = [(0, word), *((n, g) for n in range(1, 6) for g in language.grams_of(word, n))]
            for length, feature in features:
                counts.setdefault((lang, length), Counter())[feature] += 1
    langs = sorted({lang for _, lang in labelled})
    known = {(length, f) for (_, length), c in counts.items() for f in c}

    def logs(length, feature):
        own = [counts.get((lang, length), Counter()) for lang in langs]
        return np.log([c[feature] / max(1, c.total()) + language.LEAST_FREQUENCY for c in own])

    total = np.zeros(len(langs))
    for word in language.words_of(text):
        if (0, word) in known:
            total += logs(0, word)
            continue
        for length in range(5, 0, -1):
            found = [logs(length, g) for g in language.grams_of(word, length) if (length, g) in known]
            if found:
                total += np.mean(found, axis=0)
                break
    return langs[total.argmax()], 1 / np.exp(total - total.max()).sum()


def test_predictions_equal_plain_dictionaries(spark):
    rng = random.Random(17)
    langs = [rng.choice(list(SYLLABLES)) for _ in range(60)]
    docs = frame(spark, [text_in(rng, lang, rng.randint(1, 6)) for lang in langs], langs)
    labelled = [(r.text, r.lang) for r in docs.where("doc_id < 25").collect()]
    for (lang, score), row in zip(identified(docs, docs.where("doc_id < 25")), docs.collect()):
        want = plain_language(row.text, labelled)
        assert (lang, score) == (want[0], pytest.approx(want[1], rel=1e-3))


def test_hundreds_of_languages_stay_small(spark):
    """The languages are made up: each has words of its own and shares single letters with all others."""
    texts = [" ".join(f"{chr(0x4E00 + lang)}{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300)) for lang in range(200)]
    docs = frame(spark, texts, [f"l{i:03}" for i in range(200)])
    model = language.fit(docs)
    assert model.columns.nbytes + model.values.nbytes + model.features.nbytes + model.starts.nbytes < 20_000_000
    assert [lang for lang, _ in identified(docs, docs)] == [f"l{i:03}" for i in range(200)]


def test_numbers_are_no_letters(spark):
    docs = frame(spark, ["½ ² ① Ⅷ 7 _", "ab ½"], ["aa", "aa"])
    assert [lang for lang, _ in identified(docs, docs)] == ["und", "aa"]


def test_odd_texts_and_nothing_to_learn_from(spark):
    docs = frame(spark, ODD_TEXTS, ["aa", None, "aa", "bb", "aa", "bb", None])
    got = identified(docs, docs)
    assert got[:4] == [("und", 0.0)] * 4 and all(lang in ("aa", "bb") for lang, _ in got[4:])
    assert identified(docs, docs.limit(0)) == [("und", 0.0)] * len(ODD_TEXTS)
    assert identified(docs.limit(0), docs) == []

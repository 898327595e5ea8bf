"""Identify the language of texts, words first.

A word that the model knows scores by its log frequency in each language. Where
it never occurs, that is a small constant, the same for languages with many and
with few labelled texts. An
unseen word falls back to its character n-grams: the longest length of which
the model knows any decides, and the word scores by their mean log frequency.
The language with the highest sum over all words of the text wins.

The model is fitted on a sample of labelled texts, about ``TEXTS_PER_LANGUAGE``
for each language by a hash of the id, and keeps every word and n-gram of it. A feature is
held as its hash with the languages it occurs in, 20 bytes for each, so hundreds of languages
fit into every task. The texts to identify are never shuffled.

A text that is null or has no letters is ``und`` (undetermined) with score 0, as
is every text if there is nothing to learn from. Otherwise the score is the
winner's posterior probability. Ties go to the language that sorts first.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

UNDETERMINED = "und"
LONGEST_GRAM = 5
TEXTS_PER_LANGUAGE = 1_000
LEAST_FREQUENCY = 1e-6
REMEMBERED_CELLS = 1_000_000
HASH_SEED = 42  # the one that Spark's xxhash64 uses

_WORDS = re.compile(r"[^\W\d_]+")


def words_of(text: str | None) -> list[str]:
    """The text's runs of letters in lower case."""
    words = _WORDS.findall(text.lower()) if text else []
    if text and not text.isascii() and not all(map(str.isalpha, words)):
        # Fractions and Roman numerals are word characters too, but neither letters nor digits.
        letters = ("".join(c if c.isalpha() else " " for c in word) for word in words)
        words = [part for word in letters for part in word.split()]
    return words


def grams_of(word: str, length: int) -> list[str]:
    """Character n-grams of a word between two blanks, which keeps them apart from words."""
    padded = f" {word} "
    return [f"{length}{padded[i:i + length]}" for i in range(len(padded) - length + 1)]


def count_features(texts: DataFrame) -> DataFrame:
    """``lang``, ``length`` (0: whole words), ``feature`` and ``n`` over texts with a language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[tuple[str, int], Counter] = {}
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for word, n in Counter(words_of(text)).items():
                    found.setdefault((lang, 0), Counter())[word] += n
                    for length in range(1, LONGEST_GRAM + 1):
                        grams = found.setdefault((lang, length), Counter())
                        for gram in grams_of(word, length):
                            grams[gram] += n
            for (lang, length), counts in found.items():
                size = len(counts)
                yield pa.record_batch(
                    [pa.array([lang] * size, pa.string()), pa.array([length] * size, pa.int32()),
                     pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())],
                    ["lang", "length", "feature", "n"])

    counted = texts.mapInArrow(count, "lang string, length int, feature string, n bigint")
    return counted.groupBy("lang", "length", "feature").agg(F.sum("n").alias("n"))


class Model:
    """Log frequencies of features by language: those of feature i are ``values[starts[i]:starts[i + 1]]``."""

    def __init__(self, languages: list[str], features: np.ndarray, columns: np.ndarray, values: np.ndarray):
        order = np.argsort(features, kind="stable")
        self.languages = languages
        self.features, starts = np.unique(features[order], return_index=True)
        self.starts = np.append(starts, len(order)).astype(np.int64)
        self.columns, self.values = columns[order].astype(np.int32), values[order].astype(np.float32)

    def find(self, features: list[str]) -> np.ndarray:
        """The numbers of the features, -1 for unknown ones."""
        hashes = np.fromiter(map(xxh64_intdigest, features, repeat(HASH_SEED)), np.uint64, len(features)).view(np.int64)
        at = np.minimum(np.searchsorted(self.features, hashes), len(self.features) - 1)
        return np.where(self.features[at] == hashes, at, -1)

    def add_rows(self, into: np.ndarray, rows: np.ndarray, found: np.ndarray) -> None:
        """Add each found feature's log frequencies in all languages to its row of ``into``."""
        sizes = self.starts[found + 1] - self.starts[found]
        entries = np.arange(sizes.sum()) + np.repeat(self.starts[found] - np.cumsum(sizes) + sizes, sizes)
        least = np.log(LEAST_FREQUENCY)
        into += np.bincount(rows, minlength=len(into))[:, None] * least
        np.add.at(into, (np.repeat(rows, sizes), self.columns[entries]), self.values[entries] - least)

    def score(self, words: list[str]) -> np.ndarray:
        """A row of log frequencies for each word, from its n-grams where it is unseen, zero where these are too."""
        scores = np.zeros((len(words), len(self.languages)))
        found = self.find(words)
        known = np.flatnonzero(found >= 0)
        self.add_rows(scores, known, found[known])
        unseen = np.flatnonzero(found < 0).tolist()
        for length in range(LONGEST_GRAM, 0, -1):
            grams = [grams_of(words[i], length) for i in unseen]
            owners = np.repeat(np.arange(len(unseen)), list(map(len, grams)))
            found = self.find([g for own in grams for g in own])
            hits = np.bincount(owners[found >= 0], minlength=len(unseen))
            sums = np.zeros((len(unseen), len(self.languages)))
            self.add_rows(sums, owners[found >= 0], found[found >= 0])
            settled = hits > 0
            scores[np.array(unseen, np.int64)[settled]] = sums[settled] / hits[settled, None]
            unseen = [i for i, done in zip(unseen, settled.tolist()) if not done]
            if not unseen:
                break
        return scores


def fit(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> Model | None:
    """The model of ``labelled`` (doc_id, text and lang; rows without a language are left out), None without any."""
    labelled = labelled.where("lang is not null")
    sizes = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return None
    shares = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, texts_per_language / n))))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    counts = count_features(labelled.where(draw < shares[F.col("lang")]).select("text", "lang"))
    languages = sorted(sizes)
    column = F.create_map(*(F.lit(x) for i, lang in enumerate(languages) for x in (lang, i)))[F.col("lang")]
    share = F.col("n") / F.sum("n").over(Window.partitionBy("lang", "length"))
    found = counts.select(F.xxhash64("feature"), column, F.log(share + LEAST_FREQUENCY)).toArrow()
    if not len(found):
        return None
    return Model(languages, *(found.column(i).to_numpy() for i in range(3)))


class WordScores(dict):
    """Rows of ``table`` by word, made when a text first has the word and forgotten when ``table`` is full."""

    def __init__(self, model: Model):
        super().__init__()
        self.model = model
        self.table = np.zeros((max(1, REMEMBERED_CELLS // len(model.languages)), len(model.languages)))

    def total(self, words: Counter) -> np.ndarray:
        """The words' summed scores in each language."""
        new = [word for word in words if word not in self]
        if len(self) + len(new) > len(self.table):
            self.clear()
            new = list(words)
        if len(new) > len(self.table):
            return sum(np.fromiter((words[w] for w in part), float, len(part)) @ self.model.score(part)
                       for part in (new[i:i + len(self.table)] for i in range(0, len(new), len(self.table))))
        if new:
            self.table[len(self):len(self) + len(new)] = self.model.score(new)
            self.update(zip(new, range(len(self), len(self) + len(new))))
        at = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        return np.fromiter(words.values(), np.float64, len(words)) @ self.table[at]


def identify(documents: DataFrame, text: Column, labelled: DataFrame) -> Column:
    """A struct of ``lang`` and ``score`` for a text column of ``documents``, learned from ``labelled``."""
    model = documents.sparkSession.sparkContext.broadcast(fit(labelled))

    @F.arrow_udf("struct<lang:string, score:double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = WordScores(model.value) if model.value else None
        for texts in batches:
            found, scores = [], []
            for content in texts:
                words = Counter(words_of(content.as_py()))
                if not words or scorer is None:
                    found.append(UNDETERMINED)
                    scores.append(0.0)
                    continue
                total = scorer.total(words)
                best = int(total.argmax())
                found.append(scorer.model.languages[best])
                scores.append(float(1 / np.exp(total - total[best]).sum()))
            yield pa.StructArray.from_arrays([pa.array(found, pa.string()), pa.array(scores, pa.float64())],
                                             ["lang", "score"])

    return predict(text)

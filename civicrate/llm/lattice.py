"""Score texts with a subword lattice model.

A word can be cut into vocabulary pieces in many ways. The model gives each
piece a probability and a text the sum over all ways to build it, found by a
forward recursion in log space. A text is its words (split at ASCII white space,
A-Z as a-z) and one end mark. As pieces never cross words, each distinct word
is scored once for the whole corpus.

The pieces and their first scores come from a published tokenizer. Expectation
passes over every distinct training word turn them into probabilities of the
pieces that new words are built from. A word seen in training is a piece of its own as
well, which spans the word whole. With N training tokens, V of them distinct, a token
was new V times in N, so whole words share N / (N + V) by their counts c and the other
cuts share the rest: with their sum q, a word has probability (c + V q) / (N + V).
The end mark is a word without letters, so its only piece is a bare word start, and
the probabilities of all words and the end mark add up to one at most. A
word-frequency baseline is scored beside the model: log10((c + 1) / (N + V + 1))
for each token.

Words that make up at least ``HOT_SHARE`` of all tokens are looked up within the
scan; there can be no more than 1 / ``HOT_SHARE`` of them, which bounds what is
broadcast. Only the other words travel, and none of these is a hot key.

Null and empty texts consist of the end mark. Repeated rows count each time and
each get their own result. With no training rows, every count is zero.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import repeat
from math import exp, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicrate.llm.vocabulary import WORD_START, read_pieces
from civicrate.plans.workspace import publish_new

END = b""
HOT_SHARE = 1e-6
HELD_WORDS = 400_000
LN10 = math.log(10)
FITTING_PASSES = 1
SMALL_COUNT = 0.01


def tokens_of(text: bytes | None) -> list[bytes]:
    """The text's words and the end mark."""
    return [*(text or b"").lower().split(), END]


def with_prefixes(pieces: dict[bytes, float]) -> dict[bytes, float]:
    """Piece weights (below zero), with zero for beginnings that are no piece themselves."""
    known = dict(pieces)
    for piece in pieces:
        for length in range(1, len(piece)):
            known.setdefault(piece[:length], 0.0)
    return known


def forward(word: bytes, weights: dict[bytes, float]) -> tuple[list[float], list[tuple[int, int, float, bytes]]]:
    """Log probability, summed over all ways to cut, of reaching each byte of the word and its end.

    Also the pieces that fit, in order, as (first, after, weight, piece).
    """
    text = WORD_START + word
    size = len(text)
    reached = [0.0] + [-math.inf] * size
    steps = []
    for first in range(size):
        here = reached[first]
        for after in range(first + 1, size + 1):
            weight = weights.get(piece := text[first:after])
            if weight is None:
                break
            if weight:
                steps.append((first, after, weight, piece))
                new, old = here + weight, reached[after]
                if new > old:
                    new, old = old, new
                reached[after] = old + log1p(exp(new - old))
    return reached, steps


def add_expected(word: bytes, weights: dict[bytes, float], into: dict[bytes, float]) -> None:
    """Add how often each piece is expected in the word."""
    reached, steps = forward(word, weights)
    share = [0.0] * len(reached)
    share[-1] = 1.0
    for first, after, weight, piece in reversed(steps):
        portion = share[after] * exp(reached[first] + weight - reached[after])
        share[first] += portion
        into[piece] = into.get(piece, 0.0) + portion


def count_words(documents: DataFrame) -> DataFrame:
    """``word``, ``n`` and ``n_train`` over all rows of (text binary, training boolean)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = {True: Counter(), False: Counter()}
        for batch in batches:
            for text, training in zip(batch.column(0), batch.column(1).to_pylist()):
                held[bool(training)].update(tokens_of(text.as_py()))
                if len(held[bool(training)]) > HELD_WORDS:
                    yield from emit(held)
        yield from emit(held)

    def emit(held: dict[bool, Counter]) -> Iterator[pa.RecordBatch]:
        for training, counts in held.items():
            n = pa.array(counts.values(), pa.int64())
            yield pa.record_batch(
                [pa.array(counts.keys(), pa.binary()), n, n if training else pa.array(np.zeros(len(n), np.int64))],
                ["word", "n", "n_train"])
            counts.clear()

    counted = documents.select("text", "training").mapInArrow(count, "word binary, n bigint, n_train bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n"), F.sum("n_train").alias("n_train"))


def log_shares(counts: dict[bytes, float]) -> dict[bytes, float]:
    """Natural logarithms of the counts' shares in their sum."""
    total = math.log(sum(counts.values()))
    return {piece: math.log(n) - total for piece, n in counts.items()}


def fit_pieces(words: DataFrame, pieces: dict[bytes, float], passes: int = FITTING_PASSES) -> dict[bytes, float]:
    """Natural-log probabilities of the pieces, after expectation passes over the distinct training words.

    Published scores fall by one for each rank, so the first pass starts from
    weights in inverse proportion to the rank. Every piece keeps a small count
    beside the expected one, so that no word is impossible.
    """
    seen = words.where((F.col("n_train") > 0) & (F.col("word") != END)).select("word")
    weights = log_shares({piece: 1.0 / (1.0 - score) for piece, score in pieces.items()})
    for _ in range(passes):
        known = words.sparkSession.sparkContext.broadcast(with_prefixes(weights))

        def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found: dict[bytes, float] = {}
            for batch in batches:
                for word in batch.column(0).to_pylist():
                    add_expected(word, known.value, found)
            yield pa.record_batch([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.float64())],
                                  ["piece", "n"])

        expected = seen.mapInArrow(expect, "piece binary, n double").groupBy("piece").agg(F.sum("n").alias("n"))
        found = {bytes(row.piece): row.n for row in expected.collect()}
        weights = log_shares({piece: found.get(piece, 0.0) + SMALL_COUNT for piece in pieces})
    return weights


def score_words(words: DataFrame, weights: dict[bytes, float], n_train: int, distinct: int) -> DataFrame:
    """The words with ``score``, their log10 marginal probability, and ``base``, log10 of their count plus one."""
    known = words.sparkSession.sparkContext.broadcast(with_prefixes(weights))
    new, total = math.log(max(distinct, 1)), math.log(max(n_train + distinct, 1))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            built = [forward(word, known.value)[0][-1] for word in batch.column(0).to_pylist()]
            seen = np.log(np.maximum(batch.column(2).to_numpy(), 1e-300))
            score = (np.logaddexp(seen, np.array(built) + new) - total) / LN10
            yield pa.record_batch([*batch.columns, pa.array(score)], [*batch.schema.names, "score"])

    scored = words.select("word", "n", "n_train").mapInArrow(
        score, "word binary, n bigint, n_train bigint, score double")
    return scored.withColumn("base", F.log10(F.col("n_train") + 1))


def score_documents(documents: DataFrame, training: Column, vocabulary_path: str | None = None) -> DataFrame:
    """Score each text: ``doc_id``, ``held_out``, token counts, ``base_score`` and the model's ``score`` (log10)."""
    spark = documents.sparkSession
    texts = documents.select(
        "doc_id", F.coalesce(training, F.lit(False)).alias("training"), F.col("text").cast("binary").alias("text"))
    words = publish_new(spark, count_words(texts), "word_counts")
    n, n_train, distinct = words.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("n_train"), F.lit(0)),
        F.count_if(F.col("n_train") > 0)).first()
    weights = fit_pieces(words, read_pieces(vocabulary_path))
    words = publish_new(spark, score_words(words, weights, n_train, distinct), "word_scores")
    is_hot = F.col("n") >= n * HOT_SHARE
    hot = words.where(is_hot).select("word", "n_train", "base", "score").toArrow()
    numbers = {word: i for i, word in enumerate(hot.column(0).to_pylist())}
    index = spark.sparkContext.broadcast((numbers, np.stack([
        hot.column(1).to_numpy() > 0, hot.column(2).to_numpy(), hot.column(3).to_numpy()])))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row of sums over hot words for each text, under a key that no word has, and a row for each other word."""
        numbers, values = index.value
        for batch in batches:
            rows, keys, times, sums = [], [], [], []
            for row, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                counts = Counter(tokens_of(text.as_py()))
                at = np.fromiter(map(numbers.get, counts, repeat(-1)), np.int64, len(counts))
                n = np.fromiter(counts.values(), np.int64, len(counts))
                sums.append([n.sum(), *(values[:, at[at >= 0]] @ n[at >= 0])])
                rare = [(w, c) for (w, c), i in zip(counts.items(), at.tolist()) if i < 0]
                rows += [row] * (len(rare) + 1)
                keys += [b" %d" % row, *(w for w, _ in rare)]
                times += [0, *(c for _, c in rare)]
                sums += [[None] * 4] * len(rare)
            yield pa.record_batch(
                [pa.array(rows, pa.int64()), pa.array(keys, pa.binary()), pa.array(times, pa.int64()),
                 *(pa.array(column, pa.float64()) for column in zip(*sums))],
                ["row", "word", "times", "tokens", "known", "hot_base", "hot_score"])

    numbered = texts.withColumn("row", F.monotonically_increasing_id())
    parts = numbered.select("row", "text").mapInArrow(
        look_up, "row bigint, word binary, times bigint, "
                 "tokens double, known double, hot_base double, hot_score double")
    rare = words.where(~is_hot).select("word", "n_train", "base", "score")
    times = F.col("times")
    sums = parts.join(rare, "word", "left").groupBy("row").agg(
        F.sum("tokens").cast("bigint").alias("n_tokens"),
        (F.sum("known") + F.sum(F.when(F.col("n_train") > 0, times).otherwise(0))).cast("bigint").alias("n_known"),
        (F.sum("hot_base") + F.coalesce(F.sum(times * F.col("base")), F.lit(0.0))).alias("base"),
        (F.sum("hot_score") + F.coalesce(F.sum(times * F.col("score")), F.lit(0.0))).alias("score"))
    return numbered.drop("text").join(sums, "row").select(
        "doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known",
        F.lit(n_train).cast("bigint").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * math.log10(n_train + distinct + 1)).alias("base_score"), "score")

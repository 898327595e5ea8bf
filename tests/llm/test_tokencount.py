import random

from pyspark.sql import functions as F

from civicrate.llm import tokencount
from civicrate.llm.vocabulary import WORD_START, read_pieces
from tests.llm.samples import ODD_TEXTS, frame, sentence


def cut_greedily(word, pieces, longest):
    text, count, at = WORD_START + word, 0, 0
    while at < len(text):
        at = next(end for end in range(min(len(text), at + longest), at, -1) if text[at:end] in pieces)
        count += 1
    return count


def test_counts_equal_pieces_that_are_built(spark):
    rng = random.Random(2)
    pieces = read_pieces()
    longest = max(map(len, pieces))
    texts = [sentence(rng, 50) for _ in range(10)] + ["The unbelievable misunderstanding, naïve 東京 ▁x"] + ODD_TEXTS
    got = frame(spark, texts).select(tokencount.count_pieces(spark, F.col("text")).alias("c")).select("c.*").collect()
    for text, row in zip(texts, got):
        own = (text or "").encode().split()
        assert tuple(row) == (len(own), sum(cut_greedily(w, pieces, longest) for w in own))


def test_failure_links_find_pieces_that_start_inside_a_failed_one():
    pieces = [bytes([b]) for b in range(256)] + [b" ab", b"abcd", b"bcx", b"cde", b" abcde"]
    automaton = tokencount.build_automaton(pieces)
    for word in (b"abcdx", b"abcx", b"abcde", b"abcdf", b"bcxbcxabcd", b""):
        assert tokencount.count_word(word, automaton) == cut_greedily(word, set(pieces), 7)


def test_empty_table(spark):
    assert frame(spark, ["a"]).limit(0).select(tokencount.count_pieces(spark, F.col("text"))).count() == 0

"""Count the word pieces of texts without building them.

Words (split at ASCII white space) are cut greedily into the longest pieces of
a published vocabulary. A trie of the pieces gets failure links: where no
longer piece can match, the link leads to the node for the text not yet
consumed, and the node's ``popped`` count says how many pieces were finished on
the way. Each byte is then read once, whatever the pieces' lengths
(linear-time longest match). Characters outside the vocabulary count as one
piece for each UTF-8 byte.

Null and empty texts have no words and no pieces. Words and their counts are
remembered within a task, up to a fixed number of words.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from civicrate.llm.vocabulary import WORD_START, read_pieces

COUNTS = "struct<n_words:bigint, n_pieces:bigint>"
REMEMBERED_WORDS = 400_000


class Automaton(NamedTuple):
    """By node: next nodes by byte, failure link, pieces popped along it, and pieces left at a word's end."""

    children: list[dict[int, int]]
    fail: list[int]
    popped: list[int]
    rest: list[int]


def build_automaton(pieces: Iterable[bytes]) -> Automaton:
    """The trie of the pieces, with links and counts set breadth first. Every single byte must be a piece."""
    children: list[dict[int, int]] = [{}]
    ends = [False]
    for piece in pieces:
        node = 0
        for byte in piece:
            if byte not in children[node]:
                children[node][byte] = len(children)
                children.append({})
                ends.append(False)
            node = children[node][byte]
        ends[node] = True
    fail, popped, rest = ([0] * len(children) for _ in range(3))
    queue = deque([0])
    while queue:
        parent = queue.popleft()
        for byte, node in children[parent].items():
            if ends[node]:
                popped[node] = 1
            else:
                count, at = popped[parent], fail[parent]
                while byte not in children[at]:
                    count, at = count + popped[at], fail[at]
                fail[node], popped[node] = children[at][byte], count
            rest[node] = popped[node] + rest[fail[node]]
            queue.append(node)
    return Automaton(children, fail, popped, rest)


def count_word(word: bytes, automaton: Automaton) -> int:
    """Greedy longest-match pieces of one word."""
    children, fail, popped, rest = automaton
    node = total = 0
    for byte in WORD_START + word:
        while byte not in children[node]:
            total += popped[node]
            node = fail[node]
        node = children[node][byte]
    return total + rest[node]


class RememberedCounts(dict):
    """Piece counts by word, found on first use."""

    def __init__(self, automaton: Automaton):
        super().__init__()
        self.automaton = automaton

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = found = count_word(word, self.automaton)
        return found


def count_pieces(spark: SparkSession, text: Column, vocabulary_path: str | None = None) -> Column:
    """A struct of the text's numbers of words and pieces."""
    automaton = spark.sparkContext.broadcast(tuple(build_automaton(read_pieces(vocabulary_path))))

    @F.arrow_udf(COUNTS)
    def counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = RememberedCounts(Automaton(*automaton.value))
        for texts in batches:
            words, pieces = [], []
            for content in texts:
                own = (content.as_py() or b"").split()
                words.append(len(own))
                pieces.append(sum(map(known.__getitem__, own)))
            yield pa.StructArray.from_arrays(
                [pa.array(words, pa.int64()), pa.array(pieces, pa.int64())], ["n_words", "n_pieces"])

    return counts(text.cast("binary"))

"""Find benchmark passages in training documents and take them out.

Texts are lower-cased (A-Z) and cut into words of digits, a-z and non-ASCII
characters. Every run of ``window`` words of a benchmark item is an n-gram;
an item with fewer words is one n-gram. The n-grams form a hash set that each
task holds while it scans its documents' word windows, so documents are never
shuffled. A window is looked up only if all its words occur in the benchmark,
and the lookup compares whole word sequences, so every hit is exact.

The size of the set is checked: a benchmark of more than ``max_index_words``
words is split by item into parts of about that size, and the documents are
scanned once for each part.

Null and empty texts have no words and no hits; null or wordless items match
nothing. Repeated items report once. An item without an id still marks words
but is not listed. Other columns of the documents pass through unchanged.
"""

from __future__ import annotations

import math
import re
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicrate.plans.workspace import publish_new

WINDOW = 10
MAX_INDEX_WORDS = 2_000_000
HITS = "struct<n_words:bigint, spans:array<struct<first:int, after:int>>, items:array<string>>"

_KEPT = b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256))
_WORD_BYTES = bytes(b if b in _KEPT else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    """The normalised words of a UTF-8 text."""
    return text.translate(_WORD_BYTES).split() if text else []


def index_items(items: list[tuple[str | None, bytes | None]], window: int) -> tuple[dict, dict]:
    """Numbers of the items' words, and by length the windows (as word numbers) with the items they occur in."""
    numbers: dict[bytes, int] = {}
    windows: dict[int, dict[bytes, set[str | None]]] = {}
    for item, text in items:
        words = words_of(text)
        if not words:
            continue
        coded = np.array([numbers.setdefault(w, len(numbers) + 1) for w in words], np.int32)
        length = min(window, len(words))
        held = windows.setdefault(length, {})
        for start in range(len(words) - length + 1):
            held.setdefault(coded[start:start + length].tobytes(), set()).add(item)
    return numbers, windows


def scan_words(words: list[bytes], numbers: dict, windows: dict) -> tuple[list[tuple[int, int]], set[str]]:
    """Word ranges covered by windows of the index, and the ids of the items they come from."""
    coded = np.fromiter(map(numbers.get, words, repeat(0)), np.int32, len(words))
    known = np.concatenate(([0], np.cumsum(coded > 0)))
    found, items = [], set()
    for length, held in windows.items():
        for start in np.flatnonzero(known[length:] - known[:-length] == length).tolist():
            if owners := held.get(coded[start:start + length].tobytes()):
                found.append((start, start + length))
                items |= owners
    return merge_ranges(found), items - {None}


def merge_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same positions as disjoint ranges in order."""
    merged: list[tuple[int, int]] = []
    for first, after in sorted(ranges):
        if merged and first <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(after, merged[-1][1]))
        else:
            merged.append((first, after))
    return merged


def scan_column(text: Column, earlier: Column, index) -> Column:
    """Hits of a broadcast index in a text, added to those of earlier parts."""

    @F.arrow_udf(HITS)
    def hits(texts: pa.Array, before: pa.Array) -> pa.Array:
        rows = []
        for content, old in zip(texts, before):
            words = words_of(content.as_py())
            spans, items = scan_words(words, *index.value)
            if old.is_valid:
                past = old.as_py()
                spans = merge_ranges(spans + [(s["first"], s["after"]) for s in past["spans"]])
                items |= set(past["items"])
            rows.append({"n_words": len(words), "items": sorted(items),
                         "spans": [{"first": a, "after": b} for a, b in spans]})
        return pa.array(rows, pa.struct([
            ("n_words", pa.int64()),
            ("spans", pa.list_(pa.struct([("first", pa.int32()), ("after", pa.int32())]))),
            ("items", pa.list_(pa.string())),
        ]))

    return hits(text.cast("binary"), earlier)


def find_benchmark_passages(
    documents: DataFrame, benchmark: DataFrame, output: str = "hits",
    window: int = WINDOW, max_index_words: int = MAX_INDEX_WORDS,
) -> DataFrame:
    """The documents with a column ``output``: word count, hit word ranges and ids of the items found."""
    spark = documents.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("binary").alias("text"))
    size = items.agg(F.sum(F.length("text") / 4 + 1)).first()[0] or 0
    parts = max(1, math.ceil(size / max_index_words))
    found = documents.withColumn(output, F.lit(None).cast(HITS))
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part)
        index = spark.sparkContext.broadcast(index_items([tuple(r) for r in own.collect()], window))
        found = found.withColumn(output, scan_column(F.col("text"), F.col(output), index))
        if part + 1 < parts:
            found = publish_new(spark, found, "benchmark_hits")
    return found


def hit_words(hits: Column) -> Column:
    """How many words the hit ranges cover."""
    return F.aggregate(hits["spans"], F.lit(0).cast("bigint"), lambda n, s: n + s["after"] - s["first"])


def cut_passages(text: Column, hits: Column) -> Column:
    """The text without the characters from the first to the last word of each hit range."""

    @F.arrow_udf("string")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        kept = []
        for content, ranges in zip(texts.to_pylist(), spans.to_pylist()):
            if content and ranges:
                places = [m.span() for m in re.finditer(rb"[^ ]+", content.translate(_WORD_BYTES))]
                at, pieces = 0, []
                for r in ranges:
                    pieces.append(content[at:places[r["first"]][0]])
                    at = places[r["after"] - 1][1]
                content = b"".join([*pieces, content[at:]])
            kept.append(None if content is None else content.decode(errors="replace"))
        return pa.array(kept, pa.string())

    return cut(text.cast("binary"), hits["spans"])

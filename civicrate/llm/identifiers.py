"""Find personal identifiers by their form, then more of them by their context.

Mail addresses, network addresses, payment cards and phone numbers are found by
form. These seeds induce lexical patterns: the word before and the word after
them. A pattern goes on if at least ``LEAST_SHARE`` of its word's places in the corpus
are beside a seed, which leaves out words like 'the'. The remaining patterns and all words beside
them form a graph that is scored in rounds. A pattern's confidence is the summed score of
its instances over all places of its word. An instance's score is its best
pattern's confidence times the share of its own places that are in that
pattern, and a seed's is one. Words in a pattern of high confidence are then reported
as ``other``, unless they mostly occur elsewhere.

Patterns, counts and scores stay in tables. Only a filter of fixed size reaches all tasks,
to tell which words can belong to a pattern; what it lets through by mistake is
dropped by an exact join. Texts never move.

Null and empty texts hold nothing, and texts of any length are read whole. Positions count
characters, the end is exclusive. Repeated rows each get their result, and their seeds count each time.
"""

from __future__ import annotations

import re
import string
from bisect import bisect_right
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest, xxh64_intdigest

from civicrate.llm.lattice import count_words
from civicrate.plans.workspace import publish_new

KINDS = ("email", "ip", "card", "phone")
OTHER = "other"
ROUNDS = 3
LEAST_SEEDS = 3
LEAST_SHARE = 0.1
CONFIDENCE = 0.5
DOUBT = 2.0
FILTER_BITS = 1 << 22
HASH_SEED = 42  # the one that Spark's xxhash64 uses

_LOCAL = frozenset(string.ascii_letters + string.digits + "._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_WORD = re.compile(r"[^ \t-\r]+")
_MARKS = string.punctuation

SEEDS = "array<struct<start:int,place:int,kind:string,after:int>>"
CONTEXTS = "array<struct<text:binary,left:binary,right:binary>>"
FOUND = "struct<content:binary,seeds:array<struct<start:int,place:int,kind:string,after:int>>,contexts:" + CONTEXTS + ">"


def passes_luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def is_address(text: str) -> bool:
    """Whether each of the dot-separated numbers fits into a byte."""
    return all(len(part.lstrip("0")) < 4 and int(part.lstrip("0") or 0) < 256 for part in text.split("."))


def mail_addresses(text: str) -> Iterator[tuple[int, int]]:
    """Spans of mail addresses, found from their @ signs."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            yield start, free
        at = text.find("@", max(free, at + 1))


def find_seeds(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of identifiers that show by their form, in order."""
    found = [(*span, "email") for span in mail_addresses(text)]
    if _DIGIT.search(text):
        found += [(*m.span(), "ip") for m in _ADDRESS.finditer(text) if is_address(m[0])]
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((*m.span(), "card"))
        found += [(*m.span(), "phone") for m in _PHONE.finditer(text) if 9 <= len(_DIGIT.findall(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def plain(word: str) -> bytes:
    """The word as counted in the corpus: A-Z as a-z."""
    return word.encode().lower()


def words_beside(text: str, spans: list[tuple[int, int, str]]) -> list[dict]:
    """Each span's text with the whole words before and after it."""
    words = [m.span() for m in _WORD.finditer(text)] if spans else []
    starts = [start for start, _ in words]
    found = []
    for start, after, _ in spans:
        before, behind = bisect_right(starts, start) - 2, bisect_right(starts, after - 1)
        left = plain(text[slice(*words[before])]) if before >= 0 else None
        right = plain(text[slice(*words[behind])]) if behind < len(words) else None
        found.append({"text": plain(text[start:after]), "left": left, "right": right})
    return found


def content_key(text: str) -> bytes:
    """A key that tells texts apart."""
    return xxh3_128_digest(text.encode())


def seed_table(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``content``, ``seeds`` and ``contexts``, the words beside them, for each row."""

    @F.arrow_udf(FOUND)
    def find(texts: pa.Array) -> pa.Array:
        found = []
        for content in texts:
            text = content.as_py() or ""
            spans = find_seeds(text)
            seeds = [{"start": s, "place": KINDS.index(k) + 1, "kind": k, "after": e} for s, e, k in spans]
            found.append({"content": content_key(text), "seeds": seeds, "contexts": words_beside(text, spans)})
        seed = pa.struct([("start", pa.int32()), ("place", pa.int32()), ("kind", pa.string()), ("after", pa.int32())])
        context = pa.struct([(name, pa.binary()) for name in ("text", "left", "right")])
        return pa.array(found, pa.struct([
            ("content", pa.binary()), ("seeds", pa.list_(seed)), ("contexts", pa.list_(context))]))

    return documents.select("doc_id", find("text").alias("found")).select("doc_id", "found.*")


def words_in_patterns(documents: DataFrame, patterns: DataFrame) -> DataFrame:
    """Words beside those of ``patterns`` that touch no seed: ``content``, ``start``, ``after``, ``text``, ``side``, ``word``."""
    bit = F.pmod(F.xxhash64("word"), F.lit(FILTER_BITS)).cast("int")
    bits = np.zeros(FILTER_BITS, bool)
    bits[patterns.select(bit.alias("bit")).distinct().toArrow().column(0).to_numpy()] = True
    known = documents.sparkSession.sparkContext.broadcast(np.packbits(bits))

    def beside(text: str, bits: np.ndarray) -> Iterator[tuple]:
        words = [m.span() for m in _WORD.finditer(text)]
        plains = [plain(text[start:after]) for start, after in words]
        hashes = np.fromiter(map(xxh64_intdigest, plains, repeat(HASH_SEED)), np.uint64, len(words)) % np.uint64(FILTER_BITS)
        hits = np.flatnonzero(bits[hashes]).tolist()
        seeds = find_seeds(text) if hits else []
        covered = np.zeros(len(text) + 1, np.int32)
        for start, after, _ in seeds:
            covered[start] += 1
            covered[after] -= 1
        covered = np.cumsum(covered)
        for i in hits:
            for place, side in ((i + 1, "left"), (i - 1, "right")):
                if 0 <= place < len(words):
                    start, after = words[place]
                    word = text[start:after].strip(_MARKS)
                    if word and not covered[start:after].any():
                        start += text[start:after].index(word)
                        yield start, start + len(word), plains[place], side, plains[i]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.unpackbits(known.value).view(bool)
        for batch in batches:
            for content in batch.column(0):
                text = content.as_py() or ""
                rows = list(beside(text, bits))
                if rows:
                    columns = [pa.array([content_key(text)] * len(rows), pa.binary()), *map(pa.array, zip(*rows))]
                    yield pa.record_batch(columns, ["content", "start", "after", "text", "side", "word"]).cast(SCANNED)

    found = documents.select("text").mapInArrow(
        scan, "content binary, start int, after int, text binary, side string, word binary")
    return found.join(patterns.select("side", "word"), ["side", "word"], "left_semi")


SCANNED = pa.schema([("content", pa.binary()), ("start", pa.int32()), ("after", pa.int32()), ("text", pa.binary()),
                     ("side", pa.string()), ("word", pa.binary())])


def induced_patterns(seeds: DataFrame, totals: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The edges from patterns (side, word) to seeds, and the patterns that seeds make up a fair share of."""
    edges = seeds.select(F.explode("contexts").alias("c")).select("c.text", F.explode(F.array(*(
        F.struct(F.lit(side).alias("side"), F.col(f"c.{side}").alias("word")) for side in ("left", "right")))).alias("p")) \
        .select("text", "p.*").where("word is not null").groupBy("side", "word", "text").agg(F.count("*").alias("n"))
    patterns = edges.groupBy("side", "word").agg(F.count("*").alias("seeds"), F.sum("n").alias("beside")) \
        .where(F.col("seeds") >= LEAST_SEEDS).join(totals, "word") \
        .where(F.col("beside") >= LEAST_SHARE * F.col("total")).select("side", "word", "total")
    return edges, patterns


def trusted_words(edges: DataFrame) -> DataFrame:
    """``side``, ``word`` and ``text`` of words that mostly occur in patterns that mostly surround identifiers.

    ``edges`` has side, word and text with their common number ``n``, the ``total`` numbers of
    places of word and text (``own_total``), and ``is_seed``.
    """
    share = F.least(F.col("n") / F.col("own_total"), F.lit(1.0))
    scored = edges.withColumn("score", F.col("is_seed").cast("double"))
    for _ in range(ROUNDS):
        confidence = scored.groupBy("side", "word").agg(
            (F.sum(F.col("n") * F.col("score")) / (F.greatest(F.max("total"), F.sum("n")) + DOUBT)).alias("confidence"))
        joined = edges.join(confidence, ["side", "word"])
        best = joined.groupBy("text").agg(F.max(F.col("confidence") * share).alias("best"))
        scored = edges.join(best, "text").withColumn("score", F.when(F.col("is_seed"), 1.0).otherwise(F.col("best")))
    trusted = joined.where((F.col("confidence") >= CONFIDENCE) & ~F.col("is_seed"))
    often = trusted.groupBy("text").agg(F.sum("n").alias("inside"), F.max("own_total").alias("own_total")) \
        .where(F.col("inside") >= LEAST_SHARE * F.col("own_total")).select("text")
    return trusted.join(often, "text", "left_semi").select("side", "word", "text")


def find_identifiers(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``found``, an array of (start, place of the kind, kind, after) in order."""
    spark = documents.sparkSession
    seeds = publish_new(spark, seed_table(documents), "identifier_seeds")
    texts = documents.select(F.col("text").cast("binary").alias("text"), F.lit(False).alias("training"))
    totals = publish_new(spark, count_words(texts).select("word", F.col("n").alias("total")), "word_totals")
    edges, patterns = induced_patterns(seeds, totals)
    patterns = publish_new(spark, patterns, "identifier_patterns")
    if patterns.isEmpty():
        return seeds.select("doc_id", F.col("seeds").alias("found"))
    words = publish_new(spark, words_in_patterns(documents, patterns), "words_in_patterns")
    counted = words.groupBy("side", "word", "text").agg(F.count("*").alias("n"))
    own = totals.select(F.col("word").alias("text"), F.col("total").alias("own_total"))
    graph = edges.withColumns({"own_total": F.col("n"), "is_seed": F.lit(True)}).unionByName(
        counted.join(own, "text").withColumn("is_seed", F.lit(False))).join(patterns, ["side", "word"])
    trusted = trusted_words(publish_new(spark, graph, "pattern_graph"))
    span = F.struct("start", F.lit(len(KINDS) + 1).alias("place"), F.lit(OTHER).alias("kind"), "after")
    more = words.join(trusted, ["side", "word", "text"], "left_semi").groupBy("content").agg(F.collect_set(span).alias("more"))
    return seeds.join(more, "content", "left").select("doc_id", F.array_sort(
        F.concat("seeds", F.coalesce("more", F.array().cast(SEEDS)))).alias("found"))

"""Drop lines that repeat across documents, found as log templates.

Lines are parsed by a tree of fixed depth: a line's leaf is its number of words
and its first ``LEADING`` words. Words with a digit are variable fields from
the start. Different lines of a leaf are grouped if at least ``FIXED_SHARE`` of their words
are equal, place by place. A group's template keeps the words that most of its documents have,
and the places where they differ become variable fields too. A line whose words are then mostly
fixed is an instance of that template, any other line is a template of its own.

Only lines that agree in a whole part are compared. A line has a part more than it
may have differing places, so it always shares one with its like, however long it is,
and a leaf full of different templates falls into small sets.

The document with the smallest id keeps a template's lines, all others lose
them, so the corpus loses no text that occurs once. Counting works on hashes of
lines. Text moves twice: when different lines that share a leaf are compared, and
when documents meet their dropped lines. Both times the small side is hashed, so
texts are never sorted.

Lines with fewer than ``SHORTEST`` words without a digit say too little to have
variable fields: they are compared word for word. Lines without a letter, such as
rows of numbers, stay everywhere. Null and empty texts stay
as they are. Rows that repeat an id count as one document; a row with a null id
is left alone. Other columns pass through.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest, xxh64_intdigest

from civicrate.operators.components import connected_components
from civicrate.plans.workspace import publish_new

LEADING = 3
SHORTEST = 4
FIXED_SHARE = 0.8
FILTER_BITS = 1 << 26
VARIABLE = b"<*>"

_DIGIT = re.compile(rb"[0-9]")
_LETTER = re.compile(rb"[A-Za-z]")


def signed(number: int) -> int:
    return number - (1 << 64) if number >> 63 else number


def holds_letter(line: bytes) -> bool:
    """Whether the line has a letter of any script."""
    return bool(_LETTER.search(line)) or not line.isascii() and any(map(str.isalpha, line.decode(errors="ignore")))


def fields_of(line: bytes) -> list[bytes]:
    """The line's words in lower case; in all but short lines, with a mark for each that holds a digit."""
    words = line.lower().split()
    if _DIGIT.search(line):
        marked = [VARIABLE if _DIGIT.search(w) else w for w in words]
        if len(marked) - marked.count(VARIABLE) >= SHORTEST:
            return marked
    return words


def line_key(fields: list[bytes]) -> int:
    return signed(xxh64_intdigest(b" ".join(fields)))


def n_parts(fields: list[bytes]) -> int:
    """How many parts the line has behind its leading words; with fewer than two, nothing in it may vary.

    Either of two similar lines may have variable fields where the other has words, so with a
    ``FIXED_SHARE`` of 0.8 they can differ in up to a third of all places.
    """
    most_differing = int(len(fields) * 2 * (1 - FIXED_SHARE) / (2 - FIXED_SHARE) + 1e-9)
    return min(most_differing + 1, len(fields) - LEADING)


def leaf_key(fields: list[bytes]) -> int:
    """The key of the lines to compare with; a line in which nothing may vary has a leaf of its own."""
    whole = b" ".join(fields)
    alone = n_parts(fields) < 2 or _DIGIT.search(whole)  # only short lines keep their digits
    return signed(xxh64_intdigest(b"%d %s" % (len(fields), whole if alone else b" ".join(fields[:LEADING]))))


def parse_lines(documents: DataFrame, wanted: np.ndarray | None = None) -> DataFrame:
    """``doc_id``, ``leaf`` and ``line`` keys, once for each different line of a document.

    With ``wanted``, a filter of line keys, only the lines that pass it, and their ``fields``.
    """
    known = None if wanted is None else documents.sparkSession.sparkContext.broadcast(wanted)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, leaves, lines, texts = [], [], [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = {}
                for line in text.as_py().split(b"\n"):
                    if holds_letter(line):
                        fields = fields_of(line)
                        found[line_key(fields)] = fields
                if known is not None:
                    found = {key: fields for key, fields in found.items() if passes(known.value, key ^ doc_id)}
                    texts += map(b" ".join, found.values())
                ids += [doc_id] * len(found)
                lines += found
                leaves += map(leaf_key, found.values())
            columns = [pa.array(ids, pa.int64()), pa.array(leaves, pa.int64()), pa.array(lines, pa.int64())]
            yield pa.record_batch(columns + [pa.array(texts, pa.binary())] * (known is not None),
                                  ["doc_id", "leaf", "line", "fields"][:len(columns) + (known is not None)])

    texts = documents.where("doc_id is not null and text is not null") \
        .select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary"))
    schema = "doc_id bigint, leaf bigint, line bigint"
    return texts.mapInArrow(parse, schema if known is None else f"{schema}, fields binary")


def filter_of(lines: DataFrame) -> np.ndarray:
    """A filter of fixed size for (doc_id, line): it passes all of them and, by chance, some others."""
    bit = F.pmod(F.col("line").bitwiseXOR(F.col("doc_id")), F.lit(FILTER_BITS))
    words = lines.select((bit / 32).cast("int").alias("word"), F.expr("1L").alias("one"), (bit % 32).cast("int").alias("bit")) \
        .select("word", F.expr("shiftleft(one, bit)").alias("mask")).groupBy("word").agg(F.bit_or("mask")).toArrow()
    bits = np.zeros(FILTER_BITS // 32, np.uint32)
    bits[words.column(0).to_numpy()] = words.column(1).to_numpy()
    return bits


def passes(bits: np.ndarray, key: int) -> bool:
    word, bit = divmod(key % FILTER_BITS, 32)
    return bool(int(bits[word]) >> bit & 1)


def part_keys(leaf: int, fields: list[bytes]) -> list[int]:
    """A key for each part of the line behind its leading words; similar lines share one."""
    rest, parts = fields[LEADING:], n_parts(fields)
    edges = [len(rest) * i // parts for i in range(parts + 1)]
    return [signed(xxh64_intdigest(b"%d %d %s" % (leaf, i, b" ".join(rest[first:after]))))
            for i, (first, after) in enumerate(zip(edges, edges[1:]))]


def similar_to_leaders(lines: np.ndarray) -> list[tuple[int, int]]:
    """Links (place, earlier place) that join all similar rows of word codes, zero for variable fields.

    A row that is like no leader becomes one. The others follow the first leader they are like. Rows that
    follow another leader are only compared if that leader is near enough for one of them to be similar.
    """
    given = np.count_nonzero(lines, axis=1)
    leaders, group = np.zeros(len(lines), np.int64), np.arange(len(lines))
    followers: dict[int, list[int]] = {}
    used, found = 0, []

    def equal_words(held: np.ndarray, place: int) -> np.ndarray:
        return ((lines[held] == lines[place]) & (lines[place] != 0)).sum(axis=1)

    def similar(held: np.ndarray, place: int, equal: np.ndarray) -> np.ndarray:
        return equal >= FIXED_SHARE * np.maximum(given[held], given[place])

    def link(place: int, other: int) -> None:
        if group[place] != group[other]:
            found.append((place, int(other)))
            group[group == group[place]] = group[other]

    for place in range(len(lines)):
        held = leaders[:used]
        equal = equal_words(held, place)
        like = held[similar(held, place, equal)]
        for leader in like:
            link(place, leader)
        nearest = FIXED_SHARE - (1 - FIXED_SHARE) / FIXED_SHARE
        for leader in held[equal >= nearest * given[place] - 1e-9]:
            if leader in followers and group[leader] != group[place]:
                others = np.array(followers[leader])
                for other in others[similar(others, place, equal_words(others, place))][:1]:
                    link(place, other)
        if len(like):
            followers.setdefault(int(like[0]), []).append(place)
        else:
            leaders[used] = place
            used += 1
    return found


def similar_lines(lines: DataFrame) -> DataFrame:
    """Links (a, b) between lines (leaf, line, fields) of a leaf that are mostly equal."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets, numbers = [], []
            for leaf, line, text in zip(*(column.to_pylist() for column in batch.columns)):
                keys = part_keys(leaf, text.split(b" "))
                sets += keys
                numbers += [line] * len(keys)
            yield pa.record_batch([pa.array(sets, pa.int64()), pa.array(numbers, pa.int64())], ["part", "line"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, numbers, texts = None, [], []
        for batch in batches:
            for key, line, text in zip(*(column.to_pylist() for column in batch.columns)):
                if key != part:
                    yield from linked(numbers, texts)
                    part, numbers, texts = key, [], []
                numbers.append(line)
                texts.append(text)
        yield from linked(numbers, texts)

    def linked(numbers: list[int], texts: list[bytes]) -> Iterator[pa.RecordBatch]:
        if len(numbers) > 1:
            codes = [[0 if f == VARIABLE else xxh32_intdigest(f) | 1 for f in text.split(b" ")] for text in texts]
            found = similar_to_leaders(np.array(codes, np.uint32))
            sides = ([numbers[pair[side]] for pair in found] for side in (0, 1))
            yield pa.record_batch([pa.array(side, pa.int64()) for side in sides], ["a", "b"])

    # Most parts occur in one line only. The lines' words move just for the others.
    parts = lines.select("leaf", "line", "fields").mapInArrow(cut, "part bigint, line bigint").repartition("part")
    shared = parts.groupBy("part").agg(F.count("*").alias("n")).where("n > 1").select("part")
    sets = parts.join(shared, "part", "left_semi").join(lines.select("line", "fields"), "line").select("part", "line", "fields")
    return sets.repartition("part").sortWithinPartitions("part", "line").mapInArrow(compare, "a bigint, b bigint")


def generalise(lines: DataFrame) -> DataFrame:
    """``line`` and ``template`` for lines (leaf, line, fields, n_docs) that are mostly words of their group."""
    groups = connected_components(similar_lines(lines)).select(F.col("node").alias("line"), F.col("component").alias("template"))
    grouped = lines.join(groups, "line").select(
        "template", "line", "n_docs", F.split(F.col("fields").cast("string"), " ").alias("fields"))
    words = grouped.select("template", "line", "n_docs", F.posexplode("fields").alias("place", "word")) \
        .where(F.col("word") != VARIABLE.decode())
    sizes = grouped.groupBy("template").agg(F.sum("n_docs").alias("size"))
    fixed = words.groupBy("template", "place", "word").agg(F.sum("n_docs").alias("support")).join(sizes, "template") \
        .where(2 * F.col("support") > F.col("size")).select("template", "place", "word")
    kept = words.join(fixed, ["template", "place", "word"], "left_semi").groupBy("line").agg(F.count("*").alias("n_fixed"))
    given = F.size(F.filter("fields", lambda word: word != VARIABLE.decode()))
    return grouped.join(kept, "line").where(F.col("n_fixed") >= given * FIXED_SHARE).select("line", "template")


def recurring_lines(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``dropped``, the keys of its lines whose template an earlier document has."""
    spark = documents.sparkSession
    lines = publish_new(spark, parse_lines(documents), "document_lines")
    known = publish_new(spark, lines.groupBy("leaf", "line").agg(
        F.count("*").alias("n_docs"), F.min("doc_id").alias("doc_id")), "distinct_lines")
    shared = known.groupBy("leaf").agg(F.count("*").alias("n")).where("n > 1").select("leaf")
    wanted = publish_new(spark, known.join(shared, "leaf", "left_semi").drop("leaf"), "lines_to_compare")
    texts = parse_lines(documents, filter_of(wanted)).join(wanted.hint("shuffle_hash"), ["doc_id", "line"]) \
        .dropDuplicates(["line"])
    general = generalise(publish_new(spark, texts, "shared_leaves"))
    templates = known.join(general, "line", "left") \
        .select("line", "doc_id", "n_docs", F.coalesce("template", "line").alias("template"))
    templates = publish_new(spark, templates, "templates")
    owners = templates.groupBy("template").agg(F.min("doc_id").alias("owner"), F.sum("n_docs").alias("n_docs")) \
        .where("n_docs > 1").select("template", "owner")
    recurring = templates.join(owners, "template").select("line", "owner")
    return lines.join(recurring, "line").where("doc_id <> owner") \
        .groupBy("doc_id").agg(F.collect_set("line").alias("dropped"))


def without_lines(text: Column, dropped: Column) -> Column:
    """A struct of the text without the dropped lines and the number of lines taken out."""

    @F.arrow_udf("struct<text:string, n_dropped:bigint>")
    def cut(texts: pa.Array, keys: pa.Array) -> pa.Array:
        kept, counts = [], []
        for text, key in zip(texts, keys):
            content, own, count = text.as_py(), key.as_py(), 0
            if content and own:
                own, lines = set(own), content.split("\n")
                rest = [line for line in lines
                        if not holds_letter(line.encode()) or line_key(fields_of(line.encode())) not in own]
                content, count = "\n".join(rest), len(lines) - len(rest)
            kept.append(content)
            counts.append(count)
        return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(counts, pa.int64())],
                                          ["text", "n_dropped"])

    return cut.asNondeterministic()(text, dropped)  # so that a filter on the result doesn't run it again


def drop_recurring_lines(documents: DataFrame, output: str = "n_dropped") -> DataFrame:
    """The documents without repeated lines, and in column ``output`` how many lines each has lost."""
    whole = documents.select("doc_id", "text", F.struct("*").alias("row"))
    found = recurring_lines(documents).withColumnRenamed("doc_id", "owner")
    joined = whole.join(found.hint("shuffle_hash"), F.col("doc_id") == F.col("owner"), "left")
    cut = joined.select("row", without_lines(F.col("text"), F.col("dropped")).alias("cut"))
    return cut.select(
        *(F.col("cut.text") if c == "text" else F.col("row")[c].alias(c) for c in documents.columns if c != output),
        F.col("cut.n_dropped").alias(output))

"""Group near-duplicate documents by SimHash.

A document's fingerprint has a bit set where more than half of its word
shingles' 64-bit hashes have it set. Two fingerprints link when they differ in
at most ``radius`` bits; a document's group is everything it reaches by links.

The comparison is exact. Distinct fingerprints are cut into ``radius + 1`` bit
ranges: two that link are equal in at least one range, so those that share a
range's value meet in one stream, sorted by population count. There they are
compared tile against tile with numpy's exclusive-or and bit counts. A pair of
tiles whose population counts differ by more than the radius is skipped, as no
fingerprints in them can link. Copies share one fingerprint, so a large group of
copies is one row in the comparison. Each tile pair passes on only enough links
to hold its groups together.

Where more than ``CROWD`` fingerprints share a range's value, they are dealt into
blocks of about that size, and each two blocks meet in a stream of their own. So no
task holds more than two blocks, however many varied copies a text has.

A text without words (also null or empty) has fingerprint zero and links like any
other. Rows with the same id count as one document for the group's name and all
stay in the result. A null id gets a row, but never names a group that has
another.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from civicrate.operators.components import connected_components
from civicrate.plans.workspace import publish_new

SHINGLE_WORDS = 3
RADIUS = 2
HASH_SEED = 42
BITS = 64
TILE = 1024
BLOCK = 1 << 16
CROWD = 1 << 16


def fingerprint_of(text: bytes | None, shingle_words: int) -> int:
    """The SimHash of one text as a signed 64-bit number."""
    words = text.lower().split() if text else []
    if not words:
        return 0
    length = min(shingle_words, len(words))
    total = len(words) - length + 1
    shingles = map(b" ".join, zip(*(words[i:] for i in range(length))))
    votes = np.zeros(BITS, np.int64)
    for start in range(0, total, BLOCK):
        size = min(BLOCK, total - start)
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", size)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(size, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > total, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """SimHash over ``shingle_words``-word shingles, repeats included; A-Z count as a-z."""

    @F.arrow_udf("bigint")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint_of(t.as_py(), shingle_words) for t in texts], pa.int64())

    return hashed(text.cast("binary"))


def contract(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same groups as the given ones, each from a node to its group's smallest."""
    nodes, ends = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = ends[:len(left)], ends[len(left):]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new[label]]
        if (new == label).all():
            break
        label = new
    linked = label != np.arange(len(nodes))
    return nodes[linked], nodes[label[linked]]


def links_within(prints: np.ndarray, owners: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links between the owners of fingerprints that are sorted by population count."""
    ones = np.bitwise_count(prints)
    starts = range(0, len(prints), TILE)
    for i in starts:
        tile = prints[i:i + TILE]
        most = int(ones[min(i + TILE, len(prints)) - 1]) + radius
        for j in starts[i // TILE:]:
            if ones[j] > most:
                break
            near = np.bitwise_count(tile[:, None] ^ prints[None, j:j + TILE]) <= radius
            a, b = np.nonzero(np.triu(near, 1) if i == j else near)
            if len(a):
                yield contract(owners[i + a], owners[j + b])


def in_streams(sharing: DataFrame, crowd: int) -> DataFrame:
    """``stream``, print and owner: one stream for each key, or for each two blocks of a crowded key."""
    crowded = sharing.groupBy("key").agg(F.ceil(F.count("*") / crowd).cast("int").alias("blocks")).where("blocks > 1")
    blocks = F.coalesce("blocks", F.lit(1))
    placed = sharing.join(crowded, "key", "left").select(
        "key", "print", "owner", F.pmod(F.xxhash64("print"), blocks).cast("int").alias("block"),
        F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
    pair = F.least("block", "other"), F.greatest("block", "other")
    return placed.select(F.xxhash64("key", *pair).alias("stream"), "print", "owner")


def linked_fingerprints(prints: DataFrame, radius: int = RADIUS, crowd: int = CROWD) -> DataFrame:
    """Links (a, b) between the ``owner`` values of distinct fingerprints (``print``) within the radius."""
    edges = [BITS * i // (radius + 1) for i in range(radius + 2)]
    ranges = F.array(*(
        F.struct(F.lit(i).alias("part"), F.shiftrightunsigned(F.shiftleft("print", BITS - after), BITS - after + first)
                 .alias("value"))
        for i, (first, after) in enumerate(zip(edges, edges[1:]))
    ))
    sharing = prints.select("print", "owner", F.explode(ranges).alias("range"))
    sharing = sharing.select(F.xxhash64("range.part", "range.value").alias("key"), "print", "owner")
    streams = in_streams(sharing, crowd).repartition("stream").sortWithinPartitions("stream", F.bit_count("print"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            rows = np.stack([batch.column(i).to_numpy() for i in range(3)])
            if held and held[0][0, 0] == rows[0, -1]:
                held.append(rows)
                continue
            rows = np.concatenate([*held, rows], axis=1)
            last = np.searchsorted(rows[0], rows[0, -1])
            held = [rows[:, last:]]
            yield from groups(rows[:, :last])
        if held:
            yield from groups(np.concatenate(held, axis=1))

    def groups(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        keys, starts, sizes = np.unique(rows[0], return_index=True, return_counts=True)
        found = [
            link for at, size in zip(starts[sizes > 1].tolist(), sizes[sizes > 1].tolist())
            for link in links_within(rows[1, at:at + size].view(np.uint64), rows[2, at:at + size], radius)
        ]
        if found:
            a, b = (np.concatenate(side) for side in zip(*found))
            yield pa.record_batch([pa.array(a), pa.array(b)], ["a", "b"])

    return streams.mapInArrow(compare, "a bigint, b bigint")


def group_near_duplicates(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """``doc_id``, ``print`` (the fingerprint) and ``component_id`` (the group's smallest id) for each row."""
    spark = documents.sparkSession
    prints = publish_new(
        spark, documents.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("print")), "fingerprints")
    distinct = prints.groupBy("print").agg(F.min("doc_id").alias("owner"))
    groups = connected_components(linked_fingerprints(distinct.where("owner is not null"), radius))
    named = distinct.join(groups, F.col("owner") == F.col("node"), "left") \
        .select("print", F.coalesce("component", "owner").alias("component_id"))
    return prints.join(named, "print").select("doc_id", "print", "component_id")


def as_hex(print_column: Column) -> Column:
    """A fingerprint as 16 lowercase hexadecimal digits."""
    return F.lower(F.lpad(F.hex(print_column), 16, "0"))

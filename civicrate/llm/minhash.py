"""Group near-duplicate documents by the word shingles they share.

A document is its set of distinct word shingles. Two link when their intersection
holds at least ``least_percent`` of their union; a document's group is everything it
reaches by links.

Candidates come from circulant MinHash. One permutation places a document's shingles on
a circle, and a second one numbers the circle's places. The document's k-th coordinate is
its smallest number after the circle has been turned by k places. As the numbers
for all turns of a shingle lie side by side in one table, hundreds of coordinates cost little more
than one. Documents whose coordinates agree in a whole band of ``ROWS`` are
candidates. With ``BANDS`` bands, a pair at 85 percent is missed with a probability of
2 in 10 million, and one that shares a third of its shingles is hardly ever a candidate.

Candidates form families. Within these, intersections are counted on full sets.
Documents with equal sets are compared as one. A family is cut into blocks of about
``BLOCK`` shingles, and each pair of blocks is compared by itself, so no task holds more
than two, and all pairs of a family are covered. Only enough links to hold the groups together
leave a task.

Texts with fewer words than a shingle have one shingle, the whole text. Null, empty and blank texts have none and
link with nothing. Rows with the same id count as one document for the links, and all
stay in the result. A row with a null id gets a group but never names one that has an id.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest, xxh64_intdigest

from civicrate.operators.components import connected_components
from civicrate.llm.simhash import contract
from civicrate.plans.workspace import publish_new

SHINGLE_WORDS = 5
LEAST_PERCENT = 85
BANDS = 48
ROWS = 8
PLACES = 1 << 22
BLOCK = 1 << 20
COMMON = 64


def shingles_of(text: bytes | None, length: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted hashes of the distinct shingles; A-Z count as a-z."""
    words = text.lower().split() if text else []
    if not words:
        return np.zeros(0, np.uint64)
    length = min(length, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(length))))
    return np.unique(np.fromiter(map(xxh64_intdigest, shingles), np.uint64, len(words) - length + 1))


@cache
def numbered_circle() -> np.ndarray:
    """For each place, the numbers that follow it on the circle, one for each turn."""
    numbers = np.random.default_rng(0).permutation(PLACES).astype(np.uint32)
    return np.lib.stride_tricks.sliding_window_view(np.concatenate([numbers, numbers[:BANDS * ROWS]]), BANDS * ROWS)


def coordinates(shingles: np.ndarray) -> np.ndarray:
    """All MinHash coordinates of a set of shingles."""
    places = (shingles * np.uint64(0x9E3779B1) + np.uint64(0x7F4A7C15)) % np.uint64(PLACES)
    lowest = np.full(BANDS * ROWS, PLACES, np.uint32)
    for start in range(0, len(places), 1024):
        np.minimum(lowest, numbered_circle()[places[start:start + 1024]].min(axis=0), out=lowest)
    return lowest


def band_keys(shingles: np.ndarray) -> list[int]:
    """A key for each band, equal where all of the band's coordinates are."""
    bands = coordinates(shingles).reshape(BANDS, ROWS)
    return [xxh64_intdigest(band.tobytes(), i) - (1 << 63) for i, band in enumerate(bands)]


def sketch(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """A struct of ``n_shingles``, ``content`` (equal for equal sets, null for empty ones) and ``bands``."""

    @F.arrow_udf("struct<n_shingles:bigint,content:binary,bands:array<bigint>>")
    def sketched(texts: pa.Array) -> pa.Array:
        sizes, contents, bands = [], [], []
        for content in texts:
            shingles = shingles_of(content.as_py(), shingle_words)
            sizes.append(len(shingles))
            contents.append(xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
            bands.append(band_keys(shingles) if len(shingles) else None)
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(contents, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
            ["n_shingles", "content", "bands"])

    return sketched(text.cast("binary"))


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """For each two sets, the size of their intersection (above the diagonal).

    Shingles that few sets have are counted pair by pair, common ones by a matrix product.
    """
    n = len(sets)
    owners = np.repeat(np.arange(n), [len(s) for s in sets])
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    _, number, times = np.unique(shingles[order], return_inverse=True, return_counts=True)
    owners, times = owners[order], times[number]
    counts = np.zeros((n, n), np.int64)
    rare = (times > 1) & (times <= COMMON)
    own, of = owners[rare], number[rare]
    for ahead in range(1, min(n, COMMON)):
        same = of[ahead:] == of[:-ahead]
        if not same.any():
            break
        np.add.at(counts, (own[:-ahead][same], own[ahead:][same]), 1)
    own, of = owners[times > COMMON], number[times > COMMON]
    columns = np.unique(of, return_inverse=True)[1]
    for start in range(0, int(columns.max(initial=-1)) + 1, 4096):
        part = (columns >= start) & (columns < start + 4096)
        present = np.zeros((n, 4096), np.float32)
        present[own[part], columns[part] - start] = 1
        counts += np.triu(present @ present.T, 1).astype(np.int64)
    return counts


def links_among(ids: np.ndarray, sets: list[np.ndarray], least_percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between the ids of similar sets, just enough to hold their groups together."""
    shared = shared_counts(sets)
    sizes = np.array([len(s) for s in sets])
    union = sizes[:, None] + sizes[None, :] - shared
    a, b = np.nonzero(np.triu(100 * shared >= least_percent * union, 1))
    return contract(ids[a], ids[b]) if len(a) else (ids[a], ids[b])


def confirmed_links(members: DataFrame, shingle_words: int, least_percent: int) -> DataFrame:
    """Links (a, b) between ``owner`` values of texts that share a ``cell``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, ids, sets = None, [], []
        for batch in batches:
            for key, owner, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                if key != cell:
                    yield from linked(ids, sets)
                    cell, ids, sets = key, [], []
                ids.append(owner)
                sets.append(shingles_of(text.as_py(), shingle_words))
        yield from linked(ids, sets)

    def linked(ids: list[int], sets: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        if len(ids) > 1:
            a, b = links_among(np.array(ids), sets, least_percent)
            yield pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    cells = members.select("cell", "owner", F.col("text").cast("binary"))
    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(compare, "a bigint, b bigint")


def in_cells(families: DataFrame) -> DataFrame:
    """``owner`` and ``cell`` for members (owner, family, n_shingles): one cell for each two blocks of a family."""
    sizes = families.groupBy("family").agg(F.ceil(F.sum("n_shingles") / BLOCK).cast("int").alias("blocks"))
    placed = families.join(sizes, "family").withColumn("block", F.pmod(F.xxhash64("owner"), "blocks").cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    return placed.select("owner", "family", "block", other).select(
        "owner", F.xxhash64("family", F.least("block", "other"), F.greatest("block", "other")).alias("cell"))


def group_near_duplicates(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, least_percent: int = LEAST_PERCENT
) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` (the group's smallest id) for each row."""
    spark = documents.sparkSession
    sketches = documents.select("doc_id", sketch(F.col("text"), shingle_words).alias("s")).select("doc_id", "s.*")
    sketches = publish_new(spark, sketches, "sketches")
    distinct = sketches.where("content is not null").groupBy("content").agg(
        F.min("doc_id").alias("owner"), F.any_value("n_shingles").alias("n_shingles"),
        F.any_value("bands").alias("bands"))
    distinct = publish_new(spark, distinct, "distinct_documents")
    bands = distinct.where("owner is not null").select("owner", F.explode("bands").alias("band"))
    lowest = bands.groupBy("band").agg(F.min("owner").alias("first"), F.count("*").alias("n")).where("n > 1")
    families = connected_components(bands.join(lowest, "band").select(F.col("owner").alias("a"), F.col("first").alias("b")))
    members = families.select(F.col("node").alias("owner"), F.col("component").alias("family")) \
        .join(distinct.select("owner", "n_shingles"), "owner")
    texts = documents.select(F.col("doc_id").alias("owner"), "text")
    links = confirmed_links(texts.join(in_cells(members).hint("shuffle_hash"), "owner"), shingle_words, least_percent)
    groups = connected_components(links)
    named = distinct.join(groups, F.col("owner") == F.col("node"), "left") \
        .select("content", F.coalesce("component", "owner").alias("component_id"))
    return sketches.join(named, "content", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))

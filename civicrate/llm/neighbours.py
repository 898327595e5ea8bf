"""Approximate nearest neighbours by inner product, over learned partitions.

The index is fitted on a sample of at most about ``SAMPLE`` vectors: their
neighbour graph is split into parts of near-equal size that cut few links, and
a linear classifier learns in which parts a vector and its neighbours lie. Every vector is then filed
under its most probable part, and a query is compared with all vectors of its
``probes`` most probable parts.

A part of any size is searched in blocks of at most about ``BLOCK`` vectors
against at most about ``BLOCK`` queries, so no task holds more, however the
vectors are spread. Each block passes on its best ``k`` for each query.

Vectors that are null, zero, hold null or non-finite components or have another
length than most take no part. Equal scores go to the smaller id. Scores are
double-precision inner products of the original vectors. Repeated ids are
separate vectors; a query is not compared with rows of its own id. Equal queries
of one id are asked once, different ones each have ranks of their own.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicrate.plans.workspace import publish_new

PARTS = 16
PROBES = 12
NEIGHBOURS = 20
SAMPLE = 12_000
GRAPH_LINKS = 20
BALANCE = 1.05
LEAST_IN_PART = 200
BLOCK = 8_192
SLACK = 1e-12


def neighbour_graph(vectors: np.ndarray, links: int) -> np.ndarray:
    """For each vector, the row numbers of the others with the largest inner products."""
    links = min(links, len(vectors) - 1)
    found = np.empty((len(vectors), links), np.int64)
    for start in range(0, len(vectors), 1024):
        scores = vectors[start:start + 1024] @ vectors.T
        rows = np.arange(len(scores))
        scores[rows, start + rows] = -np.inf
        found[start:start + 1024] = np.argpartition(-scores, links - 1, axis=1)[:, :links] if links else 0
    return found


def fill_parts(preference: np.ndarray, capacity: int) -> np.ndarray:
    """Give each row the part it prefers among those with room left, clearest preferences first."""
    part = np.full(len(preference), -1)
    room = np.full(preference.shape[1], capacity)
    wishes = preference.astype(float)
    while (left := np.flatnonzero(part < 0)).size:
        wishes[:, room <= 0] = -np.inf
        wish, strength = wishes[left].argmax(axis=1), wishes[left].max(axis=1)
        for p in np.unique(wish):
            own = left[wish == p]
            chosen = own[np.argsort(-strength[wish == p], kind="stable")[:room[p]]]
            part[chosen] = p
            room[p] -= len(chosen)
    return part


def split_graph(vectors: np.ndarray, graph: np.ndarray, parts: int, rounds: int = 20) -> np.ndarray:
    """Parts of near-equal size with few links between them: start around seeds, then follow the neighbours."""
    capacity = math.ceil(BALANCE * len(vectors) / parts)
    centres = vectors[np.random.default_rng(0).choice(len(vectors), parts, replace=False)]
    for _ in range(rounds):
        part = fill_parts(vectors @ centres.T, capacity)
        sums = np.stack([vectors[part == p].sum(axis=0) for p in range(parts)])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    rows = np.repeat(np.arange(len(vectors)), graph.shape[1])
    for _ in range(rounds):
        votes = np.zeros((len(vectors), parts))
        np.add.at(votes, (rows, part[graph.ravel()]), 1.0)
        np.add.at(votes, (graph.ravel(), part[rows]), 1.0)
        votes[np.arange(len(vectors)), part] += 0.5
        part = fill_parts(votes, capacity)
    return part


def neighbours_parts(graph: np.ndarray, part: np.ndarray, parts: int) -> np.ndarray:
    """For each vector, the shares of the parts among itself and its neighbours."""
    shares = np.eye(parts)[part]
    np.add.at(shares, (np.repeat(np.arange(len(graph)), graph.shape[1]), part[graph.ravel()]), 1.0)
    return shares / shares.sum(axis=1, keepdims=True)


def fit_classifier(vectors: np.ndarray, target: np.ndarray, rounds: int = 300) -> np.ndarray:
    """Weights (with a last row of offsets) of a softmax classifier from a vector to shares of parts."""
    inputs = np.hstack([vectors, np.ones((len(vectors), 1))])
    parts = target.shape[1]
    weights, speed = np.zeros((inputs.shape[1], parts)), 0.0
    scale = np.square(inputs).sum(axis=1).mean()
    for _ in range(rounds):
        logits = inputs @ weights
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        slope = inputs.T @ (odds / odds.sum(axis=1, keepdims=True) - target) / len(vectors)
        speed = 0.9 * speed - 4.0 / scale * slope
        weights = weights + speed
    return weights


def fit_partitions(vectors: DataFrame, parts: int = PARTS, sample: int = SAMPLE) -> np.ndarray:
    """Classifier weights learned on a sample of (id, vector), drawn by a hash of the id."""
    share = min(1.0, sample / max(1, vectors.count()))
    draw = F.pmod(F.xxhash64(F.lit("sample"), "id"), F.lit(1 << 30)) / (1 << 30)
    rows = vectors.where(draw < share).select("vector").limit(2 * sample).toArrow().column(0).to_pylist()
    points = np.array(rows, np.float64)
    parts = min(parts, len(points) // LEAST_IN_PART)
    if parts < 2:
        return np.zeros((points.shape[1] + 1 if len(points) else 1, 1))
    graph = neighbour_graph(points, GRAPH_LINKS)
    return fit_classifier(points, neighbours_parts(graph, split_graph(points, graph, parts), parts))


def likely_parts(vector: Column, weights: np.ndarray, count: int) -> Column:
    """The numbers of a vector's ``count`` most probable parts."""

    @F.arrow_udf("array<int>")
    def route(rows: pa.Array) -> pa.Array:
        points = rows.flatten().to_numpy().reshape(len(rows), -1)
        logits = points @ weights[:-1] + weights[-1]
        likely = np.argsort(-logits, axis=1, kind="stable")[:, :count]
        return pa.array(likely.tolist(), pa.list_(pa.int32()))

    return route(vector)


def usable(vectors: DataFrame) -> DataFrame:
    """(id, vector as doubles) without vectors that can't be compared."""
    held = vectors.where(F.col("vector").isNotNull()).select("id", F.col("vector").cast("array<double>"))
    sizes = held.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usual = F.size("vector") == (sizes["size"] if sizes else 0)
    return held.where(usual & finite & F.exists("vector", lambda x: x != 0))


def best_in_block(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """Each query's best ``k`` rows of the block."""
    names = ["query_id", "query", "id", "score"]
    kinds = pa.schema([*((name, pa.int64()) for name in names[:3]), ("score", pa.float64())])
    if not len(queries) or not len(rows):
        return kinds.empty_table()
    rows = rows.sort_by("id")
    ids = rows["id"].to_numpy()
    points = rows["vector"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
    asked = queries["vector"].combine_chunks().flatten().to_numpy().reshape(len(queries), -1)
    found: list[list[np.ndarray]] = [[], [], [], []]
    for start in range(0, len(asked), 256):
        near = asked[start:start + 256] @ points.T
        # A matrix product can differ from a row's own sum in its last bits, so near ties are summed again.
        slack = SLACK * np.abs(near).max(axis=1)
        own_ids, keys = (queries[name].to_numpy()[start:] for name in names[:2])
        for own, key, vector, scores, spare in zip(own_ids, keys, asked[start:], near, slack):
            scores[ids == own] = -np.inf
            least = np.partition(scores, -k)[-k] - spare if len(scores) > k else -np.inf
            at = np.flatnonzero((scores >= least) & (scores > -np.inf))
            exact = (points[at] * vector).sum(axis=1)
            best = np.argsort(-exact, kind="stable")[:k]
            at, exact = at[best], exact[best]
            for column, values in zip(found, (np.full(len(at), own), np.full(len(at), key), ids[at], exact)):
                column.append(values)
    return pa.table([np.concatenate(column) for column in found], names).cast(kinds)


def nearest(
    vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS, parts: int = PARTS, probes: int = PROBES
) -> DataFrame:
    """``query_id``, ``rank``, ``id`` and ``score`` of the ``k`` nearest found for each query.

    ``vectors`` has id and vector; ``is_query`` says, from the id, which of them are queries too.
    """
    spark = vectors.sparkSession
    held = usable(vectors)
    weights = fit_partitions(held, parts)
    parts_of = likely_parts(F.col("vector"), weights, probes).alias("parts")
    filed = publish_new(spark, held.select("id", "vector", parts_of), "filed_vectors")
    sizes = filed.groupBy(F.col("parts")[0].alias("part")).agg(
        F.ceil(F.count("*") / BLOCK).cast("int").alias("row_blocks"))
    query_blocks = max(1, math.ceil(filed.where(is_query).count() / BLOCK))
    sizes = {r.part: r.row_blocks for r in sizes.collect()}
    blocks = F.create_map(*(F.lit(x) for pair in (sizes or {0: 1}).items() for x in pair))

    def spread(n: Column, salt: str) -> Column:
        return F.pmod(F.xxhash64(F.lit(salt), "id"), n).cast("int")

    rows = filed.withColumn("part", F.col("parts")[0]).select(
        "part", spread(blocks[F.col("part")], "row").alias("row_block"),
        F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("query_block"), "id", "vector")
    different = filed.where(is_query).dropDuplicates(["id", "vector"]).withColumn("query", F.xxhash64("vector"))
    asked = different.withColumn("part", F.explode("parts")).where(blocks[F.col("part")].isNotNull())
    queries = asked.select(
        "part", F.explode(F.sequence(F.lit(0), blocks[F.col("part")] - 1)).alias("row_block"),
        spread(F.lit(query_blocks), "query").alias("query_block"), F.col("id").alias("query_id"), "query", "vector")
    cell = ["part", "row_block", "query_block"]
    found = queries.groupBy(*cell).cogroup(rows.groupBy(*cell)).applyInArrow(
        lambda asked, held: best_in_block(asked, held, k), "query_id bigint, query bigint, id bigint, score double")
    place = F.row_number().over(Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")

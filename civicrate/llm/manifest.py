"""A manifest that proves which rows a dataset holds, as a forest of hash trees.

Every row is a leaf, the hash of its fields. The leaves of a partition, such as a
language, are ordered by key and hashed in pairs, level by level, into one subroot.
The subroots are hashed into the root in the same way. A node without a partner is
hashed alone. The root changes with any field of any row.

Trees are persistent. A row that has changed since gives a version of its own: it
shares every node but its leaf's ancestors, and only these are copied. So each row
can be checked against the root by itself, however many others have changed.

Trees are cut into aligned blocks of ``BLOCK`` leaves, each hashed by one task.
The blocks' tops are the leaves of the next tier, which is ``BLOCK`` times smaller and
is cut into blocks in turn. A block is then visited once more, with the way from
its top to the root, to give its rows their proofs and to finish their versions. No task
holds more than a block, even if one partition has most rows.

A null field differs from an empty one, and a null partition comes first. Rows with
equal keys are ordered by their leaves, so equal rows are leaves of their own. An
empty table has no rows in its manifest.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from hashlib import sha256
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicrate.plans.workspace import publish_new

LEVELS = 12
BLOCK = 1 << LEVELS

Step = tuple[bool, str | None]

STEPS = "array<struct<is_left:boolean,digest:string>>"
STEP = pa.struct([("is_left", pa.bool_()), ("digest", pa.string())])


def leaf_digest(fields: Sequence[Column | str]) -> Column:
    """Hash of a row's fields: '-' for a null, otherwise the number of bytes, a colon and the value."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*(
        F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts)), 256)


def combine(*nodes: str) -> str:
    return sha256("".join(nodes).encode()).hexdigest()


def grow(nodes: list[str], is_whole: bool) -> list[list[str]]:
    """The levels of a block, from its nodes up to its top; a part of a larger tree always has ``LEVELS`` above them."""
    levels = [nodes]
    while len(levels[-1]) > 1 or not is_whole and len(levels) <= LEVELS:
        below = levels[-1]
        levels.append([combine(*below[i:i + 2]) for i in range(0, len(below), 2)])
    return levels


def steps_up(levels: list[list[str]], place: int) -> Iterator[Step]:
    """The sibling at each level on the way to the top, and whether it stands on the left; none for a node alone."""
    for level in levels[:-1]:
        beside = place ^ 1
        yield beside < place, level[beside] if beside < len(level) else None
        place >>= 1


def copy_ancestors(node: str, steps: Iterable[Step]) -> str:
    """The top of the version in which ``node`` is new: only its ancestors are made anew."""
    for is_left, beside in steps:
        node = combine(node) if beside is None else combine(beside, node) if is_left else combine(node, beside)
    return node


def in_order(rows: DataFrame, tree: str, order: Sequence[str]) -> DataFrame:
    """The rows, written, with their ``position`` in their tree and the tree's ``size``.

    Rows are sorted across all tasks, so one tree may hold most of them. Only the number of
    rows that each task has of each tree is added up in one place.
    """
    at = F.monotonically_increasing_id()
    placed = rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order).withColumn("at", at)
    placed = publish_new(rows.sparkSession, placed, "ordered_leaves").withColumn("task", F.shiftright("at", 33))
    own = Window.partitionBy(tree)
    before = own.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy(tree, "task").agg(F.min("at").alias("first"), F.count("*").alias("n")).select(
        tree, "task", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("n").over(own).alias("size"))
    return placed.join(starts, [tree, "task"]).withColumn("position", F.col("at") + F.col("shift")) \
        .drop("at", "task", "shift")


def sorted_block(rows: pa.Table) -> tuple[pa.Table, list[list[str]]]:
    rows = rows.sort_by("position")
    return rows, grow(rows["digest"].to_pylist(), rows["size"][0].as_py() <= BLOCK)


def block_tops(nodes: DataFrame) -> DataFrame:
    """The next tier of (tree, position, size, digest): one node for each block."""

    def top(key: tuple, rows: pa.Table) -> pa.Table:
        _, levels = sorted_block(rows)
        tree, block = key
        size = ceil(rows["size"][0].as_py() / BLOCK)
        return pa.table({"tree": [tree.as_py()], "position": [block.as_py()], "size": [size], "digest": levels[-1]})

    in_blocks = nodes.select("tree", "position", "size", "digest", F.shiftright("position", LEVELS).alias("block"))
    tops = in_blocks.groupBy("tree", "block").applyInArrow(
        top, "tree string, position bigint, size bigint, digest string")
    return publish_new(nodes.sparkSession, tops, "block_tops")


def prove(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """``nodes`` (with ``claimed`` digests) with their steps to the root, and the roots of their versions."""

    def climb(rows: pa.Table, top: pa.Table) -> pa.Table:
        rows, levels = sorted_block(rows)
        way = [(step["is_left"], step["digest"]) for step in top["steps"][0].as_py()]
        steps = [[*steps_up(levels, place), *way] for place in range(len(rows))]
        versions = list(map(copy_ancestors, rows["claimed"].to_pylist(), steps))
        steps = [[{"is_left": is_left, "digest": beside} for is_left, beside in own] for own in steps]
        return rows.select(["tree", "position", "key", "digest"]).append_column("steps", pa.array(steps, pa.list_(STEP))) \
            .append_column("subroot", pa.array(top["subroot"].to_pylist() * len(rows), pa.string())) \
            .append_column("root", pa.array(top["root"].to_pylist() * len(rows), pa.string())) \
            .append_column("version_root", pa.array(versions, pa.string()))

    block = F.shiftright("position", LEVELS).alias("block")
    below = nodes.select("tree", "position", "size", "key", "digest", "claimed", block).groupBy("tree", "block")
    tops = above.select("tree", F.col("position").alias("block"), "steps", "subroot", "root").groupBy("tree", "block")
    kind = dict(nodes.dtypes)["key"]
    return below.cogroup(tops).applyInArrow(climb, f"tree string, position bigint, key {kind}, digest string, "
                                                   f"steps {STEPS}, subroot string, root string, version_root string")


def to_the_top(nodes: DataFrame, tops_to_root) -> DataFrame:
    """Proofs for all nodes; ``tops_to_root`` gives those of the trees' tops."""
    tallest = nodes.agg(F.max("size")).first()[0] or 0
    tiers = [nodes]
    while tallest > 1 or len(tiers) == 1:
        tiers.append(block_tops(tiers[-1]).withColumns({"key": F.lit(0), "claimed": F.col("digest")}))
        tallest = ceil(tallest / BLOCK)
    proofs = tops_to_root(tiers.pop())
    for tier in reversed(tiers):
        proofs = prove(tier, proofs)
    return proofs


def forest_to_root(tops: DataFrame) -> DataFrame:
    """Proofs for the trees' tops, which form one more tree in the order of the trees' names."""
    names = in_order(tops.select(F.lit("").alias("forest"), F.col("tree").alias("key"), "digest", "claimed"),
                     "forest", ["key"]).withColumnRenamed("forest", "tree")
    alone = F.array().cast(STEPS).alias("steps")
    proofs = to_the_top(names, lambda root: root.select(
        "tree", "position", "key", "digest", alone, F.col("digest").alias("subroot"), F.col("digest").alias("root"),
        F.col("claimed").alias("version_root")))
    return proofs.select(F.col("key").alias("tree"), F.lit(0).cast("bigint").alias("position"), "steps",
                         F.col("digest").alias("subroot"), "root", "digest", "version_root")


def build_manifest(
    documents: DataFrame, key: str, partition: str, fields: Sequence[str], claimed: Column | None = None
) -> DataFrame:
    """For each row: ``key``, its ``leaf``, the ``steps`` that prove it, ``subroot``, ``root`` and ``version_root``.

    ``claimed`` is the leaf of what a row holds now, by default its leaf in the manifest.
    The version with this leaf has the root ``version_root``, so a row is unchanged if that equals ``root``.
    """
    leaf = leaf_digest(fields)
    name = F.coalesce(F.concat(F.lit("+"), F.col(partition).cast("string")), F.lit(""))
    leaves = documents.select(name.alias("tree"), F.col(key).alias("key"), leaf.alias("digest"),
                              F.coalesce(claimed, leaf).alias("claimed") if claimed is not None else leaf.alias("claimed"))
    leaves = in_order(publish_new(documents.sparkSession, leaves, "leaves"), "tree", ["key", "digest"])
    return to_the_top(leaves, forest_to_root).select(
        F.col("key").alias(key), F.col("digest").alias("leaf"), "steps", "subroot", "root", "version_root")

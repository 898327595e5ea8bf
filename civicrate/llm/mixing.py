"""Order documents so that every stretch holds the sources at their target weights.

The documents of a source are dealt in random order into blocks of equal size,
and the order has one slot for each block. As in proportionate-fair scheduling,
block j of a source with w of every ``period`` slots is released at slot
floor(j * period / w) and due by slot ceil((j + 1) * period / w); each slot
goes to the released block that is due first. At every point, each source is then
less than one block away from its weight. The schedule repeats after one
period, so a table with one period's slots gives every block its slot, whatever the
number of documents.

Weights are whole numbers or fractions, and their period is as long as they need: 3, 2, 1
and 1 repeat after 7 slots. Only where more than ``MOST_SLOTS`` were needed, they are
rounded, to about a millionth of the whole. Without given weights, a source weighs the
whole square root of its number of documents, which favours small sources. A source that
the given weights leave out has the smallest of them.

Each document is used once and none is left out. When a source runs out, its
slots stay empty and the others go on in proportion. A null source counts as an empty name.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from fractions import Fraction
from heapq import heappop, heappush

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MOST_SLOTS = 1 << 20
BLOCK_DOCUMENTS = 32
BUCKET_DOCUMENTS = 1_000
DRAWS = 1 << 32


def whole_weights(weights: Mapping[str, float]) -> dict[str, int]:
    """The weights as numbers of slots, at least one each, in the shortest period that holds them."""
    exact = {lane: Fraction(str(w)) for lane, w in weights.items()}
    if min(exact.values(), default=1) <= 0:
        raise ValueError("weights must be above zero")
    scale = math.lcm(*(w.denominator for w in exact.values()))
    slots = {lane: int(w * scale) for lane, w in exact.items()}
    shared = math.gcd(*slots.values())
    slots = {lane: n // shared for lane, n in slots.items()}
    total = sum(slots.values())
    return slots if total <= MOST_SLOTS else {
        lane: max(1, round(Fraction(n * MOST_SLOTS, total))) for lane, n in slots.items()}


def schedule(slots: Mapping[str, int]) -> dict[str, list[int]]:
    """For each lane, the slots of its blocks in one period, earliest deadline first."""
    period = sum(slots.values())
    taken: dict[str, list[int]] = {lane: [] for lane in slots}
    waiting = [(0, place, lane) for place, lane in enumerate(slots)]
    released: list[tuple[int, int, str]] = []
    for now in range(period):
        while waiting and waiting[0][0] <= now:
            _, place, lane = heappop(waiting)
            heappush(released, (-(-(len(taken[lane]) + 1) * period // slots[lane]), place, lane))
        _, place, lane = heappop(released)
        taken[lane].append(now)
        heappush(waiting, (len(taken[lane]) * period // slots[lane], place, lane))
    return taken


def mix_sources(
    documents: DataFrame, weights: Mapping[str, float] | None = None, output: str = "position"
) -> DataFrame:
    """The documents with their place in the mixed order, unique and ascending, in column ``output``.

    An existing column of that name is replaced.
    """
    spark = documents.sparkSession
    source = F.coalesce(F.col("source"), F.lit(""))
    sizes = {r.lane: r.n for r in documents.groupBy(source.alias("lane")).agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return documents.withColumn(output, F.lit(None).cast("bigint"))
    least = min(weights.values()) if weights else None
    slots = schedule(whole_weights({
        lane: weights.get(lane, least) if weights else math.isqrt(n) for lane, n in sorted(sizes.items())}))
    period = sum(map(len, slots.values()))
    lanes = spark.createDataFrame(
        [(lane, math.ceil(sizes[lane] / BUCKET_DOCUMENTS), own) for lane, own in slots.items()],
        "lane string, buckets int, slots array<int>")
    draw = F.pmod(F.xxhash64(F.lit("order"), "doc_id"), F.lit(DRAWS))
    whole = documents.select(F.struct("*").alias("row"), draw.alias("draw"), source.alias("lane"))
    # At most about MOST_SLOTS numbers and the sources' names, so that no source's documents meet in one task.
    dealt = whole.join(F.broadcast(lanes), "lane").withColumn("bucket", F.floor(F.col("draw") * F.col("buckets") / DRAWS))
    bucket = ["lane", "bucket"]
    before = Window.partitionBy("lane").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy(*bucket).agg(F.count("*").alias("n")) \
        .select(*bucket, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy(*bucket).orderBy("draw", "row.doc_id")) - 1
    ranked = dealt.withColumn("place", place).join(starts, bucket).withColumn("rank", F.col("start") + F.col("place"))
    block = F.floor(F.col("rank") / BLOCK_DOCUMENTS)
    turns = F.size("slots")
    slot = F.floor(block / turns) * period + F.get("slots", (block % turns).cast("int"))
    position = (slot * BLOCK_DOCUMENTS + F.col("rank") % BLOCK_DOCUMENTS).cast("bigint")
    return ranked.select(*(F.col("row")[c].alias(c) for c in documents.columns if c != output), position.alias(output))

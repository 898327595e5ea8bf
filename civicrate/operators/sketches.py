"""Bounded-error summaries computed in one pass over the data.

* Distinct complaint numbers per area: HyperLogLog++
  (``approx_count_distinct``), merged map-side like any aggregate.
* Heavy areas: Spark's frequent-items sketch (``approx_top_k``). With m items
  tracked, a count is off by at most 3.5 / m of all rows.
* Quantiles of area rates: Greenwald–Khanna style ``percentile_approx`` per
  group, with a grand total from ``rollup``.
* Sampling: an independent draw per row from a seeded hash of the line it came from.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct_by_key(df: DataFrame, key: str, col: str, rsd: float = 0.02) -> DataFrame:
    """Per key: HyperLogLog++ estimate of distinct ``col`` values and the exact row count."""
    return df.groupBy(key).agg(
        F.approx_count_distinct(col, rsd).alias(f"approx_distinct_{col}s"),
        F.count(F.lit(1)).alias("exact_rows"),
    )


def heavy_hitters(df: DataFrame, key: str, phi: float = 0.01, eps: float = 0.001) -> DataFrame:
    """Keys holding at least ``phi`` of all rows, with counts that are off by less than ``eps`` of them.

    Every key with at least phi * N rows is returned and none with fewer
    than (phi - eps) * N. NULL is a key like any other.
    """
    tracked = 1 << math.ceil(math.log2(2 * 3.5 / eps))
    k = math.ceil(1 / (phi - eps)) + 1
    found = df.agg(F.expr(f"approx_top_k({key}, {k}, {tracked})").alias("top"), F.count("*").alias("n"))
    return found.select("n", F.explode("top").alias("t")) \
        .where(F.col("t.count") >= (phi - eps / 2) * F.col("n")) \
        .select(F.col("t.item").alias(key), F.col("t.count").alias("approx_rows"),
                (F.col("t.count") / F.col("n")).alias("share"))


def grouped_quantiles(df: DataFrame, key: str, col: str, qs: Sequence[float] = (0.1, 0.25, 0.5, 0.75, 0.9),
                      accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of ``col`` per key and over all rows (key NULL), with exact row counts.

    The rank error is at most n / ``accuracy`` per group.
    """
    data = df.filter(F.col(col).isNotNull())
    agg = data.rollup(key).agg(
        F.percentile_approx(col, list(qs), accuracy).alias("_values"),
        F.count(F.lit(1)).alias("rows"),
    )
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_values").alias("value"))
    return agg.select(key, F.explode(pairs).alias("p"), "rows").select(key, "p.q", "p.value", "rows")


def bernoulli_sample(df: DataFrame, fraction: float | Column, seed: int, line: Sequence[str]) -> DataFrame:
    """Keep each row independently with probability ``fraction`` (a number or a per-row column).

    The draw is a hash of the seed and the ``line`` columns, which tell rows
    apart, so the same rows are kept however they are split over tasks.
    """
    steps = 1 << 53
    draw = F.pmod(F.xxhash64(F.lit(seed), *line), F.lit(steps)) / steps
    return df.filter(draw < (fraction if isinstance(fraction, Column) else F.lit(float(fraction))))


def stratified_sample(df: DataFrame, key: str, fraction: float, seed: int, line: Sequence[str],
                      fractions: Mapping[str, float] | None = None) -> DataFrame:
    """Bernoulli sample within each value of ``key``, at ``fraction`` unless ``fractions`` names another rate."""
    rate: Column = F.lit(float(fraction))
    for value, f in (fractions or {}).items():
        rate = F.when(F.col(key) == F.lit(value), F.lit(float(f))).otherwise(rate)
    return bernoulli_sample(df, rate, seed, line)

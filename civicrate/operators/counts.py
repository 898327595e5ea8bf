"""Counting complaints per area and per other keys.

Every count is one ``groupBy().agg()`` with ``count`` and ``count_if``:
Spark aggregates partially before the shuffle, so a heavily skewed area
reaches its reducer as one partial row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicrate import presets

TypeCounts = Sequence[tuple[str, str]]


def count_categories(df: DataFrame, keys: Sequence[str], type_col: str = "complaint_type",
                     categories: TypeCounts = presets.COUNTED_TYPES,
                     weight: Column | None = None) -> DataFrame:
    """Rows per key plus one count per exact category value (0 when none).

    With ``weight`` each row counts ``weight`` times instead of once.
    """
    if weight is None:
        aggs = [F.count(F.lit(1)).alias("total_complaints")] + [
            F.count_if(F.col(type_col) == F.lit(v)).alias(name) for name, v in categories
        ]
    else:
        aggs = [F.sum(weight).cast("bigint").alias("total_complaints")] + [
            F.coalesce(F.sum(F.when(F.col(type_col) == F.lit(v), weight)), F.lit(0)).cast("bigint").alias(name)
            for name, v in categories
        ]
    return df.groupBy(*keys).agg(*aggs)


def complaints_by_area(normalized: DataFrame, key: str = "NTA") -> DataFrame:
    """Total and the four indoor-type counts per area; NULL area is one group."""
    return count_categories(normalized, [key])


def complaints_by_area_weighted_by_id(upper_ingested: DataFrame, key: str = "NTA") -> DataFrame:
    """Per-area counts where a row whose id is on k rows counts k times.

    This equals counting the output of the original self-join on id without
    materializing its k * k rows: rows are first collapsed to
    (id, area, type) with a multiplicity, the id's total multiplicity is
    taken over that small table, and each collapsed row then weighs
    multiplicity * id total. A hot id is collapsed before any shuffle on id.
    NULL ids count 0 times; areas left with no weight are absent.
    """
    collapsed = (
        upper_ingested.filter(F.col("id").isNotNull())
        .groupBy("id", key, "complaint_type")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    per_id = F.sum("_c").over(Window.partitionBy("id"))
    weighted = collapsed.withColumn("_w", F.col("_c") * per_id)
    return count_categories(weighted, [key], weight=F.col("_w"))


def complaint_type_counts(normalized: DataFrame,
                          categories: TypeCounts = presets.COUNTED_TYPES) -> DataFrame:
    """Each normalized complaint type with its row count and whether it is counted."""
    counted = [v for _, v in categories]
    return (
        normalized.groupBy("complaint_type")
        .agg(F.count(F.lit(1)).alias("total_complaints"))
        .withColumn("counted_as_indoor", F.coalesce(F.col("complaint_type").isin(counted), F.lit(False)))
    )


def complaints_by_weekday_hour(timed: DataFrame) -> DataFrame:
    """Counts per (ISO weekday 1=Monday..7=Sunday, hour) of the parsed receipt time."""
    iaq = presets.COUNTED_TYPES[0]
    return (
        timed.filter(F.col("received_at").isNotNull())
        .groupBy(
            ((F.dayofweek("received_at") + 5) % 7 + 1).alias("weekday"),
            F.hour("received_at").alias("hour"),
        )
        .agg(
            F.count(F.lit(1)).alias("total_complaints"),
            F.count_if(F.col("complaint_type") == F.lit(iaq[1])).alias(iaq[0]),
        )
    )


def type_shares(counts: DataFrame) -> DataFrame:
    """Share of each indoor type in each area's complaints, in percent."""
    total = F.col("total_complaints")
    names = [c for c, _ in presets.COUNTED_TYPES]
    share_names = ["indoor_air_quality_share", "asbestos_share", "mold_share", "sewage_share"]
    typed_sum = sum((F.col(c) for c in names[1:]), F.col(names[0]))
    return counts.select(
        "NTA", "total_complaints",
        *[(F.try_divide(F.col(c).cast("double"), total) * F.lit(100.0)).alias(s)
          for c, s in zip(names, share_names)],
        (F.try_divide((total - typed_sum).cast("double"), total) * F.lit(100.0)).alias("other_share"),
    )


def top_areas(counts: DataFrame, n: int = 20) -> DataFrame:
    """The n areas with most complaints (NULL area excluded), ranked 1..n.

    ``orderBy().limit()`` plans as a top-k per partition followed by one
    small merge; the rank is numbered over those n rows only.
    """
    top = (
        counts.filter(F.col("NTA").isNotNull())
        .orderBy(F.col("total_complaints").desc(), F.col("NTA").asc())
        .limit(n)
    )
    order = Window.orderBy(F.col("total_complaints").desc(), F.col("NTA").asc())
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "NTA", "total_complaints")

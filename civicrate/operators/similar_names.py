"""Names within two typing errors of each other, found without comparing all pairs.

A name cut into three parts keeps at least one of them whole through two errors,
moved by at most two places. So two names can only be that near if one's part
occurs in the other around the same place. Such candidates are then measured.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MOST_ERRORS = 2
PARTS = MOST_ERRORS + 1


def part_edge(length: Column, part: Column | int) -> Column:
    """Where a part of a name with this length begins."""
    return F.floor(length * part / PARTS).cast("int")


def nearest_names(names: DataFrame, known: DataFrame) -> DataFrame:
    """Each ``name`` with the nearest ``known_name`` at most two errors away; equally near ones give a row each.

    An error is a character to insert, delete or replace.
    """
    length = F.length("known_name")
    parts = known.select("known_name").distinct().withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)))) \
        .select("known_name", "part", length.alias("length"), part_edge(length, F.col("part")).alias("start"),
                part_edge(length, F.col("part") + 1).alias("after"))
    parts = parts.select("known_name", "part", "length", F.substring("known_name", F.col("start") + 1, F.col("after") - F.col("start"))
                         .alias("piece"))
    near = F.sequence(F.lit(-MOST_ERRORS), F.lit(MOST_ERRORS))
    tried = names.select("name").distinct().withColumn("more", F.explode(near)) \
        .select("name", (F.length("name") + F.col("more")).alias("length")).where("length >= 0") \
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)))).withColumn("shift", F.explode(near))
    start, after = part_edge(F.col("length"), F.col("part")), part_edge(F.col("length"), F.col("part") + 1)
    tried = tried.where(start + F.col("shift") >= 0).select(
        "name", "length", "part", F.substring("name", start + F.col("shift") + 1, after - start).alias("piece")).distinct()
    candidates = tried.join(parts, ["length", "part", "piece"]).select("name", "known_name").distinct()
    measured = candidates.withColumn("distance", F.levenshtein("name", "known_name", MOST_ERRORS)).where("distance >= 0")
    least = F.min("distance").over(Window.partitionBy("name"))
    return measured.withColumn("least", least).where("distance = least").select("name", "known_name", "distance")

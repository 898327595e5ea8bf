"""Complaints over time: values in force at a date, episodes, surges and versions.

All of these use windows over counts that are made first, so a busy area or
building reaches its task as one row per day or week, not per complaint.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicrate.functions.numeric import ratio
from civicrate.functions.text import census_name_key, strip_parens

TRAILING_WEEKS = 52
SURGE_DEVIATIONS = 3
LEAST_SURGE = 3
QUIET_DAYS = 30


def in_force(asked: DataFrame, dated: DataFrame, at: str, since: str, keys: Sequence[str] = ()) -> DataFrame:
    """Distinct ``keys`` and ``at`` of ``asked`` with the latest ``since`` of ``dated`` that is not after it.

    NULL where nothing is in force yet. Both sides go through one sort, so no pairs of rows are compared.
    """
    both = asked.select(*keys, at).distinct().withColumn(since, F.lit(None)).unionByName(
        dated.select(*keys, F.col(since).alias(at), since).distinct())
    before = Window.partitionBy(*keys).orderBy(at, F.col(since).isNull()).rowsBetween(Window.unboundedPreceding, 0)
    found = F.last(since, ignorenulls=True).over(before)
    return both.select(*keys, at, since, found.alias("found")).where(F.col(since).isNull()) \
        .select(*keys, at, F.col("found").alias(since))


def rates_by_release(received: DataFrame, releases: DataFrame) -> DataFrame:
    """Complaints (NTA, received_at) per year and area, over the population of the census release then in force.

    ``releases`` has release_year, GeogName and Pop_2E.
    """
    counted = received.groupBy(F.year("received_at").alias("year"), strip_parens("NTA").alias("NTA")) \
        .agg(F.count("*").alias("complaints"))
    valid = in_force(counted, releases, "year", "release_year")
    people = releases.groupBy("release_year", census_name_key("GeogName").alias("NTA")) \
        .agg(F.sum("Pop_2E").alias("population"))
    return counted.join(valid, "year").join(people, ["release_year", "NTA"], "left").select(
        "year", "NTA", "release_year", "complaints", "population",
        ratio("complaints", "population").alias("complaints_per_capita"))


def episodes(received: DataFrame, quiet_days: int = QUIET_DAYS) -> DataFrame:
    """Complaints (BIN, received date, complaint_type) of each building, cut where over ``quiet_days`` lie between two."""
    daily = received.groupBy("BIN", "received", F.upper("complaint_type").alias("complaint_type")) \
        .agg(F.count("*").alias("n"))
    by_date = Window.partitionBy("BIN").orderBy("received")
    is_new = F.datediff("received", F.lag("received").over(by_date)) > quiet_days
    cut = daily.withColumn("is_new", is_new.cast("int")).withColumn("episode", F.coalesce(F.sum("is_new").over(by_date), F.lit(0)))
    return cut.groupBy("BIN", "episode").agg(
        F.min("received").alias("first_received"), F.max("received").alias("last_received"),
        F.sum("n").alias("complaints"), F.count_distinct("complaint_type").alias("complaint_types")).drop("episode")


def surges(received: DataFrame, least: int = LEAST_SURGE, deviations: int = SURGE_DEVIATIONS) -> DataFrame:
    """Weeks in which an area's complaints (NTA, received date) exceed its trailing mean by ``deviations`` deviations.

    Weeks without complaints need no rows: they add nothing to the trailing sums, and the
    mean and deviation divide by all ``TRAILING_WEEKS``. The comparison is made on whole numbers.
    """
    monday = F.date_trunc("week", "received").cast("date")
    weekly = received.groupBy(F.upper("NTA").alias("NTA"), monday.alias("week")).agg(F.count("*").alias("complaints"))
    number = (F.unix_date("week") / 7).cast("int")
    before = Window.partitionBy("NTA").orderBy("number").rangeBetween(-TRAILING_WEEKS, -1)
    square = F.col("complaints").cast("decimal(19,0)") * F.col("complaints")
    summed = weekly.withColumn("number", number).withColumns({
        "total": F.coalesce(F.sum("complaints").over(before), F.lit(0)),
        "squares": F.coalesce(F.sum(square).over(before), F.lit(0))})
    weeks = F.lit(TRAILING_WEEKS)
    above = weeks * F.col("complaints") - F.col("total")
    spread = weeks * F.col("squares") - F.col("total").cast("decimal(19,0)") * F.col("total")
    is_surge = (above > 0) & (above.cast("decimal(19,0)") * above > deviations ** 2 * spread)
    first = weekly.agg(F.min("week").alias("first_week"))
    return summed.join(F.broadcast(first), F.date_add("first_week", 7 * TRAILING_WEEKS) <= F.col("week")) \
        .where((F.col("complaints") >= least) & is_surge).select(
            "NTA", "week", "complaints", (F.col("total") / weeks).alias("trailing_mean"),
            (F.sqrt(spread.cast("double")) / weeks).alias("trailing_deviation"))


def versions(records: DataFrame, key: str, fields: Sequence[str], seen: str) -> DataFrame:
    """``fields`` of each record with the dates from which and until which they held.

    ``records`` has one row for each key and date on which it was ``seen``. Repeats of the same values join into one version.
    """
    by_date = Window.partitionBy(key).orderBy(seen)
    values = F.struct(*fields)
    starts = records.withColumn("before", F.lag(values).over(by_date)).where(
        F.col("before").isNull() | ~F.col("before").eqNullSafe(values))
    return starts.select(*fields, F.col(seen).alias("valid_from"), F.lead(seen).over(by_date).alias("valid_to"))

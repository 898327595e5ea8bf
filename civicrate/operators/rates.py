"""Joining complaint counts to census profiles and deriving per-capita rates.

Both sides of the name join are per-area tables (one row per census area,
one per complaint area name), so their size follows the number of areas,
not the number of complaints. The join is left to adaptive execution, which
broadcasts a side only when its measured size is under the broadcast
threshold. Min-max scaling aggregates the table-wide range to a single row
and attaches it with a broadcast of that one row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicrate import presets
from civicrate.functions.numeric import ratio
from civicrate.functions.text import census_name_key, strip_parens


def normalize_names(profile: DataFrame, counts: DataFrame,
                    census_col: str = "Neighborhood", area_col: str = "NTA") -> tuple[DataFrame, DataFrame]:
    """Census names uppercased with parentheses deleted; complaint names with parentheses deleted."""
    return (profile.withColumn(census_col, census_name_key(census_col)),
            counts.withColumn(area_col, strip_parens(area_col)))


def join_on_name(profile: DataFrame, counts: DataFrame,
                 census_col: str = "Neighborhood", area_col: str = "NTA") -> DataFrame:
    """Inner equi-join on normalized area names; both keys are kept normalized.

    Borough is not part of the key, the NULL area never matches, and
    repeated names multiply rows.
    """
    left, right = normalize_names(profile, counts, census_col, area_col)
    return left.join(right, left[census_col] == right[area_col], "inner")


def per_capita(df: DataFrame, counts: Sequence[str] = presets.COUNT_COLUMNS,
               population: str = "TotalPopulation") -> DataFrame:
    """Each count divided by the population as double; NULL on a zero or NULL population."""
    return df.withColumns({
        out: ratio(c, population) for c, out in zip(counts, presets.RATE_COLUMNS)
    })


def column_range(df: DataFrame, col: str) -> DataFrame:
    """One row with the column's min and max, ignoring NULL."""
    return df.agg(F.min(col).alias("_min"), F.max(col).alias("_max"))


def min_max_scale(df: DataFrame, col: str, out: str) -> DataFrame:
    """(x - min) / (max - min) over the whole table; NULL for NULL x or a constant column."""
    bounds = F.broadcast(column_range(df, col))
    scaled = df.crossJoin(bounds).withColumn(
        out, F.try_divide(F.col(col) - F.col("_min"), F.col("_max") - F.col("_min"))
    )
    return scaled.drop("_min", "_max")


def area_rates(profile: DataFrame, counts: DataFrame,
               stage: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Race profile joined to per-area counts, with five rates and the scaled total rate.

    Scaling reads the joined table twice (for the range and for the rows).
    ``stage`` materializes the joined table in between — jobs pass a
    function that writes it to the shared folder and reads it back — so the
    complaints behind the counts are scanned and counted once. The joined
    table has one row per matched area, so that write is small.
    """
    rates = per_capita(join_on_name(profile, counts))
    if stage is not None:
        rates = stage(rates)
    return min_max_scale(rates, presets.RATE_COLUMNS[0], presets.REGRESSION_LABEL)


def borough_rates(rates: DataFrame) -> DataFrame:
    """Per census borough: areas, population, complaint sums and pooled complaints per resident."""
    return rates.groupBy("Borough").agg(
        F.count(F.lit(1)).alias("areas"),
        F.sum("TotalPopulation").alias("population"),
        F.sum("total_complaints").alias("complaints"),
        *[F.sum(c).alias(c) for c, _ in presets.COUNTED_TYPES],
    ).withColumn("complaints_per_capita", ratio("complaints", "population")).select(
        "Borough", "areas", "population", "complaints",
        *[c for c, _ in presets.COUNTED_TYPES], "complaints_per_capita",
    )


def rates_by_group(rates: DataFrame, key: str = "MajorityRace") -> DataFrame:
    """Per largest group: areas, population, complaints, pooled rate and mean area rate."""
    return rates.groupBy(key).agg(
        F.count(F.lit(1)).alias("areas"),
        F.sum("TotalPopulation").alias("population"),
        F.sum("total_complaints").alias("complaints"),
        F.avg(presets.RATE_COLUMNS[0]).alias("mean_rate"),
    ).select(key, "areas", "population", "complaints",
             ratio("complaints", "population").alias("pooled_rate"), "mean_rate")


def top_by_rates(rates: DataFrame, rate_cols: Sequence[str] = presets.RATE_COLUMNS, n: int = 10) -> DataFrame:
    """For each rate column, the n rows with the highest rate, ranked 1..n.

    Rates are unpivoted to (rate_name, rate) and ranked within each name;
    Spark inserts a partial per-partition top-n before the shuffle
    (a window group limit), so only n rows per name and task move.
    """
    long = rates.select(
        "Neighborhood", "Borough", "NTA",
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("rate_name"), F.col(c).alias("rate")) for c in rate_cols
        ])).alias("r"),
    ).select("r.rate_name", "Neighborhood", "Borough", "NTA", "r.rate").filter(F.col("rate").isNotNull())
    order = Window.partitionBy("rate_name").orderBy(
        F.col("rate").desc(), F.col("Neighborhood").asc(), F.col("Borough").asc(), F.col("NTA").asc())
    return (
        long.withColumn("rank", F.row_number().over(order).cast("int"))
        .filter(F.col("rank") <= n)
        .select("rate_name", "rank", "Neighborhood", "Borough", "NTA", "rate")
    )


def rates_with_age(rates: DataFrame, ages: DataFrame) -> DataFrame:
    """Area rates next to mean and median age, joined on normalized name and borough."""
    a = ages.select(census_name_key("Neighborhood").alias("_name"), F.col("Borough").alias("_borough"),
                    "MeanAge", "MedianAge")
    joined = rates.join(a, (rates["Neighborhood"] == a["_name"]) & (rates["Borough"] == a["_borough"]), "inner")
    return joined.select("Neighborhood", "Borough", presets.RATE_COLUMNS[0], presets.REGRESSION_LABEL,
                         "MeanAge", "MedianAge")


def unmatched_names(counts: DataFrame, profile: DataFrame) -> DataFrame:
    """Names the name join loses: complaint names with no census name, and the reverse.

    Both sides are reduced to distinct normalized names and compared in one
    full outer join, so each side is computed once; a name present on only
    one side is reported with that side.
    """
    area = (counts.filter(F.col("NTA").isNotNull())
            .groupBy(strip_parens("NTA").alias("name"))
            .agg(F.sum("total_complaints").alias("total_complaints"), F.lit(True).alias("_in_area")))
    census = (profile.filter(F.col("Neighborhood").isNotNull())
              .select(census_name_key("Neighborhood").alias("name")).distinct()
              .withColumn("_in_census", F.lit(True)))
    both = area.join(census, "name", "full_outer")
    lost = both.filter(F.col("_in_area").isNull() | F.col("_in_census").isNull())
    return lost.select(
        F.when(F.col("_in_area"), F.lit("complaints")).otherwise(F.lit("census")).alias("side"),
        "name",
        F.when(F.col("_in_area"), F.col("total_complaints")).alias("total_complaints"),
    )


def name_crosswalk(ingested: DataFrame, census: DataFrame) -> DataFrame:
    """Every trimmed complaint area spelling with the census areas it joins with.

    Spellings are counted first (one row per spelling), then left-joined to
    census names; a spelling that matches none gets a NULL GeoID.
    """
    spellings = (ingested.filter(F.col("NTA").isNotNull())
                 .groupBy(F.col("NTA").alias("raw_name"))
                 .agg(F.count(F.lit(1)).alias("rows"))
                 .withColumn("normalized_name", census_name_key("raw_name")))
    names = census.select("GeoID", census_name_key("GeogName").alias("_census_name"))
    joined = spellings.join(names, spellings["normalized_name"] == names["_census_name"], "left")
    return joined.select("raw_name", "normalized_name", "GeoID", "rows")


def borough_mismatches(normalized: DataFrame, census: DataFrame) -> DataFrame:
    """Complaints whose written borough differs from the borough of the census area their name joins.

    The name join ignores boroughs; this reports where that matters.
    Complaints are first counted per (area name, written borough), so the
    join works on a per-area table; a census name shared by areas in
    several boroughs yields one row per borough.
    """
    written = (normalized.filter(F.col("NTA").isNotNull() & F.col("borough").isNotNull())
               .groupBy(strip_parens("NTA").alias("NTA"), F.col("borough").alias("complaint_borough"))
               .agg(F.count(F.lit(1)).alias("complaints")))
    areas = census.select(census_name_key("GeogName").alias("_name"),
                          F.col("Borough").alias("census_borough")).distinct()
    joined = written.join(areas, written["NTA"] == areas["_name"], "inner")
    return joined.filter(F.upper("census_borough") != F.col("complaint_borough")).select(
        "NTA", "complaint_borough", "census_borough", "complaints")

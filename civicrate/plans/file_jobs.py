"""Jobs that write and read files: CSV parts, compaction, clustering, the legacy
feed and landed workbooks. Each takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicrate import presets
from civicrate.functions.numeric import ratio
from civicrate.operators import census, cleaning, counts, layout, rates
from civicrate.plans.complaint_jobs import current_complaints, ingested, normalized
from civicrate.plans.workspace import new_folder, publish_new
from civicrate.sources import csv, lines, workbooks
from civicrate.sources.tables import read_census, read_complaint_lines, read_workbooks

DEFAULT_CLUSTER_FILES = 8


def write_ingested_csv(spark: SparkSession, data_dir: str, path: str | None = None,
                       mode: str = "errorifexists") -> DataFrame:
    """Write ingested records as headerless CSV part files at ``path`` (a new folder by default) and read them back.

    An existing folder is refused unless ``mode`` is ``overwrite``.
    """
    path = path or new_folder(spark, "ingested_csv")
    csv.write_csv_parts(ingested(spark, data_dir), path, mode)
    return csv.read_csv(spark, path, csv.INGESTED_SCHEMA)


def compact_ingested_files(spark: SparkSession, data_dir: str, n_files: int = 1) -> DataFrame:
    """Merge the part files of an ingested-records folder into ``n_files`` files in a new folder."""
    src = new_folder(spark, "ingested_csv")
    csv.write_csv_parts(ingested(spark, data_dir), src)
    return csv.compact(spark, src, new_folder(spark, "ingested_compacted"), n_files)


def cluster_ingested_by_id(spark: SparkSession, data_dir: str, n_files: int = DEFAULT_CLUSTER_FILES) -> DataFrame:
    """Rewrite ingested records into ``n_files`` files clustered and sorted by id."""
    path = new_folder(spark, "ingested_by_id")
    layout.write_clustered(ingested(spark, data_dir), path, "id", n_files)
    return layout.read_with_positions(spark, path).select(
        "id", "NTA", "complaint_type", "date_received", "file_name", "row_in_file")


def export_area_counts_csv(spark: SparkSession, data_dir: str, path: str | None = None,
                           mode: str = "errorifexists") -> DataFrame:
    """Publish per-area counts as one CSV file with a header row at ``path``, read back.

    An existing folder is refused unless ``mode`` is ``overwrite``.
    """
    path = path or new_folder(spark, "complaints_by_area_csv")
    csv.write_single_csv(counts.complaints_by_area(normalized(spark, data_dir)), path, mode)
    return csv.read_csv(spark, path, csv.COUNTS_SCHEMA, header=True)


def tokenized_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The legacy feed's lines cut into fields, once, and written for all that reads them."""
    return publish_new(spark, lines.tokenize(read_complaint_lines(spark, data_dir)), "tokenized_complaint_lines")


def parse_complaint_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the legacy feed; good lines are published, malformed ones quarantined."""
    tokenized = tokenized_lines(spark, data_dir)
    publish_new(spark, lines.malformed(tokenized), "malformed_complaint_lines")
    return publish_new(spark, lines.parsed(tokenized), "parsed_complaint_lines")


def malformed_complaint_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy-feed lines that cannot be parsed into exactly 19 fields."""
    return lines.malformed(tokenized_lines(spark, data_dir))


def ingest_complaint_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingestion rules applied to the parsed legacy feed, published.

    The parsed records are published first and ingestion reads them back,
    which keeps their unquoting out of ingestion's filter.
    """
    parsed = publish_new(spark, lines.parsed(tokenized_lines(spark, data_dir)), "parsed_complaint_lines")
    out = cleaning.ingest_complaints(parsed, keep=cleaning.LINEAGE)
    return publish_new(spark, out.select(*cleaning.LINEAGE, *presets.INGESTED_FIELDS), "ingested_complaint_lines")


def merge_complaint_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """One history of the main export and the legacy feed, with each complaint number once.

    The export's latest version goes before the legacy feed's last line.
    """
    columns = (*presets.INGESTED_FIELDS, *cleaning.LINEAGE)
    legacy = ingest_complaint_lines(spark, data_dir).where("id is not null")
    last = F.max_by(F.struct(*columns), F.struct(*cleaning.LINEAGE))
    export = current_complaints(spark, data_dir).select("id", F.struct(*columns).alias("exported"))
    both = export.join(legacy.groupBy("id").agg(last.alias("older")), "id", "full")
    merged = both.select(
        F.coalesce("exported", "older").alias("record"), F.col("exported").isNotNull().alias("in_export"),
        F.col("older").isNotNull().alias("in_legacy")).select("record.*", "in_export", "in_legacy")
    return publish_new(spark, merged, "complaint_history")


def cluster_ingested_by_id_lookup(spark: SparkSession, data_dir: str, ids: DataFrame | None = None,
                                  n_files: int = DEFAULT_CLUSTER_FILES) -> DataFrame:
    """All export records of a set of complaint numbers (column ``id``), from the files clustered by number.

    By default the set is every number of the legacy feed, which finds the
    complaints that both feeds hold.
    """
    path = new_folder(spark, "ingested_by_id")
    layout.write_clustered(ingested(spark, data_dir), path, "id", n_files)
    wanted = ids if ids is not None else ingest_complaint_lines(spark, data_dir)
    return layout.look_up(spark, path, "id", wanted)


def read_census_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """DemData rows of every landed workbook, decoded in parallel across files."""
    return workbooks.read_sheets(read_workbooks(spark, data_dir))


def census_workbook_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation of each landed workbook, published for the reading job."""
    return publish_new(spark, workbooks.check_workbooks(read_workbooks(spark, data_dir)), "census_workbook_check")


def releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of every earlier census release in the landed workbooks, with their ``release_year``."""
    rows = workbooks.read_sheets(read_workbooks(spark, data_dir))
    return rows.withColumn("release_year", workbooks.release_year("path"))


def race_profile_by_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Race profile of every earlier release held in the landed workbooks."""
    rel = releases(spark, data_dir)
    profile = census.race_profile(
        census.keep_populated(rel).select(
            "release_year", "GeoID", F.col("GeogName").alias("Neighborhood"), "Borough",
            F.col("Pop_2E").alias("TotalPopulation"),
            *[F.col(s).alias(g) for s, g in zip(presets.RACE_SOURCE, presets.RACE_GROUPS)]))
    return profile.select("release_year", "GeoID", "Neighborhood", "Borough",
                          "GreatestValue", "MajorityRace", "IsMajorityWhite")


def age_profile_by_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and median age of every earlier release held in the landed workbooks."""
    rel = releases(spark, data_dir)
    ages = census.keep_populated(rel).select(
        "release_year", "GeoID", F.col("GeogName").alias("Neighborhood"), "Borough",
        F.col("Pop_1E").alias("TotalPopulation"),
        *[F.col(s).alias(b) for s, b in zip(presets.AGE_SOURCE, presets.AGE_BINS)])
    return census.age_profile(ages, keys=("release_year", "GeoID", "Neighborhood", "Borough"))


def area_rates_by_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints per resident against each earlier release's race total, per joined area.

    Each release's populated areas are joined by normalized name to the
    per-area complaint counts, as the current-sheet rates are; comparing
    releases shows how much a rate depends on which census it divides by.
    """
    rel = census.keep_populated(releases(spark, data_dir)).select(
        "release_year", "GeoID", F.col("GeogName").alias("Neighborhood"), "Borough",
        F.col("Pop_2E").alias("TotalPopulation"))
    by_area = counts.complaints_by_area(normalized(spark, data_dir)).select("NTA", "total_complaints")
    joined = rates.join_on_name(rel, by_area)
    return joined.select(
        "release_year", "GeoID", "Neighborhood", "Borough", "NTA", "TotalPopulation", "total_complaints",
        ratio("total_complaints", "TotalPopulation").alias("complaints_per_capita"))


def population_by_release(spark: SparkSession, data_dir: str, years: tuple[int, ...] = (2018, 2019, 2020)) -> DataFrame:
    """Each area's total population per earlier release and in the current sheet.

    Releases are pivoted with one conditional aggregate per year (a fixed
    column list, so no extra pass to discover the years) and full-outer
    joined to the current sheet by GeoID.
    """
    rel = releases(spark, data_dir)
    pivot = rel.groupBy("GeoID").agg(
        *[F.max(F.when(F.col("release_year") == y, F.col("Pop_1E"))).alias(f"pop_{y}") for y in years],
        F.max_by("GeogName", "release_year").alias("_latest_name"),
    )
    current = read_census(spark, data_dir).select("GeoID", F.col("GeogName").alias("_current_name"),
                                                  F.col("Pop_1E").alias("pop_current"))
    joined = pivot.join(current, "GeoID", "full_outer")
    return joined.select("GeoID", F.coalesce("_current_name", "_latest_name").alias("GeogName"),
                         *[f"pop_{y}" for y in years], "pop_current")

"""Jobs over the raw complaint export, each taking (spark, data_dir).

``data_dir`` is a folder of landed tables (see ``civicrate.sources.tables``).
Jobs whose output is a published table write it to a fresh shared folder and
return it read back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicrate import presets
from civicrate.functions.dates import export_date, parse_received
from civicrate.operators import cleaning, counts
from civicrate.plans import incremental
from civicrate.plans.workspace import new_folder, publish_new
from civicrate.sources.tables import read_complaints


def ingested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingested complaint records (not yet published)."""
    return cleaning.ingest_complaints(read_complaints(spark, data_dir))


def normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized complaint records (not yet published)."""
    return cleaning.normalize_complaints(ingested(spark, data_dir))


def ingest_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trimmed 17-field records, header lines and incomplete records removed."""
    return publish_new(spark, ingested(spark, data_dir), "ingested_complaints")


def normalize_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingested records named, uppercased and date-split."""
    return publish_new(spark, normalized(spark, data_dir), "normalized_complaints")


def complaints_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total and four indoor-type complaint counts per area."""
    return publish_new(spark, counts.complaints_by_area(normalized(spark, data_dir)), "complaints_by_area")


def complaints_by_area_id_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-area counts as the original self-join on id produced them."""
    upper = cleaning.uppercase_fields(ingested(spark, data_dir))
    return counts.complaints_by_area_weighted_by_id(upper)


def complaints_with_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized complaints with the receipt time parsed, AM/PM kept."""
    return cleaning.with_receipt_time(normalized(spark, data_dir))


def quarantine_incomplete_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines rejected for blank fields, with the first blank field."""
    rejected = cleaning.quarantine_incomplete(read_complaints(spark, data_dir))
    return publish_new(spark, rejected, "quarantined_complaints")


def drop_incomplete_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingestion that rejects any blank kept field, trailing ones included."""
    return cleaning.ingest_complaints(read_complaints(spark, data_dir), allow_trailing=False)


def complaints_dedup_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per landed line; lines loaded twice appear once."""
    return cleaning.dedup_exact(
        read_complaints(spark, data_dir),
        ["source_file", "line_number", "id", "complaint_type", "date_received", "NTA"],
    )


def complaint_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized complaint-type vocabulary with counts."""
    return counts.complaint_type_counts(normalized(spark, data_dir))


def complaints_by_area_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per area and year of receipt."""
    return counts.count_categories(normalized(spark, data_dir), ["NTA", "year"])


def complaints_by_month_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per year, month and complaint type, every type included."""
    return (normalized(spark, data_dir)
            .groupBy("year", "month", "complaint_type")
            .count().withColumnRenamed("count", "total_complaints"))


def complaints_by_area_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per area and the borough written on each complaint."""
    return counts.count_categories(normalized(spark, data_dir), ["NTA", "borough"])


def complaints_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per weekday and hour of receipt."""
    return counts.complaints_by_weekday_hour(cleaning.with_receipt_time(normalized(spark, data_dir)))


def area_type_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each indoor complaint type in every area's complaints."""
    return counts.type_shares(counts.complaints_by_area(normalized(spark, data_dir)))


def top_areas_by_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty areas with the most complaints."""
    return counts.top_areas(counts.complaints_by_area(normalized(spark, data_dir)), 20)


def latest_complaints(spark: SparkSession, data_dir: str, state_dir: str | None = None, parts: int = 2) -> DataFrame:
    """All columns of the latest exported version of each complaint."""
    state = state_dir or new_folder(spark, "complaints_by_id")
    return incremental.upsert_by_id(spark, read_complaints(spark, data_dir), state, parts)


def upsert_complaints_by_id(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                            parts: int = 2) -> DataFrame:
    """Current table of the latest exported version of each complaint."""
    return latest_complaints(spark, data_dir, state_dir, parts).select(
        "id", "complaint_type", "complaint_descriptor", "date_received", "NTA", "source_file", "line_number")


def merge_area_counts_by_file(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                              parts: int = 2) -> DataFrame:
    """Per-area counts maintained file by file, each file applied once."""
    state = state_dir or new_folder(spark, "area_counts_by_file")
    return incremental.merge_counts_by_file(spark, read_complaints(spark, data_dir), state, parts)


def current_complaints(spark: SparkSession, data_dir: str,
                       fields: Sequence[str] = presets.INGESTED_FIELDS[1:]) -> DataFrame:
    """``id``, ``fields`` and lineage of the latest exported version of each complaint, from one pass over the export.

    Only these columns are sorted and shuffled.
    """
    raw = read_complaints(spark, data_dir).withColumn("exported", export_date("source_file"))
    accepted = cleaning.ingest_complaints(raw, keep=(*cleaning.LINEAGE, "exported")).where("id is not null")
    return incremental.latest_versions(accepted.select("id", *fields, *cleaning.LINEAGE, "exported"))


def dated_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current complaints with a readable date of receipt, ``received``."""
    latest = current_complaints(spark, data_dir, ("BIN", "NTA", "complaint_type", "date_received"))
    return latest.withColumn("received", parse_received("date_received").cast("date")) \
        .where("received is not null")


def complaint_version_history(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                              parts: int = 2) -> DataFrame:
    """Every version of each complaint with the dates from which and until which it was valid."""
    state = state_dir or new_folder(spark, "complaint_versions")
    return incremental.version_history(spark, read_complaints(spark, data_dir), state, parts)


def repeat_complaint_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buildings with several complaints: how many, of how many kinds, and over what period."""
    latest = current_complaints(spark, data_dir, ("BIN", "complaint_type", "date_received"))
    received = parse_received("date_received").cast("date")
    return latest.where("BIN is not null").groupBy("BIN").agg(
        F.count("*").alias("complaints"), F.count_distinct(F.upper("complaint_type")).alias("complaint_types"),
        F.min(received).alias("first_received"), F.max(received).alias("last_received")).where("complaints > 1")

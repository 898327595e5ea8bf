"""Incremental maintenance of tables from landed export files, exactly once per file.

A maintained table lives in a state folder as numbered Parquet versions
(``table/v=000001`` ...) next to a ledger of applied files (``ledger``,
one Parquet part per merge). A merge reads the newest version, folds in the
rows of the files that the ledger lacks, writes the next version and only then
appends those files to the ledger, which is the commit point: a run that stops
before that point is redone from the previous version on restart, and a file
in the ledger is skipped when offered again. The names of the files stay in
tables; none is fetched.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicrate import presets
from civicrate.functions.dates import export_date
from civicrate.operators import cleaning, counts, histories
from civicrate.plans.workspace import publish, publish_new, read_if_exists

LEDGER_SCHEMA = T.StructType([T.StructField("source_file", T.StringType()), T.StructField("version", T.IntegerType())])


def current_version(spark: SparkSession, state_dir: str) -> int:
    """The newest committed version number (0 before the first merge)."""
    log = read_if_exists(spark, f"{state_dir}/ledger", LEDGER_SCHEMA)
    return (log.agg(F.max("version")).first()[0] or 0) if log is not None else 0


def version_path(state_dir: str, version: int) -> str:
    return f"{state_dir}/table/v={version:06d}"


def dated_files(rows: DataFrame) -> DataFrame:
    """Each ``source_file`` of ``rows`` with its export date, ``exported``, and its number of rows."""
    files = rows.groupBy("source_file").agg(F.count("*").alias("n_rows"))
    return files.withColumn("exported", export_date("source_file"))


def apply_files(spark: SparkSession, rows: DataFrame, state_dir: str,
                merge: Callable[[DataFrame | None, DataFrame], DataFrame], files: DataFrame | None = None) -> DataFrame | None:
    """Fold the rows of files not applied yet into the maintained table, as its next version.

    ``merge(current, new_rows)`` returns the next version from the current
    one (None before the first merge) and the new rows, which also have the date of their export,
    ``exported``. Only ``files`` are applied, as ``dated_files`` gives them, or all. Returns the newest
    version, or None if there has never been a file.
    """
    version = current_version(spark, state_dir)
    current = spark.read.parquet(version_path(state_dir, version)) if version else None
    files = (dated_files(rows) if files is None else files).select("source_file", "exported")
    log = read_if_exists(spark, f"{state_dir}/ledger", LEDGER_SCHEMA)
    if log is not None:
        files = files.join(log, "source_file", "left_anti")
    pending = publish(files, f"{state_dir}/pending/v={version + 1:06d}", "overwrite")
    if pending.isEmpty():
        return current
    merge(current, rows.join(pending, "source_file")).write.mode("overwrite").parquet(
        version_path(state_dir, version + 1))
    # One part file, so that the ledger gets all of the names or none.
    applied = pending.select("source_file", F.lit(version + 1).alias("version")).coalesce(1)
    applied.write.mode("append").parquet(f"{state_dir}/ledger")
    return spark.read.parquet(version_path(state_dir, version + 1))


def apply_in_parts(spark: SparkSession, rows: DataFrame, state_dir: str,
                   merge: Callable[[DataFrame | None, DataFrame], DataFrame], parts: int = 2) -> DataFrame | None:
    """Apply a backlog of exports from the oldest to the newest in about ``parts`` merges.

    The last merge is offered everything. It takes what is left, such as files
    without a date in their name, and skips what has been applied.
    """
    files = publish_new(spark, dated_files(rows), "offered_files")
    day = F.unix_date("exported")
    shares = [i / parts for i in range(1, parts)]
    ends = files.agg(F.percentile(day, shares, F.col("n_rows"))).first()[0] if shares else None
    for end in ends or []:
        apply_files(spark, rows, state_dir, merge, files.where(day <= end))
    return apply_files(spark, rows, state_dir, merge, files)


def version_order(record: str) -> Column:
    """What versions of a record are ordered by: export date, file name and line."""
    of = F.col(record).getField
    return F.struct(export_date(of("source_file")), of("source_file"), of("line_number"))


def latest_versions(df: DataFrame, key: str = "id") -> DataFrame:
    """The last version of each key, ordered by export date, file name and line.

    ``df`` also has the date of each row's export, ``exported``, which the result leaves out.
    ``max_by`` aggregates partially before the shuffle, so a key with many
    versions reaches its reducer as one candidate per map task.
    """
    rec = F.struct(*[F.col(c) for c in df.columns if c != "exported"])
    return df.groupBy(key).agg(F.max_by(rec, F.struct("exported", *cleaning.LINEAGE)).alias("_r")).select("_r.*")


def upsert_by_id(spark: SparkSession, raw: DataFrame, state_dir: str, parts: int = 2) -> DataFrame:
    """Keep the latest accepted version of every complaint id, merging export files."""
    columns = (*presets.INGESTED_FIELDS, *cleaning.LINEAGE)

    def merge(current: DataFrame | None, new_rows: DataFrame) -> DataFrame:
        accepted = cleaning.ingest_complaints(new_rows, keep=(*cleaning.LINEAGE, "exported"))
        new = latest_versions(accepted.where("id is not null").select(*columns, "exported"))
        if current is None:
            return new
        held = current.select("id", F.struct(*columns).alias("held"))
        both = held.join(new.select("id", F.struct(*columns).alias("new")), "id", "full")
        stays = F.col("new").isNull() | (F.col("held").isNotNull() & (version_order("held") >= version_order("new")))
        return both.select(F.when(stays, F.col("held")).otherwise(F.col("new")).alias("record")).select("record.*")

    return apply_in_parts(spark, raw, state_dir, merge, parts)


def merge_counts_by_file(spark: SparkSession, raw: DataFrame, state_dir: str, parts: int = 2,
                         keys: Sequence[str] = ("NTA",)) -> DataFrame:
    """Per-area counts updated by adding each new file's counts, exactly once per file."""

    def merge(current: DataFrame | None, new_rows: DataFrame) -> DataFrame:
        fresh = counts.count_categories(
            cleaning.normalize_complaints(cleaning.ingest_complaints(new_rows)), list(keys))
        if current is None:
            return fresh
        return current.unionByName(fresh).groupBy(*keys).agg(*[F.sum(c).alias(c) for c in presets.COUNT_COLUMNS])

    return apply_in_parts(spark, raw, state_dir, merge, parts)


def version_history(spark: SparkSession, raw: DataFrame, state_dir: str, parts: int = 2) -> DataFrame:
    """Versions of every complaint with ``valid_from`` and ``valid_to``, extended by each new export file.

    The maintained table holds the last record of each id and export date, also where it repeats
    the one before. An export that comes late can then still split an earlier version. Files without
    a date in their name are left out.
    """
    columns = (*presets.INGESTED_FIELDS, *cleaning.LINEAGE, "exported")

    def merge(current: DataFrame | None, new_rows: DataFrame) -> DataFrame:
        accepted = cleaning.ingest_complaints(new_rows, keep=(*cleaning.LINEAGE, "exported"))
        new = accepted.where("id is not null and exported is not null").select(*columns)
        both = new if current is None else current.unionByName(new)
        # Most groups are a single row, so rows are sorted once, after the shuffle.
        by_line = Window.partitionBy("id", "exported").orderBy(*cleaning.LINEAGE)
        return both.withColumn("_later", F.lead(F.lit(True)).over(by_line)).where("_later is null").drop("_later")

    records = apply_in_parts(spark, raw, state_dir, merge, parts)
    if records is None:
        records = merge(None, raw.withColumn("exported", export_date("source_file")))
    return histories.versions(records, "id", presets.INGESTED_FIELDS, "exported")

"""Continuous jobs over landed export files (Structured Streaming).

Landed files are read as a file stream with an explicit schema, oldest first. A
micro-batch takes new files up to ``max_bytes``, and one at least, so a backlog of many small
exports is worked off in few batches. Progress lives in a
checkpoint folder, so a stopped job resumes at the first unprocessed file:

* ingestion appends to a Parquet file sink, whose commit log makes the
  output exactly-once;
* counts are kept in checkpointed aggregation state (no watermark, so late
  complaints still update their area or month) and every micro-batch
  publishes a new version of the counts table, written idempotently under
  the batch id;
* the legacy feed is parsed per micro-batch into a parsed table and a
  quarantine, again written under the batch id so that a replayed batch
  replaces its own output instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from civicrate import presets
from civicrate.operators import cleaning, counts
from civicrate.plans.workspace import read_if_exists
from civicrate.sources import lines
from civicrate.sources.tables import COMPLAINT_LINES_SCHEMA, COMPLAINTS_SCHEMA

BATCH_BYTES = 512 << 20
_VERSIONS = T.StructType([T.StructField("version", T.LongType())])


def file_stream(spark: SparkSession, landing_dir: str, schema: T.StructType, max_bytes: int = BATCH_BYTES) -> DataFrame:
    """New Parquet files under ``landing_dir`` as a stream, about ``max_bytes`` of them per micro-batch."""
    return (spark.readStream.schema(schema).option("maxBytesPerTrigger", max_bytes)
            .option("latestFirst", "false").parquet(landing_dir))


# Constraint inference only adds derived IS NOT NULL filters, but over the
# cleaning predicates (19 header comparisons and the blank mask) it grows
# without bound when a micro-batch plan is re-optimized. A streaming query
# runs on a copy of the session taken at start, so the setting is switched
# off for that copy only and the caller's session is left as it was.
_STREAM_PLANNING = {"spark.sql.constraintPropagation.enabled": "false"}


def start_query(writer, checkpoint_dir: str, available_now: bool, spark: SparkSession,
                settings: Mapping[str, str] | None = None) -> StreamingQuery:
    """Start a query with its own planning ``settings``; the caller's session keeps its own."""
    writer = writer.option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    planning = {**_STREAM_PLANNING, **(settings or {})}
    saved = {k: spark.conf.get(k, None) for k in planning}
    for k, v in planning.items():
        spark.conf.set(k, v)
    try:
        return writer.start()
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def ingest_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                  available_now: bool = True, max_bytes: int = BATCH_BYTES) -> StreamingQuery:
    """Ingest landed exports continuously into a Parquet table at ``out_dir``."""
    raw = file_stream(spark, landing_dir, COMPLAINTS_SCHEMA, max_bytes)
    ingested = cleaning.ingest_complaints(raw, keep=cleaning.LINEAGE).select(
        *cleaning.LINEAGE, "id", "complaint_type", "date_received", "NTA")
    writer = ingested.writeStream.format("parquet").outputMode("append").option("path", out_dir)
    return start_query(writer, checkpoint_dir, available_now, spark)


def _null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str]):
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def _latest_version(spark: SparkSession, publish_dir: str, below: int) -> int | None:
    log = read_if_exists(spark, f"{publish_dir}/versions", _VERSIONS)
    return log.filter(F.col("version") < below).agg(F.max("version")).first()[0] if log is not None else None


def version_dir(publish_dir: str, version: int) -> str:
    return f"{publish_dir}/v={version:09d}"


def publish_updates(publish_dir: str, keys: Sequence[str]):
    """A ``foreachBatch`` function that folds updated rows into the published table.

    Rows of the batch replace the rows with the same keys (NULL keys match
    NULL) in the newest published version; the result is written as the
    version named by the batch id, then recorded. Replaying a batch
    rewrites the same version from the same predecessor.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prev = _latest_version(spark, publish_dir, batch_id)
        batch = batch.persist()
        try:
            out = batch
            if prev is not None:
                old = spark.read.parquet(version_dir(publish_dir, prev))
                out = old.join(batch, _null_safe(old, batch, keys), "left_anti").unionByName(batch)
            out.write.mode("overwrite").parquet(version_dir(publish_dir, batch_id))
        finally:
            batch.unpersist()
        logged = spark.range(batch_id, batch_id + 1, numPartitions=1).select(F.col("id").alias("version"))
        logged.write.mode("append").parquet(f"{publish_dir}/versions")

    return publish


def read_published(spark: SparkSession, publish_dir: str) -> DataFrame | None:
    """The newest published version of a continuously maintained table."""
    top = _latest_version(spark, publish_dir, 1 << 62)
    return None if top is None else spark.read.parquet(version_dir(publish_dir, top))


def state_partitions(spark: SparkSession) -> dict[str, str]:
    """The setting that keeps counts in one state partition per core, or fewer if the session asks for fewer.

    Every micro-batch opens, writes and publishes each partition, however few groups it holds.
    """
    name = "spark.sql.shuffle.partitions"
    return {name: str(min(int(spark.conf.get(name)), max(8, spark.sparkContext.defaultParallelism)))}


def counts_stream(spark: SparkSession, landing_dir: str, publish_dir: str, checkpoint_dir: str,
                  keys: Sequence[str] = ("NTA",), typed: bool = True, available_now: bool = True,
                  max_bytes: int = BATCH_BYTES) -> StreamingQuery:
    """Maintain complaint counts per ``keys`` as exports arrive, publishing after each batch.

    Rows pass ingestion and normalization; ``typed`` adds the four
    indoor-type counts next to the total.
    """
    raw = file_stream(spark, landing_dir, COMPLAINTS_SCHEMA, max_bytes)
    normalized = cleaning.normalize_complaints(cleaning.ingest_complaints(raw))
    if typed:
        agg = counts.count_categories(normalized, list(keys))
    else:
        agg = normalized.groupBy(*keys).agg(F.count(F.lit(1)).alias("total_complaints"))
    writer = agg.writeStream.outputMode("update").foreachBatch(publish_updates(publish_dir, keys))
    return start_query(writer, checkpoint_dir, available_now, spark, state_partitions(spark))


def parse_lines_stream(spark: SparkSession, landing_dir: str, parsed_dir: str, quarantine_dir: str,
                       checkpoint_dir: str, available_now: bool = True, max_bytes: int = BATCH_BYTES) -> StreamingQuery:
    """Parse landed legacy-feed files continuously into a parsed table and a quarantine."""
    feed = file_stream(spark, landing_dir, COMPLAINT_LINES_SCHEMA, max_bytes)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        staged = lines.tokenize(batch).persist()
        try:
            good = lines.parsed(staged).select(*cleaning.LINEAGE, "id", "date_received", "NTA")
            good.write.mode("overwrite").parquet(f"{parsed_dir}/batch={batch_id}")
            lines.malformed(staged).write.mode("overwrite").parquet(f"{quarantine_dir}/batch={batch_id}")
        finally:
            staged.unpersist()

    writer = feed.writeStream.foreachBatch(write_batch)
    return start_query(writer, checkpoint_dir, available_now, spark)


def read_batches(spark: SparkSession, folder: str, columns: Sequence[str]) -> DataFrame:
    """All per-batch outputs of a folder written by ``parse_lines_stream``."""
    return spark.read.parquet(folder).select(*columns)


PARSED_COLUMNS = (*cleaning.LINEAGE, "id", "date_received", "NTA")
QUARANTINE_COLUMNS = (*cleaning.LINEAGE, "field_count", "line")
COUNT_COLUMNS = ("NTA", *presets.COUNT_COLUMNS)

"""Alerts for buildings that draw several complaints within a month, raised as exports arrive.

Each micro-batch adds its complaints' buildings, numbers and dates to a history kept beside the
alerts, under the batch id, so a replayed batch replaces its own part. Buildings with new complaints are
then weighed on their whole history. A complaint that arrives late counts like any other, so there is
no watermark and the history is kept for good. Only alerts that the table lacks are appended to it: a stopped job
goes on where it was and raises no alert twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from civicrate.functions.dates import parse_received
from civicrate.operators import cleaning
from civicrate.plans.workspace import publish
from civicrate.sources.tables import COMPLAINTS_SCHEMA
from civicrate.streaming.exports import BATCH_BYTES, file_stream, start_query

ALERTS = "BIN string, alert_date date"
HISTORY = "_complaints"
LEAST_COMPLAINTS = 3
WITHIN_DAYS = 30


def alert_days(complaints: DataFrame) -> DataFrame:
    """``BIN`` and ``alert_date`` for days of receipt that, with the ``WITHIN_DAYS`` - 1 before, have enough numbers.

    ``complaints`` has BIN, id and day. A number counts from its day until it is too old or comes
    again, so each is counted once at any time, and a running sum tells how many count on a day.
    """
    again = F.lead("day").over(Window.partitionBy("BIN", "id").orderBy("day"))
    over = F.least(F.col("day") + WITHIN_DAYS, again)
    changes = F.array(F.struct("day", F.lit(1).alias("change")), F.struct(over.alias("day"), F.lit(-1).alias("change")))
    daily = complaints.distinct().select("BIN", changes.alias("changes")).select("BIN", F.inline("changes")) \
        .groupBy("BIN", "day").agg(F.sum("change").alias("change"), F.max("change").alias("last"))
    counting = F.sum("change").over(Window.partitionBy("BIN").orderBy("day"))
    return daily.withColumn("counting", counting).where((F.col("last") == 1) & (F.col("counting") >= LEAST_COMPLAINTS)) \
        .select("BIN", F.date_from_unix_date("day").alias("alert_date"))


def raise_alerts(out_dir: str):
    """A ``foreachBatch`` function that adds complaints (BIN, id, day) to the history and appends the alerts now due."""

    def add(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = publish(batch.distinct(), f"{out_dir}/{HISTORY}/batch={batch_id}", "overwrite")
        known = spark.read.parquet(f"{out_dir}/{HISTORY}").select("BIN", "id", "day").dropna()
        due = alert_days(known.join(new.select("BIN").distinct(), "BIN", "left_semi"))
        raised = spark.read.schema(ALERTS).parquet(out_dir)
        due.join(raised, ["BIN", "alert_date"], "left_anti").write.mode("append").parquet(out_dir)

    return add


def building_alerts_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                           available_now: bool = True, max_bytes: int = BATCH_BYTES) -> StreamingQuery:
    """Append an alert to the Parquet table at ``out_dir`` for each building and day that warrants one."""
    spark.createDataFrame([], ALERTS).write.mode("ignore").parquet(out_dir)
    raw = file_stream(spark, landing_dir, COMPLAINTS_SCHEMA, max_bytes)
    dated = cleaning.ingest_complaints(raw).select(
        "BIN", "id", F.unix_date(parse_received("date_received").cast("date")).alias("day"))
    return start_query(dated.writeStream.foreachBatch(raise_alerts(out_dir)), checkpoint_dir, available_now, spark)

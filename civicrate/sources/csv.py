"""CSV readers and writers for complaint records and published summaries.

Writers never trim values (Spark's CSV writer trims by default), quote a
field only when it holds a comma, a double quote or a line break (inner
quotes doubled), and write NULL as an empty field. Readers use an explicit
schema so no inference pass runs. Records end with a line feed, for writing
and reading alike, so that carriage returns inside a field stay part of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from civicrate import presets

INGESTED_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in presets.INGESTED_FIELDS])

COUNTS_SCHEMA = T.StructType(
    [T.StructField("NTA", T.StringType())]
    + [T.StructField(c, T.LongType()) for c in presets.COUNT_COLUMNS]
)

_WRITE_OPTIONS = {
    "sep": ",", "quote": '"', "escape": '"', "nullValue": "", "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}
_READ_OPTIONS = {
    "sep": ",", "quote": '"', "escape": '"', "lineSep": "\n", "multiLine": "true", "mode": "PERMISSIVE",
}


def write_csv_parts(df: DataFrame, path: str, mode: str = "errorifexists", header: bool = False) -> None:
    """Write headerless (by default) CSV part files, one per partition.

    ``mode='errorifexists'`` refuses an existing folder; ``'overwrite'``
    replaces its content.
    """
    df.write.mode(mode).options(**_WRITE_OPTIONS).option("header", str(header).lower()).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, header: bool = False) -> DataFrame:
    """Read CSV files with a fixed schema; empty fields come back as NULL."""
    return (spark.read.schema(schema).options(**_READ_OPTIONS)
            .option("header", str(header).lower()).csv(path))


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV with a header and inferred number and boolean types (one extra pass)."""
    return spark.read.options(**_READ_OPTIONS).option("header", "true").option("inferSchema", "true").csv(path)


def write_single_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write one CSV data file with a header row, for small summary tables.

    ``repartition(1)`` (not ``coalesce(1)``) keeps the upstream stages
    parallel and moves only the finished summary to the single writer.
    """
    write_csv_parts(df.repartition(1), path, mode, header=True)


def compact(spark: SparkSession, src: str, dst: str, n_files: int, schema: T.StructType = INGESTED_SCHEMA,
            mode: str = "errorifexists") -> DataFrame:
    """Merge a folder of CSV part files into exactly ``n_files`` files in a new folder.

    The files are read in parallel and their rows spread evenly over the new
    ones. The source folder is only read.
    """
    write_csv_parts(read_csv(spark, src, schema).repartition(n_files), dst, mode)
    return read_csv(spark, dst, schema)

"""Readers for the study's landed tables, each with an explicit schema.

A folder of tables holds one Parquet dataset per table, named
``<folder>/<table>.parquet``. Reading with the declared schema keeps the
scan's column set fixed (no inference pass) and lets Catalyst prune columns
and push filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from civicrate import presets

COMPLAINTS_SCHEMA = T.StructType(
    [T.StructField(f, T.StringType()) for f in presets.RAW_FIELDS]
    + [T.StructField("source_file", T.StringType()), T.StructField("line_number", T.LongType())]
)

COMPLAINT_LINES_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_number", T.LongType()),
    T.StructField("line", T.StringType()),
])

CENSUS_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in presets.CENSUS_STRING_COLUMNS]
    + [T.StructField(c, T.LongType()) for c in presets.CENSUS_NUMERIC_COLUMNS]
)
# Keep sheet order (GeoID, GeogName, Borough, Pop_1E, ...).
CENSUS_SCHEMA = T.StructType([CENSUS_SCHEMA[c] for c in presets.CENSUS_COLUMNS])

WORKBOOKS_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modification_time", T.TimestampNTZType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

SCHEMAS = {
    "complaints": COMPLAINTS_SCHEMA,
    "complaint_lines": COMPLAINT_LINES_SCHEMA,
    "census_areas": CENSUS_SCHEMA,
    "census_workbooks": WORKBOOKS_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def read_complaints(spark: SparkSession, folder: str) -> DataFrame:
    """The raw complaint export: 19 string fields plus source_file and line_number."""
    return read_table(spark, folder, "complaints")


def read_complaint_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The legacy feed: one row per physical CSV line."""
    return read_table(spark, folder, "complaint_lines")


def read_census(spark: SparkSession, folder: str) -> DataFrame:
    """The current census sheet, one row per area."""
    return read_table(spark, folder, "census_areas")


def read_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Landed census workbooks as (path, modification_time, length, content)."""
    return read_table(spark, folder, "census_workbooks")

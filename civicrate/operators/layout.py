"""Physical layout of written records: files clustered and sorted by a key.

Each file holds a key range of its own and is sorted by the key as text, so every version of a
complaint lives in one file. A small table beside the files says which range each of them
holds, and a reader of a few keys opens only the files that can hold one. A hot key
necessarily lands in a single file; the per-file sort spills to disk rather than holding
that file in memory.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicrate.plans.workspace import new_folder

PIECES = 8
RANGES = "_key_ranges"


def in_ranges(df: DataFrame, key: str, n_files: int) -> DataFrame:
    """The rows in ``n_files`` partitions, each with a range of ``key`` of its own and sorted by it.

    Rows move in ``PIECES`` smaller ranges per partition, which are written first. A partition's one task
    so reads its rows as compressed columns, a fraction of what they take as shuffled rows.
    """
    folder = new_folder(df.sparkSession, "key_range_pieces")
    place = F.floor(F.spark_partition_id() / PIECES).cast("int")
    df.repartitionByRange(n_files * PIECES, key).withColumn("_file", place).write.partitionBy("_file").parquet(folder)
    schema = T.StructType([*df.schema, T.StructField("_file", T.IntegerType())])
    pieces = df.sparkSession.read.schema(schema).parquet(folder)
    ranges = [pieces.where(F.col("_file") == i).drop("_file").coalesce(1).sortWithinPartitions(key) for i in range(n_files)]
    # A union of nothing but single partitions would be a single partition. This part has none.
    none = pieces.where("_file < 0").drop("_file")
    return reduce(DataFrame.union, ranges, none)


def write_clustered(df: DataFrame, path: str, key: str, n_files: int, mode: str = "errorifexists") -> None:
    """Write ``n_files`` Parquet part files clustered and sorted by ``key``, and the table of their key ranges."""
    in_ranges(df, key, n_files).write.mode(mode).parquet(path)
    written = df.sparkSession.read.parquet(path).select(F.col("_metadata.file_name").alias("file_name"), key)
    ranges = written.groupBy("file_name").agg(F.min(key).alias("low"), F.max(key).alias("high"))
    ranges.write.parquet(f"{path}/{RANGES}")


def files_holding(spark: SparkSession, path: str, keys: DataFrame) -> list[str]:
    """Paths of the files whose key range holds at least one of ``keys`` (one column)."""
    ranges = [tuple(r) for r in spark.read.parquet(f"{path}/{RANGES}").where("low is not null").collect()]
    if not ranges:
        return []
    known = F.array(*(F.struct(*(F.lit(x).alias(n) for x, n in zip(r, ("name", "low", "high")))) for r in ranges))
    wanted = F.col(keys.columns[0])
    holding = F.filter(known, lambda r: wanted.between(r["low"], r["high"]))
    names = keys.select(F.explode(holding).alias("file")).select("file.name").distinct().collect()
    return [f"{path}/{r.name}" for r in names]


def look_up(spark: SparkSession, path: str, key: str, wanted: DataFrame) -> DataFrame:
    """Rows of the clustered files at ``path`` whose key is in ``wanted``.

    Only files whose range holds a wanted key are read. Within them, the smallest and largest
    wanted key rule out row groups. A semi-join then keeps exactly the wanted rows.
    """
    keys = wanted.select(key).where(F.col(key).isNotNull()).distinct()
    low, high = keys.agg(F.min(key), F.max(key)).first()
    files = files_holding(spark, path, keys)
    held = spark.read.parquet(*files) if files else spark.read.parquet(path).limit(0)
    return held.where(F.col(key).between(low, high)).join(keys, key, "left_semi").select(*held.columns)


def read_with_positions(spark, path: str) -> DataFrame:
    """Read a written folder back with each row's file name and 1-based position in its file."""
    df = spark.read.parquet(path)
    return df.select(
        "*",
        F.col("_metadata.file_name").alias("file_name"),
        (F.col("_metadata.row_index") + 1).alias("row_in_file"),
    )

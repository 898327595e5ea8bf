"""Where jobs write their tables.

Jobs write every table they publish into a fresh folder that all executors
share, and read the result back from there, which also cuts the lineage of
long plans. It lies under ``spark.checkpoint.dir``, or, where that is not set,
under the warehouse (``spark.sql.warehouse.dir``).
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def new_folder(spark: SparkSession, name: str) -> str:
    """A path that does not exist yet, in storage that all executors share."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    root = root or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/published"
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def read_if_exists(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """A written table, or None if nothing has been written at ``path``. A damaged one still raises."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def publish(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the written table."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def publish_new(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder named after ``name`` and return it read back."""
    return publish(df, new_folder(spark, name))

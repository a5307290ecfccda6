"""Tables replaced in one step: readers see the last published version, whole, or the one before it.

Every version is written to a folder of its own. Publishing appends one row,
in one file, to the table's list of versions; until that file is there, the
version before stays in force. A stopped write leaves a folder nobody reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailmart.sources import files as fs

VERSION_SCHEMA = "version long, path string, row_count long, published_at timestamp"


def versions(spark: SparkSession, table: str) -> DataFrame:
    """The published versions of a table: number, folder, rows and time."""
    path = f"{table}/versions"
    if not fs.exists(spark, path):
        return spark.createDataFrame([], VERSION_SCHEMA)
    return spark.read.schema(VERSION_SCHEMA).parquet(path)


def publish(spark: SparkSession, table: str, path: str, row_count: int) -> int:
    """Make the rows written under `path` the table's current version; returns its number."""
    last = versions(spark, table).agg(F.max("version")).first()[0] or 0
    row = spark.range(1).select(F.lit(last + 1).cast("long").alias("version"), F.lit(path).alias("path"),
                                F.lit(row_count).cast("long").alias("row_count"), F.current_timestamp().alias("published_at"))
    row.coalesce(1).write.mode("append").parquet(f"{table}/versions")
    return last + 1


def current(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """The rows of the current version; none before the first is published."""
    last = versions(spark, table).agg(F.max(F.struct("version", "path")).alias("last")).first()["last"]
    if last is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(last["path"])

"""Tables with one row per key, split by key so that a merge reads only the parts it may change.

A merge adds its new and changed rows to the parts that hold their keys, and
rows it replaces stay behind; readers take the greatest row of each key. The
merge counts once its folders are added, in one file, to the table's list of
parts, so a stopped merge changes nothing and can be repeated. One merge runs at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailmart.operators.joins import SHARED_KEY_LIMIT, greatest_per_key
from retailmart.session import written
from retailmart.sources import files as fs

# Parts of a new table.
PARTS = 64
# A task that writes at least this many rows is worth its file in every part.
ROWS_PER_TASK = 100_000
PART_SCHEMA = "version long, part int, parts int, key string, rank array<string>, path string, added_at timestamp"


def part_list(spark: SparkSession, table: str) -> DataFrame:
    """Every part ever published, with the version that wrote it."""
    path = f"{table}/part_list"
    if not fs.exists(spark, path):
        return spark.createDataFrame([], PART_SCHEMA)
    return spark.read.schema(PART_SCHEMA).parquet(path)


def _paths(listed: DataFrame) -> dict[int, tuple[str, ...]]:
    """The folders of each part, one per merge that changed it; the number of parts is fixed for a table."""
    last = listed.groupBy("version", "part").agg(F.max(F.struct("added_at", "path"))["path"].alias("path"))
    return {r["part"]: tuple(r["paths"]) for r in last.groupBy("part").agg(F.sort_array(F.collect_list("path")).alias("paths")).collect()}


def _read(spark: SparkSession, paths: list[tuple[str, ...]], schema: T.StructType) -> DataFrame:
    every = [p for folders in paths for p in folders]
    return spark.read.schema(schema).parquet(*every) if every else spark.createDataFrame([], schema)


def rows(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """The table's current rows."""
    listed = part_list(spark, table)
    paths = _paths(listed)
    stored = _read(spark, list(paths.values()), schema)
    # A part that one merge wrote holds every key once.
    if all(len(folders) == 1 for folders in paths.values()):
        return stored
    order = listed.select("key", "rank").first()
    return greatest_per_key(stored, [order["key"]], order["rank"])


def merge(spark: SparkSession, table: str, updates: DataFrame, key: str, rank: list[str], schema: T.StructType,
          version: int | None = None, parts: int = PARTS) -> DataFrame:
    """Keep for each key the row with the greatest rank; returns what changed, as (key, new, old).

    Rows without a key are left out. The choice is a maximum over (rank, other
    columns), so merges may come in any order, be split or be repeated. A
    caller that numbers its merges passes `version`: merging a number again
    starts from the rows before it and returns the same changes.
    """
    listed = part_list(spark, table)
    state = listed.agg(F.max("version").alias("version"), F.max("parts").alias("parts")).first()
    version = version if version is not None else (state["version"] or 0) + 1
    parts = state["parts"] or parts
    run = f"{table}/merges/{uuid.uuid4().hex}"
    part = F.pmod(F.xxhash64(key), F.lit(parts)).cast("int").alias("part")

    fields = [*rank, *[c for c in schema.fieldNames() if c != key and c not in rank]]
    row = F.struct(*[F.col(c).cast(schema[c].dataType).alias(c) for c in fields])
    updates.where(F.col(key).isNotNull()).select(part, key, row.alias("new")).write.parquet(f"{run}/updates")
    new = spark.read.parquet(f"{run}/updates")
    touched = [r["part"] for r in new.select("part").distinct().collect()]
    nothing = F.lit(None).cast(new.schema["new"].dataType)
    if not touched:
        return new.select(key, "new", nothing.alias("old"))

    before = _paths(listed.where(F.col("version") < version))
    old = _read(spark, [before[p] for p in touched if p in before], schema).select(part, key, nothing.alias("new"), row.alias("old"))
    both = new.withColumn("old", nothing).unionByName(old)
    # Most keys come once and are new to the table, so only the others' rows are brought together.
    hashed = F.xxhash64(key)
    keys = new.select(hashed.alias("_key"), F.lit(1).alias("_new")).unionByName(old.select(hashed.alias("_key"), F.lit(0).alias("_new")))
    shared = written(keys.groupBy("_key").agg(F.sum("_new").alias("_new"), F.count(F.lit(1)).alias("_rows"))
                     .where("_new > 0 AND _rows > 1").select("_key"), "shared-keys")
    alone, several = None, both
    if shared.count() <= SHARED_KEY_LIMIT:
        alone = new.join(F.broadcast(shared), hashed == shared["_key"], "left_anti").withColumn("old", nothing)
        several = both.join(F.broadcast(shared), hashed == shared["_key"], "left_semi")
    best = several.groupBy("part", key).agg(F.max("new").alias("new"), F.max("old").alias("old"))
    changed = best.where(F.col("new").isNotNull() & (F.col("old").isNull() | (F.col("new") > F.col("old"))))
    changed = changed if alone is None else alone.unionByName(changed)
    changed = changed.select("part", key, "new.*", F.col("old").alias("_old"))
    changed.coalesce(new.count() // ROWS_PER_TASK + 1).write.partitionBy("part").parquet(f"{run}/rows")

    stored = spark.read.schema(changed.schema).parquet(f"{run}/rows")
    added = stored.select("part").distinct().select(
        F.lit(version).cast("long").alias("version"), "part", F.lit(parts).alias("parts"), F.lit(key).alias("key"),
        F.array(*[F.lit(c) for c in rank]).alias("rank"), F.concat(F.lit(f"{run}/rows/part="), F.col("part")).alias("path"),
        F.current_timestamp().alias("added_at"))
    added.coalesce(1).write.mode("append").parquet(f"{table}/part_list")
    return stored.select(key, F.struct(*fields).alias("new"), F.col("_old").alias("old"))

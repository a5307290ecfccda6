"""The change feed: per landing day, the sales lines that are new or corrected."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailmart.operators import cleaning
from retailmart.operators.cleaning import CURATED_LINES_SQL
from retailmart.operators.joins import greatest_per_key, shared_keys
from retailmart.plans import incremental
from retailmart.schema import CURATED_COLUMNS, CURATED_SCHEMA
from retailmart.session import written
from retailmart.sources import files as fs

FEED_SCHEMA = T.StructType([T.StructField("change", T.StringType()), *CURATED_SCHEMA.fields, T.StructField("change_date", T.DateType())])
FEED_COLUMNS = ["change_date", "change", *CURATED_COLUMNS]


def change_feed(spark: SparkSession, target: str) -> DataFrame:
    """The whole feed; the latest row of each Row_ID is its current version."""
    if not fs.exists(spark, f"{target}/feed"):
        return spark.createDataFrame([], FEED_SCHEMA).select(*FEED_COLUMNS)
    return spark.read.schema(FEED_SCHEMA).parquet(f"{target}/feed").select(*FEED_COLUMNS)


def line_changes(lines: DataFrame, known: DataFrame) -> DataFrame:
    """Feed rows of curated lines that landed after everything in `known`, an earlier part of the feed.

    Only the last version of a day counts, and only if it differs from the
    version before it in some column.
    """
    version = F.struct(*CURATED_COLUMNS).alias("row")
    dated = written(lines.where("Row_ID IS NOT NULL").withColumn("change_date", F.to_date("landed_at")), "dated-lines")
    days = greatest_per_key(dated, ["Row_ID", "change_date"], ["landed_at", "file_name", "line_no"]).select("Row_ID", "change_date", version)
    # A line with a single version is new; only lines with several, here or in the feed, are compared.
    line = F.xxhash64("Row_ID")
    shared = shared_keys(days.select(line.alias("_key")).unionByName(known.select(line.alias("_key")).distinct()))
    several, first = days, None
    if shared is not None:
        several, known = [rows.join(shared, line == shared["_key"], "left_semi") for rows in (days, known)]
        first = days.join(shared, line == shared["_key"], "left_anti").select("change_date", F.lit("insert").alias("change"), "row.*")
    before = known.join(several.select("Row_ID").distinct(), "Row_ID", "left_semi").groupBy("Row_ID").agg(
        F.max(F.struct("change_date", version))["row"].alias("row"))
    every = several.unionByName(before.withColumn("change_date", F.lit(None).cast("date")))
    # One row per line and day, in which NULL is the state before the run.
    last = F.lag("row").over(Window.partitionBy("Row_ID").orderBy(F.col("change_date").asc_nulls_first()))
    changed = every.withColumn("last", last).where(F.col("change_date").isNotNull() & ~F.col("row").eqNullSafe(F.col("last")))
    changed = changed.select("change_date", F.when(F.col("last").isNull(), "insert").otherwise("update").alias("change"), "row.*")
    return changed if first is None else first.unionByName(changed)


def feed_new_files(spark: SparkSession, landed: DataFrame, files: DataFrame, target: str, max_files: int | None = None) -> int:
    """Bring the feed up to date with files that were not fed before; returns their number.

    The run takes all lines from the first landing day of these files on and
    replaces those days of the feed. So a day whose files come in several runs
    is right after the last one, and a run stopped before its ledger entry is repeated without harm.
    """
    names = incremental.pending_files(spark, files, target, max_files)
    todo = files.join(names, "file_name", "left_semi").agg(F.min(F.to_date("landed_at")), F.count(F.lit(1))).first()
    if not todo[1]:
        return 0
    fed = files.join(incremental.ledger(spark, target).select("file_name").unionByName(names), "file_name", "left_semi")
    recent = landed.where(F.col("landed_at") >= F.lit(todo[0]).cast("timestamp_ntz"))
    lines = cleaning.curate_sales(incremental.lines_of(recent, fed.select("file_name").distinct()), ("landed_at", "file_name", "line_no"))
    run = f"{target}/changes/{todo[0]}-{todo[1]}"
    line_changes(lines, change_feed(spark, target).where(F.col("change_date") < todo[0])).write.mode("overwrite").parquet(run)
    changes = spark.read.parquet(run)
    changes.hint("rebalance", "change_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "change_date").parquet(f"{target}/feed")
    # A correction can take the only change of a day back.
    left = {f"change_date={r[0]}" for r in changes.select("change_date").distinct().collect()}
    for day in fs.list_names(spark, f"{target}/feed"):
        if f"change_date={todo[0]}" <= day and day.startswith("change_date=") and day not in left:
            spark.createDataFrame([], FEED_SCHEMA).drop("change_date").coalesce(1).write.mode("overwrite").parquet(f"{target}/feed/{day}")
    incremental.record(spark, target, names)
    return todo[1]


# DuckDB reference SQL over landed_lines.

SALES_CHANGE_FEED_SQL = f"""
WITH days AS (
  SELECT *, CAST(landed_at AS DATE) AS change_date FROM ({CURATED_LINES_SQL}) c WHERE Row_ID IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY Row_ID, CAST(landed_at AS DATE) ORDER BY landed_at DESC, file_name DESC, line_no DESC) = 1
),
versions AS (SELECT change_date, struct_pack({', '.join(f'{c} := {c}' for c in CURATED_COLUMNS)}) AS v FROM days),
changes AS (SELECT *, lag(v) OVER (PARTITION BY v.Row_ID ORDER BY change_date) AS last FROM versions)
SELECT change_date, CASE WHEN last IS NULL THEN 'insert' ELSE 'update' END AS change, {', '.join(f'v.{c}' for c in CURATED_COLUMNS)}
FROM changes WHERE v IS DISTINCT FROM last
"""

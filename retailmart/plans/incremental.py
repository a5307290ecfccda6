"""Incremental jobs over landed files: append-once curation, backfill and merges by key.

Progress lives next to the data. Every run writes the curated rows of its files
to a folder of its own, as they come, and then lists those files; a file's rows
are those of the last run that lists it. So nothing is shuffled or written
again for the sake of other files, processing a file twice gives the same
table, and a run stopped between the data write and the ledger write simply
redoes those files. Merge targets are keyed tables, of which a merge replaces
only the parts that hold its keys.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailmart.operators import cleaning
from retailmart.operators.joins import lookup_join, materialize
from retailmart.schema import CURATED_COLUMNS, CURATED_SCHEMA
from retailmart.session import DENSE
from retailmart.sources import files as fs
from retailmart.sources import keyed

BY_FILE_SCHEMA = T.StructType(list(CURATED_SCHEMA.fields) + [T.StructField("file_name", T.StringType())])
LEDGER_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("processed_at", T.TimestampType()),
])
RUN_SCHEMA = "file_name string, number long, run string"


def ledger(spark: SparkSession, target: str) -> DataFrame:
    """Files recorded as processed for a target, with the run that did it."""
    path = f"{target}/_ledger"
    if not fs.exists(spark, path):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(path)


def record(spark: SparkSession, target: str, names: DataFrame) -> None:
    """Append the processed file names to the target's ledger."""
    run_id = uuid.uuid4().hex
    rows = names.select(
        "file_name", F.lit(run_id).alias("run_id"), F.current_timestamp().alias("processed_at")
    )
    rows.coalesce(1).write.mode("append").parquet(f"{target}/_ledger")


def pending_files(spark: SparkSession, files: DataFrame, target: str, max_files: int | None = None) -> DataFrame:
    """Landing files not yet recorded in the target's ledger, oldest first (landed_at, then file_name).

    The result is checkpointed, so the same files are used for the data write
    and the ledger write even if the ledger changes in between.
    """
    todo = files.select("file_name", "landed_at").join(ledger(spark, target), "file_name", "left_anti")
    if max_files is not None:
        todo = todo.orderBy("landed_at", "file_name").limit(max_files)
    return materialize(todo.select("file_name"))


def lines_of(landed: DataFrame, names: DataFrame) -> DataFrame:
    """The landed lines of the listed files (a semi-join; the list is broadcast when small).

    Files are named by landing day, so the range of the names lets the scan
    skip everything that landed before or after them.
    """
    first, last = names.agg(F.min("file_name"), F.max("file_name")).first()
    near = landed.where(F.col("file_name").between(first, last))
    return lookup_join(near, names.withColumn("_listed", F.lit(True)), "file_name").where("_listed").drop("_listed")


def _runs(spark: SparkSession, target: str) -> DataFrame:
    """(file_name, number, run): the files that each run wrote; later runs have greater numbers."""
    path = f"{target}/_runs"
    if not fs.exists(spark, path):
        return spark.createDataFrame([], RUN_SCHEMA)
    return spark.read.schema(RUN_SCHEMA).parquet(path)


def write_file_partitions(curated: DataFrame, target: str, names: DataFrame | None = None) -> None:
    """Replace the rows of the files in `names`, or else of those present in `curated`.

    Rows are written where they are, without a shuffle. The files are listed in
    one step after that, so readers see the rows from before or all new ones.
    A named file without rows ends with none. Replaced rows stay in storage, unread.
    """
    spark, run = curated.sparkSession, uuid.uuid4().hex
    path = f"{target}/data/run={run}"
    curated.select(*BY_FILE_SCHEMA.fieldNames()).write.options(**DENSE).parquet(path)
    if names is None:
        names = spark.read.schema(BY_FILE_SCHEMA).parquet(path).select("file_name").distinct()
    last = _runs(spark, target).agg(F.max("number")).first()[0] or 0
    listed = names.select("file_name", F.lit(last + 1).cast("long").alias("number"), F.lit(run).alias("run"))
    listed.coalesce(1).write.mode("append").parquet(f"{target}/_runs")


def curated_by_file(spark: SparkSession, target: str) -> DataFrame:
    """The curated-by-file table: curated columns plus the file each row landed in."""
    last = _runs(spark, target).groupBy("file_name").agg(F.max(F.struct("number", "run"))["run"].alias("run"))
    last = materialize(last.withColumn("_current", F.lit(True)))
    # Runs whose files were all replaced are not even listed.
    paths = [f"{target}/data/run={r['run']}" for r in last.select("run").distinct().collect()]
    if not paths:
        return spark.createDataFrame([], BY_FILE_SCHEMA)
    schema = T.StructType([*BY_FILE_SCHEMA.fields, T.StructField("run", T.StringType())])
    rows = spark.read.schema(schema).option("basePath", f"{target}/data").parquet(*paths)
    return lookup_join(rows, last, ["file_name", "run"], dim_rows=last.count()).where("_current").select(*BY_FILE_SCHEMA.fieldNames())


def curate_new_files(spark: SparkSession, landed: DataFrame, files: DataFrame, target: str,
                     max_files: int | None = None) -> int:
    """Curate landing files not processed before (up to max_files, oldest first) and append them once.

    Returns the number of files processed in this run (0 when nothing was new).
    """
    names = pending_files(spark, files, target, max_files)
    n = names.count()
    if n == 0:
        return 0
    curated = cleaning.curate_sales(lines_of(landed, names), keep=("file_name",))
    write_file_partitions(curated, target, names)
    record(spark, target, names)
    return n


def backfill(spark: SparkSession, landed: DataFrame, target: str, names: list[str] | DataFrame) -> None:
    """Rebuild the named files' curated rows and replace exactly those files' rows.

    Other files' rows are not touched. A named file without curated lines ends without rows.
    """
    if isinstance(names, list):
        names = spark.createDataFrame([(n,) for n in names], "file_name string")
    names = materialize(names.select("file_name").distinct())
    if names.count() == 0:
        return
    write_file_partitions(cleaning.curate_sales(lines_of(landed, names), keep=("file_name",)), target, names)
    record(spark, target, names)


# Merges by key


LINE_VERSION_SCHEMA = T.StructType(
    list(CURATED_SCHEMA.fields)
    + [
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
    ]
)

CUSTOMER_STATE_SCHEMA = T.StructType([
    T.StructField("Customer_ID", T.StringType()),
    T.StructField("Order_Date", T.DateType()),
    T.StructField("Row_ID", T.IntegerType()),
    T.StructField("Customer_Name", T.StringType()),
    T.StructField("Segment", T.StringType()),
])


def merge_curated_lines(spark: SparkSession, landed: DataFrame, files: DataFrame, target: str,
                        max_files: int | None = None) -> int:
    """Merge the curated rows of not-yet-merged files into the current-version-per-Row_ID table.

    A version replaces another only if it landed later (then greater file_name,
    then greater line_no); rows that fail to cast are never curated, so they
    never replace a good version.
    """
    names = pending_files(spark, files, target, max_files)
    n = names.count()
    if n == 0:
        return 0
    updates = cleaning.curate_sales(lines_of(landed, names), keep=("landed_at", "file_name", "line_no"))
    keyed.merge(spark, target, updates, "Row_ID", ["landed_at", "file_name", "line_no"], LINE_VERSION_SCHEMA)
    record(spark, target, names)
    return n


def current_lines(spark: SparkSession, target: str) -> DataFrame:
    return keyed.rows(spark, target, LINE_VERSION_SCHEMA).select(*CURATED_COLUMNS, "landed_at")


def merge_customers(spark: SparkSession, landed: DataFrame, files: DataFrame, target: str,
                    max_files: int | None = None) -> int:
    """Merge not-yet-merged files' curated lines into the latest-attributes customer table.

    Stored rows keep their ranking columns (Order_Date, Row_ID), so a late file
    with old order dates never overwrites newer attributes.
    """
    names = pending_files(spark, files, target, max_files)
    n = names.count()
    if n == 0:
        return 0
    updates = cleaning.curate_sales(lines_of(landed, names)).select(*CUSTOMER_STATE_SCHEMA.fieldNames())
    keyed.merge(spark, target, updates, "Customer_ID",
                ["Order_Date", "Row_ID", "Customer_Name", "Segment"], CUSTOMER_STATE_SCHEMA)
    record(spark, target, names)
    return n


def current_customers(spark: SparkSession, target: str) -> DataFrame:
    return keyed.rows(spark, target, CUSTOMER_STATE_SCHEMA).select("Customer_ID", "Customer_Name", "Segment")

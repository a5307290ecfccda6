"""Release of CSV exports: every file is validated first, then sound and complete files enter the curated table.

Each run looks at the files of a folder that were not released before. It reads
and parses them once, into a table of raw lines and their fields, so what is
validated is what is written, even if the folder changes meanwhile. A file's
rows count as released only once the ledger names it; a run stopped before that
redoes the file and replaces its rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailmart.operators import cleaning
from retailmart.operators.joins import lookup_join
from retailmart.plans import incremental
from retailmart.schema import EXPORT_FIELDS, EXPORT_TEXT_SCHEMA
from retailmart.session import DENSE
from retailmart.sources import csv_files

MAX_SHARE = 0.05
REPORT_SCHEMA = "file_name string, file_rows long, failing_rows long, released boolean"


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Raw data lines with their export fields; all are NULL where their number is wrong."""
    schema = T.StructType([*EXPORT_TEXT_SCHEMA.fields, T.StructField("_wrong", T.StringType())])
    options = {k: str(v).lower() if isinstance(v, bool) else v for k, v in csv_files.STANDARD_QUOTING.items()}
    options |= {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_wrong"}
    fields = F.from_csv("value", schema.simpleString()[len("struct<"):-1].replace(":", " "), options)
    parsed = lines.withColumn("_fields", fields)
    return parsed.select(*lines.columns, *[F.when(F.col("_fields._wrong").isNull(), F.col(f"_fields.{c}")).alias(c) for c in EXPORT_FIELDS])


def file_report(names: DataFrame, lines: DataFrame, files: DataFrame, max_share: float = MAX_SHARE) -> DataFrame:
    """One row per file in `names`: its data lines, those that fail, and whether it may be released.

    lines: data lines with the fields of parsed_lines. A line fails if curation
    drops it, or if its curated row has negative sales, no positive quantity, or
    a discount outside 0 to 1. A file may be released if `files` lists it, the
    failing share is at most max_share, and the declared number of lines is NULL or right.
    """
    rows = cleaning.flagged_curation(lines, "_kept", ("file_name",))
    sound = F.col("_kept") & (F.col("Sales") >= 0) & (F.col("Quantity") > 0) & F.col("Discount").between(0, 1)
    counts = rows.groupBy("file_name").agg(F.count(F.lit(1)).alias("file_rows"), F.count_if(~sound).alias("failing_rows"))
    listed = files.select("file_name", "declared_rows", F.lit(True).alias("_listed"))
    report = names.join(counts, "file_name", "left").join(listed, "file_name", "left").fillna(0, ["file_rows", "failing_rows"])
    complete = F.col("declared_rows").isNull() | (F.col("declared_rows") == F.col("file_rows"))
    released = F.col("_listed").isNotNull() & complete & (F.col("failing_rows") <= max_share * F.col("file_rows"))
    return report.select("file_name", "file_rows", "failing_rows", released.alias("released"))


def release_files(spark: SparkSession, folder: str, files: DataFrame, target: str, max_share: float = MAX_SHARE) -> DataFrame:
    """Validate the folder's files that were not released before, release the sound ones, and return the run's report.

    folder: a flat folder of CSV files with a header line and one record per
    line. files: file_name and declared_rows. Under target/runs/<run>, `report`
    keeps the report and `held` the unchanged lines of files held back, with
    their numbers. released_lines reads the released rows.
    """
    run = f"{target}/runs/{uuid.uuid4().hex}"
    found = csv_files.file_names(spark, folder)
    found.join(incremental.ledger(spark, target), "file_name", "left_anti").write.parquet(f"{run}/files")
    names = spark.read.parquet(f"{run}/files")
    # Stored fields are read as columns; a filter on parsed ones would parse the line again for each field it tests.
    arrived = parsed_lines(csv_files.raw_lines(spark, folder, names)).withColumn("blank", F.length(F.trim("value")) == 0)
    arrived.write.options(**DENSE).parquet(f"{run}/arrived")
    lines = csv_files.numbered(spark.read.parquet(f"{run}/arrived")).where("line_no > 1 AND NOT blank")

    file_report(names.select("file_name"), lines, files, max_share).write.parquet(f"{run}/report")
    report = spark.read.schema(REPORT_SCHEMA).parquet(f"{run}/report")
    judged = lookup_join(lines, report.select("file_name", "released"), "file_name")
    judged.where("NOT released").select("file_name", "line_no", "value").write.parquet(f"{run}/held")
    curated = cleaning.curate_sales(judged.where("released"), keep=("file_name",))
    incremental.write_file_partitions(curated, target, report.where("released"))
    incremental.record(spark, target, report.where("released"))
    return report


def released_lines(spark: SparkSession, target: str) -> DataFrame:
    """Curated rows of all released files, with their file name."""
    named = incremental.ledger(spark, target).select("file_name").distinct()
    return incremental.curated_by_file(spark, target).join(named, "file_name", "left_semi")

"""Monthly revenue per region that takes back the amounts of lines re-sent with corrections.

The current version of every line lives in a keyed table on shared storage,
not in executor memory. Each micro-batch merges its lines into it and learns
which versions they replace; the totals gain the new amounts and lose the old
ones. A repeated micro-batch starts from the state before it, so a stop at any
point neither loses nor doubles an amount.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailmart.functions import exact_sum, finite, sum_of_sums, to_double
from retailmart.operators import cleaning
from retailmart.operators.kpi import order_month
from retailmart.sources import files as fs
from retailmart.sources import keyed
from retailmart.streaming.landed import landed_stream, run_available

AMOUNTS = ["Sales", "Revenue", "Profit"]
VERSION = ["landed_at", "file_name", "line_no"]
GROUP = ["order_month", "Region"]
LINE_SCHEMA = T.StructType([
    T.StructField("Row_ID", T.IntegerType()), T.StructField("landed_at", T.TimestampNTZType()), T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()), T.StructField("order_month", T.DateType()), T.StructField("Region", T.StringType()),
    *[T.StructField(c, T.DoubleType()) for c in AMOUNTS],
])


def _signed_totals(changes: DataFrame) -> DataFrame:
    """Lines, usable amounts and their sums by month and region; replaced versions count negatively."""
    signed = F.array(F.struct(F.col("new").alias("line"), F.lit(1).alias("sign")), F.struct(F.col("old").alias("line"), F.lit(-1).alias("sign")))
    lines = changes.select(F.inline(signed)).where("line IS NOT NULL").select("line.*", "sign")
    amounts = [F.sum(F.when(finite(c), F.col("sign")).otherwise(0)).alias(f"n_{c}") for c in AMOUNTS]
    sums = [exact_sum(F.col(c) * F.col("sign")).alias(c) for c in AMOUNTS]
    return lines.groupBy(*GROUP).agg(F.sum("sign").alias("lines"), *amounts, *sums)


def _take(spark: SparkSession, sink: str, batch: DataFrame, number: int) -> None:
    changes = keyed.merge(spark, f"{sink}/lines", batch, "Row_ID", VERSION, LINE_SCHEMA, version=number + 1)
    totals = _signed_totals(changes)
    if number:
        totals = spark.read.parquet(f"{sink}/totals/{number - 1}").unionByName(totals)
    counts = ["lines", *[f"n_{c}" for c in AMOUNTS]]
    totals = totals.groupBy(*GROUP).agg(*[F.sum(c).alias(c) for c in counts], *[sum_of_sums(c).alias(c) for c in AMOUNTS])
    totals.write.mode("overwrite").parquet(f"{sink}/totals/{number}")


def corrected_revenue_stream(spark: SparkSession, source: str, sink: str, checkpoint: str, max_files_per_trigger: int = 10) -> None:
    """Bring the totals under `sink` up to date with the landed lines that arrived in `source`.

    Of the versions of a Row_ID the last landed counts (then the greater file
    name and line number), whenever it arrives. Lines that curation drops and
    those without a Row_ID never count.
    """
    lines = cleaning.curate_sales(landed_stream(spark, source, max_files_per_trigger), keep=tuple(VERSION))
    lines = lines.select("Row_ID", *VERSION, order_month().alias("order_month"), "Region", *AMOUNTS)
    run_available(lines.writeStream.foreachBatch(lambda batch, number: _take(spark, sink, batch, number)), checkpoint)


def read_corrected_revenue(spark: SparkSession, sink: str) -> DataFrame:
    """(order_month, Region, line_count, total_sales, total_revenue, total_profit) after the last finished micro-batch."""
    done = [int(n) for n in fs.list_names(spark, f"{sink}/totals") if fs.exists(spark, f"{sink}/totals/{n}/_SUCCESS")]
    totals = spark.read.parquet(f"{sink}/totals/{max(done)}").where("lines > 0")
    return totals.select(*GROUP, F.col("lines").alias("line_count"),
                         *[F.when(F.col(f"n_{c}") > 0, to_double(c)).alias(f"total_{c.lower()}") for c in AMOUNTS])

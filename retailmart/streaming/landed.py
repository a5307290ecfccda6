"""Streaming jobs over a folder that landed-line Parquet files arrive in.

Each job is restartable: progress (offsets, state) lives in a checkpoint
folder, sinks are exactly-once (the Parquet file sink's commit log, or
foreachBatch writes that are idempotent per batch), so a stop at any point
followed by a restart neither loses nor doubles rows. Runs use the
available-now trigger: they process everything present, in bounded
micro-batches, and stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailmart.functions import exact_sum, to_double
from retailmart.operators import cleaning, kpi
from retailmart.schema import LANDED_SCHEMA
from retailmart.session import DENSE

# Parquet bytes that one micro-batch reads unless its number of files is given.
BATCH_BYTES = 1_000_000_000


def landed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed lines read as a stream from Parquet files arriving under `source`, oldest first.

    A micro-batch is bounded by the size of its files, so many small ones
    neither leave the cluster idle nor cost a micro-batch for every few of them.
    """
    by_size = max_files_per_trigger is None
    return (
        spark.readStream.schema(LANDED_SCHEMA)
        .option("maxBytesPerTrigger" if by_size else "maxFilesPerTrigger", BATCH_BYTES if by_size else max_files_per_trigger)
        .option("latestFirst", False)
        .parquet(source)
    )


def run_available(writer, checkpoint: str) -> None:
    """Process everything that has arrived, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def curate_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                  max_files_per_trigger: int | None = None) -> None:
    """Curate arriving lines (stateless, row by row) and append them, with their file name, to a Parquet sink."""
    curated = cleaning.curate_sales(landed_stream(spark, source, max_files_per_trigger), keep=("file_name",))
    run_available(curated.writeStream.format("parquet").outputMode("append").option("path", sink), checkpoint)


def dedup_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                 max_files_per_trigger: int | None = None) -> None:
    """Drop repeated deliveries of the same (file_name, line_no) from the stream.

    A file may arrive any time after it landed, so no line is dropped for its
    age: the keys seen so far are the state, two small columns per line.
    """
    lines = landed_stream(spark, source, max_files_per_trigger)
    deduped = lines.dropDuplicates(["file_name", "line_no"])
    run_available(deduped.writeStream.format("parquet").options(**DENSE).outputMode("append").option("path", sink), checkpoint)


def _overwrite_each_batch(sink: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(sink)

    return write


def daily_totals_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> None:
    """Keep per-day line count and exact sales, revenue and profit totals current, late lines included.

    A streaming aggregation in complete mode; its state has one row per order
    day. Each micro-batch replaces the sink with the full table, which is
    idempotent if a batch is replayed after a restart.
    """
    curated = cleaning.curate_sales(landed_stream(spark, source, max_files_per_trigger))
    totals = curated.where(F.col("Order_Date").isNotNull()).groupBy("Order_Date").agg(
        F.count(F.lit(1)).alias("line_count"),
        exact_sum("Sales").alias("_s"),
        exact_sum("Revenue").alias("_r"),
        exact_sum("Profit").alias("_p"),
    )
    run_available(totals.writeStream.outputMode("complete").foreachBatch(_overwrite_each_batch(sink)), checkpoint)


def read_daily_totals(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(sink).select(
        "Order_Date", "line_count",
        to_double("_s").alias("total_sales"), to_double("_r").alias("total_revenue"),
        to_double("_p").alias("total_profit"),
    )


def watermarked_daily_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                             lateness: str = "30 days", max_files_per_trigger: int = 10) -> None:
    """Per-day totals that close each day once the watermark passes it; lines arriving later are dropped.

    Event time is the order date. Each closed day is appended once to the sink.
    """
    curated = cleaning.curate_sales(landed_stream(spark, source, max_files_per_trigger))
    timed = curated.where(F.col("Order_Date").isNotNull()).withColumn(
        "event_time", F.to_timestamp(F.col("Order_Date"))
    )
    totals = timed.withWatermark("event_time", lateness).groupBy("event_time").agg(
        F.count(F.lit(1)).alias("line_count"),
        exact_sum("Sales").alias("_s"),
        exact_sum("Revenue").alias("_r"),
        exact_sum("Profit").alias("_p"),
    )
    out = totals.select(F.to_date("event_time").alias("Order_Date"), "line_count", "_s", "_r", "_p")
    run_available(out.writeStream.format("parquet").outputMode("append").option("path", sink), checkpoint)


def region_totals_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> None:
    """Keep the regional KPIs current as files land.

    Two streaming queries over the same files, each with its own checkpoint:
    one keeps per-region line counts and exact partial sums; the other keeps
    the set of (Region, Order_ID) pairs seen (distributed de-duplication state)
    and counts pairs per region, since a distinct count cannot be a streaming
    aggregate. Both emit one row per region per micro-batch, and
    read_region_totals joins them by region.
    """
    curated = cleaning.curate_sales(landed_stream(spark, source, max_files_per_trigger))
    sums = curated.groupBy("Region").agg(
        F.count(F.lit(1)).alias("line_count"),
        exact_sum("Sales").alias("_sales"),
        exact_sum("Revenue").alias("_revenue"),
        exact_sum("Profit").alias("_profit"),
    )
    run_available(sums.writeStream.outputMode("complete").foreachBatch(_overwrite_each_batch(f"{sink}/sums")),
         f"{checkpoint}/sums")
    orders = (
        curated.where(F.col("Order_ID").isNotNull())
        .select("Region", "Order_ID")
        .dropDuplicates(["Region", "Order_ID"])
        .groupBy("Region")
        .agg(F.count(F.lit(1)).alias("order_count"))
    )
    run_available(orders.writeStream.outputMode("complete").foreachBatch(_overwrite_each_batch(f"{sink}/orders")),
         f"{checkpoint}/orders")


def read_region_totals(spark: SparkSession, sink: str) -> DataFrame:
    """The regional KPIs from the two sinks of region_totals_stream."""
    sums = spark.read.parquet(f"{sink}/sums")
    orders = spark.read.parquet(f"{sink}/orders").withColumnRenamed("Region", "_region")
    joined = sums.join(orders, sums["Region"].eqNullSafe(orders["_region"]), "left")
    out = joined.withColumn("order_count", F.coalesce(F.col("order_count"), F.lit(0).cast("bigint")))
    return kpi.with_margin(out).select("Region", *kpi.KPI_COLUMNS)

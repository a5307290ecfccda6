"""Streaming jobs over files the test writes one after another, with a restart between arrivals."""

import datetime
import tempfile

import pytest
from pyspark.sql import functions as F

from retailmart.operators import cleaning, kpi
from retailmart.schema import LANDED_SCHEMA
from retailmart.sources import files
from retailmart.streaming import corrected
from retailmart.streaming import landed as streams
from tests.compare import assert_same


def _line(file_name, line_no, landed_at, row_id, order_date, region, sales, quantity, discount):
    # made-up export line for the test
    fields = {f: "x" for f in LANDED_SCHEMA.fieldNames()}
    fields.update(row_id=row_id, order_id=f"SO-{row_id}", order_date=order_date, ship_date=order_date,
                  region=region, sales=sales, quantity=quantity, discount=discount, profit="1.5",
                  file_name=file_name, line_no=line_no, landed_at=landed_at)
    return tuple(fields[f] for f in LANDED_SCHEMA.fieldNames())


T1 = datetime.datetime(2016, 1, 2, 3, 0)
T2 = datetime.datetime(2016, 3, 2, 3, 0)
FILE_1 = [
    _line("f1.csv", 2, T1, "1", "1/5/2016", "East", "10.5", "2", "0.2"),
    _line("f1.csv", 2, T1, "1", "1/5/2016", "East", "10.5", "2", "0.2"),
    _line("f1.csv", 3, T1, "2", "2016-01-06", "east", "n/a", "2", "0"),
    _line("f1.csv", 4, T1, "3", "1/6/2016", None, "4", "3.7", "20"),
]
FILE_2 = [
    _line("f2.csv", 2, T2, "4", "1/5/2016", "East", "1.005", "1", "0"),
    _line("f2.csv", 3, T2, "1", "1/5/2016", "East", "11", "2", "0.2"),
    _line("f2.csv", 4, T2, "5", "12/30/2015", "West", "-5", "1", "NaN"),
]


def _run_in_two_arrivals(spark, job):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source, sink, checkpoint = f"{root}/in", f"{root}/out", f"{root}/checkpoint"
    spark.createDataFrame(FILE_1, LANDED_SCHEMA).coalesce(1).write.mode("append").parquet(source)
    job(spark, source, sink, checkpoint)
    spark.createDataFrame(FILE_2, LANDED_SCHEMA).coalesce(1).write.mode("append").parquet(source)
    job(spark, source, sink, checkpoint)
    job(spark, source, sink, checkpoint)
    return sink


def _all(spark):
    return spark.createDataFrame(FILE_1 + FILE_2, LANDED_SCHEMA)


def test_curate_stream_equals_batch(spark):
    sink = _run_in_two_arrivals(spark, streams.curate_stream)
    expected = cleaning.curate_sales(_all(spark), keep=("file_name",))
    assert_same([tuple(r) for r in spark.read.parquet(sink).collect()], [tuple(r) for r in expected.collect()])


def test_many_small_files_make_one_micro_batch(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _all(spark).crossJoin(spark.range(4)).drop("id").repartition(24).write.parquet(f"{root}/in")
    assert len(spark.read.parquet(f"{root}/in").inputFiles()) > 10
    streams.curate_stream(spark, f"{root}/in", f"{root}/out", f"{root}/checkpoint")
    assert [n for n in files.list_names(spark, f"{root}/checkpoint/commits") if n.isdigit()] == ["0"]
    assert spark.read.parquet(f"{root}/out").count() == 24


def test_dedup_stream_keeps_one_row_per_file_line(spark):
    sink = _run_in_two_arrivals(spark, streams.dedup_stream)
    got = spark.read.parquet(sink)
    assert got.count() == 6
    assert got.select("file_name", "line_no").distinct().count() == 6


def test_daily_and_regional_totals_equal_batch(spark):
    daily = streams.read_daily_totals(spark, _run_in_two_arrivals(spark, streams.daily_totals_stream))
    curated = cleaning.curate_sales(_all(spark))
    expected = kpi.kpi_by(curated.where(F.col("Order_Date").isNotNull()), "Order_Date").select(
        "Order_Date", "line_count", "total_sales", "total_revenue", "total_profit"
    )
    assert_same([tuple(r) for r in daily.collect()], [tuple(r) for r in expected.collect()])
    regions = streams.read_region_totals(spark, _run_in_two_arrivals(spark, streams.region_totals_stream))
    assert_same([tuple(r) for r in regions.collect()], [tuple(r) for r in kpi.kpi_by_region(curated).collect()])


CORRECTED = {
    (datetime.date(2016, 1, 1), "East"): (2, 12.01, 23.01, 3.0),
    (datetime.date(2016, 1, 1), None): (1, 4.0, 12.0, 1.5),
    (datetime.date(2015, 12, 1), "West"): (1, -5.0, -5.0, 1.5),
}


def _corrected(spark, sink):
    return {(r[0], r[1]): (r[2], *[round(x, 2) for x in r[3:]]) for r in corrected.read_corrected_revenue(spark, sink).collect()}


def test_corrected_revenue_takes_replaced_versions_back(spark):
    assert _corrected(spark, _run_in_two_arrivals(spark, corrected.corrected_revenue_stream)) == CORRECTED


def test_corrected_revenue_after_a_stop_between_lines_and_totals(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source, sink, checkpoint = f"{root}/in", f"{root}/out", f"{root}/checkpoint"
    # The corrected version arrives first.
    for lines in (FILE_2, FILE_1):
        spark.createDataFrame(lines, LANDED_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        with monkeypatch.context() as patched:
            patched.setattr(corrected, "_signed_totals", lambda changes: 1 / 0)
            with pytest.raises(Exception, match="division by zero"):
                corrected.corrected_revenue_stream(spark, source, sink, checkpoint)
        corrected.corrected_revenue_stream(spark, source, sink, checkpoint)
    assert _corrected(spark, sink) == CORRECTED

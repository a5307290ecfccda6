"""Large tables: what a task keeps in memory, how often lines are read, and how densely tables are stored."""

import datetime

import pytest

from retailmart.operators import cleaning, kpi, star
from retailmart.plans import retention
from retailmart.session import new_run_dir
from retailmart.streaming import landed as streams
from tests.builders import landed


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.fixture(scope="module")
def lines(spark):
    """Invented lines of two customers, one of whom changes the name."""
    path = new_run_dir(spark, "test_lines")
    landed(spark, ("a.csv", 1, 10, {}), ("a.csv", 2, 10, {"row_id": "2", "customer_name": "Ana Other", "order_date": "1/6/2015"}),
           ("b.csv", 1, 11, {"row_id": "3", "customer_id": "CU-00000002", "order_id": "SO-2018-000000002", "order_date": "1/5/2018"}),
           ("b.csv", 1, 11, {"row_id": "3", "customer_id": "CU-00000002", "order_id": "SO-2018-000000002", "order_date": "1/5/2018"}),
           ).write.parquet(path)
    return spark.read.parquet(path)


def test_joins_without_use_are_left_out(lines):
    by_category = star.star_join(cleaning.curate_sales(lines)).groupBy("Category").count()
    assert _plan(by_category).count("Join LeftOuter") == 1
    assert [tuple(r) for r in by_category.collect()] == [("Office", 4)]


def test_latest_attributes_follow_date_then_row_then_value(spark):
    day = datetime.date(2015, 1, 5)
    rows = spark.createDataFrame(
        [("k", None, 9, "no date"), ("k", day, None, "no row"), ("k", day, -5, "b"), ("k", day, -5, "c"), ("k", day, -6, "d"),
         ("l", None, None, None), ("l", None, -(2**31), "least row"), (None, day, 1, "no key")],
        "k string, Order_Date date, Row_ID int, a string")
    assert {tuple(r) for r in star.latest_by_key(rows, "k", ["a"]).collect()} == {("k", "c"), ("l", "least row")}


def test_rollup_sums_lines_per_order_before_it_copies_them_for_each_level(lines):
    rollup = kpi.kpi_rollup(cleaning.curate_sales(lines), "Region", "Category", ("both", "outer", "all"))
    assert "Aggregate" in _plan(rollup).split("Expand")[1]
    assert {(r["level"], r["line_count"], r["order_count"], r["total_sales"]) for r in rollup.collect()} == {
        ("both", 4, 2, 42.0), ("outer", 4, 2, 42.0), ("all", 4, 2, 42.0)}


def test_layers_are_stored_densely(spark, lines):
    root = new_run_dir(spark, "test_layers")
    retention.load_layers(spark, lines, root)
    retention.expire_customers(spark, root)
    for name in retention.LAYERS:
        assert all("zstd" in f for f in spark.read.parquet(f"{root}/{name}").inputFiles())


def test_deduplicated_lines_are_stored_densely(spark, lines):
    root = new_run_dir(spark, "test_dedup")
    lines.write.parquet(f"{root}/in")
    streams.dedup_stream(spark, f"{root}/in", f"{root}/out", f"{root}/state")
    stored = spark.read.parquet(f"{root}/out")
    assert stored.count() == 3 and all("zstd" in f for f in stored.inputFiles())

"""Reruns, restarts and merges: the same final tables however the work is split or repeated."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from retailmart.operators import cleaning
from retailmart.plans import batch, incremental
from retailmart.schema import EXPORT_FIELDS
from retailmart.sources import catalog, files, keyed
from retailmart.sources import landed as src
from tests.compare import assert_same


def fresh_dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_incremental_in_small_runs_equals_one_run(spark, sf0001):
    landed, files = src.landed_lines(spark, sf0001), src.landing_files(spark, sf0001)
    one = fresh_dir()
    incremental.curate_new_files(spark, landed, files, one)
    many = fresh_dir()
    while incremental.curate_new_files(spark, landed, files, many, max_files=3):
        pass
    assert incremental.curate_new_files(spark, landed, files, many) == 0
    assert_same(rows(incremental.curated_by_file(spark, one)), rows(incremental.curated_by_file(spark, many)))


def test_incremental_resumes_after_stop_between_write_and_ledger(spark, sf0001):
    landed, files = src.landed_lines(spark, sf0001), src.landing_files(spark, sf0001)
    target = fresh_dir()
    first = [r["file_name"] for r in incremental.pending_files(spark, files, target, 2).collect()]
    # a run that wrote its partitions but stopped before recording them
    incremental.write_file_partitions(
        cleaning.curate_sales(landed.where(F.col("file_name").isin(first)), keep=("file_name",)), target
    )
    incremental.curate_new_files(spark, landed, files, target)
    expected = cleaning.curate_sales(landed, keep=("file_name",))
    assert_same(rows(incremental.curated_by_file(spark, target)), rows(expected))


def test_a_run_over_one_file_skips_the_others(spark, sf0001):
    landed = src.landed_lines(spark, sf0001)
    name = src.landing_files(spark, sf0001).agg(F.max("file_name")).first()[0]
    lines = incremental.lines_of(landed, spark.createDataFrame([(name,)], "file_name string"))
    mode = spark.sparkContext._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    plan = lines._jdf.queryExecution().explainString(mode)
    assert f"GreaterThanOrEqual(file_name,{name})" in plan and f"LessThanOrEqual(file_name,{name})" in plan
    assert lines.count() == landed.where(F.col("file_name") == name).count()


def test_backfill_replaces_exactly_the_named_files(spark, sf0001):
    landed, files = src.landed_lines(spark, sf0001), src.landing_files(spark, sf0001)
    names = [r["file_name"] for r in files.orderBy("landed_at", "file_name").collect()]
    target = fresh_dir()
    incremental.curate_new_files(spark, landed, files, target)
    # stale content made up for the test: file 0's partition holds file 1's rows
    stale = cleaning.curate_sales(landed.where(F.col("file_name") == names[1]), keep=("file_name",))
    incremental.write_file_partitions(stale.withColumn("file_name", F.lit(names[0])), target)
    other_before = rows(incremental.curated_by_file(spark, target).where(F.col("file_name") != names[0]))
    incremental.backfill(spark, landed, target, [names[0], "no_such_file.csv"])
    incremental.backfill(spark, landed, target, [names[0], "no_such_file.csv"])
    after = incremental.curated_by_file(spark, target)
    assert_same(rows(after.where(F.col("file_name") != names[0])), other_before)
    assert_same(rows(after), rows(cleaning.curate_sales(landed, keep=("file_name",))))


def test_backfill_writes_rows_where_they_are_read(spark, sf0001):
    # One file per landed export would mean a shuffle of all rows and thousands of small files.
    landed, names = src.landed_lines(spark, sf0001), src.landing_files(spark, sf0001).select("file_name")
    target = fresh_dir()
    incremental.backfill(spark, landed, target, names)
    assert files.count_files(spark, f"{target}/data") < names.count()
    assert_same(rows(incremental.curated_by_file(spark, target)), rows(cleaning.curate_sales(landed, keep=("file_name",))))


def test_backfill_of_a_file_without_lines_empties_its_partition(spark, sf0001):
    landed, files = src.landed_lines(spark, sf0001), src.landing_files(spark, sf0001)
    name = files.orderBy("file_name").first()["file_name"]
    target = fresh_dir()
    incremental.curate_new_files(spark, landed, files, target)
    incremental.backfill(spark, landed.where(F.col("file_name") != name), target, [name])
    assert incremental.curated_by_file(spark, target).where(F.col("file_name") == name).count() == 0


def test_merges_do_not_depend_on_order_or_repeats(spark, sf0001):
    landed, files = src.landed_lines(spark, sf0001), src.landing_files(spark, sf0001)
    forward = fresh_dir()
    while incremental.merge_curated_lines(spark, landed, files, forward, max_files=3):
        pass
    backward = fresh_dir()
    reversed_files = files.withColumn("landed_at", F.expr("timestamp_ntz '2100-01-01 00:00:00'") -
                                      (F.col("landed_at") - F.expr("timestamp_ntz '1970-01-01 00:00:00'")))
    while incremental.merge_curated_lines(spark, landed, reversed_files, backward, max_files=4):
        pass
    expected = rows(incremental.current_lines(spark, forward))
    assert_same(rows(incremental.current_lines(spark, backward)), expected)
    again = keyed.rows(spark, forward, incremental.LINE_VERSION_SCHEMA)
    changes = keyed.merge(spark, forward, again, "Row_ID", ["landed_at", "file_name", "line_no"], incremental.LINE_VERSION_SCHEMA)
    assert changes.count() == 0
    assert_same(rows(incremental.current_lines(spark, forward)), expected)


def test_publish_twice_and_drop_keeps_files(spark, sf0001):
    root = fresh_dir()
    path = f"{root}/curated"
    cleaning.curate_sales(src.landed_lines(spark, sf0001)).write.mode("overwrite").parquet(path)
    n = spark.read.parquet(path).count()
    first = {r["table_name"]: r["row_count"] for r in catalog.publish_tables(spark, "rm_test", path, f"{root}/db").collect()}
    cleaning.curate_sales(src.landed_lines(spark, sf0001)).limit(10).write.mode("overwrite").parquet(path)
    second = {r["table_name"]: r["row_count"] for r in catalog.publish_tables(spark, "rm_test", path, f"{root}/db").collect()}
    assert set(first.values()) == {n} and set(second.values()) == {10}
    spark.sql("DROP TABLE rm_test.fact_sales")
    assert spark.read.parquet(path).count() == 10


def test_month_partitions_rerun_cleanly(spark, sf0001):
    path = f"{fresh_dir()}/by_month"
    curated = cleaning.curate_sales(src.landed_lines(spark, sf0001))
    first = rows(batch.write_by_order_month(curated, path))
    second = rows(batch.write_by_order_month(curated, path))
    assert_same(first, second)
    assert sum(r[1] for r in second) == curated.count()
    assert_same(rows(spark.read.parquet(path).drop("order_month")), rows(curated))


def _write_text(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


HEADER = ",".join(EXPORT_FIELDS)

"""Keyed tables: which parts a merge rewrites, and merges that are stopped, repeated or split."""

import pytest
from pyspark.sql import types as T

from retailmart.session import new_run_dir
from retailmart.sources import keyed

SCHEMA = T.StructType([T.StructField("k", T.LongType()), T.StructField("at", T.IntegerType()), T.StructField("v", T.StringType())])


def merged(spark, table, rows, **options):
    changes = keyed.merge(spark, table, spark.createDataFrame(rows, SCHEMA), "k", ["at"], SCHEMA, **options)
    return {r["k"]: (r["new"]["v"], r["old"] and r["old"]["v"]) for r in changes.collect()}


def stored(spark, table):
    return {r["k"]: (r["at"], r["v"]) for r in keyed.rows(spark, table, SCHEMA).collect()}


def test_latest_row_stays(spark):
    table = new_run_dir(spark, "keyed-test")
    assert stored(spark, table) == {}
    assert merged(spark, table, [(1, 1, "a"), (2, 5, "b"), (1, 2, "c"), (None, 9, "x")]) == {1: ("c", None), 2: ("b", None)}
    assert merged(spark, table, [(1, 1, "late"), (2, 6, "d"), (2, 6, "d"), (3, None, None)]) == {2: ("d", "b"), 3: (None, None)}
    assert merged(spark, table, []) == {}
    assert stored(spark, table) == {1: (2, "c"), 2: (6, "d"), 3: (None, None)}


def test_only_parts_with_merged_keys_are_rewritten(spark):
    table = new_run_dir(spark, "keyed-test")
    merged(spark, table, [(k, 1, "a") for k in range(500)], parts=16)
    before = keyed._paths(keyed.part_list(spark, table))
    merged(spark, table, [(7, 2, "b")])
    after = keyed._paths(keyed.part_list(spark, table))
    assert len(before) == 16 and sum(before[p] != after[p] for p in before) == 1
    assert stored(spark, table) == {k: (1, "a") for k in range(500)} | {7: (2, "b")}


def test_stopped_merge_changes_nothing(spark, monkeypatch):
    table = new_run_dir(spark, "keyed-test")
    merged(spark, table, [(1, 1, "a")])
    with monkeypatch.context() as patched:
        # The merge stops when it is about to publish the parts it wrote.
        patched.setattr(keyed.F, "current_timestamp", lambda: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            merged(spark, table, [(1, 2, "b")])
    assert stored(spark, table) == {1: (1, "a")}


def test_repeated_number_gives_the_same_changes(spark):
    table = new_run_dir(spark, "keyed-test")
    merged(spark, table, [(1, 1, "a")], version=1)
    assert merged(spark, table, [(1, 2, "b")], version=2) == {1: ("b", "a")}
    assert merged(spark, table, [(1, 2, "b")], version=2) == {1: ("b", "a")}
    assert stored(spark, table) == {1: (2, "b")}


def test_merge_stores_only_what_it_changes(spark):
    table = new_run_dir(spark, "keyed-test")
    merged(spark, table, [(k, 1, "a") for k in range(500)], parts=4)
    merged(spark, table, [(7, 2, "b"), (8, 0, "late")])
    assert spark.read.parquet(f"{table}/merges/*/rows/part=*").count() == 501

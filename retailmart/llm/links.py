"""Classes of items that links join, found from keys that linked items must share.

Similarity joins give every item some keys such that linked items share at
least one. Listing all pairs below a key grows with the square of its items, so
each key first offers only the pairs of its smallest item with the others.
Once those links have joined most items into classes, only pairs that share a
key and still lie in different classes remain to be tested.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailmart.operators.components import connected_components
from retailmart.session import written

# Largest id table that is copied to every executor, in bytes.
COPIED_BYTES = 32_000_000


def _matched(table: DataFrame, ids: DataFrame, key: str, how: str) -> DataFrame:
    small = ids.count() * 16 <= COPIED_BYTES
    return table.join(F.broadcast(ids) if small else ids, key, how)


def rows_of(table: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """The rows of `table` whose key stands in `ids` (a written table of distinct numbers).

    The ids are counted first: up to COPIED_BYTES they are broadcast, so that
    wide rows are filtered where they are read; beyond, both sides are shuffled.
    """
    return _matched(table, ids, key, "left_semi")


def rows_without(table: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """The rows of `table` whose key does not stand in `ids`; otherwise like rows_of."""
    return _matched(table, ids, key, "left_anti")


def _classes_apart(placed: DataFrame) -> DataFrame:
    """The rows of keys whose items lie in more than one class."""
    apart = placed.groupBy("key").agg(F.min("class").alias("low"), F.max("class").alias("high"))
    return written(placed.join(apart.where(F.col("low") < F.col("high")).select("key"), "key"), "classes-apart")


def link_classes(keys: DataFrame, confirm: Callable[[DataFrame], DataFrame], fits: Callable[[Column, Column], Column],
                 refine: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """(node, component) of all items with a link to another; `component` is the smallest item reachable.

    keys: rows (key, id), where linked items share a key; without refine also `about`, a number.
    fits: whether two items may be linked, from what `about` says of them below a
    key. It must hold below one of the keys that linked items share.
    confirm: takes distinct candidate pairs (a, b), a < b, and returns those that are links.
    refine: takes ids and returns rows (id, part, about), where linked items also share
    a part. Items in different classes are then paired only below a shared key and part.
    """
    # One shuffle by key serves both the search for the smallest item and the join with it.
    dealt = keys.repartition("key")
    about = [] if refine else ["about"]
    of_first = [F.min_by(c, "id").alias("about_first") for c in about]
    first = dealt.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last"), *of_first)
    first = first.where(F.col("first") < F.col("last")).drop("last")
    shared = written(dealt.join(first.hint("shuffle_hash"), "key"), "shared-keys")
    near_first = shared.where(F.col("id") > F.col("first"))
    if about:
        near_first = near_first.where(fits(F.col("about_first"), F.col("about")))
    near_first = written(near_first.select(F.col("first").alias("a"), F.col("id").alias("b")).distinct(), "first-pairs")
    links = written(confirm(near_first), "links")
    classes = connected_components(links, "a", "b")

    placed = shared.join(classes.withColumnRenamed("node", "id"), "id", "left")
    # Items may offer a key more than once, from several tasks.
    placed = placed.select("key", "id", *about, F.coalesce("component", "id").alias("class")).distinct()
    placed = _classes_apart(placed)
    if refine is not None:
        parts = written(refine(placed.select("id")), "parts")
        placed = placed.join(parts, "id").select(F.xxhash64("key", "part").alias("key"), "id", "about", "class")
        placed = _classes_apart(placed)
    one = placed.withColumnsRenamed({"id": "a", "about": "about_a", "class": "class_a"})
    other = placed.withColumnsRenamed({"id": "b", "about": "about_b", "class": "class_b", "key": "key_b"})
    apart = (F.col("a") < F.col("b")) & (F.col("class_a") != F.col("class_b")) & fits(F.col("about_a"), F.col("about_b"))
    rest = one.join(other, (F.col("key") == F.col("key_b")) & apart).select("a", "b").distinct()
    rest = written(rest.join(near_first, ["a", "b"], "left_anti"), "rest-pairs")
    return connected_components(links.unionByName(confirm(rest)), "a", "b")

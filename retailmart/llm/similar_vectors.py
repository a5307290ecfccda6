"""Links between vectors of the same label with a high cosine: an exact range join in a metric space.

Vectors of length one are near in angle exactly when they are near in distance,
so the triangle inequality applies. Each vector belongs to the cell of its
nearest pivot, and visits only those other cells that could hold a vector in
its reach. Vectors within half the reach of their pivot are all linked with
each other, so they are counted, not compared: a large group of near copies
costs no more than its size. Cells join independently, in blocks of bounded
size, and return one row per vector instead of the pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailmart.llm.links import rows_of, rows_without
from retailmart.operators.components import connected_components
from retailmart.operators.joins import lookup_join
from retailmart.session import written

MIN_COSINE = 0.93
# Vectors of one label for each pivot, and the most pivots, which are sent to every task.
CELL_ROWS = 1_024
MAX_PIVOTS = 256
# Larger cells are cut into blocks of about this many vectors.
BLOCK_ROWS = 2_048
# Rows of a block that are compared at once.
CHUNK_ROWS = 1_024
# Distances of equal vectors come out as up to 1e-8.
SLACK = 1e-6
_NO_ID = np.iinfo(np.int64).max
_CELL = ["label", "size", "region"]


def _unit(vectors: pa.Array) -> np.ndarray:
    """Vectors of equal size as rows of length one."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows**2).sum(axis=1, keepdims=True))


def regions_of(rows: np.ndarray, pivots: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """(own region, whether it is a core, other regions to visit) of each row.

    Region p holds the outer vectors of pivot p's cell, region len(pivots) + p
    its core. Of two regions that may share a link, the lower one's vectors
    visit the higher one. Without pivots, all rows lie in one region.
    """
    n = len(pivots)
    if not n:
        return np.zeros(len(rows), dtype=np.int64), np.zeros(len(rows), dtype=bool), [np.zeros(0, dtype=np.int64)] * len(rows)
    apart = np.sqrt(np.maximum(0, 2 - 2 * rows @ pivots.T))
    cell, nearest = apart.argmin(axis=1), apart.min(axis=1)
    core = nearest <= reach / 2 - SLACK
    higher = np.arange(n)[None, :] > cell[:, None]
    # A vector of another cell lies no farther from its own pivot than from this row's.
    outer = higher & ~core[:, None] & (apart <= nearest[:, None] + 2 * reach + SLACK)
    inner = (higher | ~core[:, None]) & (apart <= 1.5 * reach + SLACK)
    return np.where(core, cell + n, cell), core, [np.flatnonzero(v) for v in np.hstack([outer, inner])]


def _roots(linked: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that each row and column of a link matrix reaches inside it."""
    while True:
        b_next = np.minimum(b, np.where(linked, a[:, None], _NO_ID).min(axis=0))
        a_next = np.minimum(a, np.where(linked, b_next[None, :], _NO_ID).min(axis=1))
        if (a_next == a).all() and (b_next == b).all():
            return a, b
        a, b = a_next, b_next


def _linked(left: tuple, right: tuple, min_cosine: float, same: bool = False):
    """(ids, links, smallest ids reached) of the linked rows of two blocks of (ids, copies, vectors)."""
    linked = left[2] @ right[2].T >= min_cosine
    if same:
        np.fill_diagonal(linked, False)
    rows, columns = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
    if len(rows):
        linked = linked[np.ix_(rows, columns)]
        a, b = _roots(linked, left[0][rows], right[0][columns])
        yield left[0][rows], linked.astype(np.float64) @ right[1][columns], a
        if not same:
            yield right[0][columns], linked.T.astype(np.float64) @ left[1][rows], b


def _runs(batch: pa.RecordBatch):
    """Slices of a sorted batch that agree in block and visiting."""
    blocks, visiting = batch.column("block"), batch.column("visiting").to_numpy(zero_copy_only=False)
    changes = pc.not_equal(blocks.slice(1), blocks.slice(0, len(blocks) - 1)).to_numpy(zero_copy_only=False)
    cuts = [0, *(np.flatnonzero(changes | (visiting[1:] != visiting[:-1])) + 1).tolist(), len(blocks)]
    for start, end in zip(cuts, cuts[1:]):
        yield blocks[start].as_py(), bool(visiting[start]), batch.slice(start, end - start)


def _compared(batches, min_cosine: float):
    """Links in sorted blocks. A block's own rows come first and are held; those that visit it stream past."""
    name, held = None, []
    for batch in batches:
        found = []
        for block, visiting, run in _runs(batch) if batch.num_rows else ():
            if block != name:
                name, held = block, []
            columns = run.column("id").to_numpy(), run.column("copies").to_numpy().astype(np.float64), _unit(run.column("vector"))
            core = run.column("core")[0].as_py()
            for at in range(0, run.num_rows, CHUNK_ROWS):
                chunk = tuple(column[at : at + CHUNK_ROWS] for column in columns)
                if visiting or not core:
                    for part in held:
                        found.extend(_linked(part, chunk, min_cosine))
                if not visiting:
                    if not core:
                        found.extend(_linked(chunk, chunk, min_cosine, same=True))
                    held.append(chunk)
        if found:
            ids, links, roots = (np.concatenate(column) for column in zip(*found))
            yield pa.record_batch([pa.array(ids), pa.array(links.astype(np.int64)), pa.array(roots)], names=["id", "links", "root"])


def _single_rows(rows: DataFrame) -> DataFrame:
    """One row for each id; of rows that repeat one, the smallest label and vector stay."""
    repeated = rows.where("id IS NOT NULL").groupBy("id").count().where("count > 1").select("id")
    repeated = written(repeated, "repeated-ids")
    if repeated.isEmpty():
        return rows
    row = F.min(F.struct("label", "vector")).alias("row")
    single = rows_of(rows, repeated, "id").groupBy("id").agg(row).select("id", "row.*")
    return written(rows_without(rows, repeated, "id").unionByName(single), "single-rows")


def similar_vectors(embeddings: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label",
                    min_cosine: float = MIN_COSINE, cell_rows: int = CELL_ROWS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(vec_id, n_links, component_id, kept): every vector with its links and its class.

    Two vectors link when their labels are equal and not NULL, they have as
    many components, and their cosine is at least min_cosine, which is above 0.
    n_links counts the other vectors linked directly, component_id is the
    smallest id reachable by links, and kept tells whether it is the vector's own.
    Vectors that are NULL, empty, zero or hold a NULL or non-finite component link
    with nothing; so do those without an id. Rows that repeat an id count once.
    """
    rows = embeddings.select(F.col(vec_id).cast("long").alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    rows = _single_rows(rows)
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.coalesce(F.col("id").isNotNull() & F.col("label").isNotNull() & ~bad & F.exists("vector", lambda x: x != 0), F.lit(False))

    # Equal vectors are compared once, as the one with the smallest id.
    distinct = rows.where(usable).groupBy("label", "vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"))
    distinct = written(distinct.withColumn("size", F.size("vector")), "distinct-vectors")
    largest = distinct.groupBy("label", "size").count().agg(F.max("count")).first()[0] or 0
    links = _links(distinct, min(MAX_PIVOTS, -(-largest // cell_rows)), min_cosine, block_rows)
    classes = connected_components(links.where("root != id"), "id", "root")
    counted = links.groupBy("id").agg(F.sum("links").alias("links"))
    linked = distinct.select("id", "copies").join(counted, "id", "left").join(classes.withColumnRenamed("node", "id"), "id", "left")
    linked = written(linked.select("id", "copies", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                                   F.coalesce("component", "id").alias("component_id")), "linked-vectors")

    copied = distinct.where("copies > 1").select("label", "vector", F.col("id").alias("first"))
    copies = rows.where(usable).join(copied, ["label", "vector"]).select("id", "first")
    copies = copies.join(linked.drop("copies").withColumnRenamed("id", "first"), "first").drop("first")
    alone = rows.where(~usable).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    every = linked.where("copies = 1").drop("copies").unionByName(copies).unionByName(alone)
    return every.select(F.col("id").alias("vec_id"), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def _links(distinct: DataFrame, n_pivots: int, min_cosine: float, block_rows: int) -> DataFrame:
    """(id, links, root): parts of the number of links of each vector, with a smaller or equal id reached by them."""
    reach = float(np.sqrt(2 - 2 * min_cosine))
    sample = distinct.orderBy(F.xxhash64("id"), "id").limit(n_pivots).select("size", "vector").collect()
    pivots = {size: _unit(pa.array([r["vector"] for r in sample if r["size"] == size])) for size in {r["size"] for r in sample}}

    def deal(batches):
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes):
                some = batch.filter(pa.array(sizes == size))
                region, core, visits = regions_of(_unit(some.column("vector")), pivots.get(size, ()), reach)
                yield pa.record_batch([*some.columns, pa.array(region), pa.array(core), pa.array(visits, pa.list_(pa.int64()))],
                                      names=[*some.schema.names, "region", "core", "visits"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in distinct.schema)
    schema += ", region long, core boolean, visits array<long>"
    dealt = written(distinct.mapInArrow(deal, schema), "dealt-vectors")
    cells = dealt.groupBy(*_CELL).agg(F.count(F.lit(1)).alias("rows"), F.sum("copies").alias("all_copies"), F.min("id").alias("root"))
    cells = written(cells.withColumn("slices", F.ceil(F.col("rows") / block_rows).cast("int")), "cells")

    core = lookup_join(dealt.where("core").select("id", "copies", *_CELL), cells, _CELL)
    core = core.select("id", (F.col("all_copies") - F.col("copies")).alias("links"), "root")

    sent = dealt.select("id", "copies", "vector", "label", "size", "core", F.col("region").alias("own"),
                        F.explode(F.concat(F.array("region"), "visits")).alias("region"))
    sent = lookup_join(sent, cells.select(*_CELL, "slices"), _CELL).where("slices IS NOT NULL")
    home, at_home = F.pmod(F.xxhash64("id"), F.col("slices")).cast("int"), F.col("own") == F.col("region")
    # At home, a vector visits the blocks behind its own; those of a core need no comparison.
    first = F.when(at_home, home).otherwise(0)
    last = F.when(at_home & F.col("core"), home).otherwise(F.col("slices") - 1)
    sent = sent.withColumn("home", F.when(at_home, home)).withColumn("slice", F.explode(F.sequence(first, last)))
    visiting = F.when(F.col("home").eqNullSafe(F.col("slice")), 0).otherwise(1)
    blocks = sent.select(F.concat_ws(":", "region", "slice", "size", "label").alias("block"), visiting.alias("visiting"),
                         "id", "copies", "vector", "core")
    blocks = blocks.repartition("block").sortWithinPartitions("block", "visiting")
    near = blocks.mapInArrow(lambda batches: _compared(batches, min_cosine), "id long, links long, root long")
    return written(near.unionByName(core), "links")

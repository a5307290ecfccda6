"""Exact search for the highest inner products, over M-trees searched best first.

One more coordinate gives all vectors the same length, so the highest inner
product with a query is the smallest Euclidean distance to it, and metric
pruning applies. Vectors are dealt to the nearest of some sampled pivots; runs
of at most TREE_ROWS of them become M-trees of two levels: pages with a routing
vector and a covering radius, whose entries know their distance to it. A block
of queries visits each page in the order of its smallest possible distance and
leaves out pages and entries that the stored distances rule out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailmart.session import written

PIVOTS = 64
TREE_ROWS = 4_096
PAGE_ROWS = 64
QUERY_BLOCK = 1_024


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


class Space:
    """Distances between vectors that a further coordinate has brought to one length."""

    def __init__(self, longest: float):
        self.square = float(longest)
        # Sums of doubles are exact up to here; longer vectors are multiplied as integers.
        self.exact = np.float64 if self.square < 2**52 else np.int64
        self.slack = 1e-6 * (1 + self.square**0.5)

    def lift(self, vectors: np.ndarray) -> np.ndarray:
        vectors = vectors.astype(np.float64)
        rest = np.maximum(0, self.square - (vectors**2).sum(axis=1))
        return np.column_stack([vectors, np.sqrt(rest)])

    def between(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Distances of lifted vectors."""
        squares = (a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1)[None, :] - 2 * a @ b.T
        return np.sqrt(np.maximum(0, squares))


def pages_of(vectors: np.ndarray, space: Space) -> tuple[np.ndarray, np.ndarray]:
    """(routing rows, page of each row) of one tree."""
    routers = np.arange(0, len(vectors), PAGE_ROWS)
    lifted = space.lift(vectors)
    return routers, space.between(lifted, lifted[routers]).argmin(axis=1)


def search(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, space: Space,
           k: int, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query row, id, score): up to k best vectors of one tree for each query, none below its score in `least`."""
    routers, page = pages_of(vectors, space)
    lifted = space.lift(vectors)
    flat = np.column_stack([queries.astype(np.float64), np.zeros(len(queries))])
    length = (flat**2).sum(axis=1)
    members = [np.flatnonzero(page == p) for p in range(len(routers))]
    own = [np.sqrt(((lifted[m] - lifted[r]) ** 2).sum(axis=1)) for m, r in zip(members, routers)]
    radius = np.array([d.max(initial=0) for d in own])
    apart = space.between(flat, lifted[routers])
    nearest = apart - radius
    scores = np.full((len(queries), k), np.iinfo(np.int64).min)
    found = np.full((len(queries), k), np.iinfo(np.int64).max)
    exact_queries, exact_vectors = queries.astype(space.exact), vectors.astype(space.exact)
    alive = np.arange(len(queries))
    while len(alive):
        worst = np.maximum(scores[alive, -1], least[alive]).astype(np.float64)
        reach = np.sqrt(np.maximum(0, length[alive] + space.square - 2 * worst)) + space.slack
        choice = nearest[alive].argmin(axis=1)
        live = nearest[alive, choice] <= reach
        alive, choice, reach = alive[live], choice[live], reach[live]
        for p in np.unique(choice):
            here = choice == p
            rows = alive[here]
            near = np.abs(apart[rows, p][:, None] - own[p][None, :]) <= reach[here][:, None]
            entries = members[p][near.any(axis=0)]
            nearest[rows, p] = np.inf
            if len(entries):
                new = (exact_queries[rows] @ exact_vectors[entries].T).astype(np.int64)
                names = np.broadcast_to(ids[entries], new.shape)
                hidden = (names == query_ids[rows][:, None]) | (new < least[rows][:, None])
                new = np.where(hidden, np.iinfo(np.int64).min, new)
                names = np.where(hidden, np.iinfo(np.int64).max, names)
                new, names = np.hstack([scores[rows], new]), np.hstack([found[rows], names])
                best = np.lexsort((names, -(new + 1)), axis=1)[:, :k]
                scores[rows] = np.take_along_axis(new, best, axis=1)
                found[rows] = np.take_along_axis(names, best, axis=1)
    row, place = np.nonzero(found != np.iinfo(np.int64).max)
    return row, found[row, place], scores[row, place]


def highest_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k highest inner products with the vectors.

    Both tables have columns (id long, vector array<long>); ids are not NULL.
    Vectors are compared with those of as many components; a vector with the
    query's own id is left out. Equal scores rank by the smaller id, and rows
    that repeat an id and vector count once. Queries without any vector to
    compare return no row, as do empty tables.
    """
    vectors = written(vectors.distinct().withColumn("size", F.size("vector")), "vectors")
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    longest = {r["size"]: r["m"] for r in vectors.where("size > 0").groupBy("size").agg(F.max(squares).alias("m")).collect()}
    results = None
    for size, most in sorted(longest.items()):
        found = _search_size(vectors.where(F.col("size") == size), queries.where(F.size("vector") == size), Space(most), k)
        results = found if results is None else results.unionByName(found)
    if results is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = results.dropDuplicates(["query_id", "vec_id", "score"]).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _search_size(vectors: DataFrame, queries: DataFrame, space: Space, k: int) -> DataFrame:
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).select("id", "vector").collect()
    pivots = np.array([r["vector"] for r in sample], dtype=np.int64)
    pivot_ids = np.array([r["id"] for r in sample], dtype=np.int64)

    def deal(batches):
        lifted = space.lift(pivots)
        for batch in batches:
            if batch.num_rows:
                apart = space.between(space.lift(_matrix(batch.column("vector"))), lifted)
                yield pa.record_batch([*batch.columns, pa.array(apart.argmin(axis=1)), pa.array(apart.min(axis=1))],
                                      names=["id", "vector", "pivot", "apart"])

    def grow(batches):
        """Runs of rows in order of pivot and distance, one tree each."""
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            waiting.append(batch)
            while sum(b.num_rows for b in waiting) >= TREE_ROWS:
                table = pa.Table.from_batches(waiting).combine_chunks()
                yield _tree(table.slice(0, TREE_ROWS))
                waiting = table.slice(TREE_ROWS).to_batches()
        table = pa.Table.from_batches(waiting) if waiting else None
        if table is not None and table.num_rows:
            yield _tree(table.combine_chunks())

    def _tree(table: pa.Table) -> pa.RecordBatch:
        columns = [table.column("id").to_numpy(), _matrix(table.column("vector").combine_chunks()).ravel()]
        return pa.record_batch([pa.array([c.tolist()], pa.list_(pa.int64())) for c in columns], names=["ids", "vectors"])

    dealt = vectors.select("id", "vector").mapInArrow(deal, "id long, vector array<long>, pivot long, apart double")
    trees = dealt.repartitionByRange("pivot", "apart", "id").sortWithinPartitions("pivot", "apart", "id")
    trees = written(trees.select("id", "vector").mapInArrow(grow, "ids array<long>, vectors array<long>"), "trees")

    # Queries travel in blocks of bounded size, and each block meets each tree once.
    queries = written(queries.select("id", "vector").distinct(), "queries")
    blocks = max(1, queries.count() // QUERY_BLOCK)
    asked = queries.groupBy(F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"))
    asked = asked.agg(F.collect_list(F.struct("id", "vector")).alias("queries")).select("queries")

    def visit(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                asked = batch.column("queries")[row].values
                query_ids, wanted = asked.field("id").to_numpy(), _matrix(asked.field("vector"))
                ids = batch.column("ids")[row].values.to_numpy()
                held = batch.column("vectors")[row].values.to_numpy().reshape(len(ids), -1)
                # Scores with the pivots bound every query's k-th best from below before any tree is opened.
                first = (wanted.astype(space.exact) @ pivots.T.astype(space.exact)).astype(np.int64)
                first = np.where(pivot_ids[None, :] == query_ids[:, None], np.iinfo(np.int64).min + 1, first)
                least = np.sort(first, axis=1)[:, -k] if len(pivots) >= k else np.full(len(wanted), np.iinfo(np.int64).min + 1)
                found, vec_ids, scores = search(wanted, query_ids, held, ids, space, k, least)
                yield pa.record_batch([pa.array(query_ids[found]), pa.array(vec_ids), pa.array(scores)],
                                      names=["query_id", "vec_id", "score"])

    return trees.crossJoin(asked).mapInArrow(visit, "query_id long, vec_id long, score long")


def whole_numbers(embeddings: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", scale: int = 256) -> DataFrame:
    """(id, vector): components as floor(scale * x); vectors that are NULL or hold a NULL or non-finite one are left out."""
    bad = F.exists(embedding, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = embeddings.where(F.col(vec_id).isNotNull() & F.col(embedding).isNotNull() & ~bad)
    return rows.select(F.col(vec_id).cast("long").alias("id"),
                       F.transform(embedding, lambda x: F.floor(scale * x.cast("double"))).alias("vector"))

"""Near-duplicate documents by exact Jaccard similarity of their word shingles.

Similar sets share a shingle among the first few of each, under any total order
of all shingles. The first order puts rare shingles first, so that a passage
that many documents hold proposes pairs only where it fills nearly all of them.
How often shingles occur is counted in a table of fixed size; shingles that meet
in one counter cost some candidates, but lose none. Candidates must then agree
under further orders, and those that pass every order are compared by their
full sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailmart.llm.links import link_classes, rows_of, rows_without
from retailmart.llm.words import gram_hashes, mix, range_hashes, split_batches, word_hashes
from retailmart.session import written

SHINGLE_WORDS = 5
MIN_PERCENT = 80
# Seeds of the orders that candidates must agree under. There, similar sets must have one
# in SHARED_PART of their shingles in common among those that come first.
ORDERS = (1, 2)
SHARED_PART = 20
# Counters of shingles, and how many of them travel in one row.
COUNTERS = 1 << 20
ROW_COUNTERS = 1 << 12


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text; a text of fewer words is one shingle."""
    words, bounds = word_hashes(texts, lower=True)
    grams = gram_hashes(words, size)
    for start, end in zip(bounds[:-1], bounds[1:]):
        if end - start >= size:
            yield np.unique(grams[start : end - size + 1])
        else:
            yield range_hashes(words, np.array([start]), np.array([end]))[: end - start]


def counter_of(shingles: np.ndarray) -> np.ndarray:
    return (mix(shingles, 9) % np.uint64(COUNTERS)).astype(np.int64)


def frequency_levels(texts: DataFrame, shingle_words: int) -> np.ndarray:
    """How often the shingles of each counter occur in all texts, in steps of an eighth of a power of two.

    Every task sends one table of COUNTERS numbers, and the result has one byte
    for each, however many texts there are.
    """

    def count(batches):
        counts = np.zeros(COUNTERS, dtype=np.int64)
        for batch in split_batches(batches, "text"):
            sets = list(shingle_sets(batch.column("text"), shingle_words))
            counts += np.bincount(counter_of(np.concatenate(sets)), minlength=COUNTERS)
        rows = counts.reshape(-1, ROW_COUNTERS)
        used = np.flatnonzero(rows.any(axis=1))
        yield pa.record_batch([pa.array(used), pa.array([rows[i].tobytes() for i in used], pa.binary())], names=["row", "counts"])

    def add(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for row, counts in zip(batch.column("row").to_pylist(), batch.column("counts").to_pylist()):
                sums[row] = sums.get(row, 0) + np.frombuffer(counts, dtype=np.int64)
        levels = [np.minimum(255, 8 * np.log2(1 + s)).astype(np.uint8).tobytes() for s in sums.values()]
        yield pa.record_batch([pa.array(list(sums), pa.int64()), pa.array(levels, pa.binary())], names=["row", "levels"])

    schema = "row long, {} binary"
    summed = texts.select("text").mapInArrow(count, schema.format("counts")).repartition("row")
    levels = np.zeros((COUNTERS // ROW_COUNTERS, ROW_COUNTERS), dtype=np.uint8)
    for row, found in summed.mapInArrow(add, schema.format("levels")).collect():
        levels[row] = np.frombuffer(found, dtype=np.uint8)
    return levels.ravel()


def rarest(shingles: np.ndarray, levels: np.ndarray, percent: int) -> np.ndarray:
    """The shingles that come first when rare ones lead, in order, as many as similar sets share one of."""
    rank = (levels[counter_of(shingles)].astype(np.uint64) << np.uint64(56)) | (mix(shingles, 8) >> np.uint64(8))
    n = len(shingles)
    return shingles[np.argsort(rank, kind="stable")[: n - -(-n * percent // 100) + 1]]


def prefix(shingles: np.ndarray, order: int, percent: int) -> np.ndarray:
    """The shingles that come first under an order, as many as similar sets share a given part of."""
    n = len(shingles)
    size = n - -(-n * percent // 100) + shared_in_prefix(n)
    rank = mix(shingles, order)
    return np.partition(rank, size - 1)[:size] if size < n else rank


def shared_in_prefix(n: int) -> int:
    """How many shingles a set of n must share with a similar one among those that come first."""
    return -(-n // SHARED_PART)


def _lists(values: pa.Array | np.ndarray, sizes: list[int]) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()), values)


def similar_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                      shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id): every document with its class of near-duplicates.

    Documents are linked when 100 * intersection >= min_percent * union of
    their distinct lower-cased word shingles; component_id is the smallest id
    reachable over links. A document with fewer words than a shingle counts as
    one shingle. NULL and wordless texts have no shingles and no links, and are
    their own component. Rows without an id are returned with a NULL component;
    rows that repeat an id count as one document. Other columns are ignored.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def describe(batches):
        for batch in split_batches(batches, "text"):
            sets = list(shingle_sets(batch.column("text"), shingle_words))
            keys = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(keys, pa.binary())],
                names=["doc_id", "n_shingles", "set_key"],
            )

    def sets_of(texts: DataFrame, choose: Callable[[np.ndarray], list[np.ndarray]]) -> DataFrame:
        """(id, n, sets): the size of each document's set, and the chosen parts of it."""

        def lists(batches):
            for batch in split_batches(batches, "text"):
                sets = list(shingle_sets(batch.column("text"), shingle_words))
                chosen = [choose(s) if len(s) else [] for s in sets]
                parts = [part for parts in chosen for part in parts]
                values = np.concatenate([np.zeros(0, np.uint64), *parts]).view(np.int64)
                found = _lists(_lists(pa.array(values), [len(part) for part in parts]), [len(parts) for parts in chosen])
                yield pa.record_batch([batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), found],
                                      names=["id", "n", "sets"])

        return texts.mapInArrow(lists, f"id {id_type}, n long, sets array<array<long>>")

    described = written(docs.mapInArrow(describe, f"doc_id {id_type}, n_shingles long, set_key binary"), "shingles")
    # Equal sets are one item from here on, named by their smallest document.
    sets = described.where("set_key IS NOT NULL AND doc_id IS NOT NULL").select("set_key", "doc_id")
    items = written(sets.groupBy("set_key").agg(F.min("doc_id").alias("id"), F.count(F.lit(1)).alias("copies")), "sets")
    copied = sets.join(items.where("copies > 1"), "set_key").where("doc_id != id").select("doc_id").distinct()
    texts = rows_without(docs.where("doc_id IS NOT NULL"), written(copied, "copies"), "doc_id")
    levels = frequency_levels(texts, shingle_words)
    first = sets_of(texts, lambda s: [rarest(s, levels, min_percent)])
    keys = first.select("id", "n", F.posexplode(F.get("sets", F.lit(0))).alias("place", "key"))
    keys = keys.select("key", "id", (F.shiftleft("n", 32) + F.col("place")).alias("about"))

    def fits(a: Column, b: Column) -> Column:
        """Whether sets are large enough to be similar when the shingle is the first that they share."""
        (n_a, place_a), (n_b, place_b) = ((F.shiftright(x, 32), x.bitwiseAND(0xFFFFFFFF)) for x in (a, b))
        return (100 + min_percent) * F.least(n_a - place_a, n_b - place_b) >= min_percent * (n_a + n_b)

    def beside(pairs: DataFrame, choose: Callable[[np.ndarray], list[np.ndarray]]) -> DataFrame:
        """The pairs with the set sizes and chosen parts of both documents, as n_a, n_b, sets_a and sets_b."""
        ids = written(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "paired-ids")
        chosen = written(sets_of(rows_of(docs, ids, "doc_id"), choose), "paired-sets")
        for side in ("a", "b"):
            pairs = pairs.join(chosen.withColumnsRenamed({"id": side, "n": f"n_{side}", "sets": f"sets_{side}"}), side)
        return pairs

    def common(i: int) -> Column:
        return F.size(F.array_intersect(F.get("sets_a", F.lit(i)), F.get("sets_b", F.lit(i))))

    def confirm(pairs: DataFrame) -> DataFrame:
        chosen = beside(pairs, lambda s: [prefix(s, order, min_percent) for order in ORDERS])
        needed = F.ceil(F.least("n_a", "n_b") / SHARED_PART)
        for i in range(len(ORDERS)):
            chosen = chosen.where(common(i) >= needed)
        agreed = written(chosen.select("a", "b"), "agreed-pairs")
        both = common(0)
        return beside(agreed, lambda s: [s]).where(100 * both >= min_percent * (F.col("n_a") + F.col("n_b") - both)).select("a", "b")

    classes = link_classes(keys, confirm, fits)
    items = items.join(classes.withColumnRenamed("node", "id"), "id", "left")
    items = items.select("set_key", F.coalesce("component", "id").alias("component_id"))
    found = described.select("doc_id", "n_shingles", "set_key").join(items, "set_key", "left")
    alone = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return found.select("doc_id", "n_shingles", alone.alias("component_id"))

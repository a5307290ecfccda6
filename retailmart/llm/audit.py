"""How text filters overlap: what each removes in every order, kept current while files arrive.

Documents arrive as a stream. Each text is known by its digest, and a state
table holds the document with the smallest id for every text seen so far. When
a smaller id arrives, the counters of its part and of the part that held the
text before are corrected, so that after any number of micro-batches they
count what one pass over all documents would.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailmart.llm.rules import SPACE
from retailmart.session import ensure_checkpoint_dir, new_run_dir, written
from retailmart.sources import files as fs

# Filters in the order of their letters, by condition to fail; the last one also needs the other documents.
FILTERS = {
    "A": "n_words < 200",
    "B": "100 * n_distinct < 50 * n_words",
    "C": "100 * n_capitals > 2 * n_chars",
    "D": "has_symbol",
    "E": "text of a smaller id",
}
REPEATED = 1 << (len(FILTERS) - 1)
# Micro-batches that the files present at the start are dealt into; each reads the state table once.
BATCHES = 8
_COUNTED = ["part", "mask", "good", "toxic"]


def failed_filters(text: Column) -> list[dict[str, Column]]:
    """Steps of columns that lead from a text to `mask`: one bit for each filter it fails on its own."""
    words = F.array_remove(F.split(text, SPACE + "+"), "")
    capitals = F.char_length(text) - F.char_length(F.regexp_replace(text, "[A-Z]+", ""))
    bits = [f"IF({rule}, {1 << i}, 0)" for i, rule in enumerate(list(FILTERS.values())[:-1])]
    return [
        {"words": words},
        {"n_words": F.size("words"), "n_distinct": F.size(F.array_distinct("words")), "n_chars": F.char_length(text),
         "n_capitals": capitals, "has_symbol": text.rlike(r"[#$%&*|]")},
        {"mask": F.expr(" + ".join(bits))},
    ]


def measured(docs: DataFrame) -> DataFrame:
    """(doc_id, part, key, mask) of documents; key is a digest of the text."""
    rows = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    for step in failed_filters(F.col("text")):
        rows = rows.withColumns(step)
    return rows.select("doc_id", "part", F.unhex(F.sha2("text", 256)).alias("key"), "mask")


def _changes(rows: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """(key, new, old): texts whose document with the smallest id is new, and the one it replaces."""
    # Documents without an id come after all others.
    holder = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", *_COUNTED)
    known = rows.select("key", holder.alias("new"), F.lit(None).cast(rows.select(holder.alias("h")).schema["h"].dataType).alias("old"))
    if earlier is not None:
        known = known.unionByName(earlier.select("key", F.lit(None).alias("new"), F.col("new").alias("old")))
    best = known.groupBy("key").agg(F.min("new").alias("new"), F.min("old").alias("old"))
    return best.where("new IS NOT NULL AND (old IS NULL OR struct(new.unnamed, new.doc_id) < struct(old.unnamed, old.doc_id))")


def _count_batch(spark: SparkSession, root: str, labels: DataFrame, batch: DataFrame, number: int) -> None:
    """Add one micro-batch to the tables under root. A repeated batch replaces what it wrote before."""
    def table(name: str) -> str:
        return f"{root}/{name}/batch={number}"

    measured(batch).write.mode("overwrite").parquet(table("rows"))
    rows = spark.read.parquet(table("rows")).join(labels, "doc_id", "left").fillna(False, ["good", "toxic"])
    holders = [f"{root}/holders/batch={n}" for n in range(number)]
    earlier = spark.read.parquet(*holders) if holders else None
    _changes(rows, earlier).write.mode("overwrite").parquet(table("holders"))

    changed = spark.read.parquet(table("holders"))

    def counted(holder: str, first: int) -> DataFrame:
        """Holders of a text count as its first document, those replaced no longer do."""
        held = changed.where(f"{holder} IS NOT NULL").select(f"{holder}.*")
        as_first = held.select(*_COUNTED, F.lit(first).alias("n"))
        return as_first.unionByName(held.withColumn("mask", F.col("mask") + REPEATED).select(*_COUNTED, F.lit(-first).alias("n")))

    # All documents count as repeats at first; only holders differ, so no document is matched with its copies.
    every = rows.withColumn("mask", F.col("mask") + REPEATED).select(*_COUNTED, F.lit(1).alias("n"))
    changes = every.unionByName(counted("new", 1)).unionByName(counted("old", -1))
    changes.groupBy(*_COUNTED).agg(F.sum("n").alias("n")).write.mode("overwrite").parquet(table("counters"))


def count_arrivals(spark: SparkSession, documents: str, labels: DataFrame, root: str, batches: int = BATCHES) -> DataFrame:
    """(part, mask, n, good, toxic): documents by the filters they fail, after taking all files not taken before.

    documents: a Parquet folder or file with doc_id, text and source. root keeps
    the progress, state and counters; a later call with it goes on from there.
    """
    schema = spark.read.parquet(documents).schema
    flags = [F.coalesce(F.max(F.col(c) == 1), F.lit(False)).alias(n) for c, n in (("quality", "good"), ("toxic", "toxic"))]
    labels = written(labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(*flags), "labels")
    files = -(-fs.count_files(spark, documents) // batches)
    # A stream takes a single file only by a pattern; this one matches nothing but the path itself.
    pattern = f"{documents.rstrip('/')[:-1]}[{documents.rstrip('/')[-1]}]"
    arriving = spark.readStream.schema(schema).option("maxFilesPerTrigger", max(1, files)).parquet(pattern)
    arriving = arriving.select("doc_id", "text", "source")
    query = arriving.writeStream.foreachBatch(lambda batch, number: _count_batch(spark, root, labels, batch, number))
    query = query.option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()
    counters = spark.read.parquet(f"{root}/counters").groupBy("part", "mask")
    return counters.agg(F.sum("n").alias("n"), F.sum(F.when(F.col("good"), F.col("n")).otherwise(0)).alias("good"),
                        F.sum(F.when(F.col("toxic"), F.col("n")).otherwise(0)).alias("toxic")).where("n > 0")


def filter_orders(counters: DataFrame) -> DataFrame:
    """One row for each part, order of the filters and step, from (part, mask, n, good, toxic).

    kept, removed, redundant (failing the step's filter, but removed earlier),
    unique_fails (failing it alone), good_lost and toxic_lost count documents;
    shapley sums what the filter removes over all orders.
    """
    bit = {letter: 1 << i for i, letter in enumerate(FILTERS)}
    steps = [(f"'{''.join(order)}'", i + 1, bit[order[i]], sum(bit[x] for x in order[:i]))
             for order in permutations(FILTERS) for i in range(len(order))]
    table = ", ".join(f"({', '.join(map(str, step))})" for step in steps)
    parts = counters.groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("masks"))
    rows = parts.select("part", "masks", F.expr(f"inline(array({table})) AS (filter_order, step, bit, before)"))

    def total(value: str, condition: str) -> Column:
        return F.expr(f"aggregate(masks, 0L, (total, m) -> total + IF({condition}, {value}, 0L))")

    removed = "(m.mask & before) = 0 AND (m.mask & bit) != 0"
    return rows.select(
        "part", "filter_order", "step",
        total("m.n", "(m.mask & (before | bit)) = 0").alias("kept"),
        total("m.n", removed).alias("removed"),
        total("m.n", "(m.mask & before) != 0 AND (m.mask & bit) != 0").alias("redundant"),
        total("m.n", "m.mask = bit").alias("unique_fails"),
        total("m.good", removed).alias("good_lost"),
        total("m.toxic", removed).alias("toxic_lost"),
        # Of the filters that a document fails, each comes first in the same share of all orders.
        total(f"m.n * ({len(steps) // len(FILTERS)} div bit_count(m.mask))", "(m.mask & bit) != 0").alias("shapley"),
    )


def filter_interactions(spark: SparkSession, documents: str, labels: DataFrame, batches: int = BATCHES) -> DataFrame:
    """filter_orders over all documents of a Parquet folder or file.

    labels: (doc_id, quality, toxic); NULL or missing ones count as neither good
    nor toxic. NULL texts and sources are empty. Of rows that repeat an id and
    its text, the first counts as a document and the others as its repeats.
    Without documents there are no rows.
    """
    ensure_checkpoint_dir(spark)
    return filter_orders(count_arrivals(spark, documents, labels, new_run_dir(spark, "filter-audit"), batches))

"""Mixing sources to target weights by weighted fair queueing.

Each source's documents queue in a shuffled order, once more in a second round
for sources that must repeat. A document's virtual finish time is the words its
source has queued up to and including it, divided by the source's target, so
all sources advance in step. The mix is all documents by finish time, cut where
the total budget is spent.

Running totals never bring a source, or the corpus, into one task: rows are
dealt into slices by their sort key, slices are summed first, and only rows of
one slice are ordered together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailmart.session import written

WEIGHTS = (5, 2, 1)
BUDGET_PERCENT = 150
MAX_ROUNDS = 2
# Rows that one slice of a running total holds on average.
SLICE_ROWS = 20_000
WORDS = r"[^\x20\x09-\x0D]+"


def targets(sizes: list[tuple[str | None, int]], weights=WEIGHTS, budget_percent: int = BUDGET_PERCENT,
            most: int = MAX_ROUNDS) -> list[tuple[str | None, float]]:
    """Words to take of each source. Sources count in code point order, NULL last, weights repeating.

    A target stops at `most` times the source's size, and the excess is shared
    by weight among the others until no target is above.
    """
    ordered = sorted(sizes, key=lambda s: (s[0] is None, s[0] or ""))
    weight = {s: weights[i % len(weights)] for i, (s, _) in enumerate(ordered)}
    size = dict(ordered)
    budget = sum(size.values()) * budget_percent / 100
    found: dict[str | None, float] = {}
    while len(found) < len(ordered):
        left = budget - sum(found.values())
        open_weight = sum(weight[s] for s in size if s not in found)
        share = {s: left * weight[s] / open_weight for s in size if s not in found}
        full = [s for s, t in share.items() if t > most * size[s]]
        found.update({s: float(most * size[s]) for s in full} if full else share)
    return [(s, found[s]) for s, _ in ordered]


def running_total(rows: DataFrame, value: str, group: list[str], slice_: Column, order: list[str], name: str) -> DataFrame:
    """rows with the total of `value` up to and including each row, within `group`, by slice and then `order`."""
    rows = rows.withColumn("_slice", slice_)
    sums = rows.groupBy(*group, "_slice").agg(F.sum(value).alias("_sum"))
    before = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(*group, "_slice", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy(*group, "_slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_within", F.sum(value).over(within)).join(sums, [*group, "_slice"])
    return rows.withColumn(name, F.col("_before") + F.col("_within")).drop("_slice", "_before", "_within")


def mixed(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", seed: int = 1,
          weights=WEIGHTS, budget_percent: int = BUDGET_PERCENT) -> DataFrame:
    """docs with the columns size, source_size, target, rounds and taken.

    `rounds` is how often the mix holds the document, and taken = rounds * size
    its words. The order within a source is a hash of seed, id and size, so
    reruns agree. Documents without words have size 0 and are in no round.
    Rows that repeat id and size queue together, so all or none are taken.
    Existing columns of these names are replaced.
    """
    added = ("size", "source_size", "target", "rounds", "taken")
    kept = [c for c in docs.columns if c not in added]
    place = F.xxhash64(F.lit(seed), F.col(doc_id), F.col("size"))
    sized = docs.select(*kept, F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long").alias("size"))
    queued = sized.select(F.struct(F.col(source).alias("name")).alias("source"), "size", place.alias("place"))
    queued = written(queued.groupBy("source", "place").agg(F.sum("size").alias("size")), "queue")
    sizes = queued.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect()
    spark, schema = docs.sparkSession, "name string, source_size long, target double"
    by_name = {r["source"]["name"]: r["size"] for r in sizes}
    shares = [(s, by_name[s], t) for s, t in targets(list(by_name.items()), weights, budget_percent)]
    shares = spark.createDataFrame(shares, schema).select(F.struct("name").alias("source"), "source_size", "target")
    slices = max(1, sum(r["n"] for r in sizes) // SLICE_ROWS)

    queued = queued.where("size > 0").join(shares, "source")
    part = F.floor(F.shiftright("place", 32) / ((1 << 32) / slices)).cast("long")
    queued = running_total(queued, "size", ["source"], part, ["place"], "queued")
    queued = queued.select("*", F.explode(F.sequence(F.lit(0), F.lit(MAX_ROUNDS - 1))).alias("round"))
    finish = (F.col("queued") + F.col("round") * F.col("source_size")) / F.col("target")
    queued = queued.where("target > 0").select("source", "place", "round", "size", finish.alias("finish"))
    # All sources reach their targets at time 1; what follows in a source's queue is far beyond the budget.
    queued = running_total(queued.withColumn("all", F.lit(0)), "size", ["all"],
                           F.floor(F.col("finish") * slices).cast("long"), ["finish", "source", "round", "place"], "total")
    budget = sum(r[2] for r in shares.collect())
    taken = queued.where(F.col("total") <= F.lit(budget)).groupBy("source", "round")
    # Within a source and round the mix holds the documents up to one place in the shuffled order.
    cuts = taken.agg(F.max("place").alias("cut")).groupBy("source").agg(F.collect_list("cut").alias("cuts"))
    shares = written(shares.join(cuts, "source", "left").withColumnRenamed("source", "__source"), "mix-cuts")
    rows = sized.withColumn("__place", place).join(shares, F.struct(F.col(source).alias("name")) == F.col("__source"), "left")
    rounds = F.size(F.filter(F.coalesce("cuts", F.array().cast("array<long>")), lambda cut: cut >= F.col("__place")))
    rounds = F.when(F.col("size") > 0, rounds).otherwise(0)
    return rows.select(*kept, "size", "source_size", "target", rounds.alias("rounds"), (rounds * F.col("size")).alias("taken"))

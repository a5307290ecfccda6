"""The prefix trie of conversations: what they share from their first turn on.

A node stands for one sequence of first turns, and its members are all
conversations that start with it. The trie is peeled from its deepest shared
level up: at each level, nodes found below lose their last turn, meet the
conversations that end here, and are grouped by the turns that are left. So
every node is found and summed up in one go, and a turn that many
conversations start with is aggregated before anything is shuffled.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailmart.llm.rules import SPACE
from retailmart.session import new_run_dir, written

NO_ENDS = hashlib.sha256(b"").hexdigest()
_NODE = ["conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, path, words): a digest of each turn and its number of words, in order of `turn`, NULL first."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    # The role's digest has a fixed length, so different turns never give the same text to digest.
    digest = F.unhex(F.md5(F.concat(F.md5(role), text)))
    words = F.size(F.array_remove(F.split(text, SPACE + "+"), "")).cast("long")
    rows = turns.select("conv_id", F.struct("turn", digest.alias("digest"), words.alias("words")).alias("said"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(None).alias("said")))
    said = rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    return said.select("conv_id", F.col("said.digest").alias("path"), F.col("said.words").alias("words"))


def ended_conversations(paths: DataFrame) -> DataFrame:
    """(path, words, conv_id, n_convs, ends_sha256): equal conversations as one row, with a digest of their ids.

    The digest reads ids in ascending order; they stream past it, so equal
    conversations may be any number.
    """
    def digest(batches):
        last = None
        for batch in batches:
            ends, ids = batch.column("end").to_pylist(), batch.column("conv_id").to_pylist()
            rows = []
            for at, (end, conv) in enumerate(zip(ends, ids)):
                if last is None or last["end"] != end:
                    if last is not None:
                        rows.append(last)
                    last = {"end": end, "path": batch.column("path")[at].as_py(), "words": batch.column("words")[at].as_py(),
                            "conv_id": conv, "n_convs": 1, "digest": hashlib.sha256(str(conv).encode())}
                else:
                    last["digest"].update(f",{conv}".encode())
                    last["n_convs"] += 1
            yield table(rows)
        yield table([last] if last else [])

    def table(rows):
        rows = [{**row, "ends_sha256": row["digest"].hexdigest()} for row in rows]
        return pa.RecordBatch.from_pylist(rows, schema=schema)

    schema = pa.schema([("path", pa.list_(pa.binary())), ("words", pa.list_(pa.int64())), ("conv_id", pa.int64()),
                        ("n_convs", pa.int64()), ("ends_sha256", pa.string())])
    end = F.sha2(F.array_join(F.transform("path", lambda turn: F.hex(turn)), ""), 256)
    rows = paths.select(end.alias("end"), "path", "words", F.col("conv_id").cast("long").alias("conv_id"))
    rows = rows.repartition("end").sortWithinPartitions("end", "conv_id")
    return rows.mapInArrow(digest, "path array<binary>, words array<long>, conv_id long, n_convs long, ends_sha256 string")


def shared_depth(ended: DataFrame) -> int:
    """A depth below which different conversations share no turn, less than twice the deepest that some share."""
    steps = F.transform(F.sequence(F.lit(0), F.floor(F.log2(F.size("path"))).cast("int")), lambda i: F.pow(F.lit(2), i).cast("int"))
    starts = ended.where(F.size("path") > 0).select("path", F.explode(steps).alias("depth"))
    shared = starts.groupBy("depth", F.slice("path", 1, F.col("depth")).alias("start")).count().where("count > 1")
    deepest = shared.agg(F.max("depth")).first()[0]
    return 2 * deepest - 1 if deepest else 0


def _summed(words: str, start: str) -> str:
    """Words from turn `start` (from 1) on."""
    return f"aggregate(slice({words}, {start}, size({words})), 0L, (total, n) -> total + n)"


def _above(nodes: DataFrame, depth: int) -> DataFrame:
    """Nodes without their turns below `depth`, as what they add to their parents."""
    return nodes.select(F.slice("path", 1, depth).alias("path"), F.slice("words", 1, depth).alias("words"), "conv_id", "n_convs",
                        F.lit(1).alias("n_children"), "n_leaves", "saved_tokens", F.lit(None).cast("string").alias("ends_sha256"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each node: distinct first turns (role and text) of a conversation, from the empty root on.

    conv_id is the smallest member, depth the number of turns, parent_conv_id
    the parent's conv_id (NULL at the root). n_convs counts members, n_children
    children, and n_leaves the childless nodes of the subtree, the node itself
    included. saved_tokens sums over the subtree the words of each node's last
    turn times its members but one: what storing shared turns once would save.
    ends_sha256 is the SHA-256 of the ids of conversations that end at the node,
    ascending and joined by commas.

    turns: conv_id, turn, role and text. conversations: ids that count even without turns. NULL roles and
    texts are empty; rows without conv_id are left out; repeated rows are turns
    of their own; turns that share a number come in the order of their digests.
    Without conversations there are no nodes.
    """
    ended = written(ended_conversations(conversation_paths(turns, conversations)), "ended-conversations")
    start = shared_depth(ended)

    # Below the shared levels every node belongs to equal conversations only, and follows from their length.
    deep = ended.where(F.size("path") > start)
    tails = deep.select("*", F.explode(F.sequence(F.lit(start + 1), F.size("path"))).alias("depth"), F.size("path").alias("last"))
    tails = tails.select(
        F.when(F.col("depth") == start + 1, F.slice("path", 1, start)).alias("parent"), "conv_id", "depth", "n_convs",
        (F.col("depth") < F.col("last")).cast("long").alias("n_children"), F.lit(1).cast("long").alias("n_leaves"),
        F.expr(f"(n_convs - 1) * {_summed('words', 'depth')}").alias("saved_tokens"),
        F.when(F.col("depth") == F.col("last"), F.col("ends_sha256")).otherwise(NO_ENDS).alias("ends_sha256"),
    )
    below = _above(deep.select("*", F.lit(1).alias("n_leaves"), F.expr(f"(n_convs - 1) * {_summed('words', str(start + 1))}").alias("saved_tokens")), start)

    levels = new_run_dir(turns.sparkSession, "trie-levels")
    for depth in range(start, -1, -1):
        here = ended.where(F.size("path") == depth).select("path", "words", "conv_id", "n_convs", F.lit(0).alias("n_children"),
                                                           F.lit(0).alias("n_leaves"), F.lit(0).alias("saved_tokens"), "ends_sha256")
        nodes = below.unionByName(here).groupBy("path", "words").agg(
            F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.sum("n_children").alias("n_children"),
            F.greatest(F.sum("n_leaves"), F.lit(1)).alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"),
            F.coalesce(F.max("ends_sha256"), F.lit(NO_ENDS)).alias("ends_sha256"))
        own = F.expr(f"(n_convs - 1) * {_summed('words', str(max(depth, 1)))}")
        nodes = nodes.withColumn("saved_tokens", F.col("saved_tokens") + own)
        nodes.write.parquet(f"{levels}/depth={depth}")
        below = _above(turns.sparkSession.read.schema(nodes.schema).parquet(f"{levels}/depth={depth}"), depth - 1) if depth else None

    nodes = turns.sparkSession.read.parquet(levels)
    shared = nodes.select(F.when(F.col("depth") > 0, F.slice("path", 1, F.greatest(F.col("depth") - 1, F.lit(0)))).alias("parent"), *_NODE)
    parents = nodes.select(F.col("path").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    joined = shared.unionByName(tails.where("parent IS NOT NULL").select("parent", *_NODE)).join(parents, "parent", "left")
    alone = tails.where("parent IS NULL").withColumn("parent_conv_id", F.col("conv_id"))
    order = ["conv_id", "depth", "parent_conv_id", *_NODE[2:]]
    return joined.select(*order).unionByName(alone.select(*order))

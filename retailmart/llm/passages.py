"""Removal of long passages that already stand in an earlier document.

The passages are the deep nodes of a suffix tree over the words of all
documents: a node `min_words` deep with leaves in several documents is a run of
words that they share. The tree is never held in one place. Suffixes are
partitioned by a prefix, and only where a prefix has leaves in more than one
text are its suffixes followed down to the full depth. Each level is a grouping
of suffix fingerprints, so a passage that many documents share is reduced to
its smallest document before the shuffle, and no subtree has to fit one task.

Of the suffixes that start in one window, only the one whose prefix has the
smallest fingerprint is kept for the first level. Equal windows choose equally,
so this sparse tree finds the same windows with a fraction of the rows.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailmart.llm.links import rows_of, rows_without
from retailmart.llm.words import WORD, gram_hashes, range_hashes, split_batches, word_hashes
from retailmart.session import written

MIN_WORDS = 50
# Words in the prefix that partitions the suffixes.
PREFIX_WORDS = 20


def windows(bounds: np.ndarray, min_words: int) -> np.ndarray:
    """First words of all windows that lie inside one text."""
    n = int(bounds[-1])
    room = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(n)
    return np.flatnonzero(room >= min_words)


def branch_of(words: np.ndarray, starts: np.ndarray, min_words: int, prefix_words: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window, where its chosen suffix starts, and the fingerprint of that suffix's prefix."""
    grams = gram_hashes(words, prefix_words)
    inside = np.lib.stride_tricks.sliding_window_view(grams, min_words - prefix_words + 1)
    places = np.empty(len(starts), dtype=np.int64)
    for i in range(0, len(starts), 1 << 16):
        part = starts[i : i + (1 << 16)]
        places[i : i + (1 << 16)] = part + inside[part].argmin(axis=1)
    return places, grams[places]


def keep_words(text: str, starts: list[int], min_words: int) -> tuple[str, int, int]:
    """The words outside the windows at `starts`, joined by spaces; how many there were and went."""
    words = re.findall(WORD, text or "")
    if not starts:
        return " ".join(words), len(words), 0
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    starts = np.unique([s for s in starts if s + min_words <= len(words)])
    if not len(starts):
        return " ".join(words), len(words), 0
    edges[starts] += 1
    np.subtract.at(edges, starts + min_words, 1)
    kept = np.cumsum(edges[:-1]) == 0
    return " ".join([w for w, k in zip(words, kept) if k]), len(words), int((~kept).sum())


def without_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                              min_words: int = MIN_WORDS, prefix_words: int = PREFIX_WORDS) -> DataFrame:
    """(doc_id, text, n_words, n_removed): texts without passages of smaller documents.

    A word goes when it lies in a run of min_words words that also stands in a
    document with a smaller id. Runs are judged on the input, not on what is
    left. The words kept are joined by one space; a NULL text has none. Rows
    without an id neither lose words nor cost others theirs. An id names one
    text: rows that repeat it with the same text all get the same result.
    Other columns are ignored.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def suffixes(batches):
        for batch in split_batches(batches, "text"):
            words, bounds = word_hashes(batch.column("text"))
            starts = windows(bounds, min_words)
            whole = range_hashes(words, bounds[:-1], bounds[1:]).view(np.int64)
            ids = batch.column("doc_id")
            long = np.flatnonzero(np.diff(bounds) >= min_words)
            names = ["doc_id", "whole", "prefix"]
            yield pa.record_batch([ids.take(pa.array(long)), pa.array(whole[long]), pa.nulls(len(long), pa.int64())],
                                  names=names)
            if len(starts):
                places, prefixes = branch_of(words, starts, min_words, prefix_words)
                places, first = np.unique(places, return_index=True)
                rows = np.searchsorted(bounds, places, side="right") - 1
                yield pa.record_batch(
                    [ids.take(pa.array(rows)), pa.array(whole[rows]), pa.array(prefixes[first].view(np.int64))], names=names
                )

    known = docs.where("doc_id IS NOT NULL")
    tree = written(known.mapInArrow(suffixes, f"doc_id {id_type}, whole long, prefix long"), "suffixes")
    # A text that repeats a smaller document as a whole adds no branches of its own.
    texts = tree.where("prefix IS NULL").select("whole", "doc_id")
    firsts = texts.groupBy("whole").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    firsts = firsts.where("first < last").drop("last")
    copies = written(texts.join(firsts, "whole").where("doc_id > first").select("doc_id", "first").distinct(), "copies")

    dealt = rows_without(tree.where("prefix IS NOT NULL").select("doc_id", "prefix"), copies.select("doc_id"), "doc_id")
    dealt = dealt.repartition("prefix")
    forks = dealt.groupBy("prefix").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    forks = forks.where("low < high").select("prefix")
    shared = dealt.join(forks.hint("shuffle_hash"), "prefix").groupBy("doc_id")
    shared = written(shared.agg(F.collect_set("prefix").alias("prefixes")), "forks")

    def follow(batches):
        for batch in split_batches(batches, "text"):
            words, bounds = word_hashes(batch.column("text"))
            starts = windows(bounds, min_words)
            if not len(starts):
                continue
            _, prefixes = branch_of(words, starts, min_words, prefix_words)
            rows = np.searchsorted(bounds, starts, side="right") - 1
            lists = batch.column("prefixes")
            wanted = np.zeros(len(starts), dtype=bool)
            edges = np.searchsorted(rows, np.arange(batch.num_rows + 1))
            for i, (low, high) in enumerate(zip(edges[:-1], edges[1:])):
                wanted[low:high] = np.isin(prefixes[low:high].view(np.int64), lists[i].values.to_numpy())
            starts, rows = starts[wanted], rows[wanted]
            nodes = range_hashes(words, starts, starts + min_words).view(np.int64)
            yield pa.record_batch(
                [batch.column("doc_id").take(pa.array(rows)), pa.array(prefixes[wanted].view(np.int64)), pa.array(nodes),
                 pa.array((starts - bounds[rows]).astype(np.int32))],
                names=["doc_id", "prefix", "node", "start"],
            )

    branches = rows_of(known, shared.select("doc_id"), "doc_id").join(shared, "doc_id")
    deep = branches.mapInArrow(follow, f"doc_id {id_type}, prefix long, node long, start int")
    deep = deep.repartition("prefix", "node")
    lowest = deep.groupBy("prefix", "node").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    lowest = lowest.where("low < high").drop("high")
    later = deep.join(lowest.hint("shuffle_hash"), ["prefix", "node"]).where(F.col("doc_id") > F.col("low"))
    later = later.groupBy("doc_id").agg(F.collect_set("start").alias("starts"))
    gone = later.select("doc_id", "starts", F.lit(False).alias("copy")).unionByName(
        copies.select("doc_id", F.array().cast("array<int>").alias("starts"), F.lit(True).alias("copy"))
    )

    def cut(batches):
        for batch in split_batches(batches, "text"):
            kept = []
            texts, starts, copy = (batch.column(c).to_pylist() for c in ("text", "starts", "copy"))
            for t, s, c in zip(texts, starts, copy):
                if c:
                    n = len(re.findall(WORD, t))
                    kept.append(("", n, n))
                else:
                    kept.append(keep_words(t, s, min_words))
            columns = list(zip(*kept))
            yield pa.record_batch([batch.column("doc_id"), pa.array(columns[0], pa.string()),
                                   *[pa.array(c, pa.int64()) for c in columns[1:]]],
                                  names=["doc_id", "text", "n_words", "n_removed"])

    return docs.join(written(gone, "repeated"), "doc_id", "left").mapInArrow(
        cut, f"doc_id {id_type}, text string, n_words long, n_removed long"
    )

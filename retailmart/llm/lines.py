"""Removal of lines that repeat an earlier line, exactly or within a few edits.

Two lines within k edits agree on at least one of the k + 1 segments that the
shorter is cut into, near the same place. Every line therefore offers its own
segments and, for each shorter length in reach, the substrings of itself that
could match a segment of such a line. Where many lines share a segment and are
not alike, they must also hold the same letters of some classes, in order. Lines
that meet and hold nearly the same pairs of neighbouring letters are compared by a bit-parallel edit distance that follows only the band
of k diagonals.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailmart.llm.links import link_classes, rows_of
from retailmart.llm.words import mix, range_hashes, split_batches
from retailmart.session import written

MAX_EDITS = 2
# Shorter lines repeat only when they are equal: two edits make another short line of them.
MIN_CHARS = 20
MARKS = 4


def within_edits(a: str, b: str, most: int) -> bool:
    """Whether at most `most` insertions, deletions and substitutions turn a into b."""
    if a == b:
        return True
    if abs(len(a) - len(b)) > most:
        return False
    if len(a) <= most:
        return len(b) <= most or _distance(a, b) <= most
    # Bit i of a vector stands for the row `i - width + most + 1` below the current column.
    width = 2 * most + 2
    full = (1 << width) - 1
    places: dict[str, int] = {}
    for i, c in enumerate(a):
        places[c] = places.get(c, 0) | 1 << i
    up, down = full & ~((1 << (width - most - 1)) - 1), 0
    distance, low, last = most, most + 1 - width, 1 << (width - 2)
    for column, c in enumerate(b):
        match = places.get(c, 0)
        match = (match >> low if low >= 0 else match << -low) & full
        low += 1
        diagonal = ((((match & up) + up) ^ up) | match | down) & full
        right, left = (down | ~(diagonal | up)) & full, diagonal & up
        if column < len(a) - most:
            distance += not diagonal >> (width - 1)
            if distance > 2 * most + len(b) - len(a):
                return False
        else:
            distance += bool(right & last) - bool(left & last)
            last >>= 1
        up, down = (left | ~((diagonal >> 1) | right)) & full, (diagonal >> 1) & right
    return distance <= most


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(before + (x != y), row[j] + 1, row[j - 1] + 1)
    return row[-1]


def segment_keys(lines: list[str], edits: int) -> tuple[np.ndarray, np.ndarray]:
    """(line, key): keys such that lines within `edits` edits share one.

    A key names a segment's text, its number and the length of the line that
    was cut. Lines must be longer than `edits`.
    """
    letters = np.frombuffer("".join(lines).encode("utf-32-le"), dtype=np.uint32).astype(np.uint64) + np.uint64(1)
    letters = mix(letters)
    lengths = np.fromiter(map(len, lines), np.int64, len(lines))
    begins = np.cumsum(lengths) - lengths
    owners, starts, ends, names = [], [], [], []
    for shorter in range(edits + 1):
        cut = lengths - shorter
        base, longer = cut // (edits + 1), cut % (edits + 1)
        for i in range(edits + 1):
            size = base + (i >= edits + 1 - longer)
            place = i * base + np.maximum(0, i - (edits + 1 - longer))
            # Edits before the segment shift it; edits after it must make up the rest of the length.
            for shift in range(max(-i, shorter - (edits - i)), min(i, shorter + edits - i) + 1):
                fits = np.flatnonzero((place + shift >= 0) & (place + shift + size <= lengths) & (cut > edits))
                owners.append(fits)
                starts.append((begins + place + shift)[fits])
                ends.append((begins + place + shift + size)[fits])
                names.append((cut * (edits + 1) + i)[fits].astype(np.uint64))
    keys = range_hashes(letters, np.concatenate(starts), np.concatenate(ends))
    return np.concatenate(owners), mix(keys ^ mix(np.concatenate(names), 1))


def letter_keys(lines: list[str], edits: int) -> np.ndarray:
    """Keys of each line, one row per line, such that lines within `edits` edits share one.

    Letters are dealt into two classes more than `edits` edits can touch, since
    an edit takes a letter from one class and puts one into another. What a line
    holds of two classes, in order, is a key; it does not depend on positions.
    """
    letters = np.frombuffer("".join(lines).encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    bounds = np.cumsum([0, *map(len, lines)])
    classes = 2 * edits + 2
    held = []
    for i in range(classes):
        chosen = letters % np.uint64(classes) == i
        places = np.concatenate(([0], np.cumsum(chosen)))[bounds]
        held.append(range_hashes(mix(letters[chosen]), places[:-1], places[1:]))
    pairs = itertools.combinations(range(classes), 2)
    return np.stack([mix(held[i] ^ mix(held[j], 2), classes * i + j) for i, j in pairs], axis=1)


def pair_marks(lines: list[str]) -> np.ndarray:
    """MARKS numbers of 64 bits for each line, one row per line, of which an edit turns four bits at most.

    A bit tells whether the neighbouring letters dealt to it stand in the line an
    odd number of times; an edit takes away two such pairs and adds two at most.
    """
    letters = np.frombuffer("".join(lines).encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    bounds = np.cumsum([0, *map(len, lines)])
    dealt = mix((letters[:-1] << np.uint64(32)) | letters[1:], 3) % np.uint64(64 * MARKS)
    # The pair across the end of a line belongs to no line.
    starts, ends = np.minimum(bounds[:-1], len(dealt)), np.maximum(bounds[1:] - 1, 0)
    marks = np.zeros((len(lines), MARKS), dtype=np.uint64)
    for i in range(MARKS):
        bits = np.where(dealt // np.uint64(64) == i, np.uint64(1) << dealt % np.uint64(64), np.uint64(0))
        sums = np.concatenate((np.zeros(1, np.uint64), np.bitwise_xor.accumulate(bits)))
        marks[:, i] = np.where(np.diff(bounds) > 1, sums[ends] ^ sums[starts], np.uint64(0))
    return marks


def line_classes(lines: DataFrame, max_edits: int = MAX_EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """(node, component) for lines (id, line) that are within max_edits of another, directly or over others."""

    def keys(batches):
        known: set[int] = set()
        for batch in split_batches(batches, "line"):
            ids = batch.column("id").to_numpy()
            # A line that many documents share is taken once per task.
            _, new = np.unique(ids, return_index=True)
            new = np.array([i for i in new if ids[i] not in known], dtype=np.int64)
            if len(known) > 200_000:
                known.clear()
            known.update(ids[new].tolist())
            if len(new):
                owners, found = segment_keys(batch.column("line").take(pa.array(new)).to_pylist(), max_edits)
                yield pa.record_batch([pa.array(found.view(np.int64)), pa.array(ids[new][owners])], names=["key", "id"])

    def close(batches):
        for batch in batches:
            pairs = zip(batch.column("line_a").to_pylist(), batch.column("line_b").to_pylist())
            yield batch.select(["a", "b"]).filter(pa.array([within_edits(a, b, max_edits) for a, b in pairs], pa.bool_()))

    long = lines.where(F.char_length("line") >= min_chars)

    def texts_of(ids: DataFrame) -> DataFrame:
        ids = written(ids.distinct(), "wanted-lines")
        return written(rows_of(long, ids, "id").groupBy("id").agg(F.min("line").alias("line")), "line-texts")

    def letters(batches):
        for batch in split_batches(batches, "line"):
            texts = batch.column("line").to_pylist()
            found = letter_keys(texts, max_edits)
            ids = np.repeat(batch.column("id").to_numpy(), found.shape[1])
            marks = np.repeat(pair_marks(texts), found.shape[1], axis=0).view(np.int64)
            marks = pa.ListArray.from_arrays(pa.array(np.arange(len(marks) + 1) * MARKS, pa.int32()), pa.array(marks.ravel()))
            yield pa.record_batch([pa.array(ids), pa.array(found.ravel().view(np.int64)), marks], names=["id", "part", "about"])

    def refine(ids: DataFrame) -> DataFrame:
        return texts_of(ids).mapInArrow(letters, "id long, part long, about array<long>")

    def confirm(pairs: DataFrame) -> DataFrame:
        texts = texts_of(pairs.select(F.explode(F.array("a", "b")).alias("id")))
        for side in ("a", "b"):
            pairs = pairs.join(texts.select(F.col("id").alias(side), F.col("line").alias(f"line_{side}")), side)
        near = F.abs(F.char_length("line_a") - F.char_length("line_b")) <= max_edits
        return pairs.where(near).mapInArrow(close, "a long, b long")

    def fits(a: Column, b: Column) -> Column:
        return sum(F.bit_count(a[i].bitwiseXOR(b[i])) for i in range(MARKS)) <= 4 * max_edits

    return link_classes(long.mapInArrow(keys, "key long, id long"), confirm, fits, refine)


def without_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", max_edits: int = MAX_EDITS,
                           min_chars: int = MIN_CHARS) -> DataFrame:
    """docs with repeated lines taken out of `text`, and the columns n_lines and n_removed.

    Lines are parted by \\n; those without a word stay and count as no lines.
    Of lines that are equal, or within max_edits edits over any chain of lines
    of at least min_chars characters, the first stays: the one in the smallest
    document, then the topmost. NULL texts stay NULL; rows without an id stay
    as they are. An id names one text: rows that repeat it get the same result.
    """
    source = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text")).where("doc IS NOT NULL")
    lines = source.select("doc", F.posexplode(F.split("text", "\n")).alias("place", "line"))
    lines = lines.where(F.col("line").rlike(r"[^\x20\x09-\x0D]")).withColumn("id", F.xxhash64("line"))
    classes = line_classes(lines.select("id", "line"), max_edits, min_chars).withColumnRenamed("node", "id")

    # Occurrences are counted per distinct line first, so a line found everywhere is one row here.
    seen = written(lines.select("id", "doc", "place"), "lines")
    spot = F.struct("doc", "place")
    distinct = seen.groupBy("id").agg(F.min(spot).alias("first"), F.count(F.lit(1)).alias("n"))
    distinct = distinct.join(classes, "id", "left").withColumn("class", F.coalesce("component", "id"))
    classes = distinct.groupBy("class").agg(F.min("first").alias("first"), F.sum("n").alias("n")).where("n > 1")
    repeated = distinct.select("id", "class").join(classes, "class").select("id", "first")
    again = seen.join(repeated, "id").where(spot != F.col("first"))
    again = again.groupBy("doc").agg(F.collect_set("place").alias("places"))

    names = docs.columns

    def cut(batches):
        for batch in split_batches(batches, text):
            kept, counts, removed = [], [], []
            for value, gone in zip(batch.column(text).to_pylist(), batch.column("__places").to_pylist()):
                every, gone = (value or "").split("\n"), set(gone or ())
                kept.append("\n".join([x for i, x in enumerate(every) if i not in gone]) if gone else value)
                counts.append(sum(bool(x.strip(" \t\n\x0b\f\r")) for x in every))
                removed.append(len(gone))
            columns = [pa.array(kept, pa.string()) if c == text else batch.column(c) for c in names]
            yield pa.record_batch([*columns, pa.array(counts, pa.int64()), pa.array(removed, pa.int64())],
                                  names=[*names, "n_lines", "n_removed"])

    again = written(again.withColumnsRenamed({"doc": "__doc", "places": "__places"}), "repeated-lines")
    joined = docs.join(again, F.col(doc_id) == F.col("__doc"), "left").drop("__doc")
    added = T.StructType([T.StructField(c, T.LongType()) for c in ("n_lines", "n_removed")])
    return joined.mapInArrow(cut, T.StructType([*docs.schema.fields, *added.fields]))

"""Credentials in texts: fixed patterns, and a grammar learned from what they find.

The patterns know credentials by a key name or prefix. The values they find,
wherever they stand, are labelled examples of how credentials are written. From
them a prefix tree is built, and its states are merged where the ways to go on are
statistically alike, which leaves a small probabilistic automaton. Every other
token of every text is then scored by how much likelier the automaton makes it
than ordinary long tokens are.
"""

from __future__ import annotations

import math
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailmart.llm.words import split_batches
from retailmart.session import written

_ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
KINDS = ("assign", "access", "hex", "format")
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{12,}")
# The most labelled values used as examples; they are drawn from those of all texts.
EXAMPLES = 1_000
# Confidence of the test that keeps states apart, and the fewest visits that can decide it.
ALPHA = 0.05
# Logarithm of the odds, per letter, from which a token counts as a credential.
MIN_SCORE = 0.5
# Probability of a letter that no example had in its place.
UNSEEN = 0.001


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of what the fixed patterns find; kind is a place in KINDS."""
    spans = [(m.start(), 0, m.end()) for m in _ASSIGNED.finditer(text) if len(m[2]) >= 12]
    spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 18]
    spans += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(spans)


def classes(token: str) -> str:
    """Each letter's kind: digit, letter up to f, later letter, capitals likewise, or sign."""
    return token.translate(_CLASSES)


_CLASSES = {c: "0" if chr(c).isdigit() else "a" if chr(c) in "abcdef" else "z" if chr(c).islower()
            else "A" if chr(c) in "ABCDEF" else "Z" if chr(c).isupper() else "-" for c in range(128)}
_END = "$"


def infer(examples: list[str], alpha: float = ALPHA) -> list[dict[str, tuple[int, float]]]:
    """A probabilistic automaton: for each state, by symbol, the next state and the probability; _END ends.

    States of the examples' prefix tree are merged, nearest the root first,
    when no observed frequency tells them apart by the Hoeffding bound, neither
    theirs nor those of the states that follow.
    """
    counts: list[dict[str, int]] = [{}]
    following: list[dict[str, int]] = [{}]
    for example in examples:
        state = 0
        for symbol in classes(example):
            counts[state][symbol] = counts[state].get(symbol, 0) + 1
            if symbol not in following[state]:
                following[state][symbol] = len(counts)
                counts.append({})
                following.append({})
            state = following[state][symbol]
        counts[state][_END] = counts[state].get(_END, 0) + 1

    bound = math.sqrt(0.5 * math.log(2 / alpha))

    def alike(a: int, b: int) -> bool:
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            n, m = sum(counts[a].values()), sum(counts[b].values())
            if not n or not m:
                continue
            limit = bound * (n**-0.5 + m**-0.5)
            for symbol in {*counts[a], *counts[b]}:
                if abs(counts[a].get(symbol, 0) / n - counts[b].get(symbol, 0) / m) > limit:
                    return False
            if limit < 2:
                todo += [(following[a][s], following[b][s]) for s in following[a] if s in following[b]]
        return True

    def fold(a: int, b: int) -> None:
        """Add the tree below b to the automaton at a."""
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            for symbol, n in counts[b].items():
                counts[a][symbol] = counts[a].get(symbol, 0) + n
            for symbol, below in following[b].items():
                if symbol in following[a]:
                    todo.append((following[a][symbol], below))
                else:
                    following[a][symbol] = below

    kept, border = [0], [(0, s) for s in sorted(following[0])]
    while border:
        parent, symbol = border.pop(0)
        state = following[parent][symbol]
        if state in kept:
            continue
        same = next((k for k in kept if alike(k, state)), None)
        if same is None:
            kept.append(state)
            border += [(state, s) for s in sorted(following[state])]
        else:
            following[parent][symbol] = same
            fold(same, state)
            known = set(kept)
            border += [(k, s) for k in kept for s in sorted(following[k])
                       if following[k][s] not in known and (k, s) not in border]
    number = {state: i for i, state in enumerate(kept)}
    automaton = []
    for state in kept:
        total = sum(counts[state].values())
        automaton.append({s: (number.get(following[state].get(s, 0), 0), n / total) for s, n in counts[state].items()})
    return automaton


def score(automaton: list[dict[str, tuple[int, float]]], usual: dict[str, float], token: str) -> float:
    """Mean logarithm of how much likelier each letter is in a credential than in ordinary text.

    A format may lack the beginning that the examples have, so the automaton
    may start in any state, and the best start counts.
    """
    # Starts that come to the same state go on alike, so only the best of them is followed.
    reached = dict.fromkeys(range(len(automaton)), 0.0)
    for symbol in classes(token):
        after: dict[int, float] = {}
        for state, total in reached.items():
            state, likely = automaton[state].get(symbol, (state, UNSEEN))
            total += math.log(likely / usual.get(symbol, 0.01))
            after[state] = max(total, after.get(state, -math.inf))
        reached = after
    return max(reached.values()) / len(token)


def credential_spans(docs: DataFrame, text: str = "text") -> DataFrame:
    """docs without `text`, with `known` and `spans`: arrays of (kind, start, end) in order of start, then kind.

    `known` holds what the fixed patterns find, `spans` also the tokens that the
    learned format marks and no pattern covers whole. Places count code points, ends
    are exclusive. Whole texts are searched; NULL and empty texts have none.
    Without a labelled example in any text, spans equal known. Existing columns
    named known or spans are replaced.
    """
    kept = [c for c in docs.columns if c not in (text, "known", "spans")]

    def examples(batches):
        for batch in split_batches(batches, text):
            found, letters = [], {}
            for value in batch.column(0).to_pylist():
                for match in _ASSIGNED.finditer(value or ""):
                    if len(match[2]) >= 12:
                        found.append(match[2])
                found += [value[a:b] for a, k, b in known_spans(value or "") if k]
                plain = classes((value or "").encode("ascii", "ignore").decode())
                for symbol in "0azAZ-":
                    letters[symbol] = letters.get(symbol, 0) + plain.count(symbol)
            rows = [(e, None) for e in found] + list(letters.items())
            yield pa.record_batch([pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.int64())],
                                  names=["value", "n"])

    # One pass over the texts gives both the examples and the letters.
    seen = written(docs.select(text).mapInArrow(examples, "value string, n long"), "labelled-values")
    usual = {r["value"]: r["n"] for r in seen.where("n IS NOT NULL").groupBy("value").agg(F.sum("n").alias("n")).collect()}
    usual = {symbol: (n + 1) / (sum(usual.values()) + 6) for symbol, n in usual.items()}
    labelled = seen.where("n IS NULL").select("value").distinct().orderBy(F.xxhash64("value")).limit(EXAMPLES)
    labelled = sorted(r["value"] for r in labelled.collect())
    automaton = infer(labelled) if labelled else []

    def search(batches):
        for batch in split_batches(batches, text):
            known, spans = [], []
            for value in batch.column(text).to_pylist():
                found = known_spans(value or "")
                added, place, covered = [], 0, 0
                for match in CANDIDATE.finditer(value or "") if automaton else ():
                    start, end = match.span()
                    while place < len(found) and found[place][0] <= start:
                        covered = max(covered, found[place][2])
                        place += 1
                    if end > covered and score(automaton, usual, match[0]) >= MIN_SCORE:
                        added.append((start, 3, end))
                for column, rows in ((known, found), (spans, sorted(found + added))):
                    column.append([{"kind": KINDS[k], "start": a, "end": b} for a, k, b in rows])
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            yield pa.record_batch([*[batch.column(c) for c in kept], pa.array(known, kind), pa.array(spans, kind)],
                                  names=[*kept, "known", "spans"])

    span = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()),
                                     T.StructField("end", T.LongType())]))
    schema = T.StructType([*docs.select(*kept).schema.fields, T.StructField("known", span), T.StructField("spans", span)])
    return docs.select(*kept, text).mapInArrow(search, schema)

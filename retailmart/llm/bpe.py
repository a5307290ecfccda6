"""Byte pair encoding as a streaming transducer, and its decoder.

A sequence of tokens is the encoding of its text exactly when every two
neighbours, merged on their own, stay as they are. The last token of each prefix
of a text therefore follows from the last tokens of the few prefixes before it,
no further back than the longest token. The transducer keeps only those, and
emits a token once every way to go on passes through it.
"""

from __future__ import annotations

import codecs
import functools
import json
import re
import unicodedata
from array import array
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from retailmart.llm.words import split_batches

# Each worker remembers chunks of up to so many characters, so many chunks, and so many pairs of tokens.
REMEMBERED_CHARS = 64
REMEMBERED_CHUNKS = 500_000
REMEMBERED_PAIRS = 1_000_000
DECODED_AT_ONCE = 65_536
WHITE = regex.compile(r"\p{White_Space}+")


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(other)) for b in range(256)]


class Transducer:
    """Turns a stream of one-letter symbols into tokens, in memory that does not grow with the stream."""

    def __init__(self, merges: list[tuple[str, str]]):
        self.rank = {merge: i for i, merge in enumerate(merges)}
        self.halves: dict[str, tuple[str, str]] = {}
        for a, b in merges:
            self.halves.setdefault(a + b, (a, b))
        self.made = {token: self.rank[halves] for token, halves in self.halves.items()}
        # A token's neighbour settles it, so the longest token is all the lookahead there is.
        self.lookahead = max(map(len, self.halves), default=1)
        self.beginnings = {token[:i] for token in self.halves for i in range(len(token) + 1)}
        self.next: dict[str, tuple[str, tuple[str, ...]]] = {}
        self.stays: dict[tuple[str, str], bool] = {}

    def merged(self, text: str) -> list[str]:
        """Merge by rank until nothing fits: what defines an encoding. Used here on single tokens."""
        parts, none = list(text), len(self.rank)
        while len(parts) > 1:
            best = min(zip(parts, parts[1:]), key=lambda pair: self.rank.get(pair, none))
            if best not in self.rank:
                break
            i, after = 0, []
            while i < len(parts):
                fits = i + 1 < len(parts) and (parts[i], parts[i + 1]) == best
                after.append(parts[i] + parts[i + 1] if fits else parts[i])
                i += 2 if fits else 1
            parts = after
        return parts

    def _follows(self, before: str, token: str) -> bool:
        """Whether `token` can stand behind `before`, or first when that is empty.

        The merges of both are undone, latest first. The tokens then at the
        border stood side by side until the merge just undone; had they an
        earlier merge of their own, they would have been joined.
        """
        if not before:
            return self.merged(token) == [token]
        limit = len(self.rank)
        while self.rank.get((before, token), limit) >= limit:
            left, right = self.made.get(before, -1), self.made.get(token, -1)
            if left > right:
                limit, before = left, self.halves[before][1]
            elif right >= 0:
                limit, token = right + 1, self.halves[token][0]
            else:
                return True
        return False

    def _step(self, seen: str) -> tuple[str, tuple[str, ...]]:
        """The longest end of `seen` that begins a token, and all tokens that end here, longest first."""
        ends = tuple(seen[i:] for i in range(len(seen)) if i == len(seen) - 1 or seen[i:] in self.halves)
        while seen not in self.beginnings:
            seen = seen[1:]
        return seen, ends

    def tokens(self, symbols: Iterable[str]) -> Iterator[str]:
        """The tokens of the symbols, each as soon as no later symbol can change it."""
        steps, stays = self.next, self.stays
        state, last = "", [""]  # last[i]: the last token of the first i symbols since the last cut
        for symbol in symbols:
            seen = state + symbol
            step = steps.get(seen)
            if step is None:
                step = steps[seen] = self._step(seen)
            state, ends = step
            here = len(last)
            for token in ends:
                pair = (last[here - len(token)], token)
                fits = stays.get(pair)
                if fits is None:
                    fits = stays[pair] = self._follows(*pair)
                if fits:
                    last.append(token)
                    break
            if here >= 4 * self.lookahead:
                # What follows goes on from one of the last prefixes; the path that all of them share is settled.
                ways = set(range(here - self.lookahead + 1, here + 1))
                while len(ways) > 1:
                    latest = max(ways)
                    ways = (ways - {latest}) | {latest - len(last[latest])}
                cut = ways.pop()
                yield from self._path(last, cut)
                last = last[cut:]
                if len(stays) > REMEMBERED_PAIRS:
                    stays.clear()
        yield from self._path(last, len(last) - 1)

    @staticmethod
    def _path(last: list[str], end: int) -> list[str]:
        found = []
        while end:
            found.append(last[end])
            end -= len(last[end])
        return found[::-1]


class Tokenizer:
    """A byte-level vocabulary file whose words end in a marked symbol.

    The file's own normal form (NFC, lower case, white space as a separator)
    and split pattern are applied. White space never reaches a token, so texts
    are encoded chunk by chunk, and frequent chunks are remembered.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.ids = model["vocab"]
        self.end = model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        # Bytes are one letter each, and so are bytes at a word's end.
        symbols = {letter: chr(b) for b, letter in enumerate(byte_letters())}
        closing = {letter: chr(256 + b) for b, letter in enumerate(byte_letters())}

        def plain(token: str) -> str:
            if token.endswith(self.end) and token != self.end:
                *inner, last = token.removesuffix(self.end)
                return "".join(symbols[c] for c in inner) + closing[last]
            return "".join(symbols[c] for c in token)

        self.transducer = Transducer([(plain(a), plain(b)) for a, b in model["merges"]])
        self.id_of = {plain(token): i for token, i in self.ids.items()}
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.piece = regex.compile(pattern.replace("\\s", "\\p{White_Space}"))
        self.parts = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.known: dict[str, bytes] = {}
        names = {i: t for t, i in [*self.ids.items(), *self.special.items()]}
        self.names = [names.get(i, "").encode() for i in range(max(names) + 1)]
        byte_of = {letter: b for b, letter in enumerate(byte_letters())}
        self.raw = [
            name if name.decode() in self.special else
            bytes(byte_of[c] for c in name.decode().removesuffix(self.end)) + b" " * name.endswith(self.end.encode())
            for name in self.names
        ]

    def _piece(self, piece: str) -> bytes:
        letters = piece.encode().decode("latin-1")
        letters = chain(letters[:-1], (chr(256 + ord(letters[-1])),))
        return array("i", [self.id_of[token] for token in self.transducer.tokens(letters)]).tobytes()

    def _remembered(self, text: str, find: Callable[[str], bytes]) -> bytes:
        found = self.known.get(text)
        if found is None:
            found = find(text)
            if len(text) <= REMEMBERED_CHARS:
                if len(self.known) >= REMEMBERED_CHUNKS:
                    self.known.clear()
                self.known[text] = found
        return found

    def _chunk(self, chunk: str) -> bytes:
        if chunk.isalpha() and chunk.isascii():
            return self._piece(chunk)
        return b"".join([self._remembered(piece, self._piece) for piece in self.piece.findall(chunk)])

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text; names of special tokens in it stand for those tokens."""
        found = []
        for part in self.parts.split(text) if "<|" in text else (text,):
            if part in self.special:
                found.append(array("i", [self.special[part]]).tobytes())
                continue
            # One letter at a time, a sigma at the end of a word is lowered like any other.
            part = unicodedata.normalize("NFC", part).replace("\u03a3", "\u03c3").lower()
            plain = not any(c in part for c in "\x1c\x1d\x1e\x1f")
            known = self.known.get
            for chunk in part.split() if plain else WHITE.split(part):
                found.append(known(chunk) or self._remembered(chunk, self._chunk))
        return np.frombuffer(b"".join(found), dtype=np.int32)

    def decode(self, ids: np.ndarray, readable: bool = False) -> str:
        """The text of ids: the tokens' names joined by spaces, or with `readable` the characters they spell.

        Bytes go through an incremental UTF-8 decoder, since a character may be split over tokens.
        """
        state = codecs.getincrementaldecoder("utf-8")("replace")
        table, between = (self.raw, b"") if readable else (self.names, b" ")
        text = []
        for start in range(0, len(ids), DECODED_AT_ONCE):
            block = between.join([table[i] for i in ids[start : start + DECODED_AT_ONCE].tolist()])
            text.append(state.decode(between + block if start else block))
        return "".join(text) + state.decode(b"", True)


@functools.lru_cache(maxsize=2)
def tokenizer(path: str) -> Tokenizer:
    return Tokenizer(path)


def encoded(docs: DataFrame, path: str, text: str = "text", decode: bool = True) -> DataFrame:
    """docs without `text`, with the columns ids and n_tokens and, if asked for, decoded.

    Whole texts are encoded; NULL and empty texts have no tokens. `path` is a
    vocabulary file that every executor can read. Existing columns of these
    names are replaced.
    """
    added = ["ids", "n_tokens", *["decoded"] * decode]
    kept = [c for c in docs.columns if c not in (text, *added)]

    def encode(batches):
        made = tokenizer(path)
        for batch in split_batches(batches, text):
            ids = [made.encode(t or "") for t in batch.column(text).to_pylist()]
            ends = np.cumsum([0, *map(len, ids)])
            columns = [*[batch.column(c) for c in kept],
                       pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids), pa.int32())),
                       pa.array(np.diff(ends), pa.int64())]
            if decode:
                columns.append(pa.array([made.decode(i) for i in ids], pa.string()))
            yield pa.record_batch(columns, names=[*kept, *added])

    fields = [T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("n_tokens", T.LongType()),
              *[T.StructField("decoded", T.StringType())] * decode]
    source = docs.select(*kept, text)
    return source.mapInArrow(encode, T.StructType([*source.schema.fields[:-1], *fields]))

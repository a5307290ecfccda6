"""The jobs' results over whole tables against plain versions that go through one document after another."""

import hashlib
import os
import re
from collections import defaultdict

import pytest

from retailmart.llm import jobs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()
    return {r["doc_id"]: r["text"] or "" for r in sorted(rows)}


def found(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in df.collect()}


def test_tokens(spark, sf0001, texts):
    tokenizers = pytest.importorskip("tokenizers")
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no vocabulary folder")
    library = tokenizers.Tokenizer.from_file(jobs.vocabulary_file())
    library.no_truncation()
    library.no_padding()
    want = {}
    for i, text in texts.items():
        ids = library.encode(text, add_special_tokens=False).ids
        want[i] = (len(ids), sha(" ".join(map(str, ids))), sha(library.decode(ids, skip_special_tokens=False)))
    assert found(jobs.document_tokens(spark, sf0001), "n_tokens", "ids_sha256", "decoded_sha256") == want


def test_known_credentials(spark, sf0001, texts):
    patterns = {
        "assign": (r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 2, 12),
        "access": (r"AKIA[A-Z0-9]+", 0, 18),
        "hex": (r"[0-9a-f]+", 0, 16),
    }
    want = {}
    for i, text in texts.items():
        spans = [(m.start(), n, kind, m.end()) for n, (kind, (p, group, size)) in enumerate(patterns.items())
                 for m in re.finditer(p, text) if len(m[group]) >= size]
        counts = [sum(s[2] == kind for s in spans) for kind in patterns]
        want[i] = (*counts, sha(",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans))))
    assert any(any(v[:3]) for v in want.values())
    assert found(jobs.document_credentials(spark, sf0001), "n_assign", "n_access", "n_hex", "base_sha256") == want


def test_quality_measures(spark, sf0001, texts):
    want = {}
    for i, text in texts.items():
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        places = defaultdict(list)
        for at in range(len(words) - 2):
            places[tuple(words[at : at + 3])].append(at)
        repeated = {at + n for found_at in places.values() if len(found_at) > 1 for at in found_at for n in range(3)}
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        want[i] = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed)
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    got = found(jobs.document_quality(spark, sf0001), *columns, "kept")
    assert {i: row[:-1] for i, row in got.items()} == want
    assert not any(failed and kept for *_, failed, kept in got.values())


def test_repeated_passages(spark, sf0001, texts):
    seen, want = set(), {}
    for i, text in texts.items():
        words = WORD.findall(text)
        windows = [tuple(words[at : at + 50]) for at in range(len(words) - 49)]
        gone = {at + n for at, window in enumerate(windows) if window in seen for n in range(50)}
        seen.update(windows)
        want[i] = (len(words), len(gone), sha(" ".join(w for at, w in enumerate(words) if at not in gone)))
    assert any(v[1] for v in want.values())
    assert found(jobs.documents_without_repeated_passages(spark, sf0001), "n_words", "n_removed", "kept_sha256") == want


def test_similar_groups(spark, sf0001, texts):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = {}
    for i, text in texts.items():
        words = WORD.findall(text.translate(lower))
        sets[i] = {tuple(words[at : at + 5]) for at in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((top(a), top(b)))
                root[high] = low
    assert any(top(i) != i for i in sets)
    assert found(jobs.similar_document_groups(spark, sf0001), "n_shingles", "component_id") == {i: (len(s), top(i)) for i, s in sets.items()}

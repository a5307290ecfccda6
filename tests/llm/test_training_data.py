"""Each operator against a plain version of itself, on small invented rows with odd ones among them."""

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from retailmart.llm import bpe, html, jaccard, lines, mixing, nearest, passages, rules, secrets, urls

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, source string, id string, n long"


def words(rng, n):
    return [rng.choice("alpha beta gamma delta epsilon zeta eta theta iota kappa".split()) + str(rng.randrange(60)) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Invented texts: copies, near copies, a shared passage, a very long text, empty, NULL and repeated rows."""
    rng = random.Random(3)
    passage, found = " ".join(words(rng, 55)), []
    for i in range(20):
        own = words(rng, rng.choice([3, 40, 90, 200]))
        found += [" ".join(own), " ".join(own[:-1] + ["changed"]), " ".join(own[:20]) + " " + passage + "\n" + " ".join(own[20:])]
    found += [found[0], found[7], "", None, "one", " \t\n", " ".join(words(rng, 9000)), "é ß Ω " * 30]
    return [*enumerate(found), (3, found[3]), (None, found[4])]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i is None else f"s{i % 4}", "x", 1) for i, t in texts]
    return spark.createDataFrame(rows, DOCS).repartition(5)


def test_similar_documents(docs, texts):
    sets = {}
    for i, t in texts:
        w = WORD.findall((t or "").lower())
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    ids = [i for i in sets if i is not None]
    label = {i: i for i in ids}
    for _ in ids:
        for a in ids:
            for b in ids:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    got = jaccard.similar_documents(docs).collect()
    assert len(got) == len(texts)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), label.get(i)) for i in sets}


def test_similar_sets_share_one_of_their_rarest_shingles():
    rng, tried = np.random.default_rng(2), 0
    levels = rng.integers(0, 200, jaccard.COUNTERS).astype(np.uint8)
    for _ in range(1500):
        one = np.unique(rng.integers(0, 1 << 63, int(np.exp(rng.uniform(0, 7))), dtype=np.uint64))
        other = one[rng.permutation(len(one))[len(one) // 4 * rng.integers(2) // 2 :]]
        other = np.unique(np.append(other, rng.integers(0, 1 << 63, rng.integers(len(one) // 6 + 1), dtype=np.uint64)))
        both = len(np.intersect1d(one, other))
        if 100 * both >= 80 * (len(one) + len(other) - both):
            first, second = (jaccard.rarest(s, levels, 80).tolist() for s in (one, other))
            shared = next(x for x in first if x in second)
            left = min(len(one) - first.index(shared), len(other) - second.index(shared))
            assert 180 * left >= 80 * (len(one) + len(other))
            tried += 1
    assert tried > 500


def test_frequent_shingles_come_last(spark):
    rng = random.Random(8)
    passage = " ".join(words(rng, 30))
    texts = [" ".join(words(rng, 30)) + "\n" + passage for _ in range(200)]
    levels = jaccard.frequency_levels(spark.createDataFrame([(t,) for t in texts], "text string").repartition(7), 5)
    shared, = jaccard.shingle_sets(pa.array([passage]), 5)
    for found in jaccard.shingle_sets(pa.array(texts), 5):
        assert not np.isin(jaccard.rarest(found, levels, 80), shared).any()


def test_passages(docs, texts):
    known = {i: WORD.findall(t or "") for i, t in texts if i is not None}
    first, want = {}, {}
    for i, w in sorted(known.items()):
        gone = set()
        for k in range(len(w) - 49):
            if first.setdefault(tuple(w[k : k + 50]), i) < i:
                gone.update(range(k, k + 50))
        want[i] = (" ".join(x for k, x in enumerate(w) if k not in gone), len(w), len(gone))
    got = passages.without_repeated_passages(docs).where("doc_id IS NOT NULL").collect()
    assert {r.doc_id: (r.text, r.n_words, r.n_removed) for r in got} == want


def test_edit_distance_and_segments():
    rng = random.Random(4)
    for _ in range(3000):
        a = "".join(rng.choice("abcé") for _ in range(rng.randrange(9, 22)))
        b, edits = list(a), rng.randrange(5)
        for _ in range(edits):
            place = rng.randrange(len(b))
            b[place : place + rng.randrange(2)] = rng.choice(["", "a", "b"])
        b = "".join(b)
        near = lines._distance(a, b) <= 2
        assert lines.within_edits(a, b, 2) == near
        owners, keys = lines.segment_keys([a, b], 2)
        assert not near or set(keys[owners == 0]) & set(keys[owners == 1])


def test_letter_keys_shared_within_edits():
    rng = random.Random(5)
    for _ in range(200):
        a = "".join(rng.choice("abcdefgh é𝒳") for _ in range(rng.randrange(20, 60)))
        b = list(a)
        for _ in range(2):
            at = rng.randrange(len(b))
            b[at : at + rng.randrange(2)] = rng.choice(["", "x", "a"])
        one, other, far = lines.letter_keys([a, "".join(b), a[::-1].upper() + "0123456789"], 2)
        assert set(one) & set(other)
        assert not set(one) & set(far)


def test_an_edit_turns_four_marks_at_most():
    rng = random.Random(6)
    for _ in range(2000):
        line = "".join(rng.choices("abcdeé 字", k=rng.randrange(1, 40)))
        place, new = rng.randrange(len(line)), rng.choice("abcxy")
        others = [line[:place] + new + line[place + 1 :], line[:place] + line[place + 1 :], line[:place] + new + line[place:]]
        first, *marks = lines.pair_marks([line, *others]).tolist()
        assert all(sum((x ^ y).bit_count() for x, y in zip(first, m)) <= 4 for m in marks)
        assert lines.pair_marks(["", "other", line]).tolist()[-1] == first


def test_repeated_lines(spark):
    long = "a line that is long enough to be compared"
    rows = [(1, f"{long}\nshort\n\nown text"), (2, f"{long[:-1]}\nshort\n\nother words"), (3, None), (4, ""), (None, long)]
    got = lines.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.text, r.n_lines, r.n_removed) for r in got} == {
        1: (rows[0][1], 3, 0), 2: ("\nother words", 3, 2), 3: (None, 0, 0), 4: ("", 0, 0), None: (long, 1, 0)}


def test_pipeline_drops_every_repeated_line(spark):
    shared = "\n".join(f"a shared line with the number {i * 1111}" for i in range(4))
    rows = [(1, f"{shared}\nfirst", 0), (2, f"{shared}\nsecond", 0), (3, shared, 0), (4, "", 0), (5, None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    got = {tuple(r) for r in corpus_pipeline.drop_repeated_lines(spark, docs, "").collect()}
    assert got == {(1, rows[0][1], len(rows[0][1])), (2, "second", 6), (4, "", 0), (5, None, None)}


def test_pipeline_keeps_one_row_of_repeated_documents(spark):
    rows = [(1, "one text"), (1, "one text"), (2, "one text"), (3, "another text"), (3, "another"), (None, "no id"), (None, "no id"),
            (None, "no id either"), (4, None), (4, None)]
    got = corpus_pipeline.keep_one_of_similar(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, [rows[0], rows[3], rows[5], rows[7], rows[8]]))


def test_pipeline_decodes_every_document(spark):
    docs = spark.createDataFrame([(1, "It's 42!"), (2, "other words"), (3, "")], "doc_id long, text string")
    made = bpe.Tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    got = {r.doc_id: r.decoded for r in corpus_pipeline.encode_texts(spark, docs, "").collect()}
    assert got == {r.doc_id: made.decode(made.encode(r.text)) for r in docs.collect()}


def test_rules(docs, texts):
    got = {r.doc_id: r for r in rules.judged(docs).collect()}
    for i, t in texts:
        w = WORD.findall(t or "")
        runs = [tuple(w[k : k + 3]) for k in range(len(w) - 2)]
        again = {p for k, r in enumerate(runs) if runs.count(r) > 1 for p in (k, k + 1, k + 2)} if len(w) < 500 else None
        assert (got[i].n_words, got[i].word_chars) == (len(w), sum(map(len, w)))
        assert again is None or got[i].n_repeat_words == len(again)


def test_mix(docs):
    first, second = (sorted(map(str, mixing.mixed(docs.repartition(n)).collect())) for n in (2, 7))
    assert first == second
    rows = mixing.mixed(docs).collect()
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 2 * max(r.size for r in own)
    assert all(r.taken in (0, r.size, 2 * r.size) for r in rows)
    assert mixing.mixed(docs.limit(0)).count() == 0


def test_bpe_equals_library():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, own, rng = Tokenizer.from_file(path), bpe.Tokenizer(path), random.Random(6)
    samples = ["", " ", "It's 42!", "<|endoftext|>x", "ΣΑΣ é</w>", "\x1c a", "a" * 700]
    samples += ["".join(rng.choice("abeinorsth") for _ in range(rng.choice([6, 40, 900]))) for _ in range(300)]
    for text in samples:
        ids = library.encode(text, add_special_tokens=False).ids
        assert own.encode(text).tolist() == ids
        assert own.decode(own.encode(text)) == library.decode(ids, skip_special_tokens=False)
    assert own.decode(own.encode("Größe 5 €"), readable=True) == "größe 5 € "


def test_credentials(spark):
    # All credentials here are made up for the test.
    codes = [hashlib.sha1(str(i).encode()).hexdigest() for i in range(80)]
    rows = [(i, f"the é text token = \"{c}\" goes on" + " and on in ordinary words" * 9) for i, c in enumerate(codes)]
    rng = random.Random(8)
    rows += [(200 + i, "AKIA" + "".join(rng.choice("BCDGHJKMNPQRTVWXYZ234567") for _ in range(16))) for i in range(80)]
    odd = "see XQ7X2M5K4T3WPR6YHP5N in understandably_ordinary_words_1"
    rows += [(100, "AKIA" + "Q7" * 8), (101, "password: short"), (102, None), (103, odd)]
    got = {r.doc_id: r for r in secrets.credential_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [tuple(s) for s in got[0].known] == [("assign", 11, 60), ("hex", 20, 60)]
    assert [tuple(s) for s in got[100].known] == [("access", 0, 20)] and not got[101].spans and not got[102].spans
    assert [tuple(s) for s in got[103].spans] == [("format", 4, 24)]


def test_credential_examples_come_from_all_documents(spark):
    # All credentials here are made up for the test. One document of 60,000 holds the labelled ones.
    rng = random.Random(8)
    codes = ["".join(rng.choice("BCDGHJKMNPQRTVWXYZ234567") for _ in range(16)) for _ in range(80)]
    labelled, odd = " ".join(f"AKIA{c}" for c in codes), "see XQ7X2M5K4T3WPR6YHP5N here"
    texts = F.when(F.col("id") == 5, labelled).when(F.col("id") == 9, odd).otherwise("ordinary words go on and on")
    found = secrets.credential_spans(spark.range(60_000).select(F.col("id").alias("doc_id"), texts.alias("text")))
    got = [(r.doc_id, *s) for r in found.where("doc_id != 5 AND size(spans) > 0").collect() for s in r.spans]
    assert got == [(9, "format", 4, 24)]


def test_credentials_of_any_length_and_around_known_ones(spark):
    # All credentials here are made up for the test.
    rng = random.Random(8)
    rows = [(i, "AKIA" + "".join(rng.choice("BCDGHJKMNPQRTVWXYZ234567") for _ in range(16))) for i in range(80)]
    odd = {100: "XQ7X2M5K4T3W", 101: "XQ7X2M5K4T3WPR6Y" * 20, 102: "XQGXTMNKVTRWPRBYHPCN", 103: "XQ7X2M5K" + "27" * 8 + "T3WPR6YH"}
    rows += [(i, f"see {token} in understandably" + " ordinary words" * 200) for i, token in odd.items()]
    found = secrets.credential_spans(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id >= 100").collect()
    assert {r.doc_id: [tuple(s) for s in r.spans if s.kind == "format"] for r in found} == {
        i: [("format", 4, 4 + len(token))] for i, token in odd.items()}


def test_urls(spark):
    rows = [(1, "http://a.example.net/x"), (2, "https://B.example.net/y?q"), (3, "http://q.example.org/es/1"), (4, None), (5, "no url"),
            (6, "http://c.example.com/fr/1")]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    html_rows = [(rows[0][1], '<link rel="canonical" href="//q.example.org/es/1">'), (rows[5][1], "<p>"),
                 (rows[1][1], '<meta http-equiv="refresh" content="0; url=http://a.example.net/x#top">')]
    links = urls.alias_links(spark.createDataFrame(html_rows, "url string, html string"))
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judged_urls(pages, links).collect()}
    assert got == {1: ("a.example.net", "/x", None, "block"), 2: ("b.example.net", "/y", None, "block"),
                   3: ("q.example.org", "/es/1", "example.org/es/", "block"), 4: ("", "", None, "allow"),
                   5: ("", "", None, "allow"), 6: ("c.example.com", "/fr/1", "com/fr/", "allow")}


def test_links_of_pages(spark):
    rows = [("http://a.net/1", '<!-- <link rel=canonical href="http://b.net/"> --><link rel=canonical href="/2?x=1&amp;y=2">'),
            ("http://a.net/3", '<!-- <link rel=canonical href="http://b.net/">'), (None, '<link rel=canonical href="/">'), ("http://a.net/4", None)]
    got = urls.alias_links(spark.createDataFrame(rows, "url string, html string")).collect()
    assert [tuple(r) for r in got] == [("http://a.net/1", "http://a.net/2?x=1&y=2")]


def test_allow_rules_protect_only_what_they_fit(spark):
    rows = ["http://a.example.org/ok", "http://b.example.net/", "http://b.example.org/es/"]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(rows * 2)], "page_id long, url string")
    links = spark.createDataFrame([(rows[0], rows[1]), (rows[1], rows[2])], "source string, target string")
    got = {(r.url, r.verdict) for r in urls.judged_urls(pages, links).collect()}
    assert got == {(rows[0], "allow"), (rows[1], "block"), (rows[2], "block")}


def test_names_of_blocks_do_not_hide_the_article():
    text = "Long, long, text " + "word " * 40 + "end"
    three = f"<p>{text}</p>" * 3
    for page in (f'<div class="layout has-sidebar">{three}</div>', f'<div class="post no-comments">{three}</div>',
                 f'<div class="widget"><h1>{text}</h1><p>{text}</p><p>{text}</p></div><div class="promo"><p>{text}</p></div>'):
        assert html.main_text(page) == "\n".join([text] * 3)
    comment = f'<article class="comment"><p>{text}</p></article>'
    page = f"<article><header><h1>Title</h1><p>Share, print, save</p></header>{three}{comment}</article>"
    assert html.main_text(page) == "\n".join(["Title", text, text, text])
    assert html.main_text(f'<div>{three}</div><div class="comments">{comment * 20}</div>') == "\n".join([text] * 3)


def test_main_text():
    page = ("<head><title>T</title></head><body><nav><a href=x>Menu</a></nav><div id='content'><h1>A &amp; B</h1><p>One,<br>two"
            "<p>Three, <b>four</b></div><div class='comments'><p>Nice, good, very, long, comment</div><footer>F</footer>")
    assert html.main_text(page) == "A & B\nOne, two\nThree, four"
    assert html.main_text("") == "" and html.main_text("<script>x</script>") == ""


def test_main_text_keeps_short_sections():
    long, short = "long, text, " + "word " * 57 + "end", "short, text " + "word " * 27 + "end"
    links = "<div><a href=x>One page</a> <a href=y>Another page</a></div>"
    for left, right in (("<div>", "</div>"), ("<div><div>", "</div></div>")):
        page = f"<body>{links}{left}{f'<p>{long}</p>' * 3}{right}{left}<p>{short}</p>{right}</body>"
        assert html.main_text(page) == "\n".join([long] * 3 + [short])
    parts = (("First", f"<p>{long}</p>" * 3), ("Second", f"<p>{short}</p>"))
    sections = "".join(f"<div><h2>{title}</h2><div>{text}</div></div>" for title, text in parts)
    assert html.main_text(f"<body>{links}<div>{sections}</div></body>") == "\n".join(["First", *[long] * 3, "Second", short])


def test_nearest(spark):
    rng = np.random.default_rng(7)
    vectors = rng.integers(-40, 40, (900, 6))
    vectors[5] = vectors[9]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, [1, 2]), (5, vectors[5].tolist())]
    table = spark.createDataFrame(rows, "id long, vector array<long>")
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in nearest.highest_products(table, table.where("id % 50 = 0")).collect()}
    want = {}
    for q in range(0, 900, 50):
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(900), -scores)) if i != q][:5]
        want.update({(q, k): (i, scores[i]) for k, i in enumerate(best, 1)})
    assert got == want

"""The filter audit against a plain recount, with documents arriving in several files."""

import hashlib
import re
from collections import Counter
from itertools import permutations

from retailmart.llm.audit import count_arrivals, filter_interactions
from retailmart.session import new_run_dir

SCHEMA = "doc_id long, text string, source string"
FIELDS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def plain(docs, labels):
    """Every count by going through all documents in every order."""
    smallest = {}
    for i, text, _ in docs:
        smallest[text or ""] = min(i, smallest.get(text or "", i))
    rows = {}
    failing = []
    for i, text, source in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                 "E": smallest[text] < i}
        failing.append((source or "", {f for f, bad in fails.items() if bad}, labels.get(i, (0, 0))))
    removed_anywhere = Counter()
    for order in permutations("ABCDE"):
        left = failing
        for step, letter in enumerate(order, 1):
            gone = [d for d in left if letter in d[1]]
            left = [d for d in left if letter not in d[1]]
            for part in {d[0] for d in failing}:
                of = [d for d in failing if d[0] == part and letter in d[1]]
                out = [d for d in gone if d[0] == part]
                removed_anywhere[part, letter] += len(out)
                rows[part, "".join(order), step] = [sum(d[0] == part for d in left), len(out), len(of) - len(out),
                                                    sum(d[1] == {letter} for d in of), sum(d[2][0] == 1 for d in out), sum(d[2][1] == 1 for d in out)]
    return {k: (*v, removed_anywhere[k[0], k[1][k[2] - 1]]) for k, v in rows.items()}


def documents():
    long_text = " ".join(hashlib.md5(str(i).encode()).hexdigest() for i in range(220))
    texts = [long_text, long_text + " #", long_text + " " + "A" * 300, " ".join(["aa bb"] * 300), "", None, "Short One", "x \x0b y z | w"]
    rows = [(i, texts[i * 7 % 8], [None, "", "web", "books"][i * 5 % 4]) for i in range(60)]
    return rows, {i: (i % 2, int(i % 3 == 0)) for i in range(0, 60, 2)}


def written_apart(spark, rows, path):
    """One file for each ten rows; those with the largest ids arrive first."""
    for at in range(50, -1, -10):
        spark.createDataFrame(rows[at : at + 10], SCHEMA).coalesce(1).write.mode("append").parquet(path)


def test_equals_plain_recount(spark):
    rows, labels = documents()
    path = f"{new_run_dir(spark, 'audit-test')}/documents"
    written_apart(spark, rows, path)
    table = spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int")
    got = filter_interactions(spark, path, table, batches=6).collect()
    assert {(r["part"], r["filter_order"], r["step"]): tuple(r[f] for f in FIELDS) for r in got} == plain(rows, labels)
    assert len(got) == 3 * 600


def test_later_files_correct_earlier_counts(spark):
    root = new_run_dir(spark, "audit-test")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")

    def counts():
        return {(r["part"], r["mask"]): r["n"] for r in count_arrivals(spark, f"{root}/documents", labels, f"{root}/state").collect()}

    spark.createDataFrame([(5, "#", "a"), (6, "#", "b")], SCHEMA).coalesce(1).write.parquet(f"{root}/documents")
    assert counts() == {("a", 0b01001): 1, ("b", 0b11001): 1}
    spark.createDataFrame([(2, "#", "c")], SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/documents")
    assert counts() == {("a", 0b11001): 1, ("b", 0b11001): 1, ("c", 0b01001): 1}
    assert counts() == {("a", 0b11001): 1, ("b", 0b11001): 1, ("c", 0b01001): 1}


def test_empty_table(spark):
    path = f"{new_run_dir(spark, 'audit-test')}/documents"
    spark.createDataFrame([], SCHEMA).write.parquet(path)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_interactions(spark, path, labels).collect() == []

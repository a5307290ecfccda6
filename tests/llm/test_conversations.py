"""The prefix trie against a plain one built in memory."""

import hashlib
import random
import re

from retailmart.llm.conversations import prefix_trie

FIELDS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain(conversations):
    """Nodes of {conv_id: [(role, text), ...]}."""
    members = {}
    for conv, said in conversations.items():
        for depth in range(len(said) + 1):
            members.setdefault(tuple(said[:depth]), []).append(conv)
    out = []
    for node, convs in members.items():
        under = [n for n in members if n[: len(node)] == node]
        leaves = [n for n in under if not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in members)]
        saved = sum((len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in under if n)
        ends = ",".join(str(c) for c in sorted(c for c in convs if len(conversations[c]) == len(node)))
        out.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                    sum(len(n) == len(node) + 1 for n in under), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def found(spark, conversations):
    rows = [(c, i, role, text) for c, said in conversations.items() for i, (role, text) in enumerate(said)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    return sorted((tuple(r[f] for f in FIELDS) for r in prefix_trie(turns, ids).collect()), key=str)


def test_equals_plain_trie(spark):
    # The turns are made up for the test.
    rng = random.Random(3)
    said = [("user", "hello  there"), ("user", "hello"), ("assistant", "hello"), ("user", ""), ("", "user")]
    conversations = {i: [rng.choice(said[:3] if d < 2 else said) for d in range(rng.randrange(6))] for i in range(-3, 80)}
    conversations[100] = [("user", f"turn {i}") for i in range(40)]
    conversations[101] = conversations[100]
    conversations[102] = conversations[100][:1] + [("user", "x y z")] * 20
    assert found(spark, conversations) == plain(conversations)


def test_growing_conversation(spark):
    """Each conversation continues the one before, so every level is shared."""
    turns = [("user", "a b"), ("assistant", "c"), ("user", "d e f"), ("assistant", "g"), ("user", "h")]
    conversations = {i: turns[:i] for i in range(1, 6)}
    assert found(spark, conversations) == plain(conversations)


def test_unusual_rows(spark):
    assert found(spark, {}) == []
    assert found(spark, {7: []}) == plain({7: []})
    rows = [(1, None, None, None), (1, 1, "user", "b"), (2, 0, "", ""), (None, 0, "user", "x"), (3, 1, "user", "b"), (3, 1, "user", "b")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    said = {1: [("", ""), ("user", "b")], 2: [("", "")], 3: [("user", "b")] * 2}
    got = sorted((tuple(r[f] for f in FIELDS) for r in prefix_trie(turns).collect()), key=str)
    assert got == plain(said)

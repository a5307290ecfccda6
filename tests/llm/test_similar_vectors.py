"""Similar vectors against all pairs compared one by one."""

import math

import numpy as np
import pytest

from retailmart.llm.similar_vectors import similar_vectors


def plain(rows, least):
    """Links and classes of (id, vector, label) rows, pair by pair."""
    def usable(v):
        return v is not None and len(v) and all(x is not None and math.isfinite(x) for x in v) and any(v)

    first = {}
    for i, v, label in rows:
        first.setdefault(i, (v, label))
    ids = sorted(first)
    links = {i: set() for i in ids}
    for i in ids:
        for j in ids:
            (a, la), (b, lb) = first[i], first[j]
            if i < j and la is not None and la == lb and usable(a) and usable(b) and len(a) == len(b):
                a, b = np.array(a, dtype=float), np.array(b, dtype=float)
                if a @ b / (np.linalg.norm(a) * np.linalg.norm(b)) >= least:
                    links[i].add(j)
                    links[j].add(i)
    root = {}
    for i in ids:
        todo = [i] if i not in root else []
        while todo:
            at = todo.pop()
            if at not in root:
                root[at] = i
                todo.extend(links[at])
    return {i: (len(links[i]), root[i], root[i] == i) for i in ids}


def found(spark, rows, **options):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = similar_vectors(df, **options).collect()
    assert len(got) == len({r["vec_id"] for r in got})
    return {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in got}


@pytest.mark.parametrize("cell_rows, block_rows", [(1024, 2048), (20, 8)])
def test_equals_all_pairs(spark, cell_rows, block_rows):
    rng = np.random.default_rng(5)
    centers = rng.normal(size=(6, 8))
    rows = []
    for i in range(400):
        spread = [0.02, 0.15, 0.4][i % 3]
        v = centers[rng.integers(6)] + rng.normal(size=8) * spread
        rows.append((i * 3, v.astype(np.float32).tolist(), int(rng.integers(2))))
    # Copies of one vector, a scaled one, and vectors that link with nothing.
    rows += [(5000 + i, rows[7][1], rows[7][2]) for i in range(30)]
    rows += [(6000, [x * 4 for x in rows[7][1]], rows[7][2]), (6001, None, 1), (6002, [0.0] * 8, 1), (6003, [], 1),
             (6004, [math.nan] * 8, 1), (6005, [None] + [1.0] * 7, 1), (6006, rows[7][1], None), (6007, rows[7][1][:4], rows[7][2]),
             (6008, rows[7][1][:4], rows[7][2]), (6009, [math.inf] * 8, 1)]
    assert found(spark, rows, cell_rows=cell_rows, block_rows=block_rows) == plain(rows, 0.93)


def test_repeated_rows_and_empty_tables(spark):
    one, two = [1.0, 0.0], [1.0, 0.1]
    assert found(spark, [(1, one, 0), (1, one, 0), (2, two, 0)]) == {1: (1, 1, True), 2: (1, 1, False)}
    assert found(spark, []) == {}


def test_vectors_without_id_stay(spark):
    df = spark.createDataFrame([(None, [1.0], 0), (4, [1.0], 0)], "vec_id long, embedding array<float>, label int")
    assert sorted(map(str, similar_vectors(df).collect())) == sorted(
        ["Row(vec_id=None, n_links=0, component_id=None, kept=True)", "Row(vec_id=4, n_links=0, component_id=4, kept=True)"])

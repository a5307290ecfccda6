"""Queries without exact reference SQL, checked against their laws or a brute-force answer."""

import itertools
import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from retailmart import jobs
from retailmart.functions import exact_sum
from retailmart.operators import cleaning, joins, sketches, star
from retailmart.operators.cleaning import with_curated
from retailmart.sources import landed as src
from tests.compare import assert_same, multiset
from tests.conftest import duck_for


def curated_py(data_dir, columns):
    con = duck_for(data_dir)
    return con.execute(with_curated(f"SELECT {columns} FROM curated")).fetchall()


def test_approx_distinct_within_five_percent(spark, sf001):
    exact = Counter()
    seen = defaultdict(set)
    for region, cust in curated_py(sf001, "Region, Customer_ID"):
        exact[region] += 0
        if cust is not None:
            seen[region].add(cust)
    got = {r["Region"]: r["approx_customers"] for r in jobs.approx_distinct_customers_by_region(spark, sf001).collect()}
    assert set(got) == set(exact)
    for k, v in got.items():
        n = len(seen[k])
        assert (v == 0) == (n == 0)
        assert abs(v - n) <= 0.05 * n


def test_approx_orders_by_month_within_five_percent(spark, sf001):
    seen = defaultdict(set)
    for month, order in curated_py(sf001, "CAST(date_trunc('month', Order_Date) AS DATE), Order_ID"):
        seen[month].add(order)
    got = {r["order_month"]: r["approx_orders"] for r in jobs.approx_distinct_orders_by_month(spark, sf001).collect()}
    assert set(got) == set(seen)
    for k, v in got.items():
        assert abs(v - len(seen[k])) <= 0.05 * len(seen[k])


def test_approx_quantiles_rank_error(spark, sf001):
    rows = jobs.star_rows(spark, sf001).where(F.col("Sales").isNotNull()).select("Category", "Sales").collect()
    groups = defaultdict(list)
    for r in rows:
        if not (math.isnan(r["Sales"]) or math.isinf(r["Sales"])):
            groups[r["Category"]].append(r["Sales"])
    for r in jobs.approx_sales_quantiles_by_category(spark, sf001).collect():
        vals = sorted(groups[r["Category"]])
        assert r["line_count"] == len(vals)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            share = sum(1 for v in vals if v <= r[name]) / len(vals)
            assert abs(share - q) <= 0.01 + 1 / len(vals), (r["Category"], name, share)


def test_approx_top_products_bounds(spark, sf001):
    counts = Counter(p for (p,) in curated_py(sf001, "Product_ID") if p is not None)
    n = sum(counts.values())
    got = {r["Product_ID"]: r["est_lines"] for r in jobs.approx_top_products(spark, sf001).collect()}
    for p, c in counts.items():
        if c > 0.01 * n:
            assert p in got
        if c < 0.005 * n:
            assert p not in got
    for p, est in got.items():
        assert abs(est - counts[p]) <= 0.001 * n


def test_sample_is_a_seeded_bernoulli_subset(spark, sf001):
    a = multiset(jobs.sample_lines_by_region(spark, sf001, seed=7).collect())
    b = multiset(jobs.sample_lines_by_region(spark, sf001, seed=7).collect())
    assert a == b
    full = multiset(jobs.curated_rows(spark, sf001).collect())
    assert not a - full
    per_region = Counter(r[12] for r in full.elements())
    sampled = Counter(r[12] for r in a.elements())
    for region, n in per_region.items():
        assert abs(sampled[region] - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1


def test_equal_rows_are_sampled_independently(spark):
    same = spark.range(20_000).select(F.lit("x").alias("text"), F.lit(1.5).alias("amount"))
    sizes = [sketches.bernoulli_sample(same, 0.01, seed).count() for seed in range(3)]
    assert all(abs(n - 200) <= 4 * math.sqrt(0.0099 * 20_000) for n in sizes) and len(set(sizes)) > 1


def test_frequent_itemsets_match_brute_force(spark, sf0001):
    baskets = defaultdict(set)
    for order, product in curated_py(sf0001, "Order_ID, Product_ID"):
        if order is not None:
            baskets[order]
            if product is not None:
                baskets[order].add(product)
    b = len(baskets)
    min_count = math.ceil(0.001 * b)
    expected = {}
    size = 1
    candidates = {frozenset([p]) for items in baskets.values() for p in items}
    while candidates:
        counts = Counter()
        for items in baskets.values():
            for c in candidates:
                if c <= items:
                    counts[c] += 1
        frequent = {c: n for c, n in counts.items() if n >= min_count}
        expected.update(frequent)
        size += 1
        keys = list(frequent)
        candidates = {x | y for x, y in itertools.combinations(keys, 2) if len(x | y) == size}
    got = {frozenset(r["items"]): r["support_count"] for r in jobs.frequent_product_itemsets(spark, sf0001).collect()}
    assert got == expected


def test_identity_components_match_union_find(spark, sf001):
    import unicodedata

    rows = curated_py(sf001, "Customer_ID, Customer_Name, Postal_Code")
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    groups = defaultdict(set)
    for cid, name, postal in rows:
        if cid is None:
            continue
        parent.setdefault(cid, cid)
        if name is not None and postal is not None:
            key = " ".join(unicodedata.normalize("NFC", name).casefold().split())
            groups[(key, postal)].add(cid)
    for ids in groups.values():
        ids = sorted(ids)
        for other in ids[1:]:
            ra, rb = find(ids[0]), find(other)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for cid in parent:
        members[find(cid)].append(cid)
    expected = {}
    for ids in members.values():
        for cid in ids:
            expected[cid] = (min(ids), len(ids))
    got = {r["Customer_ID"]: (r["component_id"], r["component_size"])
           for r in jobs.customer_identity_components(spark, sf001).collect()}
    assert got == expected


def test_classifier_beats_majority_on_held_out_lines(spark, sf001):
    row = jobs.loss_line_classifier(spark, sf001).collect()[0]
    assert row["test_rows"] > 0
    assert row["accuracy"] >= row["majority_baseline"]
    assert row["auc"] > 0.6


def test_segments_cover_each_customer_once(spark, sf001):
    rows = jobs.customer_segments_clustering(spark, sf001).collect()
    ids = [r["Customer_ID"] for r in rows]
    assert len(ids) == len(set(ids)) > 0
    assert {r["segment"] for r in rows} <= set(range(4))


def test_preview_returns_the_first_row_ids(spark, sf001):
    got = [r["Row_ID"] for r in jobs.preview_curated(spark, sf001).collect()]
    ids = sorted((r[0] for r in curated_py(sf001, "Row_ID")), key=lambda v: (v is None, v))[:5]
    assert sorted(got, key=lambda v: (v is None, v)) == ids


def test_table_profile_shapes(spark, sf001):
    rows = jobs.table_profile(spark, sf001).collect()
    landed = [r for r in rows if r["stage"] == "landed"]
    curated = [r for r in rows if r["stage"] == "curated"]
    assert [r["column_name"] for r in landed][-3:] == ["file_name", "line_no", "landed_at"]
    assert {r["column_count"] for r in landed} == {24} and {r["column_count"] for r in curated} == {23}
    assert {r["data_type"] for r in curated} == {"int", "string", "date", "double"}
    n_landed = duck_for(sf001).execute("SELECT count(*) FROM landed_lines").fetchone()[0]
    n_curated = len(curated_py(sf001, "Row_ID"))
    assert {r["row_count"] for r in landed} == {n_landed}
    assert {r["row_count"] for r in curated} == {n_curated}


def test_star_schema_check_all_ok(spark, sf0001):
    rows = jobs.star_table_schema_check(spark, sf0001).collect()
    assert len(rows) == 24
    assert {r["status"] for r in rows} == {"ok"}


def test_star_join_keeps_rows_and_totals(spark, sf001):
    curated = jobs.curated_rows(spark, sf001)
    totals = [F.count(F.lit(1)), *[exact_sum(c) for c in ("Sales", "Revenue", "Profit")]]
    facts = star.fact_sales(curated).agg(*totals).collect()[0]
    widened = star.star_join(curated).agg(*totals).collect()[0]
    assert tuple(facts) == tuple(widened)


def test_salted_lookup_equals_broadcast_lookup(spark, sf001):
    curated = jobs.curated_rows(spark, sf001)
    facts = star.fact_sales(curated)
    dim = star.dim_customer_latest(curated)
    broadcast = joins.lookup_join(facts, dim, "Customer_ID")
    salted = joins.lookup_join(facts, dim, "Customer_ID", broadcast_limit=0)
    wide = joins.lookup_join(facts, dim, "Customer_ID", broadcast_bytes=10)
    assert sorted(map(str, wide.collect())) == sorted(map(str, salted.collect()))
    plan = salted._jdf.queryExecution().executedPlan().toString()
    assert "_salt" in plan
    assert_same([tuple(r) for r in broadcast.collect()], [tuple(r) for r in salted.collect()])


def test_quarantine_plus_curated_is_landed(spark, sf001):
    landed = src.landed_lines(spark, sf001)
    q = cleaning.quarantine_lines(landed).count()
    c = cleaning.curate_sales(landed).count()
    assert q + c == landed.count()

"""What leaves the sales tables: the change feed, the anonymous extract, and customers who are forgotten."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from retailmart import jobs
from retailmart.plans import change_feed, retention
from retailmart.plans.extracts import anonymous_extract
from retailmart.schema import CURATED_COLUMNS
from retailmart.session import new_run_dir
from retailmart.sources import landed as src
from tests.builders import landed
from tests.compare import multiset, rows_of_spark


def fed(spark, target):
    feed = change_feed.change_feed(spark, target).select("change_date", "change", "Row_ID", "Sales").collect()
    return sorted((r[0].day, *r[1:]) for r in feed)


def test_feed_after_each_run(spark):
    one = {"row_id": "1"}
    lines = landed(spark, ("a.csv", 2, 1, one), ("a.csv", 3, 1, {"row_id": "2"}), ("b.csv", 2, 2, {**one, "sales": "8"}), ("b.csv", 2, 2, {**one, "sales": "8"}),
                   ("c.csv", 2, 3, {**one, "sales": "8.0"}), ("d.csv", 2, 2, {**one, "sales": "10.50"}), ("e.csv", 2, 4, {**one, "sales": "n/a"}))
    files = lines.select("file_name", "landed_at").distinct()
    target = new_run_dir(spark, "feed-test")

    def run(*names):
        return change_feed.feed_new_files(spark, lines, files.where(F.col("file_name").isin(*names)), target)

    first = [(2, "insert", 1, 10.5), (2, "insert", 2, 10.5)]
    assert run("a.csv") == 1 and fed(spark, target) == first
    assert run("a.csv", "b.csv") == 1 and fed(spark, target) == [*first, (3, "update", 1, 8.0)]
    assert run("a.csv", "b.csv") == 0
    # Another file of the same day takes the correction back, so the next day's file brings the change.
    assert run("a.csv", "b.csv", "c.csv", "d.csv", "e.csv") == 3
    assert fed(spark, target) == [*first, (4, "update", 1, 8.0)]


def test_latest_feed_rows_are_the_current_lines(spark, odd_dir):
    feed = jobs.sales_change_feed(spark, odd_dir)
    latest = feed.groupBy("Row_ID").agg(F.max(F.struct("change_date", *CURATED_COLUMNS)).alias("r")).select(*[f"r.{c}" for c in CURATED_COLUMNS])
    assert multiset(rows_of_spark(latest)) == multiset(rows_of_spark(jobs.upsert_curated_lines(spark, odd_dir).drop("landed_at")))


def test_places_are_as_fine_as_privacy_allows(spark):
    groups = {("East", "Ohio", "Elmdale", "1"): 3, ("East", "Ohio", "Elmdale", "2"): 1, ("East", "Ohio", "Marl", None): 2, ("East", "Iowa", "X", "3"): 2,
              ("West", "Utah", "Y", "4"): 1}
    rows = [(*place, f"{place}{c}", 1.0) for place, n in groups.items() for c in range(n) for _ in range(2)]
    sales = spark.createDataFrame(rows, "Region string, State string, City string, Postal_Code string, Customer_ID string, Sales double")
    blank = {c: F.lit(None).cast("string") for c in ("Order_Date", "Product_ID", "Category", "Sub_Category", "Product_Name", "Quantity", "Discount", "Profit", "Revenue")}
    target = new_run_dir(spark, "extract-test")
    got = anonymous_extract(spark, sales.withColumns(blank), target, min_customers=3).collect()
    want = {("East", "Ohio", "Elmdale", "1"): 6, ("East", "Ohio", None, None): 6}
    assert Counter(tuple(r[c] for c in ("Region", "State", "City", "Postal_Code")) for r in got) == want
    assert {r[0]: r[1] for r in spark.read.parquet(f"{target}/report").collect()} == {4: 6, 2: 6, 0: 6}


def test_expired_customers_are_cleared_everywhere(spark, odd_dir):
    root = new_run_dir(spark, "retention-test")
    retention.load_layers(spark, src.landed_lines(spark, odd_dir), root)
    before = spark.read.parquet(f"{root}/curated").collect()
    component = {r["Customer_ID"]: r["component_id"] for r in jobs.customer_identity_components(spark, odd_dir).collect()}
    last = defaultdict(list)
    for r in before:
        if r["Order_Date"] is not None:
            last[component[r["Customer_ID"]]].append(r["Order_Date"])
    newest = max(map(max, last.values()))
    expired = {c for c, own in component.items() if own in last and (newest - max(last[own])).days > 730}
    assert expired

    after = retention.expire_customers(spark, root)
    want = [tuple(None if r["Customer_ID"] in expired and c in retention.PERSONAL else r[c] for c in CURATED_COLUMNS) for r in before]
    assert multiset(rows_of_spark(after)) == multiset(want)
    for name, key in retention.LAYERS.items():
        held = {r[0] for r in spark.read.parquet(f"{root}/{name}").select(key).distinct().collect()}
        assert held and not held & expired
    report = spark.read.parquet(f"{root}/expiry/*/report").first()
    assert report["ids"] == len(expired) and report["curated_rows"] == sum(r["Customer_ID"] in expired for r in before)

    again = retention.expire_customers(spark, root)
    assert multiset(rows_of_spark(again)) == multiset(want)

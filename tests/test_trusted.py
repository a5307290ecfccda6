"""Recovered lines, conformed places and the trusted table that holds both."""

import pytest
from pyspark.sql import functions as F

from retailmart import jobs
from retailmart.operators import cleaning
from retailmart.operators.geography import conform_geography
from retailmart.operators.joins import greatest_per_key
from retailmart.operators.recovery import recover_shifted_lines
from retailmart.schema import CURATED_COLUMNS
from retailmart.sources import landed as src
from tests.builders import areas, landed
from tests.compare import multiset, rows_of_spark

WHOLE = {"product_name": 'Chair, oak, 30"'}
SHIFTED = {"product_name": "Chair", "sales": ' oak, 30"', "quantity": "99.5", "discount": "3", "profit": "20"}


def test_shifted_line_is_realigned_once(spark):
    lines = [("a.csv", n, 1, WHOLE) for n in range(2, 40)]
    rows = recover_shifted_lines(landed(spark, *lines, ("b.csv", 2, 2, SHIFTED))).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["Product_Name"], r["Sales"], r["Quantity"], r["Discount"], r["Profit"]) == ('Chair, oak, 30"', 99.5, 3, 0.2, None)
    assert (r["Revenue"], r["Profit_Margin"], r["file_name"], r["line_no"]) == (298.5, None, "b.csv", 2)


@pytest.mark.parametrize("changed", [
    {"product_id": "OTHER"}, {"sales": None}, {"product_name": None}, {"sales": "oak, 30\""}, {"quantity": "n/a"}, {"profit": None},
])
def test_other_dropped_lines_stay_dropped(spark, changed):
    rows = landed(spark, ("a.csv", 2, 1, WHOLE), ("b.csv", 2, 2, {**SHIFTED, **changed}))
    assert recover_shifted_lines(rows).collect() == []


def test_recovered_lines_are_not_curated(spark, odd_dir):
    lines = src.landed_lines(spark, odd_dir)
    keys = ["file_name", "line_no"]
    recovered = recover_shifted_lines(lines)
    assert recovered.count() > 0
    assert recovered.join(cleaning.curate_sales(lines, ("file_name", "line_no")), keys, "left_semi").isEmpty()


def test_places_are_conformed(spark):
    listed = areas(spark, ("01210", "Elmdale", "Ohio", "East", "United States"), ("90210", "Lakeside", "Iowa", "West", "United States"),
                   ("90211", "LAKESIDE", "Iowa", "West", "United States"))
    cases = [
        ({"postal_code": " 1210 ", "city": "Wrong", "state": None}, ("01210", "Elmdale", "Ohio", "East", True)),
        ({"postal_code": "01210-1234"}, ("01210", "Elmdale", "Ohio", "East", True)),
        ({"postal_code": None, "city": "elmdale ", "region": "WEST"}, (None, "Elmdale", "Ohio", "West", False)),
        # Two spellings are listed, so neither is taken.
        ({"postal_code": "1", "city": "lakeside", "state": "iowa"}, ("1", "lakeside", "Iowa", "East", False)),
    ]
    sales = cleaning.curate_sales(landed(spark, *[("a.csv", i, 1, {**c, "row_id": str(i)}) for i, (c, _) in enumerate(cases)]))
    once = conform_geography(sales, listed)
    got = {r["Row_ID"]: tuple(r[c] for c in ("Postal_Code", "City", "State", "Region", "area_known")) for r in once.collect()}
    assert got == {i: want for i, (_, want) in enumerate(cases)}
    again = conform_geography(once.drop("area_known"), listed)
    assert multiset(rows_of_spark(again)) == multiset(rows_of_spark(once))


def test_conforming_keeps_rows_and_totals(spark, odd_dir):
    before, after = jobs.curated_rows(spark, odd_dir), jobs.conform_line_geography(spark, odd_dir)
    same = [c for c in CURATED_COLUMNS if c not in ("Postal_Code", "City", "State", "Region", "Country")]
    assert multiset(rows_of_spark(before.select(*same))) == multiset(rows_of_spark(after.select(*same)))


def test_only_rows_that_share_a_key_are_compared(spark):
    rows = spark.createDataFrame([(1, 1, "a"), (1, 2, "b"), (2, 1, "c"), (None, 1, "d"), (None, 1, "e")], "k int, at int, v string")
    best = greatest_per_key(rows, ["k"], ["at"])
    assert sorted(map(tuple, best.collect()), key=str) == [(1, 2, "b"), (2, 1, "c"), (None, 1, "e")]
    assert "LeftAnti" in best._jdf.queryExecution().toString()

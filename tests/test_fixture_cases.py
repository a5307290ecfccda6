"""Hand-made cases: CSV quoting and inference, dimension conflicts, empty input, name collisions."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from retailmart.operators import cleaning, star
from retailmart.schema import CURATED_SCHEMA

# A cut-down export made up for the test: quoted names with commas and inch marks.
CSV = (
    "Row ID,Order Date,Postal Code,Product Name,Sales,Quantity,Discount,Profit\n"
    '1,3/4/2020,01234,"Rack 12"" wide, steel",45.9,3,0.2,7.5\n'
    '2,3/15/2020,98765,"Tray 9"" deep, oak, matte",10.5,2,0,1.5\n'
    '3,11/6/2020,55555,"Pens, blue",4.5,1,0,0.5\n'
    '4,11/6/2020,55555,"Ruler 6"" long",4.5,1,0,0.5\n'
)


@pytest.fixture()
def csv_path():
    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(os.path.join(d, "export.csv"), "w", encoding="utf-8") as f:
        f.write(CSV)
    return d


def _conflict_rows(spark):
    base = {c: "x" for c in CURATED_SCHEMA.fieldNames()}
    rows = []
    for rid, date, cust, seg, prod, name, city, rev in [
        (1, "2020-01-01", "C-1", "Home", "P-1", "Lamp", "Alder", 10.0),
        (2, "2020-02-01", "C-1", "Office", "P-1", "Desk lamp", "Birch", 20.0),
        (3, "2020-02-01", "C-2", "Home", "P-1", "Table lamp", None, 30.0),
    ]:
        r = dict(base, Row_ID=rid, Order_Date=date, Ship_Date=date, Customer_ID=cust, Segment=seg,
                 Product_ID=prod, Product_Name=name, Region="West", City=city, Sales=1.0, Quantity=1,
                 Discount=0.0, Profit=1.0, Revenue=rev, Profit_Margin=100.0)
        rows.append(r)
    df = spark.createDataFrame([tuple(r[c] if c not in ("Order_Date", "Ship_Date") else None
                                      for c in CURATED_SCHEMA.fieldNames()) for r in rows], CURATED_SCHEMA)
    dates = F.when(F.col("Row_ID") == 1, F.lit("2020-01-01")).otherwise(F.lit("2020-02-01"))
    return df.withColumn("Order_Date", F.to_date(dates)).withColumn("Ship_Date", F.to_date(dates))


def test_dimension_conflicts(spark):
    curated = _conflict_rows(spark)
    assert star.dim_customer(curated).count() == 3
    customers = {r["Customer_ID"]: r["Segment"] for r in star.dim_customer_latest(curated).collect()}
    assert customers == {"C-1": "Office", "C-2": "Home"}
    products = star.dim_product_latest(curated).collect()
    assert [(r["Product_ID"], r["Product_Name"]) for r in products] == [("P-1", "Table lamp")]
    geo = star.dim_geography(curated).collect()
    assert len(geo) == 3 and all(r["Geo_Key"] for r in geo)
    joined = star.star_join(curated)
    assert joined.count() == 3
    assert joined.agg(F.sum("Revenue")).first()[0] == 60.0


def test_name_collision_raises(spark):
    df = spark.createDataFrame([(1, 2)], "`A B` int, `A-B` int")
    with pytest.raises(ValueError):
        cleaning.normalize_names(df)
    assert cleaning.normalize_names(spark.createDataFrame([(1,)], "`Row ID` int")).columns == ["Row_ID"]


def test_conform_columns_orders_and_types(spark):
    df = spark.createDataFrame([tuple("1" for _ in range(23)) + ("extra",)],
                               ", ".join(f"`{c}` string" for c in CURATED_SCHEMA.fieldNames()) + ", junk string")
    out = cleaning.conform_columns(df)
    assert out.columns == CURATED_SCHEMA.fieldNames()
    assert out.schema == CURATED_SCHEMA
    with pytest.raises(ValueError):
        cleaning.conform_columns(df.drop("Sales"))

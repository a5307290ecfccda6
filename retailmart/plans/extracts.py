"""Line-level sales for outside analysts, with places only as fine as privacy allows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailmart.operators.joins import lookup_join
from retailmart.operators.kpi import order_month
from retailmart.session import DENSE, written

PLACE = ["Region", "State", "City", "Postal_Code"]
MEASURES = ["Product_ID", "Category", "Sub_Category", "Product_Name", "Sales", "Quantity", "Discount", "Profit", "Revenue"]
MIN_CUSTOMERS = 10


def place_levels(sales: DataFrame, min_customers: int = MIN_CUSTOMERS) -> DataFrame:
    """(place, level): how many place columns may be shown for each full place; 0 withholds its rows.

    The rounds work on distinct places and customers, not on sales rows: first
    full places are judged, then what is left without postal codes, and so on.
    """
    left = written(sales.select(F.struct(*PLACE).alias("place"), "Customer_ID").distinct(), "place-customers")
    levels = None
    for level in range(len(PLACE), 0, -1):
        # Structs are equal where their columns are equal or both NULL.
        shown = F.struct(*[F.col("place")[c].alias(c) for c in PLACE[:level]])
        rows = left.withColumn("shown", shown)
        large = rows.groupBy("shown").agg(F.count_distinct("Customer_ID").alias("n")).where(F.col("n") >= min_customers).select("shown")
        large = written(large, "published-places")
        found = rows.join(large, "shown", "left_semi").select("place").distinct().withColumn("level", F.lit(level))
        levels = found if levels is None else levels.unionByName(found)
        left = written(rows.join(large, "shown", "left_anti").drop("shown"), "places-left")
    return written(levels.unionByName(left.select("place").distinct().withColumn("level", F.lit(0))), "place-levels")


def anonymous_extract(spark: SparkSession, sales: DataFrame, target: str, min_customers: int = MIN_CUSTOMERS) -> DataFrame:
    """Write the extract under target/extract and the rows of each level under target/report; returns the extract.

    No published combination of place columns covers fewer than min_customers
    customers. Ids of lines, orders and customers, names and exact dates are left out.
    """
    rows = lookup_join(sales.withColumn("place", F.struct(*PLACE)), place_levels(sales, min_customers), "place")
    places = [F.when(F.col("level") > i, F.col(c)).alias(c) for i, c in enumerate(PLACE)]
    rows.groupBy("level").agg(F.count(F.lit(1)).alias("row_count")).write.parquet(f"{target}/report")
    rows.where("level > 0").select(order_month().alias("order_month"), *places, *MEASURES).write.options(**DENSE).parquet(f"{target}/extract")
    return spark.read.parquet(f"{target}/extract")


# DuckDB reference SQL over a query for the sales rows: the rounds one by one.

def sql_anonymous_extract(sales: str, min_customers: int = MIN_CUSTOMERS) -> str:
    rounds, parts = [f"r4 AS (SELECT *, row_number() OVER () AS id FROM ({sales}) s)"], []
    for level in range(4, 0, -1):
        keys = ", ".join(PLACE[:level])
        rounds.append(f"g{level} AS (SELECT {keys} FROM r{level} GROUP BY {keys} HAVING count(DISTINCT Customer_ID) >= {min_customers})")
        same = " AND ".join(f"r.{c} IS NOT DISTINCT FROM g.{c}" for c in PLACE[:level])
        rounds.append(f"p{level} AS (SELECT r.* FROM r{level} r SEMI JOIN g{level} g ON {same})")
        rounds.append(f"r{level - 1} AS (SELECT * FROM r{level} WHERE id NOT IN (SELECT id FROM p{level}))")
        shown = ", ".join([*PLACE[:level], *[f"NULL AS {c}" for c in PLACE[level:]]])
        parts.append(f"SELECT CAST(date_trunc('month', Order_Date) AS DATE) AS order_month, {shown}, {', '.join(MEASURES)} FROM p{level}")
    return f"WITH {', '.join(rounds)} {' UNION ALL '.join(parts)}"

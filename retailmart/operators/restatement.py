"""Revenue by month as it was known at each later month end, while late and corrected lines kept landing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailmart.functions import exact_sum, finite, sum_of_sums, to_double
from retailmart.operators.cleaning import CURATED_LINES_SQL
from retailmart.operators.kpi import order_month, sql_exact_sum


def version_changes(lines: DataFrame) -> DataFrame:
    """(known_month, order_month, sign, Revenue): what each landing month adds and takes back.

    A line counts from the month its version landed in until the month a later
    version lands. Only the last version of a month is ever known at a month
    end, so versions are reduced to one per line and month before they are put
    in order, and every version adds two rows at most, however many months follow.
    """
    month = F.trunc(F.col("landed_at").cast("date"), "month")
    version = F.struct("landed_at", "file_name", "line_no", order_month().alias("order_month"), "Revenue")
    last = lines.where("Row_ID IS NOT NULL").groupBy("Row_ID", month.alias("known_month")).agg(F.max(version).alias("v"))
    replaced = F.lead("known_month").over(Window.partitionBy("Row_ID").orderBy("known_month"))
    spans = last.select("known_month", replaced.alias("replaced"), "v.order_month", "v.Revenue")
    ends = F.array(F.struct(F.col("known_month"), F.lit(1).alias("sign")), F.struct(F.col("replaced").alias("known_month"), F.lit(-1).alias("sign")))
    return spans.select(F.inline(ends), "order_month", "Revenue").where("known_month IS NOT NULL")


def revenue_as_known(lines: DataFrame) -> DataFrame:
    """(known_month, order_month, line_count, total_revenue) for each month in which a line landed.

    lines: curated rows with landed_at, file_name and line_no; those without a
    Row_ID are left out. Lines that land later never change earlier months.
    """
    changes = version_changes(lines)
    monthly = changes.groupBy("known_month", "order_month").agg(
        F.sum("sign").alias("lines"), F.sum(F.when(finite("Revenue"), F.col("sign"))).alias("amounts"),
        exact_sum(F.col("Revenue") * F.col("sign")).alias("revenue"))
    # From here on there is one row per pair of months.
    by_month = Window.partitionBy("order_month").orderBy("known_month")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = monthly.select(
        "order_month", "known_month", F.lead("known_month").over(by_month).alias("until"), F.sum("lines").over(so_far).alias("line_count"),
        F.when(F.sum("amounts").over(so_far) > 0, to_double(sum_of_sums("revenue", so_far))).alias("total_revenue"))
    months = known.withColumn("months", F.collect_set("known_month").over(Window.partitionBy()))
    same = F.filter("months", lambda m: (m >= F.col("known_month")) & (F.col("until").isNull() | (m < F.col("until"))))
    return months.where("line_count > 0").select(F.explode(same).alias("known_month"), "order_month", "line_count", "total_revenue")


# DuckDB reference SQL over landed_lines: all versions are ranked anew for every month.

REVENUE_AS_KNOWN_SQL = f"""
WITH lines AS (SELECT * FROM ({CURATED_LINES_SQL}) c WHERE Row_ID IS NOT NULL),
months AS (SELECT DISTINCT date_trunc('month', landed_at) AS month FROM lines),
known AS (
  SELECT month, l.* FROM months JOIN lines l ON l.landed_at < month + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY month, Row_ID ORDER BY landed_at DESC, file_name DESC, line_no DESC) = 1
)
SELECT CAST(month AS DATE) AS known_month, CAST(date_trunc('month', Order_Date) AS DATE) AS order_month,
  CAST(count(*) AS BIGINT) AS line_count, {sql_exact_sum('Revenue')} AS total_revenue
FROM known GROUP BY ALL
"""

"""The revenue bridge: what moves each region's revenue from the curated to the trusted table, cause by cause."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailmart.functions import exact_sum, to_double

LINE = ["file_name", "line_no"]


def revenue_bridge(curated: DataFrame, trusted: DataFrame) -> DataFrame:
    """(Region, cause, lines_added, lines_removed, revenue_change) between two tables with Region, Revenue, file_name and line_no.

    repeated_delivery: further rows of a line that was delivered more than
    once. replaced_version: lines the trusted table no longer holds.
    recovered_line: lines only it holds. moved_region: lines whose region
    differs, removed from the old one and added to the new one. In every
    region the changes add up to the difference of the tables.
    """
    start = curated.groupBy(*LINE).agg(F.count(F.lit(1)).alias("rows"), F.max(F.struct("Region", "Revenue")).alias("old"))
    both = start.join(trusted.select(*LINE, F.struct("Region", "Revenue").alias("new")), LINE, "full")

    def change(cause: str, line: str, rows: Column, when: Column) -> Column:
        return F.when(when, F.struct(F.col(f"{line}.Region"), F.lit(cause).alias("cause"), rows.cast("long").alias("rows"), F.col(f"{line}.Revenue")))

    was, stays = F.col("old").isNotNull(), F.col("new").isNotNull()
    moved = was & stays & ~F.col("old.Region").eqNullSafe(F.col("new.Region"))
    changes = both.select(F.inline(F.array_compact(F.array(
        change("repeated_delivery", "old", 1 - F.col("rows"), F.col("rows") > 1),
        change("replaced_version", "old", F.lit(-1), was & ~stays),
        change("recovered_line", "new", F.lit(1), stays & ~was),
        change("moved_region", "old", F.lit(-1), moved),
        change("moved_region", "new", F.lit(1), moved)))))
    totals = changes.groupBy("Region", "cause").agg(
        F.sum(F.greatest("rows", F.lit(0))).alias("lines_added"), F.sum(F.greatest(-F.col("rows"), F.lit(0))).alias("lines_removed"),
        exact_sum(F.col("Revenue") * F.col("rows")).alias("revenue"))
    return totals.select("Region", "cause", "lines_added", "lines_removed", to_double("revenue").alias("revenue_change"))


# DuckDB reference SQL over tables `curated_lines` and `trusted`.

def sql_revenue_bridge(curated: str, trusted: str) -> str:
    amount = "fsum(CASE WHEN isfinite(Revenue) THEN sign * Revenue END)"
    return f"""
WITH start AS (SELECT *, row_number() OVER (PARTITION BY file_name, line_no) AS copy FROM ({curated}) c),
target AS (SELECT * FROM ({trusted}) t),
changes AS (
  SELECT Region, 'repeated_delivery' AS cause, -1 AS sign, Revenue FROM start WHERE copy > 1
  UNION ALL SELECT Region, 'replaced_version', -1, Revenue FROM start s ANTI JOIN target t USING (file_name, line_no) WHERE copy = 1
  UNION ALL SELECT Region, 'recovered_line', 1, Revenue FROM target t ANTI JOIN start s USING (file_name, line_no)
  UNION ALL SELECT unnest([s.Region, t.Region]), 'moved_region', unnest([-1, 1]), unnest([s.Revenue, t.Revenue])
    FROM start s JOIN target t USING (file_name, line_no) WHERE copy = 1 AND s.Region IS DISTINCT FROM t.Region
)
SELECT Region, cause, CAST(count(*) FILTER (WHERE sign > 0) AS BIGINT) AS lines_added,
  CAST(count(*) FILTER (WHERE sign < 0) AS BIGINT) AS lines_removed, {amount} AS revenue_change
FROM changes GROUP BY ALL
"""

"""Repair of shifted lines: landed rows whose product name was split at a comma on export.

In such a row the name is cut short, its rest stands in the sales field, and
sales, quantity and discount each stand one field further on; the profit is
lost. Cleaning drops these rows, because their measures do not cast. The whole
name of the same product on any other landed row proves the shift.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailmart.operators import cleaning
from retailmart.operators.cleaning import CURATED_LINES_SQL, curated_lines_sql
from retailmart.schema import CURATED_COLUMNS


def shifted_lines(landed: DataFrame) -> DataFrame:
    """Landed rows that cleaning drops and that a whole product name proves shifted, realigned.

    Whole names are reduced to one row each before the join, so a product with
    a large share of all rows is matched once per shifted row, not once per pair.
    """
    joined = F.concat("product_name", F.lit(","), "sales")
    dropped = landed.where(~cleaning.castable()).withColumn("_whole", joined).where("_whole IS NOT NULL")
    names = landed.where(F.contains("product_name", F.lit(","))).select("product_id", F.col("product_name").alias("_whole")).distinct()
    shifted = dropped.join(names, ["product_id", "_whole"], "left_semi")
    realigned = {"product_name": "_whole", "sales": "quantity", "quantity": "discount", "discount": "profit"}
    moved = {to: F.col(source) for to, source in realigned.items()}
    return shifted.withColumns({**moved, "profit": F.lit(None).cast("string")}).select(*landed.columns)


def recover_shifted_lines(landed: DataFrame, keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Curated rows of the shifted lines whose realigned measures cast; Profit and Profit_Margin are NULL."""
    return cleaning.curate_sales(shifted_lines(landed), keep)


def unrecovered_lines(landed: DataFrame) -> DataFrame:
    """Landed rows neither curated nor recovered, once per line however often they were delivered."""
    dropped = landed.where(~cleaning.castable()).dropDuplicates(["file_name", "line_no"])
    recovered = recover_shifted_lines(landed).select("file_name", "line_no").distinct()
    return dropped.join(recovered, ["file_name", "line_no"], "left_anti").select(*landed.columns)


# DuckDB reference SQL over landed_lines.

RECOVERED_LINES_SQL = f"""
WITH good AS ({CURATED_LINES_SQL}),
names AS (SELECT DISTINCT product_id, product_name FROM landed_lines),
realigned AS (
  SELECT l.* REPLACE (n.product_name AS product_name, l.quantity AS sales, l.discount AS quantity,
                      l.profit AS discount, NULL AS profit)
  FROM landed_lines l JOIN names n ON n.product_id = l.product_id AND n.product_name = l.product_name || ',' || l.sales
  WHERE (l.file_name, l.line_no) NOT IN (SELECT (file_name, line_no) FROM good)
)
{curated_lines_sql('realigned')}
"""

RECOVER_SHIFTED_LINES_SQL = f"SELECT {', '.join(CURATED_COLUMNS)}, file_name, line_no FROM ({RECOVERED_LINES_SQL}) r"

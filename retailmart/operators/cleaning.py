"""Cast, rename, repair and derive: landed text lines to typed and curated sales rows.

typed_sales keeps every landed row and only casts and derives; curate_sales
also drops rows whose Sales, Quantity or Discount does not cast and repairs
discounts written as percentages. Both are one narrow projection (and filter)
over the landed lines, so they never shuffle and fuse into one codegen stage.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailmart.functions import lenient_double, lenient_int, parse_date, ratio_pct, round2
from retailmart.schema import CURATED_COLUMNS, CURATED_NAME, EXPORT_FIELDS


def typed_columns(landed_names: bool = True) -> list[Column]:
    """The 23 typed columns computed from the 21 landed text fields, discount not repaired."""
    src = {c: F.col(c) for c in EXPORT_FIELDS}
    sales = lenient_double(src["sales"])
    quantity = lenient_int(src["quantity"])
    profit = lenient_double(src["profit"])
    out = []
    for field in EXPORT_FIELDS:
        name = CURATED_NAME[field]
        if field == "row_id":
            expr = src[field].try_cast("int")
        elif field in ("order_date", "ship_date"):
            expr = parse_date(src[field])
        elif field == "sales":
            expr = sales
        elif field == "quantity":
            expr = quantity
        elif field in ("discount", "profit"):
            expr = lenient_double(src[field])
        else:
            expr = src[field]
        out.append(expr.alias(name))
    return out


def cast_columns(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast text columns leniently: 'double' and 'int' follow the lenient rules, 'date' the date rule.

    Values that do not cast become NULL; nothing raises, whatever the ANSI setting.
    """
    casts = {"double": lenient_double, "int": lenient_int, "date": parse_date}
    return df.withColumns({c: casts[t](F.col(c)) for c, t in types.items()})


def drop_uncastable(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Keep rows whose listed columns all cast (rows already NULL there are dropped too)."""
    casts = {"double": lenient_double, "int": lenient_int, "date": parse_date}
    keep = F.lit(True)
    for c, t in types.items():
        keep = keep & casts[t](F.col(c)).isNotNull()
    return df.where(keep)


def derive_revenue(df: DataFrame) -> DataFrame:
    """Revenue = Sales x Quantity rounded half-up to 2 places (discount not applied)."""
    return df.withColumn("Revenue", round2(F.col("Sales") * F.col("Quantity")))


def derive_profit_margin(df: DataFrame) -> DataFrame:
    """Profit_Margin = Profit / Sales x 100 rounded to 2 places; NULL when Sales is 0 or NULL."""
    return df.withColumn("Profit_Margin", ratio_pct("Profit", "Sales"))


def conform_columns(df: DataFrame, schema=None) -> DataFrame:
    """Project the curated columns in canonical order with their curated types.

    Extra columns are dropped and a missing one raises. A column whose type
    differs is converted: text with the lenient casts or the date rule, other
    types with try_cast, so a bad value becomes NULL instead of failing the job.
    """
    from pyspark.sql import types as T

    from retailmart.schema import CURATED_SCHEMA

    schema = schema or CURATED_SCHEMA
    have = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in have]
    if missing:
        raise ValueError(f"missing columns: {missing}")
    out = []
    for f in schema.fields:
        c = F.col(f.name)
        if have[f.name] == f.dataType:
            out.append(c)
        elif isinstance(have[f.name], T.StringType) and isinstance(f.dataType, T.DoubleType):
            out.append(lenient_double(c).alias(f.name))
        elif isinstance(have[f.name], T.StringType) and isinstance(f.dataType, T.IntegerType):
            out.append(lenient_int(c).alias(f.name))
        elif isinstance(have[f.name], T.StringType) and isinstance(f.dataType, T.DateType):
            out.append(parse_date(c).alias(f.name))
        else:
            out.append(c.try_cast(f.dataType).alias(f.name))
    return df.select(*out)


def derived_columns(df: DataFrame) -> DataFrame:
    """Add Revenue = Sales x Quantity and Profit_Margin = Profit / Sales x 100, both rounded to 2 places."""
    return df.withColumns(
        {
            "Revenue": round2(F.col("Sales") * F.col("Quantity")),
            "Profit_Margin": ratio_pct("Profit", "Sales"),
        }
    )


def castable() -> Column:
    """True when a landed row's sales, quantity and discount all cast."""
    return (
        lenient_double("sales").isNotNull()
        & lenient_int("quantity").isNotNull()
        & lenient_double("discount").isNotNull()
    )


def repair_discount(column: str = "Discount") -> Column:
    """A discount above 1 (or NaN) is read as a percentage: divided by 100 and rounded to 2 places."""
    c = F.col(column)
    return F.when(c > 1, round2(c / 100)).otherwise(c)


def typed_sales(landed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every landed row cast, renamed and derived; nothing dropped or repaired."""
    typed = landed.select(*typed_columns(), *[F.col(k) for k in keep])
    return derived_columns(typed).select(*CURATED_COLUMNS, *keep)


def curate_sales(landed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Landed rows whose three measures cast, with discounts repaired and measures derived.

    keep names landed columns (such as file_name or landed_at) carried along
    after the 23 curated columns.
    """
    typed = landed.select(*typed_columns(), *[F.col(k) for k in keep])
    kept = typed.where(
        F.col("Sales").isNotNull() & F.col("Quantity").isNotNull() & F.col("Discount").isNotNull()
    ).withColumn("Discount", repair_discount())
    return derived_columns(kept).select(*CURATED_COLUMNS, *keep)


def quarantine_lines(landed: DataFrame) -> DataFrame:
    """Landed rows curation drops, with a flag per measure that does not cast."""
    flagged = landed.select(
        "file_name",
        "line_no",
        "row_id",
        "sales",
        "quantity",
        "discount",
        lenient_double("sales").isNull().alias("bad_sales"),
        lenient_int("quantity").isNull().alias("bad_quantity"),
        lenient_double("discount").isNull().alias("bad_discount"),
    )
    return flagged.where(F.col("bad_sales") | F.col("bad_quantity") | F.col("bad_discount"))


def normalize_names(df: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """Rename columns so a space or hyphen becomes '_' (case kept), or by an explicit mapping.

    Raises ValueError when two columns would end up with the same name.
    """
    if mapping is None:
        mapping = {c: re.sub(r"[ -]", "_", c) for c in df.columns}
    targets = [mapping.get(c, c) for c in df.columns]
    if len(set(targets)) != len(targets):
        dupes = sorted({t for t in targets if targets.count(t) > 1})
        raise ValueError(f"renaming would give duplicate column names: {dupes}")
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns and k != v})


def export_to_landed_names(df: DataFrame) -> DataFrame:
    """Rename export-header columns ('Row ID', 'Sub-Category', ...) to landed names (row_id, ...)."""
    normalized = normalize_names(df)
    return normalized.withColumnsRenamed({c: c.lower() for c in normalized.columns if c != c.lower()})


def flagged_curation(landed: DataFrame, flag: str = "_kept", keep: tuple[str, ...] = ()) -> DataFrame:
    """Every landed row with curated values (discount repaired) and a flag saying whether curation keeps it.

    Lets one scan report on curated rows and on all landed rows at once.
    """
    typed = landed.select(*typed_columns(), *[F.col(k) for k in keep])
    kept = F.col("Sales").isNotNull() & F.col("Quantity").isNotNull() & F.col("Discount").isNotNull()
    repaired = typed.withColumn(flag, kept).withColumn("Discount", repair_discount())
    return derived_columns(repaired).select(*CURATED_COLUMNS, flag, *keep)


# DuckDB reference SQL over the landed_lines table, stating what typed_sales and
# curate_sales return; tests compare the Spark results with it.

def sql_strip_space(x: str) -> str:
    return f"trim({x}, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))"


def sql_lenient_double(x: str) -> str:
    t = sql_strip_space(x)
    return (
        f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
        f"OR regexp_full_match(lower({t}), 'nan|[+-]?inf|[+-]?infinity') THEN TRY_CAST({t} AS DOUBLE) END)"
    )


def sql_lenient_int(x: str) -> str:
    t = sql_strip_space(x)
    digits = f"regexp_extract({t}, '^[+-]?([0-9]*)', 1)"
    return (
        f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN "
        f"TRY_CAST(regexp_extract({t}, '^[+-]?', 0) || CASE WHEN {digits} = '' THEN '0' ELSE {digits} END "
        f"AS INTEGER) END)"
    )


def sql_parse_date(x: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({x} AS DATE) "
        f"WHEN regexp_full_match({x}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
        f"THEN CAST(try_strptime({x}, '%m/%d/%Y') AS DATE) END)"
    )


def sql_round2(x: str) -> str:
    """Half-up rounding to 2 places of the shortest decimal form, NaN and infinities kept."""
    return (
        f"(CASE WHEN isfinite({x}) THEN round(TRY_CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,20)), 2)::DOUBLE "
        f"ELSE {x} END)"
    )


_TYPED_CORE_SQL = f"""
SELECT
  TRY_CAST(row_id AS INTEGER) AS Row_ID, order_id AS Order_ID,
  {sql_parse_date('order_date')} AS Order_Date, {sql_parse_date('ship_date')} AS Ship_Date,
  ship_mode AS Ship_Mode, customer_id AS Customer_ID, customer_name AS Customer_Name,
  segment AS Segment, country AS Country, city AS City, state AS State,
  postal_code AS Postal_Code, region AS Region, product_id AS Product_ID,
  category AS Category, sub_category AS Sub_Category, product_name AS Product_Name,
  {sql_lenient_double('sales')} AS Sales, {sql_lenient_int('quantity')} AS Quantity,
  {sql_lenient_double('discount')} AS Discount, {sql_lenient_double('profit')} AS Profit,
  file_name, line_no, landed_at
FROM landed_lines
"""

_DERIVED_SQL = (
    f"{sql_round2('Sales * Quantity')} AS Revenue, "
    f"{sql_round2('Profit / NULLIF(Sales, 0) * 100')} AS Profit_Margin"
)

_CURATED_COLUMNS_SQL = (
    "Row_ID, Order_ID, Order_Date, Ship_Date, Ship_Mode, Customer_ID, Customer_Name, Segment, "
    "Country, City, State, Postal_Code, Region, Product_ID, Category, Sub_Category, Product_Name, "
    "Sales, Quantity, Discount, Profit"
)

TYPED_SALES_SQL = f"SELECT {_CURATED_COLUMNS_SQL}, {_DERIVED_SQL} FROM ({_TYPED_CORE_SQL}) t"


def curated_lines_sql(source: str) -> str:
    """The curated rows of landed lines in `source`, with their file, line and landing time."""
    repaired = f"CASE WHEN Discount > 1 THEN {sql_round2('Discount / 100')} ELSE Discount END AS Discount,"
    return f"""
SELECT {_CURATED_COLUMNS_SQL.replace('Discount,', repaired)},
       {_DERIVED_SQL}, file_name, line_no, landed_at
FROM ({_TYPED_CORE_SQL.replace('FROM landed_lines', f'FROM {source}')}) t
WHERE Sales IS NOT NULL AND Quantity IS NOT NULL AND Discount IS NOT NULL
"""


CURATED_LINES_SQL = curated_lines_sql("landed_lines")

CURATED_SALES_SQL = f"SELECT * EXCLUDE (file_name, line_no, landed_at) FROM ({CURATED_LINES_SQL}) c"


def with_curated(sql: str) -> str:
    """Prefix a query over `curated` with the curated rows as a common table expression."""
    if sql.lstrip().upper().startswith("WITH "):
        return f"WITH curated AS ({CURATED_SALES_SQL}), {sql.lstrip()[5:]}"
    return f"WITH curated AS ({CURATED_SALES_SQL}) {sql}"

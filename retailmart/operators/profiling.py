"""Profiles and diagnostics of landed and curated tables, each in one scan where possible.

Counts over many columns are computed as one global aggregation (partial
aggregates per task, one tiny final merge) and turned into long form with
unpivot/stack, so the report has one row per column or check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailmart.functions import lenient_double, lenient_int, parse_date, strip_space
from retailmart.functions.casts import iso_date, us_date
from retailmart.operators.cleaning import castable
from retailmart.schema import EXPORT_FIELDS


def _long(row_df: DataFrame, names: list[str], key: str, value: str) -> DataFrame:
    """Turn a one-row frame with columns `names` into rows of (key, value)."""
    return row_df.unpivot([], names, key, value)


def schema_rows(df: DataFrame) -> list[tuple[int, str, str]]:
    """(ordinal, column name, lower-case type name) for each column, from the schema only."""
    out = []
    for i, f in enumerate(df.schema.fields, start=1):
        t = f.dataType.simpleString()
        t = {"timestamp_ntz": "timestamp", "integer": "int"}.get(t, t)
        out.append((i, f.name, t))
    return out


def table_profile(stages: list[tuple[str, DataFrame, Column]], source: DataFrame) -> DataFrame:
    """Row count, column count and column types per stage, all counted in one scan of `source`.

    Each stage is (name, frame whose schema is reported, predicate over source
    rows selecting the stage's rows).
    """
    counts = source.agg(*[F.count_if(pred).alias(f"n{i}") for i, (_, _, pred) in enumerate(stages)])
    entries = []
    for i, (name, frame, _) in enumerate(stages):
        cols = schema_rows(frame)
        for ordinal, col, typ in cols:
            entries.append(
                F.struct(
                    F.lit(name).alias("stage"),
                    F.lit(ordinal).alias("ordinal"),
                    F.lit(col).alias("column_name"),
                    F.lit(typ).alias("data_type"),
                    F.col(f"n{i}").cast("bigint").alias("row_count"),
                    F.lit(len(cols)).alias("column_count"),
                )
            )
    return counts.select(F.inline(F.array(*entries)))


def null_profile(df: DataFrame) -> DataFrame:
    """NULL count of every column in one pass; NaN and empty text are not NULL."""
    names = df.columns
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in names])
    return _long(counts, names, "column_name", "null_count")


def duplicate_profile(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Total rows, distinct rows over `columns` (NULL equal to NULL) and their difference.

    Rows are equal when the SHA-256 digests of their columns are, so the one
    shuffle moves a digest per row and not its texts. Repeats are merged
    map-side before it; the second aggregation is a global count of the groups.
    """
    # JSON leaves NULLs out, so they differ from any text.
    digest = F.unhex(F.sha2(F.to_json(F.struct(*(columns or df.columns))), 256))
    groups = df.groupBy(digest).agg(F.count(F.lit(1)).alias("n"))
    totals = groups.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    )
    return totals.withColumn("duplicate_rows", F.col("total_rows") - F.col("distinct_rows"))


def cleaning_funnel(landed: DataFrame) -> DataFrame:
    """Rows before cleaning, after dropping uncastable measures, and at the end of curation."""
    ok = castable()
    counts = landed.agg(
        F.count(F.lit(1)).alias("landed"),
        F.count_if(ok).alias("castable"),
        F.count_if(ok).alias("curated"),
    )
    return _long(counts, ["landed", "castable", "curated"], "stage", "row_count")


def uncastable_values(landed: DataFrame, n: int = 10) -> DataFrame:
    """Up to n raw values per measure that do not cast, NULLs first then by code point.

    One scan: each row becomes up to three (measure, raw value) rows; a
    row_number filter per measure is planned as a window group limit, so each
    task keeps only its own first n per measure before the shuffle.
    """
    pairs = F.array(
        F.struct(F.lit("Sales").alias("column_name"), F.col("sales").alias("raw_value"),
                 lenient_double("sales").isNull().alias("bad")),
        F.struct(F.lit("Quantity").alias("column_name"), F.col("quantity").alias("raw_value"),
                 lenient_int("quantity").isNull().alias("bad")),
        F.struct(F.lit("Discount").alias("column_name"), F.col("discount").alias("raw_value"),
                 lenient_double("discount").isNull().alias("bad")),
    )
    bad = landed.select(F.inline(pairs)).where("bad").drop("bad")
    w = Window.partitionBy("column_name").orderBy(F.col("raw_value").asc_nulls_first())
    return bad.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def out_of_range_values(df: DataFrame, column: str, lo: float = 0.0, hi: float = 1.0, n: int = 20) -> DataFrame:
    """Up to n distinct values outside [lo, hi], ascending with NaN last; NULL is never listed."""
    c = F.col(column)
    out = df.where((c < lo) | (c > hi)).select(c.alias(column.lower())).distinct()
    return out.orderBy(F.col(column.lower()).asc()).limit(n)


def preview(df: DataFrame, n: int = 5, order_by: list[Column] | None = None) -> DataFrame:
    """The first n rows, in the given order (a take-ordered-and-project, no full sort)."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def date_quality(landed: DataFrame, columns: tuple[str, str] = ("order_date", "ship_date")) -> DataFrame:
    """Counts of each text form of the two dates plus lines that ship before they are ordered."""
    aggs = []
    names = []
    for c in columns:
        col = F.col(c)
        iso = iso_date(col).isNotNull()
        us = us_date(col).isNotNull()
        forms = {
            f"{c}:iso": iso,
            f"{c}:us": ~iso & us,
            f"{c}:invalid": col.isNotNull() & ~iso & ~us,
            f"{c}:null": col.isNull(),
        }
        for name, pred in forms.items():
            aggs.append(F.count_if(F.coalesce(pred, F.lit(False))).alias(name))
            names.append(name)
    first, second = (parse_date(c) for c in columns)
    aggs.append(F.count_if(F.coalesce(second < first, F.lit(False))).alias("ship_before_order"))
    names.append("ship_before_order")
    return _long(landed.agg(*aggs), names, "check_name", "row_count")


def geography_conformance(landed: DataFrame, areas: DataFrame, area_rows: int | None = None) -> DataFrame:
    """Counts of each kind of disagreement between a line's geography and the postal-area list.

    The postal-area list has one row per code; it is broadcast when its
    measured row count is within the lookup limit, else joined by shuffle.
    """
    from retailmart.operators.joins import lookup_join

    ref = areas.select(
        F.col("postal_code"),
        F.lit(True).alias("_known"),
        F.col("city").alias("_city"),
        F.col("state").alias("_state"),
        F.col("region").alias("_region"),
    )
    lines = landed.select("postal_code", "city", "state", "region", "country")
    joined = lookup_join(lines, ref, "postal_code", dim_rows=area_rows)

    def differs(a: str, b: str) -> Column:
        fa = F.lower(strip_space(a))
        fb = F.lower(strip_space(b))
        return F.coalesce(fa != fb, F.lit(True))

    known = F.coalesce(F.col("_known"), F.lit(False))
    counts = joined.agg(
        F.count_if(F.col("postal_code").isNull()).alias("postal_code_null"),
        F.count_if(F.col("postal_code").isNotNull() & ~known).alias("postal_code_unknown"),
        F.count_if(known & differs("city", "_city")).alias("city_mismatch"),
        F.count_if(known & differs("state", "_state")).alias("state_mismatch"),
        F.count_if(known & differs("region", "_region")).alias("region_mismatch"),
        F.count_if(F.coalesce(F.lower(strip_space("country")) != "united states", F.lit(True))).alias(
            "country_mismatch"
        ),
    )
    names = ["postal_code_null", "postal_code_unknown", "city_mismatch", "state_mismatch",
             "region_mismatch", "country_mismatch"]
    return _long(counts, names, "issue", "row_count")


def file_reconciliation(landed: DataFrame, files: DataFrame) -> DataFrame:
    """Per landing file: declared, landed (distinct line_no), delivered, curated and rejected lines.

    Lines are aggregated per file first; the file-level result (one row per
    file on each side) is then joined, so the join is small on both sides.
    """
    per_file = landed.groupBy("file_name").agg(
        F.count_distinct("line_no").alias("landed_lines"),
        F.count(F.lit(1)).alias("delivered_rows"),
        F.count_if(castable()).alias("curated_rows"),
    )
    joined = files.select("file_name", "declared_rows").join(per_file, "file_name", "left")
    zero = F.lit(0).cast("bigint")
    out = joined.select(
        "file_name",
        "declared_rows",
        F.coalesce("landed_lines", zero).alias("landed_lines"),
        F.coalesce("delivered_rows", zero).alias("delivered_rows"),
        F.coalesce("curated_rows", zero).alias("curated_rows"),
    ).withColumn("rejected_rows", F.col("delivered_rows") - F.col("curated_rows"))
    status = (
        F.when(F.col("declared_rows").isNull(), F.lit("no_count"))
        .when(F.col("declared_rows") == F.col("landed_lines"), F.lit("match"))
        .otherwise(F.lit("mismatch"))
    )
    return out.withColumn("status", status)


def file_order_span(landed: DataFrame, files: DataFrame) -> DataFrame:
    """Per file with parseable order dates: business date, order-date span and lag of the oldest line."""
    dated = landed.select("file_name", parse_date("order_date").alias("d")).where(F.col("d").isNotNull())
    per_file = dated.groupBy("file_name").agg(F.min("d").alias("min_order_date"), F.max("d").alias("max_order_date"))
    joined = per_file.join(files.select("file_name", "business_date"), "file_name", "inner")
    return joined.select(
        "file_name",
        "business_date",
        "min_order_date",
        "max_order_date",
        F.datediff("business_date", "min_order_date").alias("max_lag_days"),
    )



# DuckDB reference SQL over the landed tables for the profiles.

def _sql_castable() -> str:
    from retailmart.operators.cleaning import sql_lenient_double, sql_lenient_int

    return (f"({sql_lenient_double('sales')} IS NOT NULL AND {sql_lenient_int('quantity')} IS NOT NULL "
            f"AND {sql_lenient_double('discount')} IS NOT NULL)")


def _profiles_sql() -> dict[str, str]:
    from retailmart.operators.cleaning import sql_lenient_double, sql_lenient_int, sql_parse_date

    landed_cols = EXPORT_FIELDS + ["file_name", "line_no", "landed_at"]
    nulls = " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_count "
        "FROM landed_lines" for c in landed_cols
    )
    fields = ", ".join(EXPORT_FIELDS)
    ok = _sql_castable()
    bad = " UNION ALL ".join(
        f"SELECT '{name}' AS column_name, {raw} AS raw_value FROM landed_lines WHERE {cast} IS NULL"
        for name, raw, cast in [("Sales", "sales", sql_lenient_double("sales")),
                                ("Quantity", "quantity", sql_lenient_int("quantity")),
                                ("Discount", "discount", sql_lenient_double("discount"))]
    )
    forms = []
    for c in ("order_date", "ship_date"):
        iso = f"(regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST({c} AS DATE) IS NOT NULL)"
        us = (f"(regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
              f"AND try_strptime({c}, '%m/%d/%Y') IS NOT NULL)")
        forms += [
            (f"{c}:iso", f"coalesce({iso}, false)"),
            (f"{c}:us", f"coalesce(NOT {iso} AND {us}, false)"),
            (f"{c}:invalid", f"{c} IS NOT NULL AND NOT coalesce({iso}, false) AND NOT coalesce({us}, false)"),
            (f"{c}:null", f"{c} IS NULL"),
        ]
    forms.append(("ship_before_order", f"coalesce({sql_parse_date('ship_date')} < {sql_parse_date('order_date')}, false)"))
    dates = " UNION ALL ".join(
        f"SELECT '{n}' AS check_name, CAST(count(*) FILTER (WHERE {p}) AS BIGINT) AS row_count FROM landed_lines"
        for n, p in forms
    )
    fold = "lower(trim({}))"
    geo_issues = [
        ("postal_code_null", "l.postal_code IS NULL"),
        ("postal_code_unknown", "l.postal_code IS NOT NULL AND a.postal_code IS NULL"),
        ("city_mismatch", f"a.postal_code IS NOT NULL AND coalesce({fold.format('l.city')} <> "
                          f"{fold.format('a.city')}, true)"),
        ("state_mismatch", f"a.postal_code IS NOT NULL AND coalesce({fold.format('l.state')} <> "
                           f"{fold.format('a.state')}, true)"),
        ("region_mismatch", f"a.postal_code IS NOT NULL AND coalesce({fold.format('l.region')} <> "
                            f"{fold.format('a.region')}, true)"),
        ("country_mismatch", f"coalesce({fold.format('l.country')} <> 'united states', true)"),
    ]
    geo = " UNION ALL ".join(
        f"SELECT '{n}' AS issue, CAST(count(*) FILTER (WHERE {p}) AS BIGINT) AS row_count "
        "FROM landed_lines l LEFT JOIN postal_areas a ON l.postal_code = a.postal_code"
        for n, p in geo_issues
    )
    return {
        "null_profile": nulls,
        "duplicate_profile": (
            "SELECT CAST(count(*) AS BIGINT) AS total_rows, "
            f"CAST((SELECT count(*) FROM (SELECT DISTINCT {fields} FROM landed_lines)) AS BIGINT) AS distinct_rows, "
            f"CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT {fields} FROM landed_lines)) AS BIGINT) "
            "AS duplicate_rows FROM landed_lines"
        ),
        "cleaning_funnel": (
            "SELECT 'landed' AS stage, CAST(count(*) AS BIGINT) AS row_count FROM landed_lines UNION ALL "
            f"SELECT 'castable', CAST(count(*) FILTER (WHERE {ok}) AS BIGINT) FROM landed_lines UNION ALL "
            f"SELECT 'curated', CAST(count(*) FILTER (WHERE {ok}) AS BIGINT) FROM landed_lines"
        ),
        "uncastable_values": (
            "SELECT column_name, raw_value FROM (SELECT *, row_number() OVER (PARTITION BY column_name "
            f"ORDER BY raw_value ASC NULLS FIRST) AS rn FROM ({bad}) b) r WHERE rn <= 10"
        ),
        "date_quality_report": dates,
        "geography_conformance": geo,
        "file_reconciliation": (
            "SELECT f.file_name, f.declared_rows, coalesce(l.landed_lines, 0) AS landed_lines, "
            "coalesce(l.delivered_rows, 0) AS delivered_rows, coalesce(l.curated_rows, 0) AS curated_rows, "
            "coalesce(l.delivered_rows, 0) - coalesce(l.curated_rows, 0) AS rejected_rows, "
            "CASE WHEN f.declared_rows IS NULL THEN 'no_count' WHEN f.declared_rows = coalesce(l.landed_lines, 0) "
            "THEN 'match' ELSE 'mismatch' END AS status FROM landing_files f LEFT JOIN ("
            "SELECT file_name, CAST(count(DISTINCT line_no) AS BIGINT) AS landed_lines, "
            f"CAST(count(*) AS BIGINT) AS delivered_rows, CAST(count(*) FILTER (WHERE {ok}) AS BIGINT) "
            "AS curated_rows FROM landed_lines GROUP BY file_name) l ON f.file_name = l.file_name"
        ),
        "file_order_span": (
            "SELECT l.file_name, f.business_date, min(d) AS min_order_date, max(d) AS max_order_date, "
            "CAST(datediff('day', min(d), f.business_date) AS INTEGER) AS max_lag_days FROM "
            f"(SELECT file_name, {sql_parse_date('order_date')} AS d FROM landed_lines) l JOIN landing_files f "
            "ON l.file_name = f.file_name WHERE d IS NOT NULL GROUP BY l.file_name, f.business_date"
        ),
        "quarantine_rejected_lines": (
            "SELECT file_name, line_no, row_id, sales, quantity, discount, "
            f"{sql_lenient_double('sales')} IS NULL AS bad_sales, {sql_lenient_int('quantity')} IS NULL AS bad_quantity, "
            f"{sql_lenient_double('discount')} IS NULL AS bad_discount FROM landed_lines WHERE NOT {ok}"
        ),
    }


_PROFILE_SQL = _profiles_sql()
NULL_PROFILE_SQL = _PROFILE_SQL["null_profile"]
DUPLICATE_PROFILE_SQL = _PROFILE_SQL["duplicate_profile"]
CLEANING_FUNNEL_SQL = _PROFILE_SQL["cleaning_funnel"]
UNCASTABLE_VALUES_SQL = _PROFILE_SQL["uncastable_values"]
DATE_QUALITY_REPORT_SQL = _PROFILE_SQL["date_quality_report"]
GEOGRAPHY_CONFORMANCE_SQL = _PROFILE_SQL["geography_conformance"]
FILE_RECONCILIATION_SQL = _PROFILE_SQL["file_reconciliation"]
FILE_ORDER_SPAN_SQL = _PROFILE_SQL["file_order_span"]
QUARANTINE_REJECTED_LINES_SQL = _PROFILE_SQL["quarantine_rejected_lines"]


def _out_of_range_sql() -> str:
    from retailmart.operators.cleaning import TYPED_SALES_SQL

    return (f"SELECT DISTINCT Discount AS discount FROM ({TYPED_SALES_SQL}) t "
            "WHERE Discount < 0 OR Discount > 1 ORDER BY discount LIMIT 20")


OUT_OF_RANGE_DISCOUNTS_SQL = _out_of_range_sql()


def late_lines_by_month(sales_with_landing: DataFrame, late_days: int = 30) -> DataFrame:
    """Per order month: lines, lines that landed more than `late_days` days after their order date,
    and the largest landing delay in days.

    Late lines change totals of months already reported, so this shows how long
    a month keeps moving. Input: curated rows with their landed_at.
    """
    dated = sales_with_landing.where(F.col("Order_Date").isNotNull()).select(
        F.trunc("Order_Date", "month").alias("order_month"),
        F.datediff(F.to_date("landed_at"), F.col("Order_Date")).alias("_lag"),
    )
    return dated.groupBy("order_month").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_if(F.col("_lag") > late_days).alias("late_count"),
        F.max("_lag").alias("max_lag_days"),
    )


def customer_name_variants(sales: DataFrame) -> DataFrame:
    """Customers whose lines carry more than one distinct name text, with the number of variants.

    Variants come from case, padding, '&' against 'and', and Unicode forms; the
    report shows which customer keys need their names conformed.
    """
    per = sales.where(F.col("Customer_ID").isNotNull() & F.col("Customer_Name").isNotNull()).groupBy(
        "Customer_ID"
    ).agg(F.count_distinct("Customer_Name").alias("name_variants"), F.count(F.lit(1)).alias("line_count"))
    return per.where(F.col("name_variants") > 1)


def _added_reports_sql() -> dict[str, str]:
    from retailmart.operators.cleaning import CURATED_LINES_SQL, with_curated

    return {
        "late_lines_by_month": (
            "SELECT CAST(date_trunc('month', Order_Date) AS DATE) AS order_month, CAST(count(*) AS BIGINT) "
            "AS line_count, CAST(count(*) FILTER (WHERE lag > 30) AS BIGINT) AS late_count, "
            "CAST(max(lag) AS INTEGER) AS max_lag_days FROM (SELECT Order_Date, "
            "datediff('day', Order_Date, CAST(landed_at AS DATE)) AS lag FROM (" + CURATED_LINES_SQL + ") c "
            "WHERE Order_Date IS NOT NULL) x GROUP BY 1"
        ),
        "customer_name_variants": with_curated(
            "SELECT Customer_ID, CAST(count(DISTINCT Customer_Name) AS BIGINT) AS name_variants, "
            "CAST(count(*) AS BIGINT) AS line_count FROM curated WHERE Customer_ID IS NOT NULL "
            "AND Customer_Name IS NOT NULL GROUP BY Customer_ID HAVING count(DISTINCT Customer_Name) > 1"
        ),
    }


_ADDED_SQL = _added_reports_sql()
LATE_LINES_BY_MONTH_SQL = _ADDED_SQL["late_lines_by_month"]
CUSTOMER_NAME_VARIANTS_SQL = _ADDED_SQL["customer_name_variants"]

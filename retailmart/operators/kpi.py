"""Revenue KPIs: line and order counts, exact totals and margin, at any grouping.

Every KPI is one hash aggregation: partial aggregates are combined map-side
before the shuffle, so a hot group costs no more than a cold one. Distinct
order counts shuffle on (group, Order_ID), which spreads a hot group too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailmart.functions import exact_sum, ratio_pct, round2, sum_of_sums, to_double

KPI_COLUMNS = ["line_count", "order_count", "total_sales", "total_revenue", "total_profit", "margin_pct"]


def kpi_aggregates() -> list[Column]:
    """Aggregates of the KPI measures; margin_pct is added by with_margin."""
    return [
        F.count(F.lit(1)).alias("line_count"),
        F.count_distinct("Order_ID").alias("order_count"),
        exact_sum("Sales").alias("_sales"),
        exact_sum("Revenue").alias("_revenue"),
        exact_sum("Profit").alias("_profit"),
    ]


def with_margin(df: DataFrame) -> DataFrame:
    """Turn exact sums into doubles and add margin_pct = total_profit / total_sales x 100."""
    return (
        df.withColumns(
            {
                "total_sales": to_double("_sales"),
                "total_revenue": to_double("_revenue"),
                "total_profit": to_double("_profit"),
            }
        )
        .withColumn("margin_pct", ratio_pct("total_profit", "total_sales"))
        .drop("_sales", "_revenue", "_profit")
    )


def kpi_by(sales: DataFrame, *keys: str | Column) -> DataFrame:
    """KPI measures per group of keys (all rows when no key is given); NULL keys form their own group."""
    grouped = sales.groupBy(*keys).agg(*kpi_aggregates()) if keys else sales.agg(*kpi_aggregates())
    return with_margin(grouped)


def kpi_overall(sales: DataFrame) -> DataFrame:
    """One row over all sales lines, also for empty input."""
    return kpi_by(sales).select(*KPI_COLUMNS)


def order_month(date_col: str = "Order_Date") -> Column:
    """First day of the month of a date (NULL stays NULL)."""
    return F.trunc(F.col(date_col), "month")


def kpi_by_region(sales: DataFrame) -> DataFrame:
    return kpi_by(sales, "Region").select("Region", *KPI_COLUMNS)


def kpi_by_year(sales: DataFrame) -> DataFrame:
    return kpi_by(sales, F.year("Order_Date").alias("order_year")).select("order_year", *KPI_COLUMNS)


def kpi_by_month(sales: DataFrame) -> DataFrame:
    return kpi_by(sales, order_month().alias("order_month")).select("order_month", *KPI_COLUMNS)


def kpi_by_geography(sales: DataFrame) -> DataFrame:
    keys = ["Region", "Country", "State", "City"]
    return kpi_by(sales, *keys).select(*keys, *KPI_COLUMNS)


def kpi_by_discount(sales: DataFrame) -> DataFrame:
    return kpi_by(sales, "Discount").select("Discount", *KPI_COLUMNS)


def kpi_by_levels(sales: DataFrame, levels: list[str]) -> DataFrame:
    """KPI measures per distinct combination of the given columns."""
    return kpi_by(sales, *levels).select(*levels, *KPI_COLUMNS)


def kpi_rollup(sales: DataFrame, outer: str, inner: str, names: tuple[str, str, str]) -> DataFrame:
    """KPIs per (outer, inner), per outer and in total, told apart by a level column.

    Lines are summed per order first, so a task that reads them keeps one entry
    per order instead of one for each level. grouping_id separates a NULL key
    from a subtotal row.
    """
    orders = sales.groupBy(outer, inner, "Order_ID").agg(
        F.count(F.lit(1)).alias("_lines"), *[exact_sum(c).alias(f"_{c.lower()}") for c in ("Sales", "Revenue", "Profit")])
    agg = orders.rollup(outer, inner).agg(
        F.sum("_lines").alias("line_count"), F.count_distinct("Order_ID").alias("order_count"),
        *[sum_of_sums(c).alias(c) for c in ("_sales", "_revenue", "_profit")], F.grouping_id().alias("_gid"))
    level = (
        F.when(F.col("_gid") == 0, F.lit(names[0]))
        .when(F.col("_gid") == 1, F.lit(names[1]))
        .otherwise(F.lit(names[2]))
    )
    return with_margin(agg.withColumn("level", level)).select("level", outer, inner, *KPI_COLUMNS)


def top_by_revenue(sales: DataFrame, key: str, attrs: list[str], n: int = 10) -> DataFrame:
    """The n groups with the highest total revenue (NULL last, ties by key), ranked from 1.

    Planned as a take-ordered-and-project: each partition keeps its own top n.
    """
    grouped = sales.where(F.col(key).isNotNull()).groupBy(key).agg(
        *[F.max(a).alias(a) for a in attrs], *kpi_aggregates()
    )
    ranked = with_margin(grouped).orderBy(F.col("total_revenue").desc_nulls_last(), F.col(key).asc()).limit(n)
    w = Window.orderBy(F.col("total_revenue").desc_nulls_last(), F.col(key).asc())
    return ranked.withColumn("rank", F.row_number().over(w)).select("rank", key, *attrs, *KPI_COLUMNS)


def revenue_pivot(sales: DataFrame, values: list[str], column: str = "Region") -> DataFrame:
    """Monthly revenue with one column per listed value of `column` and 'other' for the rest.

    Conditional sums in one aggregation; no pivot-value discovery pass is needed.
    """
    c = F.col(column)
    sums = [to_double(exact_sum(F.when(c == v, F.col("Revenue")))).alias(v) for v in values]
    other = to_double(exact_sum(F.when(c.isNull() | ~c.isin(values), F.col("Revenue")))).alias("other")
    return sales.groupBy(order_month().alias("order_month")).agg(*sums, other)


def monthly_revenue(sales: DataFrame, *keys: str) -> DataFrame:
    """Exact revenue per (keys, order_month) over rows with an order date; exact_sum column _revenue."""
    return (
        sales.where(F.col("Order_Date").isNotNull())
        .groupBy(*keys, order_month().alias("order_month"))
        .agg(exact_sum("Revenue").alias("_revenue"))
    )


def running_revenue_by_month(sales: DataFrame) -> DataFrame:
    """Monthly revenue with its running total.

    The window runs over the monthly aggregate, one row per calendar month, so
    its single partition is bounded by the calendar, not by the data.
    """
    monthly = monthly_revenue(sales)
    w = Window.orderBy("order_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.select(
        "order_month",
        to_double("_revenue").alias("total_revenue"),
        to_double(sum_of_sums("_revenue", w)).alias("cumulative_revenue"),
    )


def yoy_growth(sales: DataFrame, key: str = "Region") -> DataFrame:
    """Revenue per (key, order_year) with the previous year's revenue and growth in percent."""
    yearly = (
        sales.where(F.col("Order_Date").isNotNull())
        .groupBy(key, F.year("Order_Date").alias("order_year"))
        .agg(exact_sum("Revenue").alias("_revenue"))
    )
    w = Window.partitionBy(key).orderBy("order_year")
    prev_year = F.lag("order_year").over(w)
    prev = F.when(prev_year == F.col("order_year") - 1, F.lag("_revenue").over(w))
    out = yearly.select(key, "order_year", to_double("_revenue").alias("total_revenue"),
                        to_double(prev).alias("prev_revenue"))
    growth = F.when(F.col("prev_revenue") != 0,
                    round2(F.try_divide(F.col("total_revenue") - F.col("prev_revenue"), F.col("prev_revenue")) * 100))
    return out.withColumn("growth_pct", growth)


def trend_forecast(sales: DataFrame, regions: list[str], origin: str = "2014-01-01", horizon: int = 3) -> DataFrame:
    """Least-squares linear trend of monthly revenue per region, projected `horizon` months ahead.

    t counts months since `origin`. The fit uses the closed form from five sums,
    so it is one aggregation over the monthly totals.
    """
    monthly = monthly_revenue(sales.where(F.col("Region").isin(regions)), "Region")
    t = F.months_between(F.col("order_month"), F.to_date(F.lit(origin))).cast("double")
    pts = monthly.select("Region", t.alias("t"), to_double("_revenue").alias("y"), "order_month")
    # Months without a usable total do not shape the trend, but the forecast starts after them.
    pts = pts.withColumn("t", F.when(F.col("y").isNotNull(), F.col("t")))
    fit = pts.groupBy("Region").agg(
        F.count("y").cast("double").alias("n"),
        F.sum("t").alias("st"),
        F.sum("y").alias("sy"),
        F.sum(F.col("t") * F.col("t")).alias("stt"),
        F.sum(F.col("t") * F.col("y")).alias("sty"),
        F.max("order_month").alias("last_month"),
    ).where("n > 0")
    denom = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when(denom != 0, (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / denom).otherwise(F.lit(0.0))
    fit = fit.withColumn("b", slope).withColumn("a", (F.col("sy") - F.col("b") * F.col("st")) / F.col("n"))
    steps = fit.select("Region", "a", "b", "last_month", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("k"))
    month = F.add_months(F.col("last_month"), F.col("k"))
    t_new = F.months_between(month, F.to_date(F.lit(origin))).cast("double")
    return steps.select(
        "Region",
        month.alias("forecast_month"),
        (F.col("a") + F.col("b") * t_new).alias("forecast_revenue"),
    )


def top_customers_per_region(sales: DataFrame, n: int = 5) -> DataFrame:
    """The n most profitable customers per region (NULL profit last, ties by Customer_ID).

    The row_number filter is planned as a window group limit: each task keeps
    its own top n per region before the shuffle, so a region's partition never
    holds more than n rows per upstream task.
    """
    grouped = (
        sales.where(F.col("Region").isNotNull() & F.col("Customer_ID").isNotNull())
        .groupBy("Region", "Customer_ID")
        .agg(
            F.max("Customer_Name").alias("Customer_Name"),
            exact_sum("Profit").alias("_p"),
            exact_sum("Revenue").alias("_r"),
            F.count_distinct("Order_ID").alias("order_count"),
        )
        .select("Region", "Customer_ID", "Customer_Name", to_double("_p").alias("total_profit"),
                to_double("_r").alias("total_revenue"), "order_count")
    )
    w = Window.partitionBy("Region").orderBy(F.col("total_profit").desc_nulls_last(), F.col("Customer_ID").asc())
    ranked = grouped.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("Region", F.col("rank").cast("int"), "Customer_ID", "Customer_Name",
                         "total_profit", "total_revenue", "order_count")


def loss_making_products(sales: DataFrame) -> DataFrame:
    """Products whose lines lose money in total (a NULL total is not a loss)."""
    grouped = sales.where(F.col("Product_ID").isNotNull()).groupBy("Product_ID").agg(
        F.max("Product_Name").alias("Product_Name"),
        F.max("Category").alias("Category"),
        F.count(F.lit(1)).alias("line_count"),
        exact_sum("Profit").alias("_p"),
        exact_sum("Sales").alias("_s"),
    )
    return grouped.where(to_double("_p") < 0).select(
        "Product_ID", "Product_Name", "Category", "line_count",
        to_double("_p").alias("total_profit"), to_double("_s").alias("total_sales"),
    )


# DuckDB reference SQL over landed_lines, stating what the KPI queries return.

def sql_exact_sum(x: str) -> str:
    """A compensated sum of doubles, which shares no arithmetic with the sums it checks."""
    return f"fsum(CASE WHEN isfinite({x}) THEN {x} END)"


def _sql_kpis() -> str:
    from retailmart.operators.cleaning import sql_round2

    margin = sql_round2(f"{sql_exact_sum('Profit')} / NULLIF({sql_exact_sum('Sales')}, 0) * 100")
    return (
        "CAST(count(*) AS BIGINT) AS line_count, CAST(count(DISTINCT Order_ID) AS BIGINT) AS order_count, "
        f"{sql_exact_sum('Sales')} AS total_sales, {sql_exact_sum('Revenue')} AS total_revenue, "
        f"{sql_exact_sum('Profit')} AS total_profit, {margin} AS margin_pct"
    )


def _sql_kpi_by(keys: str, key_exprs: str | None = None) -> str:
    from retailmart.operators.cleaning import with_curated

    if not keys:
        return with_curated(f"SELECT {_sql_kpis()} FROM curated")
    return with_curated(f"SELECT {key_exprs or keys}, {_sql_kpis()} FROM curated GROUP BY ALL")


KPI_OVERALL_SQL = _sql_kpi_by("")
KPI_BY_REGION_SQL = _sql_kpi_by("Region")
KPI_BY_YEAR_SQL = _sql_kpi_by("order_year", "CAST(year(Order_Date) AS INTEGER) AS order_year")
KPI_BY_MONTH_SQL = _sql_kpi_by("order_month", "CAST(date_trunc('month', Order_Date) AS DATE) AS order_month")
KPI_BY_GEOGRAPHY_SQL = _sql_kpi_by("Region, Country, State, City")
KPI_BY_DISCOUNT_SQL = _sql_kpi_by("Discount")

def _pivot_sql() -> str:
    from retailmart.operators.cleaning import with_curated

    cols = ", ".join(
        f"{sql_exact_sum(f'CASE WHEN Region = {chr(39)}{r}{chr(39)} THEN Revenue END')} AS {r}"
        for r in ("Central", "East", "South", "West")
    )
    other = sql_exact_sum("CASE WHEN Region IS NULL OR Region NOT IN ('Central', 'East', 'South', 'West') "
                     "THEN Revenue END")
    return with_curated(
        f"SELECT CAST(date_trunc('month', Order_Date) AS DATE) AS order_month, {cols}, {other} AS other "
        "FROM curated GROUP BY ALL"
    )


REVENUE_MONTH_REGION_PIVOT_SQL = _pivot_sql()

def _running_sql() -> str:
    from retailmart.operators.cleaning import with_curated

    return with_curated(
        "SELECT order_month, CAST(r AS DOUBLE) AS total_revenue, "
        "CAST(sum(r) OVER (ORDER BY order_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) "
        "AS cumulative_revenue FROM (SELECT CAST(date_trunc('month', Order_Date) AS DATE) AS order_month, "
        f"{sql_exact_sum('Revenue')} AS r FROM curated "
        "WHERE Order_Date IS NOT NULL GROUP BY 1) m"
    )


RUNNING_REVENUE_BY_MONTH_SQL = _running_sql()


def _with_star(sql: str) -> str:
    from retailmart.operators.star import STAR_ROWS_CTE

    return f"WITH {STAR_ROWS_CTE} {sql}"


KPI_BY_CATEGORY_SQL = _with_star(f"SELECT Category, {_sql_kpis()} FROM star GROUP BY ALL")
KPI_BY_SUB_CATEGORY_SQL = _with_star(f"SELECT Category, Sub_Category, {_sql_kpis()} FROM star GROUP BY ALL")
KPI_BY_SEGMENT_SQL = _with_star(f"SELECT Segment, {_sql_kpis()} FROM star GROUP BY ALL")
KPI_REGION_CATEGORY_ROLLUP_SQL = _with_star(
    "SELECT CASE GROUPING(Region, Category) WHEN 0 THEN 'region_category' WHEN 1 THEN 'region' "
    f"ELSE 'total' END AS level, Region, Category, {_sql_kpis()} FROM star GROUP BY ROLLUP (Region, Category)"
)
TOP_PRODUCTS_BY_REVENUE_SQL = _with_star(
    "SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, Product_ID) AS INTEGER) AS rank, "
    "Product_ID, Product_Name, line_count, order_count, total_sales, total_revenue, total_profit, margin_pct "
    f"FROM (SELECT Product_ID, max(Product_Name) AS Product_Name, {_sql_kpis()} FROM star "
    "WHERE Product_ID IS NOT NULL GROUP BY Product_ID) g ORDER BY rank LIMIT 10"
)
TOP_CUSTOMERS_PER_REGION_SQL = _with_star(
    "SELECT Region, rank, Customer_ID, Customer_Name, total_profit, total_revenue, order_count FROM ("
    "SELECT *, CAST(row_number() OVER (PARTITION BY Region ORDER BY total_profit DESC NULLS LAST, Customer_ID) "
    "AS INTEGER) AS rank FROM (SELECT Region, Customer_ID, max(Customer_Name) AS Customer_Name, "
    f"{sql_exact_sum('Profit')} AS total_profit, {sql_exact_sum('Revenue')} AS total_revenue, "
    "CAST(count(DISTINCT Order_ID) AS BIGINT) AS order_count FROM star "
    "WHERE Region IS NOT NULL AND Customer_ID IS NOT NULL GROUP BY ALL) g) r WHERE rank <= 5"
)
LOSS_MAKING_PRODUCTS_SQL = _with_star(
    "SELECT * FROM (SELECT Product_ID, max(Product_Name) AS Product_Name, max(Category) AS Category, "
    f"CAST(count(*) AS BIGINT) AS line_count, {sql_exact_sum('Profit')} AS total_profit, "
    f"{sql_exact_sum('Sales')} AS total_sales FROM star WHERE Product_ID IS NOT NULL GROUP BY Product_ID) g "
    "WHERE total_profit < 0"
)


def _yoy_sql() -> str:
    from retailmart.operators.cleaning import sql_round2, with_curated

    growth = sql_round2("(y.total_revenue - p.total_revenue) / NULLIF(p.total_revenue, 0) * 100")
    return with_curated(
        "SELECT y.Region, y.order_year, y.total_revenue, p.total_revenue AS prev_revenue, "
        f"{growth} AS growth_pct FROM (SELECT Region, CAST(year(Order_Date) AS INTEGER) AS order_year, "
        f"{sql_exact_sum('Revenue')} AS total_revenue FROM curated WHERE Order_Date IS NOT NULL GROUP BY ALL) y "
        f"LEFT JOIN (SELECT Region, CAST(year(Order_Date) AS INTEGER) AS order_year, "
        f"{sql_exact_sum('Revenue')} AS total_revenue FROM curated WHERE Order_Date IS NOT NULL GROUP BY ALL) p "
        "ON y.Region IS NOT DISTINCT FROM p.Region AND p.order_year = y.order_year - 1"
    )


YOY_GROWTH_BY_REGION_SQL = _yoy_sql()


def _forecast_sql() -> str:
    from retailmart.operators.cleaning import with_curated

    return with_curated(
        "WITH m AS (SELECT Region, CAST(date_trunc('month', Order_Date) AS DATE) AS mon, "
        f"{sql_exact_sum('Revenue')} AS y FROM curated WHERE Order_Date IS NOT NULL AND Region IN "
        "('Central', 'East', 'South', 'West') GROUP BY ALL), "
        "t AS (SELECT Region, y, CAST(datediff('month', DATE '2014-01-01', mon) AS DOUBLE) AS t, mon FROM m "
        "WHERE y IS NOT NULL), "
        "f AS (SELECT Region, coalesce(regr_slope(y, t), 0) AS b, max(mon) AS last_month, avg(y) AS my, "
        "avg(t) AS mt FROM t GROUP BY Region) "
        "SELECT Region, CAST(last_month + to_months(k) AS DATE) AS forecast_month, "
        "(my - b * mt) + b * CAST(datediff('month', DATE '2014-01-01', last_month + to_months(k)) AS DOUBLE) "
        "AS forecast_revenue FROM f, range(1, 4) r(k)"
    )


REVENUE_TREND_FORECAST_SQL = _forecast_sql()

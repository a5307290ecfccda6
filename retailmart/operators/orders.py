"""Order-level analytics: order summaries, shipping delay and market baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailmart.functions import exact_sum, to_double
from retailmart.operators.joins import lookup_join


def order_summary(sales: DataFrame) -> DataFrame:
    """One row per order: lines, distinct products, first order date, quantity and exact totals."""
    agg = sales.where(F.col("Order_ID").isNotNull()).groupBy("Order_ID").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_distinct("Product_ID").alias("product_count"),
        F.min("Order_Date").alias("order_date"),
        F.sum(F.col("Quantity").cast("bigint")).alias("total_quantity"),
        exact_sum("Sales").alias("_s"),
        exact_sum("Revenue").alias("_r"),
        exact_sum("Profit").alias("_p"),
    )
    return agg.select(
        "Order_ID", "line_count", "product_count", "order_date", "total_quantity",
        to_double("_s").alias("total_sales"), to_double("_r").alias("total_revenue"),
        to_double("_p").alias("total_profit"),
    )


def ship_delay_by_mode(sales: DataFrame) -> DataFrame:
    """Days from order to shipment per ship mode, over lines with both dates."""
    dated = sales.where(F.col("Order_Date").isNotNull() & F.col("Ship_Date").isNotNull()).select(
        "Ship_Mode", F.datediff("Ship_Date", "Order_Date").alias("d")
    )
    return dated.groupBy("Ship_Mode").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.avg("d").alias("avg_delay_days"),
        F.min("d").alias("min_delay_days"),
        F.max("d").alias("max_delay_days"),
        F.count_if(F.col("d") < 0).alias("early_count"),
    )


def baskets(sales: DataFrame) -> DataFrame:
    """One row per non-NULL Order_ID with the set of its distinct non-NULL Product_ID."""
    return (
        sales.where(F.col("Order_ID").isNotNull())
        .groupBy("Order_ID")
        .agg(F.array_sort(F.collect_set("Product_ID")).alias("items"))
    )


def frequent_itemsets(sales: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Every product set contained in at least ceil(min_support x baskets) baskets.

    Mined with Spark's parallel FP-growth, which partitions the conditional
    pattern trees by item across executors.
    """
    from pyspark.ml.fpm import FPGrowth

    data = baskets(sales).where(F.size("items") > 0)
    model = FPGrowth(itemsCol="items", minSupport=min_support).fit(data)
    return model.freqItemsets.select(
        F.array_sort("items").alias("items"),
        F.size("items").alias("size"),
        F.col("freq").cast("bigint").alias("support_count"),
    )


def product_affinity(sales: DataFrame, min_pair_orders: int = 3) -> DataFrame:
    """Ordered product pairs bought together in at least `min_pair_orders` baskets,
    with support count, confidence and lift.

    Products in fewer baskets than the threshold cannot be in a qualifying
    pair, so they are pruned before pairs are formed; each basket then yields
    its pairs (i < j) and pairs are counted with a partial aggregation.
    """
    pairs_src = (
        sales.where(F.col("Order_ID").isNotNull() & F.col("Product_ID").isNotNull())
        .select("Order_ID", "Product_ID")
        .distinct()
    )
    n_baskets = sales.where(F.col("Order_ID").isNotNull()).agg(F.count_distinct("Order_ID")).scalar()
    item_counts = pairs_src.groupBy("Product_ID").agg(F.count(F.lit(1)).alias("item_orders"))
    frequent = item_counts.where(F.col("item_orders") >= min_pair_orders).select("Product_ID")
    kept = lookup_join(pairs_src, frequent.withColumn("_f", F.lit(True)), "Product_ID").where("_f")
    per_order = kept.groupBy("Order_ID").agg(F.array_sort(F.collect_list("Product_ID")).alias("items"))
    pair_expr = F.expr(
        "flatten(transform(items, (a, i) -> transform(slice(items, i + 2, size(items)), "
        "b -> named_struct('a', a, 'b', b))))"
    )
    pairs = per_order.where(F.size("items") > 1).select(F.explode(pair_expr).alias("p"))
    counted = pairs.groupBy(F.col("p.a").alias("a"), F.col("p.b").alias("b")).agg(
        F.count(F.lit(1)).alias("pair_orders")
    ).where(F.col("pair_orders") >= min_pair_orders)
    both = counted.select(F.col("a").alias("product_a"), F.col("b").alias("product_b"), "pair_orders").unionByName(
        counted.select(F.col("b").alias("product_a"), F.col("a").alias("product_b"), "pair_orders")
    )
    ca = item_counts.select(F.col("Product_ID").alias("product_a"), F.col("item_orders").alias("_na"))
    cb = item_counts.select(F.col("Product_ID").alias("product_b"), F.col("item_orders").alias("_nb"))
    joined = lookup_join(lookup_join(both, ca, "product_a"), cb, "product_b")
    confidence = F.col("pair_orders") / F.col("_na")
    return joined.select(
        "product_a",
        "product_b",
        "pair_orders",
        confidence.alias("confidence"),
        (confidence / (F.col("_nb") / n_baskets)).alias("lift"),
    )


# DuckDB reference SQL over landed_lines for the order analytics.

def _orders_sql() -> dict[str, str]:
    from retailmart.operators.cleaning import with_curated
    from retailmart.operators.kpi import sql_exact_sum

    return {
        "order_summary": with_curated(
            "SELECT Order_ID, CAST(count(*) AS BIGINT) AS line_count, "
            "CAST(count(DISTINCT Product_ID) AS BIGINT) AS product_count, min(Order_Date) AS order_date, "
            "CAST(sum(Quantity) AS BIGINT) AS total_quantity, "
            f"{sql_exact_sum('Sales')} AS total_sales, {sql_exact_sum('Revenue')} AS total_revenue, "
            f"{sql_exact_sum('Profit')} AS total_profit FROM curated WHERE Order_ID IS NOT NULL GROUP BY Order_ID"
        ),
        "ship_delay_by_mode": with_curated(
            "SELECT Ship_Mode, CAST(count(*) AS BIGINT) AS line_count, avg(d) AS avg_delay_days, "
            "CAST(min(d) AS INTEGER) AS min_delay_days, CAST(max(d) AS INTEGER) AS max_delay_days, "
            "CAST(count(*) FILTER (WHERE d < 0) AS BIGINT) AS early_count FROM (SELECT Ship_Mode, "
            "datediff('day', Order_Date, Ship_Date) AS d FROM curated WHERE Order_Date IS NOT NULL "
            "AND Ship_Date IS NOT NULL) x GROUP BY Ship_Mode"
        ),
        "product_affinity": with_curated(
            "WITH b AS (SELECT DISTINCT Order_ID, Product_ID FROM curated WHERE Order_ID IS NOT NULL "
            "AND Product_ID IS NOT NULL), n AS (SELECT count(DISTINCT Order_ID) AS nb FROM curated "
            "WHERE Order_ID IS NOT NULL), c AS (SELECT Product_ID, count(*) AS k FROM b GROUP BY 1), "
            "p AS (SELECT x.Product_ID AS product_a, y.Product_ID AS product_b, count(*) AS pair_orders "
            "FROM b x JOIN b y ON x.Order_ID = y.Order_ID AND x.Product_ID <> y.Product_ID GROUP BY 1, 2 "
            "HAVING count(*) >= 3) SELECT product_a, product_b, CAST(pair_orders AS BIGINT) AS pair_orders, "
            "pair_orders / ca.k AS confidence, (pair_orders / ca.k) / (cb.k / n.nb) AS lift FROM p "
            "JOIN c ca ON ca.Product_ID = product_a JOIN c cb ON cb.Product_ID = product_b CROSS JOIN n"
        ),
    }


_ORDERS_SQL = _orders_sql()
ORDER_SUMMARY_SQL = _ORDERS_SQL["order_summary"]
SHIP_DELAY_BY_MODE_SQL = _ORDERS_SQL["ship_delay_by_mode"]
PRODUCT_AFFINITY_SQL = _ORDERS_SQL["product_affinity"]

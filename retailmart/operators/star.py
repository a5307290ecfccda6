"""Star schema: the declared fact and dimension projections and a joinable, keyed model.

The declared dimensions have one row per sales line, so joining them to the
fact would multiply totals. The keyed model keeps one row per customer and per
product (attributes of the latest line) and one per distinct geography, whose
surrogate key is a hash of the four values themselves: equal tuples get equal
keys in every run, and the fact carries the key without a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailmart.operators.joins import lookup_join, materialize
from retailmart.schema import star_columns

GEOGRAPHY = ["Region", "State", "City", "Country"]


def fact_sales(curated: DataFrame) -> DataFrame:
    """The declared fact table: 13 columns of every curated line."""
    return curated.select(*star_columns("fact_sales"))


def dim_customer(curated: DataFrame) -> DataFrame:
    """The declared customer table: customer columns of every curated line, not deduplicated."""
    return curated.select(*star_columns("dim_customer"))


def dim_product(curated: DataFrame) -> DataFrame:
    """The declared product table: product columns of every curated line, not deduplicated."""
    return curated.select(*star_columns("dim_product"))


def dim_region(curated: DataFrame) -> DataFrame:
    """The declared region table: geography columns of every curated line, not deduplicated."""
    return curated.select(*star_columns("dim_region"))


def recency() -> Column:
    """A number that orders lines by (Order_Date, Row_ID), NULL lowest.

    A maximum of numbers is kept in a hash table with one entry per group; for
    a maximum of structs, a task would sort all of its rows in memory.
    """
    day = F.coalesce(F.unix_date("Order_Date").cast("long") + 1_000_000, F.lit(0))
    row = F.coalesce(F.col("Row_ID").cast("long") + (2**31 + 1), F.lit(0))
    return day * F.lit(2**33) + row


def latest_by_key(sales: DataFrame, key: str, attrs: list[str]) -> DataFrame:
    """One row per non-NULL key with the attributes of its latest row.

    Latest means the greatest (Order_Date, Row_ID, attrs...) tuple with NULL
    lowest, strings compared by code point. Every distinct combination of
    attributes is reduced to its latest row first, map-side, so a key with a
    third of all rows has few rows left to compare.
    """
    known = sales.where(F.col(key).isNotNull()).groupBy(key, *attrs).agg(F.max(recency()).alias("_recency"))
    latest = known.groupBy(key).agg(F.max(F.struct("_recency", *attrs)).alias("_latest"))
    return latest.select(key, *[F.col(f"_latest.{a}").alias(a) for a in attrs])


def dim_customer_latest(curated: DataFrame) -> DataFrame:
    return latest_by_key(curated, "Customer_ID", ["Customer_Name", "Segment"])


def dim_product_latest(curated: DataFrame) -> DataFrame:
    return latest_by_key(curated, "Product_ID", ["Product_Name", "Category", "Sub_Category"])


def geo_key(cols: list[str] = GEOGRAPHY) -> Column:
    """Surrogate key of a geography: SHA-256 of the values, each length-prefixed and NULL marked.

    The encoding is injective, so only a hash collision could give two tuples one key.
    """
    parts = [
        F.coalesce(F.concat(F.length(F.col(c)).cast("string"), F.lit(":"), F.col(c)), F.lit("~"))
        for c in cols
    ]
    return F.sha2(F.concat_ws("|", *parts), 256)


def dim_geography(curated: DataFrame) -> DataFrame:
    """One row per distinct (Region, State, City, Country), NULL equal to NULL, with its Geo_Key."""
    return curated.select(*GEOGRAPHY).distinct().withColumn("Geo_Key", geo_key())


def fact_sales_keyed(curated: DataFrame) -> DataFrame:
    """The fact table plus the Geo_Key of each row's geography, computed row by row."""
    return curated.select(*star_columns("fact_sales"), geo_key().alias("Geo_Key"))


CUSTOMER_ATTRS = ["Customer_Name", "Segment"]
PRODUCT_ATTRS = ["Product_Name", "Category", "Sub_Category"]


def latest_dimensions(curated: DataFrame) -> tuple[DataFrame, int, DataFrame, int]:
    """Latest customer and product attributes from one scan and one aggregation.

    Each line yields a customer entry and a product entry, tagged by
    dimension; grouping by (dimension, key) keeps the latest attributes per
    key, exactly as latest_by_key does. The small result is checkpointed once
    and split; returns (customers, customer rows, products, product rows).
    """
    padding = ["a0", "a1", "a2"]

    def entry(tag: str, key: str, attrs: list[str]) -> Column:
        padded = [F.col(a) for a in attrs] + [F.lit(None).cast("string")] * (3 - len(attrs))
        return F.struct(F.lit(tag).alias("_dim"), F.col(key).alias("_key"), F.col("_recency"), *[c.alias(a) for a, c in zip(padding, padded)])

    tagged = curated.withColumn("_recency", recency()).select(
        F.inline(F.array(entry("c", "Customer_ID", CUSTOMER_ATTRS), entry("p", "Product_ID", PRODUCT_ATTRS))))
    known = tagged.where(F.col("_key").isNotNull()).groupBy("_dim", "_key", *padding).agg(F.max("_recency").alias("_recency"))
    best = materialize(known.groupBy("_dim", "_key").agg(F.max(F.struct("_recency", *padding)).alias("_latest")))
    sizes = {r["_dim"]: r["count"] for r in best.groupBy("_dim").count().collect()}
    customers = best.where(F.col("_dim") == "c").select(
        F.col("_key").alias("Customer_ID"), *[F.col(f"_latest.a{i}").alias(a) for i, a in enumerate(CUSTOMER_ATTRS)]
    )
    products = best.where(F.col("_dim") == "p").select(
        F.col("_key").alias("Product_ID"), *[F.col(f"_latest.a{i}").alias(a) for i, a in enumerate(PRODUCT_ATTRS)]
    )
    return customers, sizes.get("c", 0), products, sizes.get("p", 0)


def star_join(curated: DataFrame, customers: DataFrame | None = None,
              products: DataFrame | None = None) -> DataFrame:
    """Each keyed fact row widened with the latest customer, product and geography attributes.

    Customers and products are joined with lookup_join: broadcast when their
    measured size allows, else a shuffle join with hot keys salted. Geography
    needs no join: Geo_Key is a function of the row's own four values, so the
    dimension row it names holds exactly those values.
    """
    facts = curated.select(*star_columns("fact_sales"), "State", "City", "Country")
    if customers is None or products is None:
        customers, n_customers, products, n_products = latest_dimensions(curated)
        # Where keys are seen to be unique, Spark leaves out a join whose attributes nobody reads.
        customers, products = customers.dropDuplicates(["Customer_ID"]), products.dropDuplicates(["Product_ID"])
        joined = lookup_join(facts, customers, "Customer_ID", dim_rows=n_customers)
        joined = lookup_join(joined, products, "Product_ID", dim_rows=n_products)
    else:
        joined = lookup_join(facts, customers, "Customer_ID")
        joined = lookup_join(joined, products, "Product_ID")
    return joined.select(
        *star_columns("fact_sales"),
        "Customer_Name", "Segment", "Product_Name", "Category", "Sub_Category",
        "State", "City", "Country",
    )


# DuckDB reference SQL over landed_lines for the star tables.

def _latest_sql(key: str, attrs: list[str]) -> str:
    order = ", ".join(f"{c} DESC NULLS LAST" for c in ["Order_Date", "Row_ID", *attrs])
    cols = ", ".join(attrs)
    return (
        f"SELECT {key}, {cols} FROM (SELECT {key}, {cols}, row_number() OVER (PARTITION BY {key} "
        f"ORDER BY {order}) AS rn FROM curated WHERE {key} IS NOT NULL) x WHERE rn = 1"
    )


def _geo_key_sql() -> str:
    parts = ", ".join(f"coalesce(CAST(length({c}) AS VARCHAR) || ':' || {c}, '~')" for c in GEOGRAPHY)
    return f"sha256(concat_ws('|', {parts}))"


def _star_sql():
    from retailmart.operators.cleaning import CURATED_SALES_SQL, with_curated

    fact = ", ".join(star_columns("fact_sales"))
    customers = _latest_sql("Customer_ID", ["Customer_Name", "Segment"])
    products = _latest_sql("Product_ID", ["Product_Name", "Category", "Sub_Category"])
    star_cte = (
        f"curated AS ({CURATED_SALES_SQL}), cust AS ({customers}), prod AS ({products}), "
        f"star AS (SELECT {', '.join('f.' + c for c in star_columns('fact_sales'))}, c.Customer_Name, c.Segment, "
        "p.Product_Name, p.Category, p.Sub_Category, f.State, f.City, f.Country FROM curated f "
        "LEFT JOIN cust c ON f.Customer_ID = c.Customer_ID LEFT JOIN prod p ON f.Product_ID = p.Product_ID)"
    )
    return {
        "fact_sales": with_curated(f"SELECT {fact} FROM curated"),
        "dim_customer": with_curated(f"SELECT {', '.join(star_columns('dim_customer'))} FROM curated"),
        "dim_product": with_curated(f"SELECT {', '.join(star_columns('dim_product'))} FROM curated"),
        "dim_region": with_curated(f"SELECT {', '.join(star_columns('dim_region'))} FROM curated"),
        "dim_customer_latest": with_curated(customers),
        "dim_product_latest": with_curated(products),
        "dim_geography": with_curated(
            f"SELECT DISTINCT {', '.join(GEOGRAPHY)}, {_geo_key_sql()} AS Geo_Key FROM curated"
        ),
        "fact_sales_keyed": with_curated(f"SELECT {fact}, {_geo_key_sql()} AS Geo_Key FROM curated"),
        "star_cte": star_cte,
    }


_STAR_SQL = _star_sql()
FACT_SALES_SQL = _STAR_SQL["fact_sales"]
DIM_CUSTOMER_SQL = _STAR_SQL["dim_customer"]
DIM_PRODUCT_SQL = _STAR_SQL["dim_product"]
DIM_REGION_SQL = _STAR_SQL["dim_region"]
DIM_CUSTOMER_LATEST_SQL = _STAR_SQL["dim_customer_latest"]
DIM_PRODUCT_LATEST_SQL = _STAR_SQL["dim_product_latest"]
DIM_GEOGRAPHY_SQL = _STAR_SQL["dim_geography"]
FACT_SALES_KEYED_SQL = _STAR_SQL["fact_sales_keyed"]
STAR_ROWS_CTE = _STAR_SQL["star_cte"]
STAR_JOIN_SQL = f"WITH {STAR_ROWS_CTE} SELECT * FROM star"

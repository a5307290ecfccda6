"""Forgetting customers who stopped ordering: their personal data goes from every layer, all sales figures stay.

The layers lie under one root as Parquet: `staged` (export lines as text),
`curated`, `dim_customer` and `customer_history`.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailmart.operators import cleaning, customers, star
from retailmart.operators.joins import lookup_join, materialize
from retailmart.schema import CURATED_SCHEMA
from retailmart.session import DENSE

KEEP_DAYS = 730
# Expired ids are short, so more of them than rows of other lookups can be broadcast instead of shuffling whole layers.
BROADCAST_IDS = 4_000_000
PERSONAL = ["Customer_ID", "Customer_Name", "City", "Postal_Code"]
LAYERS = {"staged": "customer_id", "curated": "Customer_ID", "dim_customer": "Customer_ID", "customer_history": "Customer_ID"}


def load_layers(spark: SparkSession, landed: DataFrame, root: str) -> None:
    """Write all layers from landed lines."""
    landed.write.mode("overwrite").options(**DENSE).parquet(f"{root}/staged")
    cleaning.curate_sales(spark.read.parquet(f"{root}/staged")).write.mode("overwrite").options(**DENSE).parquet(f"{root}/curated")
    curated = spark.read.schema(CURATED_SCHEMA).parquet(f"{root}/curated")
    star.dim_customer_latest(curated).write.mode("overwrite").options(**DENSE).parquet(f"{root}/dim_customer")
    customers.customer_history(curated).write.mode("overwrite").options(**DENSE).parquet(f"{root}/customer_history")


def expired_customers(sales: DataFrame, keep_days: int = KEEP_DAYS) -> DataFrame:
    """(Customer_ID, component_id): all ids of customers whose last order is more than keep_days older than the newest of all.

    Ids that belong to one customer expire together. A customer without any order date does not expire.
    """
    newest = sales.agg(F.max("Order_Date")).first()[0]
    last = sales.where("Customer_ID IS NOT NULL").groupBy("Customer_ID").agg(F.max("Order_Date").alias("last"))
    ids = lookup_join(customers.customer_identity_components(sales), last, "Customer_ID")
    expired = ids.groupBy("component_id").agg(F.max("last").alias("last")).where(F.datediff(F.lit(newest), "last") > keep_days)
    return ids.join(expired.select("component_id"), "component_id", "left_semi").select("Customer_ID", "component_id")


def cleared(rows: DataFrame, expired: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """rows with `columns` set to NULL where `key` is an expired id, and _cleared telling where."""
    marked = lookup_join(rows, expired.select(F.col("Customer_ID").alias(key), F.lit(True).alias("_cleared")), key, BROADCAST_IDS)
    gone: Column = F.coalesce("_cleared", F.lit(False))
    return marked.select(*[F.when(~gone, F.col(c)).alias(c) if c in columns else F.col(c) for c in rows.columns], gone.alias("_cleared"))


def expire_customers(spark: SparkSession, root: str, keep_days: int = KEEP_DAYS) -> DataFrame:
    """Clear expired customers from all layers under `root`; returns the curated rows as stored afterwards.

    Every layer is first written without them under root/expiry/<run> and only
    then overwritten, so a whole copy exists if a run is stopped meanwhile. That
    folder also keeps the report of customers, ids and rows cleared. Raises if
    a layer still holds an expired id. Until it is emptied, the session's
    checkpoint folder holds the ids that the job worked with.
    """
    run = f"{root}/expiry/{uuid.uuid4().hex}"
    expired = materialize(expired_customers(spark.read.parquet(f"{root}/curated"), keep_days))
    for name, key in LAYERS.items():
        layer = spark.read.parquet(f"{root}/{name}")
        if name in ("staged", "curated"):
            personal = [c.lower() if name == "staged" else c for c in PERSONAL]
            cleared(layer, expired, key, personal).write.options(**DENSE).parquet(f"{run}/{name}")
        else:
            layer.join(expired, layer[key] == expired["Customer_ID"], "left_anti").write.options(**DENSE).parquet(f"{run}/{name}")

    rows = [spark.read.parquet(f"{run}/{name}").agg(F.count_if("_cleared").alias(f"{name}_rows")) for name in ("staged", "curated")]
    counts = expired.agg(F.count_distinct("component_id").alias("customers"), F.count(F.lit(1)).alias("ids")).first().asDict()
    for row in rows:
        counts |= row.first().asDict()
    spark.createDataFrame([counts], ", ".join(f"{c} long" for c in counts)).write.parquet(f"{run}/report")

    for name, key in LAYERS.items():
        spark.read.parquet(f"{run}/{name}").drop("_cleared").write.mode("overwrite").options(**DENSE).parquet(f"{root}/{name}")
        stored = spark.read.parquet(f"{root}/{name}")
        if not stored.join(expired, stored[key] == expired["Customer_ID"], "left_semi").isEmpty():
            raise RuntimeError(f"{root}/{name} still holds expired customers")
    return spark.read.schema(CURATED_SCHEMA).parquet(f"{root}/curated")

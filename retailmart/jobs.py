"""Runnable jobs: each reads the landed tables under a data folder and returns a DataFrame.

Every function takes (spark, data_dir), where data_dir holds landed_lines,
landing_files and postal_areas as Parquet. Jobs that write tables write under
a fresh folder inside the session's checkpoint directory (spark.checkpoint.dir).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailmart.operators import bridge, cleaning, customers, geography, kpi, learning, orders, profiling, recovery, restatement, sketches, star
from retailmart.plans import batch, change_feed, extracts, incremental, retention, trusted
from retailmart.schema import EXPORT_FIELDS
from retailmart.session import new_run_dir
from retailmart.sources import catalog
from retailmart.sources import landed as src

REGIONS = ["Central", "East", "South", "West"]


def curated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.curate_sales(src.landed_lines(spark, data_dir))


def typed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.typed_sales(src.landed_lines(spark, data_dir))


def star_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.star_join(curated_rows(spark, data_dir))


# KPIs over curated rows


def kpi_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi.kpi_overall(curated_rows(spark, data_dir))


def kpi_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi.kpi_by_region(curated_rows(spark, data_dir))


def kpi_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi.kpi_by_year(curated_rows(spark, data_dir))


def kpi_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi.kpi_by_month(curated_rows(spark, data_dir))


def kpi_by_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi.kpi_by_geography(curated_rows(spark, data_dir))


def kpi_by_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi.kpi_by_discount(curated_rows(spark, data_dir))


def revenue_month_region_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi.revenue_pivot(curated_rows(spark, data_dir), REGIONS)


def running_revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi.running_revenue_by_month(curated_rows(spark, data_dir))


def yoy_growth_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi.yoy_growth(curated_rows(spark, data_dir), "Region")


def revenue_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi.trend_forecast(curated_rows(spark, data_dir), REGIONS)


# KPIs through the star schema


def kpi_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi.kpi_by_levels(star_rows(spark, data_dir), ["Category"])


def kpi_by_sub_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi.kpi_by_levels(star_rows(spark, data_dir), ["Category", "Sub_Category"])


def kpi_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi.kpi_by_levels(star_rows(spark, data_dir), ["Segment"])


def kpi_region_category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi.kpi_rollup(star_rows(spark, data_dir), "Region", "Category",
                          ("region_category", "region", "total"))


def top_products_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi.top_by_revenue(star_rows(spark, data_dir), "Product_ID", ["Product_Name"], 10)


# Star schema tables


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.fact_sales(curated_rows(spark, data_dir))


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_customer(curated_rows(spark, data_dir))


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_product(curated_rows(spark, data_dir))


def dim_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_region(curated_rows(spark, data_dir))


def dim_customer_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_customer_latest(curated_rows(spark, data_dir))


def dim_product_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_product_latest(curated_rows(spark, data_dir))


def dim_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_geography(curated_rows(spark, data_dir))


def fact_sales_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.fact_sales_keyed(curated_rows(spark, data_dir))


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_rows(spark, data_dir)


# Cleaning


def typed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_rows(spark, data_dir)


def quarantine_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the landed lines curation drops to their own folder and return them read back."""
    path = f"{new_run_dir(spark, 'quarantine')}/rejected"
    cleaning.quarantine_lines(src.landed_lines(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def curate_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole batch job: profile, validate, diagnose, curate, write, verify; returns the curated rows."""
    root = new_run_dir(spark, "curate_sales")
    result = batch.curate(spark, src.landed_lines(spark, data_dir), root, src.landing_files(spark, data_dir))
    return result.curated


def curate_sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    path = f"{new_run_dir(spark, 'curate_by_month')}/curated"
    return batch.write_by_order_month(curated_rows(spark, data_dir), path)


def incremental_curate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate landed files in two runs (the older half, then the rest) and return the table."""
    target = new_run_dir(spark, "incremental_curate")
    landed, files = src.landed_lines(spark, data_dir), src.landing_files(spark, data_dir)
    half = max(1, files.count() // 2)
    incremental.curate_new_files(spark, landed, files, target, max_files=half)
    incremental.curate_new_files(spark, landed, files, target)
    incremental.curate_new_files(spark, landed, files, target)
    return incremental.curated_by_file(spark, target)


def backfill_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill every file of the manifest into a table first filled with the newer half of the files.

    File names stay in DataFrames; the backfill semi-joins the landed lines with them.
    """
    target = new_run_dir(spark, "backfill")
    landed, files = src.landed_lines(spark, data_dir), src.landing_files(spark, data_dir)
    newer = files.where(F.col("landed_at") >= files.agg(F.percentile_approx("landed_at", 0.5)).scalar())
    incremental.backfill(spark, landed, target, newer.select("file_name"))
    incremental.backfill(spark, landed, target, files.select("file_name"))
    return incremental.curated_by_file(spark, target)


def upsert_curated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge files into the current-line table in two runs and return one current row per Row_ID."""
    target = new_run_dir(spark, "upsert_lines")
    landed, files = src.landed_lines(spark, data_dir), src.landing_files(spark, data_dir)
    half = max(1, files.count() // 2)
    incremental.merge_curated_lines(spark, landed, files, target, max_files=half)
    incremental.merge_curated_lines(spark, landed, files, target)
    return incremental.current_lines(spark, target)


def upsert_customer_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge files into the customer dimension in two runs and return the final table."""
    target = new_run_dir(spark, "upsert_customers")
    landed, files = src.landed_lines(spark, data_dir), src.landing_files(spark, data_dir)
    half = max(1, files.count() // 2)
    incremental.merge_customers(spark, landed, files, target, max_files=half)
    incremental.merge_customers(spark, landed, files, target)
    return incremental.current_customers(spark, target)


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_history(curated_rows(spark, data_dir))


# Profiles and checks


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    landed = src.landed_lines(spark, data_dir)
    return profiling.table_profile(
        [("landed", landed, F.lit(True)), ("curated", cleaning.curate_sales(landed), cleaning.castable())], landed
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.null_profile(src.landed_lines(spark, data_dir))


def duplicate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.duplicate_profile(src.landed_lines(spark, data_dir).select(*EXPORT_FIELDS))


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.cleaning_funnel(src.landed_lines(spark, data_dir))


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return batch.typed_validation(src.landed_lines(spark, data_dir), src.landing_files(spark, data_dir))


def revalidation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return batch.curated_validation(src.landed_lines(spark, data_dir))


def uncastable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.uncastable_values(src.landed_lines(spark, data_dir))


def out_of_range_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.out_of_range_values(typed_rows(spark, data_dir), "Discount")


def preview_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.preview(curated_rows(spark, data_dir), 5, [F.col("Row_ID").asc_nulls_last()])


def date_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.date_quality(src.landed_lines(spark, data_dir))


def geography_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.geography_conformance(src.landed_lines(spark, data_dir), src.postal_areas(spark, data_dir))


def file_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.file_reconciliation(src.landed_lines(spark, data_dir), src.landing_files(spark, data_dir))


def file_order_span(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.file_order_span(src.landed_lines(spark, data_dir), src.landing_files(spark, data_dir))


# Catalog


def publish_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the curated folder, then publish the four declared tables over it."""
    root = new_run_dir(spark, "publish_star")
    path = f"{root}/curated"
    curated_rows(spark, data_dir).write.mode("overwrite").parquet(path)
    return catalog.publish_tables(spark, "retail_star", path, f"{root}/catalog")


def star_table_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_run_dir(spark, "star_schema_check")
    path = f"{root}/curated"
    curated_rows(spark, data_dir).write.mode("overwrite").parquet(path)
    return catalog.schema_check(spark, path)


# Customer and order analytics


def order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.order_summary(curated_rows(spark, data_dir))


def ship_delay_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.ship_delay_by_mode(curated_rows(spark, data_dir))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_rfm(curated_rows(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.cohort_retention(curated_rows(spark, data_dir))


def customer_identity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_identity_components(curated_rows(spark, data_dir))


def frequent_product_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.frequent_itemsets(curated_rows(spark, data_dir), 0.001)


def product_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.product_affinity(curated_rows(spark, data_dir), 3)


def top_customers_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi.top_customers_per_region(star_rows(spark, data_dir), 5)


def loss_making_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi.loss_making_products(star_rows(spark, data_dir))


def customer_segments_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.customer_segments(curated_rows(spark, data_dir))


def loss_line_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.loss_line_classifier(curated_rows(spark, data_dir))


# Sketches and samples


def approx_distinct_customers_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_distinct_by(curated_rows(spark, data_dir), "Region", "Customer_ID", "approx_customers")


def approx_distinct_orders_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_distinct_by(curated_rows(spark, data_dir), kpi.order_month().alias("order_month"),
                                       "Order_ID", "approx_orders")


def approx_sales_quantiles_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_quantiles_by(star_rows(spark, data_dir), "Category", "Sales")


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.heavy_hitters(curated_rows(spark, data_dir), "Product_ID", 0.0075, "est_lines")


def sample_lines_by_region(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    return sketches.bernoulli_sample(curated_rows(spark, data_dir), 0.01, seed)


def late_lines_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order month, curated lines that landed more than 30 days after their order date."""
    curated = cleaning.curate_sales(src.landed_lines(spark, data_dir), keep=("landed_at",))
    return profiling.late_lines_by_month(curated, 30)


def customer_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose curated lines carry more than one name spelling."""
    return profiling.customer_name_variants(curated_rows(spark, data_dir))


# Repair and trust


def recover_shifted_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated rows of the landed lines that cleaning drops because their fields are shifted."""
    return recovery.recover_shifted_lines(src.landed_lines(spark, data_dir))


def conform_line_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated rows with the city, state, region and country of their postal area."""
    return geography.conform_geography(curated_rows(spark, data_dir), src.postal_areas(spark, data_dir))


def trusted_sales_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the trusted sales table and return its published rows."""
    landed, areas = src.landed_lines(spark, data_dir), src.postal_areas(spark, data_dir)
    return trusted.load_trusted_sales(spark, landed, areas, new_run_dir(spark, "trusted_sales"))


def revenue_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per order month as known at the end of every month in which lines landed."""
    keep = ("landed_at", "file_name", "line_no")
    return restatement.revenue_as_known(cleaning.curate_sales(src.landed_lines(spark, data_dir), keep))


def sales_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed the landed files in two runs and return, per landing day, the lines that are new or corrected."""
    target = new_run_dir(spark, "change_feed")
    landed, files = src.landed_lines(spark, data_dir), src.landing_files(spark, data_dir)
    change_feed.feed_new_files(spark, landed, files, target, max_files=max(1, files.count() // 2))
    change_feed.feed_new_files(spark, landed, files, target)
    return change_feed.change_feed(spark, target)


def trusted_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why each region's revenue differs between the curated and the trusted table."""
    curated = cleaning.curate_sales(src.landed_lines(spark, data_dir), ("file_name", "line_no"))
    return bridge.revenue_bridge(curated, trusted_sales_load(spark, data_dir))


def anonymous_sales_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trusted sales lines without personal data, in places shared by ten customers at least."""
    return extracts.anonymous_extract(spark, trusted_sales_load(spark, data_dir), new_run_dir(spark, "sales_extract"))


def expire_customer_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all layers, clear customers without an order in two years from them, and return the curated rows."""
    root = new_run_dir(spark, "retention")
    retention.load_layers(spark, src.landed_lines(spark, data_dir), root)
    return retention.expire_customers(spark, root)

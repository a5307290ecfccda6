"""DuckDB reference SQL per query name, over the landed tables registered as views by name.

The SQL lives beside each query's operators; this module only gathers it.
"""

from retailmart.operators import cleaning, geography, kpi, orders, profiling, recovery, restatement, star
from retailmart.plans import batch, change_feed

REFERENCE_SQL = {
    "typed_sales": cleaning.TYPED_SALES_SQL,
    "curate_sales": cleaning.CURATED_SALES_SQL,
    "kpi_overall": kpi.KPI_OVERALL_SQL,
    "kpi_by_region": kpi.KPI_BY_REGION_SQL,
    "kpi_by_year": kpi.KPI_BY_YEAR_SQL,
    "kpi_by_month": kpi.KPI_BY_MONTH_SQL,
    "kpi_by_geography": kpi.KPI_BY_GEOGRAPHY_SQL,
    "kpi_by_discount": kpi.KPI_BY_DISCOUNT_SQL,
    "kpi_by_category": kpi.KPI_BY_CATEGORY_SQL,
    "kpi_by_sub_category": kpi.KPI_BY_SUB_CATEGORY_SQL,
    "kpi_by_segment": kpi.KPI_BY_SEGMENT_SQL,
    "kpi_region_category_rollup": kpi.KPI_REGION_CATEGORY_ROLLUP_SQL,
    "top_products_by_revenue": kpi.TOP_PRODUCTS_BY_REVENUE_SQL,
    "top_customers_per_region": kpi.TOP_CUSTOMERS_PER_REGION_SQL,
    "loss_making_products": kpi.LOSS_MAKING_PRODUCTS_SQL,
    "yoy_growth_by_region": kpi.YOY_GROWTH_BY_REGION_SQL,
    "revenue_month_region_pivot": kpi.REVENUE_MONTH_REGION_PIVOT_SQL,
    "running_revenue_by_month": kpi.RUNNING_REVENUE_BY_MONTH_SQL,
    "fact_sales": star.FACT_SALES_SQL,
    "dim_customer": star.DIM_CUSTOMER_SQL,
    "dim_product": star.DIM_PRODUCT_SQL,
    "dim_region": star.DIM_REGION_SQL,
    "dim_customer_latest": star.DIM_CUSTOMER_LATEST_SQL,
    "dim_product_latest": star.DIM_PRODUCT_LATEST_SQL,
    "dim_geography": star.DIM_GEOGRAPHY_SQL,
    "fact_sales_keyed": star.FACT_SALES_KEYED_SQL,
    "star_join": star.STAR_JOIN_SQL,
    "null_profile": profiling.NULL_PROFILE_SQL,
    "duplicate_profile": profiling.DUPLICATE_PROFILE_SQL,
    "cleaning_funnel": profiling.CLEANING_FUNNEL_SQL,
    "uncastable_values": profiling.UNCASTABLE_VALUES_SQL,
    "out_of_range_discounts": profiling.OUT_OF_RANGE_DISCOUNTS_SQL,
    "date_quality_report": profiling.DATE_QUALITY_REPORT_SQL,
    "geography_conformance": profiling.GEOGRAPHY_CONFORMANCE_SQL,
    "file_reconciliation": profiling.FILE_RECONCILIATION_SQL,
    "file_order_span": profiling.FILE_ORDER_SPAN_SQL,
    "quarantine_rejected_lines": profiling.QUARANTINE_REJECTED_LINES_SQL,
    "order_summary": orders.ORDER_SUMMARY_SQL,
    "ship_delay_by_mode": orders.SHIP_DELAY_BY_MODE_SQL,
    "product_affinity": orders.PRODUCT_AFFINITY_SQL,
    "upsert_customer_dimension": star.DIM_CUSTOMER_LATEST_SQL,
    "revenue_trend_forecast": kpi.REVENUE_TREND_FORECAST_SQL,
    "validation_report": batch.VALIDATION_REPORT_SQL,
    "revalidation_report": batch.REVALIDATION_REPORT_SQL,
    "curate_sales_by_month": batch.CURATE_SALES_BY_MONTH_SQL,
    "incremental_curate_files": batch.INCREMENTAL_CURATE_FILES_SQL,
    "backfill_files": batch.INCREMENTAL_CURATE_FILES_SQL,
    "upsert_curated_lines": batch.UPSERT_CURATED_LINES_SQL,
    "publish_star_schema": batch.PUBLISH_STAR_SCHEMA_SQL,
    "late_lines_by_month": profiling.LATE_LINES_BY_MONTH_SQL,
    "customer_name_variants": profiling.CUSTOMER_NAME_VARIANTS_SQL,
    "recover_shifted_lines": recovery.RECOVER_SHIFTED_LINES_SQL,
    "conform_line_geography": geography.CONFORM_LINE_GEOGRAPHY_SQL,
    "revenue_as_known": restatement.REVENUE_AS_KNOWN_SQL,
    "sales_change_feed": change_feed.SALES_CHANGE_FEED_SQL,
}

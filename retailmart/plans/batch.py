"""The batch curation job and the layered landed -> staged -> curated -> star load.

Reports are small DataFrames written next to the data, never collected row by
row; the curated folder is verified by reading it back once, which counts its
rows and runs the post-repair checks in the same aggregation.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailmart.operators import cleaning, profiling, quality, star
from retailmart.schema import CURATED_COLUMNS, CURATED_SCHEMA, EXPORT_FIELDS
from retailmart.sources import csv_files, parquet


@dataclass
class CurationResult:
    curated: DataFrame
    curated_path: str
    written_rows: int
    read_rows: int
    reports: dict[str, str] = field(default_factory=dict)
    checks: dict[str, int] = field(default_factory=dict)


def validation_checks(expected, where=None):
    return quality.standard_checks(CURATED_COLUMNS, expected, where)


def typed_validation(landed: DataFrame, files: DataFrame | None) -> DataFrame:
    """The five checks on typed, unrepaired rows; the expected count is the files' declared lines."""
    expected = (
        files.agg(F.coalesce(F.sum("declared_rows"), F.lit(0))).scalar()
        if files is not None else F.count(F.lit(1))
    )
    return quality.report(cleaning.typed_sales(landed), validation_checks(expected))


def curated_validation(landed: DataFrame) -> DataFrame:
    """The five checks on curated rows, computed in one scan of the landed rows.

    The expected count is landed rows minus rows whose measures do not cast.
    """
    flagged = cleaning.flagged_curation(landed)
    kept = F.col("_kept")
    expected = F.count(F.lit(1)) - F.count_if(~kept)
    return quality.report(flagged, validation_checks(expected, where=kept))


def _write_report(df: DataFrame, path: str) -> str:
    df.coalesce(1).write.mode("overwrite").parquet(path)
    return path


def _check_aggregates(prefix: str) -> list:
    """not-NULL and value checks as named aggregates (the row-count check is added by the caller)."""
    aggs = [F.count_if(F.col(c).isNull()).alias(f"{prefix}not_null:{c}") for c in CURATED_COLUMNS]
    return aggs + [
        F.count_if(F.col("Sales") < 0).alias(f"{prefix}non_negative:Sales"),
        F.count_if(F.col("Quantity") <= 0).alias(f"{prefix}positive:Quantity"),
        F.count_if((F.col("Discount") < 0) | (F.col("Discount") > 1)).alias(f"{prefix}range:Discount"),
    ]


def landing_profile(landed: DataFrame) -> DataFrame:
    """One row: landed rows, castable rows, NULLs per landed column and the checks on typed rows.

    Every value is cast once, in a projection below the aggregation.
    """
    nulls = [F.col(f"`{c}`").isNull().alias(f"null:{c}") for c in landed.columns]
    typed = cleaning.derived_columns(landed.select(*nulls, *cleaning.typed_columns()))
    castable = F.col("Sales").isNotNull() & F.col("Quantity").isNotNull() & F.col("Discount").isNotNull()
    return typed.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(castable).alias("castable"),
        *[F.count_if(F.col(f"`null:{c}`")).alias(f"landed_null:{c}") for c in landed.columns],
        *_check_aggregates("typed:"),
    )


def _report_frame(spark: SparkSession, counts: dict[str, int], expected: int | None, actual: int) -> DataFrame:
    names = [f"not_null:{c}" for c in CURATED_COLUMNS] + ["non_negative:Sales", "positive:Quantity", "range:Discount"]
    rows = [(n, int(counts[n])) for n in names] + [("row_count", abs(actual - (expected or 0)))]
    return spark.createDataFrame(rows, "check_name string, violations bigint").withColumn(
        "passed", F.col("violations") == 0
    )


def curate(spark: SparkSession, landed: DataFrame, root: str, files: DataFrame | None = None) -> CurationResult:
    """Profile, validate, diagnose, curate, write and verify, as one job.

    The landed lines are scanned by one aggregation (shape, NULLs per column,
    checks on typed rows), one grouping (duplicate rows), two small passes
    (samples of bad values) and the curated write. The written folder is then
    read back once: that aggregation counts its rows, compares the count with
    the castable rows found by profiling, and runs the post-repair checks.
    Reports are small Parquet tables under root/reports; the curated rows are
    overwritten under root/curated and returned as read back.
    """
    reports = {}
    landed_cols = landed.columns
    profile = landing_profile(landed).first().asDict()
    declared = files.agg(F.sum("declared_rows")).first()[0] if files is not None else profile["rows"]

    stages = [("landed", landed, profile["rows"]), ("curated", cleaning.curate_sales(landed), profile["castable"])]
    table_rows = []
    for stage, frame, n in stages:
        cols = profiling.schema_rows(frame)
        table_rows += [(stage, o, c, t, int(n), len(cols)) for o, c, t in cols]
    reports["table_profile"] = _write_report(
        spark.createDataFrame(
            table_rows,
            "stage string, ordinal int, column_name string, data_type string, row_count bigint, column_count int",
        ),
        f"{root}/reports/table_profile",
    )
    reports["null_profile"] = _write_report(
        spark.createDataFrame([(c, int(profile[f"landed_null:{c}"])) for c in landed_cols],
                              "column_name string, null_count bigint"),
        f"{root}/reports/null_profile",
    )
    typed_counts = {k[len("typed:"):]: v for k, v in profile.items() if k.startswith("typed:")}
    reports["validation_report"] = _write_report(
        _report_frame(spark, typed_counts, declared, profile["rows"]), f"{root}/reports/validation_report"
    )
    reports["duplicate_profile"] = _write_report(
        profiling.duplicate_profile(landed.select(*EXPORT_FIELDS)), f"{root}/reports/duplicate_profile"
    )
    reports["uncastable_values"] = _write_report(
        profiling.uncastable_values(landed), f"{root}/reports/uncastable_values"
    )
    reports["out_of_range_discounts"] = _write_report(
        profiling.out_of_range_values(cleaning.typed_sales(landed), "Discount"),
        f"{root}/reports/out_of_range_discounts",
    )
    curated = cleaning.curate_sales(landed)
    path = f"{root}/curated"
    metrics = parquet.write_verified(curated, path, _check_aggregates(""), expected_rows=int(profile["castable"]))
    if not metrics["passed"]:
        raise RuntimeError(f"curated folder holds {metrics['read_rows']} rows, expected {profile['castable']}")
    checks = {k: int(v) for k, v in metrics.items() if ":" in k}
    reports["revalidation_report"] = _write_report(
        _report_frame(spark, checks, profile["castable"], int(metrics["read_rows"])),
        f"{root}/reports/revalidation_report",
    )
    back = spark.read.schema(CURATED_SCHEMA).parquet(path)
    return CurationResult(
        curated=back,
        curated_path=path,
        written_rows=int(profile["castable"]),
        read_rows=int(metrics["read_rows"]),
        reports=reports,
        checks=checks,
    )


def write_by_order_month(curated: DataFrame, path: str) -> DataFrame:
    """Write curated rows partitioned by yyyy-MM of Order_Date (NULL dates in their own partition).

    Only the partitions written are replaced (dynamic overwrite), so a rerun
    leaves no stale files in them. The rebalance hint groups each month's rows
    into few tasks, and adaptive execution splits a large month over several,
    so partitions get files of a useful size instead of one per upstream task.
    Returns rows per partition, counted from the folder read back.
    """
    month = F.date_format("Order_Date", "yyyy-MM")
    data = curated.withColumn("order_month", month).hint("rebalance", "order_month")
    parquet.overwrite_parquet(data, path, partition_by=["order_month"], dynamic=True)
    back = curated.sparkSession.read.parquet(path)
    return back.groupBy(F.col("order_month").cast("string").alias("order_month")).agg(
        F.count(F.lit(1)).alias("row_count")
    )


def keyed_star_tables(curated: DataFrame) -> dict[str, DataFrame]:
    return {
        "fact_sales_keyed": star.fact_sales_keyed(curated),
        "dim_customer_latest": star.dim_customer_latest(curated),
        "dim_product_latest": star.dim_product_latest(curated),
        "dim_geography": star.dim_geography(curated),
    }


def layered_load(spark: SparkSession, landing: str, root: str, database: str = "retail_star",
                 fail_on_violation: bool = False) -> DataFrame:
    """Landed CSV -> staged CSV -> curated Parquet -> keyed star tables, as one job.

    Stages the landed files as text (one CSV per file), curates the staged
    lines, runs the five checks and stores their report under `root`/checks
    (stopping before the curated write if asked to and one failed), writes the curated rows and the keyed star tables, and registers each table
    in the catalog only after its write succeeded. Everything is overwritten, so
    a rerun on the same root gives the same tables. Returns each table's row
    count, read through the catalog.
    """
    staged_path = f"{root}/staged"
    staged = csv_files.stage_landed_files(spark, landing, staged_path)
    checks_path = f"{root}/checks"
    parquet.overwrite_parquet(curated_validation(staged), checks_path)
    if fail_on_violation:
        failed = spark.read.parquet(checks_path).where(~F.col("passed")).collect()
        if failed:
            raise ValueError(f"data-quality checks failed: {failed}")
    curated = cleaning.curate_sales(staged)
    curated_path = f"{root}/curated"
    parquet.write_verified(curated, curated_path)
    curated_back = spark.read.schema(CURATED_SCHEMA).parquet(curated_path)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{root}/catalog'")
    written = {"staged": staged_path, "curated": curated_path}
    for name, df in keyed_star_tables(curated_back).items():
        path = f"{root}/star/{name}"
        parquet.overwrite_parquet(df, path)
        written[name] = path
    for name, path in written.items():
        fmt = "csv" if name == "staged" else "parquet"
        spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")
        if fmt == "csv":
            spark.sql(
                f"CREATE TABLE `{database}`.`{name}` USING csv "
                f"OPTIONS (header 'true', escape '\"', quote '\"', ignoreLeadingWhiteSpace 'false', "
                f"ignoreTrailingWhiteSpace 'false') LOCATION '{path}'"
            )
            # Staged files lie in one folder each; their partitions must be registered to be read.
            spark.catalog.recoverPartitions(f"`{database}`.`{name}`")
        else:
            spark.sql(f"CREATE TABLE `{database}`.`{name}` USING parquet LOCATION '{path}'")
    counts = None
    for name in written:
        c = spark.table(f"`{database}`.`{name}`").agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        counts = c if counts is None else counts.unionByName(c)
    return counts


# DuckDB reference SQL over the landed tables for the check reports and written tables.

def _checks_sql(source: str, scope: str, expected: str) -> str:
    checks = [(f"not_null:{c}", f"{c} IS NULL") for c in CURATED_COLUMNS] + [
        ("non_negative:Sales", "Sales < 0"),
        ("positive:Quantity", "Quantity <= 0"),
        ("range:Discount", "(Discount < 0 OR Discount > 1)"),
    ]
    parts = [
        f"SELECT '{name}' AS check_name, CAST(count(*) FILTER (WHERE {scope} AND {pred}) AS BIGINT) AS violations "
        f"FROM ({source}) s" for name, pred in checks
    ]
    parts.append(
        f"SELECT 'row_count', CAST(abs(count(*) FILTER (WHERE {scope}) - ({expected})) AS BIGINT) FROM ({source}) s"
    )
    return f"SELECT check_name, violations, violations = 0 AS passed FROM ({' UNION ALL '.join(parts)}) r"


def _batch_sql() -> dict[str, str]:
    from retailmart.operators.cleaning import CURATED_LINES_SQL, TYPED_SALES_SQL, sql_lenient_double, sql_lenient_int, with_curated

    ok = f"({sql_lenient_double('sales')} IS NOT NULL AND {sql_lenient_int('quantity')} IS NOT NULL " \
         f"AND {sql_lenient_double('discount')} IS NOT NULL)"
    curated_cols = ", ".join(CURATED_COLUMNS)
    return {
        "validation_report": _checks_sql(
            TYPED_SALES_SQL, "true", "SELECT coalesce(sum(declared_rows), 0) FROM landing_files"
        ),
        "revalidation_report": _checks_sql(
            with_curated("SELECT * FROM curated"), "true",
            f"SELECT count(*) - count(*) FILTER (WHERE NOT {ok}) FROM landed_lines",
        ),
        "curate_sales_by_month": with_curated(
            "SELECT strftime(Order_Date, '%Y-%m') AS order_month, CAST(count(*) AS BIGINT) AS row_count "
            "FROM curated GROUP BY 1"
        ),
        "incremental_curate_files": f"SELECT {curated_cols}, file_name FROM ({CURATED_LINES_SQL}) c",
        "upsert_curated_lines": (
            f"SELECT {curated_cols}, landed_at FROM (SELECT *, row_number() OVER (PARTITION BY Row_ID "
            f"ORDER BY landed_at DESC, file_name DESC, line_no DESC) AS rn FROM ({CURATED_LINES_SQL}) c "
            "WHERE Row_ID IS NOT NULL) x WHERE rn = 1"
        ),
        "publish_star_schema": with_curated(
            "SELECT 'fact_sales' AS table_name, 13 AS column_count, CAST(count(*) AS BIGINT) AS row_count "
            "FROM curated UNION ALL SELECT 'dim_customer', 3, count(*) FROM curated UNION ALL "
            "SELECT 'dim_product', 4, count(*) FROM curated UNION ALL SELECT 'dim_region', 4, count(*) FROM curated"
        ),
    }


_BATCH_SQL = _batch_sql()
VALIDATION_REPORT_SQL = _BATCH_SQL["validation_report"]
REVALIDATION_REPORT_SQL = _BATCH_SQL["revalidation_report"]
CURATE_SALES_BY_MONTH_SQL = _BATCH_SQL["curate_sales_by_month"]
INCREMENTAL_CURATE_FILES_SQL = _BATCH_SQL["incremental_curate_files"]
UPSERT_CURATED_LINES_SQL = _BATCH_SQL["upsert_curated_lines"]
PUBLISH_STAR_SCHEMA_SQL = _BATCH_SQL["publish_star_schema"]

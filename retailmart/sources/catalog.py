"""Catalog tables over Parquet folders: declared column subsets bound by name, no data copied."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailmart.schema import DECLARED_STAR_TABLES, declared_spark_type


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def schema_check(spark: SparkSession, location: str,
                 declared: dict[str, list[tuple[str, str]]] = DECLARED_STAR_TABLES) -> DataFrame:
    """Compare every declared column with the type stored in the Parquet files at `location`.

    One row per declared column: table_name, column_name, declared_type,
    file_type (NULL when the files lack the column) and status ok / missing /
    type_mismatch. Only file footers are read.
    """
    stored = {f.name: f.dataType.simpleString() for f in spark.read.parquet(location).schema.fields}
    stored = {k: {"integer": "int"}.get(v, v) for k, v in stored.items()}
    rows = []
    for table, cols in declared.items():
        for name, sql_type in cols:
            want = declared_spark_type(sql_type)
            have = stored.get(name)
            status = "missing" if have is None else ("ok" if have == want else "type_mismatch")
            rows.append((table, name, want, have, status))
    schema = T.StructType([T.StructField(n, T.StringType()) for n in
                           ("table_name", "column_name", "declared_type", "file_type", "status")])
    return spark.createDataFrame(rows, schema)


def publish_tables(spark: SparkSession, database: str, location: str, db_location: str,
                   declared: dict[str, list[tuple[str, str]]] = DECLARED_STAR_TABLES) -> DataFrame:
    """Create the database if absent and (re)register each declared table over `location`.

    Declared columns are first checked against the files' schema; a mismatch
    raises before any table changes. A table that exists is dropped (its files
    stay, since the table is external) and created again, then refreshed, so a
    rerun binds to the newly written files. Returns table_name, column_count
    and row_count of each table, counted by querying it.
    """
    bad = schema_check(spark, location, declared).where(F.col("status") != "ok").collect()
    if bad:
        raise ValueError(f"declared columns do not match the files at {location}: {bad}")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)} LOCATION '{db_location}'")
    results = None
    for table, cols in declared.items():
        full = f"{_quote(database)}.{_quote(table)}"
        col_sql = ", ".join(f"{_quote(c)} {declared_spark_type(t).upper()}" for c, t in cols)
        spark.sql(f"DROP TABLE IF EXISTS {full}")
        spark.sql(f"CREATE TABLE {full} ({col_sql}) USING parquet LOCATION '{location}'")
        spark.sql(f"REFRESH TABLE {full}")
        counted = spark.table(full).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(table).alias("table_name"), F.lit(len(cols)).alias("column_count"), "row_count"
        )
        results = counted if results is None else results.unionByName(counted)
    return results

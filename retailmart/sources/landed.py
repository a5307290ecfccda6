"""Readers for the landed tables, each stored as Parquet under a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per landed CSV data line: 21 export fields as text plus file_name, line_no, landed_at."""
    return read_table(spark, data_dir, "landed_lines")


def landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per landed export file with its declared line count and landing time."""
    return read_table(spark, data_dir, "landing_files")


def postal_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reference list of ship-to postal areas, one row per five-digit postal code."""
    return read_table(spark, data_dir, "postal_areas")

"""Reading the landed tables from a folder of Parquet datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "bank_transactions")


def reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "reviews")


def review_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "review_labels")


def raw_csv_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "raw_csv_lines")

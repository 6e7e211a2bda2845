"""File sinks and scans: Parquet datasets and header CSV files that round-trip exactly."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from vereda.session import run_dir

# CSV options that keep text and timestamps intact through a write and a read:
# doubled quotes, no whitespace trimming, microsecond timestamps, multi-line fields.
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "multiLine": "true",
    "encoding": "UTF-8",
}


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write (by default replace) a Parquet dataset; parent folders are created."""
    df.write.mode(mode).parquet(path)


def read_parquet_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A Parquet dataset with the given schema; no rows while nothing has been written to ``path``."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table below the shared folder and read it back, so that what follows starts from files."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a header CSV folder whose read-back gives the same rows.

    Doubles are written by Spark as their shortest round-trip text, so they
    read back to the last bit; only empty strings come back as NULL.
    """
    df.write.mode(mode).options(**CSV_OPTIONS).csv(path)


def read_csv_typed(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read header CSV against a declared schema (DDL string)."""
    return spark.read.options(**CSV_OPTIONS).schema(schema).csv(path)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read header CSV with column types inferred from the values (an extra pass)."""
    return spark.read.options(**CSV_OPTIONS).option("inferSchema", "true").csv(path)


def write_dated(df: DataFrame, path: str, date_cols=("year", "month", "day")) -> None:
    """Write header CSV under ``year=/month=/day=`` folders.

    Dynamic partition overwrite replaces only the dates present in ``df``, so
    rerunning one run date leaves the other dates in place.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**CSV_OPTIONS)
        .partitionBy(*date_cols)
        .csv(path)
    )

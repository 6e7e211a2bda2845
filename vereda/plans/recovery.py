"""Recovering quarantined transaction records that are only written the Brazilian way.

Bronze rows keep the file and line of their record, so the table itself tells
which records it holds: whatever is appended again is left out, also after a run
that stopped half-way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vereda import schemas
from vereda.functions.brazilian import brazilian_amount, brazilian_timestamp
from vereda.plans.landing import typed_with_quarantine
from vereda.session import run_dir
from vereda.sources import csv_lines, files, tables

PLACE = ("source_file", "line_no")
BRONZE_DDL = f"{schemas.TRANSACTIONS_DDL}, source_file STRING, line_no BIGINT"


def recoverable(quarantined: DataFrame, headers: DataFrame) -> DataFrame:
    """The quarantined records whose bad amounts and dates all read the Brazilian way, typed.

    ``quarantined`` has ``file_path``, ``line_no`` and ``record``; ``headers`` the
    column names of each file.  Records with missing or extra fields stay out.
    """
    rows = quarantined.withColumn("fields", csv_lines.split_fields(F.col("record"))).join(headers, "file_path")
    amount_text = csv_lines.empty_as_null(csv_lines.field("transaction_amount"))
    date_text = csv_lines.empty_as_null(csv_lines.field("transaction_date"))
    rows = rows.select(
        "*",
        F.coalesce(csv_lines.typed_amount(amount_text), brazilian_amount(amount_text)).alias("amount"),
        F.coalesce(csv_lines.typed_timestamp(date_text), brazilian_timestamp(date_text)).alias("date"),
    )
    read = (amount_text.isNull() | F.col("amount").isNotNull()) & (date_text.isNull() | F.col("date").isNotNull())
    made = {"transaction_amount": F.col("amount"), "transaction_date": F.col("date")}
    columns = [made.get(c, csv_lines.empty_as_null(csv_lines.field(c))).alias(c) for c in schemas.TRANSACTIONS_COLUMNS]
    return rows.where((F.size("fields") == F.size("header")) & read).select(*columns, F.col("file_path").alias("source_file"), "line_no")


def append_records(spark: SparkSession, rows: DataFrame, bronze: str) -> None:
    """Append records to the Bronze table at ``bronze``, leaving out those it holds."""
    stored = files.read_parquet_or_empty(spark, bronze, BRONZE_DDL).select(*PLACE)
    rows.join(stored, list(PLACE), "left_anti").select(*schemas.TRANSACTIONS_COLUMNS, *PLACE).write.mode("append").parquet(bronze)


def recover(spark: SparkSession, raw_lines: DataFrame, root: str) -> DataFrame:
    """Load the landed transaction records below ``root`` and return those recovered from quarantine.

    Good records and recovered ones are appended to ``bronze_transactions``; all
    other bad records are left in ``quarantine`` with their reason.  Only the raw
    text of the bad records is parsed again.
    """
    lines = csv_lines.lines_of_kind(raw_lines, csv_lines.TRANSACTIONS)
    good, bad = typed_with_quarantine(spark, raw_lines, f"{root}/records")
    found = recoverable(bad, csv_lines.headers(lines))
    append_records(spark, good.unionByName(found), f"{root}/bronze_transactions")
    bronze = spark.read.schema(BRONZE_DDL).parquet(f"{root}/bronze_transactions")
    places = bad.select(F.col("file_path").alias("source_file"), "line_no")
    recovered = bronze.join(places, list(PLACE), "left_semi")
    done = recovered.select(F.col("source_file").alias("file_path"), "line_no")
    files.write_parquet(bad.join(done, ["file_path", "line_no"], "left_anti"), f"{root}/quarantine")
    return recovered.select(*schemas.TRANSACTIONS_COLUMNS, *PLACE)


def csv_quarantine_recovery(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transaction records that a strict load sets aside although their amount or date only reads the Brazilian way."""
    return recover(spark, tables.raw_csv_lines(spark, base_dir), run_dir(spark, "quarantine-recovery"))

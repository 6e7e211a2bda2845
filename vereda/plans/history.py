"""Every delivered version of a transaction with the period in which it was the valid one.

The table grows by landing day: a day's partition holds the versions that it
opened and the ends of those that it closed.  Nothing stored earlier is
rewritten, and applying a day again replaces its partition by the same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vereda.operators.versions import TX_TIEBREAK
from vereda.plans.incremental import landing_days
from vereda.session import run_dir
from vereda.sources import files, tables

CHANGES_DDL = (
    "transaction_id STRING, version INT, opened BOOLEAN, at TIMESTAMP_NTZ, account_id STRING, merchant_name STRING, "
    "transaction_type STRING, transaction_amount DOUBLE, transaction_date TIMESTAMP_NTZ, day DATE"
)
HISTORY_COLUMNS = (
    "transaction_id",
    "version",
    "account_id",
    "transaction_amount",
    "transaction_type",
    "transaction_date",
    "merchant_name",
    "valid_from",
    "valid_to",
)


def deliveries(transactions: DataFrame) -> DataFrame:
    """One row per transaction and landing time: of several, the one largest in its values (NULL lowest, NaN highest)."""
    return transactions.groupBy("transaction_id", F.col("landed_at").alias("at")).agg(F.max(F.struct(*TX_TIEBREAK)).alias("values"))


def changes(landed: DataFrame, valid: DataFrame) -> DataFrame:
    """What landed rows change: the versions that they open and the ends of those that they replace.

    ``landed`` are deliveries and ``valid`` the last version of their transactions
    before them (``transaction_id``, ``at``, ``values``, ``version``).  A delivery
    that equals the one before it opens no version.
    """
    rows = landed.withColumn("version", F.lit(None).cast("int")).unionByName(valid)
    order = Window.partitionBy("transaction_id").orderBy("at")
    rows = rows.withColumn("new", F.col("version").isNull() & ~F.coalesce(F.col("values").eqNullSafe(F.lag("values").over(order)), F.lit(False)))
    rows = rows.withColumn("version", F.coalesce(F.max("version").over(order), F.lit(0)) + F.count_if("new").over(order).cast("int"))
    opened = F.struct("version", F.lit(True).alias("opened"), "values")
    closed = F.struct((F.col("version") - 1).alias("version"), F.lit(False).alias("opened"), F.lit(None).cast(rows.schema["values"].dataType).alias("values"))
    rows = rows.where("new").select("transaction_id", "at", F.explode(F.array(opened, closed)).alias("change")).where("change.version > 0")
    return rows.select("transaction_id", "change.version", "change.opened", "at", "change.values.*", F.to_date("at").alias("day"))


class VersionHistory:
    """The stored versions below ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def stored(self) -> DataFrame:
        return files.read_parquet_or_empty(self.spark, self.path, CHANGES_DDL)

    def apply(self, transactions: DataFrame, first: dt.date, last: dt.date) -> None:
        """Apply the rows landed on the days ``first`` to ``last``; all days before them have been applied.

        Of the earlier versions only those of the landed transactions are read
        into the shuffle.
        """
        day = F.to_date("landed_at")
        landed = deliveries(transactions.where(day.between(F.lit(first), F.lit(last))))
        valid = self.stored().where(F.col("opened") & (F.col("day") < F.lit(first))).join(landed.select("transaction_id"), "transaction_id", "left_semi")
        valid = valid.groupBy("transaction_id").agg(F.max(F.struct("version", "at", F.struct(*TX_TIEBREAK).alias("values"))).alias("v"))
        rows = changes(landed, valid.select("transaction_id", "v.*"))
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(self.path)

    def read(self) -> DataFrame:
        """All versions: ``valid_to`` is the start of the next one, NULL for the last."""
        opened = F.max(F.when(F.col("opened"), F.struct(*TX_TIEBREAK, F.col("at").alias("valid_from"))))
        closed = F.max(F.when(~F.col("opened"), F.col("at")))
        rows = self.stored().groupBy("transaction_id", "version").agg(opened.alias("v"), closed.alias("valid_to"))
        return rows.select("transaction_id", "version", "v.*", "valid_to").select(*HISTORY_COLUMNS)


def transaction_version_history(spark: SparkSession, base_dir: str, days_at_once: int = 30) -> DataFrame:
    """The version history of all transactions, caught up with the landing days some at a time."""
    transactions = tables.transactions(spark, base_dir)
    history = VersionHistory(spark, f"{run_dir(spark, 'version-history')}/transaction_versions")
    days = landing_days(transactions)
    for at in range(0, len(days), days_at_once):
        some = days[at : at + days_at_once]
        history.apply(transactions, some[0], some[-1])
    return history.read()


#: The same versions, in DuckDB's SQL.
TRANSACTION_VERSION_HISTORY_SQL = """
WITH delivered AS (
    SELECT * FROM bank_transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_id, landed_at ORDER BY account_id DESC NULLS LAST,
        merchant_name DESC NULLS LAST, transaction_type DESC NULLS LAST, transaction_amount DESC NULLS LAST,
        transaction_date DESC NULLS LAST) = 1
), opened AS (
    SELECT * FROM delivered WINDOW w AS (PARTITION BY transaction_id ORDER BY landed_at)
    QUALIFY row_number() OVER w = 1
        OR account_id IS DISTINCT FROM lag(account_id) OVER w OR merchant_name IS DISTINCT FROM lag(merchant_name) OVER w
        OR transaction_type IS DISTINCT FROM lag(transaction_type) OVER w
        OR transaction_amount IS DISTINCT FROM lag(transaction_amount) OVER w
        OR transaction_date IS DISTINCT FROM lag(transaction_date) OVER w
)
SELECT transaction_id, row_number() OVER w AS version, account_id, transaction_amount, transaction_type,
       transaction_date, merchant_name, landed_at AS valid_from, lead(landed_at) OVER w AS valid_to
FROM opened WINDOW w AS (PARTITION BY transaction_id ORDER BY landed_at)
"""

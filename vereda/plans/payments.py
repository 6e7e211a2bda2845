"""Payments far above what their account usually pays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vereda.operators.versions import latest_transactions
from vereda.sources import tables

COLUMNS = ("transaction_id", "account_id", "merchant_name", "transaction_date", "transaction_amount")


def unusual(transactions: DataFrame, times: float = 50.0, least: int = 5, days: int = 30) -> DataFrame:
    """Payments of more than ``times`` the median that their account paid on the ``days`` before.

    ``transactions`` has each transaction once.  Only amounts above 0 of a known
    account and date count, and only accounts with ``least`` payments or more on
    these days are judged.  ``earlier_payments`` and ``usual_amount`` describe them.

    All payments of an account and day share one history, so medians are taken per
    day, and only for days with a payment of more than ``times`` the smallest one
    that the account ever made.  Accounts are joined by periods of ``days`` days,
    which splits busy ones.
    """
    paid = transactions.select(*COLUMNS).where("account_id IS NOT NULL AND transaction_date IS NOT NULL AND transaction_amount > 0 AND NOT isnan(transaction_amount)")
    paid = paid.withColumn("day", F.unix_date(F.to_date("transaction_date")))
    smallest = paid.groupBy("account_id").agg(F.min("transaction_amount").alias("smallest"))
    largest = paid.groupBy("account_id", "day").agg(F.max("transaction_amount").alias("largest"))
    judged = largest.join(smallest, "account_id").where(F.col("largest") > times * F.col("smallest")).select("account_id", "day")
    period = lambda day: F.floor(day / days)
    first, last = F.col("day") - days, F.col("day") - 1
    judged = judged.withColumn("period", F.explode(F.array_distinct(F.array(period(first), period(last)))))
    earlier = paid.select("account_id", period(F.col("day")).alias("period"), F.col("day").alias("paid_on"), "transaction_amount")
    usual = judged.join(earlier, ["account_id", "period"]).where(F.col("paid_on").between(first, last)).groupBy("account_id", "day").agg(
        F.count("*").alias("earlier_payments"), F.percentile("transaction_amount", F.lit(0.5)).alias("usual_amount")
    )
    found = paid.join(usual.where(F.col("earlier_payments") >= least), ["account_id", "day"])
    return found.where(F.col("transaction_amount") > times * F.col("usual_amount")).select(*COLUMNS, "earlier_payments", "usual_amount")


def unusual_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unusual payments among the latest versions of all transactions, to be checked before they distort a merchant's total."""
    return unusual(latest_transactions(tables.transactions(spark, base_dir)))


#: The same payments, in DuckDB's SQL.
UNUSUAL_PAYMENTS_SQL = """
WITH latest AS (
    SELECT * FROM bank_transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY landed_at DESC, account_id DESC NULLS LAST,
        merchant_name DESC NULLS LAST, transaction_type DESC NULLS LAST, transaction_amount DESC NULLS LAST,
        transaction_date DESC NULLS LAST) = 1
), paid AS (
    SELECT *, CAST(transaction_date AS DATE) AS day FROM latest
    WHERE account_id IS NOT NULL AND transaction_date IS NOT NULL AND transaction_amount > 0 AND NOT isnan(transaction_amount)
), usual AS (
    SELECT d.account_id, d.day, count(*) AS earlier_payments, quantile_cont(p.transaction_amount, 0.5) AS usual_amount
    FROM (SELECT DISTINCT account_id, day FROM paid) d
    JOIN paid p ON p.account_id = d.account_id AND p.day BETWEEN d.day - 30 AND d.day - 1
    GROUP BY d.account_id, d.day
)
SELECT transaction_id, account_id, merchant_name, transaction_date, transaction_amount, earlier_payments, usual_amount
FROM paid JOIN usual USING (account_id, day) WHERE earlier_payments >= 5 AND transaction_amount > 50 * usual_amount
"""

"""How late deliveries, corrections and late reviews change a month after it was closed and reported."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vereda.functions.amounts import clamp_negative
from vereda.functions.sentiment import LEXICON_NEGATIVE_TERMS, lexicon_text
from vereda.plans.history import deliveries
from vereda.sources import tables

MEASURES = (
    "closed_transactions",
    "current_transactions",
    "closed_amount",
    "current_amount",
    "closed_complaints",
    "current_complaints",
    "late",
    "moved_in",
    "moved_out",
)


def counted_versions(transactions: DataFrame) -> DataFrame:
    """Where each transaction counts: a row per merchant and month, in the ``closed`` state, the ``current`` one or both.

    A month closes at the start of the 2nd of the next one.  A version is valid from
    its landing to that of the next, so it counts in the closed state if the close
    of its own month lies between the two.  ``known`` tells whether any version had
    landed by then.
    """
    own = Window.partitionBy("transaction_id")
    rows = deliveries(transactions).withColumn("next", F.lead("at").over(own.orderBy("at"))).withColumn("first", F.min("at").over(own))
    rows = rows.select("transaction_id", "at", "next", "first", "values.*").where("account_id IS NOT NULL AND transaction_date IS NOT NULL")
    month = F.trunc(F.to_date("transaction_date"), "month")
    rows = rows.withColumn("month", month).withColumn("close", F.date_add(F.add_months("month", 1), 1).cast("timestamp_ntz"))
    rows = rows.withColumn("closed", (F.col("at") < F.col("close")) & F.coalesce(F.col("next") >= F.col("close"), F.lit(True)))
    rows = rows.withColumn("current", F.col("next").isNull()).withColumn("amount", clamp_negative("transaction_amount"))
    return rows.where("closed OR current").groupBy("transaction_id", "merchant_name", "month", "close").agg(
        F.max("closed").alias("closed"),
        F.max("current").alias("current"),
        F.max(F.when(F.col("closed"), F.col("amount"))).alias("closed_amount"),
        F.max(F.when(F.col("current"), F.col("amount"))).alias("current_amount"),
        F.max(F.col("first") < F.col("close")).alias("known"),
    )


def complaints(reviews: DataFrame) -> DataFrame:
    """The number ``n`` of different negative reviews by transaction and landing time."""
    hit = F.lit(False)
    for term in LEXICON_NEGATIVE_TERMS:
        hit = hit | lexicon_text("review_text").contains(term)
    found = reviews.where("transaction_id IS NOT NULL").where(hit).groupBy("review_id", "transaction_id").agg(F.min("landed_at").alias("landed_at"))
    return found.groupBy("transaction_id", "landed_at").agg(F.count("*").alias("n"))


def restatement(transactions: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per merchant and month: the figures as closed and as they are now, and what moved between the two.

    ``late`` transactions had not landed when the month closed; ``moved_in`` and
    ``moved_out`` changed their merchant, month or account since.
    """
    rows = counted_versions(transactions)
    closed, current, known = F.col("closed"), F.col("current"), F.col("known")
    number = lambda condition: condition.cast("long")
    figures = rows.select(
        "merchant_name",
        "month",
        number(closed).alias("closed_transactions"),
        number(current).alias("current_transactions"),
        "closed_amount",
        "current_amount",
        number(current & ~known).alias("late"),
        number(current & ~closed & known).alias("moved_in"),
        number(closed & ~current).alias("moved_out"),
    )
    told = rows.join(complaints(reviews), "transaction_id").select(
        "merchant_name",
        "month",
        F.when(closed & (F.col("landed_at") < F.col("close")), F.col("n")).alias("closed_complaints"),
        F.when(current, F.col("n")).alias("current_complaints"),
    )
    sums = [F.coalesce(F.sum(m), F.lit(0.0 if "amount" in m else 0)).alias(m) for m in MEASURES]
    return figures.unionByName(told, allowMissingColumns=True).groupBy("merchant_name", "month").agg(*sums)


def month_close_restatement(spark: SparkSession, base_dir: str) -> DataFrame:
    return restatement(tables.transactions(spark, base_dir), tables.reviews(spark, base_dir))


_VALID = """SELECT * FROM {rows} QUALIFY row_number() OVER (PARTITION BY {by}transaction_id ORDER BY landed_at DESC,
        account_id DESC NULLS LAST, merchant_name DESC NULLS LAST, transaction_type DESC NULLS LAST,
        transaction_amount DESC NULLS LAST, transaction_date DESC NULLS LAST) = 1"""
_COUNTED = "account_id IS NOT NULL AND date_trunc('month', transaction_date) = month"
_FIGURES = """count(DISTINCT transaction_id) AS transactions, coalesce(sum(CASE WHEN amount < 0 THEN 0 ELSE amount END), 0) AS amount,
       coalesce(sum(complaints), 0) AS complaints"""

#: The same figures, in DuckDB's SQL: the state of all transactions is made anew for the close of each month.
MONTH_CLOSE_RESTATEMENT_SQL = f"""
WITH months AS (
    SELECT DISTINCT date_trunc('month', transaction_date) AS month, date_trunc('month', transaction_date) + INTERVAL 1 MONTH + INTERVAL 1 DAY AS close
    FROM bank_transactions WHERE transaction_date IS NOT NULL
), landed AS (SELECT * FROM bank_transactions JOIN months ON landed_at < close),
before AS ({_VALID.format(rows="landed", by="month, ")}),
now AS (SELECT v.*, month, close FROM ({_VALID.format(rows="bank_transactions", by="")}) v JOIN months ON date_trunc('month', transaction_date) = month),
told AS (
    SELECT DISTINCT review_id, transaction_id, landed_at FROM reviews
    WHERE regexp_matches(lower(review_text), '{"|".join(LEXICON_NEGATIVE_TERMS)}')
), closed AS (
    SELECT transaction_id, merchant_name, month, transaction_amount AS amount,
           (SELECT count(*) FROM told r WHERE r.transaction_id = b.transaction_id AND r.landed_at < b.close) AS complaints
    FROM before b WHERE {_COUNTED}
), current AS (
    SELECT transaction_id, merchant_name, month, transaction_amount AS amount,
           (SELECT count(*) FROM told r WHERE r.transaction_id = n.transaction_id) AS complaints,
           EXISTS (SELECT 1 FROM before b WHERE b.transaction_id = n.transaction_id AND b.month = n.month) AS known
    FROM now n WHERE {_COUNTED}
), keys AS (SELECT merchant_name, month FROM closed UNION SELECT merchant_name, month FROM current),
c AS (SELECT merchant_name, month, {_FIGURES} FROM closed GROUP BY ALL),
n AS (SELECT merchant_name, month, {_FIGURES}, count(*) FILTER (WHERE NOT known) AS late FROM current GROUP BY ALL),
i AS (SELECT merchant_name, month, count(*) AS rows FROM current n WHERE known AND NOT EXISTS (SELECT 1 FROM closed c
      WHERE c.transaction_id = n.transaction_id AND c.month = n.month AND c.merchant_name IS NOT DISTINCT FROM n.merchant_name) GROUP BY ALL),
o AS (SELECT merchant_name, month, count(*) AS rows FROM closed c WHERE NOT EXISTS (SELECT 1 FROM current n
      WHERE c.transaction_id = n.transaction_id AND c.month = n.month AND c.merchant_name IS NOT DISTINCT FROM n.merchant_name) GROUP BY ALL)
SELECT k.merchant_name, CAST(k.month AS DATE), coalesce(c.transactions, 0), coalesce(n.transactions, 0), coalesce(c.amount, 0),
       coalesce(n.amount, 0), coalesce(c.complaints, 0), coalesce(n.complaints, 0), coalesce(n.late, 0), coalesce(i.rows, 0), coalesce(o.rows, 0)
FROM keys k
LEFT JOIN c ON k.month = c.month AND k.merchant_name IS NOT DISTINCT FROM c.merchant_name
LEFT JOIN n ON k.month = n.month AND k.merchant_name IS NOT DISTINCT FROM n.merchant_name
LEFT JOIN i ON k.month = i.month AND k.merchant_name IS NOT DISTINCT FROM i.merchant_name
LEFT JOIN o ON k.month = o.month AND k.merchant_name IS NOT DISTINCT FROM o.merchant_name
"""

"""Variants of the all-transactions merchant mart for analysis and tuning.

All of them start from the same Silver rows (transactions left-joined to their
labeled reviews, NULL accounts dropped, negative amounts clamped) and differ in
the grouping or the measures.  Reviews are always reduced to label counts per
transaction before the join, so review text is never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vereda.functions.amounts import cents
from vereda.functions.sentiment import NEGATIVE, lexicon_sql_body
from vereda.functions.text import merchant_key
from vereda.operators.joins import review_counts, review_label_counts
from vereda.operators.marts import rows_where, weighted_sentiment_mart
from vereda.operators.versions import distinct_by_key, latest_transactions
from vereda.plans.layers import MART_MEASURES_SQL, SILVER_ALL_TRANSACTIONS_SQL, weighted_silver_rows
from vereda.sources import tables


def _silver(spark: SparkSession, base_dir: str) -> DataFrame:
    return weighted_silver_rows(tables.transactions(spark, base_dir), tables.reviews(spark, base_dir))


def merchant_daily_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """The mart per merchant and calendar day of the transaction (NULL day is a group)."""
    silver = _silver(spark, base_dir).withColumn("day", F.to_date("transaction_date"))
    return weighted_sentiment_mart(silver, ("merchant_name", "day"))


def sentiment_by_transaction_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """The mart measures per transaction type exactly as stored."""
    return weighted_sentiment_mart(_silver(spark, base_dir), ("transaction_type",))


def merchant_name_normalized_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    """The mart grouped by a normalized merchant name (accents, case, spacing ignored).

    The mart is first built per raw name; only those rows (one per distinct
    spelling) pass through the normalizer, and the additive measures are then
    summed per normalized key.
    """
    by_name = weighted_sentiment_mart(_silver(spark, base_dir))
    keyed = by_name.withColumn("merchant_key", merchant_key(F.col("merchant_name")))
    return keyed.groupBy("merchant_key").agg(
        F.count("merchant_name").alias("spellings"),
        F.sum("total_transactions").alias("total_transactions"),
        F.sum("total_amount").alias("total_amount"),
        *[
            F.sum(f"{lab}_sentiment_count").alias(f"{lab}_sentiment_count")
            for lab in ("positive", "negative", "neutral", "mixed")
        ],
    )


def account_sentiment_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per paying account: Silver rows, money, merchants visited, negative and mixed rows."""
    return (
        _silver(spark, base_dir)
        .groupBy("account_id")
        .agg(
            F.sum("copies").alias("silver_rows"),
            F.sum(F.col("transaction_amount") * F.col("copies")).alias("total_amount"),
            F.count_distinct("merchant_name").alias("merchants"),
            rows_where(F.col("review_sentiment") == "negative").alias("negative_rows"),
            rows_where(F.col("review_sentiment") == "mixed").alias("mixed_rows"),
        )
        .withColumn("negative_share", F.col("negative_rows") / F.col("silver_rows"))
    )


def top_merchants_negative_share(
    spark: SparkSession, base_dir: str, min_reviews: int = 20, top: int = 10
) -> DataFrame:
    """The merchants whose reviewed transactions most often carry negative labels."""
    tx = tables.transactions(spark, base_dir).where(
        F.col("account_id").isNotNull() & F.col("merchant_name").isNotNull()
    )
    counts = review_label_counts(tables.reviews(spark, base_dir))
    per = (
        tx.select("transaction_id", "merchant_name")
        .join(counts, "transaction_id")
        .groupBy("merchant_name")
        .agg(
            F.sum("review_rows").alias("reviewed_rows"),
            F.sum(F.when(F.col("review_sentiment") == NEGATIVE, F.col("review_rows")).otherwise(0)).alias(
                "negative_rows"
            ),
        )
        .where(F.col("reviewed_rows") >= min_reviews)
        .withColumn("negative_share", F.col("negative_rows") / F.col("reviewed_rows"))
    )
    order = [F.col("negative_share").desc(), F.col("reviewed_rows").desc(), F.col("merchant_name").asc()]
    best = per.orderBy(*order).limit(top)
    # The window ranks only the `top` rows kept by the top-k above.
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "merchant_name",
        F.col("reviewed_rows").cast("long").alias("reviewed_rows"),
        F.col("negative_rows").cast("long").alias("negative_rows"),
        "negative_share",
    )


def merchant_review_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per merchant: transactions, how many have any review, and matching review rows."""
    tx = tables.transactions(spark, base_dir).select("transaction_id", "merchant_name")
    counts = review_counts(tables.reviews(spark, base_dir))
    return (
        tx.join(counts, "transaction_id", "left")
        .groupBy("merchant_name")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.count("review_rows").alias("reviewed"),
            F.coalesce(F.sum("review_rows"), F.lit(0)).cast("long").alias("review_rows"),
        )
        .withColumn("coverage", F.col("reviewed") / F.col("transactions"))
    )


def merchant_amount_decimal_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact per-merchant totals in cents; decimal sums do not depend on row order."""
    silver = _silver(spark, base_dir)
    amt = F.col("transaction_amount")
    usable = amt.isNotNull() & ~F.isnan(amt)
    return silver.groupBy("merchant_name").agg(
        F.sum("copies").alias("total_transactions"),
        rows_where(usable).alias("amount_rows"),
        rows_where(F.isnan(amt)).alias("nan_rows"),
        F.sum(F.when(usable, cents(amt) * F.col("copies"))).cast("decimal(38,2)").alias("total_amount"),
    )


def merchant_sentiment_mart_current(spark: SparkSession, base_dir: str) -> DataFrame:
    """The mart over the current state: latest version of each transaction, each review once."""
    tx = latest_transactions(tables.transactions(spark, base_dir))
    rv = distinct_by_key(
        tables.reviews(spark, base_dir).select("review_id", "transaction_id", "review_text"), "review_id"
    )
    return weighted_sentiment_mart(weighted_silver_rows(tx, rv))


def sampled_merchant_sentiment_estimate(
    spark: SparkSession, base_dir: str, fraction: float = 0.05, seed: int = 42
) -> DataFrame:
    """Estimate the mart from a seeded Bernoulli sample of transactions.

    Sampling happens at the scan, before the join, so only about ``fraction``
    of the transactions are shuffled; review label counts are joined as usual.
    """
    tx = tables.transactions(spark, base_dir).sample(withReplacement=False, fraction=fraction, seed=seed)
    silver = weighted_silver_rows(tx, tables.reviews(spark, base_dir))
    return silver.groupBy("merchant_name").agg(
        F.sum("copies").alias("sampled_rows"),
        (F.sum("copies") / F.lit(fraction)).alias("est_transactions"),
        (F.sum(F.col("transaction_amount") * F.col("copies")) / F.lit(fraction)).alias("est_amount"),
        (rows_where(F.col("review_sentiment") == NEGATIVE) / F.lit(fraction)).alias("est_negative"),
    )


def merchant_weekly_sentiment_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per merchant and week of the transaction: reviewed rows and their negative and mixed shares.

    Reviewed rows are the inner join of transactions (non-NULL account) with
    their reviews, labeled by the keyword lexicon; weeks start on Monday.  A
    sudden rise of the negative share flags a merchant for follow-up.  Reviews
    are reduced to label counts per transaction before the join.
    """
    tx = tables.transactions(spark, base_dir).where(F.col("account_id").isNotNull())
    counts = review_label_counts(tables.reviews(spark, base_dir))
    week = F.to_date(F.date_trunc("week", F.col("transaction_date"))).alias("week_start")
    per = (
        tx.select("transaction_id", "merchant_name", week)
        .join(counts, "transaction_id")
        .groupBy("merchant_name", "week_start")
        .agg(
            F.sum("review_rows").alias("reviewed_rows"),
            F.sum(F.when(F.col("review_sentiment") == NEGATIVE, F.col("review_rows")).otherwise(0)).alias("_neg"),
            F.sum(F.when(F.col("review_sentiment") == "mixed", F.col("review_rows")).otherwise(0)).alias("_mix"),
        )
    )
    return per.select(
        "merchant_name",
        "week_start",
        F.col("reviewed_rows").cast("long").alias("reviewed_rows"),
        (F.col("_neg") / F.col("reviewed_rows")).alias("negative_share"),
        (F.col("_mix") / F.col("reviewed_rows")).alias("mixed_share"),
    )


# ---------------------------------------------------------------- reference SQL

MERCHANT_DAILY_SENTIMENT_SQL = f"""
SELECT merchant_name, CAST(transaction_date AS DATE) AS day, {MART_MEASURES_SQL}
FROM ({SILVER_ALL_TRANSACTIONS_SQL}) AS silver
GROUP BY merchant_name, CAST(transaction_date AS DATE)
"""

SENTIMENT_BY_TRANSACTION_TYPE_SQL = f"""
SELECT transaction_type, {MART_MEASURES_SQL}
FROM ({SILVER_ALL_TRANSACTIONS_SQL}) AS silver
GROUP BY transaction_type
"""

ACCOUNT_SENTIMENT_SUMMARY_SQL = f"""
SELECT account_id, count(*) AS silver_rows, sum(transaction_amount) AS total_amount,
       count(DISTINCT merchant_name) AS merchants,
       count(*) FILTER (WHERE review_sentiment = 'negative') AS negative_rows,
       count(*) FILTER (WHERE review_sentiment = 'mixed') AS mixed_rows,
       (count(*) FILTER (WHERE review_sentiment = 'negative')) / count(*) AS negative_share
FROM ({SILVER_ALL_TRANSACTIONS_SQL}) AS silver
GROUP BY account_id
"""

TOP_MERCHANTS_NEGATIVE_SHARE_SQL = f"""
WITH per AS (
  SELECT t.merchant_name, count(*) AS reviewed_rows,
         count(*) FILTER (WHERE ({lexicon_sql_body('r.review_text')}) = 'negative') AS negative_rows
  FROM bank_transactions t JOIN reviews r ON t.transaction_id = r.transaction_id
  WHERE t.account_id IS NOT NULL AND t.merchant_name IS NOT NULL
  GROUP BY t.merchant_name
  HAVING count(*) >= 20)
SELECT CAST(row_number() OVER (ORDER BY negative_rows / reviewed_rows DESC, reviewed_rows DESC,
                                        merchant_name ASC) AS INT) AS rank,
       merchant_name, reviewed_rows, negative_rows, negative_rows / reviewed_rows AS negative_share
FROM per
ORDER BY rank
LIMIT 10
"""

MERCHANT_REVIEW_COVERAGE_SQL = """
WITH rc AS (SELECT transaction_id, count(*) AS n FROM reviews
            WHERE transaction_id IS NOT NULL GROUP BY transaction_id)
SELECT t.merchant_name, count(*) AS transactions, count(rc.n) AS reviewed,
       CAST(coalesce(sum(rc.n), 0) AS BIGINT) AS review_rows, count(rc.n) / count(*) AS coverage
FROM bank_transactions t LEFT JOIN rc ON t.transaction_id = rc.transaction_id
GROUP BY t.merchant_name
"""

MERCHANT_SENTIMENT_MART_CURRENT_SQL = f"""
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY landed_at DESC,
      account_id DESC NULLS LAST, merchant_name DESC NULLS LAST, transaction_type DESC NULLS LAST,
      transaction_amount DESC NULLS LAST, transaction_date DESC NULLS LAST) AS rn
    FROM bank_transactions) WHERE rn = 1),
rv AS (SELECT DISTINCT review_id, transaction_id, review_text FROM reviews),
silver AS (
  SELECT t.merchant_name,
         CASE WHEN t.transaction_amount < 0 THEN 0.0 ELSE t.transaction_amount END AS transaction_amount,
         {lexicon_sql_body('r.review_text')} AS review_sentiment
  FROM cur t LEFT JOIN rv r ON t.transaction_id = r.transaction_id
  WHERE t.account_id IS NOT NULL)
SELECT merchant_name, {MART_MEASURES_SQL} FROM silver GROUP BY merchant_name
"""

MERCHANT_AMOUNT_DECIMAL_TOTALS_SQL = f"""
SELECT merchant_name, count(*) AS total_transactions,
       count(*) FILTER (WHERE transaction_amount IS NOT NULL AND NOT isnan(transaction_amount)) AS amount_rows,
       count(*) FILTER (WHERE isnan(transaction_amount)) AS nan_rows,
       CAST(sum(round(CAST(CAST(transaction_amount AS VARCHAR) AS DECIMAL(38,10)), 2))
            FILTER (WHERE NOT isnan(transaction_amount)) AS DECIMAL(38,2)) AS total_amount
FROM ({SILVER_ALL_TRANSACTIONS_SQL}) AS silver
GROUP BY merchant_name
"""

MERCHANT_WEEKLY_SENTIMENT_TREND_SQL = f"""
SELECT merchant_name, CAST(date_trunc('week', transaction_date) AS DATE) AS week_start,
       count(*) AS reviewed_rows,
       (count(*) FILTER (WHERE label = 'negative')) / count(*) AS negative_share,
       (count(*) FILTER (WHERE label = 'mixed')) / count(*) AS mixed_share
FROM (SELECT t.merchant_name, t.transaction_date, {lexicon_sql_body('r.review_text')} AS label
      FROM bank_transactions t JOIN reviews r ON t.transaction_id = r.transaction_id
      WHERE t.account_id IS NOT NULL)
GROUP BY 1, 2
"""

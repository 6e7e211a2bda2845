"""Integrity checks and profiles of the landed tables and the Silver rows.

Each check returns a DataFrame of violations or counts instead of relying on a
database to reject rows, so bad rows can be set aside (quarantined) before a
load and the run can decide what to do with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vereda.functions.amounts import is_nan_amount
from vereda.functions.text import is_blank, not_nfc
from vereda.operators.joins import review_counts
from vereda.operators.order_stats import order_statistic
from vereda.operators.versions import repeat_report
from vereda.schemas import VARCHAR_LIMIT
from vereda.session import run_dir
from vereda.sources import files, tables

MICROS_PER_DAY = 86_400_000_000.0


def days_between(start: str, end: str):
    """(end - start) in days as a fraction, exact to the microsecond, for TIMESTAMP_NTZ."""
    return F.timestamp_diff("MICROSECOND", F.col(start), F.col(end)) / F.lit(MICROS_PER_DAY)


def _one_row(*parts: DataFrame) -> DataFrame:
    """Put single-row aggregates side by side; each part is one row, so broadcasting is safe."""
    out = parts[0].withColumn("_one", F.lit(1))
    for p in parts[1:]:
        out = out.join(F.broadcast(p.withColumn("_one", F.lit(1))), "_one")
    return out.drop("_one")


# ---------------------------------------------------------------- keys


def key_violations(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Keys that are NULL or held by more than one row, with their distinct versions.

    Keys are counted first, and only rows of repeated keys are compared in full.
    These are collapsed to distinct rows with a count (a partial aggregate), then
    grouped by key, so no key's rows are gathered in one task.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    repeated = df.join(counts.where("_n > 1"), key, "left_semi").unionByName(df.where(F.col(key).isNull()))
    distinct_rows = repeated.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (
        distinct_rows.groupBy(key)
        .agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("versions"))
        .where(F.col(key).isNull() | (F.col("rows") > 1))
        .select(F.lit(table_name).alias("table_name"), F.col(key).alias("key_value"), "rows", "versions")
    )


def check_primary_key(spark: SparkSession, base_dir: str) -> DataFrame:
    tx = key_violations(tables.transactions(spark, base_dir), "bank_transactions", "transaction_id")
    rv = key_violations(tables.reviews(spark, base_dir), "reviews", "review_id")
    return tx.unionByName(rv)


def orphan_reviews(transactions: DataFrame, reviews: DataFrame) -> DataFrame:
    """Reviews whose non-NULL transaction_id matches no transaction exactly.

    ``near_match`` marks keys that would match after trimming white space and
    upper-casing; everything else is ``unknown``.
    """
    ids = transactions.select("transaction_id").where(F.col("transaction_id").isNotNull())
    # Not reduced to distinct ids: only a join right after its shuffle has its busy keys split.
    orphans = reviews.where(F.col("transaction_id").isNotNull()).join(ids, "transaction_id", "left_anti")
    norm = F.upper(F.regexp_replace(F.col("transaction_id"), r"^\s+|\s+$", ""))
    orphans = orphans.withColumn("_near", norm)
    # One row for each key that is looked up, however many orphans share it.
    wanted = orphans.select("_near").distinct()
    near = wanted.join(ids, F.col("_near") == F.col("transaction_id"), "left_semi").withColumn("_hit", F.lit(True))
    return (
        orphans.join(near, "_near", "left")
        .select(
            "review_id",
            "transaction_id",
            "landed_at",
            F.when(F.col("_hit"), F.lit("near_match")).otherwise(F.lit("unknown")).alias("reason"),
        )
    )


def check_foreign_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orphan reviews, written to a quarantine dataset and read back."""
    found = orphan_reviews(tables.transactions(spark, base_dir), tables.reviews(spark, base_dir))
    path = f"{run_dir(spark, 'fk-quarantine')}/orphan_reviews"
    files.write_parquet(found, path)
    return spark.read.parquet(path)


def column_limit_violations(df: DataFrame, table_name: str, row_key: str, columns, limit: int) -> DataFrame:
    """One row per (row, column) whose text exceeds ``limit`` code points; one scan per table."""
    offenders = F.array(
        *[
            F.when(
                F.length(F.col(c)) > limit,
                F.struct(F.lit(c).alias("column_name"), F.length(F.col(c)).alias("value_length")),
            )
            for c in columns
        ]
    )
    return (
        df.select(F.col(row_key).alias("row_key"), F.explode(F.filter(offenders, lambda x: x.isNotNull())).alias("_o"))
        .select(
            F.lit(table_name).alias("table_name"),
            F.col("_o.column_name").alias("column_name"),
            "row_key",
            F.col("_o.value_length").cast("int").alias("value_length"),
        )
    )


def check_column_limits(spark: SparkSession, base_dir: str) -> DataFrame:
    tx = column_limit_violations(
        tables.transactions(spark, base_dir),
        "bank_transactions",
        "transaction_id",
        ("transaction_id", "merchant_name"),
        VARCHAR_LIMIT,
    )
    rv = column_limit_violations(
        tables.reviews(spark, base_dir), "reviews", "review_id", ("review_id", "transaction_id"), VARCHAR_LIMIT
    )
    return tx.unionByName(rv)


# ---------------------------------------------------------------- profiles


def transaction_defects(transactions: DataFrame) -> DataFrame:
    amt = F.col("transaction_amount")
    return transactions.agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(F.col("account_id").isNull()).alias("null_account"),
        F.count_if(F.col("merchant_name").isNull()).alias("null_merchant"),
        F.count_if(amt.isNull()).alias("null_amount"),
        F.count_if(is_nan_amount(amt)).alias("nan_amount"),
        F.count_if(amt < 0).alias("negative_amount"),
        F.count_if(F.col("transaction_date") > F.col("landed_at")).alias("future_dated"),
    )


def review_defects(reviews: DataFrame) -> DataFrame:
    text = F.col("review_text")
    return reviews.agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(F.col("transaction_id").isNull()).alias("null_key"),
        F.count_if(text.isNull()).alias("null_text"),
        F.count_if(F.length(text) == 0).alias("empty_text"),
        F.count_if(is_blank(text)).alias("blank_text"),
    )


def profile_defects(spark: SparkSession, base_dir: str) -> DataFrame:
    return _one_row(
        transaction_defects(tables.transactions(spark, base_dir)),
        review_defects(tables.reviews(spark, base_dir)),
    )


def review_text_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Traits of review texts that change keyword labels."""
    text = F.col("review_text")
    blank = is_blank(text)
    return tables.reviews(spark, base_dir).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(text.isNull()).alias("null_text"),
        F.count_if(F.length(text) == 0).alias("empty_text"),
        F.count_if(blank).alias("blank_text"),
        F.count_if(text.contains("\n") & ~blank).alias("multi_line"),
        F.count_if(text.contains('"')).alias("with_quote"),
        F.count_if(text.rlike(r"\p{L}") & ~text.rlike(r"\p{Ll}")).alias("all_caps"),
        F.count_if(not_nfc(text)).alias("not_nfc"),
        F.count_if(F.length(text) > 1000).alias("long_text"),
        F.coalesce(F.max(F.length(text)), F.lit(0)).cast("int").alias("max_length"),
    )


def future_dated(transactions: DataFrame) -> DataFrame:
    return transactions.where(F.col("transaction_date") > F.col("landed_at")).select(
        "transaction_id",
        "merchant_name",
        "transaction_date",
        "landed_at",
        days_between("landed_at", "transaction_date").alias("days_ahead"),
    )


def future_dated_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Future-dated rows, written to a quarantine dataset; the main flow keeps them."""
    path = f"{run_dir(spark, 'future-quarantine')}/future_dated"
    files.write_parquet(future_dated(tables.transactions(spark, base_dir)), path)
    return spark.read.parquet(path)


def late_arrival_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landing day: arrivals, undated, late (> 2 days), future, max and lower-median lag."""
    tx = tables.transactions(spark, base_dir).select(
        F.to_date("landed_at").alias("landing_day"),
        F.col("transaction_date"),
        days_between("transaction_date", "landed_at").alias("lag_days"),
    )
    per_day = tx.groupBy("landing_day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("transaction_date").isNull()).alias("undated"),
        F.count_if(F.col("lag_days") > 2).alias("late"),
        F.count_if(F.col("lag_days") < 0).alias("future"),
        F.max("lag_days").alias("max_lag_days"),
    )
    median = order_statistic(tx, ["landing_day"], "lag_days", F.ceil(F.col("n") / 2), out="median_lag_days")
    return per_day.join(median, "landing_day", "left")


def repeated_transaction_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return repeat_report(tables.transactions(spark, base_dir))


def silver_key_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transaction ids that occur more than once among the all-transactions Silver rows.

    Computed from per-key counts on both sides, without building the Silver rows.
    """
    tx = (
        tables.transactions(spark, base_dir)
        .where(F.col("account_id").isNotNull())
        .groupBy("transaction_id")
        .agg(F.count(F.lit(1)).alias("input_rows"))
    )
    rc = review_counts(tables.reviews(spark, base_dir))
    return (
        tx.join(rc, "transaction_id", "left")
        .select(
            "transaction_id",
            (F.col("input_rows") * F.greatest(F.coalesce(F.col("review_rows"), F.lit(0)), F.lit(1))).alias(
                "silver_rows"
            ),
            "input_rows",
            F.coalesce(F.col("review_rows"), F.lit(0)).alias("review_rows"),
        )
        .where(F.col("silver_rows") > 1)
    )


def layer_row_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Account for every row from the landed tables to the all-transactions Silver."""
    tx = tables.transactions(spark, base_dir)
    rv = tables.reviews(spark, base_dir)
    rc = review_counts(rv)
    tx_side = (
        tx.select("transaction_id", "account_id", "transaction_amount")
        .join(rc, "transaction_id", "left")
        .withColumn("_j", F.greatest(F.coalesce(F.col("review_rows"), F.lit(0)), F.lit(1)))
        .agg(
            F.count(F.lit(1)).alias("transactions_in"),
            F.count_if(F.col("review_rows").isNull()).alias("unreviewed"),
            F.sum("_j").alias("joined_rows"),
            F.coalesce(F.sum(F.when(F.col("account_id").isNull(), F.col("_j"))), F.lit(0)).alias(
                "null_account_dropped"
            ),
            F.coalesce(
                F.sum(F.when(F.col("account_id").isNotNull() & (F.col("transaction_amount") < 0), F.col("_j"))),
                F.lit(0),
            ).alias("clamped"),
        )
    )
    ids = tx.select("transaction_id").where(F.col("transaction_id").isNotNull()).distinct().withColumn(
        "_m", F.lit(True)
    )
    # Reviews are counted per key before the join, so a busy payment is one row in it.
    n = F.col("review_rows")
    total = lambda rows: F.coalesce(F.sum(rows), F.lit(0))
    rv_side = (
        rv.groupBy("transaction_id")
        .agg(F.count(F.lit(1)).alias("review_rows"))
        .join(ids, "transaction_id", "left")
        .agg(
            total(n).alias("reviews_in"),
            total(F.when(F.col("_m"), n)).alias("matched_reviews"),
            total(F.when(F.col("transaction_id").isNotNull() & F.col("_m").isNull(), n)).alias("orphan_reviews"),
            total(F.when(F.col("transaction_id").isNull(), n)).alias("null_key_reviews"),
        )
    )
    out = _one_row(tx_side, rv_side)
    return out.select(
        F.col("transactions_in").cast("long"),
        F.col("reviews_in").cast("long"),
        F.col("unreviewed").cast("long"),
        F.col("matched_reviews").cast("long"),
        F.col("orphan_reviews").cast("long"),
        F.col("null_key_reviews").cast("long"),
        F.col("joined_rows").cast("long"),
        F.col("null_account_dropped").cast("long"),
        (F.col("joined_rows") - F.col("null_account_dropped")).cast("long").alias("silver_rows"),
        F.col("clamped").cast("long"),
    )


# ---------------------------------------------------------------- reference SQL

CHECK_PRIMARY_KEY_SQL = """
SELECT 'bank_transactions' AS table_name, transaction_id AS key_value, count(*) AS rows,
       count(DISTINCT (transaction_id, account_id, transaction_amount, transaction_type,
                       transaction_date, merchant_name, landed_at)) AS versions
FROM bank_transactions GROUP BY transaction_id
HAVING transaction_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'reviews', review_id, count(*),
       count(DISTINCT (review_id, transaction_id, review_text, landed_at))
FROM reviews GROUP BY review_id
HAVING review_id IS NULL OR count(*) > 1
"""

CHECK_FOREIGN_KEY_SQL = """
SELECT r.review_id, r.transaction_id, r.landed_at,
       CASE WHEN EXISTS (SELECT 1 FROM bank_transactions t
                         WHERE t.transaction_id = upper(regexp_replace(r.transaction_id, '^\\s+|\\s+$', '', 'g')))
            THEN 'near_match' ELSE 'unknown' END AS reason
FROM reviews r
WHERE r.transaction_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM bank_transactions t WHERE t.transaction_id = r.transaction_id)
"""

CHECK_COLUMN_LIMITS_SQL = """
SELECT 'bank_transactions' AS table_name, 'transaction_id' AS column_name, transaction_id AS row_key,
       CAST(length(transaction_id) AS INT) AS value_length
FROM bank_transactions WHERE length(transaction_id) > 255
UNION ALL
SELECT 'bank_transactions', 'merchant_name', transaction_id, CAST(length(merchant_name) AS INT)
FROM bank_transactions WHERE length(merchant_name) > 255
UNION ALL
SELECT 'reviews', 'review_id', review_id, CAST(length(review_id) AS INT)
FROM reviews WHERE length(review_id) > 255
UNION ALL
SELECT 'reviews', 'transaction_id', review_id, CAST(length(transaction_id) AS INT)
FROM reviews WHERE length(transaction_id) > 255
"""

PROFILE_DEFECTS_SQL = """
SELECT * FROM
 (SELECT count(*) AS transactions,
         count(*) FILTER (WHERE account_id IS NULL) AS null_account,
         count(*) FILTER (WHERE merchant_name IS NULL) AS null_merchant,
         count(*) FILTER (WHERE transaction_amount IS NULL) AS null_amount,
         count(*) FILTER (WHERE isnan(transaction_amount)) AS nan_amount,
         count(*) FILTER (WHERE transaction_amount < 0) AS negative_amount,
         count(*) FILTER (WHERE transaction_date > landed_at) AS future_dated
  FROM bank_transactions) t,
 (SELECT count(*) AS reviews,
         count(*) FILTER (WHERE transaction_id IS NULL) AS null_key,
         count(*) FILTER (WHERE review_text IS NULL) AS null_text,
         count(*) FILTER (WHERE length(review_text) = 0) AS empty_text,
         count(*) FILTER (WHERE regexp_full_match(review_text, '[ \\t\\r\\n]+')) AS blank_text
  FROM reviews) r
"""

FUTURE_DATED_TRANSACTIONS_SQL = """
SELECT transaction_id, merchant_name, transaction_date, landed_at,
       date_diff('microsecond', landed_at, transaction_date) / 86400000000.0 AS days_ahead
FROM bank_transactions WHERE transaction_date > landed_at
"""

LATE_ARRIVAL_PROFILE_SQL = """
WITH x AS (SELECT CAST(landed_at AS DATE) AS landing_day, transaction_date,
                  date_diff('microsecond', transaction_date, landed_at) / 86400000000.0 AS lag_days
           FROM bank_transactions)
SELECT landing_day, count(*) AS rows,
       count(*) FILTER (WHERE transaction_date IS NULL) AS undated,
       count(*) FILTER (WHERE lag_days > 2) AS late,
       count(*) FILTER (WHERE lag_days < 0) AS future,
       max(lag_days) AS max_lag_days,
       quantile_disc(lag_days, 0.5) AS median_lag_days
FROM x GROUP BY landing_day
"""

SILVER_KEY_VIOLATIONS_SQL = """
WITH t AS (SELECT transaction_id, count(*) AS input_rows FROM bank_transactions
           WHERE account_id IS NOT NULL GROUP BY transaction_id),
     r AS (SELECT transaction_id, count(*) AS review_rows FROM reviews GROUP BY transaction_id)
SELECT t.transaction_id, t.input_rows * greatest(coalesce(r.review_rows, 0), 1) AS silver_rows,
       t.input_rows, coalesce(r.review_rows, 0) AS review_rows
FROM t LEFT JOIN r ON t.transaction_id = r.transaction_id
WHERE t.input_rows * greatest(coalesce(r.review_rows, 0), 1) > 1
"""

LAYER_ROW_AUDIT_SQL = """
WITH rc AS (SELECT transaction_id, count(*) AS n FROM reviews WHERE transaction_id IS NOT NULL
            GROUP BY transaction_id),
     j AS (SELECT t.account_id, t.transaction_amount, rc.n, greatest(coalesce(rc.n, 0), 1) AS k
           FROM bank_transactions t LEFT JOIN rc ON t.transaction_id = rc.transaction_id),
     ids AS (SELECT DISTINCT transaction_id FROM bank_transactions),
     a AS (SELECT count(*) AS transactions_in,
                  count(*) FILTER (WHERE n IS NULL) AS unreviewed,
                  sum(k) AS joined_rows,
                  coalesce(sum(k) FILTER (WHERE account_id IS NULL), 0) AS null_account_dropped,
                  coalesce(sum(k) FILTER (WHERE account_id IS NOT NULL AND transaction_amount < 0), 0) AS clamped
           FROM j),
     b AS (SELECT count(*) AS reviews_in,
                  count(*) FILTER (WHERE ids.transaction_id IS NOT NULL) AS matched_reviews,
                  count(*) FILTER (WHERE r.transaction_id IS NOT NULL AND ids.transaction_id IS NULL)
                      AS orphan_reviews,
                  count(*) FILTER (WHERE r.transaction_id IS NULL) AS null_key_reviews
           FROM reviews r LEFT JOIN ids ON r.transaction_id = ids.transaction_id)
SELECT CAST(transactions_in AS BIGINT) AS transactions_in, CAST(reviews_in AS BIGINT) AS reviews_in,
       CAST(unreviewed AS BIGINT) AS unreviewed, CAST(matched_reviews AS BIGINT) AS matched_reviews,
       CAST(orphan_reviews AS BIGINT) AS orphan_reviews, CAST(null_key_reviews AS BIGINT) AS null_key_reviews,
       CAST(joined_rows AS BIGINT) AS joined_rows, CAST(null_account_dropped AS BIGINT) AS null_account_dropped,
       CAST(joined_rows - null_account_dropped AS BIGINT) AS silver_rows, CAST(clamped AS BIGINT) AS clamped
FROM a, b
"""

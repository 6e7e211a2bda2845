"""The Silver and Gold layer jobs of both pipeline profiles.

Profile ``all_transactions`` (file path): every transaction left-joined to its
reviews, NULL accounts dropped, negative amounts clamped to 0.0, reviews
labeled by the keyword lexicon; stored as Parquet.

Profile ``reviewed_only`` (database path): only transactions with reviews
(inner join), no filter or clamp, review text kept, labeled by the ordered
rules; stored in a table store (Parquet folder or JDBC database).

The transforms are pure DataFrame functions; the ``run_*`` functions wrap them
with reads and writes, skip (and report) a stage whose input is empty, and let
any read or write failure propagate.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from vereda import schemas
from vereda.functions.amounts import clamp_negative
from vereda.functions.sentiment import (
    lexicon_label,
    lexicon_sql_body,
    register_sentiment_functions,
    rules_label,
    rules_sql_body,
)
from vereda.operators.joins import labeled_left_join, reviewed_inner_join, weighted_left_join
from vereda.operators.marts import sentiment_mart, weighted_sentiment_mart
from vereda.sources import files, tables
from vereda.sources.store import ParquetStore, TableStore
from vereda.session import run_dir

log = logging.getLogger(__name__)

SILVER_ALL_COLUMNS = (
    "transaction_id",
    "account_id",
    "transaction_amount",
    "transaction_type",
    "transaction_date",
    "merchant_name",
    "review_sentiment",
)
SILVER_REVIEWED_COLUMNS = (
    "transaction_id",
    "transaction_date",
    "transaction_amount",
    "merchant_name",
    "review_text",
    "review_sentiment",
)


# ---------------------------------------------------------------- transforms


def silver_all_transactions_rows(
    transactions: DataFrame, reviews: DataFrame, carry=(), labeler=lexicon_label
) -> DataFrame:
    """Silver rows of the all-transactions profile (one per matching review, or one).

    ``carry`` names extra transaction columns to keep after the Silver columns;
    ``labeler`` maps a review's text column to its label (keyword lexicon by default).
    """
    tx = _clean_transactions(transactions, carry)
    return labeled_left_join(tx, reviews, labeler).select(*SILVER_ALL_COLUMNS, *carry)


def weighted_silver_rows(transactions: DataFrame, reviews: DataFrame, labeler=lexicon_label) -> DataFrame:
    """The same Silver rows for aggregates: equal ones are counted in ``copies`` instead of repeated."""
    tx = _clean_transactions(transactions)
    return weighted_left_join(tx, reviews, labeler).select(*SILVER_ALL_COLUMNS, "copies")


def _clean_transactions(transactions: DataFrame, carry=()) -> DataFrame:
    return transactions.where(F.col("account_id").isNotNull()).select(
        "transaction_id",
        "account_id",
        clamp_negative("transaction_amount").alias("transaction_amount"),
        "transaction_type",
        "transaction_date",
        "merchant_name",
        *carry,
    )


def silver_reviewed_only_rows(transactions: DataFrame, reviews: DataFrame) -> DataFrame:
    """Silver rows of the reviewed-only profile, with the review text kept."""
    tx = transactions.select("transaction_id", "transaction_date", "transaction_amount", "merchant_name")
    rv = reviews.select("transaction_id", "review_text")
    return reviewed_inner_join(tx, rv).select(
        "transaction_id",
        "transaction_date",
        "transaction_amount",
        "merchant_name",
        "review_text",
        rules_label(F.col("review_text")).alias("review_sentiment"),
    )


def gold_rows(silver: DataFrame) -> DataFrame:
    """The merchant mart from Silver rows of either profile."""
    return sentiment_mart(silver.select("merchant_name", "transaction_amount", "review_sentiment"))


# ---------------------------------------------------------------- stage runs


def _empty(spark: SparkSession, ddl: str) -> DataFrame:
    return spark.createDataFrame([], ddl)


def run_silver_all_transactions(
    spark: SparkSession, transactions: DataFrame, reviews: DataFrame, silver_path: str
) -> tuple[DataFrame, int] | None:
    """Build all-transactions Silver and replace the Parquet dataset at ``silver_path``.

    Returns the stored rows and their count (observed during the write, so no
    extra pass), or None (after reporting it) when the transaction input is
    empty and the stage is skipped, leaving older output in place.  The
    lexicon labeler is also registered as the SQL function
    ``sentiment_analyzer`` so the same labels are available to SQL users.
    """
    register_sentiment_functions(spark)
    if transactions.isEmpty():
        log.warning("silver all_transactions skipped: no transactions in input")
        return None
    written = Observation("silver_rows")
    rows = silver_all_transactions_rows(transactions, reviews).observe(written, F.count(F.lit(1)).alias("rows"))
    files.write_parquet(rows, silver_path)
    return spark.read.parquet(silver_path), written.get["rows"]


def run_gold_parquet(
    spark: SparkSession, silver_path: str, gold_path: str, silver_rows: int | None = None
) -> DataFrame | None:
    """Aggregate the Silver Parquet dataset into the merchant mart and replace ``gold_path``.

    ``silver_rows`` is the Silver row count when the caller knows it; otherwise
    emptiness is checked with a short scan.
    """
    silver = spark.read.parquet(silver_path)
    if silver_rows == 0 or (silver_rows is None and silver.isEmpty()):
        log.warning("gold mart skipped: Silver at %s has no rows", silver_path)
        return None
    files.write_parquet(gold_rows(silver), gold_path)
    return spark.read.parquet(gold_path)


def run_silver_reviewed_only(spark: SparkSession, store: TableStore) -> DataFrame | None:
    """Read both Bronze tables from ``store``, build reviewed-only Silver, replace it."""
    tx = store.read(spark, "bronze_transactions")
    rv = store.read(spark, "bronze_reviews")
    if tx.isEmpty() or rv.isEmpty():
        log.warning("silver reviewed_only skipped: a Bronze table is empty")
        return None
    store.replace(silver_reviewed_only_rows(tx, rv), "silver_processed_data")
    return store.read(spark, "silver_processed_data")


def run_gold_store(spark: SparkSession, store: TableStore) -> DataFrame | None:
    """Aggregate the stored Silver table into the mart and replace the Gold table."""
    silver = store.read(spark, "silver_processed_data")
    if silver.isEmpty():
        log.warning("gold mart skipped: Silver table is empty")
        return None
    store.replace(gold_rows(silver), "gold_merchant_sentiment_agg")
    return store.read(spark, "gold_merchant_sentiment_agg")


# ---------------------------------------------------------------- jobs over a folder of tables


def silver_all_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """All-transactions Silver rows, written as Parquet and read back."""
    out = run_dir(spark, "silver-all")
    done = run_silver_all_transactions(
        spark, tables.transactions(spark, base_dir), tables.reviews(spark, base_dir), f"{out}/silver"
    )
    return done[0] if done is not None else _empty(spark, schemas.SILVER_ALL_DDL)


def merchant_sentiment_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    """The all-transactions merchant mart: Silver and Gold stored as Parquet."""
    out = run_dir(spark, "mart-all")
    done = run_silver_all_transactions(
        spark, tables.transactions(spark, base_dir), tables.reviews(spark, base_dir), f"{out}/silver"
    )
    if done is None:
        return _empty(spark, schemas.GOLD_DDL)
    gold = run_gold_parquet(spark, f"{out}/silver", f"{out}/gold", silver_rows=done[1])
    return gold if gold is not None else _empty(spark, schemas.GOLD_DDL)


def _load_bronze_from_tables(spark: SparkSession, base_dir: str, store: TableStore) -> None:
    tx = tables.transactions(spark, base_dir).select(*schemas.BRONZE_TRANSACTIONS_COLUMNS)
    rv = tables.reviews(spark, base_dir).select(*schemas.BRONZE_REVIEWS_COLUMNS)
    store.append(tx, "bronze_transactions")
    store.append(rv, "bronze_reviews")


def silver_reviewed_only(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviewed-only Silver rows, replaced in a table store and read back."""
    store = ParquetStore(run_dir(spark, "db-reviewed"))
    _load_bronze_from_tables(spark, base_dir, store)
    df = run_silver_reviewed_only(spark, store)
    return df if df is not None else _empty(spark, schemas.SILVER_REVIEWED_DDL)


def merchant_sentiment_mart_reviewed_only(spark: SparkSession, base_dir: str) -> DataFrame:
    """The reviewed-only merchant mart, with Silver and Gold replaced in a table store."""
    store = ParquetStore(run_dir(spark, "db-reviewed"))
    _load_bronze_from_tables(spark, base_dir, store)
    if run_silver_reviewed_only(spark, store) is None:
        return _empty(spark, schemas.GOLD_DDL)
    gold = run_gold_store(spark, store)
    return gold if gold is not None else _empty(spark, schemas.GOLD_DDL)


def mart_preview(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """The first n mart rows by merchant name (NULL first, code point order)."""
    tx = tables.transactions(spark, base_dir)
    rv = tables.reviews(spark, base_dir)
    mart = weighted_sentiment_mart(weighted_silver_rows(tx, rv))
    return mart.orderBy(F.col("merchant_name").asc_nulls_first()).limit(n)


# ---------------------------------------------------------------- reference SQL (DuckDB and Spark)

_LEX = lexicon_sql_body("r.review_text")
_RULES = rules_sql_body("r.review_text")

SILVER_ALL_TRANSACTIONS_SQL = f"""
SELECT t.transaction_id, t.account_id,
       CASE WHEN t.transaction_amount < 0 THEN 0.0 ELSE t.transaction_amount END AS transaction_amount,
       t.transaction_type, t.transaction_date, t.merchant_name,
       {_LEX} AS review_sentiment
FROM bank_transactions t LEFT JOIN reviews r ON t.transaction_id = r.transaction_id
WHERE t.account_id IS NOT NULL
"""

MART_MEASURES_SQL = """
       count(*) AS total_transactions,
       sum(transaction_amount) AS total_amount,
       count(*) FILTER (WHERE review_sentiment = 'positive') AS positive_sentiment_count,
       count(*) FILTER (WHERE review_sentiment = 'negative') AS negative_sentiment_count,
       count(*) FILTER (WHERE review_sentiment = 'neutral') AS neutral_sentiment_count,
       count(*) FILTER (WHERE review_sentiment = 'mixed') AS mixed_sentiment_count
"""

MERCHANT_SENTIMENT_MART_SQL = f"""
SELECT merchant_name, {MART_MEASURES_SQL}
FROM ({SILVER_ALL_TRANSACTIONS_SQL}) AS silver
GROUP BY merchant_name
"""

SILVER_REVIEWED_ONLY_SQL = f"""
SELECT t.transaction_id, t.transaction_date, t.transaction_amount, t.merchant_name,
       r.review_text, {_RULES} AS review_sentiment
FROM bank_transactions t JOIN reviews r ON t.transaction_id = r.transaction_id
"""

MERCHANT_SENTIMENT_MART_REVIEWED_ONLY_SQL = f"""
SELECT merchant_name, {MART_MEASURES_SQL}
FROM ({SILVER_REVIEWED_ONLY_SQL}) AS silver
GROUP BY merchant_name
"""

MART_PREVIEW_SQL = f"""
{MERCHANT_SENTIMENT_MART_SQL}
ORDER BY merchant_name ASC NULLS FIRST
LIMIT 5
"""

"""Schemas of the landed and layer tables, as Spark DDL strings in column order.

Layer tables are declared with ``CREATE TABLE IF NOT EXISTS`` from the same
strings (see ``create_layer_tables``).  Timestamps are wall-clock times without
a zone (``TIMESTAMP_NTZ``).
"""

from __future__ import annotations

from pyspark.sql import SparkSession

TRANSACTIONS_DDL = (
    "transaction_id STRING, account_id STRING, transaction_amount DOUBLE, "
    "transaction_type STRING, transaction_date TIMESTAMP_NTZ, merchant_name STRING"
)
LANDED_TRANSACTIONS_DDL = TRANSACTIONS_DDL + ", landed_at TIMESTAMP_NTZ"
TRANSACTIONS_COLUMNS = (
    "transaction_id",
    "account_id",
    "transaction_amount",
    "transaction_type",
    "transaction_date",
    "merchant_name",
)
LANDED_TRANSACTIONS_COLUMNS = TRANSACTIONS_COLUMNS + ("landed_at",)

REVIEWS_DDL = "review_id STRING, transaction_id STRING, review_text STRING"
REVIEWS_COLUMNS = ("review_id", "transaction_id", "review_text")
LANDED_REVIEWS_COLUMNS = REVIEWS_COLUMNS + ("landed_at",)

BRONZE_TRANSACTIONS_DDL = (
    "transaction_id STRING, transaction_date TIMESTAMP_NTZ, transaction_amount DOUBLE, merchant_name STRING"
)
BRONZE_TRANSACTIONS_COLUMNS = ("transaction_id", "transaction_date", "transaction_amount", "merchant_name")
BRONZE_REVIEWS_DDL = REVIEWS_DDL
BRONZE_REVIEWS_COLUMNS = REVIEWS_COLUMNS

SILVER_ALL_DDL = TRANSACTIONS_DDL + ", review_sentiment STRING"
SILVER_REVIEWED_DDL = BRONZE_TRANSACTIONS_DDL + ", review_text STRING, review_sentiment STRING"

GOLD_DDL = (
    "merchant_name STRING, total_transactions BIGINT, total_amount DOUBLE, "
    "positive_sentiment_count BIGINT, negative_sentiment_count BIGINT, "
    "neutral_sentiment_count BIGINT, mixed_sentiment_count BIGINT"
)

LAYER_TABLES = {
    "bronze_transactions": BRONZE_TRANSACTIONS_DDL,
    "bronze_reviews": BRONZE_REVIEWS_DDL,
    "silver_processed_data": SILVER_REVIEWED_DDL,
    "gold_merchant_sentiment_agg": GOLD_DDL,
}

# Declared text width of the keyed and merchant columns, in characters.
VARCHAR_LIMIT = 255
LIMITED_COLUMNS = ("transaction_id", "review_id", "merchant_name")

# The key of each layer table, and columns that must hold a key of another table or NULL.
LAYER_KEYS = {
    "bronze_transactions": "transaction_id",
    "bronze_reviews": "review_id",
    "silver_processed_data": "transaction_id",
    "gold_merchant_sentiment_agg": "merchant_name",
}
LAYER_REFERENCES = {"bronze_reviews": {"transaction_id": "bronze_transactions"}}


def declared_columns(ddl: str) -> str:
    """The columns of a layer table with their declared text widths."""
    columns = (c.split(" ") for c in ddl.split(", "))
    return ", ".join(f"{name} VARCHAR({VARCHAR_LIMIT})" if name in LIMITED_COLUMNS else f"{name} {kind}" for name, kind in columns)


def create_layer_tables(spark: SparkSession, location: str, database: str | None = None) -> dict[str, str]:
    """Declare the four layer tables as Parquet tables under ``location`` if absent.

    Returns their full names by table.  Spark refuses to write text that exceeds
    a declared width; it knows no keys, which the load has to enforce.
    """
    names = {}
    for name, ddl in LAYER_TABLES.items():
        names[name] = f"{database}.{name}" if database else name
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {names[name]} ({declared_columns(ddl)}) USING parquet "
            f"LOCATION '{location.rstrip('/')}/{name}'"
        )
    return names

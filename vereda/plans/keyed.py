"""The reviewed-only layers in tables whose declared keys, references and widths hold.

Rows that break a rule are stored in ``rejected_rows`` with their table, key and
rule instead of stopping the load.  Any failed write fails the run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vereda import schemas
from vereda.functions.sentiment import rules_label, rules_sql_body
from vereda.operators import constraints
from vereda.operators.marts import sentiment_mart
from vereda.plans.layers import MART_MEASURES_SQL
from vereda.session import run_dir
from vereda.sources import tables

REJECTED = "rejected_rows"


class KeyedLayers:
    """The four layer tables and the rejected rows, as catalog tables below one folder.

    The tables are declared where they are missing, so a later session that names
    the same folder goes on with what is stored there.
    """

    def __init__(self, spark: SparkSession, location: str, database: str):
        self.spark = spark
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
        self.names = schemas.create_layer_tables(spark, location, database)
        self.names[REJECTED] = f"{database}.{REJECTED}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.names[REJECTED]} ({constraints.REPORT_DDL}, table_name STRING) "
            f"USING parquet LOCATION '{location}/{REJECTED}'"
        )

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.names[table])

    def write(self, rows: DataFrame, table: str, replace: bool = False) -> None:
        rows.select(*self.read(table).columns).write.insertInto(self.names[table], overwrite=replace)

    def reject(self, reports: list[DataFrame], table: str) -> None:
        """Store reports of rejected rows, each row once however often it is loaded."""
        rows = reduce(DataFrame.unionByName, reports).withColumn("table_name", F.lit(table))
        known = self.read(REJECTED).where(F.col("table_name") == table).select("rule", "content")
        self.write(rows.join(known, ["rule", "content"], "left_anti"), REJECTED)

    def load(self, landed: DataFrame, table: str, order: tuple[str, ...]) -> None:
        """Append landed rows to a Bronze table; of rows that share a key only the first in ``order`` enters, and only once."""
        key = schemas.LAYER_KEYS[table]
        limited = [c for c in landed.columns if c in schemas.LIMITED_COLUMNS]
        rows, long = constraints.within_width(landed, key, limited, schemas.VARCHAR_LIMIT)
        rows, repeated = constraints.first_of_key(rows, key, order)
        broken = [long, repeated]
        for column, parent in schemas.LAYER_REFERENCES.get(table, {}).items():
            rows, orphans = constraints.with_reference(rows, key, column, self.read(parent), schemas.LAYER_KEYS[parent])
            broken.append(orphans)
        rows, other = constraints.not_stored(rows, key, self.read(table))
        self.reject([*broken, other], table)
        self.write(rows, table)

    def refresh_silver(self, reviews: DataFrame) -> None:
        """Replace Silver: each Bronze transaction that has a Bronze review, with its first-landed one.

        Bronze holds no landing times, so these come from the landed ``reviews``.
        """
        landed = reviews.groupBy("review_id").agg(F.min("landed_at").alias("landed_at"))
        stored = self.read("bronze_reviews").where("transaction_id IS NOT NULL").join(landed, "review_id")
        first = stored.groupBy("transaction_id").agg(F.min(F.struct("landed_at", "review_id", "review_text")).alias("first"))
        rows = self.read("bronze_transactions").join(first, "transaction_id").withColumn("review_text", F.col("first.review_text"))
        self.write(rows.withColumn("review_sentiment", rules_label("review_text")), "silver_processed_data", replace=True)

    def refresh_gold(self) -> None:
        """Replace Gold with the mart of Silver; the merchant is its key, so the row of nameless merchants is rejected."""
        table = "gold_merchant_sentiment_agg"
        mart = sentiment_mart(self.read("silver_processed_data"))
        self.write(mart.where("merchant_name IS NOT NULL"), table, replace=True)
        self.reject([constraints.report(mart.where("merchant_name IS NULL"), "null key", "merchant_name", mart.columns)], table)

    def run(self, transactions: DataFrame, reviews: DataFrame) -> DataFrame:
        """Load everything landed so far and rebuild Silver and Gold; a rerun leaves all four tables the same."""
        bronze = transactions.select(*schemas.BRONZE_TRANSACTIONS_COLUMNS, "landed_at")
        self.load(bronze, "bronze_transactions", ("landed_at", "transaction_date", "transaction_amount", "merchant_name"))
        self.load(reviews.select(*schemas.LANDED_REVIEWS_COLUMNS), "bronze_reviews", ("landed_at", "transaction_id", "review_text"))
        self.refresh_silver(reviews)
        self.refresh_gold()
        return self.read("gold_merchant_sentiment_agg")


def keyed_layers_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The reviewed-only mart from tables that hold their declared keys, references and widths."""
    location = run_dir(spark, "keyed-layers")
    layers = KeyedLayers(spark, location, location.rsplit("/", 1)[1].replace("-", "_"))
    return layers.run(tables.transactions(spark, base_dir), tables.reviews(spark, base_dir))


#: The same Gold rows, in DuckDB's SQL.
KEYED_LAYERS_RUN_SQL = f"""
WITH tx AS (
    SELECT * FROM bank_transactions WHERE length(transaction_id) <= 255 AND coalesce(length(merchant_name), 0) <= 255
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY landed_at, transaction_date NULLS FIRST,
                               transaction_amount NULLS FIRST, merchant_name NULLS FIRST) = 1
), rv AS (
    SELECT * FROM reviews r
    WHERE length(review_id) <= 255 AND (transaction_id IS NULL OR transaction_id IN (SELECT transaction_id FROM tx))
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY landed_at, review_id) = 1
), silver AS (
    SELECT tx.*, {rules_sql_body("r.review_text")} AS review_sentiment
    FROM tx JOIN rv r ON tx.transaction_id = r.transaction_id
)
SELECT merchant_name, {MART_MEASURES_SQL} FROM silver WHERE merchant_name IS NOT NULL GROUP BY merchant_name
"""

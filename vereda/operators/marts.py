"""The sentiment mart: row count, money and one count per label for each group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vereda.functions.sentiment import LABELS

MART_COLUMNS = (
    "total_transactions",
    "total_amount",
    "positive_sentiment_count",
    "negative_sentiment_count",
    "neutral_sentiment_count",
    "mixed_sentiment_count",
)


def label_count_columns(label_col: str = "review_sentiment") -> list:
    """``<label>_sentiment_count`` for each label; an absent label counts 0, not NULL."""
    return [F.count_if(F.col(label_col) == F.lit(lab)).alias(f"{lab}_sentiment_count") for lab in LABELS]


def sentiment_mart(
    silver: DataFrame,
    keys: Sequence[str] = ("merchant_name",),
    amount_col: str = "transaction_amount",
    label_col: str = "review_sentiment",
) -> DataFrame:
    """Group Silver rows by ``keys`` into the six mart measures.

    One hash aggregate: the partial step before the shuffle absorbs a merchant
    that holds a large share of the rows.  NULL keys form their own group, the
    sum skips NULL amounts (NULL when all are NULL) and NaN propagates.
    """
    return silver.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum(amount_col).alias("total_amount"),
        *label_count_columns(label_col),
    )


def rows_where(condition) -> Column:
    """The number of rows that meet a condition, where ``copies`` says how many rows each one stands for."""
    return F.sum(F.when(condition, F.col("copies")).otherwise(F.lit(0)))


def weighted_sentiment_mart(silver: DataFrame, keys: Sequence[str] = ("merchant_name",)) -> DataFrame:
    """``sentiment_mart`` of rows that each stand for as many as their column ``copies`` says."""
    return silver.groupBy(*keys).agg(
        F.sum("copies").alias("total_transactions"),
        F.sum(F.col("transaction_amount") * F.col("copies")).alias("total_amount"),
        *[rows_where(F.col("review_sentiment") == lab).alias(f"{lab}_sentiment_count") for lab in LABELS],
    )

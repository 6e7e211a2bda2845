"""Joining transactions to their reviews without shuffling review text.

A review only contributes its label to the all-transactions Silver rows, so the
reviews are labeled where they are read and pre-aggregated to one row per
(transaction_id, label) with a count.  The partial aggregate runs before the
shuffle, so even a payment that holds a large share of all reviews reaches the
join as at most four rows, and the join's right side never carries text.  The
count then replicates the transaction row once per matching review, which keeps
the row-level result of a plain left join.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vereda.functions.sentiment import NEUTRAL, lexicon_label

KEY = "transaction_id"
#: Copies of a row that are made from one array.
COPIES_AT_ONCE = 1000


def review_label_counts(
    reviews: DataFrame,
    labeler: Callable[[Column], Column] = lexicon_label,
    label_col: str = "review_sentiment",
) -> DataFrame:
    """One row per (transaction_id, label) with ``review_rows``, the matching review rows.

    Reviews with a NULL key can never match and are dropped before the shuffle.
    """
    return (
        reviews.where(F.col(KEY).isNotNull())
        .select(KEY, labeler(F.col("review_text")).alias(label_col))
        .groupBy(KEY, label_col)
        .agg(F.count(F.lit(1)).alias("review_rows"))
    )


def review_counts(reviews: DataFrame) -> DataFrame:
    """One row per non-NULL transaction_id with ``review_rows``."""
    return (
        reviews.where(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(F.count(F.lit(1)).alias("review_rows"))
    )


def labeled_left_join(
    transactions: DataFrame,
    reviews: DataFrame,
    labeler: Callable[[Column], Column] = lexicon_label,
    label_col: str = "review_sentiment",
    unmatched_label: str = NEUTRAL,
) -> DataFrame:
    """Left join of transactions to reviews, keeping only each review's label.

    Gives one row per matching review (or one row with ``unmatched_label`` when
    none matches), exactly like a row-level left join on ``transaction_id``
    followed by labeling each row's text.
    """
    rows = weighted_left_join(transactions, reviews, labeler, label_col, unmatched_label)
    # A busy payment is cut into portions of copies, which are dealt to all tasks before any is made.
    step = F.lit(COPIES_AT_ONCE).cast("long")
    few = rows.where(F.col("copies") <= step).withColumn("_here", F.col("copies"))
    many = rows.where(F.col("copies") > step).withColumn("_from", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"), step)))
    many = many.repartition("_from", KEY).withColumn("_here", F.least(step, F.col("copies") - F.col("_from") + 1)).drop("_from")
    copies = F.explode(F.array_repeat(F.lit(True), F.col("_here").cast("int")))
    return few.unionByName(many).withColumn("_copy", copies).drop("_copy", "_here", "copies")


def weighted_left_join(
    transactions: DataFrame,
    reviews: DataFrame,
    labeler: Callable[[Column], Column] = lexicon_label,
    label_col: str = "review_sentiment",
    unmatched_label: str = NEUTRAL,
) -> DataFrame:
    """The rows of ``labeled_left_join`` with equal ones counted in ``copies`` instead of repeated."""
    counts = review_label_counts(reviews, labeler, label_col)
    return (
        transactions.join(counts, KEY, "left")
        .withColumn(label_col, F.coalesce(F.col(label_col), F.lit(unmatched_label)))
        .withColumn("copies", F.coalesce(F.col("review_rows"), F.lit(1).cast("long")))
        .drop("review_rows")
    )


def reviewed_inner_join(transactions: DataFrame, reviews: DataFrame) -> DataFrame:
    """Row-level inner join that keeps the review text.

    Inner joins let adaptive execution split a skewed key on either side, so a
    busy payment does not pin one task.
    """
    return transactions.join(reviews.where(F.col(KEY).isNotNull()), KEY, "inner")


def join_null_safe(left: DataFrame, right: DataFrame, keys, how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL equals NULL (a NULL merchant is a group too)."""
    keys = list(keys)
    renamed = right.select(
        *[F.col(k).alias(f"_r_{k}") for k in keys], *[F.col(c) for c in right.columns if c not in keys]
    )
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = c if cond is None else cond & c
    out = left.join(renamed, cond, how)
    return out if how in ("left_semi", "left_anti") else out.drop(*[f"_r_{k}" for k in keys])

"""Merchant names that are spelling variants of each other, and how the two marts differ per merchant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vereda.functions.amounts import clamp_negative
from vereda.functions.sentiment import lexicon_label, lexicon_sql_body, rules_label, rules_sql_body
from vereda.functions.text import plain_name
from vereda.operators.components import components
from vereda.sources import tables
from vereda.sources.files import staged


def _without(key: Column, at: Column, count: int = 1) -> Column:
    """A key without ``count`` characters from position ``at`` (from 0) on."""
    return F.concat(F.substring(key, F.lit(1), at), F.substring(key, at + 1 + count, F.char_length(key)))


def single_edit_links(keys: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that connect all keys one edit apart: a character inserted, deleted or replaced, or two neighbours swapped.

    Keys with different digits are never linked.  Keys that equal each other but
    for one position all lie one edit apart, so each is linked to the smallest of
    them only; that connects the same keys with few links.
    """
    key, at, size = F.col("key"), F.col("at"), F.char_length("key")
    digits = F.regexp_replace(key, "[^0-9]", "").alias("digits")
    each = keys.select("key", digits, F.explode(F.sequence(F.lit(0), size - 1)).alias("at"))
    pair = F.substring(key, at + 1, F.lit(2))
    swapped = F.concat(F.substring(key, F.lit(1), at), F.reverse(pair), F.substring(key, at + 3, size))
    alike = each.select("key", "digits", F.explode(F.array(
        F.struct(F.lit("replaced").alias("kind"), "at", _without(key, at).alias("rest")),
        F.struct(F.lit("swapped").alias("kind"), "at", F.least(key, swapped).alias("rest")),
    )).alias("form"))
    smallest = alike.groupBy("digits", "form").agg(F.min("key").alias("least"), F.count("*").alias("n")).where("n > 1")
    star = alike.join(smallest, ["digits", "form"]).select(F.col("key").alias("a"), F.col("least").alias("b"))
    shorter = each.select(F.col("key").alias("a"), "digits", _without(key, at).alias("b"))
    whole = keys.select(F.col("key").alias("b"), digits)
    return star.unionByName(shorter.join(whole, ["digits", "b"]).select("a", "b")).where("a != b").distinct()


def spelling_clusters(names: DataFrame) -> DataFrame:
    """Group names (``merchant_name``, ``name_rows``) that are spelled alike, each group under its most frequent name.

    Names are compared without accents, case and extra spaces; names whose forms
    are equal or connected through single edits form a group.  NULL and blank names
    are left out.
    """
    named = staged(names.withColumn("key", plain_name("merchant_name")).where("key != ''"), "merchant-names")
    roots = components(single_edit_links(named.select("key").distinct())).withColumnRenamed("node", "key")
    named = named.join(roots, "key", "left").withColumn("root", F.coalesce("root", "key"))
    best = F.min(F.struct((-F.col("name_rows")).alias("n"), "merchant_name"))["merchant_name"]
    groups = named.groupBy("root").agg(best.alias("main_name"), F.count("*").alias("group_names"), F.sum("name_rows").alias("group_rows"))
    return named.join(groups, "root").select("merchant_name", "main_name", "name_rows", "group_names", "group_rows")


def merchant_spelling_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """The name under which each merchant should be reported, for every spelling in use."""
    return spelling_clusters(tables.transactions(spark, base_dir).groupBy("merchant_name").agg(F.count("*").alias("name_rows")))


def profile_reconciliation(transactions: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per merchant, what separates the all-transactions mart from the reviewed-only mart.

    Reviews are reduced to their two labels before the join and counted, so that
    neither text nor repeated rows are shuffled.
    """
    labels = reviews.where("transaction_id IS NOT NULL").groupBy(
        "transaction_id", (lexicon_label("review_text") != rules_label("review_text")).alias("differs")
    ).agg(F.count("*").alias("n"))
    rows = transactions.select("transaction_id", "merchant_name", "account_id", F.col("transaction_amount").alias("stored")).join(labels, "transaction_id", "left")
    rows = rows.select("*", F.col("n").isNotNull().alias("reviewed"), F.col("account_id").isNotNull().alias("known"), clamp_negative("stored").alias("clamped"))
    known, reviewed = F.col("known"), F.col("reviewed")
    copies = F.coalesce("n", F.lit(1))

    def total(condition: Column, value: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, value * copies)), F.lit(0) if value is one else F.lit(0.0))

    one, stored, clamped = F.lit(1), F.col("stored"), F.col("clamped")
    return rows.where(known | reviewed).groupBy("merchant_name").agg(
        total(known, one).alias("all_rows"),
        total(reviewed, one).alias("reviewed_rows"),
        total(~reviewed, one).alias("unreviewed"),
        total(~known, one).alias("no_account"),
        total(known & reviewed & F.col("differs"), one).alias("relabeled"),
        total(known, clamped).alias("all_amount"),
        total(reviewed, stored).alias("reviewed_amount"),
        total(~reviewed, clamped).alias("unreviewed_amount"),
        total(~known, stored).alias("no_account_amount"),
        total(known & reviewed & (stored < 0), stored).alias("negative_amount"),
    )


def mart_profile_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile_reconciliation(tables.transactions(spark, base_dir), tables.reviews(spark, base_dir))


#: The same reconciliation, in DuckDB's SQL.
MART_PROFILE_RECONCILIATION_SQL = f"""
WITH joined AS (
    SELECT t.merchant_name, t.account_id IS NOT NULL AS known, r.review_id IS NOT NULL AS reviewed, t.transaction_amount AS stored,
           CASE WHEN t.transaction_amount < 0 THEN 0.0 ELSE t.transaction_amount END AS clamped,
           {lexicon_sql_body("r.review_text")} <> {rules_sql_body("r.review_text")} AS differs
    FROM bank_transactions t LEFT JOIN reviews r ON t.transaction_id = r.transaction_id
)
SELECT merchant_name, count(*) FILTER (WHERE known), count(*) FILTER (WHERE reviewed), count(*) FILTER (WHERE NOT reviewed),
       count(*) FILTER (WHERE NOT known), count(*) FILTER (WHERE known AND reviewed AND differs),
       coalesce(sum(clamped) FILTER (WHERE known), 0), coalesce(sum(stored) FILTER (WHERE reviewed), 0),
       coalesce(sum(clamped) FILTER (WHERE NOT reviewed), 0), coalesce(sum(stored) FILTER (WHERE NOT known), 0),
       coalesce(sum(stored) FILTER (WHERE known AND reviewed AND stored < 0), 0)
FROM joined WHERE known OR reviewed GROUP BY merchant_name
"""

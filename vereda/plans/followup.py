"""What follows a review: drifting annotators, customers who stay away, reviews that land too late."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vereda.functions.sentiment import lexicon_label, lexicon_sql_body
from vereda.operators.versions import latest_transactions
from vereda.sources import tables


def annotator_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per annotator and month, how often their labels agree with what most others said.

    An annotator's own vote never counts towards the consensus it is compared
    with.  ``change`` is against the annotator's latest earlier month with a rate.
    """
    votes = (
        tables.review_labels(spark, base_dir)
        .where("label IS NOT NULL")
        .groupBy("annotator", "review_id")
        .agg(F.min(F.struct("labeled_at", "label")).alias("vote"))
        .select("annotator", "review_id", "vote.*")
    )
    # a review has no more labels than annotators
    counts = votes.groupBy("review_id", "label").agg(F.count("*").alias("n"))
    counts = counts.groupBy("review_id").agg(F.collect_list(F.struct("n", "label")).alias("counts"))

    def without_own(c):
        return F.struct((c["n"] - (c["label"] == F.col("label")).cast("int")).alias("n"), c["label"].alias("label"))

    others = F.sort_array(F.transform("counts", without_own), asc=False)
    compared = votes.join(counts, "review_id").withColumn("others", others)
    top, second = F.get("others", F.lit(0)), F.get("others", F.lit(1))
    settled = (top["n"] > 0) & (second.isNull() | (second["n"] < top["n"]))
    months = (
        compared.withColumn("consensus", F.when(settled, top["label"]))
        .groupBy("annotator", F.trunc("labeled_at", "month").alias("month"))
        .agg(
            F.count("*").alias("labels"),
            F.count("consensus").alias("compared"),
            F.count_if(F.col("consensus") == F.col("label")).alias("agreed"),
        )
        .withColumn("agreement_rate", F.when(F.col("compared") > 0, F.col("agreed") / F.col("compared")))
    )
    earlier = Window.partitionBy("annotator").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    return months.withColumn("change", F.col("agreement_rate") - F.last("agreement_rate", ignorenulls=True).over(earlier))


def late_review_join_loss(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per merchant, the matches of transactions and reviews that a bounded stream join loses.

    The stream joins a review only if it lands from 1 day before to 30 days
    after its transaction; the batch mart joins every one.
    """
    columns = ("review_id", "transaction_id", "landed_at")
    reviews = tables.reviews(spark, base_dir).select(*columns)
    reviews = reviews.union(tables.read_table(spark, base_dir, "paper_reviews").select(*columns))
    payments = (
        tables.transactions(spark, base_dir)
        .where("account_id IS NOT NULL")
        .select("merchant_name", F.col("transaction_id").alias("paid"), F.col("landed_at").alias("paid_at"))
    )
    # equal payments match the same reviews, so each kind is joined once and weighted by its rows
    payments = payments.groupBy("merchant_name", "paid", "paid_at").agg(F.count("*").alias("n"))
    matches = payments.join(reviews, F.col("paid") == F.col("transaction_id"), "left")
    early = F.expr("landed_at < paid_at - INTERVAL 1 DAY")
    late = F.expr("landed_at > paid_at + INTERVAL 30 DAYS")
    matches = matches.select(
        "merchant_name", "paid", "paid_at", "n", "review_id",
        early.cast("int").alias("early"), late.cast("int").alias("late"), (~early & ~late).cast("int").alias("met"),
    )
    by_payment = (
        matches.groupBy("merchant_name", "paid", "paid_at", "n")
        .agg(F.count("review_id").alias("matched"), *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("early", "late", "met")))
        .groupBy("merchant_name")
        .agg(
            F.sum(F.col("n") * F.col("matched")).alias("batch_matches"),
            F.sum(F.col("n") * F.col("met")).alias("stream_matches"),
            F.sum(F.col("n") * F.col("early")).alias("lost_early"),
            F.sum(F.col("n") * F.col("late")).alias("lost_late"),
            F.sum(F.when((F.col("matched") > 0) & (F.col("met") == 0), F.col("n")).otherwise(0)).alias("emptied_transactions"),
        )
    )
    by_review = (
        matches.where("review_id IS NOT NULL")
        .groupBy("merchant_name", "review_id")
        .agg(F.max("met").alias("met"))
        .groupBy(F.col("merchant_name").alias("name"))
        .agg(F.count_if(F.col("met") == 0).alias("lost_reviews"))
    )
    lost = F.col("lost_early") + F.col("lost_late")
    return by_payment.join(by_review, F.col("merchant_name").eqNullSafe(F.col("name")), "left").select(
        "merchant_name", "batch_matches", "stream_matches", "lost_early", "lost_late",
        F.when(F.col("batch_matches") > 0, lost / F.col("batch_matches")).alias("lost_share"),
        F.coalesce("lost_reviews", F.lit(0)).alias("lost_reviews"),
        "emptied_transactions",
    )


def merchant_return_after_review(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per merchant and review sentiment, how many customers bought there again within 30 days."""
    payments = latest_transactions(tables.transactions(spark, base_dir)).where("account_id IS NOT NULL AND merchant_name IS NOT NULL")
    payments = payments.select("transaction_id", "account_id", "merchant_name", "transaction_date")
    reviews = (
        tables.reviews(spark, base_dir)
        .select("review_id", "transaction_id", "landed_at", lexicon_label(F.col("review_text")).alias("review_sentiment"))
        .groupBy("review_id")
        .agg(F.min(F.struct("transaction_id", "landed_at", "review_sentiment")).alias("r"))
        .select("review_id", "r.*")
    )
    reviewed = reviews.join(payments.drop("transaction_date"), "transaction_id")
    again = payments.where("transaction_date IS NOT NULL").select(
        "account_id", "merchant_name", F.col("transaction_id").alias("other_id"), F.col("transaction_date").alias("again_at")
    )
    came_back = F.expr("other_id != transaction_id AND again_at > landed_at AND again_at <= landed_at + INTERVAL 30 DAYS")
    # a semi join stops at the first purchase that fits
    returned = reviewed.alias("r").join(
        again.alias("p"),
        (F.col("r.account_id") == F.col("p.account_id")) & (F.col("r.merchant_name") == F.col("p.merchant_name")) & came_back,
        "left_semi",
    )
    groups = ("merchant_name", "review_sentiment")
    seen = reviewed.select(*groups, F.lit(1).alias("review"), F.lit(0).alias("back"))
    seen = seen.union(returned.select(*groups, F.lit(0), F.lit(1)))
    counts = seen.groupBy(*groups).agg(F.sum("review").alias("reviews"), F.sum("back").alias("returned"))
    return counts.withColumn("return_rate", F.col("returned") / F.col("reviews"))


ANNOTATOR_DRIFT_SQL = """
WITH v AS (
  SELECT annotator, review_id, min(label) AS label, min(labeled_at) AS labeled_at
  FROM review_labels WHERE label IS NOT NULL GROUP BY ALL),
others AS (
  SELECT a.annotator, a.review_id, b.label, count(*) AS n
  FROM v a JOIN v b ON a.review_id = b.review_id AND a.annotator <> b.annotator GROUP BY ALL),
agreed AS (
  SELECT annotator, review_id, min(label) AS consensus
  FROM (SELECT *, max(n) OVER (PARTITION BY annotator, review_id) AS most FROM others)
  WHERE n = most GROUP BY ALL HAVING count(*) = 1),
months AS (
  SELECT annotator, CAST(date_trunc('month', labeled_at) AS DATE) AS month, count(*) AS labels,
         count(consensus) AS compared, count(*) FILTER (WHERE consensus = label) AS agreed
  FROM v LEFT JOIN agreed USING (annotator, review_id) GROUP BY ALL),
rates AS (SELECT *, CASE WHEN compared > 0 THEN agreed / compared END AS rate FROM months)
SELECT *, rate - last_value(rate IGNORE NULLS) OVER (
  PARTITION BY annotator ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
FROM rates
"""

LATE_REVIEW_JOIN_LOSS_SQL = """
WITH t AS (SELECT row_number() OVER () AS row_id, * FROM bank_transactions WHERE account_id IS NOT NULL),
r AS (SELECT review_id, transaction_id, landed_at FROM reviews
      UNION ALL SELECT review_id, transaction_id, landed_at FROM paper_reviews),
m AS (
  SELECT row_id, merchant_name, review_id, r.landed_at < t.landed_at - INTERVAL 1 DAY AS early,
         r.landed_at > t.landed_at + INTERVAL 30 DAY AS late
  FROM t LEFT JOIN r ON t.transaction_id = r.transaction_id),
s AS (
  SELECT merchant_name, count(review_id) AS batch, count(*) FILTER (WHERE NOT early AND NOT late) AS stream,
         count(*) FILTER (WHERE early) AS early, count(*) FILTER (WHERE late) AS late,
         count(DISTINCT review_id) - count(DISTINCT review_id) FILTER (WHERE NOT early AND NOT late) AS reviews,
         count(DISTINCT row_id) FILTER (WHERE review_id IS NOT NULL)
           - count(DISTINCT row_id) FILTER (WHERE NOT early AND NOT late) AS emptied
  FROM m GROUP BY merchant_name)
SELECT merchant_name, batch, stream, early, late, CASE WHEN batch > 0 THEN (early + late) / batch END, reviews, emptied FROM s
"""

MERCHANT_RETURN_AFTER_REVIEW_SQL = f"""
WITH cur AS (
  SELECT * FROM bank_transactions QUALIFY row_number() OVER (
    PARTITION BY transaction_id ORDER BY landed_at DESC, account_id DESC NULLS LAST, merchant_name DESC NULLS LAST,
    transaction_type DESC NULLS LAST, transaction_amount DESC NULLS LAST, transaction_date DESC NULLS LAST) = 1),
rv AS (
  SELECT merchant_name, {lexicon_sql_body('review_text')} AS review_sentiment, EXISTS (
    SELECT 1 FROM cur o WHERE o.account_id = x.account_id AND o.merchant_name = x.merchant_name
      AND o.transaction_id <> x.transaction_id AND o.transaction_date > x.landed_at
      AND o.transaction_date <= x.landed_at + INTERVAL 30 DAY) AS back
  FROM (SELECT DISTINCT r.*, account_id, merchant_name FROM reviews r JOIN cur USING (transaction_id)
        WHERE account_id IS NOT NULL AND merchant_name IS NOT NULL) x)
SELECT merchant_name, review_sentiment, count(*), count(*) FILTER (WHERE back), count(*) FILTER (WHERE back) / count(*)
FROM rv GROUP BY ALL
"""

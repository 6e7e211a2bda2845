"""Review labels: both keyword labelers per review, and human annotator labels.

Per-review results are reduced with aggregates on review_id; per-review groups
are bounded by the number of annotators, so collecting a review's votes is safe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vereda.functions.sentiment import (
    lexicon_label,
    lexicon_sql_body,
    lexicon_text,
    rules_label,
    rules_sql_body,
    rules_text,
    vocabulary_rows,
)
from vereda.sources import tables


def distinct_reviews(reviews: DataFrame) -> DataFrame:
    """One (review_id, review_text) per review id; copies share their text."""
    return reviews.groupBy("review_id").agg(F.min("review_text").alias("review_text"))


def per_review(reviews: DataFrame, **columns: Column) -> DataFrame:
    """What ``columns`` make of the text of every distinct review.

    They are computed where the text is read, so that it is never shuffled;
    copies of a review share their text and so all these values.
    """
    made = reviews.select("review_id", *(c.alias(name) for name, c in columns.items()))
    return made.groupBy("review_id").agg(*(F.min(name).alias(name) for name in columns))


def review_sentiment_lexicon(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keyword-list label of every distinct review (the all-transactions labeler)."""
    return per_review(tables.reviews(spark, base_dir), lexicon_label=lexicon_label(F.col("review_text")))


def review_sentiment_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ordered-rule label of every distinct review (the reviewed-only labeler)."""
    return per_review(tables.reviews(spark, base_dir), rules_label=rules_label(F.col("review_text")))


def classifier_disagreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cross-tabulation of lexicon against rule labels over distinct reviews."""
    text = F.col("review_text")
    rv = per_review(tables.reviews(spark, base_dir), lexicon_label=lexicon_label(text), rules_label=rules_label(text))
    pairs = rv.groupBy("lexicon_label", "rules_label").agg(F.count(F.lit(1)).alias("reviews"))
    # At most 16 label pairs reach this window.
    total = F.sum("reviews").over(Window.partitionBy(F.lit(1)))
    return pairs.withColumn("share", F.col("reviews") / total)


def sentiment_term_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many distinct reviews contain each vocabulary term of both labelers.

    One pass: the terms that a review contains are noted where its text is read,
    every term is a ``count_if`` column of one aggregate over the distinct
    reviews, then the single row is unpivoted into one row per term.
    """
    lex = lexicon_text(F.col("review_text"))
    rul = rules_text(F.col("review_text"))
    vocab = vocabulary_rows()
    folded = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    held = []
    for i, (labeler, _label, term) in enumerate(vocab):
        text, t = (lex, term.lower()) if labeler == "lexicon" else (rul, term.translate(folded))
        held.append(F.when(text.contains(t), F.lit(i)))
    rv = per_review(tables.reviews(spark, base_dir), held=F.array_compact(F.array(*held)))
    counts = rv.agg(*(F.count_if(F.array_contains("held", i)).alias(f"c{i}") for i in range(len(vocab))))
    stack_args = ", ".join(
        f"'{labeler}', '{label}', '{term}', c{i}" for i, (labeler, label, term) in enumerate(vocab)
    )
    return counts.select(
        F.expr(f"stack({len(vocab)}, {stack_args}) AS (labeler, label, term, reviews)")
    )


# ---------------------------------------------------------------- annotator labels


def votes(review_labels: DataFrame) -> DataFrame:
    """One vote per (review_id, annotator): NULL labels dropped, repeated rows once."""
    return review_labels.where(F.col("label").isNotNull()).select("review_id", "annotator", "label").distinct()


def consensus(review_labels: DataFrame) -> DataFrame:
    """Per review: votes, the most-voted label (NULL on a tie) and unanimity."""
    per_label = votes(review_labels).groupBy("review_id", "label").agg(F.count(F.lit(1)).alias("c"))
    ranked = per_label.groupBy("review_id").agg(
        F.sum("c").alias("votes"),
        F.count(F.lit(1)).alias("labels"),
        F.sort_array(F.collect_list(F.struct(F.col("c"), F.col("label"))), asc=False).alias("_s"),
    )
    top, second = F.col("_s")[0], F.get(F.col("_s"), 1)
    tie = second.isNotNull() & (second["c"] == top["c"])
    return ranked.select(
        "review_id",
        F.col("votes").cast("long").alias("votes"),
        F.when(~tie, top["label"]).alias("consensus_label"),
        (F.col("labels") == 1).alias("unanimous"),
    )


def review_consensus_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return consensus(tables.review_labels(spark, base_dir))


def consensus_with_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviews with a consensus label (no tie) and their text, for evaluation and training."""
    cons = consensus(tables.review_labels(spark, base_dir)).where(F.col("consensus_label").isNotNull())
    rv = distinct_reviews(tables.reviews(spark, base_dir))
    return cons.select("review_id", "consensus_label").join(rv, "review_id")


def annotator_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per annotator: labeled reviews, reviews shared with others, and agreement on them."""
    v = votes(tables.review_labels(spark, base_dir))
    # Windows over one review's votes: bounded by the number of annotators.
    per_review = Window.partitionBy("review_id")
    per_label = Window.partitionBy("review_id", "label")
    flagged = v.withColumn("_n", F.count(F.lit(1)).over(per_review)).withColumn(
        "_same", F.count(F.lit(1)).over(per_label)
    )
    return (
        flagged.groupBy("annotator")
        .agg(
            F.count(F.lit(1)).alias("labels"),
            F.count_if(F.col("_n") > 1).alias("shared"),
            F.count_if(F.col("_same") > 1).alias("agreed"),
        )
        .withColumn("agreement_rate", F.when(F.col("shared") > 0, F.col("agreed") / F.col("shared")))
    )


def classifier_vs_labels_confusion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confusion counts of both keyword labelers against human consensus labels."""
    ct = consensus_with_text(spark, base_dir)
    both = ct.select(
        F.col("consensus_label").alias("human_label"),
        lexicon_label(F.col("review_text")).alias("lexicon"),
        rules_label(F.col("review_text")).alias("rules"),
    )
    long = both.select(
        "human_label", F.expr("stack(2, 'lexicon', lexicon, 'rules', rules) AS (labeler, predicted_label)")
    )
    return long.groupBy("labeler", "human_label", "predicted_label").agg(F.count(F.lit(1)).alias("reviews"))


# ---------------------------------------------------------------- reference SQL

_DISTINCT_REVIEWS = "(SELECT review_id, min(review_text) AS review_text FROM reviews GROUP BY review_id)"

REVIEW_SENTIMENT_LEXICON_SQL = f"""
SELECT review_id, {lexicon_sql_body('review_text')} AS lexicon_label FROM {_DISTINCT_REVIEWS}
"""

REVIEW_SENTIMENT_RULES_SQL = f"""
SELECT review_id, {rules_sql_body('review_text')} AS rules_label FROM {_DISTINCT_REVIEWS}
"""

CLASSIFIER_DISAGREEMENT_SQL = f"""
SELECT lexicon_label, rules_label, count(*) AS reviews,
       count(*) / sum(count(*)) OVER () AS share
FROM (SELECT {lexicon_sql_body('review_text')} AS lexicon_label,
             {rules_sql_body('review_text')} AS rules_label
      FROM {_DISTINCT_REVIEWS})
GROUP BY lexicon_label, rules_label
"""

_CONSENSUS = """
(SELECT review_id, votes, CASE WHEN n_top = 1 THEN top_label END AS consensus_label, labels = 1 AS unanimous
 FROM (SELECT review_id, sum(c) AS votes, count(*) AS labels,
              arg_max(label, c) AS top_label,
              count(*) FILTER (WHERE c = max_c) AS n_top
       FROM (SELECT review_id, label, c, max(c) OVER (PARTITION BY review_id) AS max_c
             FROM (SELECT review_id, label, count(*) AS c
                   FROM (SELECT DISTINCT review_id, annotator, label FROM review_labels
                         WHERE label IS NOT NULL)
                   GROUP BY review_id, label))
       GROUP BY review_id))
"""

REVIEW_CONSENSUS_LABELS_SQL = f"SELECT review_id, CAST(votes AS BIGINT) AS votes, consensus_label, unanimous FROM {_CONSENSUS}"

ANNOTATOR_AGREEMENT_SQL = """
WITH v AS (SELECT DISTINCT review_id, annotator, label FROM review_labels WHERE label IS NOT NULL),
     f AS (SELECT annotator, count(*) OVER (PARTITION BY review_id) AS n,
                  count(*) OVER (PARTITION BY review_id, label) AS same FROM v)
SELECT annotator, count(*) AS labels, count(*) FILTER (WHERE n > 1) AS shared,
       count(*) FILTER (WHERE same > 1) AS agreed,
       CASE WHEN count(*) FILTER (WHERE n > 1) > 0
            THEN (count(*) FILTER (WHERE same > 1)) / (count(*) FILTER (WHERE n > 1)) END AS agreement_rate
FROM f GROUP BY annotator
"""

CLASSIFIER_VS_LABELS_CONFUSION_SQL = f"""
WITH c AS (SELECT review_id, consensus_label FROM {_CONSENSUS} WHERE consensus_label IS NOT NULL),
     t AS (SELECT c.consensus_label AS human_label, r.review_text
           FROM c JOIN {_DISTINCT_REVIEWS} r ON c.review_id = r.review_id)
SELECT 'lexicon' AS labeler, human_label, {lexicon_sql_body('review_text')} AS predicted_label,
       count(*) AS reviews FROM t GROUP BY ALL
UNION ALL
SELECT 'rules', human_label, {rules_sql_body('review_text')}, count(*) FROM t GROUP BY ALL
"""

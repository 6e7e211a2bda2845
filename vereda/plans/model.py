"""A review sentiment classifier trained on human consensus labels (Spark ML).

Consensus labels come from the annotators (most votes, ties left out).
Reviews whose id ends in 0 or 1 are held out for evaluation and never seen in
training.  Features are hashed unigrams and bigrams of the lower-cased text
(a fixed-size vector, so memory does not grow with the vocabulary); the model
is a multinomial logistic regression.  The fitted pipeline is stored and
reused, and every step runs as distributed Spark ML stages.
"""

from __future__ import annotations

import hashlib
import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, NGram, RegexTokenizer, SQLTransformer, StringIndexer, VarianceThresholdSelector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vereda.functions.sentiment import LABELS, lexicon_label
from vereda.operators.marts import sentiment_mart
from vereda.plans.labels import consensus_with_text, distinct_reviews
from vereda.plans.layers import silver_all_transactions_rows
from vereda.session import run_dir, shared_dir
from vereda.sources import files, tables
from vereda.sources.snapshots import list_names

log = logging.getLogger(__name__)

HASH_FEATURES = 1 << 16
REG_PARAM = 0.01
MAX_ITER = 100


def is_held_out(review_id) -> "F.Column":
    """Evaluation reviews: ids ending in 0 or 1."""
    return F.col(review_id).rlike("[01]$") if isinstance(review_id, str) else review_id.rlike("[01]$")


def term_features() -> Pipeline:
    """Hashed terms of the text, and of these the ones that vary."""
    return Pipeline(
        stages=[
            SQLTransformer(statement="SELECT *, coalesce(review_text, '') AS _text FROM __THIS__"),
            RegexTokenizer(inputCol="_text", outputCol="_tokens", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
            NGram(n=2, inputCol="_tokens", outputCol="_bigrams"),
            SQLTransformer(statement="SELECT *, concat(_tokens, _bigrams) AS _terms FROM __THIS__"),
            HashingTF(inputCol="_terms", outputCol="_hashed", numFeatures=HASH_FEATURES, binary=True),
            # A feature that never varies gets no weight, but each iteration would send its gradient to the driver.
            VarianceThresholdSelector(featuresCol="_hashed", outputCol="_varying", varianceThreshold=0.0),
        ]
    )


def classifier(labels: list[str], features: str) -> Pipeline:
    return Pipeline(
        stages=[
            LogisticRegression(
                family="multinomial",
                featuresCol=features,
                labelCol="_label",
                predictionCol="_prediction",
                probabilityCol="_probability",
                rawPredictionCol="_raw",
                regParam=REG_PARAM,
                maxIter=MAX_ITER,
            ),
            IndexToString(inputCol="_prediction", outputCol="predicted_label", labels=labels),
        ]
    )


def fit(train: DataFrame) -> PipelineModel:
    """Fit on (review_text, consensus_label) rows."""
    indexer = StringIndexer(inputCol="consensus_label", outputCol="_label").fit(train)
    train = indexer.transform(train)
    terms = term_features().fit(train)
    # Where all texts are equal, nothing varies; the classifier still needs features.
    features = "_varying" if terms.stages[-1].selectedFeatures else "_hashed"
    fitted = classifier(list(indexer.labels), features).fit(terms.transform(train))
    return PipelineModel([*terms.stages, *fitted.stages])


def predict(model: PipelineModel, reviews: DataFrame) -> DataFrame:
    """``reviews`` with ``predicted_label``; helper columns are dropped."""
    out = model.transform(reviews)
    return out.drop(*[c for c in out.columns if c.startswith("_") and c not in reviews.columns])


def _fingerprint(spark: SparkSession, base_dir: str) -> str:
    lab = tables.review_labels(spark, base_dir).agg(F.count(F.lit(1)), F.max("labeled_at")).first()
    return hashlib.sha256(f"{base_dir}|{lab[0]}|{lab[1]}".encode()).hexdigest()[:16]


def trained_model(spark: SparkSession, base_dir: str) -> PipelineModel:
    """The model for the tables in ``base_dir``, fitted once and stored for reuse.

    The training set is written out first so the iterative fit reads a short
    lineage instead of recomputing the consensus every iteration.
    """
    root = f"{shared_dir(spark)}/vereda-models"
    name = f"sentiment-{_fingerprint(spark, base_dir)}"
    if name in list_names(spark, root):
        return PipelineModel.load(f"{root}/{name}")
    train_path = f"{run_dir(spark, 'model-train')}/train"
    labeled = consensus_with_text(spark, base_dir)
    files.write_parquet(labeled.where(~is_held_out("review_id")), train_path)
    model = fit(spark.read.parquet(train_path))
    model.write().overwrite().save(f"{root}/{name}")
    return model


def evaluation_set(spark: SparkSession, base_dir: str) -> DataFrame:
    return consensus_with_text(spark, base_dir).where(is_held_out("review_id"))


def accuracy_report(spark: SparkSession, base_dir: str, model: PipelineModel) -> DataFrame:
    """Held-out accuracy of the model next to the keyword lexicon's, in one row."""
    scored = predict(model, evaluation_set(spark, base_dir))
    return scored.agg(
        F.count(F.lit(1)).alias("evaluation_reviews"),
        F.avg((F.col("predicted_label") == F.col("consensus_label")).cast("double")).alias("model_accuracy"),
        F.avg((lexicon_label(F.col("review_text")) == F.col("consensus_label")).cast("double")).alias(
            "lexicon_accuracy"
        ),
    )


def sentiment_model_train_predict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted label of every distinct review; the accuracy report is stored beside it."""
    model = trained_model(spark, base_dir)
    out = run_dir(spark, "model-predict")
    report = accuracy_report(spark, base_dir, model)
    files.write_parquet(report, f"{out}/accuracy")
    r = spark.read.parquet(f"{out}/accuracy").first()
    log.warning(
        "sentiment model: held-out accuracy %s (lexicon %s) on %s reviews",
        r["model_accuracy"], r["lexicon_accuracy"], r["evaluation_reviews"],
    )
    preds = predict(model, distinct_reviews(tables.reviews(spark, base_dir)))
    return preds.select("review_id", "predicted_label")


def label_metrics(scored: DataFrame, truth: str = "consensus_label", pred: str = "predicted_label") -> DataFrame:
    """Per-label support, precision, recall and F1, plus an ``all`` row holding accuracy."""
    cols = []
    for lab in LABELS:
        cols += [
            F.count_if(F.col(truth) == lab).alias(f"{lab}_support"),
            F.count_if(F.col(pred) == lab).alias(f"{lab}_predicted"),
            F.count_if((F.col(truth) == lab) & (F.col(pred) == lab)).alias(f"{lab}_hits"),
        ]
    cols += [F.count(F.lit(1)).alias("n"), F.count_if(F.col(truth) == F.col(pred)).alias("correct")]
    one = scored.agg(*cols)
    stack = ", ".join(f"'{lab}', {lab}_support, {lab}_predicted, {lab}_hits" for lab in LABELS)
    per = one.select(F.expr(f"stack({len(LABELS)}, {stack}) AS (label, support, predicted, hits)"))
    precision = F.when(F.col("predicted") > 0, F.col("hits") / F.col("predicted"))
    recall = F.when(F.col("support") > 0, F.col("hits") / F.col("support"))
    per = per.select("label", "support", precision.alias("precision"), recall.alias("recall"))
    per = per.withColumn(
        "f1",
        F.when(
            (F.col("precision") + F.col("recall")) > 0,
            2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")),
        ),
    )
    acc = F.when(F.col("n") > 0, F.col("correct") / F.col("n"))
    total = one.select(F.lit("all").alias("label"), F.col("n").alias("support"), acc.alias("precision"))
    total = total.withColumn("recall", F.col("precision")).withColumn("f1", F.col("precision"))
    return per.unionByName(total).select("label", F.col("support").cast("long"), "precision", "recall", "f1")


def sentiment_model_evaluation(spark: SparkSession, base_dir: str) -> DataFrame:
    model = trained_model(spark, base_dir)
    return label_metrics(predict(model, evaluation_set(spark, base_dir)))


def merchant_sentiment_mart_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """The all-transactions mart with review labels from the trained classifier.

    Reviews are labeled where they are read; only per-transaction label counts
    reach the join, as for the keyword mart.
    """
    model = trained_model(spark, base_dir)
    reviews = predict(model, tables.reviews(spark, base_dir).select("transaction_id", "review_text"))
    tx = tables.transactions(spark, base_dir)
    silver = silver_all_transactions_rows(tx, reviews, labeler=lambda _text: F.col("predicted_label"))
    return sentiment_mart(silver)

"""The consensus-trained classifier beats the keyword lexicon on held-out reviews."""

from pyspark.sql import functions as F

from vereda.plans import model


def test_model_beats_lexicon_on_held_out_reviews(spark, sf001):
    m = model.trained_model(spark, sf001)
    report = model.accuracy_report(spark, sf001, m).first()
    assert report["evaluation_reviews"] > 0
    assert report["model_accuracy"] > report["lexicon_accuracy"]
    metrics = {r["label"]: r for r in model.sentiment_model_evaluation(spark, sf001).collect()}
    assert set(metrics) == {"positive", "negative", "neutral", "mixed", "all"}
    assert metrics["all"]["precision"] == report["model_accuracy"]


def test_every_review_gets_one_label(spark, sf001):
    preds = model.sentiment_model_train_predict(spark, sf001)
    reviews = spark.read.parquet(f"{sf001}/reviews.parquet")
    assert preds.count() == reviews.select("review_id").distinct().count()
    assert preds.where(~F.col("predicted_label").isin("positive", "negative", "neutral", "mixed")).count() == 0


def test_model_mart_counts_are_exact(spark, sf001):
    mart = {r["merchant_name"]: r for r in model.merchant_sentiment_mart_model(spark, sf001).collect()}
    from vereda.plans.layers import merchant_sentiment_mart

    exact = {r["merchant_name"]: r for r in merchant_sentiment_mart(spark, sf001).collect()}
    assert mart.keys() == exact.keys()
    for k, r in mart.items():
        assert r["total_transactions"] == exact[k]["total_transactions"]
        assert sum(r[f"{x}_sentiment_count"] for x in ("positive", "negative", "neutral", "mixed")) == r["total_transactions"]


def test_only_features_that_vary_are_fitted(spark):
    # the reviews are made up for the test
    rows = [("muito bom", "positive"), ("muito ruim", "negative")] * 5
    m = model.fit(spark.createDataFrame(rows, "review_text string, consensus_label string"))
    assert next(s for s in m.stages if hasattr(s, "coefficientMatrix")).numFeatures == 4
    seen = model.predict(m, spark.createDataFrame([("bom",), ("ruim",), (None,)], "review_text string"))
    assert [r.predicted_label for r in seen.collect()][:2] == ["positive", "negative"]


def test_equal_texts_get_the_most_frequent_label(spark):
    # the reviews are made up for the test
    rows = [("bom", "positive")] * 3 + [("bom", "negative")]
    train = spark.createDataFrame(rows, "review_text string, consensus_label string")
    assert {r.predicted_label for r in model.predict(model.fit(train), train).collect()} == {"positive"}

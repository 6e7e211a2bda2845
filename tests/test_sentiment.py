"""Golden labels for both keyword labelers, on reviews made up for the tests."""

import pytest
from pyspark.sql import functions as F

from vereda.functions.sentiment import lexicon_label, register_sentiment_functions, rules_label

# text, lexicon label, rule label
CASES = [
    ("Chá excelente e entrega pontual.", "positive", "positive"),
    ("Recomendo a padaria da esquina.", "positive", "mixed"),
    ("Parabéns à equipe do balcão!", "positive", "mixed"),
    ("O filme superou o livro.", "positive", "mixed"),
    ("Bolo ótimo, garçom péssimo.", "positive", "positive"),
    ("A sopa estava horrível.", "negative", "negative"),
    ("Chegou danificado e fiquei insatisfeito.", "negative", "positive"),
    ("O hotel deixou a desejar no café.", "negative", "mixed"),
    ("Som ruim na sala dois.", "negative", "negative"),
    ("Retirei a encomenda na terça.", "neutral", "mixed"),
    ("Gostei do tom de azul.", "neutral", "positive"),
    ("Pedi reembolso da mensalidade.", "neutral", "neutral"),
    ("O jantar foi pago em dinheiro.", "neutral", "neutral"),
    ("Sabor ótimo, fila horrível.", "mixed", "positive"),
    ("Adorei a cor, mas veio danificado.", "mixed", "mixed"),
    (None, "neutral", "mixed"),
    ("", "neutral", "mixed"),
    (" ", "neutral", "mixed"),
    # Case laws: Unicode lower-casing for the lexicon, ASCII-only folding for the rules.
    ("ÓTIMO CAFÉ", "positive", "mixed"),
    ("EXCELENTE", "positive", "positive"),
    ("PÉSSIMO", "neutral", "mixed"),
    ("Comi dois bombons", "positive", "positive"),
    ("Não gostei do cheiro.", "neutral", "positive"),
    ("Houve um problema no caixa.", "neutral", "negative"),
    # A decomposed accent does not match the composed term.
    ("o\u0301timo", "neutral", "mixed"),
]


@pytest.fixture(scope="module")
def labeled(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in CASES], "review_text STRING")
    return df.select(
        "review_text",
        lexicon_label(F.col("review_text")).alias("lex"),
        rules_label(F.col("review_text")).alias("rules"),
    ).collect()


def test_lexicon_labels(labeled):
    assert [r["lex"] for r in labeled] == [c[1] for c in CASES]


def test_rule_labels(labeled):
    assert [r["rules"] for r in labeled] == [c[2] for c in CASES]


def test_sql_functions_match_columns(spark):
    register_sentiment_functions(spark)
    df = spark.createDataFrame([(t,) for t, _, _ in CASES], "review_text STRING")
    df.createOrReplaceTempView("golden_texts")
    rows = spark.sql(
        "SELECT sentiment_analyzer(review_text) AS lex, sentiment_rules(review_text) AS rules FROM golden_texts"
    ).collect()
    assert [(r["lex"], r["rules"]) for r in rows] == [(c[1], c[2]) for c in CASES]


def test_labelers_stay_in_generated_code(spark):
    df = spark.createDataFrame([("bom",)], "review_text STRING").select(lexicon_label(F.col("review_text")))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan

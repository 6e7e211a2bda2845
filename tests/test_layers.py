"""The hand-sized end-to-end case for both profiles, and reference SQL at sf0.01."""

import datetime

import pytest
from pyspark.sql import functions as F

from vereda.operators.marts import sentiment_mart
from vereda.plans import layers
from vereda.plans.layers import gold_rows, silver_all_transactions_rows, silver_reviewed_only_rows

from .helpers import duck, same_rows

T0 = datetime.datetime(2026, 1, 5, 10, 0, 0)

TX = [
    ("T1", "ACC001", 100.0, "purchase", T0, "north"),
    ("T2", "ACC001", -40.0, "purchase", T0, "north"),
    ("T3", "ACC002", 10.0, "purchase", T0, "north"),
    ("T4", None, 7.0, "deposit", T0, "south"),
    ("T5", "ACC003", None, "deposit", T0, "south"),
    ("T6", "ACC003", 5.0, "withdrawal", T0, None),
]
RV = [
    ("R1", "T1", "Loja excelente."),
    ("R2", "T1", "Suporte ruim."),
    ("R3", "T2", "Fiquei insatisfeito."),
    ("R4", "T4", "Pedido recebido hoje."),
    ("R5", "T5", "ÓTIMO ATENDIMENTO"),
    ("R6", "T6", "Preço bom, frete horrível."),
    ("R7", "T9", "Loja excelente."),
]
TX_DDL = (
    "transaction_id STRING, account_id STRING, transaction_amount DOUBLE, transaction_type STRING, "
    "transaction_date TIMESTAMP_NTZ, merchant_name STRING"
)


@pytest.fixture(scope="module")
def hand(spark):
    return spark.createDataFrame(TX, TX_DDL), spark.createDataFrame(RV, "review_id STRING, transaction_id STRING, review_text STRING")


def test_all_transactions_gold(hand):
    tx, rv = hand
    got = gold_rows(silver_all_transactions_rows(tx, rv)).collect()
    same_rows(
        got,
        [("north", 4, 210.0, 1, 2, 1, 0), ("south", 1, None, 1, 0, 0, 0), (None, 1, 5.0, 0, 0, 0, 1)],
    )


def test_reviewed_only_gold(hand):
    tx, rv = hand
    got = gold_rows(silver_reviewed_only_rows(tx, rv)).collect()
    same_rows(
        got,
        [("north", 3, 160.0, 2, 1, 0, 0), ("south", 2, 7.0, 0, 0, 1, 1), (None, 1, 5.0, 1, 0, 0, 0)],
    )


def test_label_counts_add_up(hand):
    tx, rv = hand
    for r in sentiment_mart(silver_all_transactions_rows(tx, rv)).collect():
        assert r["total_transactions"] == sum(
            r[f"{x}_sentiment_count"] for x in ("positive", "negative", "neutral", "mixed")
        )


def test_no_python_and_pushed_filter(spark, sf001):
    silver = silver_all_transactions_rows(
        spark.read.parquet(f"{sf001}/bank_transactions.parquet"), spark.read.parquet(f"{sf001}/reviews.parquet")
    )
    plan = silver._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "PushedFilters: [IsNotNull(account_id)]" in plan
    # Review text never crosses the shuffle: the reviews scan reads only two columns.
    assert "ReadSchema: struct<transaction_id:string,review_text:string>" in plan


@pytest.mark.parametrize(
    "fn,sql",
    [
        (layers.merchant_sentiment_mart, layers.MERCHANT_SENTIMENT_MART_SQL),
        (layers.silver_all_transactions, layers.SILVER_ALL_TRANSACTIONS_SQL),
        (layers.silver_reviewed_only, layers.SILVER_REVIEWED_ONLY_SQL),
        (layers.merchant_sentiment_mart_reviewed_only, layers.MERCHANT_SENTIMENT_MART_REVIEWED_ONLY_SQL),
        (layers.mart_preview, layers.MART_PREVIEW_SQL),
    ],
)
def test_layers_match_reference_sql(spark, sf001, fn, sql):
    same_rows(fn(spark, sf001).collect(), duck(sf001).sql(sql).fetchall())


def test_empty_input_skips_and_keeps_old_output(spark, tmp_path, hand):
    tx, rv = hand
    path = str(tmp_path / "silver")
    assert layers.run_silver_all_transactions(spark, tx, rv, path) is not None
    empty = tx.where(F.lit(False))
    assert layers.run_silver_all_transactions(spark, empty, rv, path) is None
    assert spark.read.parquet(path).count() == 6

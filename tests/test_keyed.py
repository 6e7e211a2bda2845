"""Layer tables with enforced keys; the rows are made up for the tests."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from vereda.plans import keyed

from .helpers import duck, same_rows

DAY = dt.datetime(2026, 1, 2)
LATER = dt.datetime(2026, 1, 5)
TX = "transaction_id string, transaction_date timestamp_ntz, transaction_amount double, merchant_name string, landed_at timestamp_ntz"
RV = "review_id string, transaction_id string, review_text string, landed_at timestamp_ntz"


@pytest.fixture
def landed(spark):
    tx = [
        ("T1", DAY, 10.0, "Loja", DAY), ("T1", DAY, 10.0, "Loja", DAY), ("T1", DAY, 99.0, "Loja", LATER),
        ("T2", DAY, None, None, DAY), ("T3", DAY, 5.0, "x" * 256, DAY), ("T4", None, float("nan"), "é" * 255, DAY),
        ("T5", DAY, -1.0, "Loja", DAY), (None, DAY, 1.0, "Loja", DAY),
    ]
    rv = [
        ("R1", "T1", "ruim", LATER), ("R2", "T1", "bom", DAY), ("R2", "T1", "bom", DAY), ("R3", "T3", "bom", DAY),
        ("R4", None, "bom", DAY), ("R5", "T9", None, DAY), ("R6", "T2", None, DAY), ("R7", "T4", "compra", DAY), ("R" * 256, "T5", "bom", DAY),
    ]
    return spark.createDataFrame(tx, TX), spark.createDataFrame(rv, RV)


def contents(layers):
    return {t: sorted(map(str, layers.read(t).collect())) for t in layers.names}


def test_rules_hold_and_broken_rows_are_kept_apart(spark, landed, tmp_path):
    layers = keyed.KeyedLayers(spark, str(tmp_path / "a"), "keyed_rules")
    gold = {r.merchant_name: tuple(r)[1:] for r in layers.run(*landed).collect()}
    assert gold["Loja"] == (1, 10.0, 1, 0, 0, 0)
    assert set(gold) == {"Loja", "é" * 255} and gold["é" * 255][4] == 1
    rejected = {(r.table_name, (r.key_value or "null")[:4], r.rule): r.copies for r in layers.read("rejected_rows").where("table_name LIKE 'bronze%'").collect()
                if json.loads(r.content).get("transaction_amount") != 99.0}
    assert rejected == {
        ("bronze_transactions", "T1", "repeated key"): 1,
        ("bronze_transactions", "T3", "merchant_name too long"): 1,
        ("bronze_transactions", "null", "null key"): 1,
        ("bronze_reviews", "R2", "repeated key"): 1,
        ("bronze_reviews", "R3", "transaction_id unknown"): 1,
        ("bronze_reviews", "R5", "transaction_id unknown"): 1,
        ("bronze_reviews", "RRRR", "review_id too long"): 1,
    }
    assert [r.rule for r in layers.read("rejected_rows").where("table_name LIKE 'gold%'").collect()] == ["null key"]


def test_a_rerun_changes_nothing(spark, landed, tmp_path):
    layers = keyed.KeyedLayers(spark, str(tmp_path / "b"), "keyed_rerun")
    layers.run(*landed)
    before = contents(layers)
    again = keyed.KeyedLayers(spark, str(tmp_path / "b"), "keyed_rerun")
    again.run(*landed)
    assert contents(again) == before


def test_a_later_load_never_replaces_a_stored_key(spark, landed, tmp_path):
    layers = keyed.KeyedLayers(spark, str(tmp_path / "c"), "keyed_later")
    layers.run(*landed)
    tx = spark.createDataFrame([("T1", DAY, 77.0, "Outra", DAY), ("T8", DAY, 1.0, "Nova", DAY)], TX)
    layers.load(tx, "bronze_transactions", ("landed_at", "transaction_date"))
    stored = {r.transaction_id: r.transaction_amount for r in layers.read("bronze_transactions").collect()}
    assert stored["T1"] == 10.0 and stored["T8"] == 1.0
    assert layers.read("rejected_rows").where("content LIKE '%77.0%' AND rule = 'repeated key'").count() == 1


def test_equals_reference_sql(spark, sf001):
    got = [tuple(r) for r in keyed.keyed_layers_run(spark, sf001).collect()]
    same_rows(got, duck(sf001).sql(keyed.KEYED_LAYERS_RUN_SQL).fetchall())


def test_a_load_reads_the_landed_rows_few_times(spark, landed, tmp_path):
    layers = keyed.KeyedLayers(spark, str(tmp_path / "d"), "keyed_once")
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(name):
        read.add(1)
        return name

    rows = landed[0].withColumn("merchant_name", counted.asNondeterministic()("merchant_name"))
    layers.load(rows, "bronze_transactions", ("landed_at", "transaction_date", "transaction_amount", "merchant_name"))
    assert layers.read("bronze_transactions").count() == 4
    assert read.value <= 4 * landed[0].count()

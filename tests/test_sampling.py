"""Exact-size seeded sampling and fault injection: counts, multisets and partition independence."""

import collections

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from vereda.operators import sampling
from vereda.plans import synthetic


@pytest.fixture(scope="module")
def tx(spark, sf0001):
    return spark.read.parquet(f"{sf0001}/bank_transactions.parquet")


def rows(df):
    return collections.Counter(tuple(r) for r in df.collect())


def test_sample_size_is_exact_and_repeatable(spark, tx):
    n = tx.count()
    a = sampling.sample_exact(tx, 0.7, 7)
    b = sampling.sample_exact(tx.repartition(5).orderBy(F.rand(3)), 0.7, 7)
    assert a.count() == int(n * 0.7)
    assert rows(a) == rows(b)
    assert not (rows(a) - rows(tx))


def test_sample_of_ninety_rows(spark):
    df = spark.range(90).toDF("id")
    assert sampling.sample_exact(df, 0.7, 1).count() == 62
    assert sampling.sample_exact(df, 1.0, 1).count() == 90


def test_sample_uses_the_exact_path_past_one_bin(spark, monkeypatch):
    monkeypatch.setattr(sampling, "FINAL_BIN_ROWS", 50)
    df = spark.range(5000).toDF("id")
    got = sampling.sample_exact(df, 0.3, 11)
    assert got.count() == 1500 and got.distinct().count() == 1500


@pytest.mark.parametrize(
    "op,col,k",
    [
        (lambda df: sampling.inject_negative_amounts(df, 20, 5), "transaction_amount", 20),
        (lambda df: sampling.inject_future_dates(df, "2026-04-01 00:00:00", 5, 5), "transaction_date", 5),
    ],
)
def test_injection_changes_exactly_k_rows(tx, op, col, k):
    out = op(tx)
    before, after = rows(tx), rows(out)
    assert sum(after.values()) == sum(before.values())
    assert sum((after - before).values()) == k
    changed = [r for r in (after - before).elements()]
    idx = tx.columns.index(col)
    if col == "transaction_amount":
        assert all(-500 <= r[idx] < -1 for r in changed)


def test_injected_nulls_and_blanks(spark, tx, sf0001):
    out = sampling.inject_nulls(tx, 15, 10, 3)
    assert out.where(F.col("account_id").isNull()).count() - tx.where(F.col("account_id").isNull()).count() <= 15
    rv = spark.read.parquet(f"{sf0001}/reviews.parquet")
    blank = sampling.inject_blank_text(rv, 5, 3)
    assert sum((rows(blank) - rows(rv)).values()) <= 5
    assert blank.where(F.col("review_text") == "").count() >= 5


def test_orphan_keys_exist_nowhere(spark, tx, sf0001):
    rv = spark.read.parquet(f"{sf0001}/reviews.parquet")
    out = sampling.inject_orphan_keys(rv, tx, 3, 9)
    new = out.where(F.col("transaction_id").isNotNull()).join(rv.select("transaction_id").distinct(), "transaction_id", "left_anti")
    assert new.select("transaction_id").distinct().count() == 3
    assert new.join(tx, "transaction_id", "left_semi").count() == 0


def test_too_many_rows_is_an_error(spark):
    with pytest.raises(ValueError):
        sampling.inject_blank_text(spark.createDataFrame([("r", "t", "x")], "review_id STRING, transaction_id STRING, review_text STRING"), 2)


def test_synthetic_reviews(spark, tx):
    out = synthetic.synth_reviews_from(tx, seed=4)
    n = int(tx.count() * 0.7)
    got = out.collect()
    assert len(got) == n
    assert sorted(int(r.review_id[3:]) for r in got) == list(range(n))
    assert sum(1 for r in got if r.review_text == "") == 5
    assert len({r.transaction_id for r in got if r.transaction_id.startswith("ORPHAN")}) == 3
    again = synthetic.synth_reviews_from(tx.repartition(3), seed=4)
    assert rows(again) == rows(out)


def test_the_rows_with_the_smallest_draws_are_picked(spark, monkeypatch):
    """Also where the last draw belongs to many copies of a row, or to NULL."""
    monkeypatch.setattr(sampling, "FINAL_BIN_ROWS", 10)
    ids = [(f"T{i}", i % 3) for i in range(300)] + [("T1", 1)] * 200 + [(None, None)] * 50
    df = spark.createDataFrame(ids, "id STRING, part INT")
    rank = F.row_number().over(Window.orderBy(sampling.draw(3, "test", F.col("id"), F.col("part")), F.col("id").asc_nulls_first(), F.col("part").asc_nulls_first()))
    ranked = df.withColumn("rank", rank).collect()
    for k in (0, 1, 9, 120, 350, 549, 550):
        expected = collections.Counter((r.id, r.part, r.rank <= k) for r in ranked)
        assert rows(sampling.pick_mask(df, k, 3, "test")) == expected
    with pytest.raises(ValueError, match="cannot pick 551 rows from 550"):
        sampling.pick_mask(df, 551, 3, "test")


def test_synthetic_reviews_read_the_transactions_few_times(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(name):
        read.add(1)
        return name

    # Made-up ids; some transactions are delivered twice.
    ids = spark.range(1000).select(F.concat(F.lit("T"), F.col("id") % 900).alias("transaction_id"))
    tx = ids.withColumn("transaction_id", counted.asNondeterministic()("transaction_id"))
    out = synthetic.synth_reviews_from(tx, seed=4).collect()
    assert len({r.review_id for r in out}) == len(out) == 700
    assert read.value <= 8 * 1000


def test_a_transaction_with_a_generated_key_is_an_error(spark):
    tx = spark.createDataFrame([("T1",), ("ORPHAN-9-00002",), ("ORPHAN-9-00004",)], "transaction_id STRING")
    rv = spark.createDataFrame([(f"R{i}", "T1", "x") for i in range(5)], "review_id STRING, transaction_id STRING, review_text STRING")
    with pytest.raises(ValueError, match="collide"):
        sampling.inject_orphan_keys(rv, tx, 3, 9)
    assert sampling.inject_orphan_keys(rv, tx, 1, 9).where("transaction_id = 'ORPHAN-9-00001'").count() == 1

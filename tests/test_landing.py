"""Landed files that are missing, odd or large, and money that is."""

import pytest
from pyspark.sql import functions as F

from vereda.functions.amounts import cents
from vereda.operators import sampling
from vereda.plans import landing
from vereda.sources import csv_lines

HEADER = "transaction_id,account_id,transaction_amount,transaction_type,transaction_date,merchant_name"


def lines(spark, *texts, kind="transactions", name="a"):
    path = f"landing/{kind}/year=2026/month=01/day=02/{name}.csv"
    return spark.createDataFrame([(path, i + 1, t) for i, t in enumerate(texts)], "file_path string, line_no long, line string")


def test_fields_with_many_doubled_quotes_and_stray_quotes(spark):
    records = ['a,"' + '""' * 100_000 + '",c', 'x,5" pipe,"y,z",', ",,", ""]
    rows = spark.createDataFrame([(r,) for r in records], "r string").select(csv_lines.split_fields(F.col("r"))).collect()
    assert [r[0] for r in rows] == [["a", '"' * 100_000, "c"], ["x", '5" pipe', "y,z", ""], ["", "", ""], [""]]


def test_header_without_a_declared_column_fails_without_data_records(spark):
    with pytest.raises(landing.MissingColumnError, match="transaction_amount"):
        landing.parse_bronze_transactions(lines(spark, HEADER.replace("transaction_amount", "amount")))


def test_long_ids_keep_their_digits(spark):
    rows = landing.scan_inferred(lines(spark, HEADER, "12345678901234567890,7,1.5,purchase,2026-01-01 00:00:00,1"), "transactions")
    row = rows.first()
    assert (row.transaction_id, row.account_id, row.merchant_name) == ("12345678901234567890", 7, 1)


def test_missing_landing_path_is_skipped(spark, tmp_path):
    assert landing.file_run_end_to_end(spark, str(tmp_path)).count() == 0


def test_file_run_matches_ids_with_leading_zeros(spark, tmp_path):
    raw = lines(spark, HEADER, "007,A1,1.5,purchase,2026-01-01 00:00:00,010").union(
        lines(spark, "review_id,transaction_id,review_text", "R1,007,excelente", kind="reviews")
    )
    row = landing.file_run(spark, raw, str(tmp_path / "run")).first().asDict()
    assert row["merchant_name"] == "010" and 1 in [v for k, v in row.items() if "positive" in k]


def test_cents_of_large_and_odd_amounts(spark):
    values = [1e20, 0.125, -0.125, float("nan"), float("inf"), None]
    rows = spark.createDataFrame([(v,) for v in values], "a double").select(cents("a")).collect()
    assert [None if r[0] is None else str(r[0]) for r in rows] == ["100000000000000000000.00", "0.13", "-0.13", None, None, None]


def test_sample_does_not_depend_on_partitions(spark):
    df = spark.range(30_000).withColumn("x", F.col("id") % 7)
    picks = [sorted(r.id for r in sampling.sample_exact(df.repartition(n), 0.3, 5).collect()) for n in (2, 16)]
    assert picks[0] == picks[1] and len(picks[0]) == 9000

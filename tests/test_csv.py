"""Landed CSV parsing checked against Python's csv module, plus the quarantine rules."""

import collections
import csv
import io
import random

import pytest
from pyspark.sql import functions as F

from vereda.plans import landing
from vereda.sources import csv_lines

from .helpers import duck

# Made-up landed files for the test: a byte-order mark, CR line ends, a quoted
# field with a comma, a doubled quote and a line break, a blank line, missing
# and extra fields, a decimal comma and a malformed date.
FILES = {
    "landing/transactions/year=2026/month=01/day=02/t1.csv": [
        "﻿transaction_id,account_id,transaction_amount,transaction_type,transaction_date,merchant_name\r",
        'TXN1,ACC1,10.50,purchase,2026-01-01 10:00:00.123456,"Loja, A ""Matriz""\r',
        'Centro"\r',
        "\r",
        "TXN2,ACC2,\"12,50\",purchase,2026-01-01 11:00:00,Loja B",
        "TXN3,ACC3,7,deposit,ontem,Loja C",
        "TXN4,ACC4,8.00,deposit",
        "TXN5,ACC5,9.00,deposit,2026-01-01 12:00:00,Loja D,extra",
        "TXN6,,,,,",
    ],
    "landing/transactions/year=2026/month=01/day=03/t2.csv": [
        "merchant_name,transaction_id,transaction_date,transaction_amount,account_id,transaction_type",
        "Loja E,TXN7,2026-01-02 09:30:00.5,-3.25,ACC7,withdrawal",
    ],
    "landing/reviews/year=2026/month=01/day=02/r1.csv": [
        "review_id,transaction_id,review_text",
        'REV1,TXN1,"Ótimo,',
        "",
        'voltarei"',
        "REV2,TXN404,Loja excelente.",
        "REV3,,",
    ],
}


@pytest.fixture(scope="module")
def raw(spark):
    rows = [(path, i + 1, line) for path, lines in FILES.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_path STRING, line_no BIGINT, line STRING")


def python_records(lines, end="\n"):
    text = "\n".join(
        (l.rstrip("\r").lstrip("﻿") if i == 0 else l.rstrip("\r")) for i, l in enumerate(lines)
    )
    reader = csv.reader(io.StringIO(text + end, newline=""))
    out, start = [], 0
    for rec in reader:
        first_line, start = start + 1, reader.line_num
        if rec:
            out.append((first_line, rec))
    return out[1:]


def test_records_match_python_csv(raw):
    got = {(r.file_path, r.line_no): list(r.fields) for r in csv_lines.parsed_records(raw).collect()}
    expected = {(p, n): rec for p, lines in FILES.items() for n, rec in python_records(lines)}
    assert got == expected


def test_typed_transactions_bind_by_header(raw):
    rows = {r.transaction_id: r for r in csv_lines.parse_transactions(raw).collect()}
    assert rows["TXN1"].merchant_name == 'Loja, A "Matriz"\nCentro'
    assert rows["TXN1"].transaction_amount == 10.5
    assert rows["TXN2"].transaction_amount is None
    assert rows["TXN3"].transaction_date is None and rows["TXN3"].transaction_amount == 7.0
    assert rows["TXN4"].merchant_name is None
    assert rows["TXN6"].account_id is None
    assert rows["TXN7"].transaction_amount == -3.25 and rows["TXN7"].account_id == "ACC7"


def test_reviews_keep_line_breaks(raw):
    rows = {r.review_id: r for r in csv_lines.parse_reviews(raw).collect()}
    assert rows["REV1"].review_text == "Ótimo,\n\nvoltarei"
    assert rows["REV3"].transaction_id is None and rows["REV3"].review_text is None


def test_quarantine_reasons(raw):
    got = {(r.file_path.rsplit("/", 1)[1], r.reason): (r.records, r.first_line) for r in landing.quarantine_report(raw).collect()}
    assert got == {
        ("t1.csv", "bad_amount"): (1, 5),
        ("t1.csv", "bad_timestamp"): (1, 6),
        ("t1.csv", "missing_fields"): (1, 7),
        ("t1.csv", "extra_fields"): (1, 8),
    }


def test_typed_scan_and_quarantine_account_for_every_record(spark, raw, tmp_path):
    good, bad = landing.typed_with_quarantine(spark, raw, str(tmp_path / "scan"))
    assert good.count() + bad.count() == 7
    assert bad.select("reason").distinct().count() == 4


def test_missing_declared_column_fails(spark):
    # Made-up file whose header lacks merchant_name.
    raw = spark.createDataFrame(
        [("landing/transactions/x.csv", 1, "transaction_id,transaction_date,transaction_amount"),
         ("landing/transactions/x.csv", 2, "TXN1,2026-01-01 00:00:00,1.0")],
        "file_path STRING, line_no BIGINT, line STRING",
    )
    with pytest.raises(landing.MissingColumnError):
        landing.parse_bronze_transactions(raw)


def test_real_landing_matches_python_csv(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/raw_csv_lines.parquet")
    got = {(r.file_path, r.line_no): list(r.fields) for r in csv_lines.parsed_records(raw).collect()}
    files = collections.defaultdict(list)
    for path, n, line in duck(sf001).sql("SELECT file_path, line_no, line FROM raw_csv_lines ORDER BY 1, 2").fetchall():
        files[path].append(line)
    expected = {(p, n): rec for p, lines in files.items() for n, rec in python_records(lines)}
    assert got == expected


def test_landing_round_trip(spark, sf001, tmp_path):
    root = str(tmp_path / "landing")
    tx = spark.read.parquet(f"{sf001}/bank_transactions.parquet")
    cols = [c for c in tx.columns if c != "landed_at"]
    landing.land_raw(tx, root, "bank_transactions", cols)
    back = spark.read.options(**landing.files.CSV_OPTIONS).schema(
        "transaction_id STRING, account_id STRING, transaction_amount DOUBLE, transaction_type STRING, "
        "transaction_date TIMESTAMP_NTZ, merchant_name STRING, year INT, month INT, day INT"
    ).csv(f"{root}/bank_transactions")
    src = tx.select(*[F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if dict(tx.dtypes)[c] == "string" else F.col(c) for c in cols])
    assert back.select(*cols).exceptAll(src).count() == 0
    assert src.exceptAll(back.select(*cols)).count() == 0
    # A rerun of one run date replaces only that date.
    one_day = tx.where(F.to_date("landed_at") == F.lit("2026-01-02").cast("date"))
    landing.land_raw(one_day, root, "bank_transactions", cols)
    assert spark.read.options(**landing.files.CSV_OPTIONS).csv(f"{root}/bank_transactions").count() == tx.count()


def odd_lines(rng, count):
    parts = ['"', '"', ",", ",", "a", ' 5" pipe', '""', "é"]
    return ["".join(rng.choices(parts, k=rng.randint(0, 6))) for _ in range(count)]


@pytest.mark.parametrize("block", [1 << 16, 4])
def test_records_of_odd_quotes_match_python_csv(spark, monkeypatch, block):
    # Made-up lines with stray, doubled and unclosed quotes; small blocks make records cross their borders.
    monkeypatch.setattr(csv_lines, "BLOCK_LINES", block)
    rng = random.Random(block)
    files = {f"landing/transactions/f{n}.csv": ["a,b", *odd_lines(rng, rng.randint(1, 25))] for n in range(120)}
    files["landing/transactions/pipe.csv"] = ["a,b", 'x,5" pipe', "y,2", 'z,"open', "to the end"]
    rows = [(path, i + 1, line) for path, lines in files.items() for i, line in enumerate(lines)]
    raw = spark.createDataFrame(rows, "file_path STRING, line_no BIGINT, line STRING")
    got = {(r.file_path, r.line_no): list(r.fields) for r in csv_lines.parsed_records(raw).collect()}
    expected = {(p, n): rec for p, lines in files.items() for n, rec in python_records(lines, end="")}
    assert {k: v for k, v in got.items() if v != [""]} == {k: v for k, v in expected.items() if v != [""]}

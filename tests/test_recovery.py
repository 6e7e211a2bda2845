"""Recovery of Brazilian amounts and dates; the landed lines are made up for the tests."""

import collections
import datetime as dt
import re

from pyspark.sql import functions as F

from vereda.functions.brazilian import brazilian_amount, brazilian_timestamp
from vereda.plans import recovery

from .helpers import duck, same_rows
from .test_csv import python_records

HEADER = "transaction_id,account_id,transaction_amount,transaction_type,transaction_date,merchant_name"
PATH = "landing/transactions/year=2026/month=01/day=02/a.csv"


def test_brazilian_values(spark):
    amounts = {"1.234,56": 1234.56, "-R$ 40,00": -40.0, "R$7": 7.0, "12,5": 12.5, "1.234.567": 1234567.0, "1.23,4": None, "R$": None,
               "1,234.56": None, "40,": None, "R$  4": None, "- 4": None, "quarenta": None, "": None, "4\n": None}
    times = {"15/01/2026 10:00": dt.datetime(2026, 1, 15, 10), "28/02/2026 23:59:58": dt.datetime(2026, 2, 28, 23, 59, 58), "30/02/2026 10:00": None,
             "01/13/2026 10:00": None, "1/1/2026 10:00": None, "15/01/2026": None, "15/01/2026 24:00": None, "ontem": None}
    rows = spark.createDataFrame([(t,) for t in [*amounts, *times, None]], "t string")
    got = {r.t: (r.a, r.d) for r in rows.select("t", brazilian_amount(F.col("t")).alias("a"), brazilian_timestamp(F.col("t")).alias("d")).collect()}
    assert {t: got[t][0] for t in amounts} == amounts
    assert {t: got[t][1] for t in times} == times


def test_each_record_is_recovered_once(spark, tmp_path):
    texts = [
        HEADER, 'T1,A1,"R$ 1.040,50",purchase,15/01/2026 10:00,"Loja 5"" pipe"', "T2,A1,9.5,purchase,2026-01-01 00:00:00,Loja", 'T3,A1,"1,5",purchase,ontem,Loja',
        'T4,A1,"1,5",purchase', 'T5,,"2,5",,,', "T6,A1,,purchase,15/01/2026 10:00:01,Loja",
    ]
    raw = spark.createDataFrame([(PATH, i + 1, t) for i, t in enumerate(texts)], "file_path string, line_no long, line string")
    root = str(tmp_path / "run")
    want = [
        ("T1", "A1", 1040.5, "purchase", dt.datetime(2026, 1, 15, 10), 'Loja 5" pipe', PATH, 2),
        ("T5", None, 2.5, None, None, None, PATH, 6),
        ("T6", "A1", None, "purchase", dt.datetime(2026, 1, 15, 10, 0, 1), "Loja", PATH, 7),
    ]
    for _ in range(2):
        same_rows([tuple(r) for r in recovery.recover(spark, raw, root).collect()], want)
        assert sorted(r.transaction_id for r in spark.read.parquet(f"{root}/bronze_transactions").collect()) == ["T1", "T2", "T5", "T6"]
        left = {r.line_no: r.reason for r in spark.read.parquet(f"{root}/quarantine").collect()}
        assert left == {4: "bad_amount", 5: "missing_fields"}


def test_landed_files_equal_a_plain_parser(spark, sf001):
    files = collections.defaultdict(list)
    sql = "SELECT file_path, line FROM raw_csv_lines WHERE contains(file_path, '/transactions/') ORDER BY file_path, line_no"
    for path, line in duck(sf001).sql(sql).fetchall():
        files[path].append(line)
    want = {}
    for path, lines in files.items():
        names = lines[0].strip("\ufeff\r").split(",")
        for number, fields in python_records(lines):
            row = dict(zip(names, fields))
            if len(fields) != len(names):
                continue
            amount, date = row["transaction_amount"], row["transaction_date"]
            good = (not amount or re.fullmatch(r"-?\d+(\.\d+)?", amount), not date or re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d+)?", date))
            local = (re.fullmatch(r"-?(R\$ ?)?(\d+|\d{1,3}(\.\d{3})+)(,\d+)?", amount), re.fullmatch(r"(\d\d)/(\d\d)/\d{4} \d\d:\d\d(:\d\d)?", date))
            if not all(good) and all(g or b for g, b in zip(good, local)):
                want[path, number] = float(re.sub(r"[R$ .]", "", amount).replace(",", ".")) if amount and not good[0] else float(amount or "nan")
    rows = recovery.csv_quarantine_recovery(spark, sf001).collect()
    got = {(r.source_file, r.line_no): float("nan") if r.transaction_amount is None else r.transaction_amount for r in rows}
    assert len(rows) == len(got) > 10 and {k: str(v) for k, v in got.items()} == {k: str(v) for k, v in want.items()}

"""The version history of transactions; the rows are made up for the tests."""

import datetime as dt

from vereda.plans.history import VersionHistory, transaction_version_history, TRANSACTION_VERSION_HISTORY_SQL

from .helpers import duck, same_rows

DDL = (
    "transaction_id string, account_id string, transaction_amount double, transaction_type string, "
    "transaction_date timestamp_ntz, merchant_name string, landed_at timestamp_ntz"
)


def at(day, hour=0):
    return dt.datetime(2026, 1, day, hour)


def rows():
    nan = float("nan")
    row = lambda i, amount, when, account="A": (i, account, amount, None, None, "Loja", when)
    return [
        row("T1", 1.0, at(1)), row("T1", 1.0, at(1)), row("T1", 1.0, at(1, 5)), row("T1", 2.0, at(2)), row("T1", 1.0, at(2, 1)),
        row("T1", 1.0, at(3)), row("T1", 5.0, at(4)), row("T1", 3.0, at(4)), row("T2", nan, at(2)), row("T2", nan, at(3)),
        row("T2", None, at(4)), row("T2", None, at(4), None), row("T3", 1.0, at(4)),
    ]


def test_versions_have_no_gaps_and_a_day_applied_again_changes_nothing(spark, tmp_path):
    df = spark.createDataFrame(rows(), DDL)
    history = VersionHistory(spark, str(tmp_path / "h"))
    days = [dt.date(2026, 1, d) for d in (1, 2, 3, 4)]
    for day in days:
        history.apply(df, day, day)
    first = history.read().collect()
    got = sorted((r.transaction_id, r.version, str(r.transaction_amount), r.valid_from, r.valid_to) for r in first)
    assert got == [
        ("T1", 1, "1.0", at(1), at(2)), ("T1", 2, "2.0", at(2), at(2, 1)), ("T1", 3, "1.0", at(2, 1), at(4)), ("T1", 4, "5.0", at(4), None),
        ("T2", 1, "nan", at(2), at(4)), ("T2", 2, "None", at(4), None), ("T3", 1, "1.0", at(4), None),
    ]
    for day in (days[1], days[3]):
        history.apply(df, day, day)
    same_rows([tuple(r) for r in history.read().collect()], [tuple(r) for r in first])


def test_equals_reference_sql_whatever_the_batches(spark, sf001):
    want = duck(sf001).sql(TRANSACTION_VERSION_HISTORY_SQL).fetchall()
    for days in (30, 1000):
        same_rows([tuple(r) for r in transaction_version_history(spark, sf001, days).collect()], want)

"""Unusual payments; the rows of the first test are made up for it."""

import datetime as dt

from vereda.plans import payments

from .helpers import duck, same_rows

DDL = "transaction_id string, account_id string, merchant_name string, transaction_date timestamp_ntz, transaction_amount double"


def test_only_the_thirty_days_before_count(spark):
    day = lambda n: dt.datetime(2026, 3, 31, 12) - dt.timedelta(days=n)
    usual = [(f"U{n}", "A", "m", day(n), 10.0 + n) for n in (1, 2, 3, 29, 30)]
    rows = [*usual, ("old", "A", "m", day(31), 9000.0), ("same", "A", "m", day(0), 0.01), ("big", "A", None, day(0), 651.0), ("fine", "A", "m", day(0), 650.0),
            ("null", None, "m", day(0), 9999.0), ("nan", "A", "m", day(0), float("nan")), ("few", "B", "m", day(0), 9999.0), ("few2", "B", "m", day(1), 1.0)]
    got = payments.unusual(spark.createDataFrame(rows, DDL)).collect()
    assert [(r.transaction_id, r.earlier_payments, r.usual_amount) for r in got] == [("big", 5, 13.0)]


def test_equals_reference_sql(spark, sf001):
    got = [tuple(r) for r in payments.unusual_payments(spark, sf001).collect()]
    want = duck(sf001).sql(payments.UNUSUAL_PAYMENTS_SQL).fetchall()
    same_rows(got, want)
    assert want

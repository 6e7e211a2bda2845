"""Figures of a month before and after its close; the rows of the first test are made up for it."""

import datetime as dt

from vereda import schemas
from vereda.plans import restatement

from .helpers import duck, same_rows


def test_late_moved_and_corrected_payments(spark):
    jan, feb = dt.datetime(2026, 1, 15), dt.datetime(2026, 2, 1, 23)
    tx = lambda key, amount, paid, merchant, landed, account="A": (key, account, amount, "p", paid, merchant, landed)
    rows = [
        tx("stays", 1.0, jan, "m", jan), tx("late", 2.0, jan, "m", dt.datetime(2026, 2, 2)), tx("in time", 4.0, jan, "m", feb),
        tx("moves", 8.0, jan, "m", jan), tx("moves", 8.0, jan, "n", dt.datetime(2026, 3, 5)),
        tx("erased", 16.0, jan, "m", jan), tx("erased", 16.0, jan, "m", dt.datetime(2026, 3, 5), None),
        tx("fixed", 32.0, jan, "m", jan), tx("fixed", -64.0, jan, "m", dt.datetime(2026, 3, 5)),
    ]
    reviews = [("R1", "stays", "Ruim", jan), ("R1", "stays", "Ruim", jan), ("R2", "stays", "ruim", dt.datetime(2026, 4, 1)), ("R3", "moves", "bom", jan)]
    got = restatement.restatement(
        spark.createDataFrame(rows, schemas.LANDED_TRANSACTIONS_DDL), spark.createDataFrame(reviews, schemas.REVIEWS_DDL + ", landed_at timestamp_ntz")
    )
    month = dt.date(2026, 1, 1)
    same_rows([tuple(r) for r in got.collect()], [("m", month, 5, 4, 61.0, 7.0, 1, 2, 1, 0, 2), ("n", month, 0, 1, 0.0, 8.0, 0, 0, 0, 1, 0)])


def test_equals_reference_sql(spark, sf001):
    got = [tuple(r) for r in restatement.month_close_restatement(spark, sf001).collect()]
    same_rows(got, duck(sf001).sql(restatement.MONTH_CLOSE_RESTATEMENT_SQL).fetchall())

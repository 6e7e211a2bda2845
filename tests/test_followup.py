"""Annotator drift, lost joins and returning customers against reference SQL."""

import datetime

import pytest

from vereda.plans import followup

from .helpers import duck, same_rows

CASES = [
    (followup.annotator_drift, followup.ANNOTATOR_DRIFT_SQL),
    (followup.late_review_join_loss, followup.LATE_REVIEW_JOIN_LOSS_SQL),
    (followup.merchant_return_after_review, followup.MERCHANT_RETURN_AFTER_REVIEW_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, fn, sql):
    con = duck(sf001, ("bank_transactions", "reviews", "paper_reviews", "review_labels"))
    rows = fn(spark, sf001).collect()
    assert rows
    same_rows(rows, con.sql(sql).fetchall())


def test_own_vote_never_counts_towards_the_consensus(spark, tmp_path):
    day = datetime.datetime(2024, 5, 3)
    rows = [("r1", a, label, day) for a, label in (("ana", "positive"), ("bia", "negative"), ("caio", "negative"))]
    rows += [("r1", "ana", "positive", day), ("r2", "ana", "mixed", day), ("r2", "bia", None, day)]
    schema = "review_id string, annotator string, label string, labeled_at timestamp_ntz"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "review_labels.parquet"))
    found = {r.annotator: (r.labels, r.compared, r.agreed) for r in followup.annotator_drift(spark, str(tmp_path)).collect()}
    # without their own vote, the others of bia and caio are tied
    assert found == {"ana": (2, 1, 0), "bia": (1, 0, 0), "caio": (1, 0, 0)}

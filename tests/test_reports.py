"""Reports, checks and label queries against reference SQL over the sf0.01 tables."""

import pytest

from vereda.plans import labels, marts, quality

from .helpers import duck, same_rows

CASES = [
    (marts.merchant_daily_sentiment, marts.MERCHANT_DAILY_SENTIMENT_SQL),
    (marts.sentiment_by_transaction_type, marts.SENTIMENT_BY_TRANSACTION_TYPE_SQL),
    (marts.account_sentiment_summary, marts.ACCOUNT_SENTIMENT_SUMMARY_SQL),
    (marts.top_merchants_negative_share, marts.TOP_MERCHANTS_NEGATIVE_SHARE_SQL),
    (marts.merchant_review_coverage, marts.MERCHANT_REVIEW_COVERAGE_SQL),
    (marts.merchant_sentiment_mart_current, marts.MERCHANT_SENTIMENT_MART_CURRENT_SQL),
    (marts.merchant_amount_decimal_totals, marts.MERCHANT_AMOUNT_DECIMAL_TOTALS_SQL),
    (marts.merchant_weekly_sentiment_trend, marts.MERCHANT_WEEKLY_SENTIMENT_TREND_SQL),
    (quality.check_primary_key, quality.CHECK_PRIMARY_KEY_SQL),
    (quality.check_foreign_key, quality.CHECK_FOREIGN_KEY_SQL),
    (quality.check_column_limits, quality.CHECK_COLUMN_LIMITS_SQL),
    (quality.profile_defects, quality.PROFILE_DEFECTS_SQL),
    (quality.future_dated_transactions, quality.FUTURE_DATED_TRANSACTIONS_SQL),
    (quality.late_arrival_profile, quality.LATE_ARRIVAL_PROFILE_SQL),
    (quality.silver_key_violations, quality.SILVER_KEY_VIOLATIONS_SQL),
    (quality.layer_row_audit, quality.LAYER_ROW_AUDIT_SQL),
    (labels.review_sentiment_lexicon, labels.REVIEW_SENTIMENT_LEXICON_SQL),
    (labels.review_sentiment_rules, labels.REVIEW_SENTIMENT_RULES_SQL),
    (labels.classifier_disagreement, labels.CLASSIFIER_DISAGREEMENT_SQL),
    (labels.review_consensus_labels, labels.REVIEW_CONSENSUS_LABELS_SQL),
    (labels.annotator_agreement, labels.ANNOTATOR_AGREEMENT_SQL),
    (labels.classifier_vs_labels_confusion, labels.CLASSIFIER_VS_LABELS_CONFUSION_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, fn, sql):
    same_rows(fn(spark, sf001).collect(), duck(sf001).sql(sql).fetchall())


def test_term_hits_cover_every_term(spark, sf001):
    rows = labels.sentiment_term_hits(spark, sf001).collect()
    assert len(rows) == 29
    con = duck(sf001)
    for r in rows:
        if r["labeler"] == "lexicon":
            cond = f"contains(lower(coalesce(review_text, '')), '{r['term']}')"
        else:
            up, low = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
            cond = f"contains(translate(coalesce(review_text, ''), '{up}', '{low}'), '{r['term']}')"
        expected = con.sql(f"SELECT count(DISTINCT review_id) FROM reviews WHERE {cond}").fetchall()[0][0]
        assert r["reviews"] == expected, r


def test_repeat_report_kinds(spark, sf001):
    rows = quality.repeated_transaction_report(spark, sf001).collect()
    con = duck(sf001)
    expected = con.sql(
        "SELECT transaction_id, count(*) FROM bank_transactions GROUP BY 1 HAVING count(*) > 1"
    ).fetchall()
    assert {(r["transaction_id"], r["rows"]) for r in rows} == set(expected)
    for r in rows:
        assert (r["kind"] == "revised") == (len(r["changed_columns"]) > 0)
        assert r["changed_columns"] == sorted(r["changed_columns"])



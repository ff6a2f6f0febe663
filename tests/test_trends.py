"""Cohort retention, category health and lateness views: hand-worked cases and reference SQL."""

from __future__ import annotations

import datetime as dt

import pytest

from row_checks import assert_same_rows, duck_for
from sellerscope import jobs
from sellerscope.operators import trends
from sellerscope.operators import trends_sql as T


def test_cohort_retention_counts_gaps_and_skips_unknown_months(spark):
    d = dt.date
    # Made-up seller-months: s1 returns after a two-month gap, s3 has a month that failed to parse.
    monthly = spark.createDataFrame(
        [("s1", d(2022, 1, 1)), ("s1", d(2022, 2, 1)), ("s1", d(2022, 4, 1)),
         ("s2", d(2022, 1, 1)), ("s2", d(2023, 1, 1)),
         ("s3", d(2022, 2, 1)), ("s3", None)],
        "seller_id string, order_month date",
    )
    rows = {(r["cohort_month_str"], r["months_since_first"]): (r["cohort_sellers"], r["active_sellers"],
                                                               r["retention_rate"])
            for r in trends.seller_cohort_retention(monthly).collect()}
    assert rows == {
        ("2022-01", 0): (2, 2, 1.0),
        ("2022-01", 1): (2, 1, 0.5),
        ("2022-01", 3): (2, 1, 0.5),
        ("2022-01", 12): (2, 1, 0.5),
        ("2022-02", 0): (1, 1, 1.0),
    }


def test_late_buckets_are_right_closed(spark):
    # Made-up order-seller facts at the bucket edges.
    facts = spark.createDataFrame(
        [("o1", None, 5.0), ("o2", 0.0, 5.0), ("o3", 3.0, 4.0), ("o4", 3.01, None), ("o5", 7.0, 2.0),
         ("o6", 14.0, 1.0), ("o7", 14.5, 1.0), ("o8", 40.0, 3.0)],
        "order_id string, late_days double, review_score double",
    )
    facts = facts.selectExpr(
        "order_id", "late_days", "review_score", "DATE'2022-03-01' AS order_month",
        "CASE WHEN review_score IS NULL THEN NULL WHEN review_score >= 4 THEN 1.0 ELSE 0.0 END AS good_review",
        "CASE WHEN review_score IS NULL THEN NULL WHEN review_score <= 2 THEN 1.0 ELSE 0.0 END AS bad_review",
    )
    got = {r["late_bucket"]: (r["late_bucket_rank"], r["orders"], r["reviewed_orders"], r["avg_review_score"],
                              r["bad_review_rate"])
           for r in trends.late_delivery_review_effect(facts).collect()}
    assert got == {
        "delay unknown": (0, 1, 1, 5.0, 0.0),
        "on time": (1, 1, 1, 5.0, 0.0),
        "late 0-3 days": (2, 1, 1, 4.0, 0.0),
        "late 3-7 days": (3, 2, 1, 2.0, 1.0),
        "late 7-14 days": (4, 1, 1, 1.0, 1.0),
        "late over 14 days": (5, 2, 2, 2.0, 0.5),
    }


CASES = [
    ("seller_cohort_retention", T.SELLER_COHORT_RETENTION_SQL, ["cohort_month_str", "months_since_first"]),
    ("state_health_by_month", T.STATE_HEALTH_BY_MONTH_SQL, ["order_month_str", "seller_state"]),
    ("category_health_by_month", T.CATEGORY_HEALTH_BY_MONTH_SQL, ["order_month_str", "primary_category"]),
    ("late_delivery_review_effect", T.LATE_DELIVERY_REVIEW_EFFECT_SQL, ["order_month_str", "late_bucket"]),
]


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf_mid", "sf_odd"])
def test_trend_matches_reference_sql(spark, request, scale, name, sql, key):
    folder = request.getfixturevalue(scale)
    result = getattr(jobs, name)(spark, folder)
    assert_same_rows(result, duck_for(folder).sql(sql), key, rel=1e-9, abs_tol=1e-7)


@pytest.mark.parametrize("scale", ["sf_mid", "sf_odd"])
def test_backlog_matches_reference_sql(spark, request, scale):
    folder = request.getfixturevalue(scale)
    found = jobs.order_backlog_daily(spark, folder)
    assert_same_rows(found, duck_for(folder).sql(T.ORDER_BACKLOG_DAILY_SQL), ["seller_id", "day"])

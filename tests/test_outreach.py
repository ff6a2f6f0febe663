"""Lists for account managers against reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from row_checks import assert_same_rows, duck_for
from sellerscope import jobs
from sellerscope.operators import outreach_sql as O
from sellerscope.operators.outreach import buyers_lost_to_delays, product_review_audit, winback_buyers

CASES = [
    ("lapsed_sellers", O.LAPSED_SELLERS_SQL, ["seller_id"]),
    ("winback_buyers", O.WINBACK_BUYERS_SQL, ["seller_id", "customer_unique_id"]),
    ("bought_together", O.BOUGHT_TOGETHER_SQL, ["product_a", "product_b"]),
    ("product_review_audit", O.PRODUCT_REVIEW_AUDIT_SQL, ["seller_id", "product_id"]),
    ("buyers_lost_to_delays", O.BUYERS_LOST_TO_DELAYS_SQL, ["seller_id"]),
    ("shipping_diagnostics", O.SHIPPING_DIAGNOSTICS_SQL, ["seller_id", "order_month"]),
]


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf_mid", "sf_odd"])
def test_list_matches_reference_sql(spark, request, scale, name, sql, key):
    folder = request.getfixturevalue(scale)
    assert_same_rows(getattr(jobs, name)(spark, folder), duck_for(folder).sql(sql), key, rel=1e-9, abs_tol=1e-7)


@pytest.mark.parametrize("scale", ["sf_mid", "sf_odd"])
def test_briefs_match_reference_sql(spark, request, scale):
    folder = request.getfixturevalue(scale)
    briefs = jobs.intervention_briefs(spark, folder).cache()
    told = briefs.columns.copy()
    told.remove("playbook_text")
    assert_same_rows(briefs, duck_for(folder).sql(O.INTERVENTION_BRIEFS_WITHOUT_TEXT), ["seller_id"], cols=told, rel=1e-9, abs_tol=1e-7)
    texts = {(r.recommended_action, r.playbook_text) for r in briefs.collect()}
    assert len(texts) == len({action for action, _ in texts}) and all(" " in text for _, text in texts)


def test_a_review_counts_once_for_each_product_of_the_order(spark):
    lines = spark.createDataFrame([("o1", "s", "p1", "toys"), ("o1", "s", "p1", "toys"), ("o1", "s", "p2", "toys"), ("o2", "s", "p2", "toys"), ("o3", "s", None, None), ("o2", "s", "p3", None)],
                                  "order_id string, seller_id string, product_id string, category string")
    facts = spark.createDataFrame([("o1", "s", 1.0, 1.0, 1.0), ("o2", "s", 5.0, 0.0, 1.0), ("o3", "s", 1.0, 1.0, 0.0)],
                                  "order_id string, seller_id string, review_score double, bad_review double, on_time_delivery double")
    products = spark.createDataFrame([("p1", 2, 100)], "product_id string, product_photos_qty long, product_description_length long")
    found = {r.product_id: r for r in product_review_audit(lines, facts, products).collect()}
    assert (found["p1"].orders, found["p1"].bad_reviews, found["p2"].orders, found["p2"].bad_reviews) == (1, 1, 2, 1)
    # Two of the three sales of toys that were reviewed have a bad review.
    assert found["p1"].category_bad_rate == pytest.approx(2 / 3) and found["p1"].excess_bad_reviews == pytest.approx(1 / 3)
    assert (found["p3"].category, found["p3"].excess_bad_reviews, found["p3"].product_photos_qty) == ("Unknown", 0.0, None)


PURCHASES = (
    "order_id string, seller_id string, customer_unique_id string, order_month string, order_purchase_timestamp string, order_delivered_customer_date string, "
    "customer_seller_order_number long, is_delivered boolean, delay_days double, gmv double, review_score double"
)


def _purchases(spark):
    """Made up for the tests: a late and an on-time first order, a return after the latter, and the newest purchase, whose buyer is unknown."""
    rows = [
        ("o1", "s", "late", "2022-01", "2022-01-01 00:00:00", "2022-01-09 00:00:00", 1, True, 2.0, 10.0, 1.0),
        ("o2", "s", "punctual", "2022-01", "2022-01-02 00:00:00", "2022-01-05 00:00:00", 1, True, -1.0, 20.0, 5.0),
        ("o3", "s", "punctual", "2022-03", "2022-03-01 00:00:00", "2022-03-05 00:00:00", 2, True, -1.0, 5.0, None),
        ("o4", "t", "late", "2022-04", "2022-04-01 00:00:00", None, 1, False, None, 7.0, None),
        ("o5", "t", None, "2022-12", "2022-12-01 00:00:00", None, None, False, None, 7.0, None),
    ]
    times = {c: F.col(c).cast("timestamp_ntz") for c in ("order_purchase_timestamp", "order_delivered_customer_date")}
    return spark.createDataFrame(rows, PURCHASES).withColumns(times)


def test_buyers_lost_are_judged_from_the_purchases_alone(spark):
    (row,) = buyers_lost_to_delays(_purchases(spark)).collect()
    assert (row.seller_id, row.late_buyers, row.late_returned, row.on_time_buyers, row.on_time_returned, row.lost_buyers) == ("s", 1, 0, 1, 1, 1.0)


def test_quiet_buyers_are_found_in_the_purchases_alone(spark):
    actions = spark.createDataFrame([("s", "growth")], "seller_id string, recommended_action string")
    found = {(r.seller_id, r.customer_unique_id): (r.orders, r.gmv, r.last_review_score, r.bought_elsewhere_since, r.recommended_action)
             for r in winback_buyers(_purchases(spark), actions).collect()}
    assert found == {("s", "late"): (1, 10.0, 1.0, True, "growth"), ("s", "punctual"): (2, 25.0, None, False, "growth"), ("t", "late"): (1, 7.0, None, False, None)}

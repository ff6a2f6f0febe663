"""Hand-worked cases of the metric rules, on small made-up tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from sellerscope.functions.columns import mode_or_unknown, parse_time
from sellerscope.functions.stats import rank_percentiles, standardize
from sellerscope.operators import facts, monthly, reports, segments, snapshot
from sellerscope.operators.scoring import add_deltas_and_labels
from tables import buyer, line, merchant, order, raw_tables, review


def test_parse_time_accepts_only_real_times(spark):
    df = spark.createDataFrame(
        [("2021-02-28 10:00:00",), ("2021-02-30 10:00:00",), ("0000-00-00 00:00:00",), ("25/03/2021 10:00",),
         ("",), (None,), ("2021-02-28 10:00:00\n",), ("2020-02-29 23:59:59",)],
        "s string",
    )
    got = [r[0] for r in df.select(parse_time("s")).collect()]
    assert [g is not None for g in got] == [True, False, False, False, False, False, False, True]


def test_duration_ignores_session_time_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        t = raw_tables(spark, orders=[order("o1", purchased="2020-03-08 00:00:00", delivered="2020-03-08 02:30:00")])
        row = facts.order_delivery_features(t.order_headers).first()
        assert math.isclose(row["delivery_days"], 2.5 / 24)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_delivery_rules(spark):
    t = raw_tables(spark, orders=[
        order("late12h", delivered="2022-01-20 12:00:00", estimated="2022-01-20 00:00:00"),
        order("late90", delivered="2022-04-20 00:00:00", estimated="2022-01-20 00:00:00"),
        order("noestimate", estimated=None),
        order("shipped", status="shipped", delivered="2022-01-22 00:00:00", estimated="2022-01-20 00:00:00"),
        order("nostatus", status=None),
    ])
    rows = {r["order_id"]: r for r in facts.order_delivery_features(t.order_headers).collect()}
    assert rows["late12h"]["delay_days"] == 0.5 and rows["late12h"]["late_days"] == 0.5
    assert rows["late12h"]["on_time_delivery"] == 0.0
    assert rows["late90"]["delay_days_clipped"] == 60.0 and rows["late90"]["late_days"] == 90.0
    assert rows["noestimate"]["delay_days"] is None and rows["noestimate"]["on_time_delivery"] == 0.0
    assert rows["shipped"]["is_delivered"] is False and rows["shipped"]["on_time_delivery"] is None
    assert rows["shipped"]["late_days"] == 2.0
    assert rows["nostatus"]["is_delivered"] is False


def test_mode_ties_to_smallest_and_unknown(spark):
    df = spark.createDataFrame([(1, "b"), (1, "a"), (1, None), (1, None), (2, None)], "g int, v string")
    got = dict(df.groupBy("g").agg(mode_or_unknown("v").alias("m")).collect())
    assert got == {1: "a", 2: "Unknown"}


def _simple_tables(spark, orders, items, reviews=(), buyers=None):
    buyers = buyers or [buyer("c1", "u1"), buyer("c2", "u1"), buyer("c3", "u3")]
    return raw_tables(spark, orders=orders, items=items, reviews=reviews, buyers=buyers,
                      merchants=[merchant("s1")], products=[{"product_id": "p1", "product_category_name": "x"}])


def test_repeat_orders_tie_on_time_goes_to_order_id(spark):
    same = "2022-02-01 08:00:00"
    t = _simple_tables(spark, [order("o2", "c1", purchased=same), order("o1", "c2", purchased=same),
                               order("o3", "zz", purchased=same), order("o4", "zz", purchased=same)],
                       [line("o1"), line("o2"), line("o3"), line("o4")])
    rows = {r["order_id"]: r for r in facts.repeat_order_sequence(t).collect()}
    assert rows["o1"]["customer_seller_order_number"] == 1 and rows["o2"]["is_repeat_order"] is True
    # Buyers missing from the buyers table get no number and never repeat.
    assert rows["o3"]["customer_seller_order_number"] is None and rows["o4"]["is_repeat_order"] is False


def test_reviews_averaged_per_order_then_flagged(spark):
    t = _simple_tables(spark, [order("o1"), order("o2", "c3", purchased="2022-03-01 00:00:00")],
                       [line("o1"), line("o2")], [review("o1", "r1", 3.0), review("o1", "r2", 4.0)])
    f = {r["order_id"]: r for r in facts.order_seller_facts(t).collect()}
    assert f["o1"]["review_score"] == 3.5 and f["o1"]["review_count"] == 2
    assert f["o1"]["good_review"] == 0.0 and f["o1"]["bad_review"] == 0.0
    m = {r["order_month_str"]: r for r in monthly.seller_month_metrics(facts.fact_rows(t)).collect()}
    assert m["2022-03"]["avg_review_score"] is None and m["2022-03"]["good_review_rate"] == 0.0


def test_momentum_uses_previous_active_month(spark):
    t = _simple_tables(spark, [order("o1", purchased="2022-01-05 00:00:00"),
                               order("o2", "c3", purchased="2022-04-05 00:00:00")],
                       [line("o1", price=9.0), line("o2", price=99.0)])
    rows = sorted(monthly.seller_month_metrics(facts.fact_rows(t)).collect(), key=lambda r: r["order_month"])
    assert [r["merchant_age_months"] for r in rows] == [1, 2]
    assert rows[0]["gmv_momentum"] == 0.0 and rows[0]["prev_log_gmv"] is None
    assert rows[1]["gmv_momentum"] == 2.0


def test_unknown_lines_and_null_sellers_drop_out(spark):
    t = _simple_tables(spark, [order("o1")], [line("o1"), line("o1", 2, seller=None), line("missing")])
    rows = facts.order_seller_facts(t).collect()
    assert [(r["order_id"], r["seller_id"], r["item_count"]) for r in rows] == [("o1", "s1", 1)]


def test_standardize_imputes_median(spark):
    df = spark.createDataFrame([(1, 1.0), (2, None), (3, 3.0), (4, float("inf"))], "k int, v double")
    got = dict((r["k"], r["v_z"]) for r in standardize(df, ["v"]).collect())
    assert [round(got[k], 6) for k in (1, 2, 3, 4)] == [-1.414214, 0.0, 1.414214, 0.0]
    const = spark.createDataFrame([(1, 5.0), (2, 5.0)], "k int, v double")
    assert [r["v_z"] for r in standardize(const, ["v"]).collect()] == [0.0, 0.0]


def test_average_rank_percentile(spark):
    df = spark.createDataFrame([(1, 1.0, 7.0), (2, 2.0, 7.0), (3, 2.0, 7.0), (4, 3.0, 7.0)], "k int, x double, c double")
    got = rank_percentiles(df, ["k"], {"sx": "x", "sc": "c"}, buckets=4).collect()
    by = {r["k"]: r for r in got}
    assert [by[k]["sx"] for k in (1, 2, 3, 4)] == [25.0, 62.5, 62.5, 100.0]
    assert {r["sc"] for r in got} == {50.0}


def _scored_rows(spark, rows):
    cols = ["seller_id", "order_month"] + [f"{c}_score" for c in ("fulfillment", "satisfaction", "retention",
                                                                  "growth", "health")]
    return spark.createDataFrame(rows, ", ".join(
        f"{c} {'string' if c == 'seller_id' else 'date' if c == 'order_month' else 'double'}" for c in cols))


def test_bands_priorities_and_drivers(spark):
    import datetime as dt

    d1, d2 = dt.date(2022, 1, 1), dt.date(2022, 2, 1)
    rows = [("a", d1, 50.0, 50.0, 50.0, 50.0, 25.0), ("b", d1, 50.0, 50.0, 50.0, 50.0, 50.0),
            ("c", d1, 50.0, 50.0, 50.0, 50.0, 75.0), ("d", d1, 50.0, 50.0, 50.0, 50.0, 100.0),
            ("e", d1, 50.0, 50.0, 50.0, 50.0, 60.0), ("e", d2, 45.0, 45.0, 50.0, 51.0, 40.0)]
    out = {(r["seller_id"], r["order_month"]): r for r in add_deltas_and_labels(_scored_rows(spark, rows)).collect()}
    assert [out[(s, d1)]["health_band"] for s in "abcd"] == ["At-Risk", "Watch", "Healthy", "Strong"]
    assert out[("a", d1)]["health_drop_driver"] == "no_decline"
    assert out[("e", d2)]["health_drop_driver"] == "fulfillment"
    assert out[("e", d2)]["dominant_issue"] == "fulfillment"
    snap = spark.createDataFrame([("a", 25.0, None, "growth"), ("b", 50.0, None, None), ("c", 75.0, None, "retention"),
                                  ("d", 80.0, -20.0, "growth"), ("e", 80.0, -10.0, "growth")],
                                 "seller_id string, health_score double, health_score_delta double, dominant_issue string")
    acts = {r["seller_id"]: r for r in snapshot.seller_actions(snap).collect()}
    assert [acts[s]["intervention_priority"] for s in "abcde"] == ["Medium", "Low", "Low", "High", "Medium"]
    assert acts["c"]["recommended_action"] == "nurture" and acts["b"]["recommended_action"] == "growth"


@pytest.mark.parametrize("sellers,k", [(10, 2), (149, 2), (150, 3), (1000, 5)])
def test_cluster_count(sellers, k):
    assert segments.cluster_count(sellers) == k


def test_cluster_count_needs_two_sellers():
    with pytest.raises(ValueError):
        segments.cluster_count(1)


def test_segment_label_first_match(spark):
    prof = spark.createDataFrame([(0, 35.0, 60.0, 50.0, 50.0, 30.0, 1.0, 2.0), (1, 80.0, 80.0, 50.0, 50.0, 75.0, 5.0, 2.0)],
                                 "cluster_id long, fulfillment_score double, satisfaction_score double, "
                                 "retention_score double, growth_score double, health_score double, "
                                 "median_lifetime_gmv double, overall_median_lifetime_gmv double")
    got = dict(segments.segment_labels(prof).collect())
    assert got == {0: "Logistics Issue", 1: "Champions"}


def test_empty_view_reports_zero(spark):
    view = spark.createDataFrame([], ", ".join(f"{c} {'double' if 'score' in c or 'gmv' in c else 'bigint' if c in ('order_count', 'lifetime_orders') else 'string'}"
                                               for c in segments.VIEW_COLUMNS))
    k = reports.portfolio_kpis(view).first()
    assert (k["merchant_count"], k["median_health"], k["gmv_at_risk"], k["high_priority_merchants"]) == (0, 0.0, 0.0, 0)
    assert {r["average_score"] for r in reports.component_averages(view).collect()} == {0.0}
    assert reports.segment_mix(view).count() == 0
    assert reports.intervention_queue(view).count() == 0

"""Scores and forecasts that must not know later months."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sellerscope import jobs
from sellerscope.operators.asof import health_scores_as_of_month
from sellerscope.operators.forecast import seller_history, seller_stop_forecast
from sellerscope.session import cut


@pytest.fixture(scope="module")
def monthly(spark, sf_mid):
    return cut(jobs.seller_month_metrics(spark, sf_mid))


def rows(df, *dropped):
    return {(r.seller_id, r.order_month): r.asDict() for r in df.drop(*dropped).collect()}


def same(a: dict, b: dict) -> bool:
    return a.keys() == b.keys() and all(a[k] == (pytest.approx(b[k], abs=1e-6) if isinstance(b[k], float) else b[k]) for k in a)


def test_later_months_change_no_score(spark, monthly):
    last = monthly.agg(F.add_months(F.max("order_month"), -7)).first()[0]
    whole = rows(health_scores_as_of_month(monthly).where(F.col("order_month") <= last))
    cut_off = rows(health_scores_as_of_month(monthly.where(F.col("order_month") <= last)))
    assert whole.keys() == cut_off.keys() and all(same(whole[k], cut_off[k]) for k in whole)


def test_last_month_has_the_scores_of_the_whole_history(spark, sf_mid, monthly):
    last = monthly.agg(F.max("order_month")).first()[0]
    then = rows(health_scores_as_of_month(monthly).where(F.col("order_month") == last), "intervention_priority")
    now = rows(jobs.health_scores(spark, sf_mid).where(F.col("order_month") == last))
    assert then.keys() == now.keys() and all(same(then[k], now[k]) for k in then)


def test_one_seller_month_scores_fifty(spark, monthly):
    alone = health_scores_as_of_month(monthly.limit(1)).collect()
    assert [(r.health_score, r.health_score_delta, r.intervention_priority) for r in alone] == [(50.0, None, "Low")]


def test_later_months_change_no_tested_forecast(spark, monthly):
    found = cut(seller_stop_forecast(monthly))
    last, tested = found.agg(F.max("order_month"), F.min("order_month")).first()
    assert found.where("stop_probability is null or stop_probability < 0 or stop_probability > 1").isEmpty()
    assert found.where("(row_set = 'test') != (stopped is not null)").isEmpty()
    # The same sellers with other sales after the tested month: only outcomes may differ.
    kept = monthly.where((F.col("order_month") <= tested) | (F.col("order_month") == last))
    changed = monthly.columns
    kept = kept.select(*[F.when(F.col("order_month") == last, F.lit(7)).otherwise(F.col(c)).cast(monthly.schema[c].dataType).alias(c) if c in ("gmv", "order_count") else F.col(c) for c in changed])
    chances = lambda df: {r.seller_id: r.stop_probability for r in df.where("row_set = 'test'").collect()}
    assert chances(seller_stop_forecast(kept)) == pytest.approx(chances(found))


def test_forecast_beats_the_base_rate(spark, request):
    folder = request.getfixturevalue("sf_mid").replace("sf0.01", "sf0.1")
    monthly = cut(jobs.seller_month_metrics(spark, folder))
    tested = seller_stop_forecast(monthly).where("row_set = 'test'")
    month = tested.first().order_month
    known = seller_history(monthly).where(F.col("order_month") <= F.add_months(F.lit(month), -3))
    share = known.agg(F.avg(F.col("stopped").cast("double"))).first()[0]
    outcome = F.col("stopped").cast("double")
    error, base = tested.agg(F.avg((F.col("stop_probability") - outcome) ** 2), F.avg((F.lit(share) - outcome) ** 2)).first()
    assert error < base


def test_stopped_means_three_silent_months(spark, monthly):
    row = monthly.limit(1)
    months = ["2022-01-01", "2022-04-01", "2022-08-01"]
    made = row.drop("order_month").crossJoin(spark.createDataFrame([(m,) for m in months], "m string")).withColumn("order_month", F.col("m").cast("date"))
    found = {str(r.order_month): r.stopped for r in seller_history(made).collect()}
    assert found == {"2022-01-01": False, "2022-04-01": True, "2022-08-01": True}


def test_no_months_give_no_forecast(spark, monthly):
    assert seller_stop_forecast(monthly.limit(0)).collect() == []

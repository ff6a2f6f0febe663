"""Approximate variants stay within their stated error of the exact results."""

from __future__ import annotations

from pyspark.sql import functions as F

from sellerscope import jobs
from sellerscope.operators.approx import approx_monthly_buyers


def test_approx_scores_within_one_point(spark, sf_mid):
    exact = jobs.health_scores(spark, sf_mid)
    approx = jobs.approx_health_scores(spark, sf_mid)
    cols = ["fulfillment_score", "satisfaction_score", "retention_score", "growth_score", "health_score"]
    joined = exact.select("seller_id", "order_month", *[F.col(c).alias(f"e_{c}") for c in cols]).join(
        approx, ["seller_id", "order_month"])
    assert joined.count() == exact.count() == approx.count()
    worst = joined.agg(*[F.max(F.abs(F.col(c) - F.col(f"e_{c}"))).alias(c) for c in cols]).first()
    assert all(worst[c] <= 1.0 for c in cols), worst
    bounds = approx.agg(*[F.min(c).alias(f"lo_{c}") for c in cols], *[F.max(c).alias(f"hi_{c}") for c in cols]).first()
    assert all(bounds[f"lo_{c}"] >= 0 and bounds[f"hi_{c}"] <= 100 for c in cols)


def test_approx_buyers_and_quartiles(spark, sf_mid):
    facts = jobs.order_seller_facts(spark, sf_mid)
    exact = facts.groupBy("seller_id", "order_month").agg(F.countDistinct("customer_unique_id").alias("exact"))
    est = jobs.approx_monthly_buyers(spark, sf_mid).join(exact, ["seller_id", "order_month"])
    bad = est.where(F.abs(F.col("approx_unique_customers") - F.col("exact"))
                    > F.greatest(F.lit(1.0), F.col("exact") * 0.05)).count()
    assert bad == 0
    q = jobs.approx_median_health_by_month(spark, sf_mid)
    assert q.where(~((F.col("approx_p25") <= F.col("approx_median")) & (F.col("approx_median") <= F.col("approx_p75")))).count() == 0


def test_buyer_sketches_grow_with_the_buyers(spark):
    """Registers of a fixed size would fill a task's memory with the many small seller-months."""
    facts = spark.createDataFrame([("o1", "s", "2022-01", "b1"), ("o2", "s", "2022-01", "b1"), ("o3", "s", "2022-02", None)],
                                  "order_id string, seller_id string, order_month string, customer_unique_id string")
    found = approx_monthly_buyers(facts)
    assert {tuple(r) for r in found.collect()} == {("s", "2022-01", 1, 2), ("s", "2022-02", 0, 1)}
    assert "ObjectHashAggregate" in found._jdf.queryExecution().executedPlan().toString()

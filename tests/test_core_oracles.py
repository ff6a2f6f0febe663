"""The fact, monthly and score jobs agree with their reference SQL on real tables."""

from __future__ import annotations

import pytest

from row_checks import assert_same_rows, duck_for
from sellerscope import jobs
from sellerscope.operators import facts_sql, scoring_sql

CASES = [
    ("order_review_rollup", facts_sql.ORDER_REVIEW_ROLLUP_SQL, ["order_id"]),
    ("translate_categories", facts_sql.TRANSLATE_CATEGORIES_SQL, ["product_id"]),
    ("order_seller_rollup", facts_sql.ORDER_SELLER_ROLLUP_SQL, ["order_id", "seller_id"]),
    ("order_delivery_features", facts_sql.ORDER_DELIVERY_FEATURES_SQL, ["order_id"]),
    ("order_seller_facts", facts_sql.ORDER_SELLER_FACTS_SQL, ["order_id", "seller_id"]),
    ("seller_month_metrics", scoring_sql.SELLER_MONTH_METRICS_SQL, ["seller_id", "order_month"]),
    ("metric_zscores", scoring_sql.METRIC_ZSCORES_SQL, ["seller_id", "order_month"]),
    ("health_scores", scoring_sql.HEALTH_SCORES_SQL, ["seller_id", "order_month"]),
    ("health_scores_as_of_month", scoring_sql.HEALTH_SCORES_AS_OF_MONTH_SQL, ["seller_id", "order_month"]),
]


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf_small", "sf_mid", "sf_odd"])
def test_matches_reference_sql(spark, request, scale, name, sql, key):
    folder = request.getfixturevalue(scale)
    result = getattr(jobs, name)(spark, folder)
    assert_same_rows(result, duck_for(folder).sql(sql), key, rel=1e-9, abs_tol=1e-7)

"""Exploration and raw-input queries agree with their reference SQL."""

from __future__ import annotations

import pytest

from row_checks import assert_same_rows, duck_for
from sellerscope import jobs
from sellerscope.operators import explore_sql as X

CASES = [
    ("item_facts", X.ITEM_FACTS_SQL, ["order_id", "order_item_id", "review_id"]),
    ("item_features", X.ITEM_FEATURES_SQL, ["order_id", "order_item_id", "review_id"]),
    ("item_monthly_metrics", X.ITEM_MONTHLY_METRICS_SQL, ["seller_id", "order_month"]),
    ("repeat_customer_orders", X.REPEAT_CUSTOMER_ORDERS_SQL, ["order_id", "order_item_id", "review_id"]),
    ("lifetime_repeat_rate", X.LIFETIME_REPEAT_RATE_SQL, ["seller_id"]),
    ("item_good_review_rate", X.ITEM_GOOD_REVIEW_RATE_SQL, ["seller_id", "order_month"]),
    ("repeat_customer_share", X.REPEAT_CUSTOMER_SHARE_SQL, ["seller_id"]),
    ("item_health_monthly", X.ITEM_HEALTH_MONTHLY_SQL, ["seller_id", "order_month"]),
    ("top_bottom_merchants", X.TOP_BOTTOM_MERCHANTS_SQL, ["side", "position"]),
    ("correlation_matrix", X.CORRELATION_MATRIX_SQL, ["x", "y"]),
    ("describe_columns", X.DESCRIBE_COLUMNS_SQL, ["column_name"]),
    ("table_shapes", X.TABLE_SHAPES_SQL, ["table_name"]),
    ("load_raw_tables", X.LOAD_RAW_TABLES_SQL, ["table_name"]),
    ("parse_order_times", X.PARSE_ORDER_TIMES_SQL, ["order_id"]),
    ("raw_input_audit", X.RAW_INPUT_AUDIT_SQL, ["table_name", "reason"]),
    ("item_categories", X.ITEM_CATEGORIES_SQL, ["order_id", "order_item_id"]),
    ("repeat_order_sequence", X.REPEAT_ORDER_SEQUENCE_SQL, ["order_id", "seller_id"]),
    ("regression_sample", X.REGRESSION_SAMPLE_SQL, ["seller_id", "order_month"]),
]


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf_mid", "sf_odd"])
def test_explore_matches_reference_sql(spark, request, scale, name, sql, key):
    folder = request.getfixturevalue(scale)
    result = getattr(jobs, name)(spark, folder)
    assert_same_rows(result, duck_for(folder).sql(sql), key, rel=1e-9, abs_tol=1e-7)

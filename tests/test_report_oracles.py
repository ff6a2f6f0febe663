"""Seller views and report tables agree with their reference SQL (stand-in segments)."""

from __future__ import annotations

import pytest

from row_checks import assert_same_rows, duck_for
from sellerscope import jobs
from sellerscope.operators import reports_sql as R

CASES = [
    ("merchant_snapshot", R.MERCHANT_SNAPSHOT_SQL, ["seller_id"]),
    ("seller_actions", R.SELLER_ACTIONS_SQL, ["seller_id"]),
    ("cluster_profiles", R.CLUSTER_PROFILES_SQL, ["cluster_id"]),
    ("segment_labels", R.SEGMENT_LABELS_SQL, ["cluster_id"]),
    ("dashboard_dataset", R.DASHBOARD_DATASET_SQL, ["seller_id", "order_month"]),
    ("filtered_latest_view", R.FILTERED_LATEST_VIEW_SQL, ["seller_id"]),
    ("interventions", R.INTERVENTIONS_SQL, ["seller_id"]),
    ("weakest_sellers_latest", R.WEAKEST_SELLERS_LATEST_SQL, ["seller_id"]),
    ("portfolio_kpis", R.PORTFOLIO_KPIS_SQL, ["merchant_count"]),
    ("segment_mix", R.SEGMENT_MIX_SQL, ["segment"]),
    ("driver_mix", R.DRIVER_MIX_SQL, ["dominant_issue"]),
    ("component_averages", R.COMPONENT_AVERAGES_SQL, ["component"]),
    ("filter_domains", R.FILTER_DOMAINS_SQL, ["domain", "value"]),
    ("intervention_queue", R.INTERVENTION_QUEUE_SQL, ["seller_id"]),
    ("report_filter_views", R.REPORT_FILTER_VIEWS_SQL, ["segment", "priority"]),
    ("risk_overview", R.RISK_OVERVIEW_SQL, ["active_merchants"]),
    ("monthly_trend", R.MONTHLY_TREND_SQL, ["order_month_str"]),
    ("monthly_segment_trend", R.MONTHLY_SEGMENT_TREND_SQL, ["order_month_str", "segment"]),
    ("band_mix_by_month", R.BAND_MIX_BY_MONTH_SQL, ["order_month_str", "health_band"]),
    ("drop_driver_summary", R.DROP_DRIVER_SUMMARY_SQL, ["health_drop_driver"]),
    ("headline_stats", R.HEADLINE_STATS_SQL, ["seller_months"]),
    ("band_transitions", R.BAND_TRANSITIONS_SQL, ["order_month_str", "from_band", "to_band"]),
    ("post_flag_recovery", R.POST_FLAG_RECOVERY_SQL, ["seller_id", "order_month"]),
    ("top_category_bucket", R.TOP_CATEGORY_BUCKET_SQL, ["seller_id", "order_month"]),
]


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf_mid", "sf_odd"])
def test_report_matches_reference_sql(spark, request, scale, name, sql, key):
    folder = request.getfixturevalue(scale)
    result = getattr(jobs, name)(spark, folder)
    assert_same_rows(result, duck_for(folder).sql(sql), key, rel=1e-9, abs_tol=1e-7)

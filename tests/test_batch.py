"""The batch, its restart, its exports and the analysts' page."""

from __future__ import annotations

import json
import re
from dataclasses import replace

import pytest

from sellerscope import jobs
from sellerscope.config import DEFAULT, ForestSettings, SegmentSettings
from sellerscope.operators import drivers, reports
from sellerscope.plans import batch, report_page
from sellerscope.sources import exports

# Small models: these tests are about files and restarts.
QUICK = replace(DEFAULT, forest=ForestSettings(num_trees=5, max_depth=5, max_bins=32), segments=SegmentSettings(restarts=2))


@pytest.fixture(scope="module")
def run(spark, sf_small, tmp_path_factory):
    folder = tmp_path_factory.mktemp("batch")
    results, report = f"{folder}/results", f"{folder}/report"
    batch.seller_health_batch(spark, sf_small, results, report, QUICK)
    return results, report


def test_exports_give_a_seller_one_segment(spark, run):
    results, _ = run
    read = lambda name: exports.read_csv(spark, exports.table_folder(results, name), name)
    learned = read("segment_merchants").select("seller_id", "cluster_id", "segment")
    assert read("dashboard_dataset").select("seller_id", "cluster_id", "segment").distinct().exceptAll(learned).isEmpty()
    assert read("interventions").select("seller_id", "segment").exceptAll(learned.drop("cluster_id")).isEmpty()


def test_result_tables_use_the_learned_segments(spark, sf_small):
    views = jobs.SellerViews(jobs.Stages.load(spark, sf_small, QUICK), learned=True)
    segments = {r.seller_id: r.segment for r in views.segments.collect()}
    assert {r.seller_id: r.segment for r in views.dashboard.select("seller_id", "segment").distinct().collect()} == segments


def test_reloaded_exports_have_their_rows(spark, sf_small, run):
    counts = dict(jobs.reload_exported_tables(spark, sf_small, run[0]).collect())
    assert set(counts) == set(exports.RELOADED_TABLES)
    assert (counts["feature_importance"], counts["regression_summaries"]) == (10, 13)
    importance = exports.read_csv(spark, exports.table_folder(run[0], "feature_importance"), "feature_importance")
    top = drivers.top_drivers(importance).collect()
    assert [r.rank_position for r in top] == list(range(1, 9)) and all(a.importance >= b.importance for a, b in zip(top, top[1:]))
    summaries = exports.read_csv(spark, exports.table_folder(run[0], "regression_summaries"), "regression_summaries")
    assert drivers.regression_highlights(summaries).count() == 4


def test_page_filters_show_the_view_of_each_choice(spark, run, tmp_path):
    report_page.dashboard_report_build(spark, run[0], str(tmp_path))
    page = (tmp_path / "index.html").read_text()
    data = json.loads(re.search(r"<script type='application/json' id='views'>(.*?)</script>", page)[1])
    tables = exports.reload_tables(spark, run[0], ["dashboard_dataset"])
    view = report_page.build_reports({**tables, **exports.reload_tables(spark, run[0])})["filtered_latest_view"].cache()
    for shown in data["views"]:
        chosen = view
        for column, value in (("segment", shown["segment"]), ("intervention_priority", shown["priority"])):
            chosen = chosen if value == "All" else chosen.where(f"{column} = '{value}'")
        cards = reports.portfolio_kpis(chosen).first()
        assert (shown["merchant_count"], shown["high_priority_merchants"]) == (cards.merchant_count, cards.high_priority_merchants)
        assert shown["median_health"] == pytest.approx(cards.median_health)
        assert all(seller in data["sellers"] for seller in shown["queue"])
    assert all(f"id='{name}'" in page for name in ("segment", "priority"))


def test_payload_lists_every_report(spark, run):
    manifest = exports.read_payload_manifest(spark, run[1])
    assert manifest["months"] == sorted(manifest["months"]) and len(manifest["reports"]) == 5


def test_a_fresh_run_withdraws_the_records_of_earlier_runs(spark, sf_small, tmp_path):
    results, report = f"{tmp_path}/results", f"{tmp_path}/report"
    batch.HealthBatch(spark, sf_small, results, report, QUICK).run(until="interventions")
    stricter = replace(QUICK, thresholds=replace(QUICK.thresholds, high_priority_health=40.0))
    batch.HealthBatch(spark, sf_small, results, report, stricter).run(until="health_scores")
    resumed = batch.HealthBatch(spark, sf_small, results, report, stricter, resume=True)
    resumed.run(until="interventions")
    assert resumed.reused == ["seller_month_metrics", "health_scores"] and resumed.ran == ["segment_merchants", "interventions"]
    other = batch.HealthBatch(spark, sf_small, results, report, QUICK, resume=True)
    other.run(until="health_scores")
    assert other.reused == []

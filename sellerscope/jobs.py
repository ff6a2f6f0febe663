"""Runnable jobs: each takes a SparkSession and the folder holding the raw tables.

A job reads ``<folder>/<table>.parquet`` for the tables it needs, builds its
result through the operators and returns it as a DataFrame (nothing is
collected). Report jobs that need seller segments use a deterministic stand-in
cluster per seller, ``least(floor(latest health_score / 20), 4)``; the batch
job and ``segment_merchants`` use the learned k-means segments.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from sellerscope.operators import approx, asof, drivers, explore, facts, followup, forecast, outreach, reports, scoring, segments, snapshot, trends
from sellerscope.plans.stages import Stages
from sellerscope.sources import audit as audit_ops
from sellerscope.sources import tables as table_ops
from sellerscope.sources.tables import load_tables


def _stages(spark: SparkSession, data_dir: str) -> Stages:
    return Stages.load(spark, data_dir)


# ---------------------------------------------------------------- raw inputs

def load_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_ops.table_counts(load_tables(spark, data_dir))


def parse_order_times(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return table_ops.parse_order_times(t.order_headers).drop("customer_id")


def raw_input_audit(spark: SparkSession, data_dir: str, quarantine_location: str | None = None) -> DataFrame:
    """Failure counts by table and reason; the failing rows go to a quarantine table."""
    from sellerscope.session import work_location

    return audit_ops.raw_input_audit(
        load_tables(spark, data_dir), quarantine_location or work_location(spark, "quarantine")
    )


# ---------------------------------------------------------------- order facts

def order_review_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.order_review_rollup(load_tables(spark, data_dir).order_reviews)


def translate_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return facts.translate_categories(t.products, t.category_translation)


def item_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return facts.item_categories(t.order_items, t.products, t.category_translation)


def order_seller_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.order_seller_rollup(load_tables(spark, data_dir))


def order_delivery_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.order_delivery_features(load_tables(spark, data_dir).order_headers)


def repeat_order_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.repeat_order_sequence(load_tables(spark, data_dir))


def order_seller_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.order_seller_facts(load_tables(spark, data_dir))


# ---------------------------------------------------------------- monthly and scores

def seller_month_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stages(spark, data_dir).monthly


def metric_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stages(spark, data_dir).zscores


def health_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stages(spark, data_dir).scores


def health_scores_as_of_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores as they stood at the time, to test past flags and forecasts fairly."""
    return asof.health_scores_as_of_month(_stages(spark, data_dir).monthly)


def seller_stop_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which sellers will stop selling, and how well that was foreseen before."""
    return forecast.seller_stop_forecast(_stages(spark, data_dir).monthly)


def approx_health_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_health_scores(_stages(spark, data_dir).zscores)


def approx_monthly_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_monthly_buyers(_stages(spark, data_dir).facts)


def approx_median_health_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_median_health_by_month(_stages(spark, data_dir).scores)


def band_mix_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.band_mix_by_month(_stages(spark, data_dir).scores)


def band_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return followup.band_transitions(_stages(spark, data_dir).scores)


def post_flag_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    return followup.post_flag_recovery(_stages(spark, data_dir).scores)


def drop_driver_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.drop_driver_summary(_stages(spark, data_dir).scores)


def headline_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.headline_stats(_stages(spark, data_dir).monthly)


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_trend(_stages(spark, data_dir).scored)


def seller_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of sellers active again N months after their first active month, per first-month cohort."""
    return trends.seller_cohort_retention(_stages(spark, data_dir).monthly)


def category_health_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean health and at-risk share per primary category and month."""
    return trends.category_health_by_month(_stages(spark, data_dir).scored)


def state_health_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean health and at-risk share per seller state and month, to spot weak regions."""
    return trends.state_health_by_month(_stages(spark, data_dir).scored)


def order_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each seller's open and overdue orders at the end of every day."""
    tables = load_tables(spark, data_dir)
    return trends.order_backlog_daily(facts.order_seller_facts(tables), table_ops.parse_order_times(tables.order_headers))


def late_delivery_review_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review outcomes per purchase month and bucket of days delivered late."""
    return trends.late_delivery_review_effect(_stages(spark, data_dir).facts)


# ---------------------------------------------------------------- sellers

class SellerViews:
    """Per-seller stages on top of the scores, with stand-in or learned segments."""

    def __init__(self, stages: Stages, learned: bool = False):
        self.stages = stages
        self.learned = learned
        self._cache: dict[str, DataFrame] = {}

    def _get(self, key, build):
        if key not in self._cache:
            self._cache[key] = build()
        return self._cache[key]

    @property
    def snapshot_metrics(self) -> DataFrame:
        return self._get("snapshot_metrics", lambda: self.stages._keep(snapshot.snapshot_with_metrics(self.stages.scored)))

    @property
    def snapshot(self) -> DataFrame:
        return self._get("snapshot", lambda: self.snapshot_metrics.select(*snapshot.SNAPSHOT_COLUMNS))

    @property
    def actions(self) -> DataFrame:
        return self._get("actions", lambda: snapshot.seller_actions(self.snapshot, self.stages.settings))

    @property
    def features(self) -> DataFrame:
        return self._get("features", lambda: segments.segment_features(self.snapshot_metrics, self.stages.settings))

    @property
    def clusters(self) -> DataFrame:
        if self.learned:
            return self._get("clusters", lambda: self.stages._keep(
                segments.learned_clusters(self.features, self.snapshot, self.stages.settings)))
        return self._get("clusters", lambda: segments.stand_in_clusters(self.snapshot))

    @property
    def segments(self) -> DataFrame:
        return self._get("segments", lambda: segments.seller_segments(self.snapshot, self.clusters, self.stages.settings))

    @property
    def dashboard(self) -> DataFrame:
        return self._get("dashboard", lambda: segments.dashboard_dataset(
            scoring.with_month_text(self.stages.scored) if "order_month_str" not in self.stages.scored.columns
            else self.stages.scored, self.snapshot, self.actions, self.segments, self.stages.settings))

    def view(self, segment: str = "All", priority: str = "All") -> DataFrame:
        return segments.latest_view(self.snapshot, self.segments, self.stages.settings, segment, priority)


def _sellers(spark: SparkSession, data_dir: str, learned: bool = False) -> SellerViews:
    return SellerViews(_stages(spark, data_dir), learned)


def merchant_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return _sellers(spark, data_dir).snapshot


def weakest_sellers_latest(spark: SparkSession, data_dir: str, k: int = 30) -> DataFrame:
    return snapshot.weakest_sellers_latest(_sellers(spark, data_dir).snapshot, k)


def seller_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _sellers(spark, data_dir).actions


def lapsed_sellers(spark: SparkSession, data_dir: str, min_idle_months: int = 3) -> DataFrame:
    """Reactivation list of sellers without recent sales."""
    return outreach.lapsed_sellers(_sellers(spark, data_dir).snapshot, min_idle_months)


def winback_buyers(spark: SparkSession, data_dir: str, min_idle_days: int = 90) -> DataFrame:
    """Contact list of each seller's buyers who have gone quiet."""
    v = _sellers(spark, data_dir)
    return outreach.winback_buyers(facts.unnumbered_facts(v.stages.tables), v.actions, min_idle_days)


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products bought in the same order, for merchandising offers."""
    return outreach.bought_together(load_tables(spark, data_dir).order_items)


def shipping_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether a seller's late deliveries come from late hand-over or from the carrier."""
    tables = load_tables(spark, data_dir)
    times = table_ops.parse_order_times(tables.order_headers)
    return outreach.shipping_diagnostics(facts.order_seller_facts(tables), times, tables.order_items)


def product_review_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products behind a seller's bad reviews, apart from late delivery."""
    tables = load_tables(spark, data_dir)
    lines = facts.item_categories(tables.order_items, tables.products, tables.category_translation)
    listings = spark.read.parquet(table_ops.table_path(data_dir, "products"))
    return outreach.product_review_audit(lines, facts.order_seller_facts(tables), listings)


def buyers_lost_to_delays(spark: SparkSession, data_dir: str, return_days: int = 180) -> DataFrame:
    """Returning buyers that late first deliveries cost each seller."""
    purchases = facts.with_repeat_sequence(facts.unnumbered_facts(load_tables(spark, data_dir)))
    return outreach.buyers_lost_to_delays(purchases, return_days)


def intervention_briefs(spark: SparkSession, data_dir: str) -> DataFrame:
    """What to offer every flagged seller, and where it trails healthy sellers of its category."""
    v = _sellers(spark, data_dir)
    return outreach.intervention_briefs(v.snapshot, v.actions, v.stages.monthly, v.stages.zscores)


def segment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _sellers(spark, data_dir).features


def segment_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    v = _sellers(spark, data_dir, learned=True)
    return segments.segment_merchants(v.snapshot, v.actions, v.segments)


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    v = _sellers(spark, data_dir)
    return segments.cluster_profiles(v.snapshot, v.clusters)


def segment_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    v = _sellers(spark, data_dir)
    return segments.segment_labels(segments.cluster_profiles(v.snapshot, v.clusters))


def dashboard_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    return _sellers(spark, data_dir).dashboard


def interventions(spark: SparkSession, data_dir: str) -> DataFrame:
    v = _sellers(spark, data_dir)
    return segments.interventions(v.snapshot, v.actions, v.segments)


def filtered_latest_view(spark: SparkSession, data_dir: str, segment: str = "All", priority: str = "All") -> DataFrame:
    return _sellers(spark, data_dir).view(segment, priority)


def monthly_segment_trend(spark: SparkSession, data_dir: str, segment: str = "All") -> DataFrame:
    return reports.monthly_segment_trend(_sellers(spark, data_dir).dashboard, segment)


def portfolio_kpis(spark: SparkSession, data_dir: str, segment: str = "All", priority: str = "All") -> DataFrame:
    return reports.portfolio_kpis(_sellers(spark, data_dir).view(segment, priority))


def segment_mix(spark: SparkSession, data_dir: str, segment: str = "All", priority: str = "All") -> DataFrame:
    return reports.segment_mix(_sellers(spark, data_dir).view(segment, priority))


def driver_mix(spark: SparkSession, data_dir: str, segment: str = "All", priority: str = "All") -> DataFrame:
    return reports.driver_mix(_sellers(spark, data_dir).view(segment, priority))


def component_averages(spark: SparkSession, data_dir: str, segment: str = "All", priority: str = "All") -> DataFrame:
    return reports.component_averages(_sellers(spark, data_dir).view(segment, priority))


def filter_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.filter_domains(_sellers(spark, data_dir).dashboard)


def intervention_queue(spark: SparkSession, data_dir: str, segment: str = "All", priority: str = "All") -> DataFrame:
    return reports.intervention_queue(_sellers(spark, data_dir).view(segment, priority))


def report_filter_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report page's figures for every choice of its segment and priority filters."""
    return reports.report_filter_views(_sellers(spark, data_dir).view())


def risk_overview(spark: SparkSession, data_dir: str, month: str = "All", segment: str = "All", state: str = "All",
                  category: str = "All") -> DataFrame:
    return reports.risk_overview(_sellers(spark, data_dir).dashboard, month, segment, state, category)


# ---------------------------------------------------------------- drivers

def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return drivers.feature_importance(_stages(spark, data_dir).scored)


def top_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return drivers.top_drivers(feature_importance(spark, data_dir))


def top_category_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    return drivers.top_category_bucket(_stages(spark, data_dir).monthly)


def regression_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return drivers.regression_sample(_stages(spark, data_dir).scored)


def regression_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return drivers.regression_summaries(drivers.regression_sample(_stages(spark, data_dir).scored))


def regression_highlights(spark: SparkSession, data_dir: str) -> DataFrame:
    return drivers.regression_highlights(regression_summaries(spark, data_dir))


# ---------------------------------------------------------------- exploration

def _item_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.item_facts(load_tables(spark, data_dir))


def item_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _item_facts(spark, data_dir)


def item_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.item_features(_item_facts(spark, data_dir)).select(
        "order_id", "order_item_id", "review_id", "seller_id", "order_month", "delivery_delay", "good_review",
        "review_score", "log_price",
    )


def item_monthly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.item_monthly_metrics(explore.item_features(_item_facts(spark, data_dir)))


def repeat_customer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.repeat_customer_orders(_item_facts(spark, data_dir))


def lifetime_repeat_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _item_facts(spark, data_dir)
    return explore.lifetime_repeat_rate(f, explore.repeat_customer_orders(f))


def item_good_review_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.item_good_review_rate(explore.item_features(_item_facts(spark, data_dir)))


def repeat_customer_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.repeat_customer_share(_item_facts(spark, data_dir))


def _health_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    from sellerscope.session import cut

    return cut(explore.item_health_monthly(_item_facts(spark, data_dir)))


def item_health_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return _health_monthly(spark, data_dir)


def top_bottom_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.top_bottom_merchants(_health_monthly(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.correlation_matrix(_health_monthly(spark, data_dir))


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.describe_columns(_health_monthly(spark, data_dir))


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    names = ("order_headers", "order_items", "order_reviews", "buyers", "merchants")
    stored = {n: spark.read.parquet(table_ops.table_path(data_dir, n)) for n in names}
    return explore.table_shapes(stored, _item_facts(spark, data_dir))


# ---------------------------------------------------------------- batch, exports and reports

def result_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The seven result tables from one set of shared stages; all name a seller's learned segment."""
    stages = _stages(spark, data_dir)
    v = SellerViews(stages, learned=True)
    scored = stages.scored
    # The forest learns while the sellers are clustered in many short steps.
    with ThreadPoolExecutor(max_workers=1) as pool:
        forest = pool.submit(drivers.feature_importance, scored)
        merchants = segments.segment_merchants(v.snapshot, v.actions, v.segments)
        summaries = drivers.regression_summaries(drivers.regression_sample(scored))
        importance = forest.result()
    return {
        "seller_month_metrics": stages.monthly,
        "health_scores": stages.scores,
        "segment_merchants": merchants,
        "feature_importance": importance,
        "regression_summaries": summaries,
        "dashboard_dataset": v.dashboard,
        "interventions": segments.interventions(v.snapshot, v.actions, v.segments),
    }


def export_result_tables(spark: SparkSession, data_dir: str, result_location: str | None = None) -> DataFrame:
    from sellerscope.session import work_location
    from sellerscope.sources import exports

    location = result_location or work_location(spark, "results")
    return exports.export_tables(result_tables(spark, data_dir), location)


def reload_exported_tables(spark: SparkSession, data_dir: str, result_location: str | None = None) -> DataFrame:
    """Export the result tables (unless a folder of exports is given), then read them back typed."""
    from sellerscope.session import work_location
    from sellerscope.sources import exports

    if result_location is None:
        result_location = work_location(spark, "results")
        exports.export_tables(result_tables(spark, data_dir), result_location)
    return exports.reload_counts(spark, result_location)


def seller_health_batch(spark: SparkSession, data_dir: str, result_location: str | None = None,
                        report_location: str | None = None) -> DataFrame:
    from sellerscope.plans import batch
    from sellerscope.session import work_location

    return batch.seller_health_batch(
        spark, data_dir, result_location or work_location(spark, "results"),
        report_location or work_location(spark, "reports"),
    )


def export_report_json(spark: SparkSession, data_dir: str, report_location: str | None = None) -> DataFrame:
    """The report payload on learned segments, written by a batch run."""
    from sellerscope.plans import batch
    from sellerscope.session import work_location

    results = work_location(spark, "results")
    report = report_location or work_location(spark, "reports")
    run = batch.HealthBatch(spark, data_dir, results, report)
    run.run()
    from sellerscope.sources import exports

    manifest = exports.read_payload_manifest(spark, report)
    rows = [(name, int(info["record_count"])) for name, info in manifest["reports"].items()]
    return exports.counts_frame(spark, rows, "report_name", "record_count")


def dashboard_report_build(spark: SparkSession, data_dir: str, result_location: str | None = None,
                           report_location: str | None = None) -> DataFrame:
    """Batch run (unless exports are given), then the analysts' page from the reloaded exports."""
    from sellerscope.plans import batch, report_page
    from sellerscope.session import work_location

    if result_location is None:
        result_location = work_location(spark, "results")
        batch.HealthBatch(spark, data_dir, result_location, work_location(spark, "reports")).run(
            until="regression_summaries"
        )
    return report_page.dashboard_report_build(spark, result_location, report_location or work_location(spark, "page"))

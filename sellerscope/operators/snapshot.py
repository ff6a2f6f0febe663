"""Per-seller views: latest snapshot with lifetime totals, actions and the weakest sellers.

The latest month is taken with ``max_by`` inside the same aggregation as the
lifetime totals: one shuffle on seller_id with map-side partial aggregation, no
sort of a seller's history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sellerscope.config import DEFAULT, Settings
from sellerscope.functions.columns import money, money_total

LATEST_COLUMNS = (
    "order_month",
    "seller_state",
    "seller_city",
    "primary_category",
    "gmv",
    "order_count",
    "fulfillment_score",
    "satisfaction_score",
    "retention_score",
    "growth_score",
    "health_score",
    "health_score_delta",
    "health_band",
    "dominant_issue",
)
# Latest-month metrics that segmentation also needs.
LATEST_EXTRA = ("avg_late_days", "avg_review_score", "repeat_order_rate", "gmv_momentum")

SNAPSHOT_COLUMNS = (
    "seller_id",
    *LATEST_COLUMNS,
    "active_months",
    "lifetime_gmv",
    "lifetime_orders",
    "avg_health_score",
    "avg_monthly_gmv",
    "lifetime_gmv_log",
)


def snapshot_with_metrics(scored: DataFrame) -> DataFrame:
    """Snapshot plus the latest month's late days, review score, repeat rate and momentum."""
    latest = F.max_by(F.struct(*LATEST_COLUMNS, *LATEST_EXTRA), "order_month").alias("latest")
    agg = scored.groupBy("seller_id").agg(
        latest,
        F.count(F.lit(1)).cast("bigint").alias("active_months"),
        money_total("gmv").alias("lifetime_gmv"),
        F.sum("order_count").cast("bigint").alias("lifetime_orders"),
        F.avg("health_score").alias("avg_health_score"),
        (F.sum(money("gmv")).cast("double") / F.count("gmv")).alias("avg_monthly_gmv"),
    )
    return agg.select(
        "seller_id",
        "latest.*",
        "active_months",
        "lifetime_gmv",
        "lifetime_orders",
        "avg_health_score",
        "avg_monthly_gmv",
        F.log1p("lifetime_gmv").alias("lifetime_gmv_log"),
    )


def merchant_snapshot(scored: DataFrame) -> DataFrame:
    return snapshot_with_metrics(scored).select(*SNAPSHOT_COLUMNS)


def recommended_action(health, issue, settings: Settings = DEFAULT):
    """'nurture' at health >= 75, else the weakest component's playbook ('growth' if unknown)."""
    t = settings.thresholds
    health = F.col(health) if isinstance(health, str) else health
    issue = F.col(issue) if isinstance(issue, str) else issue
    return F.when(health >= F.lit(t.nurture_min_health), F.lit("nurture")).otherwise(
        F.coalesce(issue, F.lit("growth"))
    )


def intervention_priority(health, delta, settings: Settings = DEFAULT):
    """High, Medium or Low from the score and its change; a NULL never triggers a rule."""
    t = settings.thresholds
    health = F.col(health) if isinstance(health, str) else health
    delta = F.col(delta) if isinstance(delta, str) else delta
    high = F.coalesce(health < F.lit(t.high_priority_health), F.lit(False)) | F.coalesce(
        delta <= F.lit(t.high_priority_delta), F.lit(False)
    )
    medium = F.coalesce(health < F.lit(t.medium_priority_health), F.lit(False)) | F.coalesce(
        delta <= F.lit(t.medium_priority_delta), F.lit(False)
    )
    return F.when(high, F.lit("High")).when(medium, F.lit("Medium")).otherwise(F.lit("Low"))


def seller_actions(snapshot: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Playbook and intervention priority of each seller from its latest month."""
    return snapshot.select(
        "seller_id",
        "health_score",
        "health_score_delta",
        "dominant_issue",
        recommended_action("health_score", "dominant_issue", settings).alias("recommended_action"),
        intervention_priority("health_score", "health_score_delta", settings).alias("intervention_priority"),
    )


def weakest_sellers_latest(snapshot: DataFrame, k: int = 30) -> DataFrame:
    """The k sellers with the lowest latest health score (ties by seller_id)."""
    top = snapshot.orderBy(F.col("health_score").asc_nulls_last(), F.col("seller_id").asc()).limit(k)
    # Only k rows reach this single-partition window.
    w = Window.orderBy(F.col("health_score").asc_nulls_last(), F.col("seller_id").asc())
    return top.select(
        F.row_number().over(w).cast("bigint").alias("rank_position"),
        "seller_id",
        "order_month",
        "health_score",
        "health_band",
        "dominant_issue",
        "fulfillment_score",
        "satisfaction_score",
        "retention_score",
        "growth_score",
    )

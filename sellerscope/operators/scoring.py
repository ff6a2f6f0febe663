"""Health scoring: metric z-scores, components, percentile scores, bands and drivers.

The population of every statistic is all seller-months of all history, so a score
is a batch result: the medians, moments and ranks are each one distributed pass
over the (checkpointed) seller-month table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sellerscope.config import COMPONENTS, DEFAULT, HEALTH_METRICS, Settings
from sellerscope.functions.columns import first_by_order, health_band, month_text, rounded
from sellerscope.functions.stats import rank_percentiles, standardize

Z_COLUMNS = tuple(f"{m}_z" for m in HEALTH_METRICS)
SCORE_COLUMNS = tuple(f"{c}_score" for c in (*COMPONENTS, "health"))

SCORED_COLUMNS = (
    "seller_id",
    "order_month",
    "health_z",
    "fulfillment_score",
    "satisfaction_score",
    "retention_score",
    "growth_score",
    "health_score",
    "fulfillment_score_delta",
    "satisfaction_score_delta",
    "retention_score_delta",
    "growth_score_delta",
    "health_score_delta",
    "health_band",
    "dominant_issue",
    "health_drop_driver",
)


def metric_zscores(monthly: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Eight median-imputed population z-scores per seller-month; late days negated."""
    base = monthly.select("seller_id", "order_month", *HEALTH_METRICS)
    z = standardize(base, list(HEALTH_METRICS), negate=settings.weights.negated)
    return z.select("seller_id", "order_month", *Z_COLUMNS)


def component_zscores(zscores: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Weighted sums of metric z-scores into the four components and health."""
    out = zscores
    for component, parts in settings.weights.components:
        expr = None
        for col, weight in parts:
            term = F.lit(weight) * F.col(col)
            expr = term if expr is None else expr + term
        out = out.withColumn(f"{component}_z", expr)
    health = None
    for component, weight in settings.weights.health:
        term = F.lit(weight) * F.col(f"{component}_z")
        health = term if health is None else health + term
    return out.withColumn("health_z", health)


def percentile_scores(components: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Exact average-rank percentile of each component z rounded to 9 decimals."""
    digits = settings.thresholds.rank_decimals
    names = (*COMPONENTS, "health")
    keyed = components
    for c in names:
        keyed = keyed.withColumn(f"{c}_rank_key", rounded(f"{c}_z", digits))
    scored = rank_percentiles(keyed, ["seller_id", "order_month"], {f"{c}_score": f"{c}_rank_key" for c in names})
    return scored.drop(*[f"{c}_rank_key" for c in names])


def add_labels(scored: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Band, weakest component and drop driver from the scores and their deltas."""
    t = settings.thresholds
    driver = first_by_order([f"{c}_score_delta" for c in COMPONENTS], list(COMPONENTS))
    return (
        scored.withColumn("health_band", health_band("health_score", t.bands, t.top_band))
        .withColumn("dominant_issue", first_by_order([f"{c}_score" for c in COMPONENTS], list(COMPONENTS)))
        .withColumn("health_drop_driver", F.when(F.col("health_score_delta") < 0, driver).otherwise(F.lit("no_decline")))
    )


def add_deltas_and_labels(scored: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Score change since the previous active month, band, weakest component, drop driver."""
    w = Window.partitionBy("seller_id").orderBy("order_month")
    out = scored
    for c in (*COMPONENTS, "health"):
        change = F.col(f"{c}_score") - F.lag(f"{c}_score").over(w)
        out = out.withColumn(f"{c}_score_delta", rounded(change, settings.thresholds.rank_decimals))
    return add_labels(out, settings)


def health_scores(monthly: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Every seller-month scored 0-100 on the four components and overall health."""
    comps = component_zscores(metric_zscores(monthly, settings), settings)
    scored = percentile_scores(comps, settings)
    return add_deltas_and_labels(scored, settings).select(*SCORED_COLUMNS)


def scored_months(monthly: DataFrame, scores: DataFrame) -> DataFrame:
    """Seller-month metrics joined to their scores (both keyed by seller and month)."""
    return monthly.join(scores, ["seller_id", "order_month"])


def with_month_text(df: DataFrame) -> DataFrame:
    return df.withColumn("order_month_str", month_text("order_month"))

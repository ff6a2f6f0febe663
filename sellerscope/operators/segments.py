"""Seller segmentation: features, k-means clusters, profiles, labels and per-seller views."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sellerscope.config import DEFAULT, Settings
from sellerscope.functions.stats import exact_quantiles, standardize
from sellerscope.operators.snapshot import intervention_priority, recommended_action
from sellerscope.session import cut

FEATURE_Z = tuple(f"{f}_z" for f in DEFAULT.segments.features)


def segment_features(snapshot_metrics: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Twelve median-imputed population z-scores per seller."""
    feats = list(settings.segments.features)
    base = snapshot_metrics.select("seller_id", *[F.col(f).cast("double").alias(f) for f in feats])
    z = standardize(base, feats)
    return z.select("seller_id", *[f"{f}_z" for f in feats])


def stand_in_clusters(snapshot: DataFrame) -> DataFrame:
    """A deterministic cluster per seller from its latest score: least(floor(score / 20), 4)."""
    return snapshot.select(
        "seller_id", F.least(F.floor(F.col("health_score") / 20), F.lit(4)).cast("bigint").alias("cluster_id")
    )


def cluster_count(sellers: int, settings: Settings = DEFAULT, n_clusters: int | None = None) -> int:
    s = settings.segments
    n_clusters = s.n_clusters if n_clusters is None else n_clusters
    if sellers < 2:
        raise ValueError(f"segmentation needs at least two sellers, got {sellers}")
    return min(n_clusters, max(2, sellers // s.sellers_per_cluster))


def learned_clusters(features: DataFrame, snapshot: DataFrame, settings: Settings = DEFAULT,
                     n_clusters: int | None = None) -> DataFrame:
    """K-means on the standardised features, best of several seeded starts.

    Runs Lloyd iterations to convergence (tolerance 0), so each seller ends in the
    cluster whose mean is nearest. Clusters are numbered 0..k-1 by ascending mean
    latest health score.
    """
    s = settings.segments
    cols = [c for c in features.columns if c.endswith("_z")]
    vectors = VectorAssembler(inputCols=cols, outputCol="features").transform(features).select(
        "seller_id", "features"
    )
    vectors = cut(vectors)
    k = cluster_count(vectors.count(), settings, n_clusters)
    def fit(attempt: int):
        model = KMeans(k=k, seed=s.seed + attempt, maxIter=s.max_iter, tol=0.0, featuresCol="features",
                       predictionCol="raw_cluster").fit(vectors)
        return model.summary.trainingCost, attempt, model

    with ThreadPoolExecutor(max_workers=max(1, s.parallel_starts)) as pool:
        fits = list(pool.map(fit, range(s.restarts)))
    # Lowest within-cluster sum of squares; the earliest start wins a tie.
    best = min(fits, key=lambda f: (f[0], f[1]))[2]
    assigned = best.transform(vectors).select("seller_id", "raw_cluster")
    order = (
        assigned.join(snapshot.select("seller_id", "health_score"), "seller_id")
        .groupBy("raw_cluster")
        .agg(F.avg("health_score").alias("mean_health"))
    )
    # At most k rows: a single small window and a proven-small broadcast.
    order = order.withColumn(
        "cluster_id", (F.row_number().over(Window.orderBy("mean_health", "raw_cluster")) - 1).cast("bigint")
    )
    return assigned.join(F.broadcast(order.select("raw_cluster", "cluster_id")), "raw_cluster").select(
        "seller_id", "cluster_id"
    )


def cluster_profiles(snapshot: DataFrame, clusters: DataFrame) -> DataFrame:
    """Per cluster: size, mean latest scores, median lifetime value and the overall median."""
    members = snapshot.join(clusters, "seller_id")
    means = members.groupBy("cluster_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("seller_count"),
        *[F.avg(c).alias(c) for c in (
            "fulfillment_score", "satisfaction_score", "retention_score", "growth_score", "health_score")],
    )
    medians = exact_quantiles(members, "lifetime_gmv", [0.5], ["cluster_id"], ["median_lifetime_gmv"]).drop("n")
    overall = exact_quantiles(snapshot, "lifetime_gmv", [0.5], [], ["overall_median_lifetime_gmv"]).drop("n")
    return (
        means.join(medians, "cluster_id", "left")
        .join(F.broadcast(overall), F.lit(True), "left")
        .select(
            "cluster_id",
            "seller_count",
            "fulfillment_score",
            "satisfaction_score",
            "retention_score",
            "growth_score",
            "health_score",
            "median_lifetime_gmv",
            "overall_median_lifetime_gmv",
        )
    )


def segment_labels(profiles: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """First-match business label of each cluster profile."""
    s = settings.segments
    label = (
        F.when(
            (F.col("health_score") >= s.champions_health)
            & (F.col("median_lifetime_gmv") >= F.col("overall_median_lifetime_gmv")),
            F.lit("Champions"),
        )
        .when((F.col("growth_score") >= s.rising_growth) & (F.col("health_score") >= s.rising_health),
              F.lit("Rising Stars"))
        .when(F.col("fulfillment_score") <= s.logistics_fulfillment, F.lit("Logistics Issue"))
        .when(F.col("satisfaction_score") <= s.review_satisfaction, F.lit("Review Risk"))
        .when(F.col("health_score") <= s.at_risk_health, F.lit("At-Risk"))
        .otherwise(F.lit("Stable Core"))
    )
    return profiles.select("cluster_id", label.alias("segment"))


def seller_segments(snapshot: DataFrame, clusters: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """(seller_id, cluster_id, segment) from a cluster assignment."""
    labels = segment_labels(cluster_profiles(snapshot, clusters), settings)
    # One row per cluster: a proven-small broadcast.
    return clusters.join(F.broadcast(labels), "cluster_id", "left").select("seller_id", "cluster_id", "segment")


def segment_merchants(snapshot: DataFrame, actions: DataFrame, segments: DataFrame) -> DataFrame:
    """One row per seller: cluster, segment, latest health, playbook and priority."""
    return segments.join(actions, "seller_id").select(
        "seller_id", "cluster_id", "segment", "health_score", "recommended_action", "intervention_priority"
    )


def dashboard_dataset(scored: DataFrame, snapshot: DataFrame, actions: DataFrame, segments: DataFrame,
                      settings: Settings = DEFAULT) -> DataFrame:
    """Every scored seller-month with the seller's latest segment and actions, and its own."""
    per_seller = (
        snapshot.select("seller_id", "active_months", "lifetime_gmv", "lifetime_orders")
        .join(segments, "seller_id", "left")
        .join(
            actions.select(
                "seller_id",
                F.col("recommended_action").alias("latest_recommended_action"),
                F.col("intervention_priority").alias("latest_intervention_priority"),
            ),
            "seller_id",
            "left",
        )
    )
    rows = scored.select(
        "seller_id", "order_month", "order_month_str", "seller_state", "primary_category", "gmv",
        "order_count", "avg_review_score", "on_time_rate", "fulfillment_score", "satisfaction_score",
        "retention_score", "growth_score", "health_score", "health_score_delta", "health_band",
        "dominant_issue", "health_drop_driver",
    )
    return rows.join(per_seller, "seller_id", "left").select(
        "seller_id", "order_month", "order_month_str", "seller_state", "primary_category", "gmv",
        "order_count", "avg_review_score", "on_time_rate", "fulfillment_score", "satisfaction_score",
        "retention_score", "growth_score", "health_score", "health_score_delta", "health_band",
        "dominant_issue", "health_drop_driver", "cluster_id", "segment", "latest_recommended_action",
        "latest_intervention_priority", "active_months", "lifetime_gmv", "lifetime_orders",
        recommended_action("health_score", "dominant_issue", settings).alias("recommended_action"),
        intervention_priority("health_score", "health_score_delta", settings).alias("intervention_priority"),
    )


def interventions(snapshot: DataFrame, actions: DataFrame, segments: DataFrame) -> DataFrame:
    """Every seller with location, segment, latest health, playbook, priority and lifetime value."""
    return (
        snapshot.join(segments.select("seller_id", "segment"), "seller_id", "left")
        .join(actions.select("seller_id", "recommended_action", "intervention_priority"), "seller_id", "left")
        .select(
            "seller_id", "seller_state", "seller_city", "segment", "health_score", "health_band",
            "dominant_issue", "recommended_action", "intervention_priority", "lifetime_gmv", "lifetime_orders",
        )
    )


VIEW_COLUMNS = (
    "seller_id", "seller_state", "primary_category", "segment", "health_score", "health_band",
    "fulfillment_score", "satisfaction_score", "retention_score", "growth_score", "dominant_issue",
    "intervention_priority", "recommended_action", "gmv", "order_count", "lifetime_gmv", "lifetime_orders",
)


def filtered_latest_view(dashboard: DataFrame, segment: str = "All", priority: str = "All") -> DataFrame:
    """Each seller's latest dashboard row, kept if it passes the segment and priority filters."""
    latest = dashboard.groupBy("seller_id").agg(
        F.max_by(F.struct(*[c for c in VIEW_COLUMNS if c != "seller_id"]), "order_month").alias("r")
    ).select("seller_id", "r.*")
    return _passing(latest, segment, priority)


def latest_view(snapshot: DataFrame, segments: DataFrame, settings: Settings = DEFAULT, segment: str = "All",
                priority: str = "All") -> DataFrame:
    """The same rows as ``filtered_latest_view``, from the snapshot, which holds each seller's latest month."""
    rows = snapshot.join(segments.select("seller_id", "segment"), "seller_id", "left").select(
        "*",
        recommended_action("health_score", "dominant_issue", settings).alias("recommended_action"),
        intervention_priority("health_score", "health_score_delta", settings).alias("intervention_priority"),
    )
    return _passing(rows, segment, priority)


def _passing(latest: DataFrame, segment: str, priority: str) -> DataFrame:
    if segment != "All":
        latest = latest.where(F.col("segment") == F.lit(segment))
    if priority != "All":
        latest = latest.where(F.col("intervention_priority") == F.lit(priority))
    return latest.select(*VIEW_COLUMNS)

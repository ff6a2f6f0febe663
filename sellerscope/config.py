"""Settings of the seller-health jobs: weights, thresholds, playbooks and model sizes.

Every job reads its constants from a frozen config so that a team can change a
weight or a threshold in one place; the defaults below are the product's rules.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# The four score components, in the order used to break ties between them.
COMPONENTS = ("fulfillment", "satisfaction", "retention", "growth")

# The eight seller-month metrics that are standardised into health z-scores.
HEALTH_METRICS = (
    "delivered_rate",
    "on_time_rate",
    "avg_late_days",
    "avg_review_score",
    "good_review_rate",
    "repeat_order_rate",
    "gmv_momentum",
    "order_momentum",
)


@dataclass(frozen=True)
class ScoreWeights:
    """Weights of z-scores in each component, and of components in health."""

    # component -> ((metric z column, weight), ...)
    components: tuple = (
        ("fulfillment", (("delivered_rate_z", 0.35), ("on_time_rate_z", 0.35), ("avg_late_days_z", 0.30))),
        ("satisfaction", (("avg_review_score_z", 0.60), ("good_review_rate_z", 0.40))),
        ("retention", (("repeat_order_rate_z", 1.0),)),
        ("growth", (("gmv_momentum_z", 0.70), ("order_momentum_z", 0.30))),
    )
    health: tuple = (("fulfillment", 0.30), ("satisfaction", 0.30), ("retention", 0.20), ("growth", 0.20))
    # Metrics where a larger value is worse; their z-score is negated.
    negated: tuple = ("avg_late_days",)


@dataclass(frozen=True)
class Thresholds:
    """Boundaries of health bands, priorities and delivery clipping."""

    # Upper bounds (inclusive) of the bands; anything above the last is the last label.
    bands: tuple = ((25.0, "At-Risk"), (50.0, "Watch"), (75.0, "Healthy"))
    top_band: str = "Strong"
    delay_clip: tuple = (-30.0, 60.0)
    momentum_clip: tuple = (-2.0, 2.0)
    review_clip: tuple = (1.0, 5.0)
    good_review_min: float = 4.0
    bad_review_max: float = 2.0
    nurture_min_health: float = 75.0
    high_priority_health: float = 25.0
    high_priority_delta: float = -20.0
    medium_priority_health: float = 50.0
    medium_priority_delta: float = -10.0
    rank_decimals: int = 9


# Playbook of each weakest component, and the one for healthy sellers. The key
# is the value stored in recommended_action; the text is what a report shows.
PLAYBOOKS = {
    "fulfillment": "Tighten shipping: review carrier choice, hand-over times and promised dates.",
    "satisfaction": "Improve product quality and support: audit listings, returns and buyer replies.",
    "retention": "Win buyers back: loyalty offers and follow-up for first-time buyers.",
    "growth": "Grow demand: merchandising, assortment and visibility campaigns.",
    "nurture": "Keep it healthy: light-touch account care and early access to programmes.",
}


@dataclass(frozen=True)
class SegmentSettings:
    """Seller segmentation: cluster count, restarts and labelling rules."""

    n_clusters: int = 5
    sellers_per_cluster: int = 50
    restarts: int = 20
    seed: int = 42
    max_iter: int = 300
    # Seeded starts fitted at the same time (concurrent Spark jobs).
    parallel_starts: int = 4
    features: tuple = (
        "fulfillment_score",
        "satisfaction_score",
        "retention_score",
        "growth_score",
        "health_score",
        "lifetime_gmv_log",
        "active_months",
        "lifetime_orders",
        "avg_late_days",
        "avg_review_score",
        "repeat_order_rate",
        "gmv_momentum",
    )
    champions_health: float = 70.0
    rising_growth: float = 65.0
    rising_health: float = 55.0
    logistics_fulfillment: float = 40.0
    review_satisfaction: float = 40.0
    at_risk_health: float = 40.0


@dataclass(frozen=True)
class ForestSettings:
    """Random forest that ranks the drivers of the health score."""

    num_trees: int = 300
    min_rows_per_leaf: int = 20
    seed: int = 42
    max_depth: int = 30
    # Split candidates per feature.
    max_bins: int = 256
    # Rows that a task holds at once, and rows from which on a node is split by many tasks.
    rows_per_block: int = 250_000
    rows_per_node: int = 500_000
    features: tuple = (
        "delivered_rate",
        "on_time_rate",
        "avg_late_days",
        "avg_review_score",
        "good_review_rate",
        "repeat_order_rate",
        "gmv_momentum",
        "order_momentum",
        "log_gmv",
        "order_count",
    )


@dataclass(frozen=True)
class RegressionSettings:
    """Driver regressions: sample rule, category bucketing and the three models."""

    min_orders: int = 3
    top_categories: int = 10
    other_label: str = "Other"
    # (model name, target, regressors)
    models: tuple = (
        ("H1_review_delay", "avg_review_score", ("avg_late_days",)),
        ("H2_repeat_review_delay", "repeat_order_rate", ("avg_late_days", "avg_review_score")),
        (
            "Health_driver_model",
            "health_score",
            ("avg_late_days", "avg_review_score", "repeat_order_rate", "gmv_momentum"),
        ),
    )
    # control column -> reported term name
    controls: tuple = (("log_gmv_control", "log1p(gmv)"), ("log_orders_control", "log1p(order_count)"))


@dataclass(frozen=True)
class Settings:
    weights: ScoreWeights = field(default_factory=ScoreWeights)
    thresholds: Thresholds = field(default_factory=Thresholds)
    segments: SegmentSettings = field(default_factory=SegmentSettings)
    forest: ForestSettings = field(default_factory=ForestSettings)
    regression: RegressionSettings = field(default_factory=RegressionSettings)


DEFAULT = Settings()

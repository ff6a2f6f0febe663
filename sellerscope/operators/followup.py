"""Month-to-month follow-up of scores: band transitions and recovery after a High flag.

Both use one window per seller over its own active months (a small group per
seller), so neither needs a self-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sellerscope.config import DEFAULT, Settings
from sellerscope.functions.columns import month_text
from sellerscope.operators.snapshot import intervention_priority


def band_transitions(scores: DataFrame) -> DataFrame:
    """Count of sellers moving from the previous month's band to this month's, per month."""
    w = Window.partitionBy("seller_id").orderBy("order_month")
    moves = scores.select(
        month_text("order_month").alias("order_month_str"),
        F.lag("health_band").over(w).alias("from_band"),
        F.col("health_band").alias("to_band"),
        F.lag("order_month").over(w).alias("prev_month"),
    ).where(F.col("prev_month").isNotNull())
    return moves.groupBy("order_month_str", "from_band", "to_band").agg(
        F.count(F.lit(1)).cast("bigint").alias("sellers")
    )


def post_flag_recovery(scores: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Change from each High-priority month to the seller's next active month."""
    w = Window.partitionBy("seller_id").orderBy("order_month")
    nxt = scores.select(
        "seller_id",
        "order_month",
        intervention_priority("health_score", "health_score_delta", settings).alias("priority"),
        F.lead("order_month").over(w).alias("next_order_month"),
        "health_score",
        F.lead("health_score").over(w).alias("next_health_score"),
        *[
            (F.lead(f"{c}_score").over(w) - F.col(f"{c}_score")).alias(f"{c}_change")
            for c in ("fulfillment", "satisfaction", "growth")
        ],
    )
    return nxt.where((F.col("priority") == "High") & F.col("next_order_month").isNotNull()).select(
        "seller_id",
        "order_month",
        "next_order_month",
        "health_score",
        "next_health_score",
        (F.col("next_health_score") - F.col("health_score")).alias("health_change"),
        "fulfillment_change",
        "satisfaction_change",
        "growth_change",
        (F.col("next_health_score") > F.lit(settings.thresholds.high_priority_health)).alias("recovered"),
    )

"""Seller-month metrics: volume, fulfillment, reviews, repeats and momentum.

The aggregation shuffles once on (seller_id, order_month) with map-side partial
aggregation; a hot seller is spread over its months. The momentum window is
partitioned by seller, whose group is only that seller's active months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sellerscope.config import DEFAULT, Settings
from sellerscope.functions.columns import clip, flag_mean, mode_or_unknown, money, money_total, month_text

MONTHLY_COLUMNS = (
    "seller_id",
    "order_month",
    "seller_state",
    "seller_city",
    "primary_category",
    "gmv",
    "order_count",
    "unique_customers",
    "item_count",
    "avg_order_value",
    "avg_freight_value",
    "delivered_rate",
    "on_time_rate",
    "avg_delivery_days",
    "avg_delay_days",
    "avg_late_days",
    "avg_review_score",
    "good_review_rate",
    "bad_review_rate",
    "repeat_order_rate",
    "order_month_str",
    "merchant_age_months",
    "log_gmv",
    "prev_log_gmv",
    "gmv_momentum",
    "log_order_count",
    "prev_log_order_count",
    "order_momentum",
)


def unique_buyers(facts: DataFrame):
    """Distinct non-null buyers of a seller-month.

    With the fact table's first-in-month flag this is a plain count (no second
    shuffle); on any other input it is an exact distinct count.
    """
    if "first_in_month" in facts.columns:
        return F.count_if(F.col("first_in_month")).cast("bigint")
    return F.countDistinct("customer_unique_id").cast("bigint")


def aggregate_seller_months(facts: DataFrame) -> DataFrame:
    """The 18 per seller-month aggregates of the order-seller facts."""
    zero = F.lit(0.0)
    places = [c for c in ("seller_state", "seller_city") if c in facts.columns]
    return facts.groupBy("seller_id", "order_month").agg(
        *(mode_or_unknown(c).alias(c) for c in places),
        mode_or_unknown("primary_category").alias("primary_category"),
        money_total("gmv").alias("gmv"),
        # (order_id, seller_id) is the fact key, so order ids are distinct within a seller-month.
        F.count("order_id").cast("bigint").alias("order_count"),
        unique_buyers(facts).alias("unique_customers"),
        F.coalesce(F.sum("item_count"), F.lit(0)).cast("bigint").alias("item_count"),
        (F.sum(money("gmv")).cast("double") / F.count("gmv")).alias("avg_order_value"),
        (F.sum(money("freight_value")).cast("double") / F.count("freight_value")).alias("avg_freight_value"),
        flag_mean("is_delivered").alias("delivered_rate"),
        F.avg("on_time_delivery").alias("on_time_rate"),
        F.avg("delivery_days").alias("avg_delivery_days"),
        F.coalesce(F.avg("delay_days_clipped"), zero).alias("avg_delay_days"),
        F.coalesce(F.avg("late_days"), zero).alias("avg_late_days"),
        F.avg("review_score").alias("avg_review_score"),
        F.coalesce(F.avg("good_review"), zero).alias("good_review_rate"),
        F.coalesce(F.avg("bad_review"), zero).alias("bad_review_rate"),
        F.coalesce(flag_mean("is_repeat_order"), zero).alias("repeat_order_rate"),
    )


def add_momentum(monthly: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Age, log volumes and clipped change since the seller's previous active month."""
    lo, hi = settings.thresholds.momentum_clip
    w = Window.partitionBy("seller_id").orderBy("order_month")
    out = (
        monthly.withColumn("order_month_str", month_text("order_month"))
        .withColumn("merchant_age_months", F.row_number().over(w).cast("bigint"))
        .withColumn("log_gmv", F.log1p("gmv"))
        .withColumn("prev_log_gmv", F.lag("log_gmv").over(w))
        .withColumn("log_order_count", F.log1p(F.col("order_count").cast("double")))
        .withColumn("prev_log_order_count", F.lag("log_order_count").over(w))
    )
    out = out.withColumn(
        "gmv_momentum", F.coalesce(clip(F.col("log_gmv") - F.col("prev_log_gmv"), lo, hi), F.lit(0.0))
    ).withColumn(
        "order_momentum",
        F.coalesce(clip(F.col("log_order_count") - F.col("prev_log_order_count"), lo, hi), F.lit(0.0)),
    )
    return out.select(*MONTHLY_COLUMNS)


def seller_month_metrics(facts: DataFrame, settings: Settings = DEFAULT, merchants: DataFrame | None = None) -> DataFrame:
    """One row per seller and active month; idle months have no row.

    Facts without the sellers' places get them from ``merchants`` after the aggregation,
    where a large seller has one row per month instead of one per order.
    """
    monthly = aggregate_seller_months(facts)
    if merchants is not None:
        places = merchants.select("seller_id", "seller_state", "seller_city")
        monthly = monthly.join(places, "seller_id", "left").fillna("Unknown", ["seller_state", "seller_city"])
    return add_momentum(monthly, settings)

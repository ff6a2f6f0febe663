"""Longitudinal views: seller cohorts, category health by month, lateness against reviews.

Each view is one partial-plus-final aggregate whose result is bounded by
months x (months, categories or buckets), so the shuffle carries only map-side
partial sums. Windows run either per seller (that seller's active months) or
over the small aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sellerscope.functions.columns import money, money_total, month_text

# Upper bounds (inclusive, in days) of the lateness buckets after "on time".
LATE_BUCKET_EDGES = (3.0, 7.0, 14.0)


def seller_cohort_retention(monthly: DataFrame) -> DataFrame:
    """Share of each first-month cohort active again N months after its first active month.

    A seller joins the cohort of its first month with a valid order month; the
    row for offset 0 holds the whole cohort, so ``retention_rate`` is 1 there.
    """
    active = monthly.where(F.col("order_month").isNotNull()).select(
        "seller_id",
        "order_month",
        F.min("order_month").over(Window.partitionBy("seller_id")).alias("cohort_month"),
    )
    offsets = active.select(
        "seller_id",
        "cohort_month",
        F.months_between("order_month", "cohort_month").cast("int").alias("months_since_first"),
    )
    # (seller_id, order_month) is unique, so rows of a cohort offset are distinct sellers.
    counts = offsets.groupBy("cohort_month", "months_since_first").agg(
        F.count("seller_id").cast("bigint").alias("active_sellers")
    )
    size = F.max(F.when(F.col("months_since_first") == 0, F.col("active_sellers"))).over(
        Window.partitionBy("cohort_month")
    )
    return counts.select(
        month_text("cohort_month").alias("cohort_month_str"),
        "months_since_first",
        size.alias("cohort_sellers"),
        "active_sellers",
        (F.col("active_sellers") / size).alias("retention_rate"),
    )


def category_health_by_month(scored: DataFrame) -> DataFrame:
    """Per month and primary category: sellers, mean health, at-risk count and share, GMV."""
    at_risk = F.count_if(F.col("health_band") == "At-Risk").cast("bigint")
    return scored.groupBy("order_month_str", "primary_category").agg(
        F.count("seller_id").cast("bigint").alias("active_sellers"),
        F.avg("health_score").alias("avg_health"),
        at_risk.alias("at_risk_sellers"),
        (at_risk / F.count("seller_id")).alias("at_risk_share"),
        money_total("gmv").alias("gmv"),
    )


def state_health_by_month(scored: DataFrame) -> DataFrame:
    """Per month and seller state: sellers, mean health and share of sellers at risk."""
    return scored.groupBy("order_month_str", "seller_state").agg(
        F.count("seller_id").cast("bigint").alias("sellers"),
        F.avg("health_score").alias("avg_health"),
        (F.count_if(F.col("health_band") == "At-Risk") / F.count("seller_id")).alias("at_risk_share"),
    )


def late_bucket(late_days, edges=LATE_BUCKET_EDGES):
    """(rank, label) of an order's lateness; rank 0 is an unknown delay, 1 on time."""
    late = F.col(late_days) if isinstance(late_days, str) else late_days
    rank = F.when(late.isNull(), F.lit(0)).when(late <= 0, F.lit(1))
    label = F.when(late.isNull(), F.lit("delay unknown")).when(late <= 0, F.lit("on time"))
    lower = 0.0
    for i, upper in enumerate(edges):
        rank = rank.when(late <= upper, F.lit(i + 2))
        label = label.when(late <= upper, F.lit(f"late {lower:g}-{upper:g} days"))
        lower = upper
    return rank.otherwise(F.lit(len(edges) + 2)), label.otherwise(F.lit(f"late over {lower:g} days"))


def late_delivery_review_effect(facts: DataFrame, edges=LATE_BUCKET_EDGES) -> DataFrame:
    """Per purchase month and lateness bucket: orders, reviewed orders and review outcomes.

    The descriptive month-by-month view of the review model: how the mean
    review score and the good and bad review rates fall as deliveries arrive
    later than estimated.
    """
    rank, label = late_bucket("late_days", edges)
    rows = facts.select(
        month_text("order_month").alias("order_month_str"),
        rank.alias("late_bucket_rank"),
        label.alias("late_bucket"),
        "order_id",
        "review_score",
        "good_review",
        "bad_review",
    )
    return rows.groupBy("order_month_str", "late_bucket_rank", "late_bucket").agg(
        F.count("order_id").cast("bigint").alias("orders"),
        F.count("review_score").cast("bigint").alias("reviewed_orders"),
        F.avg("review_score").alias("avg_review_score"),
        F.avg("good_review").alias("good_review_rate"),
        F.avg("bad_review").alias("bad_review_rate"),
    )


#: States in which an order without a delivery time is no longer waited for.
CLOSED_STATES = ("canceled", "unavailable", "delivered")


def order_backlog_daily(facts: DataFrame, order_times: DataFrame) -> DataFrame:
    """Open orders of each seller at the end of every day, and how many wait for the carrier or are overdue.

    Orders open and close on calendar days, up to the day of the latest purchase. Each order
    adds a few changes, which are summed by seller and day and run up over a seller's days; so
    an order costs the same however long it stays open, and a large seller has one row per day.
    """
    day = lambda c: F.to_date(c)
    rows = facts.select("order_id", "seller_id", "order_status", money("gmv").alias("gmv")).join(
        order_times.select(
            "order_id", day("order_purchase_timestamp").alias("bought"), day("order_delivered_carrier_date").alias("handed"),
            day("order_delivered_customer_date").alias("delivered"), day("order_estimated_delivery_date").alias("promised"),
        ), "order_id",
    )
    after = rows.agg(F.date_add(F.max("bought"), 1).alias("after"))
    waited_for = F.col("delivered").isNotNull() | ~F.coalesce(F.col("order_status").isin(*CLOSED_STATES), F.lit(False))
    # Every interval ends before its second day.
    spans = rows.where(waited_for).crossJoin(F.broadcast(after)).withColumn("closed", F.least(F.coalesce("delivered", "after"), F.col("after"))).where("bought < closed")
    handed = F.least(F.coalesce("handed", "closed"), F.col("closed"))
    due = F.when(F.col("promised") < F.col("closed"), F.greatest("promised", "bought"))
    none = F.lit(0)
    change = lambda at, opened=none, waiting=none, overdue=none, newly=none: F.struct(
        at.alias("day"), opened.alias("open"), waiting.alias("waiting"), overdue.alias("overdue"), newly.alias("newly"), (overdue * F.col("gmv")).alias("gmv")
    )
    one = F.lit(1)
    changes = spans.withColumn("due", due).select("seller_id", "after", F.inline(F.array(
        change(F.col("bought"), one, one), change(F.col("closed"), -one), change(F.greatest(handed, "bought"), waiting=-one),
        change(F.col("due"), overdue=one, newly=one), change(F.when(F.col("due").isNotNull(), F.col("closed")), overdue=-one),
    ))).where("day is not null")
    sums = changes.groupBy("seller_id", "day").agg(F.first("after").alias("after"), *[F.sum(c).alias(c) for c in ("open", "waiting", "overdue", "newly", "gmv")])
    days = Window.partitionBy("seller_id").orderBy("day")
    total = lambda c: F.sum(c).over(days)
    states = sums.select(
        "seller_id", "day", F.coalesce(F.lead("day").over(days), "after").alias("until"), "newly",
        total("open").alias("open_orders"), total("waiting").alias("awaiting_carrier"), total("overdue").alias("overdue_orders"), total("gmv").cast("double").alias("overdue_gmv"),
    ).where("open_orders > 0")
    return states.withColumn("at", F.explode(F.sequence("day", F.date_sub("until", 1)))).select(
        "seller_id", F.col("at").alias("day"), "open_orders", "awaiting_carrier", "overdue_orders",
        F.when(F.col("at") == F.col("day"), F.col("newly")).otherwise(0).alias("newly_overdue"), "overdue_gmv",
    )

"""Report tables for analysts: trends, KPI cards, mixes, queue and risk overview.

Each report is a parameterised DataFrame function over the dashboard dataset or
the scores. Filters are applied after scoring so they never change the
population that the scores were ranked in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sellerscope.config import COMPONENTS
from sellerscope.functions.columns import money_total
from sellerscope.functions.stats import exact_quantiles

ALL = "All"
PRIORITIES = ("High", "Medium", "Low")


def _median_or_zero(df: DataFrame, col: str, name: str) -> DataFrame:
    """One row holding the exact median of a column, 0 when there are no values."""
    med = exact_quantiles(df, col, [0.5], [], [name]).drop("n")
    one = df.sparkSession.range(1).select(F.lit(1).alias("_one"))
    return one.join(F.broadcast(med), F.lit(True), "left").select(F.coalesce(F.col(name), F.lit(0.0)).alias(name))


def monthly_trend(scored: DataFrame) -> DataFrame:
    """Per month: mean and median health, GMV, orders, active and at-risk sellers, review, on-time."""
    agg = scored.groupBy("order_month_str").agg(
        F.avg("health_score").alias("avg_health"),
        money_total("gmv").alias("gmv"),
        F.sum("order_count").cast("bigint").alias("orders"),
        # (seller_id, order_month) is unique, so rows of a month are distinct sellers.
        F.count("seller_id").cast("bigint").alias("active_merchants"),
        F.count_if(F.col("health_band") == "At-Risk").cast("bigint").alias("at_risk_merchants"),
        F.avg("avg_review_score").alias("avg_review_score"),
        F.avg("on_time_rate").alias("on_time_rate"),
    )
    med = exact_quantiles(scored, "health_score", [0.5], ["order_month_str"], ["median_health"]).drop("n")
    return agg.join(med, "order_month_str", "left").select(
        "order_month_str", "avg_health", "median_health", "gmv", "orders", "active_merchants",
        "at_risk_merchants", "avg_review_score", "on_time_rate",
    )


def monthly_segment_trend(dashboard: DataFrame, segment: str = ALL) -> DataFrame:
    rows = dashboard if segment == ALL else dashboard.where(F.col("segment") == F.lit(segment))
    return rows.groupBy("order_month_str", "segment").agg(
        F.avg("health_score").alias("avg_health"),
        F.countDistinct("seller_id").cast("bigint").alias("merchant_months"),
    )


def portfolio_kpis(view: DataFrame) -> DataFrame:
    """Seller count, median health, value at risk (High and Medium) and High count; zeros if empty."""
    at_risk = F.col("intervention_priority").isin("High", "Medium")
    cards = view.agg(
        F.count(F.lit(1)).cast("bigint").alias("merchant_count"),
        money_total(F.when(at_risk, F.col("lifetime_gmv"))).alias("gmv_at_risk"),
        F.count_if(F.col("intervention_priority") == "High").cast("bigint").alias("high_priority_merchants"),
    )
    med = _median_or_zero(view, "health_score", "median_health")
    return cards.crossJoin(F.broadcast(med)).select(
        "merchant_count", "median_health", "gmv_at_risk", "high_priority_merchants"
    )


def segment_mix(view: DataFrame) -> DataFrame:
    return view.groupBy("segment").agg(F.count(F.lit(1)).cast("bigint").alias("merchants"))


def driver_mix(view: DataFrame) -> DataFrame:
    return view.groupBy("dominant_issue").agg(F.count(F.lit(1)).cast("bigint").alias("merchants"))


def component_averages(view: DataFrame) -> DataFrame:
    """Four rows: mean component score over the view, a missing score counting as 0."""
    means = view.agg(*[F.avg(F.coalesce(F.col(f"{c}_score"), F.lit(0.0))).alias(c) for c in COMPONENTS])
    rows = F.array(*[F.struct(F.lit(c).alias("component"), F.coalesce(F.col(c), F.lit(0.0)).alias("average_score"))
                     for c in COMPONENTS])
    return means.select(F.explode(rows).alias("r")).select("r.*")


def filter_domains(dashboard: DataFrame) -> DataFrame:
    """Sorted distinct months and segments, with their 1-based position."""
    months = dashboard.select(F.lit("month").alias("domain"), F.col("order_month_str").alias("value"))
    segs = dashboard.select(F.lit("segment").alias("domain"), F.col("segment").alias("value"))
    values = months.unionByName(segs).where(F.col("value").isNotNull()).distinct()
    # Two window groups, each only as large as its list of distinct values.
    w = Window.partitionBy("domain").orderBy("value")
    return values.select("domain", "value", F.row_number().over(w).cast("bigint").alias("position"))


def _urgency() -> Column:
    """0 for the most urgent priority, and so on; unknown ones come last."""
    return F.coalesce(*[F.when(F.col("intervention_priority") == name, k) for k, name in enumerate(PRIORITIES)], F.lit(len(PRIORITIES)))


def intervention_queue(view: DataFrame, size: int = 30) -> DataFrame:
    """First sellers to contact: High, Medium, Low, then weakest health, then seller_id."""
    rank = _urgency()
    ordering = [F.col("_prio").asc(), F.col("health_score").asc_nulls_last(), F.col("seller_id").asc()]
    ranked = view.withColumn("_prio", rank)
    top = ranked.orderBy(*ordering).limit(size)
    total = view.agg(F.count(F.lit(1)).cast("bigint").alias("view_size"))
    value = F.when(
        F.col("lifetime_gmv").isNull() | (F.col("lifetime_gmv") == 0), F.col("gmv")
    ).otherwise(F.col("lifetime_gmv"))
    # Only `size` rows reach this window.
    w = Window.orderBy(*ordering)
    return top.crossJoin(F.broadcast(total)).select(
        F.row_number().over(w).cast("bigint").alias("queue_position"),
        "seller_id", "segment", "health_score", "dominant_issue", "intervention_priority",
        "recommended_action", value.alias("value_shown"), "view_size",
    )


def report_filter_views(view: DataFrame, queue_size: int = 30) -> DataFrame:
    """Every figure of the filtered seller view, for each choice of segment and priority.

    One row per pair of a segment (or 'All') and a priority (or 'All'), also where no seller
    passes: the cards of ``portfolio_kpis``, the means of ``component_averages``, the counts of
    ``driver_mix`` and the sellers of ``intervention_queue`` in its order. Each seller is
    counted in the four pairs that it passes, so the table is read once.
    """
    pair = ["segment", "priority"]
    passing = view.select(
        *[c for c in view.columns if c != "segment"],
        F.explode(F.array(F.lit(ALL), "segment")).alias("segment"),
    ).select("*", F.explode(F.array(F.lit(ALL), "intervention_priority")).alias("priority"))
    at_risk = F.col("intervention_priority").isin("High", "Medium")
    cards = passing.groupBy(*pair).agg(
        F.count(F.lit(1)).alias("merchant_count"),
        money_total(F.when(at_risk, F.col("lifetime_gmv"))).alias("gmv_at_risk"),
        F.count_if(F.col("intervention_priority") == "High").alias("high_priority_merchants"),
        *[F.avg(F.coalesce(F.col(f"{c}_score"), F.lit(0.0))).alias(f"{c}_average") for c in COMPONENTS],
        *[F.count_if(F.col("dominant_issue") == c).alias(f"{c}_issues") for c in COMPONENTS],
    )
    medians = exact_quantiles(passing, "health_score", [0.5], pair, ["median_health"]).drop("n")
    # Each task passes on only its first sellers of a pair.
    place = F.row_number().over(Window.partitionBy(*pair).orderBy(_urgency(), F.col("health_score").asc_nulls_last(), "seller_id"))
    first = passing.withColumn("place", place).where(F.col("place") <= queue_size)
    queues = first.groupBy(*pair).agg(F.sort_array(F.collect_list(F.struct("place", "seller_id"))).getField("seller_id").alias("queue"))

    segments = view.sparkSession.range(1).select(F.lit(ALL).alias("segment")).union(view.select("segment").where("segment is not null").distinct())
    pairs = segments.select("segment", F.explode(F.array(*map(F.lit, (ALL, *PRIORITIES)))).alias("priority"))
    counts = ("merchant_count", "high_priority_merchants", *[f"{c}_issues" for c in COMPONENTS])
    amounts = ("median_health", "gmv_at_risk", *[f"{c}_average" for c in COMPONENTS])
    # The three tables have one row per pair.
    return pairs.join(cards, pair, "left").join(medians, pair, "left").join(queues, pair, "left").fillna(0, counts).fillna(0.0, amounts).select(
        *pair, "merchant_count", "median_health", "gmv_at_risk", "high_priority_merchants",
        *[f"{c}_average" for c in COMPONENTS], *[f"{c}_issues" for c in COMPONENTS],
        F.coalesce("queue", F.array().cast("array<string>")).alias("queue"),
    )


def risk_overview(dashboard: DataFrame, month: str = ALL, segment: str = ALL, state: str = ALL,
                  category: str = ALL) -> DataFrame:
    """Active and at-risk sellers, median health and value at risk over the filtered rows."""
    rows = dashboard
    for col, val in (("order_month_str", month), ("segment", segment), ("seller_state", state),
                     ("primary_category", category)):
        if val != ALL:
            rows = rows.where(F.col(col) == F.lit(val))
    per_seller = rows.groupBy("seller_id").agg(
        F.max((F.col("health_band") == "At-Risk").cast("int")).alias("at_risk"),
        F.max(F.col("intervention_priority").isin("High", "Medium").cast("int")).alias("flagged"),
        F.first("lifetime_gmv").alias("lifetime_gmv"),
    )
    cards = per_seller.agg(
        F.count(F.lit(1)).cast("bigint").alias("active_merchants"),
        F.coalesce(F.sum("at_risk"), F.lit(0)).cast("bigint").alias("at_risk_merchants"),
        money_total(F.when(F.col("flagged") == 1, F.col("lifetime_gmv"))).alias("gmv_at_risk"),
    )
    med = _median_or_zero(rows, "health_score", "median_health")
    return cards.crossJoin(F.broadcast(med)).select(
        "active_merchants", "at_risk_merchants", "median_health", "gmv_at_risk"
    )


def band_mix_by_month(scores: DataFrame) -> DataFrame:
    from sellerscope.functions.columns import month_text

    return (
        scores.withColumn("order_month_str", month_text("order_month"))
        .groupBy("order_month_str", "health_band")
        .agg(F.countDistinct("seller_id").cast("bigint").alias("sellers"))
    )


def drop_driver_summary(scores: DataFrame) -> DataFrame:
    return scores.groupBy("health_drop_driver").agg(
        F.count(F.lit(1)).cast("bigint").alias("seller_months"),
        *[F.avg(f"{c}_score").alias(f"{c}_score") for c in COMPONENTS],
        F.avg("health_score_delta").alias("avg_health_delta"),
    )


def headline_stats(monthly: DataFrame) -> DataFrame:
    return monthly.agg(
        F.count(F.lit(1)).cast("bigint").alias("seller_months"),
        F.countDistinct("seller_id").cast("bigint").alias("sellers"),
        money_total("gmv").alias("total_gmv"),
        F.avg("repeat_order_rate").alias("mean_repeat_order_rate"),
        F.avg((F.col("repeat_order_rate") > 0).cast("double")).alias("share_with_repeat"),
    )

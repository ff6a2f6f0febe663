"""Lists that account managers act on: lapsed sellers, buyers to win back, product pairs, late
hand-overs, products behind bad reviews, buyers lost to delays, and briefs on flagged sellers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sellerscope.config import DEFAULT, HEALTH_METRICS, PLAYBOOKS, Settings
from sellerscope.functions.columns import days_between, finite, money_total, parse_time, rounded
from sellerscope.functions.stats import exact_quantiles
from sellerscope.session import cut

LAPSED_COLUMNS = (
    "seller_id",
    "order_month",
    "idle_months",
    "seller_state",
    "seller_city",
    "primary_category",
    "fulfillment_score",
    "satisfaction_score",
    "retention_score",
    "growth_score",
    "health_score",
    "health_band",
    "dominant_issue",
    "active_months",
    "lifetime_gmv",
    "lifetime_orders",
)


def lapsed_sellers(snapshot: DataFrame, min_idle_months: int = 3) -> DataFrame:
    """Sellers without sales in the latest months, with their last scores and lifetime value."""
    last = snapshot.agg(F.max("order_month").alias("last_month"))
    idle = F.months_between("last_month", "order_month").cast("bigint")
    return (
        snapshot.crossJoin(F.broadcast(last))
        .withColumn("idle_months", idle)
        .where(F.col("idle_months") >= min_idle_months)
        .select(*LAPSED_COLUMNS)
    )


def winback_buyers(facts: DataFrame, actions: DataFrame, min_idle_days: int = 90) -> DataFrame:
    """Each seller's buyers who have gone quiet, and whether they have bought elsewhere since.

    A buyer is quiet when its last purchase from the seller lies ``min_idle_days`` or more
    before the latest purchase of all. ``facts`` need their purchase times.
    """
    # Kept, as the latest purchase of all is sought in the same rows, those without a buyer included.
    pairs = cut(facts.groupBy("seller_id", "customer_unique_id").agg(
        F.count(F.lit(1)).alias("orders"),
        money_total("gmv").alias("gmv"),
        F.max(F.struct(F.col("order_purchase_timestamp").alias("at"), "order_id", "review_score")).alias("last"),
    ).select("seller_id", "customer_unique_id", "orders", "gmv", "last.at", "last.review_score"))
    newest = pairs.agg(F.max("at").alias("newest"))
    # A purchase later than the buyer's last one here can only be at another seller.
    anywhere = F.max("at").over(Window.partitionBy("customer_unique_id"))
    return (
        pairs.where("customer_unique_id is not null")
        .withColumn("last_anywhere", anywhere)
        .crossJoin(F.broadcast(newest))
        .where(days_between("newest", "at") >= min_idle_days)
        .join(actions.select("seller_id", "recommended_action"), "seller_id", "left")
        .select(
            "seller_id",
            "customer_unique_id",
            "orders",
            "gmv",
            F.col("at").alias("last_purchase"),
            F.col("review_score").alias("last_review_score"),
            (F.col("last_anywhere") > F.col("at")).alias("bought_elsewhere_since"),
            "recommended_action",
        )
    )


def bought_together(order_items: DataFrame) -> DataFrame:
    """Pairs of products that share orders, and how much more often than chance they do.

    Pairs are formed inside each order, from its distinct products.
    """
    baskets = (
        order_items.where("product_id is not null")
        .groupBy("order_id")
        .agg(F.sort_array(F.collect_set("product_id")).alias("products"))
    )
    total = baskets.agg(F.count(F.lit(1)).alias("n"))
    counts = baskets.select(F.explode("products").alias("product")).groupBy("product").agg(F.count(F.lit(1)).alias("orders"))
    together = (
        baskets.where(F.size("products") > 1)
        .select("products", F.posexplode("products").alias("at", "product_a"))
        .select("product_a", F.explode(F.slice("products", F.col("at") + 2, F.size("products"))).alias("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders_together"))
    )
    chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return (
        together.join(counts.select(F.col("product").alias("product_a"), F.col("orders").alias("orders_a")), "product_a")
        .join(counts.select(F.col("product").alias("product_b"), F.col("orders").alias("orders_b")), "product_b")
        .crossJoin(F.broadcast(total))
        .select("product_a", "product_b", "orders_together", "orders_a", "orders_b", (F.col("orders_together") * F.col("n") / chance).alias("lift"))
    )


def shipping_diagnostics(facts: DataFrame, order_times: DataFrame, order_items: DataFrame) -> DataFrame:
    """Per seller and month: whether late deliveries come from late hand-over or from the carrier.

    An order is handed over late when the carrier got it after the latest shipping deadline
    of the seller's lines in it.
    """
    deadlines = order_items.groupBy("order_id", "seller_id").agg(F.max(parse_time("shipping_limit_date")).alias("deadline"))
    handed, late = F.col("order_delivered_carrier_date"), F.col("delay_days") > 0
    after = handed > F.col("deadline")
    return (
        facts.where("is_delivered")
        .select("order_id", "seller_id", "order_month", "delay_days")
        .join(order_times.drop("customer_id", "order_status"), "order_id")
        .join(deadlines, ["order_id", "seller_id"], "left")
        .groupBy("seller_id", "order_month")
        .agg(
            F.count(F.lit(1)).alias("delivered_orders"),
            F.count_if(late).alias("late_orders"),
            F.count_if(late & after).alias("late_by_seller"),
            F.count_if(late & ~after).alias("late_by_carrier"),
            F.count_if(late & after.isNull()).alias("late_unknown"),
            F.avg(days_between(handed, "order_approved_at")).alias("avg_handling_days"),
            F.avg(days_between("order_delivered_customer_date", handed)).alias("avg_transit_days"),
        )
    )


def product_review_audit(lines: DataFrame, facts: DataFrame, products: DataFrame) -> DataFrame:
    """Products with more bad reviews than their category would explain, per seller.

    ``lines`` are order lines with their category, ``facts`` the order-seller facts. An order's
    review counts once for every product that the seller sold in it. ``excess_bad_reviews`` is
    the number above what the category's share of bad reviews predicts for as many reviews;
    bad reviews of orders that came on time cannot be blamed on the delivery. The listing facts
    are what to check first.
    """
    sales = (
        lines.where("product_id is not null")
        .groupBy("order_id", "seller_id", "product_id")
        .agg(F.coalesce(F.max("category"), F.lit("Unknown")).alias("category"))
        .join(facts.select("order_id", "seller_id", "review_score", "bad_review", "on_time_delivery"), ["order_id", "seller_id"])
    )
    bad = F.col("bad_review") == 1
    audited = sales.groupBy("seller_id", "product_id").agg(
        F.max("category").alias("category"),
        F.count(F.lit(1)).alias("orders"),
        F.count("review_score").alias("reviewed_orders"),
        F.avg("review_score").alias("avg_review_score"),
        F.count_if(bad).alias("bad_reviews"),
        F.count_if(bad & (F.col("on_time_delivery") == 1)).alias("bad_reviews_on_time"),
    )
    rates = audited.groupBy("category").agg((F.sum("bad_reviews") / F.nullif(F.sum("reviewed_orders"), F.lit(0))).alias("category_bad_rate"))
    expected = F.coalesce(F.col("reviewed_orders") * F.col("category_bad_rate"), F.lit(0.0))
    return (
        audited.join(rates, "category")
        .join(products.select("product_id", "product_photos_qty", "product_description_length"), "product_id", "left")
        .select(
            "seller_id", "product_id", "category", "orders", "reviewed_orders", "avg_review_score", "bad_reviews", "bad_reviews_on_time",
            "category_bad_rate", (F.col("bad_reviews") - expected).alias("excess_bad_reviews"), "product_photos_qty", "product_description_length",
        )
    )


def buyers_lost_to_delays(facts: DataFrame, return_days: int = 180) -> DataFrame:
    """How many returning buyers each seller lost because their first order came late.

    A buyer returned if it bought from the seller again within ``return_days`` of the first
    order's delivery; first orders for which that time is not over yet are left out. Late first
    orders are judged by the on-time ones of the same seller and month, so months without
    either kind do not count, and a seller's season or range of goods is no reason for blame.
    ``facts`` need their purchase and delivery times and the buyer's order numbers.
    """
    bought, delivered = F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date")
    wait = F.make_dt_interval(F.lit(return_days))
    first = F.col("customer_seller_order_number") == 1
    # Kept, as the latest purchase of all is sought in the same rows, those without a buyer included.
    pairs = cut(facts.groupBy("seller_id", "customer_unique_id").agg(
        F.max(F.when(first, F.struct("order_month", delivered.alias("delivered"), "is_delivered", "delay_days"))).alias("first"),
        F.collect_list(F.when(~first, bought)).alias("later"),
        F.max(bought).alias("latest"),
    ).select("seller_id", "first.*", "later", "latest"))
    newest = pairs.agg(F.max("latest").alias("newest"))
    # Without a buyer there is no first order, so those rows drop out here.
    judged = pairs.where("is_delivered and delay_days is not null").crossJoin(F.broadcast(newest)).where(F.col("delivered") + wait <= F.col("newest"))
    returned = F.exists("later", lambda at: (at > F.col("delivered")) & (at <= F.col("delivered") + wait))
    late = F.col("delay_days") > 0
    months = judged.withColumn("returned", returned).groupBy("seller_id", "order_month").agg(
        F.count_if(late).alias("late_buyers"), F.count_if(late & F.col("returned")).alias("late_returned"),
        F.count_if(~late).alias("on_time_buyers"), F.count_if(~late & F.col("returned")).alias("on_time_returned"),
    ).where("late_buyers > 0 and on_time_buyers > 0")
    counts = ("late_buyers", "late_returned", "on_time_buyers", "on_time_returned")
    expected = F.sum(F.col("late_buyers") * F.col("on_time_returned") / F.col("on_time_buyers"))
    return months.groupBy("seller_id").agg(*[F.sum(c).alias(c) for c in counts], expected.alias("expected_returned")).withColumn(
        "lost_buyers", rounded(F.col("expected_returned") - F.col("late_returned"), 9)
    )


def intervention_briefs(snapshot: DataFrame, actions: DataFrame, monthly: DataFrame, zscores: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """What to tell the account manager of every flagged seller.

    The weakest metric is the one furthest below average in the seller's weakest component. Its
    benchmark is the median among healthy sellers of the same category, or among all healthy
    sellers where the category has none.
    """
    month = ["seller_id", "order_month"]
    latest = (
        snapshot.select(*month, "primary_category", "lifetime_gmv")
        .join(monthly.select(*month, *[finite(m).alias(m) for m in HEALTH_METRICS]), month)
        .join(zscores, month)
        .join(actions, "seller_id")
    )
    metrics = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in HEALTH_METRICS])
    healthy = latest.where(F.col("health_score") >= settings.thresholds.nurture_min_health).select("primary_category", F.inline(metrics))
    peers = exact_quantiles(healthy, "value", [0.5], ["metric", "primary_category"], ["peer_median"]).drop("n")
    overall = exact_quantiles(healthy, "value", [0.5], ["metric"], ["overall_median"]).drop("n")

    weighed = {component: [z.removesuffix("_z") for z, _ in parts] for component, parts in settings.weights.components}
    # array_min keeps the first of equal z-scores through the metric's place.
    lowest = lambda names: F.array_min(F.array(*[F.struct(F.col(f"{m}_z").alias("z"), F.lit(HEALTH_METRICS.index(m)).alias("place"), F.lit(m).alias("metric"), F.col(m).alias("value")) for m in names]))
    weakest = F.coalesce(*[F.when(F.col("dominant_issue") == component, lowest(names)) for component, names in weighed.items()])
    text = F.coalesce(*[F.when(F.col("recommended_action") == action, F.lit(sentence)) for action, sentence in PLAYBOOKS.items()])
    return (
        latest.where(F.col("intervention_priority").isin("High", "Medium"))
        .withColumn("weakest", weakest)
        .withColumn("metric", F.col("weakest.metric"))
        .join(peers, ["metric", "primary_category"], "left")
        # One row per metric.
        .join(F.broadcast(overall), "metric", "left")
        .select(
            "seller_id", "intervention_priority", "health_score", "dominant_issue", "recommended_action", text.alias("playbook_text"),
            F.col("metric").alias("weakest_metric"), F.col("weakest.value").alias("metric_value"),
            F.coalesce("peer_median", "overall_median").alias("benchmark_value"), "lifetime_gmv",
        )
    )

"""Order-level facts: review rollup, categories, line rollup, delivery and repeat orders.

Partitioning: once order lines have their categories, they are hash-partitioned by
order_id; the removal of repeated lines, the per (order, seller) rollup and the joins
with orders and reviews all reuse that partitioning. Buyers are joined to the orders before that, so that the
wider rows of the sellers' orders need not move for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sellerscope.config import DEFAULT, Settings
from sellerscope.functions.columns import (
    clip,
    days_between,
    mode_or_unknown,
    money_total,
    no_nan,
)
from sellerscope.sources.tables import RawTables, parse_order_times


def order_review_rollup(order_reviews: DataFrame) -> DataFrame:
    """Per order: mean of its non-null scores (unclipped) and its distinct review ids."""
    # Hash-partition by order once: the de-duplication and both aggregation levels of
    # the distinct count reuse it, and so does the later join on order_id.
    reviews = order_reviews.where(F.col("order_id").isNotNull()).repartition("order_id").dropDuplicates()
    return reviews.groupBy("order_id").agg(
        F.avg(no_nan("review_score")).alias("review_score"),
        F.countDistinct("review_id").cast("bigint").alias("review_count"),
    )


def translate_categories(products: DataFrame, category_translation: DataFrame) -> DataFrame:
    """English category of each product; the source name when it has no translation."""
    # product_category_name is the translation table's key, so the join cannot fan out.
    translation = category_translation.select("product_category_name", "product_category_name_english")
    return products.select("product_id", "product_category_name").join(
        translation, "product_category_name", "left"
    ).select(
        "product_id",
        "product_category_name",
        F.coalesce("product_category_name_english", "product_category_name").alias("category"),
    )


def distinct_lines(order_items: DataFrame) -> DataFrame:
    """Order lines with exact repeats removed, hash-partitioned by order_id."""
    return order_items.repartition("order_id").dropDuplicates()


def item_categories(order_items: DataFrame, products: DataFrame, category_translation: DataFrame) -> DataFrame:
    """Every distinct order line with the translated category of its product."""
    cats = translate_categories(products, category_translation).select("product_id", "category")
    # product_id is the products key, so repeats of a line are still equal after the join.
    # Removing them only then leaves the lines partitioned by order_id.
    return distinct_lines(order_items.join(cats, "product_id", "left")).select(
        "order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value", "category"
    )


def order_seller_rollup(tables: RawTables) -> DataFrame:
    """One row per (order, seller): value, freight, line and product counts, modal category."""
    lines = item_categories(tables.order_items, tables.products, tables.category_translation)
    lines = lines.where(F.col("order_id").isNotNull() & F.col("seller_id").isNotNull())
    return lines.groupBy("order_id", "seller_id").agg(
        money_total("price").alias("gmv"),
        money_total("freight_value").alias("freight_value"),
        F.count(F.lit(1)).cast("bigint").alias("item_count"),
        F.countDistinct("product_id").cast("bigint").alias("product_count"),
        mode_or_unknown("category").alias("primary_category"),
    )


def delivery_columns(o: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Add delivery features to parsed order headers."""
    t = settings.thresholds
    delivered_at = F.col("order_delivered_customer_date")
    delay = days_between(delivered_at, "order_estimated_delivery_date")
    is_delivered = F.coalesce(F.col("order_status") == F.lit("delivered"), F.lit(False)) & delivered_at.isNotNull()
    return o.select(
        "*",
        is_delivered.alias("is_delivered"),
        days_between(delivered_at, "order_purchase_timestamp").alias("delivery_days"),
        delay.alias("delay_days"),
    ).select(
        "*",
        clip("delay_days", *t.delay_clip).alias("delay_days_clipped"),
        clip("delay_days", 0.0, None).alias("late_days"),
        F.when(~F.col("is_delivered"), F.lit(None).cast("double"))
        .when(F.col("delay_days").isNull(), F.lit(0.0))
        .when(F.col("delay_days") <= 0, F.lit(1.0))
        .otherwise(F.lit(0.0))
        .alias("on_time_delivery"),
    )


DELIVERY_COLUMNS = (
    "order_id", "order_status", "is_delivered", "delivery_days", "delay_days", "delay_days_clipped",
    "late_days", "on_time_delivery",
)


def order_delivery_features(order_headers: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per order: delivered flag, delivery days, delay, clipped delay, late days, on-time."""
    return delivery_columns(parse_order_times(order_headers), settings).select(*DELIVERY_COLUMNS)


def valid_orders(order_headers: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Orders with a valid purchase time, with their month and delivery features."""
    o = parse_order_times(order_headers).where(F.col("order_purchase_timestamp").isNotNull())
    return delivery_columns(o, settings).select(
        *DELIVERY_COLUMNS, "customer_id", "order_purchase_timestamp", "order_delivered_customer_date",
        F.trunc("order_purchase_timestamp", "month").alias("order_month"),
    )


def with_repeat_sequence(pairs: DataFrame) -> DataFrame:
    """Number each buyer's orders with a seller by purchase time, then order_id.

    Rows without a buyer get no number; they are given their own window groups
    (keyed by order_id) so that they never pile up in one task.
    """
    buyer = F.col("customer_unique_id")
    w = Window.partitionBy(
        "seller_id", "customer_unique_id", F.when(buyer.isNull(), F.col("order_id"))
    ).orderBy("order_purchase_timestamp", "order_id")
    number = F.when(buyer.isNotNull(), F.row_number().over(w)).cast("bigint")
    out = pairs.withColumn("customer_seller_order_number", number).withColumn(
        "is_repeat_order", F.coalesce(F.col("customer_seller_order_number") > 1, F.lit(False))
    )
    if "order_month" in pairs.columns:
        # The buyer's first order with this seller in this month: counting these gives
        # distinct buyers per seller-month without a second distinct aggregation.
        prev_month = F.lag("order_month").over(w)
        out = out.withColumn(
            "first_in_month",
            buyer.isNotNull() & (prev_month.isNull() | (prev_month != F.col("order_month"))),
        )
    return out


def _pairs_with_buyer(tables: RawTables, rollup: DataFrame, orders: DataFrame) -> DataFrame:
    # customer_id is the buyers key, so the join cannot fan out.
    buyers = tables.buyers.select("customer_id", "customer_unique_id", "customer_state")
    return rollup.join(orders.join(buyers, "customer_id", "left"), "order_id")


def repeat_order_sequence(tables: RawTables, settings: Settings = DEFAULT) -> DataFrame:
    """(order, seller) pairs of valid orders with the buyer's order number at the seller."""
    rollup = order_seller_rollup(tables).select("order_id", "seller_id")
    orders = valid_orders(tables.order_headers, settings).select(
        "order_id", "customer_id", "order_purchase_timestamp"
    )
    pairs = _pairs_with_buyer(tables, rollup, orders)
    return with_repeat_sequence(pairs).select(
        "order_id", "seller_id", "customer_unique_id", "customer_seller_order_number", "is_repeat_order"
    )


FACT_COLUMNS = (
    "order_id",
    "seller_id",
    "order_month",
    "order_status",
    "gmv",
    "freight_value",
    "item_count",
    "product_count",
    "primary_category",
    "is_delivered",
    "delivery_days",
    "delay_days",
    "delay_days_clipped",
    "late_days",
    "on_time_delivery",
    "review_score",
    "review_count",
    "good_review",
    "bad_review",
    "customer_unique_id",
    "customer_state",
    "seller_city",
    "seller_state",
    "customer_seller_order_number",
    "is_repeat_order",
)


def order_seller_facts(tables: RawTables, settings: Settings = DEFAULT) -> DataFrame:
    """The order-seller fact table: one row per (order, seller) of a valid order."""
    return fact_rows(tables, settings).select(*FACT_COLUMNS)


def unnumbered_facts(tables: RawTables, settings: Settings = DEFAULT) -> DataFrame:
    """What one order alone tells about each of its sellers; the buyer's order number is still missing."""
    t = settings.thresholds
    rollup = order_seller_rollup(tables)
    orders = valid_orders(tables.order_headers, settings)
    reviews = order_review_rollup(tables.order_reviews)
    return (
        _pairs_with_buyer(tables, rollup.join(reviews, "order_id", "left"), orders)
        .withColumn("review_score", clip("review_score", *t.review_clip))
        .withColumn(
            "good_review",
            F.when(F.col("review_score").isNotNull(), (F.col("review_score") >= t.good_review_min).cast("double")),
        )
        .withColumn(
            "bad_review",
            F.when(F.col("review_score").isNotNull(), (F.col("review_score") <= t.bad_review_max).cast("double")),
        )
    )


def fact_rows(tables: RawTables, settings: Settings = DEFAULT, places: bool = True) -> DataFrame:
    """Order-seller facts plus the buyer's first-in-month flag used by the monthly rollup.

    Repeat orders are numbered before the sellers' places are joined, so the window deals
    rows out by seller and buyer and a large seller is spread over many tasks. Without
    ``places`` the sellers' city and state are left out.
    """
    numbered = with_repeat_sequence(unnumbered_facts(tables, settings))
    if not places:
        return numbered.select(*(c for c in FACT_COLUMNS if c not in ("seller_city", "seller_state")), "first_in_month")
    return with_places(numbered, tables.merchants).select(*FACT_COLUMNS, "first_in_month")


def with_places(facts: DataFrame, merchants: DataFrame) -> DataFrame:
    """Add each seller's city and state."""
    return facts.join(merchants.select("seller_id", "seller_city", "seller_state"), "seller_id", "left")

"""Exploration metrics at order-line x review grain, a separate family from the health score.

Here a line with two reviews counts twice, delays are whole days, a missing
review counts as not good, repeat buyers are counted over the seller's whole
lifetime, and the score is an unbounded weighted z-score with no imputation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sellerscope.functions.columns import clip, money_total, no_nan
from sellerscope.functions.stats import describe, pairwise_correlations, standardize
from sellerscope.operators.facts import distinct_lines
from sellerscope.sources.tables import RawTables, parse_order_times

ITEM_FACT_COLUMNS = (
    "order_id",
    "order_item_id",
    "review_id",
    "seller_id",
    "price",
    "review_score",
    "customer_unique_id",
    "order_purchase_timestamp",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)

# Weights of the exploration score.
SCORE_WEIGHTS = (("good_review_rate", 0.4), ("avg_review", 0.3), ("avg_delay", -0.2), ("gmv", 0.1))
NUMERIC_COLUMNS = ("gmv", "avg_delay", "avg_review", "order_count", "repeat_rate", "good_review_rate", "health_score")
CORRELATED = ("health_score", "avg_delay", "avg_review", "good_review_rate", "gmv")


def item_facts(tables: RawTables) -> DataFrame:
    """Every line of a known order, once per review row of the order, with the buyer person."""
    lines = distinct_lines(tables.order_items).select("order_id", "order_item_id", "seller_id", "price")
    orders = parse_order_times(tables.order_headers).select(
        "order_id", "customer_id", "order_purchase_timestamp", "order_delivered_customer_date",
        "order_estimated_delivery_date",
    )
    reviews = (
        tables.order_reviews.select("order_id", "review_id", "review_score")
        .where("order_id is not null")
        .repartition("order_id")
        .dropDuplicates()
        .withColumn("review_score", no_nan("review_score"))
    )
    buyers = tables.buyers.select("customer_id", "customer_unique_id")
    return (
        lines.join(orders.join(buyers, "customer_id", "left"), "order_id")
        .join(reviews, "order_id", "left")
        .select(*ITEM_FACT_COLUMNS)
    )


def item_features(item_facts_df: DataFrame) -> DataFrame:
    """Whole-day clipped delay, month text, good-review flag, clipped score and log price."""
    seconds = (F.col("order_delivered_customer_date") - F.col("order_estimated_delivery_date")).cast(
        "decimal(24,6)"
    )
    whole_days = F.floor(seconds / F.lit(86400)).cast("double")
    return item_facts_df.select(
        "order_id",
        "order_item_id",
        "review_id",
        "seller_id",
        F.date_format("order_purchase_timestamp", "yyyy-MM").alias("order_month"),
        clip(whole_days, -30.0, 60.0).alias("delivery_delay"),
        F.coalesce(F.col("review_score") >= 4, F.lit(False)).alias("good_review"),
        clip("review_score", 1.0, 5.0).alias("review_score"),
        F.log1p("price").alias("log_price"),
        "price",
        "customer_unique_id",
    )


def item_monthly_metrics(features: DataFrame) -> DataFrame:
    """Seller-month value, mean delay, mean review and distinct orders (null month kept)."""
    return _by_seller_month(features).drop("good_review_rate")


def _by_seller_month(features: DataFrame) -> DataFrame:
    return (
        features.where(F.col("seller_id").isNotNull())
        .groupBy("seller_id", "order_month")
        .agg(
            money_total("price").alias("gmv"),
            F.avg("delivery_delay").alias("avg_delay"),
            F.avg("review_score").alias("avg_review"),
            F.countDistinct("order_id").cast("bigint").alias("order_count"),
            F.avg(F.col("good_review").cast("double")).alias("good_review_rate"),
        )
    )


def _pair_orders(item_facts_df: DataFrame) -> DataFrame:
    """Distinct orders per (seller, buyer person)."""
    return (
        item_facts_df.where(F.col("seller_id").isNotNull() & F.col("customer_unique_id").isNotNull())
        .groupBy("seller_id", "customer_unique_id")
        .agg(F.countDistinct("order_id").alias("orders"))
    )


def repeat_customer_orders(item_facts_df: DataFrame) -> DataFrame:
    """Rows whose (seller, buyer person) pair spans more than one order."""
    # A window tells several orders from one in a single pass over the joined lines.
    pair = Window.partitionBy("seller_id", "customer_unique_id")
    rows = item_facts_df.where(F.col("seller_id").isNotNull() & F.col("customer_unique_id").isNotNull())
    repeated = rows.withColumn("repeated", F.min("order_id").over(pair) < F.max("order_id").over(pair)).where("repeated")
    return repeated.select(
        "order_id", "order_item_id", "review_id", "seller_id", "customer_unique_id"
    )


def lifetime_repeat_rate(item_facts_df: DataFrame, repeat_rows: DataFrame) -> DataFrame:
    """Per seller: share of its distinct orders that came from returning buyers."""
    total = (
        item_facts_df.where(F.col("seller_id").isNotNull())
        .groupBy("seller_id")
        .agg(F.countDistinct("order_id").cast("bigint").alias("total_orders"))
    )
    repeat = repeat_rows.groupBy("seller_id").agg(F.countDistinct("order_id").cast("bigint").alias("repeat_orders"))
    return total.join(repeat, "seller_id", "left").select(
        "seller_id",
        "total_orders",
        F.coalesce("repeat_orders", F.lit(0)).cast("bigint").alias("repeat_orders"),
        (F.coalesce("repeat_orders", F.lit(0)) / F.col("total_orders")).alias("repeat_rate"),
    )


def item_good_review_rate(features: DataFrame) -> DataFrame:
    """Share of well-reviewed rows of each seller-month (null month kept)."""
    return _by_seller_month(features).select("seller_id", "order_month", "good_review_rate")


def repeat_customer_share(item_facts_df: DataFrame) -> DataFrame:
    """Per seller: share of its distinct buyer persons with more than one order."""
    sellers = item_facts_df.where(F.col("seller_id").isNotNull()).select("seller_id").distinct()
    per_seller = _pair_orders(item_facts_df).groupBy("seller_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.count_if(F.col("orders") > 1).cast("bigint").alias("repeat_customers"),
    )
    return sellers.join(per_seller, "seller_id", "left").select(
        "seller_id",
        F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
        F.coalesce("repeat_customers", F.lit(0)).cast("bigint").alias("repeat_customers"),
        F.when(F.coalesce("customers", F.lit(0)) > 0, F.col("repeat_customers") / F.col("customers")).alias(
            "repeat_customer_share"
        ),
    )


def item_health_monthly(item_facts_df: DataFrame) -> DataFrame:
    """Seller-month table with lifetime repeat rate, good-review rate and the exploration score."""
    repeat = lifetime_repeat_rate(item_facts_df, repeat_customer_orders(item_facts_df)).select("seller_id", "repeat_rate")
    joined = _by_seller_month(item_features(item_facts_df)).join(repeat, "seller_id", "left")
    cols = [c for c, _ in SCORE_WEIGHTS]
    z = standardize(joined, cols, impute=False, suffix="__z")
    score = None
    for c, w in SCORE_WEIGHTS:
        term = F.lit(w) * F.col(f"{c}__z")
        score = term if score is None else score + term
    return z.select(
        "seller_id", "order_month", "gmv", "avg_delay", "avg_review", "order_count", "repeat_rate",
        "good_review_rate", score.alias("health_score"),
    )


def top_bottom_merchants(health_monthly: DataFrame, n: int = 5) -> DataFrame:
    """The n best and n worst seller-months by exploration score; NULL scores last both ways."""
    ties = [F.col("seller_id").asc(), F.col("order_month").asc_nulls_last()]
    sides = []
    for side, order in (("top", F.col("health_score").desc_nulls_last()),
                        ("bottom", F.col("health_score").asc_nulls_last())):
        ordering = [order, *ties]
        top = health_monthly.orderBy(*ordering).limit(n)
        # Only n rows reach this window.
        sides.append(
            top.select(
                F.lit(side).alias("side"),
                F.row_number().over(Window.orderBy(*ordering)).cast("bigint").alias("position"),
                "seller_id",
                "order_month",
                "health_score",
            )
        )
    return sides[0].unionByName(sides[1])


def correlation_matrix(health_monthly: DataFrame) -> DataFrame:
    return pairwise_correlations(health_monthly, list(CORRELATED))


def describe_columns(health_monthly: DataFrame) -> DataFrame:
    return describe(health_monthly, list(NUMERIC_COLUMNS))


def table_shapes(stored: dict[str, DataFrame], item_facts_df: DataFrame) -> DataFrame:
    """Rows and stored columns of each exploration input and of the joined base table."""
    parts = [
        df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(len(df.columns)).cast("bigint").alias("column_count")
        )
        for name, df in [*stored.items(), ("item_facts", item_facts_df)]
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

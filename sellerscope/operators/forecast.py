"""Which sellers will stop selling: a forecast that only learns from outcomes known at the time."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sellerscope.functions.columns import finite
from sellerscope.session import cut

#: Calendar months without a sale after which a seller counts as stopped.
SILENT_MONTHS = 3
#: Metrics of the month itself; the others look back over the seller's earlier months.
MONTH_METRICS = ("log_gmv", "log_order_count", "gmv_momentum", "order_momentum", "repeat_order_rate", "bad_review_rate", "avg_late_days", "delivered_rate")
HISTORY = ("log_age", "log_tenure", "log_gap", "busy_quarter", "busy_half", "busy_year", "quarter_rate", "year_rate", "slowdown", "silence_half", "silence_year", "below_usual", "first_month")
FEATURES = (*MONTH_METRICS, *HISTORY, "on_time", "review")


def seller_history(monthly: DataFrame, silent_months: int = SILENT_MONTHS) -> DataFrame:
    """Features of every seller-month from it and earlier ones, and whether the seller then stopped.

    ``stopped`` is meaningful only for months whose following ``silent_months`` have passed.
    """
    month = F.months_between("order_month", F.lit("1970-01-01").cast("date")).cast("int")
    by_seller = Window.partitionBy("seller_id").orderBy("month")
    back = lambda months: by_seller.rangeBetween(-(months - 1), 0)
    tenure = F.col("month") - F.min("month").over(by_seller) + 1
    gap = F.col("month") - F.lag("month").over(by_seller)
    ahead = F.lead("month").over(by_seller) - F.col("month")
    rows = monthly.withColumn("month", month).select("*", tenure.alias("tenure"), gap.alias("gap"), ahead.alias("ahead"), *[
        agg for months, name in ((3, "quarter"), (6, "half"), (12, "year")) for agg in (
            (F.count(F.lit(1)).over(back(months)) / F.lit(float(months))).alias(f"busy_{name}"),
            (F.sum("order_count").over(back(months)) / F.least(F.lit(months), tenure)).alias(f"{name}_orders"),
        )
    ])
    # Chance of no order in as many months if orders came at a steady pace.
    silence = lambda orders: F.exp(-silent_months * F.col(orders))
    rows = rows.select(
        "seller_id", "order_month", "month",
        *[F.coalesce(finite(m), F.lit(0.0)).alias(m) for m in MONTH_METRICS],
        "busy_quarter", "busy_half", "busy_year",
        F.log1p(F.col("merchant_age_months").cast("double")).alias("log_age"),
        F.log("tenure").alias("log_tenure"),
        F.log1p(F.coalesce("gap", F.lit(1)).cast("double")).alias("log_gap"),
        F.log("quarter_orders").alias("quarter_rate"),
        F.log("year_orders").alias("year_rate"),
        F.log(F.col("quarter_orders") / F.col("year_orders")).alias("slowdown"),
        silence("half_orders").alias("silence_half"),
        silence("year_orders").alias("silence_year"),
        F.log((F.col("order_count") + 0.5) / (F.col("half_orders") + 0.5)).alias("below_usual"),
        F.col("gap").isNull().cast("double").alias("first_month"),
        # Without deliveries or reviews a seller counts as neither good nor bad.
        F.coalesce(finite("on_time_rate"), F.lit(0.5)).alias("on_time"),
        F.coalesce(finite("avg_review_score"), F.lit(3.0)).alias("review"),
        (F.col("ahead").isNull() | (F.col("ahead") > silent_months)).alias("stopped"),
    )
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows).select("seller_id", "order_month", "month", "features", "stopped")


def stop_probability(known: DataFrame, asked: DataFrame) -> DataFrame:
    """``asked`` with the chance of stopping, learnt from ``known``.

    Logistic regression is calibrated by its fit. The share of stopped rows stands in for it if
    all outcomes are the same, and one half if there are none.
    """
    rows, stopped = known.agg(F.count(F.lit(1)), F.count_if("stopped")).first()
    if rows == 0 or stopped in (0, rows):
        return asked.withColumn("stop_probability", F.lit(stopped / rows if rows else 0.5))
    learner = LogisticRegression(featuresCol="features", labelCol="label", probabilityCol="chances", regParam=0.01, maxIter=100)
    model = learner.fit(known.select("features", F.col("stopped").cast("double").alias("label")))
    return model.transform(asked).withColumn("stop_probability", vector_to_array("chances")[1]).drop("chances", "rawPrediction", "prediction")


def seller_stop_forecast(monthly: DataFrame, silent_months: int = SILENT_MONTHS) -> DataFrame:
    """Chance that sellers stop, for those of the last month and, as a test, of an earlier one.

    The last month's outcomes lie ahead (``row_set`` 'forecast'). Those of ``silent_months``
    before it are known now ('test'), and their chances come from a model that has seen only
    outcomes known in that month. Returns seller_id, order_month, row_set, stopped (null for
    forecasts) and stop_probability.
    """
    history = cut(seller_history(monthly, silent_months))
    last = history.agg(F.max("month")).first()[0]
    if last is None:
        return history.select("seller_id", "order_month", F.lit("forecast").alias("row_set"), "stopped", F.lit(0.5).alias("stop_probability"))
    sets = []
    for row_set, month in (("forecast", last), ("test", last - silent_months)):
        judged = stop_probability(history.where(F.col("month") <= month - silent_months), history.where(F.col("month") == month))
        outcome = F.col("stopped") if row_set == "test" else F.lit(None).cast("boolean")
        sets.append(judged.select("seller_id", "order_month", F.lit(row_set).alias("row_set"), outcome.alias("stopped"), "stop_probability"))
    return sets[0].unionByName(sets[1])

"""Merge newly arrived orders into a stored seller-month metrics table.

Only sellers touched by new rows are recomputed, and for each of them only the
months from its earliest touched month on (age and momentum depend on earlier
months, and a late order can renumber a buyer's later repeat orders). Rows of
untouched sellers, and a touched seller's earlier months, stay as stored. The
recomputation reads just the touched sellers' facts (semi-joins on seller_id),
so its cost follows the size of the change, not the size of the history. Once half
of the sellers are touched, picking their rows moves more data than it saves, and
the facts of all sellers are read.

A stored table is kept in buckets of sellers (``store_seller_months``), and a merge
reads and replaces only the buckets that hold a touched seller.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerscope.config import DEFAULT, Settings
from sellerscope.operators import facts as facts_ops
from sellerscope.operators import monthly as monthly_ops
from sellerscope.session import cut
from sellerscope.sources.tables import RawTables, parse_order_times

KEY = ["seller_id", "order_month"]
#: Folders that a stored table is dealt into. A table must be merged with the number it was stored with.
BUCKETS = 64


def touched_orders(arrived: RawTables) -> DataFrame:
    """Order ids named by the arrived headers, lines and reviews."""
    ids = (
        arrived.order_headers.select("order_id")
        .unionByName(arrived.order_items.select("order_id"))
        .unionByName(arrived.order_reviews.select("order_id"))
    )
    return ids.where(F.col("order_id").isNotNull()).distinct()


def first_touched_months(current: RawTables, arrived: RawTables) -> DataFrame:
    """(seller_id, from_month) of every seller with a touched order."""
    orders = parse_order_times(current.order_headers).where(F.col("order_purchase_timestamp").isNotNull()).select(
        "order_id", F.trunc("order_purchase_timestamp", "month").alias("order_month")
    )
    # The touched orders are few, so their lines are picked before anything else is done with lines.
    pairs = current.order_items.where("seller_id is not null").select("order_id", "seller_id").join(touched_orders(arrived), "order_id", "left_semi")
    return pairs.join(orders, "order_id").groupBy("seller_id").agg(F.min("order_month").alias("from_month"))


def changed_rows(stored: DataFrame, current: RawTables, settings: Settings = DEFAULT) -> DataFrame:
    """Without a record of arrivals: rebuild, and keep stored rows that are still equal.

    This is a full recomputation; it only limits what is rewritten. Pass the
    arrived rows to ``upsert_seller_months`` to recompute just the touched sellers.
    """
    rebuilt = monthly_ops.seller_month_metrics(
        facts_ops.fact_rows(current, settings, places=False), settings, current.merchants
    )
    cols = list(monthly_ops.MONTHLY_COLUMNS)
    unchanged = stored.select(*cols).intersect(rebuilt.select(*cols))
    changed = rebuilt.select(*cols).join(unchanged.select(*KEY), KEY, "left_anti")
    return unchanged.unionByName(changed)


def rows_of_sellers(current: RawTables, sellers: DataFrame) -> RawTables:
    """The lines of some sellers, and the orders and reviews of those lines."""
    seller_lines = current.order_items.join(sellers, "seller_id", "left_semi")
    seller_orders = seller_lines.select("order_id").distinct()
    return current.replace(
        order_items=seller_lines,
        order_headers=current.order_headers.join(seller_orders, "order_id", "left_semi"),
        order_reviews=current.order_reviews.join(seller_orders, "order_id", "left_semi"),
    )


def upsert_seller_months(stored: DataFrame, current: RawTables, arrived: RawTables | None = None,
                         settings: Settings = DEFAULT) -> DataFrame:
    """The stored table with touched sellers' months rewritten from their first touched month."""
    if arrived is None:
        return changed_rows(stored, current, settings)
    return rewrite_months(stored, current, cut(first_touched_months(current, arrived)), settings)


def rewrite_months(stored: DataFrame, current: RawTables, first_month: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """The stored table with the months of sellers in ``first_month`` rewritten from the month given there."""
    few = 2 * first_month.count() < current.merchants.count()
    scoped = rows_of_sellers(current, first_month.select("seller_id")) if few else current
    rebuilt = monthly_ops.seller_month_metrics(
        facts_ops.fact_rows(scoped, settings, places=False), settings, scoped.merchants
    )
    fresh = rebuilt.join(first_month, "seller_id").where(F.col("order_month") >= F.col("from_month")).drop(
        "from_month"
    )
    kept = stored.join(first_month, "seller_id", "left").where(
        F.col("from_month").isNull() | (F.col("order_month") < F.col("from_month"))
    ).drop("from_month")
    return kept.select(*monthly_ops.MONTHLY_COLUMNS).unionByName(fresh.select(*monthly_ops.MONTHLY_COLUMNS))


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("seller_id"), F.lit(buckets)).cast("int")


def store_seller_months(monthly: DataFrame, location: str, buckets: int = BUCKETS) -> None:
    """Write a seller-month table as one folder for each bucket of sellers, replacing what is there."""
    monthly.withColumn("bucket", _bucket(buckets)).repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(location)


def stored_seller_months(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.parquet(location).select(*monthly_ops.MONTHLY_COLUMNS)


def merge_seller_months(spark: SparkSession, location: str, current: RawTables, arrived: RawTables,
                        settings: Settings = DEFAULT, buckets: int = BUCKETS) -> list[int]:
    """Merge arrived rows into a stored table; files of buckets without a touched seller stay as they are.

    Returns the replaced buckets. The merged rows are complete before the first folder is
    replaced, so a merge that fails earlier changes nothing, and running it again is safe.
    """
    first_month = cut(first_touched_months(current, arrived))
    touched = [r[0] for r in first_month.select(_bucket(buckets)).distinct().collect()]
    if touched:
        stored = spark.read.parquet(location).where(F.col("bucket").isin(touched)).drop("bucket")
        merged = cut(rewrite_months(stored, current, first_month, settings).withColumn("bucket", _bucket(buckets)))
        writer = merged.repartition("bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("bucket").parquet(location)
    return sorted(touched)

"""Validation of raw rows against the keys and formats the jobs rely on.

Each check yields the failing rows of one table with a reason code. Repeated
rows are found by grouping identical rows (map-side partial counts), so a row
copied millions of times is one group count, not one giant task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerscope.functions.columns import parse_time
from sellerscope.sources.tables import RawTables

QUARANTINE_SCHEMA = "table_name string, reason string, row string, failed_copies bigint"


def _flagged(df: DataFrame, table: str, reason: str, condition) -> DataFrame:
    return df.where(condition).select(
        F.lit(table).alias("table_name"),
        F.lit(reason).alias("reason"),
        F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("row"),
        F.lit(1).cast("bigint").alias("failed_copies"),
    )


def _repeats(df: DataFrame, table: str) -> DataFrame:
    """Of n identical rows, n - 1 are repeats: one quarantine row carrying n - 1 copies."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return groups.select(
        F.lit(table).alias("table_name"),
        F.lit("repeated_row").alias("reason"),
        F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("row"),
        (F.col("_n") - 1).cast("bigint").alias("failed_copies"),
    )


def quarantine_rows(tables: RawTables) -> DataFrame:
    """Every failing raw row with its table and reason (a row may fail several checks)."""
    oh, oi, rv = tables.order_headers, tables.order_items, tables.order_reviews
    known_buyers = tables.buyers.select(F.col("customer_id").alias("_cid")).distinct()
    known_orders = oh.select(F.col("order_id").alias("_oid")).distinct()
    unknown_customer = oh.where(F.col("customer_id").isNotNull()).join(
        known_buyers, F.col("customer_id") == F.col("_cid"), "left_anti"
    )
    unknown_order = oi.join(known_orders, F.col("order_id") == F.col("_oid"), "left_anti")
    score = F.col("review_score")
    parts = [
        _flagged(oh, "order_headers", "null_customer", F.col("customer_id").isNull()),
        _flagged(unknown_customer, "order_headers", "unknown_customer", F.lit(True)),
        _flagged(oh, "order_headers", "bad_purchase_time", parse_time("order_purchase_timestamp").isNull()),
        _flagged(oi, "order_items", "null_seller", F.col("seller_id").isNull()),
        _flagged(oi, "order_items", "null_price", F.col("price").isNull()),
        _flagged(unknown_order, "order_items", "unknown_order", F.lit(True)),
        _repeats(oi, "order_items"),
        _flagged(rv, "order_reviews", "bad_score",
                 score.isNull() | F.isnan(score) | (score < 1) | (score > 5)),
        _repeats(rv, "order_reviews"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def audit_counts(quarantine: DataFrame, tables: RawTables) -> DataFrame:
    """Failing rows per (table, reason) with at least one failure, and the table's total rows."""
    totals = None
    for name in ("order_headers", "order_items", "order_reviews"):
        t = getattr(tables, name).agg(F.count(F.lit(1)).cast("bigint").alias("total_rows")).select(
            F.lit(name).alias("table_name"), "total_rows"
        )
        totals = t if totals is None else totals.unionByName(t)
    counts = quarantine.groupBy("table_name", "reason").agg(F.sum("failed_copies").cast("bigint").alias("failed_rows"))
    # Three rows: a proven-small broadcast.
    return counts.join(F.broadcast(totals), "table_name").select("table_name", "reason", "failed_rows", "total_rows")


def raw_input_audit(tables: RawTables, quarantine_location: str | None = None) -> DataFrame:
    """Count failing rows by reason; with a location, also write them to a quarantine table."""
    quarantine = quarantine_rows(tables)
    if quarantine_location is not None:
        quarantine.write.mode("overwrite").parquet(quarantine_location)
        quarantine = tables.order_headers.sparkSession.read.parquet(quarantine_location)
    return audit_counts(quarantine, tables)

"""The seven raw marketplace tables: schema, loading and the time parser."""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerscope.functions.columns import parse_time

TIME_COLUMNS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)

# Required columns of each raw table and their declared types.
SCHEMAS: dict[str, tuple[tuple[str, str], ...]] = {
    "order_headers": (
        ("order_id", "string"),
        ("customer_id", "string"),
        ("order_status", "string"),
        ("order_purchase_timestamp", "string"),
        ("order_approved_at", "string"),
        ("order_delivered_carrier_date", "string"),
        ("order_delivered_customer_date", "string"),
        ("order_estimated_delivery_date", "string"),
    ),
    "order_items": (
        ("order_id", "string"),
        ("order_item_id", "bigint"),
        ("product_id", "string"),
        ("seller_id", "string"),
        ("price", "double"),
        ("freight_value", "double"),
    ),
    "order_reviews": (
        ("review_id", "string"),
        ("order_id", "string"),
        ("review_score", "double"),
    ),
    "buyers": (
        ("customer_id", "string"),
        ("customer_unique_id", "string"),
        ("customer_state", "string"),
    ),
    "merchants": (
        ("seller_id", "string"),
        ("seller_city", "string"),
        ("seller_state", "string"),
    ),
    "products": (
        ("product_id", "string"),
        ("product_category_name", "string"),
    ),
    "category_translation": (
        ("product_category_name", "string"),
        ("product_category_name_english", "string"),
    ),
}

# Optional columns kept when present (used by the line stream and the audit).
OPTIONAL = {"order_items": (("shipping_limit_date", "string"),)}


class MissingInputError(ValueError):
    """A raw table or one of its required columns is absent."""


@dataclass(frozen=True)
class RawTables:
    order_headers: DataFrame
    order_items: DataFrame
    order_reviews: DataFrame
    buyers: DataFrame
    merchants: DataFrame
    products: DataFrame
    category_translation: DataFrame

    def items(self):
        return [(f.name, getattr(self, f.name)) for f in fields(self)]

    def replace(self, **tables: DataFrame) -> "RawTables":
        current = dict(self.items())
        current.update(tables)
        return RawTables(**current)


def table_path(location: str, name: str, fmt: str = "parquet") -> str:
    return f"{location.rstrip('/')}/{name}.{fmt}" if fmt == "parquet" else f"{location.rstrip('/')}/{name}"


def _read(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt == "csv":
        return (
            spark.read.option("header", True)
            .option("escape", '"')
            .option("multiLine", True)
            .csv(path)
        )
    return spark.read.format(fmt).load(path)


def conform(name: str, df: DataFrame, keep_optional: bool = True) -> DataFrame:
    """Select the required columns by name and cast them to their declared types."""
    present = set(df.columns)
    missing = [c for c, _ in SCHEMAS[name] if c not in present]
    if missing:
        raise MissingInputError(f"table {name} lacks required column(s): {', '.join(missing)}")
    cols = [F.col(c).cast(t).alias(c) for c, t in SCHEMAS[name]]
    if keep_optional:
        cols += [F.col(c).cast(t).alias(c) for c, t in OPTIONAL.get(name, ()) if c in present]
    return df.select(*cols)


def load_tables(spark: SparkSession, location: str, fmt: str = "parquet") -> RawTables:
    """Read the seven tables under one folder, check them and apply the declared types.

    A missing table or column raises MissingInputError naming it, before any job runs.
    """
    frames = {}
    for name in SCHEMAS:
        path = table_path(location, name, fmt)
        try:
            raw = _read(spark, path, fmt)
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                raise MissingInputError(f"raw table {name} not found at {path}") from exc
            raise
        frames[name] = conform(name, raw)
    return RawTables(**frames)


def table_counts(tables: RawTables) -> DataFrame:
    """One row per raw table: all stored rows and the number of required columns kept."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"),
            F.col("row_count").cast("bigint"),
            F.lit(len(SCHEMAS[name])).cast("bigint").alias("column_count"),
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def parse_order_times(order_headers: DataFrame) -> DataFrame:
    """Five order times as TIMESTAMP_NTZ; text that is not a valid time becomes NULL."""
    return order_headers.select(
        "order_id",
        *[c for c in ("customer_id",) if c in order_headers.columns],
        "order_status",
        *[parse_time(c).alias(c) for c in TIME_COLUMNS],
    )

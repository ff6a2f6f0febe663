"""Structured Streaming jobs: line ingest, running seller-month KPIs and live order-seller facts.

Sources are folders that receive Parquet files of raw rows (one schema per
table). Each job is one streaming query with its own checkpoint, run with an
``availableNow`` trigger (or any trigger the caller starts it with); a restart
on the same checkpoint resumes after the last committed micro-batch.

* Line ingest uses Spark's streaming de-duplication into a Parquet file sink,
  both exactly-once through the checkpoint and the sink's commit log.
* The KPI and fact jobs gather the rows of each order in Spark's state store. A
  micro-batch gets the orders that it touches, each with all rows that have
  arrived so far, and hands them to the batch operators. Its cost follows the
  rows that arrive, not those that are stored. Results go to change logs, where a
  batch writes only its own ``batch_id`` partitions, so a replayed batch is
  idempotent, and the current result is the latest row per key.

Rows may arrive late without limit, so no state expires. It is kept in RocksDB, on
the executors' disks and in the checkpoint, not in their memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerscope.config import DEFAULT, Settings
from sellerscope.functions.columns import money_total, parse_time
from sellerscope.operators import facts as facts_ops
from sellerscope.session import cut
from sellerscope.sources.tables import OPTIONAL, SCHEMAS, RawTables
from sellerscope.streaming.changelog import BATCH, latest_per_key, read_before, write_batch

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def ddl(table: str, optional: bool = True) -> str:
    cols = list(SCHEMAS[table]) + (list(OPTIONAL.get(table, ())) if optional else [])
    return ", ".join(f"{c} {t}" for c, t in cols)


LINE_KEY = ["order_id", "order_item_id"]


def read_stream(spark: SparkSession, folder: str, table: str, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(ddl(table))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def _run(spark: SparkSession, query_builder, checkpoint: str, name: str):
    usual = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        q = query_builder.option("checkpointLocation", checkpoint).queryName(name).trigger(availableNow=True).start()
    finally:
        spark.conf.set(STATE_STORE, usual)
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    return q


# ---------------------------------------------------------------- line ingest

def ingest_order_lines(spark: SparkSession, source: str, sink: str, checkpoint: str,
                       max_files: int | None = None) -> DataFrame:
    """Append each distinct (order_id, order_item_id) line once to the sink; return the sink."""
    lines = read_stream(spark, source, "order_items", max_files).dropDuplicates(LINE_KEY)
    _run(spark, lines.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint, "line_ingest")
    return spark.read.parquet(sink)


# ---------------------------------------------------------------- rows gathered by order

def touched_orders(spark: SparkSession, sources: dict[str, str], max_files: int | None = None) -> DataFrame:
    """A stream of orders to which rows were added, in update mode.

    Each order comes with one array per table, holding all its distinct rows so far. Rows
    without an order_id belong to no order and are left out.
    """
    arrivals = None
    for table, folder in sources.items():
        rows = read_stream(spark, folder, table, max_files).where("order_id is not null")
        rows = rows.select("order_id", F.struct("*").alias(table))
        arrivals = rows if arrivals is None else arrivals.unionByName(rows, allowMissingColumns=True)
    return arrivals.groupBy("order_id").agg(*(F.collect_set(table).alias(table) for table in sources))


@contextmanager
def adaptive(spark: SparkSession) -> Iterator[None]:
    """Lets the plain queries inside a micro-batch size their shuffles; stateful plans may not."""
    usual = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", usual)


# ---------------------------------------------------------------- running seller-month KPIs

ORDER_SUMS = "order_id string, seller_id string, order_month date, gmv double, item_count bigint"
KPI_SCHEMA = "seller_id string, order_month date, gmv double, order_count bigint, item_count bigint"


def order_sums(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Value and lines of each order and seller, for orders with a valid purchase time."""
    months = orders.select("order_id", F.trunc(parse_time("order_purchase_timestamp"), "month").alias("order_month"))
    return (
        lines.where("seller_id is not null")
        .join(months.where("order_month is not null"), "order_id")
        .groupBy("order_id", "seller_id", "order_month")
        .agg(money_total("price").alias("gmv"), F.count(F.lit(1)).alias("item_count"))
    )


def run_seller_month_kpis(spark: SparkSession, orders_source: str, lines_source: str, state: str,
                          checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Process all arrived files; return the current per seller-month KPI table.

    Sums of single orders are stored by month. To renew the seller-months it touches, a
    batch reads the sums of those months only.
    """
    sums_log, kpi_log = (f"{state.rstrip('/')}/{name}" for name in ("order_sums", "kpis"))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        orders = cut(batch)
        with adaptive(batch.sparkSession):
            sums = order_sums(orders.select(F.inline("order_headers")), orders.select(F.inline("order_items")))
            # Dealt out by ranges, so that a task writes to few months and a large month goes to many tasks.
            write_batch(sums.repartitionByRange("order_month", "order_id"), sums_log, batch_id, within=["order_month"])
            known = read_before(batch.sparkSession, sums_log, ORDER_SUMS, batch_id + 1)
            touched = known.where(F.col(BATCH) == batch_id).select("seller_id", "order_month").distinct()
            # One row per calendar month with orders.
            months = [r[0] for r in touched.select("order_month").distinct().collect()]
            renewed = known.where(F.col("order_month").isin(months)).join(touched, ["seller_id", "order_month"], "left_semi")
            kpis = latest_per_key(renewed, ["order_id", "seller_id", "order_month"]).groupBy("seller_id", "order_month").agg(
                money_total("gmv").alias("gmv"), F.count(F.lit(1)).alias("order_count"), F.sum("item_count").alias("item_count")
            )
            write_batch(kpis, kpi_log, batch_id)

    stream = touched_orders(spark, {"order_headers": orders_source, "order_items": lines_source}, max_files)
    _run(spark, stream.writeStream.outputMode("update").foreachBatch(per_batch), checkpoint, "seller_month_kpis")
    return latest_per_key(read_before(spark, kpi_log, KPI_SCHEMA), ["seller_id", "order_month"])


# ---------------------------------------------------------------- live order-seller facts

ORDER_FACTS = (
    "order_id string, seller_id string, order_purchase_timestamp timestamp_ntz, order_month date, order_status string, "
    "gmv double, freight_value double, item_count bigint, product_count bigint, primary_category string, "
    "is_delivered boolean, delivery_days double, delay_days double, delay_days_clipped double, late_days double, "
    "on_time_delivery double, review_score double, review_count bigint, good_review double, bad_review double, "
    "customer_unique_id string, customer_state string"
)


def current_facts(spark: SparkSession, state: str, merchants: DataFrame) -> DataFrame:
    """The fact table as of the last finished batch.

    A buyer's orders are numbered here: a late order moves the numbers of later ones, which
    would otherwise have to be looked up and written again.
    """
    stored = read_before(spark, f"{state.rstrip('/')}/facts", ORDER_FACTS)
    numbered = facts_ops.with_repeat_sequence(latest_per_key(stored, ["order_id", "seller_id"]))
    return facts_ops.with_places(numbered, merchants).select(*facts_ops.FACT_COLUMNS)


def run_order_seller_facts(spark: SparkSession, sources: dict[str, str], lookups: RawTables, state: str,
                           checkpoint: str, max_files: int | None = None, settings: Settings = DEFAULT) -> DataFrame:
    """Process all arrived order, line and review files; return the current fact table."""
    columns = [c.split()[0] for c in ORDER_FACTS.split(", ")]

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        orders = cut(batch)
        with adaptive(batch.sparkSession):
            arrived = lookups.replace(**{table: orders.select(F.inline(table)) for table in sources})
            write_batch(facts_ops.unnumbered_facts(arrived, settings).select(*columns), f"{state.rstrip('/')}/facts", batch_id)

    stream = touched_orders(spark, sources, max_files)
    _run(spark, stream.writeStream.outputMode("update").foreachBatch(per_batch), checkpoint, "order_seller_facts")
    return current_facts(spark, state, lookups.merchants)

"""Result tables as headed CSV folders, their typed reload, and the report JSON payload.

CSV is written and read with RFC 4180 quoting (quote and escape ``"``,
multi-line fields, no trimming), so texts with commas, quotes, padding or line
breaks survive; NULL is an empty field, an empty text is ``""``, and doubles are
printed in their shortest exact form.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerscope.sources import storage

_COMMON = {"header": "true", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
           "ignoreTrailingWhiteSpace": "false"}
# NULL is an unquoted empty field and an empty text is a quoted one ("").
WRITE_OPTIONS = {**_COMMON, "nullValue": "", "emptyValue": '""', "quoteAll": "false"}
# On reading, an unquoted empty field maps to the parser's null marker, which is
# set to a value no field holds, so that a quoted "" stays an empty text.
READ_OPTIONS = {**_COMMON, "multiLine": "true", "nullValue": "\u0000", "emptyValue": ""}

# Declared column types of each exported result table.
RESULT_SCHEMAS = {
    "seller_month_metrics": (
        "seller_id string, order_month date, seller_state string, seller_city string, primary_category string, "
        "gmv double, order_count bigint, unique_customers bigint, item_count bigint, avg_order_value double, "
        "avg_freight_value double, delivered_rate double, on_time_rate double, avg_delivery_days double, "
        "avg_delay_days double, avg_late_days double, avg_review_score double, good_review_rate double, "
        "bad_review_rate double, repeat_order_rate double, order_month_str string, merchant_age_months bigint, "
        "log_gmv double, prev_log_gmv double, gmv_momentum double, log_order_count double, "
        "prev_log_order_count double, order_momentum double"
    ),
    "health_scores": (
        "seller_id string, order_month date, health_z double, fulfillment_score double, "
        "satisfaction_score double, retention_score double, growth_score double, health_score double, "
        "fulfillment_score_delta double, satisfaction_score_delta double, retention_score_delta double, "
        "growth_score_delta double, health_score_delta double, health_band string, dominant_issue string, "
        "health_drop_driver string"
    ),
    "segment_merchants": (
        "seller_id string, cluster_id bigint, segment string, health_score double, recommended_action string, "
        "intervention_priority string"
    ),
    "feature_importance": "feature string, importance double",
    "regression_summaries": (
        "model string, term string, coefficient double, std_error double, p_value double, n_obs bigint, "
        "r_squared double, interpretation string"
    ),
    "dashboard_dataset": (
        "seller_id string, order_month date, order_month_str string, seller_state string, "
        "primary_category string, gmv double, order_count bigint, avg_review_score double, on_time_rate double, "
        "fulfillment_score double, satisfaction_score double, retention_score double, growth_score double, "
        "health_score double, health_score_delta double, health_band string, dominant_issue string, "
        "health_drop_driver string, cluster_id bigint, segment string, latest_recommended_action string, "
        "latest_intervention_priority string, active_months bigint, lifetime_gmv double, lifetime_orders bigint, "
        "recommended_action string, intervention_priority string"
    ),
    "interventions": (
        "seller_id string, seller_state string, seller_city string, segment string, health_score double, "
        "health_band string, dominant_issue string, recommended_action string, intervention_priority string, "
        "lifetime_gmv double, lifetime_orders bigint"
    ),
}

RESULT_TABLES = tuple(RESULT_SCHEMAS)
RELOADED_TABLES = ("dashboard_dataset", "interventions", "feature_importance", "regression_summaries")


def table_folder(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}"


def write_csv(df: DataFrame, folder: str) -> None:
    """Replace the folder with the table as headed CSV."""
    df.write.mode("overwrite").options(**WRITE_OPTIONS).csv(folder)


def read_csv(spark: SparkSession, folder: str, name: str, strict: bool = True) -> DataFrame:
    """Read an exported table with its declared types; a value that doesn't fit stops the job."""
    reader = spark.read.schema(RESULT_SCHEMAS[name]).options(**READ_OPTIONS)
    if strict:
        reader = reader.option("mode", "FAILFAST")
    return reader.csv(folder)


def counts_frame(spark: SparkSession, rows: list[tuple[str, int]], name_col: str, count_col: str) -> DataFrame:
    return spark.createDataFrame(rows, f"{name_col} string, {count_col} bigint")


def read_through(df: DataFrame) -> int:
    """Row count that parses every column, so that a value of the wrong type stops the job."""
    return df.agg(F.count("*"), F.bit_xor(F.xxhash64(*df.columns))).first()[0]


def export_tables(results: dict[str, DataFrame], location: str) -> DataFrame:
    """Write each result under the location and report the row count read back."""
    spark = next(iter(results.values())).sparkSession
    rows = []
    for name, df in results.items():
        folder = table_folder(location, name)
        write_csv(df.select(*[c.split(" ")[0] for c in RESULT_SCHEMAS[name].split(", ")]), folder)
        rows.append((name, read_through(read_csv(spark, folder, name))))
    return counts_frame(spark, rows, "table_name", "row_count")


def reload_tables(spark: SparkSession, location: str, names=RELOADED_TABLES) -> dict[str, DataFrame]:
    return {name: read_csv(spark, table_folder(location, name), name) for name in names}


def reload_counts(spark: SparkSession, location: str) -> DataFrame:
    tables = reload_tables(spark, location)
    return counts_frame(spark, [(n, read_through(df)) for n, df in tables.items()], "table_name", "row_count")


def write_report_payload(reports: dict[str, DataFrame], months: DataFrame, location: str,
                         generated_at: dt.datetime | None = None) -> DataFrame:
    """Write the report payload: one record list per report, the month list and a generation time.

    Each report's records are written as JSON lines by the executors (every field
    present, NULL as null); ``manifest.json`` lists the reports, the ascending
    months and the generation time.
    """
    spark = months.sparkSession
    root = location.rstrip("/")
    counts = []
    for name, df in reports.items():
        folder = f"{root}/{name}"
        df.write.mode("overwrite").option("ignoreNullFields", "false").json(folder)
        counts.append((name, spark.read.schema(df.schema).json(folder).count()))
    # The month list is bounded by the length of the history.
    month_list = [r[0] for r in months.where(F.col("value").isNotNull()).orderBy("value").select("value").collect()]
    stamp = (generated_at or dt.datetime.now(dt.timezone.utc)).isoformat()
    manifest = {
        "generated_at": stamp,
        "months": month_list,
        "reports": {name: {"records": f"{name}/", "record_count": n} for name, n in counts},
    }
    storage.write_text(spark, f"{root}/manifest.json", json.dumps(manifest, indent=2))
    return counts_frame(spark, counts, "report_name", "record_count")


def read_payload_manifest(spark: SparkSession, location: str) -> dict | None:
    text = storage.read_text(spark, f"{location.rstrip('/')}/manifest.json")
    return json.loads(text) if text else None

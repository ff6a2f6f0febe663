"""The whole seller-health batch: raw tables in, seven result tables and the report payload out.

Each stage writes its table as Parquet under ``<results>/_stages``, exports it as CSV,
then records ``{fingerprint of the inputs and settings, rows}`` beside it. Later stages
read the Parquet tables, which cuts the lineage and means a restarted run sees exactly
what an uninterrupted one saw. A fresh run first withdraws the records of earlier runs.
With ``resume=True`` a stage is skipped when its record matches the current fingerprint
and both folders carry Spark's ``_SUCCESS`` marker; a partly written folder has no
marker, so it is never read, and the stage's next run replaces it.

Segments and driver models need only the scores, so both are learned at the same time:
the many short steps of the clustering leave room for the models.
"""

from __future__ import annotations

import hashlib
import json
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerscope.config import DEFAULT, Settings
from sellerscope.operators import drivers, reports, segments, snapshot
from sellerscope.plans.stages import Stages
from sellerscope.sources import exports, storage
from sellerscope.sources.tables import SCHEMAS, load_tables, table_path

STAGES = (
    "seller_month_metrics",
    "health_scores",
    "segment_merchants",
    "interventions",
    "dashboard_dataset",
    "feature_importance",
    "regression_summaries",
    "report_payload",
)


class HealthBatch:
    def __init__(self, spark: SparkSession, input_location: str, result_location: str, report_location: str,
                 settings: Settings = DEFAULT, fmt: str = "parquet", resume: bool = False):
        self.spark = spark
        self.results = result_location.rstrip("/")
        self.report = report_location.rstrip("/")
        self.settings = settings
        self.resume = resume
        # Checks every table and required column before anything is written.
        self.tables = load_tables(spark, input_location, fmt)
        inputs = storage.fingerprint(spark, [table_path(input_location, n, fmt) for n in SCHEMAS])
        self.fingerprint = hashlib.sha256(f"{inputs} {settings}".encode()).hexdigest()
        self.stages = Stages(self.tables, settings)
        self.ran: list[str] = []
        self.reused: list[str] = []

    # ---------------------------------------------------------------- stage records

    def _record_path(self, stage: str) -> str:
        return f"{self.results}/_stages/{stage}.json"

    def _staged(self, stage: str) -> str:
        return f"{self.results}/_stages/{stage}"

    def _folder(self, stage: str) -> str:
        return self.report if stage == "report_payload" else exports.table_folder(self.results, stage)

    def _completed(self, stage: str) -> bool:
        if not self.resume:
            return False
        text = storage.read_text(self.spark, self._record_path(stage))
        if not text:
            return False
        try:
            rec = json.loads(text)
        except ValueError:  # the run stopped while writing the record
            return False
        if rec.get("status") != "done" or rec.get("fingerprint") != self.fingerprint:
            return False
        if stage == "report_payload":
            manifest = exports.read_payload_manifest(self.spark, self.report)
            return bool(manifest) and manifest.get("fingerprint") == self.fingerprint
        return storage.is_complete(self.spark, self._staged(stage)) and storage.is_complete(self.spark, self._folder(stage))

    def _mark(self, stage: str, status: str, rows: int | None = None) -> None:
        rec = {"stage": stage, "status": status, "fingerprint": self.fingerprint, "rows": rows}
        storage.write_text(self.spark, self._record_path(stage), json.dumps(rec))

    def _table(self, stage: str, build) -> DataFrame:
        """The stage's table: reused if complete, else built, staged as Parquet and exported as CSV."""
        if self._completed(stage):
            self.reused.append(stage)
            return self.spark.read.parquet(self._staged(stage))
        self._mark(stage, "writing")
        staged = self._staged(stage)
        typed = [c.split(" ") for c in exports.RESULT_SCHEMAS[stage].split(", ")]
        build().select(*[F.col(name).cast(kind) for name, kind in typed]).write.mode("overwrite").parquet(staged)
        out = self.spark.read.parquet(staged)
        exports.write_csv(out, self._folder(stage))
        self._mark(stage, "done", out.count())
        self.ran.append(stage)
        return out

    # ---------------------------------------------------------------- the run

    def run(self, until: str | None = None) -> DataFrame:
        """Run (or finish) the batch; ``until`` stops after the named stage."""
        s = self.settings
        if not self.resume:
            for stage in STAGES:
                self._mark(stage, "open")
        monthly = self._table("seller_month_metrics", lambda: self.stages.monthly)
        scores = self._table("health_scores", lambda: self.stages.scores)
        if until == "health_scores" or until == "seller_month_metrics":
            return self._counts(monthly)
        scored = monthly.join(scores, ["seller_id", "order_month"])
        if until == "interventions":
            self._seller_tables(scored)
            return self._counts(monthly)
        with ThreadPoolExecutor(max_workers=1) as pool:
            models = pool.submit(self._driver_tables, scored)
            snap, actions, segs = self._seller_tables(scored)
            dashboard = self._table(
                "dashboard_dataset", lambda: segments.dashboard_dataset(scored, snap, actions, segs, s)
            )
            importance, summaries = models.result()
        if until == "regression_summaries":
            return self._counts(monthly)
        if not self._completed("report_payload"):
            self._mark("report_payload", "writing")
            write_reports(dashboard, scored, importance, summaries, self.report, self.fingerprint)
            self._mark("report_payload", "done")
            self.ran.append("report_payload")
        else:
            self.reused.append("report_payload")
        return self._counts(monthly)

    def _seller_tables(self, scored: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Write segments and the intervention list; return snapshot, actions and segments."""
        s = self.settings
        snap_metrics = self.stages._keep(snapshot.snapshot_with_metrics(scored))
        snap = snap_metrics.select(*snapshot.SNAPSHOT_COLUMNS)
        actions = snapshot.seller_actions(snap, s)

        def learned():
            clusters = segments.learned_clusters(segments.segment_features(snap_metrics, s), snap, s)
            segs = segments.seller_segments(snap, clusters, s)
            return segments.segment_merchants(snap, actions, segs)

        seg_table = self._table("segment_merchants", learned)
        segs = seg_table.select("seller_id", "cluster_id", "segment")
        self._table("interventions", lambda: segments.interventions(snap, actions, segs))
        return snap, actions, segs

    def _driver_tables(self, scored: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Write regressions and feature importance; return importance and regressions."""
        s = self.settings
        # The forest keeps every core busy, so what is short goes first.
        summaries = self._table(
            "regression_summaries", lambda: drivers.regression_summaries(drivers.regression_sample(scored, s), s)
        )
        return self._table("feature_importance", lambda: drivers.feature_importance(scored, s)), summaries

    def _counts(self, monthly: DataFrame) -> DataFrame:
        return monthly.agg(
            F.count(F.lit(1)).cast("bigint").alias("seller_months"),
            F.countDistinct("seller_id").cast("bigint").alias("sellers"),
        )


def report_tables(dashboard: DataFrame, scored: DataFrame, importance: DataFrame,
                  summaries: DataFrame) -> dict[str, DataFrame]:
    """The report tables of the analyst page, from the exported result tables."""
    return {
        "filtered_latest_view": segments.filtered_latest_view(dashboard),
        "monthly_trend": reports.monthly_trend(scored),
        "monthly_segment_trend": reports.monthly_segment_trend(dashboard),
        "top_drivers": drivers.top_drivers(importance),
        "regression_highlights": drivers.regression_highlights(summaries),
    }


def write_reports(dashboard: DataFrame, scored: DataFrame, importance: DataFrame, summaries: DataFrame,
                  location: str, fingerprint: str | None = None) -> DataFrame:
    """Write the report payload and return each report's record count."""
    months = reports.filter_domains(dashboard).where(F.col("domain") == "month")
    out = exports.write_report_payload(report_tables(dashboard, scored, importance, summaries), months, location)
    if fingerprint is not None:
        spark = dashboard.sparkSession
        manifest = exports.read_payload_manifest(spark, location) or {}
        manifest["fingerprint"] = fingerprint
        storage.write_text(spark, f"{location.rstrip('/')}/manifest.json", json.dumps(manifest, indent=2))
    return out


def seller_health_batch(spark: SparkSession, input_location: str, result_location: str, report_location: str,
                        settings: Settings = DEFAULT, fmt: str = "parquet") -> DataFrame:
    """Run the whole batch from scratch, replacing earlier outputs."""
    return HealthBatch(spark, input_location, result_location, report_location, settings, fmt).run()


def resume_health_batch(spark: SparkSession, input_location: str, result_location: str, report_location: str,
                        settings: Settings = DEFAULT, fmt: str = "parquet") -> DataFrame:
    """Finish a stopped batch: reuse stages completed on the same inputs, redo the rest."""
    return HealthBatch(spark, input_location, result_location, report_location, settings, fmt, resume=True).run()

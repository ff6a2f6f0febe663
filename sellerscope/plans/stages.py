"""Shared stages of the seller-health jobs, each built once per run.

A stage that feeds several passes (statistics, ranks, joins) is checkpointed to
the shared checkpoint folder so that later passes read it instead of replaying
the lineage from the raw tables, and a lost executor costs only its own tasks.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from sellerscope.config import DEFAULT, Settings
from sellerscope.operators import facts as facts_ops
from sellerscope.operators import monthly as monthly_ops
from sellerscope.operators import scoring
from sellerscope.session import cut
from sellerscope.sources.tables import RawTables, load_tables


class Stages:
    def __init__(self, tables: RawTables, settings: Settings = DEFAULT, materialise: bool = True):
        self.tables = tables
        self.settings = settings
        self.materialise = materialise

    @classmethod
    def load(cls, spark: SparkSession, location: str, settings: Settings = DEFAULT, fmt: str = "parquet") -> "Stages":
        return cls(load_tables(spark, location, fmt), settings)

    def _keep(self, df: DataFrame) -> DataFrame:
        return cut(df) if self.materialise else df

    @cached_property
    def facts(self) -> DataFrame:
        return facts_ops.fact_rows(self.tables, self.settings)

    @cached_property
    def monthly(self) -> DataFrame:
        return self._keep(monthly_ops.seller_month_metrics(
            facts_ops.fact_rows(self.tables, self.settings, places=False), self.settings, self.tables.merchants
        ))

    @cached_property
    def zscores(self) -> DataFrame:
        return scoring.metric_zscores(self.monthly, self.settings)

    @cached_property
    def scores(self) -> DataFrame:
        return self._keep(scoring.health_scores(self.monthly, self.settings))

    @cached_property
    def scored(self) -> DataFrame:
        """Seller-month metrics joined to their scores."""
        return scoring.scored_months(self.monthly, self.scores)

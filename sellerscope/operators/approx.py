"""Approximate variants for very large histories: sketch-based percentiles and counts.

The approximate health score replaces exact ranks with a quantile sketch of each
component (partial-aggregated, a few kilobytes per task) and a binary search of
the sketch's grid per row, so its cost is one pass with no sort and no join.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerscope.config import COMPONENTS, DEFAULT, Settings
from sellerscope.functions.columns import month_text
from sellerscope.operators.scoring import component_zscores
from sellerscope.session import cut

GRID = 1000  # sketch grid: quantiles at 1/GRID steps


def _grid_steps(grid: list[float]) -> tuple[list[float], list[float], list[float]]:
    """Distinct grid values, with the score of a value equal to each and of one above it."""
    unique, first, counts = np.unique(grid, return_index=True, return_counts=True)
    score = lambda below, through: np.clip(100.0 * ((below + through) / 2 + 0.5) / (len(grid) + 1), 0, 100)
    return unique.tolist(), score(first, first + counts).tolist(), score(first + counts, first + counts).tolist()


def approx_health_scores(zscores: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Health scores whose percentiles come from a quantile sketch of each component."""
    digits = settings.thresholds.rank_decimals
    names = (*COMPONENTS, "health")
    keyed = cut(component_zscores(zscores, settings).select(
        "seller_id", "order_month", "health_z", *[F.round(f"{c}_z", digits).alias(f"{c}_key") for c in names]
    ))
    probs = [(i + 1) / GRID for i in range(GRID - 1)]
    # The sketch result is len(names) x (GRID - 1) numbers: a bounded driver-side read.
    grids = keyed.approxQuantile([f"{c}_key" for c in names], probs, 1.0 / (10 * GRID))
    ends = keyed.agg(*[f(f"{c}_key").alias(f"{c}_{f.__name__}") for c in names for f in (F.min, F.max)]).first()
    varied = [c for c, grid in zip(names, grids) if grid and ends[f"{c}_min"] != ends[f"{c}_max"]]
    steps = {c: _grid_steps(grid) for c, grid in zip(names, grids) if c in varied}
    out = keyed
    if varied:
        table = keyed.sparkSession.createDataFrame(
            [tuple(values for c in varied for values in steps[c])],
            ", ".join(f"{c}_edges array<double>, {c}_on array<double>, {c}_above array<double>" for c in varied),
        )
        out = keyed.crossJoin(F.broadcast(table))
    for c in varied:
        splits = [float("-inf"), *steps[c][0], float("inf")]
        out = Bucketizer(splits=splits, inputCol=f"{c}_key", outputCol=f"{c}_at", handleInvalid="keep").transform(out)
        at = F.col(f"{c}_at").cast("int")  # the number of edges at or below the value
        at_edge = F.try_element_at(f"{c}_edges", F.greatest(at, F.lit(1))) == F.col(f"{c}_key")
        pick = lambda scores: F.try_element_at(scores, F.greatest(at, F.lit(1)))
        lowest = F.lit(50.0 / GRID)
        out = out.withColumn(f"{c}_score", F.when(at == 0, lowest).when(at_edge, pick(f"{c}_on")).otherwise(pick(f"{c}_above")))
    return out.select(
        "seller_id", "order_month", "health_z",
        *[F.col(f"{c}_score") if c in varied else F.lit(50.0).alias(f"{c}_score") for c in names],
    )


def approx_monthly_buyers(facts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct buyers per seller-month, with exact order counts.

    A sketch grows with the buyers it has seen, so the many small seller-months take little memory.
    """
    registers = math.ceil(2 * math.log2(1.04 / rsd))  # as a power of two
    return facts.groupBy("seller_id", "order_month").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_unique_id", registers)).alias("approx_unique_customers"),
        F.count("order_id").cast("bigint").alias("exact_orders"),
    )


def approx_median_health_by_month(scores: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Sketch quartiles of health per month, and the exact number of seller-months."""
    q = F.percentile_approx("health_score", [0.25, 0.5, 0.75], accuracy)
    return (
        scores.withColumn("order_month_str", month_text("order_month"))
        .groupBy("order_month_str")
        .agg(q.alias("q"), F.count(F.lit(1)).cast("bigint").alias("sellers"))
        .select(
            "order_month_str",
            F.col("q")[0].alias("approx_p25"),
            F.col("q")[1].alias("approx_median"),
            F.col("q")[2].alias("approx_p75"),
            "sellers",
        )
    )

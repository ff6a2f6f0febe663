"""Health scores as they stood at the time: each month scored without the months after it.

Every seller-month belongs to the population of its own month and of all later ones, so the
populations together have about half as many rows as seller-months times months. Medians,
moments and ranks are grouped aggregates over that table, one group per month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sellerscope.config import COMPONENTS, DEFAULT, HEALTH_METRICS, Settings
from sellerscope.functions.columns import finite, rounded
from sellerscope.functions.stats import exact_quantiles, unpivot, value_percentiles
from sellerscope.operators.scoring import SCORED_COLUMNS, add_labels, component_zscores
from sellerscope.operators.snapshot import intervention_priority
from sellerscope.session import cut

SCORES = (*COMPONENTS, "health")


def populations(monthly: DataFrame) -> DataFrame:
    """Each seller-month once for every month (``as_of``) from its own on that has any row.

    ``next_month`` is the seller's next active month, whose score change needs this row again.
    """
    metrics = monthly.select(
        "seller_id", "order_month", F.lead("order_month").over(Window.partitionBy("seller_id").orderBy("order_month")).alias("next_month"),
        *[finite(m).alias(m) for m in HEALTH_METRICS],
    )
    # One row per month of history.
    months = monthly.select(F.col("order_month").alias("as_of")).distinct()
    return metrics.join(F.broadcast(months), F.col("order_month") <= F.col("as_of"))


def zscores_as_of(rows: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Median-imputed z-scores of the health metrics within each population."""
    long = unpivot(rows, ["as_of"], HEALTH_METRICS)
    medians = exact_quantiles(long, "value", [0.5], ["as_of", "column_name"], ["median"])
    medians = cut(medians.groupBy("as_of").agg(*[F.max(F.when(F.col("column_name") == m, F.col("median"))).alias(f"{m}_median") for m in HEALTH_METRICS]))
    # A population without any value has no medians; tables with one row per month are broadcast.
    filled = rows.join(F.broadcast(medians), "as_of", "left").select(
        "seller_id", "order_month", "next_month", "as_of",
        *[F.coalesce(m, f"{m}_median", F.lit(0.0)).alias(m) for m in HEALTH_METRICS],
    )
    measures = {"mean": F.avg, "sd": F.stddev_pop, "least": F.min, "most": F.max}
    moments = cut(filled.groupBy("as_of").agg(*[f(m).alias(f"{m}_{name}") for m in HEALTH_METRICS for name, f in measures.items()]))

    def zscore(m: str):
        constant = (F.col(f"{m}_least") == F.col(f"{m}_most")) | (F.col(f"{m}_sd") == 0)
        z = F.when(constant, F.lit(0.0)).otherwise((F.col(m) - F.col(f"{m}_mean")) / F.col(f"{m}_sd"))
        return ((-z if m in settings.weights.negated else z) + F.lit(0.0)).alias(f"{m}_z")

    return filled.join(F.broadcast(moments), "as_of").select("seller_id", "order_month", "next_month", "as_of", *map(zscore, HEALTH_METRICS))


def health_scores_as_of_month(monthly: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Score every seller-month among the seller-months up to its own month only.

    Medians, means, deviations and ranks all come from that population, and so does the score
    of the seller's previous month with which a change is measured. So later months never
    change a row, and the last month has the scores of ``health_scores``.
    """
    digits = settings.thresholds.rank_decimals
    components = component_zscores(zscores_as_of(populations(monthly), settings), settings)
    keys = cut(components.select(
        "seller_id", "order_month", "next_month", "as_of", "health_z", *[rounded(f"{c}_z", digits).alias(f"{c}_key") for c in SCORES]
    ))
    groups = ["as_of", "component"]
    long = lambda rows, *kept: rows.select(
        "as_of", *kept, F.inline(F.array(*[F.struct(F.lit(c).alias("component"), F.col(f"{c}_key").alias("x")) for c in SCORES]))
    )
    ranks = value_percentiles(long(keys), groups, "x")

    own, before = F.col("order_month") == F.col("as_of"), F.col("next_month") == F.col("as_of")
    wanted = long(keys.where(own | before), "seller_id", own.alias("own"), F.when(own, F.col("health_z")).alias("health_z"))
    score = lambda c, mine: F.max(F.when((F.col("component") == c) & (F.col("own") == F.lit(mine)), F.col("score")))
    scored = wanted.join(ranks, [*groups, "x"]).groupBy("seller_id", F.col("as_of").alias("order_month")).agg(
        F.max("health_z").alias("health_z"),
        *[score(c, True).alias(f"{c}_score") for c in SCORES],
        *[rounded(score(c, True) - score(c, False), digits).alias(f"{c}_score_delta") for c in SCORES],
    )
    return add_labels(scored, settings).select(
        *SCORED_COLUMNS, intervention_priority("health_score", "health_score_delta", settings).alias("intervention_priority")
    )

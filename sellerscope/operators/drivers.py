"""What drives the health score: forest importance and fixed-effects regressions.

The regressions are solved from distributed sufficient statistics. Pass one sums
the products of all variables of all models per partition (numpy inside
``mapInPandas``) and Spark adds the partial matrices; the driver only inverts a
p x p matrix per model (p is the number of regressors plus fixed-effect levels).
Pass two sums the HC3 "meat" x x' e^2 / (1 - h)^2 of all models the same way.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sellerscope.config import DEFAULT, Settings
from sellerscope.functions.columns import finite
from sellerscope.functions.stats import median_impute
from sellerscope.operators.forest import importance_by_tree
from sellerscope.session import cut

# The per-partition sums run in Python workers. Shipping this module's functions by
# value lets the workers run them without the package installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def forest_training_set(scored: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """The ten forest features, median-imputed, with the health score as label."""
    feats = list(settings.forest.features)
    base = scored.select("seller_id", "order_month", *[F.col(f).cast("double").alias(f) for f in feats],
                         F.col("health_score").alias("label"))
    return median_impute(base, feats)


def feature_importance(scored: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Impurity importance of each feature in a random forest for health_score.

    Each tree counts alike: its importances add up to 1, and the forest's are their mean.
    """
    feats = list(settings.forest.features)
    gains = importance_by_tree(forest_training_set(scored, settings), feats, settings.forest)
    totals = gains.sum(axis=1, keepdims=True)
    imp = (gains / np.where(totals > 0, totals, 1.0)).sum(axis=0)
    imp = (imp / (imp.sum() or 1.0)).tolist()
    return scored.sparkSession.createDataFrame(list(zip(feats, imp)), "feature string, importance double")


def top_drivers(importance: DataFrame, n: int = 8) -> DataFrame:
    ordering = [F.col("importance").desc(), F.col("feature").asc()]
    top = importance.orderBy(*ordering).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*ordering)).cast("bigint").alias("rank_position"), "feature", "importance"
    )


def top_category_bucket(monthly: DataFrame, settings: Settings = DEFAULT, top_n: int | None = None) -> DataFrame:
    """Keep the top_n primary categories among seller-months with enough orders; others -> Other."""
    r = settings.regression
    top_n = r.top_categories if top_n is None else top_n
    rows = monthly.where(F.col("order_count") >= r.min_orders).select("seller_id", "order_month", "primary_category")
    ranked = rows.groupBy("primary_category").agg(F.count(F.lit(1)).alias("n"))
    # One row per category value; only top_n survive the limit.
    top = ranked.orderBy(F.col("n").desc(), F.col("primary_category").asc()).limit(top_n).select(
        F.col("primary_category").alias("kept")
    )
    return rows.join(F.broadcast(top), F.col("primary_category") == F.col("kept"), "left").select(
        "seller_id",
        "order_month",
        "primary_category",
        F.coalesce(F.col("kept"), F.lit(r.other_label)).alias("category_bucket"),
    )


SAMPLE_COLUMNS = (
    "seller_id", "order_month", "month_factor", "category_bucket", "avg_review_score", "avg_late_days",
    "repeat_order_rate", "gmv_momentum", "health_score", "log_gmv_control", "log_orders_control",
)


def regression_sample(scored: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Seller-months with enough orders and complete variables, with category and month factors."""
    r = settings.regression
    buckets = top_category_bucket(scored, settings).select("seller_id", "order_month", "category_bucket")
    needed = ["avg_review_score", "avg_late_days", "repeat_order_rate", "gmv_momentum", "health_score", "gmv",
              "order_count"]
    complete = None
    for c in needed:
        cond = finite(c).isNotNull()
        complete = cond if complete is None else complete & cond
    rows = scored.where((F.col("order_count") >= r.min_orders) & complete)
    return rows.join(buckets, ["seller_id", "order_month"]).select(
        "seller_id",
        "order_month",
        F.col("order_month_str").alias("month_factor"),
        "category_bucket",
        "avg_review_score",
        "avg_late_days",
        "repeat_order_rate",
        "gmv_momentum",
        "health_score",
        F.log1p("gmv").alias("log_gmv_control"),
        F.log1p(F.col("order_count").cast("double")).alias("log_orders_control"),
    )


def _design(pdf: pd.DataFrame, numeric: list[str], levels: dict[str, list[str]], scale: np.ndarray) -> np.ndarray:
    """One column each for the intercept, the numeric variables and every factor level but the first."""
    columns = [np.ones(len(pdf)), *(pdf[c].to_numpy(dtype=float) for c in numeric)]
    for factor, values in levels.items():
        found = pdf[factor].to_numpy()
        columns += [(found == level).astype(float) for level in values[1:]]
    return np.column_stack(columns) / scale


def _sum_matrices(df: DataFrame, fn, size: int) -> np.ndarray:
    """Run fn on each partition's rows and add up the flat float arrays it returns."""
    def per_partition(batches):
        acc = np.zeros(size)
        for pdf in batches:
            if len(pdf):
                acc += fn(pdf)
        yield pd.DataFrame({"part": [acc.tolist()]})

    parts = df.mapInPandas(per_partition, "part array<double>")
    total = parts.select(F.posexplode("part").alias("i", "v")).groupBy("i").agg(F.sum("v").alias("v"))
    # p*p + small: a model-sized result.
    values = dict(total.collect())
    return np.array([values.get(i, 0.0) for i in range(size)])


def ols_hc3(sample: DataFrame, target: str, regressors: list[str], controls: list[str],
            factors: list[str]) -> dict:
    """Least squares with fixed effects and HC3 standard errors, from distributed sums."""
    return fit_models(sample, [(target, regressors)], controls, factors)[0]


def fit_models(sample: DataFrame, models: list[tuple[str, list[str]]], controls: list[str],
               factors: list[str]) -> list[dict]:
    """Several least-squares models (target, regressors) with the same controls and factors.

    The products of all variables, targets included, are summed once; every model is solved
    from its part of that matrix. A second pass sums the squared errors of all models.
    """
    numeric = sorted({c for target, regressors in models for c in (target, *regressors)} | set(controls))
    data = sample.select(*numeric, *factors)
    # The factor levels are as many as the design has columns, so they fit in one row. Column
    # scales keep the matrix well conditioned; coefficients are unscaled afterwards.
    found = data.agg(*(F.max(F.abs(c)).alias(c) for c in numeric), *(F.collect_set(f).alias(f) for f in factors)).first()
    levels = {f: sorted(found[f]) for f in factors}
    dummies = sum(max(len(v) - 1, 0) for v in levels.values())
    scale = np.array([1.0, *(found[c] or 1.0 for c in numeric), *[1.0] * dummies])
    size = len(scale)

    def products(pdf: pd.DataFrame) -> np.ndarray:
        z = _design(pdf, numeric, levels, scale)
        return (z.T @ z).ravel()

    total = _sum_matrices(data, products, size * size).reshape(size, size)
    n = total[0, 0]
    fits = []
    for target, regressors in models:
        names = [*regressors, *controls]
        columns = [0, *(1 + numeric.index(c) for c in names), *range(1 + len(numeric), size)]
        y = 1 + numeric.index(target)
        bread = np.linalg.pinv(total[np.ix_(columns, columns)], rcond=1e-12, hermitian=True)
        fits.append((names, columns, y, bread, bread @ total[columns, y]))

    def errors(pdf: pd.DataFrame) -> np.ndarray:
        z = _design(pdf, numeric, levels, scale)
        sums = []
        for _, columns, y, bread, beta in fits:
            x = z[:, columns]
            squares = (z[:, y] - x @ beta) ** 2
            free = (1.0 - ((x @ bread) * x).sum(axis=1)) ** 2
            weights = np.where(free > 1e-12, squares / np.where(free > 1e-12, free, 1.0), 0.0)
            sums += [((x * weights[:, None]).T @ x).ravel(), [squares.sum()]]
        return np.concatenate(sums)

    sums = _sum_matrices(data, errors, sum(len(columns) ** 2 + 1 for _, columns, *_ in fits))
    out = []
    for names, columns, y, bread, beta in fits:
        p = len(columns)
        meat, rss, sums = sums[: p * p].reshape(p, p), sums[p * p], sums[p * p + 1 :]
        spread = total[y, y] - total[0, y] ** 2 / n if n else float("nan")
        units = scale[columns] / scale[y]
        beta, cov = _shortest(total[np.ix_(columns, columns)], scale[columns], beta / units, bread @ meat @ bread / np.outer(units, units))
        terms = {}
        for name, coef, variance in zip(["Intercept", *names], beta, np.diag(cov)):
            se = math.sqrt(max(variance, 0.0))
            terms[name] = (float(coef), se, math.erfc(abs(coef / se) / math.sqrt(2.0)) if se > 0 else float("nan"))
        out.append({"terms": terms, "n_obs": int(n), "r_squared": float(1.0 - rss / spread) if spread > 0 else float("nan")})
    return out


def _shortest(xtx: np.ndarray, scale: np.ndarray, beta: np.ndarray, cov: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The shortest solution in the columns' own units.

    The pseudo-inverse gave the shortest scaled one; what is taken away here is its part in
    the null space of the unscaled design.
    """
    values, vectors = np.linalg.eigh(xtx)
    null = vectors[:, values <= 1e-12 * values.max(initial=0.0)] / scale[:, None]
    if not null.shape[1]:
        return beta, cov
    basis = np.linalg.qr(null)[0]
    project = np.eye(len(beta)) - basis @ basis.T
    return project @ beta, project @ cov @ project


# What a change of one unit means for each regressor, and the name, factor and unit of each target.
CHANGES = {
    "avg_late_days": "one more day of average lateness",
    "avg_review_score": "one more star in the average review",
    "repeat_order_rate": "a rise of the repeat-order rate from none to all orders",
    "gmv_momentum": "one more unit of growth in log sales since the last active month",
    "log1p(gmv)": "sales about 2.7 times as large",
    "log1p(order_count)": "about 2.7 times as many orders",
}
OUTCOMES = {
    "avg_review_score": ("average review", 1, "stars"),
    "repeat_order_rate": ("repeat-order rate", 100, "percentage points"),
    "health_score": ("health score", 1, "points"),
}


def interpret(target: str, term: str, coefficient: float) -> str:
    """A sentence for the reader about one coefficient."""
    outcome, factor, unit = OUTCOMES[target]
    direction = "lower" if coefficient < 0 else "higher"
    return f"Among otherwise equal seller-months, {CHANGES[term]} goes with a {outcome} {abs(coefficient) * factor:.3g} {unit} {direction}."


def regression_summaries(sample: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Three driver models; one row per named regressor and control (3 + 4 + 6 rows)."""
    r = settings.regression
    sample = cut(sample)
    rows = []
    fits = fit_models(sample, [(target, list(regressors)) for _, target, regressors in r.models],
                      [c for c, _ in r.controls], ["category_bucket", "month_factor"])
    for (model, target, regressors), fit in zip(r.models, fits):
        labels = [(c, c) for c in regressors] + list(r.controls)
        for col, term in labels:
            coef, se, pval = fit["terms"][col]
            rows.append((model, term, coef, se, pval, fit["n_obs"], fit["r_squared"], interpret(target, term, coef)))
    schema = ("model string, term string, coefficient double, std_error double, p_value double, "
              "n_obs bigint, r_squared double, interpretation string")
    return sample.sparkSession.createDataFrame(rows, schema)


def regression_highlights(summaries: DataFrame) -> DataFrame:
    return summaries.where(
        F.col("model").isin("H1_review_delay", "Health_driver_model")
        & F.col("term").isin("avg_late_days", "avg_review_score", "gmv_momentum")
    ).select("model", "term", "coefficient", "p_value", "interpretation")

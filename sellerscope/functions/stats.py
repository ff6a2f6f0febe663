"""Exact statistics that stay distributed: quantiles, imputation, z-scores, rank percentiles.

None of these funnels a whole column through one task or the driver:

* Quantiles first bound each wanted rank with an approximate sketch
  (``percentile_approx``, partial-aggregated), then select the exact order
  statistic among the few values inside the bounds.
* Rank percentiles count equal values, range-partition the distinct ones, rank
  inside each slice and add the counts of earlier slices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sellerscope.functions.columns import finite
from sellerscope.session import cut

# Relative rank error of the sketch that brackets each exact quantile.
SKETCH_ACCURACY = 10000


def unpivot(df: DataFrame, keys: Sequence[str], columns: Sequence[str], name: str = "column_name",
            value: str = "value") -> DataFrame:
    """Long form (keys..., name, value) of several numeric columns."""
    pairs = F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias(value)) for c in columns])
    return df.select(*keys, F.explode(pairs).alias("_p")).select(*keys, f"_p.{name}", f"_p.{value}")


def exact_quantiles(df: DataFrame, value: str, probabilities: Sequence[float],
                    group_cols: Sequence[str] = (), out_names: Sequence[str] | None = None) -> DataFrame:
    """Exact quantiles, interpolated linearly at position p (n - 1), per group.

    Returns one row per group with at least one finite value: group columns,
    ``n`` and one column per probability. NaN and infinities are skipped.
    """
    group_cols = list(group_cols)
    out_names = list(out_names or [f"q{i}" for i in range(len(probabilities))])
    eps = 3.0 / SKETCH_ACCURACY
    probes: list[float] = []
    for p in probabilities:
        probes += [max(0.0, p - eps), min(1.0, p + eps)]
    vals = df.select(*group_cols, finite(value).alias("v")).where(F.col("v").isNotNull())
    stats = vals.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("v", probes, SKETCH_ACCURACY).alias("approx"),
    )
    small = F.col("n") <= F.lit(SKETCH_ACCURACY)
    rows = []
    for i, p in enumerate(probabilities):
        pos = F.lit(p) * (F.col("n") - 1)
        lo = F.when(small | F.lit(p - eps <= 0.0), F.lit(float("-inf"))).otherwise(F.col("approx")[2 * i])
        hi = F.when(small | F.lit(p + eps >= 1.0), F.lit(float("inf"))).otherwise(F.col("approx")[2 * i + 1])
        rows.append(
            F.struct(
                F.lit(i).alias("qi"),
                F.floor(pos).cast("bigint").alias("k_lo"),
                F.ceil(pos).cast("bigint").alias("k_hi"),
                (pos - F.floor(pos)).alias("frac"),
                lo.alias("lo"),
                hi.alias("hi"),
            )
        )
    targets = stats.select(*group_cols, "n", F.explode(F.array(*rows)).alias("t")).select(
        *group_cols, "n", "t.*"
    )
    if group_cols:
        tagged = vals.join(targets, group_cols)
    else:
        # One row per wanted probability: a proven-small broadcast.
        tagged = vals.crossJoin(F.broadcast(targets))
    tagged = tagged.where(F.col("v") <= F.col("hi"))
    below = F.col("v") < F.col("lo")
    counted = tagged.groupBy(*group_cols, "qi", "k_lo", "k_hi", "frac", "n",
                             below.alias("below"), F.when(~below, F.col("v")).alias("cv")).agg(
        F.count(F.lit(1)).alias("c")
    )
    w = Window.partitionBy(*group_cols, "qi").orderBy(F.col("below").desc(), F.col("cv").asc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranked = counted.withColumn("end", F.sum("c").over(w) - 1).withColumn("start", F.col("end") - F.col("c") + 1)
    hit_lo = (~F.col("below")) & (F.col("start") <= F.col("k_lo")) & (F.col("end") >= F.col("k_lo"))
    hit_hi = (~F.col("below")) & (F.col("start") <= F.col("k_hi")) & (F.col("end") >= F.col("k_hi"))
    picked = ranked.where(hit_lo | hit_hi).groupBy(*group_cols, "qi", "n").agg(
        F.max(F.when(hit_lo, F.col("cv"))).alias("a"),
        F.max(F.when(hit_hi, F.col("cv"))).alias("b"),
        F.first("frac").alias("frac"),
    )
    q = F.when(F.col("frac") == 0, F.col("a")).when(
        F.col("frac") == 0.5, (F.col("a") + F.col("b")) / 2
    ).otherwise(F.col("a") + (F.col("b") - F.col("a")) * F.col("frac"))
    picked = picked.select(*group_cols, "qi", "n", q.alias("q"))
    return picked.groupBy(*group_cols).agg(
        F.first("n").cast("bigint").alias("n"),
        *[F.max(F.when(F.col("qi") == i, F.col("q"))).alias(name) for i, name in enumerate(out_names)],
    )


def column_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row: ``<c>_median`` for each column (NULL when the column has no finite value)."""
    long = unpivot(df, [], columns)
    med = exact_quantiles(long, "value", [0.5], ["column_name"], ["median"])
    return med.agg(
        *[F.max(F.when(F.col("column_name") == c, F.col("median"))).alias(f"{c}_median") for c in columns]
    ).select(*[F.col(f"{c}_median") for c in columns])


def median_impute(df: DataFrame, columns: Sequence[str], suffix: str = "") -> DataFrame:
    """Replace NULL, NaN and infinities by the column median (0 if it has none)."""
    med = column_medians(df, columns)
    # One projection for all columns: a chain of them takes Spark minutes to plan.
    out = df.crossJoin(F.broadcast(med)).withColumns(
        {f"{c}{suffix}": F.coalesce(finite(c), F.col(f"{c}_median"), F.lit(0.0)) for c in columns}
    )
    return out.drop(*[f"{c}_median" for c in columns])


def standardize(df: DataFrame, columns: Sequence[str], negate: Sequence[str] = (), suffix: str = "_z",
                impute: bool = True) -> DataFrame:
    """Population z-score of each column; 0 throughout for a constant column.

    With ``impute`` the value is median-imputed first (the imputed value is used
    only for the z-score); without it, NULLs stay NULL and the moments skip them.
    """
    work = df
    source = {c: c for c in columns}
    if impute:
        work = median_impute(df, columns, suffix="__imp")
        source = {c: f"{c}__imp" for c in columns}
    moments = work.agg(
        *[
            agg
            for c in columns
            for agg in (
                F.avg(source[c]).alias(f"{c}__mean"),
                F.stddev_pop(source[c]).alias(f"{c}__sd"),
                F.min(source[c]).alias(f"{c}__min"),
                F.max(source[c]).alias(f"{c}__max"),
            )
        ]
    )
    out = work.crossJoin(F.broadcast(moments))
    for c in columns:
        x = F.col(source[c])
        sd = F.col(f"{c}__sd")
        constant = (F.col(f"{c}__min") == F.col(f"{c}__max")) | (sd == 0)
        z = F.when(x.isNull(), F.lit(None).cast("double")).when(constant, F.lit(0.0)).otherwise(
            (x - F.col(f"{c}__mean")) / sd
        )
        if c in negate:
            z = -z
        out = out.withColumn(f"{c}{suffix}", z + F.lit(0.0))
    drop = [f"{c}__{s}" for c in columns for s in ("mean", "sd", "min", "max")]
    if impute:
        drop += list(source.values())
    return out.drop(*drop)


def value_percentiles(values: DataFrame, groups: Sequence[str], value: str, slices: int | None = None) -> DataFrame:
    """Average-rank percentile (0-100] of each distinct value among its group's rows.

    score = 100 (rows below + (rows equal + 1) / 2) / rows; 50 in a group with a single
    distinct value. Returns ``groups``, ``value`` and ``score``. Nulls must be left out before.

    The distinct values are range-partitioned, so that Spark's sampled bounds give every
    slice its share however the values lie; each slice adds the totals of earlier slices.
    """
    counted = values.groupBy(*groups, value).agg(F.count(F.lit(1)).alias("equal"))
    order = [*groups, value]
    ranged = counted.repartitionByRange(slices, *order) if slices else counted.repartitionByRange(*order)
    sliced = cut(ranged.withColumn("slice", F.spark_partition_id()))
    whole = Window.partitionBy(*groups)
    earlier = whole.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    totals = sliced.groupBy(*groups, "slice").agg(F.sum("equal").alias("rows"), F.count(F.lit(1)).alias("values")).select(
        *groups, "slice", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("offset"),
        F.sum("rows").over(whole).alias("n"), F.sum("values").over(whole).alias("values"),
    )
    through = F.sum("equal").over(Window.partitionBy(*groups, "slice").orderBy(value))
    below = F.col("offset") + F.col("through") - F.col("equal")
    score = F.when(F.col("values") == 1, 50.0).otherwise(100.0 * (below + (F.col("equal") + 1.0) / 2.0) / F.col("n"))
    # One row per slice and group it holds: no more than slices and groups together.
    return sliced.withColumn("through", through).join(F.broadcast(totals), [*groups, "slice"]).select(*groups, value, score.alias("score"))


def rank_percentiles(df: DataFrame, keys: Sequence[str], columns: dict[str, str], buckets: int | None = None) -> DataFrame:
    """Add an average-rank percentile (0-100] column for each ``{out: source}`` pair.

    Percentiles are those of ``value_percentiles`` over all rows with a value, cut into
    ``buckets`` slices (by default the session's shuffle partitions). ``keys`` identify a row
    and are never null.
    """
    df = cut(df)
    values = F.array(*[F.struct(F.lit(out).alias("metric"), F.col(source).cast("double").alias("x")) for out, source in columns.items()])
    long = df.select(F.struct(*keys).alias("row"), F.explode(values).alias("v")).select("row", "v.*").where("x is not null")
    scores = value_percentiles(long, ["metric"], "x", buckets)
    wide = long.join(scores, ["metric", "x"]).groupBy("row").agg(*[F.max(F.when(F.col("metric") == out, F.col("score"))).alias(out) for out in columns])
    return df.join(wide.select("row.*", *columns), list(keys), "left")


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max of each column, nulls skipped."""
    long = unpivot(df, [], columns).where(F.col("value").isNotNull() & ~F.isnan("value"))
    moments = long.groupBy("column_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("count"),
        F.avg("value").alias("mean"),
        F.when(F.count(F.lit(1)) >= 2, F.stddev_samp("value")).alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    quart = exact_quantiles(long, "value", [0.25, 0.5, 0.75], ["column_name"], ["p25", "p50", "p75"]).drop("n")
    names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(columns)], "column_name string, pos int")
    return (
        names.join(moments, "column_name", "left")
        .join(quart, "column_name", "left")
        .select(
            "column_name",
            F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
            "mean", "std", "min", "p25", "p50", "p75", "max",
        )
    )


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair over rows where both are non-null.

    NULL when fewer than two such rows or either column is constant there.
    """
    aggs = []
    pairs = []
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            if j < i:
                continue
            both = F.col(a).isNotNull() & F.col(b).isNotNull() & ~F.isnan(a) & ~F.isnan(b)
            x = F.when(both, F.col(a).cast("double"))
            y = F.when(both, F.col(b).cast("double"))
            tag = f"p{i}_{j}"
            aggs += [
                F.count(x).alias(f"{tag}_n"),
                F.covar_pop(x, y).alias(f"{tag}_cov"),
                F.stddev_pop(x).alias(f"{tag}_sx"),
                F.stddev_pop(y).alias(f"{tag}_sy"),
            ]
            pairs.append((i, j, tag))
    m = df.agg(*aggs)
    rows = []
    for i, j, tag in pairs:
        r = F.when(
            (F.col(f"{tag}_n") >= 2) & (F.col(f"{tag}_sx") > 0) & (F.col(f"{tag}_sy") > 0),
            F.least(F.lit(1.0), F.greatest(F.lit(-1.0),
                    F.col(f"{tag}_cov") / (F.col(f"{tag}_sx") * F.col(f"{tag}_sy")))),
        )
        if i == j:
            r = F.when(r.isNotNull(), F.lit(1.0))
        rows.append(F.struct(F.lit(columns[i]).alias("x"), F.lit(columns[j]).alias("y"), r.alias("correlation")))
        if i != j:
            rows.append(F.struct(F.lit(columns[j]).alias("x"), F.lit(columns[i]).alias("y"), r.alias("correlation")))
    return m.select(F.explode(F.array(*rows)).alias("r")).select("r.*")

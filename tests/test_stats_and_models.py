"""Distributed statistics against brute force, and the models against numpy and planted data."""

from __future__ import annotations

import math
import random
import subprocess
import sys

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from sellerscope.config import DEFAULT
from sellerscope.functions import stats
from sellerscope.operators import drivers, explore, forest, segments
from sellerscope.sources import exports
from sellerscope.sources.tables import MissingInputError, load_tables
from tables import buyer, line, order, raw_tables, review


def _np_quantile(values, p):
    return float(np.quantile(np.array(values, dtype=float), p, method="linear"))


@pytest.mark.parametrize("n", [1, 2, 7, 1000, 25000])
def test_exact_quantiles_match_numpy(spark, n):
    rng = random.Random(n)
    # Many ties (rounded values) and a long tail, in two groups.
    rows = [(i % 2, round(rng.lognormvariate(0, 1), 2)) for i in range(n)]
    df = spark.createDataFrame(rows, "g int, v double")
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    got = {r["g"]: r for r in stats.exact_quantiles(df, "v", probs, ["g"]).collect()}
    for g in {r[0] for r in rows}:
        vals = [v for gg, v in rows if gg == g]
        for i, p in enumerate(probs):
            assert math.isclose(got[g][f"q{i}"], _np_quantile(vals, p), rel_tol=1e-12, abs_tol=1e-12)
        assert got[g]["n"] == len(vals)


def test_rank_percentiles_match_brute_force(spark):
    rng = random.Random(3)
    xs = [round(rng.gauss(0, 1), 1) for _ in range(3000)] + [0.0] * 1000
    df = spark.createDataFrame(list(enumerate(xs)), "k long, x double")
    got = {r["k"]: r["s"] for r in stats.rank_percentiles(df, ["k"], {"s": "x"}, buckets=32).collect()}
    n = len(xs)
    for k in range(0, n, 37):
        below = sum(1 for v in xs if v < xs[k])
        eq = sum(1 for v in xs if v == xs[k])
        assert math.isclose(got[k], 100.0 * (below + (eq + 1) / 2) / n, rel_tol=1e-12)


@pytest.mark.parametrize("xs", [
    [1.0] * 500 + [2.0] * 1500,
    [0.0] * 1900 + [k / 100 for k in range(100)],
    [None, 1.0, None, 5.0, 5.0],
])
def test_rank_percentiles_with_heavy_ties(spark, xs):
    df = spark.createDataFrame(list(enumerate(xs)), "k long, x double")
    got = {r["k"]: r["s"] for r in stats.rank_percentiles(df, ["k"], {"s": "x"}, buckets=16).collect()}
    filled = [x for x in xs if x is not None]
    expected = {x: 100.0 * (sum(v < x for v in filled) + (filled.count(x) + 1) / 2) / len(filled) for x in set(filled)}
    assert len(got) == len(xs)
    assert all(got[k] is None if x is None else math.isclose(got[k], expected[x], rel_tol=1e-12) for k, x in enumerate(xs))


def test_describe_and_correlation(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 4.1, 5.0), (3.0, 5.9, 5.0), (None, 1.0, 5.0)],
                               "a double, b double, c double")
    d = {r["column_name"]: r for r in stats.describe(df, ["a", "b"]).collect()}
    assert d["a"]["count"] == 3 and d["a"]["p50"] == 2.0 and math.isclose(d["a"]["std"], 1.0)
    corr = {(r["x"], r["y"]): r["correlation"] for r in stats.pairwise_correlations(df, ["a", "b", "c"]).collect()}
    assert corr[("a", "c")] is None and corr[("c", "c")] is None
    assert corr[("a", "a")] == 1.0 and math.isclose(corr[("a", "b")], corr[("b", "a")])
    assert math.isclose(corr[("a", "b")], float(np.corrcoef([1, 2, 3], [2, 4.1, 5.9])[0, 1]), rel_tol=1e-9)


def _hc3_numpy(x, y):
    xtx_inv = np.linalg.pinv(x.T @ x)
    beta = xtx_inv @ x.T @ y
    e = y - x @ beta
    h = np.einsum("ij,jk,ik->i", x, xtx_inv, x)
    meat = (x * (e ** 2 / (1 - h) ** 2)[:, None]).T @ x
    cov = xtx_inv @ meat @ xtx_inv
    return beta, np.sqrt(np.diag(cov))


def test_ols_hc3_matches_dense_numpy(spark):
    rng = np.random.default_rng(0)
    n = 400
    late = rng.exponential(2, n)
    size = rng.normal(5, 1, n)
    cat = rng.choice(["a", "b", "c"], n)
    month = rng.choice(["2022-01", "2022-02"], n)
    y = 4.5 - 0.1 * late + 0.05 * size + (cat == "b") * 0.3 + rng.normal(0, 0.5 + 0.1 * late, n)
    rows = [(float(y[i]), float(late[i]), float(size[i]), str(cat[i]), str(month[i])) for i in range(n)]
    df = spark.createDataFrame(rows, "y double, late double, size double, cat string, month string")
    fit = drivers.ols_hc3(df, "y", ["late"], ["size"], ["cat", "month"])
    x = np.column_stack([np.ones(n), late, size, cat == "b", cat == "c", month == "2022-02"]).astype(float)
    beta, se = _hc3_numpy(x, y)
    coef, err, p = fit["terms"]["late"]
    assert math.isclose(coef, beta[1], rel_tol=1e-8) and math.isclose(err, se[1], rel_tol=1e-8)
    assert math.isclose(p, math.erfc(abs(beta[1] / se[1]) / math.sqrt(2)), rel_tol=1e-6)
    resid = y - x @ beta
    assert math.isclose(fit["r_squared"], 1 - resid @ resid / ((y - y.mean()) @ (y - y.mean())), rel_tol=1e-8)
    assert fit["n_obs"] == n


def test_kmeans_finds_separated_blobs(spark):
    rng = np.random.default_rng(1)
    rows = []
    for c, centre in enumerate([-10.0, 0.0, 10.0]):
        for i in range(60):
            rows.append((f"s{c}-{i}", *[float(v) for v in rng.normal(centre, 0.5, 12)], 20.0 * (c + 1)))
    names = [f"f{i}_z" for i in range(12)]
    df = spark.createDataFrame(rows, "seller_id string, " + ", ".join(f"{n} double" for n in names)
                               + ", health_score double")
    clusters = segments.learned_clusters(df.drop("health_score"), df.select("seller_id", "health_score"),
                                         n_clusters=3)
    got = {r["seller_id"]: r["cluster_id"] for r in clusters.collect()}
    for c in range(3):
        assert {got[f"s{c}-{i}"] for i in range(60)} == {c}


def test_forest_ranks_planted_feature_first(spark):
    from sellerscope.config import DEFAULT, ForestSettings, Settings

    rng = np.random.default_rng(2)
    feats = list(DEFAULT.forest.features)
    n = 600
    data = rng.normal(size=(n, len(feats)))
    label = 10 * data[:, 3]
    rows = [("s", i, *[float(v) for v in data[i]], float(label[i])) for i in range(n)]
    df = spark.createDataFrame(rows, "seller_id string, order_month int, " + ", ".join(f"{f} double" for f in feats)
                               + ", health_score double")
    small = Settings(forest=ForestSettings(num_trees=20, max_bins=32))
    imp = {r["feature"]: r["importance"] for r in drivers.feature_importance(df, small).collect()}
    assert max(imp, key=imp.get) == feats[3]
    assert math.isclose(sum(imp.values()), 1.0, abs_tol=1e-9) and min(imp.values()) >= 0


def test_forest_is_the_same_when_many_tasks_split_its_large_nodes(spark):
    from sellerscope.config import ForestSettings
    from sellerscope.operators.forest import importance_by_tree

    rng = np.random.default_rng(5)
    x = rng.normal(size=(900, 3))
    rows = [(*map(float, r), float(3 * r[0] + r[1] ** 2)) for r in x]
    df = spark.createDataFrame(rows, "a double, b double, c double, label double")
    alone, shared = (
        importance_by_tree(df, ["a", "b", "c"], ForestSettings(num_trees=6, max_bins=32, rows_per_block=300, rows_per_node=n))
        for n in (10_000, 200)
    )
    assert alone.shape == (6, 3) and np.allclose(alone, shared, rtol=1e-6)
    assert (alone[:, 0] > alone[:, 1]).all() and (alone[:, 1] > alone[:, 2]).all()


def test_exploration_grain_and_whole_day_delay(spark):
    t = raw_tables(
        spark,
        orders=[order("o1", "c1", delivered="2022-01-19 12:00:00", estimated="2022-01-20 00:00:00"),
                order("o2", "c1", purchased="2022-01-12 00:00:00")],
        items=[line("o1", price=10.0), line("o2", price=5.0)],
        reviews=[review("o1", "r1", 5.0), review("o1", "r2", 3.0)],
        buyers=[buyer("c1", "u1")],
    )
    facts_df = explore.item_facts(t)
    feats = {(r["order_id"], r["review_id"]): r for r in explore.item_features(facts_df).collect()}
    assert feats[("o1", "r1")]["delivery_delay"] == -1.0
    assert feats[("o2", None)]["good_review"] is False
    m = explore.item_monthly_metrics(explore.item_features(facts_df)).first()
    assert m["gmv"] == 25.0 and m["order_count"] == 2
    rate = explore.lifetime_repeat_rate(facts_df, explore.repeat_customer_orders(facts_df)).first()
    assert rate["repeat_rate"] == 1.0


def test_csv_round_trip_keeps_awkward_text(spark, tmp_path):
    # Made-up interpretation texts with a comma, quotes and a line break.
    rows = [("m", "t1", 1.0, 0.1, 0.5, 10, 0.2, 'says "hi", then\nleaves'), ("m", "t2", None, None, None, 10, None, ""),
            ("m", "t3", -0.0, 1e-300, 0.1 + 0.2, None, 1.0, "  padded  "), ("m", "t4", 1.0, 1.0, 1.0, 1, 1.0, None)]
    df = spark.createDataFrame(rows, exports.RESULT_SCHEMAS["regression_summaries"])
    folder = str(tmp_path / "reg")
    exports.write_csv(df, folder)
    back = exports.read_csv(spark, folder, "regression_summaries")
    assert sorted(back.collect()) == sorted(df.collect())


def test_missing_column_is_named(spark, tmp_path, sf_small):
    import shutil
    from pathlib import Path

    target = tmp_path / "tables"
    target.mkdir()
    for table in Path(sf_small).glob("*.parquet"):
        if table.name != "products.parquet":
            (shutil.copytree if table.is_dir() else shutil.copyfile)(table, target / table.name)
    spark.read.parquet(f"{sf_small}/products.parquet").drop("product_category_name").write.parquet(
        str(target / "products.parquet"))
    with pytest.raises(MissingInputError, match="product_category_name"):
        load_tables(spark, str(target))
    empty = tmp_path / "none"
    empty.mkdir()
    with pytest.raises(MissingInputError, match="order_headers"):
        load_tables(spark, str(empty))


def test_singular_design_gets_the_shortest_solution(spark):
    import numpy as np

    from sellerscope.operators.drivers import ols_hc3

    rng = np.random.default_rng(4)
    a, c = rng.normal(size=60), rng.normal(size=60)
    y = 2 * a + c + rng.normal(size=60)
    rows = [(float(t), float(u), float(10 * u), float(v), "g") for t, u, v in zip(y, a, c)]
    fit = ols_hc3(spark.createDataFrame(rows, "y double, a double, b double, c double, f string"), "y", ["a", "b"], ["c"], ["f"])
    want = np.linalg.pinv(np.column_stack([np.ones(60), a, 10 * a, c])) @ y
    assert np.allclose([fit["terms"][t][0] for t in ("Intercept", "a", "b", "c")], want)


def test_large_seller_is_spread_over_tasks(spark, sf_small):
    from sellerscope.plans.stages import Stages

    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        stages = Stages.load(spark, sf_small)
        stages.materialise = False
        plan = stages.monthly._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    dealt = [line.split("hashpartitioning(")[1] for line in plan.splitlines() if "hashpartitioning(" in line]
    by_buyer = [d for d in dealt if "customer_unique_id" in d.split("), ")[0]]
    by_month = [d for d in dealt if d.startswith("seller_id") and "order_month" in d.split("), ")[0]]
    assert by_buyer and by_month


def test_forest_tasks_need_no_package_on_the_workers(tmp_path):
    tasks = [forest._samples(DEFAULT.forest, 10, {}, set()), forest._grow_small(DEFAULT.forest, 10)]
    code = "import pickle, sys; pickle.load(sys.stdin.buffer)"
    # Isolated, so that only installed packages can be imported.
    subprocess.run([sys.executable, "-I", "-c", code], input=cloudpickle.dumps(tasks), cwd=tmp_path, check=True)

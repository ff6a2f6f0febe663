"""Exported result tables read back equal to the query results."""

from __future__ import annotations

from row_checks import assert_same_rows
from sellerscope import jobs
from sellerscope.sources import exports

KEYS = {
    "seller_month_metrics": ["seller_id", "order_month"],
    "health_scores": ["seller_id", "order_month"],
    "dashboard_dataset": ["seller_id", "order_month"],
    "interventions": ["seller_id"],
    "regression_summaries": ["model", "term"],
}


class _Rows:
    """Adapter giving a Spark DataFrame the DuckDB relation interface of assert_same_rows."""

    def __init__(self, df):
        self.columns = df.columns
        self._rows = [tuple(r) for r in df.collect()]

    def fetchall(self):
        return self._rows


def test_export_round_trip(spark, sf_small, tmp_path):
    results = jobs.result_tables(spark, sf_small)
    subset = {k: results[k] for k in KEYS}
    location = str(tmp_path / "results")
    counts = dict(exports.export_tables(subset, location).collect())
    for name, key in KEYS.items():
        back = exports.read_csv(spark, exports.table_folder(location, name), name)
        assert counts[name] == results[name].count()
        assert_same_rows(back, _Rows(results[name]), key, rel=0.0, abs_tol=0.0)

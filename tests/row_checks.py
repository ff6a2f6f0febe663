"""DuckDB views over the test tables, and comparison of their rows with Spark's."""

from __future__ import annotations

import math

TABLES = ("order_headers", "order_items", "order_reviews", "buyers", "merchants", "products", "category_translation")


def duck_for(folder: str):
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v
    return v


def assert_same_rows(spark_df, duck_rel, key, cols=None, rel=1e-9, abs_tol=1e-9):
    """Compare a Spark DataFrame with DuckDB rows, matched by key, floats within tolerance."""
    cols = cols or spark_df.columns
    srows = [r.asDict() for r in spark_df.select(*cols).collect()]
    dcols = [c for c in duck_rel.columns]
    drows = [dict(zip(dcols, r)) for r in duck_rel.fetchall()]
    assert len(srows) == len(drows), f"row count {len(srows)} != {len(drows)}"
    index = {tuple(r[k] for k in key): r for r in drows}
    assert len(index) == len(drows), "oracle key not unique"
    bad = []
    for r in srows:
        k = tuple(r[c] for c in key)
        assert k in index, f"key {k} missing from oracle"
        o = index[k]
        for c in cols:
            a, b = _norm(r[c]), _norm(o[c])
            if isinstance(a, float) or isinstance(b, float):
                if a is None or b is None:
                    ok = a is None and b is None
                else:
                    ok = math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
            else:
                ok = a == b
            if not ok:
                bad.append((k, c, a, b))
    assert not bad, f"{len(bad)} mismatches, first: {bad[:5]}"

"""Reference SQL (DuckDB dialect) by query name, gathered from the ``*_sql`` modules.

Each statement reads views named after the raw tables and states what the
query of the same name returns; the tests compare the Spark jobs with it.
"""

from __future__ import annotations

from sellerscope.operators import explore_sql, facts_sql, outreach_sql, reports_sql, scoring_sql, trends_sql


def _collect() -> dict[str, str]:
    out: dict[str, str] = {}
    for module in (facts_sql, scoring_sql, reports_sql, explore_sql, trends_sql, outreach_sql):
        for name, value in vars(module).items():
            if name.endswith("_SQL") and name != "TIME_SQL" and isinstance(value, str):
                out[name[: -len("_SQL")].lower()] = value
    return out


ORACLES = _collect()

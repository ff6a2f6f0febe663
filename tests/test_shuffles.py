"""Large tables are moved between tasks no more often than needed."""

from __future__ import annotations

import re

import pytest

from sellerscope.operators import explore, facts, monthly
from sellerscope.plans import incremental
from tables import buyer, line, order, raw_tables, review


@pytest.fixture
def large(spark):
    """One order, planned as if no table were small enough to be sent to every task."""
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield raw_tables(spark, orders=[order("o1")], items=[line("o1")], reviews=[review("o1", "r1", 5.0)], buyers=[buyer("c1", "b1")])
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)


def _moves(df, *keys: str) -> int:
    """How often the plan deals rows out by these keys."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return len(re.findall(r"hashpartitioning\(" + ", ".join(rf"{k}#\d+L?" for k in keys) + r", \d+\)", plan))


def test_seller_orders_stay_where_their_order_is(large):
    rollup = facts.order_seller_rollup(large)
    assert _moves(rollup, "order_id", "seller_id") == 0
    # Buyers go to the order headers, which then go to the lines.
    assert _moves(facts.repeat_order_sequence(large), "order_id") == 2


def test_returning_buyers_are_found_in_one_pass(large):
    assert _moves(explore.repeat_customer_orders(explore.item_facts(large)), "seller_id", "customer_unique_id") == 1


def test_order_lines_are_dealt_out_by_order_once(large):
    assert _moves(facts.order_seller_rollup(large), "order_id") == 1


def test_a_merge_that_touches_most_sellers_moves_no_more_than_a_rebuild(spark, large):
    rebuilt = monthly.seller_month_metrics(facts.fact_rows(large, places=False), merchants=large.merchants)
    moves = _moves(rebuilt, "order_id")
    stored = spark.createDataFrame(rebuilt.collect(), rebuilt.schema)
    merged = incremental.upsert_seller_months(stored, large, large)
    assert _moves(merged, "order_id") == moves

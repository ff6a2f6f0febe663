"""Streams whose rows arrive late, repeated and out of order (all rows are made up for the tests)."""

from __future__ import annotations

from pathlib import Path

from row_checks import assert_same_rows
from tables import buyer, line, merchant, order, raw_tables, review
from test_exports import _Rows

from sellerscope.operators import facts
from sellerscope.streaming import pipelines

NAMES = ("order_headers", "order_items", "order_reviews")


def arrive(tables, folder, step: int) -> None:
    for name in NAMES:
        getattr(tables, name).coalesce(1).write.parquet(f"{folder}/{name}/{step}")


def test_streams_follow_late_and_repeated_rows(spark, tmp_path):
    shared = {"buyers": [buyer("c1", "u1"), buyer("c2", "u1")], "merchants": [merchant("s1"), merchant("s2")]}
    first = {"items": [line("a"), line("b", price=5.5), line("b", item=2, seller="s2")], "orders": [order("b", "c2", purchased="2022-03-01 09:00:00")]}
    # The buyer's first order arrives last, as do a review, a repeated line and a line without an order.
    late = {"items": [line("b", price=5.5), line("none"), line(None)], "orders": [order("a", "c1")], "reviews": [review("b", "r1", 2.0)]}
    live = {name: f"{tmp_path}/{name}/*/*.parquet" for name in NAMES}

    def run(lookups):
        kpis = pipelines.run_seller_month_kpis(spark, live["order_headers"], live["order_items"], f"{tmp_path}/k", f"{tmp_path}/kc")
        return kpis, pipelines.run_order_seller_facts(spark, live, lookups, f"{tmp_path}/f", f"{tmp_path}/fc")

    early = raw_tables(spark, **first, **shared)
    arrive(early, tmp_path, 1)
    kpis, rows = run(early)
    month = lambda r: (r.seller_id, r.order_month.month, r.gmv, r.order_count, r.item_count)
    assert sorted(map(month, kpis.collect())) == [("s1", 3, 5.5, 1, 1), ("s2", 3, 10.0, 1, 1)]
    assert {(r.order_id, r.customer_seller_order_number) for r in rows.collect()} == {("b", 1)}

    arrive(raw_tables(spark, **late), tmp_path, 2)
    everything = raw_tables(spark, **{k: first.get(k, []) + late.get(k, []) for k in ("orders", "items", "reviews")}, **shared)
    for _ in range(2):
        kpis, rows = run(everything)
        assert sorted(map(month, kpis.collect())) == [("s1", 1, 10.0, 1, 1), ("s1", 3, 5.5, 1, 1), ("s2", 3, 10.0, 1, 1)]
        assert_same_rows(rows, _Rows(facts.order_seller_facts(everything)), ["order_id", "seller_id"])
    assert {(r.order_id, r.seller_id, r.customer_seller_order_number) for r in rows.collect()} == {("a", "s1", 1), ("b", "s1", 2), ("b", "s2", 1)}
    assert list(Path(f"{tmp_path}/kc/state").rglob("*.zip")) or list(Path(f"{tmp_path}/kc/state").rglob("*.changelog"))

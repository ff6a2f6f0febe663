"""A merge into stored seller-months equals a rebuild and leaves other sellers' files alone."""

from __future__ import annotations

from pathlib import Path

from row_checks import assert_same_rows
from tables import buyer, line, merchant, order, raw_tables, review
from test_exports import _Rows

from sellerscope.plans import incremental
from sellerscope.plans.stages import Stages

SELLERS = [f"s{k}" for k in range(12)]


def files(folder) -> dict[str, int]:
    return {str(p): p.stat().st_mtime_ns for p in Path(folder).glob("bucket=*/*.parquet")}


def test_untouched_buckets_keep_their_files(spark, tmp_path):
    orders = [order(f"o{k}{m}", f"c{k}", purchased=f"2022-0{m}-10 10:00:00") for k in range(12) for m in (1, 2, 3)]
    lines = [line(f"o{k}{m}", seller=s) for k, s in enumerate(SELLERS) for m in (1, 2, 3)]
    shared = {"buyers": [buyer(f"c{k}", f"u{k}") for k in range(12)], "merchants": [merchant(s) for s in SELLERS]}
    late = {"orders": [order("late", "c1", purchased="2022-02-01 10:00:00")], "items": [line("late", seller="s1", price=99.0)], "reviews": [review("o32", "r1", 1.0)]}
    before = raw_tables(spark, orders=orders, items=lines, **shared)
    after = raw_tables(spark, orders=orders + late["orders"], items=lines + late["items"], reviews=late["reviews"], **shared)

    location = f"{tmp_path}/stored"
    incremental.store_seller_months(Stages(before).monthly, location, buckets=16)
    old = files(location)
    replaced = incremental.merge_seller_months(spark, location, after, raw_tables(spark, **late), buckets=16)
    new = files(location)
    assert 1 <= len(replaced) <= 2
    same = {path for path in old if not any(f"bucket={b}/" in path for b in replaced)}
    assert same and all(new[path] == old[path] for path in same) and not (old.keys() - same) & new.keys()
    assert_same_rows(incremental.stored_seller_months(spark, location), _Rows(Stages(after).monthly), ["seller_id", "order_month"])
    assert incremental.merge_seller_months(spark, location, after, raw_tables(spark), buckets=16) == [] and files(location) == new

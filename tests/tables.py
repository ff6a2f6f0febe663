"""Builders of small raw tables for hand-worked cases (all rows are made up for the tests)."""

from __future__ import annotations

from sellerscope.sources.tables import SCHEMAS, RawTables, conform


def frame(spark, name: str, rows: list[dict]):
    cols = SCHEMAS[name]
    ddl = ", ".join(f"{c} {t}" for c, t in cols)
    data = [tuple(r.get(c) for c, _ in cols) for r in rows]
    return conform(name, spark.createDataFrame(data, ddl))


def raw_tables(spark, orders=(), items=(), reviews=(), buyers=(), merchants=(), products=(), translation=()):
    return RawTables(
        order_headers=frame(spark, "order_headers", list(orders)),
        order_items=frame(spark, "order_items", list(items)),
        order_reviews=frame(spark, "order_reviews", list(reviews)),
        buyers=frame(spark, "buyers", list(buyers)),
        merchants=frame(spark, "merchants", list(merchants)),
        products=frame(spark, "products", list(products)),
        category_translation=frame(spark, "category_translation", list(translation)),
    )


def order(oid, customer="c1", status="delivered", purchased="2022-01-10 10:00:00", delivered="2022-01-15 10:00:00",
          estimated="2022-01-20 00:00:00"):
    return {
        "order_id": oid, "customer_id": customer, "order_status": status, "order_purchase_timestamp": purchased,
        "order_approved_at": purchased, "order_delivered_carrier_date": purchased,
        "order_delivered_customer_date": delivered, "order_estimated_delivery_date": estimated,
    }


def line(oid, item=1, seller="s1", price=10.0, freight=1.0, product="p1"):
    return {"order_id": oid, "order_item_id": item, "product_id": product, "seller_id": seller, "price": price,
            "freight_value": freight}


def review(oid, rid, score):
    return {"review_id": rid, "order_id": oid, "review_score": score}


def buyer(cid, person, state="SP"):
    return {"customer_id": cid, "customer_unique_id": person, "customer_state": state}


def merchant(sid, city="Campinas", state="SP"):
    return {"seller_id": sid, "seller_city": city, "seller_state": state}

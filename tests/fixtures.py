"""Small raw extracts built in the tests. All names, ids and values are made up for the tests."""

from __future__ import annotations

import datetime as dt

from basketry.sources.extracts import BUSINESS_COLUMNS, RAW_SCHEMAS

_LANDED = dt.datetime(2025, 1, 2, tzinfo=dt.timezone.utc)


def raw(spark, table: str, rows: list[dict]):
    """Raw extract rows; missing business columns are null, ingest_seq follows list order."""
    out = []
    for i, r in enumerate(rows):
        values = [r.get(c) for c in BUSINESS_COLUMNS[table]]
        values.append(r.get("ingest_seq", i + 1))
        if "loaded_at" in RAW_SCHEMAS[table].fieldNames():
            values.append(r.get("loaded_at", _LANDED))
        out.append(tuple(values))
    return spark.createDataFrame(out, RAW_SCHEMAS[table])


def customer(cid: str, **kw) -> dict:
    base = {"customer_id": cid, "customer_name": "ann lee", "gender": "Female", "age": "40", "city": "oslo",
            "state": "oslo", "country": "norway", "signup_date": "2022-01-01"}
    base.update(kw)
    return base


def product(pid: str, **kw) -> dict:
    base = {"product_id": pid, "product_name": f"Item {pid}", "category": "Home", "sub_category": "Storage",
            "brand": "Acme", "cost_price": "5.00", "selling_price": "10.00"}
    base.update(kw)
    return base


def order(oid: str, cid: str, date: str, status: str = "Completed", **kw) -> dict:
    base = {"order_id": oid, "customer_id": cid, "order_date": date, "shipment_date": None,
            "payment_method": "Credit Card", "order_status": status, "total_amount": "0"}
    base.update(kw)
    return base


def item(iid: str, oid: str, pid: str, q: str = "1", p: str = "10.00", d: str = "0", **kw) -> dict:
    base = {"order_item_id": iid, "order_id": oid, "product_id": pid, "quantity": q, "price_per_unit": p,
            "discount": d}
    base.update(kw)
    return base


def extracts(spark, customers=(), products=(), orders=(), items=(), returns=()):
    return {"customers": raw(spark, "customers", list(customers)), "products": raw(spark, "products", list(products)),
            "orders": raw(spark, "orders", list(orders)), "order_items": raw(spark, "order_items", list(items)),
            "returns": raw(spark, "returns", list(returns))}

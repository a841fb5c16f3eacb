"""Cleaning rules on small made-up extracts with the awkward rows that matter."""

from __future__ import annotations

import datetime as dt

from basketry.plans.shop import Shop
from tests.fixtures import customer, extracts, item, order, product


def _by_id(df, key):
    return {r[key]: r for r in df.collect()}


def test_customers(spark):
    rows = [
        customer("C1", customer_name="  o'brien   smith ", age="33.5"),
        customer("C1", customer_name="other name"),              # same id later: first row stays
        customer("C2", gender=" female ", age="abc", city=None),
        customer("C2", gender=" female ", age="abc", city=None),  # exact repeat
        customer("C3", gender="non-binary", age="12", customer_name="   "),
        customer("C4", gender="F", age="95", signup_date="2024-02-30"),
        customer("C5", gender="PREFER NOT TO SAY", age="32.5", customer_name="NA", signup_date="13/07/2023"),
    ]
    shop = Shop(spark, extracts(spark, customers=rows))
    got = _by_id(shop.customers, "customer_id")
    assert sorted(got) == ["C1", "C2", "C3", "C4", "C5"]
    assert got["C1"].customer_name == "O'Brien Smith" and got["C1"].age == 34   # 33.5 -> 34 (half to even)
    assert got["C5"].age == 32                                                  # 32.5 -> 32 (half to even)
    assert got["C2"].gender == "Female" and got["C2"].city == "Unknown"
    assert got["C3"].gender == "Non-binary" and got["C3"].age == 18 and got["C3"].customer_name == "Customer C3"
    assert got["C4"].gender == "Unknown" and got["C4"].age == 90
    assert got["C5"].gender == "Prefer not to say" and got["C5"].customer_name == "Customer C5"
    # ages 34, 18, 90, 32 -> median 33 for the unparseable one
    assert got["C2"].age == 33
    # valid signup dates are all 2022-01-01 -> the median fills the two bad ones
    assert got["C4"].signup_date == dt.date(2022, 1, 1) and got["C5"].signup_date == dt.date(2022, 1, 1)


def test_products(spark):
    rows = [product("P1", brand=None, cost_price="12.00", selling_price="10.00"),
            product("P2", selling_price=None, cost_price="n/a", category=" Toys "),
            product("P3", selling_price="20.00", cost_price="7.00")]
    got = _by_id(Shop(spark, extracts(spark, products=rows)).products, "product_id")
    assert got["P1"].brand == "Private Label" and got["P1"].cost_price == 10.0      # capped at selling price
    assert got["P2"].selling_price == 15.0 and got["P2"].category == "Toys"         # median of 10 and 20
    assert got["P2"].cost_price == 9.5                                              # median of 12 and 7


def test_orders_items_returns(spark):
    customers = [customer("C1"), customer("C2")]
    products = [product("P1")]
    orders = [
        order("O1", "C1", "2024-01-10", "completed", payment_method="Pay Pal "),
        order("O2", " C1", "2024-01-11", "lost", payment_method="PayPal"),
        order("O3", "C1", "2024-01-12", "Cancelled", payment_method="upi"),
        order("O4", "C9", "2024-01-13"),                                  # unknown customer
        order("O5", "C2", "2024-13-01"),                                  # bad date -> median
        order("O6", "C2", "2024-01-14"),                                  # no lines -> dropped
        order("O7", "C2", "2024-01-15", shipment_date="2024-01-14"),
    ]
    items = [
        item("I1", "O1", "P1", q="2", p="10.25", d="0.1"), item("I2", "O1", "P1", q="150", p="-1.00", d="0.75"),
        item("I3", "O2", "P1", q=None, p="n/a", d="15%"), item("I4", "O3", "P1", q="1.7", p="3.00", d="-0.1"),
        item("I5", "O4", "P1"), item("I6", "O5", "P1"), item("I7", "O7", "P1"),
        item("I8", "O1", "P9"),                                           # unknown product
        item("I9", "O99", "P1"),                                          # unknown order
    ]
    returns = [{"return_id": "R1", "order_id": "O1", "return_reason": " damaged item ", "return_date": None},
               {"return_id": "R2", "order_id": "O4", "return_reason": None, "return_date": "2024-02-01"},
               {"return_id": "R3", "order_id": "O7", "return_reason": None, "return_date": "2024-02-01"}]
    shop = Shop(spark, extracts(spark, customers, products, orders, items, returns))
    o = _by_id(shop.orders, "order_id")
    i = _by_id(shop.order_items, "order_item_id")
    r = _by_id(shop.returns, "return_id")
    assert sorted(o) == ["O1", "O2", "O3", "O5", "O7"]
    assert sorted(i) == ["I1", "I2", "I3", "I4", "I6", "I7"]
    assert (i["I2"].quantity, i["I2"].price_per_unit, i["I2"].discount) == (99, 0.0, 0.6)
    assert (i["I3"].quantity, i["I3"].price_per_unit, i["I3"].discount) == (1, 0.0, 0.0)
    assert (i["I4"].quantity, i["I4"].discount) == (1, 0.0)
    assert o["O1"].total_amount == 18.45                     # 2 * 10.25 * 0.9 = 18.45 (+ 0 for I2)
    assert o["O1"].payment_method == "PayPal" and o["O2"].payment_method == "Paypal"
    assert o["O3"].payment_method == "Upi"
    assert o["O1"].order_status == "Completed" and o["O2"].order_status == "Completed"
    assert o["O3"].shipment_date is None                     # cancelled stays unshipped
    assert o["O1"].shipment_date == dt.date(2024, 1, 14)     # order date + 4
    assert o["O2"].customer_id == "C1"
    # valid dates of all de-duplicated orders: 10, 11, 12, 13, 14, 15 -> median 12.5 -> the 12th
    assert o["O5"].order_date == dt.date(2024, 1, 12)
    assert o["O7"].shipment_date == dt.date(2024, 1, 14)     # given, even though before the order
    assert sorted(r) == ["R1", "R3"]
    assert r["R1"].return_reason == "Damaged Item" and r["R1"].return_date == dt.date(2024, 1, 15)
    assert r["R3"].return_reason == "Unknown"

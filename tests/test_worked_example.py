"""One small made-up shop whose figures are worked out by hand from the definitions of each analysis.

Valid sales (Completed or Shipped):
    O1  C1  2025-01-10   2 x A at 10              = 20.00   profit 10
    O2  C1  2025-02-10   1 x B at 8 less 25 %     =  6.00   profit  4
    O3  C2  2025-02-20   1 x A at 10 less 10 %    =  9.00   profit  4
                         2 x B at 8               = 16.00   profit 12
Others: O4 of C2 (A, returned), O5 of C4 (B, cancelled). A costs 5, B costs 2. C3 never ordered.
"""

from __future__ import annotations

import datetime as dt

import pytest

from basketry.operators import customers, forecast, geography, kpi, measures, products
from basketry.plans.shop import Shop
from tests.fixtures import customer, extracts, item, order, product


@pytest.fixture(scope="module")
def shop(spark):
    return Shop(spark, extracts(
        spark,
        customers=[customer("C1"), customer("C2", city="lyon", state="rhone", country="france"), customer("C3"), customer("C4")],
        products=[product("A"), product("B", category="Toys", sub_category="Games", brand="Brio", cost_price="2.00")],
        orders=[order("O1", "C1", "2025-01-10"), order("O2", "C1", "2025-02-10", "Shipped"), order("O3", "C2", "2025-02-20"),
                order("O4", "C2", "2025-03-01", "Returned"), order("O5", "C4", "2024-12-01", "Cancelled")],
        items=[item("I1", "O1", "A", "2"), item("I2", "O2", "B", "1", "8.00", "0.25"), item("I3", "O3", "A", "1", "10.00", "0.1"),
               item("I4", "O3", "B", "2", "8.00"), item("I5", "O4", "A"), item("I6", "O5", "B", "1", "8.00")],
        returns=[{"return_id": "R1", "order_id": "O4", "return_reason": "damaged item", "return_date": "2025-03-20"}]))


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0].asDict()


def by(df, *keys):
    return {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: r for r in df.collect()}


def test_headline_kpis(shop):
    assert one(kpi.executive_kpis(shop.orders, shop.customers, shop.returns)) == {
        "total_revenue": 51.0, "total_orders": 3, "total_customers": 4, "purchasing_customers": 2, "average_order_value": 17.0,
        "repeat_customer_rate_pct": 50.0, "return_rate_pct": 20.0}


def test_products(shop):
    got = by(products.product_summary(shop.valid_lines), "product_id")
    assert (got["A"].revenue, got["A"].gross_profit, got["A"].units_sold, got["A"].revenue_rank, got["A"].profit_margin_pct) == (29.0, 14.0, 3, 1, 48.28)
    assert (got["B"].revenue, got["B"].gross_profit, got["B"].units_sold, got["B"].revenue_rank, got["B"].profit_margin_pct) == (22.0, 16.0, 3, 2, 72.73)
    assert [r.product_id for r in products.bottom_products(shop.valid_lines).orderBy("position").collect()] == ["A", "B"]
    assert [r.product_id for r in products.top_products(shop.valid_lines).orderBy("position").collect()] == ["A", "B"]
    brands = by(products.revenue_by_brand(shop.valid_lines), "brand")
    assert tuple(brands["Acme"])[1:] == (29.0, 14.0, 3) and tuple(brands["Brio"])[1:] == (22.0, 16.0, 3)
    assert one(products.return_reasons(shop.returns, shop.sales_lines)) == {
        "return_reason": "Damaged Item", "category": "Home", "returns": 1, "returned_orders": 1, "return_rate": 1 / 3, "valid_return_rate": 0.0}


def test_places(shop):
    got = by(geography.geographic_performance(shop.customers, shop.orders), "city")
    assert tuple(got["Oslo"])[3:] == (26.0, 2, 1, 100.0, 13.0)
    assert tuple(got["Lyon"])[3:] == (25.0, 1, 1, 0.0, 25.0)


def test_segments_and_churn(shop):
    # On 2026-01-01 C1 bought 325 days ago and C2 315; of two customers one scores 1 and the other 5.
    got = by(customers.rfm_segments(shop.customers, shop.orders), "customer_id")
    assert (got["C1"].rfm_score, got["C1"].customer_segment, got["C1"].churn_status) == ("155", "Loyal Customers", "At Risk")
    assert (got["C2"].rfm_score, got["C2"].customer_segment) == ("511", "New Customers")
    assert (got["C1"].churn_score, got["C2"].churn_score) == (49.0, 87.5)  # 325/365*55, and 315/365*55 + 4*6 + 4*4
    flags = by(customers.churn_score_flags(customers.rfm_segments(shop.customers, shop.orders)), "customer_id")
    assert (flags["C1"].is_red, flags["C2"].is_red) == (False, True)


def test_revenue_ranks(shop):
    got = by(customers.customer_revenue_rank(shop.customers, shop.orders), "customer_id")
    assert {k: r.customer_revenue_rank for k, r in got.items()} == {"C1": 1, "C2": 2, "C3": 3, "C4": 3}


def test_report_measures(shop):
    total = one(measures.measures_total(shop.customers, shop.orders, shop.returns, shop.sales_lines))
    assert total == pytest.approx({
        "total_revenue": 51, "gross_revenue": 72, "discount_amount": 3, "net_line_revenue": 69, "gross_profit": 41, "profit_margin": 41 / 51,
        "total_orders": 3, "total_customers": 4, "purchasing_customers": 2, "average_order_value": 17, "returned_orders": 1, "return_rate": 0.2,
        "repeat_customers": 1, "repeat_customer_rate": 0.5, "at_risk_customers": 2, "at_risk_revenue": 51, "sales_line_revenue": 51,
        "sales_line_units": 6, "sales_line_discount": 3})
    lines = measures.sliceable_lines(shop.sales_lines, shop.customers, customers.rfm_segments(shop.customers, shop.orders), shop.returns)
    sliced = by(measures.measures_by_slicer(lines), "slicer", "slicer_value")
    assert tuple(sliced["category", "Home"])[2:] == pytest.approx((40, 39, 19, 1, 1 / 3, 29, 3, 1, 0.05, 2, 2, 14.5, 0, 0))
    assert sliced["order_month", "2025-02"].customers == 2 and sliced["customer_segment", None].gross_revenue == 8.0
    brio = measures.measures_by(lines.where("brand = 'Brio'"), "country", "order_status").collect()
    assert {(r.country, r.order_status, r.net_line_revenue) for r in brio} == {
        ("Norway", "Shipped", 6.0), ("France", "Completed", 16.0), ("Norway", "Cancelled", 8.0)}


def test_forecast_of_steady_sales(spark):
    months = [(dt.date(2024 + k // 12, k % 12 + 1, 1), 100.0) for k in range(24)]
    got = forecast.sales_forecast(spark.createDataFrame(months, "order_month date, revenue double")).collect()
    assert len(got) == 6 and all(v == pytest.approx(100.0) for r in got for v in r if isinstance(v, float))


def test_order_lines_are_read_once_and_dates_are_left_alone(shop, capsys):
    products.category_profit(shop.valid_lines).explain(True)
    plan = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    assert plan.count("LogicalRDD [order_item_id") == 1
    assert "unix_date" not in plan  # the median order date isn't needed

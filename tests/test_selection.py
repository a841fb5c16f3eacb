"""Measures of any selection, worked out by hand for a small made-up shop with a month without orders."""

import datetime as dt

import pytest

from basketry.operators.selection import MONTH, Report, Selection
from basketry.plans.shop import Shop
from tests.fixtures import customer, extracts, item, order, product


@pytest.fixture(scope="module")
def report(spark):
    people = [customer("C1"), customer("C2", country="Peru"), customer("C3")]
    things = [product("P1", cost_price="1.00"), product("P2", category="Toys", cost_price="2.00")]
    orders = [order("O1", "C1", "2025-01-31"), order("O2", "C1", "2025-03-05", payment_method=None), order("O3", "C2", "2025-03-06"),
              order("O4", "C1", "2025-03-07", "Returned"), order("O5", "C1", "2025-04-30", "Shipped")]
    items = [item("I1", "O1", "P1", "2", "10.00"), item("I2", "O1", "P2", "1", "5.00"), item("I3", "O2", "P2", "1", "30.00"),
             item("I4", "O3", "P1", "1", "8.00", "0.5"), item("I5", "O4", "P1", "1", "9.00"), item("I6", "O5", "P1", "1", "50.00")]
    shop = Shop(spark, extracts(spark, people, things, orders, items, [{"return_id": "R1", "order_id": "O4", "return_date": "2025-03-09"}]))
    segments = spark.createDataFrame([("C1", "Champions", "Active"), ("C2", "At Risk", "Lost")], "customer_id string, customer_segment string, churn_status string")
    return Report(shop.sales_lines, shop.customers, shop.returns, segments)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def day(month, number=1):
    return dt.date(2025, month, number)


def test_growth_over_a_month_without_orders(report):
    got = report.measures(["total_revenue", "revenue_previous_month", "mom_growth", "running_revenue", "returned_orders", "return_rate"], [MONTH],
                          Selection({"country": ["Norway"]}))
    assert rows(got) == [(day(1), 25.0, None, None, 25.0, 0, 0.0), (day(2), None, 25.0, None, 25.0, 0, None), (day(3), 30.0, None, None, 55.0, 1, 0.5),
                         (day(4), 50.0, 30.0, pytest.approx(2 / 3), 105.0, 0, 0.0)]


def test_totals_of_the_whole_shop(report):
    names = ["total_revenue", "gross_revenue", "discount_amount", "net_line_revenue", "gross_profit", "total_orders", "total_customers", "purchasing_customers",
             "average_order_value", "repeat_customers", "repeat_customer_rate", "at_risk_customers", "at_risk_revenue", "sales_line_units"]
    assert rows(report.measures(names)) == [(109.0, 122.0, 4.0, 118.0, 109.0, 4, 3, 2, 27.25, 1, 0.5, 1, 4.0, 6)]


def test_selected_days_move_back_for_growth(report):
    april = Selection(first_day=day(4, 5), last_day=day(4, 30))
    # A month before 5 to 30 April lie 5 to 30 March.
    assert rows(report.measures(["total_revenue", "revenue_previous_month", "total_orders"], ["country"], april)) == [("Norway", 50.0, 30.0, 1)]
    some = report.measures(["total_revenue", "revenue_previous_month", "running_revenue"], [MONTH], Selection(first_day=day(3), last_day=day(4, 1)))
    assert rows(some) == [(day(3), 34.0, None, 34.0), (day(4), None, None, 34.0)]


def test_missing_values_can_be_chosen_and_sliced(report):
    got = report.measures(["total_revenue", "total_customers"], ["payment_method"])
    assert rows(got) == [("Credit Card", 79.0, 3), (None, 30.0, 3)]
    assert rows(report.measures(["total_orders"], [], Selection({"payment_method": [None]}))) == [(1,)]


def test_products_select_lines_and_ranks_are_dense(report):
    got = report.measures(["total_revenue", "total_orders", "revenue_rank", "line_revenue_rank"], ["category"])
    assert rows(got) == [("Home", 74.0, 3, 1, 1), ("Toys", 35.0, 2, 2, 2)]
    ranked = report.measures(["revenue_rank"], ["customer_id", MONTH])
    assert ("C2", day(3), 2) in rows(ranked) and ("C1", day(3), 1) in rows(ranked)


def test_questions_without_an_answer_are_refused(report):
    for names, by in ((["profit"], []), (["running_revenue"], ["country"]), (["mom_growth"], [])):
        with pytest.raises(ValueError):
            report.measures(names, by)

"""The six findings on tables of a few made-up rows."""

from __future__ import annotations

import datetime as dt

from basketry.operators.insights import ADVICE, business_insights


def test_each_finding_names_the_right_row(spark):
    table = spark.createDataFrame
    segments = table([("Champions", 900.0, 60.0), ("At Risk", 600.0, 40.0)], "customer_segment string, revenue double, revenue_share_pct double")
    monthly = table([(dt.date(2025, 3, 1), 700.0), (dt.date(2025, 1, 1), 700.0), (dt.date(2025, 2, 1), 100.0)], "order_month date, revenue double")
    categories = table([("Toys", 50.0), ("Books", 1234.6)], "category string, gross_profit double")
    discounts = table([("No Discount", 30.0), ("High: 21%+", 4.26), ("Low: 1-10%", None)], "discount_bucket string, profit_margin_pct double")
    places = table([("Oslo", "Oslo", 10.0), ("Lyon", "Rhone", 990.0)], "city string, state string, revenue double")
    month_one = table([(21.36, 12)], "month_one_retention_pct double, cohorts long")
    found = {r.finding: r for r in business_insights(segments, monthly, categories, discounts, places, month_one).collect()}
    parts = {"segment": ["$60 ", "Champions", "$900"], "month": ["January 2025", "$700"], "category": ["Books", "$1,235"],
             "discount": ["High: 21%+", "4.3 %"], "place": ["Lyon (Rhone)", "$990"], "second_month": ["21.4 %"]}
    assert set(found) == set(parts) == set(ADVICE)
    for name, words in parts.items():
        assert all(w in found[name].insight for w in words), found[name].insight
        assert found[name].recommendation == ADVICE[name]

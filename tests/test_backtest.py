"""Past forecasts are those that the forecast makes from the months known then. Revenues are made up for the tests."""

import datetime as dt

from basketry.operators.forecast import forecast_backtest, sales_forecast

SCHEMA = "order_month date, revenue double"


def test_backtest_equals_forecasts_from_earlier_months(spark):
    months = [dt.date(2022 + k // 12, k % 12 + 1, 1) for k in range(30) if k != 14]
    rows = [(m, 100.0 + 3 * k + 40 * (m.month == 12)) for k, m in enumerate(months)]
    told = forecast_backtest(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(told) == 6 * (len(rows) - 11)
    actual = dict(rows)
    for n in (12, 15, 29):
        known = {r.forecast_month: r.forecast_revenue for r in sales_forecast(spark.createDataFrame(rows[:n], SCHEMA)).collect()}
        assert {r.forecast_month: r.forecast_revenue for r in told if r.last_month == rows[n - 1][0]} == known
    for r in told:
        assert r.actual_revenue == actual.get(r.forecast_month)
        past = [p.actual_revenue / p.forecast_revenue for p in told if p.months_ahead == r.months_ahead and p.forecast_month <= r.last_month and p.actual_revenue]
        wanted = (min(past) * r.forecast_revenue, max(past) * r.forecast_revenue) if past else (None, None)
        assert (r.range_low, r.range_high) == wanted


def test_too_few_months(spark):
    assert forecast_backtest(spark.createDataFrame([(dt.date(2025, 1, 1), 5.0)], SCHEMA)).collect() == []

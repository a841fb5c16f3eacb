"""Positional versus calendar-aware month shifts, and cohort edges, on made-up orders."""

from __future__ import annotations

import datetime as dt

from basketry.operators import cohorts, kpi, measures

D = dt.date


def _orders(spark, rows):
    return spark.createDataFrame(
        [(f"O{i}", c, d, s, a) for i, (c, d, s, a) in enumerate(rows)],
        "order_id string, customer_id string, order_date date, order_status string, total_amount double")


def test_gap_months(spark):
    rows = [("C1", D(2024, 1, 5), "Completed", 100.0), ("C1", D(2024, 3, 5), "Completed", 150.0),
            ("C2", D(2025, 1, 5), "Shipped", 200.0), ("C2", D(2025, 3, 5), "Completed", 300.0),
            ("C3", D(2024, 2, 5), "Cancelled", 999.0)]
    orders = _orders(spark, rows)
    positional = {r.order_month: r for r in kpi.monthly_revenue(orders).collect()}
    assert sorted(positional) == [D(2024, 1, 1), D(2024, 3, 1), D(2025, 1, 1), D(2025, 3, 1)]
    assert positional[D(2024, 3, 1)].mom_growth_pct == 50.0          # against January: previous present month
    assert positional[D(2025, 3, 1)].running_revenue == 750.0
    calendar = {r.month_start: r for r in measures.measures_by_month(orders).collect()}
    assert len(calendar) == 15                                        # 2024-01 .. 2025-03, gaps included
    assert calendar[D(2024, 3, 1)].revenue_previous_month is None     # February had no valid order
    assert calendar[D(2024, 2, 1)].revenue is None
    assert calendar[D(2025, 1, 1)].revenue_previous_year == 100.0
    assert calendar[D(2025, 3, 1)].yoy_growth == 1.0                  # 300 vs 150
    assert calendar[D(2025, 3, 1)].running_revenue == 750.0


def test_cohort_edges(spark):
    rows = [("C1", D(2024, 1, 3), "Completed", 10.0), ("C1", D(2024, 3, 3), "Completed", 10.0),
            ("C2", D(2024, 1, 9), "Completed", 10.0), ("C3", D(2024, 3, 9), "Completed", 10.0)]
    counts = cohorts.cohort_counts(_orders(spark, rows))
    got = {(r.cohort_month, r.cohort_index): r.customers for r in counts.collect()}
    assert got == {(D(2024, 1, 1), 0): 2, (D(2024, 1, 1), 2): 1, (D(2024, 3, 1), 0): 1}
    long = {(r.cohort_month, r.cohort_index): r for r in cohorts.cohort_retention_long(counts).collect()}
    assert len(long) == 6                                             # two cohorts x indices 0..2
    assert long[(D(2024, 1, 1), 1)].customers == 0 and long[(D(2024, 1, 1), 2)].retention_pct == 50.0
    assert long[(D(2024, 3, 1), 2)].retention_pct == 0.0              # after the data ends: zero
    one = cohorts.month_one_retention(cohorts.cohort_retention_long(counts)).first()
    assert (one.month_one_retention_pct, one.cohorts) == (0.0, 2)
    repeat = {r.order_month: r.repeat_customers for r in kpi.monthly_repeat_customers(_orders(spark, rows)).collect()}
    assert repeat == {D(2024, 3, 1): 1}

"""Report measures for every slicer."""

from __future__ import annotations

from basketry.operators import measures


def test_customers_are_summed_before_they_are_sliced(spark):
    amounts = ["gross_line_amount", "net_line_amount", "gross_profit", "discount_amount", "discount"]
    lines = spark.range(6).selectExpr(
        "string(id % 2) AS customer_id", "string(id % 3) AS order_id", "1 AS quantity", "if(id = 0, true, null) AS returned",
        *[f"1D AS {c}" for c in amounts], *[f"if(id < 9, '{s}', '') AS {s}" for s in measures.SLICERS if s != "order_status"],
        "if(id < 9, 'Completed', '') AS order_status")
    sliced = measures.measures_by_slicer(lines)
    assert {(r.slicer, r.customers, r.gross_revenue, r.orders) for r in sliced.collect()} == {(s, 2, 6.0, 6) for s in measures.SLICERS}
    copied = [line for line in sliced._jdf.queryExecution().executedPlan().toString().splitlines() if "Generate inline" in line]
    assert copied and not any("slicer, country" in line and "slicer, payment_method" in line for line in copied)

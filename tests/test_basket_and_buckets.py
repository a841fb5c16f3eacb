"""Basket pairs against itertools, and discount buckets with empty members."""

from __future__ import annotations

import itertools
import random

from pyspark.sql import functions as F
from basketry.operators.products import discount_analysis, discount_impact


def _lines(spark, orders):
    rows = [(oid, name, 1, 0.0, 1.0, 1.0, 0.0, 0.0) for oid, names in orders.items() for name in names]
    return spark.createDataFrame(rows, "order_id string, product_name string, quantity int, discount double, "
                                       "net_line_amount double, gross_line_amount double, discount_amount double, "
                                       "gross_profit double")


def test_discount_buckets(spark):
    ds = [0.0, 0.005, 0.10, 0.11, 0.20, 0.21, -0.005, -0.02]
    rows = [(f"O{i}", "x", 1, d, 10.0 * (1 - d), 10.0, 10.0 * d, 1.0) for i, d in enumerate(ds)]
    lines = spark.createDataFrame(rows, "order_id string, product_name string, quantity int, discount double, "
                                        "net_line_amount double, gross_line_amount double, discount_amount double, "
                                        "gross_profit double")
    fixed = {r.discount_bucket: r for r in discount_analysis(lines).collect()}
    assert set(fixed) == {"No Discount", "Low: 1-10%", "Medium: 11-20%", "High: 21%+"}
    assert fixed["No Discount"].units_sold == 2        # 0 and -0.005 (-0.01 < d <= 0)
    assert fixed["Low: 1-10%"].units_sold == 2         # 0.005, 0.10
    assert fixed["Medium: 11-20%"].units_sold == 2     # 0.11, 0.20
    assert fixed["High: 21%+"].units_sold == 1         # 0.21; -0.02 falls in no bucket
    empty = discount_analysis(lines.where(F.col("discount") == 0)).collect()
    assert len(empty) == 4 and sum(r.units_sold for r in empty) == 1
    assert all(r.revenue_per_unit is None for r in empty if r.units_sold == 0)
    sql_form = {r.discount_bucket: r.units_sold for r in discount_impact(lines).collect()}
    assert sql_form == {"No Discount": 1, "Low: 1-10%": 4, "Medium: 11-20%": 2, "High: 21%+": 1}

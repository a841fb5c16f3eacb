"""Approximate medians and distinct counts stay within their stated error."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from basketry.operators import approx, cleaning, kpi
from basketry.plans.shop import Shop


def test_medians_rank_within_one_percent(spark, data_dir):
    shop = Shop.from_extracts(spark, os.path.join(data_dir, "sf0.01"))
    c = cleaning.parsed_customers(shop.raw["customers"])
    p = cleaning.parsed_products(shop.raw["products"])
    o = cleaning.parsed_orders(shop.raw["orders"])
    columns = {"age": (c, F.col("_age")), "cost_price": (p, F.col("_cost")), "selling_price": (p, F.col("_sell")),
               "signup_date": (c, F.unix_date("_signup")), "order_date": (o, F.unix_date("_order_date"))}
    for r in approx.approx_imputation_medians(c, p, o).collect():
        df, value = columns[r.measure]
        values = df.select(value.cast("double").alias("v")).where("v is not null")
        n = values.count()
        below = values.where(F.col("v") < r.median_value).count()
        at_most = values.where(F.col("v") <= r.median_value).count()
        assert r.non_null == n
        # some rank of the returned value lies in [0.49 n, 0.51 n]
        assert below <= 0.51 * n and at_most >= 0.49 * n


def test_monthly_customers_within_five_percent(spark, data_dir):
    shop = Shop.from_extracts(spark, os.path.join(data_dir, "sf0.01"))
    exact = {r.order_month: r.customers for r in kpi.vw_monthly_revenue(shop.orders).collect()}
    for r in approx.approx_monthly_customers(shop.orders).collect():
        assert abs(r.approx_customers - exact[r.order_month]) <= 0.05 * exact[r.order_month]
        assert 1 <= r.approx_customers <= r.orders * 1.05

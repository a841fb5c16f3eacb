"""Approximate aggregates for histories too large for exact medians or distinct counts.

`percentile_approx` keeps a bounded quantile sketch per task and
`approx_count_distinct` a HyperLogLog++ sketch, so memory does not grow with the
number of distinct values. Theta sketches can also be stored, united and intersected later.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.config import VALID_STATUSES
from basketry.operators.kpi import valid_orders
from basketry.sources.scratch import saved

# Rank error of percentile_approx is about 1 / ACCURACY of the row count.
ACCURACY = 10_000


def _measure(df: DataFrame, name: str, value) -> DataFrame:
    return df.select(value.alias("v")).agg(
        F.lit(name).alias("measure"),
        F.percentile_approx("v", 0.5, ACCURACY).cast("double").alias("median_value"),
        F.count("v").cast("bigint").alias("non_null"))


def approx_imputation_medians(customers: DataFrame, products: DataFrame, orders: DataFrame) -> DataFrame:
    """Approximate medians of the values cleaning imputes from (dates as days since 1970-01-01).

    Inputs are the parsed, de-duplicated tables before imputation (`_age`,
    `_signup`, `_cost`, `_sell`, `_order_date`).
    """
    return (_measure(customers, "age", F.col("_age"))
            .unionByName(_measure(products, "cost_price", F.col("_cost")))
            .unionByName(_measure(products, "selling_price", F.col("_sell")))
            .unionByName(_measure(customers, "signup_date", F.unix_date(F.col("_signup"))))
            .unionByName(_measure(orders, "order_date", F.unix_date(F.col("_order_date")))))


def approx_monthly_customers(orders: DataFrame, valid_statuses=VALID_STATUSES, rsd: float = 0.01) -> DataFrame:
    """Exact valid orders and approximate distinct customers per month.

    A month cannot have more customers than orders, so the estimate is capped there.
    """
    monthly = valid_orders(orders, valid_statuses).groupBy("order_month").agg(
        F.count(F.lit(1)).alias("orders"), F.approx_count_distinct("customer_id", rsd).alias("est"))
    return monthly.select(
        "order_month", F.col("orders").cast("bigint"),
        F.greatest(F.lit(1), F.least(F.col("est"), F.col("orders"))).cast("bigint").alias("approx_customers"))


# Sketches keep up to 2 ** SKETCH_SIZE hashes; estimates are then off by about 0.8 %, and exact below that many customers.
SKETCH_SIZE = 14


def daily_customers(orders: DataFrame, customers: DataFrame, valid_statuses=VALID_STATUSES) -> DataFrame:
    """Valid orders and a sketch of their customers per country and day: all that questions about periods need."""
    placed = valid_orders(orders, valid_statuses).join(customers.select("customer_id", "country"), "customer_id")
    return placed.groupBy("country", F.col("order_date").alias("day")).agg(
        F.count(F.lit(1)).alias("orders"), F.theta_sketch_agg("customer_id", SKETCH_SIZE).alias("buyers"))


def customers_between(daily: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Orders, customers and customers with an earlier order, per country with an order from `first` to `last`, from `daily_customers`."""
    inside = F.col("day") >= F.lit(first)
    union = lambda when: F.theta_union_agg(F.when(when, F.col("buyers")), SKETCH_SIZE)
    found = daily.where(F.col("day") <= F.lit(last)).groupBy("country").agg(
        F.sum(F.when(inside, F.col("orders"))).alias("orders"), union(inside).alias("now"), union(~inside).alias("before")).where("orders > 0")
    return found.select("country", "orders", F.theta_sketch_estimate("now").alias("approx_customers"),
                        F.theta_sketch_estimate(F.theta_intersection("now", "before")).alias("approx_known_customers"))


def customers_in_months(daily: DataFrame) -> DataFrame:
    """The same for every run of whole months between the first and the last order of `daily_customers`.

    Days are united to months first. Each period then extends the one that ends a month earlier, so it
    costs one union, however long it is. Rows depend on the countries and months, not on the customers.
    """
    monthly = daily.groupBy("country", F.trunc("day", "month").alias("to_month")).agg(
        F.sum("orders").alias("orders"), F.theta_union_agg("buyers", SKETCH_SIZE).alias("buyers"))
    span = daily.agg(F.trunc(F.min("day"), "month").alias("first"), F.trunc(F.max("day"), "month").alias("last"))
    months = span.select(F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("to_month"))
    every = saved(monthly.select("country").distinct().crossJoin(F.broadcast(months)).join(monthly, ["country", "to_month"], "left"))
    by_month = Window.partitionBy("country").orderBy("to_month")
    starts = every.select("country", F.col("to_month").alias("from_month"), F.theta_union_agg("buyers", SKETCH_SIZE).over(
        by_month.rowsBetween(Window.unboundedPreceding, -1)).alias("before"))
    period = Window.partitionBy("country", "from_month").orderBy("to_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    grown = every.join(starts.select("country", "from_month"), "country").where("from_month <= to_month").select(
        "country", "from_month", "to_month", F.sum("orders").over(period).alias("orders"),
        F.theta_union_agg("buyers", SKETCH_SIZE).over(period).alias("now")).where("orders > 0")
    known = F.coalesce(F.theta_sketch_estimate(F.theta_intersection("now", "before")), F.lit(0))
    return grown.join(starts, ["country", "from_month"]).select(
        "country", "from_month", "to_month", "orders", F.theta_sketch_estimate("now").alias("approx_customers"), known.alias("approx_known_customers"))

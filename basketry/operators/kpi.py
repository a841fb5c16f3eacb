"""Headline KPIs and monthly revenue trends over clean orders.

Order ids are unique in the clean orders table, so "distinct valid orders" is a
plain count. Month-level windows run over the monthly aggregate (one row per
month), which is bounded by the time span, not by the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.config import VALID_STATUSES
from basketry.functions.money import cents, money, ratio, round2
from basketry.operators.cleaning import CLEAN_TABLES_SQL


def valid_orders(orders: DataFrame, valid_statuses=VALID_STATUSES) -> DataFrame:
    """Orders that count as sales, with their month."""
    return (orders.where(F.col("order_status").isin(*valid_statuses))
            .withColumn("order_month", F.trunc("order_date", "month")))


def _orders_per_customer(valid: DataFrame) -> DataFrame:
    return valid.groupBy("customer_id").agg(F.count(F.lit(1)).alias("valid_orders"))


def executive_kpis(orders: DataFrame, customers: DataFrame, returns: DataFrame,
                   valid_statuses=VALID_STATUSES) -> DataFrame:
    """One row: revenue, orders, customers, order value, repeat rate and return rate."""
    valid = valid_orders(orders, valid_statuses)
    sales = valid.agg(F.sum(cents(F.col("total_amount"))).alias("revenue"),
                      F.count(F.lit(1)).alias("total_orders"))
    buyers = _orders_per_customer(valid).agg(
        F.count(F.lit(1)).alias("purchasing_customers"),
        F.count_if(F.col("valid_orders") > 1).alias("repeat_customers"))
    everyone = customers.agg(F.count(F.lit(1)).alias("total_customers"))
    all_orders = orders.agg(F.count(F.lit(1)).alias("all_orders"))
    returned = returns.agg(F.count_distinct("order_id").alias("returned_orders"))
    one = sales.crossJoin(buyers).crossJoin(everyone).crossJoin(all_orders).crossJoin(returned)
    return one.select(
        money(F.col("revenue")).alias("total_revenue"),
        F.col("total_orders").cast("bigint"),
        F.col("total_customers").cast("bigint"),
        F.col("purchasing_customers").cast("bigint"),
        round2(ratio(F.col("revenue"), F.col("total_orders"))).alias("average_order_value"),
        round2(ratio(F.col("repeat_customers"), F.col("purchasing_customers"), 100.0))
        .alias("repeat_customer_rate_pct"),
        round2(ratio(F.col("returned_orders"), F.col("all_orders"), 100.0)).alias("return_rate_pct"),
    )


def executive_kpis_sql(orders: DataFrame, returns: DataFrame, valid_statuses=VALID_STATUSES) -> DataFrame:
    """SQL form of the KPIs: returned_orders counts return rows, no customer total."""
    valid = valid_orders(orders, valid_statuses)
    sales = valid.agg(F.sum(cents(F.col("total_amount"))).alias("revenue"),
                      F.count(F.lit(1)).alias("total_orders"))
    buyers = _orders_per_customer(valid).agg(
        F.count(F.lit(1)).alias("purchasing_customers"),
        F.count_if(F.col("valid_orders") > 1).alias("repeat_customers"))
    returned = returns.agg(F.count(F.lit(1)).alias("returned_orders"))
    return sales.crossJoin(buyers).crossJoin(returned).select(
        money(F.col("revenue")).alias("total_revenue"),
        F.col("total_orders").cast("bigint"),
        F.col("purchasing_customers").cast("bigint"),
        round2(ratio(F.col("revenue"), F.col("total_orders"))).alias("average_order_value"),
        round2(ratio(F.col("repeat_customers"), F.col("purchasing_customers"), 100.0))
        .alias("repeat_customer_rate_pct"),
        F.col("returned_orders").cast("bigint"),
    )


def _monthly(valid: DataFrame) -> DataFrame:
    return valid.groupBy("order_month").agg(
        F.sum(cents(F.col("total_amount"))).alias("revenue"),
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("customer_id").alias("customers"))


def _growth(current, previous):
    """`100 * (current / previous - 1)`; null without a previous row or with a zero base."""
    return F.when(previous.isNotNull() & (previous != 0),
                  (current.cast("double") / previous.cast("double") - F.lit(1.0)) * F.lit(100.0))


def monthly_revenue(orders: DataFrame, valid_statuses=VALID_STATUSES) -> DataFrame:
    """Valid revenue per present month with positional MoM / YoY growth and running total."""
    monthly = _monthly(valid_orders(orders, valid_statuses))
    by_month = Window.orderBy("order_month")
    running = by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.select(
        "order_month",
        money(F.col("revenue")).alias("revenue"),
        F.col("orders").cast("bigint"),
        F.col("customers").cast("bigint"),
        round2(ratio(F.col("revenue"), F.col("orders"))).alias("aov"),
        round2(_growth(F.col("revenue"), F.lag("revenue", 1).over(by_month))).alias("mom_growth_pct"),
        round2(_growth(F.col("revenue"), F.lag("revenue", 12).over(by_month))).alias("yoy_growth_pct"),
        money(F.sum("revenue").over(running)).alias("running_revenue"),
    )


def monthly_revenue_growth(orders: DataFrame, valid_statuses=VALID_STATUSES) -> DataFrame:
    """SQL form of the trend: the month's revenue is rounded before growth and running total."""
    monthly = _monthly(valid_orders(orders, valid_statuses)).withColumn("rev", F.round("revenue", 2))
    by_month = Window.orderBy("order_month")
    running = by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def change(lag: int):
        prev = F.lag("rev", lag).over(by_month)
        return round2(F.when(prev != 0, (F.col("rev") - prev).cast("double") * F.lit(100.0) / prev.cast("double")))

    return monthly.select(
        "order_month",
        F.col("rev").cast("double").alias("revenue"),
        F.col("orders").cast("bigint"),
        round2(ratio(F.col("rev"), F.col("orders"))).alias("aov"),
        change(1).alias("month_over_month_growth_pct"),
        change(12).alias("year_over_year_growth_pct"),
        money(F.sum("rev").over(running)).alias("running_revenue_total"),
    )


def vw_monthly_revenue(orders: DataFrame, valid_statuses=VALID_STATUSES) -> DataFrame:
    """Monthly valid revenue, orders, customers and order value."""
    return _monthly(valid_orders(orders, valid_statuses)).select(
        "order_month",
        money(F.col("revenue")).alias("revenue"),
        F.col("orders").cast("bigint"),
        F.col("customers").cast("bigint"),
        round2(ratio(F.col("revenue"), F.col("orders"))).alias("aov"),
    )


def customer_months(valid: DataFrame) -> DataFrame:
    """One row per (customer, month with a valid order): orders, exact revenue and the
    customer's first purchase month (`cohort_month`).

    Orders without a customer are left out. Collapsing to customer-months first (map-side partial
    aggregation) keeps the window small: a customer has at most one row per month, however many
    orders a shared account places.
    """
    months = valid.where(F.col("customer_id").isNotNull()).groupBy("customer_id", "order_month").agg(
        F.count(F.lit(1)).alias("n_orders"), F.sum(cents(F.col("total_amount"))).alias("revenue"))
    return months.withColumn("cohort_month", F.min("order_month").over(Window.partitionBy("customer_id")))


def new_vs_returning(orders: DataFrame, valid_statuses=VALID_STATUSES) -> DataFrame:
    """Per month and customer type, distinct customers, orders and revenue."""
    typed = customer_months(valid_orders(orders, valid_statuses)).withColumn(
        "customer_type",
        F.when(F.col("order_month") == F.col("cohort_month"), F.lit("New Customer"))
        .otherwise(F.lit("Returning Customer")))
    return typed.groupBy("order_month", "customer_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.sum("n_orders").cast("bigint").alias("orders"),
        money(F.sum("revenue")).alias("revenue"))


def monthly_repeat_customers(orders: DataFrame, valid_statuses=VALID_STATUSES) -> DataFrame:
    """Per month, customers buying again after their first purchase month."""
    later = customer_months(valid_orders(orders, valid_statuses)).where(
        F.col("order_month") > F.col("cohort_month"))
    return later.groupBy("order_month").agg(F.count(F.lit(1)).cast("bigint").alias("repeat_customers"))


def revenue_by_payment_method(orders: DataFrame, valid_statuses=VALID_STATUSES) -> DataFrame:
    """Valid revenue and orders per cleaned payment method (null is its own group)."""
    return valid_orders(orders, valid_statuses).groupBy("payment_method").agg(
        money(F.sum(cents(F.col("total_amount")))).alias("revenue"),
        F.count(F.lit(1)).cast("bigint").alias("orders"))


# Reference SQL (DuckDB dialect) over the raw extract views --------------------------------
_VALID = ("valid AS (SELECT *, CAST(date_trunc('month', order_date) AS DATE) AS order_month FROM orders "
          "WHERE order_status IN ('Completed', 'Shipped')), "
          "per_customer AS (SELECT customer_id, count(*) AS n FROM valid GROUP BY customer_id)")
_REV = "sum(CAST(total_amount AS DECIMAL(18,2)))"


def _with(body: str) -> str:
    return f"WITH {CLEAN_TABLES_SQL}, {_VALID}, {body}"


EXECUTIVE_KPIS_SQL = _with(f"""
s AS (SELECT {_REV} AS revenue, count(*) AS total_orders FROM valid),
b AS (SELECT count(*) AS purchasing, count(*) FILTER (WHERE n > 1) AS repeaters FROM per_customer)
SELECT CAST(round(revenue, 2) AS DOUBLE) AS total_revenue, total_orders,
  (SELECT count(*) FROM customers) AS total_customers, purchasing AS purchasing_customers,
  round(CAST(CAST(revenue AS DOUBLE) / total_orders AS DECIMAL(38,8)), 2)::DOUBLE AS average_order_value,
  round(CAST(CAST(repeaters AS DOUBLE) / purchasing * 100.0 AS DECIMAL(38,8)), 2)::DOUBLE AS repeat_customer_rate_pct,
  round(CAST(CAST((SELECT count(DISTINCT order_id) FROM returns) AS DOUBLE) / (SELECT count(*) FROM orders) * 100.0
        AS DECIMAL(38,8)), 2)::DOUBLE AS return_rate_pct
FROM s, b""")

EXECUTIVE_KPIS_SQL_FORM_SQL = _with(f"""
s AS (SELECT {_REV} AS revenue, count(*) AS total_orders FROM valid),
b AS (SELECT count(*) AS purchasing, count(*) FILTER (WHERE n > 1) AS repeaters FROM per_customer)
SELECT CAST(round(revenue, 2) AS DOUBLE) AS total_revenue, total_orders, purchasing AS purchasing_customers,
  round(CAST(CAST(revenue AS DOUBLE) / total_orders AS DECIMAL(38,8)), 2)::DOUBLE AS average_order_value,
  round(CAST(CAST(repeaters AS DOUBLE) / nullif(purchasing, 0) * 100.0 AS DECIMAL(38,8)), 2)::DOUBLE
    AS repeat_customer_rate_pct,
  (SELECT count(*) FROM returns) AS returned_orders
FROM s, b""")

_MONTHLY = f"""m AS (SELECT order_month, {_REV} AS revenue, count(*) AS orders, count(DISTINCT customer_id) AS customers
  FROM valid GROUP BY order_month)"""

MONTHLY_REVENUE_SQL = _with(f"""{_MONTHLY},
w AS (SELECT *, lag(revenue, 1) OVER (ORDER BY order_month) AS p1, lag(revenue, 12) OVER (ORDER BY order_month) AS p12,
  sum(revenue) OVER (ORDER BY order_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM m)
SELECT order_month, CAST(round(revenue, 2) AS DOUBLE) AS revenue, orders, customers,
  round(CAST(CAST(revenue AS DOUBLE) / orders AS DECIMAL(38,8)), 2)::DOUBLE AS aov,
  round(CAST(CASE WHEN p1 <> 0 THEN (CAST(revenue AS DOUBLE) / CAST(p1 AS DOUBLE) - 1.0) * 100.0 END
        AS DECIMAL(38,8)), 2)::DOUBLE AS mom_growth_pct,
  round(CAST(CASE WHEN p12 <> 0 THEN (CAST(revenue AS DOUBLE) / CAST(p12 AS DOUBLE) - 1.0) * 100.0 END
        AS DECIMAL(38,8)), 2)::DOUBLE AS yoy_growth_pct,
  CAST(round(run, 2) AS DOUBLE) AS running_revenue FROM w""")

MONTHLY_REVENUE_GROWTH_SQL = _with(f"""{_MONTHLY},
r AS (SELECT order_month, round(revenue, 2) AS rev, orders FROM m),
w AS (SELECT *, lag(rev, 1) OVER (ORDER BY order_month) AS p1, lag(rev, 12) OVER (ORDER BY order_month) AS p12,
  sum(rev) OVER (ORDER BY order_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM r)
SELECT order_month, CAST(rev AS DOUBLE) AS revenue, orders,
  round(CAST(CAST(rev AS DOUBLE) / orders AS DECIMAL(38,8)), 2)::DOUBLE AS aov,
  round(CAST(CASE WHEN p1 <> 0 THEN CAST(rev - p1 AS DOUBLE) * 100.0 / CAST(p1 AS DOUBLE) END AS DECIMAL(38,8)), 2)::DOUBLE
    AS month_over_month_growth_pct,
  round(CAST(CASE WHEN p12 <> 0 THEN CAST(rev - p12 AS DOUBLE) * 100.0 / CAST(p12 AS DOUBLE) END AS DECIMAL(38,8)), 2)::DOUBLE
    AS year_over_year_growth_pct,
  CAST(round(run, 2) AS DOUBLE) AS running_revenue_total FROM w""")

VW_MONTHLY_REVENUE_SQL = _with(f"""{_MONTHLY}
SELECT order_month, CAST(round(revenue, 2) AS DOUBLE) AS revenue, orders, customers,
  round(CAST(CAST(revenue AS DOUBLE) / orders AS DECIMAL(38,8)), 2)::DOUBLE AS aov FROM m""")

_FIRST = ("f AS (SELECT v.*, c.cohort_month FROM valid v JOIN "
          "(SELECT customer_id, min(order_month) AS cohort_month FROM valid GROUP BY customer_id) c "
          "ON v.customer_id = c.customer_id)")

NEW_VS_RETURNING_SQL = _with(f"""{_FIRST}
SELECT order_month, CASE WHEN order_month = cohort_month THEN 'New Customer' ELSE 'Returning Customer' END
  AS customer_type, count(DISTINCT customer_id) AS customers, count(*) AS orders,
  CAST(round({_REV}, 2) AS DOUBLE) AS revenue FROM f GROUP BY 1, 2""")

MONTHLY_REPEAT_CUSTOMERS_SQL = _with(f"""{_FIRST}
SELECT order_month, count(DISTINCT customer_id) AS repeat_customers FROM f
WHERE order_month > cohort_month GROUP BY 1""")

REVENUE_BY_PAYMENT_METHOD_SQL = _with(f"""x AS (SELECT 1)
SELECT payment_method, CAST(round({_REV}, 2) AS DOUBLE) AS revenue, count(*) AS orders FROM valid GROUP BY 1""")

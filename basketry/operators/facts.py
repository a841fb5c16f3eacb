"""Sales-line fact, its rounded view and the calendar dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.money import cents, money

_ORDER_COLUMNS = ["order_id", "customer_id", "order_date", "order_status", "payment_method"]
_PRODUCT_COLUMNS = ["product_id", "product_name", "category", "sub_category", "brand", "cost_price"]


def _line_amounts():
    q = F.col("quantity").cast("decimal(10,0)")
    p, d, cost = cents(F.col("price_per_unit")), cents(F.col("discount")), cents(F.col("cost_price"))
    gross = q * p
    disc = gross * d
    net = gross - disc
    profit = q * (p * (F.lit(1).cast("decimal(3,2)") - d) - cost)
    return gross, disc, net, profit


def sales_lines(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Every clean order line with its order and product attributes and unrounded amounts.

    The product side is the small catalog; adaptive execution broadcasts it once its
    size is measured, so the hot product does not skew a shuffle. Lines and orders
    join on order_id, which has a handful of lines per key.
    """
    joined = (items.join(orders.select(*_ORDER_COLUMNS), "order_id", "inner")
              .join(products.select(*_PRODUCT_COLUMNS), "product_id", "inner"))
    gross, disc, net, profit = _line_amounts()
    return joined.select(
        "order_item_id", "order_id", "product_id", "quantity", "price_per_unit", "discount",
        "customer_id", "order_date", "order_status", "payment_method",
        "product_name", "category", "sub_category", "brand", "cost_price",
        gross.cast("double").alias("gross_line_amount"),
        disc.cast("double").alias("discount_amount"),
        net.cast("double").alias("net_line_amount"),
        profit.cast("double").alias("gross_profit"),
        F.trunc("order_date", "month").alias("order_month"),
    )


def vw_sales_lines(lines: DataFrame) -> DataFrame:
    """The sales-line fact with each amount rounded to cents per line."""
    gross, disc, net, profit = _line_amounts()
    return lines.select(
        "order_item_id", "order_id", "customer_id", "order_date", "order_month", "order_status",
        "payment_method", "product_id", "product_name", "category", "sub_category", "brand",
        "quantity", "price_per_unit", "discount", "cost_price",
        money(gross).alias("gross_line_amount"),
        money(disc).alias("discount_amount"),
        money(net).alias("net_line_amount"),
        money(profit).alias("gross_profit"),
    )


def calendar(orders: DataFrame) -> DataFrame:
    """One row per day from the first to the last order date, gaps filled."""
    span = orders.agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi", F.expr("interval 1 day"))).alias("date"))
    return days.select(
        "date",
        F.year("date").alias("year"),
        F.concat(F.lit("Q"), F.quarter("date").cast("string")).alias("quarter"),
        F.month("date").alias("month_number"),
        F.date_format("date", "MMMM").alias("month_name"),
        F.trunc("date", "month").alias("month_start"),
        F.date_format("date", "yyyy-MM").alias("year_month"),
        F.date_format("date", "EEEE").alias("day_name"),
        F.dayofweek("date").isin(1, 7).alias("is_weekend"),
    )


def _facts_sql(body: str) -> str:
    from basketry.operators.cleaning import CLEAN_TABLES_SQL
    from basketry.functions import sqltext as q
    return f"""WITH {CLEAN_TABLES_SQL},
sl AS (SELECT i.order_item_id, i.order_id, i.product_id, i.quantity, i.price_per_unit, i.discount, o.customer_id,
  o.order_date, o.order_status, o.payment_method, p.product_name, p.category, p.sub_category, p.brand, p.cost_price,
  CAST({q.line_gross("i.quantity", "i.price_per_unit")} AS DOUBLE) AS gross_line_amount,
  CAST({q.line_discount("i.quantity", "i.price_per_unit", "i.discount")} AS DOUBLE) AS discount_amount,
  CAST({q.line_net("i.quantity", "i.price_per_unit", "i.discount")} AS DOUBLE) AS net_line_amount,
  CAST({q.line_profit("i.quantity", "i.price_per_unit", "i.discount", "p.cost_price")} AS DOUBLE) AS gross_profit,
  CAST(date_trunc('month', o.order_date) AS DATE) AS order_month,
  {q.money(q.line_gross("i.quantity", "i.price_per_unit"))} AS r_gross,
  {q.money(q.line_discount("i.quantity", "i.price_per_unit", "i.discount"))} AS r_disc,
  {q.money(q.line_net("i.quantity", "i.price_per_unit", "i.discount"))} AS r_net,
  {q.money(q.line_profit("i.quantity", "i.price_per_unit", "i.discount", "p.cost_price"))} AS r_profit
  FROM order_items i JOIN orders o ON i.order_id = o.order_id JOIN products p ON i.product_id = p.product_id)
{body}"""


# Reference SQL (DuckDB dialect) over the raw extract views.
SALES_LINES_SQL = _facts_sql("SELECT * EXCLUDE (r_gross, r_disc, r_net, r_profit) FROM sl")
VW_SALES_LINES_SQL = _facts_sql("""SELECT order_item_id, order_id, customer_id, order_date, order_month, order_status,
  payment_method, product_id, product_name, category, sub_category, brand, quantity, price_per_unit, discount,
  cost_price, r_gross AS gross_line_amount, r_disc AS discount_amount, r_net AS net_line_amount,
  r_profit AS gross_profit FROM sl""")
CALENDAR_SQL = _facts_sql("""
, days AS (SELECT CAST(d AS DATE) AS date FROM generate_series(
  (SELECT CAST(min(order_date) AS TIMESTAMP) FROM orders), (SELECT CAST(max(order_date) AS TIMESTAMP) FROM orders),
  INTERVAL 1 DAY) t(d))
SELECT date, CAST(year(date) AS INTEGER) AS year, 'Q' || CAST(quarter(date) AS VARCHAR) AS quarter,
  CAST(month(date) AS INTEGER) AS month_number, strftime(date, '%B') AS month_name,
  CAST(date_trunc('month', date) AS DATE) AS month_start, strftime(date, '%Y-%m') AS year_month,
  strftime(date, '%A') AS day_name, isodow(date) IN (6, 7) AS is_weekend FROM days""")

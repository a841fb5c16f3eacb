"""Report measures over the star schema (sales lines, orders, customers, returns).

Measures are unrounded, as a BI layer would evaluate them; fractions stay
fractions (0.12 = 12 %).
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.config import AS_OF, VALID_STATUSES
from basketry.functions.money import cents, exact, ratio
from basketry.operators.kpi import valid_orders
from basketry.operators.ranking import with_dense_rank_desc

def _as_double(c: str):
    return F.col(c).cast("double")


_SUMS = {
    "gross_revenue": "gross_line_amount",
    "discount_amount": "discount_amount",
    "net_line_revenue": "net_line_amount",
    "gross_profit": "gross_profit",
}


def measures_total(customers: DataFrame, orders: DataFrame, returns: DataFrame, lines: DataFrame,
                   valid_statuses=VALID_STATUSES, as_of: dt.date = AS_OF) -> DataFrame:
    """Every measure once over the whole data set (one row).

    At-risk customers are those whose churn status is At Risk or Lost, i.e. whose
    last valid order is more than 180 days before `as_of`.
    """
    valid = valid_orders(orders, valid_statuses)
    sales = valid.agg(F.sum(cents(F.col("total_amount"))).alias("rev"), F.count(F.lit(1)).alias("n_valid"))
    per = valid.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("k"), F.round(F.sum(cents(F.col("total_amount"))), 2).alias("monetary"),
        F.max("order_date").alias("last"))
    at_risk = F.datediff(F.lit(as_of).cast("date"), F.col("last")) > 180
    buyers = per.agg(
        F.count(F.lit(1)).alias("buyers"), F.count_if(F.col("k") > 1).alias("repeaters"),
        F.count_if(at_risk).alias("at_risk"), F.sum(F.when(at_risk, F.col("monetary"))).alias("at_risk_rev"))
    is_valid = F.col("order_status").isin(*valid_statuses)
    line_sums = lines.agg(
        *[F.sum(exact(F.col(c))).alias(k) for k, c in _SUMS.items()],
        F.sum(F.when(is_valid, exact(F.col("net_line_amount")))).alias("sl_rev"),
        F.sum(F.when(is_valid, F.col("quantity"))).alias("sl_units"),
        F.sum(F.when(is_valid, exact(F.col("discount_amount")))).alias("sl_disc"))
    counts = (customers.agg(F.count(F.lit(1)).alias("n_customers"))
              .crossJoin(orders.agg(F.count(F.lit(1)).alias("n_orders")))
              .crossJoin(returns.agg(F.count_distinct("order_id").alias("returned"))))
    one = sales.crossJoin(buyers).crossJoin(line_sums).crossJoin(counts)
    d = _as_double
    return one.select(
        d("rev").alias("total_revenue"), *[d(k).alias(k) for k in _SUMS],
        ratio(F.col("gross_profit"), F.col("rev")).alias("profit_margin"),
        F.col("n_valid").cast("bigint").alias("total_orders"),
        F.col("n_customers").cast("bigint").alias("total_customers"),
        F.col("buyers").cast("bigint").alias("purchasing_customers"),
        ratio(F.col("rev"), F.col("n_valid")).alias("average_order_value"),
        F.col("returned").cast("bigint").alias("returned_orders"),
        ratio(F.col("returned"), F.col("n_orders")).alias("return_rate"),
        F.col("repeaters").cast("bigint").alias("repeat_customers"),
        ratio(F.col("repeaters"), F.col("buyers")).alias("repeat_customer_rate"),
        F.col("at_risk").cast("bigint").alias("at_risk_customers"),
        d("at_risk_rev").alias("at_risk_revenue"),
        d("sl_rev").alias("sales_line_revenue"), F.col("sl_units").cast("bigint").alias("sales_line_units"),
        d("sl_disc").alias("sales_line_discount"))


def measures_by_month(orders: DataFrame, valid_statuses=VALID_STATUSES) -> DataFrame:
    """Revenue per calendar month with calendar-aware previous month / year, growth and running total.

    The month grid spans first to last order date with no gaps, so a shift of one
    (twelve) rows on it is exactly the previous month (year).
    """
    span = orders.agg(F.trunc(F.min("order_date"), "month").alias("lo"), F.trunc(F.max("order_date"), "month")
                      .alias("hi"))
    grid = span.select(F.explode(F.sequence("lo", "hi", F.expr("interval 1 month"))).alias("month_start"))
    monthly = valid_orders(orders, valid_statuses).groupBy(F.col("order_month").alias("month_start")).agg(
        F.sum(cents(F.col("total_amount"))).alias("rev"))
    by_month = Window.orderBy("month_start")
    df = grid.join(monthly, "month_start", "left").select(
        "month_start", "rev", F.lag("rev", 1).over(by_month).alias("prev_m"),
        F.lag("rev", 12).over(by_month).alias("prev_y"),
        F.sum("rev").over(by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("run"))
    d = _as_double
    return df.select(
        "month_start", d("rev").alias("revenue"), d("prev_m").alias("revenue_previous_month"),
        ratio(F.col("rev") - F.col("prev_m"), F.col("prev_m")).alias("mom_growth"),
        d("prev_y").alias("revenue_previous_year"),
        ratio(F.col("rev") - F.col("prev_y"), F.col("prev_y")).alias("yoy_growth"),
        d("run").alias("running_revenue"))


def measures_by_category(lines: DataFrame, valid_statuses=VALID_STATUSES) -> DataFrame:
    """Line-level measures per product category."""
    is_valid = F.col("order_status").isin(*valid_statuses)
    zero = F.lit(0).cast("decimal(38,4)")
    sums = lines.groupBy("category").agg(
        *[F.sum(exact(F.col(c))).alias(k) for k, c in _SUMS.items()],
        F.coalesce(F.sum(F.when(is_valid, exact(F.col("net_line_amount")))), zero).alias("sales_line_revenue"),
        F.coalesce(F.sum(F.when(is_valid, F.col("quantity"))), F.lit(0)).alias("sales_line_units"),
        F.coalesce(F.sum(F.when(is_valid, exact(F.col("discount_amount")))), zero).alias("sales_line_discount"),
        F.count_distinct(F.when(is_valid, F.col("order_id"))).alias("valid_orders"))
    return sums.select(
        "category", *[F.col(k).cast("double").alias(k) for k in _SUMS],
        F.col("sales_line_revenue").cast("double"), F.col("sales_line_units").cast("bigint"),
        F.col("sales_line_discount").cast("double"), F.col("valid_orders").cast("bigint"))


# What reports can be sliced by: columns of the sales lines with place, segment and churn status of their customer.
SLICERS = ["country", "state", "city", "category", "sub_category", "brand", "payment_method", "order_status",
           "customer_segment", "churn_status", "order_month"]


def sliceable_lines(lines: DataFrame, customers: DataFrame, segments: DataFrame | None, returns: DataFrame) -> DataFrame:
    """Sales lines with every slicer as text, and whether their order was returned. Without `segments` these aren't slicers."""
    people = customers.select("customer_id", "country", "state", "city")
    if segments is not None:
        people = people.join(segments.select("customer_id", "customer_segment", "churn_status"), "customer_id", "left")
    returned = returns.select("order_id").distinct().withColumn("returned", F.lit(True))
    # Lines lie by order already, and sums of customers follow.
    return (lines.join(returned, "order_id", "left").join(people, "customer_id")
            .withColumn("order_month", F.date_format("order_month", "yyyy-MM")))


def _order_sums(lines: DataFrame, keys: list[str], valid_statuses=VALID_STATUSES) -> DataFrame:
    """One row per order and `keys`, with sums of its lines, and whether it counts as an order, a valid one and a returned one."""
    is_valid = F.col("order_status").isin(*valid_statuses)
    sums = {"gross_revenue": exact(F.col("gross_line_amount")), "net_line_revenue": exact(F.col("net_line_amount")),
            "gross_profit": exact(F.col("gross_profit")), "sales_line_revenue": F.when(is_valid, exact(F.col("net_line_amount"))),
            "sales_line_units": F.when(is_valid, F.col("quantity")), "sales_line_discount": F.when(is_valid, exact(F.col("discount_amount"))),
            "discounts": F.when(is_valid, cents(F.col("discount"))), "valid_lines": is_valid.cast("int")}
    return lines.groupBy(*keys, "customer_id", "order_id").agg(
        *[F.sum(value).alias(name) for name, value in sums.items()],
        F.lit(1).alias("all_orders"), F.max(is_valid.cast("int")).alias("orders"), (F.count("returned") > 0).cast("int").alias("returned_orders"))


_ADDED = ["gross_revenue", "net_line_revenue", "gross_profit", "sales_line_revenue", "sales_line_units", "sales_line_discount", "discounts", "valid_lines",
          "all_orders", "orders", "returned_orders"]


def _added(rows: DataFrame, *keys: str) -> DataFrame:
    """Everything that can be added up, per `keys`."""
    return rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in _ADDED])


def _totals(buyers: DataFrame, keys: list[str]) -> DataFrame:
    """Report measures per `keys` from one row per customer and `keys`.

    So nothing distinct has to be counted, and an account with very many orders is one row here.
    """
    total = buyers.groupBy(*keys).agg(
        *[F.sum(c).alias(c) for c in _ADDED],
        F.count_if(F.col("orders") > 0).alias("customers"), F.count_if(F.col("orders") > 1).alias("repeat_customers"))
    number = lambda c, kind="double": F.coalesce(F.col(c), F.lit(0)).cast(kind).alias(c)
    return total.select(
        *keys, number("gross_revenue"), number("net_line_revenue"), number("gross_profit"), number("returned_orders", "bigint"),
        ratio(F.col("returned_orders"), F.col("all_orders")).alias("return_rate"),
        number("sales_line_revenue"), number("sales_line_units", "bigint"), number("sales_line_discount"),
        ratio(F.col("discounts"), F.col("valid_lines")).alias("average_discount"), number("orders", "bigint"), "customers",
        ratio(F.col("sales_line_revenue"), F.col("orders")).alias("average_order_value"), "repeat_customers",
        ratio(F.col("repeat_customers"), F.col("customers")).alias("repeat_customer_rate"))


def measures_by(lines: DataFrame, *keys: str, valid_statuses=VALID_STATUSES) -> DataFrame:
    """Report measures for every combination of `keys` among `sliceable_lines`, which may be filtered before."""
    return _totals(_added(_order_sums(lines, list(keys), valid_statuses), *keys, "customer_id"), list(keys))


def measures_by_slicer(lines: DataFrame, valid_statuses=VALID_STATUSES) -> DataFrame:
    """`measures_by` for every value of every slicer, one after the other: (slicer, slicer_value, ...).

    Rows are copied for each slicer only after they are summed as far as it allows: to customers for what
    describes these, to orders for what describes an order. Only products need the lines themselves.
    """
    person, product = ["country", "state", "city", "customer_segment", "churn_status"], ["category", "sub_category", "brand"]
    order = [s for s in SLICERS if s not in person + product]

    def sliced(rows: DataFrame, slicers: list[str]) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(s).alias("slicer"), F.col(s).alias("slicer_value")) for s in slicers])
        return rows.select("*", F.inline(pairs))

    keys = ["slicer", "slicer_value"]
    orders = _order_sums(lines, person + order, valid_statuses)
    buyers = [sliced(_added(orders, *person, "customer_id"), person), sliced(orders, order), _order_sums(sliced(lines, product), keys, valid_statuses)]
    return _totals(reduce(DataFrame.unionByName, [_added(rows, *keys, "customer_id") for rows in buyers]), keys)


def product_revenue_rank(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Dense rank of every catalog product by net line revenue of all statuses."""
    per = lines.groupBy("product_id").agg(F.sum(exact(F.col("net_line_amount"))).alias("rev"))
    everyone = products.select("product_id").join(per, "product_id", "left").select(
        "product_id", F.coalesce(F.col("rev"), F.lit(0).cast("decimal(38,4)")).alias("rev"))
    return with_dense_rank_desc(everyone, "rev", "product_revenue_rank").select(
        "product_id", F.col("rev").cast("double").alias("net_line_revenue"), F.col("product_revenue_rank").cast("bigint"))


# Reference SQL (DuckDB dialect) over the raw extract views --------------------------------
def _measures_sql(body: str) -> str:
    from basketry.operators.facts import _facts_sql
    from basketry.operators.kpi import _VALID
    return _facts_sql(f", {_VALID} {body}")


_D = "CAST({} AS DECIMAL(22,4))"
_VALID_LINE = "order_status IN ('Completed', 'Shipped')"

MEASURES_TOTAL_SQL = _measures_sql(f"""
, pc AS (SELECT customer_id, count(*) AS k, round(sum(CAST(total_amount AS DECIMAL(18,2))), 2) AS mon,
  max(order_date) AS last FROM valid GROUP BY 1),
s AS (SELECT sum(CAST(total_amount AS DECIMAL(18,2))) AS rev, count(*) AS n FROM valid),
l AS (SELECT sum({_D.format("gross_line_amount")}) AS gross, sum({_D.format("discount_amount")}) AS disc,
  sum({_D.format("net_line_amount")}) AS net, sum({_D.format("gross_profit")}) AS prof,
  sum({_D.format("net_line_amount")}) FILTER (WHERE {_VALID_LINE}) AS sl_rev,
  sum(quantity) FILTER (WHERE {_VALID_LINE}) AS sl_units,
  sum({_D.format("discount_amount")}) FILTER (WHERE {_VALID_LINE}) AS sl_disc FROM sl),
b AS (SELECT count(*) AS buyers, count(*) FILTER (WHERE k > 1) AS rep,
  count(*) FILTER (WHERE date_diff('day', last, DATE '2026-01-01') > 180) AS ar,
  sum(mon) FILTER (WHERE date_diff('day', last, DATE '2026-01-01') > 180) AS ar_rev FROM pc)
SELECT CAST(rev AS DOUBLE) AS total_revenue, CAST(gross AS DOUBLE) AS gross_revenue,
  CAST(disc AS DOUBLE) AS discount_amount, CAST(net AS DOUBLE) AS net_line_revenue, CAST(prof AS DOUBLE) AS gross_profit,
  CAST(prof AS DOUBLE) / nullif(CAST(rev AS DOUBLE), 0) AS profit_margin, n AS total_orders,
  (SELECT count(*) FROM customers) AS total_customers, buyers AS purchasing_customers,
  CAST(rev AS DOUBLE) / nullif(n, 0) AS average_order_value,
  (SELECT count(DISTINCT order_id) FROM returns) AS returned_orders,
  CAST((SELECT count(DISTINCT order_id) FROM returns) AS DOUBLE) / (SELECT count(*) FROM orders) AS return_rate,
  rep AS repeat_customers, CAST(rep AS DOUBLE) / nullif(buyers, 0) AS repeat_customer_rate,
  ar AS at_risk_customers, CAST(ar_rev AS DOUBLE) AS at_risk_revenue, CAST(sl_rev AS DOUBLE) AS sales_line_revenue,
  sl_units AS sales_line_units, CAST(sl_disc AS DOUBLE) AS sales_line_discount FROM s, l, b""")

MEASURES_BY_MONTH_SQL = _measures_sql("""
, grid AS (SELECT CAST(m AS DATE) AS month_start FROM generate_series(
  (SELECT CAST(date_trunc('month', min(order_date)) AS TIMESTAMP) FROM orders),
  (SELECT CAST(date_trunc('month', max(order_date)) AS TIMESTAMP) FROM orders), INTERVAL 1 MONTH) t(m)),
mv AS (SELECT order_month, sum(CAST(total_amount AS DECIMAL(18,2))) AS rev FROM valid GROUP BY 1),
g AS (SELECT grid.month_start, mv.rev, p1.rev AS pm, p12.rev AS py FROM grid LEFT JOIN mv ON mv.order_month = grid.month_start
  LEFT JOIN mv p1 ON p1.order_month = grid.month_start - INTERVAL 1 MONTH
  LEFT JOIN mv p12 ON p12.order_month = grid.month_start - INTERVAL 12 MONTH)
SELECT month_start, CAST(rev AS DOUBLE) AS revenue, CAST(pm AS DOUBLE) AS revenue_previous_month,
  CAST(rev - pm AS DOUBLE) / nullif(CAST(pm AS DOUBLE), 0) AS mom_growth, CAST(py AS DOUBLE) AS revenue_previous_year,
  CAST(rev - py AS DOUBLE) / nullif(CAST(py AS DOUBLE), 0) AS yoy_growth,
  CAST(sum(rev) OVER (ORDER BY month_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
    AS running_revenue FROM g""")

MEASURES_BY_CATEGORY_SQL = _measures_sql(f"""
SELECT category, CAST(sum({_D.format("gross_line_amount")}) AS DOUBLE) AS gross_revenue,
  CAST(sum({_D.format("discount_amount")}) AS DOUBLE) AS discount_amount,
  CAST(sum({_D.format("net_line_amount")}) AS DOUBLE) AS net_line_revenue,
  CAST(sum({_D.format("gross_profit")}) AS DOUBLE) AS gross_profit,
  CAST(coalesce(sum({_D.format("net_line_amount")}) FILTER (WHERE {_VALID_LINE}), 0) AS DOUBLE) AS sales_line_revenue,
  CAST(coalesce(sum(quantity) FILTER (WHERE {_VALID_LINE}), 0) AS BIGINT) AS sales_line_units,
  CAST(coalesce(sum({_D.format("discount_amount")}) FILTER (WHERE {_VALID_LINE}), 0) AS DOUBLE) AS sales_line_discount,
  count(DISTINCT order_id) FILTER (WHERE {_VALID_LINE}) AS valid_orders FROM sl GROUP BY 1""")

PRODUCT_REVENUE_RANK_SQL = _measures_sql(f"""
, pr AS (SELECT p.product_id, coalesce((SELECT sum({_D.format("net_line_amount")}) FROM sl WHERE sl.product_id = p.product_id),
  0) AS rev FROM products p)
SELECT product_id, CAST(rev AS DOUBLE) AS net_line_revenue, dense_rank() OVER (ORDER BY rev DESC) AS product_revenue_rank
FROM pr""")

"""Product, category and discount analyses over the sales-line fact.

Ranks within a category are windows over one row per product. Ranks over the whole
catalog use `ranking`, and top-N reports rank only the rows they return.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.config import VALID_STATUSES
from basketry.functions.money import cents, exact, money, ratio, round2
from basketry.operators.cleaning import CLEAN_TABLES_SQL
from basketry.operators.ranking import with_dense_rank_desc
from basketry.functions import sqltext as q
from basketry.sources.scratch import saved, shared_folder

def _net():
    return exact(F.col("net_line_amount"))


def _profit():
    return exact(F.col("gross_profit"))


def _disc():
    return exact(F.col("discount_amount"))


def _line_sums(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.sum(_net()).alias("revenue"), F.sum(_profit()).alias("gross_profit"),
        F.sum(_disc()).alias("discount_amount"), F.sum("quantity").cast("bigint").alias("units_sold"),
        F.count_distinct("order_id").cast("bigint").alias("orders"))


def category_performance(valid_lines: DataFrame) -> DataFrame:
    """Revenue, profit, discount, units, orders and margin per category and sub-category."""
    return _line_sums(valid_lines, "category", "sub_category").select(
        "category", "sub_category",
        money(F.col("revenue")).alias("revenue"), money(F.col("gross_profit")).alias("gross_profit"),
        money(F.col("discount_amount")).alias("discount_amount"), "units_sold", "orders",
        round2(ratio(F.col("gross_profit"), F.col("revenue"), 100.0)).alias("profit_margin_pct"))


def category_discounts(valid_lines: DataFrame) -> DataFrame:
    """Mean discount of the lines of every category and sub-category, beside what the discounts cost."""
    sums = valid_lines.groupBy("category", "sub_category").agg(
        F.sum(cents(F.col("discount"))).alias("discounts"), F.count(F.lit(1)).alias("sold_lines"), F.sum(_disc()).alias("discount_amount"),
        F.sum(_net()).alias("revenue"))
    return sums.select("category", "sub_category", ratio(F.col("discounts"), F.col("sold_lines")).alias("average_discount"), "sold_lines",
                       money(F.col("discount_amount")).alias("discount_amount"), money(F.col("revenue")).alias("revenue"))


def revenue_by_category(valid_lines: DataFrame) -> DataFrame:
    """SQL form of the category analysis: revenue, profit, margin and units."""
    sums = valid_lines.groupBy("category", "sub_category").agg(
        F.sum(_net()).alias("revenue"), F.sum(_profit()).alias("gross_profit"),
        F.sum("quantity").cast("bigint").alias("units_sold"))
    return sums.select(
        "category", "sub_category", money(F.col("revenue")).alias("revenue"),
        money(F.col("gross_profit")).alias("gross_profit"),
        round2(ratio(F.col("gross_profit"), F.col("revenue"), 100.0)).alias("profit_margin_pct"), "units_sold")


def category_profit(valid_lines: DataFrame) -> DataFrame:
    """Gross profit and revenue per category."""
    return valid_lines.groupBy("category").agg(
        money(F.sum(_profit())).alias("gross_profit"), money(F.sum(_net())).alias("revenue"))


def _product_sums(valid_lines: DataFrame) -> DataFrame:
    """Exact sums of every sold product (`_revenue`, `_profit`) with its attributes."""
    # A product's attributes are the same on all its lines, so grouping by them is free.
    sums = valid_lines.groupBy("product_id", "product_name", "category", "sub_category", "brand").agg(
        F.sum(_net()).alias("_revenue"), F.sum(_profit()).alias("_profit"),
        F.sum("quantity").cast("bigint").alias("units_sold"), F.avg("discount").alias("avg_discount"))
    return sums.select(
        "product_id", "product_name", "category", "sub_category", "brand",
        money(F.col("_revenue")).alias("revenue"), money(F.col("_profit")).alias("gross_profit"),
        "units_sold", round2(F.col("avg_discount")).alias("average_discount_pct"),
        round2(ratio(F.col("_profit"), F.col("_revenue"), 100.0)).alias("profit_margin_pct"), "_revenue", "_profit")


def product_summary(valid_lines: DataFrame) -> DataFrame:
    """Per sold product: revenue, profit, units, mean discount, margin, dense revenue ranks."""
    in_category = Window.partitionBy("category").orderBy(F.col("_revenue").desc())
    ranked = with_dense_rank_desc(_product_sums(valid_lines), "_revenue", "revenue_rank")
    return ranked.withColumn("revenue_rank", F.col("revenue_rank").cast("int")).withColumn(
        "category_revenue_rank", F.dense_rank().over(in_category).cast("int")).drop("_revenue", "_profit")


def revenue_by_brand(valid_lines: DataFrame) -> DataFrame:
    """Valid revenue, gross profit and units per brand, unrounded."""
    return valid_lines.groupBy("brand").agg(
        F.sum(_net()).cast("double").alias("revenue"), F.sum(_profit()).cast("double").alias("gross_profit"),
        F.sum("quantity").cast("bigint").alias("units_sold"))


def return_reasons(returns: DataFrame, lines: DataFrame, valid_statuses=VALID_STATUSES) -> DataFrame:
    """Returned orders per return reason and category, and their share of the category's orders.

    A return concerns its whole order, so it counts once in every category of the order.
    """
    valid = F.col("order_status").isin(*valid_statuses)
    with shared_folder(lines.sparkSession) as path:  # read twice below, so lines meet their orders only once
        lines.select("order_id", "category", valid.alias("valid")).distinct().write.parquet(f"{path}/bought")
        bought = lines.sparkSession.read.parquet(f"{path}/bought")
        totals = bought.groupBy("category").agg(F.count(F.lit(1)).alias("orders"), F.count_if("valid").alias("valid_orders"))
        # One row per returned order first, so that only counts are left to add up. Clean returns hold each return_id once.
        per_order = returns.groupBy("return_reason", "order_id").agg(F.count("return_id").alias("returns"))
        counts = per_order.join(bought, "order_id").groupBy("return_reason", "category").agg(
            F.sum("returns").alias("returns"), F.count(F.lit(1)).alias("returned_orders"), F.count_if("valid").alias("valid_returned"))
        return saved(counts.join(totals, F.equal_null(counts.category, totals.category)).select(
            "return_reason", counts.category, "returns", "returned_orders",
            ratio(F.col("returned_orders"), F.col("orders")).alias("return_rate"),
            ratio(F.col("valid_returned"), F.col("valid_orders")).alias("valid_return_rate")))


def vw_product_performance(products: DataFrame, valid_lines: DataFrame) -> DataFrame:
    """Every catalog product with valid units, revenue, profit and margin (zero when unsold)."""
    sums = valid_lines.groupBy("product_id").agg(
        F.sum("quantity").alias("units"), F.sum(_net()).alias("rev"), F.sum(_profit()).alias("profit"))
    zero = F.lit(0).cast("decimal(38,4)")
    joined = products.join(sums, "product_id", "left")
    return joined.select(
        "product_id", "product_name", "category", "sub_category", "brand",
        F.coalesce(F.col("units"), F.lit(0)).cast("bigint").alias("units_sold"),
        money(F.coalesce(F.col("rev"), zero)).alias("revenue"),
        money(F.coalesce(F.col("profit"), zero)).alias("gross_profit"),
        round2(ratio(F.col("profit"), F.col("rev"), 100.0)).alias("profit_margin_pct"))


def _rounded_product_sums(valid_lines: DataFrame) -> DataFrame:
    return valid_lines.groupBy("product_id", "product_name", "category").agg(
        F.sum("quantity").cast("bigint").alias("units_sold"),
        F.round(F.sum(_net()), 2).alias("rev"), F.round(F.sum(_profit()), 2).alias("profit"))


def top_selling_products(valid_lines: DataFrame, n: int = 50) -> DataFrame:
    """Top `n` products by valid revenue with overall rank and dense rank in category."""
    sums = _rounded_product_sums(valid_lines)
    in_category = Window.partitionBy("category").orderBy(F.col("rev").desc())
    top = sums.withColumn("category_revenue_dense_rank", F.dense_rank().over(in_category).cast("int")).orderBy(
        F.col("rev").desc(), F.col("product_id")).limit(n)
    # Whatever outranks one of these rows is among them.
    return top.select(
        "product_id", "product_name", "category", "units_sold", F.col("rev").cast("double").alias("revenue"),
        F.rank().over(Window.orderBy(F.col("rev").desc())).cast("int").alias("overall_revenue_rank"),
        "category_revenue_dense_rank")


def product_rank_in_category(valid_lines: DataFrame) -> DataFrame:
    """Dense rank of every sold product within its category by revenue and by gross profit."""
    sums = _rounded_product_sums(valid_lines)
    by_cat = Window.partitionBy("category")
    return sums.select(
        "category", "product_id", "product_name",
        F.col("rev").cast("double").alias("revenue"), F.col("profit").cast("double").alias("gross_profit"),
        F.dense_rank().over(by_cat.orderBy(F.col("rev").desc())).cast("int").alias("revenue_rank_in_category"),
        F.dense_rank().over(by_cat.orderBy(F.col("profit").desc())).cast("int").alias("profit_rank_in_category"))


def bottom_products(valid_lines: DataFrame, n: int = 10) -> DataFrame:
    """The `n` sold products with the lowest valid gross profit."""
    perf = _product_sums(valid_lines)
    return perf.orderBy(F.col("_profit"), F.col("product_id")).limit(n).select(
        "product_id", "product_name", "category", "revenue", "gross_profit",
        F.row_number().over(Window.orderBy(F.col("_profit"), F.col("product_id"))).cast("int").alias("position"))


def top_products(valid_lines: DataFrame, n: int = 10) -> DataFrame:
    """The `n` sold products with the highest valid revenue."""
    perf = _product_sums(valid_lines)
    return perf.orderBy(F.col("_revenue").desc(), F.col("product_id")).limit(n).select(
        "product_id", "product_name", "category", "revenue", "gross_profit", "units_sold",
        F.row_number().over(Window.orderBy(F.col("_revenue").desc(), F.col("product_id")))
        .cast("int").alias("position"))


def units_by_sub_category(valid_lines: DataFrame) -> DataFrame:
    """Units sold per sub-category name."""
    return valid_lines.groupBy("sub_category").agg(F.sum("quantity").cast("bigint").alias("units_sold"))


def product_margin_bands(valid_lines: DataFrame) -> DataFrame:
    """Margin band (red < 10 <= amber <= 25 < green) and top-ten flag per sold product."""
    perf = _product_sums(valid_lines)
    m = F.col("profit_margin_pct")
    tenth = perf.select("_revenue").distinct().orderBy(F.col("_revenue").desc()).limit(10).agg(F.min("_revenue")).scalar()
    return perf.select(
        "product_id", "profit_margin_pct",
        F.when(m < 10, "red").when(m <= 25, "amber").when(m > 25, "green").alias("margin_band"),
        (F.col("_revenue") >= tenth).alias("is_top10"))


# Discount buckets, in their report order, as (label, lower bound exclusive, upper bound inclusive).
DISCOUNT_BUCKETS = [
    ("No Discount", -0.01, 0.0),
    ("Low: 1-10%", 0.0, 0.10),
    ("Medium: 11-20%", 0.10, 0.20),
    ("High: 21%+", 0.20, 1.0),
]


def discount_impact(valid_lines: DataFrame) -> DataFrame:
    """SQL form: units, revenue, discount, profit and margin per discount bucket present."""
    d = F.col("discount")
    bucket = (F.when(d == 0, "No Discount").when(d <= 0.10, "Low: 1-10%")
              .when(d <= 0.20, "Medium: 11-20%").otherwise("High: 21%+"))
    sums = valid_lines.withColumn("discount_bucket", bucket).groupBy("discount_bucket").agg(
        F.sum("quantity").cast("bigint").alias("units_sold"), F.sum(_net()).alias("rev"),
        F.sum(_disc()).alias("disc"), F.sum(_profit()).alias("profit"))
    return sums.select(
        "discount_bucket", "units_sold", money(F.col("rev")).alias("revenue"),
        money(F.col("disc")).alias("discount_amount"), money(F.col("profit")).alias("gross_profit"),
        round2(ratio(F.col("profit"), F.col("rev"), 100.0)).alias("profit_margin_pct"))


def discount_analysis(valid_lines: DataFrame) -> DataFrame:
    """All four fixed discount buckets, empty ones with zero sums; lines outside all are left out."""
    d = exact(F.col("discount"))
    bucket = None
    for i, (_, lo, hi) in enumerate(DISCOUNT_BUCKETS):
        cond = (d > F.lit(lo).cast("decimal(6,4)")) & (d <= F.lit(hi).cast("decimal(6,4)"))
        bucket = F.when(cond, i) if bucket is None else bucket.when(cond, i)
    # Lines without a bucket meet none below. A filter on it, which a plain join implies too, would move down to the raw lines
    # and read each discount many times.
    sums = valid_lines.withColumn("bucket", bucket).groupBy("bucket").agg(
        F.sum("quantity").alias("units"), F.sum(_net()).alias("rev"), F.sum(_disc()).alias("disc"),
        F.sum(_profit()).alias("profit"), F.count_distinct("order_id").alias("n_orders"))
    dims = valid_lines.sparkSession.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("bucket"), F.lit(label).alias("discount_bucket"))
        for i, (label, _, _) in enumerate(DISCOUNT_BUCKETS)])))
    zero = F.lit(0).cast("decimal(38,4)")
    joined = F.broadcast(dims).join(sums, F.equal_null(dims.bucket, sums.bucket), "left")
    rev, units = F.coalesce(F.col("rev"), zero), F.coalesce(F.col("units"), F.lit(0)).cast("bigint")
    return joined.select(
        "discount_bucket", units.alias("units_sold"), money(rev).alias("revenue"),
        money(F.coalesce(F.col("disc"), zero)).alias("discount_amount"),
        money(F.coalesce(F.col("profit"), zero)).alias("gross_profit"),
        F.coalesce(F.col("n_orders"), F.lit(0)).cast("bigint").alias("orders"),
        round2(ratio(F.col("profit"), rev, 100.0)).alias("profit_margin_pct"),
        round2(ratio(rev, units)).alias("revenue_per_unit"))


# Reference SQL (DuckDB dialect) over the raw extract views --------------------------------
_LINES = f"""lines AS (SELECT i.*, o.order_status, p.product_name, p.category, p.sub_category, p.brand, p.cost_price
  FROM order_items i JOIN orders o ON i.order_id = o.order_id JOIN products p ON i.product_id = p.product_id),
valid_lines AS (SELECT *, {q.line_net()} AS net, {q.line_profit()} AS profit, {q.line_discount()} AS disc
  FROM lines WHERE order_status IN ('Completed', 'Shipped'))"""


def _with(body: str) -> str:
    return f"WITH {CLEAN_TABLES_SQL}, {_LINES} {body}"


CATEGORY_PERFORMANCE_SQL = _with(f"""
SELECT category, sub_category, {q.money("sum(net)")} AS revenue, {q.money("sum(profit)")} AS gross_profit,
  {q.money("sum(disc)")} AS discount_amount, sum(quantity) AS units_sold, count(DISTINCT order_id) AS orders,
  {q.round2(q.ratio("sum(profit)", "sum(net)", 100.0))} AS profit_margin_pct
FROM valid_lines GROUP BY 1, 2""")

REVENUE_BY_CATEGORY_SQL = _with(f"""
SELECT category, sub_category, {q.money("sum(net)")} AS revenue, {q.money("sum(profit)")} AS gross_profit,
  {q.round2(q.ratio("sum(profit)", "sum(net)", 100.0))} AS profit_margin_pct, sum(quantity) AS units_sold
FROM valid_lines GROUP BY 1, 2""")

CATEGORY_PROFIT_SQL = _with(f"""
SELECT category, {q.money("sum(profit)")} AS gross_profit, {q.money("sum(net)")} AS revenue
FROM valid_lines GROUP BY 1""")

CATEGORY_DISCOUNTS_SQL = _with(f"""
, d AS (SELECT category, sub_category, CAST(sum(CAST(discount AS DECIMAL(18,2))) AS DOUBLE) / count(*) AS average_discount, count(*) AS sold_lines FROM valid_lines GROUP BY 1, 2)
SELECT d.*, {q.money("sum(v.disc)")} AS discount_amount, {q.money("sum(v.net)")} AS revenue
FROM d JOIN valid_lines v ON v.category = d.category AND v.sub_category = d.sub_category GROUP BY ALL""")

_PERF = f""", perf AS (SELECT product_id, any_value(product_name) AS product_name, any_value(category) AS category,
  any_value(sub_category) AS sub_category, any_value(brand) AS brand, sum(net) AS rev, sum(profit) AS prof,
  sum(quantity) AS units_sold, avg(discount) AS avg_d FROM valid_lines GROUP BY product_id),
ranked AS (SELECT *, dense_rank() OVER (ORDER BY rev DESC) AS revenue_rank,
  dense_rank() OVER (PARTITION BY category ORDER BY rev DESC) AS category_revenue_rank,
  {q.money("rev")} AS revenue, {q.money("prof")} AS gross_profit,
  {q.round2(q.ratio("prof", "rev", 100.0))} AS profit_margin_pct FROM perf)"""

PRODUCT_PERFORMANCE_SQL = _with(f"""{_PERF}
SELECT product_id, product_name, category, sub_category, brand, revenue, gross_profit, units_sold,
  {q.round2("avg_d")} AS average_discount_pct, profit_margin_pct, CAST(revenue_rank AS INTEGER) AS revenue_rank,
  CAST(category_revenue_rank AS INTEGER) AS category_revenue_rank FROM ranked""")

VW_PRODUCT_PERFORMANCE_SQL = _with(f"""
, s AS (SELECT product_id, sum(quantity) AS units, sum(net) AS rev, sum(profit) AS prof FROM valid_lines GROUP BY 1)
SELECT p.product_id, p.product_name, p.category, p.sub_category, p.brand, coalesce(units, 0) AS units_sold,
  {q.money("coalesce(rev, 0)")} AS revenue, {q.money("coalesce(prof, 0)")} AS gross_profit,
  {q.round2(q.ratio("prof", "rev", 100.0))} AS profit_margin_pct
FROM products p LEFT JOIN s ON p.product_id = s.product_id""")

_ROUNDED = """, rs AS (SELECT product_id, any_value(product_name) AS product_name, any_value(category) AS category,
  sum(quantity) AS units_sold, round(sum(net), 2) AS rev, round(sum(profit), 2) AS prof
  FROM valid_lines GROUP BY product_id)"""

TOP_SELLING_PRODUCTS_SQL = _with(f"""{_ROUNDED}
SELECT product_id, product_name, category, units_sold, CAST(rev AS DOUBLE) AS revenue,
  CAST(rank() OVER (ORDER BY rev DESC) AS INTEGER) AS overall_revenue_rank,
  CAST(dense_rank() OVER (PARTITION BY category ORDER BY rev DESC) AS INTEGER) AS category_revenue_dense_rank
FROM rs ORDER BY rev DESC, product_id LIMIT 50""")

PRODUCT_RANK_IN_CATEGORY_SQL = _with(f"""{_ROUNDED}
SELECT category, product_id, product_name, CAST(rev AS DOUBLE) AS revenue, CAST(prof AS DOUBLE) AS gross_profit,
  CAST(dense_rank() OVER (PARTITION BY category ORDER BY rev DESC) AS INTEGER) AS revenue_rank_in_category,
  CAST(dense_rank() OVER (PARTITION BY category ORDER BY prof DESC) AS INTEGER) AS profit_rank_in_category
FROM rs""")

BOTTOM_PRODUCTS_SQL = _with(f"""{_PERF}
SELECT product_id, product_name, category, revenue, gross_profit,
  CAST(row_number() OVER (ORDER BY prof, product_id) AS INTEGER) AS position
FROM ranked ORDER BY prof, product_id LIMIT 10""")

TOP_PRODUCTS_SQL = _with(f"""{_PERF}
SELECT product_id, product_name, category, revenue, gross_profit, units_sold,
  CAST(row_number() OVER (ORDER BY rev DESC, product_id) AS INTEGER) AS position
FROM ranked ORDER BY rev DESC, product_id LIMIT 10""")

UNITS_BY_SUB_CATEGORY_SQL = _with("SELECT sub_category, sum(quantity) AS units_sold FROM valid_lines GROUP BY 1")

PRODUCT_MARGIN_BANDS_SQL = _with(f"""{_PERF}
SELECT product_id, profit_margin_pct,
  CASE WHEN profit_margin_pct < 10 THEN 'red' WHEN profit_margin_pct <= 25 THEN 'amber'
       WHEN profit_margin_pct > 25 THEN 'green' END AS margin_band, revenue_rank <= 10 AS is_top10 FROM ranked""")

DISCOUNT_IMPACT_SQL = _with(f"""
, b AS (SELECT *, CASE WHEN discount = 0 THEN 'No Discount' WHEN discount <= 0.10 THEN 'Low: 1-10%'
  WHEN discount <= 0.20 THEN 'Medium: 11-20%' ELSE 'High: 21%+' END AS discount_bucket FROM valid_lines)
SELECT discount_bucket, sum(quantity) AS units_sold, {q.money("sum(net)")} AS revenue,
  {q.money("sum(disc)")} AS discount_amount, {q.money("sum(profit)")} AS gross_profit,
  {q.round2(q.ratio("sum(profit)", "sum(net)", 100.0))} AS profit_margin_pct FROM b GROUP BY 1""")

DISCOUNT_ANALYSIS_SQL = _with(f"""
, dims(bucket, discount_bucket, lo, hi) AS (VALUES {", ".join(
    f"({i}, '{label}', {lo}, {hi})" for i, (label, lo, hi) in enumerate(DISCOUNT_BUCKETS))}),
s AS (SELECT d.bucket, sum(quantity) AS units, sum(net) AS rev, sum(disc) AS dsc, sum(profit) AS prof,
  count(DISTINCT order_id) AS n FROM valid_lines v JOIN dims d
  ON CAST(v.discount AS DECIMAL(18,4)) > d.lo AND CAST(v.discount AS DECIMAL(18,4)) <= d.hi GROUP BY 1)
SELECT d.discount_bucket, CAST(coalesce(units, 0) AS BIGINT) AS units_sold, {q.money("coalesce(rev, 0)")} AS revenue,
  {q.money("coalesce(dsc, 0)")} AS discount_amount, {q.money("coalesce(prof, 0)")} AS gross_profit,
  coalesce(n, 0) AS orders, {q.round2(q.ratio("prof", "coalesce(rev, 0)", 100.0))} AS profit_margin_pct,
  {q.round2(q.ratio("coalesce(rev, 0)", "coalesce(units, 0)"))} AS revenue_per_unit
FROM dims d LEFT JOIN s ON d.bucket = s.bucket""")

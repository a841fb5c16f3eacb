"""Revenue and repeat behaviour by place (country, state, city of the customer).

Orders are first reduced to one row per customer (partial aggregation), so the
join with the customer table is one-to-one and a very active account cannot
skew it; every customer lives in exactly one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.config import VALID_STATUSES
from basketry.functions.money import cents, money, ratio, round2
from basketry.operators.kpi import valid_orders

PLACE = ["country", "state", "city"]


def customers_by_place(customers: DataFrame, orders: DataFrame, valid_statuses=VALID_STATUSES) -> DataFrame:
    per = valid_orders(orders, valid_statuses).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_orders"), F.sum(cents(F.col("total_amount"))).alias("revenue"))
    return per.join(customers.select("customer_id", *PLACE), "customer_id", "inner")


def geographic_performance(customers: DataFrame, orders: DataFrame, valid_statuses=VALID_STATUSES) -> DataFrame:
    """Per place: valid revenue, orders, customers, repeat-customer rate and order value."""
    per_place = customers_by_place(customers, orders, valid_statuses).groupBy(*PLACE).agg(
        F.sum("revenue").alias("rev"), F.sum("n_orders").alias("n"),
        F.count(F.lit(1)).alias("customers"), F.count_if(F.col("n_orders") > 1).alias("repeaters"))
    return per_place.select(
        *PLACE, money(F.col("rev")).alias("revenue"), F.col("n").cast("bigint").alias("orders"),
        F.col("customers").cast("bigint"),
        round2(ratio(F.col("repeaters"), F.col("customers"), 100.0)).alias("repeat_customer_rate_pct"),
        round2(ratio(F.col("rev"), F.col("n"))).alias("aov"))


def geographic_revenue(customers: DataFrame, orders: DataFrame, valid_statuses=VALID_STATUSES) -> DataFrame:
    """SQL form: customers, orders, revenue and order value per place."""
    per_place = customers_by_place(customers, orders, valid_statuses).groupBy(*PLACE).agg(
        F.sum("revenue").alias("rev"), F.sum("n_orders").alias("n"), F.count(F.lit(1)).alias("customers"))
    return per_place.select(
        *PLACE, F.col("customers").cast("bigint"), F.col("n").cast("bigint").alias("orders"),
        money(F.col("rev")).alias("revenue"), round2(ratio(F.col("rev"), F.col("n"))).alias("aov"))


def geo_rollup(customers: DataFrame, orders: DataFrame, valid_statuses=VALID_STATUSES) -> DataFrame:
    """Country > state > city drill-down with subtotals and a grand total (ROLLUP)."""
    per = customers_by_place(customers, orders, valid_statuses)
    rolled = per.rollup(*PLACE).agg(
        F.grouping_id().alias("_gid"), F.sum("revenue").alias("rev"), F.sum("n_orders").alias("n"),
        F.count(F.lit(1)).alias("customers"))
    level = (F.when(F.col("_gid") == 0, "city").when(F.col("_gid") == 1, "state")
             .when(F.col("_gid") == 3, "country").otherwise("total"))
    return rolled.select(
        level.alias("level"), *PLACE, money(F.col("rev")).alias("revenue"),
        F.col("n").cast("bigint").alias("orders"), F.col("customers").cast("bigint"))


def regions_below_repeat(performance: DataFrame) -> DataFrame:
    """Places with at least mean revenue but a below-mean repeat-customer rate."""
    means = performance.agg(F.avg("revenue").alias("_mr"), F.avg("repeat_customer_rate_pct").alias("_mp"))
    return (performance.crossJoin(F.broadcast(means))
            .where((F.col("revenue") >= F.col("_mr")) & (F.col("repeat_customer_rate_pct") < F.col("_mp")))
            .select(*PLACE, "revenue", "repeat_customer_rate_pct"))


# Reference SQL (DuckDB dialect) over the raw extract views --------------------------------
def _geo_sql(body: str) -> str:
    from basketry.operators.customers import _customer_sql
    return _customer_sql(f"""
, placed AS (SELECT h.customer_id, h.frequency AS k, h.rev, c.country, c.state, c.city
  FROM hist h JOIN customers c ON h.customer_id = c.customer_id),
geo AS (SELECT country, state, city, CAST(round(sum(rev), 2) AS DOUBLE) AS revenue, sum(k) AS orders,
  count(*) AS customers,
  round(CAST(CAST(count(*) FILTER (WHERE k > 1) AS DOUBLE) / count(*) * 100.0 AS DECIMAL(38,8)), 2)::DOUBLE
    AS repeat_customer_rate_pct,
  round(CAST(CAST(sum(rev) AS DOUBLE) / sum(k) AS DECIMAL(38,8)), 2)::DOUBLE AS aov FROM placed GROUP BY 1, 2, 3)
{body}""")


GEOGRAPHIC_PERFORMANCE_SQL = _geo_sql("SELECT * FROM geo")
GEOGRAPHIC_REVENUE_SQL = _geo_sql("SELECT country, state, city, customers, orders, revenue, aov FROM geo")
GEO_ROLLUP_SQL = _geo_sql("""
SELECT CASE grouping(country, state, city) WHEN 0 THEN 'city' WHEN 1 THEN 'state' WHEN 3 THEN 'country'
  ELSE 'total' END AS level, country, state, city, CAST(round(sum(rev), 2) AS DOUBLE) AS revenue,
  sum(k) AS orders, count(*) AS customers FROM placed GROUP BY ROLLUP (country, state, city)""")
REGIONS_BELOW_REPEAT_SQL = _geo_sql("""
SELECT country, state, city, revenue, repeat_customer_rate_pct FROM geo
WHERE revenue >= (SELECT avg(revenue) FROM geo) AND repeat_customer_rate_pct < (SELECT avg(repeat_customer_rate_pct)
  FROM geo)""")

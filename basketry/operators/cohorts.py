"""First-purchase-month cohorts and their retention.

Work starts from distinct (customer, month) pairs, so every later step handles
at most one row per customer and month.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.config import VALID_STATUSES
from basketry.functions.money import cents, ratio, round2
from basketry.operators.kpi import customer_months, valid_orders


def _months_apart(later: str, earlier: str):
    return ((F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)).cast("int")


def active_months(orders: DataFrame, valid_statuses=VALID_STATUSES) -> DataFrame:
    """(customer_id, cohort_month, cohort_index) for every month a customer bought in."""
    months = customer_months(valid_orders(orders, valid_statuses))
    return months.select("customer_id", "cohort_month",
                         _months_apart("order_month", "cohort_month").alias("cohort_index"))


def cohort_counts(orders: DataFrame, valid_statuses=VALID_STATUSES) -> DataFrame:
    """Active customers per cohort and months since the cohort month."""
    return active_months(orders, valid_statuses).groupBy("cohort_month", "cohort_index").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"))


def cohort_retention_long(counts: DataFrame) -> DataFrame:
    """Every cohort x index 0..max index, zero where inactive, with size and retention %."""
    sizes = counts.where(F.col("cohort_index") == 0).select("cohort_month", F.col("customers").alias("cohort_size"))
    top = counts.agg(F.max("cohort_index").alias("_max"))
    grid = sizes.crossJoin(F.broadcast(top)).select(
        "cohort_month", "cohort_size", F.explode(F.sequence(F.lit(0), F.col("_max"))).alias("cohort_index"))
    joined = grid.join(counts, ["cohort_month", "cohort_index"], "left")
    customers = F.coalesce(F.col("customers"), F.lit(0)).cast("bigint")
    return joined.select(
        "cohort_month", "cohort_index", customers.alias("customers"), F.col("cohort_size").cast("bigint"),
        round2(ratio(customers, F.col("cohort_size"), 100.0)).alias("retention_pct"))


def cohort_retention(long: DataFrame, max_index: int) -> DataFrame:
    """Wide matrix: one row per cohort, columns month_0 .. month_<max_index> of retention %.

    The column set must be known to plan the pivot; `max_index` is the largest
    cohort index (bounded by the number of months of history)."""
    wide = long.groupBy("cohort_month", "cohort_size").pivot("cohort_index", list(range(max_index + 1))).agg(
        F.first("retention_pct"))
    return wide.select("cohort_month", "cohort_size", *[
        F.coalesce(F.col(str(i)), F.lit(0.0)).alias(f"month_{i}") for i in range(max_index + 1)])


def month_one_retention(long: DataFrame) -> DataFrame:
    """Mean month-one retention over all cohorts (no month one counts as zero)."""
    cohorts = long.select("cohort_month").distinct()
    one = long.where(F.col("cohort_index") == 1).select("cohort_month", "retention_pct")
    joined = cohorts.join(one, "cohort_month", "left")
    return joined.agg(
        F.coalesce(F.avg(F.coalesce(F.col("retention_pct"), F.lit(0.0))), F.lit(0.0))
        .alias("month_one_retention_pct"),
        F.count(F.lit(1)).cast("bigint").alias("cohorts"))


def cohort_retention_by_segment(orders: DataFrame, segments: DataFrame, valid_statuses=VALID_STATUSES) -> DataFrame:
    """Cohort retention per RFM segment."""
    active = active_months(orders, valid_statuses).join(
        segments.select("customer_id", "customer_segment"), "customer_id", "inner")
    counts = active.groupBy("customer_segment", "cohort_month", "cohort_index").agg(
        F.count(F.lit(1)).alias("customers"))
    sizes = counts.where(F.col("cohort_index") == 0).select(
        "customer_segment", "cohort_month", F.col("customers").alias("cohort_size"))
    return counts.join(sizes, ["customer_segment", "cohort_month"], "inner").select(
        "customer_segment", "cohort_month", "cohort_index", F.col("customers").cast("bigint"),
        F.col("cohort_size").cast("bigint"),
        round2(ratio(F.col("customers"), F.col("cohort_size"), 100.0)).alias("retention_pct"))


def customer_cohort_value(orders: DataFrame, valid_statuses=VALID_STATUSES) -> DataFrame:
    """What a customer of each cohort has spent on average, month by month since the first purchase.

    Every cohort has a row for each month until the last one with a valid order, also where nobody of it bought.
    """
    spent = valid_orders(orders, valid_statuses).groupBy("customer_id", "order_month").agg(F.sum(cents(F.col("total_amount"))).alias("spent"))
    dated = spent.withColumn("cohort_month", F.min("order_month").over(Window.partitionBy("customer_id")))
    monthly = dated.groupBy("cohort_month", "order_month").agg(F.sum("spent").alias("spent"), F.count(F.lit(1)).alias("buyers"))
    until = monthly.agg(F.max("order_month").alias("_last"))
    grid = monthly.where("cohort_month = order_month").select("cohort_month", F.col("buyers").alias("cohort_size")).crossJoin(F.broadcast(until)).select(
        "cohort_month", "cohort_size", F.explode(F.sequence("cohort_month", "_last", F.expr("interval 1 month"))).alias("order_month"))
    so_far = Window.partitionBy("cohort_month").orderBy("order_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    revenue = F.coalesce(F.col("spent"), F.lit(0).cast("decimal(28,2)"))
    return grid.join(monthly.drop("buyers"), ["cohort_month", "order_month"], "left").select(
        "cohort_month", _months_apart("order_month", "cohort_month").alias("cohort_index"), "cohort_size", revenue.cast("double").alias("revenue"),
        ratio(F.sum(revenue).over(so_far), F.col("cohort_size")).alias("cumulative_revenue_per_customer"))


def purchase_profiles(orders: DataFrame, customers: DataFrame, segments: DataFrame, valid_statuses=VALID_STATUSES) -> DataFrame:
    """One row per purchasing customer with all attributes, the cohort and the months since then in which they bought (`active`).

    Stored once, it answers the retention of any group without reading orders: filter it, then use `retention_of`.
    """
    active = active_months(orders, valid_statuses).groupBy("customer_id", "cohort_month").agg(F.sort_array(F.collect_list("cohort_index")).alias("active"))
    return active.join(segments.select("customer_id", "customer_segment", "churn_status"), "customer_id", "left").join(customers, "customer_id")


def retention_of(profiles: DataFrame, slicers: list[str]) -> DataFrame:
    """Cohort retention for every choice of values of `slicers`, where a null slicer stands for all values.

    A customer has one value of each slicer and one cohort, so customers are counted once for each full choice of
    values, and wider groups add up these counts.
    """
    finest = profiles.select(*slicers, "cohort_month", F.explode("active").alias("cohort_index")).groupBy(*slicers, "cohort_month", "cohort_index").agg(
        F.count(F.lit(1)).alias("n"))
    at = ["cohort_month", "cohort_index"]
    groups = [[*some, *at] for size in range(len(slicers) + 1) for some in combinations(slicers, size)]
    # A missing value belongs to the groups for all values, but is none to choose.
    counts = finest.groupingSets(groups, *slicers, *at).agg(F.sum("n").alias("customers"), *[F.grouping(c).alias(f"_all_{c}") for c in slicers])
    for c in slicers:
        counts = counts.where((F.col(f"_all_{c}") == 1) | F.col(c).isNotNull())
    size = F.max(F.when(F.col("cohort_index") == 0, F.col("customers"))).over(Window.partitionBy(*slicers, "cohort_month"))
    return counts.select(*slicers, *at, "customers", size.alias("cohort_size"), ratio(F.col("customers"), size, 100.0).alias("retention_pct"))


# Reference SQL (DuckDB dialect) over the raw extract views --------------------------------
def _cohort_sql(body: str) -> str:
    from basketry.operators.customers import _customer_sql
    return _customer_sql(f"""
, cm AS (SELECT DISTINCT customer_id, order_month FROM valid),
firsts AS (SELECT customer_id, min(order_month) AS cohort_month FROM cm GROUP BY 1),
act AS (SELECT cm.customer_id, f.cohort_month, CAST((year(order_month) - year(cohort_month)) * 12
  + month(order_month) - month(cohort_month) AS INTEGER) AS cohort_index FROM cm JOIN firsts f USING (customer_id)),
counts AS (SELECT cohort_month, cohort_index, count(*) AS customers FROM act GROUP BY 1, 2),
sizes AS (SELECT cohort_month, customers AS cohort_size FROM counts WHERE cohort_index = 0),
grid AS (SELECT s.cohort_month, s.cohort_size, CAST(i AS INTEGER) AS cohort_index FROM sizes s,
  range(0, (SELECT max(cohort_index) FROM counts) + 1) t(i)),
long AS (SELECT g.cohort_month, g.cohort_index, coalesce(c.customers, 0) AS customers, g.cohort_size,
  round(CAST(CAST(coalesce(c.customers, 0) AS DOUBLE) / g.cohort_size * 100.0 AS DECIMAL(38,8)), 2)::DOUBLE
    AS retention_pct
  FROM grid g LEFT JOIN counts c ON g.cohort_month = c.cohort_month AND g.cohort_index = c.cohort_index)
{body}""")


COHORT_COUNTS_SQL = _cohort_sql("SELECT * FROM counts")
COHORT_RETENTION_LONG_SQL = _cohort_sql("SELECT * FROM long")
MONTH_ONE_RETENTION_SQL = _cohort_sql("""
, c AS (SELECT DISTINCT cohort_month FROM long)
SELECT coalesce(avg(coalesce(l.retention_pct, 0)), 0) AS month_one_retention_pct, count(*) AS cohorts
FROM c LEFT JOIN (SELECT * FROM long WHERE cohort_index = 1) l ON c.cohort_month = l.cohort_month""")
COHORT_RETENTION_BY_SEGMENT_SQL = _cohort_sql("""
, sc AS (SELECT s.customer_segment, a.cohort_month, a.cohort_index, count(*) AS customers
  FROM act a JOIN seg s ON a.customer_id = s.customer_id GROUP BY 1, 2, 3),
ss AS (SELECT customer_segment, cohort_month, customers AS cohort_size FROM sc WHERE cohort_index = 0)
SELECT sc.customer_segment, sc.cohort_month, sc.cohort_index, sc.customers, ss.cohort_size,
  round(CAST(CAST(sc.customers AS DOUBLE) / ss.cohort_size * 100.0 AS DECIMAL(38,8)), 2)::DOUBLE AS retention_pct
FROM sc JOIN ss ON sc.customer_segment = ss.customer_segment AND sc.cohort_month = ss.cohort_month""")
CUSTOMER_COHORT_VALUE_SQL = _cohort_sql("""
, spent AS (SELECT f.cohort_month, v.order_month, sum(CAST(total_amount AS DECIMAL(18,2))) AS spent
  FROM valid v JOIN firsts f USING (customer_id) GROUP BY 1, 2),
months AS (SELECT s.cohort_month, s.cohort_size, CAST(m AS DATE) AS order_month FROM sizes s, generate_series(
  CAST('2000-01-01' AS TIMESTAMP), (SELECT CAST(max(order_month) AS TIMESTAMP) FROM valid), INTERVAL 1 MONTH) t(m) WHERE m >= s.cohort_month)
SELECT m.cohort_month, CAST(date_diff('month', m.cohort_month, m.order_month) AS INTEGER) AS cohort_index, m.cohort_size,
  CAST(coalesce(spent, 0) AS DOUBLE) AS revenue, CAST(sum(coalesce(spent, 0)) OVER (PARTITION BY m.cohort_month ORDER BY m.order_month)
    AS DOUBLE) / m.cohort_size AS cumulative_revenue_per_customer
FROM months m LEFT JOIN spent s ON s.cohort_month = m.cohort_month AND s.order_month = m.order_month""")
RETENTION_IN_SELECTION_SQL = _cohort_sql("""
, g AS (SELECT s.country, s.gender, s.customer_segment, a.cohort_month, a.cohort_index, count(DISTINCT a.customer_id) AS customers
  FROM act a JOIN seg s ON a.customer_id = s.customer_id GROUP BY CUBE (s.country, s.gender, s.customer_segment), a.cohort_month, a.cohort_index),
z AS (SELECT country, gender, customer_segment, cohort_month, customers AS cohort_size FROM g WHERE cohort_index = 0)
SELECT g.*, z.cohort_size, CAST(g.customers AS DOUBLE) * 100 / z.cohort_size AS retention_pct FROM g JOIN z ON g.cohort_month = z.cohort_month
  AND g.country IS NOT DISTINCT FROM z.country AND g.gender IS NOT DISTINCT FROM z.gender
  AND g.customer_segment IS NOT DISTINCT FROM z.customer_segment""")

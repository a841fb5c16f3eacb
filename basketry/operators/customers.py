"""Customer analyses: order summary, RFM scores and segments, churn, lifetime value.

Everything starts from one aggregate per customer over valid orders (partial
aggregation before the shuffle, so the shared guest account does not skew it).
Ranks over all customers use `ranking`; top-N reports only rank the rows they
return, which is exact because every row ranked above a returned row is
returned too.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.config import AS_OF, VALID_STATUSES
from basketry.functions.money import cents, money, ratio, round2
from basketry.operators.kpi import valid_orders
from basketry.operators.ranking import ntile, quintile_scores, with_dense_rank_desc
from basketry.sources.scratch import saved


def _as_of(as_of: dt.date) -> Column:
    return F.lit(as_of).cast("date")


def customer_history(orders: DataFrame, valid_statuses=VALID_STATUSES, as_of: dt.date = AS_OF) -> DataFrame:
    """Per customer with a valid order: count, exact revenue, first and last date, recency."""
    return valid_orders(orders, valid_statuses).groupBy("customer_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("frequency"),
        F.sum(cents(F.col("total_amount"))).alias("revenue_exact"),
        F.min("order_date").alias("first_purchase_date"),
        F.max("order_date").alias("last_purchase_date"),
    ).withColumn("recency", F.datediff(_as_of(as_of), F.col("last_purchase_date")).cast("int"))


def churn_status(recency: Column) -> Column:
    return (F.when(recency > 365, "Lost").when(recency > 180, "At Risk")
            .when(recency > 90, "Needs Attention").otherwise("Active"))


def customer_order_summary(customers: DataFrame, orders: DataFrame, valid_statuses=VALID_STATUSES) -> DataFrame:
    """Every customer with order counts by status and valid revenue (zero without orders)."""
    valid = F.col("order_status").isin(*valid_statuses)
    per = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum(F.when(valid, cents(F.col("total_amount")))).alias("rev"),
        F.min(F.when(valid, F.col("order_date"))).alias("first_purchase_date"),
        F.max(F.when(valid, F.col("order_date"))).alias("last_purchase_date"),
        F.count_if(F.col("order_status") == "Returned").alias("returned_orders"),
        F.count_if(F.col("order_status") == "Cancelled").alias("cancelled_orders"))
    zero = F.lit(0).cast("bigint")
    return customers.join(per, "customer_id", "left").select(
        "customer_id", "customer_name", "gender", "age", "city", "state", "country", "signup_date",
        F.coalesce(F.col("order_count"), zero).cast("bigint").alias("order_count"),
        money(F.coalesce(F.col("rev"), F.lit(0).cast("decimal(38,2)"))).alias("valid_revenue"),
        "first_purchase_date", "last_purchase_date",
        F.coalesce(F.col("returned_orders"), zero).cast("bigint").alias("returned_orders"),
        F.coalesce(F.col("cancelled_orders"), zero).cast("bigint").alias("cancelled_orders"))


def rfm_base(customers: DataFrame, orders: DataFrame, valid_statuses=VALID_STATUSES,
             as_of: dt.date = AS_OF) -> DataFrame:
    """Recency, frequency and monetary value of every purchasing customer."""
    hist = customer_history(orders, valid_statuses, as_of)
    return hist.join(customers.select("customer_id", "customer_name"), "customer_id", "inner").select(
        "customer_id", "customer_name", F.col("recency").alias("recency_days"), "frequency",
        money(F.col("revenue_exact")).alias("monetary"))


def rfm_scores(orders: DataFrame, valid_statuses=VALID_STATUSES, as_of: dt.date = AS_OF,
               keep_history: bool = False) -> DataFrame:
    """Quintile scores for recency, frequency and monetary value of every purchasing customer.

    The history is computed once and saved; each score then needs only the few
    customers at the ends of its fifths (see `ranking.quintile_scores`).
    """
    hist = saved(customer_history(orders, valid_statuses, as_of))
    scored = hist.select(
        "*",
        (F.lit(6) - quintile_scores(hist, "recency", "customer_id")).cast("int").alias("recency_score"),
        quintile_scores(hist, "frequency", "customer_id").alias("frequency_score"),
        quintile_scores(hist, "revenue_exact", "customer_id").alias("monetary_score"),
    ).withColumn("rfm_score", F.concat(
        F.col("recency_score").cast("string"), F.col("frequency_score").cast("string"),
        F.col("monetary_score").cast("string")))
    columns = ["customer_id", "recency", "frequency",
               F.col("revenue_exact").cast("double").alias("monetary"),
               "recency_score", "frequency_score", "monetary_score", "rfm_score"]
    if keep_history:
        columns += ["first_purchase_date", "last_purchase_date", "revenue_exact"]
    return scored.select(*columns)


def segment(r: Column, f: Column, m: Column) -> Column:
    """Named RFM segment: the first rule that holds."""
    return (F.when((r >= 4) & (f >= 4) & (m >= 4), "Champions")
            .when((f >= 4) & (m >= 3), "Loyal Customers")
            .when((r >= 4) & (f >= 2), "Potential Loyalists")
            .when((r <= 2) & (f >= 3), "At Risk")
            .when((r == 1) & (f <= 2), "Lost Customers")
            .when((r >= 4) & (f == 1), "New Customers")
            .otherwise("Need Nurture"))


def churn_score(recency: Column, f: Column, m: Column) -> Column:
    raw = recency.cast("double") / F.lit(365.0) * F.lit(55.0) + (F.lit(5) - f) * 6 + (F.lit(5) - m) * 4
    clipped = F.least(F.greatest(raw, F.lit(0.0)), F.lit(100.0))
    return F.round(clipped.cast("decimal(38,8)"), 1).cast("double")


def rfm_segments(customers: DataFrame, orders: DataFrame, valid_statuses=VALID_STATUSES,
                 as_of: dt.date = AS_OF, exact_monetary: bool = False) -> DataFrame:
    """Customer file: RFM scores, segment, churn status and score with customer attributes."""
    scores = rfm_scores(orders, valid_statuses, as_of, keep_history=True)
    attrs = customers.select("customer_id", "customer_name", "gender", "age", "city", "state", "country",
                             "signup_date")
    r, f, m = F.col("recency_score"), F.col("frequency_score"), F.col("monetary_score")
    out = scores.join(attrs, "customer_id", "inner").select(
        "customer_id", "first_purchase_date", "last_purchase_date", "recency", "frequency",
        money(F.col("revenue_exact")).alias("monetary"),
        "recency_score", "frequency_score", "monetary_score", "rfm_score",
        segment(r, f, m).alias("customer_segment"),
        "customer_name", "gender", "age", "city", "state", "country", "signup_date",
        churn_status(F.col("recency")).alias("churn_status"),
        churn_score(F.col("recency"), f, m).alias("churn_score"),
        F.col("revenue_exact"))
    return out if exact_monetary else out.drop("revenue_exact")


def segment_moves(orders: DataFrame, dates: list[dt.date], valid_statuses=VALID_STATUSES) -> DataFrame:
    """How many customers were in one segment on each of `dates` (ascending) and in which segment on the date before.

    On every date all customers with an earlier valid order are scored anew. from_segment is null for those who had none by
    the date before; share is among all with the same from_segment.
    """
    orders = saved(valid_orders(orders, valid_statuses).select("customer_id", "order_date", "order_status", "total_amount"))
    r, f, m = F.col("recency_score"), F.col("frequency_score"), F.col("monetary_score")
    scored = [rfm_scores(orders.where(F.col("order_date") < F.lit(day)), valid_statuses, day).select(
        F.lit(day).alias("as_of"), "customer_id", segment(r, f, m).alias("to_segment")) for day in dates]
    before = F.lag("to_segment").over(Window.partitionBy("customer_id").orderBy("as_of"))
    moves = reduce(DataFrame.unionByName, scored).withColumn("from_segment", before).groupBy("as_of", "from_segment", "to_segment").agg(
        F.count(F.lit(1)).alias("customers"))
    return moves.withColumn("share", F.col("customers") / F.sum("customers").over(Window.partitionBy("as_of", "from_segment")))


def churn_scores(segments: DataFrame, n: int = 20) -> DataFrame:
    """The `n` purchasing customers with the highest churn score."""
    order = [F.col("churn_score").desc(), F.col("monetary").desc(), F.col("customer_id")]
    top = segments.orderBy(*order).limit(n)
    return top.select(
        "customer_id", "customer_name", "customer_segment", "churn_status", "recency", "frequency",
        "monetary", "churn_score", F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"))


def churn_score_flags(segments: DataFrame, red_above: float = 70.0) -> DataFrame:
    """Churn score of every purchasing customer and whether reports mark it red."""
    return segments.select("customer_id", "churn_score", (F.col("churn_score") > red_above).alias("is_red"))


def rfm_segment_summary(segments_exact: DataFrame) -> DataFrame:
    """Per segment: size, revenue, mean R/F/M, at-risk customers and revenue share."""
    per = segments_exact.groupBy("customer_segment").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.sum("revenue_exact").alias("rev"),
        F.avg("recency").alias("r"), F.avg("frequency").alias("f"),
        F.avg(F.col("revenue_exact").cast("double")).alias("m"),
        F.count_if(F.col("churn_status").isin("At Risk", "Lost")).cast("bigint").alias("at_risk_customers"))
    total = segments_exact.agg(F.sum("revenue_exact").alias("_total"))
    return per.crossJoin(F.broadcast(total)).select(
        "customer_segment", "customers", money(F.col("rev")).alias("revenue"),
        round2(F.col("r")).alias("average_recency"), round2(F.col("f")).alias("average_frequency"),
        round2(F.col("m")).alias("average_monetary"), "at_risk_customers",
        round2(ratio(F.col("rev"), F.col("_total"), 100.0)).alias("revenue_share_pct"))


def churn_distribution(segments: DataFrame) -> DataFrame:
    """Customer counts and monetary value by segment and churn status."""
    return segments.groupBy("customer_segment", "churn_status").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        money(F.sum(cents(F.col("monetary")))).alias("monetary"))


def _with_names(hist: DataFrame, customers: DataFrame, *cols: str) -> DataFrame:
    return hist.join(customers.select("customer_id", *cols), "customer_id", "inner")


def customer_lifetime_value(customers: DataFrame, orders: DataFrame, n: int = 1000,
                            valid_statuses=VALID_STATUSES, as_of: dt.date = AS_OF) -> DataFrame:
    """Top `n` customers by lifetime valid revenue, with lifecycle status and revenue rank."""
    hist = customer_history(orders, valid_statuses, as_of).withColumn("rev", F.round("revenue_exact", 2))
    order = [F.col("rev").desc(), F.col("customer_id")]
    top = _with_names(hist.orderBy(*order).limit(n), customers, "customer_name", "city", "state", "country")
    k, days = F.col("frequency"), F.col("recency")
    status = (F.when((k >= 5) & (days <= 90), "Loyal Active").when((k >= 2) & (days <= 180), "Repeat Active")
              .when((k >= 2) & (days > 180), "At Risk").otherwise("One-Time"))
    return top.select(
        "customer_id", "customer_name", "city", "state", "country", F.col("frequency").alias("order_count"),
        F.col("rev").cast("double").alias("lifetime_revenue"), "first_purchase_date", "last_purchase_date",
        F.col("recency").alias("days_since_last_purchase"),
        round2(ratio(F.col("rev"), F.col("frequency"))).alias("customer_aov"),
        status.alias("lifecycle_status"),
        F.rank().over(Window.orderBy(F.col("rev").desc())).cast("int").alias("customer_revenue_rank"))


def churn_identification(customers: DataFrame, orders: DataFrame, valid_statuses=VALID_STATUSES,
                         as_of: dt.date = AS_OF) -> DataFrame:
    """All repeat customers with recency and churn status."""
    hist = customer_history(orders, valid_statuses, as_of).where(F.col("frequency") >= 2)
    return _with_names(hist, customers, "customer_name").select(
        "customer_id", "customer_name", F.col("frequency").alias("valid_orders"),
        money(F.col("revenue_exact")).alias("revenue"), "last_purchase_date",
        F.col("recency").alias("recency_days"), churn_status(F.col("recency")).alias("churn_status"))


def churn_candidates(customers: DataFrame, orders: DataFrame, n: int = 1000, valid_statuses=VALID_STATUSES,
                     as_of: dt.date = AS_OF) -> DataFrame:
    """Top `n` repeat customers silent for more than 180 days, by revenue."""
    ident = churn_identification(customers, orders, valid_statuses, as_of).where(F.col("recency_days") > 180)
    return ident.orderBy(F.col("revenue").desc(), F.col("recency_days").desc(), F.col("customer_id")).limit(n)


def top_customers(customers: DataFrame, orders: DataFrame, n: int = 100,
                  valid_statuses=VALID_STATUSES) -> DataFrame:
    """Top `n` customers by valid revenue with rank and revenue decile among all buyers.

    The decile of a returned row needs only its position and the number of
    buyers, so no global window is needed.
    """
    hist = customer_history(orders, valid_statuses).withColumn("rev", F.round("revenue_exact", 2))
    count = hist.agg(F.count(F.lit(1)).alias("_n"))
    order = [F.col("rev").desc(), F.col("customer_id")]
    top = _with_names(hist.orderBy(*order).limit(n), customers, "customer_name", "city", "state", "country")
    top = top.crossJoin(F.broadcast(count)).withColumn("_pos", F.row_number().over(Window.orderBy(*order)))
    return top.select(
        "customer_id", "customer_name", "city", "state", "country", F.col("frequency").alias("orders"),
        F.col("rev").cast("double").alias("revenue"),
        F.rank().over(Window.orderBy(F.col("rev").desc())).cast("int").alias("revenue_rank"),
        ntile(F.col("_pos"), F.col("_n"), 10).alias("revenue_decile"))


def customer_revenue_rank(customers: DataFrame, orders: DataFrame, valid_statuses=VALID_STATUSES) -> DataFrame:
    """Dense rank of every customer by valid revenue; customers without purchases count as zero."""
    per = valid_orders(orders, valid_statuses).groupBy("customer_id").agg(
        F.sum(cents(F.col("total_amount"))).alias("rev"))
    everyone = customers.select("customer_id").join(per, "customer_id", "left").select(
        "customer_id", F.coalesce(F.col("rev"), F.lit(0).cast("decimal(38,2)")).alias("rev"))
    ranked = with_dense_rank_desc(everyone, "rev", "customer_revenue_rank")
    return ranked.select("customer_id", F.col("rev").cast("double").alias("revenue"),
                         F.col("customer_revenue_rank").cast("bigint"))


# Reference SQL (DuckDB dialect) over the raw extract views --------------------------------
def _customer_sql(body: str) -> str:
    from basketry.operators.kpi import _VALID
    from basketry.operators.cleaning import CLEAN_TABLES_SQL
    hist = """hist AS (SELECT customer_id, count(*) AS frequency, sum(CAST(total_amount AS DECIMAL(18,2))) AS rev,
  min(order_date) AS first_d, max(order_date) AS last_d,
  CAST(date_diff('day', max(order_date), DATE '2026-01-01') AS INTEGER) AS recency FROM valid GROUP BY customer_id),
scored AS (SELECT h.*, count(*) OVER () AS n,
  row_number() OVER (ORDER BY recency, customer_id) AS pr, row_number() OVER (ORDER BY frequency, customer_id) AS pf,
  row_number() OVER (ORDER BY rev, customer_id) AS pm FROM hist h),
scores AS (SELECT *,
  CASE WHEN n = 1 THEN 3 ELSE 6 - greatest(1, ceil(5 * (pr - 1) / (n - 1))) END::INTEGER AS r,
  CASE WHEN n = 1 THEN 3 ELSE greatest(1, ceil(5 * (pf - 1) / (n - 1))) END::INTEGER AS f,
  CASE WHEN n = 1 THEN 3 ELSE greatest(1, ceil(5 * (pm - 1) / (n - 1))) END::INTEGER AS m FROM scored),
seg AS (SELECT s.*, c.customer_name, c.gender, c.age, c.city, c.state, c.country, c.signup_date,
  CASE WHEN r >= 4 AND f >= 4 AND m >= 4 THEN 'Champions' WHEN f >= 4 AND m >= 3 THEN 'Loyal Customers'
       WHEN r >= 4 AND f >= 2 THEN 'Potential Loyalists' WHEN r <= 2 AND f >= 3 THEN 'At Risk'
       WHEN r = 1 AND f <= 2 THEN 'Lost Customers' WHEN r >= 4 AND f = 1 THEN 'New Customers'
       ELSE 'Need Nurture' END AS customer_segment,
  CASE WHEN recency > 365 THEN 'Lost' WHEN recency > 180 THEN 'At Risk' WHEN recency > 90 THEN 'Needs Attention'
       ELSE 'Active' END AS churn_status,
  round(CAST(least(greatest(CAST(recency AS DOUBLE) / 365.0 * 55.0 + (5 - f) * 6 + (5 - m) * 4, 0), 100)
        AS DECIMAL(38,8)), 1)::DOUBLE AS churn_score,
  CAST(round(rev, 2) AS DOUBLE) AS monetary
  FROM scores s JOIN customers c ON s.customer_id = c.customer_id)"""
    return f"WITH {CLEAN_TABLES_SQL}, {_VALID}, {hist} {body}"


_CHURN = ("CASE WHEN recency > 365 THEN 'Lost' WHEN recency > 180 THEN 'At Risk' "
          "WHEN recency > 90 THEN 'Needs Attention' ELSE 'Active' END")

CUSTOMER_ORDER_SUMMARY_SQL = _customer_sql("""
, per AS (SELECT customer_id, count(*) AS k,
  sum(CASE WHEN order_status IN ('Completed', 'Shipped') THEN CAST(total_amount AS DECIMAL(18,2)) END) AS rev,
  min(CASE WHEN order_status IN ('Completed', 'Shipped') THEN order_date END) AS fd,
  max(CASE WHEN order_status IN ('Completed', 'Shipped') THEN order_date END) AS ld,
  count(*) FILTER (WHERE order_status = 'Returned') AS ret, count(*) FILTER (WHERE order_status = 'Cancelled') AS can
  FROM orders GROUP BY customer_id)
SELECT c.customer_id, customer_name, gender, age, city, state, country, signup_date, coalesce(k, 0) AS order_count,
  CAST(round(coalesce(rev, 0), 2) AS DOUBLE) AS valid_revenue, fd AS first_purchase_date, ld AS last_purchase_date,
  coalesce(ret, 0) AS returned_orders, coalesce(can, 0) AS cancelled_orders
FROM customers c LEFT JOIN per p ON c.customer_id = p.customer_id""")

RFM_BASE_SQL = _customer_sql("""
SELECT h.customer_id, c.customer_name, recency AS recency_days, frequency, CAST(round(rev, 2) AS DOUBLE) AS monetary
FROM hist h JOIN customers c ON h.customer_id = c.customer_id""")

RFM_SCORES_SQL = _customer_sql("""
SELECT customer_id, recency, frequency, CAST(rev AS DOUBLE) AS monetary, r AS recency_score, f AS frequency_score,
  m AS monetary_score, CAST(r AS VARCHAR) || CAST(f AS VARCHAR) || CAST(m AS VARCHAR) AS rfm_score FROM scores""")

RFM_SEGMENTS_SQL = _customer_sql("""
SELECT customer_id, first_d AS first_purchase_date, last_d AS last_purchase_date, recency, frequency, monetary,
  r AS recency_score, f AS frequency_score, m AS monetary_score,
  CAST(r AS VARCHAR) || CAST(f AS VARCHAR) || CAST(m AS VARCHAR) AS rfm_score, customer_segment, customer_name,
  gender, age, city, state, country, signup_date, churn_status, churn_score FROM seg""")

CHURN_SCORES_SQL = _customer_sql("""
SELECT customer_id, customer_name, customer_segment, churn_status, recency, frequency, monetary, churn_score,
  CAST(row_number() OVER (ORDER BY churn_score DESC, monetary DESC, customer_id) AS INTEGER) AS position
FROM seg ORDER BY churn_score DESC, monetary DESC, customer_id LIMIT 20""")

RFM_SEGMENT_SUMMARY_SQL = _customer_sql("""
SELECT customer_segment, count(*) AS customers, CAST(round(sum(rev), 2) AS DOUBLE) AS revenue,
  round(CAST(avg(recency) AS DECIMAL(38,8)), 2)::DOUBLE AS average_recency,
  round(CAST(avg(frequency) AS DECIMAL(38,8)), 2)::DOUBLE AS average_frequency,
  round(CAST(avg(CAST(rev AS DOUBLE)) AS DECIMAL(38,8)), 2)::DOUBLE AS average_monetary,
  count(*) FILTER (WHERE churn_status IN ('At Risk', 'Lost')) AS at_risk_customers,
  round(CAST(CAST(sum(rev) AS DOUBLE) / CAST((SELECT sum(rev) FROM hist) AS DOUBLE) * 100.0 AS DECIMAL(38,8)), 2)::DOUBLE
    AS revenue_share_pct
FROM seg GROUP BY customer_segment""")

CHURN_DISTRIBUTION_SQL = _customer_sql("""
SELECT customer_segment, churn_status, count(*) AS customers,
  CAST(round(sum(CAST(monetary AS DECIMAL(18,2))), 2) AS DOUBLE) AS monetary FROM seg GROUP BY 1, 2""")

CUSTOMER_LIFETIME_VALUE_SQL = _customer_sql("""
, t AS (SELECT h.*, round(rev, 2) AS lr, c.customer_name, c.city, c.state, c.country
  FROM hist h JOIN customers c ON h.customer_id = c.customer_id)
SELECT customer_id, customer_name, city, state, country, frequency AS order_count, CAST(lr AS DOUBLE) AS lifetime_revenue,
  first_d AS first_purchase_date, last_d AS last_purchase_date, recency AS days_since_last_purchase,
  round(CAST(CAST(lr AS DOUBLE) / frequency AS DECIMAL(38,8)), 2)::DOUBLE AS customer_aov,
  CASE WHEN frequency >= 5 AND recency <= 90 THEN 'Loyal Active' WHEN frequency >= 2 AND recency <= 180
       THEN 'Repeat Active' WHEN frequency >= 2 AND recency > 180 THEN 'At Risk' ELSE 'One-Time' END
    AS lifecycle_status,
  CAST(rank() OVER (ORDER BY lr DESC) AS INTEGER) AS customer_revenue_rank
FROM t ORDER BY lr DESC, customer_id LIMIT 1000""")

_IDENT = f"""
, ident AS (SELECT h.customer_id, c.customer_name, frequency AS valid_orders, CAST(round(rev, 2) AS DOUBLE) AS revenue,
  last_d AS last_purchase_date, recency AS recency_days, {_CHURN} AS churn_status
  FROM hist h JOIN customers c ON h.customer_id = c.customer_id WHERE frequency >= 2)"""

CHURN_IDENTIFICATION_SQL = _customer_sql(_IDENT + " SELECT * FROM ident")

CHURN_CANDIDATES_SQL = _customer_sql(_IDENT + """
SELECT * FROM ident WHERE recency_days > 180 ORDER BY revenue DESC, recency_days DESC, customer_id LIMIT 1000""")

TOP_CUSTOMERS_SQL = _customer_sql("""
, t AS (SELECT h.customer_id, c.customer_name, c.city, c.state, c.country, frequency AS orders, round(rev, 2) AS lr
  FROM hist h JOIN customers c ON h.customer_id = c.customer_id)
SELECT customer_id, customer_name, city, state, country, orders, CAST(lr AS DOUBLE) AS revenue,
  CAST(rank() OVER (ORDER BY lr DESC) AS INTEGER) AS revenue_rank,
  CAST(ntile(10) OVER (ORDER BY lr DESC, customer_id) AS INTEGER) AS revenue_decile
FROM t ORDER BY lr DESC, customer_id LIMIT 100""")

CUSTOMER_REVENUE_RANK_SQL = _customer_sql("""
, e AS (SELECT c.customer_id, coalesce(h.rev, 0) AS rev FROM customers c LEFT JOIN hist h
  ON c.customer_id = h.customer_id)
SELECT customer_id, CAST(rev AS DOUBLE) AS revenue, dense_rank() OVER (ORDER BY rev DESC) AS customer_revenue_rank
FROM e""")

"""How long orders take from the order to the shipment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.money import ratio
from basketry.operators.cleaning import parsed_orders

LATE_AFTER = 4  # days; what cleaning assumes for a missing shipment date


def delivery_times(raw_orders: DataFrame, orders: DataFrame, late_after: int = LATE_AFTER) -> DataFrame:
    """Days to shipment per month and payment method, over the clean `orders` whose extract gives both dates.

    Dates that cleaning filled in would only report its own assumption, so they are taken from the extract. Orders
    shipped before they were ordered don't count.
    """
    days = F.datediff("_ship", "_order_date")
    dated = parsed_orders(raw_orders).where(days >= 0).join(orders.select("order_id"), "order_id", "left_semi")
    per = dated.select(F.trunc("_order_date", "month").alias("order_month"), "payment_method", days.alias("days")).groupBy("order_month", "payment_method")
    return per.agg(
        F.count(F.lit(1)).alias("shipped_orders"), F.avg("days").alias("mean_days"), F.percentile("days", F.lit(0.5)).alias("median_days"),
        F.count_if(F.col("days") > late_after).alias("late_orders")).withColumn("late_share", ratio(F.col("late_orders"), F.col("shipped_orders")))


def _delivery_sql() -> str:
    from basketry.operators.cleaning import CLEAN_TABLES_SQL
    return f"""WITH {CLEAN_TABLES_SQL},
d AS (SELECT p.order_id, CAST(date_trunc('month', p.od) AS DATE) AS order_month, f.payment_method, date_diff('day', p.od, p.sd) AS days
  FROM ord_p p JOIN ord_f f ON f.order_id = p.order_id WHERE p.od <= p.sd AND p.order_id IN (SELECT order_id FROM orders))
SELECT order_month, payment_method, count(*) AS shipped_orders, avg(days) AS mean_days, CAST(median(days) AS DOUBLE) AS median_days,
  count(*) FILTER (WHERE days > {LATE_AFTER}) AS late_orders, CAST(count(*) FILTER (WHERE days > {LATE_AFTER}) AS DOUBLE) / count(*) AS late_share
FROM d GROUP BY 1, 2"""


# Reference SQL (DuckDB dialect) over the raw extract views.
DELIVERY_TIMES_SQL = _delivery_sql()

"""Any report measures for any selection: chosen slicers, allowed values and days.

Measures mean what they mean in `measures`, but cover only the selected orders with their lines and returns. Where products are
sliced or filtered, an order counts with its selected lines only.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.config import VALID_STATUSES
from basketry.functions.money import cents, exact, ratio
from basketry.operators.measures import sliceable_lines
from basketry.operators.ranking import with_dense_rank_desc

MONTH = "month_start"  # slices by the month of the order date; its rows have no gaps
_CUSTOMER = ("customer_id", "country", "state", "city", "customer_segment", "churn_status")
_SUMS = ("revenue", "orders", "all_orders", "returned_orders", "gross", "discount", "net", "profit", "line_revenue", "line_units", "line_discount")
_SHIFTS = {"previous_month": 1, "previous_year": 12}


def _value(name: str) -> Column:
    return F.col(name).cast("double")


def _count(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0)).cast("bigint")


def _ratio(part: str, whole: str) -> Column:
    return ratio(F.col(part), F.col(whole))


def _growth(before: str) -> Column:
    return ratio(F.col("revenue") - F.col(before), F.col(before))


# Every measure, from the sums of a selection. A count of nothing is 0; a sum or ratio of nothing is null.
MEASURES = {
    "total_revenue": (_value, "revenue"), "gross_revenue": (_value, "gross"), "discount_amount": (_value, "discount"),
    "net_line_revenue": (_value, "net"), "gross_profit": (_value, "profit"), "profit_margin": (_ratio, "profit", "revenue"),
    "total_orders": (_count, "orders"), "total_customers": (_count, "people"), "purchasing_customers": (_count, "buyers"),
    "average_order_value": (_ratio, "revenue", "orders"), "returned_orders": (_count, "returned_orders"),
    "return_rate": (_ratio, "returned_orders", "all_orders"), "repeat_customers": (_count, "repeaters"),
    "repeat_customer_rate": (_ratio, "repeaters", "buyers"), "at_risk_customers": (_count, "at_risk"),
    "at_risk_revenue": (_value, "at_risk_revenue"), "sales_line_revenue": (_value, "line_revenue"), "sales_line_units": (_count, "line_units"),
    "sales_line_discount": (_value, "line_discount"), "revenue_previous_month": (_value, "previous_month"), "mom_growth": (_growth, "previous_month"),
    "revenue_previous_year": (_value, "previous_year"), "yoy_growth": (_growth, "previous_year"), "running_revenue": (_value, "running"),
    "revenue_rank": (_count, "revenue_rank"), "line_revenue_rank": (_count, "line_revenue_rank"),
}
_SHIFTED = {"revenue_previous_month", "mom_growth", "revenue_previous_year", "yoy_growth"}
_RANKED = {"revenue_rank": "revenue", "line_revenue_rank": "net"}


@dataclass
class Selection:
    """What a dashboard has selected: allowed values by slicer (None for missing ones), and the first and last day."""

    values: Mapping[str, Collection] = field(default_factory=dict)
    first_day: dt.date | None = None
    last_day: dt.date | None = None

    def allows(self, slicers: Collection[str] | None = None) -> Column:
        """Whether a row has allowed values of all `slicers`, or of those given."""
        allowed = F.lit(True)
        for name, values in self.values.items():
            if slicers is None or name in slicers:
                known = F.col(name).isin([v for v in values if v is not None])
                allowed &= F.coalesce(known, F.lit(False)) | (F.col(name).isNull() if None in values else F.lit(False))
        return allowed

    def covers(self, first: Column, last: Column | None = None) -> Column:
        """Whether the selected days hold a day, or one of those from `first` to `last`."""
        late_enough = F.lit(True) if self.first_day is None else (first if last is None else last) >= F.lit(self.first_day)
        return late_enough if self.last_day is None else late_enough & (first <= F.lit(self.last_day))


class Report:
    """Sales lines with the attributes of their orders, products and customers, ready for any selection.

    Slicers are the columns of the sales lines, `MONTH`, and the customer's country, state and city; with `segments` also
    customer_segment and churn_status.
    """

    def __init__(self, lines: DataFrame, customers: DataFrame, returns: DataFrame, segments: DataFrame | None = None,
                 valid_statuses=VALID_STATUSES):
        self.lines = sliceable_lines(lines, customers, segments, returns)
        people = customers if segments is None else customers.join(segments.select("customer_id", "customer_segment", "churn_status"), "customer_id", "left")
        self.customers = people.select(*[c for c in _CUSTOMER if c in people.columns])
        self.is_valid = F.col("order_status").isin(*valid_statuses)

    def _orders(self, keys: list[str], selection: Selection) -> DataFrame:
        """One row per selected order and `keys`, on any day, with its sums."""
        valid = lambda c: F.when(self.is_valid, c)
        net = exact(F.col("net_line_amount"))
        at_risk = F.col("churn_status").isin("At Risk", "Lost") if "churn_status" in self.lines.columns else F.lit(None).cast("boolean")
        per = self.lines.where(selection.allows()).groupBy(*keys, *{"customer_id", "order_id"} - set(keys)).agg(
            F.first("order_date").alias("day"), F.max(self.is_valid.cast("int")).alias("orders"), F.lit(1).alias("all_orders"),
            F.max(F.col("returned").isNotNull().cast("int")).alias("returned_orders"), F.round(F.sum(valid(net)), 2).alias("revenue"),
            F.sum(exact(F.col("gross_line_amount"))).alias("gross"), F.sum(exact(F.col("discount_amount"))).alias("discount"),
            F.sum(net).alias("net"), F.sum(exact(F.col("gross_profit"))).alias("profit"), F.sum(valid(net)).alias("line_revenue"),
            F.sum(valid(F.col("quantity"))).alias("line_units"), F.sum(valid(exact(F.col("discount_amount")))).alias("line_discount"),
            F.max(at_risk).alias("at_risk"))
        return per.withColumn(MONTH, F.trunc("day", "month"))

    def _shifted(self, orders: DataFrame, by: list[str], selection: Selection) -> DataFrame:
        """Revenue a month and a year before the selected days; days are summed up before they are moved."""
        daily = orders.groupBy(*[k for k in by if k != MONTH], "day").agg(F.sum("revenue").alias("amount"))
        moved = daily.select("*", F.explode(F.array(*[F.lit(m) for m in _SHIFTS.values()])).alias("months")).withColumn(
            "day", F.add_months("day", F.col("months"))).where(selection.covers(F.col("day")))
        return moved.withColumn(MONTH, F.trunc("day", "month")).groupBy(*by).agg(*[
            F.sum(F.when(F.col("months") == months, F.col("amount"))).alias(name) for name, months in _SHIFTS.items()])

    def _months(self, selection: Selection) -> DataFrame:
        """All months from the first to the last order that the selected days touch."""
        span = self.lines.agg(F.min("order_date").alias("first"), F.max("order_date").alias("last"))
        months = span.select(F.explode(F.sequence(F.trunc("first", "month"), F.trunc("last", "month"), F.expr("interval 1 month"))).alias(MONTH))
        return months.where(selection.covers(F.col(MONTH), F.last_day(MONTH)))

    def measures(self, names: Sequence[str], by: Sequence[str] = (), selection: Selection = Selection()) -> DataFrame:
        """The measures `names` for every combination of the slicers `by` that has a selected order of any status.

        With `MONTH` among `by`, each combination has a row for every month, also for those without orders. Revenue before
        the selection keeps all slicers but moves the days; without `MONTH` it needs a first or last day. Running revenue needs `MONTH` and
        starts with the selection. Ranks are dense, among the combinations (of the same month).
        """
        by, wanted = list(by), set(names)
        keys = [k for k in by if k != MONTH]
        if unknown := wanted - set(MEASURES):
            raise ValueError(f"no such measures: {sorted(unknown)}")
        if MONTH not in by and ("running_revenue" in wanted or wanted & _SHIFTED and not (selection.first_day or selection.last_day)):
            raise ValueError(f"growth and running totals need {MONTH} or selected days")
        orders = self._orders(keys, selection)
        now = orders.where(selection.covers(F.col("day")))
        buyers = now.groupBy(*by, *{"customer_id"} - set(by)).agg(*[F.sum(c).alias(c) for c in _SUMS], F.max("at_risk").alias("risk"))
        bought = F.col("orders") > 0
        parts = [buyers.groupBy(*by).agg(
            *[F.sum(c).alias(c) for c in _SUMS], F.count_if(bought).alias("buyers"), F.count_if(F.col("orders") > 1).alias("repeaters"),
            F.count_if(bought & F.col("risk")).alias("at_risk"), F.sum(F.when(F.col("risk"), F.col("revenue"))).alias("at_risk_revenue"),
            F.lit(True).alias("selected"))]
        if MONTH in by:
            parts.append(now.select(*keys).distinct().crossJoin(F.broadcast(self._months(selection))).withColumn("selected", F.lit(True)))
        if wanted & _SHIFTED:
            parts.append(self._shifted(orders, by, selection))
        if "total_customers" in wanted:
            parts.append(self._people(now, by, selection))
        # Parts meet by grouping, which takes missing values for a value like any other.
        together = parts[0]
        for part in parts[1:]:
            together = together.unionByName(part, allowMissingColumns=True)
        sums = together.groupBy(*by).agg(*[F.max(c).alias(c) for c in together.columns if c not in by]).where("selected")
        if "running_revenue" in wanted:
            until = Window.partitionBy(*keys).orderBy(MONTH).rowsBetween(Window.unboundedPreceding, Window.currentRow)
            sums = sums.withColumn("running", F.sum("revenue").over(until))
        for rank in wanted & set(_RANKED):
            sums = _ranked(sums, _RANKED[rank], rank, MONTH in by)
        return sums.select(*by, *[measure(*parts).alias(name) for name in names for measure, *parts in [MEASURES[name]]])

    def _people(self, now: DataFrame, by: list[str], selection: Selection) -> DataFrame:
        """Customers with or without orders; only slicers of customers select among them."""
        own = [k for k in by if k in self.customers.columns]
        counts = self.customers.where(selection.allows(self.customers.columns)).groupBy(*own).agg(F.count(F.lit(1)).alias("people"))
        rows = now.select(*by).distinct()
        same = F.lit(True)
        for k in own:
            same &= rows[k].eqNullSafe(counts[k])
        return rows.join(counts, same).select(*[rows[k] for k in by], "people")


def _ranked(sums: DataFrame, value: str, name: str, by_month: bool) -> DataFrame:
    amount = F.coalesce(F.col(value), F.lit(0).cast("decimal(38,4)"))
    if by_month:
        return sums.withColumn(name, F.dense_rank().over(Window.partitionBy(MONTH).orderBy(amount.desc())).cast("bigint"))
    return with_dense_rank_desc(sums.withColumn("_amount", amount), "_amount", name).drop("_amount")


def _selection_sql() -> str:
    from basketry.operators.measures import _measures_sql
    return _measures_sql("""
, o AS (SELECT c.country, o.payment_method, CAST(date_trunc('month', o.order_date) AS DATE) AS month_start, o.order_id, o.customer_id,
  o.order_status IN ('Completed', 'Shipped') AS ok, CAST(o.total_amount AS DECIMAL(18,2)) AS amount, l.profit,
  o.order_id IN (SELECT order_id FROM returns) AS returned
  FROM orders o JOIN customers c ON o.customer_id = c.customer_id
  JOIN (SELECT order_id, sum(CAST(gross_profit AS DECIMAL(22,4))) AS profit FROM sl GROUP BY 1) l ON l.order_id = o.order_id),
r AS (SELECT country, payment_method, month_start, count(*) FILTER (WHERE n > 1) AS repeaters FROM (SELECT country, payment_method, month_start,
  customer_id, count(*) FILTER (WHERE ok) AS n FROM o GROUP BY ALL) GROUP BY ALL),
m AS (SELECT country, payment_method, month_start, sum(amount) FILTER (WHERE ok) AS rev, count(*) FILTER (WHERE ok) AS n,
  count(DISTINCT customer_id) FILTER (WHERE ok) AS buyers, sum(profit) AS profit, count(*) FILTER (WHERE returned) AS back, count(*) AS every
  FROM o GROUP BY ALL),
grid AS (SELECT p.country, p.payment_method, CAST(t.d AS DATE) AS month_start FROM (SELECT DISTINCT country, payment_method FROM o) p, generate_series(
  (SELECT CAST(min(month_start) AS TIMESTAMP) FROM o), (SELECT CAST(max(month_start) AS TIMESTAMP) FROM o), INTERVAL 1 MONTH) t(d)),
f AS (SELECT g.*, m.* EXCLUDE (country, payment_method, month_start), r.repeaters, lag(rev) OVER w AS pm, lag(rev, 12) OVER w AS py, sum(rev) OVER w AS run
  FROM grid g LEFT JOIN m ON m.country = g.country AND m.payment_method IS NOT DISTINCT FROM g.payment_method AND m.month_start = g.month_start
  LEFT JOIN r ON r.country = g.country AND r.payment_method IS NOT DISTINCT FROM g.payment_method AND r.month_start = g.month_start
  WINDOW w AS (PARTITION BY g.country, g.payment_method ORDER BY g.month_start))
SELECT country, payment_method, month_start, CAST(rev AS DOUBLE) AS total_revenue, coalesce(n, 0) AS total_orders, coalesce(buyers, 0) AS purchasing_customers,
  CAST(rev AS DOUBLE) / nullif(n, 0) AS average_order_value, CAST(profit AS DOUBLE) AS gross_profit,
  CAST(profit AS DOUBLE) / nullif(CAST(rev AS DOUBLE), 0) AS profit_margin, coalesce(back, 0) AS returned_orders, CAST(back AS DOUBLE) / every AS return_rate,
  coalesce(repeaters, 0) AS repeat_customers, CAST(repeaters AS DOUBLE) / nullif(buyers, 0) AS repeat_customer_rate, CAST(pm AS DOUBLE) AS revenue_previous_month,
  CAST(rev - pm AS DOUBLE) / nullif(CAST(pm AS DOUBLE), 0) AS mom_growth, CAST(py AS DOUBLE) AS revenue_previous_year,
  CAST(rev - py AS DOUBLE) / nullif(CAST(py AS DOUBLE), 0) AS yoy_growth, CAST(run AS DOUBLE) AS running_revenue FROM f""")


# Reference SQL (DuckDB dialect) over the raw extract views: order measures, growth and running revenue per country, payment method and month.
MEASURES_IN_SELECTION_SQL = _selection_sql()

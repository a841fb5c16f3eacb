"""Headline findings built from the result tables (each a small aggregate)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def headline_tops(monthly: DataFrame, category_profit: DataFrame, n: int = 3) -> DataFrame:
    """The `n` peak revenue months and the `n` most profitable categories."""
    months_order = [F.col("revenue").desc(), F.col("order_month")]
    months = monthly.orderBy(*months_order).limit(n).select(
        F.lit("peak_month").alias("kind"),
        F.row_number().over(Window.orderBy(*months_order)).cast("int").alias("position"),
        F.date_format("order_month", "yyyy-MM").alias("label"), F.col("revenue").alias("value"))
    cat_order = [F.col("gross_profit").desc(), F.col("category")]
    cats = category_profit.orderBy(*cat_order).limit(n).select(
        F.lit("top_profit_category").alias("kind"),
        F.row_number().over(Window.orderBy(*cat_order)).cast("int").alias("position"),
        F.col("category").alias("label"), F.col("gross_profit").alias("value"))
    return months.unionByName(cats)


def _amount(c):
    return F.concat(F.lit("$"), F.format_number(c, 0))


def _share(c):
    return F.concat(F.format_number(c, 1), F.lit(" %"))


# What the shop can do about each finding.
ADVICE = {
    "segment": "Ask these buyers first when new products arrive, and watch their recency: losing a few of them costs more "
               "than many newcomers bring.",
    "month": "Order stock and plan staff for this month before the one it follows ends.",
    "category": "Keep these products in stock and on the first page; every sale here pays for several elsewhere.",
    "discount": "Check which orders in this band would have come without the price cut, and stop offering it to them.",
    "place": "Look for what this place has that similar ones lack, such as delivery times or range, and try it there.",
    "second_month": "Write to new buyers within their first four weeks; whoever stays away that long seldom returns unasked.",
}


def business_insights(segment_summary: DataFrame, monthly: DataFrame, category_profit: DataFrame,
                      discount: DataFrame, geo: DataFrame, month_one: DataFrame) -> DataFrame:
    """Six findings (finding, insight, recommendation), each worded from one row of a result table."""

    def finding(name: str, *words) -> F.Column:
        text = F.concat(*[F.lit(w) if isinstance(w, str) else w for w in words])
        return F.struct(F.lit(name).alias("finding"), text.alias("insight"), F.lit(ADVICE[name]).alias("recommendation"))

    # The first row of each table by the figure that matters; ties go to the first name or month.
    best = lambda df, value, *columns: df.orderBy(F.col(value).desc(), columns[0]).limit(1).select(
        F.struct(value, *columns).alias(value + "_row"))
    segment = best(segment_summary, "revenue", "customer_segment", "revenue_share_pct").toDF("s")
    month = best(monthly, "revenue", "order_month").toDF("m")
    category = best(category_profit, "gross_profit", "category").toDF("c")
    place = best(geo, "revenue", "city", "state").toDF("p")
    thin = discount.where("profit_margin_pct is not null").orderBy("profit_margin_pct", "discount_bucket").limit(1).select(
        F.struct("profit_margin_pct", "discount_bucket").alias("d"))
    one = reduce(DataFrame.crossJoin, [segment, month, category, thin, place, month_one])
    col = F.col
    return one.select(F.inline(F.array(
        finding("segment", "Of every $100 that known buyers spent, $", F.format_number(col("s.revenue_share_pct"), 0),
                " came from the segment ", col("s.customer_segment"), " (", _amount(col("s.revenue")), " in all)."),
        finding("month", "Sales were never higher than in ", F.date_format("m.order_month", "MMMM yyyy"), ": ", _amount(col("m.revenue")), "."),
        finding("category", col("c.category"), " earned more than any other category, ", _amount(col("c.gross_profit")), " after product cost."),
        finding("discount", "Lines in the band '", col("d.discount_bucket"), "' keep only ", _share(col("d.profit_margin_pct")),
                " of their revenue as profit, less than all other bands."),
        finding("place", "More was sold to ", col("p.city"), " (", col("p.state"), ") than anywhere else: ", _amount(col("p.revenue")), "."),
        finding("second_month", "In the month after their first purchase, ", _share(col("month_one_retention_pct")),
                " of new customers buy again, on average over all starting months."))))


def _headline_sql() -> str:
    from basketry.operators.kpi import MONTHLY_REVENUE_SQL
    from basketry.operators.products import CATEGORY_PROFIT_SQL
    return f"""WITH mr AS ({MONTHLY_REVENUE_SQL}), cp AS ({CATEGORY_PROFIT_SQL})
(SELECT 'peak_month' AS kind, CAST(row_number() OVER (ORDER BY revenue DESC, order_month) AS INTEGER) AS position,
  strftime(order_month, '%Y-%m') AS label, revenue AS value FROM mr ORDER BY revenue DESC, order_month LIMIT 3)
UNION ALL
(SELECT 'top_profit_category', CAST(row_number() OVER (ORDER BY gross_profit DESC, category) AS INTEGER), category,
  gross_profit FROM cp ORDER BY gross_profit DESC, category LIMIT 3)"""


# Reference SQL (DuckDB dialect) over the raw extract views.
HEADLINE_TOPS_SQL = _headline_sql()

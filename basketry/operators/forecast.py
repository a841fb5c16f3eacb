"""Revenue forecast: least-squares trend on month position times a seasonal index."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.money import round2

METHOD = "Linear trend with monthly seasonal index"


def _forecasts(history: DataFrame, periods: int) -> DataFrame:
    """(until, step, forecast_month, forecast_revenue) for every `until` in `history` (until, x, order_month, revenue)."""
    fit = history.groupBy("until").agg(
        F.regr_slope("revenue", "x").alias("slope"), F.regr_intercept("revenue", "x").alias("intercept"),
        F.avg("revenue").alias("mean"), F.count(F.lit(1)).alias("n"), F.max("order_month").alias("last"))
    fit = fit.select("until", F.coalesce("slope", F.lit(0.0)).alias("slope"), F.coalesce("intercept", "mean").alias("intercept"), "mean", "n", "last")
    season = history.groupBy("until", F.month("order_month").alias("month_number")).agg(F.avg("revenue").alias("month_mean"))
    future = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(periods))).alias("step")).select(
        "*", F.add_months("last", F.col("step")).alias("forecast_month"),
        (F.col("n") + F.col("step") - 1).cast("double").alias("i"))
    future = future.withColumn("month_number", F.month("forecast_month"))
    joined = future.join(F.broadcast(season), ["until", "month_number"], "left")
    index = F.coalesce(F.try_divide(F.col("month_mean"), F.col("mean")), F.lit(1.0))
    value = F.greatest((F.col("slope") * F.col("i") + F.col("intercept")) * index, F.lit(0.0))
    return joined.select("until", "last", "step", "forecast_month", round2(value).alias("forecast_revenue"))


def _numbered(monthly: DataFrame) -> DataFrame:
    """Months with their position x = 0..n-1, which follows their order regardless of gaps."""
    return monthly.select("order_month", "revenue").withColumn("x", (F.row_number().over(Window.orderBy("order_month")) - 1).cast("double"))


def sales_forecast(monthly: DataFrame, periods: int = 6) -> DataFrame:
    """Forecast the `periods` months after the last month of `monthly` (order_month, revenue).

    All steps run on the monthly aggregate, whose size is the number of months of history.
    """
    return _forecasts(_numbered(monthly).withColumn("until", F.lit(0)), periods).select(
        "forecast_month", "forecast_revenue", F.lit(METHOD).alias("method"))


def forecast_backtest(monthly: DataFrame, periods: int = 6, least_months: int = 12) -> DataFrame:
    """What `sales_forecast` would have said at the end of every month from the `least_months`th on, and how far off it was.

    The range of a forecast is what it would be with the smallest and the largest ratio of actual to forecast revenue
    among forecasts as far ahead whose month was over by then. So later months influence neither.
    """
    known = _numbered(monthly)
    ends = known.where(F.col("x") >= least_months - 1).select(F.col("x").alias("until"))
    made = _forecasts(known.join(F.broadcast(ends), F.col("x") <= F.col("until")), periods)
    told = made.join(F.broadcast(monthly.select(F.col("order_month").alias("forecast_month"), F.col("revenue").alias("actual"))), "forecast_month", "left")
    past = told.where("actual is not null and forecast_revenue <> 0").select(
        F.col("step").alias("_step"), F.col("forecast_month").alias("_over"), (F.col("actual") / F.col("forecast_revenue")).alias("_ratio"))
    ranged = told.join(F.broadcast(past), (F.col("step") == F.col("_step")) & (F.col("_over") <= F.col("last")), "left").groupBy(
        "last", "forecast_month", "step", "forecast_revenue", "actual").agg(F.min("_ratio").alias("low"), F.max("_ratio").alias("high"))
    forecast, actual = F.col("forecast_revenue"), F.col("actual")
    return ranged.select(
        F.col("last").alias("last_month"), "forecast_month", F.col("step").alias("months_ahead"), "forecast_revenue", actual.alias("actual_revenue"),
        F.try_divide(100 * (forecast - actual), actual).alias("error_pct"), (forecast * F.col("low")).alias("range_low"),
        (forecast * F.col("high")).alias("range_high"))


def _forecast_sql() -> str:
    from basketry.operators.kpi import MONTHLY_REVENUE_SQL
    inner = MONTHLY_REVENUE_SQL
    return f"""WITH mr AS ({inner}),
h AS (SELECT order_month, revenue, CAST(row_number() OVER (ORDER BY order_month) - 1 AS DOUBLE) AS x FROM mr),
fit AS (SELECT coalesce(regr_slope(revenue, x), 0) AS slope, coalesce(regr_intercept(revenue, x), avg(revenue))
  AS intercept, avg(revenue) AS mean, count(*) AS n, max(order_month) AS last FROM h),
season AS (SELECT month(order_month) AS mn, avg(revenue) AS mm FROM h GROUP BY 1),
fut AS (SELECT CAST(last + INTERVAL (s) MONTH AS DATE) AS forecast_month, CAST(n + s - 1 AS DOUBLE) AS i, slope,
  intercept, mean FROM fit, range(1, 7) t(s))
SELECT forecast_month, round(CAST(greatest((slope * i + intercept) * coalesce(mm / nullif(mean, 0), 1.0), 0)
  AS DECIMAL(38,8)), 2)::DOUBLE AS forecast_revenue, '{METHOD}' AS method
FROM fut LEFT JOIN season ON season.mn = month(forecast_month)"""


# Reference SQL (DuckDB dialect) over the raw extract views.
SALES_FORECAST_SQL = _forecast_sql()

"""Every analysis as a function of (spark, folder of the raw extracts).

Each function cleans the extracts lazily (see `Shop`) and returns the result
DataFrame. Tables and facts that other jobs use are written to a new folder and
returned as read from there (`jobs.job_folder`); ranks, exports and whole jobs run
when they are called; everything else runs when its result is used.
"""

from __future__ import annotations

import datetime as dt
from pyspark.sql import DataFrame, SparkSession

from basketry.functions.parse import parse_date
from basketry.operators import (approx, basket, cleaning, cohorts, customers, delivery, facts, forecast, geography, insights, kpi,
                                measures, products, quality, selection)
from basketry.operators.churn import HORIZON_DAYS
from basketry.plans import jobs
from basketry.plans.shop import Shop
from basketry.sources.datasets import write_dataset
from basketry.sources.extracts import CUSTOMER_CHANGES_SCHEMA
from basketry.sources.scratch import saved
from basketry.streaming import place_history


def _shop(spark: SparkSession, extracts: str) -> Shop:
    return Shop.from_extracts(spark, extracts)


def _stored_shop(spark: SparkSession, extracts: str) -> Shop:
    """The shop over clean tables that are written first, for analyses that read them many times.

    Cleaned anew for each use, they would make a plan of dozens of scans and joins, too large for the driver.
    """
    shop = _shop(spark, extracts)
    return Shop.from_clean(spark, jobs.write_clean_tables(spark, shop.raw, jobs.job_folder(spark, "clean"), sort=False))


def _written(spark: SparkSession, df: DataFrame, name: str, fmt: str = "parquet") -> DataFrame:
    """`df` as a dataset of its own, read back."""
    path = f"{jobs.job_folder(spark, 'tables')}/{name}"
    write_dataset(df, path, fmt)
    return spark.read.schema(df.schema).format(fmt).load(path)


# cleaning ------------------------------------------------------------------------------
def clean_customers(spark: SparkSession, extracts: str) -> DataFrame:
    return _written(spark, _shop(spark, extracts).customers, "clean_customers")


def clean_products(spark: SparkSession, extracts: str) -> DataFrame:
    return _written(spark, _shop(spark, extracts).products, "clean_products")


def clean_orders(spark: SparkSession, extracts: str) -> DataFrame:
    return _written(spark, _shop(spark, extracts).orders, "clean_orders")


def clean_order_items(spark: SparkSession, extracts: str) -> DataFrame:
    return _written(spark, _shop(spark, extracts).order_items, "clean_order_items")


def clean_returns(spark: SparkSession, extracts: str) -> DataFrame:
    return _written(spark, _shop(spark, extracts).returns, "clean_returns")


# facts ---------------------------------------------------------------------------------
def sales_lines(spark: SparkSession, extracts: str) -> DataFrame:
    return _written(spark, _shop(spark, extracts).sales_lines, "sales_lines")


def vw_sales_lines(spark: SparkSession, extracts: str) -> DataFrame:
    return facts.vw_sales_lines(_shop(spark, extracts).sales_lines)


def calendar(spark: SparkSession, extracts: str) -> DataFrame:
    return _written(spark, facts.calendar(_shop(spark, extracts).orders), "calendar")


# KPIs and trends -----------------------------------------------------------------------
def executive_kpis(spark: SparkSession, extracts: str) -> DataFrame:
    shop = _shop(spark, extracts)
    return kpi.executive_kpis(shop.orders, shop.customers, shop.returns, shop.valid_statuses)


def executive_kpis_sql(spark: SparkSession, extracts: str) -> DataFrame:
    shop = _shop(spark, extracts)
    return kpi.executive_kpis_sql(shop.orders, shop.returns, shop.valid_statuses)


def monthly_revenue(spark: SparkSession, extracts: str) -> DataFrame:
    shop = _shop(spark, extracts)
    return kpi.monthly_revenue(shop.orders, shop.valid_statuses)


def monthly_revenue_growth(spark: SparkSession, extracts: str) -> DataFrame:
    shop = _shop(spark, extracts)
    return kpi.monthly_revenue_growth(shop.orders, shop.valid_statuses)


def vw_monthly_revenue(spark: SparkSession, extracts: str) -> DataFrame:
    shop = _shop(spark, extracts)
    return kpi.vw_monthly_revenue(shop.orders, shop.valid_statuses)


def new_vs_returning(spark: SparkSession, extracts: str) -> DataFrame:
    shop = _shop(spark, extracts)
    return kpi.new_vs_returning(shop.orders, shop.valid_statuses)


def monthly_repeat_customers(spark: SparkSession, extracts: str) -> DataFrame:
    shop = _shop(spark, extracts)
    return kpi.monthly_repeat_customers(shop.orders, shop.valid_statuses)


def revenue_by_payment_method(spark: SparkSession, extracts: str) -> DataFrame:
    shop = _shop(spark, extracts)
    return kpi.revenue_by_payment_method(shop.orders, shop.valid_statuses)


def sales_forecast(spark: SparkSession, extracts: str) -> DataFrame:
    return forecast.sales_forecast(monthly_revenue(spark, extracts))


def forecast_backtest(spark: SparkSession, extracts: str) -> DataFrame:
    return forecast.forecast_backtest(saved(monthly_revenue(spark, extracts)))  # one row per month


# products ------------------------------------------------------------------------------
def category_performance(spark: SparkSession, extracts: str) -> DataFrame:
    return products.category_performance(_shop(spark, extracts).valid_lines)


def category_discounts(spark: SparkSession, extracts: str) -> DataFrame:
    return products.category_discounts(_shop(spark, extracts).valid_lines)


def revenue_by_category(spark: SparkSession, extracts: str) -> DataFrame:
    return products.revenue_by_category(_shop(spark, extracts).valid_lines)


def category_profit(spark: SparkSession, extracts: str) -> DataFrame:
    return products.category_profit(_shop(spark, extracts).valid_lines)


def product_performance(spark: SparkSession, extracts: str) -> DataFrame:
    return products.product_summary(_shop(spark, extracts).valid_lines)


def vw_product_performance(spark: SparkSession, extracts: str) -> DataFrame:
    shop = _shop(spark, extracts)
    return products.vw_product_performance(shop.products, shop.valid_lines)


def top_selling_products(spark: SparkSession, extracts: str) -> DataFrame:
    return products.top_selling_products(_shop(spark, extracts).valid_lines)


def product_rank_in_category(spark: SparkSession, extracts: str) -> DataFrame:
    return products.product_rank_in_category(_shop(spark, extracts).valid_lines)


def bottom_products(spark: SparkSession, extracts: str) -> DataFrame:
    return products.bottom_products(_shop(spark, extracts).valid_lines)


def top_products(spark: SparkSession, extracts: str) -> DataFrame:
    return products.top_products(_shop(spark, extracts).valid_lines)


def units_by_sub_category(spark: SparkSession, extracts: str) -> DataFrame:
    return products.units_by_sub_category(_shop(spark, extracts).valid_lines)


def product_margin_bands(spark: SparkSession, extracts: str) -> DataFrame:
    return products.product_margin_bands(_shop(spark, extracts).valid_lines)


def discount_impact(spark: SparkSession, extracts: str) -> DataFrame:
    return products.discount_impact(_shop(spark, extracts).valid_lines)


def discount_analysis(spark: SparkSession, extracts: str) -> DataFrame:
    return products.discount_analysis(_shop(spark, extracts).valid_lines)


def market_basket_pairs(spark: SparkSession, extracts: str) -> DataFrame:
    return basket.market_basket_pairs(_shop(spark, extracts).valid_lines)


def basket_affinity(spark: SparkSession, extracts: str) -> DataFrame:
    return basket.basket_affinity(_shop(spark, extracts).valid_lines)


def revenue_by_brand(spark: SparkSession, extracts: str) -> DataFrame:
    return products.revenue_by_brand(_shop(spark, extracts).valid_lines)


def return_reasons(spark: SparkSession, extracts: str) -> DataFrame:
    shop = _shop(spark, extracts)
    return products.return_reasons(shop.returns, shop.sales_lines, shop.valid_statuses)


# geography -----------------------------------------------------------------------------
def geographic_performance(spark: SparkSession, extracts: str) -> DataFrame:
    shop = _shop(spark, extracts)
    return geography.geographic_performance(shop.customers, shop.orders, shop.valid_statuses)


def geographic_revenue(spark: SparkSession, extracts: str) -> DataFrame:
    shop = _shop(spark, extracts)
    return geography.geographic_revenue(shop.customers, shop.orders, shop.valid_statuses)


def geo_rollup(spark: SparkSession, extracts: str) -> DataFrame:
    shop = _shop(spark, extracts)
    return geography.geo_rollup(shop.customers, shop.orders, shop.valid_statuses)


def regions_below_repeat(spark: SparkSession, extracts: str) -> DataFrame:
    return geography.regions_below_repeat(geographic_performance(spark, extracts))


def order_places(spark: SparkSession, extracts: str) -> DataFrame:
    shop = _shop(spark, extracts)
    changes = spark.read.schema(CUSTOMER_CHANGES_SCHEMA).parquet(f"{extracts.rstrip('/')}/shop_customer_changes.parquet")
    history = place_history.place_history(shop.customers, place_history.checked_changes(changes, shop.customers))
    return _written(spark, place_history.order_places(shop.orders, history), "order_places")


# customers -----------------------------------------------------------------------------
def customer_order_summary(spark: SparkSession, extracts: str) -> DataFrame:
    shop = _shop(spark, extracts)
    return customers.customer_order_summary(shop.customers, shop.orders, shop.valid_statuses)


def rfm_base(spark: SparkSession, extracts: str) -> DataFrame:
    shop = _shop(spark, extracts)
    return customers.rfm_base(shop.customers, shop.orders, shop.valid_statuses, shop.as_of)


def rfm_scores(spark: SparkSession, extracts: str) -> DataFrame:
    shop = _shop(spark, extracts)
    return customers.rfm_scores(shop.orders, shop.valid_statuses, shop.as_of)


def _segments(shop: Shop, exact_monetary: bool = False) -> DataFrame:
    return customers.rfm_segments(shop.customers, shop.orders, shop.valid_statuses, shop.as_of, exact_monetary)


def rfm_segments(spark: SparkSession, extracts: str) -> DataFrame:
    return _written(spark, _segments(_shop(spark, extracts)), "rfm_segments")


def churn_scores(spark: SparkSession, extracts: str) -> DataFrame:
    return customers.churn_scores(_segments(_shop(spark, extracts)))


def churn_score_flags(spark: SparkSession, extracts: str) -> DataFrame:
    return customers.churn_score_flags(_segments(_shop(spark, extracts)))


def rfm_segment_summary(spark: SparkSession, extracts: str) -> DataFrame:
    return customers.rfm_segment_summary(_segments(_shop(spark, extracts), exact_monetary=True))


def churn_distribution(spark: SparkSession, extracts: str) -> DataFrame:
    return customers.churn_distribution(_segments(_shop(spark, extracts)))


def customer_lifetime_value(spark: SparkSession, extracts: str) -> DataFrame:
    shop = _shop(spark, extracts)
    return customers.customer_lifetime_value(shop.customers, shop.orders, 1000, shop.valid_statuses, shop.as_of)


def churn_candidates(spark: SparkSession, extracts: str) -> DataFrame:
    shop = _shop(spark, extracts)
    return customers.churn_candidates(shop.customers, shop.orders, 1000, shop.valid_statuses, shop.as_of)


def churn_identification(spark: SparkSession, extracts: str) -> DataFrame:
    shop = _shop(spark, extracts)
    return customers.churn_identification(shop.customers, shop.orders, shop.valid_statuses, shop.as_of)


def top_customers(spark: SparkSession, extracts: str) -> DataFrame:
    shop = _shop(spark, extracts)
    return customers.top_customers(shop.customers, shop.orders, 100, shop.valid_statuses)


def customer_revenue_rank(spark: SparkSession, extracts: str) -> DataFrame:
    shop = _shop(spark, extracts)
    return customers.customer_revenue_rank(shop.customers, shop.orders, shop.valid_statuses)


def segment_moves(spark: SparkSession, extracts: str) -> DataFrame:
    """Moves between the starts of the last twelve quarters up to the analysis date."""
    shop = _shop(spark, extracts)
    quarters = [shop.as_of.year * 4 + (shop.as_of.month - 1) // 3 - back for back in range(11, -1, -1)]
    return customers.segment_moves(shop.orders, [dt.date(q // 4, q % 4 * 3 + 1, 1) for q in quarters], shop.valid_statuses)


# cohorts -------------------------------------------------------------------------------
def cohort_counts(spark: SparkSession, extracts: str) -> DataFrame:
    shop = _shop(spark, extracts)
    return cohorts.cohort_counts(shop.orders, shop.valid_statuses)


def cohort_retention_long(spark: SparkSession, extracts: str) -> DataFrame:
    return cohorts.cohort_retention_long(cohort_counts(spark, extracts))


def cohort_retention(spark: SparkSession, extracts: str) -> DataFrame:
    counts = saved(cohort_counts(spark, extracts))  # one row per cohort and month
    max_index = counts.agg({"cohort_index": "max"}).first()[0] or 0
    return cohorts.cohort_retention(cohorts.cohort_retention_long(counts), max_index)


def month_one_retention(spark: SparkSession, extracts: str) -> DataFrame:
    return cohorts.month_one_retention(cohort_retention_long(spark, extracts))


def cohort_retention_by_segment(spark: SparkSession, extracts: str) -> DataFrame:
    shop = _shop(spark, extracts)
    return cohorts.cohort_retention_by_segment(shop.orders, _segments(shop), shop.valid_statuses)


def customer_cohort_value(spark: SparkSession, extracts: str) -> DataFrame:
    shop = _shop(spark, extracts)
    return cohorts.customer_cohort_value(shop.orders, shop.valid_statuses)


def retention_in_selection(spark: SparkSession, extracts: str) -> DataFrame:
    """Retention for every choice of country, gender and segment, from stored purchase profiles."""
    shop = _shop(spark, extracts)
    profiles = cohorts.purchase_profiles(shop.orders, shop.customers, _segments(shop), shop.valid_statuses)
    return cohorts.retention_of(_written(spark, profiles, "purchase_profiles"), ["country", "gender", "customer_segment"])


# measures ------------------------------------------------------------------------------
def measures_total(spark: SparkSession, extracts: str) -> DataFrame:
    shop = _shop(spark, extracts)
    return measures.measures_total(shop.customers, shop.orders, shop.returns, shop.sales_lines,
                                   shop.valid_statuses, shop.as_of)


def measures_by_month(spark: SparkSession, extracts: str) -> DataFrame:
    shop = _shop(spark, extracts)
    return measures.measures_by_month(shop.orders, shop.valid_statuses)


def measures_by_category(spark: SparkSession, extracts: str) -> DataFrame:
    shop = _shop(spark, extracts)
    return measures.measures_by_category(shop.sales_lines, shop.valid_statuses)


def measures_by_slicer(spark: SparkSession, extracts: str) -> DataFrame:
    shop = _stored_shop(spark, extracts)
    lines = measures.sliceable_lines(shop.sales_lines, shop.customers, _segments(shop), shop.returns)
    return measures.measures_by_slicer(lines, shop.valid_statuses)


def measures_in_selection(spark: SparkSession, extracts: str) -> DataFrame:
    """Order measures, growth and running revenue per country, payment method and month."""
    shop = _stored_shop(spark, extracts)
    report = selection.Report(shop.sales_lines, shop.customers, shop.returns, valid_statuses=shop.valid_statuses)
    return report.measures(
        ["total_revenue", "total_orders", "purchasing_customers", "average_order_value", "gross_profit", "profit_margin", "returned_orders",
         "return_rate", "repeat_customers", "repeat_customer_rate", "revenue_previous_month", "mom_growth", "revenue_previous_year",
         "yoy_growth", "running_revenue"], by=["country", "payment_method", selection.MONTH])


def product_revenue_rank(spark: SparkSession, extracts: str) -> DataFrame:
    shop = _shop(spark, extracts)
    return measures.product_revenue_rank(shop.products, shop.sales_lines)


# insights ------------------------------------------------------------------------------
def headline_tops(spark: SparkSession, extracts: str) -> DataFrame:
    shop = _shop(spark, extracts)
    return insights.headline_tops(kpi.monthly_revenue(shop.orders, shop.valid_statuses),
                                  products.category_profit(shop.valid_lines))


def business_insights(spark: SparkSession, extracts: str) -> DataFrame:
    shop = _stored_shop(spark, extracts)
    counts = cohorts.cohort_counts(shop.orders, shop.valid_statuses)
    return _written(spark, insights.business_insights(
        customers.rfm_segment_summary(_segments(shop, exact_monetary=True)),
        kpi.monthly_revenue(shop.orders, shop.valid_statuses),
        products.category_profit(shop.valid_lines),
        products.discount_analysis(shop.valid_lines),
        geography.geographic_performance(shop.customers, shop.orders, shop.valid_statuses),
        cohorts.month_one_retention(cohorts.cohort_retention_long(counts))), "business_insights", "json")


# data quality --------------------------------------------------------------------------
def _raw(spark: SparkSession, extracts: str):
    return _shop(spark, extracts).raw


def dq_duplicate_keys(spark: SparkSession, extracts: str) -> DataFrame:
    return quality.dq_duplicate_keys(_raw(spark, extracts))


def dq_orphans(spark: SparkSession, extracts: str) -> DataFrame:
    return quality.dq_orphans(_raw(spark, extracts))


def dq_range_checks(spark: SparkSession, extracts: str) -> DataFrame:
    return quality.dq_range_checks(_raw(spark, extracts))


def dq_ship_before_order(spark: SparkSession, extracts: str) -> DataFrame:
    return quality.dq_ship_before_order(_raw(spark, extracts))


def dq_total_reconciliation(spark: SparkSession, extracts: str) -> DataFrame:
    return quality.dq_total_reconciliation(_raw(spark, extracts))


def dq_constraints(spark: SparkSession, extracts: str) -> DataFrame:
    return quality.dq_constraints(_raw(spark, extracts))


def dq_profile(spark: SparkSession, extracts: str) -> DataFrame:
    return quality.dq_profile(_shop(spark, extracts).clean_tables())


def rejected_rows(spark: SparkSession, extracts: str) -> DataFrame:
    return jobs.rejected_rows(spark, _shop(spark, extracts), jobs.job_folder(spark, "rejected"))


def delivery_times(spark: SparkSession, extracts: str) -> DataFrame:
    shop = _shop(spark, extracts)
    return delivery.delivery_times(shop.raw["orders"], shop.orders)


# approximate aggregates ----------------------------------------------------------------
def approx_imputation_medians(spark: SparkSession, extracts: str) -> DataFrame:
    raw = _raw(spark, extracts)
    return approx.approx_imputation_medians(cleaning.parsed_customers(raw["customers"], parse_date),
                                            cleaning.parsed_products(raw["products"]),
                                            cleaning.parsed_orders(raw["orders"], parse_date))


def approx_monthly_customers(spark: SparkSession, extracts: str) -> DataFrame:
    shop = _shop(spark, extracts)
    return approx.approx_monthly_customers(shop.orders, shop.valid_statuses)


def customers_in_period(spark: SparkSession, extracts: str) -> DataFrame:
    """Customers of every run of months, from stored summaries per day."""
    shop = _shop(spark, extracts)
    daily = approx.daily_customers(shop.orders, shop.customers, shop.valid_statuses)
    return approx.customers_in_months(_written(spark, daily, "daily_customers"))


# whole jobs, each with a folder of its own -------------------------------------------------
def _cleaned(spark: SparkSession, extracts: str, job: str) -> tuple[str, dict[str, DataFrame]]:
    """A new folder for `job` and the clean tables written to it."""
    out = jobs.job_folder(spark, job)
    jobs.clean_raw_tables(spark, extracts, f"{out}/clean")
    return out, jobs.read_clean_tables(spark, f"{out}/clean")


def _database(out: str) -> str:
    return "shop_" + out.rsplit("/", 1)[-1]


def clean_raw_tables(spark: SparkSession, extracts: str) -> DataFrame:
    return jobs.clean_raw_tables(spark, extracts, jobs.job_folder(spark, "clean"))


def load_relational_store(spark: SparkSession, extracts: str) -> DataFrame:
    out, tables = _cleaned(spark, extracts, "store")
    return jobs.load_relational_store(spark, tables, _database(out))


def load_analysis_views(spark: SparkSession, extracts: str) -> DataFrame:
    out, tables = _cleaned(spark, extracts, "store")
    jobs.load_relational_store(spark, tables, _database(out))
    return jobs.load_analysis_views(spark, _database(out))


def run_sql_analysis(spark: SparkSession, extracts: str) -> DataFrame:
    out, tables = _cleaned(spark, extracts, "sql_analysis")
    return jobs.run_sql_analysis(spark, tables, f"{out}/results")


def star_schema_export(spark: SparkSession, extracts: str) -> DataFrame:
    out, tables = _cleaned(spark, extracts, "star_schema")
    return jobs.star_schema_export(spark, Shop.from_clean(spark, tables), f"{out}/star_schema")


def analytics_export(spark: SparkSession, extracts: str) -> DataFrame:
    out, tables = _cleaned(spark, extracts, "analytics")
    return jobs.analytics_export(spark, Shop.from_clean(spark, tables), f"{out}/analytics")


def churn_model(spark: SparkSession, extracts: str) -> DataFrame:
    """Scores half a year before the analysis date, so that they can be compared with what happened."""
    shop = _shop(spark, extracts)
    return jobs.churn_model(shop, jobs.job_folder(spark, "churn_model"), shop.as_of - dt.timedelta(HORIZON_DAYS))


def end_to_end_refresh(spark: SparkSession, extracts: str) -> DataFrame:
    out = jobs.job_folder(spark, "refresh")
    return jobs.end_to_end_refresh(spark, extracts, out, _database(out))

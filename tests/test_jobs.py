"""Whole jobs on the smallest extracts: laws of the cleaning report, loading checks,
SQL analyses equal to their DataFrame forms, exports and a resumed refresh."""

from __future__ import annotations

import os
import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from basketry.operators import customers, facts, geography, kpi, products
from basketry.plans import catalog, jobs
from basketry.plans.shop import Shop
from basketry.sources.extracts import EXTRACT_NAMES
from tests.compare import rows_of_spark


@pytest.fixture(scope="module")
def extracts(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def cleaned(spark, extracts, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("clean"))
    report = {r.table_name: r for r in jobs.clean_raw_tables(spark, extracts, out).collect()}
    return out, report


def test_quality_report_laws(spark, extracts, cleaned):
    out, report = cleaned
    shop = Shop.from_extracts(spark, extracts)
    for table, df in shop.clean_tables().items():
        r = report[table]
        assert r.processed_rows == df.count() <= r.rows_after_deduplication
        assert r.rows_after_deduplication == r.raw_rows - r.duplicate_rows_removed - r.duplicate_primary_keys_removed
        assert sorted(spark.read.parquet(f"{out}/{table}").collect()) == sorted(df.collect())
    rerun = {r.table_name: r for r in jobs.clean_raw_tables(spark, extracts, out).collect()}
    assert rerun == report


def test_load_store(spark, cleaned):
    out, report = cleaned
    checks = jobs.load_relational_store(spark, jobs.read_clean_tables(spark, out), "shop_test").collect()
    assert {r.table_name: r.rows_loaded for r in checks} == {t: r.processed_rows for t, r in report.items()}
    assert all(r.duplicate_keys == 0 and r.orphan_rows == 0 for r in checks)


def test_sql_analyses_equal_dataframe_forms(spark, cleaned):
    out, _ = cleaned
    tables = jobs.read_clean_tables(spark, out)
    shop = Shop.from_clean(spark, tables)
    sql = jobs.sql_analyses(spark, tables)
    frames = {
        "executive_kpis": kpi.executive_kpis_sql(shop.orders, shop.returns),
        "monthly_revenue_growth": kpi.monthly_revenue_growth(shop.orders),
        "revenue_by_category": products.revenue_by_category(shop.valid_lines),
        "top_selling_products": products.top_selling_products(shop.valid_lines),
        "new_vs_returning_customers": kpi.new_vs_returning(shop.orders),
        "customer_lifetime_value": customers.customer_lifetime_value(shop.customers, shop.orders),
        "churn_candidates": customers.churn_candidates(shop.customers, shop.orders),
        "discount_impact": products.discount_impact(shop.valid_lines),
        "geographic_revenue": geography.geographic_revenue(shop.customers, shop.orders),
        "product_rank_in_category": products.product_rank_in_category(shop.valid_lines),
    }
    for name, df in frames.items():
        assert rows_of_spark(sql[name]) == rows_of_spark(df), name


def test_star_schema(spark, cleaned, tmp_path):
    out, report = cleaned
    shop = Shop.from_clean(spark, jobs.read_clean_tables(spark, out))
    for fmt in ("parquet", "csv"):
        star = {r.table_name: r.rows for r in jobs.star_schema_export(spark, shop, f"{tmp_path}/{fmt}", fmt).collect()}
        assert len(star) == 14
        assert star["dim_customers"] == report["customers"].processed_rows
        assert star["fact_sales_lines"] == report["order_items"].processed_rows
    days = spark.read.option("header", True).csv(f"{tmp_path}/csv/fact_orders").select("order_date").distinct().collect()
    assert days and all(re.fullmatch(r"\d{4}-\d\d-\d\d", r.order_date) for r in days)


def test_views_show_what_the_analyses_return(spark, cleaned):
    out, _ = cleaned
    tables = jobs.read_clean_tables(spark, out)
    shop = Shop.from_clean(spark, tables)
    jobs.load_relational_store(spark, tables, "shop_views")
    counts = {r.view_name: r.rows for r in jobs.load_analysis_views(spark, "shop_views").collect()}
    frames = {
        "vw_order_item_enriched": facts.vw_sales_lines(shop.sales_lines),
        "vw_customer_order_summary": customers.customer_order_summary(shop.customers, shop.orders),
        "vw_monthly_revenue": kpi.vw_monthly_revenue(shop.orders),
        "vw_product_performance": products.vw_product_performance(shop.products, shop.valid_lines),
        "vw_customer_rfm_base": customers.rfm_base(shop.customers, shop.orders),
    }
    assert set(counts) == set(frames)
    for name, df in frames.items():
        view = spark.table(f"shop_views.{name}")
        assert view.columns == df.columns and rows_of_spark(view) == rows_of_spark(df), name
        assert counts[name] == df.count()
    jobs.load_relational_store(spark, tables | {"customers": tables["customers"].limit(3)}, "shop_views")
    assert spark.table("shop_views.vw_customer_order_summary").count() == 3


def test_rejected_rows_reconcile(spark, extracts, cleaned, tmp_path):
    _, report = cleaned
    rejected = jobs.rejected_rows(spark, Shop.from_extracts(spark, extracts), str(tmp_path))
    counts = {r.table_name: r["count"] for r in rejected.groupBy("table_name").count().collect()}
    assert {t: r.raw_rows - r.processed_rows for t, r in report.items()} == {t: counts.get(t, 0) for t in report}


def test_jobs_may_run_at_the_same_time(spark, extracts):
    names = ["run_sql_analysis", "star_schema_export", "load_relational_store"]
    with ThreadPoolExecutor() as pool:
        got = dict(zip(names, pool.map(lambda name: getattr(catalog, name)(spark, extracts).collect(), names)))
    assert [len(got[name]) for name in names] == [10, 14, 5]
    assert all(r.duplicate_keys == r.orphan_rows == 0 for r in got["load_relational_store"])


@pytest.mark.parametrize("stopped_before", jobs.STAGES)
def test_refresh_goes_on_after_a_stop_and_starts_anew_when_done(spark, tmp_path, monkeypatch, stopped_before):
    """Stages are replaced by notes of what they were called for."""
    calls = []
    frame = spark.range(1)

    def stage(name):
        def run(*args):
            if stop and name == stopped_before:
                raise KeyboardInterrupt
            calls.append(name)
            return frame
        return run

    for name, job in zip(jobs.STAGES, ["clean_raw_tables", "load_relational_store", "run_sql_analysis", "analytics_export"]):
        monkeypatch.setattr(jobs, job, stage(name))
    monkeypatch.setattr(jobs, "read_clean_tables", lambda *args: {})
    stop = True
    with pytest.raises(KeyboardInterrupt):
        jobs.end_to_end_refresh(spark, "in", str(tmp_path), "db")
    stop = False
    log = jobs.end_to_end_refresh(spark, "in", str(tmp_path), "db").collect()
    assert calls == jobs.STAGES and sorted(r.stage for r in log) == sorted(jobs.STAGES)
    again = jobs.end_to_end_refresh(spark, "in", str(tmp_path), "db").collect()
    assert calls == jobs.STAGES * 2 and {r.run_id for r in again}.isdisjoint(r.run_id for r in log)


def test_refresh_takes_changed_extracts(spark, extracts, tmp_path):
    for name in EXTRACT_NAMES.values():
        spark.read.parquet(f"{extracts}/{name}.parquet").write.parquet(f"{tmp_path}/raw/{name}.parquet")
    counts = []
    for _ in range(2):
        jobs.end_to_end_refresh(spark, f"{tmp_path}/raw", f"{tmp_path}/out", "shop_refresh_test")
        counts.append(spark.read.parquet(f"{tmp_path}/out/analytics/tables/executive_kpis").first().total_customers)
        new = spark.read.parquet(f"{extracts}/shop_customers.parquet").limit(1).withColumn("customer_id", F.lit("C9999999999"))
        new.write.mode("append").parquet(f"{tmp_path}/raw/shop_customers.parquet")
    assert counts[1] == counts[0] + 1

"""Whole jobs: cleaning, loading the catalog, the SQL analyses, exports, and a resumable refresh.

Every job writes to the folder it is given and overwrites its outputs there, so a
rerun after a stop gives the same datasets; `job_folder` gives jobs that may run at
the same time a folder each. Stages hand over through written tables, which both cuts lineage and
lets a later stage read the smaller, already clean data.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from pathlib import Path
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from basketry.config import AS_OF, PRIMARY_KEYS, TABLE_ORDER
from basketry.functions.money import cents
from basketry.functions.text import missing_to_null, trim_all
from basketry.operators import churn, cleaning, cohorts, customers, facts, forecast, geography, insights, kpi, products
from basketry.operators import basket, quality
from basketry.plans.shop import Shop
from basketry.sources.datasets import write_dataset
from basketry.sources.csv_records import DAMAGED, read_csv
from basketry.sources.extracts import BUSINESS_COLUMNS, extract_path, numbered_extract, read_extracts
from basketry.sources.scratch import saved, shared_folder

SQL_DIR = Path(__file__).with_name("sql")

# The ten named SQL analyses, in report order.
SQL_ANALYSES = [
    "executive_kpis", "monthly_revenue_growth", "revenue_by_category", "top_selling_products",
    "new_vs_returning_customers", "customer_lifetime_value", "churn_candidates", "discount_impact",
    "geographic_revenue", "product_rank_in_category",
]

# Foreign keys checked after loading: (child table, column, parent table).
FOREIGN_KEYS = [
    ("orders", "customer_id", "customers"),
    ("order_items", "order_id", "orders"),
    ("order_items", "product_id", "products"),
    ("returns", "order_id", "orders"),
]


def job_folder(spark: SparkSession, job: str) -> str:
    """A new output folder for one run of `job`: under `basketry.output.dir` when the
    session sets it, else under the catalog warehouse."""
    base = spark.conf.get("basketry.output.dir", None) or (
        spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/basketry")
    return f"{base.rstrip('/')}/{job}/{uuid4().hex}"


def _write_read(spark: SparkSession, df: DataFrame, path: str, sort_by: list[str] | None = None) -> DataFrame:
    if sort_by:
        # A sort reads its input twice, first to find the ranges: from files, so that it is computed once.
        with shared_folder(spark) as work:
            _write_read(spark, df, work + "/unsorted").orderBy(*sort_by).write.mode("overwrite").parquet(path)
    else:
        df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _count_row(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("processed_rows"))


# cleaning ------------------------------------------------------------------------------
def write_clean_tables(spark: SparkSession, raw: dict[str, DataFrame], out: str, sort: bool = True) -> dict[str, DataFrame]:
    """Clean the five extracts in dependency order and write them to `out/<table>`, sorted by primary key unless `sort` is off."""
    written: dict[str, DataFrame] = {}

    def write(table: str, df: DataFrame) -> None:
        written[table] = _write_read(spark, df, f"{out}/{table}", [PRIMARY_KEYS[table]] if sort else None)

    write("customers", cleaning.clean_customers(raw["customers"]))
    write("products", cleaning.clean_products(raw["products"]))
    known = _write_read(spark, cleaning.orders_of_known_customers(cleaning.dedup_orders(raw["orders"]),
                                                                  written["customers"]),
                        f"{out}/_staging/orders_of_known_customers")
    write("order_items", cleaning.clean_order_items(raw["order_items"], known, written["products"]))
    write("orders", cleaning.clean_orders(known, written["order_items"]))
    write("returns", cleaning.clean_returns(raw["returns"], written["orders"]))
    return written


def clean_raw_tables(spark: SparkSession, extracts: str, out: str, fmt: str = "parquet") -> DataFrame:
    """Write the clean tables to `out/<table>` and the quality report to `out/data_quality_report`, and return the report."""
    raw = read_extracts(spark, extracts, fmt)
    written = write_clean_tables(spark, raw, out)
    report = quality.quality_report(raw, {t: _count_row(written[t]) for t in TABLE_ORDER})
    return _write_read(spark, report.coalesce(1), f"{out}/data_quality_report")


def read_clean_tables(spark: SparkSession, out: str) -> dict[str, DataFrame]:
    return {t: spark.read.parquet(f"{out}/{t}") for t in TABLE_ORDER}


def load_csv_extracts(spark: SparkSession, source: str, out: str) -> DataFrame:
    """Load the five extracts from CSV files in `source` as raw tables in `out`, numbered in file order, for cleaning to read.

    Records with another number of fields than the header go to `out/damaged/<table>`. Returns table_name, row_number and
    fields of all others, where missing-value tokens are null.
    """
    parts = []
    for table, columns in BUSINESS_COLUMNS.items():
        records = saved(read_csv(spark, extract_path(source, table, "csv"), columns))
        records.where(F.col(DAMAGED).isNotNull()).select("row_number", DAMAGED).write.mode("overwrite").parquet(f"{out}/damaged/{table}")
        loaded = _write_read(spark, numbered_extract(records.where(F.col(DAMAGED).isNull()), table), extract_path(out, table))
        parts.append(loaded.select(F.lit(table).alias("table_name"), F.col("ingest_seq").alias("row_number"),
                                   F.array(*[missing_to_null(F.col(c)) for c in columns]).alias("fields")))
    return reduce(DataFrame.unionByName, parts)


def rejected_rows(spark: SparkSession, shop: Shop, out: str) -> DataFrame:
    """Write the raw rows that cleaning drops, with all their columns and the reason, to `out/<table>`;
    returns table_name, ingest_seq, key_value and reason of them all."""
    parts = []
    for table, rows in quality.rejected_rows(shop).items():
        written = _write_read(spark, rows, f"{out}/{table}")
        parts.append(written.select(F.lit(table).alias("table_name"), "ingest_seq",
                                    trim_all(F.col(PRIMARY_KEYS[table])).alias("key_value"), "reason"))
    return reduce(DataFrame.unionByName, parts)


# loading -------------------------------------------------------------------------------
def load_relational_store(spark: SparkSession, tables: dict[str, DataFrame], database: str) -> DataFrame:
    """Write the clean tables as managed catalog tables `database.<table>`, parents first,
    replacing earlier loads; return rows, duplicate keys and orphan rows per table."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for t in TABLE_ORDER:
        tables[t].write.mode("overwrite").saveAsTable(f"`{database}`.`{t}`")
    loaded = {t: spark.table(f"`{database}`.`{t}`") for t in TABLE_ORDER}
    rows = []
    for t in TABLE_ORDER:
        df = loaded[t]
        key = PRIMARY_KEYS[t]
        dup = df.groupBy(key).count().where("count > 1").agg(F.count(F.lit(1)).alias("duplicate_keys"))
        orphans = None
        for child, col, parent in FOREIGN_KEYS:
            if child != t:
                continue
            missing = df.join(loaded[parent].select(F.col(PRIMARY_KEYS[parent]).alias(col)), col, "left_anti")
            flag = missing.select(PRIMARY_KEYS[t])
            orphans = flag if orphans is None else orphans.unionByName(flag)
        orphan_count = (orphans.distinct().agg(F.count(F.lit(1)).alias("orphan_rows")) if orphans is not None
                        else spark.range(1).select(F.lit(0).cast("bigint").alias("orphan_rows")))
        rows.append(df.agg(F.count(F.lit(1)).cast("bigint").alias("rows_loaded"))
                    .crossJoin(dup).crossJoin(orphan_count)
                    .select(F.lit(t).alias("table_name"), "rows_loaded",
                            F.col("duplicate_keys").cast("bigint"), F.col("orphan_rows").cast("bigint")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def load_analysis_views(spark: SparkSession, database: str) -> DataFrame:
    """Create the views of `sql/views` over the loaded tables of `database`; returns (view_name, rows).

    Views hold no data: after tables are loaded anew they show it, and creating them again replaces them.
    """
    counts = []
    for file in sorted((SQL_DIR / "views").glob("*.sql")):
        text = file.read_text().replace("${db}", f"`{database}`").replace("${as_of}", AS_OF.isoformat())
        spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{file.stem}` AS {text}")
        counts.append(spark.table(f"`{database}`.`{file.stem}`").agg(
            F.lit(file.stem).alias("view_name"), F.count(F.lit(1)).alias("rows")))
    return reduce(DataFrame.unionByName, counts)


# SQL analyses --------------------------------------------------------------------------
def sql_text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text().replace("${as_of}", AS_OF.isoformat())


# Views are found by name while a query is analysed, so only one thread at a time may name its tables.
_NAMING = Lock()


def register_views(spark: SparkSession, tables: dict[str, DataFrame]) -> None:
    """Temporary views customers, products, orders, order_items, returns, plus the shared
    valid_lines and history views the analyses read."""
    for t, df in tables.items():
        df.createOrReplaceTempView(t)
    spark.sql(sql_text("_lines")).createOrReplaceTempView("valid_lines")
    spark.sql(sql_text("_history")).createOrReplaceTempView("history")


def sql_analyses(spark: SparkSession, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The ten named SQL analyses over the given clean tables, as DataFrames."""
    with _NAMING:
        register_views(spark, tables)
        return {name: spark.sql(sql_text(name)) for name in SQL_ANALYSES}


def run_sql_analysis(spark: SparkSession, tables: dict[str, DataFrame], out: str) -> DataFrame:
    """Run the ten analyses and write one dataset per name to `out/<name>`; returns (name, rows)."""
    results = sql_analyses(spark, tables)
    counts = []
    for name, df in results.items():
        written = _write_read(spark, df, f"{out}/{name}")
        counts.append(written.agg(F.lit(name).alias("analysis"), F.count(F.lit(1)).cast("bigint").alias("rows")))
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


# exports -------------------------------------------------------------------------------
def _export(spark: SparkSession, datasets: dict[str, DataFrame], out: str, fmt: str, there: str | None = None) -> DataFrame:
    """Write every dataset but `there`, which is in its place already; returns (table_name, rows)."""
    counts = []
    for name, df in datasets.items():
        path = f"{out}/{name}"
        if name != there:
            write_dataset(df, path, fmt)
        reader = spark.read.option("header", True) if fmt == "csv" else spark.read
        counts.append(reader.format(fmt).load(path).agg(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).cast("bigint").alias("rows")))
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def star_schema_datasets(shop: Shop, lines: DataFrame) -> dict[str, DataFrame]:
    """The fourteen reporting datasets; `lines` is the sales-line fact as written, which several of them scan."""
    valid_lines = lines.where(F.col("order_status").isin(*shop.valid_statuses))
    counts = cohorts.cohort_counts(shop.orders, shop.valid_statuses)
    max_index = counts.agg(F.max("cohort_index")).first()[0] or 0
    return {
        "dim_customers": shop.customers,
        "dim_products": shop.products,
        "fact_orders": shop.orders,
        "fact_order_items": shop.order_items,
        "fact_returns": shop.returns,
        "fact_sales_lines": lines,
        "dim_calendar": facts.calendar(shop.orders),
        "rfm_segments": customers.rfm_segments(shop.customers, shop.orders, shop.valid_statuses, shop.as_of),
        "monthly_revenue": kpi.monthly_revenue(shop.orders, shop.valid_statuses),
        "category_performance": products.category_performance(valid_lines),
        "product_performance": products.product_summary(valid_lines),
        "geographic_performance": geography.geographic_performance(shop.customers, shop.orders,
                                                                   shop.valid_statuses),
        "discount_analysis": products.discount_analysis(valid_lines),
        "cohort_retention": cohorts.cohort_retention(cohorts.cohort_retention_long(counts), max_index),
    }


def star_schema_export(spark: SparkSession, shop: Shop, out: str, fmt: str = "parquet") -> DataFrame:
    """Write the fourteen star-schema datasets to `out/<name>`; returns (table_name, rows)."""
    if fmt == "parquet":
        lines = _write_read(spark, shop.sales_lines, f"{out}/fact_sales_lines")
        return _export(spark, star_schema_datasets(shop, lines), out, fmt, "fact_sales_lines")
    with shared_folder(spark) as work:
        lines = _write_read(spark, shop.sales_lines, f"{work}/lines")
        return _export(spark, star_schema_datasets(shop, lines), out, fmt)


def analytics_export(spark: SparkSession, shop: Shop, out: str) -> DataFrame:
    """All analytics tables, the star schema and the insights records (JSON) in one run."""
    star = star_schema_export(spark, shop, f"{out}/star_schema")
    monthly = spark.read.parquet(f"{out}/star_schema/monthly_revenue")
    # Written revenues are whole cents, so their sums are still exact.
    segments = spark.read.parquet(f"{out}/star_schema/rfm_segments").withColumn("revenue_exact", cents(F.col("monetary")))
    summary = customers.rfm_segment_summary(segments)
    valid_lines = spark.read.parquet(f"{out}/star_schema/fact_sales_lines").where(
        F.col("order_status").isin(*shop.valid_statuses))
    cat_profit = products.category_profit(valid_lines)
    counts = cohorts.cohort_counts(shop.orders, shop.valid_statuses)
    tables = {
        "executive_kpis": kpi.executive_kpis(shop.orders, shop.customers, shop.returns, shop.valid_statuses),
        "rfm_segment_summary": summary,
        "cohort_counts": counts,
        "monthly_repeat_customers": kpi.monthly_repeat_customers(shop.orders, shop.valid_statuses),
        "market_basket_pairs": basket.market_basket_pairs(valid_lines),
        "sales_forecast": forecast.sales_forecast(monthly),
        "headline_tops": insights.headline_tops(monthly, cat_profit),
    }
    written = _export(spark, tables, f"{out}/tables", "parquet")
    findings = insights.business_insights(
        summary, monthly, cat_profit, spark.read.parquet(f"{out}/star_schema/discount_analysis"),
        spark.read.parquet(f"{out}/star_schema/geographic_performance"),
        cohorts.month_one_retention(cohorts.cohort_retention_long(counts)))
    insight_rows = _export(spark, {"business_insights": findings}, out, "json")
    return star.unionByName(written).unionByName(insight_rows)


def churn_model(shop: Shop, out: str, day: dt.date) -> DataFrame:
    """Learn to predict churn from `day` on and score every customer known then.

    Writes the model to `out/model` for later scoring, the scores to `out/scores`
    and how well they rank the customers to `out/quality`; returns the scores.
    """
    orders = saved(shop.orders.select("customer_id", "order_date", "order_status", "total_amount"))
    model = churn.learn(orders, day, shop.valid_statuses)
    model.write().overwrite().save(f"{out}/model")
    known = churn.with_outcome(churn.buying_habits(orders, day, shop.valid_statuses), orders, day, shop.valid_statuses)
    scores = _write_read(shop.spark, churn.score(model, known).select("customer_id", "churn_probability", "churned"), f"{out}/scores")
    churn.ranking_quality(scores).write.mode("overwrite").parquet(f"{out}/quality")
    return scores


# refresh -------------------------------------------------------------------------------
_LOG_SCHEMA = T.StructType([T.StructField("run_id", T.StringType()), T.StructField("stage", T.StringType()),
                            T.StructField("finished_at", T.TimestampType())])
STAGES = ["clean", "load", "sql_analysis", "analytics"]


def _last_run(spark: SparkSession, log_path: str) -> tuple[str | None, set[str]]:
    """Id and finished stages of the run that wrote to the log last."""
    try:
        log = spark.read.schema(_LOG_SCHEMA).parquet(log_path)
    except AnalysisException:
        return None, set()
    last = log.agg(F.max_by("run_id", "finished_at")).first()[0]
    return last, {r.stage for r in log.where(F.col("run_id") == last).select("stage").collect()}


def end_to_end_refresh(spark: SparkSession, extracts: str, out: str, database: str) -> DataFrame:
    """Clean, load, run the SQL analyses and the analytics export, in order.

    Each finished stage is recorded in `out/_refresh_log`. If the last run there was
    stopped, this one goes on with it: recorded stages are skipped and the interrupted one is
    redone, so the final datasets do not depend on where it stopped. After a
    complete run a new one starts and takes the extracts as they are now. Returns the log of this run.
    """
    log_path, clean_dir = f"{out}/_refresh_log", f"{out}/clean"
    run_id, done = _last_run(spark, log_path)
    if run_id is None or done >= set(STAGES):
        run_id, done = uuid4().hex, set()
    for stage in STAGES:
        if stage in done:
            continue
        if stage == "clean":
            clean_raw_tables(spark, extracts, clean_dir)
        elif stage == "load":
            load_relational_store(spark, read_clean_tables(spark, clean_dir), database).collect()
        elif stage == "sql_analysis":
            run_sql_analysis(spark, read_clean_tables(spark, clean_dir), f"{out}/sql").collect()
        elif stage == "analytics":
            shop = Shop.from_clean(spark, read_clean_tables(spark, clean_dir))
            analytics_export(spark, shop, f"{out}/analytics").collect()
        spark.createDataFrame([(run_id, stage)], "run_id string, stage string").select(
            "run_id", "stage", F.current_timestamp().alias("finished_at")).write.mode("append").parquet(log_path)
    return spark.read.schema(_LOG_SCHEMA).parquet(log_path).where(F.col("run_id") == run_id)

"""Clean tables kept by month, of which a further load rewrites only what it changes.

Orders, their lines and returns are stored in one partition for each month of the order date, so reports on some months
read only these. Each load first writes the list of its changes, then the months in it. A load that was stopped
goes on from there and ends with the same tables and the same list.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.config import PRIMARY_KEYS, TABLE_ORDER
from basketry.plans.jobs import write_clean_tables
from basketry.plans.shop import Shop
from basketry.sources.scratch import path_exists, shared_folder

MONTH = "order_month"
_CHANGES = "table_name string, key_value string, change string, changed_columns array<string>, old_month date, new_month date"


def _finished(spark: SparkSession, path: str) -> bool:
    """Whether a dataset was written to `path` to its end."""
    return path_exists(spark, f"{path}/_SUCCESS")


def by_month(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Clean tables with the month of their order; customers and products have none."""
    months = tables["orders"].select("order_id", F.trunc("order_date", "month").alias(MONTH))
    return {name: df if name in ("customers", "products") else df.join(months, "order_id").select(*df.columns, MONTH) for name, df in tables.items()}


def table_changes(name: str, old: DataFrame | None, new: DataFrame) -> DataFrame:
    """Rows of a clean table that were inserted, deleted or updated, with the columns that have another value."""
    key = PRIMARY_KEYS[name]
    columns = [c for c in new.columns if c not in (key, MONTH)]
    month = lambda df: F.col(MONTH) if MONTH in df.columns else F.lit(None).cast("date")
    side = lambda df, prefix: df.select(F.col(key).alias("key_value"), F.struct(*columns).alias(f"{prefix}_row"), month(df).alias(f"{prefix}_month"))
    both = side(new if old is None else old, "old").where(F.lit(old is not None)).join(side(new, "new"), "key_value", "full")
    differs = [F.when(~F.col("old_row")[c].eqNullSafe(F.col("new_row")[c]), F.lit(c)) for c in columns]
    change = F.when(F.col("old_row").isNull(), "insert").when(F.col("new_row").isNull(), "delete").otherwise("update")
    listed = both.select(F.lit(name).alias("table_name"), "key_value", change.alias("change"), F.when(
        change == "update", F.array_compact(F.array(*differs))).otherwise(F.array().cast("array<string>")).alias("changed_columns"), "old_month", "new_month")
    # A row whose order moved to another month is rewritten, even if it has no other value itself.
    return listed.where((F.col("change") != "update") | (F.size("changed_columns") > 0) | ~F.col("old_month").eqNullSafe(F.col("new_month")))


def _rewrite(df: DataFrame, path: str, changes: DataFrame) -> None:
    """Write the months of `changes` anew from `df`; other months aren't touched."""
    if MONTH not in df.columns:
        if not changes.isEmpty():
            df.write.mode("overwrite").parquet(path)
        return
    touched = {r[0] for r in changes.select(F.explode(F.array("old_month", "new_month"))).distinct().collect()} - {None}
    rows = df.where(F.col(MONTH).isin(*touched)) if touched else df.limit(0)
    left = {r[0] for r in rows.select(MONTH).distinct().collect()}
    for emptied in touched - left:
        df.limit(0).drop(MONTH).write.mode("overwrite").parquet(f"{path}/{MONTH}={emptied}")
    if left:
        rows.hint("rebalance", MONTH).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(MONTH).parquet(path)


def _stored_by_month(shop: Shop, work: str) -> dict[str, DataFrame]:
    """The clean tables of `shop` with the month of their order, as files in `work`.

    The months of three tables come from the clean orders, so tables are stored first rather than cleaned again for each use.
    """
    tables = by_month(write_clean_tables(shop.spark, shop.raw, f"{work}/clean", sort=False) if shop.raw else shop.clean_tables())
    for name in ("orders", "order_items", "returns"):
        tables[name].write.parquet(f"{work}/by_month/{name}")
        tables[name] = shop.spark.read.parquet(f"{work}/by_month/{name}")
    return tables


def _load(spark: SparkSession, new: dict[str, DataFrame], out: str, listed: str) -> None:
    """List in `listed` what differs between the tables in `out` and `new`, unless that was finished before, and write these months anew."""
    if not _finished(spark, listed):
        old = {name: spark.read.schema(df.schema).parquet(f"{out}/{name}") for name, df in new.items() if path_exists(spark, f"{out}/{name}")}
        parts = [table_changes(name, old.get(name), new[name]) for name in TABLE_ORDER]
        reduce(DataFrame.unionByName, parts).write.mode("overwrite").parquet(listed)
    changes = spark.read.schema(_CHANGES).parquet(listed)
    for name in TABLE_ORDER:
        _rewrite(new[name], f"{out}/{name}", changes.where(F.col("table_name") == name))


def refresh_clean_tables(shop: Shop, out: str, load: str) -> DataFrame:
    """Bring the clean tables in `out` up to date with all extracts of `shop`; returns what the load named `load` changed.

    Cleaning is done anew as a whole, because a late row may move a median and with it dates anywhere. A finished
    load only returns its list again, and the same extracts under a new name change nothing.
    """
    spark, listed, done = shop.spark, f"{out}/loads/{load}/changes", f"{out}/loads/{load}/done"
    if not _finished(spark, done):
        with shared_folder(spark) as work:
            _load(spark, _stored_by_month(shop, work), out, listed)
        spark.range(0).write.mode("overwrite").parquet(done)
    return spark.read.schema(_CHANGES).parquet(listed).where(
        (F.col("change") != "update") | (F.size("changed_columns") > 0)).drop("old_month", "new_month")

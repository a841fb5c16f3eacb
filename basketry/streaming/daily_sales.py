"""Revenue, orders and units per day, kept up to date while orders and their lines land.

Both feeds are appended to landed tables exactly once. Each call then works out what the new rows change: it
looks up the orders that they touch, and adds to the daily table by how much the sums of their days
rise or fall. Rows may come in any order and months late: an order and its lines meet whichever lands
first, and the row with the smallest ingest_seq counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.config import VALID_STATUSES
from basketry.functions.parse import parse_date
from basketry.functions.text import trim_all
from basketry.operators.cleaning import line_amount, parsed_order_items, parsed_orders
from basketry.sources.extracts import RAW_SCHEMAS
from basketry.sources.scratch import path_exists, shared_folder
from basketry.streaming.landing import LOAD, ingest_files

SUMS = ["orders", "units_sold", "amount"]
_TABLE = f"order_date date, orders long, units_sold long, amount decimal(38,4), {LOAD} int"


def daily_sums(raw_orders: DataFrame, raw_items: DataFrame, valid_statuses=VALID_STATUSES) -> DataFrame:
    """Orders, units and exact amount of every day with a valid order line.

    Customers and products aren't consulted. Lines are summed per order before they meet it.
    """
    orders = parsed_orders(raw_orders, parse_date).where(
        F.col("_order_date").isNotNull() & F.col("order_status").isin(*valid_statuses))
    amount = line_amount(F.col("quantity"), F.col("price_per_unit"), F.col("discount"))
    sold = parsed_order_items(raw_items).groupBy("order_id").agg(F.sum("quantity").alias("units"), F.sum(amount).alias("amount"))
    return orders.select("order_id", F.col("_order_date").alias("order_date")).join(sold, "order_id").groupBy("order_date").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("units").alias("units_sold"), F.sum("amount").cast("decimal(38,4)").alias("amount"))


def touched_orders(orders: DataFrame, items: DataFrame, load: int) -> DataFrame:
    """Ids of all orders whose sales the rows of `load` may change.

    A line that lands again may belong to another order than before, so the orders of its earlier rows count too.
    """
    new_lines = items.where(F.col(LOAD) == load).select("order_item_id")
    return orders.where(F.col(LOAD) == load).select("order_id").union(
        items.join(new_lines, "order_item_id", "left_semi").select("order_id")).distinct()


def sales_changes(orders: DataFrame, items: DataFrame, touched: DataFrame, load: int) -> DataFrame:
    """By how much the rows of `load` change the sums of each day; `touched` holds the orders that they touch.

    While few orders are touched, their ids go to every task and the landed rows of all others are passed over where they lie.
    """
    lines = items.join(touched, "order_id", "left_semi").select("order_item_id")
    orders, items = orders.join(touched, "order_id", "left_semi"), items.join(lines, "order_item_id", "left_semi")
    earlier = F.col(LOAD) < load
    before = daily_sums(orders.where(earlier), items.where(earlier))
    signed = daily_sums(orders, items).unionByName(before.select("order_date", *[(-F.col(c)).alias(c) for c in SUMS]))
    change = signed.groupBy("order_date").agg(*[F.sum(c).cast(signed.schema[c].dataType).alias(c) for c in SUMS])
    return change.where(" or ".join(f"{c} <> 0" for c in SUMS))


def read_daily_sales(spark: SparkSession, out: str) -> DataFrame:
    """The daily table as of the last finished call: orders, units and unrounded revenue per day."""
    days = spark.read.schema(_TABLE).parquet(f"{out}/daily_sales").groupBy("order_date").agg(*[F.sum(c).alias(c) for c in SUMS])
    return days.where("orders > 0").select("order_date", "orders", "units_sold", F.col("amount").cast("double").alias("revenue"))


def live_daily_sales(spark: SparkSession, orders_landing: str, items_landing: str, out: str,
                     max_files_per_trigger: int = 8) -> DataFrame:
    """Take in what has landed since the last call and bring the table `out/daily_sales` up to date.

    Call it as often as the table should change, one call at a time. The changes of a call appear at once, as one small
    file; until then readers see the table as it was. A call that was stopped is made good by the next one.
    """
    table = f"{out}/daily_sales"
    done = spark.read.schema(_TABLE).parquet(table).agg(F.max(LOAD)).first()[0] if path_exists(spark, table) else None
    load = (done or 0) + 1
    landed = {}
    for name, key, landing in (("orders", "order_id", orders_landing), ("order_items", "order_item_id", items_landing)):
        ingest_files(spark, RAW_SCHEMAS[name], key, landing, f"{out}/{name}", f"{out}/_checkpoints/{name}", max_files_per_trigger, load=load)
        rows = spark.read.schema(f"{RAW_SCHEMAS[name].toDDL()}, {LOAD} int").parquet(f"{out}/{name}")
        landed[name] = rows.withColumn("order_id", trim_all(F.col("order_id")))
    orders, items = landed["orders"], landed["order_items"]

    def add(changes: DataFrame) -> None:
        changes.coalesce(1).write.mode("overwrite").parquet(f"{table}/{LOAD}={load}")

    if load == 1:
        add(daily_sums(orders, items))
    else:
        with shared_folder(spark) as folder:
            touched_orders(orders, items, load).write.parquet(f"{folder}/touched")
            add(sales_changes(orders, items, spark.read.parquet(f"{folder}/touched"), load))
    return read_daily_sales(spark, out)

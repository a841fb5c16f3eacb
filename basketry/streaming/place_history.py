"""Dated history of every customer's address, kept from a feed of address changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.functions.parse import parse_date
from basketry.functions.text import missing_to_null, title_form, trim_all
from basketry.sources.extracts import CUSTOMER_CHANGES_SCHEMA
from basketry.streaming.landing import ingest_files

PLACE = ["country", "state", "city"]


def checked_changes(changes: DataFrame, customers: DataFrame) -> DataFrame:
    """`changes` with their day `valid_from` and `reason`, which says why a change can't be used."""
    known = customers.select(F.col("customer_id").alias("_id"))
    dated = changes.withColumn("customer_id", trim_all(F.col("customer_id"))).withColumn(
        "valid_from", parse_date(missing_to_null(F.col("changed_on"))))
    return dated.join(known, F.col("customer_id") == F.col("_id"), "left").withColumn(
        "reason", F.when(F.col("_id").isNull(), "unknown customer").when(F.col("valid_from").isNull(), "no valid date")).drop("_id")


def place_history(customers: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per customer and stay at a place, from `valid_from` until the day before `valid_to`.

    The first place is that of the clean `customers` table. Of several changes on a day the
    last in the feed counts; a change to the place where the customer already was is no change. The order in which
    changes land doesn't matter.
    """
    place = [F.coalesce(title_form(missing_to_null(F.col(c))), F.lit("Unknown")).alias(c) for c in PLACE]
    moved = changes.where("reason is null").groupBy("customer_id", "valid_from").agg(
        F.max_by(F.struct(*PLACE), "ingest_seq").alias("to")).select("customer_id", "to.*", "valid_from").select(
        "customer_id", *place, "valid_from")
    first = customers.select("customer_id", *PLACE, F.lit(None).cast("date").alias("valid_from"))
    in_order = Window.partitionBy("customer_id").orderBy(F.col("valid_from").asc_nulls_first())
    here = F.struct(*PLACE)
    stays = first.unionByName(moved).withColumn("_before", F.lag(here).over(in_order)).where(
        F.col("_before").isNull() | (F.col("_before") != here)).drop("_before")
    return stays.withColumn("valid_to", F.lead("valid_from").over(in_order)).withColumn(
        "is_current", F.col("valid_to").isNull())


def order_places(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Every order with the place of its customer on the order date, and whether the customer lives elsewhere now."""
    here = F.struct(*PLACE)
    latest = Window.partitionBy("customer_id").orderBy(F.col("valid_from").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    stays = history.withColumn("lives_elsewhere_now", F.last(here).over(latest) != here)
    then = (F.coalesce(F.col("valid_from") <= F.col("order_date"), F.lit(True)) & F.coalesce(F.col("order_date") < F.col("valid_to"), F.lit(True)))
    return orders.join(stays.withColumnRenamed("customer_id", "_id"), (F.col("customer_id") == F.col("_id")) & then).select(
        "order_id", "customer_id", "order_date", "order_status", "total_amount", "country", "state", "city", "lives_elsewhere_now")


def customer_place_history(spark: SparkSession, customers: DataFrame, landing: str, out: str,
                           max_files_per_trigger: int = 8) -> DataFrame:
    """Take in the address changes that landed since the last call and write `out/history`.

    Changes of unknown customers or without a valid date are kept in `out/quarantine`; they count as soon
    as their customer is known. A call that was stopped is made good by the next one.
    """
    ingest_files(spark, CUSTOMER_CHANGES_SCHEMA, "customer_id", landing, f"{out}/changes", f"{out}/_checkpoint", max_files_per_trigger)
    changes = checked_changes(spark.read.schema(CUSTOMER_CHANGES_SCHEMA).parquet(f"{out}/changes"), customers)
    changes.where("reason is not null").write.mode("overwrite").parquet(f"{out}/quarantine")
    place_history(customers, changes).write.mode("overwrite").parquet(f"{out}/history")
    return spark.read.parquet(f"{out}/history")

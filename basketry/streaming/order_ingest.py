"""Stream the order extract into a keyed raw order table.

Landing files are read with the explicit raw schema by the file stream source
(oldest first, a bounded number of files per micro-batch). Each micro-batch is
appended to a landed table by the file sink, whose commit log together with the
checkpoint gives exactly-once output: a stopped job resumes from the last
committed batch without losing or repeating rows. No row is dropped as late:
the stream keeps no event-time state, so an order landing months after its
order date is taken like any other.

The keyed table holds, per trimmed order_id, the landed row with the smallest
ingest_seq. That rule is order-independent, so re-sent ids or copies that land
first never win, and the result does not depend on batch sizes or restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.operators.cleaning import keep_first
from basketry.sources.extracts import BUSINESS_COLUMNS, RAW_SCHEMAS
from basketry.streaming.landing import ingest_files

ORDER_COLUMNS = BUSINESS_COLUMNS["orders"] + ["ingest_seq", "loaded_at"]


def ingest_orders(spark: SparkSession, landing: str, landed: str, checkpoint: str,
                  max_files_per_trigger: int = 8, fmt: str = "parquet") -> None:
    """Append every landing file of orders not yet ingested to `landed`; returns when all are in."""
    ingest_files(spark, RAW_SCHEMAS["orders"], "order_id", landing, landed, checkpoint, max_files_per_trigger, fmt)


def keyed_orders(spark: SparkSession, landed: str, table: str) -> DataFrame:
    """Write the keyed raw order table (one row per order_id, smallest ingest_seq) and return it."""
    keyed = keep_first(spark.read.schema(RAW_SCHEMAS["orders"]).parquet(landed), "order_id")
    keyed.select(*ORDER_COLUMNS).write.mode("overwrite").parquet(table)
    return spark.read.parquet(table)


def stream_order_ingest(spark: SparkSession, landing: str, out: str, max_files_per_trigger: int = 8) -> DataFrame:
    """Ingest the landing folder into `out/landed` and rebuild the keyed table `out/orders`."""
    ingest_orders(spark, landing, f"{out}/landed", f"{out}/_checkpoint", max_files_per_trigger)
    return keyed_orders(spark, f"{out}/landed", f"{out}/orders")

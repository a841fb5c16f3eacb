"""CSV files read in their own order, however they are split.

A reader that keeps line breaks inside quotes must take a file whole, and one that splits files loses their
order. So lines are read from any splits, and counting quotes tells which of them belong together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.sources.scratch import saved

DAMAGED = "damaged_record"
_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": DAMAGED, "multiLine": "true", "quote": '"', "escape": '"', "maxCharsPerColumn": "-1"}


def _records(lines: DataFrame) -> DataFrame:
    """(row_number, record) from `lines` (file, block, line, text), where lines with an open quote go on in the next one.

    Quotes are counted within each block; how many came before it follows from one row for each block. Only
    records of several lines are put together, all others stay where they are.
    """
    order = Window.partitionBy("file", "block").orderBy("line")
    quotes = F.length("text") - F.length(F.replace("text", F.lit('"'), F.lit("")))
    odd = lines.withColumn("odd", (quotes % 2).cast("int"))
    parity = saved(odd.withColumn("before", (F.sum("odd").over(order) - F.col("odd")) % 2))
    # A block starts inside a quoted field if the blocks before it hold an odd number of quotes.
    blocks = parity.groupBy("file", "block").agg((F.sum("odd") % 2).alias("odd"), F.count_if(F.col("before") == 0).alias("even_lines"),
                                                F.count_if(F.col("before") == 1).alias("odd_lines"))
    earlier = lambda column, *by: F.coalesce(F.sum(column).over(Window.partitionBy(*by).orderBy("file", "block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    opened = blocks.withColumn("opened", (earlier("odd", "file") % 2).cast("int"))
    starts = F.when(F.col("opened") == 0, F.col("even_lines")).otherwise(F.col("odd_lines"))
    placed = opened.withColumn("starts", starts).select("file", "block", "opened", earlier("starts").alias("records_before"))
    inside = (F.col("before") + F.col("opened")) % 2
    numbered = parity.join(placed, ["file", "block"]).withColumn("inside", inside).withColumn(
        "row_number", F.col("records_before") + F.sum(1 - F.col("inside")).over(order))
    whole = (F.col("inside") == 0) & (F.col("odd") == 0)
    torn = numbered.where(~whole).groupBy("row_number").agg(F.sort_array(F.collect_list(F.struct("file", "block", "line", "text"))).alias("lines"))
    return numbered.where(whole).select("row_number", F.col("text").alias("record")).unionByName(
        torn.select("row_number", F.array_join("lines.text", "\n").alias("record")))


def read_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """All records of a CSV file, or of the files in a folder in the order of their names: `columns` as text, row_number and `DAMAGED`.

    Every file has a header. row_number counts all records from 1. A record whose number of fields differs
    from `columns` stands whole in the column `DAMAGED`, which is null for all others. Empty fields are null; everything else comes
    back as it was written. Quotes inside quoted fields are doubled.
    """
    text = spark.read.option("lineSep", "\n").text(path)
    lines = text.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                        F.monotonically_increasing_id().alias("line"), F.col("value").alias("text"))
    first = F.min("line").over(Window.partitionBy("file", "block"))
    records = _records(lines.withColumn("first", first).where("block > 0 or line > first").drop("first"))
    schema = ", ".join(f"`{c}` string" for c in [*columns, DAMAGED])
    parsed = records.select("row_number", F.from_csv(F.regexp_replace("record", "\r$", ""), F.lit(schema), _OPTIONS).alias("fields"))
    return parsed.select("fields.*", "row_number")

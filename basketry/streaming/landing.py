"""Landing files of a raw extract, appended to a table exactly once."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.functions.text import trim_all

LOAD = "load"  # partition column: which call took a row in


def ingest_files(spark: SparkSession, schema: T.StructType, key: str, landing: str, landed: str, checkpoint: str,
                 max_files_per_trigger: int = 8, fmt: str = "parquet", load: int | None = None) -> None:
    """Append every landing file not yet ingested to `landed`, with `key` trimmed; returns when all are in.

    `checkpoint` keeps the stream's progress; run again with the same folders to
    pick up files that landed since. With a number for `load`, the rows taken in now are kept in a partition of that number.
    """
    stream = (spark.readStream.schema(schema).format(fmt)
              .option("maxFilesPerTrigger", max_files_per_trigger)
              .option("recursiveFileLookup", "true").load(landing))
    rows = stream.withColumn(key, trim_all(F.col(key)))
    writer = rows.writeStream if load is None else rows.withColumn(LOAD, F.lit(load)).writeStream.partitionBy(LOAD)
    query = (writer.format("parquet").option("path", landed)
             .option("checkpointLocation", checkpoint).outputMode("append")
             .trigger(availableNow=True).start())
    query.awaitTermination()

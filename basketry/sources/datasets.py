"""Writing result datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_dataset(df: DataFrame, path: str, fmt: str = "parquet", sort_by: list[str] | None = None) -> None:
    """Write `df` to `path`, replacing what is there, so a rerun gives the same files.

    Rows are ordered within each file by `sort_by` (a global order is a
    presentation matter and would cost a range shuffle). Dates are written as
    `yyyy-MM-dd` in text formats.
    """
    if sort_by:
        df = df.sortWithinPartitions(*sort_by)
    writer = df.write.mode("overwrite")
    if fmt == "parquet":
        writer.parquet(path)
    elif fmt == "csv":
        writer.option("header", True).option("dateFormat", "yyyy-MM-dd").csv(path)
    elif fmt == "json":
        writer.option("dateFormat", "yyyy-MM-dd").json(path)
    else:
        raise ValueError(f"unsupported dataset format {fmt!r}")

"""Lenient parsing of text columns: anything that does not parse becomes null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DATE = "yyyy-MM-dd"


def parse_decimal(c: Column, precision: int = 38, scale: int = 10) -> Column:
    """Numeric text as an exact decimal, else null. Keeps `2.675` exactly so that
    later half-even rounding acts on the written value, not on a binary double."""
    return c.try_cast(f"decimal({precision},{scale})")


def parse_date(c: Column) -> Column:
    """A real calendar date written `yyyy-MM-dd`, else null (`2024-02-30` is null)."""
    return F.try_to_date(c, _ISO_DATE)


def parse_calendar_date(c: Column) -> Column:
    """Like `parse_date`, but month and day may have one digit (`2022-7-4`)."""
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"), c.try_cast("date"))

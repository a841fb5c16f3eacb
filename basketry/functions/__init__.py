"""Column expressions used across the jobs. All are built-in Spark SQL functions."""

from basketry.functions.text import missing_to_null, title_form, trim_all
from basketry.functions.parse import parse_calendar_date, parse_date, parse_decimal
from basketry.functions.money import cents, exact, money, ratio, round2

__all__ = [
    "missing_to_null", "title_form", "trim_all",
    "parse_calendar_date", "parse_date", "parse_decimal",
    "cents", "exact", "money", "ratio", "round2",
]

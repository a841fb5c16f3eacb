"""Missing tokens and the title form."""

from __future__ import annotations

from pyspark.sql import functions as F

from basketry.functions.parse import parse_calendar_date
from basketry.functions.text import missing_to_null, title_form, trim_all


def test_title_form_cases(spark):
    cases = [
        ("o'rourke", "O'Rourke"), ("  non-binary  ", "Non-Binary"), ("PayPal", "Paypal"), ("UPI", "Upi"),
        ("buy now  pay later", "Buy Now Pay Later"), ("łódź   ørsted", "Łódź Ørsted"), ("3rd street", "3Rd Street"),
        ("\tprefer not to say\n", "Prefer Not To Say"), ("", ""), (None, None),
    ]
    df = spark.createDataFrame(cases, "x string, want string")
    got = df.select(title_form(F.col("x")).alias("got"), "want").collect()
    assert [r.got for r in got] == [r.want for r in got]


def test_missing_tokens(spark):
    values = ["", "NA", "N/A", "n/a", "null", "NULL", "nan", "NaN", "None", " NA", "na", "x", None]
    df = spark.createDataFrame([(v,) for v in values], "x string")
    got = [r.y for r in df.select(missing_to_null(F.col("x")).alias("y")).collect()]
    assert got == [None] * 9 + [" NA", "na", "x", None]


def test_trim_takes_every_kind_of_white_space(spark):
    spaces = "\t\n\v\f\r \x85\xa0      　"
    cases = [(spaces + "a b" + spaces, "a b"), ("​a\x1c", "​a\x1c"), (spaces, ""), (None, None)]
    got = spark.createDataFrame(cases, "x string, want string").select(trim_all(F.col("x")).alias("got"), "want").collect()
    assert [r.got for r in got] == [r.want for r in got]


def test_calendar_dates(spark):
    cases = [("2022-7-4", "2022-07-04"), ("2024-02-29", "2024-02-29"), ("2023-02-29", None), ("2024-02-01\n", None), ("2024-13-01", None), (None, None)]
    got = spark.createDataFrame(cases, "x string, want string").select(parse_calendar_date(F.col("x")).cast("string").alias("got"), "want").collect()
    assert [r.got for r in got] == [r.want for r in got]

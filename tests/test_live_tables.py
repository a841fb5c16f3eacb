"""Live tables: any landing order, any batch size and any number of calls give the same result. Rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from basketry.sources.extracts import CUSTOMER_CHANGES_SCHEMA
from basketry.streaming import daily_sales
from basketry.streaming.daily_sales import live_daily_sales
from basketry.streaming.place_history import customer_place_history, order_places, place_history
from tests.fixtures import item, order, raw

LANDED = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)


def test_daily_sales_follow_late_and_corrected_rows(spark, tmp_path):
    folder = lambda name: str(tmp_path / name)
    land = lambda table, rows, part: raw(spark, table, rows).coalesce(1).write.parquet(f"{folder(table)}/{part}")
    call = lambda: {str(r.order_date): (r.orders, r.units_sold, r.revenue) for r in live_daily_sales(
        spark, folder("orders"), folder("order_items"), folder("out"), max_files_per_trigger=1).collect()}
    land("orders", [order("O1", "C1", "2025-02-01", "Returned", ingest_seq=9), order("O2", "C9", "2025-02-01"), order("O3", "C1", "2025-02-30")], "a")
    land("order_items", [item("I1", "O1", "A", "2"), item("I2", "O2", "Z", "1", "10.00", "0.125"), item("I3", "O3", "A")], "a")
    assert call() == {"2025-02-01": (1, 1, 8.8)}  # the discount is rounded to 0.12
    land("orders", [order(" O1", "C1", "2025-02-02", "Completed", ingest_seq=1)], "b")  # lands late, but was first
    land("order_items", [item("I2", "O2", "Z", "1", "10.00", "0.125", ingest_seq=2), item("I4", "O2 ", "A", "3", "1.00")], "b")
    want = {"2025-02-02": (1, 2, 20.0), "2025-02-01": (1, 4, 11.8)}
    assert call() == want
    assert call() == want
    land("orders", [order("O5", "C1", "2025-02-03")], "c")
    land("order_items", [item("I1", "O5", "A", "2", ingest_seq=0), item("I5", "O5", "A")], "c")  # I1 moves to another order
    assert call() == {"2025-02-01": (1, 4, 11.8), "2025-02-03": (1, 3, 30.0)}
    written = spark.read.parquet(folder("out/daily_sales")).groupBy("load").agg(F.sort_array(F.collect_list(F.col("order_date").cast("string"))))
    assert dict(written.collect()) == {1: ["2025-02-01"], 2: ["2025-02-01", "2025-02-02"], 3: ["2025-02-02", "2025-02-03"]}


def test_daily_sales_after_a_stop(spark, tmp_path, monkeypatch):
    folder = lambda name: str(tmp_path / name)
    call = lambda: live_daily_sales(spark, folder("orders"), folder("items"), folder("out")).collect()
    land = lambda table, rows, part: raw(spark, table, rows).coalesce(1).write.parquet(f"{folder(part)}/{table}{len(rows)}")
    land("orders", [order("O1", "C1", "2025-02-01")], "orders")
    land("order_items", [item("I1", "O1", "A", "2")], "items")
    before = call()
    land("order_items", [item("I2", "O1", "A", "3"), item("I3", "O1", "A", "4")], "items")
    with monkeypatch.context() as broken:
        broken.setattr(daily_sales, "sales_changes", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            call()
    assert daily_sales.read_daily_sales(spark, folder("out")).collect() == before
    land("orders", [order("O2", "C1", "2025-02-01"), order("O3", "C1", "2025-02-01"), order("O1", "C1", "2025-02-01", ingest_seq=9)], "orders")
    assert [tuple(r)[1:] for r in call()] == [(1, 9, 90.0)]


def test_place_history(spark, tmp_path):
    customers = spark.createDataFrame([("C1", "Norway", "Oslo", "Oslo"), ("C2", "France", "Rhone", "Lyon")],
                                      "customer_id string, country string, state string, city string")
    rows = [("C1", "bergen", "vestland", "norway", "2024-05-01", 4), (" C1", "oslo", "oslo", "norway", "2023-01-01", 5),
            ("C1", "paris", "paris", "france", "2024-05-01", 3), ("C1", None, "vestland", "norway", "2025-01-01", 6),
            ("C1", "Bergen", "Vestland", "Norway", "2024-06-01", 7), ("C7", "rome", "lazio", "italy", "2024-01-01", 8),
            ("C2", "nice", "paca", "france", "2024-02-30", 9), ("C2", "nice", "paca", "france", "2024-2-3", 10)]
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    for part, some in enumerate((rows[3:], rows[:3])):
        spark.createDataFrame([(*r, LANDED) for r in some], CUSTOMER_CHANGES_SCHEMA).coalesce(1).write.parquet(f"{landing}/{part}")
        got = customer_place_history(spark, customers, landing, out, max_files_per_trigger=1)
    day = dt.date
    assert {tuple(r) for r in got.collect()} == {
        ("C1", "Norway", "Oslo", "Oslo", None, day(2024, 5, 1), False),
        ("C1", "Norway", "Vestland", "Bergen", day(2024, 5, 1), day(2025, 1, 1), False),
        ("C1", "Norway", "Vestland", "Unknown", day(2025, 1, 1), None, True),
        ("C2", "France", "Rhone", "Lyon", None, None, True)}
    kept = {(r.ingest_seq, r.reason) for r in spark.read.parquet(f"{out}/quarantine").collect()}
    assert kept == {(8, "unknown customer"), (9, "no valid date"), (10, "no valid date")}


def test_orders_have_the_place_of_their_day(spark):
    day = dt.date
    customers = spark.createDataFrame([("C1", "Norway", "Oslo", "Oslo"), ("C2", "France", "Rhone", "Lyon")],
                                      "customer_id string, country string, state string, city string")
    moves = spark.createDataFrame([("C1", "Paris", "Paris", "France", day(2024, 5, 1), 1, None), ("C1", "Oslo", "Oslo", "Norway", day(2024, 7, 1), 2, None)],
                                  "customer_id string, city string, state string, country string, valid_from date, ingest_seq long, reason string")
    orders = spark.createDataFrame([(f"O{k}", c, day(2024, *d), "Completed", 1.0) for k, (c, d) in enumerate(
        [("C1", (4, 30)), ("C1", (5, 1)), ("C1", (7, 1)), ("C2", (5, 1))])], "order_id string, customer_id string, order_date date, order_status string, total_amount double")
    got = {r.order_id: (r.city, r.lives_elsewhere_now) for r in order_places(orders, place_history(customers, moves)).collect()}
    assert got == {"O0": ("Oslo", False), "O1": ("Paris", True), "O2": ("Oslo", False), "O3": ("Lyon", False)}

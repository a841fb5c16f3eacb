"""Loads rewrite only the months they change, and leave the tables that a full cleaning gives. Rows are made up for the tests."""

import os

import pytest

from basketry.plans import refresh
from basketry.plans.shop import Shop
from tests.fixtures import customer, extracts, item, order, product

PEOPLE, THINGS = [customer("C1"), customer("C2")], [product("P1")]
ORDERS = [order("O1", "C1", "2025-01-05"), order("O2", "C1", "2025-02-05"), order("O3", "C2", None), order("O4", "C2", "2025-03-09")]
ITEMS = [item("I1", "O1", "P1"), item("I2", "O2", "P1"), item("I3", "O3", "P1"), item("I4", "O4", "P1")]
RETURNS = [{"return_id": "R1", "order_id": "O3", "return_date": "2025-03-01"}]
LATE_ORDERS = [order("O5", "C1", "2025-03-20"), order("O6", "C1", "2025-03-21"), order("O1", "C1", "2025-01-05", "Returned")]
LATE_ITEMS = [item("I5", "O5", "P1"), item("I6", "O6", "P1"), item("I7", "O4", "P1", "3")]


def first(spark):
    return Shop(spark, extracts(spark, PEOPLE, THINGS, ORDERS, ITEMS, RETURNS))


def second(spark):
    return Shop(spark, extracts(spark, PEOPLE, THINGS, ORDERS + LATE_ORDERS, ITEMS + LATE_ITEMS, RETURNS))


def files(out):
    return {os.path.join(d, f) for d, _, names in os.walk(out) for f in names if f.endswith(".parquet") and "/loads/" not in d}


def check(spark, shop, out):
    for name, want in refresh.by_month(shop.clean_tables()).items():
        assert sorted(map(tuple, spark.read.schema(want.schema).parquet(f"{out}/{name}").collect())) == sorted(map(tuple, want.collect()))


# The median order date, which O3 takes, moves from February to March; nothing is left in February but O2.
WANT = {("orders", "O3", "update", ("order_date", "shipment_date")), ("orders", "O4", "update", ("total_amount",)), ("orders", "O5", "insert", ()),
        ("orders", "O6", "insert", ()), ("order_items", "I5", "insert", ()), ("order_items", "I6", "insert", ()), ("order_items", "I7", "insert", ())}


def listed(changes):
    return {(r.table_name, r.key_value, r.change, tuple(r.changed_columns)) for r in changes.collect()}


def test_second_load(spark, tmp_path):
    out = str(tmp_path)
    assert {change for *_, change, _ in listed(refresh.refresh_clean_tables(first(spark), out, "a"))} == {"insert"}
    check(spark, first(spark), out)
    before = files(out)
    assert listed(refresh.refresh_clean_tables(second(spark), out, "b")) == WANT
    check(spark, second(spark), out)
    kept = before & files(out)
    assert any("orders/order_month=2025-01-01" in f for f in kept) and any("customers" in f for f in kept)
    assert not any("orders/order_month=2025-02-01" in f for f in kept)
    now = files(out)
    assert listed(refresh.refresh_clean_tables(second(spark), out, "c")) == set() and files(out) == now
    assert listed(refresh.refresh_clean_tables(second(spark), out, "b")) == WANT


@pytest.mark.parametrize("stop_at", ["orders", "order_items", "returns"])
def test_a_stopped_load_goes_on(spark, tmp_path, monkeypatch, stop_at):
    out, rewrite = str(tmp_path), refresh._rewrite
    refresh.refresh_clean_tables(first(spark), out, "a")

    def stopping(df, path, changes):
        if path.endswith(f"/{stop_at}"):
            raise InterruptedError
        rewrite(df, path, changes)

    monkeypatch.setattr(refresh, "_rewrite", stopping)
    with pytest.raises(InterruptedError):
        refresh.refresh_clean_tables(second(spark), out, "b")
    monkeypatch.undo()
    assert listed(refresh.refresh_clean_tables(second(spark), out, "b")) == WANT
    check(spark, second(spark), out)


def test_reports_read_only_their_months(spark, tmp_path):
    refresh.refresh_clean_tables(first(spark), str(tmp_path), "a")
    march = spark.read.parquet(f"{tmp_path}/order_items").where("order_month = date'2025-03-01'")
    assert "PartitionFilters: [isnotnull(order_month" in march._jdf.queryExecution().toString() and march.count() == 1


def test_months_come_from_stored_tables(spark, tmp_path, monkeypatch):
    plans, by_month = [], refresh.by_month
    monkeypatch.setattr(refresh, "by_month", lambda tables: plans.extend(df._jdf.queryExecution().optimizedPlan().toString() for df in tables.values()) or by_month(tables))
    refresh.refresh_clean_tables(first(spark), str(tmp_path), "a")
    assert len(plans) == 5 and not any("Join" in plan or "Window" in plan for plan in plans)

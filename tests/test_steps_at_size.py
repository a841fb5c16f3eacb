"""How the plans of shared steps treat large tables, beside what the steps return."""

from __future__ import annotations

import re

from basketry.operators import kpi, products
from basketry.operators.cleaning import keep_first, orders_of_known_customers
from basketry.plans import jobs
from basketry.plans.shop import Shop
from basketry.sources.extracts import RAW_SCHEMAS


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_first_rows_are_kept_without_sorting_the_input_splits(spark):
    rows = spark.range(12).selectExpr("if(id % 4 = 3, null, cast(id % 4 as string)) AS key", "20 - id AS ingest_seq", "id")
    first = keep_first(rows, "key")
    assert {r.key: r.id for r in first.collect()} == {"0": 8, "1": 9, "2": 10, None: 11} and first.count() == 4
    assert _plan(keep_first(rows, "key")).count("Sort ") == 1


def test_one_of_equal_rows_is_kept(spark):
    assert keep_first(spark.range(6).selectExpr("id % 2 AS key", "1 AS ingest_seq"), "key").count() == 2


def test_first_month_comes_with_the_months(spark):
    orders = spark.range(6).selectExpr("cast(id % 2 as string) AS customer_id", "add_months(date'2025-01-01', int(id)) AS order_month", "1.5D AS total_amount")
    months = kpi.customer_months(orders)
    assert {(r.customer_id, r.cohort_month.month, r.order_month.month) for r in months.collect()} == {
        ("0", 1, 1), ("0", 1, 3), ("0", 1, 5), ("1", 2, 2), ("1", 2, 4), ("1", 2, 6)}
    assert "Join" not in _plan(kpi.customer_months(orders))


def test_orders_pass_the_known_customers_unsorted(spark):
    orders = spark.range(8).selectExpr("id AS order_id", "if(id = 7, null, if(id < 5, 'shared', string(id))) AS customer_id")
    known = orders_of_known_customers(orders, spark.createDataFrame([("shared",), ("shared",), ("5",), (None,)], "customer_id string"))
    assert sorted(r.order_id for r in known.collect()) == [0, 1, 2, 3, 4, 5]
    plan = _plan(orders_of_known_customers(orders, orders))
    assert "ShuffledHashJoin" in plan and "Sort " not in plan


def _empty_shop(spark):
    return Shop(spark, {name: spark.createDataFrame([], schema) for name, schema in RAW_SCHEMAS.items()})


def test_orders_and_lines_are_spread_over_all_parts(spark):
    plan = _plan(_empty_shop(spark).orders)
    for key in ("order_item_id", "order_id"):
        assert re.search(rf"hashpartitioning\({key}#\d+, 8\), REPARTITION_BY_NUM", plan)


def test_categories_of_orders_are_found_once_for_return_reasons(spark):
    lines = spark.createDataFrame([("O1", "Toys", "Completed"), ("O1", "Toys", "Completed"), ("O2", "Toys", "Cancelled"), ("O2", None, "Cancelled")],
                                  "order_id string, category string, order_status string")
    returns = spark.createDataFrame([("R1", "O1", "Late"), ("R2", "O1", "Late"), ("R3", "O2", "Late")], "return_id string, order_id string, return_reason string")
    found = products.return_reasons(returns, lines)
    assert {tuple(r) for r in found.collect()} == {("Late", "Toys", 3, 2, 1.0, 1.0), ("Late", None, 1, 1, 1.0, None)}
    assert "Join" not in _plan(found)


def test_discounts_are_put_in_buckets_after_the_joins(spark):
    plan = _plan(products.discount_analysis(_empty_shop(spark).valid_lines))
    assert not re.search("Filter .*discount", plan)


def test_a_table_is_computed_once_to_be_sorted(spark, tmp_path):
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    written = jobs._write_read(spark, spark.range(100).mapInPandas(counted, "id long"), str(tmp_path / "sorted"), ["id"])
    assert written.count() == 100 and seen.value == 100

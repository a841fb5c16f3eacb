"""Distributed positions and ranks against brute force on small made-up data."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from basketry.operators.ranking import ntile, quintile_scores, rows_at, with_dense_rank_desc, with_position


def _values(n, seed=7, distinct=5):
    rnd = random.Random(seed)
    return [(f"K{i:05d}", rnd.randrange(distinct)) for i in range(n)]


def test_position_equals_row_number(spark):
    df = spark.createDataFrame(_values(3000, distinct=40), "key string, v int")
    got = with_position(df, [F.col("v"), F.col("key")], "pos", num_partitions=7)
    want = df.withColumn("pos", F.row_number().over(Window.orderBy("v", "key")))
    assert sorted(got.collect()) == sorted(want.collect())


def test_position_with_one_hot_value(spark):
    # a third of the rows share one value; positions still run 1..n without gaps
    rows = [(f"K{i:05d}", 0 if i % 3 == 0 else i) for i in range(900)]
    df = spark.createDataFrame(rows, "key string, v int")
    pos = sorted(r.pos for r in with_position(df, [F.col("v"), F.col("key")], "pos", num_partitions=5).collect())
    assert pos == list(range(1, 901))


def test_dense_rank(spark):
    df = spark.createDataFrame(_values(500, distinct=17), "key string, v int")
    got = with_dense_rank_desc(df, "v", "r").select("key", "v", "r")
    want = df.withColumn("r", F.dense_rank().over(Window.orderBy(F.col("v").desc())))
    assert sorted(got.collect()) == sorted(want.collect())


def _qcut_scores(n):
    """pandas qcut(rank(method='first'), 5) labels 1..5, written out by bin edges."""
    if n == 1:
        return [3]
    edges = [1 + k * (n - 1) / 5 for k in range(6)]
    out = []
    for rn in range(1, n + 1):
        k = next(k for k in range(1, 6) if rn <= edges[k] + 1e-12)
        out.append(k)
    return out


@pytest.mark.parametrize("n", [1, 2, 3, 4, 6, 7, 11, 1001])
def test_quintile_matches_equal_frequency_bins(spark, n):
    # values repeat, so the key decides within them
    df = spark.range(1, n + 1).select((F.col("id") / 4).cast("int").alias("v"), F.format_string("K%05d", "id").alias("key"))
    got = [r.q for r in df.select("v", "key", quintile_scores(df, "v", "key").alias("q")).orderBy("v", "key").collect()]
    assert got == _qcut_scores(n)
    assert max(got.count(k) for k in set(got)) <= math.ceil(n / 5) + 1


@pytest.mark.parametrize("distinct", [1, 3, 40, 100_000])
def test_rows_at_positions_without_a_sort(spark, distinct):
    rows = [(v, k) for k, v in _values(4000, distinct=distinct)]
    df = spark.createDataFrame(rows, "v int, key string").repartition(5)
    positions = [1, 2, 777, 2000, 2001, 3999, 4000, 777]
    for few in (50, 400, 10_000):
        assert rows_at(df, "v", "key", positions, few) == [sorted(rows)[p - 1] for p in positions]


@pytest.mark.parametrize("n", [1, 3, 10, 23, 100])
def test_ntile_matches_sql(spark, n):
    df = spark.range(1, n + 1).select(F.col("id").alias("pos"), F.lit(n).cast("bigint").alias("n"))
    got = df.select("pos", ntile(F.col("pos"), F.col("n"), 10).alias("t"))
    want = df.select("pos", F.ntile(10).over(Window.orderBy("pos")).alias("t"))
    assert sorted(got.collect()) == sorted(want.collect())

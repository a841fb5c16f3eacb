"""Ranks over all customers or products without a single-partition window.

A window with no PARTITION BY moves every row into one task. Here the rows are
range-partitioned on the sort key, sorted inside each partition and written with
their partition and place to the session's shared folder. Each partition's row
count then gives its starting offset: position = offset + place. The offsets
table has one row per partition, a size set by configuration, not data, so it is
broadcast.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.sources.scratch import saved

_ID_SHIFT = 1 << 33  # monotonically_increasing_id = partition index << 33 | record number


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _placed(df: DataFrame, order: list[Column], num_partitions: int | None) -> DataFrame:
    """`df` dealt by ranges of `order` and sorted, with its partition and 0-based place there as columns."""
    dealt = df.repartitionByRange(num_partitions or _partitions(df), *order).sortWithinPartitions(*order)
    part = F.spark_partition_id()
    return dealt.select("*", part.alias("_part"), (
        F.monotonically_increasing_id() - part.cast("bigint") * F.lit(_ID_SHIFT)).alias("_local"))


def _with_offsets(placed: DataFrame, name: str) -> DataFrame:
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return (placed.join(F.broadcast(offsets), "_part", "inner")
            .withColumn(name, F.col("_offset") + F.col("_local") + F.lit(1))
            .drop("_part", "_local", "_offset"))


def with_position(df: DataFrame, order: list[Column], name: str = "position",
                  num_partitions: int | None = None) -> DataFrame:
    """Add the 1-based position of every row in the total order `order`.

    `order` must be unique over the rows (add the primary key as the last term).
    """
    return _with_offsets(saved(_placed(df, order, num_partitions)), name)


def _until(value: str, key: str, row: tuple | None) -> Column:
    """Whether a row comes no later than `row` in the order (value, key); nothing comes before None."""
    if row is None:
        return F.lit(False)
    return (F.col(value) < F.lit(row[0])) | ((F.col(value) == F.lit(row[0])) & (F.col(key) <= F.lit(row[1])))


def rows_at(df: DataFrame, value: str, key: str, positions: list[int], few: int = 50_000) -> list[tuple]:
    """(`value`, `key`) of the rows at some 1-based `positions` of the order of both, which must be unique.

    Nothing is sorted as a whole. Each position lies in a range of rows, at first all. Samples propose narrower ranges, and
    counting shows in which of them it lies, until the ranges hold so `few` rows that these are fetched.
    """
    ranges = {p: (None, None, 0, None) for p in set(positions)}  # after one row, until another, rows before, rows inside
    inside = lambda after, until: (F.lit(True) if until is None else _until(value, key, until)) & ~_until(value, key, after)
    size = df.count()
    for attempt in count():
        within = F.lit(False)
        for after, until, *_ in ranges.values():
            within |= inside(after, until)
        held = sum(size if n is None else n for *_, n in set(ranges.values()))
        rows = df.select(value, key).where(within)
        if held <= few:
            found = sorted(tuple(r) for r in rows.collect())
            out = {p: [r for r in found if after is None or r > after][p - before - 1] for p, (after, _, before, _) in ranges.items()}
            return [out[p] for p in positions]
        sample = sorted(tuple(r) for r in rows.sample(fraction=few / 2 / held, seed=attempt).collect())
        cuts = {}
        for p, (after, until, before, n) in ranges.items():
            own = [r for r in sample if (after is None or r > after) and (until is None or r <= until)]
            place, spread = (p - before) / (n or size) * len(own), 3 * len(own)**0.5
            cuts[p] = [own[k] for k in (int(place - spread), int(place), int(place + spread)) if 0 <= k < len(own)]
        rows_until = {cut: None for found in cuts.values() for cut in found}
        if rows_until:
            counts = df.agg(*[F.count_if(_until(value, key, cut)) for cut in rows_until]).first()
            rows_until = dict(zip(rows_until, counts))
        for p, (after, until, before, n) in ranges.items():
            end = before + (n or size)
            for cut in cuts[p]:
                if rows_until[cut] < p:
                    after, before = max(after or cut, cut), max(before, rows_until[cut])
                else:
                    until, end = min(until or cut, cut), min(end, rows_until[cut])
            ranges[p] = after, until, before, end - before


def with_dense_rank_desc(df: DataFrame, value: str, name: str) -> DataFrame:
    """Add the dense rank of `value` (1 = largest, never negative) over all rows.

    Distinct positive values are ranked with `with_position` and joined back on the
    value. Rows with value 0, often very many, share the rank after them without a join.
    """
    df = saved(df)
    ranks = with_position(df.where(F.col(value) > 0).select(value).distinct(), [F.col(value).desc()], name)
    last = ranks.count() + 1
    return df.join(ranks, value, "inner").select(*df.columns, name).unionByName(
        df.where(F.col(value) == 0).withColumn(name, F.lit(last).cast("bigint")))


def quintile_scores(df: DataFrame, value: str, key: str) -> Column:
    """Score 1..5 of every row of `df` by its position among all n rows in the order (`value`, `key`):
    max(1, ceil(5 (position - 1) / (n - 1))), or 3 for a single row.

    A score ends at a known position, so the four rows at these positions decide all scores.
    """
    n = df.count()
    if n < 2:
        return F.lit(3)
    score = F.lit(1)
    for end in rows_at(df, value, key, [s * (n - 1) // 5 + 1 for s in range(1, 5)]):
        score = score + (~_until(value, key, end)).cast("int")
    return score


def ntile(position: Column, n: Column, buckets: int) -> Column:
    """NTILE(buckets) from a 1-based position among n rows: the first n mod buckets
    buckets hold one row more than the others."""
    size = F.floor(n / buckets)
    rem = n - size * buckets
    big = rem * (size + 1)
    return F.when(position <= big, F.floor((position - 1) / (size + 1)) + 1).otherwise(
        rem + F.floor(F.try_divide(position - 1 - big, size)) + 1).cast("int")

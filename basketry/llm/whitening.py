"""Whitened embeddings: uncorrelated components of equal variance, the strongest first."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.bidiagonal import right_singular
from basketry.sources.scratch import saved

COMPONENTS = 16
STEPS = 64  # steps per unit to which entries are rounded down
OFFSET = 1_000_000  # keeps steps positive
_MERGED = 16  # triangles that a task, or the driver, puts together
_LEAST = 1e-10  # a direction that spreads less than this share of the widest is taken for constant


@dataclass
class Whitening:
    """What was learned from `n` different vectors: the sum of each entry, and the directions (columns) that whiten."""

    n: int
    sums: list[int]
    directions: np.ndarray
    explained: list[float]
    identity_error: float = 0.0


def in_steps(vector: Column) -> Column:
    """A vector as whole steps, so that sums are exact; null if it is null or holds null or non-finite entries."""
    entries = F.transform(vector, lambda c: c.cast("double"))
    finite = F.forall(entries, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(entries, lambda c: F.floor(c * STEPS) + OFFSET))


def _matrices(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[np.ndarray]:
    for batch in batches:
        if batch.num_rows:
            yield batch.column(0).flatten().to_numpy().reshape(-1, size)


def _added_up(steps: DataFrame, size: int, part: Callable[[np.ndarray], np.ndarray], kind: str) -> list:
    """Sum of `part` (a row of numbers of type `kind` for a matrix of vectors) over all of `steps`."""
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _matrices(batches, size):
            yield pa.RecordBatch.from_arrays([pa.array([part(rows)])], ["part"])

    places = steps.mapInArrow(summed, f"part array<{kind}>").select(F.posexplode("part"))
    return [row[1] for row in places.groupBy("pos").agg(F.sum("col")).orderBy("pos").collect()]


def _triangle(steps: DataFrame, size: int, n: int, sums: np.ndarray) -> np.ndarray:
    """The triangular factor of all centred vectors, as if they were one tall matrix: per block of rows, then of the blocks' factors."""
    def reduced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factor = np.zeros((0, size))
        for rows in _matrices(batches, size):
            factor = np.linalg.qr(np.vstack([factor, (n * rows - sums) / n]), mode="r")
        if len(factor):
            yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()]), pa.array([factor.ravel()])], ["part", "factor"])

    def stacked(factors: pd.Series) -> np.ndarray:
        return np.linalg.qr(np.concatenate([np.asarray(f) for f in factors]).reshape(-1, size), mode="r")

    def merged(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"part": [key[0]], "factor": [stacked(group["factor"]).ravel()]})

    schema = "part long, factor array<double>"
    factors = saved(steps.mapInArrow(reduced, schema))
    while (count := factors.count()) > _MERGED:
        group = F.col("part") % -(-count // _MERGED)
        factors = saved(factors.groupBy(group.alias("part")).applyInPandas(merged, schema))
    top = stacked(factors.toPandas()["factor"])
    return np.vstack([top, np.zeros((size - len(top), size))])


def fit(vectors: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> Whitening:
    """Learn from every different vector once, so that copies don't pull the directions towards them.

    Vectors that are null or hold null or non-finite entries don't count, nor do those with another number of entries than
    most. Where nothing varies there are no directions.
    """
    steps = vectors.select(in_steps(F.col(column)).alias("steps")).where("size(steps) > 0").distinct()
    size = steps.agg(F.mode(F.size("steps"), True)).first()[0]
    if size is None:
        return Whitening(0, [], np.zeros((0, 0)), [])
    steps = saved(steps.where(F.size("steps") == size))
    n = steps.count()
    sums = np.array(_added_up(steps, size, lambda rows: rows.sum(axis=0), "long"))
    spread, right = right_singular(_triangle(steps, size, n, sums), components)
    varying = spread[:components] > _LEAST * max(spread[0], 1e-300)
    variances = spread**2 / n
    directions = right[:, varying] / np.sqrt(variances[:components][varying])
    learned = Whitening(n, sums.tolist(), directions, (variances[:components][varying] / max(variances.sum(), 1e-300)).tolist())
    if count := int(varying.sum()):
        def products(rows: np.ndarray) -> np.ndarray:
            white = _whitened(rows, learned)
            return (white.T @ white).ravel()

        covariance = np.reshape(_added_up(steps, size, products, "double"), (count, count)) / n
        learned.identity_error = float(np.abs(covariance - np.eye(count)).max())
    return learned


def _whitened(steps: np.ndarray, learned: Whitening) -> np.ndarray:
    return (learned.n * steps - np.array(learned.sums)) / learned.n @ learned.directions


def whiten(vectors: DataFrame, learned: Whitening, id_col: str = "vec_id", column: str = "embedding") -> DataFrame:
    """(`id_col`, component, whitened, deviation) for every vector with as many entries as those learned from, copies included.

    `deviation` is the exact squared distance from the mean, in steps times the number of vectors learned from.
    """
    @F.pandas_udf("deviation decimal(38,0), whitened array<double>")
    def measured(steps: pd.Series) -> pd.DataFrame:
        rows = np.stack(steps) if len(steps) else np.zeros((0, len(learned.sums)), int)
        away = learned.n * rows - np.array(learned.sums)
        if np.abs(away).max(initial=0) > 2**31 // len(learned.sums):  # squares may not fit into 64 bits
            away = away.astype(object)
        return pd.DataFrame({"deviation": [Decimal(int(d)) for d in (away * away).sum(axis=1)], "whitened": list(_whitened(rows, learned))})

    usable = vectors.select(F.col(id_col), in_steps(F.col(column)).alias("steps")).where(
        (F.size("steps") == len(learned.sums)) & (F.size("steps") > 0))
    return usable.select(id_col, measured("steps").alias("m")).select(id_col, "m.deviation", F.posexplode("m.whitened").alias("place", "whitened")).select(
        id_col, (F.col("place") + 1).alias("component"), "whitened", "deviation")


def whitened_report(vectors: DataFrame) -> DataFrame:
    """The strongest components of every usable vector, with the share of variance that each explains and the largest deviation of
    their covariances from those of uncorrelated components."""
    learned = fit(vectors)
    shares = F.lit(learned.explained) if learned.explained else F.array().cast("array<double>")
    return whiten(vectors, learned).select(
        "vec_id", "component", F.lit(learned.n).cast("long").alias("n"), F.col("deviation").cast("long").alias("deviation"), "whitened",
        F.element_at(shares, F.col("component")).alias("explained"), F.lit(learned.identity_error).alias("identity_error"))

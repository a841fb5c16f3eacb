"""Near-duplicate embeddings by randomly rotated binary codes, with exact cosines where the codes can't decide."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.components import connected_components
from basketry.sources.scratch import saved

COSINE = 0.93
SQUARE = 8  # blocks along each side of a square whose pairs are compared together
BLOCK = 2048  # vectors of one label that a task compares with as many others
SIGMAS = 6.0  # width of the confidence bounds; a link is missed with a chance of about one in a billion


def rotation(dimensions: int) -> np.ndarray:
    """The same random rotation on every machine."""
    q, r = np.linalg.qr(np.random.default_rng(dimensions).standard_normal((dimensions, dimensions)))
    return q * np.sign(np.diag(r))


def encode(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bits of rotated unit vectors, and for each the inner product of the vector with its own code."""
    turned = unit @ rotation(unit.shape[1])
    return np.packbits(turned > 0, axis=1), np.abs(turned).sum(axis=1) / np.sqrt(unit.shape[1])


def close_pairs(left: np.ndarray, right: np.ndarray, bits: np.ndarray, factor: np.ndarray, cosine: float) -> np.ndarray:
    """Matrix of the pairs with at least `cosine` between unit vectors; `bits` and `factor` encode the left ones.

    The inner product of a code and a rotated vector, divided by the factor, estimates the
    cosine without bias. Its error shrinks with the angle, so a pair whose estimate lies
    further below `cosine` than the error at `cosine` can be is ruled out. All others are computed exactly.
    """
    size = left.shape[1]
    signs = (2.0 * np.unpackbits(bits, axis=1, count=size) - 1).astype(np.float32) / np.sqrt(size)
    estimate = (signs / factor[:, None].astype(np.float32)) @ (right @ rotation(size)).astype(np.float32).T
    error = SIGMAS * np.sqrt((1 - cosine**2) * np.maximum(1 - factor**2, 0) / max(size - 1, 1)) / factor
    open_pairs = estimate >= (cosine - error - 1e-5)[:, None].astype(np.float32)
    rows, columns = np.flatnonzero(open_pairs.any(axis=1)), np.flatnonzero(open_pairs.any(axis=0))
    close = np.zeros(open_pairs.shape, bool)
    if len(rows):
        close[np.ix_(rows, columns)] = left[rows] @ right[columns].T >= cosine
    return close & open_pairs


def spanning_links(close: np.ndarray) -> list[tuple[int, int]]:
    """(row, column) pairs of `close` that connect all rows and columns that it connects; fewer than both together."""
    found, rows, columns = [], close.any(axis=1), close.any(axis=0)
    for first in np.flatnonzero(rows):
        reached = [(True, first)] if rows[first] else []
        rows[first] = False
        while reached:
            is_row, at = reached.pop()
            waiting = columns if is_row else rows
            new = np.flatnonzero((close[at] if is_row else close[:, at]) & waiting)
            waiting[new] = False
            found += [(at, k) if is_row else (k, at) for k in new]
            reached += [(not is_row, k) for k in new]
    return found


def _encoded(embeddings: pd.Series) -> pd.DataFrame:
    """Unit vector and code; nulls for a vector that has no direction."""
    rows = []
    for vector in embeddings:
        v = np.array([] if vector is None else vector, dtype=np.float64)  # null components become NaN
        with np.errstate(all="ignore"):
            v = v / np.abs(v).max() if len(v) and np.isfinite(v).all() and v.any() else v[:0]
        if not len(v):
            rows.append((None, None, None))
            continue
        unit = (v / np.linalg.norm(v))[None]
        bits, factor = encode(unit)
        rows.append((unit.tobytes(), bits.tobytes(), factor[0]))
    return pd.DataFrame(rows, columns=["unit", "bits", "factor"])


def _compared(cosine: float):
    """Function of a square of blocks of encoded vectors: how many links its vectors have there, and links that connect them.

    The square holds the pairs of one block from band `low` and one from band `high` of `SQUARE` blocks each.
    """

    def matrix(parts, kind):
        return np.frombuffer(b"".join(parts), kind).reshape(len(parts), -1)

    def pairs(numbers: list[int], low: int, high: int) -> Iterator[tuple[int, int]]:
        for i, first in enumerate(numbers):
            yield from ((i, j) for j in range(i, len(numbers)) if (first // SQUARE, numbers[j] // SQUARE) == (low, high))

    @F.pandas_udf("counts array<struct<id:long,n:long>>, links array<struct<src:long,dst:long>>")
    def compared(low: pd.Series, high: pd.Series, numbers: pd.Series, ids: pd.Series, units: pd.Series, bits: pd.Series, factors: pd.Series) -> pd.DataFrame:
        out = []
        for a, b, blocks, names, *parts in zip(low, high, numbers, ids, units, bits, factors):
            vectors, codes = ([matrix(part, kind) for part in parts[k]] for k, kind in enumerate((np.float64, np.uint8)))
            totals, links = [np.zeros(len(part), np.int64) for part in names], []
            for i, j in pairs(list(blocks), a, b):
                close = close_pairs(vectors[i], vectors[j], codes[i], np.asarray(parts[2][i]), cosine)
                if i == j:
                    np.fill_diagonal(close, False)
                else:
                    totals[j] += close.sum(axis=0)
                totals[i] += close.sum(axis=1)
                links += [{"src": int(names[i][r]), "dst": int(names[j][c])} for r, c in spanning_links(close)]
            out.append(([{"id": int(v), "n": int(n)} for part, sums in zip(names, totals) for v, n in zip(part, sums) if n], links))
        return pd.DataFrame(out, columns=["counts", "links"])

    return compared


def near_duplicate_vectors(vectors: DataFrame, cosine: float = COSINE, block: int = BLOCK) -> DataFrame:
    """Links between vectors of equal label: (vec_id, n_links, component_id, kept).

    Vectors are linked when their cosine, in double precision, is at least `cosine`.
    n_links counts the other vectors linked directly, component_id is the smallest vec_id reachable,
    and one vector of each component is kept. A label's vectors are dealt into blocks of about `block`, and every two blocks are
    compared, `SQUARE` times `SQUARE` pairs in a row; a row returns counts and spanning forests, never its pairs.

    A vector that is null, zero, or holds null or non-finite components has no links, nor has one
    without a label or with another number of components. Rows with the same vec_id are one vector, the smallest
    by label and components, with a label if any has one. Rows without vec_id have no links and are kept.
    """
    encoded = F.pandas_udf(_encoded, "unit binary, bits binary, factor double")
    named = vectors.select("vec_id", "label", "embedding")
    single = named.where("vec_id is not null").groupBy("vec_id").agg(F.min(F.struct(F.col("label").isNull().alias("unlabelled"), "label", "embedding")).alias("v"))
    coded = saved(single.select("vec_id", F.col("v.label").alias("label"), F.size("v.embedding").alias("size"),
                                encoded(F.col("v.embedding")).alias("code")))
    usable = coded.where("label is not null and code.factor is not null").select("vec_id", "label", "size", "code.*")
    sizes = usable.groupBy("label", "size").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
    dealt = usable.join(sizes, ["label", "size"]).withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")))
    blocks = dealt.groupBy("label", "size", "block", F.ceil(F.col("blocks") / SQUARE).cast("int").alias("bands")).agg(
        F.sort_array(F.collect_list(F.struct("vec_id", "unit", "bits", "factor"))).alias("rows"))
    # A block goes to each square of its band, not to each pair, and squares are compared in a row each.
    band = F.floor(F.col("block") / SQUARE).cast("int")
    sent = blocks.select("label", "size", "block", "rows", F.explode(F.sequence(F.lit(0), F.col("bands") - 1)).alias("other")).select(
        "label", "size", F.least(band, "other").alias("low"), F.greatest(band, "other").alias("high"), F.struct("block", "rows").alias("part"))
    squares = sent.groupBy("label", "size", "low", "high").agg(F.sort_array(F.collect_list("part")).alias("parts"))
    field = lambda name: F.transform("parts", lambda part: part["rows"][name])
    found = saved(squares.select(_compared(cosine)(
        "low", "high", F.col("parts.block"), *(field(c) for c in ("vec_id", "unit", "bits", "factor"))).alias("found")))
    counts = found.select(F.explode("found.counts").alias("c")).groupBy(F.col("c.id").alias("vec_id")).agg(F.sum("c.n").alias("n"))
    roots = connected_components(found.select(F.explode("found.links").alias("l")).select("l.src", "l.dst"), "src", "dst")
    linked = (coded.select("vec_id").join(counts, "vec_id", "left")
              .join(roots.withColumnRenamed("node", "vec_id"), "vec_id", "left")
              .select("vec_id", F.coalesce("n", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id")))
    nameless = named.where("vec_id is null").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(nameless).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))

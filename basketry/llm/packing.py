"""Documents packed into token sequences of fixed length by hierarchical best fit."""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.tokenizer_files import byte_level_encoding
from basketry.sources.scratch import saved

SEQUENCE_TOKENS = 1024
END_ID = 2
ITEMS_PER_TASK = 250_000  # pieces or open sequences that one task fits together
FAN_IN = 8  # groups of open sequences that meet in the next round

def document_pieces(docs: DataFrame, tokenizer: str, tokens: int = SEQUENCE_TOKENS, end_id: int = END_ID,
                    id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """Token pieces of every document: (`id_col`, piece, start, length, ids_crc32[, ids]).

    A document is the ids of its text followed by `end_id`; a null text is empty. One of more
    than `tokens` ids is cut into pieces of `tokens`, the first of which takes the remainder.
    `tokenizer` is the path of a byte-level BPE tokenizer file that every worker can open.
    """
    fields = ["piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids

    @F.pandas_udf("array<struct<piece:int,start:bigint,length:bigint,ids_crc32:bigint" + ",ids:array<int>" * with_ids + ">>")
    def cut(texts: pd.Series) -> pd.Series:
        encoding, out = byte_level_encoding(tokenizer), []
        for text in texts:
            ids = array("I", encoding.encode(text or ""))
            ids.append(end_id)
            raw, total = memoryview(ids).cast("B"), len(ids)
            starts = [0, *range(total % tokens or tokens, total, tokens)]
            out.append([dict(zip(fields, (piece, start, end - start, zlib.crc32(raw[4 * start:4 * end]), ids[start:end])))
                        for piece, (start, end) in enumerate(zip(starts, [*starts[1:], total]))])
        return pd.Series(out)

    return docs.select(id_col, F.explode(cut(F.col(text_col))).alias("cut")).select(id_col, "cut.*")


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin number and offset of every item, largest first into the fullest bin that still takes it.

    Equal sizes are placed in the order given. Bins are kept by free space, with a bit
    for each space that has bins, so that an item costs the same whatever their number.
    """
    bins, offsets = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    spaces, count = 0, 0
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        if fitting := spaces >> size:
            space = size + (fitting & -fitting).bit_length() - 1
            chosen = by_space[space].pop()
            if not by_space[space]:
                spaces ^= 1 << space
        else:
            space, chosen, count = capacity, count, count + 1
        bins[item], offsets[item] = chosen, capacity - space
        if space > size:
            by_space[space - size].append(chosen)
            spaces |= 1 << space - size
    return bins, offsets


def _fitted(items: DataFrame, tasks: int, capacity: int) -> DataFrame:
    """`items` (item, length, ...) with `bin`, named by its first item, and `at`, the offset there; each task fits its own."""
    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if not (parts := [b for b in batches if len(b)]):
            return
        rows = pd.concat(parts, ignore_index=True).sort_values("item", ignore_index=True)  # the same after a retry
        bins, offsets = best_fit(rows["length"].to_numpy(), capacity)
        names = np.empty(bins.max() + 1, np.int64)
        names[bins[offsets == 0]] = rows["item"].to_numpy()[offsets == 0]
        yield rows.assign(bin=names[bins], at=offsets)

    return items.repartition(tasks, "item").mapInPandas(fit, "item long, length long, bin long, at long")


def pack(pieces: DataFrame, tokens: int = SEQUENCE_TOKENS, per_task: int = ITEMS_PER_TASK) -> DataFrame:
    """`pieces` (with `length`, at most `tokens`) placed in sequences: adds sequence_id and offset.

    Every task fits its own pieces. Sequences that are full, or too full for the emptiest
    other one, are done; the rest become items of the next round, in which the groups of `FAN_IN` tasks
    meet. Rounds end with one task, or when no fewer tasks can hold what is left; then each
    task leaves at most one sequence that is half empty or more. Only item numbers and
    lengths are moved, never texts or ids.
    """
    pieces = saved(pieces).withColumn("item", F.monotonically_increasing_id())
    whole = F.col("length") == tokens
    items = pieces.where(~whole).select("item", "length")
    tasks = max(FAN_IN, ceil(items.count() / per_task))
    placed = saved(_fitted(items, tasks, tokens)).drop("length")
    bins = placed.join(items, "item").groupBy("bin").agg(F.sum("length").alias("length"))
    while tasks > 1:
        bins = saved(bins)
        least = bins.agg(F.min("length")).first()[0]
        left = bins.where(F.col("length") + least <= tokens).select(F.col("bin").alias("item"), "length")
        fewer = max(ceil(tasks / FAN_IN), ceil(left.count() / per_task))
        if fewer >= tasks:
            break
        tasks = fewer
        merged = saved(_fitted(left, tasks, tokens))
        moves = merged.select(F.col("item").alias("old"), F.col("bin").alias("new"), F.col("at").alias("shift"))
        placed = saved(placed.join(moves, placed.bin == moves.old, "left").select(
            "item", F.coalesce("new", "bin").alias("bin"), (F.col("at") + F.coalesce("shift", F.lit(0))).alias("at")))
        bins = merged.groupBy("bin").agg(F.sum("length").alias("length"))
    return pieces.join(placed, "item", "left").select(
        *[c for c in pieces.columns if c != "item"],
        F.coalesce("bin", "item").alias("sequence_id"), F.coalesce("at", F.lit(0)).cast("long").alias("offset"))


def pack_documents(docs: DataFrame, tokenizer: str, tokens: int = SEQUENCE_TOKENS, **options) -> DataFrame:
    """Every document's pieces with their places in as few sequences of `tokens` as best fit finds.

    Repeated rows are packed as often as they occur; rows with a null id keep it; an
    empty table gives no pieces. See `document_pieces` for the columns and `options`.
    """
    return pack(document_pieces(docs, tokenizer, tokens, **options), tokens)

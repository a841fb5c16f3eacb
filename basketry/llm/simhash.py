"""Near-duplicate texts by SimHash fingerprints, linked through an index of one-bit-wildcard segments."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.components import connected_components
from basketry.sources.scratch import saved

SHINGLE_WORDS = 3
MAX_BITS = 3
BLOCK = 2048  # fingerprints of one index entry that are compared in one go
_CHUNK = 1 << 15  # shingles hashed at a time


def text_fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text as a signed integer.

    Words are runs of anything but ASCII white space, A-Z in lower case. Every shingle,
    repeats included, votes with the bits of its XXH64 (seed 42); a bit is set when more
    than half the votes set it. A text with fewer words than a shingle is one shingle;
    null and blank texts have fingerprint 0.
    """
    tokens = (text or "").encode("utf-8", "replace").lower().split()
    if not tokens:
        return 0
    if len(tokens) < words:
        shingles, total = iter([tokens]), 1
    else:
        shingles, total = zip(*(islice(tokens, k, None) for k in range(words))), len(tokens) - words + 1
    votes = np.zeros(64, np.int64)
    hashes = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(42))
    while chunk := b"".join(islice(hashes, _CHUNK)):
        votes += np.unpackbits(np.frombuffer(chunk, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > total).tobytes(), "big", signed=True)


def fingerprint(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """`text_fingerprint` of a text column."""

    @F.pandas_udf("bigint")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, words) for t in texts], dtype="int64")

    return hashed(text)


def _spanning_links(codes: np.ndarray, ids: np.ndarray, max_bits: int) -> list[dict]:
    """Links that connect all of `ids` whose codes are joined by steps of at most `max_bits` bits; fewer than the ids."""
    found, waiting = [], np.arange(len(ids))
    while len(waiting):
        reached, waiting = [waiting[0]], waiting[1:]
        while reached and len(waiting):
            at = reached.pop()
            near = np.bitwise_count(codes[waiting] ^ codes[at]) <= max_bits
            found += [{"src": int(ids[at]), "dst": int(ids[k])} for k in waiting[near]]
            reached += list(waiting[near])
            waiting = waiting[~near]
    return found


def fingerprint_links(codes: DataFrame, max_bits: int = MAX_BITS, block: int = BLOCK) -> DataFrame:
    """Links (src, dst) that connect all rows (`id`, `code`) whose codes differ in at most `max_bits` bits.

    `codes` holds distinct 64-bit codes. When two of them differ in at most three bits, one
    of their halves differs in at most one. So each half is indexed 32 times, each time with
    another bit left out; close codes meet under an equal key and are then compared over all 64 bits.
    A key returns the links of a spanning forest, not all pairs: the components are the same.
    A key with more than `block` codes is dealt into blocks, and every pair of its blocks is compared
    in a row of its own, so nothing is left out and no row grows with the key.
    """
    if max_bits > 3:
        raise ValueError("two halves find codes that differ in at most 3 bits")
    half = F.expr("explode(array(0, 1))")
    variants = (codes.select("id", "code", half.alias("_half"))
                .withColumn("_bits", F.expr("if(_half = 0, code & 4294967295, shiftrightunsigned(code, 32))"))
                .select("id", "code", "_half", "_bits", F.explode(F.sequence(F.lit(0), F.lit(31))).alias("_bit"))
                .select("id", "code", F.expr("(_bits & ~shiftleft(1L, _bit)) | shiftleft(_half * 32L + _bit, 32)").alias("key")))
    shared = (variants.withColumn("n", F.expr("count(*) over (partition by key)")).where("n > 1")
              .withColumn("blocks", F.ceil(F.col("n") / block).cast("int"))
              .withColumn("block", F.pmod(F.xxhash64("code"), F.col("blocks")).cast("int")))
    groups = shared.groupBy("key", "blocks", "block").agg(F.collect_list(F.struct("code", "id")).alias("rows"))
    groups = saved(groups)
    whole = groups.where("blocks = 1").select("rows")
    large = groups.where("blocks > 1").select("key", "block", "rows")
    crossed = (large.join(large.select("key", F.col("block").alias("other"), F.col("rows").alias("more")), "key")
               .where("block <= other")
               .select(F.expr("if(block = other, rows, concat(rows, more))").alias("rows")))

    @F.pandas_udf("array<struct<src:bigint,dst:bigint>>")
    def linked(code: pd.Series, ident: pd.Series) -> pd.Series:
        return pd.Series([_spanning_links(np.asarray(c, np.int64).view(np.uint64), i, max_bits) for c, i in zip(code, ident)])

    return (whole.unionByName(crossed)
            .select(F.explode(linked(F.col("rows.code"), F.col("rows.id"))).alias("link"))
            .select("link.src", "link.dst").distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: (`id_col`, fingerprint, component_id).

    Documents are linked when their fingerprints differ in at most `max_bits` bits;
    component_id is the smallest id reachable through links, the document's own
    included. Fingerprints are linked, not ids, so equal ones are compared once, whatever number of documents
    carries them, and rows without an id link others like any row. component_id is null where no document reachable has an id.
    """
    hashed, classes = _classes(docs, id_col, text_col, words, max_bits)
    least = classes.groupBy("root").agg(F.min("id").alias("component_id"))
    return hashed.join(classes.join(least, "root").select("code", "component_id"), "code").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")


def _classes(docs: DataFrame, id_col: str, text_col: str, words: int, max_bits: int) -> tuple[DataFrame, DataFrame]:
    """(id, code) of every document, and (code, id, root) of every fingerprint: the smallest id that has it, and the same root for all linked ones."""
    hashed = saved(docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), words).alias("code")))
    codes = saved(hashed.groupBy("code").agg(F.min("id").alias("id")))
    roots = connected_components(fingerprint_links(codes.select(F.col("code").alias("id"), "code"), max_bits), "src", "dst")
    return hashed, saved(codes.join(roots, codes.code == roots.node, "left").select("code", "id", F.coalesce("component", "code").alias("root")))


def one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """`docs` with one document of each near-duplicate class, that of the smallest id, and its columns unchanged.

    Every row is a document of its own: rows with the same id but texts that aren't near-duplicates all stay. Rows without an id
    stay only where no other of their class has one.
    """
    hashed, classes = _classes(docs, id_col, text_col, words, max_bits)
    chosen = saved(classes.groupBy("root").agg(F.min(F.struct(F.col("id").isNull().alias("nameless"), "id", "code")).alias("c")).select("c.*"))
    repeated = saved(hashed.where("id is not null").groupBy("id").count().where("count > 1").select("id"))
    single = chosen.where("not nameless").join(repeated, "id", "left_anti").select(F.col("id").alias(id_col))
    out = docs.join(single, id_col, "left_semi").select(docs.columns)
    # Where an id doesn't name one row, its fingerprint has to be looked at again.
    unclear = saved(chosen.join(repeated, "id", "left_semi").select("id", "code").unionByName(chosen.where("nameless").select("id", "code")))
    if unclear.isEmpty():
        return out
    ids = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    some = ids.where("id is null").unionByName(ids.join(repeated, "id", "left_semi").select(ids.columns)).withColumn("code", fingerprint(F.col("text"), words))
    same = (some.id.eqNullSafe(unclear.id)) & (some.code == unclear.code)
    first = some.join(unclear, same, "left_semi").groupBy("id", "code").agg(F.min_by("row", F.xxhash64("text")).alias("row"))
    return out.unionByName(first.select("row.*"))

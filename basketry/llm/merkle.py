"""Hash trees over datasets, so that any row can be checked against one published digest.

Rows are leaves of a tree for each group, and the groups' roots are leaves of one tree more. Every `FAN` neighbours have a
parent. Leaves are dealt into aligned blocks, and a block keeps each level of its tree as one string of
hexadecimal digests, from which fixed-width substrings give parents and siblings. The blocks' tops are the leaves of the next, much smaller tree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.operators.ranking import with_position
from basketry.sources.scratch import saved

FAN = 3
LEVELS = 5  # levels of a block, which holds FAN ** LEVELS leaves
_STRETCH = 4096  # neighbours that look up the size of their group together
_HEX = 64  # characters of a digest
_SIBLINGS = "array<struct<before:string,after:string>>"


def _hash(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def leaf_digest(*values: Column) -> Column:
    """Digest of a row: every value with its length in UTF-8 bytes before it, so that no two rows are written alike; null is `-`."""
    text = [value.cast("string") for value in values]
    return _hash(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]))


def folded_root(leaf: Column, siblings: Column) -> Column:
    """The root that `leaf` leads to with the `siblings` of `with_proofs`; another one than theirs if the leaf has changed."""
    return F.aggregate(siblings, leaf, lambda node, run: _hash(F.concat(run["before"], node, run["after"])))


def proof_text(siblings: Column) -> Column:
    """All sibling digests in one string, from the leaf to the root and from left to right."""
    return F.array_join(F.transform(siblings, lambda run: F.concat(run["before"], run["after"])), "")


def _parents(level: Column) -> Column:
    runs = F.sequence(F.lit(0), F.ceil(F.length(level) / (FAN * _HEX)).cast("int") - 1)
    return F.array_join(F.transform(runs, lambda k: _hash(F.substring(level, k * (FAN * _HEX) + 1, F.lit(FAN * _HEX)))), "")


def _siblings(levels: Column, place: Column, height: Column) -> Column:
    """The rest of the run at every level below `height`, for the leaf at `place` of a block."""
    def run(level: Column) -> Column:
        node = F.floor(place / F.pow(F.lit(FAN), level)).cast("int")
        first = node - node % FAN
        at = lambda start, count: F.substring(F.element_at(levels, level + 1), start * _HEX + 1, count * _HEX)
        return F.struct(at(first, node - first).alias("before"), at(node + 1, first + FAN - node - 1).alias("after"))

    return F.when(height > 0, F.transform(F.sequence(F.lit(0), height - 1), run)).otherwise(F.array()).cast(_SIBLINGS)


def _trees(leaves: DataFrame, one_tree: bool = False) -> DataFrame:
    """`leaves` (tree, place from 0, size of the tree, digest, row) as (tree, row, subroot, root, siblings).

    `subroot` is the root of the row's tree and `root` that of the tree over all trees' roots, unless there is `one_tree` only.
    """
    width = FAN**LEVELS
    # A tree that fits in a block ends as soon as one node is left; larger ones fill all levels, also where a run has one node only.
    height = F.when(F.col("size") > width, LEVELS).otherwise(
        F.size(F.filter(F.array(*[F.lit(FAN**k) for k in range(LEVELS)]), lambda reach: reach < F.col("size"))))
    blocks = leaves.groupBy("tree", "size", F.floor(F.col("place") / width).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("place", "digest", "row"))).alias("leaves")).withColumn("height", height)
    grown = F.aggregate(F.sequence(F.lit(1), F.lit(LEVELS)), F.array(F.array_join("leaves.digest", "")), lambda levels, k: F.when(
        k > F.col("height"), levels).otherwise(F.concat(levels, F.array(_parents(F.element_at(levels, -1))))))
    blocks = saved(blocks.withColumn("levels", grown).withColumn("top", F.element_at("levels", -1)))
    if not blocks.where(F.col("size") > width).isEmpty():
        above = _trees(blocks.select("tree", F.col("block").alias("place"), F.ceil(F.col("size") / width).alias("size"),
                                     F.col("top").alias("digest"), F.col("block").alias("row")), one_tree)
        blocks = blocks.join(above.select("tree", F.col("row").alias("block"), "subroot", "root", F.col("siblings").alias("higher")), ["tree", "block"])
    elif not one_tree:  # every tree is one block by now
        ordered = with_position(blocks.select("tree", "top"), [F.col("tree")], "place")
        above = _trees(ordered.select(F.lit("").alias("tree"), (F.col("place") - 1).alias("place"), F.lit(ordered.count()).alias("size"),
                                      F.col("top").alias("digest"), F.col("tree").alias("row")), one_tree=True)
        blocks = blocks.withColumn("subroot", F.col("top")).join(
            above.select(F.col("row").alias("tree"), "root", F.col("siblings").alias("higher")), "tree")
    else:
        blocks = blocks.select("*", F.col("top").alias("subroot"), F.col("top").alias("root"), F.array().cast(_SIBLINGS).alias("higher"))
    proved = F.transform("leaves", lambda leaf: F.struct(leaf["row"].alias("row"), F.concat(
        _siblings(F.col("levels"), (leaf["place"] % width).cast("int"), F.col("height")), F.col("higher")).alias("siblings")))
    return blocks.select("tree", "subroot", "root", F.explode(proved).alias("leaf")).select("tree", "leaf.row", "subroot", "root", "leaf.siblings")


def with_proofs(rows: DataFrame, leaf: str = "leaf", group: str = "source", order: str = "doc_id") -> DataFrame:
    """`rows` with the root of their group (`subroot`), the root over all groups, and the siblings that prove each row.

    `leaf` holds the rows' digests. Within a group they are ordered by `order` (nulls first), then by digest, so that repeated
    values have a fixed place. Groups are ordered by the bytes of their names, null first, which is a group like any other.
    `siblings` lists, from the leaf up to the root, what stands before and after the node in its run. An empty table has no root.
    Columns of `rows` that are called like a result are replaced.
    """
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    keyed = rows.select(name.alias("tree"), F.col(order).alias("order"), F.col(leaf).alias("digest"), F.struct("*").alias("row"))
    placed = with_position(keyed, [F.col(c) for c in ("tree", "order", "digest")], "position")
    # A large group meets its size in stretches, so that no task gets all of it.
    stretch = lambda position: F.floor(position / _STRETCH)
    sizes = placed.groupBy("tree").agg(F.min("position").alias("first"), F.count(F.lit(1)).alias("size")).select(
        "*", F.explode(F.sequence(stretch(F.col("first")), stretch(F.col("first") + F.col("size")))).alias("stretch"))
    found = placed.withColumn("stretch", stretch(F.col("position"))).join(sizes, ["tree", "stretch"])
    proved = _trees(found.select("tree", (F.col("position") - F.col("first")).alias("place"), "size", "digest", "row"))
    kept = [F.col("row")[c].alias(c) for c in rows.columns if c not in ("subroot", "root", "siblings")]
    return proved.select(*kept, "subroot", "root", "siblings")

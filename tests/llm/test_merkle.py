"""Trees of digests against ones that are built in plain loops."""

import hashlib

import pytest
from pyspark.sql import functions as F

from basketry.llm import merkle

SCHEMA = "doc_id long, source string, text string, root string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def levels(nodes):
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([sha(*out[-1][i:i + 3]) for i in range(0, len(out[-1]), 3)])
    return out


def siblings(tree, at):
    out = []
    for level in tree[:-1]:
        first = at - at % 3
        out.append(("".join(level[first:at]), "".join(level[at + 1:first + 3])))
        at //= 3
    return out


def plain(rows):
    """{(source, doc_id, text): (leaf, subroot, root, siblings)}"""
    leaf = lambda r: sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in r[:3]])
    names = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    groups = {s: sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for s in names}
    trees = {s: levels([leaf(r) for r in groups[s]]) for s in names}
    top = levels([trees[s][-1][0] for s in names])
    return sorted((repr(r[:3]), leaf(r), trees[s][-1][0], top[-1][0], siblings(trees[s], i) + siblings(top, k))
                  for k, s in enumerate(names) for i, r in enumerate(groups[s]))


@pytest.mark.parametrize("sizes", [[1], [2], [1, 1], [3, 4, 9, 10], [243, 244, 1], [800, 5], [1] * 300])
def test_proofs_equal_those_of_plain_trees(spark, sizes):
    names = [None, "", "a", "é", "𝒳", "b"] + [f"s{k}" for k in range(300)]
    rows = [(k * 7 % 1000, names[g], f"text {k}\n", "x") for g, size in enumerate(sizes) for k in range(size)]
    check(spark, rows)


def test_repeated_rows_and_missing_values(spark):
    check(spark, [(None, "a", None, "x"), (None, "a", "t", "x"), (None, "a", "t", "x"), (5, "a", None, None), (5, "a", "", None), (5, None, "long " * 100_000, None)])


def check(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    leaves = docs.withColumn("leaf", merkle.leaf_digest(F.col("doc_id"), F.col("source"), F.col("text")))
    got = merkle.with_proofs(leaves).withColumn("folded", merkle.folded_root(F.col("leaf"), F.col("siblings"))).withColumn(
        "broken", merkle.folded_root(F.sha2("leaf", 256), F.col("siblings"))).collect()
    assert sorted((repr((r.doc_id, r.source, r.text)), r.leaf, r.subroot, r.root, [tuple(s) for s in r.siblings]) for r in got) == plain(rows)
    assert all(r.folded == r.root != r.broken for r in got)


def test_empty_table(spark):
    leaves = spark.createDataFrame([], "doc_id long, source string, leaf string")
    assert merkle.with_proofs(leaves).collect() == []

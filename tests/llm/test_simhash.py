"""Fingerprints against a plain loop; components against a comparison of all pairs."""

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from basketry.llm import simhash
from basketry.llm.components import connected_components

SCHEMA = "doc_id long, text string, code string, component_id long"


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [words[k:k + 3] for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(codes, bits=3):
    parent = {i: i for i in codes}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in codes:
        for j in codes:
            if i < j and (codes[i] ^ codes[j]).bit_count() <= bits:
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    return {i: root(i) for i in codes}


@pytest.mark.parametrize("text", [None, "", " \t\n", "one", "Two Words", "a b c", "A B C a b c a b c", "é x \x1c y z É",
                                  "word " * 70_000])
def test_fingerprint_follows_its_definition(text):
    assert simhash.text_fingerprint(text) & (1 << 64) - 1 == plain_fingerprint(text)


def test_documents_are_linked_like_all_pairs(spark):
    rng = random.Random(7)
    base = [f"w{rng.randrange(500)}" for _ in range(400)]
    texts = {}
    for i in range(150):
        words = list(base if i % 3 else [f"w{rng.randrange(500)}" for _ in range(60)])
        for _ in range(i % 4):
            words[rng.randrange(len(words))] = "changed"
        texts[i + 5] = " ".join(words)
    texts |= {900: None, 901: "", 902: "same", 903: "same", 904: "SAME"}
    rows = [(i, t, "clash", 1) for i, t in texts.items()]
    got = simhash.near_duplicates(spark.createDataFrame(rows + rows[:2] + [(None, "alone", None, None)], SCHEMA)).collect()
    codes = {i: plain_fingerprint(t) for i, t in texts.items()}
    want = plain_components(codes)
    assert len(got) == len(rows) + 3
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got if r.doc_id is not None} == {
        i: (f"{codes[i]:016x}", want[i]) for i in texts}
    assert [r.component_id for r in got if r.doc_id is None] == [None]


def test_large_index_entries_lose_no_link(spark):
    rng = random.Random(3)
    codes = {0: 0}
    while len(codes) < 300:  # a cloud of codes that share many index entries
        near = codes[rng.randrange(len(codes))] ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64))
        if near not in codes.values():
            codes[len(codes)] = near
    rows = [(i, c - (1 << 64) if c >> 63 else c) for i, c in codes.items()]
    links = simhash.fingerprint_links(spark.createDataFrame(rows, "id long, code long"), block=4)
    got = {r.node: r.component for r in connected_components(links, "src", "dst").collect()}
    assert got == {i: c for i, c in plain_components(codes).items() if i in got}
    assert len(got) == 300


def test_rows_without_id_link_others(spark, monkeypatch):
    codes = {"a": 0, "b": 7, "c": 63, "d": -1}  # made-up fingerprints: only b is near a and c
    monkeypatch.setattr(simhash, "fingerprint", lambda text, words: F.element_at(F.create_map(*[F.lit(x) for kv in codes.items() for x in kv]), text).cast("long"))
    rows = [(5, "a", "", 0), (None, "b", "", 0), (2, "c", "", 0), (None, "d", "", 0)]
    got = simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.fingerprint[-2:], r.component_id or 0) for r in got) == [("00", 2), ("07", 2), ("3f", 2), ("ff", 0)]


def test_no_text_is_lost_with_a_repeated_id(spark):
    rows = [(1, "one text of its own", "", 0), (1, "another text altogether", "", 0), (2, "another text altogether", "", 0), (1, "one text of its own", "", 0)]
    kept = simhash.one_of_each(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id, r.text) for r in kept) == [(1, "another text altogether"), (1, "one text of its own")]


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


def test_long_chain_is_one_component(spark):
    order = list(range(200))
    random.Random(1).shuffle(order)
    links = spark.createDataFrame([*zip(order, order[1:]), (500, 501), (7, 7), (None, 3)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links, "a", "b").collect()}
    assert got == {**{i: 0 for i in range(200)}, 500: 500, 501: 500}


def test_one_document_of_each_class_stays(spark):
    long = " ".join(f"w{i}" for i in range(300))
    rows = [(3, long, "a", 1), (2, long + " more", "b", 1), (2, long + " more", "b", 1), (9, "other text", "c", 1),
            (10, None, None, None), (None, None, None, None), (None, "alone here", "d", 2), (None, "alone here", "d", 2), (None, "once", "d", 2)]
    kept = simhash.one_of_each(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "code", "component_id"]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[1], rows[3], rows[4], rows[6], rows[8]], key=str)
    assert simhash.one_of_each(spark.createDataFrame([], SCHEMA)).collect() == []

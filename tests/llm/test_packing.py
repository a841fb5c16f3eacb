"""Token pieces against the tokenizer library; packing against its own invariants and a lower bound."""

import os
import random
import zlib
from collections import defaultdict
from math import ceil

import numpy as np
from tokenizers import Tokenizer

from basketry.llm import packing
from basketry.llm.tokenizer_files import byte_level_encoding

SCHEMA = "doc_id long, text string, length string, bin int"


def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def places(rows):
    """Sequences as sorted (offset, length) lists."""
    out = defaultdict(list)
    for r in rows:
        out[r.sequence_id].append((r.offset, r.length))
    return [sorted(v) for v in out.values()]


def assert_gapless(sequences, tokens):
    for parts in sequences:
        at = 0
        for offset, length in parts:
            assert offset == at
            at += length
        assert at <= tokens


def test_pieces_and_places(spark):
    words = ["the", "naïve", "  ", "\n\n", "don't", "42", "<|endoftext|>", "日本語", "x" * 50, "!?"]
    rng = random.Random(5)
    texts = [" ".join(rng.choices(words, k=rng.choice([1, 3, 30, 400]))) for _ in range(60)]
    texts += [None, "", "dup", "dup", "a" * 30_000]
    rows = [(2**60 + i, t, "clash", 0) for i, t in enumerate(texts)] + [(None, "no id", None, None)]
    got = packing.pack_documents(spark.createDataFrame(rows, SCHEMA), tokenizer_file(), 64).collect()
    plain = Tokenizer.from_file(tokenizer_file())
    want = []
    for i, text, *_ in rows:
        ids = plain.encode(text or "", add_special_tokens=False).ids + [2]
        cuts = [0, *range(len(ids) % 64 or 64, len(ids), 64), len(ids)]
        want += [(i, k, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes())) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    key = lambda r: tuple(-1 if x is None else x for x in r)
    assert sorted(((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in got), key=key) == sorted(want, key=key)
    assert_gapless(places(got), 64)


def test_long_white_space_keeps_its_ids():
    encode, plain = byte_level_encoding(tokenizer_file()).encode, Tokenizer.from_file(tokenizer_file())
    for space in (" " * 10_001, " " * 9_999, "\n" * 12_345, "\t \u3000\n" * 5_000):
        for text in (f"a{space}b", f"{space}é", f"x {space}", f"{space}\n!{space}7<|endoftext|>{space}"):
            assert encode(text) == plain.encode(text, add_special_tokens=False).ids
    assert len(encode("a" + " " * 2_000_000 + "b")) > 2


def test_kept_ids_make_the_text_again(spark):
    docs = spark.createDataFrame([(1, "one two three four five six seven", None, None)], SCHEMA)
    rows = packing.document_pieces(docs, tokenizer_file(), 4, with_ids=True).orderBy("piece").collect()
    ids = [i for r in rows for i in r.ids]
    assert Tokenizer.from_file(tokenizer_file()).decode(ids[:-1]) == "one two three four five six seven" and ids[-1] == 2


def test_rounds_merge_what_tasks_leave(spark):
    rng = random.Random(9)
    lengths = [rng.choice([3, 10, 40, 64, 33, 60]) for _ in range(3000)]
    pieces = spark.createDataFrame([(i, n) for i, n in enumerate(lengths)], "doc_id long, length long")
    got = packing.pack(pieces, 64, per_task=100).collect()
    assert sorted((r.doc_id, r.length) for r in got) == list(enumerate(lengths))
    sequences = places(got)
    assert_gapless(sequences, 64)
    bins, _ = packing.best_fit(np.array(lengths), 64)
    assert ceil(sum(lengths) / 64) <= len(sequences) <= 1.05 * (bins.max() + 1)


def test_best_fit_takes_the_fullest_bin():
    bins, offsets = packing.best_fit(np.array([2, 7, 5, 3, 10]), 10)
    assert [*zip(bins.tolist(), offsets.tolist())] == [(2, 5), (1, 0), (2, 0), (1, 7), (0, 0)]


def test_empty_table(spark):
    assert packing.pack_documents(spark.createDataFrame([], SCHEMA), tokenizer_file()).collect() == []

"""Hits against a plain search for every window at every word."""

import hashlib
import random
import re

from basketry.llm import decontamination as dc

DOCS = "doc_id long, text string, found string, item_id string"


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_report(text, items, window=10):
    words, hit, found = plain_words(text), set(), set()
    for item, item_text in items:
        own = plain_words(item_text)
        size = min(window, len(own))
        for k in range(len(own) - size + 1 if own else 0):
            for i in range(len(words) - size + 1):
                if words[i:i + size] == own[k:k + size]:
                    hit |= set(range(i, i + size))
                    found.add(str(item))
    digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
    return len(words), len(hit), len(found), digest, bool(hit)


def test_report_equals_plain_search(spark):
    rng = random.Random(11)
    vocabulary = ["the", "a", "Éa", "x9", "it", "日本", "is"]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([2, 9, 10, 14, 25])))) for i in range(12)]
    items += [(100, None), (101, "..."), (102, items[3][1]), (103, "unique")]
    texts = [None, "", "?!", "UNIQUE", "uniquely", items[4][1].upper(), f"It. {items[3][1]}\n{items[3][1]}"]
    for _ in range(60):
        parts = [rng.choice(vocabulary) for _ in range(40)] + items[rng.randrange(12)][1].split()[rng.randrange(5):]
        texts.append(rng.choice([", ", " ", "_"]).join(parts))
    docs = spark.createDataFrame([(i, t, "clash", None) for i, t in enumerate(texts)], DOCS)
    got = dc.contamination_report(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {r.doc_id: tuple(r)[1:6] for r in got} == {i: plain_report(t, items) for i, t in enumerate(texts)}


def test_windows_of_any_size_equal_plain_search():
    rng = random.Random(5)
    for case in range(300):
        window, vocabulary = rng.choice([1, 2, 3, 5, 10]), "a b c d e".split()[:rng.choice([1, 2, 5])]
        some = lambda most: " ".join(rng.choices(vocabulary, k=rng.randrange(most)))
        items = [(rng.choice([None, 1, 2, 3, 4]), some(3 * window)) for _ in range(rng.randrange(6))]
        finder = dc.PassageFinder(items, window)
        for text in [some(40) + " new " + some(10) for _ in range(4)] + [items[0][1] if items else "", None]:
            n_words, runs, found = finder.find(text)
            want = plain_report(text, items, window)
            assert (n_words, sum(b - a for a, b in runs)) == want[:2], (case, window, items, text)
            assert hashlib.sha256(",".join(found).encode()).hexdigest() == plain_report(text, [i for i in items if i[0]], window)[3]


def test_spans_lie_in_the_original_text(spark):
    passage = "One, two; three FOUR five six seven eight nine ten"
    docs = spark.createDataFrame([(1, f"É!  Before {passage}. After", None, None), (2, "clean", None, None)], DOCS)
    benchmark = spark.createDataFrame([("q", passage.lower())], "item_id string, text string")
    spans = {r.doc_id: r.spans for r in dc.contamination_report(docs, benchmark).collect()}
    assert [f"É!  Before {passage}. After"[s.start:s.end] for s in spans[1]] == [passage] and spans[2] == []
    kept = dc.without_benchmark(docs, benchmark)
    assert kept.columns == docs.columns and [r.doc_id for r in kept.collect()] == [2]


def test_items_without_id_hit_words_but_are_not_listed(spark):
    docs = spark.createDataFrame([(1, "say these two words", None, None)], DOCS)
    benchmark = spark.createDataFrame([(None, "these two"), (7, "two words"), (None, "two words")], "item_id long, text string")
    row = dc.contamination_report(docs, benchmark).first()
    assert (row.n_hit, row.n_items, row.items_sha256) == (3, 1, hashlib.sha256(b"7").hexdigest())


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text", None, None)], DOCS)
    none = spark.createDataFrame([], "item_id long, text string")
    assert dc.contamination_report(docs, none).first().contaminated is False
    assert dc.contamination_report(docs.limit(0), none).collect() == []

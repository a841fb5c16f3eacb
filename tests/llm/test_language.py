"""Held-out accuracy on small made-up languages, and texts in which none can be told."""

import random
import zlib

import pytest
from pyspark.sql import functions as F

from basketry.llm import language

SCHEMA = "doc_id long, text string, lang string, score string, found int"
# Invented syllables that give each language of the test its own letters.
SYLLABLES = {"en": "the ing tion was hat", "de": "sch ung ein ich keit", "fr": "eau oux que ré ment", "xx": "kõ ŋu zja wuq pli"}


def documents(n):
    rng = random.Random(2)
    rows = []
    for i in range(n):
        lang = rng.choice([*SYLLABLES])
        words = ["".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 3))) for _ in range(rng.randint(3, 60))]
        rows.append((i, " ".join(words).capitalize(), lang, "clash", 0))
    return rows


def test_held_out_documents_are_told_right(spark):
    rows = documents(400)
    odd = [(1000, None, "en", None, None), (1001, "", None, None, None), (1002, "123 ?!", "de", None, None),
           (1003, "sch ung " * 200_000, None, None, None), (None, rows[0][1], None, None, None)]
    got = language.predict_languages(spark.createDataFrame(rows + odd + rows[:1], SCHEMA)).collect()
    by_id = {r.doc_id: r for r in got}
    assert len(got) == 406 and all(0 <= r.score <= 1 for r in got)
    assert [by_id[i].lang_pred for i in (1000, 1001, 1002, 1003)] == ["und", "und", "und", "de"]
    assert all(by_id[i].held_out == (zlib.crc32(str(i).encode()) % 4 == 2) for i in range(400))
    hits = [by_id[i].lang_pred == lang for i, _, lang, *_ in rows if by_id[i].held_out]
    assert len(hits) > 50 and sum(hits) >= 0.97 * len(hits)


def test_much_copied_texts_are_learned_from_once(spark, monkeypatch):
    monkeypatch.setattr(language, "_duels", lambda rows, column, classes: sorted(r[0] for r in rows.select("lang").collect()))
    rows = [(i, t, lang, None, 0) for t, lang in (("zja wuq pli", "xx"), ("sch ung keit", "de"), ("eau oux", "fr")) for i in range(300)]
    assert language.fit(spark.createDataFrame(rows, SCHEMA), per_language=3).families == ["de", "fr", "xx"]


def test_documents_of_the_tables_are_told_right(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    got = language.predict_languages(docs).where("held_out").join(docs, "doc_id")
    assert got.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.97


@pytest.mark.parametrize("rows", [[], [(1, "text", None, None, None)]])
def test_nothing_to_learn_from(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    assert [r.lang_pred for r in language.predict_languages(docs).collect()] == ["und"] * len(rows)
    assert language.with_known_language(docs).columns == docs.columns


def test_texts_stay_when_no_language_is_known(spark):
    rows = [(i, t, None, None, None) for i, t in enumerate(["plain words", "é", "12 ?!", "", None])]
    assert sorted(r.doc_id for r in language.with_known_language(spark.createDataFrame(rows, SCHEMA)).collect()) == [0, 1]

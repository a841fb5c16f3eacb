"""Held-out accuracy, the vote itself, and texts or labels that are missing."""

import numpy as np
from pyspark.sql import functions as F

from basketry.llm import quality

DOCS, LABELS = "doc_id long, text string, score string, label int", "doc_id long, quality int, text string"


def test_held_out_documents_are_judged_right(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    got = quality.score_documents(spark.read.parquet(f"{folder}/documents.parquet"), labels).where("held_out").join(
        labels.where("quality is not null"), "doc_id")
    found = {r.quality: r for r in got.groupBy("quality").agg(F.avg("predicted").alias("p"), F.count("*").alias("n")).collect()}
    assert found[0].n > 50 and found[0].p < 0.05 and found[1].p > 0.95


def test_nearest_labels_win():
    texts = ["plain words of text here"] * 3 + ["### ### $$$ !!! ###"] * 3
    voters = quality.Voters.learn(np.array([quality.text_features(t) for t in texts]), np.array([1, 1, 1, 0, 0, 0]), 4)
    good, bad, none, blank = voters.score(["other words in this text", "$$$ ### ###", None, " \n"], neighbours=3)
    assert good > 0.9 and bad < 0.1 and none == blank == 0


def test_words_tell_texts_of_one_form_apart():
    good = [f"the {a} {b} sits on {c}" for a in ("old", "red", "big") for b in ("cat", "dog", "owl") for c in ("mats", "logs")]
    bad = [f"the {a} {b} lies on {c}" for a in ("now", "win", "pay") for b in ("tax", "bet", "ads") for c in ("sale", "cash")]
    voters = quality.Voters.learn(np.array([quality.text_features(t) for t in good + bad]), np.array([1] * len(good) + [0] * len(bad)))
    assert quality.text_features("red owl logs")[:quality.FORM_BUCKETS].tolist() == quality.text_features("win ads cash")[:quality.FORM_BUCKETS].tolist()
    assert voters.score(["red owl logs"])[0] > 0.9 and voters.score(["win ads cash"])[0] < 0.1


def test_vote_equals_a_plain_loop():
    rng = np.random.default_rng(2)
    texts = [" ".join(rng.choice(["a1", "Bee", "c-c", "ddd", "$$", "x"], 12)) for _ in range(60)]
    labels = rng.integers(0, 2, 40)
    voters = quality.Voters.learn(np.array([quality.text_features(t) for t in texts[:40]]), labels, 8)
    for text, score in zip(texts, voters.score(texts, neighbours=5)):
        own = np.sqrt(quality.text_features(text)) @ voters.projection
        cosines = [float(own @ v / np.linalg.norm(own)) for v in voters.vectors]
        nearest = sorted(range(40), key=lambda k: -cosines[k])[:5]
        weights = [max(cosines[k], 0) ** 4 for k in nearest]
        assert abs(score - sum(w * labels[k] for w, k in zip(weights, nearest)) / sum(weights)) < 1e-4


def test_odd_rows_and_missing_labels(spark):
    rows = [(i, "some plain words " * 5 if i % 2 else "$$$ *** ### " * 5, "clash", 1) for i in range(40)]
    docs = spark.createDataFrame(rows + rows[:2] + [(None, None, None, None), (50, "", None, None), (51, "a b " * 500_000, None, None)], DOCS)
    labels = spark.createDataFrame([(i, i % 2, "clash") for i in range(40)] + [(1, None, ""), (None, 1, ""), (3, 1, ""), (2, 7, "")], LABELS)
    got = quality.score_documents(docs, labels).collect()
    assert len(got) == 45 and all(0 <= r.score <= 1 for r in got)
    assert all(r.predicted == r.doc_id % 2 for r in got if r.doc_id is not None and r.doc_id < 40)
    assert {r.score for r in quality.score_documents(docs, labels.limit(0)).collect()} == {0.0}
    assert quality.score_documents(docs.limit(0), labels).collect() == []

"""Quality scores by a vote of the most similar labelled texts in a latent-semantic space."""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.language import held_out

PER_CLASS = 1500  # labelled texts that vote, about so many of each class
NEIGHBOURS = 15
DIMENSIONS = 32
FORM_BUCKETS = 2048  # of hashed trigrams of form
WORD_BUCKETS = 1024  # of hashed words
WORDS_COUNT = 0.25  # share of the words in a text's features, beside its form
BUCKETS = FORM_BUCKETS + WORD_BUCKETS
GOOD = 0.7  # least score of a good text
_CHUNK = 1 << 20  # words or bytes looked at in one go
_ROWS = 1024  # texts compared with all voters in one go

# The form of a text: a letter or a capital, a digit, white space, or the sign itself.
_FORM = bytes(0x61 if b >= 0x80 or chr(b).islower() else 0x41 if chr(b).isupper() else 0x30 if chr(b).isdigit()
              else 0x20 if chr(b).isspace() else b for b in range(256))
_AGAIN = b"\x01"  # stands for a word that repeats the one before


def text_features(text: str | None) -> np.ndarray:
    """Shares of a text's trigrams of form and of its words in lower case, by hash bucket; zeros for a text without words."""
    words = (text or "").encode("utf-8", "replace").split()
    counts, named = np.zeros(FORM_BUCKETS), np.zeros(WORD_BUCKETS)
    for at in range(0, len(words), _CHUNK):
        part = words[at:at + _CHUNK]
        line = b" ".join([part[0], *(_AGAIN if a == b else b for a, b in zip(part, part[1:]))]).translate(_FORM)
        for start in range(0, len(line), _CHUNK):
            b = np.frombuffer(b" " * (start == 0) + line[start:start + _CHUNK + 2] + b" ", np.uint8).astype(np.uint32)
            mixed = (b[:-2] * np.uint32(40503) + b[1:-1]) * np.uint32(40503) + b[2:]
            counts += np.bincount((mixed * np.uint32(2654435761)) >> np.uint32(21), minlength=FORM_BUCKETS)
        hashes = np.fromiter(map(crc32, b" ".join(part).lower().split()), np.uint32, len(part))
        named += np.bincount(hashes % WORD_BUCKETS, minlength=WORD_BUCKETS)
    shares = [(1 - WORDS_COUNT) * counts / max(1.0, counts.sum()), WORDS_COUNT * named / max(1.0, named.sum())]
    return np.concatenate(shares)


def _strongest_directions(rows: np.ndarray, count: int) -> np.ndarray:
    """The first right singular vectors of `rows` as columns, by repeated multiplication of a few more than `count` vectors."""
    start = np.random.default_rng(0).standard_normal((rows.shape[1], min(count + 16, *rows.shape)))
    basis = np.linalg.qr(start.astype(rows.dtype))[0]
    for _ in range(12):
        basis = np.linalg.qr(rows.T @ (rows @ basis))[0]
    return basis @ np.linalg.svd(rows @ basis, full_matrices=False)[2][:count].T


@dataclass
class Voters:
    """Labelled texts as unit vectors, and the projection that takes a text among them."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @classmethod
    def learn(cls, features: np.ndarray, labels: np.ndarray, dimensions: int = DIMENSIONS) -> Voters:
        """Weight features by their rarity among the texts and keep the strongest directions."""
        rarity = (np.log((1 + len(features)) / (1 + (features > 0).sum(axis=0))) + 1).astype(features.dtype)
        weighted = np.sqrt(features) * rarity
        projection = (rarity[:, None] * _strongest_directions(weighted, dimensions)).astype(np.float32)
        return cls(projection, cls._unit(np.sqrt(features) @ projection), labels.astype(np.float32))

    @staticmethod
    def _unit(vectors: np.ndarray) -> np.ndarray:
        vectors = vectors.astype(np.float32)
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)

    def score(self, texts: list[str | None], neighbours: int = NEIGHBOURS) -> np.ndarray:
        """Mean label of each text's most similar voters, weighted by cosine; 0 for a text without words."""
        if not len(self.labels):
            return np.zeros(len(texts))
        features = np.array([text_features(t) for t in texts]).reshape(-1, BUCKETS)
        cosine = self._unit(np.sqrt(features) @ self.projection) @ self.vectors.T
        k = min(neighbours, len(self.labels))
        nearest = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
        weights = np.maximum(np.take_along_axis(cosine, nearest, axis=1), 0) ** 4
        votes = (weights * self.labels[nearest]).sum(axis=1) / np.maximum(weights.sum(axis=1), 1e-12)
        return np.clip(votes.astype(np.float64), 0, 1)


def fit(docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id", text_col: str = "text",
        per_class: int = PER_CLASS) -> Voters:
    """Voters from the documents that `labels` marks 0 or 1; other labels are left out.

    About `per_class` of each class are taken by a hash of the id, before any text is
    read, so what is joined, collected and sent to the tasks doesn't grow with the tables.
    """
    known = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
             .where("id is not null and label in (0, 1)").groupBy("id").agg(F.max("label").alias("label")))
    counts = dict(known.groupBy("label").count().collect())
    shares = [F.when(F.col("label") == k, F.lit(min(1.0, per_class / n))) for k, n in counts.items()]
    if not shares:
        return Voters(np.zeros((BUCKETS, 1)), np.zeros((0, 1)), np.zeros(0))
    chosen = known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < F.coalesce(*shares) * 1_000_000)
    features = F.pandas_udf(lambda texts: pd.Series([text_features(t).astype(np.float32).tobytes() for t in texts]), "binary")
    rows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
            .join(F.broadcast(chosen), "id").select("id", "label", features("text").alias("features")).collect())
    if not rows:
        return Voters(np.zeros((BUCKETS, 1)), np.zeros((0, 1)), np.zeros(0))
    rows.sort(key=lambda r: (r.id, r.features))
    found = np.frombuffer(b"".join(r.features for r in rows), np.float32).reshape(len(rows), -1)
    return Voters.learn(found, np.array([r.label for r in rows]))


def quality(voters: Voters, text: Column) -> Column:
    """Score of a text column from 0 to 1."""

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        parts = [voters.score(list(texts[at:at + _ROWS])) for at in range(0, len(texts), _ROWS)]
        return pd.Series(np.concatenate(parts) if parts else [], dtype="float64")

    return scored(text)


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Quality of every document: (doc_id, held_out, score, predicted).

    Learns from labelled documents outside the held-out quarter; labels themselves are never
    an input of a score. A null or blank text scores 0, and so does every text if there is no label.
    """
    out = F.col("doc_id")
    voters = fit(docs, labels.where(~held_out(out)))
    return docs.select("doc_id", held_out(out).alias("held_out"), quality(voters, F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= GOOD).cast("int"))

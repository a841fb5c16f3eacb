"""Language identification: the family first, then one-versus-one linear support vector machines within it."""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.sources.scratch import saved

UNKNOWN = "und"
PER_LANGUAGE = 400  # labelled texts that are learned from, about so many for each language
BUCKETS = 4096  # of hashed letter trigrams
_CHUNK = 1 << 20  # bytes counted at a time

# Families by ISO 639-1 code. A language that isn't listed is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "tr", "uz"),
    "indic": ("bn", "hi", "mr", "ne", "pa", "ur"),
}
_FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes}

# ASCII letters stay; digits, signs and white space separate words.
_LETTERS = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256))


def letter_trigrams(text: str | None) -> np.ndarray:
    """Square roots of a text's trigram shares, by hash bucket: a vector of length 1, or zeros without letters.

    Trigrams are over the bytes of the lower-case text, with one blank between words.
    """
    words = (text or "").lower().encode("utf-8", "replace").translate(_LETTERS).split()
    line, counts = b" %b " % b" ".join(words), np.zeros(BUCKETS)
    for at in range(0, len(line) - 2 if words else 0, _CHUNK):
        b = np.frombuffer(line[at:at + _CHUNK + 2], np.uint8).astype(np.uint32)
        mixed = (b[:-2] * np.uint32(40503) + b[1:-1]) * np.uint32(40503) + b[2:]
        counts += np.bincount((mixed * np.uint32(2654435761)) >> np.uint32(20), minlength=BUCKETS)
    return np.sqrt(counts / max(1.0, counts.sum()))


def has_letters(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


@dataclass
class Duels:
    """Linear classifiers between every two of a few classes."""

    classes: list[str]
    pairs: list[tuple[int, int]] = field(default_factory=list)
    weights: np.ndarray | None = None  # a column for each pair; the last row is the intercept

    def winner(self, vector: np.ndarray) -> tuple[str, float]:
        """The class with the most duels won, then the largest sum of margins; and its confidence from 0 to 1."""
        if len(self.classes) == 1:
            return self.classes[0], 1.0
        margins = vector @ self.weights[:-1] + self.weights[-1]
        wins, sums, least = ([0.0] * len(self.classes) for _ in range(3))
        least = [np.inf] * len(self.classes)
        for (a, b), margin in zip(self.pairs, margins):
            for k, own in ((a, -margin), (b, margin)):
                wins[k] += own > 0
                sums[k] += own
                least[k] = min(least[k], own)
        best = max(range(len(self.classes)), key=lambda k: (wins[k], sums[k]))
        return self.classes[best], float(1 / (1 + np.exp(-4 * least[best])))


@dataclass
class LanguageModel:
    """Duels between families, and between the languages of each family."""

    families: Duels | None
    languages: dict[str, Duels]

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language code and score; `und` and 0 for a text without letters."""
        if self.families is None or not has_letters(text):
            return UNKNOWN, 0.0
        vector = letter_trigrams(text)
        family, sure = self.families.winner(vector)
        language, surer = self.languages[family].winner(vector)
        return language, sure * surer


def _duels(rows: DataFrame, column: str, classes: list[str]) -> Duels:
    """One linear support vector machine for each two classes, fitted by Spark on the rows of both."""
    out = Duels(classes, list(combinations(range(len(classes)), 2)))
    fitted = []
    for a, b in out.pairs:
        both = rows.where(F.col(column).isin(classes[a], classes[b])).select(
            "features", (F.col(column) == classes[b]).cast("double").alias("label"))
        model = LinearSVC(regParam=1e-4, maxIter=25, standardization=False).fit(both)
        fitted.append([*model.coefficients.toArray(), model.intercept])
    out.weights = np.array(fitted, np.float64).T
    return out


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", per_language: int = PER_LANGUAGE) -> LanguageModel:
    """Learn from `labelled` texts; rows without a text or language are left out.

    About `per_language` different texts of each language are taken, by a hash of the text, so that
    the sample and the fit don't grow with the table, however often a text is copied. Without any labelled text the
    model knows no language.
    """
    lang, text = F.col(lang_col), F.col(text_col)
    known = labelled.select(lang.alias("lang"), text.alias("text")).where("lang is not null and text is not null")
    counts = dict(known.groupBy("lang").agg(F.countDistinct(F.xxhash64("text"))).collect())
    if not counts:
        return LanguageModel(None, {})
    share = F.element_at(F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, per_language / n))]), F.col("lang"))
    trigrams = F.pandas_udf(lambda texts: pd.Series([letter_trigrams(t) for t in texts]), "array<double>")
    sample = known.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000).distinct()
    family = {code: _FAMILY_OF.get(code, code) for code in sorted(counts)}
    named = F.element_at(F.create_map(*[F.lit(x) for pair in family.items() for x in pair]), F.col("lang"))
    rows = saved(sample.select("lang", named.alias("family"), array_to_vector(trigrams("text")).alias("features")).repartition(4))
    members = {f: [code for code in family if family[code] == f] for f in sorted(set(family.values()))}
    return LanguageModel(_duels(rows, "family", [*members]), {f: _duels(rows, "lang", codes) for f, codes in members.items()})


def identify(model: LanguageModel, text: Column) -> Column:
    """Struct (lang, score) of a text column; the model is a few weights for each two languages."""

    @F.pandas_udf("lang string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang", "score"])

    return predicted(text)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning: a quarter of them, by a checksum of the id. A null id is not."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def predict_languages(docs: DataFrame) -> DataFrame:
    """Language of every document, learned from those with a language that aren't held out: (doc_id, held_out, lang_pred, score)."""
    model = fit(docs.where(~held_out(F.col("doc_id"))))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), identify(model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def with_known_language(docs: DataFrame) -> DataFrame:
    """The documents in which a language can be told, with their columns unchanged; null texts and texts without letters go.

    If no document has a language to learn from, all texts with letters stay.
    """
    model = fit(docs.where(~held_out(F.col("doc_id"))))
    if model.families is None:
        return docs.where(F.pandas_udf(lambda texts: pd.Series([has_letters(t) for t in texts], dtype="bool"), "boolean")("text"))
    return docs.where(identify(model, F.col("text"))["lang"] != UNKNOWN)

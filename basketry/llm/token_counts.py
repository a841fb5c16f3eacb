"""Unigram token counts: the best segmentation's score and length are carried along, the pieces never built."""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANK = "▁"  # stands for a space in pieces
_UNKNOWN_PENALTY = 10.0  # what an unknown character scores below the worst piece
_KEPT_WORDS = 400_000  # words whose counts a worker remembers
_KEPT_LENGTH = 48


def zipf_vocabulary(path: str) -> list[tuple[str, float]]:
    """Pieces of a SentencePiece file with the log probabilities that Zipf's law gives their ranks.

    Files of merge-based models number their pieces by frequency but hold no
    probabilities; this makes a unigram vocabulary of them without any training.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    normal = [i for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    ranks = np.arange(1, len(normal) + 1)
    scores = -np.log(ranks * (1 / ranks).sum())
    return [(model.id_to_piece(i), float(s)) for i, s in zip(normal, scores)]


class UnigramCounter:
    """Counts the tokens of the best segmentation of a text over a vocabulary of (piece, log probability).

    Rules are those of unigram tokenizers with byte fallback: of equal scores, the segmentation whose last piece
    starts first wins at every position; a character that is no piece scores `_UNKNOWN_PENALTY` below the worst
    piece and counts as its UTF-8 bytes. Scores are held in single precision, so that sums in double
    precision are exact and words can be counted on their own.
    """

    def __init__(self, vocabulary: list[tuple[str, float]]):
        if any(BLANK in piece.lstrip(BLANK) for piece, _ in vocabulary):
            raise ValueError("pieces that go on after the end of a word aren't supported")
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.automaton.add_word(piece, (len(piece), float(np.float32(score))))
        self.automaton.make_automaton()
        self.single = {piece for piece, _ in vocabulary if len(piece) == 1}
        self.unknown = float(np.float32(min(s for _, s in vocabulary))) - _UNKNOWN_PENALTY
        alone = "" if any("\n" in piece for piece, _ in vocabulary) else "\n"
        self.words = re.compile(f"{BLANK}*[^{BLANK}{alone}]+|{BLANK}+" + f"|{alone}" * bool(alone))
        self.known: dict[str, int] = {}

    def _count_word(self, word: str) -> int:
        best, counts = [0.0] + [-np.inf] * len(word), [0] * (len(word) + 1)
        gaps = [] if self.single.issuperset(word) else [k for k, c in enumerate(word) if c not in self.single][::-1]

        def fill(at: int) -> None:
            if (score := best[at] + self.unknown) > best[at + 1]:
                best[at + 1], counts[at + 1] = score, counts[at] + len(word[at].encode("utf-8", "replace"))

        for last, (size, own) in self.automaton.iter(word):
            while gaps and gaps[-1] < last:
                fill(gaps.pop())
            start = last + 1 - size
            if (score := best[start] + own) > best[last + 1]:
                best[last + 1], counts[last + 1] = score, counts[start] + 1
        while gaps:
            fill(gaps.pop())
        return counts[-1]

    def count(self, text: str | None) -> int:
        """Tokens of a text, spaces marked and one put before it; 0 for a null or empty text."""
        total, known = 0, self.known
        for word in self.words.findall(BLANK + text.replace(" ", BLANK)) if text else ():
            if (n := known.get(word)) is None:
                n = self._count_word(word)
                if len(word) <= _KEPT_LENGTH:
                    if len(known) >= _KEPT_WORDS:
                        known.clear()
                    known[word] = n
            total += n
        return total


@lru_cache(maxsize=2)
def _counter(path: str) -> UnigramCounter:
    return UnigramCounter(zipf_vocabulary(path))


def token_count(text: Column, vocabulary_file: str) -> Column:
    """Number of unigram tokens of a text column. Every worker opens `vocabulary_file`, a SentencePiece model."""

    @F.pandas_udf("long")
    def counted(texts: pd.Series) -> pd.Series:
        counter = _counter(vocabulary_file)
        return pd.Series([counter.count(t) for t in texts], dtype="int64")

    return counted(text)


def count_tokens(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """Characters and unigram tokens of every document: (doc_id, n_chars, n_tokens); both 0 for a null text."""
    return docs.select("doc_id", F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars"),
                       token_count(F.col("text"), vocabulary_file).alias("n_tokens"))

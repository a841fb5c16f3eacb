"""Benchmark passages found in documents by one Aho-Corasick automaton over normalised words."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_WORDS = 10
MAX_BENCHMARK_CHARS = 100_000_000  # about 20 bytes each in every Python worker

# Words are runs of ASCII digits and letters, in lower case, and of anything beyond ASCII.
_WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def normalised_words(text: str | None) -> list[str]:
    """Words of a text. Each character stands for one UTF-8 byte, which keeps matching fast and exact."""
    return (text or "").encode("utf-8", "replace").translate(_WORD_BYTES).decode("latin-1").split(" ")


_UNKNOWN = "\0\0"  # any word that the benchmark doesn't have
_NOTHING = (0, False, None)  # what a pattern stands for: its words, whether it is a block, the short items that it is


def _word_numbers(line: str) -> np.ndarray:
    """One number for each word of two characters."""
    pairs = np.frombuffer(line.encode("utf-32-le", "surrogatepass"), np.uint32).reshape(-1, 2)
    return (pairs[:, 0] << np.uint32(8)) + pairs[:, 1]


class PassageFinder:
    """Finds every window of consecutive benchmark words in a text, in one pass over it.

    The automaton holds blocks of half a window, so placed in each item that every window contains one whole. Only around a
    block that occurs in a text are its windows compared with those of the benchmark. That takes far less memory than all
    windows would take as patterns. Each different word of the benchmark is two characters to the automaton, so that no
    state has so many ways on that looking for one takes long.
    """

    def __init__(self, items: Iterable[tuple], window: int = WINDOW_WORDS):
        """`items` are (item id, text) pairs. An item of fewer words than a window is one window; one without words never occurs."""
        self.window, self.block = window, (window + 1) // 2
        self.characters: dict[str, str] = {}
        self.automaton = ahocorasick.Automaton()
        self.items: list[str | None] = []  # ids of the items that have windows of full length
        lines = []
        for item, text in items:
            line = "".join([self.characters.setdefault(w, self._character(len(self.characters))) for w in normalised_words(text) if w])
            if len(line) >= 2 * window:
                lines.append(_word_numbers(line))
                self.items.append(None if item is None else str(item))
                for k in range(0, len(line) - 2 * self.block + 1, 2 * (window - self.block + 1)):
                    block = line[k:k + 2 * self.block]
                    self.automaton.add_word(block, (self.block, True, self.automaton.get(block, _NOTHING)[2]))
            elif line:
                _, is_block, owners = self.automaton.get(line, _NOTHING)
                self.automaton.add_word(line, (len(line) // 2, is_block, (owners or frozenset()) | {item if item is None else str(item)}))
        self.automaton.make_automaton()
        self._index_windows(lines)

    @staticmethod
    def _character(number: int) -> str:
        return chr(0x400 + number // 256) + chr(0x100 + number % 256)

    def _index_windows(self, lines: list[np.ndarray]) -> None:
        """Sort the windows of all items by a hash of their words; a window that an item repeats is kept once."""
        sizes = np.array([len(x) for x in lines], np.int64)
        self.words = np.concatenate([*lines, np.zeros(0, np.uint32)])
        owner = np.repeat(np.arange(len(lines), dtype=np.int32), sizes - self.window + 1)
        at = np.arange(len(owner)) + owner * np.int64(self.window - 1)
        hashes = self._hashes(self.words, at)
        order = np.lexsort((owner, hashes))
        at, owner, hashes = at[order], owner[order], hashes[order]
        repeated = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
        for k in range(self.window):
            repeated &= self.words[at[1:] + k] == self.words[at[:-1] + k]
        kept = np.append(True, ~repeated)[:len(at)]
        self.at, self.owner, self.hashes = at[kept], owner[kept], hashes[kept]

    def _hashes(self, words: np.ndarray, at: np.ndarray) -> np.ndarray:
        total = np.zeros(len(at), np.uint64)
        for k in range(self.window):
            total = (total ^ words[at + k]) * np.uint64(0x9E3779B97F4A7C15)
            total ^= total >> np.uint64(29)
        return total

    def _windows(self, words: np.ndarray, blocks: set[int]) -> tuple[list[int], set[str | None]]:
        """Starts of the benchmark windows around `blocks` of a text, and the items that have them."""
        near = np.array(sorted(blocks))[:, None] - np.arange(self.window - self.block + 1)
        at = np.unique(near[(near >= 0) & (near <= len(words) - self.window)])
        hashes, first, which = np.unique(self._hashes(words, at), return_index=True, return_inverse=True)
        low, high = (np.searchsorted(self.hashes, hashes, side) for side in ("left", "right"))
        found, items = np.zeros(len(hashes), bool), set()
        for k in np.flatnonzero(high > low):
            known = slice(low[k], high[k])
            equal = np.ones(high[k] - low[k], bool)
            for j in range(self.window):
                equal &= self.words[self.at[known] + j] == words[at[first[k]] + j]
            found[k] = equal.any()
            items.update(self.items[i] for i in self.owner[known][equal])
        return at[found[which]].tolist(), items

    def find(self, text: str | None) -> tuple[int, list[tuple[int, int]], list[str]]:
        """Number of words, hit runs of words as (first, end), and the sorted ids of items with windows in the text."""
        words = [w for w in normalised_words(text) if w]
        if not words or not self.characters:
            return len(words), [], []
        line = "".join([self.characters.get(w, _UNKNOWN) for w in words])
        hits: list[tuple[int, int]] = []
        items: set[str | None] = set()
        blocks: set[int] = set()
        for last, (size, is_block, owners) in self.automaton.iter(line):
            end = (last + 1) // 2
            if is_block:
                blocks.add(end - size)
            if owners:
                hits.append((end - size, end))
                items |= owners
        if blocks:
            starts, owners = self._windows(_word_numbers(line), blocks)
            hits += [(start, start + self.window) for start in starts]
            items |= owners
        runs: list[tuple[int, int]] = []
        for start, end in sorted(hits):
            if runs and start <= runs[-1][1]:
                runs[-1] = (runs[-1][0], max(end, runs[-1][1]))
            else:
                runs.append((start, end))
        return len(words), runs, sorted(items - {None})


@lru_cache(maxsize=1)
def _finder(known: Broadcast, window: int) -> PassageFinder:
    """One automaton for each Python worker, which keeps broadcasts from task to task."""
    return PassageFinder(known.value, window)


def _original_spans(text: str, runs: list[tuple[int, int]]) -> list[dict]:
    """Character offsets in the original text of runs of words."""
    if not runs:
        return []
    places = [m.span() for m in _WORD.finditer(text)]
    return [{"start": places[a][0], "end": places[b - 1][1]} for a, b in runs]


def passage_search(benchmark: DataFrame, item_col: str = "item_id", text_col: str = "text",
                   window: int = WINDOW_WORDS) -> Callable[[Column], Column]:
    """Function from a text column to what it holds of the benchmark: n_words, n_hit, items, spans (of hit passages in the text).

    A document word is hit if it lies in any occurrence of a window of `window` consecutive benchmark words.
    The benchmark goes to every task, so its size is checked: beyond `MAX_BENCHMARK_CHARS` this raises
    an error, and the benchmark has to be given in parts. Null texts have no words; items that are repeated or
    have no text change nothing; those without an id hit words but aren't listed.
    """
    size = benchmark.agg(F.coalesce(F.sum(F.length(text_col)), F.lit(0))).first()[0]
    if size > MAX_BENCHMARK_CHARS:
        raise ValueError(f"the benchmark has {size} characters; give at most {MAX_BENCHMARK_CHARS} at a time")
    items = benchmark.where(F.col(text_col).isNotNull())
    known = benchmark.sparkSession.sparkContext.broadcast([(r[0], r[1]) for r in items.select(item_col, text_col).collect()])

    @F.pandas_udf("n_words long, n_hit long, items array<string>, spans array<struct<start:int,end:int>>")
    def found(texts: pd.Series) -> pd.DataFrame:
        finder, rows = _finder(known, window), []
        for text in texts:
            n_words, runs, ids = finder.find(text)
            rows.append((n_words, sum(b - a for a, b in runs), ids, _original_spans(text, runs)))
        return pd.DataFrame(rows, columns=["n_words", "n_hit", "items", "spans"])

    return found


def contamination_report(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Per document: words, hit words, items found, a digest of their ids, and whether any word is hit."""
    found = docs.select(id_col, passage_search(benchmark)(F.col("text")).alias("found"))
    return found.select(
        id_col, "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("found.n_hit") > 0).alias("contaminated"), F.col("found.spans").alias("spans"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, with their columns unchanged."""
    return docs.where(passage_search(benchmark)(F.col("text"))["n_hit"] == 0)

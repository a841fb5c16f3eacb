"""Credentials in texts: all rules as one automaton, which reads every text once."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.automaton import starts_automaton


@dataclass(frozen=True)
class Rule:
    """What one kind of secret looks like, and how long its group `value` (without one: the match) must be."""

    kind: str
    pattern: str
    at_least: int = 0


NAMED = Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?(?P<value>[A-Za-z0-9+/_.=-]+)""", 8)
ACCESS_KEY = Rule("access", r"AKIA[A-Z0-9]+", 16)
# Shorter runs are never reported, so the automaton needn't stop at them.
HEX_KEY = Rule("hex", r"[0-9a-f]{32,}", 32)
COMMON = (NAMED, ACCESS_KEY, HEX_KEY)

# Keys and tokens with a form of their own.
ISSUED = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\x0D\x0A]*"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    Rule("code_host", r"gh[pousr]_(?P<value>[A-Za-z0-9]+)", 36),
    Rule("chat", r"xox[abprs]-(?P<value>[A-Za-z0-9-]+)", 10),
    Rule("login_url", r"://[^\x00-\x20/:@]+:(?P<value>[^\x00-\x20/:@]+)@"),
)


class Scanner:
    """Finds the matches of all rules in one pass over the bytes of a text.

    The pass runs from the end of the text to its start and notes where matches start. Only there the rule itself is
    read, which gives the end. So the spans are those that Python's `re` finds with each rule alone: leftmost, without overlaps, and
    matches whose value is too short are dropped, not tried again.
    """

    def __init__(self, rules: tuple[Rule, ...]):
        table, reports = starts_automaton([rule.pattern for rule in rules])
        # A state is the list of the states after it by byte, with what it reports at the end.
        self.states = [[] for _ in reports]
        for state, following, found in zip(self.states, table.tolist(), reports):
            state += [self.states[k] for k in following]
            state.append(found)
        self.rules = [(re.compile(rule.pattern.encode()), rule.at_least) for rule in rules]

    def __call__(self, text: str | None) -> list[tuple[int, int, int]]:
        """(rule number, start, end) in code points, ordered by start, then rule."""
        data = (text or "").encode("utf-8", "replace")
        starts, state = [], self.states[0]
        for before_end, byte in enumerate(reversed(data), 1):
            state = state[byte]
            if state[256]:
                starts.append((len(data) - before_end, state[256]))
        spans, done = [], [0] * len(self.rules)
        for start, found in reversed(starts):
            for k in found:
                if start >= done[k]:
                    pattern, at_least = self.rules[k]
                    match = pattern.match(data, start)
                    done[k] = match.end()
                    if match.end() - match.start(pattern.groupindex.get("value", 0)) >= at_least:
                        spans.append((k, start, match.end()))
        return spans if len(data) == len(text or "") else _in_characters(data, spans)


def _in_characters(data: bytes, spans: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """`spans` with offsets in code points instead of bytes."""
    place, at, characters = {}, 0, 0
    for offset in sorted({offset for _, *ends in spans for offset in ends}):
        characters += len(data[at:offset].decode())
        place[offset], at = characters, offset
    return [(k, place[start], place[end]) for k, start, end in spans]


@lru_cache(maxsize=4)
def _scanner(rules: tuple[Rule, ...]) -> Scanner:
    """Built once in every worker."""
    return Scanner(rules)


def secret_spans(text: Column, rules: tuple[Rule, ...] = COMMON + ISSUED) -> Column:
    """Secrets of a text as an array of (kind, start, end), by start, then in the order of `rules`.

    Offsets count code points and ends are exclusive. Spans of different kinds may overlap. A null text has none.
    """
    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def found(texts: pd.Series) -> pd.Series:
        scan, kinds = _scanner(rules), [rule.kind for rule in rules]
        return pd.Series([[{"kind": kinds[k], "start": start, "end": end} for k, start, end in scan(text)] for text in texts], dtype=object)

    return found(text)


def secrets_report(docs: DataFrame) -> DataFrame:
    """Counts of each common kind, a digest of their spans and a list of all spans, written kind:start:end.

    One row for each row of `docs`, repeated and null ids included; other columns are ignored.
    """
    spans = docs.select("doc_id", secret_spans(F.col("text")).alias("found"))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    kinds = [rule.kind for rule in COMMON]
    return spans.select("doc_id", *map(count, kinds), F.sha2(written(F.filter("found", lambda s: s["kind"].isin(kinds))).cast("binary"), 256)
                        .alias("base_sha256"), written(F.col("found")).alias("spans"))

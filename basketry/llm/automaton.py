"""Several regular expressions as one deterministic automaton over bytes.

Expressions know single characters (escaped by a backslash, or `\\xHH`), classes, groups (plain, `(?:`, `(?P<name>`, or
`(?i:` for either case), alternatives, and the repeats `? * + {m} {m,} {m,n}`. They mean what they mean to Python's `re`.
"""

from __future__ import annotations

import re

import numpy as np

_TOKEN = re.compile(r"\\x(?P<hex>[0-9A-Fa-f]{2})|\\(?P<escaped>[^A-Za-z0-9])|(?P<open>\((?:\?(?:i|P<\w+>)?:?)?)|"
                    r"\{(?P<least>\d+)(?P<comma>,?)(?P<most>\d*)\}|(?P<sign>[\[\]|)?*+^$.{}\\-])|(?P<plain>.)", re.S)
_REPEATS = {"?": (0, 1), "*": (0, None), "+": (1, None)}


class _Expression:
    """A parsed expression: nested tuples of ("bytes", set), ("all", parts), ("any", parts) and ("repeat", part, least, most)."""

    def __init__(self, pattern: str):
        self.tokens = list(_TOKEN.finditer(pattern))
        self.at = 0
        self.tree = self._alternatives(False)
        if self.at < len(self.tokens):
            raise ValueError(f"unexpected {self.tokens[self.at].group()!r} in {pattern!r}")

    def _sign(self) -> str | None:
        return self.tokens[self.at]["sign"] if self.at < len(self.tokens) else ")"

    def _next(self) -> re.Match:
        self.at += 1
        return self.tokens[self.at - 1]

    def _byte(self) -> int:
        token = self._next()
        if token["hex"]:
            return int(token["hex"], 16)
        character = token["escaped"] or token.group()
        if len(character) > 1 or not character.isascii():
            raise ValueError(f"{token.group()!r} isn't a single ASCII character")
        return ord(character)

    def _class(self) -> set[int]:
        found, inverted = set(), self._sign() == "^"
        self.at += inverted
        while self._sign() != "]":
            first = last = self._byte()
            if self._sign() == "-" and self.tokens[self.at + 1]["sign"] != "]":
                self.at += 1
                last = self._byte()
            found.update(range(first, last + 1))
        self.at += 1
        return set(range(256)) - found if inverted else found

    def _part(self, either_case: bool) -> tuple:
        if opening := self.tokens[self.at]["open"]:
            self.at += 1
            inner = self._alternatives(either_case or "i" in opening.split("<")[0])
            self.at += 1
            return inner
        if self._sign() == "[":
            self.at += 1
            found = self._class()
        elif self._sign() not in (None, "-"):
            raise ValueError(f"{self._sign()!r} isn't supported here")
        else:
            found = {self._byte()}
        if either_case:
            found |= {ord(chr(b).swapcase()) for b in found if b < 128}
        return "bytes", found

    def _alternatives(self, either_case: bool) -> tuple:
        options = [[]]
        while (sign := self._sign()) != ")":
            if sign == "|":
                self.at += 1
                options.append([])
                continue
            part = self._part(either_case)
            while self.at < len(self.tokens) and (self._sign() in _REPEATS or self.tokens[self.at]["least"]):
                token = self._next()
                least, most = _REPEATS.get(token["sign"]) or (
                    int(token["least"]), int(token["most"]) if token["most"] else None if token["comma"] else int(token["least"]))
                part = "repeat", part, least, most
            options[-1].append(part)
        return "any", [("all", parts) for parts in options]


class _Paths:
    """States with their ways on: by a set of bytes, or freely. Built from the end, so that each part knows what follows it."""

    def __init__(self):
        self.by_bytes: list[tuple[set[int], int] | None] = []
        self.free: list[list[int]] = []

    def add(self, by_bytes: tuple[set[int], int] | None = None, free: tuple[int, ...] = ()) -> int:
        self.by_bytes.append(by_bytes)
        self.free.append(list(free))
        return len(self.free) - 1

    def backwards(self, tree: tuple, then: int) -> int:
        """First state of `tree`, read from its last character to its first, with `then` after it."""
        kind, what, *limits = tree
        if kind == "bytes":
            return self.add((what, then))
        if kind == "all":
            for part in what:
                then = self.backwards(part, then)
            return then
        if kind == "any":
            return self.add(free=tuple(self.backwards(part, then) for part in what))
        least, most = limits
        if most is None:
            again = self.add()
            self.free[again] += [self.backwards(what, again), then]
        else:
            again = then
            for _ in range(most - least):
                again = self.add(free=(self.backwards(what, again), then))
        for _ in range(least):
            again = self.backwards(what, again)
        return again

    def reached(self, states: set[int]) -> frozenset[int]:
        """`states` and all that are free to reach from them."""
        found, waiting = set(states), list(states)
        while waiting:
            new = set(self.free[waiting.pop()]) - found
            found |= new
            waiting += new
        return frozenset(found)


def starts_automaton(patterns: list[str]) -> tuple[np.ndarray, list[tuple[int, ...]]]:
    """Smallest automaton that reads a text from its end and tells after every byte which patterns have a match that starts there.

    Returns the next state by (state, byte), and the patterns that each state reports. State 0 comes first.
    """
    paths = _Paths()
    ends = [paths.add() for _ in patterns]
    start = paths.reached({paths.backwards(_Expression(p).tree, end) for p, end in zip(patterns, ends)})
    # Bytes that no pattern tells apart share a column.
    signs = np.array([[b in way[0] for way in paths.by_bytes if way] for b in range(256)])
    _, sample, column = np.unique(signs, axis=0, return_index=True, return_inverse=True)
    known, rows, waiting = {start: 0}, [], [start]
    for states in waiting:  # grows while it is read
        rows.append([])
        for byte in sample:
            on = {paths.by_bytes[s][1] for s in states if paths.by_bytes[s] and byte in paths.by_bytes[s][0]}
            on = paths.reached(on) | start
            if on not in known:
                known[on] = len(known)
                waiting.append(on)
            rows[-1].append(known[on])
    table = np.array(rows)
    reports = [tuple(k for k, end in enumerate(ends) if end in states) for states in waiting]
    # States are told apart by what they report, then by where they lead, until nothing new is found.
    groups, count = np.unique([hash(r) for r in reports], return_inverse=True)[1], 0
    while groups.max() + 1 > count:
        count = groups.max() + 1
        groups = np.unique(np.column_stack([groups, groups[table]]), axis=0, return_inverse=True)[1].reshape(-1)
    _, first = np.unique(groups, return_index=True)
    order = np.argsort(first)  # so that the start stays state 0
    number = np.argsort(order)
    return number[groups[table[first[order]]]][:, column.reshape(-1)], [reports[k] for k in first[order]]

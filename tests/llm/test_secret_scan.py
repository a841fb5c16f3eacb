"""Spans against each rule's own regular expression. All credentials are made up for the tests."""

import hashlib
import random
import re

import pytest

from basketry.llm import secret_scan
from basketry.llm.automaton import starts_automaton

RULES = secret_scan.COMMON + secret_scan.ISSUED
PIECES = ["secret", "token", "=", ":", " ", '"', "'", "abc", "AKIA", "1234567890", "deadbeef" * 3, "é", "_", ".", "apikey", "API_KEY", "PassWord",
          "eyJ", "x", "-----BEGIN RSA PRIVATE KEY-----", "ghp_", "xoxb-", "://", "@", "\n", "A" * 9, "𝒳", "eyJ0.eyJ1"]


def plain(text):
    """(rule number, start, end) by reading the text once for each rule."""
    found = []
    for k, rule in enumerate(RULES):
        pattern = re.compile(rule.pattern, re.ASCII)
        for m in pattern.finditer(text or ""):
            if m.end() - m.start(pattern.groupindex.get("value", 0)) >= rule.at_least:
                found.append((k, m.start(), m.end()))
    return sorted(found, key=lambda span: (span[1], span[0]))


def test_spans_equal_those_of_each_rule_alone():
    scan, rng = secret_scan.Scanner(RULES), random.Random(3)
    texts = ["".join(rng.choices(PIECES, k=rng.randrange(15))) for _ in range(5000)]
    assert [scan(t) for t in texts] == [plain(t) for t in texts]
    assert len({k for t in texts for k, *_ in scan(t)}) == len(RULES)


@pytest.mark.parametrize("pattern", ["a(b|cd)*e", "(?i:x)y?z{2,3}", r"[^\x00-`]+\.", "a{2}b{1,}", "(a|ab)(c|bcd)", "[a-c]-?", "(ab?)+|c"])
def test_automaton_knows_where_matches_start(pattern):
    table, reports = starts_automaton([pattern])
    rng = random.Random(pattern)
    for _ in range(300):
        text = "".join(rng.choices("abcdexyzXZ.-", k=12))
        state, starts = 0, []
        for at in range(len(text) - 1, -1, -1):
            state = table[state][ord(text[at])]
            starts += [at] if reports[state] else []
        assert starts == [at for at in range(len(text) - 1, -1, -1) if re.compile(pattern).match(text, at)]


def test_unsupported_expressions_are_refused():
    for pattern in ("a.b", "^a", "é", "a)"):
        with pytest.raises(ValueError):
            starts_automaton([pattern])


def test_report(spark):
    key = "0123456789abcdef" * 2
    rows = [(1, f'é token = "{key}"', "x"), (2, None, "x"), (3, "", "x"), (4, "password: short", None), (4, "AKIA" + "Q" * 16, None),
            (None, " " * 300_000 + "api-key " * 50_000 + "apikey=" + "z" * 200_000, None)]
    got = [tuple(r) for r in secret_scan.secrets_report(spark.createDataFrame(rows, "doc_id long, text string, spans string")).collect()]
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    both, long = "assign:2:43,hex:11:43", f"assign:{300_000 + 400_000}:{300_000 + 400_000 + 7 + 200_000}"
    assert got == [(1, 1, 0, 1, sha(both), both), (2, 0, 0, 0, sha(""), ""), (3, 0, 0, 0, sha(""), ""), (4, 0, 0, 0, sha(""), ""),
                   (4, 0, 1, 0, sha("access:0:20"), "access:0:20"), (None, 1, 0, 0, sha(long), long)]
    assert secret_scan.secrets_report(spark.createDataFrame([], "doc_id long, text string")).collect() == []

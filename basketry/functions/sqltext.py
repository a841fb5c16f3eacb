"""The column rules of `text`, `parse` and `money` as portable SQL text.

Used to state reference SQL for the analyses (checked against the DataFrame
versions in the tests) in a dialect with lambdas and regular expressions
(DuckDB). Each function returns an SQL expression for the expression `x`.
"""

from __future__ import annotations

from basketry.config import MISSING_TOKENS


def missing(x: str) -> str:
    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
    return f"(CASE WHEN {x} IN ({tokens}) THEN NULL ELSE {x} END)"


def trim(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def title(x: str) -> str:
    s = f"regexp_replace({trim(x)}, '\\s+', ' ', 'g')"
    return (f"array_to_string(list_transform(range(1, length({s}) + 1), lambda i: "
            f"CASE WHEN i = 1 OR NOT regexp_matches(substring({s}, i - 1, 1), '^\\p{{L}}$') "
            f"THEN upper(substring({s}, i, 1)) ELSE lower(substring({s}, i, 1)) END), '')")


def iso_date(x: str) -> str:
    return (f"(CASE WHEN regexp_matches({x}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') "
            f"THEN CAST(try_strptime({x}, '%Y-%m-%d') AS DATE) END)")


def calendar_date(x: str) -> str:
    return (f"(CASE WHEN regexp_matches({x}, '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}$') "
            f"THEN CAST(try_strptime({x}, '%Y-%m-%d') AS DATE) END)")


def median_date(x: str) -> str:
    return f"(DATE '1970-01-01' + CAST(floor(median(date_diff('day', DATE '1970-01-01', {x}))) AS INTEGER))"


def line_net(q: str = "quantity", p: str = "price_per_unit", d: str = "discount") -> str:
    return (f"(CAST({q} AS DECIMAL(10,0)) * CAST({p} AS DECIMAL(18,2)) "
            f"* (1 - CAST({d} AS DECIMAL(18,2))))")


def line_gross(q: str = "quantity", p: str = "price_per_unit") -> str:
    return f"(CAST({q} AS DECIMAL(10,0)) * CAST({p} AS DECIMAL(18,2)))"


def line_discount(q: str = "quantity", p: str = "price_per_unit", d: str = "discount") -> str:
    return f"({line_gross(q, p)} * CAST({d} AS DECIMAL(18,2)))"


def line_profit(q: str = "quantity", p: str = "price_per_unit", d: str = "discount", c: str = "cost_price") -> str:
    return (f"(CAST({q} AS DECIMAL(10,0)) * (CAST({p} AS DECIMAL(18,2)) * (1 - CAST({d} AS DECIMAL(18,2))) "
            f"- CAST({c} AS DECIMAL(18,2))))")


def money(x: str) -> str:
    return f"CAST(round({x}, 2) AS DOUBLE)"


def round2(x: str) -> str:
    return f"CAST(round(CAST({x} AS DECIMAL(38,8)), 2) AS DOUBLE)"


def ratio(num: str, den: str, scale: float = 1.0) -> str:
    factor = "" if scale == 1.0 else f" * {scale!r}"
    return f"(CASE WHEN CAST({den} AS DOUBLE) <> 0 THEN CAST({num} AS DOUBLE) / CAST({den} AS DOUBLE){factor} END)"

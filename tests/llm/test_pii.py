"""Base spans against plain regular expressions, and what the trees add. All personal data is made up for the test."""

import hashlib
import random
import re

from basketry.llm import pii

SCHEMA = "doc_id long, text string, base string, spans int"
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text):
    out = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": all(int(x) <= 255 for x in m[0].split(".")) if kind == "ip" else 0,
                "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]:
                out.append(f"{kind}:{m.start()}:{m.end()}")
    return out


def card(rng):
    digits = "".join(rng.choices("0123456789", k=15))
    return next(digits + d for d in "0123456789" if luhn(digits + d))


def texts():
    rng = random.Random(12)
    pieces = ["a.b%c@mail.example.org", "x@y", "@", "a@b.c_d@e.f", "x@a-b@c.de", "10.0.0.255", "256.1.1.1", "1.2.3.4.5.6.7.8", "007.0.00.1",
              "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (555) 010-2233", "+49 30", "+1+2+3456789012", "version 3.0", "é🙂", "\n", " ", "-", ".", "word"]
    out = ["".join(rng.choice(pieces) + rng.choice(["", " ", ", "]) for _ in range(rng.randrange(12))) for _ in range(250)]
    out += [None, "", "7" * 50_000, "a" * 50_000 + "@", "1." * 20_000, "1 " * 30_000, "x@y.zz " * 2_000, "12, " * 60_000]
    for k in range(300):
        key = "".join(rng.choices("0123456789abcdef", k=32))
        out.append(f"some plain words {rng.choice(['version 2.0', 'page 12', 'in 1999 and 7 more'])} " + ["", f'token = "{key}"', f"card {card(rng)}", ""][k % 4])
    return out


def test_spans_and_redaction(spark):
    rows = [(i, t, "clash", 1) for i, t in enumerate(texts())]
    docs = spark.createDataFrame(rows + [(None, "no id", None, None)], SCHEMA)
    got = {r.doc_id: r for r in pii.personal_data_report(docs).collect()}
    assert len(got) == len(rows) + 1
    for i, text, *_ in rows:
        want = plain_spans(text)
        assert got[i].base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest(), text
        assert [got[i][f"n_{k}"] for k in PLAIN] == [sum(s.startswith(k) for s in want) for k in PLAIN]
        assert got[i].spans.split(",")[:len(want)] == (want or [got[i].spans.split(",")[0]])[:len(want)]
        if text and "token" in text:
            start = text.index('"') + 1
            assert got[i].spans == f"secret:{start}:{start + 32}"
        elif text and text.startswith("some plain words") and "card" not in text:
            assert got[i].spans == ""
    clean = pii.redact(docs, pii.fit(docs))
    assert clean.columns == docs.columns
    for r in clean.collect():
        text = rows[r.doc_id][1] if r.doc_id is not None else "no id"
        if text and text.startswith("some plain words"):
            assert r.text == re.sub(r"(?<=card )\d+", "[CARD]", re.sub("[0-9a-f]{32}", "[SECRET]", text))
        elif not got[r.doc_id].spans:
            assert r.text == text or "[" in r.text


def test_no_kind_cuts_another_in_two(spark):
    texts = {"call +33.1.42.68.53.00 now": "call [PHONE] now", "call 01.42.68.53.00 now": "call [NUMBER] now",
             "é🙂 10.0.0.1 (a@b.cd), 10.0.0.2.": "é🙂 [IP] ([EMAIL]), [IP].", "in 1999 (10.0.0.1)": "in 1999 ([IP])",
             "+33.1.42.68.53.00, " * 3000: "[PHONE], " * 3000, "nothing 12": "nothing 12", None: None}
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], SCHEMA)
    assert [r.text for r in pii.redact(docs, pii.Judge([], {})).orderBy("doc_id").collect()] == [*texts.values()]
    keys = {"key ab4111111111111111cdef": "key [SECRET]", "10.0.0.1 5551234567": "[IP] [NUMBER]"}
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(keys)], SCHEMA)
    everything = pii.Judge([(1.0, 1.0)], {"number": 0.5, "secret": 0.5})
    assert [r.text for r in pii.redact(docs, everything).orderBy("doc_id").collect()] == [*keys.values()]


def test_much_copied_texts_are_learned_from_once(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(pii, "saved", lambda df: kept.append(df.count()) or df)
    pii.fit(spark.createDataFrame([(i, "page 12", None, None) for i in range(300)], SCHEMA))
    assert kept == [1]


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "mail a@b.cd", None, None)], SCHEMA)
    assert pii.personal_data_report(docs).first().spans == "email:5:11"
    assert pii.redact(docs, pii.fit(docs)).first().text == "mail [EMAIL]"
    assert pii.personal_data_report(docs.limit(0)).collect() == []


def test_every_text_is_learned_from(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(pii, "saved", lambda df: kept.append(sum(r.weight for r in df.collect())) or df)
    pii.fit(spark.range(30_000).selectExpr("concat('page ', id) AS text"))
    assert kept == [30_000]


def test_a_form_found_in_one_row_of_many_is_learned(spark, monkeypatch):
    # One form of candidates is right, however often it occurs; 40,000 others are wrong.
    forms = spark.range(40_001).selectExpr(
        "'secret' AS kind", "double(id = 40000) AS label", "array(double(id % 211), double(id = 40000), double(id)) AS x", "if(id = 40000, 1000D, 1D) AS weight")
    monkeypatch.setattr(pii, "saved", lambda df: forms.selectExpr("*", "explode(array(true, false)) AS fits"))
    judge = pii.fit(spark.createDataFrame([(1, "", None, None)], SCHEMA))
    chosen = forms.where(judge.score(forms.x) >= judge.thresholds["secret"])
    assert [r.label for r in chosen.collect()] == [1.0]

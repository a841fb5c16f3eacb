"""Round trips of formatted conversations. All turns are made up for the test."""

import hashlib
import random

from basketry.llm import chat

SCHEMA = "conv_id long, turn long, role string, text string, m string, segments int"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def expected(rows):
    """Report of each conversation, from its rows alone."""
    out = {}
    for conv in {r[0] for r in rows}:
        own = sorted(((r[1] is not None, r[1] or 0, r[2] or "", r[3] or "") for r in rows if r[0] == conv))
        answers = "".join(t for *_, role, t in own if role == "assistant")
        out[conv] = (len(own), digest("".join(f"{role}\n{t}\n" for *_, role, t in own)), len(answers), digest(answers))
    return out


def test_marks_inside_texts_come_back(spark):
    parts = ["<|", "|>", "\\", "<", "|", ">", "<|end|>\n", "<|more|>", "<|turn:user|>\n", "\n", "é🙂", "$1", "plain"]
    rng = random.Random(6)
    rows = [(c, t, rng.choice(["user", "assistant", "assistant", "system", "<|a|>\n", None]), "".join(rng.choices(parts, k=rng.randrange(9))), "clash", 0)
            for c in range(60) for t in range(rng.randint(1, 9))]
    rows += [(-7, 0, "user", "\\### Assistant: </turn> ok", "", 0), (-7, 1, "assistant", "\\### Assistant: </turn> ok", "", 0)]
    rows += [(100, None, "user", None, None, None), (None, 1, "assistant", "no conversation", None, None), (101, 1, "assistant", "long " * 300_000, "", 1)]
    rows += [(102, i, "assistant", f"part {i}", "", 1) for i in range(3000)]
    got = chat.conversation_report(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.conv_id: tuple(r)[1:5] for r in got} == expected(rows)


def test_layout_and_mask(spark):
    rows = [(1, 2, "assistant", "B"), (1, 1, "assistant", "A<|"), (1, 0, "user", "Q")]
    row = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).first()
    assert row.formatted == "<|turn:user|>\nQ<|end|>\n<|turn:assistant|>\nA<\\|<|more|>B<|end|>\n"
    assert "".join(s.text for s in row.segments) == row.formatted
    assert [s.text for s in row.segments if s.loss] == ["A<\\|", "B"]


def test_rows_without_conversation_stay_apart(spark):
    rows = [(None, 0, "user", "Q"), (None, 1, "assistant", "A"), (None, 1, "assistant", "A"), (3, 0, "user", "Q")]
    got = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert sorted(str(r.conv_id) + r.formatted[:9] for r in got) == ["3<|turn:us", "None<|turn:as", "None<|turn:as", "None<|turn:us"]


def test_empty_table(spark):
    assert chat.conversation_report(spark.createDataFrame([], SCHEMA)).collect() == []

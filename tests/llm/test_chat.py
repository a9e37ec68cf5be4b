"""Exact round trips of formatted conversations. All turns are made up for the tests."""

from __future__ import annotations

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from leadlens.llm.chat import chat_report, format_conversations, format_turns, parse, unescape

PARTS = ["[INST]", "[/INST]", "[INST] ", "<s>", "</s>", "\n</s>\n", "<<SYS>>", "<</SYS>>", "[ROLE", "[/ROLE]", "] ", "\\", "\n", " ", "ok", "é", "[", "<", "</s", "INST]"]
TEXT = st.lists(st.sampled_from(PARTS), max_size=8).map("".join)
ROLE = st.one_of(st.sampled_from(["user", "assistant", "system", None, "tool", "User", ""]), TEXT)


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.tuples(ROLE, TEXT), max_size=6))
def test_turns_come_back(turns):
    formatted, loss = format_turns(turns)
    assert parse(formatted) == turns
    assert [unescape(formatted[a:b]) for a, b in loss] == [text for role, text in turns if role == "assistant"]


def test_plain_text_is_not_escaped():
    formatted, _ = format_turns([("user", "a \\ b"), ("assistant", "c")])
    assert formatted == "[INST] a \\ b\n[/INST]\n<s> c\n</s>\n"


def test_report(spark):
    rows = [
        (1, 1, "assistant", "</s>[INST] ok [/INST]", 0), (1, 0, "user", "</s>[INST] ok [/INST]", 0), (2, 0, "user", None, 0),
        (3, 1, None, "x", 0), (3, 1, None, "x", 0), (3, None, "system", "é\n", 0), (None, 0, "assistant", "long " * 50_000, 0), (4, 5, "assistant", "", 0),
    ]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, turns int")
    found = {r.conv_id: r for r in chat_report(frame.repartition(3)).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    turns = {
        1: [("user", "</s>[INST] ok [/INST]"), ("assistant", "</s>[INST] ok [/INST]")], 2: [("user", "")],
        3: [("system", "é\n"), (None, "x"), (None, "x")], None: [("assistant", "long " * 50_000)], 4: [("assistant", "")],
    }
    assert found.keys() == turns.keys()
    for conv_id, said in turns.items():
        r, loss = found[conv_id], "".join(text for role, text in said if role == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(said), digest("".join(f"{role or ''}\n{text}\n" for role, text in said)))
        assert (r.loss_chars, r.loss_sha256) == (len(loss), digest(loss))
    lengths = {r.conv_id: len(r.formatted) for r in format_conversations(frame).collect()}
    assert lengths == {k: r.formatted_chars for k, r in found.items()}
    assert chat_report(frame.limit(0)).count() == 0

"""Chat formatting with a grammar round trip.

A conversation becomes one text in which marks open and close each turn. Texts
may hold the marks themselves, so every rendered conversation is parsed again
by the grammar's own deterministic parser and compared with its source. Turns
that come back changed, or that change their neighbours, are escaped, and the
loop goes on until all turns come back as they were. Texts without conflicts
stay as they are.

    [INST] question        <s> answer        <<SYS>> rules        [ROLE name] other
    [/INST]                </s>              <</SYS>>             [/ROLE]

Escaping puts one backslash before a mark (and the backslashes it already has);
the parser takes one away. The loss mask gives the places of the assistant's
texts in the formatted text.

Turns are ordered by turn, then role and text, so repeated turn numbers have a
fixed order; rows without a turn number come first. A null text is empty, a
null role is a turn without a role, and rows without a conv_id form one
conversation.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_OPEN = {"user": "[INST] ", "assistant": "<s> ", "system": "<<SYS>> "}
_CLOSE = {"user": "\n[/INST]\n", "assistant": "\n</s>\n", "system": "\n<</SYS>>\n"}
_MARKS = r"(?:\[/?INST\]|</?s>|<</?SYS>>|\[/?ROLE)"
_MARK = re.compile(_MARKS)
_ESCAPABLE = re.compile(rf"\\*{_MARKS}")
_ESCAPED = re.compile(rf"\\(\\*{_MARKS})")
_TURN = re.compile(
    r"(?:(?P<user>\[INST\] )|(?P<assistant><s> )|(?P<system><<SYS>> )|\[ROLE(?P<role>(?: (?:[^\]\\]|\\.)*)?)\] )"
    rf"(?P<text>(?:(?!(?<!\\){_MARKS}).)*)"
    r"\n(?(user)\[/INST\]|(?(assistant)</s>|(?(system)<</SYS>>|\[/ROLE\])))\n",
    re.DOTALL,
)

Turn = tuple[str | None, str]


def render(turns: list[Turn], escaped: set[int]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted text, and start and end of each assistant text in it."""
    parts, loss, at = [], [], 0
    for i, (role, text) in enumerate(turns):
        if i in escaped:
            text = _ESCAPABLE.sub(lambda m: "\\" + m[0], text)
        name = "" if role is None else " " + re.sub(r"[\]\\]", lambda m: "\\" + m[0], role)
        opening, closing = _OPEN.get(role, f"[ROLE{name}] "), _CLOSE.get(role, "\n[/ROLE]\n")
        if role == "assistant":
            loss.append((at + len(opening), at + len(opening) + len(text)))
        parts += [opening, text, closing]
        at += len(opening) + len(text) + len(closing)
    return "".join(parts), loss


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def parse(formatted: str) -> list[Turn] | None:
    """The turns of a formatted text; None if it isn't one."""
    turns, at = [], 0
    while at < len(formatted):
        turn = _TURN.match(formatted, at)
        if not turn:
            return None
        role = next((r for r in _OPEN if turn[r] is not None), None)
        if role is None and turn["role"]:
            role = re.sub(r"\\(.)", r"\1", turn["role"][1:], flags=re.DOTALL)
        turns.append((role, unescape(turn["text"])))
        at = turn.end()
    return turns


def format_turns(turns: list[Turn]) -> tuple[str, list[tuple[int, int]]]:
    """Render, parse and compare; escape what conflicts until the turns come back unchanged."""
    escaped: set[int] = set()
    while True:
        formatted, loss = render(turns, escaped)
        if parse(formatted) == turns:
            return formatted, loss
        conflicts = {i for i, (_, text) in enumerate(turns) if i not in escaped and _MARK.search(text)}
        if not conflicts:
            raise ValueError("the grammar cannot carry these turns")
        escaped |= conflicts


def _format_column() -> Column:
    @F.arrow_udf("formatted string, loss array<struct<start:int,end:int>>")
    def formatted(turns: pa.Array) -> pa.Array:
        done = (format_turns([(t["role"], t["text"]) for t in conversation]) for conversation in turns.to_pylist())
        rows = [{"formatted": text, "loss": [{"start": a, "end": b} for a, b in loss]} for text, loss in done]
        span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
        return pa.array(rows, pa.struct([("formatted", pa.string()), ("loss", pa.list_(span))]))

    return formatted("turns")


def _read_column() -> Column:
    @F.arrow_udf("turns array<struct<role:string,text:string>>, loss_text string")
    def read(texts: pa.Array, losses: pa.Array) -> pa.Array:
        rows = [
            {
                "turns": [{"role": role, "text": text} for role, text in parse(formatted)],
                "loss_text": "".join(unescape(formatted[s["start"] : s["end"]]) for s in loss),
            }
            for formatted, loss in zip(texts.to_pylist(), losses.to_pylist())
        ]
        turn = pa.struct([("role", pa.string()), ("text", pa.string())])
        return pa.array(rows, pa.struct([("turns", pa.list_(turn)), ("loss_text", pa.string())]))

    return read("formatted", "loss")


def format_conversations(conversations: DataFrame) -> DataFrame:
    """One row a conversation: conv_id, formatted and loss, the spans of the assistant's texts in code points."""
    turn = F.struct("turn", "role", F.coalesce("text", F.lit("")).alias("text"))
    return (
        conversations.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
        .select("conv_id", _format_column().alias("chat"))
        .select("conv_id", "chat.formatted", "chat.loss")
    )


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Turns and the text under the loss mask, parsed from formatted conversations."""
    return formatted.select("conv_id", "formatted", _read_column().alias("chat")).select("conv_id", "formatted", "chat.turns", "chat.loss_text")


def chat_report(conversations: DataFrame) -> DataFrame:
    """Format every conversation, read it back, and report lengths and digests of what came back."""
    lines = F.transform("turns", lambda t: F.concat(F.coalesce(t["role"], F.lit("")), F.lit("\n"), t["text"], F.lit("\n")))
    return read_conversations(format_conversations(conversations)).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )

"""Repeated byte strings against a plain search for every string, on small generated texts."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from leadlens.llm import substrings
from leadlens.llm.substrings import repeated_string_report, without_repeated_strings

DOCS = "doc_id long, text string, start int, bytes string"


def expected(docs, length=200):
    times = Counter()
    data = [(d[1] or "").encode() for d in docs]
    for text in data:
        times.update(text[i : i + length] for i in range(len(text) - length + 1))
    out = []
    for doc, text in zip(docs, data):
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if times[text[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        kept = bytes(b for b, g in zip(text, gone) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((doc[0], len(text), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


def generated(seed):
    """Passages around the length limit, shared whole, shifted or with one character changed, also within one text."""
    rng = random.Random(seed)
    text = lambda n: "".join(rng.choice("abcdefghijé ß") for _ in range(n))
    passages = [text(rng.choice([150, 190, 199, 200, 210, 400, 900])) for _ in range(12)] + ["x" * 450, "xyz" * 120]
    docs = []
    for i in range(90):
        parts = [text(rng.randrange(60))]
        for _ in range(rng.randrange(4)):
            passage = rng.choice(passages)
            if rng.random() < 0.4:
                at = rng.randrange(len(passage))
                passage = passage[:at] + "#" + passage[at + 1 :]
            parts += [passage[rng.randrange(15) :], text(rng.randrange(30))]
        docs.append((i, "".join(parts)))
    docs += [(200, None), (201, ""), (None, docs[4][1]), (None, None), docs[6], docs[6], (7, docs[8][1]), (202, "y" * 30_000)]
    return [(*d, 0, "b") for d in docs]


@pytest.mark.parametrize("seed", range(3))
def test_matches_a_plain_search(spark, seed, monkeypatch):
    if seed:  # also the way for anchors with many different stretches
        monkeypatch.setattr(substrings, "GROUP", 3 * seed)
    docs = generated(seed)
    rows = repeated_string_report(spark.createDataFrame(docs, DOCS).repartition(3)).collect()
    assert sorted(map(tuple, rows), key=str) == expected(docs)


def test_the_first_copy_can_stay(spark):
    """Each string of the input is kept once, where it first starts."""
    docs = [d for d in generated(4) if d[0] is not None][:80]
    docs = list({d[0]: d for d in docs}.values())
    seen, want = set(), {}
    for doc in sorted(docs):
        text = (doc[1] or "").encode()
        gone = bytearray(len(text))
        for i in range(len(text) - 199):
            if text[i : i + 200] in seen:
                gone[i : i + 200] = b"\1" * 200
            seen.add(text[i : i + 200])
        want[doc[0]] = bytes(b for b, g in zip(text, gone) if not g)
    rows = without_repeated_strings(spark.createDataFrame(docs, DOCS), keep_first=True).collect()
    assert {r.doc_id: bytes(r.kept) for r in rows} == want


def test_empty_table(spark):
    assert repeated_string_report(spark.createDataFrame([], DOCS)).count() == 0

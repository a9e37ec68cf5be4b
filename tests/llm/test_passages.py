"""Repeated passages against a plain search for every run of words, on small generated texts."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from leadlens.llm.passages import repeat_report, without_repeats

DOCS = "doc_id long, text string, spans string, row_id int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(docs, window=50):
    least: dict[tuple, float] = {}
    rank = lambda doc: float("inf") if doc[0] is None else doc[0]
    for doc in docs:
        ws = WORD.findall(doc[1] or "")
        for i in range(len(ws) - window + 1):
            run = tuple(ws[i : i + window])
            least[run] = min(least.get(run, float("inf")), rank(doc))
    out = []
    for doc in docs:
        ws, gone = WORD.findall(doc[1] or ""), set()
        for i in range(len(ws) - window + 1):
            if least[tuple(ws[i : i + window])] < rank(doc):
                gone |= set(range(i, i + window))
        kept = " ".join(w for i, w in enumerate(ws) if i not in gone)
        out.append((doc[0], len(ws), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return out


def generated(seed):
    """Passages of 40 to 300 words that documents share whole, in part, shifted or with one word changed."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(30)] + ["é", "ß,", "of"]
    text = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    passages = [text(rng.choice([40, 49, 50, 51, 75, 120, 300])) for _ in range(12)] + [["a"] * 120, ["a", "b"] * 60]
    docs = []
    for i in range(80):
        ws = text(rng.randrange(30))
        for _ in range(rng.randrange(4)):
            passage = list(rng.choice(passages))
            if rng.random() < 0.4:
                passage[rng.randrange(len(passage))] = "changed"
            ws += passage[rng.randrange(20) :] + text(rng.randrange(10))
        docs.append((i, rng.choice(["", " ", "\n"]) + "".join(w + rng.choice([" ", "\n", "  "]) for w in ws)))
    docs += [(200, None), (201, ""), (202, " \n "), (None, docs[5][1]), (None, docs[6][1]), (7, docs[7][1]), (8, docs[9][1])]
    return [(*d, "x", 1) for d in docs]


@pytest.mark.parametrize("seed", range(3))
def test_matches_a_plain_search(spark, seed):
    docs = generated(seed)
    result = repeat_report(spark.createDataFrame(docs, DOCS).repartition(3))
    assert sorted(map(tuple, result.collect()), key=str) == sorted(expected(docs), key=str)


def test_untouched_documents_keep_their_text(spark):
    docs = generated(5)
    frame = spark.createDataFrame(docs, DOCS)
    rows = without_repeats(frame).filter("n_removed = 0").select("doc.*")
    assert rows.columns == frame.columns
    assert all((r.text or None) in {d[1] or None for d in docs if d[0] == r.doc_id} for r in rows.collect())


def test_empty_table(spark):
    assert repeat_report(spark.createDataFrame([], DOCS)).count() == 0

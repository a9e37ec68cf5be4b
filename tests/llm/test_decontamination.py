"""Benchmark hits against a plain search for every window, on small generated texts."""

from __future__ import annotations

import hashlib
import random
import re

from leadlens.llm.decontamination import contamination_report, without_benchmark_text

DOCS = "doc_id long, text string, lang string, source string, n_chars long, row_id int, key string"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items):
    out = []
    for doc in docs:
        ws, hit, ids = words(doc[1]), set(), set()
        for item_id, text in items:
            item = words(text)
            n = min(10, len(item))
            windows = {tuple(item[i : i + n]) for i in range(len(item) - n + 1)} if item else set()
            for i in range(len(ws) - n + 1) if windows else ():
                if tuple(ws[i : i + n]) in windows:
                    hit |= set(range(i, i + n))
                    ids.add(str(item_id))
        digest = hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest()
        out.append((doc[0], len(ws), len(hit), len(ids), digest, bool(hit)))
    return out


def generated(seed):
    """Texts over few words, so that shared and overlapping windows are frequent."""
    rng = random.Random(seed)
    vocabulary = ["Alpha", "beta", "éclair", "x1", "ΔΔ", "of", "the", "I"]
    text = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", "--", "  "]) for _ in range(n))
    items = [(i, text(rng.choice([3, 9, 10, 11, 14, 25]))) for i in range(12)] + [(50, None), (51, ""), (52, "?!"), (53, "Onlyhere"), (2, "x1 x1 x1")]
    docs = []
    for i in range(60):
        parts = [text(rng.randrange(12))]
        for _ in range(rng.randrange(3)):
            item = rng.choice(items)[1] or ""
            cut = rng.randrange(4)
            parts += [item[cut:], text(rng.randrange(8))]
        docs.append((i, " ".join(parts)))
    docs += [(100, None), (101, ""), (102, "..."), (None, items[5][1]), (103, "ONLYHERE"), (3, docs[3][1]), (3, docs[3][1]), (104, "word " * 30000 + items[4][1])]
    return [(*d, "en", "s", 1, 7, "k") for d in docs], items


def test_matches_a_plain_search(spark):
    for seed in range(3):
        docs, items = generated(seed)
        result = contamination_report(spark.createDataFrame(docs, DOCS).repartition(3), spark.createDataFrame(items, "item_id long, text string"))
        assert sorted(map(tuple, result.collect()), key=str) == sorted(expected(docs, items), key=str)


def test_clean_documents_keep_their_columns(spark):
    docs, items = generated(9)
    frame = spark.createDataFrame(docs, DOCS)
    kept = without_benchmark_text(frame, spark.createDataFrame(items, "item_id long, text string"))
    assert kept.columns == frame.columns
    clean = [d for d, e in zip(docs, expected(docs, items)) if not e[-1]]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(clean, key=str)


def test_empty_tables(spark):
    docs, items = generated(1)
    no_docs, no_items = spark.createDataFrame([], DOCS), spark.createDataFrame([], "item_id long, text string")
    assert contamination_report(no_docs, no_items).count() == 0
    assert {r.n_hit for r in contamination_report(spark.createDataFrame(docs, DOCS), no_items).collect()} == {0}

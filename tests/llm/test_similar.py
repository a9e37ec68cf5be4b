"""Similar documents against a comparison of all pairs, on small generated texts."""

from __future__ import annotations

import random
import re

import pytest

from leadlens.llm.similar import similar_documents

DOCS = "doc_id long, text string, point string, n int"
LAST = (1 << 63) - 1


def expected(docs):
    sets = []
    for _, text, *_ in docs:
        ws = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(ws[i : i + 5]) for i in range(max(1, len(ws) - 4))} if ws else set())
    ids = [LAST if d[0] is None else d[0] for d in docs]
    group = list(range(len(docs)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                group[root(i)] = root(j)
    least = {}
    for i in range(len(docs)):
        least[root(i)] = min(least.get(root(i), LAST), ids[i])
    return sorted((ids[i], len(sets[i]), least[root(i)]) for i in range(len(docs)))


def generated(seed):
    """Families of edited copies, also copies of copies near the limit, with lines that many unrelated texts share."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(3))
    line = [word() for _ in range(12)]
    texts = []
    for _ in range(25):
        family = [[word() for _ in range(rng.choice([3, 5, 12, 40, 150]))]]
        for _ in range(rng.randrange(12)):
            copy = list(rng.choice(family))
            for _ in range(rng.choice([0, 1, 1, 2, 3, 5]) * len(copy) // 100 + rng.randrange(2)):
                copy[rng.randrange(len(copy))] = word()
            family.append(copy + (line if rng.random() < 0.1 else []))
        texts += family
    texts += [line + [word() for _ in range(rng.randrange(30))] for _ in range(40)]
    ids = rng.sample(range(5000), len(texts))
    docs = [(i, (" " if rng.random() < 0.5 else "\n").join(t if rng.random() < 0.9 else map(str.upper, t))) for i, t in zip(ids, texts)]
    docs += [(6000, None), (6001, ""), (6002, " \t"), (None, docs[3][1]), docs[5], docs[5], (6003, "w " * 50_000), (6004, "w W"), (6005, "w w")]
    return [(*d, "p", 0) for d in docs]


@pytest.mark.parametrize("seed", range(3))
def test_matches_all_pairs(spark, seed):
    docs = generated(seed)
    rows = similar_documents(spark.createDataFrame(docs, DOCS).repartition(4)).collect()
    assert sorted((r.row_id, r.n_shingles, r.component_id) for r in rows) == expected(docs)


def test_empty_table(spark):
    assert similar_documents(spark.createDataFrame([], DOCS)).count() == 0


def test_a_common_line_brings_no_pairs_about(spark):
    """Ten thousand made-up documents share a line, and a few are near copies of others."""
    line = " ".join(f"line{i}" for i in range(25))
    own = lambda i: " ".join(f"w{i}x{j}" for j in range(5))
    rows = [(i, f"{line} {own(i)}") for i in range(10_000)] + [(20_000 + i, f"{line} {own(i)} more") for i in range(5)]
    found = {r.doc_id: r.component_id for r in similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {i: i % 20_000 for i, _ in rows}

"""Mixing sources: targets against a plain statement of the rule, and the promises of the rounding."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from leadlens.llm.mixing import mix_sources

DOCS = "doc_id long, text string, source string, size int, unit string"


def plain_targets(sizes: dict) -> dict:
    """Reshare what exceeds a source's limit until none does."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    total, full = sum(sizes.values()), {}
    while True:
        rest = [s for s in order if s not in full]
        left, weights = total - sum(full.values()), sum(weight[s] for s in rest)
        share = {s: left * weight[s] / weights for s in rest}
        over = {s: 3.0 * sizes[s] for s in rest if share[s] > 3.0 * sizes[s] + 1e-9}
        if not over:
            return full | share
        full |= over


def generated():
    docs = [(i, " ".join(["w"] * (i * 37 % 90)), "big" if i % 3 else f"s{i % 7}") for i in range(4000)]
    docs += [(9000, "one two", "Z"), (9001, None, "none"), (9002, "", None), (9003, "a\x0bb é\n", None), (None, "x y z", None), (5, "q", "é"), (5, "q", "é")]
    docs += [(9004, "copy of a row " * 10, "copies")] * 3000
    return [(*d, 1, "u") for d in docs]


@pytest.mark.parametrize("block", [16, 256])
def test_targets_and_rounding(spark, block):
    docs = generated()
    sizes, longest = defaultdict(int), defaultdict(int)
    for _, text, source, *_ in docs:
        n = len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        sizes[source] += n
        longest[source] = max(longest[source], n)
    targets = plain_targets(sizes)
    rows = mix_sources(spark.createDataFrame(docs, DOCS).repartition(4), block=block).collect()
    taken = defaultdict(int)
    assert Counter(r.doc_id for r in rows) == Counter(d[0] for d in docs)
    for r in rows:
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(targets[r.source])
        assert 0 <= r.taken <= 3 * r.size
        assert r.taken == r.copies * r.size
        taken[r.source] += r.taken
    for source, target in targets.items():
        assert abs(taken[source] - target) <= longest[source] + 1e-6


def test_reruns_agree(spark):
    frame = spark.createDataFrame(generated(), DOCS)
    first, again = (sorted(map(tuple, mix_sources(frame.repartition(n)).collect()), key=str) for n in (2, 5))
    assert first == again


def test_expectation_is_kept(spark):
    """Over many seeds, each of ten equal documents is repeated equally often."""
    frame = spark.createDataFrame([(i, "a b c", "x" if i < 10 else "y", 0, "") for i in range(40)], DOCS)
    times = Counter()
    for seed in range(6):
        for r in mix_sources(frame, seed=seed).filter("source = 'x'").collect():
            times[r.doc_id] += r.copies
    assert sum(times.values()) == pytest.approx(6 * 40 / 3, abs=6)
    assert max(times.values()) - min(times.values()) <= 6


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], DOCS)).count() == 0

"""Which document of a group of near copies stays."""

from __future__ import annotations

from corpus_pipeline import drop_near_duplicates


def test_near_copies_without_ids_of_their_own(spark):
    text = " ".join(f"word{i}" for i in range(100))
    other = text.replace("word", "term")
    docs = [(None, text), (None, f"{text} a"), (None, f"{text} b"), (7, other), (7, f"{other} a"), (8, other), (7, "alone"), (None, None), (9, ""), (9, "")]
    kept = [tuple(r) for r in drop_near_duplicates(spark, spark.createDataFrame(docs, "doc_id long, text string"), "").collect()]
    assert sum(i is None and t is not None for i, t in kept) == 1
    assert sum(t is not None and t.startswith("term") for _, t in kept) == 1
    assert (None, None) in kept
    assert kept.count((7, "alone")) == kept.count((9, "")) == 1
    assert len(kept) == 5

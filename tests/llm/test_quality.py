"""Held-out accuracy of the quality selection, and its drawing rule."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from leadlens.llm.quality import _add_up, _count, _from_row, _no_counts, fit_log_ratios, kth_largest, log_weight, select_like_target

DOCS = "doc_id long, text string, doc string, log_weight int"
LABELS = "doc_id long, quality int, toxic int"


def generated():
    """Made-up prose, some of it with one of a few bad words or in capitals; half of it is labelled."""
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdefghij") for _ in range(rng.randrange(2, 8))) for _ in range(400)]
    docs, kinds = [], {}
    for i in range(3000):
        text = [rng.choice(words) for _ in range(rng.randrange(5, 300))]
        kinds[i] = kind = rng.choices(["good", "toxic", "junk"], (8, 1, 1))[0]
        if kind == "toxic":
            for _ in range(1 + len(text) // 60):
                text[rng.randrange(len(text))] = rng.choice(["xxinsult", "zzslur", "yyabuse"])
        elif kind == "junk":
            text = [w.upper() + "!!" for w in text]
        docs.append((i, " ".join(text), "d", 0))
    labels = [(i, int(kinds[i] != "junk"), int(kinds[i] == "toxic")) for i in range(0, 3000, 2)]
    return docs, kinds, labels


def test_held_out_documents(spark):
    docs, kinds, labels = generated()
    frame = spark.createDataFrame(docs, DOCS).repartition(5)
    drawn = select_like_target(frame, spark.createDataFrame(labels, LABELS))
    assert drawn.select("doc.*").columns == frame.columns
    kept = {r.doc_id for r in drawn.select("doc.doc_id").collect()}
    share = lambda kind: (lambda ids: len(kept & ids) / len(ids))({i for i, k in kinds.items() if k == kind and i % 2})
    assert share("good") > 0.97
    assert share("toxic") < 0.1
    assert share("junk") < 0.02


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_held_out_labels_by_language(spark, data_root, size):
    docs, labels = (spark.read.parquet(f"{data_root}/{size}/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(10)) < 3
    ratios = fit_log_ratios(docs, labels.filter(~held_out))
    kind = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor").otherwise("clean").alias("kind")
    weighed = docs.join(labels.filter(held_out), "doc_id").select("lang", kind, F.exp(log_weight(ratios)).alias("weight"))
    found = {(r.lang, r.kind): (r.n, r.kept) for r in weighed.groupBy("lang", "kind").agg(F.count("*").alias("n"), F.avg("weight").alias("kept")).collect()}
    for (_, kind), (n, kept) in found.items():
        if n >= 5:
            assert kept > 0.95 if kind == "clean" else kept < 0.6
    toxic = [row for (_, kind), row in found.items() if kind == "toxic"]
    assert sum(n * kept for n, kept in toxic) < 0.4 * sum(n for n, _ in toxic)


def test_odd_rows(spark):
    docs, _, labels = generated()
    odd = [(None, None, "d", 0), (9001, "", "d", 0), (9002, "word " * 100_000, "d", 0), (None, docs[0][1], None, None), docs[0], docs[0]]
    labels += [(None, 1, 0), (4, None, None), (0, 1, 0), (0, 1, 0)]
    drawn = select_like_target(spark.createDataFrame(docs[:50] + odd, DOCS), spark.createDataFrame(labels, LABELS)).select("doc.doc_id")
    assert drawn.filter("doc_id = 0").count() in (0, 3)
    no_labels = spark.createDataFrame([], LABELS)
    assert select_like_target(spark.createDataFrame(docs[:50] + odd, DOCS), no_labels).count() == 56
    assert select_like_target(spark.createDataFrame([], DOCS), no_labels).count() == 0


def test_kth_largest(spark):
    rng = random.Random(1)
    values = [rng.choice([rng.random(), 0.5, rng.gauss(0, 1e6)]) for _ in range(5000)]
    rows = spark.createDataFrame([(v,) for v in values], "v double")
    for k in (1, 2, 100, 2500, 4999, 5000):
        assert kth_largest(rows.select(F.col("v")), "v", k, bins=16) == sorted(values, reverse=True)[k - 1]


def test_counts_of_few_documents_take_little_room():
    """Tasks exchange their counts, and several rows of them are held at once."""
    rows = list(_count(iter([pa.record_batch([pa.array(["a few words", None]), pa.array([1, 0], pa.int32())], ["text", "kind"])])))
    assert sum(len(c[0].as_py()) for c in rows[0].columns) < 100_000
    (twice,) = _add_up(iter(rows + rows))
    docs, counts, labelled = (_from_row(c[0], like) for c, like in zip(twice.columns, _no_counts()))
    assert docs.tolist() == [4, 2, 0, 0]
    assert counts.sum() == labelled.sum() > 0

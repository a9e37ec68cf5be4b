"""Benchmark decontamination by winnowed fingerprints.

A window is `window` consecutive words of a benchmark item (an item with fewer
words is one window). Both sides keep, for every window, the least hash among
its `gram`-word pieces, so two texts that share a window always share a kept
piece. The pieces are joined on their hash, and each hit is extended to both
sides by comparing the neighbouring words; runs that reach a whole window mark
the document's words as hit.

Only the pieces that may occur in the benchmark leave the scan: a bit table of
fixed size holds the benchmark's hashes and lets the others drop early. The
join decides, whatever the size of the benchmark.

Texts without words, null texts and empty tables have no hits. An item with a
null id marks words but is not listed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from leadlens.llm import wordcodes as W
from leadlens.llm.keys import ROW_KEY, KeyFilter, with_row_key

WINDOW = 10
GRAM = 5
#: key: hash of the piece. at: its first word. span: its words. before, after: codes of the neighbouring words.
_PIECES = "array<struct<key:bigint,at:int,span:int,before:array<bigint>,after:array<bigint>>>"


def _neighbours(words: W.Words, at: np.ndarray, text: np.ndarray, reach: int, step: int, none: int) -> pa.Array:
    """Codes of `reach` words from `at` on in steps of 1 or -1; `none` beyond the text's ends."""
    index = at[:, None] + step * np.arange(reach)
    inside = (index >= words.first[text][:, None]) & (index < words.first[text + 1][:, None])
    codes = np.where(inside, words.codes[np.where(inside, index, 0)].view(np.int64), none) if len(at) else np.zeros((0, reach), np.int64)
    return pa.ListArray.from_arrays(np.arange(len(at) + 1, dtype=np.int32) * reach, codes.ravel())


def _pieces(texts: pa.Array, window: int, gram: int, short: list[int] | None, maybe: KeyFilter | None) -> pa.Array:
    """Kept pieces of each text. short: lengths of whole short items to look for; None if the texts are items."""
    words = W.words_of(texts, W.ALPHANUMERIC_LOWER)
    count, text = np.diff(words.first), words.text_of_word()
    grams = W.run_codes(words.codes, np.arange(max(0, len(text) - gram + 1)), np.arange(gram, max(gram, len(text) + 1)))
    least = np.unique(W.least_in_window(grams, window - gram + 1)[words.windows(window)])
    found = [(least, np.full(len(least), gram), grams[least])]
    for n in range(1, window) if short is None else short:
        starts = words.windows(n) if short is not None else words.first[:-1][count == n]
        codes = W.run_codes(words.codes, starts, starts + n)
        found.append((starts, np.full(len(starts), -n), codes + np.uint64(n)))
    at, span, keys = (np.concatenate(x) for x in zip(*found))
    if maybe is not None:
        hit = maybe(keys)
        at, span, keys = at[hit], span[hit], keys[hit]
    order = np.argsort(at, kind="stable")
    at, span, keys = at[order].astype(np.int64), span[order], keys[order]
    owner = text[at]
    reach, none = window - gram, 1 if short is None else 2
    rows = pa.StructArray.from_arrays(
        [
            pa.array(keys.view(np.int64)),
            pa.array((at - words.first[owner]).astype(np.int32)),
            pa.array(span.astype(np.int32)),
            _neighbours(words, at - 1, owner, reach, -1, none),
            _neighbours(words, at + np.abs(span), owner, reach, 1, none),
        ],
        ["key", "at", "span", "before", "after"],
    )
    return pa.ListArray.from_arrays(np.searchsorted(owner, np.arange(len(count) + 1)).astype(np.int32), rows)


def _pieces_column(window: int, gram: int, short: list[int] | None = None, maybe: KeyFilter | None = None) -> Column:
    @F.arrow_udf(_PIECES)
    def pieces(texts: pa.Array) -> pa.Array:
        return W.by_chunk(lambda c: _pieces(c.column(0), window, gram, short, maybe), texts)

    return pieces("text")


@F.arrow_udf(IntegerType())
def count_words(texts: pa.Array) -> pa.Array:
    """Number of words of letters and digits."""
    return W.by_chunk(lambda c: pa.array(W.count_words(c.column(0), W.ALPHANUMERIC_LOWER).astype(np.int32)), texts)


def _agree(side: str) -> Column:
    """How many neighbouring words agree before the first that differs."""
    same = F.zip_with(f"doc.{side}", f"item.{side}", lambda a, b: a == b)
    return F.coalesce(F.nullif(F.array_position(same, False), F.lit(0)) - 1, F.size(same)).cast("int")


def benchmark_hits(docs: DataFrame, items: DataFrame, window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """Documents that share a window with the benchmark: row key, n_hit words and the item_ids found.

    docs: doc_id, text. items: item_id, text. Join the result back on the row
    key of `with_row_key`.
    """
    items = items.select("item_id", F.explode(_pieces_column(window, gram)).alias("item")).select("item_id", "item", F.col("item.key").alias("key"))
    short = sorted(-r["span"] for r in items.filter("item.span < 0").select("item.span").distinct().collect())
    maybe = KeyFilter(items, "key")
    found = with_row_key(docs, _pieces_column(window, gram, short, maybe).alias("pieces")).select(*ROW_KEY, F.explode("pieces").alias("doc"))
    start, end = F.col("doc.at") - F.col("left"), F.col("doc.at") + F.abs("doc.span") + F.col("right")
    runs = (
        found.withColumn("key", F.col("doc.key"))
        .join(items, "key")
        .filter("doc.span = item.span")
        .withColumns({"left": F.when(F.col("doc.span") < 0, 0).otherwise(_agree("before")), "right": F.when(F.col("doc.span") < 0, 0).otherwise(_agree("after"))})
        .filter((F.col("doc.span") < 0) | (end - start >= window))
        .select(*ROW_KEY, "item_id", F.struct(start.alias("start"), end.alias("end")).alias("run"))
    )
    per_run = runs.groupBy(*ROW_KEY, "run").agg(F.collect_set("item_id").alias("ids"))
    covered = F.aggregate(
        F.array_sort(F.collect_list("run")),
        F.struct(F.lit(0).alias("words"), F.lit(0).alias("upto")),
        lambda a, r: F.struct(
            (a["words"] + F.greatest(F.lit(0), r["end"] - F.greatest(r["start"], a["upto"]))).alias("words"),
            F.greatest(r["end"], a["upto"]).alias("upto"),
        ),
        lambda a: a["words"].cast("long"),
    )
    return per_run.groupBy(*ROW_KEY).agg(covered.alias("n_hit"), F.array_distinct(F.flatten(F.collect_list("ids"))).alias("item_ids"))


def contamination_report(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Every document with its words, hit words and a digest of the benchmark items found in it."""
    hits = benchmark_hits(docs, items)
    names = F.array_sort(F.transform("item_ids", lambda i: i.cast("string")))
    return (
        with_row_key(docs, "doc_id", count_words("text").cast("long").alias("n_words"))
        .join(hits, ROW_KEY, "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            F.coalesce(F.size("item_ids"), F.lit(0)).cast("long").alias("n_items"),
            F.sha2(F.coalesce(F.array_join(names, ","), F.lit("")), 256).alias("items_sha256"),
            F.col("n_hit").isNotNull().alias("contaminated"),
        )
    )


def without_benchmark_text(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that share no window with any benchmark item, with their columns."""
    row = with_row_key(docs, F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    return row.join(benchmark_hits(docs, items).select(*ROW_KEY), ROW_KEY, "left_anti").select("doc.*")

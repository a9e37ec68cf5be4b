"""Repeated passages between documents, found by seeding and extending.

A word goes when some run of `window` consecutive words around it also starts
in a document with a smaller id; the first document keeps the passage. Runs
are judged on the input.

Seeds are winnowed: every run of `window` words picks the least hash among its
`gram`-word pieces, its anchor, so equal runs share the anchor and its place
in them. Neighbouring runs with one anchor form a stretch, the seed extended to
both sides as far as it is the least. Then, from coarse to fine:

1. Anchors that occur in one document only are dropped.
2. Of equal stretches, the first document keeps its copy and the others lose
   theirs whole.
3. Where stretches at an anchor differ, the first copies of each are compared run
   by run.

Large groups of copies collapse in step 2 by partial aggregates; no step pairs
documents. Bit tables of fixed size keep unshared anchors and unaffected
texts out of the shuffles, and the joins decide.

Null and empty texts have no words. A null id counts as the largest id, and
rows with equal ids never take passages from each other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens.functions.session import materialize
from leadlens.llm import wordcodes as W
from leadlens.llm.keys import ROW_KEY, KeyFilter, texts_of, with_row_key

WINDOW = 50
GRAM = 10


def _stretches(texts: pa.Array, window: int, gram: int, maybe: KeyFilter | None) -> pa.Array:
    words = W.words_of(texts, W.SPACED)
    n = len(words.codes)
    grams = W.run_codes(words.codes, np.arange(max(0, n - gram + 1)), np.arange(gram, max(gram, n + 1)))
    starts = words.windows(window)
    anchor, text = W.least_in_window(grams, window - gram + 1)[starts], words.text_of_word()[starts]
    cut = np.flatnonzero(np.diff(anchor, prepend=-1) | np.diff(text, prepend=-1))
    begin, end = starts[cut], starts[np.append(cut[1:], len(starts))[: len(cut)] - 1] + window
    anchor, text = grams[anchor[cut]], text[cut]
    if maybe is not None:
        hit = maybe(anchor)
        begin, end, anchor, text = begin[hit], end[hit], anchor[hit], text[hit]
    columns = {
        "anchor": anchor.view(np.int64),
        "content": W.run_codes(words.codes, begin, end).view(np.int64),
        "start": (begin - words.first[text]).astype(np.int32),
        "end": (end - words.first[text]).astype(np.int32),
    }
    rows = pa.StructArray.from_arrays([pa.array(c) for c in columns.values()], list(columns))
    return pa.ListArray.from_arrays(np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32), rows)


def _stretches_column(window: int, gram: int, maybe: KeyFilter | None = None) -> Column:
    @F.arrow_udf("array<struct<anchor:bigint,content:bigint,start:int,end:int>>")
    def stretches(texts: pa.Array) -> pa.Array:
        return W.by_chunk(lambda c: _stretches(c.column(0), window, gram, maybe), texts)

    return stretches("text")


def _marked(words: W.Words, spans: pa.Array) -> np.ndarray:
    """For each word, whether one of its text's spans covers it."""
    spans = pc.fill_null(spans, [])
    text = np.repeat(np.arange(len(spans)), pc.list_value_length(spans).to_numpy(zero_copy_only=False))
    flat = pc.list_flatten(spans)
    change = np.zeros(len(words.codes) + 1, np.int64)
    np.add.at(change, words.first[text] + flat.field("start").to_numpy(), 1)
    np.add.at(change, words.first[text] + flat.field("end").to_numpy(), -1)
    return np.cumsum(change[:-1]) > 0


def _runs_column(window: int) -> Column:
    """Every run of `window` words within the given stretches: its code and first word."""

    def runs_of(chunk: pa.RecordBatch) -> pa.Array:
        words, spans = W.words_of(chunk.column(0), W.SPACED), chunk.column(1)
        text = np.repeat(np.arange(len(spans)), pc.list_value_length(spans).to_numpy(zero_copy_only=False))
        flat = pc.list_flatten(spans)
        begin, count = flat.field("start").to_numpy(), flat.field("end").to_numpy() - flat.field("start").to_numpy() - window + 1
        owner = np.repeat(text, count)
        at = np.repeat(begin - np.cumsum(count) + count, count) + np.arange(count.sum())
        starts = words.first[owner] + at
        rows = pa.StructArray.from_arrays(
            [pa.array(W.run_codes(words.codes, starts, starts + window).view(np.int64)), pa.array(at.astype(np.int32))], ["code", "start"]
        )
        return pa.ListArray.from_arrays(np.searchsorted(owner, np.arange(len(spans) + 1)).astype(np.int32), rows)

    @F.arrow_udf("array<struct<code:bigint,start:int>>")
    def runs(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return W.by_chunk(runs_of, texts, spans)

    return runs("text", "spans")


def _cut_column() -> Column:
    """The text without the words in `spans`, its number of words, and how many went."""

    def cut_of(chunk: pa.RecordBatch) -> pa.Array:
        words = W.words_of(chunk.column(0), W.SPACED)
        gone = _marked(words, chunk.column(1))
        joined = gone[:-1] & gone[1:] & ~np.isin(np.arange(1, len(gone)), words.first)
        first, last = gone.copy(), gone.copy()
        first[1:] &= ~joined
        last[:-1] &= ~joined
        change = np.zeros(len(words.data) + 1, np.int8)
        change[words.starts[first]] += 1
        change[words.ends[last]] -= 1
        keep = np.cumsum(change[:-1], dtype=np.int8) == 0
        offsets = np.append(0, np.cumsum(keep))[W.string_bytes(chunk.column(0))[1]]
        text = pa.Array.from_buffers(pa.large_string(), len(chunk), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(words.data[keep])])
        removed = np.diff(np.append(0, np.cumsum(gone))[words.first])
        return pa.StructArray.from_arrays([text.cast(pa.string()), pa.array(np.diff(words.first)), pa.array(removed)], ["text", "n_words", "n_removed"])

    @F.arrow_udf("text string, n_words bigint, n_removed bigint")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return W.by_chunk(cut_of, texts, spans)

    return cut("text", "spans")


def repeated_spans(docs: DataFrame, window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """Word spans (start, end) that also stand in a document with a smaller id, by row key; they may overlap."""
    every = with_row_key(docs, F.explode(_stretches_column(window, gram)).alias("s")).select("row_id", "s.anchor", "s.content")
    shared = every.groupBy("anchor").agg(
        F.min("row_id").alias("first_id"), F.max("row_id").alias("last_id"), (F.min("content") != F.max("content")).alias("mixed")
    ).filter("first_id < last_id").select("anchor", "mixed")
    shared = materialize(shared)
    found = with_row_key(docs, F.explode(_stretches_column(window, gram, KeyFilter(shared, "anchor", 25))).alias("s"))
    found = materialize(found.select(*ROW_KEY, "s.*"))

    # First copies are found by content and document, and struck off the list of all copies document by document, so a
    # content that very many documents share is never one task's work.
    firsts = found.groupBy("content").agg(F.min("row_id").alias("row_id"))
    first_copies = materialize(found.join(firsts, ["content", "row_id"], "left_semi").select(*ROW_KEY, "anchor", "start", "end"))
    copies = found.select(*ROW_KEY, "start", "end", F.lit(True).alias("later")).unionByName(
        first_copies.drop("anchor").withColumn("later", F.lit(False))
    )
    later_copies = copies.groupBy(*ROW_KEY, "start", "end").agg(F.min("later").alias("later")).filter("later").drop("later")
    first_copies = first_copies.join(shared.filter("mixed"), "anchor", "left_semi")
    open_spans = first_copies.groupBy(*ROW_KEY).agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    runs = materialize(
        texts_of(docs, open_spans).select(*ROW_KEY, F.explode(_runs_column(window)).alias("run")).select(*ROW_KEY, "run.*")
    )
    known = runs.groupBy("code").agg(F.min("row_id").alias("first_id"), F.max("row_id").alias("last_id")).filter("first_id < last_id")
    known = materialize(known)  # a join of stored rows can split a code that very many runs share
    return (
        later_copies
        .unionByName(runs.join(known, "code").filter("row_id > first_id").select(*ROW_KEY, "start", (F.col("start") + window).alias("end")))
    )


def without_repeats(docs: DataFrame, window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """The documents with repeated passages cut from their texts.

    Returns the columns of `docs` (text is the remaining text with its own
    white space) in the struct `doc`, and n_words and n_removed.
    """
    spans = repeated_spans(docs, window, gram).groupBy(*ROW_KEY).agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    rows = with_row_key(docs, "text", F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("rest"))
    columns = [F.col("cut.text").alias(c) if c == "text" else F.col(f"rest.`{c}`") for c in docs.columns]
    return (
        rows.join(spans, ROW_KEY, "left")
        .select("rest", _cut_column().alias("cut"))
        .select(F.struct(*columns).alias("doc"), "cut.n_words", "cut.n_removed")
    )


def repeat_report(docs: DataFrame) -> DataFrame:
    """Every document with its words, the words cut as repeats, and a digest of the words kept."""
    kept = F.trim(F.regexp_replace("doc.text", r"[\x20\x09-\x0D]+", " "))
    return without_repeats(docs).select("doc.doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))

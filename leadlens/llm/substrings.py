"""Repeated byte strings by suffix arrays over candidate stretches.

Every byte within a string of `length` bytes that also starts elsewhere, in the
same document or another, is repeated. Either all occurrences go, or the first
one stays (documents in the order of their ids).

In suffix order, equal strings stand side by side. For each place of a text the
nearest smaller place before and after it in that order gives its longest
earlier match; here only matches of `length` bytes count, so ranks by the first
`length` bytes are enough. One suffix array over a corpus would not scale;
instead, texts are cut into stretches that can match only each other:

1. Every string of `length` bytes picks the least hash among its pieces of
   GRAM bytes, its anchor. Neighbouring strings with one anchor form a stretch.
   Equal strings have equal anchors, so an anchor met once can't repeat.
2. Equal stretches are settled whole by grouped counts, so large groups of
   copies never meet in one task.
3. One copy of every stretch whose anchor also has others is gathered with those,
   and suffix arrays over such groups find the strings they share. An anchor with
   over GROUP different stretches would overfill a task; its strings are
   compared by grouped counts of their hashes instead.

Texts count as UTF-8 bytes; null is empty. Matches never cross documents. Rows with
equal ids are told apart by their texts; equal rows repeat each other.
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

LENGTH = 200
GRAM = 20
#: Different stretches of one anchor that a suffix array takes, and bytes that it aims at.
GROUP, BUCKET_BYTES = 5_000, 1 << 19
#: Bytes that are winnowed at once: few enough for a processor's own memory. A stretch ends where a piece does.
_PIECE = 1 << 16
_ALL_BYTES = W.byte_table(b"", lower=False)


def _stretches(texts: pa.Array, length: int, maybe: KeyFilter | None) -> pa.Array:
    data, offsets = W.string_bytes(texts)
    found = []
    for low in range(0, len(data), _PIECE):  # bounds the arrays, whatever the length of a text
        part = data[low : low + _PIECE + length - 1]
        if len(part) < length:
            break
        codes_of = _ALL_BYTES[part]
        grams = W.window_codes(codes_of, GRAM)
        anchor = W.least_in_window(grams, length - GRAM + 1)
        ends = offsets[1:][(offsets[1:] > low) & (offsets[1:] < low + len(part))] - low
        crossing = np.zeros(len(part) + 1, np.int32)
        np.add.at(crossing, np.maximum(0, ends - length + 1), 1)
        np.add.at(crossing, ends, -1)
        starts = np.flatnonzero(np.cumsum(crossing)[: len(anchor)] == 0)
        if not len(starts):
            continue
        cut = np.flatnonzero(np.append(True, (anchor[starts[1:]] != anchor[starts[:-1]]) | (np.diff(starts) > 1)))
        begin, end = starts[cut], starts[np.append(cut[1:], len(starts)) - 1] + length
        codes = grams[anchor[begin]]
        if maybe is not None:
            hit = maybe(codes)
            begin, end, codes = begin[hit], end[hit], codes[hit]
        found.append((codes, W.run_codes(codes_of, begin, end), begin + low, end + low))
    codes, content, begin, end = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.uint64), np.zeros(0, np.uint64), *np.zeros((2, 0), np.int64))
    text = np.searchsorted(offsets, begin, "right") - 1
    rows = pa.StructArray.from_arrays(
        [pa.array(codes.view(np.int64)), pa.array(content.view(np.int64)), pa.array((begin - offsets[text]).astype(np.int32)), pa.array((end - offsets[text]).astype(np.int32))],
        ["anchor", "content", "start", "end"],
    )
    return pa.ListArray.from_arrays(np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32), rows)


def _stretches_column(length: int, maybe: KeyFilter | None = None) -> Column:
    @F.arrow_udf("array<struct<anchor:bigint,content:bigint,start:int,end:int>>")
    def stretches(texts: pa.Array) -> pa.Array:
        return W.by_chunk(lambda c: _stretches(c.column(0), length, maybe), texts)

    return F.explode(stretches("text")).alias("s")


def _dense_ranks(keys: np.ndarray, bits: int) -> np.ndarray:
    """Rank of each key, a whole number of at most `bits` bits, among the distinct ones."""
    place_bits = len(keys).bit_length()
    if bits + place_bits <= 63:  # sorting keys and their places as one number is much faster than sorting places by key
        together = np.sort((keys << place_bits) | np.arange(len(keys)))
        order, keys = together & ((1 << place_bits) - 1), together >> place_bits
    else:
        order = np.argsort(keys)
        keys = keys[order]
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(np.append(False, keys[1:] != keys[:-1])[: len(keys)])
    return ranks


def suffix_ranks(data: np.ndarray, depth: int) -> np.ndarray:
    """Rank of every suffix by its first `depth` bytes, by prefix doubling. Equal beginnings have equal ranks."""
    width = min(5, depth)
    padded, keys = np.append(data, np.zeros(width, np.uint8)).astype(np.int64), np.zeros(len(data), np.int64)
    for i in range(width):
        keys = (keys << 8) | padded[i : i + len(data)]
    ranks = _dense_ranks(keys, 8 * width)
    while width < depth:
        step = min(width, depth - width)
        after = np.append(ranks[step:] + 1, np.zeros(min(step, len(ranks)), np.int64))
        ranks = _dense_ranks(ranks * (len(data) + 1) + after, 2 * (len(data) + 1).bit_length())
        width += step
    return ranks


def matched_places(ranks: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each of the given places, in rising order, whether a smaller and whether a larger one has the same rank."""
    order = np.argsort(ranks[places], kind="stable")  # the nearest smaller place in suffix order stands just before
    same = ranks[places][order][1:] == ranks[places][order][:-1]
    earlier, later = np.zeros((2, len(places)), bool)
    earlier[order[1:]], later[order[:-1]] = same, same
    return earlier, later


def _shared_strings(table: pa.Table, length: int, keep_first: bool) -> pa.Table:
    """Strings of the stretches of one bucket that start more than once in it: row key, start and end of their runs."""
    table = table.sort_by([("row_id", "ascending"), ("row_text", "ascending"), ("start", "ascending")])
    data, offsets = W.string_bytes(table.column("bytes").combine_chunks())
    owner = np.repeat(np.arange(len(table)), np.diff(offsets) - length + 1)
    places = np.arange(len(owner)) + owner * (length - 1)
    earlier, later = matched_places(suffix_ranks(data, length), places)
    hit = np.flatnonzero(earlier if keep_first else earlier | later)
    cut = np.flatnonzero(np.append(True, np.diff(places[hit]) > 1)) if len(hit) else hit
    first, last = hit[cut], hit[np.append(cut[1:], len(hit)) - 1] if len(hit) else hit
    rows = owner[first]
    start = table.column("start").to_numpy()[rows] - offsets[rows]
    return pa.table(
        {c: table.column(c).take(rows) for c in ROW_KEY} | {"start": pa.array((start + places[first]).astype(np.int32)), "end": pa.array((start + places[last] + length).astype(np.int32))}
    )


def _string_codes(length: int) -> Column:
    @F.arrow_udf("array<bigint>")
    def codes(stretches: pa.Array) -> pa.Array:
        data, offsets = W.string_bytes(stretches)
        counts = np.diff(offsets) - length + 1
        owner = np.repeat(np.arange(len(counts)), counts)
        starts = np.arange(len(owner)) + owner * (length - 1)
        found = W.run_codes(_ALL_BYTES[data], starts, starts + length)
        return pa.ListArray.from_arrays(np.append(0, np.cumsum(counts)).astype(np.int32), found.view(np.int64))

    return codes("bytes")


def repeated_strings(docs: DataFrame, length: int = LENGTH, keep_first: bool = False) -> DataFrame:
    """Byte spans (start, end) of repeated strings by row key; they may overlap."""
    place = F.struct(*ROW_KEY, "start")
    first = [F.min(place).alias("first")] if keep_first else []
    goes = (lambda times: place > F.col("first")) if keep_first else (lambda times: F.col(times) > 1)
    span = [*ROW_KEY, "start", "end"]

    every = with_row_key(docs, _stretches_column(length)).select("row_id", "row_text", "s.anchor", "s.content", "s.start")
    anchors = every.groupBy("anchor").agg(F.count("*").alias("times"), (F.min("content") != F.max("content")).alias("mixed"), *first).filter("times > 1")
    anchors = materialize(anchors)
    found = with_row_key(docs, _stretches_column(length, KeyFilter(anchors, "anchor", 25))).select(*ROW_KEY, "s.*").join(anchors, "anchor")
    found = materialize(found)

    mixed = found.filter("mixed").drop("first", "times")
    contents = materialize(mixed.groupBy("anchor", "content").agg(F.count("*").alias("copies"), F.min(F.struct(*span)).alias("one"), *first))
    settled = mixed.join(contents.filter("copies > 1").drop("one"), ["anchor", "content"]).filter(goes("copies")).select(*span)

    width = contents.groupBy("anchor").agg(F.count("*").alias("contents"))
    ones = contents.select("anchor", "one.*").join(width, "anchor").groupBy(*ROW_KEY).agg(F.collect_list(F.struct("anchor", "contents", "start", "end")).alias("ones"))
    text = F.col("text").cast("binary")
    cut = F.transform("ones", lambda o: F.struct(o["anchor"].alias("anchor"), o["contents"].alias("contents"), o["start"].alias("start"), F.substr(text, o["start"] + 1, o["end"] - o["start"]).alias("bytes")))
    stretches = materialize(texts_of(docs, materialize(ones)).select(*ROW_KEY, F.explode(cut).alias("o")).select(*ROW_KEY, "o.*"))

    few = stretches.filter(F.col("contents") <= GROUP)
    buckets = 1 + (few.agg(F.sum(F.octet_length("bytes"))).first()[0] or 0) // BUCKET_BYTES

    def shared(table: pa.Table) -> pa.Table:
        return _shared_strings(table, length, keep_first)

    near = few.groupBy(F.pmod("anchor", F.lit(buckets)).alias("bucket")).applyInArrow(shared, "row_id bigint, row_text bigint, start int, end int")

    strings = stretches.filter(F.col("contents") > GROUP).select(*ROW_KEY, "start", F.posexplode(_string_codes(length)).alias("at", "code"))
    strings = strings.select(*ROW_KEY, (F.col("start") + F.col("at")).alias("start"), (F.col("start") + F.col("at") + length).alias("end"), "code")
    known = strings.groupBy("code").agg(F.count("*").alias("times"), *first).filter("times > 1")
    wide = strings.join(known, "code").filter(goes("times")).select(*span)
    return found.filter("not mixed").filter(goes("times")).select(*span).unionByName(settled).unionByName(near).unionByName(wide)


def _kept_column() -> Column:
    """The bytes outside all spans, and number of bytes, bytes that went and runs that went."""

    @F.arrow_udf("kept binary, n_bytes bigint, n_removed bigint, n_spans bigint")
    def kept(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return W.by_chunk(kept_of, texts, spans)

    def kept_of(chunk: pa.RecordBatch) -> pa.Array:
        data, offsets = W.string_bytes(chunk.column(0))
        spans = pc.fill_null(chunk.column(1), [])
        low = offsets[np.repeat(np.arange(len(chunk)), pc.list_value_length(spans).to_numpy(zero_copy_only=False))]
        flat = pc.list_flatten(spans)
        change = np.zeros(len(data) + 1, np.int32)
        np.add.at(change, low + flat.field("start").to_numpy(), 1)
        np.add.at(change, low + flat.field("end").to_numpy(), -1)
        gone = np.cumsum(change[:-1], dtype=np.int32) > 0
        begins = gone.copy()
        begins[1:] &= ~gone[:-1]
        edges = offsets[offsets < len(data)]
        begins[edges] = gone[edges]
        count = lambda marks: np.diff(np.append(0, np.cumsum(marks))[offsets])
        ends = np.append(0, np.cumsum(~gone))[offsets].astype(np.int64)
        rest = pa.Array.from_buffers(pa.large_binary(), len(chunk), [None, pa.py_buffer(ends), pa.py_buffer(data[~gone])]).cast(pa.binary())
        return pa.StructArray.from_arrays([rest, pa.array(np.diff(offsets)), pa.array(count(gone)), pa.array(count(begins))], ["kept", "n_bytes", "n_removed", "n_spans"])

    return kept("text", "spans")


def without_repeated_strings(docs: DataFrame, length: int = LENGTH, keep_first: bool = False) -> DataFrame:
    """Every document's doc_id, kept (the remaining bytes), n_bytes, n_removed and n_spans (runs that went)."""
    spans = repeated_strings(docs, length, keep_first).groupBy(*ROW_KEY).agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    return with_row_key(docs, "doc_id", "text").join(spans, ROW_KEY, "left").select("doc_id", _kept_column().alias("rest")).select("doc_id", "rest.*")


def repeated_string_report(docs: DataFrame) -> DataFrame:
    """Bytes of every document that stand in repeated strings, and a digest of the others."""
    return without_repeated_strings(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

"""Tokens of two tokenizers aligned over the same text.

Tokenizer A is byte-level BPE (JSON file) and reads a space and the text;
tokenizer B is a SentencePiece model, which adds that space itself. Both cut the
same bytes, so their tokens meet at byte offsets. Offsets where a token of each
ends cut the text into groups, the smallest parts that both can express, and two
tokens are linked when their bytes overlap.

Ends are merged by merge path: the ends of A and B, in order, form a path of
equal steps. Binary searches along its diagonals find where each of many pieces
of PIECE steps begins, whatever the mix of A and B in it. All pieces then advance
together, emitting an overlap a step, and a running count of common starts
stitches them into groups.

Pairs of ids are scored by the number of documents that hold them linked.
Documents travel in blocks: each block names its distinct pairs once, so counting
and returning the scores moves distinct pairs instead of all links.

A text that is null or empty, or that either tokenizer can't give back byte for
byte (B takes U+2581 for a space), has no tokens: its numbers are 0 and its
groups the empty string. Every row counts as a document of its own.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from leadlens.functions.session import materialize
from leadlens.llm import wordcodes as W
from leadlens.llm.chunktable import ChunkTable, Lists
from leadlens.llm.pieces import MARK, load_model

PIECE = 128
#: Bytes of text in a block of documents; a longer text is a block of its own.
BLOCK_BYTES = 8 << 20

_BEYOND = np.iinfo(np.int64).max
_NO_GROUPS = ""


def _byte_characters() -> dict[str, int]:
    """The character that byte-level tokenizers write for each byte: itself where printable, else the next one from 256 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def merge_ends(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping tokens of two cuts of the same bytes, given the rising end offsets of each.

    Returns the index in a and in b of each overlapping pair, in order, and
    whether both tokens begin at the same byte, which opens a group.
    """
    steps = len(a) + len(b)
    diagonal = np.arange(0, steps, piece)
    low, high = np.maximum(0, diagonal - len(b)), np.minimum(diagonal, len(a))
    a_end, b_end = np.append(a, _BEYOND), np.append(b, _BEYOND)
    while (low < high).any():
        middle = (low + high) // 2
        before = (low < high) & (a_end[middle] <= b_end[diagonal - middle - 1])
        low, high = np.where(before, middle + 1, low), np.where(before, high, np.minimum(middle, high))
    a_start, b_start = np.append(0, a), np.append(0, b)
    i, j = low, diagonal - low
    found = np.empty((4, piece, len(diagonal)), np.int64)
    for step in range(piece):
        ends, others, start, other = a_end[i], b_end[j], a_start[i], b_start[j]
        found[:, step] = i, j, start == other, (start < others) & (other < ends) & (ends < _BEYOND)
        ahead = ends <= others
        i, j = np.minimum(i + ahead, len(a)), np.minimum(j + ~ahead, len(b))
    in_a, in_b, opens, meets = found.transpose(0, 2, 1).reshape(4, -1)
    meets = meets.astype(bool)
    return in_a[meets], in_b[meets], opens[meets].astype(bool)


class Aligner:
    """Both tokenizers with the words they have cut so far."""

    def __init__(self, definition: str, model: bytes):
        self.a, self.b = Tokenizer.from_str(definition), load_model(model)
        self.a.encode_special_tokens = True  # their strings in texts are plain text
        byte_of = _byte_characters()
        special = {t["content"] for t in json.loads(definition).get("added_tokens") or []}
        names = [self.a.id_to_token(i) or "" for i in range(self.a.get_vocab_size())]
        self.a_bytes = [name.encode() if name in special else bytes(map(byte_of.__getitem__, name)) for name in names]
        names = [(self.b.id_to_piece(i), self.b.is_byte(i)) for i in range(self.b.vocab_size())]
        self.b_bytes = [bytes([int(name[3:5], 16)]) if byte else name.replace(MARK, " ").encode() for name, byte in names]
        self.a_width, self.b_width = (np.array([len(x) for x in table]) for table in (self.a_bytes, self.b_bytes))
        self.numbers = Lists([b"%d," % i for i in range(max(len(self.a_bytes), len(self.b_bytes)))])
        self.table = ChunkTable(self._encode_a, self._encode_b)

    def _whole(self, ids: list[int], names: list[bytes], word: str) -> list[int]:
        """No ids where they don't give back the word; its text then lacks bytes."""
        return ids if b"".join(map(names.__getitem__, ids)) == b" " + word.encode() else []

    def _encode_a(self, words: list[str]) -> list[list[int]]:
        found = self.a.encode_batch_fast([" " + word for word in words], add_special_tokens=False)
        return [self._whole(x.ids, self.a_bytes, word) for x, word in zip(found, words)]

    def _encode_b(self, words: list[str]) -> list[list[int]]:
        return [self._whole(ids, self.b_bytes, word) for ids, word in zip(self.b.encode(words, num_threads=1), words)]

    def tokens(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The ids of A and B over all texts that both give back, and the places where each text's ids begin."""
        data, offsets = W.string_bytes(texts)
        # Both tokenizers cut before a single space that a character other than white space follows.
        follows = np.zeros(256, bool)
        follows[[*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]] = True
        opens = data == 0x20
        opens[1:] &= data[:-1] != 0x20
        opens[:-1] &= follows[data[1:]]
        opens[offsets[1:][offsets[1:] > 0] - 1] = False  # the last character of a text has nothing after it
        first = offsets[:-1][np.diff(offsets) > 0]
        space = opens.copy()
        space[first], opens[first] = False, True
        cuts = np.flatnonzero(opens)
        (a, a_at), (b, b_at) = self.table.encode(data, cuts + space[cuts], np.append(cuts[1:], len(data))[: len(cuts)])
        word = np.searchsorted(cuts, offsets)
        sizes = np.diff(offsets)
        out = []
        for ids, at, width in ((a, a_at[word], self.a_width), (b, b_at[word], self.b_width)):
            out.append((ids, at, np.diff(np.append(0, np.cumsum(width[ids]))[at]) == sizes + 1))
        whole = out[0][2] & out[1][2] & (sizes > 0)
        kept = []
        for ids, at, _ in out:
            count = np.diff(at)
            kept += [ids[np.repeat(whole, count)], np.append(0, np.cumsum(count * whole))]
        return tuple(kept)

    def group_digests(self, a: np.ndarray, a_group: np.ndarray, b: np.ndarray, b_group: np.ndarray, text: np.ndarray) -> list[str]:
        """SHA-256 of each text's groups, written as a1,a2|b1;a3|b2. text: the n + 1 groups at which texts begin."""
        count = len(text) and text[-1]
        a_last, b_last = np.cumsum(np.bincount(a_group, minlength=count)), np.cumsum(np.bincount(b_group, minlength=count))
        order = np.empty(len(a) + len(b), np.int32)
        order[np.arange(len(a)) + np.append(0, b_last)[a_group]] = a
        order[np.arange(len(b)) + a_last[b_group]] = b
        written, ends = self.numbers.take(order)
        written = written.astype(np.uint8)
        groups_end = ends[a_last + b_last]
        written[ends[a_last + np.append(0, b_last[:-1])[: len(a_last)]] - 1] = ord("|")
        written[groups_end - 1] = ord(";")
        at, data = np.append(0, groups_end)[text], memoryview(written)
        return [hashlib.sha256(data[x : y - 1]).hexdigest() if x < y else _NO_GROUPS for x, y in zip(at[:-1].tolist(), at[1:].tolist())]

    def align(self, texts: pa.Array) -> tuple[dict[str, np.ndarray | list[str]], np.ndarray]:
        """Numbers of each text, and the id pair of every link in order: A's id in the upper 32 bits, B's in the lower."""
        a, a_at, b, b_at = self.tokens(texts)
        in_a, in_b, opens = merge_ends(np.cumsum(self.a_width[a]), np.cumsum(self.b_width[b]))
        group, link_at = np.cumsum(opens) - 1, np.searchsorted(in_a, a_at)
        text_group = np.append(0, np.cumsum(opens))[link_at]
        a_group, b_group = np.empty(len(a), np.int64), np.empty(len(b), np.int64)
        a_group[in_a], b_group[in_b] = group, group
        numbers = {
            "n_a": np.diff(a_at), "n_b": np.diff(b_at), "n_groups": np.diff(text_group), "n_links": np.diff(link_at),
            "groups_sha256": self.group_digests(a, a_group, b, b_group, text_group),
        }
        return numbers, a[in_a].astype(np.int64) << 32 | b[in_b]


@lru_cache(maxsize=1)
def _aligner(definition: str, model: bytes) -> Aligner:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # tasks run side by side
    return Aligner(definition, model)


_NUMBERS = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string"
_ROWS = pa.struct([("doc_id", pa.int64()), *[(n, pa.int64()) for n in ("n_a", "n_b", "n_groups", "n_links")], ("groups_sha256", pa.string())])


def _block(parts: list[tuple[pa.StructArray, np.ndarray]]) -> pa.RecordBatch:
    """One block: its documents, its distinct pairs with the documents that hold each, and its links as places in that list."""
    docs, pairs = pa.concat_arrays([p[0] for p in parts]), np.concatenate([p[1] for p in parts])
    distinct, place = np.unique(pairs, return_inverse=True)
    owner = np.repeat(np.arange(len(docs)), docs.field("n_links").to_numpy())
    held = np.unique(owner * len(distinct) + place) % max(1, len(distinct))
    links = pa.compress(place.astype("<u4").tobytes(), "zstd", asbytes=True)
    return pa.record_batch({
        "docs": pa.ListArray.from_arrays([0, len(docs)], docs),
        "pairs": pa.array([distinct]),
        "held": pa.array([np.bincount(held, minlength=len(distinct))]),
        "links": pa.array([links], pa.binary()),
    })


def aligned_blocks(docs: DataFrame, definition: str, model: bytes) -> DataFrame:
    """The documents in blocks, each text aligned."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in batches:
            slot = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy()) // W.CHUNK_BYTES
            cuts = [0, *(np.flatnonzero(np.diff(slot)) + 1), len(slot)]
            for start, end in zip(cuts, cuts[1:]):
                some = batch.slice(start, end - start)
                numbers, pairs = _aligner(definition, model).align(some["text"])
                columns = [some["doc_id"], *map(pa.array, numbers.values())]
                parts.append((pa.StructArray.from_arrays(columns, fields=list(_ROWS)), pairs))
                size += some["text"].nbytes
                if size >= BLOCK_BYTES:
                    yield _block(parts)
                    parts, size = [], 0
        if parts:
            yield _block(parts)

    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return rows.mapInArrow(align, f"docs array<struct<{_NUMBERS.replace(' ', ':').replace(',:', ',')}>>, pairs array<bigint>, held array<bigint>, links binary")


def _scored(blocks: pa.Table, scores: pa.Table) -> pa.Table:
    """The documents of one block with their links scored. scores: place of each pair in the block, its count, whether it is its A id's best."""
    docs = pa.concat_arrays([pc.list_flatten(c) for c in blocks["docs"].chunks])
    n_links = docs.field("n_links").to_numpy()
    place = np.frombuffer(pa.decompress(blocks["links"][0].as_buffer(), 4 * int(n_links.sum()), "zstd"), "<u4")
    at = np.append(0, np.cumsum(n_links))
    columns = dict(zip([f.name for f in _ROWS], docs.flatten()))
    for name, column in (("n_best", "best"), ("count_sum", "count")):
        value = np.zeros(len(scores), np.int64)
        value[scores["place"].to_numpy()] = scores[column].to_numpy()
        columns[name] = pa.array(np.diff(np.append(0, np.cumsum(value[place]))[at]))
    return pa.table(columns)


def align_tokenizers(docs: DataFrame, tokenizer_file: str, model_file: str) -> DataFrame:
    """How the tokens of two tokenizers meet in every document.

    Per row: n_a and n_b tokens, n_groups, n_links, groups_sha256 (digest of the
    groups written as `a1,a2|b1;a3|b2,b3`), n_best (links whose pair is linked in
    more documents than any other pair of the same A id, or as many) and
    count_sum (over all links, the number of documents that hold the pair). Both
    files are read where this is called; tasks receive their content.
    """
    with open(tokenizer_file, encoding="utf-8") as a, open(model_file, "rb") as b:
        blocks = aligned_blocks(docs, a.read(), b.read())
    blocks = materialize(blocks.withColumn("block", F.monotonically_increasing_id()))
    counts = materialize(
        blocks.select(F.explode(F.arrays_zip("pairs", "held")).alias("p")).groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.held").alias("count"))
    )
    a_id = F.shiftright("pair", 32)
    most = counts.groupBy(a_id.alias("a")).agg(F.max("count").alias("most"))  # at most one row for each entry of A's vocabulary
    scores = counts.join(F.broadcast(most), a_id == F.col("a")).select("pair", "count", (F.col("count") == F.col("most")).cast("bigint").alias("best"))
    found = blocks.select(F.col("block").alias("of"), F.posexplode("pairs").alias("place", "pair")).join(scores, "pair").select("of", "place", "count", "best")
    return (
        blocks.select("block", "docs", "links").groupBy("block")
        .cogroup(found.groupBy("of"))
        .applyInArrow(_scored, f"{_NUMBERS}, n_best bigint, count_sum bigint")
    )

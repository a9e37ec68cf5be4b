"""Texts as the piece ids of a SentencePiece model, and back.

Such a model marks every space and puts one mark before the text. When no piece
has a mark after another character, no piece crosses from one marked word into
the next, so a text's ids are those of its marked words. Each distinct marked
word is segmented once, by the library itself, and its ids are joined back at
every place where it stands (see chunktable).

Ids are packed as little-endian unsigned 32-bit integers, the layout that
training loaders map straight from disk. Null counts as the empty text, which
has only the begin and end ids. Special strings such as </s> inside texts are
plain text.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from leadlens.llm import wordcodes as W
from leadlens.llm.chunktable import ChunkTable

MARK = "▁"


def load_model(model: bytes) -> SentencePieceProcessor:
    """The model, if its marked words can be segmented on their own.

    Its pieces may have marks only at their start, and it must take texts as
    they are: no rewriting of characters, no dropped spaces.
    """
    loaded = SentencePieceProcessor(model_proto=model)
    if any(MARK in piece.lstrip(MARK) for piece in map(loaded.id_to_piece, range(loaded.vocab_size()))):
        raise ValueError("the model has pieces that cross from one marked word into the next")
    if loaded.normalize(" ﬁ  b ") != f"{MARK}{MARK}ﬁ{MARK}{MARK}b{MARK}":
        raise ValueError("the model rewrites texts before it cuts them into pieces")
    return loaded


class PieceEncoder:
    """One model with the marked words it has segmented so far."""

    def __init__(self, model: bytes):
        self.model = load_model(model)
        self.mark = [self.model.piece_to_id(MARK)]
        self.table = ChunkTable(self.segment)

    def segment(self, words: list[str]) -> list[list[int]]:
        """Ids of words given without their first mark, which the library adds to all but the empty string."""
        return [ids or self.mark for ids in self.model.encode(words, num_threads=1)]

    def encode(self, texts: pa.Array) -> pa.Array:
        texts = pc.replace_substring(pc.fill_null(texts, ""), MARK, " ")  # the model takes both as a mark
        data, offsets = W.string_bytes(texts)
        opens = data == 0x20
        opens[1:] &= data[:-1] != 0x20
        first = offsets[:-1][np.diff(offsets) > 0]
        space = opens.copy()
        space[first], opens[first] = False, True
        cuts = np.flatnonzero(opens)
        ends = np.append(cuts[1:], len(data))[: len(cuts)]
        ids, begin = self.table.encode(data, cuts + space[cuts], ends)[0]
        edges = begin[np.searchsorted(cuts, offsets)]
        around = np.tile([self.model.bos_id(), self.model.eos_id()], len(texts))
        packed = np.insert(ids, np.stack([edges[:-1], edges[1:]], 1).ravel(), around).astype("<u4")
        places = (4 * (edges + 2 * np.arange(len(edges)))).astype(np.int64)
        return pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(places), pa.py_buffer(packed)]).cast(pa.binary())


@lru_cache(maxsize=2)
def _encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


def encode_pieces(model: bytes, column: str = "text") -> Column:
    """Packed ids of a text column, with begin and end ids. model: content of a SentencePiece model file."""

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        return W.by_chunk(lambda chunk: _encoder(model).encode(chunk.column(0)), texts)

    return encode(column)


def decode_pieces(model: bytes, column: str = "ids") -> Column:
    """The text of packed ids, as the library decodes them; null ids have no text."""

    @F.arrow_udf("string")
    def decode(packed: pa.Array) -> pa.Array:
        decoder = _encoder(model).model
        return pa.array([None if ids is None else decoder.decode(np.frombuffer(ids, "<u4").tolist()) for ids in packed.to_pylist()], pa.string())

    return decode(column)


def piece_round_trip(docs: DataFrame, model_file: str) -> DataFrame:
    """doc_id, ids (packed, with begin and end ids) and decoded (their text) of every document.

    model_file is read where this is called; tasks receive its content.
    """
    with open(model_file, "rb") as file:
        model = file.read()
    encoded = docs.select("doc_id", encode_pieces(model).alias("ids"))
    return encoded.withColumn("decoded", decode_pieces(model))


def piece_report(docs: DataFrame, model_file: str) -> DataFrame:
    """Number of ids of every document, and digests of its ids and of the text decoded from them."""
    return piece_round_trip(docs, model_file).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )

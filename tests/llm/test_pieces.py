"""Piece ids and decoded texts against the SentencePiece library itself."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from leadlens.llm import chunktable, pieces

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
PARTS = ["a", "Word", "the", " ", " ", "  ", "   ", "▁", "\n", "\t", " ", "　", "s", "12", "!", "é", "中文", "\U0001f642", "\x00", "</s>", "<0x41>", "<unk>", "ﬁ"]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=FILE)


def unpacked(array):
    return [np.frombuffer(x, "<u4").tolist() for x in array.to_pylist()]


def test_any_mix_of_characters(library, monkeypatch):
    monkeypatch.setattr(chunktable, "KEPT_CHUNKS", 3000)  # the table starts anew midway
    rng = random.Random(5)
    texts = ["".join(rng.choice(PARTS) for _ in range(rng.randrange(30))) for _ in range(10_000)]
    texts += ["", None, " ", "  ", "a ", " a", "x y" * 9000, "long" * 5000]
    encoder = pieces.PieceEncoder(open(FILE, "rb").read())
    for at in range(0, len(texts), 1000):
        some = texts[at : at + 1000]
        expected = [library.encode(t or "", add_bos=True, add_eos=True) for t in some]
        assert unpacked(encoder.encode(pa.array(some, pa.string()))) == expected
    assert encoder.encode(pa.array([], pa.string())).to_pylist() == []


def test_report_over_documents(spark, odd, library):
    docs = spark.read.parquet(f"{odd}/documents.parquet").withColumn("ids", F.lit("a column of the same name"))
    rows = sorted(docs.select("doc_id", "text").collect(), key=repr)
    digest = lambda data: hashlib.sha256(data).hexdigest()
    expected = []
    for r in rows:
        ids = library.encode(r.text or "", add_bos=True, add_eos=True)
        expected.append((r.doc_id, len(ids), digest(np.array(ids, "<u4").tobytes()), digest(library.decode(ids).encode())))
    assert sorted(map(tuple, pieces.piece_report(docs, FILE).collect()), key=repr) == sorted(expected, key=repr)
    assert pieces.piece_report(docs.limit(0), FILE).count() == 0


def test_decoded_text_is_the_text(spark):
    # Made-up texts.
    docs = spark.createDataFrame([(1, "Two  spaces, 中文 and </s>\n"), (2, None), (2, "")], "doc_id long, text string")
    got = {(r.doc_id, r.decoded) for r in pieces.piece_round_trip(docs, FILE).collect()}
    assert got == {(1, "Two  spaces, 中文 and </s>\n"), (2, "")}


def test_other_models_are_refused(library):
    class Crossing:
        def __init__(self, **_):
            pass

        vocab_size, id_to_piece = lambda self: 1, lambda self, i: "▁of▁the"

    original, pieces.SentencePieceProcessor = pieces.SentencePieceProcessor, Crossing
    try:
        with pytest.raises(ValueError, match="cross"):
            pieces.load_model(b"")
    finally:
        pieces.SentencePieceProcessor = original

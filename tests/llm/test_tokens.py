"""Token counts against the tokenizer itself."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from leadlens.llm.tokens import PieceCounter, token_report

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PARTS = ["a", "Word", " ", "  ", "\n", "\t", "\r\n", "'", "'s", "'re", "'ll", "'v", "r", "s", "12", "³", "!", "…", "é", "中文", "　", "\x85", "​", "🙂", "\x1c", "<|endoftext|>", "<|endof", "text|>", "\x00"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(FILE)


def plain(tokenizer, text):
    return len(tokenizer.encode(text or "", add_special_tokens=False).ids)


def test_any_mix_of_characters(tokenizer):
    rng = random.Random(1)
    texts = ["".join(rng.choice(PARTS) for _ in range(rng.randrange(40))) for _ in range(20_000)] + ["", None, " ", "'", "<|endoftext|>", "x y" * 9000]
    counts = PieceCounter(open(FILE, encoding="utf-8").read()).count(pa.array(texts))
    wrong = [(t, c, plain(tokenizer, t)) for t, c in zip(texts, counts) if c != plain(tokenizer, t)]
    assert not wrong, wrong[:5]


def test_report_over_documents(spark, sf01, tokenizer):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text", F.lit(1).alias("n_tokens"))
    texts = {r.doc_id: r.text for r in docs.collect()}
    for r in token_report(docs, FILE).collect():
        assert (r.n_bytes, r.n_tokens) == (len(texts[r.doc_id].encode()), plain(tokenizer, texts[r.doc_id]))
        assert r.over_limit == (r.n_tokens > 512)
    assert token_report(docs.limit(0), FILE).count() == 0

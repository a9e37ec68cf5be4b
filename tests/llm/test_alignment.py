"""Aligned tokens against a plain comparison of every pair of tokens."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from leadlens.llm import alignment

FOLDER = os.environ["TOKENIZER_DIR"]
A_FILE, B_FILE = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
PARTS = ["a", "Word", "tokenization", " ", " ", " ", "  ", "\n", " ", "　", "\x85", "s", "'s", "12", "!", "é", "中文", "\U0001f642", "\x00", "</s>", "<|endoftext|>", "<0x41>"]
COLUMNS = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum"]


@pytest.fixture(scope="module")
def library():
    a = Tokenizer.from_file(A_FILE)
    a.encode_special_tokens = True
    return a, SentencePieceProcessor(model_file=B_FILE)


def spans(ids, pieces):
    ends = np.cumsum([len(p) for p in pieces]).tolist()
    return list(zip(ids, [0, *ends], ends))


def expected(rows, library):
    a_lib, b_lib = library
    byte_of = alignment._byte_characters()
    cut = []
    for _, text in rows:
        text = text or ""
        a, b = a_lib.encode(" " + text, add_special_tokens=False).ids, b_lib.encode(text)
        a_bytes = [bytes(byte_of[c] for c in a_lib.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(b_lib.id_to_piece(i)[3:5], 16)]) if b_lib.is_byte(i) else b_lib.id_to_piece(i).replace("▁", " ").encode() for i in b]
        whole = text and b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode()
        cut.append((spans(a, a_bytes), spans(b, b_bytes)) if whole else ([], []))
    links = [[(x[0], y[0]) for x in a for y in b if x[1] < y[2] and y[1] < x[2]] for a, b in cut]
    count = Counter(pair for found in links for pair in set(found))
    best = {}
    for (a, _), n in count.items():
        best[a] = max(n, best.get(a, 0))
    out = []
    for (doc_id, _), (a, b), found in zip(rows, cut, links):
        ends = sorted({x[2] for x in a} & {x[2] for x in b})
        part = lambda side, low, high: ",".join(str(x[0]) for x in side if low < x[2] <= high)
        groups = ";".join(f"{part(a, low, high)}|{part(b, low, high)}" for low, high in zip([0, *ends], ends))
        out.append((doc_id, len(a), len(b), len(ends), len(found), hashlib.sha256(groups.encode()).hexdigest() if groups else "",
                    sum(count[p] == best[p[0]] for p in found), sum(count[p] for p in found)))
    return sorted(out, key=repr)


def test_merge_does_not_depend_on_the_pieces():
    rng = np.random.default_rng(3)
    for total in (1, 2, 7, 300):
        a, b = (np.append(np.flatnonzero(rng.random(total - 1) < share) + 1, total) for share in (0.6, 0.2))
        plain = [(i, j) for i, (s, e) in enumerate(zip([0, *a], a)) for j, (t, f) in enumerate(zip([0, *b], b)) if s < f and t < e]
        for piece in (1, 2, 5, 128, 1000):
            in_a, in_b, opens = alignment.merge_ends(a, b, piece)
            assert list(zip(in_a.tolist(), in_b.tolist())) == plain
            assert opens.sum() == len(set(a.tolist()) & set(b.tolist()))
    assert len(alignment.merge_ends(np.zeros(0, int), np.zeros(0, int))[0]) == 0


@pytest.mark.parametrize("block_bytes", [1, 8 << 20])
def test_any_mix_of_characters(spark, library, monkeypatch, block_bytes):
    monkeypatch.setattr(alignment, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(alignment.W, "CHUNK_BYTES", 500)
    rng = random.Random(11)
    rows = [(i // 2, "".join(rng.choice(PARTS) for _ in range(rng.randrange(25)))) for i in range(600)]
    rows += [(None, "a b"), (7, None), (7, ""), (8, " "), (8, "a "), (9, "a▁b"), (9, "long words " * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("pairs", F.lit("a column of the same name")).coalesce(2)
    got = alignment.align_tokenizers(docs, A_FILE, B_FILE)
    assert got.columns == COLUMNS
    assert sorted(map(tuple, got.collect()), key=repr) == expected(rows, library)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.align_tokenizers(docs, A_FILE, B_FILE).collect() == []
    alone = spark.createDataFrame([(1, None)], "doc_id long, text string")
    assert [tuple(r) for r in alignment.align_tokenizers(alone, A_FILE, B_FILE).collect()] == [(1, 0, 0, 0, 0, "", 0, 0)]

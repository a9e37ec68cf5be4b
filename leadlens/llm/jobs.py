"""Runnable jobs: each reads its tables from a folder and returns one operator's full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from leadlens.llm import (
    alignment,
    decontamination,
    mixing,
    pages,
    passages,
    pieces,
    quality,
    similar,
    substrings,
    tokens,
    vectors,
    whitening,
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def embedding_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding with its number of near copies and its component."""
    return vectors.near_copies(_table(spark, tables_dir, "embeddings"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shingles of every document and the component of similar documents that it belongs to."""
    return similar.similar_documents(_table(spark, tables_dir, "documents")).select("doc_id", "n_shingles", "component_id")


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of every document that stand in strings met more than once."""
    return substrings.repeated_string_report(_table(spark, tables_dir, "documents"))


def token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document. tokenizer_dir defaults to the environment's TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return tokens.token_report(_table(spark, tables_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document keeps when passages of earlier documents are cut from it."""
    return passages.repeat_report(_table(spark, tables_dir, "documents"))


def quality_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents drawn for their likeness to text labelled good and not toxic, with their log weights."""
    drawn = quality.select_like_target(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))
    return drawn.select("doc.doc_id", "log_weight")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that stand in benchmark items."""
    return decontamination.contamination_report(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return pages.page_texts(_table(spark, tables_dir, "pages"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the mix takes each document, so that sources meet their target weights."""
    return mixing.mix_sources(_table(spark, tables_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the eight main components of all embeddings, each with variance one."""
    return whitening.whiten(_table(spark, tables_dir, "embeddings"))


def piece_ids(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Piece ids of every document and the text they decode to, as digests. tokenizer_dir defaults to TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pieces.piece_report(_table(spark, tables_dir, "documents"), os.path.join(folder, "piece_bpe_32k.model"))


def tokenizer_alignment(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level BPE and a SentencePiece tokenizer meet in every document. tokenizer_dir defaults to TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    files = (os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return alignment.align_tokenizers(_table(spark, tables_dir, "documents"), *files)

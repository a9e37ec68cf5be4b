"""From raw documents to a training mix.

Each stage takes (spark, docs, tables_dir) and returns what it keeps of `docs`;
all but the last return the columns of documents. `run` writes every stage's
result as Parquet into the shared checkpoint folder and reads it again, so a
stage never recomputes those before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.functions.session import run_folder
from leadlens.llm import decontamination, mixing, passages, quality, similar
from leadlens.llm.keys import ROW_KEY, with_row_key


def keep_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents unlike text labelled good and not toxic."""
    return quality.select_like_target(docs, spark.read.parquet(f"{tables_dir}/labels.parquet")).select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the least id, then text hash, of each group of similar ones; of rows equal in id and text, one."""
    key = F.struct(*ROW_KEY)
    alone = F.when(F.col("group").isNull(), key).alias("alone")  # documents without words are in no group
    kept = similar.similar_documents(docs).groupBy("group", alone).agg(F.min(key).alias("kept")).select("kept.*")
    rows = with_row_key(docs, F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    return rows.join(kept, ROW_KEY, "left_semi").dropDuplicates(ROW_KEY).select("doc.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; documents of which nothing remains go."""
    cut = passages.without_repeats(docs).filter("n_removed = 0 or n_removed < n_words")
    n_chars = F.when(F.col("n_removed") > 0, F.length("doc.text")).otherwise(F.col("doc.n_chars"))
    return cut.select(*[n_chars.cast("long").alias(c) if c == "n_chars" else F.col(f"doc.`{c}`") for c in docs.columns])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that share a window of words with a benchmark item."""
    return decontamination.without_benchmark_text(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """How many copies of each document the training mix takes, so that sources meet their target weights."""
    return mixing.mix_sources(docs)


STAGES = [
    ("quality classifier", keep_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables; returns the mix."""
    docs, folder = spark.read.parquet(f"{tables_dir}/documents.parquet"), run_folder(spark, "corpus_pipeline")
    for place, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{place}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

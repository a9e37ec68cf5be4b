"""Operators that turn raw text into training data for language models.

Each module holds one operator: near and exact duplicates, repeated passages,
benchmark leaks, token counts, ids and alignment, quality, page extraction, chat
formatting, source mixing and the whitening of embeddings. Text work runs as Arrow functions over column batches; Spark
partitions, shuffles and joins the results.
"""

"""Row identity and lossless prefilters shared by the text operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

_LAST = (1 << 63) - 1


def with_row_key(docs: DataFrame, *keep: str | Column) -> DataFrame:
    """`keep` columns plus row_id and row_text, which together tell rows apart.

    row_id is the doc_id, with null as the largest id; row_text is a hash of
    the text. Rows equal in both are copies and get equal results, so results
    join back to repeated rows without loss.
    """
    return docs.select(
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_LAST)).alias("row_id"),
        F.xxhash64("text").alias("row_text"),
        *keep,
    )


ROW_KEY = ["row_id", "row_text"]


class KeyFilter:
    """Fixed-size bit table of 64-bit keys: says "no" only for absent keys.

    It keeps rows that cannot find a partner out of a shuffle. Its size does
    not depend on the data; when many keys fill it, more rows pass and the join
    that follows still decides. Built by a grouped aggregate, so the driver
    receives at most `2**bits / 64` numbers.
    """

    def __init__(self, keys: DataFrame, column: str, bits: int = 23):
        slots = keys.select(F.col(column).bitwiseAND(F.lit((1 << bits) - 1)).alias("slot"))
        words = slots.groupBy(F.shiftright("slot", 6).alias("word")).agg(
            F.bit_or(F.expr("shiftleft(1L, int(slot & 63))")).alias("bits")
        )
        self.mask = np.int64((1 << bits) - 1)
        self.words = np.zeros(1 << (bits - 6), np.int64)
        found = words.toArrow()  # rows as Python objects would take many times the room
        self.words[found["word"].to_numpy()] = found["bits"].to_numpy()

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        slot = keys.view(np.int64) & self.mask
        return (self.words[slot >> 6] >> (slot & 63)) & 1 == 1


def texts_of(docs: DataFrame, rows: DataFrame, *keep: str | Column) -> DataFrame:
    """`rows` (one per row key) with the text of their document.

    Texts that no row asks for are dropped before the shuffle, as far as a bit
    table of fixed size tells.
    """
    asked = KeyFilter(rows, "row_text")

    @F.arrow_udf(BooleanType())
    def maybe(row_text: pa.Array) -> pa.Array:
        return pa.array(asked(row_text.to_numpy()))

    return with_row_key(docs, "text", *keep).filter(maybe("row_text")).dropDuplicates(ROW_KEY).join(rows, ROW_KEY)

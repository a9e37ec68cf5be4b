"""Quality selection by importance resampling.

Two generative models over hashed n-grams are counted: one of target text
(documents labelled good and not toxic), one of all raw text. The ratio of the
two tells how much less likely an n-gram is in target text than in the corpus. An
n-gram too rare for that is judged by the labelled documents that hold it: by how
far the share of target documents among them falls short of the usual one, with
poor and toxic documents taken each for itself. The lower ratio counts.
A document's importance weight multiplies the ratios of its n-grams that are
clearly unlike target text, so long documents and short ones are judged alike:
what a clean document has in common with the corpus neither helps nor hurts. The
first ALLOWED of evidence is taken for chance, the rest is sharpened.

Documents are then drawn without replacement in proportion to their weights by
the Gumbel top-k rule: the k largest values of log weight + Gumbel noise, with k
the sum of the weights, the number of documents that the corpus holds of the
target's kind.

The n-grams are words, the first five and last three bytes of words, and runs of
one word, whatever the word. Each sets two places of a table of 2**BITS counts,
and the milder ratio counts. Counts cover all documents and
are summed up in a tree of tasks. Only the labels are sampled: at most
`max_labels` rows, by a hash of their id.

Null and empty texts have no n-grams and weigh 1. Copies of a row share its
draw. Without labels of target text nothing can be learned and all weigh 1.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens.functions.session import materialize
from leadlens.llm import wordcodes as W

BITS = 20
#: Labelled rows that the target model may use.
MAX_LABELS = 50_000
#: Documents that each ratio is smoothed by, and the log ratio from which an n-gram counts as unlike target text.
SMOOTHING, UNLIKE = 5.0, -1.0
#: Labelled documents with the usual share of target text that are added to those of each n-gram.
USUAL = 2.0
#: Labels are target, poor or toxic. Their counts are bounded by the sample of labels and take 4 bytes.
KINDS = 3
COUNTS = "docs binary, counts binary, labelled binary"
ALLOWED, SHARPNESS = 1.5, 2.0


def _affix(words: W.Words, length: int, end: bool) -> np.ndarray:
    """Code of the first or last `length` bytes of each word."""
    code = np.full(len(words.starts), 1 + end, np.uint64)
    for i in range(length):
        at = words.ends - 1 - i if end else words.starts + i
        inside = (at >= words.starts) & (at < words.ends)
        code = (code << np.uint64(8)) | np.where(inside, words.data[np.where(inside, at, 0)], 0).astype(np.uint64)
    return code


def ngram_places(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct n-grams of each text: index of the text, and the two places of the n-gram in the table."""
    words = W.words_of(texts, W.SPACED)
    text = words.text_of_word().astype(np.uint64)
    if not len(text):
        return text.astype(np.int64), *np.zeros((2, 0), np.int64)
    place = np.arange(len(text))
    repeated = np.append(False, (words.codes[1:] == words.codes[:-1]) & (text[1:] == text[:-1]))
    times = np.minimum(place - np.maximum.accumulate(np.where(repeated, 0, place)), 9)
    again = np.flatnonzero(times)
    grams = W.mix(np.concatenate([words.codes, times[again].astype(np.uint64), _affix(words, 5, False), _affix(words, 3, True)]))
    owner = np.concatenate([text, text[again], text, text])
    places = np.uint64(2 * BITS)
    packed = np.sort((owner << places) | (grams >> (np.uint64(64) - places)))
    packed = packed[np.append(True, packed[1:] != packed[:-1])]
    low = np.uint64((1 << BITS) - 1)
    return (packed >> places).astype(np.int64), ((packed >> np.uint64(BITS)) & low).astype(np.int64), (packed & low).astype(np.int64)


def _no_counts() -> list[np.ndarray]:
    """Number of documents, all and of each label, and for each place those that hold its n-grams: all, and of each label."""
    return [np.zeros(1 + KINDS, np.int64), np.zeros(1 << BITS, np.int64), np.zeros(KINDS << BITS, np.uint32)]


def _as_row(sums: list[np.ndarray]) -> pa.RecordBatch:
    """Counts are mostly small or zero, so a row of them takes a fraction of the tables' 20 MB when compressed."""
    return pa.record_batch([pa.array([pa.compress(part.tobytes(), "zstd", asbytes=True)]) for part in sums], ["docs", "counts", "labelled"])


def _from_row(value: pa.Scalar, like: np.ndarray) -> np.ndarray:
    return np.frombuffer(pa.decompress(value.as_buffer(), like.nbytes, "zstd"), like.dtype)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The counts of a task's documents: one row a task."""
    docs, counts, labelled = sums = _no_counts()

    def add(chunk: pa.RecordBatch) -> pa.Array:
        kind = chunk.column(1).to_numpy(zero_copy_only=False).astype(np.int64)
        text, first, second = ngram_places(chunk.column(0))
        docs[0] += len(kind)
        docs[1:] += np.bincount(kind, minlength=1 + KINDS)[1:]
        known = np.flatnonzero(kind[text])
        for places in (first, second):
            counts[:] += np.bincount(places, minlength=1 << BITS)
            np.add.at(labelled, ((kind[text[known]] - 1) << BITS) + places[known], 1)
        return chunk.column(1)

    for batch in batches:
        W.by_chunk(add, *batch.columns)
    yield _as_row(sums)


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = _no_counts()
    for batch in batches:
        for part, column in zip(sums, batch.columns):
            for value in column:
                part += _from_row(value, part)
    yield _as_row(sums)


def _log_ratios(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The log ratios that the summed counts give."""
    for batch in _add_up(batches):
        docs, raw, labelled = (_from_row(column[0], part) for column, part in zip(batch.columns, _no_counts()))
        (every, target, *others), (like, *unlike) = docs, labelled.reshape(KINDS, -1).astype(np.int64)
        if target:
            ratios = np.log((like + SMOOTHING) / (raw * (target / every) + SMOOTHING))
            for bad, held in zip(others, unlike):
                usual = target / (target + bad)
                ratios = np.minimum(ratios, np.log((like / usual + USUAL) / (like + held + USUAL)))
            yield pa.record_batch([pa.array([np.where(ratios < UNLIKE, ratios, 0).astype(np.float32).tobytes()])], ["ratios"])


def fit_log_ratios(docs: DataFrame, labels: DataFrame, max_labels: int = MAX_LABELS) -> np.ndarray:
    """Log ratio of target to raw text for each place of the table; 0 where they don't clearly differ."""
    kind = F.when(F.col("toxic") != 0, 3).when(F.col("quality") != 1, 2).when((F.col("quality") == 1) & (F.col("toxic") == 0), 1)
    labelled = labels.filter("doc_id is not null").groupBy(F.col("doc_id").alias("label_id")).agg(F.max(kind).alias("kind"))
    sample = labelled.orderBy(F.xxhash64("label_id"), "label_id").limit(max_labels)
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("label_id"), "left")
    sums = rows.select("text", F.coalesce("kind", F.lit(0)).alias("kind")).mapInArrow(_count, COUNTS)
    parts = rows.rdd.getNumPartitions()
    while parts > 1:
        parts = -(-parts // 16)
        sums = sums.repartition(parts).mapInArrow(_add_up, COUNTS)
    # Counts become ratios in a task: the driver receives a quarter of their bytes.
    found = sums.mapInArrow(_log_ratios, "ratios binary").toArrow()["ratios"]
    return np.frombuffer(found[0].as_py(), np.float32) if len(found) else np.zeros(1 << BITS, np.float32)


def log_weight(ratios: np.ndarray, column: str = "text") -> Column:
    """Log importance weight of a text: the summed log ratios of its n-grams that are unlike target text."""

    def weigh(chunk: pa.RecordBatch) -> pa.Array:
        text, first, second = ngram_places(chunk.column(0))
        evidence = np.bincount(text, np.maximum(ratios[first], ratios[second]), len(chunk)).astype(np.float64)
        return pa.array(SHARPNESS * np.minimum(0, evidence + ALLOWED))

    @F.arrow_udf("double")
    def weight(texts: pa.Array) -> pa.Array:
        return W.by_chunk(weigh, texts)

    # Declared so, it is evaluated once a row, where a filter on it would otherwise have it evaluated again.
    return weight.asNondeterministic()(column)


def gumbel(*columns: str, seed: int = 0) -> Column:
    """Gumbel noise that hangs on the row alone, so reruns agree."""
    uniform = (F.shiftrightunsigned(F.xxhash64(*columns, F.lit(seed)), 11) + 0.5) / float(1 << 53)
    return -F.log(-F.log(uniform))


def kth_largest(rows: DataFrame, column: str, k: int, bins: int = 4096) -> float:
    """The k-th largest value, found by counting in ever finer bins."""
    low, high, n = rows.agg(F.min(column), F.max(column), F.count(column)).first()
    if k >= n:
        return low if n else 0.0
    value = F.col(column)
    while True:
        inside = rows.filter((value >= low) & (value <= high))
        if high <= low or inside.count() <= bins:
            return inside.orderBy(value.desc()).limit(k).agg(F.min(column)).first()[0]
        place = F.least(F.floor((value - low) / (high - low) * bins), F.lit(bins - 1))
        counts = inside.groupBy(place.alias("bin")).agg(F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high")).orderBy(F.desc("bin")).collect()
        for r in counts:
            if k <= r.n:
                low, high = r.low, r.high
                break
            k -= r.n


def select_like_target(docs: DataFrame, labels: DataFrame, seed: int = 0) -> DataFrame:
    """The documents drawn, with their columns and `log_weight`.

    docs: doc_id, text. labels: doc_id, quality, toxic (1 or 0).
    """
    weight = log_weight(fit_log_ratios(docs, labels))
    draw = F.col("log_weight") + gumbel("doc_id", seed=seed)
    scores = materialize(docs.select("doc_id", weight.alias("log_weight")).select(F.exp("log_weight").alias("weight"), draw.alias("draw")))
    k = round(scores.agg(F.sum("weight")).first()[0] or 0)
    least = kth_largest(scores, "draw", k)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), "doc_id", weight.alias("log_weight"))
    return rows.filter(draw >= least).select("doc", "log_weight") if k else rows.limit(0).select("doc", "log_weight")

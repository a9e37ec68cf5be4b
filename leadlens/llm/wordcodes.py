"""Words of many texts as arrays of 64-bit codes.

Operators on word sequences (shingles, anchors, windows) work on whole Arrow
batches with numpy: a text is cut into words by a table over its UTF-8 bytes,
every word gets a 64-bit code, and any run of consecutive words gets the code
of its sequence from prefix sums. Equal sequences always have equal codes;
different ones share a code with probability 2**-64.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_POWERS = {int(_ODD): np.ones(1, np.uint64), int(_ODD_INVERSE): np.ones(1, np.uint64)}

#: Bytes of text that are handled at once; it bounds the arrays, not the texts.
CHUNK_BYTES = 1 << 20


def byte_table(separators: bytes, lower: bool) -> np.ndarray:
    """Code of each byte inside a word; 0 for the bytes that separate words."""
    table = _BYTE_CODES.copy()
    if lower:
        table[65:91] = table[97:123]
    table[list(separators)] = 0
    return table


_SPACES = bytes([0x20, *range(0x09, 0x0E)])
#: Words are runs of anything but ASCII white space.
SPACED = byte_table(_SPACES, lower=False)
SPACED_LOWER = byte_table(_SPACES, lower=True)
#: Words are runs of letters and digits; every character beyond ASCII belongs to words.
ALPHANUMERIC_LOWER = byte_table(bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]), lower=True)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    known = _POWERS[int(base)]
    if len(known) < n:
        known = np.full(n + CHUNK_BYTES // 8, base, np.uint64)
        known[0] = 1
        known = _POWERS[int(base)] = np.multiply.accumulate(known)
    return known[:n]


def mix(codes: np.ndarray) -> np.ndarray:
    """Spread every bit of the codes over all 64 (the finalizer of splitmix64)."""
    codes = (codes ^ (codes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    codes = (codes ^ (codes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return codes ^ (codes >> np.uint64(31))


def run_codes(items: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Code of the sequence items[start:end] for each pair of starts and ends."""
    sums = np.zeros(len(items) + 1, np.uint64)
    np.cumsum(items * _powers(_ODD, len(items)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers(_ODD_INVERSE, len(items) + 1)[starts])


def window_codes(items: np.ndarray, width: int) -> np.ndarray:
    """Code of every run of `width` items, as run_codes gives it."""
    count = max(0, len(items) - width + 1)
    sums = np.zeros(len(items) + 1, np.uint64)
    np.cumsum(items * _powers(_ODD, len(items)), out=sums[1:])
    return mix((sums[width : width + count] - sums[:count]) * _powers(_ODD_INVERSE, count))


@dataclass
class Words:
    """The words of some texts, one after the other.

    first: index of each text's first word, and the number of words at its end.
    codes: code of each word. starts, ends: its bytes in `data`.
    """

    first: np.ndarray
    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def windows(self, length: int) -> np.ndarray:
        """Starts of all runs of `length` words that lie within one text."""
        last = np.repeat(self.first[1:], np.diff(self.first)) - length
        return np.flatnonzero(np.arange(len(self.codes)) <= last)


def string_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, one after the other, and the n + 1 offsets of the texts. Null counts as empty."""
    binary = pa.types.is_binary(texts.type)
    texts = pc.fill_null(texts, b"" if binary else "").cast(pa.large_binary() if binary else pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def by_chunk(work: Callable[[pa.RecordBatch], pa.Array], texts: pa.Array, *others: pa.Array) -> pa.Array:
    """Apply `work` to slices of the columns with about CHUNK_BYTES of text each; a longer text is a slice of its own."""
    batch = pa.record_batch([texts, *others], [str(i) for i in range(1 + len(others))])
    slot = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)) // CHUNK_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(slot)) + 1), len(slot)]
    return pa.concat_arrays([work(batch.slice(start, end - start)) for start, end in zip(cuts, cuts[1:])])


def _word_edges(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each byte, whether a word begins and whether one ends there."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = (table != 0)[data]
    begins, stops = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]  # a text's end also ends a word
    begins[edges] = inside[1:-1][edges]
    stops[edges - 1] = inside[1:-1][edges - 1]
    return begins, stops


def count_words(texts: pa.Array, table: np.ndarray) -> np.ndarray:
    """Number of words of each text."""
    data, offsets = string_bytes(texts)
    starts = np.flatnonzero(_word_edges(data, offsets, table)[0])
    return np.diff(np.searchsorted(starts, offsets))


def words_of(texts: pa.Array, table: np.ndarray) -> Words:
    """Cut texts into words; `table` says which bytes belong to words."""
    data, offsets = string_bytes(texts)
    begins, stops = _word_edges(data, offsets, table)
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    codes = np.empty(len(starts), np.uint64)
    done = 0
    while done < len(starts):
        upto = max(done + 1, int(np.searchsorted(ends, starts[done] + CHUNK_BYTES, "right")))
        low = starts[done]
        codes[done:upto] = run_codes(table[data[low : ends[upto - 1]]], starts[done:upto] - low, ends[done:upto] - low)
        done = upto
    return Words(np.searchsorted(starts, offsets), codes, starts, ends, data)


def least_in_window(codes: np.ndarray, width: int) -> np.ndarray:
    """Position of the least of each `width` consecutive codes; of equal ones, the last.

    Positions ride in the low 24 bits, so one pass of minima finds them; codes
    count by their upper 40 bits. The choice depends on the codes in the window
    alone, so equal windows choose equal places.
    """
    if len(codes) < width:
        return np.zeros(0, np.int64)
    low = np.uint64((1 << 24) - 1)
    place = np.arange(len(codes), dtype=np.uint64)
    place &= low
    np.subtract(low, place, out=place)
    place |= codes & ~low
    least, reach = place, 1
    while 2 * reach <= width:
        least, reach = np.minimum(least[:-reach], least[reach:]), 2 * reach
    if reach < width:
        least = np.minimum(least[: len(codes) - width + 1], least[width - reach :])
    start = np.arange(len(least), dtype=np.uint64)
    return (start + ((low - (least & low) - start) & low)).astype(np.int64)

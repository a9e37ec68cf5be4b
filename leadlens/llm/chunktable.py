"""Ids of text chunks that tokenizers treat on their own, kept in a table.

Where a tokenizer never joins what stands on either side of a cut, a text's ids
are those of its chunks one after the other. A table then asks the tokenizer
about each distinct chunk once, and numpy puts the ids back at every place
where the chunk stands. Common words make up most of any text, so most of it
never reaches the tokenizer. Each worker process keeps its own table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import chain, repeat

import numpy as np

from leadlens.llm import wordcodes as W

#: Distinct chunks, and ids, that a table keeps; beyond either it starts anew.
KEPT_CHUNKS = 500_000
KEPT_IDS = 8_000_000

_BYTES = W.byte_table(b"", lower=False)


class Lists:
    """Number sequences stored one after the other, read many at once."""

    def __init__(self, lists: Sequence[Sequence[int]] = ()):
        self.first, self.items = np.zeros(1, np.int64), np.zeros(0, np.int32)
        self.append(lists)

    def append(self, lists: Sequence[Sequence[int]]) -> None:
        ends = self.first[-1] + np.cumsum(np.fromiter(map(len, lists), np.int64, len(lists)))
        self.first = np.concatenate([self.first, ends])
        self.items = np.concatenate([self.items, np.fromiter(chain.from_iterable(lists), np.int32)])

    def take(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The sequences of `rows` joined into one, and the n + 1 places where each begins and the last ends."""
        sizes = np.diff(self.first)[rows]
        ends = np.append(0, np.cumsum(sizes))
        return self.items[np.repeat(self.first[rows] - ends[:-1], sizes) + np.arange(ends[-1])], ends


class ChunkTable:
    """The ids that one or more tokenizers give to each distinct chunk."""

    def __init__(self, *encoders: Callable[[list[str]], Sequence[Sequence[int]]]):
        self.encoders = encoders
        self._clear()

    def _clear(self) -> None:
        self.places: dict[int, int] = {}
        self.ids = [Lists() for _ in self.encoders]

    def encode(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each tokenizer, the ids of the chunks data[start:end] joined, and where each chunk's ids begin."""
        if len(self.places) > KEPT_CHUNKS or any(len(x.items) > KEPT_IDS for x in self.ids):
            self._clear()
        codes, example, chunk = np.unique(W.run_codes(_BYTES[data], starts, ends), return_index=True, return_inverse=True)
        places = np.fromiter(map(self.places.get, codes.tolist(), repeat(-1)), np.int64, len(codes))
        new = np.flatnonzero(places < 0)
        if len(new):
            text = data.tobytes()
            spans = zip(starts[example[new]].tolist(), ends[example[new]].tolist())
            strings = [text[start:end].decode() for start, end in spans]
            for ids, encoder in zip(self.ids, self.encoders):
                ids.append(encoder(strings))
            places[new] = len(self.places) + np.arange(len(new))
            self.places.update(zip(codes[new].tolist(), places[new].tolist()))
        return [ids.take(places[chunk]) for ids in self.ids]

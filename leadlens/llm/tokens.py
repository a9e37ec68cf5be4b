"""Token counts of whole texts through a compiled finite-state transducer.

A byte-level BPE tokenizer first cuts a text into pieces (a word with its
leading space, a number, a run of signs or white space, a contraction such as
's) and then merges the bytes of each piece on their own. Both parts are
compiled:

- Cutting is a deterministic transducer over classes of characters. Texts are
  laid out in rows of ROW characters. Each row is run from every state at once,
  which gives its map from entry state to exit state; the maps compose
  through a parallel prefix scan, which tells each row its entry state. A very
  long text is thus cut as fast as many short ones.
- The transition that ends a piece emits the piece's number of tokens. These
  numbers are filled in when a piece is first met, by the tokenizer itself.

Counts equal those of the tokenizer without begin, end or other added tokens;
its special strings inside texts count as it counts them. Null and empty texts
have 0 tokens.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from leadlens.llm import wordcodes as W

ROW = 128
#: Pieces whose counts a task keeps; beyond that it starts anew.
KEPT_PIECES = 500_000

# What stands at a character, as far as cutting depends on it. BLANK: white space with more white space or the text's end
# after it. SPACE, OTHER_SPACE: the last white space before something else. SHORT, LONG: the sign that opens a contraction
# of one or two letters. SPECIAL, INSIDE: first and further characters of a special string.
LETTER, NUMBER, SIGN, BLANK, SPACE, OTHER_SPACE, SHORT, LONG, SPECIAL, INSIDE = range(10)
# States: nothing open; in a word, number, run of signs or run of white space; after a space that joins what follows;
# one or two letters before the end of a contraction.
FREE, IN_WORD, IN_NUMBER, IN_SIGNS, IN_BLANKS, JOINING, ONE_LEFT, TWO_LEFT = range(8)
_STATES, _INPUTS = 8, 10


def _transitions() -> tuple[np.ndarray, np.ndarray]:
    """Next state, and whether a piece begins, for each input and state; inputs + 10 stand at the start of a text."""
    to, begins = np.zeros((2 * _INPUTS, _STATES), np.uint8), np.ones((2 * _INPUTS, _STATES), bool)
    runs = {LETTER: IN_WORD, NUMBER: IN_NUMBER, SIGN: IN_SIGNS, BLANK: IN_BLANKS}
    opens = runs | {SPACE: JOINING, OTHER_SPACE: FREE, SHORT: ONE_LEFT, LONG: TWO_LEFT, SPECIAL: FREE, INSIDE: FREE}
    for symbol, state in opens.items():
        to[[symbol, symbol + _INPUTS]] = state
        if symbol in runs:
            begins[symbol, state] = False
        if symbol in (LETTER, NUMBER, SIGN):
            begins[symbol, JOINING] = False
        if symbol in (SHORT, LONG):  # inside a run of signs, or after a space, it is a sign like others
            to[symbol, [IN_SIGNS, JOINING]] = IN_SIGNS
            begins[symbol, [IN_SIGNS, JOINING]] = False
    begins[INSIDE] = False
    to[:_INPUTS, ONE_LEFT], to[:_INPUTS, TWO_LEFT] = FREE, ONE_LEFT
    begins[:_INPUTS, [ONE_LEFT, TWO_LEFT]] = False
    return to, begins


_TO, _BEGINS = _transitions()


def entry_states(symbols: np.ndarray) -> np.ndarray:
    """State in which each row of symbols is entered, the first from FREE."""
    maps = np.tile(np.arange(_STATES, dtype=np.uint8), (len(symbols), 1))
    flat = _TO.ravel()
    for column in symbols.T.astype(np.int64) * _STATES:
        maps = flat[column[:, None] + maps]
        if maps.shape[1] > 1 and (maps == maps[:, :1]).all():  # most text forgets its entry state within a few characters
            maps = maps[:, :1]
    maps = np.broadcast_to(maps, (len(symbols), _STATES)).copy()
    reach = 1
    while reach < len(maps):  # maps[i] leads through rows i - reach + 1 to i
        maps[reach:] = np.take_along_axis(maps[reach:], maps[:-reach].astype(np.int64), 1)
        reach *= 2
    return np.append(np.uint8(FREE), maps[:-1, FREE])


class PieceCounter:
    """The compiled transducer of one tokenizer, with the emissions known so far."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [t["content"] for t in json.loads(definition).get("added_tokens") or []]
        self.kinds = np.full(0x110000, 255, np.uint8)
        self.codes = np.random.default_rng(7).integers(1, 1 << 63, 0x110000, dtype=np.uint64)
        self.known: dict[int, int] = {}

    def _kind(self, char: str) -> int:
        """Class of a character, from the way the tokenizer itself cuts it."""
        one_piece = lambda text: len(self.tokenizer.pre_tokenizer.pre_tokenize_str(text)) == 1
        return LETTER if one_piece("a" + char) else NUMBER if one_piece("1" + char) else SIGN if one_piece("!" + char) else BLANK

    def symbols(self, text: str, chars: np.ndarray, first: np.ndarray) -> np.ndarray:
        seen = np.flatnonzero(np.bincount(chars, minlength=1)) if len(chars) else np.zeros(0, np.int64)
        for c in seen[self.kinds[seen] == 255]:
            self.kinds[c] = self._kind(chr(c))
        out = self.kinds[chars]
        ends = np.zeros(len(chars) + 1, bool)
        ends[first] = True
        for special in self.special:
            at = text.find(special)
            while at >= 0:
                if not ends[at + 1 : at + len(special)].any():
                    out[at], out[at + 1 : at + len(special)] = SPECIAL, INSIDE
                    ends[[at, at + len(special)]] = True
                    at += len(special) - 1
                at = text.find(special, at + 1)
        last = np.flatnonzero((out[:-1] == BLANK) & (out[1:] != BLANK) & ~ends[1:-1])
        out[last] = np.where(chars[last] == 0x20, SPACE, OTHER_SPACE)
        signs = np.flatnonzero(chars == ord("'"))
        for ending in ("s", "t", "m", "d", "re", "ve", "ll"):
            at = signs[signs + len(ending) < len(chars)]
            for i, letter in enumerate(ending, 1):
                at = at[(chars[at + i] == ord(letter)) & ~ends[at + i]]
            out[at] = SHORT if len(ending) == 1 else LONG
        starts = first[first < len(chars)]
        out[starts] = out[starts] + np.uint8(_INPUTS)
        return out

    def starts(self, symbols: np.ndarray) -> np.ndarray:
        """First characters of all pieces."""
        rows = np.full((-(-len(symbols) // ROW), ROW), OTHER_SPACE, np.uint8)
        rows.ravel()[: len(symbols)] = symbols
        state, begins = entry_states(rows), np.empty(rows.T.shape, bool)
        for i, column in enumerate(rows.T.astype(np.int64) * _STATES):
            begins[i] = _BEGINS.ravel()[column + state]
            state = _TO.ravel()[column + state]
        return np.flatnonzero(begins.T.ravel()[: len(symbols)])

    def learn(self, pieces: list[str]) -> np.ndarray | list[int]:
        """Number of tokens of pieces met for the first time."""
        if not self.special or not pieces or any(s in pieces for s in self.special):
            return [len(e.ids) for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        # One call for all: a special string keeps its neighbours apart and is one token.
        mark = self.special[0]
        ids = np.array(self.tokenizer.encode_batch_fast([mark.join(pieces) + mark], add_special_tokens=False)[0].ids)
        return np.diff(np.flatnonzero(ids == self.tokenizer.token_to_id(mark)), prepend=-1) - 1

    def emitted(self, text: str, chars: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Number of tokens of each piece."""
        ends = np.append(starts[1:], len(chars))
        codes, example, piece = np.unique(W.run_codes(self.codes[chars], starts, ends), return_index=True, return_inverse=True)
        counts = np.fromiter(map(self.known.get, codes.tolist(), repeat(-1)), np.int64, len(codes))
        new = np.flatnonzero(counts < 0)
        counts[new] = self.learn([text[a:b] for a, b in zip(starts[example[new]].tolist(), ends[example[new]].tolist())])
        if len(self.known) > KEPT_PIECES:
            self.known = {}
        self.known.update(zip(codes[new].tolist(), counts[new].tolist()))
        return counts[piece]

    def count(self, texts: pa.Array) -> np.ndarray:
        """Number of tokens of each text."""
        texts = pc.fill_null(texts, "")
        joined = W.string_bytes(texts)[0].tobytes().decode()
        first = np.append(0, np.cumsum(pc.utf8_length(texts).to_numpy(zero_copy_only=False)))
        if not joined:
            return np.zeros(len(texts), np.int64)
        chars = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        starts = self.starts(self.symbols(joined, chars, first))
        sums = np.append(0, np.cumsum(self.emitted(joined, chars, starts)))
        return np.diff(sums[np.searchsorted(starts, first)])


@lru_cache(maxsize=2)
def _counter(definition: str) -> PieceCounter:
    """The task's transducer; tasks run side by side, so the tokenizer needs no threads of its own."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return PieceCounter(definition)


def count_tokens(definition: str, column: str = "text") -> Column:
    """Number of tokens of a text column. definition: content of a byte-level BPE tokenizer's JSON file."""

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        return W.by_chunk(lambda c: pa.array(_counter(definition).count(c.column(0))), texts)

    return count(column)


def token_report(docs: DataFrame, tokenizer_file: str, limit: int = 512) -> DataFrame:
    """UTF-8 bytes and tokens of every document, and whether it has more than `limit` tokens.

    tokenizer_file is read where this is called; tasks receive its content.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokens = count_tokens(file.read())
    return docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), tokens.alias("n_tokens")).withColumn(
        "over_limit", F.col("n_tokens") > limit
    )

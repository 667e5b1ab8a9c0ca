"""Hashing the words of many texts at once, straight from Arrow buffers.

By default a word is a run of bytes other than the ASCII white space (space, tab, LF, VT, FF, CR);
A-Z count as a-z.  Words get 64-bit hashes that depend on nothing but the word, so tasks and runs agree.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

PIECE_BYTES = 256 << 10  # texts are handled in pieces of about this size, to bound memory

_BASE = 0x9E3779B97F4A7C15 | 1
#: What kind of word a byte belongs to; 0: it stands between words.  A word ends where the kind changes.
WORDS = np.ones(256, np.uint8)
WORDS[[32, 9, 10, 11, 12, 13]] = 0
#: Letters and digits apart from punctuation.
WORDS_AND_SIGNS = WORDS * 2
WORDS_AND_SIGNS[[c for c in range(256) if c > 127 or chr(c).isalnum()]] = 1
_CASED_CODES = np.random.Generator(np.random.PCG64(20240229)).integers(1, 2**63, 256, dtype=np.uint64)
_FOLDED_CODES = _CASED_CODES.copy()
_FOLDED_CODES[65:91] = _CASED_CODES[97:123]
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, for at least ``size`` positions."""
    global _powers, _inverses
    if len(_powers) < size:
        steps = np.full(size, _BASE, np.uint64)
        back = np.full(size, pow(_BASE, -1, 2**64), np.uint64)
        steps[0] = back[0] = 1
        _powers, _inverses = np.cumprod(steps), np.cumprod(back)
    return _powers, _inverses


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a one-to-one mapping)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class Words:
    """Words of a column of texts: text ``i`` has the words ``first[i]`` up to ``first[i + 1]``.

    ``starts`` and ``ends`` are byte offsets in ``data``; text ``i`` begins at ``texts[i]``.
    """

    def __init__(self, column: pa.Array, kinds: np.ndarray = WORDS, fold_case: bool = True):
        column = pc.fill_null(column, "").cast(pa.large_string())
        _, offsets, data = column.buffers()
        self.texts = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
        self.data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        low, high = (int(self.texts[0]), int(self.texts[-1])) if len(column) else (0, 0)
        self.data, self.texts = self.data[low:high], self.texts - low
        kind = kinds[self.data]
        word = kind > 0
        changes = np.ones(len(kind) + 1, bool)
        changes[1:-1] = kind[1:] != kind[:-1]
        changes[self.texts] = True  # neighbouring texts have nothing between them
        begins, stops = word & changes[:-1], word & changes[1:]
        self.starts, self.ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        self.first = np.searchsorted(self.starts, self.texts)
        self.hashes = self._hash(_FOLDED_CODES if fold_case else _CASED_CODES)

    def _hash(self, codes: np.ndarray) -> np.ndarray:
        out = np.empty(len(self.starts), np.uint64)
        at = 0
        while at < len(out):  # blocks of whole words, so that the power tables stay small
            low = self.starts[at]
            to = max(at + 1, int(np.searchsorted(self.ends, low + PIECE_BYTES, "right")))
            high = self.ends[to - 1]
            powers, inverses = _power_tables(high - low + 1)
            sums = np.zeros(high - low + 1, np.uint64)
            np.cumsum(codes[self.data[low:high]] * powers[: high - low], out=sums[1:])
            begin, end = self.starts[at:to] - low, self.ends[at:to] - low
            out[at:to] = (sums[end] - sums[begin]) * inverses[begin]
            at = to
        return mix(out)


def runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for every ``size`` consecutive values; for all of them as one where there are fewer."""
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    count = len(hashes) - size + 1
    out = np.full(count, size, np.uint64)
    for i in range(size):
        out = mix(out * np.uint64(_BASE) + hashes[i : i + count])
    return out


def pieces(column: pa.Array, size: int = PIECE_BYTES) -> Iterator[pa.Array]:
    """Cut a column of texts into runs of about ``size`` bytes; a longer text stands alone."""
    lengths = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    total = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(total, total[at] + size, "right")) - 1)
        yield column.slice(at, to - at)
        at = to


def per_piece(function: Callable[[pa.Array], pa.Array], column: pa.Array, kind: pa.DataType) -> pa.Array:
    """Apply a function to the pieces of a column and put its results together."""
    return pa.concat_arrays([pa.array([], kind), *(function(piece).cast(kind) for piece in pieces(column))])


@contextmanager
def small_batches(spark: SparkSession, size: str = "4m") -> Iterator[None]:
    """Jobs started inside hand texts to Python in batches of about ``size`` bytes; a longer text stands alone."""
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, size)
    try:
        yield
    finally:
        spark.conf.set(setting, before)

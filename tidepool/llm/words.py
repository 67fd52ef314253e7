"""What counts as a word, as Spark expressions and as NumPy code over Arrow text buffers.

A word is a longest run of characters other than space, tab, line feed, vertical tab, form feed
and carriage return. The separators are single bytes in UTF-8, so the NumPy side finds words in
the raw bytes of a whole batch at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATORS = " \t\n\x0b\x0c\r"
_SPLIT = r"[\x20\x09-\x0D]+"


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words_of(text: Column) -> Column:
    """The words of ``text`` in order; an empty array for null or blank text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SEPARATORS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, _SPLIT))


def word_count(text: Column) -> Column:
    """Number of words in ``text`` as a long (0 for null)."""
    return F.size(words_of(text)).cast("long")


_MIX = np.uint64(0x9E3779B97F4A7C15)
_BYTE_CODES = np.random.Generator(np.random.PCG64(20240229)).integers(
    1, 2**63, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_POWERS = np.cumprod(np.full(4096, 0xD6E8FEB86659FD93, dtype=np.uint64), dtype=np.uint64)
_IS_SEPARATOR = np.zeros(256, dtype=bool)
_IS_SEPARATOR[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def scramble(values: np.ndarray) -> np.ndarray:
    """A one-to-one mixing of 64-bit values in which every input bit reaches every output bit."""
    x = values ^ (values >> np.uint64(32))
    x = x * _MIX
    x ^= x >> np.uint64(29)
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(32)
    return x


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column, and the n + 1 offsets of its rows; null rows are empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def portions(column: pa.Array, max_bytes: int = 1 << 20) -> Iterator[pa.Array]:
    """Consecutive slices of a string column with about ``max_bytes`` of text, or one longer text, each."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < len(column):
        done = ends[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(ends, done + max_bytes, side="right")))
        yield column.slice(at, stop - at)
        at = stop


def find_words(raw: np.ndarray, offsets: np.ndarray, separators: np.ndarray = _IS_SEPARATOR) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the n + 1 positions at which each row's words begin.

    ``separators`` says of each byte value whether it ends a word.
    """
    inside = ~separators[raw]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(raw))]
    starts[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    first, last = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return first, last, np.searchsorted(first, offsets)


def hash_words(raw: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word."""
    if not len(first):
        return np.zeros(0, dtype=np.uint64)
    out = np.empty(len(first), dtype=np.uint64)
    step = 1 << 16  # words at a time, to keep the temporary arrays small
    for at in range(0, len(first), step):
        a, b = first[at:at + step], last[at:at + step]
        lengths = b - a
        begin = np.cumsum(lengths) - lengths
        within = np.arange(lengths.sum(), dtype=np.int64) - np.repeat(begin, lengths)
        codes = _BYTE_CODES[raw[within + np.repeat(a, lengths)]]
        turn = _POWERS[within & 4095] + (within >> 12).astype(np.uint64) * _MIX * np.uint64(2)
        out[at:at + step] = np.add.reduceat(codes * turn, begin) + lengths.astype(np.uint64)
    return scramble(out)

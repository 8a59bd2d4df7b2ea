"""Words of whole Arrow columns as 64-bit hashes, without a Python loop over words.

A word is a maximal run of bytes of one class. In UTF-8 every byte of a character beyond ASCII is
above 0x7F, so classes of ASCII characters can be told byte by byte. Each byte has a value; the
hash of a word is the polynomial of its bytes' values, taken from one running sum over the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of unsigned 64-bit values over all bits; different stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values(in_word: np.ndarray) -> np.ndarray:
    """A value for each byte, 0 outside words; capital A-Z count as small letters."""
    values = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
    values[65:91] = values[97:123]
    return np.where(in_word, values, np.uint64(0))


_BYTES = np.arange(256)
#: Words between white space: space and the control characters from tab to carriage return.
SPACED = _byte_values(~((_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))))
#: Words of digits, letters and all characters beyond ASCII.
ALPHANUMERIC = _byte_values((_BYTES >= 128) | ((_BYTES >= 48) & (_BYTES <= 57))
                            | ((_BYTES >= 65) & (_BYTES <= 90))
                            | ((_BYTES >= 97) & (_BYTES <= 122)))


#: Texts are worked on in slices of so many bytes, which keeps a task's memory small.
SLICE = 1 << 20


def _powers(base: int, n: int) -> np.ndarray:
    return _slice_powers(base)[:n] if n <= SLICE else _all_powers(base, n)


@lru_cache(maxsize=2)
def _slice_powers(base: int) -> np.ndarray:
    return _all_powers(base, SLICE)


def _all_powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column, and where each text starts in them (and the last ends).
    NULL counts as an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    starts = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or starts[-1] == starts[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[starts[0]:starts[-1]], starts - starts[0]


def slices(batch: pa.RecordBatch, text: str, most_bytes: int = SLICE
           ) -> Iterator[pa.RecordBatch]:
    """Consecutive rows with at most ``most_bytes`` of text together, or one longer text."""
    lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    ends, at = np.cumsum(lengths), 0
    while at < len(lengths):
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + most_bytes, "right")))
        yield batch.slice(at, to - at)
        at = to


def hashed_words(texts: pa.Array, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words, and the number of the first word of each text (and the end)."""
    data, starts = text_bytes(texts)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(starts), np.int64)
    value = values[data]
    inside = value != 0
    edge = np.zeros(len(data) + 1, bool)
    edge[starts] = True
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1] | edge[1:-1]
    last[:-1] &= ~inside[1:] | edge[1:-1]
    begins, ends = np.flatnonzero(first), np.flatnonzero(last)
    sums = np.zeros(len(data) + 1, np.uint64)
    value *= _powers(_BASE, len(data))
    np.cumsum(value, out=sums[1:])
    hashes = (sums[ends + 1] - sums[begins]) * _powers(_INVERSE, len(data))[begins]
    return mix(hashes), np.searchsorted(begins, starts)


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """The hash of every ``width`` consecutive words."""
    n = max(0, len(words) - width + 1)
    out = np.zeros(n, np.uint64)
    for k in range(width):
        out = mix(out + words[k:k + n] + np.uint64(k + 1))
    return out

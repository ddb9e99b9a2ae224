"""Words of many texts at once, as numpy arrays.

A word is a maximal run of bytes other than space and the control characters 0x09-0x0D. Those are
single bytes in UTF-8 and never part of another character, so texts are cut and hashed on the byte
arrays that Arrow hands over, without making a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\x0b\x0c\r"
BLOCK_BYTES = 4_000_000

_IS_SPACE = np.isin(np.arange(256), list(SPACES))
_ODD = 0x9E3779B97F4A7C15
_INVERSE = pow(_ODD, -1, 2**64)
_BYTE_CODES = np.random.default_rng(20240607).integers(0, 2**64, 256, dtype=np.uint64)
_LOWER_CODES = _BYTE_CODES[[b + 32 if 65 <= b <= 90 else b for b in range(256)]]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection), so that any of them can serve as a hash."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@dataclass
class Texts:
    """Some texts: their bytes joined, and for text i the words ``first[i]:first[i+1]``, where word w
    is ``data[start[w]:end[w]]`` and has the 64-bit hash ``code[w]``."""

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    code: np.ndarray

    def __len__(self) -> int:
        return len(self.first) - 1

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), np.diff(self.first))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The joined bytes of a string column and where each text begins and ends; null texts are empty."""
    column = column.fill_null("") if column.null_count else column
    large = column.cast(pa.large_string())
    _, offsets, data = large.buffers()
    offsets = np.frombuffer(offsets, np.int64)[large.offset : large.offset + len(large) + 1] if len(large) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out)


_UP, _DOWN = _powers(_ODD, 1 << 16), _powers(_INVERSE, 1 << 16)


def _hash_words(data: np.ndarray, start: np.ndarray, end: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Polynomial hashes of all words, by differences of running sums over blocks of text that fit
    the processor's cache; a longer word is a block of its own."""
    out, done = np.empty(len(start), np.uint64), 0
    while done < len(start):
        low = start[done]
        upto = max(done + 1, int(np.searchsorted(end, low + len(_UP), "right")))
        size = end[upto - 1] - low
        up, down = (_UP, _DOWN) if size <= len(_UP) else (_powers(_ODD, size), _powers(_INVERSE, size))
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(codes[data[low : low + size]] * up[:size], out=sums[1:])
        s, e = start[done:upto] - low, end[done:upto] - low
        out[done:upto] = (sums[e] - sums[s]) * down[s] + (e - s).astype(np.uint64)
        done = upto
    return mix(out)


def read_words(column: pa.Array, lower: bool = False) -> Texts:
    """The words of a string column; with ``lower`` hashes take A-Z as a-z."""
    data, offsets = text_bytes(column)
    inside = ~_IS_SPACE[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    cuts = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    begins[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    code = _hash_words(data, start, end, _LOWER_CODES if lower else _BYTE_CODES)
    return Texts(data, offsets, start, end, np.searchsorted(start, offsets), code)


def windows(code: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive entries; entry i stands for ``code[i:i+size]``."""
    count = max(0, len(code) - size + 1)
    out = np.zeros(count, np.uint64)
    for k in range(size):
        out = out * np.uint64(_ODD) + code[k : k + count]
    return mix(out)


def blocks(batch: pa.RecordBatch, column: str = "text", most: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that a part holds at most ``most`` bytes of text, or one single text."""
    texts = batch.column(batch.schema.get_field_index(column))
    sizes = np.cumsum(np.asarray(pa.compute.fill_null(pa.compute.binary_length(texts), 0), np.int64))
    begin = 0
    while begin < len(sizes):
        before = sizes[begin - 1] if begin else 0
        upto = max(begin + 1, int(np.searchsorted(sizes, before + most, "right")))
        yield batch.slice(begin, upto - begin)
        begin = upto

"""Words of many texts at once, as NumPy arrays over their UTF-8 bytes.

Splitting and hashing a batch of texts with array operations costs a few
nanoseconds per byte, where one Python object per word would cost a hundred.
Separators are ASCII characters, so looking at single UTF-8 bytes is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

#: Byte table that lowers A-Z and leaves every other byte alone.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

#: The blanks that separate words: space, tab, line feed, vertical tab, form feed, return.
BLANKS = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])

#: Everything in ASCII but digits and lower-case letters.
NOT_ALPHANUMERIC = np.array([b < 128 and not (48 <= b <= 57 or 97 <= b <= 122) for b in range(256)])

_A, _B, _C = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)
_LONG = 64


def mixed(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    h = (h ^ (h >> np.uint64(30))) * _B
    h = (h ^ (h >> np.uint64(27))) * _C
    return h ^ (h >> np.uint64(31))


@dataclass(frozen=True)
class Words:
    """Words of a run of texts: where each lies in ``data`` and which text has it."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray
    first: np.ndarray  # first word of each text, with the total at the end

    def texts(self) -> np.ndarray:
        """The text number of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        sizes = self.ends - self.starts
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        eights = np.ndarray(len(self.data) + 1, dtype="<u8", buffer=padded, strides=(1,))
        out = mixed(eights[self.starts] & _LOW_BYTES[np.minimum(sizes, 8)])
        out ^= sizes.astype(np.uint64) * _A
        for at in range(8, _LONG, 8):
            more = np.flatnonzero((sizes > at) & (sizes <= _LONG))
            if not len(more):
                break
            part = eights[self.starts[more] + at] & _LOW_BYTES[np.minimum(sizes[more] - at, 8)]
            out[more] = mixed(out[more] * _A + part)
        for i in np.flatnonzero(sizes > _LONG):
            out[i] = xxhash.xxh64_intdigest(self.data[self.starts[i] : self.ends[i]].tobytes())
        return out


def split_words(texts: pa.Array, separators: np.ndarray, lower: bool) -> Words:
    """The words of ``texts`` (NULL has none): maximal runs of bytes that are no separators."""
    texts = texts.fill_null("").cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = memoryview(texts.buffers()[2] or b"")[bounds[0] : bounds[-1]]
    data = np.frombuffer(bytes(raw).translate(LOWER) if lower else raw, np.uint8)
    bounds = bounds - bounds[0]
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~separators[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[bounds] |= inside[bounds]
    stops = inside.copy()
    stops[:-1] &= ~inside[1:]
    filled = bounds[1:][bounds[1:] > 0] - 1
    stops[filled] |= inside[filled]
    starts = np.flatnonzero(begins)
    return Words(data, starts, np.flatnonzero(stops) + 1, bounds[:-1], np.searchsorted(starts, bounds))


def rolling_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of each run of ``length`` consecutive word hashes, by doubling."""
    size = len(words) - length + 1
    if size <= 0:
        return np.empty(0, np.uint64)
    out, done, power, step = None, 0, words, 1
    factor = int(_A)
    while True:
        if length & step:
            tail = power[done : done + size]
            out = tail.copy() if out is None else out * np.uint64(pow(factor, step, 1 << 64)) + tail
            done += step
        if done == length:
            return mixed(out)
        power = power[:-step] * np.uint64(pow(factor, step, 1 << 64)) + power[step:]
        step *= 2


def bounded_slices(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut record batches between rows so that the texts of each slice stay near ``most_bytes``.

    A single longer text forms a slice of its own.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column(column).fill_null("").cast(pa.large_string())
        ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        row = 0
        while row < batch.num_rows:
            stop = int(np.searchsorted(ends, ends[row] + most_bytes, side="right")) - 1
            stop = min(max(stop, row + 1), batch.num_rows)
            yield batch.slice(row, stop - row)
            row = stop

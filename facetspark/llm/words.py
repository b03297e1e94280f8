"""Word boundaries and word hashes of whole text batches, as NumPy arrays.

A batch is read as one buffer of UTF-8 bytes. A table says which bytes part
words, and prefix sums give every word's hash at once, so no Python loop runs
over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes that part words made of anything but white space.
WHITE_SPACE = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
#: Bytes that part words made of ASCII letters, ASCII digits and all non-ASCII characters.
NON_WORD = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_SLICE_BYTES = 1 << 21


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (the splitmix64 finalizer), one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_powers_so_far: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """``base ** 0`` to ``base ** (n - 1)``, modulo 2 ** 64; kept for the next batch."""
    if base not in _powers_so_far or len(_powers_so_far[base]) < n:
        out = np.full(max(n, 2 * _SLICE_BYTES), base, np.uint64)
        out[0] = 1
        _powers_so_far[base] = np.multiply.accumulate(out)
    return _powers_so_far[base][:n]


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_LOWERED = _BYTE_VALUES[_LOWER]


@dataclass
class Words:
    """The words of some texts: text ``i`` has words ``first[i]`` to ``first[i + 1]``."""

    first: np.ndarray
    hashes: np.ndarray

    def of(self, i: int) -> np.ndarray:
        return self.hashes[self.first[i] : self.first[i + 1]]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes, one after the other, and the offset of each; null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if texts.offset:
        texts = pa.concat_arrays([texts])
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(data: np.ndarray, offsets: np.ndarray, parts: np.ndarray = WHITE_SPACE, lower: bool = True) -> Words:
    """Find and hash every word; ``lower`` treats A-Z as a-z."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~parts[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    edges = offsets[:-1]
    starts[edges] = inside[edges]
    ends = inside[:-1] & ~inside[1:]
    last = offsets[1:][offsets[1:] > 0] - 1
    if len(data):
        ends[last] = inside[last]
    starts, ends = np.flatnonzero(starts[:-1]), np.flatnonzero(ends) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWERED if lower else _BYTE_VALUES)[data] * _powers(_BASE, len(data)), out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * _powers(_INVERSE, len(data))[starts]
    return Words(np.searchsorted(starts, offsets), mix(hashes + (ends - starts).astype(np.uint64)))


def grams(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of each run of ``n`` words; empty when there are fewer."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    out = np.zeros(len(hashes) - n + 1, np.uint64)
    for k in range(n):
        out = out * np.uint64(_BASE) + hashes[k : k + len(out)]
    return mix(out)


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values, sorted."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def shingles(hashes: np.ndarray, n: int = 5) -> np.ndarray:
    """The distinct n-word shingles, sorted; a shorter text is one shingle, an empty one none."""
    return distinct(grams(hashes, min(n, len(hashes)))) if len(hashes) else hashes


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches so that each part holds about 2 MB of text, or one longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // _SLICE_BYTES)) + 1
        for a, b in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
            yield batch.slice(a, b - a)

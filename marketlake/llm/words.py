"""Words of Arrow string columns as 64-bit fingerprints, computed with array operations.

A word is a run of bytes other than space and U+0009 to U+000D, or other separators; A-Z are lowered.
Texts are handled in slices of about ``SLICE`` bytes, so memory does not depend on
the batch; a longer text is a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE = 1 << 20
_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_SPACES = [0x20, *range(0x09, 0x0E)]


class Words(NamedTuple):
    first: int  # row of the slice's first text in the column
    hashes: np.ndarray  # one fingerprint per word
    bounds: np.ndarray  # text i of the slice has words bounds[i] to bounds[i + 1]
    starts: np.ndarray  # byte where each word starts in data
    ends: np.ndarray
    data: np.ndarray  # UTF-8 bytes of the slice
    offsets: np.ndarray  # text i has bytes offsets[i] to offsets[i + 1] of data


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Fingerprint of the ordered pair (a, b)."""
    return mix(a * np.uint64(0xD6E8FEB86659FD93) + b)


def text_slices(texts: pa.Array, size: int = SLICE) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of consecutive runs of texts; a null text is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + size, "right")) - 1)
        yield at, data[bounds[at]:bounds[to]], bounds[at:to + 1] - bounds[at]
        at = to


class _Tables:
    """Byte values and powers of the multiplier with their inverses, grown on demand."""

    def __init__(self, spaces: list[int]) -> None:
        folded = np.arange(256, dtype=np.uint64)
        folded[65:91] += np.uint64(32)
        self.value = mix(folded + np.uint64(1))
        self.value[spaces] = 0
        self.space = np.zeros(256, bool)
        self.space[spaces] = True
        self.power = self.inverse = np.ones(0, np.uint64)

    def grow(self, n: int) -> None:
        if len(self.power) < n:
            one = lambda x: np.cumprod(np.full(n, x, np.uint64)) * np.uint64(pow(x, -1, 1 << 64))
            self.power, self.inverse = one(_MULTIPLIER), one(pow(_MULTIPLIER, -1, 1 << 64))


def words(texts: pa.Array, size: int = SLICE, spaces: list[int] = _SPACES) -> Iterator[Words]:
    t = _Tables(spaces)
    for first, data, offsets in text_slices(texts, size):
        if not len(data):
            none = np.zeros(0, np.int64)
            yield Words(first, np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64), none, none, data, offsets)
            continue
        t.grow(len(data))
        inside = ~t.space[data]
        begin, end = inside.copy(), inside.copy()
        begin[1:] &= ~inside[:-1]
        end[:-1] &= ~inside[1:]
        cut = offsets[(offsets > 0) & (offsets < len(data))]
        begin[cut] = inside[cut]
        end[cut - 1] = inside[cut - 1]
        starts, ends = np.flatnonzero(begin), np.flatnonzero(end) + 1
        if len(starts):
            hashes = mix(np.add.reduceat(t.value[data] * t.power[:len(data)], starts) * t.inverse[starts])
        else:
            hashes = np.zeros(0, np.uint64)
        yield Words(first, hashes, np.searchsorted(starts, offsets), starts, ends, data, offsets)


def lowered(data: np.ndarray) -> np.ndarray:
    """The bytes with ASCII and Latin-1 capitals lowered."""
    data = data.copy()
    data[(data >= 65) & (data <= 90)] += 32
    accented = np.flatnonzero((data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[:-1] == 0xC3)) + 1
    data[accented] += 32
    return data


def affix(w: Words, length: int, end: bool = False) -> np.ndarray:
    """The first (or last) up to eight bytes of each word as one number, with ASCII and Latin-1 capitals lowered."""
    data = lowered(w.data)
    size, code = w.ends - w.starts, np.zeros(len(w.starts), np.uint64)
    for i in range(length):
        at = w.ends - 1 - i if end else w.starts + i
        code |= np.where(size > i, data[np.clip(at, 0, len(data) - 1)] if len(data) else 0, 0).astype(np.uint64) << np.uint64(8 * i)
    return code

"""Vectorised word splitting: 64-bit word hashes of whole Arrow string columns, without a Python
object per word."""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_MIX_A = np.uint64(0xBF58476D1CE4E5B9)
_MIX_B = np.uint64(0x94D049BB133111EB)


def mix(x: np.ndarray) -> np.ndarray:
    """Finalise 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_A
    x = (x ^ (x >> np.uint64(27))) * _MIX_B
    return x ^ (x >> np.uint64(31))


def _byte_table(keep) -> np.ndarray:
    return np.array([keep(b) for b in range(256)], dtype=bool)


#: Bytes of words once A-Z are lower-cased: digits, a-z and everything beyond ASCII.
LETTERS = _byte_table(lambda b: 48 <= b <= 57 or 65 <= b <= 90 or 97 <= b <= 122 or b >= 128)
#: Bytes of words that end at a space or one of the control characters 9 to 13.
NON_SPACE = _byte_table(lambda b: b != 32 and not 9 <= b <= 13)

# One random 64-bit value per byte; upper-case letters share the value of their lower-case form.
_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_VALUES[65:91] = _VALUES[97:123]


_BLOCK = 1 << 19


@lru_cache(maxsize=24)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(size, _BASE, dtype=np.uint64)
    down = np.full(size, _INVERSE, dtype=np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


@dataclass
class Words:
    """Word hashes of several texts, one after the other; text i has those from bounds[i] to bounds[i + 1]."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray

    def text(self, i: int) -> np.ndarray:
        return self.hashes[self.bounds[i] : self.bounds[i + 1]]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column, and the offsets where each text starts and the last ends. A null
    text is empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def split_words(texts: pa.Array, kept: np.ndarray) -> Words:
    """Hash every word of every text. A word is a run of bytes that `kept` marks, with A-Z lower-cased;
    a null or empty text has none."""
    data, bounds = text_bytes(texts)
    if not len(data):
        none = np.empty(0, np.int64)
        return Words(np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64), none, none, data)
    inside = kept[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = bounds[:-1][bounds[:-1] < len(data)]
    first[edges] = inside[edges]
    starts = np.flatnonzero(first)
    # A word ends where the next byte is outside, starts another text, or is missing.
    last = inside.copy()
    last[:-1] &= ~inside[1:] | first[1:]
    ends = np.flatnonzero(last) + 1
    hashes, done = np.empty(len(starts), np.uint64), 0
    while done < len(starts):  # a block of whole words at a time, so that the 64-bit sums stay small
        base = starts[done]
        upto = max(done + 1, int(np.searchsorted(starts, base + _BLOCK)))
        stop, own = ends[upto - 1], slice(done, upto)
        up, down = _powers(1 << int(stop - base).bit_length())
        sums = np.zeros(stop - base + 1, np.uint64)
        np.cumsum(_VALUES[data[base:stop]] * up[: stop - base], out=sums[1:])
        hashes[own] = mix((sums[ends[own] - base] - sums[starts[own] - base]) * down[starts[own] - base])
        done = upto
    return Words(hashes, np.searchsorted(starts, bounds), starts, ends, data)


def shingle_sets(words: Words, size: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of `size` words. A text with fewer words has its whole
    sequence as one; one without words has none."""
    hashes, sets = words.hashes, []
    runs = np.zeros(len(hashes), np.uint64)
    for k in range(size):
        runs[: len(hashes) - k] = (runs[: len(hashes) - k] + hashes[k:]) * _BASE
    runs = mix(runs)
    for a, b in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True):
        if b - a >= size:
            sets.append(np.unique(runs[a : b - size + 1]))
        elif b > a:
            value = np.array([b - a], np.uint64)
            for k in range(a, b):
                value = (value + hashes[k]) * _BASE
            sets.append(mix(value))
        else:
            sets.append(np.empty(0, np.uint64))
    return sets

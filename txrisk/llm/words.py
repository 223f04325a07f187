"""Hashes of the words and shingles of many texts at once, with numpy.

Words are runs of bytes other than ASCII white space; A-Z count as a-z.  The
functions read the UTF-8 buffer of an Arrow column directly and work through
it in pieces of fixed size, so memory follows the number of words.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

PIECE = 1 << 19
_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finisher of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


def _powers(base: int) -> np.ndarray:
    steps = np.full(PIECE + 1, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_VALUES = _byte_values()
_UP = _powers(_BASE)
_DOWN = _powers(_INVERSE)


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and each text's offsets in them; null is empty."""
    texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64 if wide else np.int32)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    return np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8), offsets


class Words(NamedTuple):
    hashes: np.ndarray
    ranges: np.ndarray  #: text i has the words from ranges[i] to ranges[i + 1]
    starts: np.ndarray  #: first byte of every word
    stops: np.ndarray  #: byte after every word


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of all texts in order, and each text's range in them."""
    return find_words(data, offsets)[:2]


def find_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """All words of the texts that ``offsets`` cut out of ``data``.

    A word's hash is a polynomial in its bytes, taken as the difference of a
    running sum at its two ends, so that no word needs a loop of its own.
    """
    first, last = int(offsets[0]), int(offsets[-1])
    borders = np.unique(offsets)
    begins, ends, at_begin, at_end = [], [], [], []
    total, up, down = 0, 1, 1  # running sum and powers of the base at the piece's start
    for lo in range(first, last, PIECE):
        hi = min(lo + PIECE, last)
        piece = data[lo:hi]
        word = ~_SPACE[piece]
        cut = borders[np.searchsorted(borders, lo) : np.searchsorted(borders, hi)] - lo
        after_gap = np.empty(hi - lo, dtype=bool)
        after_gap[0] = lo == first or _SPACE[data[lo - 1]]
        after_gap[1:] = ~word[:-1]
        after_gap[cut] = True
        sums = np.zeros(hi - lo + 1, dtype=np.uint64)
        np.cumsum(_VALUES[piece] * _UP[: hi - lo], out=sums[1:])
        sums = sums * np.uint64(up) + np.uint64(total)

        begin = np.flatnonzero(word & after_gap)
        before_gap = np.empty(hi - lo, dtype=bool)
        before_gap[:-1] = ~word[1:]
        before_gap[-1] = hi == last or _SPACE[data[hi]]
        before_gap[cut[cut > 0] - 1] = True
        if hi in borders[np.searchsorted(borders, hi) :][:1]:
            before_gap[-1] = True
        end = np.flatnonzero(word & before_gap) + 1
        begins.append(begin + lo)
        at_begin.append((sums[begin], _DOWN[begin] * np.uint64(down)))
        at_end.append(sums[end])
        ends.append(end + lo)
        total = int(sums[-1])
        up = up * int(_UP[hi - lo]) & _MASK
        down = down * int(_DOWN[hi - lo]) & _MASK
    if not begins:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64), none, none)
    starts, stops = np.concatenate(begins), np.concatenate(ends)
    sum_begin = np.concatenate([x[0] for x in at_begin])
    scale = np.concatenate([x[1] for x in at_begin])
    hashes = mix((np.concatenate(at_end) - sum_begin) * scale + (stops - starts).astype(np.uint64))
    return Words(hashes, np.searchsorted(starts, offsets), starts, stops)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words; fewer words make one shorter run."""
    if len(words) == 0:
        return words
    size = min(size, len(words))
    count = len(words) - size + 1
    combined = words[:count].copy()
    for k in range(1, size):
        combined = mix(combined * np.uint64(_BASE) + words[k : k + count])
    return combined

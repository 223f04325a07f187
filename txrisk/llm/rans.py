"""Static range asymmetric numeral system (rANS) over integer symbols.

One table of symbol frequencies, scaled to a power of two, serves all blocks.
A block interleaves ``LANES`` coder states: symbol ``i`` belongs to lane
``i % LANES``, so numpy codes one symbol of every lane at a time.  Every
``CHECKPOINT`` steps the states and the position in the stream are kept, and
decoding can start at any of these points.

Block layout (little endian): header (magic, symbols, checkpoints, words,
CRC-32 of the rest), word position of every checkpoint, its lane states, and
the stream of 32-bit words.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

LANES = 1024
CHECKPOINT = 256
SCALE_BITS = 20
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)
_HEADER = struct.Struct("<4sQIQI")
_MAGIC = b"RNS1"


class Table:
    """Scaled frequencies of all symbols; symbols never seen have none."""

    def __init__(self, counts: np.ndarray, bits: int = SCALE_BITS):
        counts = np.asarray(counts, dtype=np.float64)
        seen = counts > 0
        room = (1 << bits) - int(seen.sum())
        if room < 0:
            raise ValueError(f"{int(seen.sum())} symbols do not fit a table of {bits} bits")
        scaled = np.floor(counts * (room / max(counts.sum(), 1.0))).astype(np.int64) + seen
        if seen.any():
            scaled[np.argmax(scaled)] += (1 << bits) - scaled.sum()
        self.bits = bits
        self.frequency = scaled.astype(np.uint64)
        self.before = np.cumsum(scaled).astype(np.uint64) - self.frequency
        self._symbols = None

    @property
    def symbols(self) -> np.ndarray:
        """Symbol of every value below ``2 ** bits``; only decoding needs it."""
        if self._symbols is None:
            self._symbols = np.repeat(np.arange(len(self.frequency), dtype=np.uint32), self.frequency.astype(np.int64))
        return self._symbols


def encode(symbols: np.ndarray, table: Table) -> bytes:
    """One block; every symbol must have been counted in ``table``."""
    n = len(symbols)
    bits = np.uint64(table.bits)
    frequency, before = table.frequency[symbols], table.before[symbols]
    if n and not frequency.all():
        raise ValueError("a symbol is missing from the frequency table")
    steps = -(-n // LANES)
    state = np.full(LANES, _LOW, dtype=np.uint64)
    words: list[np.ndarray] = [None] * steps
    states = np.empty((-(-steps // CHECKPOINT), LANES), dtype=np.uint64)
    for step in range(steps - 1, -1, -1):  # the decoder works forwards
        at = slice(step * LANES, min((step + 1) * LANES, n))
        f, lane = frequency[at], state[: min(LANES, n - step * LANES)]
        full = lane >= f << (np.uint64(63) - bits)
        words[step] = lane[full].astype(np.uint32)
        lane[full] >>= _WORD
        quotient = lane // f
        lane[:] = (quotient << bits) + (lane - quotient * f) + before[at]
        if step % CHECKPOINT == 0:
            states[step // CHECKPOINT] = state
    lengths = np.array([0] + [len(w) for w in words], dtype=np.uint64)
    positions = np.cumsum(lengths)[:-1][::CHECKPOINT][: len(states)] if steps else lengths[:0]
    stream = np.concatenate(words) if steps else np.zeros(0, np.uint32)
    body = positions.astype("<u8").tobytes() + states.astype("<u8").tobytes() + stream.astype("<u4").tobytes()
    return _HEADER.pack(_MAGIC, n, len(states), len(stream), zlib.crc32(body)) + body


def decode(block: bytes, table: Table, checkpoint: int = 0, checkpoints: int | None = None) -> np.ndarray:
    """Symbols of the block from one checkpoint on, for so many checkpoints (default: to the end)."""
    magic, n, kept, n_words, checksum = _HEADER.unpack_from(block)
    body = memoryview(block)[_HEADER.size :]
    if magic != _MAGIC or zlib.crc32(body) != checksum:
        raise ValueError("damaged block")
    if n == 0:
        return np.zeros(0, np.uint32)
    positions = np.frombuffer(body, "<u8", kept)
    states = np.frombuffer(body, "<u8", kept * LANES, kept * 8).reshape(kept, LANES)
    stream = np.frombuffer(body, "<u4", n_words, kept * 8 * (LANES + 1)).astype(np.uint64)
    first = checkpoint * CHECKPOINT
    last = -(-n // LANES)
    if checkpoints is not None:
        last = min(last, first + checkpoints * CHECKPOINT)
    state, at = states[checkpoint].copy(), int(positions[checkpoint])
    bits, below = np.uint64(table.bits), np.uint64((1 << table.bits) - 1)
    out = np.empty(min(n, last * LANES) - first * LANES, dtype=np.uint32)
    for step in range(first, last):
        lane = state[: min(LANES, n - step * LANES)]
        slot = lane & below
        symbol = table.symbols[slot]
        lane[:] = table.frequency[symbol] * (lane >> bits) + slot - table.before[symbol]
        short = np.flatnonzero(lane < _LOW)
        lane[short] = lane[short] << _WORD | stream[at : at + len(short)]
        at += len(short)
        out[(step - first) * LANES : (step - first) * LANES + len(lane)] = symbol
    return out

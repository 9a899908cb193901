"""Static range asymmetric numeral system over interleaved lanes, in NumPy.

Symbol ``i`` of a block belongs to lane ``i % LANES``; all lanes take one step
together.  A lane's state stays within 2**31 and 2**63 and passes 32 bits at a
time to or from the shared stream.  The frequencies are shared by all blocks.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

BITS = 18
LANES = 1024
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)


class FrequencyTable:
    """Frequencies that add up to 2**BITS; every symbol that occurs has at least 1."""

    def __init__(self, frequencies: np.ndarray):
        self.frequencies = frequencies.astype(np.uint64)
        self.before = np.cumsum(self.frequencies) - self.frequencies
        self.symbols = np.repeat(np.arange(len(frequencies), dtype=np.int32), frequencies.astype(np.int64))

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "FrequencyTable":
        present = np.flatnonzero(counts)
        if len(present) > 1 << BITS:
            raise ValueError(f"more than {1 << BITS} symbols")
        scaled = np.maximum(1, np.floor(counts[present] / max(counts.sum(), 1) * (1 << BITS)).astype(np.int64))
        if len(present):
            while (over := int(scaled.sum()) - (1 << BITS)) > 0:  # the many 1s of rare symbols come from common ones
                cut = np.minimum(scaled - 1, np.ceil((scaled - 1) * over / (scaled - 1).sum()).astype(np.int64))
                order = np.argsort(-cut, kind="stable")
                cut[order] = np.diff(np.minimum(np.cumsum(cut[order]), over), prepend=0)
                scaled -= cut
            scaled[scaled.argmax()] -= over
        frequencies = np.zeros(len(counts), np.int64)
        frequencies[present] = scaled
        return cls(frequencies)


@dataclass
class Block:
    """An encoded run of symbols.  ``states[k]`` and ``places[k]`` let decoding begin at step ``k * every``."""

    n: int
    words: bytes
    states: bytes
    places: bytes
    every: int
    crc32: int


def encode(symbols: np.ndarray, table: FrequencyTable, every: int = 256) -> Block:
    steps = -(-len(symbols) // LANES)
    state = np.full(LANES, _LOW, np.uint64)
    chunks, states = [np.zeros(0, "<u4")] * steps, []
    limit_shift, bits = np.uint64(63 - BITS), np.uint64(BITS)
    for step in range(steps - 1, -1, -1):
        now = symbols[step * LANES:(step + 1) * LANES]
        x, f = state[:len(now)], table.frequencies[now]
        over = x >= f << limit_shift
        chunks[step] = x[over].astype("<u4")
        x = np.where(over, x >> _WORD, x)
        whole = x // f
        state[:len(now)] = (whole << bits) + (x - whole * f) + table.before[now]
        if step % every == 0:
            states.append(state.astype("<u8"))
    ends = np.cumsum([0, *map(len, chunks)])
    words = np.concatenate([np.zeros(0, "<u4"), *chunks]).tobytes()
    return Block(len(symbols), words, np.concatenate([np.zeros(0, "<u8"), *states[::-1]]).tobytes(),
                 ends[:-1][::every].astype("<i8").tobytes(), every, zlib.crc32(words))


def decode(block: Block, table: FrequencyTable, first: int = 0, last: int | None = None) -> np.ndarray:
    """Symbols ``first`` to ``last`` (exclusive) of the block, begun at the closest checkpoint before them."""
    if zlib.crc32(block.words) != block.crc32:
        raise ValueError("a block of token ids doesn't match its checksum")
    last = block.n if last is None else min(last, block.n)
    if first >= last:
        return np.zeros(0, np.int32)
    begin = first // LANES // block.every
    state = np.frombuffer(block.states, "<u8", LANES, begin * LANES * 8).astype(np.uint64)
    at = int(np.frombuffer(block.places, "<i8")[begin])
    words = np.frombuffer(block.words, "<u4")
    step, end = begin * block.every, -(-last // LANES)
    out = np.empty((end - step) * LANES, np.int32)
    mask, bits = np.uint64((1 << BITS) - 1), np.uint64(BITS)
    for k in range(end - step):
        n = min(LANES, block.n - (step + k) * LANES)
        x = state[:n]
        slot = x & mask
        now = table.symbols[slot]
        x = table.frequencies[now] * (x >> bits) + slot - table.before[now]
        short = np.flatnonzero(x < _LOW)
        x[short] = (x[short] << _WORD) | words[at:at + len(short)]
        at += len(short)
        state[:n] = x
        out[k * LANES:k * LANES + n] = now
    return out[first - step * LANES:last - step * LANES]

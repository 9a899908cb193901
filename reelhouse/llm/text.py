"""Words of whole texts as integer codes, one Arrow batch at a time.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.  Those are single bytes in UTF-8, so texts are
split and lower-cased (A-Z only) on their bytes, without decoding.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD = r"[^\x20\x09-\x0D]+"
_BLANKS = b"\t\n\x0b\x0c\r"
_UPPER = bytes(range(ord("A"), ord("Z") + 1))
SPLIT = bytes.maketrans(_BLANKS, b" " * len(_BLANKS))
SPLIT_LOWER = bytes.maketrans(_BLANKS + _UPPER, b" " * len(_BLANKS) + _UPPER.lower())


def slices(batches: Iterable[pa.RecordBatch], column: str = "text",
           max_bytes: int = 32 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that one piece holds about ``max_bytes`` of text (one row at least)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            done = ends[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(ends, done + max_bytes, side="right")))
            yield batch.slice(at, end - at)
            at = end
            pa.default_memory_pool().release_unused()  # tasks share an executor's memory


def utf8(texts: pa.Array, table: bytes | None = None) -> tuple[bytes, np.ndarray]:
    """All texts as one byte string with the offsets of each; null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return b"", np.zeros(len(texts) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = bytes(memoryview(data)[at[0]:at[-1]])
    return (raw.translate(table) if table else raw), at - at[0]


@dataclass
class Words:
    """``codes[starts[i]:starts[i+1]]`` are the words of text ``i``, as places in ``vocabulary``."""

    codes: np.ndarray
    starts: np.ndarray
    vocabulary: pa.Array


def words(texts: pa.Array, lower: bool = False, table: bytes | None = None) -> Words:
    """The words of ``texts``; ``table`` may turn further single bytes into blanks or other bytes."""
    raw, at = utf8(texts, table or (SPLIT_LOWER if lower else SPLIT))
    clean = pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(at.tobytes()), pa.py_buffer(raw)])
    parts = pc.split_pattern(clean, " ")
    coded = parts.values.dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False)
    real = codes != pc.index(coded.dictionary, pa.scalar("", pa.large_string())).as_py()
    seen = np.concatenate([[0], np.cumsum(real)])
    return Words(codes[real], seen[parts.offsets.to_numpy()], coded.dictionary)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_hashes(values: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string's bytes, the same in every process."""
    import xxhash

    return np.fromiter((xxhash.xxh3_64_intdigest(v) for v in values.cast(pa.large_binary()).to_pylist()),
                       np.uint64, len(values))

"""Runs of words that occur more than once, found by level-wise doubling, and texts without them.

A window of ``words`` words can only be repeated if its halves are.  So short
windows are compared first.  Those that occur once are done with; only where
two repeated ones follow each other is a window of twice the length tried,
until the asked length is reached or no candidate is left.

Nothing but the first level looks at every word.  A window is known by a name,
a number made from the names of its halves, so later levels need no text.
Texts are dealt to parts, names to buckets; a part tells each bucket a name
once however often it holds it, so common passages stay small.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.storage import stage
from reelhouse.llm.text import byte_hashes, mix, slices, words

_SHORTEST = 8             # words below which a window is too common to tell texts apart
_PART = 16 << 20          # bytes of text in a part
_BUCKET = 2_000_000       # names in a bucket, about
_MANY = np.uint32(1 << 31)
_ROWS = "part long, bucket long, names binary, checks binary, places binary"


def window_lengths(length: int) -> list[int]:
    """The lengths to try in turn, each at most twice the one before: 35 gives 9, 18 and 35."""
    lengths = [length]
    while lengths[0] >= 2 * _SHORTEST:
        lengths.insert(0, -(-lengths[0] // 2))
    return lengths


def _joined(a: np.ndarray, b: np.ndarray, lane: int = 1) -> np.ndarray:
    """Names for pairs of names."""
    return mix(a * np.uint64(0x9E3779B97F4A7C15) + mix(b + np.uint64(lane)))


def _first_names(hashes: np.ndarray, length: int) -> np.ndarray:
    """The name of the window at each place that has ``length`` hashes from there on."""
    names, width = hashes, 1
    while width < length:
        step = min(width, length - width)
        names = _joined(names[:-step], names[step:]) if len(names) > step else names[:0]
        width += step
    return names


def _packed(values: np.ndarray) -> bytes:
    """Numbers byte by byte, all lowest bytes first, so that equal high bytes lie together and compress."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def _packed_names(names: np.ndarray) -> bytes:
    """Sorted names as steps from one to the next, which are smaller numbers."""
    return _packed(np.diff(names, prepend=np.uint64(0)))


def _all_names(table: pa.Table) -> list[np.ndarray]:
    return [np.cumsum(_unpacked(x, np.uint64), dtype=np.uint64) for x in table["names"].to_pylist()]


def _all_places(table: pa.Table) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.uint32), *(_unpacked(x, np.uint32) for x in table["places"].to_pylist())])


def _numbered(documents: DataFrame) -> DataFrame:
    """``documents`` with a row number, a part, and ``at``: the place of the text's first word in its part.

    A text is given as many places as it has bytes, and one more, so no window
    runs from one text into the next.
    """

    def number(batches):
        from pyspark import TaskContext

        row = part = TaskContext.get().partitionId() << 33
        at = 0
        for batch in slices(batches, max_bytes=_PART // 4):
            if at >= _PART:
                part, at = row, 0
            sizes = pa.compute.fill_null(pa.compute.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False).astype(np.int64) + 1
            places = at + np.cumsum(sizes) - sizes
            at += int(sizes.sum())
            yield pa.RecordBatch.from_arrays([pa.array([part] * batch.num_rows, pa.int64()), pa.array(places), *batch.columns],
                                             ["part", "at", *batch.schema.names])
            row += batch.num_rows

    return documents.mapInArrow(number, "part long, at long, doc_id long, text string")


def _dealt(part: int, names: np.ndarray, checks: np.ndarray | None, places: np.ndarray, buckets: int):
    """Rows that tell each bucket the names of a part, once each; further places of a name go with the part's own rows."""
    order = np.argsort(names, kind="stable") if checks is None else np.lexsort((checks, names))
    names, places = names[order], places[order].astype(np.uint32)
    checks = None if checks is None else checks[order]
    changed = names[1:] != names[:-1]
    if checks is not None:
        changed |= checks[1:] != checks[:-1]
    first = np.append(True, changed)[:len(names)]
    heads = np.flatnonzero(first)
    many = np.diff(np.append(heads, len(names))) > 1
    bucket = (names[heads] % np.uint64(buckets)).astype(np.int64)
    by_bucket = np.argsort(bucket, kind="stable")
    heads, many, bucket = heads[by_bucket], many[by_bucket], bucket[by_bucket]
    told = places[heads] | np.where(many, _MANY, np.uint32(0))
    edges = np.append(np.flatnonzero(np.diff(bucket, prepend=-1)), len(bucket))
    rows = [(int(bucket[a]), _packed_names(names[heads[a:b]]), b"" if checks is None else checks[heads[a:b]].tobytes(), _packed(told[a:b]))
            for a, b in zip(edges[:-1], edges[1:])]
    if not first.all():
        # These are repeated for certain; a bucket number below 0 lets them through.
        rows.append((-1 - part % buckets, _packed_names(names[~first]), b"", _packed(places[~first])))
    columns = list(zip(*rows)) or [()] * 4
    return pa.RecordBatch.from_arrays([pa.array([part] * len(rows), pa.int64()), pa.array(columns[0], pa.int64()),
                                       *(pa.array(c, pa.binary()) for c in columns[1:])], ["part", "bucket", "names", "checks", "places"])


def _first_level(source: DataFrame, length: int, buckets: int) -> DataFrame:
    def name(batches):
        for batch in slices(batches, max_bytes=_PART // 2):
            parts = batch.column("part").to_numpy()
            edges = np.flatnonzero(np.append(np.append(True, parts[1:] != parts[:-1]), True))
            for a, b in zip(edges[:-1], edges[1:]):
                some = batch.slice(a, b - a)
                found = words(some.column("text"))
                counts = np.diff(found.starts)
                names = _first_names(byte_hashes(found.vocabulary)[found.codes], length)
                step = np.arange(len(found.codes)) - np.repeat(found.starts[:-1], counts)
                whole = np.flatnonzero(step[:len(names)] + length <= np.repeat(counts, counts)[:len(names)])
                places = (np.repeat(some.column("at").to_numpy(), counts)[whole] + step[whole])
                yield _dealt(int(parts[a]), names[whole], None, places, buckets)

    return source.select("part", "at", "text").mapInArrow(name, _ROWS)


def _repeated(dealt: DataFrame) -> DataFrame:
    """The rows of ``dealt`` reduced to names that occur more than once."""

    def pick(key, table):
        if key[0].as_py() < 0:
            return table
        parts = _all_names(table)
        sizes = np.array([len(x) for x in parts])
        names, told = np.concatenate(parts), _all_places(table)
        checks = np.frombuffer(b"".join(table["checks"].to_pylist()), np.uint64)
        order = np.lexsort((checks, names)) if len(checks) else np.argsort(names)
        changed = np.diff(names[order]) != 0
        if len(checks):
            changed |= np.diff(checks[order]) != 0
        heads = np.flatnonzero(np.append(True, changed))
        runs = np.diff(np.append(heads, len(names)))
        keep = np.empty(len(names), bool)
        keep[order] = np.repeat((runs > 1) | np.logical_or.reduceat(told[order] >= _MANY, heads), runs)
        ends = np.cumsum(sizes)
        rows = []
        for part, a, b in zip(table["part"].to_pylist(), ends - sizes, ends):
            own = keep[a:b]
            if own.any():
                rows.append((part, key[0].as_py(), _packed_names(names[a:b][own]), b"", _packed(told[a:b][own] & ~_MANY)))
        return pa.Table.from_pylist([dict(zip(table.column_names, r)) for r in rows], table.schema)

    return dealt.groupBy("bucket").applyInArrow(pick, _ROWS)


def _next_level(repeated: DataFrame, length: int, longer: int, last: bool, buckets: int) -> DataFrame:
    """Windows of ``longer`` words where one of ``length`` starts and another ends, both repeated."""

    def extend(key, table):
        places, names = _all_places(table).astype(np.int64), np.concatenate(_all_names(table))
        order = np.argsort(places)
        places, names = places[order], names[order]
        other = np.searchsorted(places, places + longer - length)
        both = np.flatnonzero(places[np.minimum(other, len(places) - 1)] == places + longer - length)
        a, b = names[both], names[other[both]]
        # At the asked length two numbers name a window: whatever the corpus, different ones don't agree in both.
        checks = _joined(a, b, 2) if last else None
        return pa.Table.from_batches([_dealt(key[0].as_py(), _joined(a, b), checks, places[both], buckets)])

    return repeated.groupBy("part").applyInArrow(extend, _ROWS)


def without_repeated_windows(documents: DataFrame, length: int = 35) -> DataFrame:
    """doc_id, n_words, n_removed and kept (the words left, joined by blanks) of every document.

    Words are runs of characters other than blanks, compared as they are.
    Every word covered by ``length`` words in a row that also start elsewhere,
    in any text, goes; this is judged on the texts as given.  Null and empty
    texts have no words.  Repeated rows are documents of their own, so long
    enough ones lose all their words.  An empty table gives an empty table.
    """
    if length < 1:
        raise ValueError("a window has at least one word")
    source = stage(_numbered(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")))
    total = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(1, total // 6 // _BUCKET)
    lengths = window_lengths(length)
    found = stage(_repeated(_first_level(source, lengths[0], buckets)))
    for shorter, longer in zip(lengths, lengths[1:]):
        if found.isEmpty():
            break
        found = stage(_repeated(_next_level(found, shorter, longer, longer == length, buckets)))

    def remove(texts, repeats):
        places = _all_places(repeats).astype(np.int64)
        return pa.Table.from_batches([cut(batch, places) for batch in slices(texts.to_batches(), max_bytes=_PART // 2)])

    def cut(batch, places):
        batch = batch.take(pa.compute.sort_indices(batch.column("at")))
        found, at = words(batch.column("text")), batch.column("at").to_numpy()
        counts = np.diff(found.starts)
        text = np.searchsorted(at, places, side="right") - 1
        # Places before the first text, or beyond the words of one, belong to other batches.
        own = (text >= 0) & (places - at[text] + length <= counts[text])
        starts = found.starts[text[own]] + places[own] - at[text[own]]
        edges = np.zeros(len(found.codes) + length + 1, np.int64)
        edges[starts] += 1
        edges[starts + length] -= 1
        stay = np.cumsum(edges)[:len(found.codes)] == 0
        left = np.concatenate([[0], np.cumsum(stay)])[found.starts]
        listed = pa.LargeListArray.from_arrays(pa.array(left), found.vocabulary.take(pa.array(found.codes[stay])))
        kept = pa.compute.binary_join(listed, pa.scalar(" ", pa.large_string()))
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts), pa.array(counts - np.diff(left)), kept.cast(pa.string())],
                                          ["doc_id", "n_words", "n_removed", "kept"])

    return source.groupBy("part").cogroup(found.select("part", "places").groupBy("part")).applyInArrow(
        remove, "doc_id long, n_words long, n_removed long, kept string")

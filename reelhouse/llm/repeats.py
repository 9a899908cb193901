"""Passages that occur more than once, found by sorting suffixes, and documents without them.

Only places around repeated anchors are sorted.  The anchor of a passage of
``length`` bytes is the substring of ``_ANCHOR`` bytes in it with the smallest
hash, the first of them if several are equal; so equal passages have equal
anchors at the same place.  Neighbouring starts mostly share an anchor, and the
text that they need is sorted once, however many documents repeat it.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.storage import stage
from reelhouse.llm.suffixes import PrefixHashes, repeated_suffixes
from reelhouse.llm.text import mix, slices, utf8

_ANCHOR = 48
_PIECE = 1 << 18
_FILTER_BITS = 25
_CHUNK_BITS = 22
_SLICE = 8 << 20
_GROUP = 8192


def anchored_starts(raw: bytes, at: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of starts with one anchor: first and last start, place of the anchor, and the anchor's hash.

    Only passages inside one text count; ``at`` holds the texts' offsets.
    """
    data, span = np.frombuffer(raw, np.uint8), length - _ANCHOR + 1
    runs = []
    for begin in range(0, max(len(data) - length + 1, 0), _PIECE):
        hashes = mix(PrefixHashes(data[begin:begin + _PIECE + length - 1]).windows(_ANCHOR))
        # The place in the low bits makes the first of equal hashes the smallest.
        bits = np.uint64((_PIECE + length).bit_length())
        smallest, covered = hashes >> bits << bits | np.arange(len(hashes), dtype=np.uint64), 1
        while covered < span:
            step = min(covered, span - covered)
            smallest = np.minimum(smallest[:-step], smallest[step:])
            covered += step
        anchor = (smallest & np.uint64((1 << int(bits)) - 1)).astype(np.int64)
        first = np.append(True, anchor[1:] != anchor[:-1])
        first[at[(at > begin) & (at < begin + len(anchor))] - begin] = True
        first = np.flatnonzero(first)
        last = np.append(first[1:], len(anchor)) - 1
        text_end = at[np.searchsorted(at, first + begin, side="right")] - begin
        last = np.minimum(last, text_end - length)
        whole = first <= last
        first, last, anchor = first[whole], last[whole], anchor[first[whole]]
        # Anchors have small hashes by choice; mixed again, they spread over the filter and the tasks.
        runs.append((first + begin, last + begin, anchor + begin, mix(hashes[anchor])))
    return tuple(np.concatenate(c) for c in zip(*runs)) if runs else (*np.zeros((3, 0), np.int64), np.zeros(0, np.uint64))


def _anchor_counts(documents: DataFrame, length: int) -> DataFrame:
    def count(batches):
        for batch in slices(batches, max_bytes=_SLICE):
            _, _, places, hashes = anchored_starts(*utf8(batch.column("text")), length)
            found, n = np.unique(hashes[np.unique(places, return_index=True)[1]], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n, pa.int64())], ["anchor", "n"])

    return documents.select("text").mapInArrow(count, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n"))


def _filter_of(keys: DataFrame) -> np.ndarray:
    """A Bloom filter of fixed size of the 64-bit hashes in the only column; what it lets through in error changes no result."""

    def fill(batches):
        chunks: dict[int, np.ndarray] = {}
        for batch in batches:
            bits = batch.column(0).to_numpy().view(np.uint64) >> np.uint64(64 - _FILTER_BITS)
            of = (bits >> np.uint64(_CHUNK_BITS)).astype(np.int64)
            for chunk in np.unique(of).tolist():
                table = chunks.setdefault(chunk, np.zeros(1 << _CHUNK_BITS, bool))
                table[bits[of == chunk] & np.uint64((1 << _CHUNK_BITS) - 1)] = True
        yield pa.RecordBatch.from_arrays([pa.array(list(chunks), pa.int64()), pa.array([np.packbits(t).tobytes() for t in chunks.values()], pa.binary())],
                                         ["chunk", "bits"])

    chunk = F.shiftrightunsigned(keys.columns[0], 64 - _FILTER_BITS + _CHUNK_BITS)
    rows = keys.repartition(1 << _FILTER_BITS - _CHUNK_BITS, chunk).mapInArrow(fill, "chunk long, bits binary").collect()
    table = np.zeros((1 << _FILTER_BITS - _CHUNK_BITS, 1 << _CHUNK_BITS - 3), np.uint8)
    for row in rows:
        table[row["chunk"]] |= np.frombuffer(row["bits"], np.uint8)
    return table.ravel()


def _passes(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bits = hashes >> np.uint64(64 - _FILTER_BITS)
    return table[bits >> np.uint64(3)] >> (np.uint64(7) - (bits & np.uint64(7))).astype(np.uint8) & 1 == 1


def _surroundings(raw: bytes, at: np.ndarray, length: int, repeated: np.ndarray) -> tuple:
    """Anchored starts that may be repeated, the bytes that they need, and a hash (kind) of those and the anchor's place."""
    first, last, places, hashes = anchored_starts(raw, at, length)
    some = _passes(repeated, hashes)
    first, last, places, hashes = (x[some] for x in (first, last, places, hashes))
    around = [raw[a:b + length] for a, b in zip(first.tolist(), last.tolist())]
    kinds = np.frombuffer(b"".join([hashlib.blake2b(x, digest_size=8, salt=p.to_bytes(4, "little")).digest()
                                    for x, p in zip(around, (places - first).tolist())]), np.int64)
    return first, last, (places - first).astype(np.int32), hashes, kinds, around


def _kinds(documents: DataFrame, length: int, repeated: np.ndarray, common: np.ndarray, parts: int) -> DataFrame:
    """Each kind of surroundings once a batch, with how often it occurs there.

    The kinds of anchors in the filter ``common`` are dealt to ``parts`` parts.
    """

    def cut(batches):
        for batch in slices(batches, max_bytes=_SLICE):
            _, _, before, hashes, kinds, around = _surroundings(*utf8(batch.column("text")), length, repeated)
            kinds, at, n = np.unique(kinds, return_index=True, return_counts=True)
            many = np.where(_passes(common, hashes[at]), parts, 1)
            yield pa.RecordBatch.from_arrays([
                pa.array(hashes[at].view(np.int64)), pa.array(kinds % many, pa.int32()), pa.array(many, pa.int32()), pa.array(kinds),
                pa.array(n), pa.array(before[at]), pa.array([around[k] for k in at.tolist()], pa.binary())],
                ["anchor", "part", "parts", "kind", "n", "before", "around"])

    return documents.select("text").mapInArrow(
        cut, "anchor long, part int, parts int, kind long, n long, before int, around binary")


def _places(documents: DataFrame, length: int, repeated: np.ndarray) -> DataFrame:
    """Where in each text (key) which kind of surroundings stands.

    ``times`` counts equal ones in a row, as in a text that says one word again and again.
    """

    def find(batches):
        for batch in slices(batches, max_bytes=_SLICE):
            raw, at = utf8(batch.column("text"))
            first, last, _, _, kinds, _ = _surroundings(raw, at, length, repeated)
            text = np.searchsorted(at, first, side="right") - 1
            goes_on = np.append(False, (kinds[1:] == kinds[:-1]) & (text[1:] == text[:-1]) & (first[1:] == last[:-1] + 1))[:len(kinds)]
            heads = np.flatnonzero(~goes_on)
            keys = batch.column("key").to_numpy(zero_copy_only=False)[text[heads]]
            yield pa.RecordBatch.from_arrays([
                pa.array(keys, pa.int64()), pa.array((first - at[text])[heads]), pa.array(np.diff(np.append(heads, len(kinds)))),
                pa.array(kinds[heads])], ["key", "first", "times", "kind"])

    return documents.select(F.xxhash64("text").alias("key"), "text").mapInArrow(find, "key long, first long, times long, kind long")


def _sorted_repeats(kinds: DataFrame, length: int) -> DataFrame:
    """Which starts of each kind of surroundings begin a repeated passage: kind, flags (a byte per start), and open.

    ``kinds`` are those of ``_kinds``.  A kind that occurs twice is repeated as
    a whole.  Where an anchor's kinds are dealt to
    several parts, ``open`` lists a hash of each different passage of a part, for partners in the others.
    """

    def sort(batches):
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if held is None else pa.concat_tables([held, table])
            edges = ends(table)
            last = int(edges[-2]) if len(edges) > 1 else 0
            for a in cuts(edges[:-1]):
                yield found(table.slice(*a))
            held = table.slice(last)
        if held is not None and held.num_rows:
            yield found(held)

    def ends(table):
        """Where each part of an anchor ends."""
        anchor, part = table["anchor"].to_numpy(), table["part"].to_numpy()
        return np.append(np.flatnonzero((anchor[1:] != anchor[:-1]) | (part[1:] != part[:-1])) + 1, len(anchor))

    def cuts(edges):
        """Whole parts of anchors, about 4096 kinds at a time."""
        begin = 0
        while len(edges) and begin < edges[-1]:
            stop = int(edges[min(np.searchsorted(edges, begin + 4096), len(edges) - 1)])
            yield begin, stop - begin
            begin = stop

    def found(table):
        _, at, of = np.unique(table["kind"].to_numpy(), return_index=True, return_inverse=True)
        n = np.zeros(len(at), np.int64)
        np.add.at(n, of, table["n"].to_numpy())
        order = np.argsort(at)
        table, n = table.take(at[order]), n[order]
        around = table["around"].combine_chunks()
        raw, sizes = b"".join(around.to_pylist()), pa.compute.binary_length(around).to_numpy()
        hashes = PrefixHashes(np.frombuffer(raw, np.uint8))
        starts, counts = np.cumsum(sizes) - sizes, sizes - length + 1
        row = np.repeat(np.arange(len(sizes)), counts)
        step = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        anchor, part = table["anchor"].to_numpy(), table["part"].to_numpy()
        group = np.cumsum(np.append(False, (anchor[1:] != anchor[:-1]) | (part[1:] != part[:-1])))[row] * length + table["before"].to_numpy()[row] - step
        order = np.argsort(group, kind="stable")
        flags, leads = np.zeros((2, len(row)), bool)
        flags[order], leads[order] = repeated_suffixes(hashes, (starts[row] + step)[order], group[order], length)
        flags |= (n > 1)[row]
        shared = table["parts"].to_numpy() > 1
        leads &= shared[row]
        windows = mix(hashes.substrings((starts[row] + step)[leads], length)).view(np.int64)
        ends, lead_ends = np.cumsum(counts), np.cumsum(np.bincount(row[leads], minlength=len(counts)))
        texts = [flags[a:b].tobytes() for a, b in zip(ends - counts, ends)]
        opened = pa.StructArray.from_arrays([pa.array(step[leads], pa.int32()), pa.array(windows)], ["step", "window"])
        opened = pa.ListArray.from_arrays(pa.array(np.append(0, lead_ends), pa.int32()), opened)
        return pa.RecordBatch.from_arrays([table["kind"].combine_chunks(), pa.array(texts, pa.binary()), opened],
                                          ["kind", "flags", "open"])

    return (kinds.repartition("anchor", "part").sortWithinPartitions("anchor", "part")
            .mapInArrow(sort, "kind long, flags binary, open array<struct<step:int,window:long>>"))


def repeated_starts(documents: DataFrame, length: int = 200) -> DataFrame:
    """key (xxhash64 of a text) and places, a list of (first, times, flags).

    ``flags``, ``times`` times in a row, say which starts from ``first`` on begin a repeated passage.
    """
    if length < 2 * _ANCHOR:
        raise ValueError(f"passages must have at least {2 * _ANCHOR} bytes")
    counted = stage(_anchor_counts(documents, length).where("n > 1"))
    repeated = _filter_of(counted.select("anchor"))
    # Surroundings of a very common anchor are dealt to parts; partners in other parts meet by their hashes.
    most = counted.agg(F.max("n")).first()[0] or 1
    common = _filter_of(counted.where(F.col("n") > _GROUP).select("anchor"))
    flagged = stage(_sorted_repeats(_kinds(documents, length, repeated, common, -(-most // _GROUP)), length))
    opened = flagged.where(F.size("open") > 0).select("kind", F.inline("open"))
    if not opened.isEmpty():
        common = opened.groupBy("window").count().where("count > 1").select("window")
        more = (opened.join(common, "window", "left_semi").groupBy("kind").agg(F.collect_set("step").alias("steps")))

        @F.pandas_udf("binary")
        def add(flags, steps):
            def one(f, s):
                marked = np.frombuffer(f, np.uint8).copy()
                marked[np.asarray(s, int)] = 1
                return marked.tobytes()
            return flags.combine(steps, one)

        # The few kinds with partners in other parts get a second row; what both rows say counts once.
        flagged = flagged.select("kind", "flags").unionByName(
            flagged.join(more, "kind").select("kind", add("flags", "steps").alias("flags")))
    flagged = flagged.where(F.locate("\x01", F.col("flags").cast("string")) > 0).select("kind", "flags")
    return (_places(documents, length, repeated).distinct().join(flagged, "kind")
            .groupBy("key").agg(F.collect_list(F.struct("first", "times", "flags")).alias("places")))


def _cut_texts(documents: DataFrame, length: int, cut, schema) -> DataFrame:
    """Apply ``cut`` to batches of ``documents`` with a column of places.

    Texts that surely have no repeats skip the join with the places.
    """
    places = stage(repeated_starts(documents, length).withColumnRenamed("key", "_key"))
    cut_keys, fields = _filter_of(places.select("_key")), documents.schema
    keyed = documents.withColumn("_at", F.xxhash64("text"))

    def choose(hit: bool):
        def select(batches):
            for batch in batches:
                yield batch.filter(pa.array(_passes(cut_keys, batch.column("_at").to_numpy().view(np.uint64)) == hit))
        return select

    def whole(batches):
        for batch in choose(False)(batches):
            none = pa.nulls(batch.num_rows, pa.list_(pa.int64()))
            yield from cut([batch.select(fields.names).append_column("places", none)])

    joined = keyed.mapInArrow(choose(True), keyed.schema).join(places, F.col("_at") == F.col("_key"), "left").drop("_at", "_key")
    return keyed.mapInArrow(whole, schema).unionByName(joined.mapInArrow(cut, schema))


def without_repeats(documents: DataFrame, length: int = 200) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept (the bytes left) of every document.

    Every byte covered by a string of ``length`` bytes that also starts
    elsewhere, in any text, goes; null texts count as empty.
    """

    def remove(batches):
        for batch in slices(batches, max_bytes=_SLICE):
            rows = [(len(text), int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()),
                     np.frombuffer(text, np.uint8)[~gone].tobytes()) for text, gone in _marked(batch, length)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, zip(*rows))],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    source = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return _cut_texts(source, length, remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def cleaned_texts(documents: DataFrame, length: int = 200) -> DataFrame:
    """``documents`` with the same columns, and texts without repeated passages.

    A character that a passage cuts in two goes as well.  Texts without
    repeated passages, null ones among them, stay as they are.
    """
    names = documents.columns
    # Plain numbers can't clash with the names of columns that are added on the way.
    documents = documents.toDF(*(name if name == "text" else f"c{i}" for i, name in enumerate(names)))
    columns = documents.columns

    def clean(batches):
        for batch in slices(batches, max_bytes=_SLICE):
            texts = [np.frombuffer(text, np.uint8)[~gone].tobytes().decode(errors="ignore") if gone.any() else None
                     for text, gone in _marked(batch, length)]
            changed = pa.array(texts, batch.schema.field("text").type)
            yield batch.select(columns).set_column(columns.index("text"), "text", pa.compute.coalesce(changed, batch.column("text")))

    return _cut_texts(documents, length, clean, documents.schema).toDF(*names)


def _marked(batch: pa.RecordBatch, length: int):
    """Each text of the batch as bytes, and which of them lie in repeated passages."""
    raw, at = utf8(batch.column("text"))
    for a, b, places in zip(at[:-1].tolist(), at[1:].tolist(), batch.column("places").to_pylist()):
        edges = np.zeros(b - a + 1, np.int32)
        for place in places or ():
            starts = np.flatnonzero(np.tile(np.frombuffer(place["flags"], np.uint8), place["times"])) + place["first"]
            edges[starts] += 1
            edges[starts + length] -= 1
        yield raw[a:b], np.cumsum(edges[:-1]) > 0

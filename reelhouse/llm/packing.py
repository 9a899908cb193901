"""Best-two-fit packing of documents into training sequences of a fixed length.

The packing depends only on how many pieces have each length, and there are at
most ``capacity`` lengths.  So Spark counts the lengths, the plan is made from
those counts, and each piece finds its place by its rank among the pieces of
its length.  No step holds more than the counts in one place.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.storage import stage
from reelhouse.llm.text import slices
from reelhouse.llm.tokens import default_path, tokenizer

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(documents: DataFrame, capacity: int = 2048, end_id: int = 0,
                 tokenizer_path: str | None = None, with_ids: bool = False) -> DataFrame:
    """Token ids of every document with ``end_id`` appended, cut into pieces only where longer than ``capacity``.

    One row per piece: doc_id, piece (from 0), start (the document's ids before
    it), length and ids_crc32.  A null or empty text has the end id alone.
    Repeated rows are documents of their own.  ``with_ids`` adds the ids as
    bytes (2 each where the vocabulary allows, else 4), and the piece's rank
    among those of its length in the same task.
    """
    path = tokenizer_path or default_path()

    def cut(batches):
        from pyspark import TaskContext

        coder, task = tokenizer(path), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in slices(batches):
            ids, at = coder.encode(batch.column("text"))
            ids, at = np.insert(ids, at[1:], end_id).astype("<i4"), at + np.arange(len(at))
            counts = -(-np.diff(at) // capacity)
            row = np.repeat(np.arange(batch.num_rows), counts)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
            first = at[row] + piece * capacity
            last = np.minimum(first + capacity, at[row + 1])
            raw = memoryview(ids).cast("B")
            columns = [batch.column("doc_id").take(pa.array(row)), pa.array(piece, pa.int32()),
                       pa.array(piece * capacity, pa.int64()), pa.array(last - first, pa.int64()),
                       pa.array([zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(first.tolist(), last.tolist())], pa.int64())]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if with_ids:
                width = 2 if max(coder.size, end_id + 1) <= 1 << 16 else 4
                raw = ids.astype(f"<u{width}").tobytes()
                columns += [pa.array([raw[width * a:width * b] for a, b in zip(first.tolist(), last.tolist())], pa.binary()),
                            pa.array([width] * len(row), pa.int32()), pa.array([task] * len(row), pa.int64()), pa.array(_ranks(last - first, seen))]
                names += ["ids", "width", "task", "rank"]
            yield pa.RecordBatch.from_arrays(columns, names)

    source = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return source.mapInArrow(cut, _PIECES + (", ids binary, width int, task long, rank long" if with_ids else ""))


def _ranks(lengths: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """How many pieces of its length came before each one; ``seen`` counts them from batch to batch."""
    order = np.argsort(lengths, kind="stable")
    counts = np.bincount(lengths, minlength=len(seen))
    ranks = np.empty(len(lengths), np.int64)
    ranks[order] = np.arange(len(lengths)) - np.repeat(np.cumsum(counts) - counts, counts)
    ranks += seen[lengths]
    seen += counts
    return ranks


@dataclass
class Slots:
    """Places for pieces: those of one length with ranks from ``rank`` on fill ``copies`` places in each sequence."""

    length: np.ndarray
    rank: np.ndarray
    sequence: np.ndarray
    copies: np.ndarray
    offset: np.ndarray
    sequences: int


def plan_sequences(counts: dict[int, int], capacity: int) -> Slots:
    """Fill sequences by best-two-fit from ``counts`` of pieces by length.

    Each sequence is filled greedily with the largest piece that fits, again
    and again.  If a gap is left, the smallest piece goes back and two unused
    ones take its place if they fill the larger gap more tightly.  The same
    choice is repeated while the pieces it uses last, so the work grows with
    the number of lengths, not of pieces.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    used = np.zeros(capacity + 1, np.int64)
    lengths = np.arange(capacity + 1)
    slots, sequences = [], 0
    while left.any():
        now = left.copy()
        chosen: list[int] = []
        gap = capacity
        largest = np.maximum.accumulate(np.where(now > 0, lengths, 0))  # of at most each size
        while fits := int(largest[gap]):
            n = min(gap // fits, int(now[fits]))
            chosen += [fits] * n
            gap -= n * fits
            now[fits] -= n
            if not now[fits]:
                largest = np.maximum.accumulate(np.where(now > 0, lengths, 0))
        if gap and len(chosen) > 1:
            smallest = chosen[-1]
            room = gap + smallest
            first = lengths[:room + 1]
            second = largest[room - first]
            total = np.where((now[:room + 1] > 0) & (second > 0) & ((second != first) | (now[:room + 1] > 1)),
                             first + second, 0)
            best = int(total.argmax())
            if total[best] > smallest:
                chosen[-1:] = sorted((best, int(second[best])), reverse=True)
        each = {length: chosen.count(length) for length in dict.fromkeys(chosen)}
        times = min(int(left[length]) // n for length, n in each.items())
        offset = 0
        for length, n in each.items():
            slots.append((length, used[length], sequences, n, offset))
            offset += n * length
            used[length] += times * n
            left[length] -= times * n
        sequences += times
    slots.sort(key=lambda s: s[:2])
    return Slots(*np.array(slots, np.int64).reshape(-1, 5).T, sequences)


def _placing(pieces: DataFrame, capacity: int):
    """A function from length and rank, counted from 0 among all ``pieces`` of that length, to sequence_id and offset."""
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    slots = plan_sequences(counts, capacity)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        length, rank = length.to_numpy(), rank.to_numpy()
        key = np.int64(1) << 48
        at = np.searchsorted(slots.length * key + slots.rank, length * key + rank, side="right") - 1
        over, copies = rank - slots.rank[at], slots.copies[at]
        return pd.DataFrame({"sequence_id": slots.sequence[at] + over // copies,
                             "offset": slots.offset[at] + over % copies * length})

    return place


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """``pieces`` (doc_id, piece, length, ids_crc32 and any others) with sequence_id and offset.

    Lengths must lie between 1 and ``capacity``.  Sequences are filled from 0
    without gaps.  ``pieces`` is read twice and should be a stored table.
    Pieces that agree in doc_id, piece and ids_crc32 are interchangeable.  An
    empty table gives an empty table.
    """
    # Pieces of one length are numbered in groups, as a third of all may share a length.
    groups = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(max(1, pieces.count() // 50_000))).cast("int")
    grouped = pieces.withColumn("_group", groups)
    sizes = grouped.groupBy("length", "_group").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "_group", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    place = _placing(pieces, capacity)
    order = Window.partitionBy("length", "_group").orderBy("doc_id", "piece", "ids_crc32")
    ranked = (grouped.withColumn("_rank", F.row_number().over(order) - 1)
              .join(sizes, ["length", "_group"])
              .withColumn("_place", place("length", F.col("_rank") + F.col("_before"))))
    return ranked.select(*pieces.columns, "_place.sequence_id", "_place.offset")


def packed_pieces(documents: DataFrame, capacity: int = 2048, end_id: int = 0,
                  tokenizer_path: str | None = None) -> DataFrame:
    """Every piece of every document with its place in a sequence."""
    return pack(stage(token_pieces(documents, capacity, end_id, tokenizer_path)), capacity)


def packed_sequences(documents: DataFrame, capacity: int = 2048, end_id: int = 0,
                     tokenizer_path: str | None = None) -> DataFrame:
    """The training sequences: sequence_id, doc_ids in order, token ids and length.

    A null or empty text adds the end id alone, and repeated rows are packed as
    often as they occur.  Every piece knows its rank in its task, so only the
    counts of tasks and lengths are joined, and the ids move once, to their
    sequence.
    """
    pieces = stage(token_pieces(documents, capacity, end_id, tokenizer_path, with_ids=True))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    sizes = pieces.groupBy("task", "length").agg(F.count("*").alias("_n"))
    # Stored, its size is known, and Spark ships it to the pieces rather than the pieces to it while it is small.
    sizes = stage(sizes.select("task", "length", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")))
    place = _placing(pieces, capacity)
    placed = pieces.join(sizes, ["task", "length"]).withColumn("_place", place("length", F.col("rank") + F.col("_before")))
    parts = F.array_sort(F.collect_list(F.struct("_place.offset", "doc_id", "ids")))
    sequences = placed.groupBy("_place.sequence_id").agg(parts.alias("_parts"), F.max("width").alias("width"))

    def unpack(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            width = batch.column("width")[0].as_py()
            joined = pa.compute.binary_join(batch.column("parts"), b"")
            ids = np.frombuffer(b"".join(joined.to_pylist()), f"<u{width}").astype(np.int32)
            sizes = pa.compute.binary_length(joined).to_numpy() // width
            listed = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(ids))
            yield pa.RecordBatch.from_arrays([batch.column("sequence_id"), batch.column("doc_ids"), listed, pa.array(sizes, pa.int32())],
                                             ["sequence_id", "doc_ids", "ids", "length"])

    return (sequences.select("sequence_id", F.col("_parts.doc_id").alias("doc_ids"), F.col("_parts.ids").alias("parts"), "width")
            .mapInArrow(unpack, "sequence_id long, doc_ids array<long>, ids array<int>, length int"))

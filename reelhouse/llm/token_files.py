"""Entropy-coded files of token ids: documents in order of doc_id, in blocks that decode by themselves.

A folder of token files holds two Parquet tables.  ``frequencies`` (token_id,
frequency) is shared by all blocks.  ``blocks`` has one row per block of whole
documents: its place (part, first), the doc_ids, their lengths, the coded
stream with checkpoints, and a checksum.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.llm import ans
from reelhouse.llm.storage import stage
from reelhouse.llm.text import slices
from reelhouse.llm.tokens import default_path, tokenizer

_BLOCKS = ("part int, first long, n long, doc_ids array<long>, lengths array<long>, "
           "words binary, states binary, places binary, every int, crc32 long")


def _ordered_ids(documents: DataFrame, end_id: int, path: str) -> DataFrame:
    """part, place (in the part), doc_id and ids (uint16 or uint32) of each document; parts and places follow doc_id."""

    def encode(batches):
        coder, part, place = tokenizer(path), TaskContext.get().partitionId(), 0
        for batch in slices(batches):
            ids, at = coder.encode(batch.column("text"))
            ids, at = np.insert(ids, at[1:], end_id), at + np.arange(len(at))
            raw = ids.astype("<u2" if coder.size <= 1 << 16 else "<u4")
            binary = pa.Array.from_buffers(pa.binary(), batch.num_rows, [
                None, pa.py_buffer((at * raw.itemsize).astype(np.int32).tobytes()), pa.py_buffer(raw.tobytes())])
            n = batch.num_rows
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(n, part), pa.int32()), pa.array(np.arange(place, place + n), pa.int64()),
                 batch.column("doc_id"), pa.array(np.full(n, raw.itemsize), pa.int32()), binary],
                ["part", "place", "doc_id", "width", "ids"])
            place += n

    source = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return (source.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
            .mapInArrow(encode, "part int, place long, doc_id long, width int, ids binary"))


def _ids(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """All ids of a batch in turn, and how many each document has."""
    widths = batch.column("width").to_numpy()
    column = batch.column("ids")
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    raw = memoryview(column.buffers()[2])[offsets[0]:offsets[-1]]
    return np.frombuffer(raw, f"<u{widths[0]}"), np.diff(offsets) // widths


def write_token_files(documents: DataFrame, path: str, end_id: int = 2, block_ids: int = 1 << 20,
                      tokenizer_path: str | None = None) -> None:
    """Encode every whole text (null: empty), each closed by ``end_id``, into token files under ``path``.

    Blocks hold whole documents and about ``block_ids`` ids; a longer document
    has a block of its own.  Equal doc_ids are documents of their own, in
    order of their texts.  An empty table gives files without blocks.
    """
    spark = documents.sparkSession
    ids = stage(_ordered_ids(documents, end_id, tokenizer_path or default_path()))

    def count(batches):
        counts = np.zeros(0, np.int64)
        for batch in slices(batches, "ids"):
            more = np.bincount(_ids(batch)[0], minlength=len(counts))
            more[:len(counts)] += counts
            counts = more
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int32()), pa.array(counts[seen], pa.int64())], ["token_id", "n"])

    counted = ids.select("width", "ids").mapInArrow(count, "token_id int, n long").groupBy("token_id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(counted["token_id"].max()) + 1 if len(counted) else 1, np.int64)  # one per token of the vocabulary
    counts[counted["token_id"]] = counted["n"]
    table = ans.FrequencyTable.from_counts(counts)
    frequencies = [(int(i), int(table.frequencies[i])) for i in np.flatnonzero(counts)]
    spark.createDataFrame(frequencies, "token_id int, frequency long").coalesce(1).write.parquet(f"{path}/frequencies")

    def code(batches):
        for batch in slices(batches, "ids"):
            symbols, sizes = _ids(batch)
            parts, places, doc_ids = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("part", "place", "doc_id"))
            ends, rows, at = np.cumsum(sizes), [], 0
            while at < len(sizes):
                begin = ends[at] - sizes[at]
                stop = min(max(at + 1, int(np.searchsorted(ends, begin + block_ids, side="right"))),
                           at + int(np.searchsorted(parts[at:], parts[at], side="right")))
                block = ans.encode(symbols[begin:ends[stop - 1]], table)
                rows.append({"part": int(parts[at]), "first": int(places[at]), "n": block.n,
                             "doc_ids": batch.column("doc_id").slice(at, stop - at).to_pylist(),
                             "lengths": sizes[at:stop].tolist(), "words": block.words, "states": block.states,
                             "places": block.places, "every": block.every, "crc32": block.crc32})
                at = stop
            yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("part", pa.int32()), ("first", pa.int64()), ("n", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                        ("lengths", pa.list_(pa.int64())), ("words", pa.binary()), ("states", pa.binary()),
                        ("places", pa.binary()), ("every", pa.int32()), ("crc32", pa.int64())])
    ids.mapInArrow(code, _BLOCKS).write.option("compression", "none").parquet(f"{path}/blocks")


def read_frequencies(spark: SparkSession, path: str) -> ans.FrequencyTable:
    rows = spark.read.parquet(f"{path}/frequencies").toPandas()  # one per token of the vocabulary
    frequencies = np.zeros(int(rows["token_id"].max()) + 1 if len(rows) else 1, np.int64)
    frequencies[rows["token_id"]] = rows["frequency"]
    return ans.FrequencyTable(frequencies)


def decode_row(row: dict, table: ans.FrequencyTable, first: int = 0, last: int | None = None) -> np.ndarray:
    """Ids ``first`` to ``last`` of one row of ``blocks``."""
    return ans.decode(ans.Block(*(row[k] for k in ("n", "words", "states", "places", "every", "crc32"))), table, first, last)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids_crc32 of each document in the files."""
    table = read_frequencies(spark, path)
    blocks = spark.read.schema(_BLOCKS).parquet(f"{path}/blocks")

    def decode(batches):
        for batch in batches:
            for row in batch.to_pylist():
                raw = memoryview(decode_row(row, table).astype("<i4")).cast("B")
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                n = len(ends)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(n, row["part"]), pa.int32()), pa.array(np.full(n, row["first"]), pa.int64()),
                     pa.array(row["doc_ids"], pa.int64()), pa.array(starts, pa.int64()), pa.array(row["lengths"], pa.int64()),
                     pa.array([zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(starts.tolist(), ends.tolist())], pa.int64())],
                    ["part", "first", "doc_id", "inside", "n_tokens", "ids_crc32"])

    documents = blocks.mapInArrow(decode, "part int, first long, doc_id long, inside long, n_tokens long, ids_crc32 long")
    # Blocks before this one in its part, and all parts before it.
    earlier = Window.partitionBy("part").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    parts = blocks.groupBy("part").agg(F.sum("n").alias("_n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_part"))
    places = (blocks.select("part", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_block"))
              .join(parts, "part").select("part", "first", (F.col("_part") + F.col("_block")).alias("_start")))
    return (documents.join(places, ["part", "first"])
            .select("doc_id", (F.col("_start") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32"))

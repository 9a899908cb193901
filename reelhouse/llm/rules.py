"""Quality rules on documents, and a verdict on each host from how often its documents fail."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.storage import stage
from reelhouse.llm.text import SPLIT, mix, slices, utf8, words

_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_BLANK = re.compile(rb"[ \t\v\f\r]*")
_MARK = np.zeros(256, np.int64)
_MARK[list(b"#*$%&|<>")] = 1
_WINDOW = 5


def repeated_words(codes: np.ndarray, window: int = _WINDOW) -> int:
    """Words inside windows of ``window`` words that occur twice or more in ``codes``."""
    n = len(codes) - window + 1
    if n < 2:
        return 0
    hashed = np.zeros(n, np.uint64)
    for k in range(window):
        hashed = mix(hashed + codes[k:k + n].astype(np.uint64) + np.uint64(1))
    order = np.argsort(hashed, kind="stable")
    same = hashed[order[1:]] == hashed[order[:-1]]
    if not same.any():
        return 0
    a, b = order[:-1][same], order[1:][same]
    if any((codes[a + k] != codes[b + k]).any() for k in range(window)):  # a collision: count by value
        _, kind, seen = np.unique(np.lib.stride_tricks.sliding_window_view(codes, window), axis=0,
                                  return_inverse=True, return_counts=True)
        repeated = seen[kind.ravel()] > 1
    else:
        repeated = np.zeros(n, bool)
        repeated[a] = repeated[b] = True
    edges = np.zeros(len(codes) + 1, np.int64)
    edges[:n] += repeated
    edges[window:] -= repeated
    return int((np.cumsum(edges) > 0).sum())


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if _BLANK.fullmatch(line) is None]
    return len(lines) - len(set(lines))


def document_counts(documents: DataFrame, host: str = "source") -> DataFrame:
    """doc_id, host and the counts that the rules use, from each whole text (null counts as empty)."""

    def count(batches):
        for batch in slices(batches, max_bytes=4 << 20):
            texts = batch.column("text")
            raw, at = utf8(texts)
            found = words(texts)
            blanks = np.frombuffer(raw.translate(SPLIT), np.uint8)
            data = np.frombuffer(raw, np.uint8)
            chars = np.concatenate([[0], np.cumsum((blanks != 32) & (data & 0xC0 != 0x80))])
            marks = np.concatenate([[0], np.cumsum(_MARK[data])])
            view, spans = memoryview(raw), list(zip(at[:-1].tolist(), at[1:].tolist()))
            counts = [np.diff(found.starts), np.diff(chars[at]), np.diff(marks[at]),
                      [repeated_lines(bytes(view[a:b])) for a, b in spans],
                      [repeated_words(found.codes[a:b]) for a, b in zip(found.starts[:-1], found.starts[1:])]]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pc.cast(batch.column("host"), pa.string()), *[pa.array(c, pa.int64()) for c in counts]],
                ["doc_id", "host", *_COUNTS])

    schema = "doc_id long, host string, " + ", ".join(f"{c} long" for c in _COUNTS)
    source = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.col(host).cast("string").alias("host"))
    return source.mapInArrow(count, schema)


def host_verdicts(failures: DataFrame, max_rate: float = 0.5) -> DataFrame:
    """Per host (null is a host too): documents, failed, rate shrunk to the other hosts' rates, and host_kept.

    ``failures`` has host and failed (boolean).  The prior is the beta
    distribution with the mean and variance of the hosts' own rates, so a host
    with few documents is judged mostly by what hosts are like.
    """
    hosts = stage(failures.groupBy("host").agg(F.count("*").alias("documents"), F.sum(F.col("failed").cast("long")).alias("failed")))
    rate = F.col("failed") / F.col("documents")
    prior = hosts.agg(F.avg(rate).alias("m"), F.var_pop(rate).alias("v")).first()
    mean = min(max(prior["m"] or 0.0, 1e-6), 1 - 1e-6)
    # As many earlier documents as the spread of rates speaks for; hosts that agree fully count as 1000.
    weight = min(max(mean * (1 - mean) / max(prior["v"] or 0.0, 1e-12) - 1, 2.0), 1000.0)
    return (hosts.withColumn("host_rate", (F.col("failed") + mean * weight) / (F.col("documents") + weight))
            .withColumn("host_kept", F.col("host_rate") <= max_rate))


def judged_documents(documents: DataFrame, host: str = "source", min_words: int = 10,
                     max_repeat_percent: int = 20, max_host_rate: float = 0.5) -> DataFrame:
    """Each document's counts, base_failed, its host's shrunk failure rate, and kept.

    A document fails by itself if it has fewer than ``min_words`` words or if
    more than ``max_repeat_percent`` % of them lie in repeated passages.  It is
    kept if it doesn't fail and its host is kept.
    """
    counted = stage(document_counts(documents, host).withColumn(
        "base_failed", (F.col("n_words") < min_words)
        | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))))
    hosts = host_verdicts(counted.select("host", F.col("base_failed").alias("failed")), max_host_rate)
    hosts = hosts.select(F.col("host").alias("_host"), "host_rate", "host_kept")
    return (counted.join(hosts, F.col("host").eqNullSafe(F.col("_host")))
            .withColumn("kept", ~F.col("base_failed") & F.col("host_kept")).drop("_host", "host_kept"))

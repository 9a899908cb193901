"""Exact histogram of encoded document lengths, and what it says for every context limit."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.storage import stage
from reelhouse.llm.text import slices
from reelhouse.llm.tokens import default_path, tokenizer


def encoded_lengths(documents: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """doc_id and length (token ids of the whole text; null and empty texts have 0)."""
    path = tokenizer_path or default_path()

    def measure(batches):
        for batch in slices(batches):
            _, at = tokenizer(path).encode(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(at), pa.int64())], ["doc_id", "length"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(measure, "doc_id long, length long")


def length_histogram(lengths: DataFrame, span: int = 1024) -> DataFrame:
    """One row per distinct length, taken as a context limit.

    length; documents of that length; documents_within and tokens_within (of at
    most that length); share_within (so the q-quantile is the first length
    with share_within >= q); tokens_truncated (all documents cut to it).
    Running sums add the totals of whole spans of lengths to those inside a
    span, so no task sees every length.  An empty table gives no rows.
    """
    # Stored, as both sums below read it and the texts should be encoded once.
    counts = stage(lengths.groupBy("length").agg(F.count("*").alias("documents"))
                   .withColumn("_span", F.floor(F.col("length") / span)))
    sums = [F.sum("documents").alias("_d"), F.sum(F.col("documents") * F.col("length")).alias("_t")]
    spans = counts.groupBy("_span").agg(*sums)
    below = Window.orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.orderBy("_span").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    spans = spans.select("_span", *[F.coalesce(F.sum(c).over(below), F.lit(0)).alias(c) for c in ("_d", "_t")],
                         F.sum("_d").over(whole).alias("_all"))
    inside = Window.partitionBy("_span").orderBy("length").rowsBetween(Window.unboundedPreceding, 0)
    within = F.col("_d") + F.sum("documents").over(inside)
    tokens = F.col("_t") + F.sum(F.col("documents") * F.col("length")).over(inside)
    return (counts.join(spans, "_span")
            .select("length", "documents", within.alias("documents_within"), tokens.alias("tokens_within"),
                    (within / F.col("_all")).alias("share_within"), "_all")
            .withColumn("tokens_truncated",
                        F.col("tokens_within") + (F.col("_all") - F.col("documents_within")) * F.col("length"))
            .drop("_all"))

"""Shared helpers for micro-batch sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def batch_path(root: str, table: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{table}/batch_id={batch_id}"


def write_batch(df: DataFrame, root: str, table: str, batch_id: int) -> None:
    """Write one micro-batch's rows for ``table``, replacing any earlier attempt of the same batch."""
    df.write.mode("overwrite").parquet(batch_path(root, table, batch_id))


def read_batches(spark: SparkSession, root: str, table: str, schema) -> DataFrame:
    """All committed batch folders of ``table``, with the ``batch_id`` column."""
    return spark.read.schema(schema).option("basePath", f"{root.rstrip('/')}/{table}").parquet(
        f"{root.rstrip('/')}/{table}/batch_id=*")


def run(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to drain its input, re-raising its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query

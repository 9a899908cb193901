"""Dense surrogate ids assigned in natural-key order, for any number of rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _sort_columns(keys: Sequence[str], nulls_last: bool) -> list[Column]:
    return [F.col(k).asc_nulls_last() if nulls_last else F.col(k).asc_nulls_first() for k in keys]


def dense_ids(df: DataFrame, keys: Sequence[str], id_col: str, num_partitions: int | None = None,
              nulls_last: bool = True) -> DataFrame:
    """Number the distinct rows of ``df[keys]`` 1..N in ascending key order.

    A window over the whole table would run in one task.  Instead the
    distinct keys are range-partitioned, each partition numbers its own rows,
    and each partition's offset is the number of rows in all partitions
    before it.  Range bounds are sampled and could differ between two
    evaluations, so the partitioned rows are checkpointed (written to the
    shared checkpoint folder) before anything is counted.  The offset table
    has one row per partition, so broadcasting it is bounded by the
    partition count, not by the data.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = _sort_columns(keys, nulls_last)
    distinct = df.select(*keys).distinct()
    ranged = (distinct.repartitionByRange(n, *order)
              .withColumn("_part", F.spark_partition_id())
              .checkpoint(eager=True))
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return (local.join(F.broadcast(offsets), "_part")
            .select(*keys, (F.col("_offset") + F.col("_local")).cast("long").alias(id_col)))

"""Keeping all cores busy: rows spread over tasks before a Python-heavy step, and independent steps run at once."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` with at least one partition per core, hash-partitioned on ``keys`` if it had fewer.

    A pandas UDF or ``mapInPandas`` costs far more per row than the JVM
    expressions around it, so its stage should use every core.  A large
    input already arrives in many splits and is returned unchanged (no
    shuffle); a small input stored as one file would otherwise run in a
    single Python worker.  Hashing on a key keeps the placement the same if
    a task is retried.
    """
    if df.isStreaming:
        return df
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target, *keys)


def at_once(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """What each of the independent ``steps`` returns; their Spark jobs share the cores.

    One after another, each job would leave cores idle while its last tasks
    finish.  If a step fails, its error is raised when all have ended.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]
    return [r.result() for r in running]

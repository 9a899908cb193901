"""Counting, ordering and top-k operators.

Ties are always broken the same way: by the remaining output columns,
ascending, in binary string order with NULL last.  That makes every limited
result deterministic without changing which rows could legally be returned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def asc_last(name: str) -> Column:
    return F.col(name).asc_nulls_last()


def desc_first(name: str) -> Column:
    return F.col(name).desc_nulls_first()


def desc_last(name: str) -> Column:
    return F.col(name).desc_nulls_last()


def count_by(df: DataFrame, keys: Sequence[str], measure: str = "total_titles") -> DataFrame:
    """Row count per key combination; NULL keys form their own group.

    A plain hash aggregate: partial counts are combined on the map side, so
    a key that holds a third of the rows costs no more than any other.
    """
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(measure))


def order_with_ties(df: DataFrame, first: Sequence[Column], first_names: Sequence[str]) -> list[Column]:
    """``first`` followed by every other column of ``df`` ascending, NULL last."""
    rest = [asc_last(c) for c in df.columns if c not in set(first_names)]
    return list(first) + rest


def top_k(df: DataFrame, measure: str, k: int | None = 10, ascending: bool = False) -> DataFrame:
    """The ``k`` rows with the largest (or smallest) ``measure``; ``k=None`` keeps all.

    ``orderBy(...).limit(k)`` plans as ``TakeOrderedAndProject``: every task
    keeps only its own best ``k`` rows, so no full sort happens.
    """
    first = asc_last(measure) if ascending else desc_last(measure)
    ordered = df.orderBy(*order_with_ties(df, [first], [measure]))
    return ordered if k is None else ordered.limit(k)


def first_rows(df: DataFrame, order: Sequence[str] | None = None, k: int | None = 20) -> DataFrame:
    """The first ``k`` rows by ``order`` (default: all columns), ascending with NULL last."""
    cols = list(order) if order else df.columns
    rest = [c for c in df.columns if c not in cols]
    ordered = df.orderBy(*[asc_last(c) for c in cols + rest])
    return ordered if k is None else ordered.limit(k)


def numbered(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add a 1-based position column to an already small, limited result."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def rank_within(df: DataFrame, group: str, measure: str, k: int, name: str = "rank") -> DataFrame:
    """Rows whose rank by ``measure`` (descending, ties share a rank) is at most ``k``.

    ``rank() <= k`` lets Spark insert a partial group limit before the shuffle,
    so each group's task receives at most ``k`` rows plus ties per map task.
    """
    w = Window.partitionBy(group).orderBy(F.col(measure).desc())
    return (df.withColumn(name, F.rank().over(w).cast("long"))
            .where(F.col(name) <= k))


def leader_per_group(df: DataFrame, group: str, measure: str, label: str, name: str = "rank") -> DataFrame:
    """One row per group: the largest ``measure``, ties to the smallest ``label``.

    Computed as a minimum over ``(-measure, label)`` structs, an ordinary
    aggregate with map-side combining instead of a window over each group.
    """
    best = F.min(F.struct((-F.col(measure)).alias("neg"), F.col(label).alias("label")))
    return (df.groupBy(group).agg(best.alias("_best"))
            .select(group, F.col("_best.label").alias(label),
                    (-F.col("_best.neg")).alias(measure), F.lit(1).cast("long").alias(name)))


def running_total(df: DataFrame, order: str, measure: str, name: str = "running_total") -> DataFrame:
    """Cumulative sum of ``measure`` in ``order`` ascending, NULL last.

    The window has no partition key, so callers pass a frame already reduced
    to a small domain (one row per year).
    """
    w = Window.orderBy(asc_last(order)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(name, F.sum(measure).over(w).cast("long"))


def period_change(df: DataFrame, group: str, order: str, measure: str,
                  prev_name: str = "prev", change_name: str = "change") -> DataFrame:
    """Change of ``measure`` from the group's previous row (``order`` ascending, NULL last).

    The previous row may be several periods back; each group's first row,
    having no previous value, is dropped.
    """
    w = Window.partitionBy(group).orderBy(asc_last(order))
    return (df.withColumn(prev_name, F.lag(measure).over(w))
            .where(F.col(prev_name).isNotNull())
            .withColumn(change_name, F.col(measure) - F.col(prev_name)))


def nearest_rank_quantiles(df: DataFrame, groups: Sequence[str], value: str,
                           quantiles: dict[str, float], count_name: str = "n") -> DataFrame:
    """Exact nearest-rank quantiles of a whole-number ``value`` per group, plus the count and maximum.

    The quantile ``q`` of ``n`` values is the smallest value that at least
    ``ceil(q * n)`` of them do not exceed.  Each group is first reduced to a
    histogram of (value, count) by an ordinary aggregate with map-side
    combining; the cumulative counts then come from a window over at most one
    row per distinct value, however many rows the group holds.  Suited to
    values with few distinct levels (years, list lengths); NULL values are
    skipped.  Returns ``groups``, ``count_name``, one column per quantile
    name and ``max_<value>``.
    """
    hist = df.where(F.col(value).isNotNull()).groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_c"))
    group = Window.partitionBy(*groups)
    upto = group.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    h = hist.withColumn("_cum", F.sum("_c").over(upto)).withColumn("_n", F.sum("_c").over(group))
    picks = [F.min(F.when(F.col("_cum") >= F.ceil(F.col("_n") * F.lit(q)), F.col(value))).cast("int").alias(name)
             for name, q in quantiles.items()]
    return h.groupBy(*groups).agg(F.max("_n").cast("long").alias(count_name), *picks,
                                  F.max(value).cast("int").alias(f"max_{value}"))

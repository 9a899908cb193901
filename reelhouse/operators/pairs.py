"""Co-occurrence counts of items that share a key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.ranking import top_k


def weighted_links(links: DataFrame, key: str, item: str) -> DataFrame:
    """One ``(key, item, _w)`` row per distinct link, ``_w`` its number of repeats."""
    # Partitioning on the key alone serves both this aggregate and the
    # self-join on the key that follows, so the link rows are shuffled once.
    return links.repartition(key).groupBy(key, item).agg(F.count(F.lit(1)).alias("_w"))


def pair_counts(weighted: DataFrame, key: str, item: str, left: str, right: str,
                measure: str) -> DataFrame:
    """Sum over keys of ``w_left * w_right`` for every pair with ``left < right``."""
    a = weighted.select(F.col(key), F.col(item).alias(left), F.col("_w").alias("_wa"))
    b = weighted.select(F.col(key), F.col(item).alias(right), F.col("_w").alias("_wb"))
    pairs = a.join(b, on=key, how="inner").where(F.col(left) < F.col(right))
    return pairs.groupBy(left, right).agg(F.sum(F.col("_wa") * F.col("_wb")).cast("long").alias(measure))


def co_occurrence(links: DataFrame, key: str, item: str, left: str, right: str,
                  measure: str) -> DataFrame:
    """Count, over all keys, the pairs of link rows with ``left < right`` in binary order.

    An item listed m times and another listed n times under one key add
    m * n; an item never pairs with itself.  The links are first reduced to
    one weighted row per (key, item), so repeats never multiply the join, and
    the self-join is an equi-join on ``key`` (no Cartesian product).  The
    per-pair products are summed with map-side combining.  A key with a very
    long list is split across tasks by adaptive skew-join handling.
    """
    return pair_counts(weighted_links(links, key, item), key, item, left, right, measure)


def pair_bounds(weighted: DataFrame, key: str, item: str) -> DataFrame:
    """Per item, an upper bound on the count of any pair it belongs to: ``(item, _bound)``.

    Under one key an item of weight ``w`` adds ``w * w'`` to a pair, and
    ``w'`` is at most the key's largest weight ``M``; summing ``w * M`` over
    the keys that hold at least two distinct items bounds every pair of the
    item.  Items under no such key never pair and get no row.
    """
    per_key = (weighted.groupBy(key)
               .agg(F.count(F.lit(1)).alias("_items"), F.max("_w").alias("_m"))
               .where(F.col("_items") >= 2).select(key, "_m"))
    return (weighted.join(per_key, key)
            .groupBy(item).agg(F.sum(F.col("_w") * F.col("_m")).cast("long").alias("_bound")))


def top_co_occurrence(links: DataFrame, key: str, item: str, left: str, right: str,
                      measure: str, k: int, candidates: int = 20000) -> DataFrame:
    """The ``k`` pairs with the largest co-occurrence count, exactly, without counting every pair.

    A pair's count never exceeds the pair bound of either item (see
    :func:`pair_bounds`).  The ``candidates`` items with the largest bounds
    fix a threshold ``t`` (the smallest bound among them); every item with a
    bound of at least ``t`` is a candidate, and only pairs of candidates are
    counted.  If the ``k``-th best candidate pair has a count of at least
    ``t``, no pair with a non-candidate (count below ``t``) can enter the
    top ``k``, so the answer is exact.  Otherwise, or when there are no more
    items than ``candidates``, every pair is counted.  Ties follow
    :func:`reelhouse.operators.ranking.top_k`.

    The candidate list is bounded by the ``candidates`` argument plus ties
    at the threshold (checked before use), so it is broadcast to filter the
    links; only one threshold value, one list size and one check value reach
    the driver.  When there are few items the bound pass is the only extra
    work: one aggregate over the links, nothing written.
    """
    ranked = pair_bounds(weighted_links(links, key, item), key, item) \
        .orderBy(F.col("_bound").desc()).limit(candidates)
    row = ranked.agg(F.count(F.lit(1)).alias("n"), F.min("_bound").alias("t")).first()
    if row.n < candidates:
        return top_k(co_occurrence(links, key, item, left, right, measure), measure, k)
    # The weighted links are used three more times from here: store them once.
    weighted = weighted_links(links, key, item).checkpoint(eager=True)
    full = top_k(pair_counts(weighted, key, item, left, right, measure), measure, k)
    threshold = row.t
    chosen = pair_bounds(weighted, key, item).where(F.col("_bound") >= threshold).select(item) \
        .checkpoint(eager=True)
    if chosen.count() > 2 * candidates:
        return full  # ties at the threshold would make the candidate list too long to broadcast
    heavy = weighted.join(F.broadcast(chosen), item, "left_semi")
    best = top_k(pair_counts(heavy, key, item, left, right, measure), measure, k).checkpoint(eager=True)
    check = best.agg(F.count(F.lit(1)).alias("n"), F.min(measure).alias("kth")).first()
    if check.n == k and check.kth is not None and check.kth >= threshold:
        return best
    return full


def pairs_within(df: DataFrame, group: str, item: str, left: str, right: str,
                 block_rows: int = 2000) -> DataFrame:
    """Every unordered pair of distinct rows sharing ``group``: ``(left, right, group)`` with ``left < right``.

    ``item`` identifies a row and must be unique within its group.  The
    output is quadratic in a group's size by definition; what this avoids is
    one task producing all of a very large group's pairs.  A group of ``n``
    rows is cut into ``b = ceil(n / block_rows)`` buckets by a hash of the
    item, and each bucket pair ``(i, j)`` with ``i <= j`` becomes its own join
    key, so a task meets at most two buckets of one group.  Each row is
    copied ``b`` times per side; groups of up to ``block_rows`` rows have
    ``b = 1`` and join exactly as a plain self-join on ``group``.
    """
    sizes = df.groupBy(group).agg(F.count(F.lit(1)).alias("_n"))
    bucketed = (df.select(group, item).join(sizes, group)
                .withColumn("_b", F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(block_rows))).cast("int"))
                .withColumn("_bucket", F.pmod(F.xxhash64(item), F.col("_b")).cast("int")))
    lower = bucketed.select(group, F.col(item).alias("_x"), F.col("_bucket").alias("_lo"),
                            F.explode(F.sequence(F.col("_bucket"), F.col("_b") - 1)).alias("_hi"))
    upper = bucketed.select(group, F.col(item).alias("_y"), F.col("_bucket").alias("_hi"),
                            F.explode(F.sequence(F.lit(0), F.col("_bucket"))).alias("_lo"))
    joined = lower.join(upper, [group, "_lo", "_hi"])
    keep = F.when(F.col("_lo") == F.col("_hi"), F.col("_x") < F.col("_y")).otherwise(F.col("_x") != F.col("_y"))
    return joined.where(keep).select(F.least("_x", "_y").alias(left), F.greatest("_x", "_y").alias(right), group)

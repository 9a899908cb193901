"""Titles that are alike in their words: an approximate top-k join of weighted term vectors.

Two titles that share a rare term are more alike than two that share a common
one.  Comparing all titles that share any term would pair nearly all of them,
so each term offers only its champions, the titles in which it weighs most.
Titles are dealt to parts, and each part gets the champions with their whole
vectors.  There, a title meets the champions of its terms and the titles of
its part with the same heaviest terms, its near copies; the most promising are
compared term by term.  Pairs never leave their part, only the best titles do.
Whatever the size of the catalog, a title is compared with a bounded number of
others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.operators.ids import dense_ids

CHAMPIONS = 500
COMPARED = 240
NEAR = 10
_BLOCK_ENTRIES = 1 << 21
_PART_TITLES = 1 << 19
_VECTOR = "show_id string, numbers array<int>, weights array<double>, heaviest int"


def _lists(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Where each row's list starts and the last one ends, and the values of all lists."""
    lists = column.combine_chunks()
    sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return np.append(0, np.cumsum(sizes, dtype=np.int64)), lists.flatten().to_numpy()


def _unit_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors of length 1, in the order of their term numbers, each number once."""
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        starts, numbers = _lists(rows["numbers"])
        weights, row = _lists(rows["weights"])[1], np.repeat(np.arange(len(rows)), np.diff(starts))
        order = np.lexsort((numbers, row))
        row, numbers, weights = row[order], numbers[order], weights[order]
        first = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(numbers, prepend=-1) != 0))
        row, numbers, weights = row[first], numbers[first], np.add.reduceat(weights, first)
        weights = weights / np.sqrt(np.bincount(row, weights ** 2))[row]
        stops = pa.array(np.searchsorted(row, np.arange(len(rows) + 1)), pa.int32())
        heaviest = numbers[np.lexsort((numbers, -weights, row))[stops.to_numpy()[:-1]]]
        yield pa.RecordBatch.from_arrays(
            [batch["show_id"], pa.ListArray.from_arrays(stops, pa.array(numbers)), pa.ListArray.from_arrays(stops, pa.array(weights)),
             pa.array(heaviest)], ["show_id", "numbers", "weights", "heaviest"])


def title_vectors(terms: DataFrame, counts: DataFrame) -> DataFrame:
    """Each title's term numbers and weights in a vector of length 1, and its heaviest term.

    Terms that every title holds weigh nothing; titles without any others are left out.
    """
    n = terms.where("search_vector IS NOT NULL").count()
    telling = counts.where(F.col("titles") < n)
    numbered = (dense_ids(telling, ["term"], "number").join(telling, "term")
                .select("term", F.col("number").cast("int"), F.log(F.lit(n) / F.col("titles")).alias("rarity")))
    held = (terms.where("show_id IS NOT NULL").select("show_id", F.inline("search_vector"))
            .select("show_id", "term", F.size("positions").alias("_held")).join(numbered, "term"))
    # Both lists are filled row by row, so their entries stay side by side.
    return (held.groupBy("show_id").agg(F.collect_list("number").alias("numbers"), F.collect_list(F.col("_held") * F.col("rarity")).alias("weights"))
            .mapInArrow(_unit_vectors, _VECTOR))


def champion_terms(vectors: DataFrame, champions: int) -> DataFrame:
    """For each title that is among the ``champions`` of a term, the terms it is a champion of."""
    held = (vectors.select("show_id", F.inline(F.arrays_zip(F.col("numbers").alias("number"), F.col("weights").alias("weight"))))
            .withColumn("_level", F.floor(F.col("weight") * 256)))
    # Counts per level of weight tell which titles can't be champions, so only few are shuffled and ranked.
    heavier = Window.partitionBy("number").orderBy(F.desc("_level")).rowsBetween(Window.unboundedPreceding, -1)
    least = (held.groupBy("number", "_level").agg(F.count(F.lit(1)).alias("_titles"))
             .withColumn("_heavier", F.coalesce(F.sum("_titles").over(heavier), F.lit(0))).where(F.col("_heavier") < champions)
             .groupBy("number").agg(F.min("_level").alias("_least")))
    foremost = Window.partitionBy("number").orderBy(F.desc("weight"), "show_id")
    return (held.join(least, "number").where(F.col("_level") >= F.col("_least"))
            .withColumn("_n", F.row_number().over(foremost)).where(F.col("_n") <= champions)
            .groupBy("show_id").agg(F.collect_list("number").alias("won")))


def _near_copies(starts: np.ndarray, numbers: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Titles in the order of their three heaviest terms, and the place of each in that order."""
    row = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    by_weight = numbers[np.lexsort((numbers, -weights, row))]
    third, second, first = (np.where(starts[:-1] + i < starts[1:], by_weight[np.minimum(starts[:-1] + i, len(numbers) - 1)], -1) for i in (2, 1, 0))
    order = np.lexsort((third, second, first))
    return order, np.argsort(order)


def _most_alike(k: int, compared: int):
    """Finds up to ``k`` similar titles for each title of a part that asks, among the champions and titles there."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        # Champions come first, then the titles that ask, whose list of won terms is null.
        rows = pa.Table.from_batches(batches).drop_columns(["_group"])
        asks = rows["won"].is_null()
        champions = len(rows) - asks.to_numpy().sum()
        rows = rows.take(pa.array(np.argsort(asks.to_numpy(), kind="stable")))
        shows = rows["show_id"].combine_chunks().dictionary_encode()
        title = shows.indices.to_numpy()
        (starts, numbers), weights = _lists(rows["numbers"]), _lists(rows["weights"])[1]
        if len(rows) == champions:
            return
        # For each term its champions and their weights.
        won, terms = _lists(rows["won"])
        holder = np.repeat(np.arange(len(rows)), np.diff(won))
        size = int(numbers.max()) + 1
        entry = np.repeat(np.arange(len(rows)), np.diff(starts)) * size + numbers
        worth = weights[np.searchsorted(entry, holder * size + terms)]
        by_term = np.argsort(terms, kind="stable")
        holder, worth = holder[by_term], worth[by_term].astype(np.float32)
        edges = np.searchsorted(terms[by_term], np.arange(size + 1))
        del entry, by_term
        order, place = _near_copies(starts[champions:] - starts[champions], numbers[starts[champions]:], weights[starts[champions]:])
        shared, own = np.zeros(champions, np.float32), np.zeros(size)
        stops, found, cosines = [0], [], []
        for ask in range(champions, len(rows)):
            mine = slice(starts[ask], starts[ask + 1])
            lists = [slice(edges[t], edges[t + 1]) for t in numbers[mine].tolist()]
            for part, weight in zip(lists, weights[mine].tolist()):
                shared[holder[part]] += weight * worth[part]
            met = np.concatenate([holder[part] for part in lists])
            promise = shared[met]
            shared[met] = 0
            if len(met) > compared:
                least = np.partition(promise, len(met) - compared)[len(met) - compared]
                met = np.concatenate([met[promise > least], met[promise == least][:compared]])
            at = place[ask - champions]
            met = np.concatenate([met, order[max(0, at - NEAR):at + NEAR + 1] + champions])
            others, first = np.unique(title[met], return_index=True)
            met = met[first[others != title[ask]]]
            sizes = starts[met + 1] - starts[met]
            entries = np.repeat(starts[met] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            own[numbers[mine]] = weights[mine]
            # Sums run in the order of the terms, so they are the same in both directions.
            cosine = np.bincount(np.repeat(np.arange(len(met)), sizes), own[numbers[entries]] * weights[entries], len(met))
            own[numbers[mine]] = 0
            best = np.argsort(-cosine, kind="stable")[:k]
            best = best[cosine[best] > 0]
            stops.append(stops[-1] + len(best))
            found.append(title[met[best]])
            cosines.append(cosine[best])
        alike = pa.StructArray.from_arrays([pa.array(np.concatenate(cosines)), shows.dictionary.take(pa.array(np.concatenate(found)))],
                                           ["similarity", "similar_show_id"])
        result = pa.table({"show_id": rows["show_id"].slice(champions), "alike": pa.ListArray.from_arrays(pa.array(stops, pa.int32()), alike)})
        yield from result.combine_chunks().to_batches(max_chunksize=10_000)

    return compare


def similar_titles(terms: DataFrame, counts: DataFrame, k: int = 10, champions: int = CHAMPIONS, compared: int = COMPARED) -> DataFrame:
    """Up to ``k`` similar titles for each title: show_id, rank, similar_show_id and similarity, the exact cosine.

    Which titles are found is approximate; more ``champions`` and ``compared``
    entries of them find more of the best.  Titles without terms of any weight
    have no similar ones.
    """
    vectors = title_vectors(terms, counts).checkpoint(eager=True)
    offered = vectors.join(champion_terms(vectors, champions), "show_id").checkpoint(eager=True)
    # Terms are dealt to blocks, so that no part gets more champions than it can hold; a title asks in the blocks of its terms.
    entries = offered.agg(F.sum(F.size("won"))).first()[0] or 0
    blocks = max(1, -(-entries // _BLOCK_ENTRIES))
    parts = max(1, terms.sparkSession.sparkContext.defaultParallelism // blocks, -(-vectors.count() // _PART_TITLES))
    block = lambda numbers: F.explode(F.array_distinct(F.transform(numbers, lambda t: F.pmod(t, F.lit(blocks)))))
    asking = (vectors.withColumn("won", F.lit(None).cast("array<int>")).withColumn("_block", block("numbers"))
              .withColumn("_part", F.pmod(F.hash("heaviest"), F.lit(parts))))
    offered = (offered.withColumn("_block", block("won")).withColumn("won", F.filter("won", lambda t: F.pmod(t, F.lit(blocks)) == F.col("_block")))
               .withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))))
    together = asking.unionByName(offered).select("show_id", "numbers", "weights", "won", (F.col("_block") * parts + F.col("_part")).cast("int").alias("_group"))
    found = together.repartitionById(blocks * parts, "_group").mapInArrow(
        _most_alike(k, compared), "show_id string, alike array<struct<similarity: double, similar_show_id: string>>")
    if blocks > 1:
        every = F.array_distinct(F.flatten(F.collect_list("alike")))
        found = found.groupBy("show_id").agg(F.slice(F.sort_array(every, asc=False), 1, k).alias("alike"))
    return (found.select("show_id", F.posexplode("alike").alias("_at", "_other"))
            .select("show_id", (F.col("_at") + 1).alias("rank"), "_other.similar_show_id", "_other.similarity"))

"""Ranked lexical search: the best documents for each query, by best-first search over document intervals.

A term's posting list holds the documents with the term and what it adds to
their scores.  A sparse table over the list answers, for any interval of
documents, where the term adds most.  The sum of those answers over a query's
terms bounds every score in the interval.  The search takes the intervals with
the highest bounds, scores the document at the largest single addition, and
goes on with the intervals before and after it, until no bound reaches the last
of the best documents found.  Intervals with few postings are scored outright.

Documents are indexed in slices, which are grouped into shards of bounded size;
the best of every shard are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.storage import stage
from reelhouse.llm.text import byte_hashes, slices, words

_SLICE = 8 << 20          # bytes of text indexed at a time
_SHARD = 1_500_000        # postings in a shard, about
_BLOCK = 1000             # queries searched together
_FEW = 1024               # postings that are scored outright
_WAVE = 256               # intervals taken from the agenda at a time
_FILTER_BITS = 20
#: ASCII letters, in lower case, and digits make terms, as does everything beyond ASCII; other bytes are blanks.
_TABLE = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def _runs(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each ``first`` on, ``sizes`` of them, in turn."""
    ends = np.cumsum(sizes)
    return np.repeat(first - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


class PostingLists:
    """Posting lists one after another, with a sparse table of the places of the largest additions."""

    def __init__(self, terms: np.ndarray, documents: np.ndarray, adds: np.ndarray, size: int):
        """``documents`` are numbers below ``size``; ``terms`` are numbers from 0 on, all in use."""
        self.size = size
        keys = terms * size + documents
        order = np.argsort(keys)
        self.keys, self.adds = keys[order], adds[order]
        self.documents = documents[order]
        self.starts = np.searchsorted(self.keys, np.arange(terms.max() + 2) * size)
        longest = int(np.diff(self.starts).max())
        self.table = np.empty((longest.bit_length(), len(keys)), np.int32)
        self.table[0] = np.arange(len(keys))
        for k in range(1, len(self.table)):
            half = 1 << k - 1
            self.table[k] = self.table[k - 1]
            a, b = self.table[k - 1, :-half], self.table[k - 1, half:]
            self.table[k, :-half] = np.where(self.adds[b] > self.adds[a], b, a)

    def largest(self, first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place and size of the largest addition in each range of one list; an empty range adds 0."""
        some = end > first
        level = np.frexp(np.maximum(end - first, 1).astype(np.float64))[1] - 1
        a = self.table[level, np.minimum(first, len(self.keys) - 1)]
        b = self.table[level, np.maximum(end - (1 << level), 0)]
        adds_a, adds_b = self.adds[a], self.adds[b]
        return np.where(adds_b > adds_a, b, a), np.where(some, np.maximum(adds_a, adds_b), 0)


def best_documents(lists: PostingLists, terms: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers and scores of the ``k`` documents with the highest sums over ``terms``, equal ones by ``ids``."""
    found, scores, least = np.zeros(0, np.int64), np.zeros(0, np.int64), 1
    first, end = lists.starts[terms][None], lists.starts[terms + 1][None]
    bounds = lists.largest(first, end)[1].sum(axis=1)
    while len(bounds):
        if len(bounds) > _WAVE:
            now = np.zeros(len(bounds), bool)
            now[np.argpartition(bounds, -_WAVE)[-_WAVE:]] = True
            later = first[~now], end[~now], bounds[~now]
            first, end = first[now], end[now]
        else:
            later = first[:0], end[:0], bounds[:0]
        few = (end - first).sum(axis=1) <= _FEW
        # Few postings: add up all of them.
        places = _runs(first[few].ravel(), (end - first)[few].ravel())
        summed = np.bincount(lists.documents[places], lists.adds[places]) if len(places) else np.zeros(0)
        new = np.flatnonzero(summed >= least)
        new_scores = summed[new].astype(np.int64)
        # Many: score the document where one term adds most, and split there.
        first, end = first[~few], end[~few]
        at, adds = lists.largest(first, end)
        chosen = lists.documents[at[np.arange(len(at)), adds.argmax(axis=1)]] if len(at) else np.zeros(0, np.int64)
        split = np.clip(np.searchsorted(lists.keys, terms * lists.size + chosen[:, None]), first, end)
        held = (split < end) & (lists.documents[np.minimum(split, len(lists.keys) - 1)] == chosen[:, None])
        own = np.where(held, lists.adds[np.minimum(split, len(lists.keys) - 1)], 0).sum(axis=1)
        found, scores = np.concatenate([found, new, chosen]), np.concatenate([scores, new_scores, own])
        best = np.lexsort((ids[found], -scores))[:k]
        best = best[scores[best] > 0]
        found, scores = found[best], scores[best]
        least = int(scores[-1]) if len(scores) == k else 1
        first, end = np.concatenate([first, split + held]), np.concatenate([split, end])
        bounds = lists.largest(first, end)[1].sum(axis=1)
        first, end, bounds = (np.concatenate(x) for x in zip((first, end, bounds), later))
        open_ = bounds >= least
        first, end, bounds = first[open_], end[open_], bounds[open_]
    return found, scores


def _queries(queries: DataFrame) -> DataFrame:
    """item (a number for each row), item_id and the hashes of its different terms."""

    def split(batches):
        for batch in slices(batches):
            found = words(batch.column("text"), table=_TABLE)
            hashes = byte_hashes(found.vocabulary).view(np.int64)[found.codes]
            keys = [np.unique(hashes[a:b]) for a, b in zip(found.starts[:-1], found.starts[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("item"), batch.column("item_id"), pa.array(keys, pa.list_(pa.int64()))],
                                             ["item", "item_id", "keys"])

    rows = queries.select(F.monotonically_increasing_id().alias("item"), F.col("item_id").cast("long").alias("item_id"), "text")
    return rows.mapInArrow(split, "item long, item_id long, keys array<long>")


def _index(documents: DataFrame, asked: np.ndarray) -> DataFrame:
    """For each slice a row with its documents (ids, and counts of their terms), and one for each term (places, and times).

    ``asked`` is a bit table of term hashes; terms that aren't in it are counted, but not listed.
    """

    def index(batches):
        from pyspark import TaskContext

        number = TaskContext.get().partitionId() << 33
        for batch in slices(batches, max_bytes=_SLICE):
            found = words(batch.column("text"), table=_TABLE)
            hashes = byte_hashes(found.vocabulary)
            bits = hashes >> np.uint64(64 - _FILTER_BITS)
            listed = asked[bits][found.codes]
            counts = np.diff(found.starts)
            document = np.repeat(np.arange(len(counts)), counts)[listed]
            pairs, times = np.unique(found.codes[listed] * np.int64(len(counts)) + document, return_counts=True)
            codes, places = np.divmod(pairs, len(counts))
            heads = np.flatnonzero(np.diff(codes, prepend=-1))
            edges = np.append(heads, len(codes)).astype(np.int32)
            yield rows(number, pa.nulls(1, pa.int64()), [0, len(counts)], batch.column("doc_id"), np.zeros(len(counts)), counts)
            if len(heads):
                yield rows(number, pa.array(hashes[codes[heads]].view(np.int64)), edges, None, places, times)
            number += 1

    def rows(number, keys, edges, ids, places, counts):
        edges = pa.array(edges, pa.int32())
        ids = pa.nulls(len(keys), pa.list_(pa.int64())) if ids is None else pa.ListArray.from_arrays(edges, ids)
        lists = [pa.ListArray.from_arrays(edges, pa.array(x.astype(np.int32))) for x in (places, counts)]
        return pa.RecordBatch.from_arrays([pa.array([number] * len(keys), pa.int64()), keys, ids, *lists], ["slice", "key", "ids", "places", "counts"])

    source = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return source.mapInArrow(index, "slice long, key long, ids array<long>, places array<int>, counts array<int>")


def ranked_documents(documents: DataFrame, queries: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` highest-scoring documents (doc_id, text) for each query (item_id, text): item_id, rank, doc_id, score.

    Terms are runs of letters and digits, A-Z in lower case; anything beyond
    ASCII counts as a letter.  A term adds w * ((10**9 * tf) div (1000 * tf + 20
    * m)), with w = floor(1000 * ln((2 * N + 2) / (2 * df + 1))) and m = 50 + (50
    * n * N) div L, for N documents with terms, df with this one, L terms in
    all, n in the document and tf of this one there.  Equal scores rank by
    doc_id, null last.  Null and empty texts match nothing.  Repeated rows are
    documents, or queries, of their own.
    """
    items = stage(_queries(queries))
    blocks = -(-items.count() // _BLOCK)
    asked = items.select(F.pmod("item", F.lit(max(blocks, 1))).alias("block"), "item", F.explode("keys").alias("key"))
    table = np.zeros(1 << _FILTER_BITS, bool)
    # The table has a fixed size: what it lets through in error is dropped when lists and queries are joined.
    table[[r["bit"] for r in asked.select(F.shiftrightunsigned("key", 64 - _FILTER_BITS).alias("bit")).distinct().collect()]] = True
    index = stage(_index(documents, table))
    heads, lists = index.where("key IS NULL"), index.where("key IS NOT NULL")
    totals = heads.select(F.size(F.filter("counts", lambda n: n > 0)).cast("long").alias("n"),
                          F.aggregate("counts", F.lit(0).cast("long"), lambda a, n: a + n).alias("l")).agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.coalesce(F.sum("l"), F.lit(0)).alias("l")).first()
    n_all, l_all = int(totals["n"]), max(int(totals["l"]), 1)
    asked = asked.groupBy("block", "key").agg(F.collect_list("item").alias("items"))
    used = lists.join(asked.select("key").distinct(), "key", "left_semi")
    frequencies = stage(used.groupBy("key").agg(F.sum(F.size("places")).alias("df")))
    postings = frequencies.agg(F.sum("df")).first()[0] or 0
    shard = F.pmod(F.xxhash64("slice"), F.lit(-(-postings // _SHARD) or 1)).alias("shard")
    weight = F.floor(1000 * F.log((2 * F.lit(n_all) + 2) / (2 * F.col("df") + 1))).alias("weight")
    weighed = asked.join(frequencies.select("key", weight), "key")
    terms = lists.join(weighed, "key").select(shard, "block", "slice", "key", "weight", "items", "ids", "places", "counts")
    every_block = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(blocks, 1) - 1).cast("long")))
    groups = terms.unionByName(heads.select(shard, every_block.alias("block"), "slice", "key", F.lit(None).cast("long").alias("weight"),
                                            F.lit(None).cast("array<long>").alias("items"), "ids", "places", "counts"))

    def search(table):
        is_head = pc.is_null(table["key"])
        heads, lists = table.filter(is_head).combine_chunks(), table.filter(pc.invert(is_head)).combine_chunks()
        out = [[], [], []]
        if lists.num_rows:
            flat = {c: pc.list_flatten(lists[c]).to_numpy().astype(np.int64) for c in ("places", "counts", "items")}
            sizes = pc.list_value_length(lists["places"]).to_numpy()
            of_slice, all_ids = heads["slice"].to_numpy(), pc.list_flatten(heads["ids"])
            in_slice = pc.list_value_length(heads["ids"]).to_numpy()
            offset = dict(zip(of_slice.tolist(), (np.cumsum(in_slice) - in_slice).tolist()))
            length = pc.list_flatten(heads["counts"]).to_numpy().astype(np.int64)
            document = flat["places"] + np.repeat([offset[s] for s in lists["slice"].to_pylist()], sizes)
            keys, at, term = np.unique(lists["key"].to_numpy(), return_index=True, return_inverse=True)
            m, tf = 50 + 50 * length * n_all // l_all, flat["counts"]
            adds = np.repeat(lists["weight"].to_numpy(), sizes) * (10**9 * tf // (1000 * tf + 20 * m[document]))
            index = PostingLists(np.repeat(term, sizes), document, adds, len(length))
            rank = pc.fill_null(all_ids, np.iinfo(np.int64).max).to_numpy()
            own = pc.list_value_length(lists["items"]).to_numpy()
            of_item = np.concatenate([flat["items"][a:a + n] for a, n in zip((np.cumsum(own) - own)[at], own[at])])
            of_term = np.repeat(np.arange(len(keys)), own[at])
            order = np.argsort(of_item, kind="stable")
            edges = np.append(np.flatnonzero(np.diff(of_item[order], prepend=-1)), len(order))
            for a, b in zip(edges[:-1], edges[1:]):
                found, scores = best_documents(index, of_term[order[a:b]], rank, k)
                out[0].append(np.full(len(found), of_item[order[a]]))
                out[1].append(found)
                out[2].append(scores)
        if not out[0]:
            return pa.table({c: pa.array([], pa.int64()) for c in ("item", "doc_id", "score")})
        items, found, scores = (np.concatenate(x) for x in out)
        return pa.table({"item": items, "doc_id": all_ids.take(pa.array(found)), "score": scores})

    best = groups.groupBy("shard", "block").applyInArrow(search, "item long, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.join(items.select("item", "item_id"), "item").select("item_id", "rank", "doc_id", "score")

"""Approximate nearest neighbours: a hierarchical navigable small-world graph per shard.

Vectors are dealt to shards of bounded size.  Each shard's graph is a few flat
arrays in one row: layers of ever fewer vectors, and the neighbours of each on
every layer.  A query walks down the layers of every shard, and the shards'
best results are merged.
"""

from __future__ import annotations

import io
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.storage import stage

WIDTH = 24
_CANDIDATES = 48
_FANOUT = 16
_ROWS = 512
_BLOCK_QUERIES = 8192


def _pack(**arrays: np.ndarray) -> bytes:
    out = io.BytesIO()
    np.savez(out, **arrays)
    return out.getvalue()


def _neighbours(x: np.ndarray) -> np.ndarray:
    """Up to 2 * WIDTH neighbours of each unit vector (-1 fills up): near ones in different directions, and back links."""
    n = len(x)
    out = np.full((n, 2 * WIDTH), -1, np.int32)
    if n < 2:
        return out
    take = min(_CANDIDATES, n - 1)
    forward = np.full((n, WIDTH), -1, np.int32)
    for a in range(0, n, _ROWS):
        near = x[a:a + _ROWS] @ x.T
        rows = np.arange(len(near))
        near[rows, rows + a] = -np.inf
        found = np.argpartition(-near, take - 1, axis=1)[:, :take]
        found = np.take_along_axis(found, np.argsort(-np.take_along_axis(near, found, 1), axis=1), 1)
        score = np.take_along_axis(near, found, 1)
        among = np.matmul(x[found], x[found].transpose(0, 2, 1))
        kept = np.zeros(found.shape, bool)
        for j in range(take):  # kept if closer to the vector than to each neighbour kept before
            hidden = (kept[:, :j] & (among[:, j, :j] > score[:, j, None])).any(axis=1)
            kept[:, j] = ~hidden & (kept.sum(axis=1) < WIDTH)
        order = np.argsort(~kept, axis=1, kind="stable")[:, :WIDTH]  # then the nearest of the others
        forward[a:a + len(near), :order.shape[1]] = np.take_along_axis(found, order, 1)
    out[:, :WIDTH] = forward
    source, slot = np.nonzero(forward >= 0)
    target = forward[source, slot]
    order = np.lexsort((slot, target))  # each vector's closest followers first
    source, target = source[order], target[order]
    place = np.arange(len(target)) - np.searchsorted(target, target)
    fits = place < WIDTH
    out[target[fits], WIDTH + place[fits]] = source[fits]
    return out


def build_graph(ids: np.ndarray, vectors: np.ndarray, seed: int = 3) -> bytes:
    """The graph of one shard.  Equal vectors are one node that lists its ids in order."""
    order = np.lexsort((*vectors.T, ids))
    ids, vectors = ids[order], vectors[order]
    first = np.append(True, ids[1:] != ids[:-1])  # one vector an id
    ids, vectors = ids[first], vectors[first]
    nodes, node_of = np.unique(vectors, axis=0, return_inverse=True)
    by_node = np.lexsort((ids, node_of.ravel()))
    starts = np.searchsorted(node_of.ravel()[by_node], np.arange(len(nodes) + 1))
    unit = (nodes / np.linalg.norm(nodes, axis=1, keepdims=True)).astype(np.float32)
    shuffled = np.random.default_rng(seed).permutation(len(nodes)).astype(np.int32)
    layers = {}
    for level in range(max(1, math.ceil(math.log(max(len(nodes), 2), _FANOUT)))):
        # A layer's nodes are the first of the shuffled ones; every node is on layer 0.
        members = shuffled[:max(1, len(nodes) // _FANOUT ** level)] if level else np.arange(len(nodes), dtype=np.int32)
        links = _neighbours(unit[members])
        layer = np.full((len(nodes), links.shape[1]), -1, np.int32) if level == 0 else None
        links = np.where(links >= 0, members[links], -1).astype(np.int32)
        if level == 0:
            layer[members] = links
            layers["links0"] = layer
        else:
            by_id = np.argsort(members)
            layers[f"members{level}"], layers[f"links{level}"] = members[by_id], links[by_id]
    return _pack(ids=ids[by_node], starts=starts, vectors=nodes, entry=shuffled[:1], **layers)


def search_graph(graph: bytes, query_ids: np.ndarray, queries: np.ndarray, k: int, width: int) -> pd.DataFrame:
    """The ``k`` nearest that a walk with ``width`` open candidates finds for each query, with exact cosines."""
    g = np.load(io.BytesIO(graph))
    ids, starts, nodes, bottom = g["ids"], g["starts"], g["vectors"], g["links0"]
    unit = (nodes / np.linalg.norm(nodes, axis=1, keepdims=True)).astype(np.float32)
    q = (queries / np.linalg.norm(queries, axis=1, keepdims=True)).astype(np.float32)
    rows = np.arange(len(q))

    def near(chosen: np.ndarray) -> np.ndarray:
        return np.where(chosen >= 0, np.matmul(unit[chosen], q[:, :, None])[..., 0], -np.inf)

    at = np.repeat(g["entry"], len(q))
    best = near(at[:, None])[:, 0]
    for level in range(sum(name.startswith("members") for name in g.files), 0, -1):
        members, links = g[f"members{level}"], g[f"links{level}"]
        while True:
            around = links[np.searchsorted(members, at)]
            score = near(around)
            top = score.argmax(axis=1)
            better = score[rows, top] > best
            if not better.any():
                break
            at = np.where(better, around[rows, top], at)
            best = np.maximum(best, score[rows, top])

    width = min(width, len(nodes))
    beam, score = np.full((len(q), width), -1, np.int32), np.full((len(q), width), -np.inf, np.float32)
    beam[:, 0], score[:, 0] = at, best
    done = np.zeros(beam.shape, bool)
    seen = np.zeros((len(q), len(nodes) + 1), bool)  # the last column stands for -1
    seen[:, -1] = True
    seen[rows, at] = True
    while True:
        waiting = np.where(done | (beam < 0), -np.inf, score)
        top = waiting.argmax(axis=1)
        if not np.isfinite(waiting[rows, top]).any():
            break
        around = np.where(np.isfinite(waiting[rows, top])[:, None], bottom[beam[rows, top]], -1)
        done[rows, top] = True
        around = np.where(np.take_along_axis(seen, around, 1), -1, around)
        np.put_along_axis(seen, around, True, 1)
        # A node linked in both directions is listed twice; keep one.
        around = np.sort(around, axis=1)
        around[:, 1:][around[:, 1:] == around[:, :-1]] = -1
        all_nodes, all_scores = np.hstack([beam, around]), np.hstack([score, near(around)])
        keep = np.argpartition(-all_scores, width - 1, axis=1)[:, :width]
        beam, score = np.take_along_axis(all_nodes, keep, 1), np.take_along_axis(all_scores, keep, 1)
        done = np.take_along_axis(np.hstack([done, np.zeros(around.shape, bool)]), keep, 1)

    # The query's own row may be among them, and single precision may have misplaced close ones.
    closest = np.take_along_axis(beam, np.argsort(-score, axis=1)[:, :k + 8], 1)
    query, place = np.nonzero(closest >= 0)
    node = closest[query, place]
    cosine = (nodes[node] * queries[query]).sum(axis=1) / np.sqrt((nodes[node] ** 2).sum(axis=1) * (queries[query] ** 2).sum(axis=1))
    held = np.minimum(np.diff(starts)[node], k + 1)
    row = np.repeat(np.arange(len(node)), held)
    own = ids[starts[node][row] + np.arange(len(row)) - (np.cumsum(held) - held)[row]]
    found = pd.DataFrame({"query_id": query_ids[query[row]], "vec_id": own, "score": cosine[row]})
    found = found[found["query_id"] != found["vec_id"]].sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
    return found.groupby("query_id").head(k)


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """vec_id, embedding (doubles) and its length, without vectors that are null, zero or hold null or non-finite numbers."""
    v = F.col("embedding")
    finite = F.forall(v, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return (embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), v.cast("array<double>").alias("embedding"))
            .where(v.isNotNull() & F.col("vec_id").isNotNull()).where(finite & F.exists(v, lambda x: x != 0))
            .withColumn("size", F.size("embedding")))


def _meetings(asked: DataFrame, graphs: DataFrame, shards: int, expected: float, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """The ``expected`` number of queries in blocks, and every shard's graph once for each block.

    A graph is some megabytes; so are the queries of a block.
    """
    blocks = max(1, math.ceil(expected / _BLOCK_QUERIES))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<long>"))
    queries = asked.select(F.size("embedding").alias("size"), F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"),
                           "vec_id", "embedding", every(shards).alias("shard"))
    # Searching takes far longer than the bytes suggest, so the tasks are many and small.
    parts = 2 * shards * blocks
    return queries.repartition(parts, *keys), graphs.withColumn("block", every(blocks)).repartition(parts, *keys)


def nearest(embeddings: DataFrame, query_every: int = 50, k: int = 5, shard_rows: int = 8192, width: int = 128) -> DataFrame:
    """The ``k`` nearest others, by cosine, of every vector whose vec_id is divisible by ``query_every``.

    query_id, rank (from 1), vec_id, score; equal scores go by vec_id.  Rows
    with one vec_id count as one, with their smallest vector.  Vectors of
    different length are never compared.
    """
    vectors = stage(usable_vectors(embeddings))
    shards = max(1, math.ceil(vectors.count() / shard_rows))
    dealt = vectors.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)))

    def build(key, rows: pd.DataFrame) -> pd.DataFrame:
        graph = build_graph(rows["vec_id"].to_numpy(), np.stack(rows["embedding"].to_numpy()))
        return pd.DataFrame({"size": [key[0]], "shard": [key[1]], "graph": [graph]})

    graphs = stage(dealt.groupBy("size", "shard").applyInPandas(build, "size int, shard long, graph binary"), "none")

    asked = vectors.where(F.col("vec_id") % query_every == 0).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    keys = ["size", "shard", "block"]
    queries, met = _meetings(asked, graphs, shards, shards * shard_rows / query_every, keys)

    def search(queries: pd.DataFrame, graph: pd.DataFrame) -> pd.DataFrame:
        parts = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []})]
        if len(graph):
            for a in range(0, len(queries), _ROWS):
                some = queries[a:a + _ROWS]
                parts.append(search_graph(graph["graph"][0], some["vec_id"].to_numpy(), np.stack(some["embedding"].to_numpy()), k, width))
        return pd.concat(parts[1:] or parts)

    found = queries.groupBy(*keys).cogroup(met.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

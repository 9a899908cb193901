"""Context-tree weighting of bytes over running text, beside a smoothed word model as its measure.

The model predicts the bytes of each lower-cased text, with single blanks
between its words, and the end.  A byte is eight yes-no choices.  For each
choice, the tree holds how often it went either way after the last 0, 1, ...
``depth`` bytes, whatever words they belong to; each node mixes its own
Krichevsky-Trofimov estimate with those of the longer contexts below it.

The tree grows with the corpus, so it is never in one place.  Contexts with the
same last ``_CUT`` bytes form a branch.  Branches are dealt to buckets, whose
number follows the corpus; each is counted and weighted once, stored, and looked
up from there.  Only the nodes above the branches, with fewer bytes of context,
are gathered.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.storage import stage
from reelhouse.llm.text import byte_hashes, mix, slices, words

DEEPEST = 6  # with the byte that follows and the choices within it, a context fills one 64-bit number
_CUT = 3
_GROUP = 32 << 20  # bytes of text that share one table of scores
_GAP = bytes(DEEPEST + 1)
_LN2 = np.log(2)


def spelled(texts: pa.Array, depth: int = DEEPEST) -> tuple[np.ndarray, np.ndarray]:
    """Context and byte, as one number, for each byte and the end of each text; and how many each text has.

    The last byte before is the highest of the context, so that longer contexts sort below shorter ones.
    """
    plain = [b" ".join((t or b"").lower().split()) for t in texts.cast(pa.binary()).to_pylist()]
    data = _GAP.join([b"", *plain, b""])
    sizes = np.array([len(t) + 1 for t in plain], np.int64)
    windows = np.ndarray(len(data) - DEEPEST - 1, "<u8", data, strides=(1,)) if plain else np.zeros(0, np.uint64)
    real = np.ones(len(windows), bool)
    gaps = np.cumsum(sizes + DEEPEST) - DEEPEST
    real[(gaps[:, None] + np.arange(DEEPEST)).ravel()] = False
    windows = windows[real]
    context = windows << np.uint64(8) >> np.uint64(64 - 8 * depth)
    return (context << np.uint64(8) | windows >> np.uint64(56)).view(np.int64), sizes


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys and the sum of each one's counts."""
    order = np.argsort(keys)
    keys = keys[order]
    first = _runs(keys)
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts


def _runs(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    return np.flatnonzero(np.append(True, values[1:] != values[:-1])) if len(values) else np.zeros(0, np.int64)


def _squeezed(values: np.ndarray) -> bytes:
    """Numbers as their first bytes, then their second ones and so on, compressed."""
    planes = values.view(np.uint8).reshape(len(values), values.itemsize).T
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _restored(data: bytes, kind: type) -> np.ndarray:
    n, size = int.from_bytes(data[:8], "little"), np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data[8:], decompressed_size=n * size, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(size, n).T).view(kind).ravel()


def _packed(ascending: np.ndarray) -> bytes:
    """Ascending numbers as steps, which compress well."""
    return _squeezed(np.diff(ascending, prepend=0))


def _unpacked(data: bytes) -> np.ndarray:
    return np.cumsum(_restored(data, np.int64))


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """ln gamma(x) for x >= 0.5, by Stirling's series at x + 8."""
    y = x + 8
    series = (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y ** 3) + 1 / (1260 * y ** 5)
    steps = x.copy()
    for k in range(1, 8):
        steps *= x + k
    return series - np.log(steps)


_HALVES, _WHOLES = _log_gamma(np.arange(4096) + 0.5), _log_gamma(np.arange(4096) + 1.0)


def _estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """ln of the Krichevsky-Trofimov chance of so many zeros and ones."""
    both = zeros + ones
    own = _HALVES[np.minimum(zeros, 4095)] + _HALVES[np.minimum(ones, 4095)] - np.log(np.pi) - _WHOLES[np.minimum(both, 4095)]
    large = np.flatnonzero(both > 4095)
    own[large] = _log_gamma(zeros[large] + 0.5) + _log_gamma(ones[large] + 0.5) - np.log(np.pi) - _log_gamma(both[large] + 1.0)
    return own


class _Levels:
    """Nodes of one tree or branch from depth ``top`` to ``bottom``, each level sorted, with weights from below.

    A node is the bits of the byte chosen so far, after a leading 1, and then the context.
    """

    def __init__(self, nodes: np.ndarray, zeros: np.ndarray, ones: np.ndarray, top: int, bottom: int, below: np.ndarray | None = None):
        self.levels = []
        for depth in range(bottom, top - 1, -1):
            own = _estimate(zeros, ones)
            weighted = own if below is None else np.logaddexp(own, below) - _LN2
            stay = np.exp(own - _LN2 - weighted) if below is not None else np.ones(len(own))
            first = _runs(nodes >> 8)
            parent = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(nodes))))
            self.levels.append((stay, (ones + 0.5) / (zeros + ones + 1), parent))
            # What the level above the top gets from this tree.
            nodes, zeros, ones, below = nodes[first] >> 8, *(np.add.reduceat(x, first) for x in (zeros, ones, weighted))
        self.above = nodes, zeros, ones, below

    def mixed(self, known: np.ndarray, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For the nodes at the bottom: the chance of a 1 mixed so far, and the weight left for longer contexts."""
        for stay, chance, parent in reversed(self.levels):
            known, rest = known[parent], rest[parent]
            known, rest = known + rest * stay * chance, rest * (1 - stay)
        return known, rest


def _branches(keys: np.ndarray, counts: np.ndarray, depth: int):
    """For each of the eight choices: the levels of the branches, each key's node at the bottom, and each key's bit."""
    for k in range(8):
        byte = keys & 255
        nodes = (1 << k | byte >> (8 - k)) << 8 * depth | keys >> 8
        order = np.argsort(nodes)
        first, bit = _runs(nodes[order]), keys >> (7 - k) & 1
        place = np.empty(len(keys), np.int64)
        place[order] = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(keys))))
        zeros, ones = (np.add.reduceat((counts * (bit == b))[order], first) for b in (0, 1))
        yield _Levels(nodes[order][first], zeros, ones, _CUT, depth), place, bit


def _grams(texts: DataFrame, depth: int, buckets: int) -> DataFrame:
    """part, bucket, keys and counts: what follows what in each part's texts; held-out ones count 0 times."""

    def count(batches):
        held, part = [], None
        for batch in slices(batches, max_bytes=4 << 20):
            own = batch.column("part")
            for value in own.unique().to_pylist():
                some = batch.filter(pa.compute.equal(own, value))
                if held and value != part:
                    yield rows(part, held)
                    held = []
                keys, sizes = spelled(some.column("text"), depth)
                counted = np.repeat(~some.column("held_out").fill_null(True).to_numpy(zero_copy_only=False), sizes)
                trained, rest = np.sort(keys[counted]), np.sort(keys[~counted])
                first, rest = _runs(trained), rest[_runs(rest)]
                held.append((np.append(trained[first], rest),
                             np.append(np.diff(np.append(first, len(trained))), np.zeros(len(rest), np.int64))))
                part = value
        if held:
            yield rows(part, held)

    def rows(part, held):
        keys, counts = _summed(*(np.concatenate(x) for x in zip(*held)))
        bucket = (mix((keys >> 8 * (depth + 1 - _CUT)).view(np.uint64)) % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        keys, counts, bucket = keys[order], counts[order].astype(np.uint32), bucket[order]
        first = _runs(bucket)
        spans = list(zip(first, np.append(first[1:], len(keys))))
        return pa.RecordBatch.from_arrays(
            [pa.array([part] * len(first), pa.int64()), pa.array(bucket[first]),
             pa.array([_packed(keys[a:b]) for a, b in spans], pa.binary()), pa.array([_squeezed(counts[a:b]) for a, b in spans], pa.binary())],
            ["part", "bucket", "keys", "counts"])

    return texts.select("part", "held_out", "text").mapInArrow(count, "part long, bucket long, keys binary, counts binary")


def _byte_scores(grams: DataFrame, depth: int, buckets: int) -> DataFrame:
    """part, keys and scores: log10 of the chance of each byte after its context, for all that a part's texts hold."""

    def gather(table):
        parts = [_unpacked(x) for x in table["keys"].to_pylist()]
        counts = np.concatenate([_restored(x, np.uint32) for x in table["counts"].to_pylist()]).astype(np.int64)
        keys, counts = _summed(np.concatenate(parts), counts)
        above = zip(*(levels.above for levels, _, _ in _branches(keys, counts, depth)))
        return pa.table({
            "keys": [_packed(keys)], "counts": [_squeezed(counts)], "parts": [table["part"].to_pylist()],
            "places": [[_packed(np.searchsorted(keys, own)) for own in parts]],
            **{name: [np.concatenate(x)] for name, x in zip(("node", "zeros", "ones", "below"), above)}})

    # One row a bucket: its tree, where each part's keys are in it, and what the levels above need to know.
    trees = stage(grams.repartition(buckets, "bucket").groupBy("bucket").applyInArrow(
        gather, "keys binary, counts binary, parts array<long>, places array<binary>, "
                "node array<long>, zeros array<long>, ones array<long>, below array<double>"))
    # At most the contexts of two bytes, whatever the size of the corpus.
    top = (trees.select(F.inline(F.arrays_zip("node", "zeros", "ones", "below")))
           .groupBy("node").agg(*(F.sum(c).alias(c) for c in ("zeros", "ones", "below"))).toPandas().sort_values("node"))
    nodes, zeros, ones, below = (top[c].to_numpy() for c in ("node", "zeros", "ones", "below"))
    known, rest = _Levels(nodes, zeros, ones, 0, _CUT - 1, below).mixed(np.zeros(1), np.ones(1)) if len(top) else (below, below)

    def look_up(batches):
        for batch in batches:
            for tree in range(batch.num_rows):
                keys, counts, parts, places = (column[tree].as_py() for column in batch.columns)
                keys, total = _unpacked(keys), 0
                for levels, place, bit in _branches(keys, _restored(counts, np.int64), depth):
                    at = np.searchsorted(nodes, levels.above[0])
                    chance = levels.mixed(known[at], rest[at])[0][place]
                    total = total + np.log10(np.where(bit == 1, chance, 1 - chance))
                total = total.astype(np.float32)
                for part, own in zip(parts, map(_unpacked, places)):
                    yield pa.RecordBatch.from_pylist([{"part": part, "keys": _packed(keys[own]), "scores": _squeezed(total[own])}])

    return trees.select("keys", "counts", "parts", "places").mapInArrow(look_up, "part long, keys binary, scores binary")


def _training_counts(documents: DataFrame) -> DataFrame:
    """key and n of each word, summed over all training documents (those with ``held_out`` false)."""

    def count(batches):
        for batch in slices(batches):
            batch = batch.filter(pa.compute.invert(batch.column("held_out")))
            found = words(batch.column("text"), lower=True)
            n = np.bincount(found.codes, minlength=len(found.vocabulary))
            some = n > 0
            yield pa.RecordBatch.from_arrays([pa.array(byte_hashes(found.vocabulary).view(np.int64)[some]), pa.array(n[some])], ["key", "n"])

    return (documents.select("text", "held_out").mapInArrow(count, "key long, n long")
            .groupBy("key").agg(F.sum("n").alias("n")))


def _parts(documents: DataFrame) -> DataFrame:
    """``documents`` with a number for each row, and for each part of about ``_GROUP`` bytes of text."""

    def number(batches):
        from pyspark import TaskContext

        row = part = TaskContext.get().partitionId() << 33
        size = 0
        for batch in slices(batches, max_bytes=_GROUP // 4):
            if size >= _GROUP:
                part, size = row, 0
            size += batch.column("text").nbytes
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(row, row + batch.num_rows)), pa.array([part] * batch.num_rows, pa.int64()),
                                              *batch.columns], ["row", "part", *batch.schema.names])
            row += batch.num_rows

    return documents.mapInArrow(number, "row long, part long, doc_id long, text string, held_out boolean")


def language_scores(documents: DataFrame, held_out: str, common_words: int = 250_000, depth: int = DEEPEST) -> DataFrame:
    """Scores of every whole text by models learned from the rows where column ``held_out`` is false.

    doc_id, held_out, n_tokens (words and one end), n_known (tokens seen in
    training), train_tokens, base_score (smoothed word frequencies), score
    (context tree) and bits_per_byte of the tree's code.  Scores are log10
    probabilities of the lower-cased words and the end.  Counts of the
    ``common_words`` most frequent words travel with the tasks; the others are
    joined.  The tree predicts from up to ``depth`` bytes before, 3 to 6.  Null
    and empty texts have the end alone; repeated rows are scored one by one.
    """
    if not _CUT <= depth <= DEEPEST:
        raise ValueError(f"depth must be from {_CUT} to {DEEPEST}")
    source = stage(_parts(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.col(held_out).alias("held_out"))))
    seen = stage(_training_counts(source))
    ends, parts = source.agg(F.count_if(~F.col("held_out")), F.count_distinct("part")).first()
    totals = seen.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    n, v = totals["n"] + ends, totals["v"] + (ends > 0)
    floor = np.log10(n + 0.1 * (v + 1))
    # The lowest count that no more than common_words words reach.
    sizes = seen.groupBy(F.least("n", F.lit(100_000)).alias("n")).agg(F.count("*").alias("words")).toPandas().sort_values("n", ascending=False)
    fits = sizes["n"][sizes["words"].cumsum() <= common_words]
    least = int(fits.min()) if len(fits) else 1 << 62
    table = seen.where(F.col("n") >= least).select("key", "n").toPandas().sort_values("key")
    common, common_n = table["key"].to_numpy(np.int64), table["n"].to_numpy(np.int64)

    def score(texts, scored):
        keys = np.concatenate([np.zeros(0, np.int64), *(_unpacked(x) for x in scored["keys"].to_pylist())])
        order = np.argsort(keys)
        keys, chances = keys[order], np.concatenate([np.zeros(0, np.float32), *(_restored(x, np.float32) for x in scored["scores"].to_pylist())])[order]
        return pa.Table.from_batches([rows(batch, keys, chances) for batch in slices(texts.to_batches(), max_bytes=4 << 20)])

    def rows(batch, keys, chances):
        own, sizes = spelled(batch.column("text"), depth)
        # Keys looked up in order stay close together in memory.
        order, chance = np.argsort(own), np.empty(len(own))
        chance[order] = chances[np.searchsorted(keys, own[order])]
        tree_score = np.add.reduceat(chance, np.cumsum(sizes) - sizes)
        found = words(batch.column("text"), lower=True)
        docs, tokens = batch.num_rows, np.diff(found.starts)
        document = np.repeat(np.arange(docs), tokens)
        hashes = byte_hashes(found.vocabulary).view(np.int64)
        at = np.minimum(np.searchsorted(common, hashes), max(len(common) - 1, 0))
        is_common = common[at] == hashes if len(common) else np.zeros(len(hashes), bool)
        part = np.where(is_common, np.log10((common_n[at] if len(common) else 0) + 0.1) - floor, 0)
        here = is_common[found.codes]
        rare, times = np.unique(document[~here] * len(hashes) + found.codes[~here], return_counts=True)
        row = batch.column("row").to_numpy()
        none = np.zeros(len(rare))
        # One row a document, which counts its common words, and one for each of its other words.
        return pa.RecordBatch.from_arrays([
            pa.array(np.concatenate([row, row[rare // max(len(hashes), 1)]])),
            pa.concat_arrays([batch.column("doc_id"), pa.nulls(len(rare), pa.int64())]),
            pa.concat_arrays([batch.column("held_out"), pa.nulls(len(rare), pa.bool_())]),
            pa.array(np.concatenate([np.zeros(docs, np.int64), hashes[rare % max(len(hashes), 1)]])),
            pa.array(np.concatenate([np.zeros(docs, np.int64), times])),
            pa.array(np.concatenate([tokens + 1, none]).astype(np.int64)),
            pa.array(np.concatenate([np.bincount(document, here, docs) + (ends > 0), none]).astype(np.int64)),
            pa.array(np.concatenate([np.bincount(document, part[found.codes], docs) + np.log10(ends + 0.1) - floor, none])),
            pa.array(np.concatenate([tree_score, none])),
            pa.array(np.concatenate([sizes, none]).astype(np.int64)),
        ], ["row", "doc_id", "held_out", "key", "times", "n_tokens", "n_known", "base_score", "score", "n_bytes"])

    buckets = max(16, 2 * parts)
    scored = _byte_scores(_grams(source, depth, buckets), depth, buckets)
    counted = source.groupBy("part").cogroup(scored.groupBy("part")).applyInArrow(
        score, "row long, doc_id long, held_out boolean, key long, times long, n_tokens long, "
               "n_known long, base_score double, score double, n_bytes long")
    others = seen.where(F.col("n") < least).select("key", F.col("n").alias("_n"))
    times, n_word = F.col("times"), F.coalesce("_n", F.lit(0))
    return (counted.join(others, "key", "left").groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("held_out").alias("held_out"), F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("n_known") + F.when(n_word > 0, times).otherwise(0)).alias("n_known"),
        F.lit(int(n)).alias("train_tokens"),
        F.sum(F.col("base_score") + times * (F.log10(n_word + 0.1) - float(floor))).alias("base_score"),
        F.sum("score").alias("score"), F.sum("n_bytes").alias("_bytes"))
        .withColumn("bits_per_byte", -F.col("score") * float(np.log2(10)) / F.col("_bytes")).drop("row", "_bytes"))

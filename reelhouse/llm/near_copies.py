"""Near-duplicate documents: MinHash bands, sequential Bayesian pruning, and a check of survivors on whole texts.

Documents with the same shingles form one class, whatever their number.  Only
classes are compared.  A band bucket is searched in one pass over its
signatures, which gives out few pairs: first a spanning tree of its likely
links, then, once those are checked and joined, the other pairs that may link
two components.  This second search also has the smallest shingle hashes of
each text, which are the whole set of a short one.

A large bucket is dealt to blocks, so that no task holds or searches it whole.
The first search stays within blocks; each band deals its classes anew, which
joins the blocks of one family.  The second takes pairs of blocks, without those
that hold a single component.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.components import components
from reelhouse.llm.storage import stage
from reelhouse.llm.text import byte_hashes, mix, slices, words

HASHES = 192
_BATCH = 32
_PART = 1024
_LOWEST = 256
_BLOCK = 1024  # classes that are searched together


def _hash_family() -> tuple[np.ndarray, np.ndarray]:
    seeds = mix(np.arange(1, 2 * HASHES + 1, dtype=np.uint64))
    return seeds[:HASHES] | np.uint64(1), seeds[HASHES:]


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The distinct shingles of ``size`` lower-cased words of each text, as sorted 64-bit hashes.

    A text with fewer words has its whole sequence as one shingle; one without words has none.
    """
    found = words(texts, lower=True)
    hashes = byte_hashes(found.vocabulary)[found.codes]
    rolled = np.zeros(max(len(hashes) - size + 1, 0), np.uint64)
    for k in range(size):
        rolled = mix(rolled * np.uint64(31) + hashes[k:k + len(rolled)])
    sets = []
    for a, b in zip(found.starts[:-1].tolist(), found.starts[1:].tolist()):
        if b - a >= size:
            sets.append(np.unique(rolled[a:b - size + 1]))
        elif b > a:
            whole = np.uint64(b - a)
            for h in hashes[a:b]:
                whole = mix(np.array([whole]) * np.uint64(37) + h)[0]
            sets.append(np.array([whole]))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def set_key(shingles: np.ndarray) -> int:
    """A signed 64-bit number for a whole set."""
    both = np.array([shingles.sum(), np.bitwise_xor.reduce(shingles)], np.uint64)
    return int((mix(both[:1]) * np.uint64(3) + mix(both[1:])).view(np.int64)[0])


def signature(shingles: np.ndarray) -> np.ndarray:
    scale, shift = _FAMILY
    parts = [(shingles[i:i + _PART, None] * scale + shift).min(axis=0) for i in range(0, len(shingles), _PART)]
    return np.minimum.reduce(parts)


_FAMILY = _hash_family()


def band_rows(similarity: float, miss: float) -> int:
    """The most rows per band with which a pair at ``similarity`` shares no band at a chance of at most ``miss``."""
    fits = [r for r in range(1, 17) if (1 - similarity ** r) ** (HASHES // r) <= miss]
    return max(fits, default=1)


def least_matches(similarity: float, miss: float) -> list[int]:
    """After each batch of hashes, the fewest matches at which a pair may still reach ``similarity``.

    With a flat prior, the posterior chance that the similarity is reached after
    m matches in n is P(Binomial(n + 1, similarity) <= m); below ``miss`` the
    pair is dropped.  Signatures hold one byte a hash, so unequal minima agree
    once in 256 times.
    """
    p = similarity + (1 - similarity) / 256
    least = []
    for n in range(_BATCH, HASHES + 1, _BATCH):
        chance, m = 0.0, 0
        while m <= n:
            chance += math.comb(n + 1, m) * p ** m * (1 - p) ** (n + 1 - m)
            if chance >= miss:
                break
            m += 1
        least.append(m)
    return least


def _keyed(documents: DataFrame) -> DataFrame:
    """doc_id, text_hash and text.  The first two name a text even where a doc_id is null or used twice."""
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")


def _first_row() -> Column:
    """The row of a group with the smallest doc_id, null last, as (no_id, doc_id, text_hash)."""
    return F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash"))


def signatures(documents: DataFrame, shingle_words: int, rows: int) -> DataFrame:
    """doc_id, text_hash, n_shingles, kind (equal for equal sets; null for empty ones), signature and band keys."""
    bands = HASHES // rows

    def sign(batches):
        for batch in slices(batches):
            sets = shingle_sets(batch.column("text"), shingle_words)
            kinds = [set_key(s) if len(s) else None for s in sets]
            signs, keys, seen = [], [], {}
            for shingles, kind in zip(sets, kinds):
                if kind is not None and kind not in seen:
                    minima = signature(shingles)
                    key = np.arange(bands, dtype=np.uint64)
                    for column in minima[:bands * rows].reshape(bands, rows).T:
                        key = mix(key * np.uint64(31) + column)
                    seen[kind] = (mix(minima).astype(np.uint8).tobytes(), key.view(np.int64))
                sign_, key_ = seen.get(kind, (None, None))
                signs.append(sign_)
                keys.append(key_)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array([len(s) for s in sets], pa.int64()), pa.array(kinds, pa.int64()),
                 pa.array(signs, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                ["doc_id", "text_hash", "n_shingles", "kind", "signature", "bands"])

    return _keyed(documents).mapInArrow(
        sign, "doc_id long, text_hash long, n_shingles long, kind long, signature binary, bands array<long>")


def _likely(signs: np.ndarray, one: np.ndarray, least: list[int]) -> np.ndarray:
    """Matches of signature ``one`` with each of ``signs``, or -1 where a batch ruled the pair out."""
    matches = np.zeros(len(signs), np.int64)
    open_ = np.arange(len(signs))
    for k, fewest in enumerate(least):
        part = slice(k * _BATCH, (k + 1) * _BATCH)
        matches[open_] += (signs[open_, part] == one[part]).sum(axis=1)
        out = matches[open_] < fewest
        matches[open_[out]] = -1
        open_ = open_[~out]
    return matches


def lowest(shingles: np.ndarray) -> np.ndarray:
    """The smallest of the sorted shingle hashes, cut to 32 bits."""
    return (shingles[:_LOWEST] >> np.uint64(32)).astype(np.uint32)


def compare_lowest(one: np.ndarray, others: list[np.ndarray], percent: int, miss: float) -> np.ndarray:
    """For each of ``others``: 0 if it can't be a link of ``one``, 2 if it surely is, 1 if the whole texts must tell.

    Up to the largest hash that both lists cover, they show all hashes of both
    sets: a random sample of the union, or all of it if both lists are whole.
    """
    full = 1 << 32
    covered = np.array([x[-1] if len(x) == _LOWEST else full for x in others], np.int64)
    covered = np.minimum(covered, int(one[-1]) if len(one) == _LOWEST else full)
    sizes = np.array([len(x) for x in others])
    flat, of = np.concatenate(others), np.repeat(np.arange(len(others)), sizes)
    seen = flat <= covered[of]
    common = np.bincount(of[seen & np.isin(flat, one)], minlength=len(others))
    union = np.bincount(of[seen], minlength=len(others)) + np.searchsorted(one, covered, side="right") - common
    whole = covered == full
    # The normal bound is wider than the binomial one by the slack of a few hashes.
    share, sigmas = percent / 100, NormalDist().inv_cdf(1 - miss)
    fewest = share * union - sigmas * np.sqrt(share * (1 - share) * union) - 2
    may = np.where(whole, 100 * (common + 1) >= percent * (union - 1), common >= fewest)
    # One hash is allowed to be equal by chance.
    sure = whole & (100 * (common - 1) >= percent * (union + 1))
    return may.astype(np.int64) + sure


def _links_between(groups: np.ndarray, sides: np.ndarray, signs: np.ndarray, lows: list[np.ndarray], least: list[int], percent: int,
                   miss: float):
    """Pairs of places in one bucket that may link two groups; groups surely linked count as one from then on.

    If there are two sides, only pairs across them are compared.
    """
    groups, one_side = groups.copy(), (sides == sides[0]).all()
    for i in range(len(groups) - 1):
        later = i + 1 + np.flatnonzero((groups[i + 1:] != groups[i]) & (one_side | (sides[i + 1:] != sides[i])))
        later = later[_likely(signs[later], signs[i], least) >= 0]
        if not len(later):
            continue
        found = compare_lowest(lows[i], [lows[j] for j in later], percent, miss)
        for j in later[found == 2]:
            if groups[j] != groups[i]:
                yield i, j
                groups[groups == groups[j]] = groups[i]
        for j in later[found == 1]:
            if groups[j] != groups[i]:
                yield i, j


def _likeliest_links(signs: np.ndarray, least: list[int]):
    """Pairs of places in one bucket: a spanning forest of the likeliest links."""
    n = len(signs)
    best, source, outside = np.full(n, -1), np.zeros(n, np.int64), np.ones(n, bool)
    for _ in range(n):
        at = int(np.where(outside, best, -2).argmax())
        if best[at] >= 0:
            yield int(source[at]), at
        outside[at] = False
        rest = np.flatnonzero(outside)
        matches = _likely(signs[rest], signs[at], least)
        nearer = matches > best[rest]
        best[rest[nearer]], source[rest[nearer]] = matches[nearer], at


def in_blocks(buckets: DataFrame, most: int) -> DataFrame:
    """``buckets`` (band, kind, size and more) with those of more than ``most`` classes split at random."""
    block = F.pmod(F.xxhash64("band", "kind"), F.ceil(F.col("size") / most))
    return buckets.withColumn("band", F.when(F.col("size") > most, F.xxhash64("band", block)).otherwise(F.col("band"))).drop("size")


def block_pairs(buckets: DataFrame, most: int) -> DataFrame:
    """band, kind, component and side of ``buckets`` (band, kind, component, size), those of more than ``most`` classes as pairs of blocks.

    Any two classes of different components in one bucket meet once: on
    different sides, or in a bucket that has one side only.
    """
    small = buckets.where(F.col("size") <= most).select("band", "kind", "component", F.lit(0).alias("side"))
    large = buckets.where(F.col("size") > most).select("band", "kind", "component")
    sizes = large.groupBy("band", "component").agg(F.count("*").alias("_own"))
    others = sizes.where(F.col("_own") <= most).groupBy("band").agg(F.sum("_own").alias("_others"))
    # A large component has blocks of its own; the others share some.
    alone = F.xxhash64("component", F.pmod(F.xxhash64("kind"), F.ceil(F.col("_own") / most)))
    shared = F.pmod(F.xxhash64("component"), F.ceil(F.col("_others") / most))
    dealt = (large.join(sizes, ["band", "component"]).join(others, "band", "left")
             .select("band", "kind", "component", F.when(F.col("_own") > most, alone).otherwise(shared).alias("block")))
    blocks = dealt.groupBy("band", "block").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    one, two = (blocks.select("band", *(F.col(c).alias(f"{c}_{k}") for c in ("block", "low", "high"))) for k in (1, 2))
    pairs = (one.join(two, "band").where("block_1 <= block_2 AND least(low_1, low_2) < greatest(high_1, high_2)")
             .select("band", "block_1", "block_2", F.xxhash64("band", "block_1", "block_2").alias("pair")))
    ends = pairs.select("band", F.col("block_1").alias("block"), "pair", F.lit(0).alias("side")).union(
        pairs.where("block_1 < block_2").select("band", "block_2", "pair", F.lit(1)))
    return small.union(dealt.join(ends, ["band", "block"]).select("pair", "kind", "component", "side"))


def _candidates(buckets: DataFrame, pairs_of) -> DataFrame:
    """Distinct pairs (a < b) of kinds from buckets (band, kind, component, side, signature, lowest).

    ``pairs_of(components, sides, signatures, lowest)`` gives the pairs of places in one bucket.
    """

    def search(batches):
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            band = table["band"].to_numpy()
            last = int(np.searchsorted(band, band[-1])) if len(band) else 0  # its bucket may go on in the next batch
            yield found(table.slice(0, last))
            held = table.slice(last)
        if held is not None:
            yield found(held)

    def found(table):
        band, kind, component, side = (table[c].to_numpy() for c in ("band", "kind", "component", "side"))
        signs = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint8).reshape(-1, HASHES)
        lows = [np.frombuffer(x or b"", np.uint32) for x in table["lowest"].to_pylist()]
        pairs = set()
        edges = np.flatnonzero(np.diff(band)) + 1
        for a, b in zip([0, *edges], [*edges, len(band)]):
            if b - a > 1 and (component[a:b] != component[a]).any():
                for i, j in pairs_of(component[a:b], side[a:b], signs[a:b], lows[a:b]):
                    x, y = int(kind[a + i]), int(kind[a + j])
                    pairs.add((min(x, y), max(x, y)))
        rows = np.array(list(pairs), np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(rows[:, 0]), pa.array(rows[:, 1])], ["a", "b"])

    return (buckets.repartition("band").sortWithinPartitions("band", "kind")
            .mapInArrow(search, "a long, b long").distinct())


def _lowest_hashes(texts: DataFrame, shingle_words: int) -> DataFrame:
    def take(batches):
        for batch in slices(batches, max_bytes=4 << 20):
            low = [lowest(x).tobytes() for x in shingle_sets(batch.column("text"), shingle_words)]
            yield pa.RecordBatch.from_arrays([batch.column("kind"), pa.array(low, pa.binary())], ["kind", "lowest"])

    return texts.mapInArrow(take, "kind long, lowest binary")


def _confirmed(pairs: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The pairs whose whole texts have 100 * intersection >= percent * union."""

    def compare(batches):
        for whole in batches:
            for batch in slices([whole], "text_a", 16 << 20):
                left, right = (shingle_sets(batch.column(c), shingle_words) for c in ("text_a", "text_b"))
                common = np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(left, right)], np.int64)
                total = np.array([len(x) + len(y) for x, y in zip(left, right)], np.int64) - common
                linked = pa.array(100 * common >= percent * total)
                yield batch.select(["a", "b"]).filter(linked)

    first = texts.select(F.col("kind").alias("a"), F.col("text").alias("text_a"))
    second = texts.select(F.col("kind").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(first, "a").join(second, "b").select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def near_copies(documents: DataFrame, shingle_words: int = 5, percent: int = 80, miss: float = 1e-5) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest doc_id reachable by links) of every document, and more.

    Two documents are linked if their sets of shingles share at least
    ``percent`` % of all shingles in either.  ``miss`` is the chance that a
    pair exactly at that limit is overlooked by the bands, or by the posterior
    bounds; clearer pairs are all but never missed.  Null and empty texts link
    with nothing.  Rows with equal or null doc_id count as documents of their
    own; a group in which all are null has a null component_id.

    ``text_hash`` tells such rows apart, and ``is_first`` marks the texts without
    links and the one text of each group whose doc_id is smallest.
    """
    similarity = percent / 100
    rows, least = band_rows(similarity, miss), least_matches(similarity, miss)
    signed = stage(signatures(documents, shingle_words, rows))
    classes = (signed.where("kind IS NOT NULL").groupBy("kind")
               .agg(_first_row().alias("row"), F.first("signature").alias("signature"), F.first("bands").alias("bands")))
    classes = stage(classes)
    banded = classes.select("kind", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("_n")).where("_n > 1").select("band", F.col("_n").alias("size"))
    buckets = stage(banded.join(shared, "band").join(classes.drop("bands"), "kind"))

    members = buckets.select("kind", "row").distinct().select("kind", F.col("row.doc_id").alias("_id"), F.col("row.text_hash").alias("_hash"))
    same_row = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash"))
    # Rows that agree in both give their text once.
    texts = stage(_keyed(documents).join(members, same_row).select("kind", "text").dropDuplicates(["kind"]))

    own = in_blocks(buckets, _BLOCK).select("band", "kind", F.col("kind").alias("component"), F.lit(0).alias("side"), "signature", F.lit(None).cast("binary").alias("lowest"))
    likeliest = _candidates(own, lambda groups, sides, signs, lows: _likeliest_links(signs, least))
    links = stage(_confirmed(likeliest, texts, shingle_words, percent))
    joined = components(links).withColumnRenamed("node", "kind")
    grouped = stage(buckets.select("band", "kind", "size").join(joined, "kind", "left")
                    .select("band", "kind", "size", F.coalesce("component", "kind").alias("component")))
    parted = grouped.groupBy("band").agg(F.min("component").alias("_a"), F.max("component").alias("_b")).where("_a < _b").select("band")
    open_ = stage(grouped.join(parted, "band", "left_semi"))
    lows = _lowest_hashes(texts.join(open_.select("kind").distinct(), "kind", "left_semi"), shingle_words)
    described = block_pairs(open_, _BLOCK).join(classes.select("kind", "signature"), "kind").join(lows, "kind")
    between = _candidates(described, lambda groups, sides, signs, lows: _links_between(groups, sides, signs, lows, least, percent, miss))
    more = stage(_confirmed(between, texts, shingle_words, percent))
    if not more.isEmpty():
        joined = components(links.union(more)).withColumnRenamed("node", "kind")

    named = classes.select("kind", "row").join(joined, "kind", "left").withColumn("component", F.coalesce("component", "kind"))
    first = named.groupBy("component").agg(F.min("row").alias("first"))
    named = named.join(first, "component").select("kind", "first")
    is_first = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_hash") == F.col("first.text_hash"))
    # Texts without words have no class; each stands alone.
    alone = signed.where("kind IS NULL").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"), "text_hash", F.lit(True).alias("is_first"))
    return (signed.where("kind IS NOT NULL").join(named, "kind")
            .select("doc_id", "n_shingles", F.col("first.doc_id").alias("component_id"), "text_hash", is_first.alias("is_first")).unionByName(alone))


def first_of_each(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` with one row of each group of near copies: the one with the smallest doc_id.

    Null and empty texts are no copies of each other.  Rows that agree in doc_id
    and text are one document and stay once, whatever their other columns hold.
    """
    groups = near_copies(documents, shingle_words, percent)
    kept = groups.where("is_first").select("doc_id", "text_hash").distinct()
    # As one struct, the rows' own columns can't clash with these.
    rows = documents.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("hash"))
    same_row = F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("text_hash"))
    return rows.join(kept, same_row, "left_semi").dropDuplicates(["id", "hash"]).select("row.*")

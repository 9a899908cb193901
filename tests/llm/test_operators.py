"""Training-data operators against brute force, round trips and held-out accuracy, on small made-up rows."""

from __future__ import annotations

import functools
import math
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelhouse.llm import ans, near_copies as copies, repeats
from reelhouse.llm.context_tree import language_scores
from reelhouse.llm.lengths import length_histogram
from reelhouse.llm.mixing import mixed_documents
from reelhouse.llm.near_copies import compare_lowest, lowest, near_copies, shingle_sets
from reelhouse.llm.neighbours import _meetings, nearest
from reelhouse.llm.packing import packed_pieces, packed_sequences, plan_sequences
from reelhouse.llm.quality import fit_preferences, fit_quality, good_documents, quality_scores, text_features
from reelhouse.llm.rules import judged_documents
from reelhouse.llm.suffixes import PrefixHashes, sort_suffixes
from reelhouse.llm.token_files import read_token_files, write_token_files
from reelhouse.llm.tokens import default_path, tokenizer

SCHEMA = "doc_id long, text string, source string, kind string, length long"


def _texts() -> list[str | None]:
    """Made-up texts: random words, copies, near copies, shared passages, nulls, empties and one long word."""
    rng = np.random.default_rng(7)
    pool = ["".join(rng.choice(list("abcdeéß"), rng.integers(1, 9))) for _ in range(300)]
    plain = [" ".join(rng.choice(pool, rng.integers(1, 150))) for _ in range(40)]
    passage = " ".join(rng.choice(pool, 60))
    near = [plain[0].split(" ") for _ in range(6)]
    for k, words in enumerate(near):
        words[k % len(words)] = "changed"
    return [*plain, plain[3], plain[3], *[f"{p} {passage} {q}" for p, q in zip(plain[5:9], plain[9:13])],
            *[" ".join(w) for w in near], None, "", " \t\n", "x" * 5000, "again " * 300, "Hello, WORLD!! it's <|endoftext|>"]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", "clash", 1) for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(documents):
    return documents.where("false")


def test_words_encode_like_whole_texts():
    coder = tokenizer(default_path())
    texts = [t or "" for t in _texts()] + ["Ångström é DON'T", "<|ENDOFTEXT|> 12ab", "日本語 ok."]
    ids, at = coder.encode(pa.array(texts))
    expected = [e.ids for e in coder.whole.encode_batch(texts, add_special_tokens=False)]
    assert [ids[a:b].tolist() for a, b in zip(at[:-1], at[1:])] == expected


def test_packing_places_every_piece_once(documents, empty):
    pieces = packed_pieces(documents, capacity=64).toPandas().sort_values(["sequence_id", "offset"])
    assert set(pieces["doc_id"]) == set(range(len(_texts())))
    for _, own in pieces.groupby("sequence_id"):
        assert own["offset"].tolist() == (own["length"].cumsum() - own["length"]).tolist()
        assert own["length"].sum() <= 64
    assert pieces["sequence_id"].nunique() <= -(-pieces["length"].sum() // 64) + 2
    sequences = packed_sequences(documents, capacity=64).toPandas()
    assert sequences["length"].sum() == pieces["length"].sum()
    assert packed_pieces(empty).count() == 0


def test_two_pieces_replace_the_smallest():
    slots = plan_sequences({6: 1, 3: 1, 2: 2}, 10)  # 6 + 3 leaves 1; 6 + 2 + 2 leaves none
    assert slots.sequences == 2
    assert sorted(slots.length[slots.sequence == 0].tolist()) == [2, 6]


def test_length_histogram(spark, empty):
    lengths = [0, 3, 3, 5, 2000]
    rows = length_histogram(spark.createDataFrame([(n,) for n in lengths], "length long")).toPandas().set_index("length")
    for limit, row in rows.iterrows():
        assert row["documents_within"] == sum(n <= limit for n in lengths)
        assert row["tokens_within"] == sum(n for n in lengths if n <= limit)
        assert row["tokens_truncated"] == sum(min(n, limit) for n in lengths)
    assert length_histogram(empty.select("length")).count() == 0


def test_rules_by_hand(spark, empty):
    repeated = "a b c d e " * 3
    rows = judged_documents(spark.createDataFrame(
        [(1, repeated, "x"), (2, "one\ntwo\n one\none\n\n\nthree 4 5 6 7 8 9#", "x"), (3, None, None)],
        "doc_id long, text string, source string")).toPandas().set_index("doc_id")
    assert rows.loc[1, "n_repeat_words"] == 15 and rows.loc[1, "base_failed"]
    assert (rows.loc[2, ["n_words", "n_dup_lines", "n_symbols"]] == [11, 1, 1]).all()
    assert rows.loc[3, "n_words"] == 0 and not rows.loc[3, "kept"]
    assert judged_documents(empty).count() == 0


def test_near_copies_match_all_pairs(documents, empty):
    sets = [set(s.tolist()) for s in shingle_sets(pa.array(_texts()), 3)]
    parent = list(range(len(sets)))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                parent[max(root(i), root(j))] = min(root(i), root(j))
    found = near_copies(documents, 3, 85).toPandas().set_index("doc_id")["component_id"].to_dict()
    assert found == {i: root(i) for i in range(len(sets))}
    assert near_copies(empty).count() == 0


def test_near_copies_need_no_doc_ids(spark):
    """Made-up texts: two families of near copies and two single ones, with null and repeated doc_ids."""
    rng = np.random.default_rng(5)
    one, two, three, four = ([f"w{k}" for k in rng.integers(0, 9000, 200)] for _ in range(4))
    rows = [(None, one), (None, [*one, "more"]), (7, [*one, "other"]), (None, two), (None, [*two, "more"]),
            (7, three), (7, three), (None, four), (7, []), (None, [])]
    frame = spark.createDataFrame([(i, " ".join(t), n) for n, (i, t) in enumerate(rows)], "doc_id long, text string, text_hash int")
    found = {(r.text, r.component_id) for r in near_copies(frame, 3, 85).withColumnRenamed("text_hash", "hash")
             .join(frame.withColumn("hash", F.xxhash64("text")), "hash").collect()}
    assert found == {(" ".join(t), 7 if t and t[0] in (one[0], three[0]) else i) for i, t in rows}
    kept = copies.first_of_each(frame, 3, 85)
    assert kept.columns == frame.columns
    numbers = sorted(r.text_hash for r in kept.collect())
    assert numbers[0] == 2 and numbers[1] in (3, 4) and numbers[2] in (5, 6) and numbers[3:] == [7, 8, 9]


def _components(sets: list[np.ndarray], percent: int) -> list[int]:
    """The smallest place reachable from each set, by comparing all pairs."""
    lead = list(range(len(sets)))
    for i, x in enumerate(sets):
        for j in range(i):
            common = len(np.intersect1d(x, sets[j]))
            if 100 * common >= percent * (len(x) + len(sets[j]) - common):
                a, b = sorted((lead[i], lead[j]))
                lead = [a if k == b else k for k in lead]
    return lead


def test_large_buckets_are_searched_in_blocks(spark):
    rows = [(1, k, 0 if k < 150 else k // 2, 200) for k in range(200)] + [(2, k, k, 3) for k in range(3)]
    buckets = spark.createDataFrame(rows, "band long, kind long, component long, size long")
    assert copies.in_blocks(buckets, 20).groupBy("band").count().agg(F.max("count")).first()[0] < 50
    met = []
    for _, own in copies.block_pairs(buckets, 20).toPandas().groupby("band"):
        assert len(own) < 100
        both = own.merge(own, how="cross")
        both = both[(both["kind_x"] < both["kind_y"]) & (both["component_x"] != both["component_y"])]
        met += both[(both["side_x"] != both["side_y"]) | (own["side"].nunique() == 1)][["kind_x", "kind_y"]].itertuples(index=False, name=None)
    apart = [(a[1], b[1]) for a in rows for b in rows if a[0] == b[0] and a[1] < b[1] and a[2] != b[2]]
    assert sorted(met) == sorted(apart)


@pytest.mark.parametrize("block", [1024, 20])
def test_large_family_of_near_copies_matches_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(copies, "_BLOCK", block)
    rng = np.random.default_rng(3)
    texts = []
    for size in (90, 700):  # made-up originals, each with many differently edited copies
        original = [f"w{k}" for k in rng.integers(0, 5000, size)]
        for _ in range(150):
            copy = list(original)
            for at in rng.integers(0, size, rng.integers(0, size // 15)):
                copy[at] = f"edit{rng.integers(1000)}"
            texts.append(" ".join(copy))
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = near_copies(frame, 3, 85).toPandas().set_index("doc_id")["component_id"].sort_index().tolist()
    assert found == _components(shingle_sets(pa.array(texts), 3), 85)


def test_lowest_hashes_never_rule_out_a_link():
    rng = np.random.default_rng(4)
    for size in (5, 100, 256, 3000):
        base = rng.integers(0, 2**64, size, np.uint64)
        others = [np.unique(np.append(base[k:], rng.integers(0, 2**64, k, np.uint64))) for k in range(0, size // 3 + 1, max(size // 50, 1))]
        base = np.unique(base)
        verdicts = compare_lowest(lowest(base), [lowest(x) for x in others], 85, 1e-5)
        for other, verdict in zip(others, verdicts):
            common = len(np.intersect1d(base, other))
            linked = 100 * common >= 85 * (len(base) + len(other) - common)
            assert verdict != 0 if linked else verdict != 2


@pytest.mark.parametrize("group", [8192, 2])
def test_repeated_passages_match_brute_force(documents, empty, monkeypatch, group):
    monkeypatch.setattr(repeats, "_GROUP", group)  # 2: common anchors are dealt to several parts
    raw, seen = [(t or "").encode() for t in _texts()], {}
    for text in raw:
        for i in range(len(text) - 199):
            seen[text[i:i + 200]] = seen.get(text[i:i + 200], 0) + 1
    found = repeats.without_repeats(documents).toPandas().set_index("doc_id")
    assert len(found) == len(raw)
    for doc_id, text in enumerate(raw):
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 199):
            if seen[text[i:i + 200]] > 1:
                gone[i:i + 200] = True
        assert bytes(found.loc[doc_id, "kept"]) == np.frombuffer(text, np.uint8)[~gone].tobytes()
    assert repeats.without_repeats(empty).count() == 0
    assert repeats.cleaned_texts(documents).columns == documents.columns


def test_suffix_order():
    data = np.frombuffer(b"banana bandana banana" * 3, np.uint8)
    starts = np.arange(len(data) - 12)
    order = sort_suffixes(PrefixHashes(data), starts, np.zeros(len(starts), int), 12)
    windows = [bytes(data[s:s + 12]) for s in starts]
    assert [windows[k] for k in order] == sorted(windows)


def test_suffixes_of_many_variants_are_compared_a_few_times_each(monkeypatch):
    """Sorting a large group of slightly different texts takes few comparisons a suffix."""
    rng, compared, common = np.random.default_rng(4), [], PrefixHashes.common
    texts = np.tile(rng.integers(97, 123, 60).astype(np.uint8), (2000, 1))
    texts[np.arange(2000), rng.integers(0, 60, 2000)] = rng.integers(97, 123, 2000)
    monkeypatch.setattr(PrefixHashes, "common", lambda self, a, b, most: compared.append(len(a)) or common(self, a, b, most))
    order = sort_suffixes(PrefixHashes(texts.ravel()), np.arange(2000) * 60, np.zeros(2000, int), 60)
    assert order.tolist() == sorted(range(2000), key=lambda i: texts[i].tobytes())
    assert sum(compared) < 10 * 2000


def test_range_coder_round_trip():
    for n in (0, 1, 5000, 300_000):
        symbols = np.minimum(np.random.default_rng(n).zipf(1.3, n), 40_000)
        table = ans.FrequencyTable.from_counts(np.bincount(symbols, minlength=40_001))
        block = ans.encode(symbols, table)
        assert (ans.decode(block, table) == symbols).all()
        assert (ans.decode(block, table, n // 2, n // 2 + 99) == symbols[n // 2:n // 2 + 99]).all()
    with pytest.raises(ValueError):
        ans.decode(ans.Block(block.n, block.words[:-1] + b"?", block.states, block.places, block.every, block.crc32 ^ 1), table)


def test_token_files_round_trip(spark, documents, empty, scratch_dir):
    write_token_files(documents, f"{scratch_dir}/full", block_ids=500)
    found, start = read_token_files(spark, f"{scratch_dir}/full").orderBy("doc_id").toPandas(), 0
    coder = tokenizer(default_path()).whole
    for row, text in zip(found.itertuples(), _texts()):
        ids = np.array([*coder.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    write_token_files(empty, f"{scratch_dir}/none")
    assert read_token_files(spark, f"{scratch_dir}/none").count() == 0


def test_mix_meets_targets(spark, empty):
    rows = [(i, "w " * (1 + i % 9), f"s{i % 3}") for i in range(900)]
    mixed = mixed_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).toPandas()
    assert len(mixed) == 900 and mixed["copies"].between(0, 2).all()
    for _, own in mixed.groupby("source"):
        assert abs((own["size"] * own["copies"]).sum() - own["target"].iloc[0]) < 30
    assert mixed_documents(empty).count() == 0


def test_preferences_separate_held_out_texts():
    rng = np.random.default_rng(3)
    # Made-up good texts are plain words; made-up bad ones shout or repeat themselves.
    good = [" ".join(rng.choice(["alpha", "beta", "gamma", "delta", "one", "two"], 60)) + "." for _ in range(80)]
    bad = ["BUY!! NOW!! " * 20 if k % 2 else f"word{k} " * 50 for k in range(80)]
    features, labels = text_features(pa.array(good + bad)), np.repeat([True, False], 80)
    train = np.arange(160) % 4 > 0
    model = fit_preferences(features[train], labels[train])
    assert ((model.score(features[~train]) >= 0.3) == labels[~train]).mean() > 0.95
    assert np.isfinite(model.score(text_features(pa.array([None, ""])))).all()


def test_quality_is_learned_from_words_and_cut_by_all_labels(spark):
    """Made-up texts of one style; only the words tell them apart."""
    rng = np.random.default_rng(8)
    pools = [[f"{kind}{k}" for k in "abcdefghijklmnopqrst"] for kind in ("spam", "text")]
    rows = [(i, " ".join(rng.choice(pools[i % 3 > 0], 40)), 1) for i in range(600)]
    frame = spark.createDataFrame([*rows, (None, rows[1][1], 1), (601, None, 1), (602, "", 1), rows[0]], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(400)] + [(None, 1), (5, None), (4, 1)], "doc_id long, quality int")
    model = fit_quality(frame, labels, max_rows=150)
    scores = quality_scores(frame, model).toPandas()
    assert len(scores) == 604 and scores["score"].between(0, 1).all()
    held_out = scores[scores["doc_id"].between(400, 599)]
    assert ((held_out["score"] >= 0.3) == (held_out["doc_id"] % 3 > 0)).mean() > 0.95
    kept = good_documents(frame, model)
    assert kept.columns == frame.columns and kept.count() == (scores["score"] >= 0.3).sum()
    one_sided = fit_quality(frame, labels.where("quality = 1"))
    assert good_documents(frame, one_sided).count() == 604
    none = frame.where("false")
    assert quality_scores(none, fit_quality(none, labels)).count() == 0


def test_nearest_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(600, 16))
    vectors[7] = vectors[50]
    odd = [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [None] * 16)]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd
    found = nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), shard_rows=200).toPandas()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query, own in found.groupby("query_id"):
        near = unit @ unit[query]
        near[query] = -2
        hits += len(set(own["vec_id"]) & set(np.argsort(-near)[:5]))
    assert len(found) == 60 and hits >= 54
    assert found[(found["query_id"] == 50) & (found["rank"] == 1)]["vec_id"].item() == 7


def test_a_graph_travels_once_for_thousands_of_queries(spark):
    asked = spark.range(5000).select(F.col("id").alias("vec_id"), F.array(F.lit(1.0), F.lit(2.0)).alias("embedding"))
    graphs = spark.range(3).select(F.lit(2).alias("size"), F.col("id").alias("shard"), F.lit(b"graph").alias("graph"))
    queries, met = _meetings(asked, graphs, 3, 5000, ["size", "shard", "block"])
    assert met.count() == 3 and queries.count() == 15000
    assert queries.join(met, ["size", "shard", "block"]).count() == 15000


@pytest.mark.parametrize("common", [500_000, 3])
def test_language_scores(documents, empty, common):
    split = F.col("doc_id") % 5 == 0
    rows = language_scores(documents.withColumn("h", split), "h", common).toPandas().set_index("doc_id")
    tokens = [[w.encode() for w in (t or "").replace("\t", " ").replace("\n", " ").lower().split(" ") if w] + [b"\0"] for t in _texts()]
    seen: dict[bytes, int] = {}
    for i, own in enumerate(tokens):
        for w in own if i % 5 else ():
            seen[w] = seen.get(w, 0) + 1
    total = sum(seen.values())
    for i, own in enumerate(tokens):
        expected = sum(np.log10((seen.get(w, 0) + 0.1) / (total + 0.1 * (len(seen) + 1))) for w in own)
        assert rows.loc[i, "base_score"] == pytest.approx(expected)
        assert rows.loc[i, "n_known"] == sum(w in seen for w in own)
    assert (rows["score"] < 0).all()
    assert language_scores(empty.withColumn("h", split), "h").count() == 0


def _tree_score(text: str, trained: list[str], depth: int) -> float:
    """log10 of the chance of ``text`` and its end, straight from the definition of the weighted tree."""
    tallies: dict[tuple[bytes, int], list[int]] = {}

    def choices(value: str):
        data = bytes(depth) + " ".join(value.lower().split()).encode() + b"\0"
        for at in range(depth, len(data)):
            for k in range(8):
                yield data[at - depth:at], 1 << k | data[at] >> (8 - k), data[at] >> (7 - k) & 1

    for value in trained:
        for context, chosen, bit in choices(value):
            for n in range(depth + 1):
                tallies.setdefault((context[depth - n:], chosen), [0, 0])[bit] += 1
    children: dict[tuple[bytes, int], list[tuple[bytes, int]]] = {}
    for context, chosen in tallies:
        if context:
            children.setdefault((context[1:], chosen), []).append((context, chosen))

    def own(node):
        zeros, ones = tallies.get(node, (0, 0))
        return math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.log(math.pi) - math.lgamma(zeros + ones + 1)

    @functools.cache
    def weighted(node):
        if len(node[0]) == depth:
            return own(node)
        return np.logaddexp(own(node), sum(weighted(c) for c in children.get(node, ()))) - math.log(2)

    score = 0.0
    for context, chosen, bit in choices(text):
        chance, rest = 0.0, 1.0
        for n in range(depth + 1):
            node = context[depth - n:], chosen
            zeros, ones = tallies.get(node, (0, 0))
            stay = 1.0 if n == depth else math.exp(own(node) - math.log(2) - weighted(node))
            chance, rest = chance + rest * stay * (ones + 0.5) / (zeros + ones + 1), rest * (1 - stay)
        score += math.log10(chance if bit else 1 - chance)
    return score


@pytest.mark.parametrize("depth", [3, 6])
def test_language_scores_equal_a_plain_tree(spark, depth):
    # Made-up texts, with a repeated row, a null and an empty one.
    texts = ["the cat sat on the mat", "The cat sat on the  mat", "a cat ate", "a cat ate", None, "", "é ß the", "on the mat sat a cat", "zebra"]
    rows = [(i, t, i >= 6) for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, h boolean").repartition(3)
    found = language_scores(documents, "h", depth=depth).toPandas().set_index("doc_id")["score"]
    trained = [t or "" for t in texts[:6]]
    for i, text in enumerate(texts):
        assert found[i] == pytest.approx(_tree_score(text or "", trained, depth), rel=1e-5)


def test_language_scores_learn_word_order(spark):
    rng = np.random.default_rng(5)
    pool = ["".join(rng.choice(list("abcdefgh1q"), rng.integers(2, 6))) for _ in range(60)]
    follows = rng.integers(0, len(pool), (len(pool), 2))
    texts, at = [], 0
    for _ in range(300):  # made-up texts in which each word has two that may follow
        own = []
        for _ in range(100):
            at = follows[at, rng.integers(2)]
            own.append(pool[at])
        texts.append(own)
    rows = [(i, " ".join(t), i < 30) for i, t in enumerate(texts)]
    rows += [(1000 + i, " ".join(rng.permutation(t)), True) for i, t in enumerate(texts[:30])]
    found = language_scores(spark.createDataFrame(rows, "doc_id long, text string, h boolean"), "h").toPandas().set_index("doc_id")
    plain, shuffled = found.loc[range(30)], found.loc[range(1000, 1030)]
    assert (plain["score"] > plain["base_score"]).all()
    assert (plain["score"].to_numpy() > shuffled["score"].to_numpy()).all()

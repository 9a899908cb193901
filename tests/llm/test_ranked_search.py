"""Ranked search against scoring every document, on made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from reelhouse.llm import ranked_search as search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def plain(documents, queries, k):
    counts = [(i, Counter(terms(t))) for i, t in documents]
    n_all, l_all = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in queries:
        scored = []
        for doc, c in counts:
            m = 50 + 50 * c.total() * n_all // l_all
            score = sum(math.floor(1000 * math.log((2 * n_all + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                        for t in set(terms(text)) if c[t])
            if score > 0:
                scored.append((-score, math.inf if doc is None else doc, doc))
        out += [(item, r, doc, -score) for r, (score, _, doc) in enumerate(sorted(scored, key=lambda x: x[:2])[:k], 1)]
    return out


@pytest.mark.parametrize("few", [0, 1024])
def test_equals_scoring_every_document(spark, monkeypatch, few):
    """With ``few`` 0, every document that counts is reached by splitting intervals."""
    monkeypatch.setattr(search, "_FEW", few)
    monkeypatch.setattr(search, "_SHARD", 800)
    monkeypatch.setattr(search, "_BLOCK", 4)
    rng = random.Random(few)
    pool = [w for w in ("the of and Zoé été x1 7 ß K2 don ünï alpha beta gamma delta eps zeta eta").split()] + [f"w{i}" for i in range(60)]
    weights = [1 / (i + 1) for i in range(len(pool))]
    made = [" ".join(rng.choices(pool, weights, k=rng.randint(0, 60))) for _ in range(250)]
    documents = [*enumerate(made), (250, made[0]), (251, made[0].upper()), (0, made[0]), (None, made[1]), (252, None), (253, ""), (254, "don't; 7-x1!")]
    queries = [(i, rng.choice(made)[:40] + " unknown") for i in range(9)] + [(9, None), (10, "?!"), (10, "the THE w3"), (None, "alpha")]
    docs = spark.createDataFrame([(*d, 1) for d in documents], "doc_id long, text string, slice long").repartition(6)
    got = search.ranked_documents(docs, spark.createDataFrame(queries, "item_id long, text string"), 12).collect()
    assert Counter(map(tuple, got)) == Counter(plain(documents, queries, 12))


def test_largest_addition_of_every_range():
    rng = np.random.default_rng(1)
    terms = np.repeat([0, 1, 2], [1, 40, 23])
    documents = np.concatenate([[5], np.arange(40), np.arange(0, 46, 2)])
    lists = search.PostingLists(terms, documents, rng.integers(1, 30, 64), 50)
    for a, b in zip(lists.starts[:-1], lists.starts[1:]):
        for first in range(a, b + 1):
            for end in range(first, b + 1):
                at, most = (x[0] for x in lists.largest(np.array([first]), np.array([end])))
                assert most == max(lists.adds[first:end], default=0) and (first == end or (first <= at < end and lists.adds[at] == most))


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, item_id long, text string")
    some = spark.createDataFrame([(1, 1, "a b")], "doc_id long, item_id long, text string")
    for documents, queries in ((none, some), (some, none), (none, none)):
        assert search.ranked_documents(documents, queries).count() == 0

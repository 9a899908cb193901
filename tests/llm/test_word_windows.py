"""Repeated runs of words, against a plain count of every window."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from reelhouse.llm.word_windows import window_lengths, without_repeated_windows

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(texts, length):
    """n_words, n_removed and the words left of each text, by counting all windows."""
    split = [WORD.findall(t or "") for t in texts]
    seen = Counter(tuple(w[i:i + length]) for w in split for i in range(len(w) - length + 1))
    out = []
    for w in split:
        gone = {j for i in range(len(w) - length + 1) if seen[tuple(w[i:i + length])] > 1 for j in range(i, i + length)}
        out.append((len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)))
    return out


def made_up_texts(rng, length):
    """Invented texts: shared passages of about ``length`` words, one word said again and again, and odd cases."""
    vocabulary = ["a", "b", "C", "c", "ünd", "x.", "7"]
    passages = [[rng.choice(vocabulary) for _ in range(rng.randint(length - 2, 2 * length))] for _ in range(4)]
    texts = [None, "", " \t\n", "word", " ".join(["na"] * (3 * length)), " ".join(passages[0]), " ".join(passages[0])]
    for _ in range(40):
        words = [rng.choice(vocabulary) for _ in range(rng.randint(0, 3 * length))]
        for passage in rng.sample(passages, rng.randint(0, 2)):
            at = rng.randint(0, len(words))
            words[at:at] = passage
        texts.append(rng.choice([" ", "\n", "\x0b ", "  "]).join(words))
    return texts


@pytest.mark.parametrize("length", [1, 9, 35])
def test_equals_a_count_of_all_windows(spark, length):
    texts = made_up_texts(random.Random(length), length)
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(3, "word", "x")]  # a repeated row
    documents = spark.createDataFrame(rows, "doc_id long, text string, part string").repartition(5)
    got = sorted((r.doc_id, r.n_words, r.n_removed, r.kept) for r in without_repeated_windows(documents, length).collect())
    want = sorted((r[0], *p) for r, p in zip(rows, plain([r[1] for r in rows], length)))
    assert got == want


def test_a_text_does_not_run_into_the_next(spark):
    half = [f"w{i}" for i in range(20)]
    documents = spark.createDataFrame([(1, " ".join(half)), (2, " ".join(half[::-1])), (3, " ".join(half + half[::-1]))], "doc_id long, text string")
    assert {r.n_removed for r in without_repeated_windows(documents.coalesce(1), 35).collect()} == {0}


def test_empty_table(spark):
    assert without_repeated_windows(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_lengths_double():
    assert window_lengths(35) == [9, 18, 35]
    assert window_lengths(5) == [5]
    assert all(b <= 2 * a for a, b in zip(window_lengths(200), window_lengths(200)[1:]))

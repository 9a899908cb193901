"""All stages from documents to packed sequences, on made-up rows."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline as pipeline
from reelhouse.llm.mixing import repeated_to_targets
from reelhouse.llm.near_copies import first_of_each
from reelhouse.llm.packing import packed_sequences
from reelhouse.llm.tokens import default_path, tokenizer

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, places string, part long, _at int"


def _sentence(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(n)).capitalize() + "."


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up documents: prose, junk, copies, near copies, a shared passage, nulls, empties and a repeated row."""
    rng = random.Random(11)
    passage = _sentence(rng, 60)
    texts = [" ".join(_sentence(rng, rng.randint(5, 12)) for _ in range(rng.randint(3, 9))) for _ in range(60)]
    texts += [f"{t} {passage}" for t in texts[:3]] + [texts[5], texts[6].replace(".", ".", 1) + " More.", None, "", "  \n"]
    junk = ["$$$ ### " * rng.randint(5, 30) + "!!!" for _ in range(30)]
    rows = [(i, t, "en", f"s{i % 3}" if i % 9 else None, len(t or ""), "x", 1, 2) for i, t in enumerate(texts + junk)]
    path = str(tmp_path_factory.mktemp("pipeline"))
    spark.createDataFrame(rows + rows[10:11], SCHEMA).write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i < len(texts)), 0) for i in range(len(rows)) if i % 4]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path, len(texts), passage


def test_each_stage_acts_on_what_the_one_before_kept(spark, folder):
    path, good, passage = folder
    docs = spark.read.parquet(f"{path}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, apply in pipeline.STAGES[:-1]:
        docs = pipeline.stage(apply(spark, docs, path))
        assert docs.columns == columns, name
        counts.append(docs.count())
        if name == "quality classifier":
            assert sum(r.doc_id >= good for r in docs.collect()) <= 3 and counts[-1] >= 0.9 * good
        if name == "near copies":
            assert counts[-1] < counts[-2] and max(Counter(r.text for r in docs.collect() if r.text and r.text.strip()).values()) == 1
        if name == "repeated passages":
            assert not any(passage in (r.text or "") for r in docs.collect())
            assert all(r.n_chars == len(r.text or "") for r in docs.collect())
    packed = pipeline.run(spark, path).collect()
    assert packed and max(r.length for r in packed) <= 2048 and all(len(r.ids) == r.length for r in packed)


def test_sequences_hold_the_ids_of_their_documents(spark, folder):
    docs = spark.read.parquet(f"{folder[0]}/documents.parquet").repartition(4)
    rows = docs.select("doc_id", "text").collect()
    ids, at = tokenizer(default_path()).encode(pa.array([r.text for r in rows]))
    want = Counter((r.doc_id, tuple(ids[a:b].tolist())) for r, a, b in zip(rows, at[:-1], at[1:]))
    got = Counter()
    for sequence in packed_sequences(docs, capacity=2048).collect():
        values = np.array(sequence.ids)
        assert values[-1] == 0
        parts = np.split(values, np.flatnonzero(values == 0) + 1)[:-1]
        got.update((d, tuple(p[:-1].tolist())) for d, p in zip(sequence.doc_ids, parts, strict=True))
    assert got == want


def test_stages_take_empty_tables(spark, folder):
    none = spark.read.parquet(f"{folder[0]}/documents.parquet").where("false")
    for _, apply in pipeline.STAGES:
        assert apply(spark, none, folder[0]).count() == 0
    assert first_of_each(none, shingle_words=5, percent=80).columns == none.columns == repeated_to_targets(none).columns

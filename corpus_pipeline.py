"""From raw documents to packed training sequences.

Five stages, each over all that the one before it kept:

1. quality classifier: documents that it rejects go;
2. near copies: one document of each group stays;
3. repeated passages: texts lose what other texts also say;
4. mix: each source's documents are repeated, or left out, to meet its target;
5. packing: the tokens of what is left fill sequences of 2048.

``run(spark, data_dir)`` reads ``documents`` and ``labels`` there and returns
the sequences.  Every stage's result is stored before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.mixing import repeated_to_targets
from reelhouse.llm.near_copies import first_of_each
from reelhouse.llm.packing import packed_sequences
from reelhouse.llm.quality import fit_quality, good_documents
from reelhouse.llm.repeats import cleaned_texts
from reelhouse.llm.storage import stage


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, fitted on the labelled ones, doesn't reject."""
    labels = spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet")
    return good_documents(docs, fit_quality(docs, labels))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    return first_of_each(docs, shingle_words=5, percent=80)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without passages of 200 bytes that occur more than once; n_chars follows them."""
    cleaned = cleaned_texts(docs, length=200)
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn("n_chars", F.coalesce(F.length("text"), F.lit(0)).cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as its source's target asks."""
    return repeated_to_targets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sequences of at most 2048 tokens: sequence_id, doc_ids, ids and length."""
    return packed_sequences(docs, capacity=2048)


STAGES = [
    ("quality classifier", keep_good),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents`` in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for _, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir))
    return docs

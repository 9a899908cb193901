"""The operators applied to a folder of tables.  Each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.context_tree import language_scores
from reelhouse.llm.lengths import encoded_lengths, length_histogram
from reelhouse.llm.mixing import mixed_documents
from reelhouse.llm.near_copies import near_copies
from reelhouse.llm.neighbours import nearest
from reelhouse.llm.packing import packed_pieces
from reelhouse.llm.quality import fit_quality, quality_scores
from reelhouse.llm.ranked_search import ranked_documents
from reelhouse.llm.repeats import without_repeats
from reelhouse.llm.rules import judged_documents
from reelhouse.llm.storage import shared_folder
from reelhouse.llm.token_files import read_token_files, write_token_files
from reelhouse.llm.word_windows import without_repeated_windows


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _fold(parts: int) -> Column:
    """Whether a document is held out: its id as text has a CRC-32 divisible by ``parts``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == 0, F.lit(False))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of all documents in training sequences of 2048 tokens."""
    return packed_pieces(_table(spark, data_dir, "documents"), capacity=2048, end_id=0)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of all documents without passages of 200 bytes that occur more than once."""
    cleaned = without_repeats(_table(spark, data_dir, "documents"), length=200)
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule counts of all documents and whether each is kept."""
    return judged_documents(_table(spark, data_dir, "documents"))


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each context limit would hold of all documents."""
    return length_histogram(encoded_lengths(_table(spark, data_dir, "documents")))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents; a fifth of the labels is held out."""
    held_out = _fold(5)
    documents, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    model = fit_quality(documents, labels.where(~held_out), threshold=0.3)
    return quality_scores(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    groups = near_copies(_table(spark, data_dir, "documents"), shingle_words=3, percent=85)
    return groups.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def coded_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as entropy-coded token files in the shared folder, and read them back."""
    path = f"{shared_folder(spark)}/token_files/{uuid.uuid4().hex}"
    write_token_files(_table(spark, data_dir, "documents"), path, end_id=2)
    return read_token_files(spark, path)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of all sources takes from each document."""
    mixed = mixed_documents(_table(spark, data_dir, "documents"), weights=(3, 1, 2), share=1.5, most=2.0)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth."""
    return nearest(_table(spark, data_dir, "embeddings"), query_every=50, k=5)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of all documents; a tenth is held out from training."""
    return language_scores(_table(spark, data_dir, "documents").withColumn("_held_out", _fold(10)), "_held_out")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty documents that match each benchmark item best."""
    return ranked_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), k=50)


def repeated_word_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of all documents without runs of 35 words that occur more than once."""
    cleaned = without_repeated_windows(_table(spark, data_dir, "documents"), length=35)
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))

"""Parsing delivered CSV files into raw catalog records.

A delivery is one row holding a whole file.  The CSV dialect: comma
separator, ``"`` quoting with doubled quotes inside, quoted fields may span
lines, LF or CRLF line ends, an optional byte-order mark, a header line that
is skipped (columns are taken by position).  An unquoted empty field is NULL
and a quoted empty field is ``''``.

Splitting a file into records needs a quote-aware scan, which no built-in
expression does, so each file is tokenized by Python's ``csv`` module inside
``mapInPandas``: files are spread over tasks and each task streams its files
record by record.  Everything after tokenizing (field-count check, integer
validation, typing, quarantine) is done by Spark expressions.
"""

from __future__ import annotations

import csv
import io
import re
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.cleaning import INTEGER_PATTERN
from reelhouse.operators.spread import spread
from reelhouse.schema import RAW_COLUMNS, RAW_SCHEMA

TOKENIZED_SCHEMA = "file_name string, record_number long, field_count int, fields array<string>"
BOM = "﻿"
#: Output rows per yielded batch, to bound worker memory on large files.
ROWS_PER_BATCH = 4096

csv.field_size_limit(sys.maxsize)
_LONE_CR = re.compile("\r(?!\n)")


def tokenize_body(body: str) -> Iterator[list[str | None]]:
    """Records of one CSV file after its header; blank lines are skipped.

    Only LF and CRLF end a line.  The ``csv`` module would also end one at a
    carriage return on its own, so a character that the file lacks stands in
    for those while it is read.
    """
    if body.startswith(BOM):
        body = body[1:]
    stand_in = None
    if _LONE_CR.search(body):
        stand_in = next(c for c in map(chr, range(0xE000, sys.maxunicode)) if c not in body)
        body = _LONE_CR.sub(stand_in, body)
    reader = csv.reader(io.StringIO(body, newline=""), quoting=csv.QUOTE_NOTNULL)
    for i, record in enumerate(reader):
        if i == 0 or not record:
            continue
        yield [v and v.replace(stand_in, "\r") for v in record] if stand_in else record


def _tokenize_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for files in batches:
        rows: list[tuple] = []
        for name, body in zip(files["file_name"], files["body"]):
            if body is None:
                continue
            for n, record in enumerate(tokenize_body(body), start=1):
                rows.append((name, n, len(record), record))
                if len(rows) >= ROWS_PER_BATCH:
                    yield pd.DataFrame(rows, columns=["file_name", "record_number", "field_count", "fields"])
                    rows = []
        if rows:
            yield pd.DataFrame(rows, columns=["file_name", "record_number", "field_count", "fields"])


def tokenize_files(files: DataFrame) -> DataFrame:
    """One row per CSV record of every file: file_name, record_number, field_count, fields."""
    return spread(files.select("file_name", "body"), "file_name").mapInPandas(_tokenize_batches, TOKENIZED_SCHEMA)


def with_record_check(tokens: DataFrame) -> DataFrame:
    """Add ``reason``: NULL for a good record, else why it is bad."""
    year = F.col("fields")[7]
    bad_year = (year.isNotNull() & (year != "")
                & ~(year.rlike(INTEGER_PATTERN) & year.try_cast("int").isNotNull()))
    reason = (F.when(F.col("field_count") != len(RAW_COLUMNS),
                     F.concat(F.lit("expected 12 fields, found "), F.col("field_count").cast("string")))
              .when(bad_year, F.lit("release_year is not an integer")))
    return tokens.withColumn("reason", reason)


def good_records(checked: DataFrame, *more: str) -> DataFrame:
    """Good records in the raw schema plus ``file_name`` (and ``more``); text kept exactly, padding included."""
    cols = []
    for i, field in enumerate(RAW_SCHEMA.fields):
        value = F.col("fields")[i]
        if field.name == "release_year":
            value = F.when(value != "", value.try_cast("int"))
        cols.append(value.cast(field.dataType).alias(field.name))
    return checked.where(F.col("reason").isNull()).select(*cols, "file_name", *more)


def bad_records(checked: DataFrame) -> DataFrame:
    """Quarantined records: file_name, record_number, reason and the raw fields."""
    return checked.where(F.col("reason").isNotNull()).select(
        "file_name", "record_number", "reason", "field_count", "fields")


def file_counts(files: DataFrame, checked: DataFrame) -> DataFrame:
    """Good and bad records per delivered file (files without records count zero)."""
    per_file = checked.groupBy("file_name").agg(
        F.count(F.when(F.col("reason").isNull(), 1)).alias("good_records"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("bad_records"))
    return (files.select("file_name").join(per_file, "file_name", "left")
            .fillna(0, ["good_records", "bad_records"]))


def checked_records(files: DataFrame) -> DataFrame:
    """Every record of a set of deliveries with its check.  Store it before using it more than once."""
    return with_record_check(tokenize_files(files))


def split_records(files: DataFrame, checked: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(good records, quarantined records, per-file counts) of the checked records of ``files``."""
    return good_records(checked), bad_records(checked), file_counts(files, checked)


def parse_catalog_files(files: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(good records, quarantined records, per-file counts) of a set of deliveries."""
    return split_records(files, checked_records(files))


def body_identity(body: str = "body"):
    """SHA-256 digest and length of a file body, used as its identity."""
    return F.sha2(F.col(body), 256), F.length(F.col(body))


def duplicate_file_deliveries(files: DataFrame) -> DataFrame:
    """Files whose body repeats an earlier delivery, each with the original's name.

    Bodies are identified by SHA-256 digest plus length, computed in the scan,
    so only the short digests are shuffled, never the bodies.  The original of
    each group is the earliest received (then smallest name), found with a
    ``min`` aggregate; every file is then joined to its group's one original.
    """
    digest, length = body_identity()
    keyed = files.select("file_name", "received_at", digest.alias("_digest"), length.alias("_len"))
    originals = keyed.groupBy("_digest", "_len").agg(
        F.min(F.struct("received_at", "file_name")).alias("_first"))
    return (keyed.join(originals, ["_digest", "_len"])
            .where(F.col("file_name") != F.col("_first.file_name"))
            .select("file_name", F.col("_first.file_name").alias("original_file_name")))


DUPLICATE_FILE_DELIVERIES_SQL = """
SELECT file_name, original_file_name FROM (
  SELECT file_name,
         first_value(file_name) OVER (PARTITION BY body ORDER BY received_at, file_name) AS original_file_name
  FROM catalog_files) WHERE file_name <> original_file_name"""

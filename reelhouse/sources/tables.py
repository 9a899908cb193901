"""Input tables, read from a folder of Parquet files with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.schema import (CATALOG_FILE_SCHEMA, RAW_COLUMNS, RAW_SCHEMA, SEARCH_LOG_SCHEMA,
                              UPDATE_SCHEMA)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_parquet_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def input_version(spark: SparkSession, data_dir: str, *names: str) -> str:
    """What tells the present state of input tables from any other: their files' paths, sizes and times.

    Only the file listing is read, not the files.
    """
    files = spark.read.format("binaryFile").load([table_path(data_dir, name) for name in names])
    state = files.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("x")).first()
    return f"{'+'.join(names)}:{state.n}:{state.x}"


def raw_titles(spark: SparkSession, data_dir: str, name: str = "title_rows") -> DataFrame:
    """Catalog records as loaded, conformed to the twelve-column raw schema."""
    return read_parquet_table(spark, data_dir, name).select(*RAW_COLUMNS).to(RAW_SCHEMA)


def title_updates(spark: SparkSession, data_dir: str, name: str = "title_updates") -> DataFrame:
    """The change feed: one row per delivered message."""
    return read_parquet_table(spark, data_dir, name).select(*UPDATE_SCHEMA.names).to(UPDATE_SCHEMA)


def catalog_files(spark: SparkSession, data_dir: str, name: str = "catalog_files") -> DataFrame:
    """Delivered CSV files, one row per file with its whole body."""
    return read_parquet_table(spark, data_dir, name).select(*CATALOG_FILE_SCHEMA.names).to(CATALOG_FILE_SCHEMA)


def search_log(spark: SparkSession, data_dir: str, name: str = "search_log") -> DataFrame:
    """Logged keyword searches."""
    return read_parquet_table(spark, data_dir, name).select(*SEARCH_LOG_SCHEMA.names).to(SEARCH_LOG_SCHEMA)

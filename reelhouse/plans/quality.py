"""Profiling and data-quality checks.

Every check is one aggregate over its table; only the one-row (or
one-row-per-column) summary ever reaches the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.operators.ranking import asc_last, first_rows, numbered
from reelhouse.plans.normalize import CATALOG_CTES, clean_titles


class AuditError(RuntimeError):
    """Raised when a key or row-count audit fails; the calling job publishes nothing."""


def null_audit(raw: DataFrame) -> DataFrame:
    """Present and missing values of director, cast, country and date added, raw values."""
    cols = {"director": "director", "cast": "cast_members", "country": "country", "date_added": "date_added"}
    missing = {"director": "missing_director", "cast": "missing_cast", "country": "missing_country",
               "date_added": "missing_date"}
    counted = raw.agg(F.count(F.lit(1)).alias("total_rows"),
                      *[F.count(c).alias(f"{k}_count") for k, c in cols.items()])
    return counted.select("total_rows", *[f"{k}_count" for k in cols],
                          *[(F.col("total_rows") - F.col(f"{k}_count")).alias(missing[k]) for k in cols])


def director_completeness(raw: DataFrame) -> DataFrame:
    counted = raw.agg(F.count(F.lit(1)).alias("total_rows"), F.count("director").alias("director_count"))
    return counted.withColumn("missing_director", F.col("total_rows") - F.col("director_count"))


def schema_report(df: DataFrame) -> DataFrame:
    """Columns of a table in order with their simple type names."""
    spark = df.sparkSession
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "ordinal int, column_name string, data_type string")


def distinct_types(raw: DataFrame) -> DataFrame:
    return raw.select("type").distinct()


def distinct_durations(raw: DataFrame, k: int | None = 20) -> DataFrame:
    """The first ``k`` distinct raw duration strings, binary order, NULL last, numbered."""
    firsts = first_rows(raw.select("duration").distinct(), ["duration"], k)
    return numbered(firsts, [asc_last("duration")]).select(F.col("rank").cast("int"), "duration")


def preview(titles: DataFrame, k: int | None = 10) -> DataFrame:
    """The first ``k`` titles by show_id with a few columns, numbered."""
    firsts = first_rows(titles.select("show_id", "title", "type", "year_added"), ["show_id"], k)
    return numbered(firsts, [asc_last("show_id")]).select(
        F.col("rank").cast("int"), "show_id", "title", "type", "year_added")


def cleaning_check(raw: DataFrame, k: int = 10) -> DataFrame:
    """Spot checks of the cleaning rules on ``k`` raw records each, first by show_id.

    ``check`` is ``date`` (raw text against parsed date), ``duration`` (raw
    text against minutes or seasons) or ``director`` (what a missing one is
    filled with; a director delivered as ``Unknown`` isn't missing).
    """
    minutes = F.concat(F.col("duration_minutes").cast("string"), F.lit(" minutes"))
    seasons = F.concat(F.col("seasons").cast("string"), F.lit(" seasons"))
    checks = [("date", "date_added IS NOT NULL", F.col("date_added"), F.col("date_added_clean").cast("string")),
              ("duration", "duration IS NOT NULL", F.col("duration"), F.coalesce(minutes, seasons)),
              ("director", "director IS NULL", F.lit(None).cast("string"), F.col("director"))]
    return reduce(DataFrame.unionByName, [
        clean_titles(first_rows(raw.where(chosen), ["show_id"], k)).select(
            F.lit(name).alias("check"), "show_id", before.alias("raw_value"), after.alias("clean_value"))
        for name, chosen, before, after in checks])


def key_audit(tables: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Per table: rows, NULL keys and repeated keys (rows beyond the first per key).

    One aggregate per table: counts per key with map-side combining, then a
    sum over the keys.  A hot key only shortens the key list.
    """
    parts = []
    for name, (df, key) in tables.items():
        per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(per_key.agg(
            F.lit(name).alias("table_name"),
            F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("total_rows"),
            F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("null_keys"),
            F.coalesce(F.sum(F.when(F.col(key).isNotNull(), F.col("_n") - 1)), F.lit(0)).cast("long")
            .alias("duplicate_keys")))
    return reduce(DataFrame.unionByName, parts)


def require_clean_keys(audit: DataFrame) -> list:
    """Collect a key audit (one row per table) and raise if any key is NULL or repeated."""
    rows = audit.collect()
    bad = [r for r in rows if r.null_keys or r.duplicate_keys]
    if bad:
        raise AuditError("key audit failed: " + ", ".join(
            f"{r.table_name} (null {r.null_keys}, repeated {r.duplicate_keys})" for r in bad))
    return rows


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One (table_name, row_count) row per table."""
    parts = [df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def _render(c: str, dtype: T.DataType):
    """Text form of a min or max: plain decimal for numbers, yyyy-MM-dd for dates."""
    if isinstance(dtype, (T.DecimalType, T.DoubleType, T.FloatType)):
        return F.col(c).cast("decimal(38,10)").cast("string")
    if isinstance(dtype, T.DateType):
        return F.date_format(F.col(c), "yyyy-MM-dd")
    return F.col(c).cast("string")


def column_profile(tables: Mapping[str, DataFrame], approx_rsd: float | None = None) -> DataFrame:
    """Per column of each table: rows, NULLs, distinct non-NULL values, min and max as text.

    One aggregate per table covers every column.  With ``approx_rsd`` the
    distinct count is a HyperLogLog++ estimate (column ``distinct_estimate``),
    which needs no per-column deduplication; otherwise it is exact.
    """
    parts = []
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for f in df.schema.fields:
            c = f.name
            distinct = (F.approx_count_distinct(c, approx_rsd).cast("double") if approx_rsd
                        else F.count_distinct(c))
            aggs += [F.count(c).alias(f"{c}__n"), distinct.alias(f"{c}__d"),
                     F.min(c).alias(f"{c}__lo"), F.max(c).alias(f"{c}__hi")]
        summary = df.agg(*aggs)
        rows = F.array(*[F.struct(
            F.lit(f.name).alias("column_name"),
            (F.col("_rows") - F.col(f"{f.name}__n")).alias("null_count"),
            F.col(f"{f.name}__d").alias("distinct"),
            _render(f"{f.name}__lo", f.dataType).alias("min_value"),
            _render(f"{f.name}__hi", f.dataType).alias("max_value")) for f in df.schema.fields])
        parts.append(summary.select(F.lit(name).alias("table_name"), F.col("_rows").alias("row_count"),
                                    F.inline(rows)))
    out = reduce(DataFrame.unionByName, parts)
    distinct_name = "distinct_estimate" if approx_rsd else "distinct_count"
    return out.select("table_name", "column_name", "row_count", "null_count",
                      F.col("distinct").alias(distinct_name), "min_value", "max_value")


NULL_AUDIT_SQL = """
SELECT count(*) AS total_rows, count(director) AS director_count, count(cast_members) AS cast_count,
       count(country) AS country_count, count(date_added) AS date_added_count,
       count(*) - count(director) AS missing_director, count(*) - count(cast_members) AS missing_cast,
       count(*) - count(country) AS missing_country, count(*) - count(date_added) AS missing_date
FROM title_rows"""
DIRECTOR_COMPLETENESS_SQL = """
SELECT count(*) AS total_rows, count(director) AS director_count,
       count(*) - count(director) AS missing_director FROM title_rows"""
DISTINCT_TYPES_SQL = "SELECT DISTINCT type FROM title_rows"
DISTINCT_DURATIONS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY duration ASC NULLS LAST) AS INTEGER) AS rank, duration
FROM (SELECT DISTINCT duration FROM title_rows) ORDER BY duration ASC NULLS LAST LIMIT 20"""
PREVIEW_SQL = CATALOG_CTES + """
SELECT CAST(row_number() OVER (ORDER BY show_id) AS INTEGER) AS rank, show_id, title, type, year_added
FROM titles ORDER BY show_id LIMIT 10"""
KEY_AUDIT_SQL = CATALOG_CTES + """
, audit AS (
  SELECT 'titles' AS table_name, show_id AS k FROM titles
  UNION ALL SELECT 'actors', actor_name FROM (SELECT DISTINCT actor_name FROM title_actor_map)
  UNION ALL SELECT 'genres', genre_name FROM (SELECT DISTINCT genre_name FROM title_genre_map)
  UNION ALL SELECT 'countries', country_name FROM (SELECT DISTINCT country_name FROM title_country_map)
)
SELECT table_name, count(*) AS total_rows, count(*) - count(k) AS null_keys,
       CAST(count(k) - count(DISTINCT k) AS BIGINT) AS duplicate_keys
FROM audit GROUP BY table_name"""
ROW_COUNTS_SQL = CATALOG_CTES + """
SELECT 'raw' AS table_name, count(*) AS row_count FROM title_rows
UNION ALL SELECT 'titles', count(*) FROM titles
UNION ALL SELECT 'actors', count(DISTINCT actor_name) FROM title_actor_map
UNION ALL SELECT 'genres', count(DISTINCT genre_name) FROM title_genre_map
UNION ALL SELECT 'countries', count(DISTINCT country_name) FROM title_country_map
UNION ALL SELECT 'title_actor_map', count(*) FROM title_actor_map
UNION ALL SELECT 'title_genre_map', count(*) FROM title_genre_map
UNION ALL SELECT 'title_country_map', count(*) FROM title_country_map"""
SCHEMA_REPORT_SQL = """
SELECT CAST(column_index AS INTEGER) AS ordinal, column_name,
       CASE WHEN column_type = 'INTEGER' THEN 'int' ELSE 'string' END AS data_type
FROM (SELECT row_number() OVER () AS column_index, column_name, column_type
      FROM (DESCRIBE SELECT show_id, type, title, director, cast_members, country, date_added,
                            release_year, rating, duration, listed_in, description FROM title_rows))"""


def _profile_sql(table: str, columns: list[tuple[str, str]]) -> str:
    parts = []
    for name, kind in columns:
        render_lo = f"CAST(min({name}) AS VARCHAR)"
        render_hi = f"CAST(max({name}) AS VARCHAR)"
        parts.append(f"""SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS row_count,
       count(*) - count({name}) AS null_count, count(DISTINCT {name}) AS distinct_count,
       {render_lo} AS min_value, {render_hi} AS max_value FROM {table}""")
    return "\nUNION ALL\n".join(parts)


_TITLE_PROFILE_COLUMNS = [("show_id", "s"), ("type", "s"), ("title", "s"), ("director", "s"),
                          ("date_added_clean", "d"), ("year_added", "i"), ("month_added", "i"),
                          ("release_year", "i"), ("rating", "s"), ("duration_minutes", "i"),
                          ("seasons", "i"), ("description", "s")]
COLUMN_PROFILE_SQL = CATALOG_CTES + "\nUNION ALL\n".join([
    _profile_sql("titles", _TITLE_PROFILE_COLUMNS),
    _profile_sql("title_actor_map", [("show_id", "s"), ("actor_name", "s")]),
    _profile_sql("title_genre_map", [("show_id", "s"), ("genre_name", "s")]),
    _profile_sql("title_country_map", [("show_id", "s"), ("country_name", "s")]),
])

"""Jobs that write and publish tables: normalization, star schema, search index,
stored aggregates, layouts and the end-to-end rebuild.

Each job writes every table of one run into a fresh folder, reads the
written tables back for its audits (so audits check what was stored, and
later steps start from storage instead of recomputing the lineage), and
publishes them with one commit record only when every audit passes.  A job
that stops midway publishes nothing; rerunning it writes a new run from the
same input and gives the same tables.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators.spread import at_once
from reelhouse.plans import analytics as A
from reelhouse.plans import quality as Q
from reelhouse.plans import search as K
from reelhouse.plans import star as S
from reelhouse.plans.normalize import (CatalogFrames, actor_map_from_clean, clean_titles,
                                       country_map_from_clean, genre_map_from_clean, titles_from_clean)
from reelhouse.schema import COLUMN_COMMENTS, TABLE_COMMENTS
from reelhouse.sources.csv_files import checked_records, split_records
from reelhouse.sources.store import Run, Store, TableSpec, blank_mark, partitioned_rows, quoted

NORMALIZED_TABLES = ("titles", "actors", "genres", "countries",
                     "title_actor_map", "title_genre_map", "title_country_map")


def counts_frame(spark: SparkSession, counts: Mapping[str, int]) -> DataFrame:
    """A (table_name, row_count) frame of already computed counts."""
    return spark.createDataFrame([(k, int(v)) for k, v in counts.items()], "table_name string, row_count bigint")


def collect_counts(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Row counts of several tables in one job; only one row per table reaches the driver."""
    return {r.table_name: r.row_count for r in Q.row_counts(tables).collect()}


def write_at_once(run: Run, tables: Mapping[str, DataFrame], specs: Mapping[str, TableSpec] | None = None) -> dict[str, DataFrame]:
    """Write tables that don't need each other at the same time; returns them read back."""
    return dict(zip(tables, at_once(run.store.spark, *(partial(run.write, df, name, (specs or {}).get(name)) for name, df in tables.items()))))


# --- single published tables --------------------------------------------------

def publish_table(store: Store, df: DataFrame, table: str, spec: TableSpec | None = None,
                  key: str | None = None, extra: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Write ``df`` (and any ``extra`` tables) as one run of the dataset ``table`` and publish it.

    With ``key`` the written table's key must be present and unique, or the
    run is left unpublished and :class:`~reelhouse.plans.quality.AuditError`
    is raised.  Returns the stored table.  A rerun writes a new run from the
    same input and publishes the same rows.
    """
    run = store.new_run(table)
    written = {table: run.write(df, table, spec)}
    for name, frame in (extra or {}).items():
        written[name] = run.write(frame, name)
    if key:
        Q.require_clean_keys(Q.key_audit({table: (written[table], key)}))
    run.publish(collect_counts(written))
    return written[table]


# --- raw snapshot and comments ----------------------------------------------

def publish_comments(store: Store, dataset: str, tables: Mapping[str, str] | None = None) -> None:
    """Attach the table and column descriptions of :mod:`reelhouse.schema` to published tables."""
    for table, stored_name in (tables or {}).items():
        store.comment(dataset, stored_name, TABLE_COMMENTS.get(table), COLUMN_COMMENTS.get(table))


def raw_catalog_snapshot(store: Store, raw: DataFrame, dataset: str = "raw") -> DataFrame:
    """Replace the stored raw table with ``raw`` (declared schema, values unchanged) and comment it."""
    run = store.new_run(dataset)
    written = run.write(raw, "raw_titles")
    run.publish(collect_counts({"raw_titles": written}))
    publish_comments(store, dataset, {"raw_titles": "raw_titles"})
    return store.table(dataset, "raw_titles")


def table_comments(store: Store, dataset: str) -> DataFrame:
    """Descriptions attached to the published tables of a dataset: one row per table and column.

    Reads the session catalog; the result has one row per column of the
    dataset's tables (``column_name`` NULL for the table's own description).
    """
    spark = store.spark
    db = store.database(dataset)
    rows = []
    for t in spark.catalog.listTables(db):
        rows.append((t.name, None, t.description))
        for c in spark.catalog.listColumns(f"{db}.{t.name}"):
            rows.append((t.name, c.name, c.description))
    return spark.createDataFrame(rows, "table_name string, column_name string, comment string")


# --- CSV deliveries ----------------------------------------------------------

def ingest_catalog_files(store: Store, files: DataFrame, dataset: str = "ingest") -> DataFrame:
    """Parse delivered CSV files once; write good records, quarantine and per-file counts together."""
    run = store.new_run(dataset)
    good, bad, per_file = split_records(files, run.write(checked_records(files), "checked_records"))
    written = {
        "raw_titles": run.write(good, "raw_titles"),
        "quarantine": run.write(bad, "quarantine"),
        "file_counts": run.write(per_file, "file_counts"),
    }
    run.publish(collect_counts(written))
    return written["raw_titles"]


# --- normalization -----------------------------------------------------------

def write_normalized(run: Run, raw: DataFrame) -> dict[str, DataFrame]:
    """Clean and normalize ``raw`` into the run; returns the written tables read back.

    The cleaned records are written once (this is where an unparseable date
    or duration fails the job) and every other table starts from that copy.
    :func:`join_layout` is the layout for repeated joins on ``show_id``.
    """
    clean = run.write(clean_titles(raw, strict=True), "clean_titles")
    out = {"clean_titles": clean, **write_at_once(run, {
        "titles": titles_from_clean(clean), "title_actor_map": actor_map_from_clean(clean),
        "title_genre_map": genre_map_from_clean(clean), "title_country_map": country_map_from_clean(clean)})}
    out |= write_at_once(run, {
        "actors": out["title_actor_map"].select("actor_name").distinct(),
        "genres": out["title_genre_map"].select("genre_name").distinct(),
        "countries": out["title_country_map"].select("country_name").distinct()})
    return out


def audit_normalized(raw: DataFrame, tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Key audit and row-count check of a normalized build; returns row counts or raises."""
    Q.require_clean_keys(Q.key_audit({
        "titles": (tables["titles"], "show_id"), "actors": (tables["actors"], "actor_name"),
        "genres": (tables["genres"], "genre_name"), "countries": (tables["countries"], "country_name")}))
    counts = collect_counts({"raw": raw, **{t: tables[t] for t in NORMALIZED_TABLES}})
    if counts["raw"] != counts["titles"]:
        raise Q.AuditError(f"titles has {counts['titles']} rows but the raw catalog has {counts['raw']}")
    return counts


def catalog_normalize(store: Store, raw: DataFrame, dataset: str = "catalog") -> DataFrame:
    """Whole normalization job; returns one (table_name, row_count) row per table."""
    run = store.new_run(dataset)
    tables = write_normalized(run, raw)
    counts = audit_normalized(raw, tables)
    run.publish({t: counts[t] for t in NORMALIZED_TABLES})
    return counts_frame(store.spark, counts)


# --- star schema -------------------------------------------------------------

def write_star(run: Run, normalized: Mapping[str, DataFrame],
               earlier: Mapping[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """Dimensions, fact and bridges from one normalized build, written into the run.

    Dimensions are written first and the fact and bridges join the written
    dimensions, so ids are assigned exactly once per build.  Members of an
    ``earlier`` star keep their ids, used or not.
    """
    frames = CatalogFrames(normalized["clean_titles"]).with_tables(
        clean=normalized["clean_titles"], titles=normalized["titles"],
        actor_map=normalized["title_actor_map"], genre_map=normalized["title_genre_map"],
        country_map=normalized["title_country_map"], actors=normalized["actors"],
        genres=normalized["genres"], countries=normalized["countries"])
    star = S.StarFrames(frames)

    def write_dimension(dim: str) -> DataFrame:
        members = getattr(star, dim)
        if earlier:
            members = S.extended_dimension(earlier[dim], members, S.DIMENSION_KEYS[dim], S.DIMENSION_IDS[dim])
        return run.write(members, dim)

    out = dict(zip(S.DIMENSION_IDS, at_once(run.store.spark, *(partial(write_dimension, dim) for dim in S.DIMENSION_IDS))))
    star.with_tables(**out)
    specs = {"fact_titles": TableSpec(range_by=["date_id", "type_id"], sort_by=["date_id", "type_id"])}
    for b, id_col in (("bridge_title_actor", "actor_id"), ("bridge_title_genre", "genre_id"),
                      ("bridge_title_country", "country_id")):
        specs[b] = TableSpec(range_by=[id_col, "show_id"], sort_by=[id_col])
    out |= write_at_once(run, {name: getattr(star, name) for name in specs}, specs)
    return out


def audit_star(star: Mapping[str, DataFrame], normalized: Mapping[str, DataFrame]) -> dict[str, int]:
    """Dimension ids exactly 1..N; fact rows equal titles; bridge rows equal their maps."""
    ids = S.dimension_id_audit({d: (star[d], c) for d, c in S.DIMENSION_IDS.items()}).collect()
    for r in ids:
        expected_max = r.total_rows if r.total_rows else None
        if r.null_ids or r.distinct_ids != r.total_rows or r.max_id != expected_max or (
                r.total_rows and r.min_id != 1):
            raise Q.AuditError(f"{r.table_name} ids are not exactly 1..{r.total_rows}")
    counts = collect_counts({**{t: star[t] for t in S.STAR_TABLES},
                             "titles": normalized["titles"],
                             "title_actor_map": normalized["title_actor_map"],
                             "title_genre_map": normalized["title_genre_map"],
                             "title_country_map": normalized["title_country_map"]})
    checks = {"fact_titles": "titles", "bridge_title_actor": "title_actor_map",
              "bridge_title_genre": "title_genre_map", "bridge_title_country": "title_country_map"}
    for table, source in checks.items():
        if counts[table] != counts[source]:
            raise Q.AuditError(f"{table} has {counts[table]} rows, {source} has {counts[source]}")
    return {t: counts[t] for t in S.STAR_TABLES}


def star_schema_build(store: Store, raw: DataFrame, dataset: str = "star", source: str | None = None) -> DataFrame:
    """Whole star-schema job from one consistent normalized build."""
    run = store.new_run(dataset)
    normalized = write_normalized(run, raw)
    audit_normalized(raw, normalized)
    star = write_star(run, normalized)
    counts = audit_star(star, normalized)
    run.publish(counts, source)
    return counts_frame(store.spark, counts)


def update_star(store: Store, raw: DataFrame, earlier: Mapping[str, DataFrame], source: str,
                dataset: str = "updated_star") -> None:
    """Publish the star of ``raw``, with the ids of the ``earlier`` one."""
    run = store.new_run(dataset)
    raw = run.write(raw, "raw_titles")
    normalized = write_normalized(run, raw)
    audit_normalized(raw, normalized)
    run.publish(audit_star(write_star(run, normalized, earlier), normalized), source)


# --- search index ------------------------------------------------------------

def write_search(run: Run, titles: DataFrame) -> dict[str, DataFrame]:
    vectors = run.write(K.search_terms(titles), "search_terms")
    postings = run.write(K.search_postings(vectors), "search_postings",
                         TableSpec(range_by=["term", "show_id"], sort_by=["term", "show_id"]))
    return {"search_terms": vectors, "search_postings": postings}


def search_index_build(store: Store, titles: DataFrame, dataset: str = "search", source: str | None = None) -> DataFrame:
    """Compute and write search vectors and postings; returns their row counts.

    Title counts per term and scored postings are published beside them, so
    that searches needn't work them out again.
    """
    run = store.new_run(dataset)
    out = write_search(run, titles)
    counted = run.write(K.term_counts(out["search_postings"]), "term_counts", TableSpec(range_by=["term"]))
    scored = run.write(K.scored_postings(out["search_terms"], counted), "scored_postings")  # searches read all of it
    counts = collect_counts({**out, "term_counts": counted, "scored_postings": scored})
    run.publish(counts, source)
    return counts_frame(store.spark, {name: counts[name] for name in out})


# --- stored genre-year aggregate ---------------------------------------------

def refresh_genre_year(store: Store, titles: DataFrame, genre_map: DataFrame,
                       dataset: str = "aggregates", source: str | None = None) -> DataFrame:
    """Recompute the stored genre-year counts in full and publish them; read back by name.

    Readers of ``reelhouse_aggregates.mv_genre_year`` see the previous run
    until the commit, then the new one: never a mix.
    """
    run = store.new_run(dataset)
    written = run.write(A.genre_trend(titles, genre_map), "mv_genre_year")
    run.publish(collect_counts({"mv_genre_year": written}), source)
    return store.table(dataset, "mv_genre_year")


# --- layouts -----------------------------------------------------------------

def join_layout(store: Store, normalized: Mapping[str, DataFrame], star: Mapping[str, DataFrame],
                buckets: int | None = None, dataset: str = "layout") -> DataFrame:
    """Write titles and the maps bucketed by show_id, the fact and bridges range-clustered on ids.

    Bucketed tables carry their layout in the catalog: joining two of them
    on ``show_id`` (read with ``spark.table``) needs no shuffle.  Each run has
    its own; the published names are views that move to it with the commit.
    """
    spark = store.spark
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    run = store.new_run(dataset)
    store.create_database(dataset)
    counts = {}
    for name in ("titles", "title_actor_map", "title_genre_map", "title_country_map"):
        run.written[name] = f"{run.folder}/{name}"
        (normalized[name].repartition(n, "show_id").write.format("parquet")
         .bucketBy(n, "show_id").sortBy("show_id")
         .option("path", run.written[name]).saveAsTable(run.catalog_name(name)))
        run.views[name] = f"SELECT * FROM {run.catalog_name(name)}"
        counts[name] = spark.table(run.catalog_name(name))
    clustered = {"fact_titles": ["date_id", "type_id"], "bridge_title_actor": ["actor_id"],
                 "bridge_title_genre": ["genre_id"], "bridge_title_country": ["country_id"]}
    for name, cols in clustered.items():
        counts[name] = run.write(star[name], name, TableSpec(range_by=cols + ["show_id"], sort_by=cols))
    result = collect_counts(counts)
    run.publish(result)
    return counts_frame(spark, result)


def filter_layout(store: Store, titles: DataFrame, dataset: str = "filtered", source: str | None = None) -> DataFrame:
    """Write titles partitioned by type and year added, sorted by director within files.

    A NULL and an empty partition value are stored alike, so a further column
    records which rows of the NULL-type partition had an empty type.  The
    returned frame, ``Store.read`` and the published name, a view, all give
    the exact rows and columns of ``titles``, and filters on ``type`` and
    ``year_added`` prune partitions.
    """
    spark, run, mark = store.spark, store.new_run(dataset), blank_mark("type")
    # As NULLs, empty types sort beside the missing ones, whose partition they share; apart, its file would be opened twice.
    marked = titles.withColumn(mark, F.col("type") == "").withColumn("type", F.expr("nullif(type, '')"))
    path = f"{run.folder}/titles"
    # Range partitioning on (type, year, director, show_id) keeps each task's
    # rows director-sorted and splits a very large (type, year) over several
    # tasks; hash partitioning on (type, year) would give it a single writer.
    keys = [F.col(c).asc_nulls_last() for c in ("type", "year_added", "director", "show_id")]
    (marked.repartitionByRange(*keys).sortWithinPartitions(*keys[:3])
     .write.mode("overwrite").partitionBy("type", "year_added").parquet(path))
    run.written["titles"], run.schemas["titles"] = path, marked.schema
    store.create_database(dataset)
    files = run.catalog_name("titles")
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in marked.schema)
    spark.sql(f"CREATE TABLE {files} ({columns}) USING parquet PARTITIONED BY (type, year_added) LOCATION {quoted(path)}")
    spark.sql(f"ALTER TABLE {files} RECOVER PARTITIONS")
    exact, blank = (", ".join(c if c != "type" else kind for c in titles.columns) for kind in ("type", "'' AS type"))
    run.views["titles"] = (f"SELECT {exact} FROM {files} WHERE type IS NOT NULL OR {mark} IS NULL "
                           f"UNION ALL SELECT {blank} FROM {files} WHERE type IS NULL AND {mark}")
    back = partitioned_rows(spark, path, marked.schema)
    run.publish(collect_counts({"titles": back}), source)
    return back


# --- end-to-end rebuild ------------------------------------------------------

def warehouse_rebuild(store: Store, merged_raw: DataFrame, dataset: str = "warehouse") -> DataFrame:
    """From a merged raw catalog, build every normalized, star, search and aggregate table; publish together."""
    run = store.new_run(dataset)
    raw = run.write(merged_raw, "raw_titles")
    normalized = write_normalized(run, raw)
    norm_counts = audit_normalized(raw, normalized)
    star_counts, search, aggregate = at_once(
        store.spark,
        lambda: audit_star(write_star(run, normalized), normalized),
        lambda: write_search(run, normalized["titles"]),
        lambda: {"mv_genre_year": run.write(
            A.genre_trend(normalized["titles"], normalized["title_genre_map"]), "mv_genre_year")})
    counts = {"raw_titles": norm_counts["raw"], **{t: norm_counts[t] for t in NORMALIZED_TABLES},
              **star_counts, **collect_counts({**search, **aggregate})}
    run.publish(counts)
    return counts_frame(store.spark, counts)


# Reference SQL (DuckDB) for what the writing jobs return.
RAW_CATALOG_SNAPSHOT_SQL = """
SELECT show_id, type, title, director, cast_members, country, date_added, release_year, rating,
       duration, listed_in, description FROM title_rows"""
CATALOG_NORMALIZE_SQL = Q.ROW_COUNTS_SQL
MV_GENRE_YEAR_SQL = A.GENRE_TREND_SQL
FILTER_LAYOUT_SQL = S.CATALOG_CTES + "SELECT * FROM titles"
TITLES_OF_TYPE_AND_YEAR_SQL = S.CATALOG_CTES + "SELECT * FROM titles WHERE type = 'Movie' AND year_added = 2020"
STAR_SCHEMA_BUILD_SQL = S.CATALOG_CTES + """
SELECT 'dim_date' AS table_name, count(DISTINCT date_added_clean) AS row_count FROM titles
UNION ALL SELECT 'dim_actor', count(DISTINCT actor_name) FROM title_actor_map
UNION ALL SELECT 'dim_genre', count(DISTINCT genre_name) FROM title_genre_map
UNION ALL SELECT 'dim_country', count(DISTINCT country_name) FROM title_country_map
UNION ALL SELECT 'dim_type', count(*) FROM (SELECT DISTINCT type FROM titles)
UNION ALL SELECT 'fact_titles', count(*) FROM titles
UNION ALL SELECT 'bridge_title_actor', count(*) FROM title_actor_map
UNION ALL SELECT 'bridge_title_genre', count(*) FROM title_genre_map
UNION ALL SELECT 'bridge_title_country', count(*) FROM title_country_map"""
JOIN_LAYOUT_SQL = S.CATALOG_CTES + """
SELECT 'titles' AS table_name, count(*) AS row_count FROM titles
UNION ALL SELECT 'title_actor_map', count(*) FROM title_actor_map
UNION ALL SELECT 'title_genre_map', count(*) FROM title_genre_map
UNION ALL SELECT 'title_country_map', count(*) FROM title_country_map
UNION ALL SELECT 'fact_titles', count(*) FROM titles
UNION ALL SELECT 'bridge_title_actor', count(*) FROM title_actor_map
UNION ALL SELECT 'bridge_title_genre', count(*) FROM title_genre_map
UNION ALL SELECT 'bridge_title_country', count(*) FROM title_country_map"""

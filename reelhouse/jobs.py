"""One entry point per catalog job.

Each function takes a ``SparkSession`` and the folder holding the input
tables (``title_rows``, ``title_updates``, ``catalog_files`` and
``search_log`` as Parquet) and returns a lazy DataFrame with the job's
result.  Jobs that write tables write under the shared folder of the session
(see :mod:`reelhouse.session`) and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.plans import analytics as A
from reelhouse.plans import graph as G
from reelhouse.plans import pipelines as P
from reelhouse.plans import quality as Q
from reelhouse.plans import search as K
from reelhouse.plans import similar
from reelhouse.plans import star as S
from reelhouse.plans import suggest as GS
from reelhouse.plans import updates as U
from reelhouse.plans.normalize import CatalogFrames
from reelhouse.session import ensure_checkpoint_dir, ship_package
from reelhouse.sources import csv_files, tables
from reelhouse.sources.store import Store, TableSpec


def catalog(spark: SparkSession, data_dir: str, strict: bool = True) -> CatalogFrames:
    """The normalized catalog of ``title_rows`` in ``data_dir`` (lazy)."""
    return CatalogFrames(tables.raw_titles(spark, data_dir), strict)


# --- normalized tables -------------------------------------------------------
# Each writes and publishes its table (its own dataset, see
# :func:`reelhouse.plans.pipelines.publish_table`) and returns the stored copy.

_BY_SHOW = TableSpec(cluster_by=["show_id"], sort_by=["show_id"])


def clean_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned catalog records; an unparseable date or duration fails the write."""
    return P.publish_table(_store(spark), catalog(spark, data_dir).clean, "clean_titles")


def titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized titles; fails if a show_id is NULL or repeated."""
    return P.publish_table(_store(spark), catalog(spark, data_dir).titles, "titles", _BY_SHOW, key="show_id")


def title_actor_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.publish_table(_store(spark), catalog(spark, data_dir).actor_map, "title_actor_map", _BY_SHOW)


def title_genre_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.publish_table(_store(spark), catalog(spark, data_dir).genre_map, "title_genre_map", _BY_SHOW)


def title_country_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.publish_table(_store(spark), catalog(spark, data_dir).country_map, "title_country_map", _BY_SHOW)


def actors(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.publish_table(_store(spark), catalog(spark, data_dir).actors, "actors", key="actor_name")


def genres(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.publish_table(_store(spark), catalog(spark, data_dir).genres, "genres", key="genre_name")


def countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.publish_table(_store(spark), catalog(spark, data_dir).countries, "countries", key="country_name")


# --- analytical questions ----------------------------------------------------

def total_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.total_titles(catalog(spark, data_dir).titles)


def titles_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.titles_by_type(catalog(spark, data_dir).titles)


def titles_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.titles_by_year(catalog(spark, data_dir).titles)


def top_countries(spark: SparkSession, data_dir: str, k: int | None = 10) -> DataFrame:
    return A.top_countries(catalog(spark, data_dir).country_map, k)


def top_actors(spark: SparkSession, data_dir: str, k: int | None = 10) -> DataFrame:
    return A.top_actors(catalog(spark, data_dir).actor_map, k)


def top_genres(spark: SparkSession, data_dir: str, k: int | None = 10) -> DataFrame:
    return A.top_genres(catalog(spark, data_dir).genre_map, k)


def titles_with_actors(spark: SparkSession, data_dir: str, k: int | None = 20) -> DataFrame:
    c = catalog(spark, data_dir)
    return A.titles_with_actors(c.titles, c.actor_map, k)


def title_genre_country(spark: SparkSession, data_dir: str, k: int | None = 20) -> DataFrame:
    c = catalog(spark, data_dir)
    return A.title_genre_country(c.titles, c.genre_map, c.country_map, k)


def top_movie_actors(spark: SparkSession, data_dir: str, k: int | None = 10) -> DataFrame:
    c = catalog(spark, data_dir)
    return A.top_movie_actors(c.titles, c.actor_map, k)


def titles_left_actors(spark: SparkSession, data_dir: str, k: int | None = 20) -> DataFrame:
    c = catalog(spark, data_dir)
    return A.titles_left_actors(c.titles, c.actor_map, k)


def genre_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    c = catalog(spark, data_dir)
    return A.genre_trend(c.titles, c.genre_map)


def top_movie_countries(spark: SparkSession, data_dir: str, k: int | None = 10) -> DataFrame:
    c = catalog(spark, data_dir)
    return A.top_movie_countries(c.titles, c.country_map, k)


def top_actors_per_year(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    c = catalog(spark, data_dir)
    return A.top_actors_per_year(c.titles, c.actor_map, k)


def top_genre_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    c = catalog(spark, data_dir)
    return A.top_genre_per_year(A.genre_trend(c.titles, c.genre_map))


def running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.yearly_running_total(catalog(spark, data_dir).titles)


def duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.duplicate_titles(catalog(spark, data_dir).titles)


def above_average_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.above_average_movies(catalog(spark, data_dir).titles)


def top_directors(spark: SparkSession, data_dir: str, k: int | None = 10) -> DataFrame:
    return A.top_directors(catalog(spark, data_dir).titles, k)


def fastest_growing_genres(spark: SparkSession, data_dir: str, k: int | None = 10) -> DataFrame:
    c = catalog(spark, data_dir)
    return A.fastest_growing_genres(A.genre_trend(c.titles, c.genre_map), k)


def longest_shows(spark: SparkSession, data_dir: str, k: int | None = 10) -> DataFrame:
    return A.longest_shows(catalog(spark, data_dir).titles, k)


def multi_country_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    c = catalog(spark, data_dir)
    return A.multi_country_titles(c.titles, c.country_map)


def top_known_directors(spark: SparkSession, data_dir: str, k: int | None = 10) -> DataFrame:
    return A.top_known_directors(catalog(spark, data_dir).titles, k)


def rarest_genres(spark: SparkSession, data_dir: str, k: int | None = 10) -> DataFrame:
    return A.rarest_genres(catalog(spark, data_dir).genre_map, k)


def actor_collaborations(spark: SparkSession, data_dir: str, k: int | None = 10,
                         candidates: int = 20000) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return A.actor_collaborations(catalog(spark, data_dir).actor_map, k, candidates)


def country_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.country_pairs(catalog(spark, data_dir).country_map)


def genre_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.genre_pairs(catalog(spark, data_dir).genre_map)


def release_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.release_lag(catalog(spark, data_dir).titles)


def cast_size_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.cast_size_by_type(catalog(spark, data_dir).clean)


def director_genre_focus(spark: SparkSession, data_dir: str) -> DataFrame:
    c = catalog(spark, data_dir)
    return A.director_genre_focus(c.titles, c.genre_map)


def country_genre_year(spark: SparkSession, data_dir: str) -> DataFrame:
    c = catalog(spark, data_dir)
    return A.country_genre_year(c.titles, c.genre_map, c.country_map)


def actor_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    c = catalog(spark, data_dir)
    return A.actor_activity_span(c.titles, c.actor_map)


def genre_mix_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    c = catalog(spark, data_dir)
    return A.genre_mix_by_type(c.titles, c.genre_map)


def distinct_actors_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    c = catalog(spark, data_dir)
    return A.distinct_actors_by_year(c.titles, c.actor_map)


def movie_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.movie_length_quantiles(catalog(spark, data_dir).titles)


def title_match_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.title_match_candidates(catalog(spark, data_dir).titles)


# --- profiling and data quality ----------------------------------------------

def null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.null_audit(tables.raw_titles(spark, data_dir))


def director_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.director_completeness(tables.raw_titles(spark, data_dir))


def schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.schema_report(tables.raw_titles(spark, data_dir))


def distinct_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.distinct_types(tables.raw_titles(spark, data_dir))


def distinct_durations(spark: SparkSession, data_dir: str, k: int | None = 20) -> DataFrame:
    return Q.distinct_durations(tables.raw_titles(spark, data_dir), k)


def preview(spark: SparkSession, data_dir: str, k: int | None = 10) -> DataFrame:
    return Q.preview(catalog(spark, data_dir).titles, k)


def cleaning_check(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return Q.cleaning_check(tables.raw_titles(spark, data_dir), k)


def _audited(c: CatalogFrames) -> dict:
    return {"titles": (c.titles, "show_id"), "actors": (c.actors, "actor_name"),
            "genres": (c.genres, "genre_name"), "countries": (c.countries, "country_name")}


def key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.key_audit(_audited(catalog(spark, data_dir)))


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    c = catalog(spark, data_dir)
    return Q.row_counts({"raw": c.raw, **c.normalized()})


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    c = catalog(spark, data_dir)
    return Q.column_profile({"titles": c.titles, "title_actor_map": c.actor_map,
                             "title_genre_map": c.genre_map, "title_country_map": c.country_map})


def column_profile_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    c = catalog(spark, data_dir)
    return Q.column_profile({"titles": c.titles, "title_actor_map": c.actor_map,
                             "title_genre_map": c.genre_map, "title_country_map": c.country_map},
                            approx_rsd=rsd)


# --- star schema -------------------------------------------------------------

def star(spark: SparkSession, data_dir: str) -> S.StarFrames:
    """The star schema of ``title_rows`` in ``data_dir`` (lazy; ids need a checkpoint folder)."""
    ensure_checkpoint_dir(spark)
    return S.StarFrames(catalog(spark, data_dir))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return star(spark, data_dir).dim_date


def dim_actor(spark: SparkSession, data_dir: str) -> DataFrame:
    return star(spark, data_dir).dim_actor


def dim_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return star(spark, data_dir).dim_genre


def dim_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return star(spark, data_dir).dim_country


def dim_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return star(spark, data_dir).dim_type


def fact_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return star(spark, data_dir).fact_titles


def bridge_title_actor(spark: SparkSession, data_dir: str) -> DataFrame:
    return star(spark, data_dir).bridge_title_actor


def bridge_title_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return star(spark, data_dir).bridge_title_genre


def bridge_title_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return star(spark, data_dir).bridge_title_country


def stored_star(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The published star schema of ``title_rows``; built only if the stored one has another input."""
    store, source = _store(spark), tables.input_version(spark, data_dir, "title_rows")
    return store.tables_from("star", source, lambda: P.star_schema_build(store, tables.raw_titles(spark, data_dir), source=source))


def star_titles_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    s = stored_star(spark, data_dir)
    return S.star_titles_by_year(s["fact_titles"], s["dim_date"])


def star_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    s = stored_star(spark, data_dir)
    return S.star_counts(s["fact_titles"], s["bridge_title_genre"], s["dim_genre"], "genre_id", "genre_name")


def star_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    s = stored_star(spark, data_dir)
    return S.star_counts(s["fact_titles"], s["bridge_title_country"], s["dim_country"], "country_id", "country_name")


def star_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals and every subtotal by year, type, genre and country, stored for dashboards."""
    return P.publish_table(_store(spark), S.star_report(stored_star(spark, data_dir)), "star_report")


def star_schema_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the published star up to date with the change feed; ids already handed out stay.

    The updated star is a dataset of its own.  The next update starts from it,
    so ids last over any number of updates, and one with nothing new writes nothing.
    """
    store, load = _store(spark), tables.input_version(spark, data_dir, "title_rows")
    source = f"{load} {tables.input_version(spark, data_dir, 'title_updates')}"
    before = store.source("updated_star")
    if before != source:
        follows = before is not None and before.startswith(load + " ")
        earlier = store.tables_from("updated_star", before, lambda: None) if follows else stored_star(spark, data_dir)
        merged = U.merge_updates(tables.raw_titles(spark, data_dir), tables.title_updates(spark, data_dir))
        P.update_star(store, merged.drop("last_update_id"), earlier, source)
    return S.dimension_members(store.tables_from("updated_star", source, lambda: None))


# --- change feed -------------------------------------------------------------

def catalog_update_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged catalog, published with the quarantine of invalid upserts; returns the stored catalog."""
    updates = tables.title_updates(spark, data_dir)
    merged = U.merge_updates(tables.raw_titles(spark, data_dir), updates)
    return P.publish_table(_store(spark), merged, "merged_catalog", _BY_SHOW, key="show_id",
                           extra={"update_quarantine": U.update_quarantine(updates)})


def title_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each title's record with its valid time, published with the invalid upserts."""
    updates = tables.title_updates(spark, data_dir)
    history = U.title_history(tables.raw_titles(spark, data_dir), updates)
    return P.publish_table(_store(spark), history, "title_history", extra={"update_quarantine": U.update_quarantine(updates)})


def catalog_consolidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files, change feed and load in one catalog, published with what was set aside.

    A file that repeats an earlier one's body is left out under whatever name it comes.
    """
    ship_package(spark)
    store, files = _store(spark), tables.catalog_files(spark, data_dir)
    run = store.new_run("consolidated_catalog")
    checked = run.write(csv_files.checked_records(files), "checked_records")
    resent = csv_files.duplicate_file_deliveries(files).select("file_name")
    records = (csv_files.good_records(checked, "record_number").join(resent, "file_name", "left_anti")
               .join(files.select("file_name", "received_at"), "file_name"))
    updates, invalid = tables.title_updates(spark, data_dir), U.invalid_file_records(records)
    written = {"consolidated_catalog": run.write(U.consolidate(tables.raw_titles(spark, data_dir), records.where(~invalid), updates),
                                                 "consolidated_catalog", _BY_SHOW),
               "bad_file_records": run.write(csv_files.bad_records(checked), "bad_file_records"),
               "invalid_file_records": run.write(records.where(invalid), "invalid_file_records"),
               "update_quarantine": run.write(U.update_quarantine(updates), "update_quarantine")}
    Q.require_clean_keys(Q.key_audit({"consolidated_catalog": (written["consolidated_catalog"], "show_id")}))
    run.publish(P.collect_counts(written))
    return written["consolidated_catalog"]


def genre_year_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the stored genre-year counts have fallen behind the catalog with its change feed."""
    return U.genre_year_drift(tables.raw_titles(spark, data_dir), tables.title_updates(spark, data_dir),
                              stored_genre_years(spark, data_dir))


def catalog_as_of(spark: SparkSession, data_dir: str, cutoff=U.DEFAULT_CUTOFF) -> DataFrame:
    return U.catalog_as_of(tables.raw_titles(spark, data_dir), tables.title_updates(spark, data_dir), cutoff)


def update_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.update_quarantine(tables.title_updates(spark, data_dir))


def daily_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.daily_change_counts(tables.title_updates(spark, data_dir))


def title_churn_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.title_churn_by_month(tables.raw_titles(spark, data_dir), tables.title_updates(spark, data_dir))


def update_history_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.update_history_summary(tables.title_updates(spark, data_dir))


# --- CSV deliveries ----------------------------------------------------------

def duplicate_file_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_files.duplicate_file_deliveries(tables.catalog_files(spark, data_dir))


def parsed_catalog_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good records of every delivered file, without writing anything."""
    return csv_files.parse_catalog_files(tables.catalog_files(spark, data_dir))[0]


# --- keyword search ----------------------------------------------------------

def search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search vectors, stored clustered by show_id like the titles they belong to."""
    ship_package(spark)
    return P.publish_table(_store(spark), K.search_terms(catalog(spark, data_dir).titles), "search_terms",
                           _BY_SHOW)


def search_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings, stored range-clustered by term."""
    ship_package(spark)
    return P.publish_table(_store(spark), K.search_postings(K.search_terms(catalog(spark, data_dir).titles)),
                           "search_postings", TableSpec(range_by=["term", "show_id"], sort_by=["term", "show_id"]))


def stored_index(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The published search index of ``title_rows``; built only if the stored one has another input."""
    ship_package(spark)
    store, source = _store(spark), tables.input_version(spark, data_dir, "title_rows")
    return store.tables_from("search", source,
                             lambda: P.search_index_build(store, catalog(spark, data_dir).titles, source=source))


def keyword_search(spark: SparkSession, data_dir: str, keywords=("action",)) -> DataFrame:
    return K.keyword_search(catalog(spark, data_dir).titles, stored_index(spark, data_dir)["search_postings"],
                            K.normalized_keywords(spark, keywords))


def search_log_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    index = stored_index(spark, data_dir)
    return K.search_log_answers(tables.search_log(spark, data_dir), index["search_postings"], index["term_counts"])


def search_results(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The most relevant titles for every logged search, from the stored index."""
    index = stored_index(spark, data_dir)
    return K.search_results(tables.search_log(spark, data_dir), catalog(spark, data_dir).titles,
                            index["scored_postings"], index["term_counts"], k)


def similar_titles(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For every title the others most alike in title and description, from the stored index."""
    index = stored_index(spark, data_dir)
    return similar.similar_titles(index["search_terms"], index["term_counts"], k)


def search_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """What people search for against what the catalog holds."""
    index = stored_index(spark, data_dir)
    return K.search_demand(tables.search_log(spark, data_dir), index["search_postings"], index["term_counts"])


# --- jobs that write tables ----------------------------------------------------

def _store(spark: SparkSession) -> Store:
    ensure_checkpoint_dir(spark)
    return Store(spark)


def raw_catalog_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.raw_catalog_snapshot(_store(spark), tables.raw_titles(spark, data_dir))


def table_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the raw snapshot and the normalized tables, comment them, list the comments."""
    store = _store(spark)
    P.raw_catalog_snapshot(store, tables.raw_titles(spark, data_dir))
    P.catalog_normalize(store, tables.raw_titles(spark, data_dir))
    P.publish_comments(store, "catalog", {t: t for t in P.NORMALIZED_TABLES})
    return P.table_comments(store, "raw").unionByName(P.table_comments(store, "catalog"))


def catalog_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    ship_package(spark)
    return P.ingest_catalog_files(_store(spark), tables.catalog_files(spark, data_dir))


def catalog_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.catalog_normalize(_store(spark), tables.raw_titles(spark, data_dir))


def star_schema_build(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.star_schema_build(_store(spark), tables.raw_titles(spark, data_dir),
                               source=tables.input_version(spark, data_dir, "title_rows"))


def search_index_build(spark: SparkSession, data_dir: str) -> DataFrame:
    ship_package(spark)
    return P.search_index_build(_store(spark), catalog(spark, data_dir).titles,
                                source=tables.input_version(spark, data_dir, "title_rows"))


def stored_genre_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored genre-year counts as they are; they are only made if there are none of this catalog."""
    store, source = _store(spark), tables.input_version(spark, data_dir, "title_rows")
    return store.tables_from("aggregates", source, lambda: genre_year_refresh(spark, data_dir))["mv_genre_year"]


def mv_genre_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored genre-year counts, read without refreshing them."""
    return stored_genre_years(spark, data_dir)


def genre_year_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the stored genre-year counts in full; returns the stored rows after the refresh."""
    c = catalog(spark, data_dir)
    return P.refresh_genre_year(_store(spark), c.titles, c.genre_map,
                                source=tables.input_version(spark, data_dir, "title_rows"))


def join_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    s = star(spark, data_dir)
    c = s.catalog
    normalized = {"titles": c.titles, "title_actor_map": c.actor_map, "title_genre_map": c.genre_map,
                  "title_country_map": c.country_map}
    return P.join_layout(_store(spark), normalized, s.tables())


def filter_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.filter_layout(_store(spark), catalog(spark, data_dir).titles,
                           source=tables.input_version(spark, data_dir, "title_rows"))


def titles_of_type_and_year(spark: SparkSession, data_dir: str, type_value: str = "Movie", year_added: int = 2020) -> DataFrame:
    """Titles of one type and year added; only their partition of the stored titles is read."""
    store, source = _store(spark), tables.input_version(spark, data_dir, "title_rows")
    stored = store.tables_from("filtered", source, lambda: filter_layout(spark, data_dir))["titles"]
    return stored.where((F.col("type") == type_value) & (F.col("year_added") == year_added))


def catalog_warehouse_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    ship_package(spark)
    merged = U.merge_updates(tables.raw_titles(spark, data_dir), tables.title_updates(spark, data_dir))
    return P.warehouse_rebuild(_store(spark), merged.drop("last_update_id"))


# --- co-credit graph ---------------------------------------------------------

def collaboration_components(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return G.collaboration_components(catalog(spark, data_dir).actor_map)


def actor_distance(spark: SparkSession, data_dir: str, source: str | None = None) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return G.actor_distance(catalog(spark, data_dir).actor_map, source)


# --- genre suggestions -------------------------------------------------------

def genre_suggestion(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    ensure_checkpoint_dir(spark)
    ship_package(spark)
    c = catalog(spark, data_dir)
    return GS.genre_suggestion(c.titles, c.actor_map, c.genre_map, K.search_terms(c.titles), k)


def genre_suggestion_accuracy(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    ensure_checkpoint_dir(spark)
    ship_package(spark)
    c = catalog(spark, data_dir)
    return GS.holdout_hit_rate(c.titles, c.actor_map, c.genre_map, K.search_terms(c.titles), k=k)

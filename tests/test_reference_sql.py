"""Each job against its reference SQL (DuckDB over the same input tables).

Results are compared as bags of rows with their column names; row order is
checked separately in the edge-case tests, where it is defined.
"""

from __future__ import annotations

import datetime
import decimal
import os

import duckdb
import pytest

from reelhouse import jobs
from reelhouse.plans import analytics as A
from reelhouse.plans import normalize as N
from reelhouse.plans import pipelines as P
from reelhouse.plans import quality as Q
from reelhouse.plans import star as S
from reelhouse.plans import updates as U
from reelhouse.sources import csv_files as C

CASES = [
    (jobs.total_titles, A.TOTAL_TITLES_SQL),
    (jobs.titles_by_type, A.TITLES_BY_TYPE_SQL),
    (jobs.titles_by_year, A.TITLES_BY_YEAR_SQL),
    (jobs.top_countries, A.TOP_COUNTRIES_SQL),
    (jobs.top_actors, A.TOP_ACTORS_SQL),
    (jobs.top_genres, A.TOP_GENRES_SQL),
    (jobs.titles_with_actors, A.TITLES_WITH_ACTORS_SQL),
    (jobs.title_genre_country, A.TITLE_GENRE_COUNTRY_SQL),
    (jobs.top_movie_actors, A.TOP_MOVIE_ACTORS_SQL),
    (jobs.titles_left_actors, A.TITLES_LEFT_ACTORS_SQL),
    (jobs.genre_trend, A.GENRE_TREND_SQL),
    (jobs.top_movie_countries, A.TOP_MOVIE_COUNTRIES_SQL),
    (jobs.top_actors_per_year, A.TOP_ACTORS_PER_YEAR_SQL),
    (jobs.top_genre_per_year, A.TOP_GENRE_PER_YEAR_SQL),
    (jobs.running_total, A.RUNNING_TOTAL_SQL),
    (jobs.duplicate_titles, A.DUPLICATE_TITLES_SQL),
    (jobs.above_average_movies, A.ABOVE_AVERAGE_MOVIES_SQL),
    (jobs.top_directors, A.TOP_DIRECTORS_SQL),
    (jobs.fastest_growing_genres, A.FASTEST_GROWING_GENRES_SQL),
    (jobs.longest_shows, A.LONGEST_SHOWS_SQL),
    (jobs.multi_country_titles, A.MULTI_COUNTRY_TITLES_SQL),
    (jobs.top_known_directors, A.TOP_KNOWN_DIRECTORS_SQL),
    (jobs.rarest_genres, A.RAREST_GENRES_SQL),
    (jobs.actor_collaborations, A.ACTOR_COLLABORATIONS_SQL),
    (jobs.country_genre_year, A.COUNTRY_GENRE_YEAR_SQL),
    (jobs.actor_activity_span, A.ACTOR_ACTIVITY_SPAN_SQL),
    (jobs.genre_mix_by_type, A.GENRE_MIX_BY_TYPE_SQL),
    (jobs.country_pairs, A.COUNTRY_PAIRS_SQL),
    (jobs.genre_pairs, A.GENRE_PAIRS_SQL),
    (jobs.release_lag, A.RELEASE_LAG_SQL),
    (jobs.director_genre_focus, A.DIRECTOR_GENRE_FOCUS_SQL),
    (jobs.cast_size_by_type, A.CAST_SIZE_BY_TYPE_SQL),
    (jobs.title_match_candidates, A.TITLE_MATCH_CANDIDATES_SQL),
    (jobs.clean_titles, N.CLEAN_TITLES_SQL),
    (jobs.titles, N.TITLES_SQL),
    (jobs.title_actor_map, N.TITLE_ACTOR_MAP_SQL),
    (jobs.title_genre_map, N.TITLE_GENRE_MAP_SQL),
    (jobs.title_country_map, N.TITLE_COUNTRY_MAP_SQL),
    (jobs.actors, N.ACTORS_SQL),
    (jobs.genres, N.GENRES_SQL),
    (jobs.countries, N.COUNTRIES_SQL),
    (jobs.key_audit, Q.KEY_AUDIT_SQL),
    (jobs.row_counts, Q.ROW_COUNTS_SQL),
    (jobs.null_audit, Q.NULL_AUDIT_SQL),
    (jobs.director_completeness, Q.DIRECTOR_COMPLETENESS_SQL),
    (jobs.schema_report, Q.SCHEMA_REPORT_SQL),
    (jobs.distinct_types, Q.DISTINCT_TYPES_SQL),
    (jobs.distinct_durations, Q.DISTINCT_DURATIONS_SQL),
    (jobs.preview, Q.PREVIEW_SQL),
    (jobs.column_profile, Q.COLUMN_PROFILE_SQL),
    (jobs.dim_date, S.DIM_DATE_SQL),
    (jobs.dim_actor, S.DIM_ACTOR_SQL),
    (jobs.dim_genre, S.DIM_GENRE_SQL),
    (jobs.dim_country, S.DIM_COUNTRY_SQL),
    (jobs.dim_type, S.DIM_TYPE_SQL),
    (jobs.fact_titles, S.FACT_TITLES_SQL),
    (jobs.bridge_title_actor, S.BRIDGE_TITLE_ACTOR_SQL),
    (jobs.bridge_title_genre, S.BRIDGE_TITLE_GENRE_SQL),
    (jobs.bridge_title_country, S.BRIDGE_TITLE_COUNTRY_SQL),
    (jobs.star_titles_by_year, S.STAR_TITLES_BY_YEAR_SQL),
    (jobs.star_genres, S.STAR_GENRES_SQL),
    (jobs.star_countries, S.STAR_COUNTRIES_SQL),
    (jobs.catalog_update_merge, U.CATALOG_UPDATE_MERGE_SQL),
    (jobs.update_quarantine, U.UPDATE_QUARANTINE_SQL),
    (jobs.catalog_as_of, U.CATALOG_AS_OF_SQL),
    (jobs.daily_change_counts, U.DAILY_CHANGE_COUNTS_SQL),
    (jobs.update_history_summary, U.UPDATE_HISTORY_SUMMARY_SQL),
    (jobs.title_churn_by_month, U.TITLE_CHURN_BY_MONTH_SQL),
    (jobs.duplicate_file_deliveries, C.DUPLICATE_FILE_DELIVERIES_SQL),
    (jobs.mv_genre_year, P.MV_GENRE_YEAR_SQL),
    (jobs.raw_catalog_snapshot, P.RAW_CATALOG_SNAPSHOT_SQL),
    (jobs.catalog_normalize, P.CATALOG_NORMALIZE_SQL),
    (jobs.star_schema_build, P.STAR_SCHEMA_BUILD_SQL),
    (jobs.join_layout, P.JOIN_LAYOUT_SQL),
    (jobs.filter_layout, P.FILTER_LAYOUT_SQL),
    (jobs.titles_of_type_and_year, P.TITLES_OF_TYPE_AND_YEAR_SQL),
    (jobs.title_history, U.TITLE_HISTORY_SQL),
    (jobs.star_report, S.STAR_REPORT_SQL),
]

INPUT_TABLES = ("title_rows", "title_updates", "catalog_files", "search_log")


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _bag(rows):
    return sorted((_norm(tuple(r)) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def scale(request, data_root):
    data_dir = os.path.join(data_root, request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return data_dir, con


@pytest.mark.parametrize("job, sql", CASES, ids=[fn.__name__ for fn, _ in CASES])
def test_job_matches_reference_sql(spark, scale, job, sql):
    data_dir, con = scale
    df = job(spark, data_dir)
    got = df.collect()
    cur = con.execute(sql)
    want = cur.fetchall()
    assert df.columns == [d[0] for d in cur.description]
    assert _bag(got) == _bag(want)

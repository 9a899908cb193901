"""Invariants that tie jobs to each other, on the real tables and on generated catalogs."""

from __future__ import annotations

import os
from datetime import datetime, timezone

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelhouse import jobs
from reelhouse.operators.ranking import top_k
from reelhouse.plans import analytics as A
from reelhouse.plans import updates as U
from reelhouse.plans.normalize import CatalogFrames
from reelhouse.sources import tables
from tests.conftest import raw_frame


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def bag(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_running_total_ends_at_the_title_count(spark, data_dir):
    last = jobs.running_total(spark, data_dir).orderBy(F.col("year_added").asc_nulls_last()).collect()[-1]
    assert last.running_total == jobs.total_titles(spark, data_dir).first().total_titles


def test_star_answers_equal_normalized_answers(spark, data_dir):
    c = jobs.catalog(spark, data_dir)
    genres = A.top_genres(c.genre_map, None).withColumnRenamed("total_titles", "total")
    assert bag(jobs.star_genres(spark, data_dir)) == bag(genres)
    by_year = A.titles_by_year(c.titles).where(F.col("year_added").isNotNull())
    assert bag(jobs.star_titles_by_year(spark, data_dir)) == bag(by_year)


def test_top_actors_per_year_keeps_every_tie(spark, data_dir):
    c = jobs.catalog(spark, data_dir)
    got = jobs.top_actors_per_year(spark, data_dir)
    counts = c.titles.select("show_id", "year_added").join(c.actor_map, "show_id") \
        .groupBy("year_added", "actor_name").agg(F.count(F.lit(1)).alias("n"))
    third = got.groupBy("year_added").agg(F.max("total_titles").alias("top"), F.min("total_titles").alias("cut"))
    missing = counts.join(third, "year_added").where(F.col("n") >= F.col("cut")) \
        .join(got.withColumnRenamed("total_titles", "n"), ["year_added", "actor_name", "n"], "left_anti")
    assert missing.count() == 0
    assert got.where(F.col("rank") > 3).count() == 0


def test_as_of_the_last_arrival_equals_the_full_merge(spark, data_dir):
    updates = tables.title_updates(spark, data_dir)
    base = tables.raw_titles(spark, data_dir)
    last = updates.agg(F.max("received_at")).first()[0].replace(tzinfo=timezone.utc)
    assert bag(U.catalog_as_of(base, updates, last)) == bag(U.merge_updates(base, updates))
    before = datetime(2000, 1, 1, tzinfo=timezone.utc)
    assert bag(U.catalog_as_of(base, updates, before).drop("last_update_id")) == bag(base)


def test_more_keywords_never_find_more_titles(spark, data_dir):
    both = {r.show_id for r in jobs.keyword_search(spark, data_dir, ["action", "family"]).collect()}
    one = {r.show_id for r in jobs.keyword_search(spark, data_dir, ["action"]).collect()}
    other = {r.show_id for r in jobs.keyword_search(spark, data_dir, ["family"]).collect()}
    assert both == one & other


def test_collaborations_without_cut_include_the_top(spark, data_dir):
    c = jobs.catalog(spark, data_dir)
    everything = top_k(A.actor_collaborations(c.actor_map, None), "collaborations", 10)
    assert jobs.actor_collaborations(spark, data_dir).collect() == everything.collect()


# Generated catalogs: list columns drawn from a few names, with blanks,
# padding, empty elements and repeats.
NAMES = st.sampled_from(["Ann", " Bob", "Cy ", "ann", "", "Zoë", "Unknown"])
LISTS = st.one_of(st.none(), st.just(""), st.lists(NAMES, max_size=5).map(",".join))
ROWS = st.lists(st.tuples(LISTS, LISTS, LISTS), min_size=1, max_size=12)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lists=ROWS)
def test_maps_have_one_row_per_list_element(spark, lists):
    rows = [(f"g{i}", "Movie", "T", None, cast, country, None, 2020, None, "90 min", genres, "d")
            for i, (cast, country, genres) in enumerate(lists)]
    cat = CatalogFrames(raw_frame(spark, rows))

    def elements(value, filled):
        if value is None:
            return 1 if filled else 0
        return 0 if value == "" else len(value.split(","))

    assert cat.titles.count() == len(rows)
    assert cat.actor_map.count() == sum(elements(r[4].strip(" ") if r[4] else r[4], True) for r in rows)
    assert cat.country_map.count() == sum(elements(r[5].strip(" ") if r[5] else r[5], True) for r in rows)
    assert cat.genre_map.count() == sum(elements(r[10], False) for r in rows)
    assert cat.actors.count() == cat.actor_map.select("actor_name").distinct().count()


LIMITED = [("top_countries", 10), ("top_actors", 10), ("top_genres", 10), ("titles_with_actors", 20),
           ("title_genre_country", 20), ("top_movie_actors", 10), ("titles_left_actors", 20),
           ("top_movie_countries", 10), ("top_directors", 10), ("fastest_growing_genres", 10),
           ("longest_shows", 10), ("top_known_directors", 10), ("rarest_genres", 10),
           ("actor_collaborations", 10), ("distinct_durations", 20), ("preview", 10)]


@pytest.mark.parametrize("name, k", LIMITED, ids=[n for n, _ in LIMITED])
def test_limited_answer_is_the_head_of_the_full_answer(spark, data_dir, name, k):
    job = getattr(jobs, name)
    everything = [tuple(r) for r in job(spark, data_dir, k=None).collect()]
    assert len(everything) >= k or len(everything) == job(spark, data_dir).count()
    assert [tuple(r) for r in job(spark, data_dir).collect()] == everything[:k]

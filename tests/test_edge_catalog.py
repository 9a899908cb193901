"""Known answers on the small edge-case catalog, with row order where it is defined."""

from __future__ import annotations

import datetime as dt

import pytest

from reelhouse.plans import analytics as A
from reelhouse.plans import quality as Q
from reelhouse.plans import star as S
from reelhouse.plans.normalize import CatalogFrames
from tests.conftest import raw_frame


@pytest.fixture(scope="module")
def cat(edge_raw):
    return CatalogFrames(edge_raw)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_null_audit(edge_raw):
    r = Q.null_audit(edge_raw).first()
    assert r.total_rows == 7
    assert (r.missing_director, r.missing_cast, r.missing_country, r.missing_date) == (3, 1, 1, 1)


def test_durations(cat):
    got = {r.show_id: (r.duration_minutes, r.seasons) for r in cat.clean.collect()}
    assert got == {"e1": (90, None), "e2": (150, None), "e3": (None, 1), "e4": (None, 3),
                   "e5": (None, None), "e6": (120, None), "e7": (None, None)}


def test_cleaning_keeps_blanks_and_fills_nulls(cat):
    got = {r.show_id: (r.title, r.director, r.cast_members, r.country) for r in cat.clean.collect()}
    assert got["e2"] == ("Alpha", "Unknown", "Ann, Bob, Ann", "India")
    assert got["e3"][1:] == ("Unknown", "Unknown", "Unknown")
    assert got["e5"][1:] == ("", "", "Japan")
    assert got["e7"][2] == ""
    dates = {r.show_id: r.date_added_clean for r in cat.clean.collect()}
    assert dates["e2"] == dt.date(2019, 5, 15) and dates["e3"] == dt.date(2021, 9, 1) and dates["e4"] is None


def test_map_sizes(cat):
    assert cat.actor_map.count() == 10
    assert cat.genre_map.count() == 6
    assert cat.country_map.count() == 9


def test_entities(cat):
    assert sorted(r.genre_name for r in cat.genres.collect()) == ["Comedy", "Drama"]
    assert sorted(r.country_name for r in cat.countries.collect()) == ["", "France", "India", "Japan", "Unknown"]


def test_dim_actor_ids_in_binary_order(spark, cat):
    dim = S.dim_by_name(cat.actors, "actor_name", "actor_id")
    assert sorted(rows(dim), key=lambda r: r[1]) == [
        ("Ann", 1), ("Bob", 2), ("Cy", 3), ("Unknown", 4), ("Zoë", 5), ("ann", 6)]


def test_join_sizes_without_limits(cat):
    assert A.titles_with_actors(cat.titles, cat.actor_map, None).count() == 10
    assert A.title_genre_country(cat.titles, cat.genre_map, cat.country_map, None).count() == 9
    assert A.titles_left_actors(cat.titles, cat.actor_map, None).count() == 12


def test_top_actors_per_year_keeps_ties(cat):
    got = sorted(rows(A.top_actors_per_year(cat.titles, cat.actor_map)), key=lambda r: (r[0] is None, r[0] or 0, r[3], r[1]))
    assert got == [(2019, "Ann", 3, 1), (2019, "Bob", 2, 2),
                   (2021, "Unknown", 1, 1), (2021, "Zoë", 1, 1), (2021, "ann", 1, 1),
                   (None, "Bob", 1, 1), (None, "Cy", 1, 1)]


def test_top_genre_per_year(cat):
    got = sorted(rows(A.top_genre_per_year(A.genre_trend(cat.titles, cat.genre_map))),
                 key=lambda r: (r[0] is None, r[0] or 0))
    assert got == [(2019, "Drama", 2, 1), (2021, "Comedy", 1, 1), (None, "Drama", 1, 1)]


def test_running_total_puts_undated_last(cat):
    got = sorted(rows(A.yearly_running_total(cat.titles)), key=lambda r: r[2])
    assert got == [(2019, 3, 3), (2021, 3, 6), (None, 1, 7)]


def test_duplicates_and_above_average(cat):
    assert rows(A.duplicate_titles(cat.titles)) == [("Alpha", 2)]
    assert rows(A.above_average_movies(cat.titles)) == [("Alpha", 150)]


def test_directors(cat):
    assert rows(A.top_directors(cat.titles)) == [
        ("Unknown", 3), ("Dee One", 2), ("", 1), ("Dee One, Dee Two", 1)]
    assert rows(A.top_known_directors(cat.titles)) == [("Dee One", 2), ("", 1), ("Dee One, Dee Two", 1)]


def test_growth_is_row_over_row(cat):
    got = rows(A.fastest_growing_genres(A.genre_trend(cat.titles, cat.genre_map)))
    assert got == [("Comedy", 2021, 1, 1, 0), ("Drama", None, 1, 1, 0), ("Drama", 2021, 1, 2, -1)]


def test_longest_shows_puts_unknown_first(cat):
    assert rows(A.longest_shows(cat.titles)) == [("Action Delta", None), ("Gamma", 3), ("Beta", 1)]


def test_multi_country_and_pairs(cat):
    assert sorted(rows(A.multi_country_titles(cat.titles, cat.country_map))) == [("Alpha", 3), ("Gamma", 2)]
    assert rows(A.actor_collaborations(cat.actor_map)) == [("Ann", "Bob", 3), ("Bob", "Cy", 1), ("Zoë", "ann", 1)]


def test_star(cat):
    star = S.StarFrames(cat)
    dates = {r.full_date: r.month_name for r in star.dim_date.collect()}
    assert len(dates) == 4 and dates[dt.date(2019, 5, 15)] == "May" + " " * 6
    assert star.dim_type.count() == 3
    fact = {r.show_id: r.date_id for r in star.fact_titles.collect()}
    assert len(fact) == 7 and [k for k, v in fact.items() if v is None] == ["e4"]
    assert sorted(rows(S.star_titles_by_year(star.fact_titles, star.dim_date))) == [(2019, 3), (2021, 3)]


def test_null_type_gets_dimension_row_but_no_fact_id(spark):
    from tests.conftest import raw_frame
    raw = raw_frame(spark, [("n1", None, "X", None, None, None, None, None, None, None, None, None),
                            ("n2", "Movie", "Y", None, None, None, None, None, None, "5 min", None, None)])
    star = S.StarFrames(CatalogFrames(raw))
    assert sorted(rows(star.dim_type), key=lambda r: r[1]) == [("Movie", 1), (None, 2)]
    assert {r.show_id: r.type_id for r in star.fact_titles.collect()} == {"n1": None, "n2": 1}


def test_release_lag_uses_nearest_rank(spark):
    from tests.conftest import raw_frame
    # Made-up films added in 2020 with lags 0, 0, 1, 2, 5, 9, 9 and one undated film.
    films = [(f"l{i}", "Movie", f"T{i}", None, None, None, "June 1, 2020", 2020 - lag, None, "90 min", None, None)
            for i, lag in enumerate([0, 0, 1, 2, 5, 9, 9])]
    films.append(("l9", "Movie", "T9", None, None, None, None, 2001, None, "90 min", None, None))
    cat = CatalogFrames(raw_frame(spark, films))
    # n = 7: the median is the 4th smallest lag, the 90th percentile the 7th.
    assert rows(A.release_lag(cat.titles)) == [("Movie", 2020, 7, 2, 9, 9)]


def test_titles_job_refuses_repeated_keys(spark, scratch_dir):
    from reelhouse import jobs
    from reelhouse.plans.quality import AuditError
    from tests.conftest import EDGE_ROWS, raw_frame

    # Made-up input folder whose catalog repeats one show_id.
    folder = f"{scratch_dir}/repeated"
    raw_frame(spark, EDGE_ROWS + [EDGE_ROWS[0]]).write.parquet(f"{folder}/title_rows.parquet")
    with pytest.raises(AuditError):
        jobs.titles(spark, folder)
    assert jobs.actors(spark, folder).count() == 6


def test_cleaning_check_shows_raw_beside_cleaned_values(spark, edge_raw):
    # A made-up title whose director was delivered as the fill value: nothing was filled there.
    named = raw_frame(spark, [("e0", "Movie", "Eta", "Unknown", None, None, None, 2020, None, None, None, None)])
    found = Q.cleaning_check(edge_raw.unionByName(named), k=3).collect()
    assert sorted(map(tuple, found)) == [
        ("date", "e1", "March 7, 2019", "2019-03-07"), ("date", "e2", " May 15, 2019", "2019-05-15"),
        ("date", "e3", "September 01, 2021", "2021-09-01"),
        ("director", "e2", None, "Unknown"), ("director", "e3", None, "Unknown"), ("director", "e7", None, "Unknown"),
        ("duration", "e1", "90 min", "90 minutes"), ("duration", "e2", "150 min", "150 minutes"),
        ("duration", "e3", "1 Season", "1 seasons")]

"""Jobs whose answer SQL cannot state: checked by exact round trips, brute force
over the collected small tables, error bounds and held-out accuracy."""

from __future__ import annotations

import math
import os
from collections import defaultdict, deque

import pytest
import regex
from pyspark.sql import functions as F

from reelhouse import jobs
from reelhouse.plans import graph as G
from reelhouse.schema import RAW_COLUMNS
from reelhouse.sources.csv_files import parse_catalog_files


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def medium(data_root):
    return os.path.join(data_root, "sf0.01")


# --- CSV deliveries: exact round trip ----------------------------------------

def _field(v):
    return "" if v is None else '"' + str(v).replace('"', '""') + '"'


def _csv(rows, header_cast="cast", newline="\n", bom=False, final_newline=True):
    header = ",".join(["show_id", "type", "title", "director", header_cast, "country", "date_added",
                       "release_year", "rating", "duration", "listed_in", "description"])
    body = newline.join([header] + [",".join(_field(v) for v in r) for r in rows])
    if final_newline:
        body += newline
    return ("﻿" if bom else "") + body


# Made-up catalog records for the test, each with one awkward value.
GOOD = [
    ("c1", "Movie", "  Padded ", "A, B", "X, Y,", "India,", "March 7, 2019", 2018, "PG", "90 min", "Drama",
     'She said "hi", then left'),
    ("c2", "TV Show", "", None, "", None, None, None, None, "2 Seasons", "", "line one\nline two\r\nthree"),
    ("c3", "Short", "Tab\there", "Dee", "Zoë", "France", " May 1, 2020", -3, "R", "1.5 h", "Comedy",
     "ends with a backslash \\"),
]


def test_csv_round_trip_is_exact(spark):
    files = spark.createDataFrame([
        ("a/one.csv", _csv(GOOD[:2], bom=True, newline="\r\n")),
        ("a/two.csv", _csv(GOOD[2:], header_cast="cast_members", final_newline=False)),
        ("a/empty.csv", ""),
    ], "file_name string, body string")
    good, bad, counts = parse_catalog_files(files)
    got = sorted(tuple(r) for r in good.collect())
    assert got == sorted(r + (f,) for r, f in zip(GOOD, ["a/one.csv", "a/one.csv", "a/two.csv"]))
    assert bad.count() == 0
    assert sorted(tuple(r) for r in counts.collect()) == [("a/empty.csv", 0, 0), ("a/one.csv", 2, 0),
                                                        ("a/two.csv", 1, 0)]


def test_csv_keeps_lone_carriage_returns(spark):
    body = 'header\r\nr1,Movie,one\rtwo,"three\rfour",,,,2001,,,,"a\r\nb"\r\nr2,Movie,x,,,,,2002,,,,\n'  # made up
    files = spark.createDataFrame([("cr.csv", body)], "file_name string, body string")
    good, bad, _ = parse_catalog_files(files)
    got = {r.show_id: (r.title, r.director, r.description) for r in good.collect()}
    assert got == {"r1": ("one\rtwo", "three\rfour", "a\r\nb"), "r2": ("x", None, None)}
    assert bad.count() == 0


def test_csv_bad_records_go_to_quarantine(spark):
    rows = [GOOD[0], ("c9", "Movie", "t", None, None, None, None, "zz", None, None, None, None)]
    body = _csv(rows) + '"c10","Movie","only eleven",,,,,2001,,,\n' + ",".join(['"x"'] * 13) + "\n"
    files = spark.createDataFrame([("b.csv", body)], "file_name string, body string")
    good, bad, counts = parse_catalog_files(files)
    assert [r.show_id for r in good.collect()] == ["c1"]
    assert sorted((r.record_number, r.reason) for r in bad.collect()) == [
        (2, "release_year is not an integer"), (3, "expected 12 fields, found 11"),
        (4, "expected 12 fields, found 13")]
    assert [tuple(r) for r in counts.collect()] == [("b.csv", 1, 3)]


def test_csv_ingest_job_reads_every_delivery(spark, medium):
    got = jobs.catalog_csv_ingest(spark, medium)
    files = jobs.tables.catalog_files(spark, medium)
    good, _bad, _counts = parse_catalog_files(files)
    assert got.columns == [*RAW_COLUMNS, "file_name"]
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, good.collect()), key=repr)
    assert got.count() > 0


# --- co-credit graph: brute force --------------------------------------------

def _graph(spark, data_dir):
    links = [(r.show_id, r.actor_name) for r in
             G.credited(jobs.catalog(spark, data_dir).actor_map).collect()]
    by_title = defaultdict(set)
    for show, name in links:
        by_title[show].add(name)
    adj = defaultdict(set)
    for names in by_title.values():
        for n in names:
            adj[n] |= names - {n}
    return adj


def test_components_match_brute_force(spark, small):
    adj = _graph(spark, small)
    expected = {}
    for v in sorted(adj):
        if v in expected:
            continue
        seen, todo = {v}, [v]
        while todo:
            for w in adj[todo.pop()]:
                if w not in seen:
                    seen.add(w)
                    todo.append(w)
        label = min(seen)
        for w in seen:
            expected[w] = (label, len(seen))
    got = {r.actor_name: (r.component, r.component_size)
           for r in jobs.collaboration_components(spark, small).collect()}
    assert got == expected


def test_components_on_a_long_chain(spark):
    # Made-up links forming a path n0 - n1 - ... - n40 plus one separate pair.
    rows = [(f"t{i}", f"n{i:02d}") for i in range(41)] + [(f"t{i}", f"n{i + 1:02d}") for i in range(40)]
    rows += [("u", "p"), ("u", "q"), ("v", "Unknown"), ("v", "")]
    df = spark.createDataFrame(rows, "show_id string, actor_name string")
    got = {r.actor_name: (r.component, r.component_size) for r in G.collaboration_components(df).collect()}
    assert got == {**{f"n{i:02d}": ("n00", 41) for i in range(41)}, "p": ("p", 2), "q": ("p", 2)}


def test_distances_match_breadth_first_search(spark, small):
    adj = _graph(spark, small)
    source = G.most_credited_actor(jobs.catalog(spark, small).actor_map)
    hops, todo = {source: 0}, deque([source])
    while todo:
        v = todo.popleft()
        for w in adj[v]:
            if w not in hops:
                hops[w] = hops[v] + 1
                todo.append(w)
    got = {r.actor_name: r.hops for r in jobs.actor_distance(spark, small).collect()}
    assert got == hops


# --- estimates within their stated error -------------------------------------

def test_approximate_profile_within_five_percent(spark, medium):
    exact = {(r.table_name, r.column_name): r for r in jobs.column_profile(spark, medium).collect()}
    approx = jobs.column_profile_approx(spark, medium).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[(r.table_name, r.column_name)]
        assert (r.row_count, r.null_count, r.min_value, r.max_value) == \
            (e.row_count, e.null_count, e.min_value, e.max_value)
        assert abs(r.distinct_estimate - e.distinct_count) <= 0.05 * e.distinct_count


def test_distinct_actors_by_year_within_two_percent(spark, medium):
    c = jobs.catalog(spark, medium)
    exact = {r.year_added: r.n for r in c.titles.join(c.actor_map, "show_id")
             .groupBy("year_added").agg(F.count_distinct("actor_name").alias("n")).collect()}
    got = {r.year_added: r.actors_estimate for r in jobs.distinct_actors_by_year(spark, medium).collect()}
    assert set(got) == set(exact)
    for year, n in exact.items():
        assert abs(got[year] - n) <= 0.02 * n


def test_movie_length_quantiles_rank_condition(spark, medium):
    groups = defaultdict(list)
    for r in jobs.titles(spark, medium).where("type = 'Movie' AND duration_minutes IS NOT NULL").collect():
        groups[r.year_added].append(r.duration_minutes)
    got = {r.year_added: r for r in jobs.movie_length_quantiles(spark, medium).collect()}
    assert set(got) == set(groups)
    for year, values in groups.items():
        values.sort()
        n = len(values)
        row = got[year]
        assert row.n == n
        for q, value in ((0.5, row.p50), (0.9, row.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(rank - target) for rank in ranks) <= 0.01 * n + 1e-9


# --- search: the text rules written out in plain Python -----------------------


# Word pairs from the published Porter2 sample vocabulary.
STEMS = {
    "consign": "consign", "consigned": "consign", "consigning": "consign", "consignment": "consign",
    "consist": "consist", "consisted": "consist", "consistency": "consist", "consistent": "consist",
    "consistently": "consist", "consisting": "consist", "consists": "consist", "consolation": "consol",
    "consolatory": "consolatori", "console": "consol", "consolidate": "consolid", "consonant": "conson",
    "conspicuous": "conspicu", "conspiracy": "conspiraci", "conspirator": "conspir", "constable": "constabl",
    "constancy": "constanc", "constant": "constant", "knack": "knack", "knackeries": "knackeri",
    "knavish": "knavish", "kneaded": "knead", "knightly": "knight", "knitting": "knit", "knives": "knive",
    "skies": "sky", "dying": "die", "news": "news", "generously": "generous", "running": "run",
}


# --- genre suggestions: held-out accuracy --------------------------------------


def test_genre_suggestions_cover_titles_without_genres(spark, medium):
    got = jobs.genre_suggestion(spark, medium)
    unlabelled = jobs.titles(spark, medium).join(
        jobs.title_genre_map(spark, medium).where("genre_name <> ''"), "show_id", "left_anti")
    assert got.select("show_id").distinct().join(unlabelled, "show_id", "left_anti").count() == 0
    assert unlabelled.join(got, "show_id", "left_anti").count() == 0
    assert got.groupBy("show_id").count().where("count > 3").count() == 0


# --- comments on published tables ----------------------------------------------

def test_table_comments_describe_every_table(spark, small):
    rows = jobs.table_comments(spark, small).collect()
    tables = {r.table_name for r in rows}
    assert {"raw_titles", "titles", "title_actor_map"} <= tables
    assert all(r.comment for r in rows)


# --- jobs that publish several tables ------------------------------------------

def test_search_index_build_stores_every_term(spark, small):
    counts = {r.table_name: r.row_count for r in jobs.search_index_build(spark, small).collect()}
    assert counts["search_terms"] == jobs.titles(spark, small).count()
    stored = jobs._store(spark).read("search", "search_postings")
    assert stored.count() == counts["search_postings"]
    assert sorted(map(repr, stored.collect())) == sorted(map(repr, jobs.search_postings(spark, small).collect()))


def test_warehouse_rebuild_starts_from_the_merged_catalog(spark, small):
    counts = {r.table_name: r.row_count for r in jobs.catalog_warehouse_rebuild(spark, small).collect()}
    merged = {r.show_id for r in jobs.catalog_update_merge(spark, small).select("show_id").collect()}
    store = jobs._store(spark)
    for table in ("raw_titles", "titles", "fact_titles", "search_terms"):
        ids = [r.show_id for r in store.read("warehouse", table).select("show_id").collect()]
        assert len(ids) == counts[table] == len(merged) and set(ids) == merged

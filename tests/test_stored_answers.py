"""Jobs that answer from stored tables, against plain recomputation, and that they don't build them again."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from reelhouse import jobs
from reelhouse.plans import pipelines as P
from reelhouse.plans.normalize import CatalogFrames
from reelhouse.sources import tables
from tests.conftest import EDGE_ROWS, raw_frame


@pytest.fixture(scope="module")
def vectors(spark, small_dir):
    """Positions of each term in each title; titles without a vector are left out."""
    terms = jobs.stored_index(spark, small_dir)["search_terms"].collect()
    return {r.show_id: {t.term: t.positions for t in r.search_vector} for r in terms if r.search_vector is not None}


def test_a_second_question_builds_nothing(spark, small_dir, monkeypatch):
    asked = [jobs.keyword_search, jobs.star_genres, jobs.mv_genre_year, jobs.titles_of_type_and_year]
    before = [Counter(map(tuple, job(spark, small_dir).collect())) for job in asked]
    for name in ("search_index_build", "star_schema_build", "refresh_genre_year", "filter_layout"):
        monkeypatch.setattr(P, name, lambda *a, **k: pytest.fail("built again"))
    assert [Counter(map(tuple, job(spark, small_dir).collect())) for job in asked] == before


def test_only_the_asked_partition_is_read(spark, small_dir):
    plan = jobs.titles_of_type_and_year(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(type" in plan and "year_added" in plan.split("PartitionFilters")[1].split("]")[0]


def test_tables_of_another_input_are_not_reused(spark, small_dir, data_root):
    one, other = (tables.input_version(spark, d, "title_rows") for d in (small_dir, f"{data_root}/odd"))
    assert one != other and one == tables.input_version(spark, small_dir, "title_rows")


def test_genre_year_drift_is_the_difference_of_full_counts(spark, small_dir):
    base = tables.raw_titles(spark, small_dir)
    merged = jobs.U.merge_updates(base, tables.title_updates(spark, small_dir)).drop("last_update_id")
    old, new = ({(r.year_added, r.genre_name): r.total_titles for r in jobs.A.genre_trend(c.titles, c.genre_map).collect()}
                for c in map(CatalogFrames, (base, merged)))
    want = {k: (old.get(k, 0), new.get(k, 0), new.get(k, 0) - old.get(k, 0)) for k in old | new if old.get(k, 0) != new.get(k, 0)}
    got = {(r[0], r[1]): tuple(r[2:]) for r in jobs.genre_year_drift(spark, small_dir).collect()}
    assert got == want and got


def test_updated_star_keeps_ids(spark, small_dir, monkeypatch):
    members = {(r.dimension, r.value): (r.id, r.title_links) for r in jobs.star_schema_update(spark, small_dir).collect()}
    star = jobs.stored_star(spark, small_dir)
    merged = CatalogFrames(jobs.U.merge_updates(tables.raw_titles(spark, small_dir), tables.title_updates(spark, small_dir)).drop("last_update_id"))
    links = {"dim_actor": merged.actor_map.select("actor_name"), "dim_genre": merged.genre_map.select("genre_name"),
             "dim_country": merged.country_map.select("country_name"), "dim_date": merged.titles.select("date_added_clean"),
             "dim_type": merged.titles.select("type")}
    for dim, names in links.items():
        own = {v: x for (d, v), x in members.items() if d == dim}
        old = {None if r[0] is None else str(r[0]): r[1]
               for r in star[dim].select(jobs.S.DIMENSION_KEYS[dim], jobs.S.DIMENSION_IDS[dim]).collect()}
        used = Counter(None if r[0] is None else str(r[0]) for r in names.collect())
        if dim == "dim_date":
            used.pop(None, None)
        added = sorted((v for v in used if v not in old), key=lambda v: (v is None, v or ""))
        assert {v: i for v, (i, _) in own.items()} == {**old, **{v: len(old) + i for i, v in enumerate(added, 1)}}
        assert {v: n for v, (_, n) in own.items()} == {v: used[v] if v is not None else 0 for v in own}
    monkeypatch.setattr(P, "update_star", lambda *a, **k: pytest.fail("updated again"))
    assert jobs.star_schema_update(spark, small_dir).count() == len(members)


def test_numbers_followed_by_a_line_feed_are_rejected(spark):
    row = list(EDGE_ROWS[0])
    row[9] = "90\n"  # made up: a line feed after the number
    clean = CatalogFrames(raw_frame(spark, [tuple(row)]), strict=False).clean
    assert clean.first().duration_minutes is None


def test_similar_titles_reach_nine_tenths_of_the_exact_sum(spark, small_dir, vectors):
    n, holding = len(vectors), Counter(t for v in vectors.values() for t in v)
    weights = {s: {t: len(p) * math.log(n / holding[t]) for t, p in v.items()} for s, v in vectors.items()}
    norms = {s: math.sqrt(sum(x * x for x in w.values())) for s, w in weights.items()}

    def cosine(a, b):
        return sum(x * weights[b].get(t, 0) for t, x in weights[a].items()) / norms[a] / norms[b]

    shows = [s for s in weights if norms[s]]
    best = sum(sum(sorted((cosine(a, b) for b in shows if a != b), reverse=True)[:10]) for a in shows)
    got = jobs.similar_titles(spark, small_dir).collect()
    assert sum(r.similarity for r in got) >= 0.9 * best
    assert all(r.show_id != r.similar_show_id and r.similarity == pytest.approx(cosine(r.show_id, r.similar_show_id)) for r in got)
    assert max(Counter(r.show_id for r in got).values()) <= 10 and len({(r[0], r[2]) for r in got}) == len(got)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_consolidated_catalog_takes_the_latest_of_all_sources(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    files = {r.file_name: r.received_at for r in tables.catalog_files(spark, folder).select("file_name", "received_at").collect()}
    resent = {r.file_name for r in jobs.duplicate_file_deliveries(spark, folder).collect()}
    record = jobs.U.RECORD_COLUMNS
    best = {r.show_id: ((0,), "load", tuple(r[c] for c in record)) for r in tables.raw_titles(spark, folder).collect()}
    checked = jobs.csv_files.checked_records(tables.catalog_files(spark, folder))
    good = jobs.csv_files.good_records(checked, "record_number")
    entries = [((1, files[r.file_name], 0, r.file_name, r.record_number), "file", r)
               for r in good.where(~jobs.U.invalid_file_records(good)).collect() if r.file_name not in resent]
    entries += [((1, r.sent_at, 1, "", r.update_id), "feed" if r.change == "upsert" else None, r)
                for r in jobs.U.valid_messages(tables.title_updates(spark, folder)).collect()]
    for order, source, r in entries:
        if r.show_id not in best or order > best[r.show_id][0]:
            best[r.show_id] = order, source, tuple(r[c] for c in record)
    want = {s: (values, source) for s, (_, source, values) in best.items() if source}
    got = jobs.catalog_consolidate(spark, folder).collect()
    assert {r.show_id: (tuple(r[c] for c in record), r.source) for r in got} == want and len(got) == len(want)

"""Physical plans: no Cartesian products, Python only where stemming needs it,
pruned scans, top-k without a full sort, partition pruning and shuffle-free
joins of bucketed tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from reelhouse import jobs
from reelhouse.plans import analytics as A
from reelhouse.plans import pipelines as P
from reelhouse.plans.normalize import CatalogFrames
from reelhouse.sources.store import Store

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("name", ["country_pairs", "title_match_candidates"])
def test_pairs_are_equi_joins(spark, data_dir, name):
    text = plan(getattr(jobs, name)(spark, data_dir))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_all_actor_pairs_is_an_equi_join(spark, data_dir):
    text = plan(A.actor_collaborations(jobs.catalog(spark, data_dir).actor_map, None))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


@pytest.mark.parametrize("name", ["genre_trend", "fastest_growing_genres", "top_actors_per_year",
                                  "top_genre_per_year", "running_total", "clean_titles",
                                  "catalog_update_merge", "star_genres", "country_genre_year"])
def test_no_python_outside_search(spark, data_dir, name):
    text = plan(getattr(jobs, name)(spark, data_dir))
    assert not any(node in text for node in PYTHON_NODES)


def test_scan_reads_only_needed_columns(spark, data_dir):
    text = jobs.top_genres(spark, data_dir)._jdf.queryExecution().executedPlan().toString()
    read = text[text.index("ReadSchema"):].split("\n")[0]
    assert "listed_in" in read and "description" not in read and "cast_members" not in read


@pytest.mark.parametrize("name", ["top_actors", "top_directors", "rarest_genres"])
def test_top_k_without_full_sort(spark, data_dir, name):
    assert "TakeOrderedAndProject" in plan(getattr(jobs, name)(spark, data_dir))


def test_filter_layout_prunes_partitions(spark, data_dir):
    back = jobs.filter_layout(spark, data_dir)
    titles = jobs.titles(spark, data_dir)
    movies_2020 = Store(spark).read("filtered", "titles").where("type = 'Movie' AND year_added = 2020")
    text = plan(movies_2020)
    assert "PartitionFilters: [isnotnull(type" in text and "year_added" in text.split("PartitionFilters")[1]
    expected = titles.where("type = 'Movie' AND year_added = 2020")
    assert sorted(map(tuple, movies_2020.collect())) == sorted(map(tuple, expected.collect()))
    filters = plan(back.where("type = 'Movie' AND year_added = 2020")).split("PartitionFilters: ")[1].split("\n")[0]
    assert "type" in filters and "year_added" in filters


def test_partitioned_tables_are_whole_by_name(spark, data_dir):
    for _ in range(2):  # the second run replaces the first one's partitions
        back = jobs.filter_layout(spark, data_dir)
        named = spark.table(f"{Store(spark).database('filtered')}.titles")
        assert named.count() == back.count() > 0
        assert {f.split("/runs/")[1].split("/")[0] for f in named.inputFiles()} == {
            f.split("/runs/")[1].split("/")[0] for f in back.inputFiles()}


def test_partitioned_titles_are_exact_by_name(spark, edge_raw):
    titles = CatalogFrames(edge_raw).titles
    store = Store(spark)
    # Made-up rows: an empty type beside a missing one, and a year that is missing.
    odd = titles.withColumn("type", F.expr("CASE show_id WHEN 'e1' THEN '' WHEN 'e2' THEN NULL ELSE type END"))
    for frame in (titles, odd):
        P.filter_layout(store, frame, dataset="exact")
        for stored in (spark.table("reelhouse_exact.titles"), store.read("exact", "titles")):
            assert stored.columns == frame.columns
            assert sorted(map(repr, stored.collect())) == sorted(map(repr, frame.collect()))
    text = plan(spark.table("reelhouse_exact.titles").where("type = 'Movie' AND year_added = 2021"))
    assert "type" in text.split("PartitionFilters: ")[1].split("\n")[0]
    P.filter_layout(store, titles.where("false"), dataset="exact")
    assert spark.table("reelhouse_exact.titles").count() == store.read("exact", "titles").count() == 0


def test_bucketed_layout_joins_without_shuffle(spark, data_dir):
    for _ in range(2):  # the second run replaces the first one's tables
        written = {r.table_name: r.row_count for r in jobs.join_layout(spark, data_dir).collect()}
    assert {t: Store(spark).read("layout", t).count() for t in written} == written
    db = Store(spark).database("layout")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = spark.table(f"{db}.titles").join(spark.table(f"{db}.title_actor_map"), "show_id")
        text = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in text and "Exchange" not in text
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")

"""General operators against brute-force answers computed in plain Python."""

from __future__ import annotations

import math
import os
import random
import threading
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow as pa
import pytest

from reelhouse import jobs
from reelhouse.operators import pairs as P
from reelhouse.operators.graph import connected_components
from reelhouse.operators.ids import dense_ids
from reelhouse.operators.ranking import leader_per_group, period_change, top_k
from reelhouse.operators.spread import at_once
from reelhouse.plans import analytics as A


def brute_pairs(links):
    """Pair counts by the definition: every two link rows of one key with left < right."""
    by_key = defaultdict(list)
    for key, item in links:
        by_key[key].append(item)
    counts = Counter()
    for items in by_key.values():
        for a, b in combinations(items, 2):
            if a != b:
                counts[(min(a, b), max(a, b))] += 1
    return counts


def random_links(seed, keys=60, names=25):
    rnd = random.Random(seed)
    links = []
    for k in range(keys):
        size = rnd.choice([1, 1, 2, 3, 5, 8, 30])
        for _ in range(size):
            # Repeated names inside one key, an empty name and the placeholder are all allowed.
            links.append((f"k{k}", rnd.choice([f"n{rnd.randint(0, names)}", "", "Unknown"])))
    return links


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_co_occurrence_matches_definition(spark, seed):
    links = random_links(seed)
    df = spark.createDataFrame(links, "show_id string, actor_name string")
    got = {(r.a1, r.a2): r.n for r in P.co_occurrence(df, "show_id", "actor_name", "a1", "a2", "n").collect()}
    assert got == dict(brute_pairs(links))


@pytest.mark.parametrize("seed", [4, 5])
def test_pair_bounds_bound_every_pair(spark, seed):
    links = random_links(seed)
    df = spark.createDataFrame(links, "show_id string, actor_name string")
    bounds = {r.actor_name: r._bound for r in
              P.pair_bounds(P.weighted_links(df, "show_id", "actor_name"), "show_id", "actor_name").collect()}
    for (a, b), n in brute_pairs(links).items():
        assert n <= bounds[a] and n <= bounds[b]


@pytest.mark.parametrize("seed, candidates", [(6, 2), (6, 8), (7, 5), (7, 1000)])
def test_top_co_occurrence_is_exact(spark, seed, candidates):
    links = random_links(seed, keys=120)
    df = spark.createDataFrame(links, "show_id string, actor_name string")
    got = [tuple(r) for r in P.top_co_occurrence(df, "show_id", "actor_name", "a1", "a2", "n", 5,
                                                 candidates).collect()]
    ranked = sorted(brute_pairs(links).items(), key=lambda kv: (-kv[1], kv[0]))[:5]
    assert got == [(a, b, n) for (a, b), n in ranked]


@pytest.mark.parametrize("candidates", [5, 50, 20000])
def test_actor_collaborations_pruned_and_full_agree(spark, data_root, candidates):
    # 5 candidates fail the bound check and count every pair; 50 pass it on these tables.
    actor_map = jobs.catalog(spark, os.path.join(data_root, "sf0.01")).actor_map
    full = top_k(A.actor_collaborations(actor_map, None), "collaborations", 10).collect()
    assert A.actor_collaborations(actor_map, 10, candidates).collect() == full


def test_dense_ids_follow_key_order(spark):
    names = [f"name{i:03d}" for i in range(300)] + ["Zoë", "", "ann"]
    rows = [(n,) for n in names for _ in range(2)]
    df = spark.createDataFrame(rows, "name string").repartition(7)
    got = sorted((r.name, r.id) for r in dense_ids(df, ["name"], "id", num_partitions=5).collect())
    expected = sorted(set(names), key=lambda s: s.encode("utf-8"))
    assert [n for n, _ in sorted(got, key=lambda x: x[1])] == expected
    assert [i for _, i in sorted(got, key=lambda x: x[1])] == list(range(1, len(expected) + 1))


def test_dense_ids_put_null_last(spark):
    df = spark.createDataFrame([("b",), (None,), ("a",), (None,)], "t string")
    got = [(r.t, r.i) for r in dense_ids(df, ["t"], "i").orderBy("i").collect()]
    assert got == [("a", 1), ("b", 2), (None, 3)]


def test_period_change_uses_previous_row(spark):
    rows = [("g", 2019, 5), ("g", 2021, 2), ("g", None, 9), ("h", 2020, 1)]
    df = spark.createDataFrame(rows, "g string, y int, n long")
    got = {tuple(r) for r in period_change(df, "g", "y", "n").collect()}
    # 2021 compares with 2019, the NULL year with 2021; each group's first row drops out.
    assert got == {("g", 2021, 2, 5, -3), ("g", None, 9, 2, 7)}


def test_leader_per_group_breaks_ties_by_label(spark):
    rows = [(1, "b", 3), (1, "a", 3), (1, "c", 1), (2, "z", 4)]
    df = spark.createDataFrame(rows, "y int, genre string, n long")
    got = sorted(tuple(r) for r in leader_per_group(df, "y", "n", "genre").collect())
    assert got == [(1, "a", 3, 1), (2, "z", 4, 1)]


def test_top_k_breaks_ties_by_remaining_columns(spark):
    rows = [("b", 2), ("a", 2), ("c", 5), (None, 2)]
    df = spark.createDataFrame(rows, "name string, n long")
    assert [tuple(r) for r in top_k(df, "n", 3).collect()] == [("c", 5), ("a", 2), ("b", 2)]
    assert [tuple(r) for r in top_k(df, "n", 2, ascending=True).collect()] == [("a", 2), ("b", 2)]
    assert top_k(df, "n", None).count() == 4


@pytest.mark.parametrize("block_rows", [1, 3, 7, 1000])
def test_pairs_within_splits_large_groups_exactly(spark, block_rows):
    # Made-up groups: one holding most rows, a few small ones and a single.
    rows = [("hot", f"r{i:03d}") for i in range(40)] + [("b", "x1"), ("b", "x2"), ("c", "y1"),
                                                        ("d", "z1"), ("d", "z2"), ("d", "z3")]
    df = spark.createDataFrame(rows, "g string, item string")
    got = sorted(tuple(r) for r in P.pairs_within(df, "g", "item", "i1", "i2", block_rows).collect())
    by_group = defaultdict(list)
    for g, item in rows:
        by_group[g].append(item)
    expected = sorted((a, b, g) for g, items in by_group.items() for a, b in combinations(sorted(items), 2))
    assert got == expected


@pytest.mark.parametrize("seed", [8, 9])
def test_nearest_rank_quantiles_match_sorting(spark, seed):
    from reelhouse.operators.ranking import nearest_rank_quantiles

    rnd = random.Random(seed)
    # Made-up values: one group holding most rows, small groups, NULL values.
    rows = [("hot" if rnd.random() < 0.7 else f"g{rnd.randint(0, 5)}", rnd.choice([None, *range(12)]))
            for _ in range(400)]
    df = spark.createDataFrame(rows, "g string, v int")
    got = {r.g: tuple(r)[1:] for r in nearest_rank_quantiles(df, ["g"], "v", {"p50": 0.5, "p90": 0.9}).collect()}
    by_group = defaultdict(list)
    for g, v in rows:
        if v is not None:
            by_group[g].append(v)
    expected = {}
    for g, values in by_group.items():
        values.sort()
        n = len(values)
        expected[g] = (n, values[math.ceil(0.5 * n) - 1], values[math.ceil(0.9 * n) - 1], values[-1])
    assert got == expected


def test_dates_have_days_of_one_or_two_digits(spark):
    from reelhouse.functions.cleaning import bad_catalog_date

    texts = ["March 7, 2019", " MARCH  07, 2019 ", "March 007, 2019", "February 30, 2025", "2025-09-04", "", None]
    bad = spark.createDataFrame([(t,) for t in texts], "t string").select(bad_catalog_date("t").alias("bad")).collect()
    assert [r.bad for r in bad] == [False, False, True, True, True, False, False]


def test_components_of_a_long_chain_take_few_rounds(spark):
    links = [(f"v{i + d:04}", i) for i in range(600) for d in (0, 1)]
    found = connected_components(spark.createDataFrame(links, "v string, g int"), "v", "g", max_iterations=8).collect()
    assert len(found) == 601 and {r.component for r in found} == {"v0000"}


def test_independent_steps_run_at_the_same_time_and_errors_are_raised(spark):
    both = threading.Barrier(2, timeout=60)

    def step(n):
        both.wait()  # passes only while the other step runs too
        return spark.range(n).count()

    assert at_once(spark, lambda: step(3), lambda: step(5)) == [3, 5]
    with pytest.raises(ZeroDivisionError):
        at_once(spark, lambda: 1 / 0, lambda: spark.range(2).count())

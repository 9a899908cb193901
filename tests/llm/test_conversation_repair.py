"""Conversation repair against a search through all edits, on made-up turns."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from reelhouse.llm import conversation_repair as repair

SOUND = re.compile(r"(s?(ua)+)?")
FULL = {"u": "user", "a": "assistant"}
BLANKS = " \t\n\x0b\x0c\r"


def faults_of(turns):
    seen, out = set(), []
    for role, text in turns:
        last = text.rstrip(BLANKS)[-1:]
        out.append("blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last not in ".!?" else None)
        seen.add((role, text))
    return out


def all_repairs(turns):
    """Every repair with at most one new turn in a row: (cost, audit, lines)."""
    own = []
    for (role, text), fault in zip(turns, faults_of(turns)):
        ways = [(3, "D", "", None)]
        if fault in (None, "truncated"):
            more = fault == "truncated"
            ways += [(more, "K", role[:1], f"{role}:{text}")] + [(2 + more, "R", r, f"{FULL[r]}:{text}") for r in "ua"]
        own.append(ways)
    new = [(0, "", "", None)] + [(2, "I", r, f"{FULL[r]}:") for r in "ua"]
    spots = [new] + [x for ways in own for x in (ways, new)]
    for way in itertools.product(*spots):
        if SOUND.fullmatch("".join(x[2] or ("" if x[3] is None else "?") for x in way)):
            yield sum(x[0] for x in way), "".join(x[1] for x in way), [x[3] for x in way if x[3] is not None]


def conversations(rng):
    """Made-up conversations of up to four turns, with odd roles, blanks, repeats and cut texts."""
    said = ["Hi.", "Why?", "I see", "", " \n", "No! \t", "é."]
    for n in [0, 1, 1, 1, 2, 2, 2, 2, 2] + [3] * 25 + [4] * 6:
        yield [(rng.choice(["user", "assistant", "system", "user", "assistant", "tool", ""]), rng.choice(said)) for _ in range(n)]


def test_equals_the_best_of_all_repairs(spark):
    made = list(enumerate(conversations(random.Random(3))))
    rows = [(c, 2 * t, role, text, "x") for c, turns in made for t, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string").repartition(3)
    got = {r.conv_id: r for r in repair.repair_report(turns, spark.createDataFrame([(c,) for c, _ in made], "conv_id long")).collect()}
    assert len(got) == len(made)
    for c, turns in made:
        cost, audit, lines = min(all_repairs(turns))
        faults = faults_of(turns)
        roles = [role[:1] or " " for role, _ in turns]
        assert got[c].asDict() == {
            "conv_id": c, "gaps": max(len(turns) - 1, 0), **{f: faults.count(f) for f in ("blank", "duplicate", "truncated")},
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])), "cost": cost, "audit": audit,
            "repaired_sha256": hashlib.sha256("\n".join(lines).encode()).hexdigest()}, turns


def test_cut_conversations_give_the_same_repair():
    rng = random.Random(5)
    for _ in range(200):
        letters = "".join(rng.choice("suauauaSUA-=123_") for _ in range(rng.randint(1, 40)))
        size = rng.randint(1, 9)
        parts = tuple(letters[i:i + size] for i in range(0, len(letters), size))
        assert repair.lightest_repair(parts) == repair.lightest_repair((letters,))


def test_a_long_conversation_spread_over_tasks(spark):
    turns = spark.range(5000).select(
        F.lit(1).alias("conv_id"), F.col("id").alias("turn"), F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"),
        F.concat(F.col("id").cast("string"), F.when(F.col("id") == 4000, "").otherwise(".")).alias("text"))
    report = repair.repair_report(turns.where("id <> 1001")).collect()
    assert len(report) == 1 and (report[0].gaps, report[0].truncated, report[0].illegal, report[0].cost) == (1, 1, 1, 3)
    assert report[0].audit.count("I") == 1 and report[0].audit.count("K") == 4999


def test_null_columns_and_repaired_turns(spark):
    rows = [(1, None, None, None), (1, 0, "assistant", "Fine."), (1, 0, "assistant", "Fine."), (1, 3, "user", "Well?"), (2, None, "tool", None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.audit) for r in repair.repair_report(turns).collect()}
    assert got == {1: (2, 1, 1, "DIKDKI"), 2: (0, 1, 0, "D")}
    said = sorted(tuple(r) for r in repair.repaired_turns(turns).collect())
    assert said == [(1, 1, "user", ""), (1, 2, "assistant", "Fine."), (1, 3, "user", "Well?"), (1, 4, "assistant", "")]


@pytest.mark.parametrize("run", [repair.repair_report, repair.repaired_turns])
def test_empty_table(spark, run):
    assert run(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0

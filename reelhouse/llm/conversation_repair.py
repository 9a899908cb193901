"""Cheapest repair of damaged conversations, as a lightest derivation.

A sound conversation is empty, or a system turn may open it and user and
assistant turns alternate after that, the assistant last.  Turns can be kept,
given another role, deleted or inserted.

How far a repair has come is an item: the turns it has dealt with, and the role
that came last.  Rules derive further items from an item and its next turn,
adding a cost and a letter to the audit trail.  An agenda pops items in order
of (cost, audit).  No rule makes that pair smaller, so the first time an item is
popped its derivation is the lightest (Knuth's generalisation of Dijkstra's
algorithm), and the search ends when the goal is popped.

Rows are sorted and cut into chunks, so a conversation of any length is spread
over tasks; only one letter a turn, as in the audit that it gets, is gathered.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache
from heapq import heapify, heappop, heappush
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.storage import stage

_CHUNK = 256
_BLANKS = " \t\n\x0b\x0c\r"
#: A turn as one letter: its role's initial if it is fine, cut short, or has to go.
_FINE, _CUT, _GONE = "sua-", "SUA=", "123_"
_START, _SYSTEM, _USER, _ASSISTANT, _GOAL = range(5)
_NEXT = {_START: ("u", _USER), _SYSTEM: ("u", _USER), _USER: ("a", _ASSISTANT), _ASSISTANT: ("u", _USER)}
_RULES = {"keep": (0, "K"), "rerole": (2, "R"), "delete": (3, "D"), "insert": (2, "I")}


def _initial(turn: str) -> str:
    return next(_FINE[letters.index(turn)] for letters in (_FINE, _CUT, _GONE) if turn in letters)


def _derived(turn: str | None, state: int):
    """What the rules derive from an item in ``state`` and its next turn: (cost, letter, turns used, new state)."""
    role, after = _NEXT[state]
    yield *_RULES["insert"], 0, after
    if turn is None:
        return
    yield *_RULES["delete"], 1, state
    if turn not in _GONE:
        more = turn in _CUT
        yield _RULES["rerole"][0] + more, _RULES["rerole"][1], 1, after
        if _initial(turn) == role:
            yield _RULES["keep"][0] + more, _RULES["keep"][1], 1, after
        if state == _START and _initial(turn) == "s":
            yield _RULES["keep"][0] + more, _RULES["keep"][1], 1, _SYSTEM


def _lightest(turns: str, starts: dict[int, tuple[int, str]], last: bool) -> dict[int, tuple[int, str]]:
    """The lightest (cost, audit) of each state after ``turns``, or of the goal if they are the last."""
    agenda = [(cost, audit, 0, state) for state, (cost, audit) in starts.items()]
    heapify(agenda)
    final, ends = set(), {}
    while agenda and len(ends) < 4:
        cost, audit, at, state = heappop(agenda)
        if state == _GOAL:
            return {_GOAL: (cost, audit)}
        if (at, state) in final:
            continue
        final.add((at, state))
        if at == len(turns):
            if not last:
                ends[state] = cost, audit
            elif state in (_START, _ASSISTANT):
                heappush(agenda, (cost, audit, at, _GOAL))
        for more, letter, used, after in _derived(turns[at] if at < len(turns) else None, state):
            if (at + used, after) not in final:
                heappush(agenda, (cost + more, audit + letter, at + used, after))
    return ends


@lru_cache(100_000)
def lightest_repair(chunks: tuple[str, ...]) -> tuple[int, str]:
    """Cost and audit of the cheapest repair of a conversation, given one letter a turn; of several the ASCII-least."""
    ways, settled = {_START: (0, "")}, []
    for k, turns in enumerate(chunks, 1):
        ways = _lightest(turns, ways, k == len(chunks))
        # What all ways have in common can't change any more.
        shared = commonprefix([audit for _, audit in ways.values()])
        settled.append(shared)
        ways = {state: (cost, audit[len(shared):]) for state, (cost, audit) in ways.items()}
    cost, rest = ways[_GOAL]
    return cost, "".join(settled) + rest


def steps(chunks: tuple[str, ...], audit: str) -> list[list[str]]:
    """For each turn what to write: k (the turn), U, A (it with another role), u, a (an empty one), in order."""
    out, state, letters = [], _START, iter(audit)
    for turns in chunks:
        rows = []
        for turn in turns:
            own = ""
            for letter in letters:
                role, after = _NEXT[state]
                if letter == "K" and _initial(turn) == "s":
                    after = _SYSTEM
                own += {"I": role, "R": role.upper(), "K": "k", "D": ""}[letter]
                state = state if letter == "D" else after
                if letter != "I":
                    break
            rows.append(own)
        out.append(rows)
    for _ in letters:  # turns added after the last one
        role, state = _NEXT[state]
        out[-1][-1] += role
    return out


def _turn_letter(initial: Column, letters: str) -> Column:
    return F.translate(initial, _FINE, letters)


def _judged(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The turns in their conversations' order (place), and each one's first fault, letter and chunk.

    Rows of one turn number are ordered by role and text.
    """
    kept = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role"]
    # Ranges cut a very long conversation into several tasks; whole texts needn't be sampled for that.
    placed = stage(kept.repartitionByRange(*order, F.substring("text", 1, 32)).sortWithinPartitions(*order, "text")
                   .withColumn("place", F.monotonically_increasing_id()))
    full = F.rtrim("text", F.lit(_BLANKS))
    initial = F.substring("role", 1, 1)
    seen = placed.select("conv_id", "turn", "place", F.unhex(F.md5(F.concat("role", F.lit("\0"), "text").cast("binary"))).alias("said"),
                         F.when(initial.isin("s", "u", "a"), initial).otherwise("-").alias("initial"),
                         F.when(full == "", "blank").when(~F.right(full, F.lit(1)).isin(".", "!", "?"), "truncated").alias("fault"))
    first = seen.where("fault IS NULL OR fault <> 'blank'").groupBy("conv_id", "said").agg(F.min("place").alias("place"))
    known = seen.join(first.select("place", F.lit(True).alias("is_first")), "place", "left")
    fault = F.when(F.col("fault") == "blank", "blank").when(F.col("is_first").isNull(), "duplicate").otherwise(F.col("fault"))
    judged = known.select("conv_id", "turn", "place", "initial", fault.alias("fault"))
    letter = (F.when(F.col("fault").isin("blank", "duplicate"), _turn_letter(F.col("initial"), _GONE))
              .when(F.col("fault") == "truncated", _turn_letter(F.col("initial"), _CUT)).otherwise(F.col("initial")))
    return placed, stage(judged.withColumns({"letter": letter, "chunk": F.floor(F.col("place") / _CHUNK)}))


def _plans(judged: DataFrame) -> DataFrame:
    """conv_id, cost, audit, illegal and, for each chunk, its first place and the steps of its turns."""
    letters = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "letter"))), lambda x: x["letter"]), "")
    chunks = judged.groupBy("conv_id", "chunk").agg(F.min("place").alias("first"), letters.alias("letters"))
    whole = chunks.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("first", "letters"))).alias("chunks"))

    def plan(batches):
        for batch in batches:
            rows = []
            for chunks in batch.column("chunks").to_pylist():
                turns = tuple(c["letters"] for c in chunks)
                cost, audit = lightest_repair(turns)
                initials = "".join(_initial(t) for part in turns for t in part)
                illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
                rows.append((cost, audit, illegal, [{"first": c["first"], "steps": s} for c, s in zip(chunks, steps(turns, audit))]))
            columns = list(zip(*rows)) or [()] * 4
            kinds = pa.int64(), pa.string(), pa.int64(), pa.list_(pa.struct([("first", pa.int64()), ("steps", pa.list_(pa.string()))]))
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                                             ["conv_id", "cost", "audit", "illegal", "plans"])

    kind = judged.schema["conv_id"].dataType.simpleString()
    return whole.mapInArrow(plan, f"conv_id {kind}, cost long, audit string, illegal long, "
                                  "plans array<struct<first:long,steps:array<string>>>")


def _rewritten(placed: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns after repair: conv_id, place and step (their order), role and text."""
    spread = plans.select("conv_id", F.inline("plans")).select("conv_id", F.posexplode("steps").alias("_n", "_own"), "first")
    spread = spread.where("_own <> ''").select((F.col("first") + F.col("_n")).alias("place"), F.split("_own", "").alias("_steps"))
    steps_of = placed.join(spread, "place").select("conv_id", "place", "role", "text", F.posexplode("_steps").alias("step", "_do"))
    given = F.lower("_do")
    return steps_of.where("_do <> ''").select(
        "conv_id", "place", "step", F.when(given == "u", "user").when(given == "a", "assistant").otherwise(F.col("role")).alias("role"),
        F.when(F.col("_do").isin("u", "a"), "").otherwise(F.col("text")).alias("text"))


def _digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, read in order and never held whole."""

    def digest(batches):
        conversation, so_far = None, None
        for batch in batches:
            ids, digests = [], []
            for key, line in zip(batch.column("conv_id").to_pylist(), batch.column("line").to_pylist()):
                if so_far is not None and key == conversation:
                    so_far.update(b"\n")
                else:
                    if so_far is not None:
                        ids.append(conversation)
                        digests.append(so_far.hexdigest())
                    conversation, so_far = key, hashlib.sha256()
                so_far.update(line.encode())
            yield row(ids, digests, batch.schema.field("conv_id").type)
        if so_far is not None:
            yield row([conversation], [so_far.hexdigest()], batch.schema.field("conv_id").type)

    def row(ids, digests, kind):
        return pa.RecordBatch.from_arrays([pa.array(ids, kind), pa.array(digests, pa.string())], ["conv_id", "repaired_sha256"])

    lines = repaired.select("conv_id", "place", "step", F.concat("role", F.lit(":"), "text").alias("line"))
    return (lines.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step").select("conv_id", "line")
            .mapInArrow(digest, f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}, repaired_sha256 string"))


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The turns (conv_id, turn, role, text) after the cheapest repair: conv_id, position from 1, role and text.

    A turn must go if it is blank or says what an earlier one of its role said.
    Keeping one that doesn't end in ``.``, ``!`` or ``?`` costs 1, another role
    2, an empty turn 2, a deletion 3.  Null roles and texts count as empty,
    null turn numbers come first.  Conversations that lose all turns are gone.
    """
    placed, judged = _judged(turns)
    order = Window.partitionBy("conv_id").orderBy("place", "step")
    return _rewritten(placed, _plans(judged)).select("conv_id", F.row_number().over(order).alias("position"), "role", "text")


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """What ails each conversation and what its repair costs; see :func:`repaired_turns` for the rules.

    conv_id, gaps (turn numbers missing), blank, duplicate and truncated (turns
    by their first fault), illegal (neighbouring roles that don't go together),
    cost, audit (K, R, D and I for turns kept, given another role, deleted and
    inserted) and repaired_sha256.  ``conversations`` (conv_id) adds those
    without any turn, with zeros and the digest of nothing.  Repeated turns are
    turns of their own.
    """
    placed, judged = _judged(turns)
    plans = stage(_plans(judged))
    turn_span = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    faults = judged.groupBy("conv_id").agg(
        F.coalesce(turn_span, F.lit(0)).cast("long").alias("gaps"),
        *(F.count(F.when(F.col("fault") == name, 1)).alias(name) for name in ("blank", "duplicate", "truncated")))
    parts = [faults, plans.drop("plans"), _digests(_rewritten(placed, plans))]
    keys = (conversations if conversations is not None else turns).select("conv_id").distinct()
    report = keys
    for part in parts:
        other = part.withColumnRenamed("conv_id", "_id")
        report = report.join(other, F.col("conv_id").eqNullSafe(F.col("_id")), "left").drop("_id")
    return report.select(
        "conv_id", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"))

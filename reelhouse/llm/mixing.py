"""Mix sources to target weights by pivotal dependent rounding, in DataFrame operations only.

Every document of a source should occur ``target / source size`` times.  The
whole part is plain; the fraction must become 0 or 1 for each document while
the source's words stay near their target.  Pivotal rounding pairs two
fractions and moves mass from one to the other at random until one of them is
0 or 1, so their sum never changes.  Here, blocks of documents of similar size
are reduced to one remaining fraction each; those meet in blocks again, until
each source has one left, which is rounded alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.storage import stage
from reelhouse.llm.text import WORD
from reelhouse.operators.ids import dense_ids

_BLOCK = 64
_UNIT = "struct<doc_id:bigint,twin:int,size:bigint,part:double>"


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Per source: source_size and target, from ``sizes`` (source, size).

    Sources in code-point order, null last, weigh ``weights``, repeating.  They
    split ``share`` times all sizes by weight; none gets more than ``most``
    times its own size, and what is over is split again among the others.
    """
    totals = stage(sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
    numbered = dense_ids(totals, ["source"], "_n").withColumnRenamed("source", "_source")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.col("_n") - 1) % len(weights) + 1).cast("int"))
    weighted = stage(totals.join(numbered, F.col("source").eqNullSafe(F.col("_source")))
                     .select("source", "source_size", weight.alias("_w")))
    ceiling, full, level = most * F.col("source_size"), -1, 0.0
    while True:  # each pass fills at least one more source, and all that a level overflows
        over = ceiling <= level * F.col("_w")
        now = weighted.agg(F.count(F.when(over, 1)).alias("full"), F.sum(F.when(over, ceiling).otherwise(0.0)).alias("held"),
                           F.sum(F.when(~over, F.col("_w")).otherwise(0.0)).alias("open"),
                           F.sum("source_size").alias("all")).first()
        if now["full"] == full or not now["open"]:
            break
        full, level = now["full"], (share * now["all"] - now["held"]) / now["open"]
    return weighted.select("source", "source_size", F.least(ceiling, level * F.col("_w")).alias("target"))


def _chance(seed: int, *columns: Column) -> Column:
    """A number in [0, 1) that depends only on ``seed`` and the values."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / F.lit(float(1 << 53))


def _settle(units: Column, seed: int) -> Column:
    """Fold units pair by pair: the settled ones with ``part`` 0 or 1, and the last one with what is left."""

    def unit(x: Column, part: Column) -> Column:
        return F.struct(x["doc_id"].alias("doc_id"), x["twin"].alias("twin"), x["size"].alias("size"), part.alias("part"))

    def pair(state: Column, x: Column) -> Column:
        a, b = state["last"], x
        mass = a["part"] + b["part"]
        draw = _chance(seed, a["doc_id"], a["twin"], b["doc_id"], b["twin"])
        low = mass < 1
        # Below 1 one of them falls to 0 and the other takes all; else one rises to 1 and the other keeps the rest.
        first_stays = F.when(low, draw * mass < a["part"]).otherwise(draw * (2 - mass) >= 1 - b["part"])
        settled, rest = F.when(low, 0.0).otherwise(1.0), F.when(low, mass).otherwise(mass - 1)
        return F.struct(
            F.concat(state["done"], F.array(F.when(first_stays, unit(b, settled)).otherwise(unit(a, settled)))).alias("done"),
            F.when(first_stays, unit(a, rest)).otherwise(unit(b, rest)).alias("last"))

    start = F.struct(F.array().cast(f"array<{_UNIT}>").alias("done"), units[0].alias("last"))
    return F.aggregate(F.slice(units, 2, _BLOCK * 1000), start, pair)


def pivotal_rounding(units: DataFrame, seed: int = 17) -> DataFrame:
    """Round ``part`` (0 to 1) of each unit (source, doc_id, twin, size) to 0 or 1, keeping each source's sum.

    doc_id and twin together name a unit.  Equal seeds give equal results.
    """
    done, level = None, 0
    units = stage(units)
    while True:
        # Documents of about the same size settle first among themselves, then with the rest of their source.
        kind = F.floor(F.log2(F.col("size").cast("double")) * 4).cast("int") if level == 0 else F.lit(0)
        typed = units.withColumn("_kind", kind)
        counts = typed.groupBy("source", "_kind").agg(F.ceil(F.count("*") / _BLOCK).alias("_blocks"))
        counts = counts.select(F.col("source").alias("_source"), F.col("_kind").alias("_k"), "_blocks")
        blocks = (typed.join(counts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_kind") == F.col("_k")))
                  .withColumn("_block", F.pmod(F.xxhash64(F.lit(seed + level), "doc_id", "twin"), F.col("_blocks"))))
        listed = F.array_sort(F.collect_list(F.struct("size", "doc_id", "twin", "part")))
        units_of = F.transform(listed, lambda x: F.struct(x["doc_id"].alias("doc_id"), x["twin"].alias("twin"),
                                                          x["size"].alias("size"), x["part"].alias("part")))
        folded = stage(blocks.groupBy("source", "_kind", "_block").agg(units_of.alias("_units"))
                       .select("source", _settle(F.col("_units"), seed + level).alias("_s")))
        settled = folded.select("source", F.inline("_s.done"))
        done = settled if done is None else done.unionByName(settled)
        units = folded.select("source", "_s.last.*")
        level += 1
        if folded.groupBy("source").count().agg(F.max("count")).first()[0] in (None, 1):
            break
    last = units.withColumn("part", F.when(_chance(seed + 99, "doc_id", "twin") < F.col("part"), 1.0).otherwise(0.0))
    return done.unionByName(last)


def _words() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")


def mixed_documents(documents: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                    most: float = 2.0, seed: int = 17) -> DataFrame:
    """How often the mix takes each document.

    doc_id, source, twin (numbers equal doc_ids), size (words; null text: 0),
    source_size, target (its source's) and copies.  Documents without words and
    those of a source without words are taken 0 times.  ``most`` bounds copies.
    """
    sizes = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
                             _words().alias("size"), F.xxhash64("text").alias("_text"))
    twin = F.row_number().over(Window.partitionBy("doc_id").orderBy("source", "size", "_text")).cast("int")
    sizes = stage(sizes.withColumn("twin", twin).drop("_text"))
    targets = source_targets(sizes, weights, share, most).withColumnRenamed("source", "_source")
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    each = stage(sizes.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
                 .withColumn("_whole", F.when(F.col("size") > 0, F.floor(ratio)).otherwise(0))
                 .withColumn("part", F.when(F.col("size") > 0, ratio - F.floor(ratio)).otherwise(0.0)))
    open_units = each.where("part > 0").select("source", "doc_id", "twin", "size", "part")
    rounded = pivotal_rounding(open_units, seed).select(F.col("doc_id").alias("_d"), F.col("twin").alias("_t"), F.col("part").alias("_up"))
    copies = F.col("_whole") + F.coalesce(F.col("_up"), F.lit(0.0))
    return (each.join(rounded, F.col("doc_id").eqNullSafe(F.col("_d")) & (F.col("twin") == F.col("_t")), "left")
            .select("doc_id", "source", "twin", "size", "source_size", "target", copies.cast("long").alias("copies")))


def repeated_to_targets(documents: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                        most: float = 2.0, seed: int = 17) -> DataFrame:
    """``documents`` with each row as often as the mix takes it.

    Rows without words, null and empty texts among them, are never taken.
    Repeated rows count as documents of their own.
    """
    copies = mixed_documents(documents, weights, share, most, seed).where("copies > 0").select(
        F.col("doc_id").alias("_d"), F.col("twin").alias("_t"), F.col("copies").cast("int").alias("_copies"))
    twin = F.row_number().over(Window.partitionBy(F.col("doc_id").cast("long")).orderBy(F.col("source").cast("string"), _words(), F.xxhash64("text")))
    return (documents.withColumn("_twin", twin)
            .join(copies, F.col("doc_id").cast("long").eqNullSafe(F.col("_d")) & (F.col("_twin") == F.col("_t")))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*documents.columns))

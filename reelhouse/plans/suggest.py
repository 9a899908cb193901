"""Genre suggestions for titles that have no genre list.

A naive Bayes style model learned from titles that have genres.  A
title's features are its description and title search terms, its cast names,
its director (placeholders excluded) and its content type.  Training and scoring are joins
and aggregates:

* counts of each (feature, genre) over labelled titles, with map-side
  combining (a very common feature is pre-aggregated before the shuffle);
* per (feature, genre), the shrunken log lift of the genre given the
  feature, so a title is scored by joining only the features it has.

The result lists, per unlabelled title, the ``k`` best genres with their
log-scores.  The ``k`` most common genres are candidates for every title, so
one whose features were never seen gets those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.plans.graph import PLACEHOLDERS


def title_features(titles: DataFrame, actor_map: DataFrame, vectors: DataFrame) -> DataFrame:
    """Distinct (show_id, feature) rows: ``w:`` search terms, ``a:`` cast names, ``d:`` directors, ``t:`` type."""
    words = vectors.select("show_id", F.inline_outer("search_vector")).where(F.col("term").isNotNull()) \
        .select("show_id", F.concat(F.lit("w:"), "term").alias("feature"))
    cast = actor_map.where(~F.col("actor_name").isin(*PLACEHOLDERS)) \
        .select("show_id", F.concat(F.lit("a:"), "actor_name").alias("feature"))
    directors = titles.where(~F.col("director").isin(*PLACEHOLDERS)) \
        .select("show_id", F.concat(F.lit("d:"), "director").alias("feature"))
    kinds = titles.where(F.col("type").isNotNull()).select("show_id", F.concat(F.lit("t:"), "type").alias("feature"))
    return words.unionByName(cast).unionByName(directors).unionByName(kinds).distinct()


def labels(genre_map: DataFrame) -> DataFrame:
    """Distinct (show_id, genre_name) of titles with a genre list."""
    return genre_map.where(F.col("genre_name") != "").select("show_id", "genre_name").distinct()


def train(features: DataFrame, labelled: DataFrame, shrink: float = 500.0) -> tuple[DataFrame, DataFrame]:
    """(feature weights, genre priors) of a shrunken-lift naive Bayes model.

    A feature's evidence for a genre is the log lift of the genre among
    titles having the feature, shrunk toward the prior with ``shrink``
    pseudo-titles: ``log(1 + c / (shrink * p))`` for a feature seen ``c``
    times with a genre of prior ``p``.  A feature that says nothing about
    genres adds about the same amount to every genre, so rankings fall back
    to the prior when the features carry no signal.  Shrinking also keeps a
    name seen once from counting as evidence.
    """
    n_titles = labelled.select("show_id").distinct().count()
    docs = labelled.groupBy("genre_name").agg(F.count(F.lit(1)).alias("docs"))
    genres = docs.select("genre_name", (F.col("docs") / F.lit(n_titles)).alias("p"))
    counts = (features.join(labelled, "show_id")
              .groupBy("feature", "genre_name").agg(F.count(F.lit(1)).alias("c")))
    weights = counts.join(genres, "genre_name").select(
        "feature", "genre_name", F.log1p(F.col("c") / (F.lit(shrink) * F.col("p"))).alias("weight"))
    return weights, genres.select("genre_name", F.log("p").alias("prior"))


def suggest(titles: DataFrame, features: DataFrame, weights: DataFrame, genres: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` best genres of every title in ``titles``: show_id, genre_name, score, rank."""
    common = [r["genre_name"] for r in genres.orderBy(F.desc("prior"), "genre_name").limit(k).collect()]
    candidates = titles.select("show_id", F.explode(F.array(*[F.lit(g) for g in common]).cast("array<string>")).alias("genre_name"),
                               F.lit(0.0).alias("weight"))
    found = features.join(titles, "show_id", "left_semi").join(weights, "feature").select("show_id", "genre_name", "weight")
    partial = (found.unionByName(candidates).groupBy("show_id", "genre_name")
               .agg(F.sum("weight").alias("_w")))
    scored = partial.join(genres, "genre_name").select(
        "show_id", "genre_name", (F.col("prior") + F.col("_w")).alias("score"))
    w = Window.partitionBy("show_id").orderBy(F.col("score").desc(), F.col("genre_name").asc())
    return (scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("show_id", "genre_name", "score", F.col("rank").cast("int")))


def genre_suggestion(titles: DataFrame, actor_map: DataFrame, genre_map: DataFrame, vectors: DataFrame,
                     k: int = 3) -> DataFrame:
    """Suggested genres for every title without a genre list."""
    feats = title_features(titles, actor_map, vectors).checkpoint(eager=True)
    labelled = labels(genre_map)
    weights, genres = train(feats, labelled)
    unlabelled = titles.select("show_id").distinct().join(labelled.select("show_id"), "show_id", "left_anti")
    return suggest(unlabelled, feats, weights, genres, k)


def holdout_hit_rate(titles: DataFrame, actor_map: DataFrame, genre_map: DataFrame, vectors: DataFrame,
                     fraction: float = 0.2, seed: int = 7, k: int = 1) -> DataFrame:
    """Share of held-out labelled titles whose top-``k`` suggestions include one of their genres.

    Also reports the same share for always suggesting the ``k`` most common
    genres, as a baseline.
    """
    feats = title_features(titles, actor_map, vectors).checkpoint(eager=True)
    labelled = labels(genre_map)
    shows = labelled.select("show_id").distinct()
    held = shows.where(F.abs(F.xxhash64("show_id", F.lit(seed))) % 1000 < int(fraction * 1000))
    train_labels = labelled.join(held, "show_id", "left_anti")
    weights, genres = train(feats, train_labels)
    guesses = suggest(held, feats, weights, genres, k)
    hits = guesses.join(labelled, ["show_id", "genre_name"], "left_semi").select("show_id").distinct()
    common = (train_labels.groupBy("genre_name").count()
              .orderBy(F.desc("count"), "genre_name").limit(k).select("genre_name"))
    baseline = labelled.join(held, "show_id", "left_semi").join(common, "genre_name", "left_semi") \
        .select("show_id").distinct()
    total = held.count()
    return held.sparkSession.createDataFrame(
        [(total, hits.count() / max(total, 1), baseline.count() / max(total, 1))],
        "held_out long, hit_rate double, baseline_rate double")

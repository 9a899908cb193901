"""Applying the catalog's change feed.

A message either replaces a title's whole record (``upsert``) or removes it
(``delete``).  Per title the winning message has the greatest ``sent_at``,
then the greatest ``update_id``; arrival order does not matter, and repeated
deliveries (exact copies) cannot change a maximum.  The winner is found with
an ordinary aggregate (``max`` of a struct), which combines partial maxima on
the map side: the one very busy title costs no more than any other.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.cleaning import bad_catalog_date, bad_duration
from reelhouse.plans.analytics import genre_trend
from reelhouse.plans.normalize import CatalogFrames
from reelhouse.schema import RAW_COLUMNS, RECORD_COLUMNS

#: Default moment for the as-of view of the catalog.
DEFAULT_CUTOFF = datetime(2025, 6, 30, 23, 59, 59, tzinfo=timezone.utc)
LATE_AFTER_SECONDS = 24 * 3600


def with_validity(updates: DataFrame) -> DataFrame:
    """Add ``bad_date`` and ``bad_duration`` flags to upserts (false for deletes)."""
    upsert = F.col("change") == "upsert"
    return updates.withColumns({
        "bad_date": upsert & F.coalesce(bad_catalog_date("date_added"), F.lit(False)),
        "bad_duration": upsert & F.coalesce(bad_duration("type", "duration"), F.lit(False)),
    })


def valid_messages(updates: DataFrame) -> DataFrame:
    """Deletes and upserts whose record passes validation."""
    flagged = with_validity(updates)
    return flagged.where(~(F.col("bad_date") | F.col("bad_duration"))).drop("bad_date", "bad_duration")


def update_quarantine(updates: DataFrame) -> DataFrame:
    """One row per distinct invalid upsert with the reasons."""
    flagged = with_validity(updates.where(F.col("change") == "upsert"))
    return (flagged.where(F.col("bad_date") | F.col("bad_duration"))
            .select("update_id", "show_id", "bad_date", "bad_duration")
            .dropDuplicates(["update_id"]))


def winner_struct() -> Column:
    """Struct ordered by (sent_at, update_id) carrying the whole message."""
    return F.struct(F.col("sent_at"), F.col("update_id"), F.col("change"),
                    *[F.col(c) for c in RECORD_COLUMNS])


def winning_messages(updates: DataFrame) -> DataFrame:
    """The winning valid message per show_id: columns show_id, update_id, change and the record."""
    best = valid_messages(updates).groupBy("show_id").agg(F.max(winner_struct()).alias("_w"))
    return best.select("show_id", F.col("_w.update_id").alias("update_id"), F.col("_w.change").alias("change"),
                       F.col("_w.sent_at").alias("sent_at"), *[F.col(f"_w.{c}").alias(c) for c in RECORD_COLUMNS])


def apply_winners(base: DataFrame, winners: DataFrame) -> DataFrame:
    """Overlay winning messages on the base catalog.

    Titles without a winning message stay (``last_update_id`` NULL); a
    winning upsert replaces or adds the record; a winning delete removes it.
    Both sides hold one row per show_id, so the anti-join and union never
    multiply rows.
    """
    untouched = (base.join(winners.select("show_id"), "show_id", "left_anti")
                 .select(*RAW_COLUMNS, F.lit(None).cast("long").alias("last_update_id")))
    upserted = (winners.where(F.col("change") == "upsert")
                .select(*RAW_COLUMNS, F.col("update_id").alias("last_update_id")))
    return untouched.unionByName(upserted)


def merge_updates(base: DataFrame, updates: DataFrame) -> DataFrame:
    """The catalog after applying every message of the feed."""
    return apply_winners(base, winning_messages(updates))


def title_history(base: DataFrame, updates: DataFrame) -> DataFrame:
    """Every version of each title's record, numbered in time order, with the time it was valid.

    The loaded record is the first version.  Each valid upsert starts another,
    until the title's next message; a delete only ends one.  Of messages sent
    at one moment the greatest ``update_id`` counts.

    A title's messages are put in order month by month, and then its months, so
    the messages of a very busy title are sorted by many tasks.
    """
    best = valid_messages(updates).groupBy("show_id", "sent_at").agg(F.max(winner_struct()).alias("_w"))
    month = F.date_trunc("month", "sent_at")
    messages = best.select("show_id", "sent_at", month.alias("_month"), "_w.update_id", (F.col("_w.change") == "upsert").alias("_is_version"),
                           *[F.col(f"_w.{c}").alias(c) for c in RECORD_COLUMNS])
    inside = Window.partitionBy("show_id", "_month").orderBy("sent_at")
    upserts = F.count(F.when(F.col("_is_version"), 1))
    placed = messages.withColumns({"_next": F.lead("sent_at").over(inside),
                                   "_n": upserts.over(inside.rowsBetween(Window.unboundedPreceding, 0))})
    months = (best.select("show_id", "sent_at", month.alias("_month"), (F.col("_w.change") == "upsert").alias("_is_version"))
              .groupBy("show_id", "_month").agg(F.min("sent_at").alias("_first"), upserts.alias("_upserts")))
    in_turn = Window.partitionBy("show_id").orderBy("_month")
    loaded = base.select(F.col("show_id"), F.lit(1).alias("_loaded"))
    months = months.join(loaded, "show_id", "left").select(
        "show_id", "_month", F.lead("_first").over(in_turn).alias("_next_month"),
        (F.coalesce("_loaded", F.lit(0))
         + F.coalesce(F.sum("_upserts").over(in_turn.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).alias("_before"))
    columns = ["show_id", "version", *RECORD_COLUMNS, "valid_from", "valid_to", "update_id"]
    sent = placed.where("_is_version").join(months, ["show_id", "_month"]).withColumns({
        "version": (F.col("_before") + F.col("_n")).cast("int"), "valid_from": F.col("sent_at"),
        "valid_to": F.coalesce("_next", "_next_month")})
    ends = best.groupBy("show_id").agg(F.min("sent_at").alias("valid_to"))
    first = base.join(ends, "show_id", "left").withColumns({
        "version": F.lit(1), "valid_from": F.lit(None).cast("timestamp"), "update_id": F.lit(None).cast("long")})
    return first.select(*columns).unionByName(sent.select(*columns))


def genre_year_drift(base: DataFrame, updates: DataFrame, stored: DataFrame) -> DataFrame:
    """Years and genres whose ``stored`` title counts the change feed has made wrong.

    ``stored`` (year_added, genre_name, total_titles) counts ``base``.  Only changed
    titles are cleaned and counted, before and after; the difference is the drift.
    """
    winners = winning_messages(updates)
    before = CatalogFrames(base.join(winners.select("show_id"), "show_id", "left_semi"))
    after = CatalogFrames(winners.where("change = 'upsert'").select(*RAW_COLUMNS))
    sides = [genre_trend(c.titles, c.genre_map).withColumn("_by", F.col("total_titles") * sign) for c, sign in ((before, -1), (after, 1))]
    drift = (sides[0].unionByName(sides[1]).groupBy("year_added", "genre_name").agg(F.sum("_by").alias("drift"))
             .where("drift <> 0"))
    old = stored.select(F.col("year_added").alias("_year"), F.col("genre_name").alias("_genre"), "total_titles")
    count = F.coalesce("total_titles", F.lit(0))
    return (drift.join(old, F.col("year_added").eqNullSafe(F.col("_year")) & (F.col("genre_name") == F.col("_genre")), "left")
            .select("year_added", "genre_name", count.alias("stored_titles"), (count + F.col("drift")).alias("current_titles"), "drift"))


def invalid_file_records(records: DataFrame) -> Column:
    """Whether a delivered record has no ``show_id`` or couldn't be sent as an upsert."""
    return (F.coalesce(F.col("show_id") == "", F.lit(True)) | F.coalesce(bad_catalog_date("date_added"), F.lit(False))
            | F.coalesce(bad_duration("type", "duration"), F.lit(False)))


def consolidate(base: DataFrame, records: DataFrame, updates: DataFrame) -> DataFrame:
    """One current record per title from the load, delivered files and the change feed, and which of them it is from.

    ``records`` are valid file records with file_name, record_number and the
    file's received_at.  The latest wins; the load is older than all else.  At
    one moment a message beats a file, then the greatest update_id or file name
    and record number win.  So the order of loading doesn't matter, and the
    winner is a maximum, which Spark combines before the shuffle.
    """
    record = [F.col(c) for c in RECORD_COLUMNS]

    def candidates(df: DataFrame, time: Column, source: str, name: Column, number: Column, change: Column) -> DataFrame:
        rank = {"load": 0, "file": 1, "feed": 2}[source]
        return df.select("show_id", F.struct(time.cast("timestamp").alias("time"), F.lit(rank).alias("rank"), name.cast("string").alias("name"),
                                             number.cast("long").alias("number"), change.alias("change"), F.lit(source).alias("source"), *record).alias("_w"))

    none, upsert = F.lit(None), F.lit("upsert")
    everything = (candidates(base, none, "load", none, none, upsert)
                  .unionByName(candidates(records, F.col("received_at"), "file", F.col("file_name"), F.col("record_number"), upsert))
                  .unionByName(candidates(valid_messages(updates), F.col("sent_at"), "feed", none, F.col("update_id"), F.col("change"))))
    winners = everything.groupBy("show_id").agg(F.max("_w").alias("_w")).where("_w.change = 'upsert'")
    return winners.select("show_id", *[F.col(f"_w.{c}").alias(c) for c in RECORD_COLUMNS], F.col("_w.source").alias("source"))


def catalog_as_of(base: DataFrame, updates: DataFrame, cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """The catalog as known at ``cutoff``: only messages received by then exist."""
    received = updates.where(F.col("received_at") <= F.lit(cutoff))
    return merge_updates(base, received)


def utc_day(c: str) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(c)) / F.lit(86_400_000_000)).cast("int"))


def distinct_messages(updates: DataFrame) -> DataFrame:
    """One row per update_id; repeats are exact copies."""
    return updates.dropDuplicates(["update_id"])


def daily_change_counts(updates: DataFrame) -> DataFrame:
    """Distinct messages per UTC sent day and kind."""
    return (distinct_messages(updates.select("update_id", "sent_at", "change"))
            .groupBy(utc_day("sent_at").alias("sent_day"), "change")
            .agg(F.count(F.lit(1)).alias("messages")))


def update_history_summary(updates: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per title: distinct upserts and deletes, first and last sent, late messages."""
    msgs = distinct_messages(updates.select("update_id", "show_id", "change", "sent_at", "received_at"))
    late = (F.unix_micros("received_at") - F.unix_micros("sent_at")) > F.lit(late_after_seconds * 1_000_000)
    return msgs.groupBy("show_id").agg(
        F.count(F.when(F.col("change") == "upsert", 1)).alias("upserts"),
        F.count(F.when(F.col("change") == "delete", 1)).alias("deletes"),
        F.min("sent_at").alias("first_sent"), F.max("sent_at").alias("last_sent"),
        F.count(F.when(late, 1)).alias("late_messages"))


def title_churn_by_month(base: DataFrame, updates: DataFrame) -> DataFrame:
    """Per UTC month of ``sent_at``: distinct titles upserted, deleted and newly created.

    A new title is an upserted ``show_id`` absent from the base catalog.
    Messages are first reduced to distinct (month, title, kind) rows, an
    aggregate keyed on the title that spreads evenly; the per-month counts
    are then partial counts combined on the map side, so a month holding a
    third of the feed is no slower than any other.
    """
    month = F.trunc(utc_day("sent_at"), "month")
    touched = updates.select(month.alias("month"), "show_id", "change").distinct()
    known = base.select("show_id").withColumn("_known", F.lit(True))
    flagged = touched.join(known, "show_id", "left")
    upsert = F.col("change") == "upsert"
    return flagged.groupBy("month").agg(
        F.count(F.when(upsert, 1)).alias("upserted_titles"),
        F.count(F.when(F.col("change") == "delete", 1)).alias("deleted_titles"),
        F.count(F.when(upsert & F.col("_known").isNull(), 1)).alias("new_titles"))


# Reference SQL (DuckDB), over views title_rows and title_updates.
_VALID_UPDATES = """
msgs AS (SELECT DISTINCT * FROM title_updates),
checked AS (
  SELECT *,
    change = 'upsert' AND nullif(regexp_replace(trim(date_added, ' '), ' +', ' ', 'g'), '') IS NOT NULL
      AND try_strptime(nullif(regexp_replace(trim(date_added, ' '), ' +', ' ', 'g'), ''), '%B %d, %Y') IS NULL
      AS bad_date,
    change = 'upsert' AND type IN ('Movie', 'TV Show') AND duration IS NOT NULL
      AND (NOT regexp_matches(split_part(duration, ' ', 1), '^[+-]?[0-9]+$')
           OR try_cast(split_part(duration, ' ', 1) AS INTEGER) IS NULL) AS bad_duration
  FROM msgs {where}
),
winners AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY show_id ORDER BY sent_at DESC, update_id DESC) AS rn
    FROM checked WHERE NOT (bad_date OR bad_duration)) WHERE rn = 1
)"""
_MERGED = """
SELECT r.*, CAST(NULL AS BIGINT) AS last_update_id FROM title_rows r
WHERE r.show_id NOT IN (SELECT show_id FROM winners)
UNION ALL
SELECT show_id, type, title, director, cast_members, country, date_added, release_year, rating,
       duration, listed_in, description, update_id AS last_update_id
FROM winners WHERE change = 'upsert'"""
CATALOG_UPDATE_MERGE_SQL = "WITH " + _VALID_UPDATES.format(where="") + _MERGED
CATALOG_AS_OF_SQL = "WITH " + _VALID_UPDATES.format(
    where="WHERE received_at <= TIMESTAMPTZ '2025-06-30 23:59:59+00'") + _MERGED
UPDATE_QUARANTINE_SQL = "WITH " + _VALID_UPDATES.format(where="") + """
SELECT update_id, show_id, bad_date, bad_duration FROM checked
WHERE change = 'upsert' AND (bad_date OR bad_duration)"""
DAILY_CHANGE_COUNTS_SQL = """
SELECT CAST(timezone('UTC', sent_at) AS DATE) AS sent_day, change, count(DISTINCT update_id) AS messages
FROM title_updates GROUP BY 1, 2"""
UPDATE_HISTORY_SUMMARY_SQL = """
WITH msgs AS (SELECT DISTINCT update_id, show_id, change, sent_at, received_at FROM title_updates)
SELECT show_id, count(*) FILTER (WHERE change = 'upsert') AS upserts,
       count(*) FILTER (WHERE change = 'delete') AS deletes,
       min(sent_at) AS first_sent, max(sent_at) AS last_sent,
       count(*) FILTER (WHERE received_at > sent_at + INTERVAL 24 HOUR) AS late_messages
FROM msgs GROUP BY show_id"""
TITLE_CHURN_BY_MONTH_SQL = """
WITH touched AS (
  SELECT DISTINCT CAST(date_trunc('month', timezone('UTC', sent_at)) AS DATE) AS month, show_id, change
  FROM title_updates)
SELECT month,
       count(DISTINCT show_id) FILTER (WHERE change = 'upsert') AS upserted_titles,
       count(DISTINCT show_id) FILTER (WHERE change = 'delete') AS deleted_titles,
       count(DISTINCT show_id) FILTER (WHERE change = 'upsert'
                                       AND show_id NOT IN (SELECT show_id FROM title_rows)) AS new_titles
FROM touched GROUP BY month"""
TITLE_HISTORY_SQL = "WITH " + _VALID_UPDATES.format(where="") + """,
sent AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY show_id, sent_at ORDER BY update_id DESC) AS pick
  FROM checked WHERE NOT (bad_date OR bad_duration)) WHERE pick = 1),
events AS (
  SELECT show_id, 'upsert' AS change, NULL AS valid_from, NULL AS update_id, type, title, director, cast_members, country,
         date_added, release_year, rating, duration, listed_in, description FROM title_rows
  UNION ALL SELECT show_id, change, sent_at, update_id, type, title, director, cast_members, country,
         date_added, release_year, rating, duration, listed_in, description FROM sent),
timed AS (SELECT *, lead(valid_from) OVER (PARTITION BY show_id ORDER BY valid_from NULLS FIRST) AS valid_to FROM events)
SELECT show_id, CAST(row_number() OVER (PARTITION BY show_id ORDER BY valid_from NULLS FIRST) AS INTEGER) AS version,
       type, title, director, cast_members, country, date_added, release_year, rating, duration, listed_in, description,
       valid_from, valid_to, update_id
FROM timed WHERE change = 'upsert'"""

"""Analytical questions over the normalized catalog.

Each function takes normalized DataFrames (``titles`` and the link maps) and
returns a lazy DataFrame.  Joins are on ``show_id``; grouped counts use hash
aggregation with map-side combining, so hot keys such as ``Unknown`` are
pre-aggregated before any shuffle.  Limited results break ties by the
remaining output columns (ascending, binary order, NULL last).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.cleaning import list_elements
from reelhouse.operators.pairs import co_occurrence, pairs_within, top_co_occurrence
from reelhouse.operators.ranking import (asc_last, count_by, desc_first, first_rows, leader_per_group,
                                         nearest_rank_quantiles, period_change, rank_within, running_total,
                                         top_k)
from reelhouse.plans.normalize import CATALOG_CTES

MOVIE = "Movie"
SHOW = "TV Show"


def total_titles(titles: DataFrame) -> DataFrame:
    """Number of titles (0 on an empty catalog)."""
    return titles.agg(F.count(F.lit(1)).alias("total_titles"))


def titles_by_type(titles: DataFrame) -> DataFrame:
    """Titles per exact raw type; NULL is one group."""
    return count_by(titles, ["type"], "total")


def titles_by_year(titles: DataFrame) -> DataFrame:
    """Titles per year added; undated titles form the NULL group."""
    return count_by(titles, ["year_added"], "total_titles")


def top_countries(country_map: DataFrame, k: int | None = 10) -> DataFrame:
    return top_k(count_by(country_map, ["country_name"]), "total_titles", k)


def top_actors(actor_map: DataFrame, k: int | None = 10) -> DataFrame:
    return top_k(count_by(actor_map, ["actor_name"]), "total_titles", k)


def top_genres(genre_map: DataFrame, k: int | None = 10) -> DataFrame:
    return top_k(count_by(genre_map, ["genre_name"]), "total_titles", k)


def titles_with_actors(titles: DataFrame, actor_map: DataFrame, k: int | None = 20) -> DataFrame:
    """(title, actor_name) rows of titles inner-joined to their cast links."""
    joined = titles.select("show_id", "title").join(actor_map, "show_id").select("title", "actor_name")
    return first_rows(joined, ["title", "actor_name"], k)


def title_genre_country(titles: DataFrame, genre_map: DataFrame, country_map: DataFrame,
                        k: int | None = 20) -> DataFrame:
    """Titles joined to both their genres and countries: g x c rows per title."""
    joined = (titles.select("show_id", "title", "type")
              .join(genre_map, "show_id").join(country_map, "show_id")
              .select("title", "type", "genre_name", "country_name"))
    return first_rows(joined, ["title", "type", "genre_name", "country_name"], k)


def movie_links(titles: DataFrame, links: DataFrame) -> DataFrame:
    """Link rows of titles whose type is exactly ``Movie``; the filter reaches the scan."""
    return titles.where(F.col("type") == MOVIE).select("show_id").join(links, "show_id")


def top_movie_actors(titles: DataFrame, actor_map: DataFrame, k: int | None = 10) -> DataFrame:
    return top_k(count_by(movie_links(titles, actor_map), ["actor_name"], "movie_count"), "movie_count", k)


def titles_left_actors(titles: DataFrame, actor_map: DataFrame, k: int | None = 20) -> DataFrame:
    """As ``titles_with_actors`` but titles without a cast link keep one NULL row."""
    joined = (titles.select("show_id", "title").join(actor_map, "show_id", "left")
              .select("title", "actor_name"))
    return first_rows(joined, ["title", "actor_name"], k)


def genre_trend(titles: DataFrame, genre_map: DataFrame) -> DataFrame:
    """Title-genre links per (year_added, genre_name); the NULL year is a group."""
    joined = titles.select("show_id", "year_added").join(genre_map, "show_id")
    return count_by(joined, ["year_added", "genre_name"], "total_titles")


def top_movie_countries(titles: DataFrame, country_map: DataFrame, k: int | None = 10) -> DataFrame:
    return top_k(count_by(movie_links(titles, country_map), ["country_name"], "total_movies"),
                 "total_movies", k)


def top_actors_per_year(titles: DataFrame, actor_map: DataFrame, k: int = 3) -> DataFrame:
    """Per year added, actors ranked ``k`` or better by links; ties share a rank."""
    joined = titles.select("show_id", "year_added").join(actor_map, "show_id")
    counts = count_by(joined, ["year_added", "actor_name"], "total_titles")
    return rank_within(counts, "year_added", "total_titles", k).select(
        "year_added", "actor_name", "total_titles", "rank")


def top_genre_per_year(genre_year: DataFrame) -> DataFrame:
    """The one leading genre of each year (ties to the smallest name)."""
    return leader_per_group(genre_year, "year_added", "total_titles", "genre_name").select(
        "year_added", "genre_name", "total_titles", "rank")


def yearly_running_total(titles: DataFrame) -> DataFrame:
    """Titles per year added and their cumulative total, undated titles last."""
    yearly = count_by(titles, ["year_added"], "yearly_titles")
    return running_total(yearly, "year_added", "yearly_titles")


def duplicate_titles(titles: DataFrame) -> DataFrame:
    """Cleaned title texts on more than one record."""
    return count_by(titles, ["title"], "occurrences").where(F.col("occurrences") > 1)


def above_average_movies(titles: DataFrame) -> DataFrame:
    """Titles longer than the mean film running time (an uncorrelated scalar subquery)."""
    mean = titles.where(F.col("type") == MOVIE).agg(F.avg("duration_minutes")).scalar()
    return titles.where(F.col("duration_minutes") > mean).select("title", "duration_minutes")


def top_directors(titles: DataFrame, k: int | None = 10) -> DataFrame:
    return top_k(count_by(titles, ["director"]), "total_titles", k)


def fastest_growing_genres(genre_year: DataFrame, k: int | None = 10) -> DataFrame:
    """Largest changes of a genre's count from its previous counted year (NULL year last)."""
    changes = period_change(genre_year, "genre_name", "year_added", "total_titles", "prev_year", "growth")
    cols = changes.select("genre_name", "year_added", "total_titles", "prev_year", "growth")
    return top_k(cols, "growth", k)


def longest_shows(titles: DataFrame, k: int | None = 10) -> DataFrame:
    """TV shows by seasons descending, unknown season counts first."""
    shows = titles.where(F.col("type") == SHOW).select("title", "seasons")
    ordered = shows.orderBy(desc_first("seasons"), asc_last("title"))
    return ordered if k is None else ordered.limit(k)


def multi_country_titles(titles: DataFrame, country_map: DataFrame) -> DataFrame:
    """Title texts with more than one country row; namesakes merge."""
    joined = titles.select("show_id", "title").join(country_map, "show_id")
    return count_by(joined, ["title"], "country_count").where(F.col("country_count") > 1)


def top_known_directors(titles: DataFrame, k: int | None = 10) -> DataFrame:
    known = titles.where(F.col("director") != "Unknown")
    return top_k(count_by(known, ["director"]), "total_titles", k)


def rarest_genres(genre_map: DataFrame, k: int | None = 10) -> DataFrame:
    return top_k(count_by(genre_map, ["genre_name"]), "total_titles", k, ascending=True)


def actor_collaborations(actor_map: DataFrame, k: int | None = 10, candidates: int = 20000) -> DataFrame:
    """Actor pairs sharing the most credits; the whole cast counts however long.

    With a cut ``k``, only pairs of actors that can still reach the top are
    counted (exactly, see :func:`reelhouse.operators.pairs.top_co_occurrence`);
    without one, every pair is counted.  Needs a checkpoint folder.
    """
    if k is None:
        pairs = co_occurrence(actor_map, "show_id", "actor_name", "actor_1", "actor_2", "collaborations")
        return top_k(pairs, "collaborations", None)
    return top_co_occurrence(actor_map, "show_id", "actor_name", "actor_1", "actor_2", "collaborations",
                             k, candidates)


def country_pairs(country_map: DataFrame) -> DataFrame:
    """Co-production counts of every pair of countries credited on the same title."""
    return co_occurrence(country_map, "show_id", "country_name", "country_1", "country_2", "coproductions")


def genre_pairs(genre_map: DataFrame) -> DataFrame:
    """Genres listed together: every pair of a title's genre rows, counted over titles.

    Same rules as :func:`country_pairs`: ``genre_1 < genre_2`` in binary
    order, a genre listed m times and another n times on one title add m * n.
    """
    return co_occurrence(genre_map, "show_id", "genre_name", "genre_1", "genre_2", "shared_titles")


def release_lag(titles: DataFrame) -> DataFrame:
    """Years from release to being added, per content type and year added.

    For titles with both years: how many there are, the median and 90th
    percentile lag (nearest rank, exact; see
    :func:`reelhouse.operators.ranking.nearest_rank_quantiles`) and the
    longest lag.
    """
    dated = titles.where(F.col("year_added").isNotNull()) \
        .select("type", "year_added", (F.col("year_added") - F.col("release_year")).alias("lag"))
    return nearest_rank_quantiles(dated, ["type", "year_added"], "lag",
                                  {"median_lag": 0.5, "p90_lag": 0.9}, "titles")


def cast_size_by_type(clean: DataFrame) -> DataFrame:
    """Cast list length per content type and year added: titles, median, 90th percentile, maximum.

    The length is the number of cast links a title gets (a missing cast
    counts one ``Unknown``, a blank cast none), computed row by row from the
    cleaned list, so no join is needed.  Titles without a year added are
    skipped.
    """
    sized = clean.where(F.col("year_added").isNotNull()) \
        .select("type", "year_added", F.size(list_elements("cast_members")).alias("cast_size"))
    return nearest_rank_quantiles(sized, ["type", "year_added"], "cast_size",
                                  {"median_cast": 0.5, "p90_cast": 0.9}, "titles")


def director_genre_focus(titles: DataFrame, genre_map: DataFrame,
                         placeholders: tuple[str, ...] = ("Unknown", "")) -> DataFrame:
    """How specialised each director string is: the share of its titles in its most frequent genre.

    Per director string (co-director lists stay one value; the placeholders
    are skipped): total titles, the genre listed on most of its titles (each
    title counted once per genre, empty genre elements ignored, ties to the
    smaller name), that genre's title count and its share of the total.
    Directors without any genre get NULL, 0 and 0.0.  Both counts are plain
    aggregates and the leader is a ``max`` over (count, reversed name) done
    with ``min`` of a struct, so a director with a third of all titles is
    combined on the map side like any other.
    """
    directed = titles.where(~F.col("director").isin(*placeholders)).select("show_id", "director")
    totals = count_by(directed, ["director"], "total_titles")
    genres = genre_map.where(F.col("genre_name") != "").select("show_id", "genre_name").distinct()
    per_genre = count_by(directed.join(genres, "show_id"), ["director", "genre_name"], "_titles")
    leader = leader_per_group(per_genre, "director", "_titles", "genre_name").drop("rank")
    return (totals.join(leader, "director", "left")
            .select("director", "total_titles", F.col("genre_name").alias("top_genre"),
                    F.coalesce("_titles", F.lit(0)).cast("long").alias("top_genre_titles"),
                    (F.coalesce("_titles", F.lit(0)) / F.col("total_titles")).alias("focus")))


def country_genre_year(titles: DataFrame, genre_map: DataFrame, country_map: DataFrame) -> DataFrame:
    """Market mix: joined rows per (country, genre, year added).

    The genre and country links are first counted per title, then joined on
    ``show_id``, so a title contributes g * c without materializing g x c
    rows before the final aggregate.
    """
    g = count_by(genre_map, ["show_id", "genre_name"], "_g")
    c = count_by(country_map, ["show_id", "country_name"], "_c")
    joined = titles.select("show_id", "year_added").join(g, "show_id").join(c, "show_id")
    return (joined.groupBy("country_name", "genre_name", "year_added")
            .agg(F.sum(F.col("_g") * F.col("_c")).cast("long").alias("total_titles")))


def actor_activity_span(titles: DataFrame, actor_map: DataFrame) -> DataFrame:
    """Per actor: credits, distinct titles, first and last year added."""
    joined = titles.select("show_id", "year_added").join(actor_map, "show_id")
    per_title = joined.groupBy("actor_name", "show_id").agg(
        F.count(F.lit(1)).alias("_n"), F.min("year_added").alias("_y"))
    return per_title.groupBy("actor_name").agg(
        F.sum("_n").cast("long").alias("total_titles"),
        F.count(F.lit(1)).alias("distinct_titles"),
        F.min("_y").alias("first_year"),
        F.max("_y").alias("last_year"))


def genre_mix_by_type(titles: DataFrame, genre_map: DataFrame) -> DataFrame:
    joined = titles.select("show_id", "type").join(genre_map, "show_id")
    return count_by(joined, ["type", "genre_name"], "total_titles")


def distinct_actors_by_year(titles: DataFrame, actor_map: DataFrame, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of distinct actors per year added (fixed memory per group)."""
    joined = titles.select("show_id", "year_added").join(actor_map, "show_id")
    return joined.groupBy("year_added").agg(
        F.approx_count_distinct("actor_name", rsd).cast("double").alias("actors_estimate"))


def movie_length_quantiles(titles: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of film running time per year added.

    ``percentile_approx`` keeps a bounded quantile summary per group and
    merges partial summaries, so no group is ever sorted in one task.  Rank
    error is at most ``n / accuracy``.
    """
    movies = titles.where((F.col("type") == MOVIE) & F.col("duration_minutes").isNotNull())
    q = F.percentile_approx("duration_minutes", [0.5, 0.9], accuracy)
    return movies.groupBy("year_added").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "year_added", "n", F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90"))


def normalized_title(c: str = "title"):
    """Title with outer spaces and tabs removed, lower-cased."""
    return F.lower(F.regexp_replace(F.col(c), r"^[ \t]+|[ \t]+$", ""))


def title_match_candidates(titles: DataFrame, block_rows: int = 2000) -> DataFrame:
    """Pairs of records whose titles are equal apart from case and outer padding.

    An equi-join on the normalized title: only records sharing a title meet.
    A very common title is cut into hash buckets and paired bucket by bucket
    (see :func:`reelhouse.operators.pairs.pairs_within`), so no task has to
    produce all of its pairs.
    """
    keyed = (titles.where(F.col("title").isNotNull())
             .select("show_id", normalized_title().alias("normalized_title")))
    return pairs_within(keyed, "normalized_title", "show_id", "show_id_1", "show_id_2", block_rows) \
        .select("show_id_1", "show_id_2", "normalized_title")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the queries above, over a view named title_rows.

def _top(select_from: str, measure: str, others: str, k: int = 10, direction: str = "DESC") -> str:
    order = f"{measure} {direction} NULLS LAST, " + ", ".join(f"{c} ASC NULLS LAST" for c in others.split(", "))
    return CATALOG_CTES + f"SELECT {others}, {measure} FROM ({select_from}) ORDER BY {order} LIMIT {k}"


TOTAL_TITLES_SQL = CATALOG_CTES + "SELECT count(*) AS total_titles FROM titles"
TITLES_BY_TYPE_SQL = CATALOG_CTES + "SELECT type, count(*) AS total FROM titles GROUP BY type"
TITLES_BY_YEAR_SQL = CATALOG_CTES + "SELECT year_added, count(*) AS total_titles FROM titles GROUP BY year_added"
TOP_COUNTRIES_SQL = _top("SELECT country_name, count(*) AS total_titles FROM title_country_map GROUP BY 1",
                         "total_titles", "country_name")
TOP_ACTORS_SQL = _top("SELECT actor_name, count(*) AS total_titles FROM title_actor_map GROUP BY 1",
                      "total_titles", "actor_name")
TOP_GENRES_SQL = _top("SELECT genre_name, count(*) AS total_titles FROM title_genre_map GROUP BY 1",
                      "total_titles", "genre_name")
TITLES_WITH_ACTORS_SQL = CATALOG_CTES + """
SELECT t.title, m.actor_name FROM titles t JOIN title_actor_map m USING (show_id)
ORDER BY t.title ASC NULLS LAST, m.actor_name ASC NULLS LAST LIMIT 20"""
TITLE_GENRE_COUNTRY_SQL = CATALOG_CTES + """
SELECT t.title, t.type, g.genre_name, c.country_name
FROM titles t JOIN title_genre_map g USING (show_id) JOIN title_country_map c USING (show_id)
ORDER BY 1 ASC NULLS LAST, 2 ASC NULLS LAST, 3 ASC NULLS LAST, 4 ASC NULLS LAST LIMIT 20"""
TOP_MOVIE_ACTORS_SQL = _top("""SELECT m.actor_name, count(*) AS movie_count FROM titles t
    JOIN title_actor_map m USING (show_id) WHERE t.type = 'Movie' GROUP BY 1""", "movie_count", "actor_name")
TITLES_LEFT_ACTORS_SQL = CATALOG_CTES + """
SELECT t.title, m.actor_name FROM titles t LEFT JOIN title_actor_map m USING (show_id)
ORDER BY t.title ASC NULLS LAST, m.actor_name ASC NULLS LAST LIMIT 20"""
GENRE_TREND_SQL = CATALOG_CTES + """
SELECT t.year_added, g.genre_name, count(*) AS total_titles
FROM titles t JOIN title_genre_map g USING (show_id) GROUP BY 1, 2"""
TOP_MOVIE_COUNTRIES_SQL = _top("""SELECT c.country_name, count(*) AS total_movies FROM titles t
    JOIN title_country_map c USING (show_id) WHERE t.type = 'Movie' GROUP BY 1""", "total_movies", "country_name")
TOP_ACTORS_PER_YEAR_SQL = CATALOG_CTES + """
SELECT * FROM (
  SELECT year_added, actor_name, total_titles,
         CAST(rank() OVER (PARTITION BY year_added ORDER BY total_titles DESC) AS BIGINT) AS rank
  FROM (SELECT t.year_added, m.actor_name, count(*) AS total_titles
        FROM titles t JOIN title_actor_map m USING (show_id) GROUP BY 1, 2)
) WHERE rank <= 3"""
_GENRE_YEAR = """(SELECT t.year_added, g.genre_name, count(*) AS total_titles
                  FROM titles t JOIN title_genre_map g USING (show_id) GROUP BY 1, 2)"""
TOP_GENRE_PER_YEAR_SQL = CATALOG_CTES + f"""
SELECT year_added, genre_name, total_titles, CAST(1 AS BIGINT) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY year_added
                               ORDER BY total_titles DESC, genre_name ASC) AS rn
  FROM {_GENRE_YEAR}) WHERE rn = 1"""
RUNNING_TOTAL_SQL = CATALOG_CTES + """
SELECT year_added, yearly_titles,
       CAST(sum(yearly_titles) OVER (ORDER BY year_added ASC NULLS LAST
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
           AS running_total
FROM (SELECT year_added, count(*) AS yearly_titles FROM titles GROUP BY 1)"""
DUPLICATE_TITLES_SQL = CATALOG_CTES + """
SELECT title, count(*) AS occurrences FROM titles GROUP BY title HAVING count(*) > 1"""
ABOVE_AVERAGE_MOVIES_SQL = CATALOG_CTES + """
SELECT title, duration_minutes FROM titles
WHERE duration_minutes > (SELECT avg(duration_minutes) FROM titles WHERE type = 'Movie')"""
TOP_DIRECTORS_SQL = _top("SELECT director, count(*) AS total_titles FROM titles GROUP BY 1",
                         "total_titles", "director")
FASTEST_GROWING_GENRES_SQL = CATALOG_CTES + f"""
SELECT genre_name, year_added, total_titles, prev_year, total_titles - prev_year AS growth FROM (
  SELECT *, lag(total_titles) OVER (PARTITION BY genre_name ORDER BY year_added ASC NULLS LAST) AS prev_year
  FROM {_GENRE_YEAR}) WHERE prev_year IS NOT NULL
ORDER BY growth DESC, genre_name ASC NULLS LAST, year_added ASC NULLS LAST,
         total_titles ASC, prev_year ASC LIMIT 10"""
LONGEST_SHOWS_SQL = CATALOG_CTES + """
SELECT title, seasons FROM titles WHERE type = 'TV Show'
ORDER BY seasons DESC NULLS FIRST, title ASC NULLS LAST LIMIT 10"""
MULTI_COUNTRY_TITLES_SQL = CATALOG_CTES + """
SELECT t.title, count(*) AS country_count FROM titles t JOIN title_country_map c USING (show_id)
GROUP BY t.title HAVING count(*) > 1"""
TOP_KNOWN_DIRECTORS_SQL = _top(
    "SELECT director, count(*) AS total_titles FROM titles WHERE director <> 'Unknown' GROUP BY 1",
    "total_titles", "director")
RAREST_GENRES_SQL = _top("SELECT genre_name, count(*) AS total_titles FROM title_genre_map GROUP BY 1",
                         "total_titles", "genre_name", direction="ASC")
_PAIRS = """(SELECT a.{c} AS {l}, b.{c} AS {r}, count(*) AS {m}
   FROM {t} a JOIN {t} b ON a.show_id = b.show_id AND a.{c} < b.{c} GROUP BY 1, 2)"""
ACTOR_COLLABORATIONS_SQL = _top(
    _PAIRS.format(c="actor_name", l="actor_1", r="actor_2", m="collaborations", t="title_actor_map"),
    "collaborations", "actor_1, actor_2")
COUNTRY_PAIRS_SQL = CATALOG_CTES + "SELECT * FROM " + _PAIRS.format(
    c="country_name", l="country_1", r="country_2", m="coproductions", t="title_country_map")
GENRE_PAIRS_SQL = CATALOG_CTES + "SELECT * FROM " + _PAIRS.format(
    c="genre_name", l="genre_1", r="genre_2", m="shared_titles", t="title_genre_map")
RELEASE_LAG_SQL = CATALOG_CTES + """
SELECT type, year_added, CAST(max(n) AS BIGINT) AS titles,
       CAST(min(lag) FILTER (WHERE rn = ceil(0.5 * n)) AS INTEGER) AS median_lag,
       CAST(min(lag) FILTER (WHERE rn = ceil(0.9 * n)) AS INTEGER) AS p90_lag,
       CAST(max(lag) AS INTEGER) AS max_lag
FROM (SELECT type, year_added, year_added - release_year AS lag,
             row_number() OVER (PARTITION BY type, year_added ORDER BY year_added - release_year) AS rn,
             count(*) OVER (PARTITION BY type, year_added) AS n
      FROM titles WHERE year_added IS NOT NULL AND release_year IS NOT NULL)
GROUP BY type, year_added"""
DIRECTOR_GENRE_FOCUS_SQL = CATALOG_CTES + """
, directed AS (SELECT show_id, director FROM titles WHERE director NOT IN ('Unknown', '')),
totals AS (SELECT director, count(*) AS total_titles FROM directed GROUP BY director),
per_genre AS (
  SELECT d.director, g.genre_name, count(DISTINCT d.show_id) AS n,
         row_number() OVER (PARTITION BY d.director ORDER BY count(DISTINCT d.show_id) DESC, g.genre_name) AS r
  FROM directed d JOIN title_genre_map g USING (show_id) WHERE g.genre_name <> ''
  GROUP BY d.director, g.genre_name)
SELECT t.director, t.total_titles, p.genre_name AS top_genre, CAST(coalesce(p.n, 0) AS BIGINT) AS top_genre_titles,
       coalesce(p.n, 0) / t.total_titles AS focus
FROM totals t LEFT JOIN (SELECT * FROM per_genre WHERE r = 1) p USING (director)"""
CAST_SIZE_BY_TYPE_SQL = CATALOG_CTES + """
SELECT type, year_added, CAST(max(n) AS BIGINT) AS titles,
       CAST(min(cast_size) FILTER (WHERE rn = ceil(0.5 * n)) AS INTEGER) AS median_cast,
       CAST(min(cast_size) FILTER (WHERE rn = ceil(0.9 * n)) AS INTEGER) AS p90_cast,
       CAST(max(cast_size) AS INTEGER) AS max_cast_size
FROM (SELECT t.type, t.year_added, coalesce(m.links, 0) AS cast_size,
             row_number() OVER (PARTITION BY t.type, t.year_added ORDER BY coalesce(m.links, 0)) AS rn,
             count(*) OVER (PARTITION BY t.type, t.year_added) AS n
      FROM titles t LEFT JOIN (SELECT show_id, count(*) AS links FROM title_actor_map GROUP BY show_id) m
           USING (show_id)
      WHERE t.year_added IS NOT NULL)
GROUP BY type, year_added"""
COUNTRY_GENRE_YEAR_SQL = CATALOG_CTES + """
SELECT c.country_name, g.genre_name, t.year_added, count(*) AS total_titles
FROM titles t JOIN title_genre_map g USING (show_id) JOIN title_country_map c USING (show_id)
GROUP BY 1, 2, 3"""
ACTOR_ACTIVITY_SPAN_SQL = CATALOG_CTES + """
SELECT m.actor_name, count(*) AS total_titles, count(DISTINCT t.show_id) AS distinct_titles,
       min(t.year_added) AS first_year, max(t.year_added) AS last_year
FROM titles t JOIN title_actor_map m USING (show_id) GROUP BY 1"""
GENRE_MIX_BY_TYPE_SQL = CATALOG_CTES + """
SELECT t.type, g.genre_name, count(*) AS total_titles
FROM titles t JOIN title_genre_map g USING (show_id) GROUP BY 1, 2"""
TITLE_MATCH_CANDIDATES_SQL = CATALOG_CTES + """
, k AS (SELECT show_id, lower(trim(title, ' ' || chr(9))) AS normalized_title
           FROM titles WHERE title IS NOT NULL)
SELECT a.show_id AS show_id_1, b.show_id AS show_id_2, a.normalized_title
FROM k a JOIN k b ON a.normalized_title = b.normalized_title AND a.show_id < b.show_id"""

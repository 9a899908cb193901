"""Cleaning and normalization: raw records to titles, link maps and entity tables.

Everything here is narrow (projections and ``explode``) except the three
entity tables, which are one ``distinct`` each.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.cleaning import (UNKNOWN, movie_minutes, parse_catalog_date, show_seasons,
                                          trim_spaces)
from reelhouse.operators.lists import explode_list
from reelhouse.schema import RAW_COLUMNS, TITLES_COLUMNS

TRIMMED_COLUMNS = ("title", "director", "cast_members", "country", "listed_in")
FILLED_COLUMNS = ("director", "country", "cast_members")


def clean_titles(raw: DataFrame, strict: bool = True) -> DataFrame:
    """Parse dates, derive year and month, split durations, trim five text columns, fill names.

    Trimming removes U+0020 only, then NULL director, country and cast become
    ``Unknown`` (``''`` stays ``''``).  With ``strict`` an unparseable date or
    duration fails the job; otherwise it becomes NULL.  Catalyst collapses all
    of it into one projection over the scan.
    """
    trimmed = raw.withColumns({c: trim_spaces(c) for c in TRIMMED_COLUMNS})
    filled = trimmed.withColumns({c: F.coalesce(F.col(c), F.lit(UNKNOWN)) for c in FILLED_COLUMNS})
    dated = filled.withColumn("date_added_clean", parse_catalog_date("date_added", strict))
    return dated.select(
        *RAW_COLUMNS,
        "date_added_clean",
        F.year("date_added_clean").alias("year_added"),
        F.month("date_added_clean").alias("month_added"),
        movie_minutes("type", "duration", strict).alias("duration_minutes"),
        show_seasons("type", "duration", strict).alias("seasons"),
    )


def titles_from_clean(clean: DataFrame) -> DataFrame:
    """The normalized ``titles`` table: the twelve scalar columns, every row kept."""
    return clean.select(*TITLES_COLUMNS)


def actor_map_from_clean(clean: DataFrame) -> DataFrame:
    return explode_list(clean, "show_id", "cast_members", "actor_name")


def genre_map_from_clean(clean: DataFrame) -> DataFrame:
    return explode_list(clean, "show_id", "listed_in", "genre_name")


def country_map_from_clean(clean: DataFrame) -> DataFrame:
    return explode_list(clean, "show_id", "country", "country_name")


@dataclass
class CatalogFrames:
    """The normalized catalog derived lazily from one raw frame.

    Each attribute is a lazy DataFrame; building one runs nothing.
    """

    raw: DataFrame
    strict: bool = True

    def with_tables(self, **frames: DataFrame) -> "CatalogFrames":
        """Use already materialized frames (for example read back from storage) for these attributes."""
        for name, df in frames.items():
            self.__dict__[name] = df  # where cached_property keeps its value
        return self

    @cached_property
    def clean(self) -> DataFrame:
        return clean_titles(self.raw, self.strict)

    @cached_property
    def titles(self) -> DataFrame:
        return titles_from_clean(self.clean)

    @cached_property
    def actor_map(self) -> DataFrame:
        return actor_map_from_clean(self.clean)

    @cached_property
    def genre_map(self) -> DataFrame:
        return genre_map_from_clean(self.clean)

    @cached_property
    def country_map(self) -> DataFrame:
        return country_map_from_clean(self.clean)

    @cached_property
    def actors(self) -> DataFrame:
        return self.actor_map.select("actor_name").distinct()

    @cached_property
    def genres(self) -> DataFrame:
        return self.genre_map.select("genre_name").distinct()

    @cached_property
    def countries(self) -> DataFrame:
        return self.country_map.select("country_name").distinct()

    def normalized(self) -> dict[str, DataFrame]:
        """The seven normalized tables by name."""
        return {
            "titles": self.titles, "actors": self.actors, "genres": self.genres,
            "countries": self.countries, "title_actor_map": self.actor_map,
            "title_genre_map": self.genre_map, "title_country_map": self.country_map,
        }


# Reference SQL (DuckDB) for the cleaned and normalized tables, over a view
# named ``title_rows``.  Each query's own SQL appends a SELECT to these CTEs.
CATALOG_CTES = """
WITH clean_titles AS (
    SELECT show_id, type,
           trim(title, ' ') AS title,
           coalesce(trim(director, ' '), 'Unknown') AS director,
           coalesce(trim(cast_members, ' '), 'Unknown') AS cast_members,
           coalesce(trim(country, ' '), 'Unknown') AS country,
           date_added, release_year, rating, duration,
           trim(listed_in, ' ') AS listed_in,
           description,
           CAST(strptime(nullif(regexp_replace(trim(date_added, ' '), ' +', ' ', 'g'), ''),
                         '%B %d, %Y') AS DATE) AS date_added_clean,
           CASE WHEN type = 'Movie' THEN CAST(split_part(duration, ' ', 1) AS INTEGER) END
               AS duration_minutes,
           CASE WHEN type = 'TV Show' THEN CAST(split_part(duration, ' ', 1) AS INTEGER) END
               AS seasons
    FROM title_rows
),
titles AS (
    SELECT show_id, type, title, director, date_added_clean,
           CAST(year(date_added_clean) AS INTEGER) AS year_added,
           CAST(month(date_added_clean) AS INTEGER) AS month_added,
           release_year, rating, duration_minutes, seasons, description
    FROM clean_titles
),
title_actor_map AS (
    SELECT show_id, trim(unnest(string_split(cast_members, ',')), ' ') AS actor_name
    FROM clean_titles WHERE cast_members IS NOT NULL AND cast_members <> ''
),
title_genre_map AS (
    SELECT show_id, trim(unnest(string_split(listed_in, ',')), ' ') AS genre_name
    FROM clean_titles WHERE listed_in IS NOT NULL AND listed_in <> ''
),
title_country_map AS (
    SELECT show_id, trim(unnest(string_split(country, ',')), ' ') AS country_name
    FROM clean_titles WHERE country IS NOT NULL AND country <> ''
)
"""

CLEAN_TITLES_SQL = CATALOG_CTES + """
SELECT show_id, type, title, director, cast_members, country, date_added, release_year, rating,
       duration, listed_in, description, date_added_clean,
       CAST(year(date_added_clean) AS INTEGER) AS year_added,
       CAST(month(date_added_clean) AS INTEGER) AS month_added,
       duration_minutes, seasons
FROM clean_titles
"""
TITLES_SQL = CATALOG_CTES + "SELECT * FROM titles"
TITLE_ACTOR_MAP_SQL = CATALOG_CTES + "SELECT show_id, actor_name FROM title_actor_map"
TITLE_GENRE_MAP_SQL = CATALOG_CTES + "SELECT show_id, genre_name FROM title_genre_map"
TITLE_COUNTRY_MAP_SQL = CATALOG_CTES + "SELECT show_id, country_name FROM title_country_map"
ACTORS_SQL = CATALOG_CTES + "SELECT DISTINCT actor_name FROM title_actor_map"
GENRES_SQL = CATALOG_CTES + "SELECT DISTINCT genre_name FROM title_genre_map"
COUNTRIES_SQL = CATALOG_CTES + "SELECT DISTINCT country_name FROM title_country_map"

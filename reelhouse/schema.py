"""Declared schemas of the catalog tables."""

from __future__ import annotations

from pyspark.sql import types as T

#: The twelve columns of a raw catalog record, in load order.
RAW_COLUMNS = [
    "show_id", "type", "title", "director", "cast_members", "country", "date_added",
    "release_year", "rating", "duration", "listed_in", "description",
]

#: Raw records: every column nullable, all text but ``release_year``.
RAW_SCHEMA = T.StructType([
    T.StructField(name, T.IntegerType() if name == "release_year" else T.StringType(), True)
    for name in RAW_COLUMNS
])

#: Columns a cleaning pass adds after the raw ones.
CLEAN_EXTRA_COLUMNS = ["date_added_clean", "year_added", "month_added", "duration_minutes", "seasons"]

#: Scalar columns of the normalized ``titles`` table.
TITLES_COLUMNS = [
    "show_id", "type", "title", "director", "date_added_clean", "year_added", "month_added",
    "release_year", "rating", "duration_minutes", "seasons", "description",
]

#: The record columns a change-feed upsert carries (all raw columns but the key).
RECORD_COLUMNS = RAW_COLUMNS[1:]

#: One change-feed message.
UPDATE_SCHEMA = T.StructType(
    [T.StructField("update_id", T.LongType(), True),
     T.StructField("show_id", T.StringType(), True),
     T.StructField("change", T.StringType(), True),
     T.StructField("sent_at", T.TimestampType(), True),
     T.StructField("received_at", T.TimestampType(), True)]
    + [f for f in RAW_SCHEMA.fields if f.name != "show_id"])

#: One delivered CSV file.
CATALOG_FILE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType(), True),
    T.StructField("received_at", T.TimestampType(), True),
    T.StructField("body", T.StringType(), True),
])

#: One logged keyword search.
SEARCH_LOG_SCHEMA = T.StructType([
    T.StructField("query_id", T.LongType(), True),
    T.StructField("asked_at", T.TimestampType(), True),
    T.StructField("query_text", T.StringType(), True),
])

#: Table and column descriptions attached to written tables.
TABLE_COMMENTS = {
    "raw_titles": "Catalog records as loaded from the CSV source, one row per record, values unchanged.",
    "clean_titles": "Catalog records with parsed dates, split durations, trimmed text and filled names.",
    "titles": "One row per title with its scalar attributes.",
    "actors": "Distinct actor names.",
    "genres": "Distinct genre names.",
    "countries": "Distinct country names.",
    "title_actor_map": "One row per element of a title's cast list.",
    "title_genre_map": "One row per element of a title's genre list.",
    "title_country_map": "One row per element of a title's country list.",
    "mv_genre_year": "Stored count of title-genre links per year added and genre.",
    "dim_date": "Each distinct date a title was added, with calendar attributes.",
    "dim_actor": "Actors with dense surrogate ids.",
    "dim_genre": "Genres with dense surrogate ids.",
    "dim_country": "Countries with dense surrogate ids.",
    "dim_type": "Content types with dense surrogate ids.",
    "fact_titles": "One row per title with measures and dimension ids.",
    "bridge_title_actor": "Title-to-actor links by id.",
    "bridge_title_genre": "Title-to-genre links by id.",
    "bridge_title_country": "Title-to-country links by id.",
    "search_terms": "Each title's English search terms with their positions.",
    "search_postings": "Term-to-title postings with positions, clustered by term.",
}

COLUMN_COMMENTS = {
    "raw_titles": {
        "show_id": "Source record id",
        "type": "Content type, Movie or TV Show",
        "title": "Title as delivered",
        "director": "Director, or co-directors joined by commas",
        "cast_members": "Comma-separated cast list",
        "country": "Comma-separated production countries",
        "date_added": "Date added to the catalog as text, e.g. March 7, 2019",
        "release_year": "Year of release",
        "rating": "Audience rating",
        "duration": "Running time in minutes or number of seasons, as text",
        "listed_in": "Comma-separated genres",
        "description": "Free-text synopsis",
    },
    "titles": {
        "show_id": "Source record id",
        "type": "Content type, Movie or TV Show",
        "title": "Title without surrounding spaces",
        "director": "Director, or co-directors joined by commas; Unknown if missing",
        "date_added_clean": "Date added to the catalog",
        "year_added": "Year of the date added",
        "month_added": "Month of the date added, 1 to 12",
        "release_year": "Year of release",
        "rating": "Audience rating",
        "duration_minutes": "Running time of a film in minutes",
        "seasons": "Number of seasons of a show",
        "description": "Free-text synopsis",
    },
    "actors": {"actor_name": "Name as listed in casts"},
    "genres": {"genre_name": "Name as listed in genre lists"},
    "countries": {"country_name": "Name as listed in country lists"},
    "title_actor_map": {"show_id": "Title that lists the actor", "actor_name": "One element of its cast list"},
    "title_genre_map": {"show_id": "Title that lists the genre", "genre_name": "One element of its genre list"},
    "title_country_map": {"show_id": "Title that lists the country", "country_name": "One element of its country list"},
}

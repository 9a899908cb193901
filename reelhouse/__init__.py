"""reelhouse: a warehouse for catalogs of films and TV shows, built on PySpark.

The package loads raw catalog records, audits and cleans them, splits the cast,
genre and country lists into link tables, builds a star schema, answers
analytical questions about the catalog, keeps a keyword-search index and
applies a change feed, all as distributed DataFrame jobs.

Layout:

* ``sources``   -- reading input tables and CSV deliveries, writing and publishing tables.
* ``functions`` -- column expressions: cleaning rules, list splitting, text search terms.
* ``operators`` -- general DataFrame operators (top-k, dense ids, pair counts, graph walks).
* ``plans``     -- the catalog jobs themselves, from DataFrames to DataFrames.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
* ``jobs``      -- one entry point per job, taking ``(spark, data_dir)``.
"""

__version__ = "0.1.0"

"""Star schema: five dimensions with dense ids, the fact table and three bridges.

Ids are 1..N in ascending natural-key order (binary string order, NULL
last), assigned by :func:`reelhouse.operators.ids.dense_ids`, so they do not
depend on partitioning or input order.  Dimensions, fact and bridges are
always rebuilt together because ids may change between builds.

Joins to dimensions are plain equi-joins: Spark broadcasts a dimension when
its measured size is under the broadcast threshold (adaptive execution
re-plans from actual sizes) and falls back to a shuffle join otherwise, so a
dimension that grows with the data (actors) is never forced into memory.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.ids import dense_ids
from reelhouse.operators.ranking import count_by
from reelhouse.plans.normalize import CATALOG_CTES, CatalogFrames


def dim_date(titles: DataFrame) -> DataFrame:
    """Each distinct non-NULL date added, with year, month and padded English month name."""
    ids = dense_ids(titles.where(F.col("date_added_clean").isNotNull())
                    .select(F.col("date_added_clean").alias("full_date")), ["full_date"], "date_id")
    return ids.select(
        "full_date", F.year("full_date").alias("year"), F.month("full_date").alias("month"),
        F.rpad(F.date_format("full_date", "MMMM"), 9, " ").alias("month_name"), "date_id")


def dim_by_name(entities: DataFrame, name_col: str, id_col: str) -> DataFrame:
    return dense_ids(entities, [name_col], id_col)


def dim_type(titles: DataFrame) -> DataFrame:
    """Distinct raw types, NULL included and numbered last."""
    return dense_ids(titles.select("type"), ["type"], "type_id", nulls_last=True)


def fact_titles(titles: DataFrame, dates: DataFrame, types: DataFrame) -> DataFrame:
    """One row per title with date and type ids; plain equality, so NULL keys get NULL ids."""
    d = dates.select(F.col("full_date").alias("date_added_clean"), "date_id")
    t = types.select(F.col("type").alias("_type"), "type_id")
    return (titles.join(d, "date_added_clean", "left")
            .join(t, titles["type"] == t["_type"], "left")
            .select("show_id", "title", "release_year", "duration_minutes", "seasons", "date_id", "type_id"))


def bridge(links: DataFrame, dim: DataFrame, name_col: str, id_col: str) -> DataFrame:
    """Link rows with the name swapped for its dimension id; repeats kept."""
    return links.join(dim.select(name_col, id_col), name_col).select("show_id", id_col)


@dataclass
class StarFrames:
    """The star schema derived lazily from a normalized catalog."""

    catalog: CatalogFrames

    def with_tables(self, **frames: DataFrame) -> "StarFrames":
        """Use already materialized frames (for example written dimensions) for these attributes."""
        for name, df in frames.items():
            self.__dict__[name] = df  # where cached_property keeps its value
        return self

    @cached_property
    def dim_date(self) -> DataFrame:
        return dim_date(self.catalog.titles)

    @cached_property
    def dim_actor(self) -> DataFrame:
        return dim_by_name(self.catalog.actors, "actor_name", "actor_id")

    @cached_property
    def dim_genre(self) -> DataFrame:
        return dim_by_name(self.catalog.genres, "genre_name", "genre_id")

    @cached_property
    def dim_country(self) -> DataFrame:
        return dim_by_name(self.catalog.countries, "country_name", "country_id")

    @cached_property
    def dim_type(self) -> DataFrame:
        return dim_type(self.catalog.titles)

    @cached_property
    def fact_titles(self) -> DataFrame:
        return fact_titles(self.catalog.titles, self.dim_date, self.dim_type)

    @cached_property
    def bridge_title_actor(self) -> DataFrame:
        return bridge(self.catalog.actor_map, self.dim_actor, "actor_name", "actor_id")

    @cached_property
    def bridge_title_genre(self) -> DataFrame:
        return bridge(self.catalog.genre_map, self.dim_genre, "genre_name", "genre_id")

    @cached_property
    def bridge_title_country(self) -> DataFrame:
        return bridge(self.catalog.country_map, self.dim_country, "country_name", "country_id")

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in STAR_TABLES}


STAR_TABLES = ("dim_date", "dim_actor", "dim_genre", "dim_country", "dim_type", "fact_titles",
               "bridge_title_actor", "bridge_title_genre", "bridge_title_country")
DIMENSION_IDS = {"dim_date": "date_id", "dim_actor": "actor_id", "dim_genre": "genre_id",
                 "dim_country": "country_id", "dim_type": "type_id"}


#: The natural key of each dimension.
DIMENSION_KEYS = {"dim_date": "full_date", "dim_actor": "actor_name", "dim_genre": "genre_name",
                  "dim_country": "country_name", "dim_type": "type"}


def extended_dimension(earlier: DataFrame, current: DataFrame, key: str, id_col: str) -> DataFrame:
    """``earlier`` with the members of ``current`` that it lacks, numbered on from its last id in key order."""
    known = earlier.select(F.col(key).alias("_known"))
    new = current.join(known, F.col(key).eqNullSafe(F.col("_known")), "left_anti")
    last = earlier.agg(F.max(id_col)).first()[0] or 0
    # Ids of ``current`` follow the key order, so numbering them anew keeps it.
    numbered = dense_ids(new, [id_col], "_n")
    added = new.join(numbered, id_col).withColumn(id_col, F.col("_n") + last)
    return earlier.unionByName(added.select(*earlier.columns))


def dimension_members(star: dict[str, DataFrame]) -> DataFrame:
    """Every member of the five dimensions: dimension, value as text, id and title_links, the rows that carry the id."""
    from functools import reduce
    links = {"dim_date": "fact_titles", "dim_type": "fact_titles", "dim_actor": "bridge_title_actor",
             "dim_genre": "bridge_title_genre", "dim_country": "bridge_title_country"}
    parts = []
    for dim, table in links.items():
        id_col = DIMENSION_IDS[dim]
        used = count_by(star[table].where(F.col(id_col).isNotNull()), [id_col], "title_links")
        parts.append(star[dim].join(used, id_col, "left").select(
            F.lit(dim).alias("dimension"), F.col(DIMENSION_KEYS[dim]).cast("string").alias("value"), F.col(id_col).alias("id"),
            F.coalesce("title_links", F.lit(0)).cast("long").alias("title_links")))
    return reduce(DataFrame.unionByName, parts)


def _all_or(values: Column) -> Column:
    """One entry for the total over a dimension, and one for each of the title's own members."""
    kind = "array<struct<named:boolean,id:bigint>>"
    return F.concat(F.array(F.struct(F.lit(False).alias("named"), F.lit(None).cast("long").alias("id"))).cast(kind),
                    F.transform(values, lambda v: F.struct(F.lit(True).alias("named"), v.cast("long").alias("id"))).cast(kind))


def star_report(star: dict[str, DataFrame]) -> DataFrame:
    """Titles, minutes and seasons for each of the 16 groupings by year, type, genre and country.

    A title is written out once for every cell that it belongs to.  Its members
    are distinct, so no cell counts it twice, and plain counts do, which Spark
    combines before the shuffle.  Ids become names only in the finished cells.
    """
    members = {}
    for name in ("genre", "country"):
        links = star[f"bridge_title_{name}"]
        members[name] = links.groupBy("show_id").agg(F.collect_set(f"{name}_id").alias(f"_{name}"))
    none = F.array().cast("array<bigint>")
    titles = (star["fact_titles"].join(star["dim_date"].select("date_id", "year"), "date_id", "left")
              .join(members["genre"], "show_id", "left").join(members["country"], "show_id", "left"))
    own = {"year": F.array_compact(F.array("year")), "type": F.array_compact(F.array("type_id")),
           "genre": F.coalesce("_genre", none), "country": F.coalesce("_country", none)}
    cells = titles.select("duration_minutes", "seasons", *(_all_or(v).alias(k) for k, v in own.items()))
    for name in own:
        cells = cells.withColumn(name, F.explode(name))
    totals = [F.count(F.lit(1)).alias("titles"), F.sum("duration_minutes").alias("total_minutes"), F.sum("seasons").alias("total_seasons")]
    named = F.concat_ws(",", *(F.when(F.col(f"{name}.named"), F.lit(name)) for name in own))
    counted = (cells.select("duration_minutes", "seasons", named.alias("grouped_by"), *(F.col(f"{n}.id").alias(f"{n}_id") for n in own))
               .where("grouped_by <> ''").groupBy("grouped_by", *(f"{n}_id" for n in own)).agg(*totals))
    for dim, key in (("type", "type"), ("genre", "genre_name"), ("country", "country_name")):
        counted = counted.join(star[f"dim_{dim}"].select(f"{dim}_id", key), f"{dim}_id", "left")
    columns = [F.col("year_id").cast("int").alias("year"), "type", "genre_name", "country_name", "titles", "total_minutes", "total_seasons"]
    # An empty catalog still has its grand total.
    grand = star["fact_titles"].agg(*totals).select(
        F.lit("").alias("grouped_by"), F.lit(None).cast("int").alias("year"),
        *(F.lit(None).cast("string").alias(c) for c in ("type", "genre_name", "country_name")), "titles", "total_minutes", "total_seasons")
    return grand.unionByName(counted.select("grouped_by", *columns))


def star_titles_by_year(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Titles per calendar year of the date dimension; undated titles drop out."""
    per_date = count_by(fact.where(F.col("date_id").isNotNull()), ["date_id"], "_n")
    return (per_date.join(dates.select("date_id", "year"), "date_id")
            .groupBy("year").agg(F.sum("_n").cast("long").alias("total_titles")))


def star_counts(fact: DataFrame, bridge_df: DataFrame, dim: DataFrame, id_col: str, name_col: str) -> DataFrame:
    """Joined fact-bridge rows per dimension member.

    Counts are aggregated on the id before the dimension join, so only one
    row per member meets the dimension.
    """
    per_id = count_by(fact.select("show_id").join(bridge_df, "show_id"), [id_col], "total")
    return per_id.join(dim.select(id_col, name_col), id_col).select(name_col, "total")


def dimension_id_audit(dims: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Per dimension: rows, NULL ids, distinct ids, min and max id (ids must be exactly 1..N)."""
    from functools import reduce
    parts = [df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("total_rows"),
                    (F.count(F.lit(1)) - F.count(c)).alias("null_ids"),
                    F.count_distinct(c).alias("distinct_ids"),
                    F.min(c).cast("long").alias("min_id"), F.max(c).cast("long").alias("max_id"))
             for name, (df, c) in dims.items()]
    return reduce(DataFrame.unionByName, parts)


# Reference SQL (DuckDB).
_DIM_DATES = """(SELECT full_date, CAST(row_number() OVER (ORDER BY full_date) AS BIGINT) AS date_id
   FROM (SELECT DISTINCT date_added_clean AS full_date FROM titles WHERE date_added_clean IS NOT NULL))"""
DIM_DATE_SQL = CATALOG_CTES + f"""
SELECT full_date, CAST(year(full_date) AS INTEGER) AS year, CAST(month(full_date) AS INTEGER) AS month,
       rpad(monthname(full_date), 9, ' ') AS month_name, date_id FROM {_DIM_DATES}"""
DIM_ACTOR_SQL = CATALOG_CTES + """
SELECT actor_name, CAST(row_number() OVER (ORDER BY actor_name) AS BIGINT) AS actor_id
FROM (SELECT DISTINCT actor_name FROM title_actor_map)"""
DIM_GENRE_SQL = CATALOG_CTES + """
SELECT genre_name, CAST(row_number() OVER (ORDER BY genre_name) AS BIGINT) AS genre_id
FROM (SELECT DISTINCT genre_name FROM title_genre_map)"""
DIM_COUNTRY_SQL = CATALOG_CTES + """
SELECT country_name, CAST(row_number() OVER (ORDER BY country_name) AS BIGINT) AS country_id
FROM (SELECT DISTINCT country_name FROM title_country_map)"""
DIM_TYPE_SQL = CATALOG_CTES + """
SELECT type, CAST(row_number() OVER (ORDER BY type ASC NULLS LAST) AS BIGINT) AS type_id
FROM (SELECT DISTINCT type FROM titles)"""
FACT_TITLES_SQL = CATALOG_CTES + f"""
SELECT t.show_id, t.title, t.release_year, t.duration_minutes, t.seasons, d.date_id, y.type_id
FROM titles t
LEFT JOIN {_DIM_DATES} d ON d.full_date = t.date_added_clean
LEFT JOIN (SELECT type, row_number() OVER (ORDER BY type ASC NULLS LAST) AS type_id
           FROM (SELECT DISTINCT type FROM titles)) y ON y.type = t.type"""
BRIDGE_TITLE_ACTOR_SQL = CATALOG_CTES + """
SELECT m.show_id, d.actor_id FROM title_actor_map m JOIN (
  SELECT actor_name, CAST(row_number() OVER (ORDER BY actor_name) AS BIGINT) AS actor_id
  FROM (SELECT DISTINCT actor_name FROM title_actor_map)) d USING (actor_name)"""
BRIDGE_TITLE_GENRE_SQL = CATALOG_CTES + """
SELECT m.show_id, d.genre_id FROM title_genre_map m JOIN (
  SELECT genre_name, CAST(row_number() OVER (ORDER BY genre_name) AS BIGINT) AS genre_id
  FROM (SELECT DISTINCT genre_name FROM title_genre_map)) d USING (genre_name)"""
BRIDGE_TITLE_COUNTRY_SQL = CATALOG_CTES + """
SELECT m.show_id, d.country_id FROM title_country_map m JOIN (
  SELECT country_name, CAST(row_number() OVER (ORDER BY country_name) AS BIGINT) AS country_id
  FROM (SELECT DISTINCT country_name FROM title_country_map)) d USING (country_name)"""
STAR_TITLES_BY_YEAR_SQL = CATALOG_CTES + """
SELECT CAST(year(date_added_clean) AS INTEGER) AS year, count(*) AS total_titles
FROM titles WHERE date_added_clean IS NOT NULL GROUP BY 1"""
STAR_GENRES_SQL = CATALOG_CTES + "SELECT genre_name, count(*) AS total FROM title_genre_map GROUP BY 1"
STAR_COUNTRIES_SQL = CATALOG_CTES + "SELECT country_name, count(*) AS total FROM title_country_map GROUP BY 1"
STAR_REPORT_SQL = CATALOG_CTES + """
, cells AS (
  SELECT DISTINCT t.show_id, CAST(year(date_added_clean) AS INTEGER) AS year, t.type, g.genre_name, c.country_name,
         g.show_id IS NOT NULL AS has_genre, c.show_id IS NOT NULL AS has_country, duration_minutes, seasons
  FROM titles t LEFT JOIN title_genre_map g USING (show_id) LEFT JOIN title_country_map c USING (show_id)),
picks AS (SELECT y, t, g, c FROM (VALUES (true), (false)) a(y), (VALUES (true), (false)) b(t),
          (VALUES (true), (false)) d(g), (VALUES (true), (false)) e(c)),
once AS (
  SELECT DISTINCT concat_ws(',', CASE WHEN y THEN 'year' END, CASE WHEN t THEN 'type' END, CASE WHEN g THEN 'genre' END,
                            CASE WHEN c THEN 'country' END) AS grouped_by,
         CASE WHEN y THEN year END AS year, CASE WHEN t THEN type END AS type, CASE WHEN g THEN genre_name END AS genre_name,
         CASE WHEN c THEN country_name END AS country_name, show_id, duration_minutes, seasons
  FROM cells, picks
  WHERE (NOT y OR year IS NOT NULL) AND (NOT t OR type IS NOT NULL) AND (NOT g OR has_genre) AND (NOT c OR has_country))
SELECT grouped_by, year, type, genre_name, country_name, count(*) AS titles,
       CAST(sum(duration_minutes) AS BIGINT) AS total_minutes, CAST(sum(seasons) AS BIGINT) AS total_seasons
FROM once GROUP BY ALL"""

"""Cleaning rules as column expressions.

All of these compile to built-in Catalyst expressions, so cleaning runs inside
whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: How catalog dates are written: full English month name, day, comma, year.
DATE_PATTERN = "MMMM d, yyyy"
#: An optionally signed run of decimal digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
#: Placeholder for a missing director, country or cast.
UNKNOWN = "Unknown"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Remove leading and trailing U+0020 only; tabs and other blanks stay."""
    return F.trim(col(c))


def normalized_date_text(c: str | Column) -> Column:
    """Outer spaces removed and inner runs of spaces made one; blank text becomes NULL."""
    text = F.regexp_replace(trim_spaces(c), " +", " ")
    return F.when(text != "", text)


def _catalog_date(text: Column) -> Column:
    """The date that normalized text names, or NULL; the pattern alone would take ``March 007, 2019``."""
    return F.try_to_date(F.when(text.rlike(r"^\p{L}+ [0-9]{1,2}, [0-9]{4}\z"), text), DATE_PATTERN)


def parse_catalog_date(c: str | Column, strict: bool = True) -> Column:
    """Parse text such as ``March 7, 2019`` (any letter case, one- or two-digit day).

    NULL or blank text gives NULL.  Any other text that is not a real date
    fails the job when ``strict``; otherwise it gives NULL.  The check does
    not depend on the session's ANSI setting.
    """
    text = normalized_date_text(c)
    parsed = _catalog_date(text)
    if not strict:
        return parsed
    return F.when(text.isNull(), F.lit(None).cast("date")).when(parsed.isNotNull(), parsed).otherwise(
        F.raise_error(F.concat(F.lit("unparseable date_added: "), text)).cast("date"))


def bad_catalog_date(c: str | Column) -> Column:
    """True when the text is not blank and is not a valid catalog date."""
    text = normalized_date_text(c)
    return text.isNotNull() & _catalog_date(text).isNull()


def first_token(c: str | Column) -> Column:
    """Text before the first space (the whole text when there is none)."""
    return F.split_part(col(c), F.lit(" "), F.lit(1))


def leading_integer(c: str | Column, strict: bool = True) -> Column:
    """The integer before the first space of ``c``; NULL when ``c`` is NULL.

    A first token that is not an optionally signed integer fails the job when
    ``strict`` and gives NULL otherwise.
    """
    token = first_token(c)
    ok = token.rlike(INTEGER_PATTERN)
    value = F.when(ok, token.try_cast("int"))
    if not strict:
        return value
    return F.when(col(c).isNull(), F.lit(None).cast("int")).when(value.isNotNull(), value).otherwise(
        F.raise_error(F.concat(F.lit("non-integer duration: "), col(c))).cast("int"))


def bad_duration(type_col: str | Column, duration_col: str | Column) -> Column:
    """True when a film or show carries a duration whose first token is not an integer."""
    token = first_token(duration_col)
    typed = col(type_col).isin("Movie", "TV Show")
    parses = token.rlike(INTEGER_PATTERN) & token.try_cast("int").isNotNull()
    return typed & col(duration_col).isNotNull() & ~parses


def movie_minutes(type_col: str | Column, duration_col: str | Column, strict: bool = True) -> Column:
    """Running time of a film: the leading integer when type is exactly ``Movie``."""
    return F.when(col(type_col) == "Movie", leading_integer(duration_col, strict))


def show_seasons(type_col: str | Column, duration_col: str | Column, strict: bool = True) -> Column:
    """Season count of a show: the leading integer when type is exactly ``TV Show``."""
    return F.when(col(type_col) == "TV Show", leading_integer(duration_col, strict))


def list_elements(c: str | Column) -> Column:
    """Split a comma-separated list; pieces keep empties and lose outer U+0020.

    NULL and ``''`` give an empty array, so ``explode`` yields no rows for them.
    """
    pieces = F.split(col(c), ",", -1)
    return F.when(col(c).isNull() | (col(c) == ""), F.array().cast("array<string>")).otherwise(
        F.transform(pieces, lambda p: F.trim(p)))

"""Splitting list columns into link rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.cleaning import list_elements


def explode_list(df: DataFrame, key: str, list_col: str, out: str) -> DataFrame:
    """One ``(key, out)`` row per element of a comma-separated list column.

    NULL and ``''`` lists give no rows, empty elements stay as ``''`` and
    repeats are kept.  ``explode`` is a narrow ``Generate``: no shuffle.
    """
    return df.select(key, F.explode(list_elements(list_col)).alias(out))

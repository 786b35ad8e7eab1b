"""Text helpers shared by the cleansing rules and the checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_spaces(c: Column) -> Column:
    """Remove leading and trailing spaces (U+0020 only; tabs stay)."""
    return F.trim(c)


def has_outer_spaces(c: Column) -> Column:
    """True when a value carries leading or trailing spaces; NULL never does."""
    return F.coalesce(c != F.trim(c), F.lit(False))


def visible_length(c: Column) -> Column:
    """Length in characters, ignoring trailing spaces, as declared lengths count it."""
    return F.length(F.rtrim(c))

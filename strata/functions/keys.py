"""Key alignment between the CRM and the ERP."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def match_key(c: Column) -> Column:
    """Comparison form of a text key: equal keys ignore case and trailing spaces.

    The source systems compare text without regard to case or trailing
    spaces, so every string join of the warehouse goes through this form.
    """
    return F.upper(F.rtrim(c))


def derive_category_id(prd_key: Column) -> Column:
    """First five characters of a product key, with every '-' made '_'."""
    return F.translate(F.substring(prd_key, 1, 5), "-", "_")


def derive_product_number(prd_key: Column) -> Column:
    """The product key from its seventh character on ('' when shorter)."""
    return F.substr(prd_key, F.lit(7))


def strip_key_prefix(c: Column, prefix: str = "NAS") -> Column:
    """Remove one leading ``prefix``, matched in any case."""
    n = len(prefix)
    return F.when(F.upper(F.substring(c, 1, n)) == prefix.upper(), F.substr(c, F.lit(n + 1))).otherwise(c)


def strip_key_separators(c: Column) -> Column:
    """Remove every '-' from a key."""
    return F.translate(c, "-", "")

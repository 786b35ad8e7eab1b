"""Generic relational operators: anti-join with NOT IN semantics, top-1 per
key, grouped counts and distinct profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_KEY = "__not_in_key"


def not_in(
    child: DataFrame,
    child_key: Column,
    parent: DataFrame,
    parent_key: Column,
    null_aware: bool = True,
) -> DataFrame:
    """Rows of ``child`` whose key equals no key of ``parent`` (``NOT IN``).

    With ``null_aware`` the SQL rules of ``NOT IN (subquery)`` hold: an empty
    parent returns every child row; otherwise a child with a NULL key is never
    returned, and a parent holding a NULL returns nothing.  Those rules need two
    numbers about the parent (its row count and NULL count), computed once as
    scalar subqueries, so the plan stays a plain anti-join that Spark may run
    as a broadcast or a shuffled join, whichever the parent's size allows.
    Without ``null_aware`` it is the plain anti-join (``NOT EXISTS``).
    """
    keyed = child.withColumn(_KEY, child_key)
    parent_keys = parent.select(parent_key.alias(_KEY))
    if null_aware:
        parent_rows = parent_keys.select(F.count(F.lit(1))).scalar()
        parent_nulls = parent_keys.select(F.count_if(F.col(_KEY).isNull())).scalar()
        keep = (parent_rows == 0) | ((parent_nulls == 0) & F.col(_KEY).isNotNull())
        keyed = keyed.where(keep)
    return keyed.join(parent_keys, on=_KEY, how="left_anti").drop(_KEY)


def latest_per_key(df: DataFrame, key: str, order: Sequence[Column]) -> DataFrame:
    """Keep the first row per ``key`` under ``order`` (rows with a NULL key stay apart).

    Spark plans this as a partial per-partition top-1 before the shuffle, so a
    key that holds many rows sends at most one row per map task.
    """
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") == 1).drop("__rank")


def group_count_having(df: DataFrame, keys: Sequence[str | Column], having: Column) -> DataFrame:
    """Count rows per key and keep the groups that satisfy ``having`` (on ``row_count``)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count")).where(having)


def count_keys(df: DataFrame, key: str) -> DataFrame:
    """Key values that repeat or are NULL, with their row counts (a primary-key check)."""
    return group_count_having(df, [key], (F.col("row_count") > 1) | F.col(key).isNull())


def distinct_rows(df: DataFrame, exprs: Sequence[str | Column]) -> DataFrame:
    """Distinct values of columns or expressions; NULL counts as a value."""
    return df.select(*exprs).distinct()


def sort_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Ascending sort, NULLs first."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in cols])

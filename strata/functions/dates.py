"""Date rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_compact_date(c: Column, strict: bool = False) -> Column:
    """Parse ``yyyyMMdd`` text after removing trailing spaces.

    Anything that is not eight digits ('0', '5489', 'n/a', NULL) gives NULL,
    and so do eight digits that are no calendar date ('20130230',
    '00000000').  When ``strict``, text that is not a number, or eight digits
    that are no calendar date, raise an error instead; zeros and numbers of
    another length still give NULL.
    """
    t = F.rtrim(c)
    digits = t.rlike("^[0-9]+$")
    eight_digits = digits & (F.length(t) == 8)
    parsed = F.when(eight_digits, F.try_to_date(t, "yyyyMMdd"))
    if not strict:
        return parsed
    zero = digits & (F.ltrim(t, F.lit("0")) == "")
    broken = t.isNotNull() & ~zero & (~digits | (eight_digits & parsed.isNull()))
    return F.when(broken, F.raise_error(F.concat(F.lit("not a calendar date: "), t))).otherwise(parsed)


def timestamp_to_date(c: Column) -> Column:
    """Drop the time of day."""
    return c.cast("date")


def null_future_dates(c: Column, as_of: Column) -> Column:
    """A date after ``as_of``'s date becomes NULL; old dates stay."""
    return F.when(c <= as_of.cast("date"), c)

"""Repairs of sales lines and product costs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def impute_cost(c: Column) -> Column:
    """A missing cost becomes 0; negative costs stay."""
    return F.coalesce(c, F.lit(0))


def repair_sales(sales: Column, quantity: Column, price: Column) -> Column:
    """Recompute the line amount as quantity x |price| when it is missing,
    not positive, or disagrees with that product.

    Reads raw values only, so it must be evaluated beside ``repair_price`` in
    one projection.  An unknown comparison (NULL price) keeps a positive amount.
    """
    expected = quantity * F.abs(price)
    bad = sales.isNull() | (sales <= 0) | (sales != expected)
    return F.when(bad, expected).otherwise(sales)


def repair_price(sales: Column, quantity: Column, price: Column) -> Column:
    """Derive a missing or non-positive unit price from the raw amount divided
    by the quantity, truncated toward zero (NULL when the quantity is 0)."""
    return F.when(price.isNull() | (price <= 0), truncated_div(sales, quantity)).otherwise(price)


def truncated_div(a: Column, b: Column) -> Column:
    """Integer division truncated toward zero; NULL when dividing by 0.

    ``a - a % b`` is an exact multiple of ``b`` (Spark's ``%`` takes the sign
    of the dividend), so the quotient is exact.
    """
    d = F.nullif(b, F.lit(0))
    return ((a - a % d) / d).cast("int")

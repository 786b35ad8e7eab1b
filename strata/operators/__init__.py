"""Relational operators of the warehouse, written as DataFrame compositions."""

from strata.operators.numbering import number_rows
from strata.operators.relational import (
    count_keys,
    distinct_rows,
    group_count_having,
    latest_per_key,
    not_in,
    sort_rows,
)

__all__ = [
    "number_rows", "count_keys", "distinct_rows", "group_count_having",
    "latest_per_key", "not_in", "sort_rows",
]

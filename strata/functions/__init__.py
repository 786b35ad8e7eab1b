"""Column rules: pure ``Column -> Column`` functions built from Spark's own
expressions, so they stay inside whole-stage code generation."""

from strata.functions.decode import (
    decode_crm_gender,
    decode_erp_gender,
    decode_marital_status,
    decode_product_line,
    normalize_country,
    resolve_gender,
)
from strata.functions.keys import (
    derive_category_id,
    derive_product_number,
    match_key,
    strip_key_prefix,
    strip_key_separators,
)
from strata.functions.dates import null_future_dates, parse_compact_date, timestamp_to_date
from strata.functions.repair import impute_cost, repair_price, repair_sales
from strata.functions.text import has_outer_spaces, trim_spaces, visible_length

__all__ = [
    "decode_crm_gender", "decode_erp_gender", "decode_marital_status", "decode_product_line",
    "normalize_country", "resolve_gender", "derive_category_id", "derive_product_number",
    "match_key", "strip_key_prefix", "strip_key_separators", "null_future_dates",
    "parse_compact_date", "timestamp_to_date", "impute_cost", "repair_price", "repair_sales",
    "has_outer_spaces", "trim_spaces", "visible_length",
]

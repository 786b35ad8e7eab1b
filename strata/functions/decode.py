"""Decoders of coded CRM and ERP values into business names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_AVAILABLE = "n/a"


def _decode(c: Column, mapping: dict[str, str], default: Column | str = NOT_AVAILABLE) -> Column:
    """Look a code up after upper-casing and trimming spaces; anything else gives ``default``."""
    code = F.upper(F.trim(c))
    out = None
    for raw, name in mapping.items():
        out = (F.when if out is None else out.when)(code == raw, F.lit(name))
    default_col = F.lit(default) if isinstance(default, str) else default
    return out.otherwise(default_col)


# Marital status codes of the CRM.
MARITAL_STATUS = {"S": "Single", "M": "Married"}
# Gender codes of the CRM: single letters only, so the word 'Female' is not a code.
CRM_GENDER = {"F": "Female", "M": "Male"}
# Gender values of the ERP: letters and full words.
ERP_GENDER = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}
# Product line codes of the CRM.
PRODUCT_LINE = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
# Country codes of the ERP that are spelled out; other values pass through trimmed.
COUNTRY_CODES = {"DE": "Germany", "US": "United States", "USA": "United States"}


def decode_marital_status(c: Column) -> Column:
    return _decode(c, MARITAL_STATUS)


def decode_crm_gender(c: Column) -> Column:
    return _decode(c, CRM_GENDER)


def decode_erp_gender(c: Column) -> Column:
    return _decode(c, ERP_GENDER)


def decode_product_line(c: Column) -> Column:
    return _decode(c, PRODUCT_LINE)


def normalize_country(c: Column) -> Column:
    """Spell out country codes; blank or NULL gives 'n/a', anything else is kept trimmed."""
    t = F.trim(c)
    blank = F.when(t.isNull() | (t == ""), F.lit(NOT_AVAILABLE)).otherwise(t)
    return _decode(c, COUNTRY_CODES, default=blank)


def resolve_gender(crm: Column, erp: Column) -> Column:
    """The CRM gender wins unless it is 'n/a'; then the ERP gender; then 'n/a'."""
    return F.when(crm != NOT_AVAILABLE, crm).otherwise(F.coalesce(erp, F.lit(NOT_AVAILABLE)))

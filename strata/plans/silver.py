"""Cleansed layer: one transform per raw table.

Each transform is one projection over its raw table, apart from customers
(top-1 per id) and products (validity rebuilt from the next version's
start), so the six run independently and in parallel.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.config import as_of_column
from strata.functions import (
    decode_crm_gender,
    decode_erp_gender,
    decode_marital_status,
    decode_product_line,
    derive_category_id,
    derive_product_number,
    impute_cost,
    normalize_country,
    null_future_dates,
    parse_compact_date,
    repair_price,
    repair_sales,
    strip_key_prefix,
    strip_key_separators,
    timestamp_to_date,
    trim_spaces,
)
from strata.operators import latest_per_key

c = F.col


def silver_customers(raw: DataFrame) -> DataFrame:
    """One row per customer id: the newest record, names trimmed, codes decoded.

    Rows without an id are dropped.  The newest ``cst_create_date`` wins, a
    missing date losing to any date; ties go to the smallest remaining
    columns, so exact copies collapse into one row.
    """
    order = [c("cst_create_date").desc_nulls_last()] + [
        c(x).asc_nulls_first()
        for x in ("cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr")
    ]
    latest = latest_per_key(raw.where(c("cst_id").isNotNull()), "cst_id", order)
    return latest.select(
        "cst_id",
        "cst_key",
        trim_spaces(c("cst_firstname")).alias("cst_firstname"),
        trim_spaces(c("cst_lastname")).alias("cst_lastname"),
        decode_marital_status(c("cst_marital_status")).alias("cst_marital_status"),
        decode_crm_gender(c("cst_gndr")).alias("cst_gndr"),
        "cst_create_date",
    )


def silver_products(raw: DataFrame) -> DataFrame:
    """Product versions with the key split, cost filled, line decoded and
    validity rebuilt: a version ends the day before the next version of the
    same raw key starts, and the delivered end date is discarded."""
    versions = Window.partitionBy("prd_key").orderBy(
        *[c(x).asc_nulls_first() for x in ("prd_start_dt", "prd_id", "prd_nm", "prd_cost", "prd_line", "prd_end_dt")]
    )
    next_start = F.lead("prd_start_dt").over(versions)
    return raw.select(
        "prd_id",
        derive_category_id(c("prd_key")).alias("cat_id"),
        derive_product_number(c("prd_key")).alias("prd_key"),
        "prd_nm",
        impute_cost(c("prd_cost")).alias("prd_cost"),
        decode_product_line(c("prd_line")).alias("prd_line"),
        timestamp_to_date(c("prd_start_dt")).alias("prd_start_dt"),
        F.date_sub(timestamp_to_date(next_start), 1).alias("prd_end_dt"),
    )


def silver_sales(raw: DataFrame, strict_dates: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """Sales lines with compact dates parsed and amount and price repaired; ``keep`` names further columns to carry along.

    Both repairs read the raw values of the line, so they sit in one
    projection; the transform is narrow and needs no shuffle.
    """
    s, q, p = c("sls_sales"), c("sls_quantity"), c("sls_price")
    return raw.select(
        *keep,
        "sls_ord_num",
        "sls_prd_key",
        "sls_cust_id",
        *[parse_compact_date(c(x), strict_dates).alias(x) for x in ("sls_order_dt", "sls_ship_dt", "sls_due_dt")],
        repair_sales(s, q, p).alias("sls_sales"),
        "sls_quantity",
        repair_price(s, q, p).alias("sls_price"),
    )


def silver_demographics(raw: DataFrame, as_of: dt.datetime | str | None = None) -> DataFrame:
    """ERP demographics with the key aligned to the CRM key, future
    birthdates cleared and gender decoded."""
    return raw.select(
        strip_key_prefix(c("cid"), "NAS").alias("cid"),
        null_future_dates(c("bdate"), as_of_column(as_of)).alias("bdate"),
        decode_erp_gender(c("gen")).alias("gen"),
    )


def silver_locations(raw: DataFrame) -> DataFrame:
    """ERP locations with key separators removed and countries spelled out."""
    return raw.select(
        strip_key_separators(c("cid")).alias("cid"),
        normalize_country(c("cntry")).alias("cntry"),
    )


def silver_categories(raw: DataFrame) -> DataFrame:
    """ERP product categories, copied unchanged."""
    return raw.select("id", "cat", "subcat", "maintenance")


def cleanse(raw: dict[str, DataFrame], as_of: dt.datetime | str | None = None) -> dict[str, DataFrame]:
    """All six cleansed tables, keyed by the raw table each comes from."""
    return {
        "crm_cust_info": silver_customers(raw["crm_cust_info"]),
        "crm_prd_info": silver_products(raw["crm_prd_info"]),
        "crm_sales_details": silver_sales(raw["crm_sales_details"]),
        "erp_cust_az12": silver_demographics(raw["erp_cust_az12"], as_of),
        "erp_loc_a101": silver_locations(raw["erp_loc_a101"]),
        "erp_px_cat_g1v2": silver_categories(raw["erp_px_cat_g1v2"]),
    }

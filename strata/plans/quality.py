"""Data-quality checks and profiles of every layer.

A *check* returns offending rows and passes when it returns none; a
*profile* returns values for a person to review.  All are lazy DataFrames,
so ``quality_audit`` can run them side by side in one plan.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.config import as_of_column
from strata.functions import (
    decode_erp_gender,
    has_outer_spaces,
    match_key,
    normalize_country,
    repair_price,
    repair_sales,
    resolve_gender,
    strip_key_prefix,
    strip_key_separators,
    visible_length,
)
from strata.operators import count_keys, distinct_rows, group_count_having, not_in, sort_rows
from strata.plans.gold import enrich_customers, enrich_products
from strata.schemas import (
    CLEANSED_COLUMNS,
    CLEANSED_TEXT_LIMITS,
    CRM_SALES_DETAILS,
    DEFAULT_TEXT_LIMIT,
    FACT_SALES_COLUMNS,
)

c = F.col
SALES_COLUMNS = CRM_SALES_DETAILS.column_names


# -- keys ---------------------------------------------------------------------

def bronze_customer_key_check(raw_customers: DataFrame) -> DataFrame:
    """Raw customer ids that repeat or are NULL, with their row counts."""
    return count_keys(raw_customers, "cst_id").select("cst_id", "row_count")


def silver_customer_key_check(customers: DataFrame) -> DataFrame:
    """Cleansed customer ids that repeat or are NULL (always empty)."""
    return count_keys(customers, "cst_id").select("cst_id", "row_count")


def silver_product_key_check(products: DataFrame) -> DataFrame:
    """Cleansed product version ids that repeat or are NULL."""
    return count_keys(products, "prd_id").select("prd_id", "row_count")


# -- whitespace ---------------------------------------------------------------

def _any_outer_spaces(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.where(reduce(lambda a, b: a | b, [has_outer_spaces(c(x)) for x in cols]))


def customer_name_whitespace(raw_customers: DataFrame) -> DataFrame:
    """Raw customers whose first or last name has leading or trailing spaces."""
    return _any_outer_spaces(raw_customers, ["cst_firstname", "cst_lastname"]).select(
        "cst_id", "cst_key", "cst_firstname", "cst_lastname"
    )


def product_name_whitespace(raw_products: DataFrame) -> DataFrame:
    """Raw product versions whose name has leading or trailing spaces."""
    return _any_outer_spaces(raw_products, ["prd_nm"]).select("prd_id", "prd_key", "prd_nm")


def category_whitespace(raw_categories: DataFrame) -> DataFrame:
    """Raw category rows whose category, subcategory or flag has outer spaces."""
    return _any_outer_spaces(raw_categories, ["cat", "subcat", "maintenance"]).select(
        "id", "cat", "subcat", "maintenance"
    )


# -- products -----------------------------------------------------------------

def product_cost_check(products: DataFrame) -> DataFrame:
    """Cleansed product versions with a missing or negative cost."""
    return products.where(c("prd_cost").isNull() | (c("prd_cost") < 0)).select("prd_id", "prd_key", "prd_cost")


def product_validity_bronze(raw_products: DataFrame) -> DataFrame:
    """Raw product versions whose delivered end lies before their start."""
    return raw_products.where(c("prd_end_dt") < c("prd_start_dt")).select(
        "prd_id", "prd_key", "prd_start_dt", "prd_end_dt"
    )


def product_validity_silver(products: DataFrame) -> DataFrame:
    """Cleansed product versions whose rebuilt end lies before their start."""
    return products.where(c("prd_end_dt") < c("prd_start_dt")).select(
        "prd_id", "cat_id", "prd_key", "prd_start_dt", "prd_end_dt"
    )


def product_end_date_profile(products: DataFrame) -> DataFrame:
    """Each cleansed version's stored end date beside one recomputed per
    category id and product number; they differ where distinct raw keys
    share both."""
    w = Window.partitionBy("cat_id", "prd_key").orderBy(
        c("prd_start_dt").asc_nulls_first(), c("prd_id").asc_nulls_first(), c("prd_end_dt").asc_nulls_first()
    )
    return products.select(
        "prd_id", "cat_id", "prd_key", "prd_start_dt", "prd_end_dt",
        F.date_sub(F.lead("prd_start_dt").over(w), 1).alias("end_recomputed"),
    )


def product_fanout_check(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Product numbers with several current rows after the category join."""
    return group_count_having(enrich_products(products, categories), ["prd_key"], c("row_count") > 1).select(
        "prd_key", "row_count"
    )


# -- sales --------------------------------------------------------------------

def sales_repair_profile(raw_sales: DataFrame) -> DataFrame:
    """Repaired price and amount beside quantity, for lines of more than one unit."""
    s, q, p = c("sls_sales"), c("sls_quantity"), c("sls_price")
    return raw_sales.where(q > 1).select(
        repair_price(s, q, p).alias("sls_price"), "sls_quantity", repair_sales(s, q, p).alias("sls_sales")
    )


def sales_date_order_check(raw_sales: DataFrame) -> DataFrame:
    """Lines whose order date text sorts after the ship or due date text
    (binary comparison, trailing spaces ignored)."""
    o, s, d = (F.rtrim(c(x)) for x in ("sls_order_dt", "sls_ship_dt", "sls_due_dt"))
    return raw_sales.where((o > s) | (o > d)).select(*SALES_COLUMNS)


def sales_due_date_check(raw_sales: DataFrame) -> DataFrame:
    """Due dates that are no plausible compact date: not a signed number,
    not positive, not eight long, or outside 19000101..20500101.  Shows a
    zero as NULL."""
    d = F.rtrim(c("sls_due_dt"))
    number = F.when(d.rlike("^[+-]?[0-9]+$"), d.try_cast("decimal(38,0)"))
    numeric = d.rlike("^[+-]?[0-9]+$")
    bad = (~numeric) | (number <= 0) | (F.length(d) != 8) | (number > 20500101) | (number < 19000101)
    return raw_sales.where(d.isNotNull() & F.coalesce(bad, F.lit(True))).select(
        F.when(number == 0, F.lit(None)).otherwise(c("sls_due_dt")).alias("due_date")
    )


def orphan_product_sales(raw_sales: DataFrame, products: DataFrame) -> DataFrame:
    """Raw lines whose product number is in no cleansed version, current or old."""
    return not_in(raw_sales, match_key(c("sls_prd_key")), products, match_key(c("prd_key"))).select(*SALES_COLUMNS)


def orphan_customer_sales(raw_sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Raw lines whose customer id is no cleansed customer."""
    return not_in(raw_sales, c("sls_cust_id"), customers, c("cst_id")).select(*SALES_COLUMNS)


# -- ERP ----------------------------------------------------------------------

def unmatched_demographics(raw_demographics: DataFrame, customers: DataFrame) -> DataFrame:
    """ERP demographics whose aligned key matches no cleansed CRM customer."""
    aligned = raw_demographics.select(c("cid").alias("raw_cid"), strip_key_prefix(c("cid"), "NAS").alias("cid"))
    return not_in(aligned, match_key(c("cid")), customers, match_key(c("cst_key"))).select("raw_cid", "cid")


def unmatched_locations(raw_locations: DataFrame, customers: DataFrame) -> DataFrame:
    """ERP locations whose aligned key matches no cleansed CRM customer."""
    aligned = raw_locations.select(strip_key_separators(c("cid")).alias("cid"), "cntry")
    return not_in(aligned, match_key(c("cid")), customers, match_key(c("cst_key"))).select("cid", "cntry")


def birthdate_range_check(raw_demographics: DataFrame, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Distinct birthdates before 1924-01-01 or after the load date."""
    b = c("bdate")
    return raw_demographics.where((b < F.lit(dt.date(1924, 1, 1))) | (b > as_of_column(as_of).cast("date"))).select(
        "bdate"
    ).distinct()


def gender_mapping_profile(raw_demographics: DataFrame) -> DataFrame:
    """Each distinct raw ERP gender with its decoded value."""
    return distinct_rows(raw_demographics, [c("gen").alias("raw_gen"), decode_erp_gender(c("gen")).alias("gen")])


def country_mapping_profile(raw_locations: DataFrame) -> DataFrame:
    """Distinct countries after normalisation."""
    return distinct_rows(raw_locations, [normalize_country(c("cntry")).alias("cntry")])


def domain_value_profile(cleansed: dict[str, DataFrame]) -> DataFrame:
    """Distinct values of every coded or categorical cleansed column."""
    columns = {
        "crm_cust_info": ["cst_marital_status", "cst_gndr"],
        "crm_prd_info": ["prd_line"],
        "erp_cust_az12": ["gen"],
        "erp_loc_a101": ["cntry"],
        "erp_px_cat_g1v2": ["cat", "subcat", "maintenance"],
    }
    parts = []
    for table, cols in columns.items():
        df = cleansed[table].select(*cols)
        long = df.unpivot([], cols, "column_name", "value") if len(cols) > 1 else df.select(
            F.lit(cols[0]).alias("column_name"), c(cols[0]).alias("value")
        )
        parts.append(long.select(F.lit(table).alias("table_name"), "column_name", "value").distinct())
    return reduce(DataFrame.unionByName, parts)


# -- customer dimension joins ---------------------------------------------------

def customer_fanout_check(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Customer ids that the demographics and location joins repeat."""
    joined = enrich_customers(customers, demographics, locations)
    return group_count_having(joined, ["cst_id"], c("row_count") > 1).select("cst_id", "row_count")


def gender_source_pairs(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Distinct pairs of CRM and ERP gender met by one customer, sorted."""
    joined = enrich_customers(customers, demographics, locations)
    pairs = distinct_rows(joined, [c("cst_gndr").alias("crm_gender"), c("erp_gen").alias("erp_gender")])
    return sort_rows(pairs, ["crm_gender", "erp_gender"])


def gender_resolution_profile(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """The gender pairs with the gender the customer dimension resolves them to."""
    pairs = gender_source_pairs(customers, demographics, locations)
    return pairs.select("crm_gender", "erp_gender", resolve_gender(c("crm_gender"), c("erp_gender")).alias("gender"))


# -- star -----------------------------------------------------------------------

def fact_missing_product_check(fact: DataFrame) -> DataFrame:
    """Fact rows whose product was not found in the product dimension."""
    return fact.where(c("product_key").isNull()).select(*FACT_SALES_COLUMNS)


def dimension_key_check(dim_customers: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Duplicate or NULL keys of the two dimensions."""
    cust = count_keys(dim_customers.select("customer_id"), "customer_id").select(
        F.lit("customers").alias("dimension"), c("customer_id").cast("long").alias("key_value"), "row_count"
    )
    prod = count_keys(dim_products.select("product_key"), "product_key").select(
        F.lit("products").alias("dimension"), c("product_key").cast("long").alias("key_value"), "row_count"
    )
    return cust.unionByName(prod)


def cube_relationship_check(fact: DataFrame, dim_customers: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Fact keys that are NULL or missing from their dimension, with fact row counts."""
    def offenders(name: str, key: str, dim: DataFrame) -> DataFrame:
        # Counted before the join, so that a key with very many rows is one row there.
        # A left anti-join keeps NULL keys, which never match.
        counts = fact.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
        return counts.join(dim.select(key).distinct(), key, "left_anti").select(
            F.lit(name).alias("relationship"), c(key).cast("long").alias("key_value"), "row_count"
        )

    return offenders("product", "product_key", dim_products).unionByName(
        offenders("customer", "customer_id", dim_customers)
    )


# -- declared lengths -------------------------------------------------------------

def silver_schema_violations(cleansed: dict[str, DataFrame]) -> DataFrame:
    """Cleansed values longer than their declared length, and NULL product ids.

    One aggregation pass per table counts every column's violations at once.
    """
    parts = []
    for table, cols in CLEANSED_COLUMNS.items():
        df = cleansed[table]
        checks = {}
        for col in cols:
            if df.schema[col].dataType.simpleString() == "string":
                limit = CLEANSED_TEXT_LIMITS.get((table, col), DEFAULT_TEXT_LIMIT)
                checks[col] = visible_length(c(col)) > limit
        if table == "crm_prd_info":
            checks["prd_id"] = c("prd_id").isNull()
        counts = df.agg(*[F.count_if(cond).alias(col) for col, cond in checks.items()])
        long = counts.unpivot([], list(checks), "column_name", "row_count")
        parts.append(long.select(F.lit(table).alias("table_name"), "column_name", "row_count"))
    return reduce(DataFrame.unionByName, parts).where(c("row_count") > 0)


# -- audit ----------------------------------------------------------------------

# The checks of the audit, in layer order.
AUDIT_CHECKS = (
    "bronze_customer_key_check", "silver_customer_key_check", "silver_product_key_check",
    "customer_name_whitespace", "product_name_whitespace", "category_whitespace", "product_cost_check",
    "product_validity_bronze", "product_validity_silver", "sales_date_order_check", "sales_due_date_check",
    "orphan_product_sales", "orphan_customer_sales", "unmatched_demographics", "unmatched_locations",
    "birthdate_range_check", "customer_fanout_check", "product_fanout_check", "fact_missing_product_check",
    "dimension_key_check", "cube_relationship_check",
)


def quality_audit(checks: dict[str, DataFrame]) -> DataFrame:
    """Offending row counts of every check, as one plan of per-check counts.

    Failures are reported as counts, never raised.  The checks share their
    inputs, so Spark reuses common scans and exchanges across them.
    """
    counts = [
        checks[name].agg(F.count(F.lit(1)).alias("offender_rows")).select(
            F.lit(name).alias("check_name"), "offender_rows"
        )
        for name in AUDIT_CHECKS
    ]
    return reduce(DataFrame.unionByName, counts)

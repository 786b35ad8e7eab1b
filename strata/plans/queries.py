"""Named reports of the warehouse.

Each function takes a Spark session and the folder holding the raw tables
(``crm_cust_info.parquet`` and so on) and returns a lazy DataFrame; only small
reports and bounds are collected.  Layers are built on demand from the raw tables, with the load
time fixed to ``REPORT_AS_OF`` unless ``as_of`` is given, so reruns agree.
Jobs that write tables (the loads, publishing, the stored cube and the
stream) live in ``strata.plans.pipeline`` and ``strata.streaming``.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from strata.config import REPORT_AS_OF
from strata.plans import analytics, gold, quality, reports, silver
from strata.sources.raw import read_table

# Countries of the standard country slice.
SLICE_COUNTRIES = ("Germany", "United States")


class Layers:
    """The layers of one warehouse, built lazily from a folder of raw tables."""

    def __init__(self, spark: SparkSession, source_dir: str, as_of: dt.datetime | str | None = REPORT_AS_OF):
        self.spark, self.source_dir, self.as_of = spark, source_dir, as_of

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.source_dir, name)

    @cached_property
    def customers(self) -> DataFrame:
        return silver.silver_customers(self.raw("crm_cust_info"))

    @cached_property
    def products(self) -> DataFrame:
        return silver.silver_products(self.raw("crm_prd_info"))

    @cached_property
    def sales(self) -> DataFrame:
        return silver.silver_sales(self.raw("crm_sales_details"))

    @cached_property
    def demographics(self) -> DataFrame:
        return silver.silver_demographics(self.raw("erp_cust_az12"), self.as_of)

    @cached_property
    def locations(self) -> DataFrame:
        return silver.silver_locations(self.raw("erp_loc_a101"))

    @cached_property
    def categories(self) -> DataFrame:
        return silver.silver_categories(self.raw("erp_px_cat_g1v2"))

    def cleansed(self) -> dict[str, DataFrame]:
        return {
            "crm_cust_info": self.customers,
            "crm_prd_info": self.products,
            "crm_sales_details": self.sales,
            "erp_cust_az12": self.demographics,
            "erp_loc_a101": self.locations,
            "erp_px_cat_g1v2": self.categories,
        }

    @cached_property
    def dim_customers(self) -> DataFrame:
        return gold.dim_customers(self.customers, self.demographics, self.locations)

    @cached_property
    def dim_products(self) -> DataFrame:
        return gold.dim_products(self.products, self.categories)

    @cached_property
    def fact_sales(self) -> DataFrame:
        return gold.fact_sales(self.sales, self.dim_products, self.dim_customers)

    @cached_property
    def cube(self) -> reports.SalesCube:
        return reports.cube_from_sales(self.sales, self.dim_customers, self.dim_products)


# -- cleansed layer -------------------------------------------------------------

def silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return Layers(spark, source_dir).customers


def silver_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return Layers(spark, source_dir).products


def silver_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return Layers(spark, source_dir).sales


def silver_demographics(spark: SparkSession, source_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    return Layers(spark, source_dir, as_of).demographics


def silver_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    return Layers(spark, source_dir).locations


def silver_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    return Layers(spark, source_dir).categories


# -- published layer ------------------------------------------------------------

def dim_customers(spark: SparkSession, source_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    return Layers(spark, source_dir, as_of).dim_customers


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return Layers(spark, source_dir).dim_products


def fact_sales(spark: SparkSession, source_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    return Layers(spark, source_dir, as_of).fact_sales


def sales_star(spark: SparkSession, source_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    w = Layers(spark, source_dir, as_of)
    return gold.star_of_sales(w.sales, w.dim_customers, w.dim_products)


def sales_by_order_year(spark: SparkSession, source_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    return reports.sales_by_order_year(sales_star(spark, source_dir, as_of))


# -- checks and profiles ----------------------------------------------------------

def bronze_customer_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.bronze_customer_key_check(Layers(spark, source_dir).raw("crm_cust_info"))


def silver_customer_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.silver_customer_key_check(Layers(spark, source_dir).customers)


def silver_product_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.silver_product_key_check(Layers(spark, source_dir).products)


def customer_name_whitespace(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.customer_name_whitespace(Layers(spark, source_dir).raw("crm_cust_info"))


def product_name_whitespace(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.product_name_whitespace(Layers(spark, source_dir).raw("crm_prd_info"))


def category_whitespace(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.category_whitespace(Layers(spark, source_dir).raw("erp_px_cat_g1v2"))


def product_cost_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.product_cost_check(Layers(spark, source_dir).products)


def product_validity_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.product_validity_bronze(Layers(spark, source_dir).raw("crm_prd_info"))


def product_validity_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.product_validity_silver(Layers(spark, source_dir).products)


def product_end_date_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.product_end_date_profile(Layers(spark, source_dir).products)


def sales_repair_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.sales_repair_profile(Layers(spark, source_dir).raw("crm_sales_details"))


def sales_date_order_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.sales_date_order_check(Layers(spark, source_dir).raw("crm_sales_details"))


def sales_due_date_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.sales_due_date_check(Layers(spark, source_dir).raw("crm_sales_details"))


def orphan_product_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Layers(spark, source_dir)
    return quality.orphan_product_sales(w.raw("crm_sales_details"), w.products)


def orphan_customer_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Layers(spark, source_dir)
    return quality.orphan_customer_sales(w.raw("crm_sales_details"), w.customers)


def unmatched_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Layers(spark, source_dir)
    return quality.unmatched_demographics(w.raw("erp_cust_az12"), w.customers)


def unmatched_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Layers(spark, source_dir)
    return quality.unmatched_locations(w.raw("erp_loc_a101"), w.customers)


def birthdate_range_check(spark: SparkSession, source_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    return quality.birthdate_range_check(Layers(spark, source_dir).raw("erp_cust_az12"), as_of)


def gender_mapping_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.gender_mapping_profile(Layers(spark, source_dir).raw("erp_cust_az12"))


def country_mapping_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.country_mapping_profile(Layers(spark, source_dir).raw("erp_loc_a101"))


def domain_value_profile(spark: SparkSession, source_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    return quality.domain_value_profile(Layers(spark, source_dir, as_of).cleansed())


def customer_fanout_check(spark: SparkSession, source_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    w = Layers(spark, source_dir, as_of)
    return quality.customer_fanout_check(w.customers, w.demographics, w.locations)


def product_fanout_check(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Layers(spark, source_dir)
    return quality.product_fanout_check(w.products, w.categories)


def gender_source_pairs(spark: SparkSession, source_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    w = Layers(spark, source_dir, as_of)
    return quality.gender_source_pairs(w.customers, w.demographics, w.locations)


def gender_resolution_profile(spark: SparkSession, source_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    w = Layers(spark, source_dir, as_of)
    return quality.gender_resolution_profile(w.customers, w.demographics, w.locations)


def fact_missing_product_check(spark: SparkSession, source_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    return quality.fact_missing_product_check(Layers(spark, source_dir, as_of).fact_sales)


def dimension_key_check(spark: SparkSession, source_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    w = Layers(spark, source_dir, as_of)
    return quality.dimension_key_check(w.dim_customers, w.dim_products)


def cube_relationship_check(spark: SparkSession, source_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    w = Layers(spark, source_dir, as_of)
    return quality.cube_relationship_check(w.fact_sales, w.dim_customers, w.dim_products)


def silver_schema_violations(spark: SparkSession, source_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    return quality.silver_schema_violations(Layers(spark, source_dir, as_of).cleansed())


def quality_audit(spark: SparkSession, source_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Every data-quality check of all layers with its offending row count."""
    w = Layers(spark, source_dir, as_of)
    raw_sales = w.raw("crm_sales_details")
    checks = {
        "bronze_customer_key_check": quality.bronze_customer_key_check(w.raw("crm_cust_info")),
        "silver_customer_key_check": quality.silver_customer_key_check(w.customers),
        "silver_product_key_check": quality.silver_product_key_check(w.products),
        "customer_name_whitespace": quality.customer_name_whitespace(w.raw("crm_cust_info")),
        "product_name_whitespace": quality.product_name_whitespace(w.raw("crm_prd_info")),
        "category_whitespace": quality.category_whitespace(w.raw("erp_px_cat_g1v2")),
        "product_cost_check": quality.product_cost_check(w.products),
        "product_validity_bronze": quality.product_validity_bronze(w.raw("crm_prd_info")),
        "product_validity_silver": quality.product_validity_silver(w.products),
        "sales_date_order_check": quality.sales_date_order_check(raw_sales),
        "sales_due_date_check": quality.sales_due_date_check(raw_sales),
        "orphan_product_sales": quality.orphan_product_sales(raw_sales, w.products),
        "orphan_customer_sales": quality.orphan_customer_sales(raw_sales, w.customers),
        "unmatched_demographics": quality.unmatched_demographics(w.raw("erp_cust_az12"), w.customers),
        "unmatched_locations": quality.unmatched_locations(w.raw("erp_loc_a101"), w.customers),
        "birthdate_range_check": quality.birthdate_range_check(w.raw("erp_cust_az12"), as_of),
        "customer_fanout_check": quality.customer_fanout_check(w.customers, w.demographics, w.locations),
        "product_fanout_check": quality.product_fanout_check(w.products, w.categories),
        "fact_missing_product_check": quality.fact_missing_product_check(w.fact_sales),
        "dimension_key_check": quality.dimension_key_check(w.dim_customers, w.dim_products),
        "cube_relationship_check": quality.cube_relationship_check(w.fact_sales, w.dim_customers, w.dim_products),
    }
    return quality.quality_audit(checks)


# -- cube -------------------------------------------------------------------------

def cube_totals(spark: SparkSession, source_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    return reports.cube_totals(Layers(spark, source_dir, as_of).cube)


def sales_by_country_category(spark: SparkSession, source_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    return reports.sales_by_country_category(Layers(spark, source_dir, as_of).cube)


def sales_by_customer_demographics(spark: SparkSession, source_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    return reports.sales_by_customer_demographics(Layers(spark, source_dir, as_of).cube)


def sales_by_product_line(spark: SparkSession, source_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    return reports.sales_by_product_line(Layers(spark, source_dir, as_of).cube)


def sales_by_product_customer(spark: SparkSession, source_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    return reports.sales_by_product_customer(Layers(spark, source_dir, as_of).cube)


def sales_subtotals_country_category(spark: SparkSession, source_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    return reports.sales_subtotals_country_category(Layers(spark, source_dir, as_of).cube)


def sales_rollup_category_subcategory(spark: SparkSession, source_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    return reports.sales_rollup_category_subcategory(Layers(spark, source_dir, as_of).cube)


def sales_slice_countries(
    spark: SparkSession, source_dir: str, countries=SLICE_COUNTRIES, as_of=REPORT_AS_OF
) -> DataFrame:
    return reports.sales_slice_countries(Layers(spark, source_dir, as_of).cube, countries)


def orphan_sales_summary(spark: SparkSession, source_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    return reports.orphan_sales_summary(Layers(spark, source_dir, as_of).cube)


def customer_sales_summary(spark: SparkSession, source_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    return reports.customer_sales_summary(Layers(spark, source_dir, as_of).cube)


def country_members(spark: SparkSession, source_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    return reports.country_members(Layers(spark, source_dir, as_of).dim_customers)


def category_members(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.category_members(Layers(spark, source_dir).dim_products)


def cube_ad_hoc_query(spark: SparkSession, source_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """An example browse of the cube: measures by product line and customer
    marital status for maintained product categories, with subtotals per
    product line and a grand total.  Any attributes, slices and grouping sets
    can be passed to ``SalesCube.measures`` the same way."""
    cube = Layers(spark, source_dir, as_of).cube
    return cube.measures(
        ["product_line", "marital_status"],
        grouping_sets=[["product_line", "marital_status"], ["product_line"], []],
        members={"maintenance": ["Yes"]},
    )


# -- analytics ----------------------------------------------------------------------

def sales_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gross margin by order year and category, at the cost valid on the order date."""
    w = Layers(spark, source_dir)
    return analytics.sales_margin(w.sales, w.products)


def customer_rfm(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers scored by recency, frequency and amount of their purchases."""
    w = Layers(spark, source_dir)
    return analytics.customer_rfm(w.sales, w.customers)


def product_affinity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products bought together in one order, and their lift over chance."""
    return analytics.product_affinity(Layers(spark, source_dir).raw("crm_sales_details"))


def customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of a customer with the days it was valid."""
    return analytics.customer_history(Layers(spark, source_dir).raw("crm_cust_info"))


def sales_reconciliation(spark: SparkSession, source_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Orders whose lines or amounts differ between the delivery and the star."""
    w = Layers(spark, source_dir, as_of)
    customers = gold.customer_rows(w.customers, w.demographics, w.locations)
    return analytics.sales_reconciliation(w.raw("crm_sales_details"), customers, gold.product_rows(w.products, w.categories))


# -- load jobs ------------------------------------------------------------------
# Each runs its job into a fresh catalog database and returns the job's report, or the table it stored.


def _raw_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    from strata.sources.raw import read_raw

    return read_raw(spark, source_dir)

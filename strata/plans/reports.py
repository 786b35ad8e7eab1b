"""Cube reports: totals, breakdowns, subtotals, drill-down, slices and
member lists, all answered by ``SalesCube``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.cube import SalesCube, dimension_members
from strata.plans.gold import lookup_products
from strata.schemas import MEASURES

c = F.col


def cube_from_sales(sales: DataFrame, dim_customers: DataFrame, dim_products: DataFrame) -> SalesCube:
    """The cube over cleansed sales lines, equal to the cube over the published star.

    Products are looked up per line (the product dimension is small and
    fixed by the catalogue, so Spark broadcasts it); customers are looked up
    only after the lines are summed.
    """
    facts = lookup_products(sales, dim_products).select(
        "product_key",
        c("sls_cust_id").alias("customer_id"),
        c("sls_sales").alias("sales_amount"),
        c("sls_quantity").alias("quantity"),
        c("sls_price").alias("price"),
    )
    return SalesCube(facts, dim_customers, dim_products, customers_resolved=False)


def cube_totals(cube: SalesCube) -> DataFrame:
    """Grand totals of the three measures over the whole fact."""
    return cube.totals()


def sales_by_country_category(cube: SalesCube) -> DataFrame:
    """Sales amount and quantity by customer country and product category."""
    return cube.measures(["country", "category"], measures=["sales_amount", "quantity"])


def sales_by_customer_demographics(cube: SalesCube) -> DataFrame:
    """Measures by customer country, gender and marital status."""
    return cube.measures(["country", "gender", "marital_status"])


def sales_by_product_line(cube: SalesCube) -> DataFrame:
    """Measures by product category, subcategory and product line."""
    return cube.measures(["category", "subcategory", "product_line"])


def sales_by_product_customer(cube: SalesCube) -> DataFrame:
    """Measures per product and customer pair of the fact: the finest grain."""
    return cube.key_grain()


def sales_subtotals_country_category(cube: SalesCube) -> DataFrame:
    """Cross-tab of country by category with subtotals for each and a grand total."""
    return cube.measures(
        ["country", "category"],
        grouping_sets=[["country", "category"], ["country"], ["category"], []],
    )


def sales_rollup_category_subcategory(cube: SalesCube) -> DataFrame:
    """Drill-down from the grand total (level 0) to category (1) to subcategory (2)."""
    rolled = cube.measures(
        ["category", "subcategory"], grouping_sets=[["category", "subcategory"], ["category"], []]
    )
    level = 2 - c("category_total").cast("int") - c("subcategory_total").cast("int")
    return rolled.select("category", "subcategory", level.alias("level"), *MEASURES)


def sales_slice_countries(cube: SalesCube, countries: Sequence[str | None]) -> DataFrame:
    """Slice to the given customer countries, then dice by category and subcategory."""
    return cube.measures(["category", "subcategory"], members={"country": list(countries)})


def materialized_sales_by_country(stored: DataFrame, dim_customers: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Sales by country answered from the stored key-grain cube instead of the fact."""
    return SalesCube(stored, dim_customers, dim_products, customers_resolved=True).measures(["country"])


def orphan_sales_summary(cube: SalesCube) -> DataFrame:
    """Fact rows by which dimension lookup failed, with line counts and measures."""
    facts = cube.facts.withColumn("lines", F.lit(1).cast("long")).withColumn(
        "__no_product", c("product_key").isNull()
    )
    flagged = SalesCube(facts, cube.dim_customers, cube.dim_products, cube.customers_resolved)
    per = flagged.fact_measures(["__no_product"], ["lines", *MEASURES])
    no_customer = c("customer_id").isNull()
    status = (
        F.when(~c("__no_product") & ~no_customer, "ok")
        .when(c("__no_product") & ~no_customer, "no_product")
        .when(~c("__no_product") & no_customer, "no_customer")
        .otherwise("neither")
    )
    return per.groupBy(status.alias("status")).agg(
        F.sum("lines").alias("lines"), *[F.sum(m).alias(m) for m in MEASURES]
    )


def customer_sales_summary(cube: SalesCube) -> DataFrame:
    """Every customer of the dimension with its fact measures; customers
    without sales get NULL measures."""
    customers = cube.dim_customers.groupBy("customer_id").agg(F.min("customer_number").alias("customer_number"))
    per_customer = cube.fact_measures([]).where(c("customer_id").isNotNull())
    return customers.join(per_customer, "customer_id", "left").select(
        "customer_id", "customer_number", *MEASURES
    )


def sales_by_order_year(star: DataFrame) -> DataFrame:
    """Measures by calendar year of the order date and customer country; NULL is a member of its own in both."""
    return star.groupBy(F.year("order_date").alias("order_year"), "country").agg(
        *[F.sum(m).cast("bigint").alias(m) for m in MEASURES]
    )


def country_members(dim_customers: DataFrame) -> DataFrame:
    """Members of the customer country attribute in key order."""
    return dimension_members(dim_customers, "country")


def category_members(dim_products: DataFrame) -> DataFrame:
    """Members of the product category attribute in key order."""
    return dimension_members(dim_products, "category")

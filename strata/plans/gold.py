"""Published layer: the customer and product dimensions, the sales fact and
the star that joins them.

Surrogate keys are dense numbers 1..N computed by ``number_rows`` without a
single-partition window.  They are renumbered on every build, so a fact is
always built together with its dimensions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import match_key, resolve_gender
from strata.operators import number_rows
from strata.operators.broadcast import broadcast_if_small, left_lookup
from strata.schemas import DIM_CUSTOMERS_COLUMNS, DIM_PRODUCTS_COLUMNS, FACT_SALES_COLUMNS

c = F.col

CUSTOMER_KEY_ORDER = ("customer_id", "birthdate", "gender", "country")
PRODUCT_KEY_ORDER = ("start_date", "product_number", "product_id", "category", "subcategory", "maintenance")


def enrich_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Left-join every demographics and location row whose key matches the
    customer key (ignoring case and trailing spaces).  Repeated ERP keys
    multiply the customer; a missing one leaves NULLs.

    Both joins use the same key, so Spark shuffles each side once and the
    second join reuses the first one's partitioning.
    """
    cust = customers.withColumn("__key", match_key(c("cst_key")))
    demo = demographics.select(match_key(c("cid")).alias("__key"), "bdate", c("gen").alias("erp_gen"))
    loc = locations.select(match_key(c("cid")).alias("__key"), "cntry")
    return cust.join(demo, "__key", "left").join(loc, "__key", "left").drop("__key")


def customer_rows(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Rows of the customer dimension before numbering (no ``customer_key``)."""
    return enrich_customers(customers, demographics, locations).select(
        c("cst_id").alias("customer_id"),
        c("cst_key").alias("customer_number"),
        c("cst_firstname").alias("first_name"),
        c("cst_lastname").alias("last_name"),
        c("cntry").alias("country"),
        c("cst_marital_status").alias("marital_status"),
        resolve_gender(c("cst_gndr"), c("erp_gen")).alias("gender"),
        c("bdate").alias("birthdate"),
        c("cst_create_date").alias("create_date"),
    )


def dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Customer dimension, numbered 1..N by customer id, birthdate, gender and country."""
    rows = customer_rows(customers, demographics, locations)
    numbered = number_rows(rows, [c(x).asc_nulls_first() for x in CUSTOMER_KEY_ORDER], "customer_key")
    return numbered.select(*DIM_CUSTOMERS_COLUMNS)


def current_products(products: DataFrame) -> DataFrame:
    """Product versions without an end date."""
    return products.where(c("prd_end_dt").isNull())


def enrich_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current versions left-joined to every category row whose id matches
    the category id (ignoring case and trailing spaces)."""
    cats = categories.select(match_key(c("id")).alias("__cat"), "cat", "subcat", "maintenance")
    cur = current_products(products).withColumn("__cat", match_key(c("cat_id")))
    return cur.join(cats, "__cat", "left").drop("__cat")


def product_rows(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Rows of the product dimension before numbering (no ``product_key``)."""
    return enrich_products(products, categories).select(
        c("prd_id").alias("product_id"),
        c("prd_key").alias("product_number"),
        c("prd_nm").alias("product_name"),
        c("cat_id").alias("category_id"),
        c("cat").alias("category"),
        c("subcat").alias("subcategory"),
        "maintenance",
        c("prd_cost").alias("cost"),
        c("prd_line").alias("product_line"),
        c("prd_start_dt").alias("start_date"),
    )


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Product dimension: current versions, numbered 1..N by start date and product number."""
    rows = product_rows(products, categories)
    numbered = number_rows(rows, [c(x).asc_nulls_first() for x in PRODUCT_KEY_ORDER], "product_key")
    return numbered.select(*DIM_PRODUCTS_COLUMNS)


def product_lookup(dim_prod: DataFrame) -> DataFrame:
    """(match key of the product number, product_key): what the fact looks up."""
    return dim_prod.select(match_key(c("product_number")).alias("__product"), "product_key")


def lookup_products(sales: DataFrame, dim_prod: DataFrame) -> DataFrame:
    """Attach ``product_key`` to each sales line; every current row of the
    product number matches, none gives NULL."""
    keyed = sales.withColumn("__product", match_key(c("sls_prd_key")))
    lookup = broadcast_if_small(product_lookup(dim_prod))
    return keyed.join(lookup, "__product", "left").drop("__product")


def fact_sales(sales: DataFrame, dim_prod: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales fact: each cleansed sales line with the key of its current
    product and the id of its known customer.

    ``customers`` is the customer dimension, or its rows before numbering:
    only ``customer_id`` and its multiplicity are used, so the fact need not
    wait for the customer keys.  Several matches multiply the line.
    """
    ids = customers.select(c("customer_id").alias("__customer"))
    joined = left_lookup(lookup_products(sales, dim_prod), "sls_cust_id", ids, "__customer")
    return joined.select(
        c("sls_ord_num").alias("order_number"),
        "product_key",
        c("__customer").alias("customer_id"),
        c("sls_order_dt").alias("order_date"),
        c("sls_ship_dt").alias("shipping_date"),
        c("sls_due_dt").alias("due_date"),
        c("sls_sales").alias("sales_amount"),
        c("sls_quantity").alias("quantity"),
        c("sls_price").alias("price"),
    ).select(*FACT_SALES_COLUMNS)


def sales_star(fact: DataFrame, dim_cust: DataFrame, dim_prod: DataFrame) -> DataFrame:
    """Each fact row with every customer and product attribute.

    Every customer row with the fact's ``customer_id`` and the product row
    with its ``product_key`` are joined; a NULL or unknown key leaves that
    dimension's attributes NULL.
    """
    cust = broadcast_if_small(dim_cust.withColumnRenamed("customer_id", "__customer"), row_bytes=256)
    prod = broadcast_if_small(dim_prod.withColumnRenamed("product_key", "__product"), row_bytes=256)
    star = fact.join(cust, fact["customer_id"] == cust["__customer"], "left").join(
        prod, fact["product_key"] == prod["__product"], "left"
    )
    cust_attrs = [x for x in DIM_CUSTOMERS_COLUMNS if x != "customer_id"]
    prod_attrs = [x for x in DIM_PRODUCTS_COLUMNS if x != "product_key"]
    return star.select(*FACT_SALES_COLUMNS, *cust_attrs, *prod_attrs)


def star_of_sales(sales: DataFrame, dim_cust: DataFrame, dim_prod: DataFrame) -> DataFrame:
    """The star straight from cleansed sales lines, with one lookup of each dimension.

    Equals ``sales_star`` over ``fact_sales``: a customer with several rows repeats its lines once per row in the fact
    and once more in the star, so here each matching row is repeated as often as the customer has rows.
    """
    own = Window.partitionBy("customer_id")
    cust = dim_cust.withColumn("__times", F.count(F.lit(1)).over(own)).withColumn("__customer", c("customer_id"))
    prod = dim_prod.withColumn("__product", match_key(c("product_number")))
    star = left_lookup(sales, "sls_cust_id", cust, "__customer", row_bytes=256).withColumn("__product", match_key(c("sls_prd_key")))
    star = star.join(broadcast_if_small(prod, row_bytes=256), "__product", "left")
    star = star.withColumn("__copy", F.explode(F.array_repeat(F.lit(0), F.coalesce("__times", F.lit(1)).cast("int"))))
    lines = {"order_number": "sls_ord_num", "order_date": "sls_order_dt", "shipping_date": "sls_ship_dt", "due_date": "sls_due_dt", "sales_amount": "sls_sales", "quantity": "sls_quantity", "price": "sls_price"}
    attributes = [x for x in DIM_CUSTOMERS_COLUMNS + DIM_PRODUCTS_COLUMNS if x not in FACT_SALES_COLUMNS]
    return star.select(*[c(lines.get(x, x)).alias(x) for x in FACT_SALES_COLUMNS], *attributes)


def build_gold(cleansed: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The three published objects over one set of cleansed tables."""
    d_cust = dim_customers(cleansed["crm_cust_info"], cleansed["erp_cust_az12"], cleansed["erp_loc_a101"])
    d_prod = dim_products(cleansed["crm_prd_info"], cleansed["erp_px_cat_g1v2"])
    fact = fact_sales(cleansed["crm_sales_details"], d_prod, d_cust)
    return {"dim_customers": d_cust, "dim_products": d_prod, "fact_sales": fact}

"""Sales analytics over the cleansed layer: margins, customer scores, products bought together,
late deliveries, customer history, and what the star makes of each order.

Each report sums lines before it joins or ranks them, so that a customer, product or order with
very many lines is no burden to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import decode_crm_gender, decode_marital_status, match_key, repair_sales, trim_spaces
from strata.operators.broadcast import broadcast_if_small
from strata.operators.numbering import rows_below

c = F.col

# Days before a delivery's median order date from which a line counts as late.
LATE_DAYS = 730
SCORES = 5


def sales_margin(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Gross margin by order year and category, each sale costed with the product version valid on its order date.

    Lines are summed per product and day first.  Each such pair then finds its version, so lines are never
    multiplied.  Of several valid versions the latest start counts, then the greatest id, category and cost.
    """
    s, q = c("sls_sales").cast("bigint"), c("sls_quantity").cast("bigint")
    daily = sales.groupBy(match_key(c("sls_prd_key")).alias("product"), c("sls_order_dt").alias("day")).agg(
        F.count("*").alias("lines"), F.sum(s).alias("sales"), F.sum(q).alias("quantity"),
        F.sum(F.when(q.isNotNull(), s)).alias("costed_sales"), F.sum(F.when(s.isNotNull(), q)).alias("priced_quantity"),
    )
    versions = products.select(
        match_key(c("prd_key")).alias("product"), c("prd_start_dt").alias("start"), c("prd_end_dt").alias("end"), "prd_id", "cat_id", c("prd_cost").cast("bigint").alias("cost")
    )
    valid = daily.select("product", "day").join(versions, "product").where("start <= day and (end is null or end >= day)")
    version = F.max(F.struct("start", "prd_id", "cat_id", "cost")).alias("version")
    costed = daily.join(valid.groupBy("product", "day").agg(version), ["product", "day"], "left")
    cost = c("version.cost")
    return costed.groupBy(F.year("day").alias("order_year"), c("version.cat_id").alias("category_id")).agg(
        F.sum("lines").alias("sales_lines"),
        F.sum("sales").alias("sales_amount"),
        F.sum(c("quantity") * cost).alias("cost_amount"),
        F.sum(c("costed_sales") - c("priced_quantity") * cost).alias("margin"),
    )


def _score(values: DataFrame, name: str, n: int) -> Column:
    """Score of a column from 1 to ``SCORES``: by the share of rows with a strictly lower value.

    Equal values score alike and higher ones never score less, so the lowest value of each score, five at most, says it all.
    """
    score = (F.floor(c("below") * SCORES / n) + 1).alias("score")
    lowest = rows_below(values, name).groupBy(score).agg(F.min(name).alias("lowest")).orderBy("score").collect()
    out = F.lit(1)
    for r in lowest:
        out = F.when(c(name) >= F.lit(r["lowest"]), F.lit(int(r["score"]))).otherwise(out)
    return out.cast("int")


def known_buyers(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Known customers with dated sales: their last order date, number of orders and sales amount."""
    lines = sales.where("sls_order_dt is not null").select(c("sls_cust_id").alias("customer_id"), "sls_ord_num", "sls_order_dt", "sls_sales")
    # First per order, so that a customer with very many lines is summed by many tasks.  A task keeps all its orders in
    # memory, so the number of parts is given, which keeps Spark from merging them.
    parts = int(sales.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    orders = lines.repartition(parts, "customer_id", "sls_ord_num").groupBy("customer_id", "sls_ord_num")
    orders = orders.agg(F.max("sls_order_dt").alias("last"), F.sum(c("sls_sales").cast("bigint")).alias("sales"))
    bought = orders.groupBy("customer_id").agg(
        F.max("last").alias("last_order_date"), F.count("sls_ord_num").alias("order_count"), F.coalesce(F.sum("sales"), F.lit(0)).alias("sales_amount")
    )
    # Not a semi join: Spark would move it ahead of the sums, and so bring all lines of a customer to one task.
    return bought.join(customers.select(c("cst_id").alias("customer_id")).distinct(), "customer_id")


def customer_rfm(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Known customers with dated sales, scored by how recently, how often and for how much they bought.

    The per-customer table is frozen with ``checkpoint()``, since it is ranked three times.
    """
    known = known_buyers(sales, customers).checkpoint()
    n = max(known.count(), 1)
    scores = {"recency_score": "last_order_date", "frequency_score": "order_count", "monetary_score": "sales_amount"}
    return known.withColumns({name: _score(known, value, n) for name, value in scores.items()})


def product_affinity(raw_sales: DataFrame) -> DataFrame:
    """Pairs of products that share an order, and how much more often than chance they do.

    A product counts once per order, so an order gives no more pairs than the catalogue has.
    """
    baskets = raw_sales.select(c("sls_ord_num").alias("order"), match_key(c("sls_prd_key")).alias("product")).where("order is not null and product != ''").distinct()
    per_product = baskets.groupBy("product").agg(F.count("*").alias("orders"))
    n = baskets.select(F.count_distinct("order")).scalar()
    a, b = baskets.withColumnRenamed("product", "product_a"), baskets.withColumnRenamed("product", "product_b")
    pairs = a.join(b, "order").where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together"))
    for side in ("a", "b"):
        pairs = pairs.join(per_product.select(c("product").alias(f"product_{side}"), c("orders").alias(f"orders_{side}")), f"product_{side}")
    lift = c("orders_together") * n / (c("orders_a").cast("double") * c("orders_b"))
    return pairs.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


def late_delivery_profile(sales: DataFrame) -> DataFrame:
    """Per delivery, the lines whose order date lies over ``LATE_DAYS`` before the delivery's median.

    ``sales`` holds cleansed lines with their ``source_file``, whose first folder names the delivery.  Lines are
    summed per day, and the exact median and all late lines follow from these sums.
    """
    delivery = F.when(F.contains("source_file", F.lit("/")), F.substring_index("source_file", "/", 1)).otherwise("")
    daily = sales.groupBy(delivery.alias("delivery"), c("sls_order_dt").alias("day")).agg(F.count("*").alias("lines"), F.sum(c("sls_sales").cast("bigint")).alias("sales"))
    dated = F.when(c("day").isNotNull(), c("lines"))
    whole = Window.partitionBy("delivery")
    # One row per day of a delivery: few, whatever it holds.
    reached = 2 * F.sum(dated).over(whole.orderBy(c("day").asc_nulls_first())) >= F.sum(dated).over(whole)
    median = daily.withColumn("reached", reached & c("day").isNotNull())
    median = median.withColumn("median_order_date", F.min(F.when(c("reached"), c("day"))).over(whole))
    late = F.datediff("median_order_date", "day") > LATE_DAYS
    out = median.groupBy("delivery").agg(
        F.first("median_order_date").alias("median_order_date"),
        F.sum("lines").alias("sales_lines"),
        F.coalesce(F.sum(F.when(late, c("lines"))), F.lit(0)).alias("late_lines"),
        F.coalesce(F.sum("sales"), F.lit(0)).alias("sales_amount"),
        F.coalesce(F.sum(F.when(late, c("sales"))), F.lit(0)).alias("late_sales_amount"),
    )
    return out.withColumn("late_share", c("late_sales_amount") / F.nullif(c("sales_amount"), F.lit(0)))


def customer_history(raw: DataFrame) -> DataFrame:
    """Every version of a customer with the days it was valid.

    Of the records of one day, that one counts which the cleansed layer would keep.  A day that changes nothing
    but the date begins no version.  Undated records count for customers without dated ones only.
    """
    raw_columns = ("cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr")
    day = c("cst_create_date").cast("date")
    daily = Window.partitionBy("cst_id", "day").orderBy(c("cst_create_date").desc_nulls_last(), *[c(x).asc_nulls_first() for x in raw_columns])
    kept = raw.where("cst_id is not null").withColumn("day", day).withColumn("pick", F.row_number().over(daily)).where("pick = 1")
    kept = kept.select(
        "cst_id", "day", "cst_key", trim_spaces(c("cst_firstname")).alias("cst_firstname"), trim_spaces(c("cst_lastname")).alias("cst_lastname"),
        decode_marital_status(c("cst_marital_status")).alias("cst_marital_status"), decode_crm_gender(c("cst_gndr")).alias("cst_gndr"),
    )
    own = Window.partitionBy("cst_id")
    ordered = own.orderBy("day")
    kept = kept.withColumn("newest", F.max("day").over(own)).where("day is not null or newest is null")
    values = F.struct(*raw_columns)
    changed = kept.withColumn("same", F.lag(values).over(ordered).eqNullSafe(values)).where("not same")
    return changed.select("cst_id", *raw_columns, c("day").alias("valid_from"), F.date_sub(F.lead("day").over(ordered), 1).alias("valid_to"))


def sales_reconciliation(raw_sales: DataFrame, customer_rows: DataFrame, product_rows: DataFrame) -> DataFrame:
    """Orders whose lines or sales amount differ between the delivery and the star.

    The star repeats a line for every row of its product number, and for every row of its customer once in the fact and
    once more when attributes are joined.  So the few products and customers with several rows tell how
    often each line stands there, and the star need not be built.
    """
    products = product_rows.groupBy(match_key(c("product_number")).alias("product")).agg(F.count("*").alias("products")).where("products > 1")
    customers = customer_rows.groupBy("customer_id").agg(F.count("*").alias("customers")).where("customers > 1")
    s = c("sls_sales").cast("bigint")
    lines = raw_sales.select(
        c("sls_ord_num").alias("order_number"), match_key(c("sls_prd_key")).alias("product"), c("sls_cust_id").alias("customer_id"),
        s.alias("raw"), repair_sales(c("sls_sales"), c("sls_quantity"), c("sls_price")).cast("bigint").alias("cleansed"),
    )
    lines = lines.join(broadcast_if_small(products), "product", "left").join(broadcast_if_small(customers), "customer_id", "left")
    times = F.coalesce("products", F.lit(1)) * F.coalesce(c("customers") * c("customers"), F.lit(1))
    sums = lines.groupBy("order_number").agg(
        F.count("*").alias("raw_lines"), F.sum(times).alias("star_lines"), F.sum("raw").alias("raw_sales"),
        F.sum("cleansed").alias("cleansed_sales"), F.sum(c("cleansed") * times).alias("star_sales"),
    )
    return sums.where((c("raw_lines") != c("star_lines")) | ~c("raw_sales").eqNullSafe(c("star_sales")))
